"""The jobs that read a folder of tables, each against a plain computation of its whole result."""

import hashlib
import os
import re
import zlib
from pathlib import Path

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from starforge.llm import (
    language_mixture,
    line_quality,
    packing,
    personal_data,
    repeated_passages,
    simhash,
    source_mix,
    toxicity,
)
from tests.llm.texts import documents, odd_texts

# Made up for the tests: identifiers, and runs of digits that only look like some.
IDENTIFIERS = [
    "Ann: ann.b+c@mail.example.org, bob@x.y; not@home", "é日 10.0.0.255 and 10.0.0.256 and 1.2.3.4.5",
    "4111 1111 1111 1111, 4111-1111-1111-1112 5500000000000004", "+49 (30) 1234-5678 or +1 2 or +12345678901234567",
    "a@b.c" * 3, "+1.2.3.4 " * 4, "<|endoftext|>one<|endoftext|><|endoftext|>",
]


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts():
    return odd_texts(3, 70) + IDENTIFIERS


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = tmp_path_factory.mktemp("tables")
    documents(spark, texts, languages=("en", "fr", None)).repartition(3).write.parquet(f"{path}/documents.parquet")
    return str(path)


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("empty")
    documents(spark, ["x"]).limit(0).write.parquet(f"{path}/documents.parquet")
    return str(path)


def passes_luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def plain_identifiers(text):
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(d := re.sub("[^0-9]", "", s)) <= 19 and passes_luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(re.sub("[^0-9]", "", s)) <= 15),
    }
    return [
        (kind, m.start(), m.end())
        for kind, (pattern, holds) in kinds.items() for m in re.finditer(pattern, text or "") if holds(m.group())
    ]


def test_personal_data(spark, texts, folder):
    rows = personal_data.find_personal_data(spark, folder).orderBy("doc_id").collect()
    assert [r.doc_id for r in rows] == list(range(len(texts)))
    for row, text in zip(rows, texts, strict=True):
        base = [f"{kind}:{start}:{end}" for kind, start, end in plain_identifiers(text)]
        assert row.base_sha256 == sha256(",".join(base)), text
        assert set(base) <= set(row.spans.split(",")) or not base
        counts = [sum(b.startswith(f"{kind}:") for b in base) for kind in ("email", "ip", "card", "phone")]
        assert all(n >= c for n, c in zip((row.n_email, row.n_ip, row.n_card, row.n_phone), counts, strict=True))


def test_packing(spark, texts, folder):
    tokenizer = Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json"))
    pieces, sequences = {}, {}
    for r in packing.pack_corpus(spark, folder).collect():
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert sorted(pieces) == list(range(len(texts)))
    for doc_id, text in enumerate(texts):
        ids, at = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], 0
        for r in sorted(pieces[doc_id], key=lambda r: r.start):
            assert r.start == at and r.length > 0 and r.doc_tokens == len(ids)
            at += r.length
            assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start:at], dtype="<u4").tobytes())
        assert at == len(ids)
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 2048
    total = sum(length for parts in sequences.values() for _, length in parts)
    assert len(sequences) == -(-total // 2048)


def test_near_duplicates(spark, texts, folder):
    prints = []
    for text in texts:
        words = words_of(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))]
        hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
        prints.append(sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)))
    groups = list(range(len(texts)))
    for _ in texts:
        joined = [min(g for p, g in zip(prints, groups, strict=True) if (p ^ own).bit_count() <= 2) for own in prints]
        if joined == groups:
            break
        groups = joined
    rows = simhash.group_near_duplicates(spark, folder).orderBy("doc_id").collect()
    assert [(r.doc_id, r.fingerprint, r.component_id) for r in rows] == [
        (i, f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, groups, strict=True))
    ]


def test_repeated_passages(spark, texts, folder):
    seen, want = set(), []
    for doc_id, text in enumerate(texts):
        words, gone = words_of(text), set()
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            gone.update(range(i, i + 20) if window in seen else ())
            seen.add(window)
        want.append((doc_id, len(words), len(gone), sha256(" ".join(w for i, w in enumerate(words) if i not in gone))))
    rows = repeated_passages.remove_repeats(spark, folder).orderBy("doc_id").collect()
    assert [(r.doc_id, r.n_words, r.n_removed, r.kept_sha256) for r in rows] == want
    assert any(removed for _, _, removed, _ in want)


def test_every_document_has_one_row(spark, texts, folder):
    for job in (line_quality.judge_documents, source_mix.mix_document_sources, language_mixture.identify_languages):
        assert sorted(r.doc_id for r in job(spark, folder).select("doc_id").collect()) == list(range(len(texts))), job


def test_languages_of_held_out_documents(spark, data_root):
    root = str(data_root / "sf0.01")
    lang = {r.doc_id: r.lang for r in spark.read.parquet(f"{root}/documents.parquet").collect() if r.lang}
    held = [r for r in language_mixture.identify_languages(spark, root).collect() if r.doc_id in lang and r.held_out]
    assert all(zlib.crc32(str(r.doc_id).encode()) % 5 == 0 and 0 <= r.score <= 1 for r in held)
    assert sum(r.lang_pred == lang[r.doc_id] for r in held) >= 0.97 * len(held) > 0


def test_toxicity_of_held_out_documents(spark, data_root):
    root = str(data_root / "sf0.1")
    toxic = {r.doc_id: r.toxic for r in spark.read.parquet(f"{root}/labels.parquet").collect() if r.toxic is not None}
    rows = toxicity.score_toxicity(spark, root).collect()
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
    held = [(r.predicted, toxic[r.doc_id]) for r in rows if r.held_out and r.doc_id in toxic]
    found, wrong = held.count((1, 1)), held.count((1, 0))
    assert found >= 0.8 * sum(t for _, t in held) > 0 and wrong <= 0.2 * (found + wrong)


@pytest.mark.parametrize("job", [
    personal_data.find_personal_data, packing.pack_corpus, simhash.group_near_duplicates, corpus_pipeline.run,
    repeated_passages.remove_repeats, line_quality.judge_documents, source_mix.mix_document_sources,
], ids=lambda job: f"{job.__module__}.{job.__name__}")
def test_empty_tables_give_empty_results(spark, empty_folder, job):
    assert job(spark, empty_folder).collect() == []


def test_pipeline_keeps_one_of_each_text_and_masks_it(spark, tmp_path):
    prose = [" ".join(f"w{i}x{(i * k + k) % 97}" for k in range(300)) for i in range(20)]
    # Made up for the test: an address, a copy, and texts that have no language.
    prose[0] += " write to ann@mail.example.org"
    table = documents(spark, [*prose, prose[3], None, "", "12 34"], sources=("a",))
    table.write.parquet(f"{tmp_path}/documents.parquet")
    tokenizer = Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json"))

    docs, left = table, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        assert docs.columns == table.columns
        left[name] = docs.collect()
    assert {r.doc_id for r in left["language"]} == set(range(21))
    assert len(left["near duplicates"]) == 20
    assert not [r for r in left["personal data"] if "@" in r.text]
    assert sum(len(words_of(r.text)) for r in left["source mix"]) == pytest.approx(
        1.5 * sum(len(words_of(r.text)) for r in left["personal data"]), abs=1)

    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    wanted = sum(len(tokenizer.encode(r.text, add_special_tokens=False).ids) + 1 for r in left["source mix"])
    assert sum(r.length for r in packed) == wanted
