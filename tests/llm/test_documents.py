"""Jobs over document tables, each against a plain computation of the same result."""

import os
import re
from collections import Counter
from itertools import combinations
from pathlib import Path

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starforge.llm import (
    bottom_k,
    components,
    language_mixture,
    licenses,
    line_quality,
    packing,
    personal_data,
    repeated_passages,
    simhash,
    source_mix,
    toxicity,
)
from tests.llm.texts import documents, odd_texts

WORD = r"[^\x20\x09-\x0D]+"


def words_of(text):
    return re.findall(WORD, text or "")


def test_line_quality_counts(spark):
    texts = odd_texts()
    rows = line_quality.quality_rules(documents(spark, texts)).orderBy("doc_id").collect()
    for row, text in zip(rows, texts, strict=True):
        words = words_of(text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        lines = [line for line in (text or "").split("\n") if words_of(line)]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated),
        )
        assert row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (row.base_failed and row.kept)


def test_line_quality_verdicts(spark):
    prose = "\n".join(f"The cat{i} saw{i} a dog{i}, then ran{i} home{i} again{i}." for i in range(12))
    menu = "\n".join(" | ".join(f"entry{i}{k}" for k in range(9)) for i in range(12))
    symbols = " ".join(f"word{i}###" for i in range(90))
    footer = prose + "\nAll rights reserved. Privacy policy"
    rows = line_quality.quality_rules(documents(spark, [prose, menu, symbols, footer])).orderBy("doc_id").collect()
    assert [row.kept for row in rows] == [True, False, False, True]
    assert rows[0].clean_text == rows[3].clean_text == prose


@pytest.mark.parametrize("footer", [
    "Tous droits réservés. Politique de confidentialité", "Alle Rechte vorbehalten. Datenschutzerklärung",
    "Todos los derechos reservados.", "CONDITIONS D’UTILISATION", "Hier klicken", "Suscríbete a nuestro boletín",
])
def test_footers_in_other_languages_are_removed(spark, footer):
    prose = "\n".join(f"Le chat{i} voit{i} un chien{i}, puis rentre{i} encore{i}." for i in range(12))
    mostly = "\n".join(f"{footer} {i} {i * i}" for i in range(60))
    rows = line_quality.quality_rules(documents(spark, [f"{prose}\n{footer}", mostly])).orderBy("doc_id").collect()
    assert [(row.kept, row.clean_text) for row in rows] == [(True, prose), (False, "")]


def test_packing_round_trip(spark):
    texts = odd_texts(count=40) + [
        "  two spaces \n\n and  more ", "x   y", " 's it's", "a  b 　c", "tail ", "日本 語 é à b",
        "<|endoftext|>", "<|endoftext|> first", "in <|endoftext|> the  <|endoftext|>  middle", "last<|endoftext|>",
        "a <|endoftext|><|endoftext|> b", "<|endoftext| > <|endof text|>",
        "long " * 5000,
    ]
    pieces = packing.pack_documents(documents(spark, texts), packing.default_vocabulary()).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for doc_id, text in enumerate(texts):
        own = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start)
        assert [p.start for p in own] == [sum(q.length for q in own[:i]) for i in range(len(own))]
        ids = np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1], text
        assert {p.doc_tokens for p in own} == {len(ids)}
    at = 0
    for piece in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert at == piece.sequence_id * 2048 + piece.offset
        at += piece.length


def naive_fingerprint(text):
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words_of(text)]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups(links, nodes):
    group = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return group


def test_simhash_groups(spark):
    texts = odd_texts(count=50)
    rows = simhash.near_duplicate_groups(documents(spark, texts)).orderBy("doc_id").collect()
    prints = [naive_fingerprint(text) for text in texts]
    assert [row.fingerprint % 2**64 for row in rows] == prints
    near = [(i, k) for i, k in combinations(range(len(texts)), 2) if (prints[i] ^ prints[k]).bit_count() <= 2]
    assert {row.doc_id: row.component_id for row in rows} == groups(near, range(len(texts)))


def test_fingerprint_links_lose_none(spark):
    rng = np.random.default_rng(0)
    values = {int(v) for v in rng.integers(-(2**63), 2**63, 40)}
    for value in list(values):
        for _ in range(6):
            for bit in rng.choice(64, rng.integers(1, 3), replace=False):
                value ^= -(2**63) if bit == 63 else 1 << int(bit)
            values.add(value)
    found = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in values], "fingerprint long")).collect()
    near = {(a, b) for a, b in combinations(sorted(values), 2) if ((a ^ b) % 2**64).bit_count() <= 2}
    assert {tuple(row) for row in found} == near and len(found) == len(near) > 40


def test_one_document_per_group_stays(spark):
    frame = documents(spark, ["a b c d", "a b c d", None, "", "quite another text"], first_id=5)
    frame = frame.union(frame.where("doc_id = 9")).union(frame.where("doc_id = 6").withColumn("doc_id", F.lit(None).cast("long")))
    kept = simhash.keep_one_per_group(frame)
    assert kept.columns == frame.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [5, 7, 9]


@pytest.mark.parametrize("doc_id", [None, 3])
def test_rows_without_an_id_of_their_own_are_kept_and_mixed(spark, doc_id):
    texts = [" ".join(f"w{i}x{k}" for k in range(30)) for i in range(12)]
    frame = documents(spark, texts, sources=["a"]).withColumn("doc_id", F.lit(doc_id).cast("long"))
    kept = simhash.keep_one_per_group(frame.union(frame))
    assert sorted(r.text for r in kept.collect()) == sorted(texts)
    mixed = [r.text for r in source_mix.mixed_documents(frame).collect()]
    # Half of the words are taken a second time.
    assert set(texts) <= set(mixed) and sum(len(words_of(text)) for text in mixed) == 12 * 30 * 3 // 2


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (None, 3), (205, 201), (203, 205)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    nodes = {n for a, b in links if a is not None and a != b for n in (a, b)}
    assert dict(map(tuple, found)) == groups([x for x in links if x[0] is not None], nodes) and len(found) == len(nodes)
    assert components.connected_components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0


def test_sketches(spark):
    shingles = lambda text: {tuple(text.split()[i : i + 5]) for i in range(len(text.split()) - 4)}
    base = " ".join(f"w{i}" for i in range(2000))
    part, near = " ".join(base.split()[:500]), " ".join(base.split()[:1500] + [f"v{i}" for i in range(500)])
    short = "a b c"
    pairs = [(base, near), (part, base), (base, base), (short, short), ("", ""), ("", base), (short, None)]
    sketched = lambda c: bottom_k.sketch(F.col(c))
    row = spark.createDataFrame(pairs, "a string, b string").select(
        bottom_k.resemblance(sketched("a"), sketched("b")).alias("alike"),
        bottom_k.containment(sketched("a"), sketched("b")).alias("inside"),
        bottom_k.distinct_shingles(sketched("a")).alias("n"),
        bottom_k.merged(sketched("a"), sketched("b")).alias("both"), sketched("a").alias("own"),
    ).collect()
    true = len(shingles(base) & shingles(near)) / len(shingles(base) | shingles(near))
    assert abs(row[0].alike - true) < 0.15 and row[1].inside > 0.8 and abs(row[0].n / 1996 - 1) < 0.3
    assert [r.alike for r in row[2:]] == [1, 1, 1, 0, 0]
    assert row[3].n == 1 and row[4].n == 0 and row[2].both == row[2].own == sorted(row[2].own)


def fair_targets(sizes, weights, budget):
    """Share by weight; hand on what exceeds a limit until nothing does."""
    target, full = dict.fromkeys(sizes, 0.0), set()
    while True:
        left = budget - sum(2 * sizes[s] for s in full)
        rest = [s for s in sizes if s not in full]
        target |= {s: left * weights[s] / sum(weights[r] for r in rest) for s in rest}
        over = {s for s in rest if target[s] > 2 * sizes[s]}
        if not over:
            return target | {s: 2.0 * sizes[s] for s in full}
        full |= over


def test_source_mix(spark):
    names = ["big", "b", None, "Z", "é", "a"]
    texts = [" ".join(["w"] * (i * 7919 % 90)) for i in range(900)] + [None, ""]
    frame = documents(spark, texts, sources=["big"] * 9 + names)
    rows = source_mix.mix_sources(frame).collect()
    again = source_mix.mix_sources(frame.repartition(5)).collect()
    assert sorted(rows) == sorted(again) and len(rows) == len(texts)
    source = {r.doc_id: r.source for r in frame.collect()}
    sizes = Counter()
    for r in rows:
        assert r.size == len(words_of(texts[r.doc_id])) and 0 <= r.taken <= 2 * r.size
        sizes[source[r.doc_id]] += r.size
    order = sorted((s for s in sizes if s), key=str.encode) + [None]
    weights = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    targets = fair_targets(sizes, weights, 1.5 * sum(sizes.values()))
    for s in sizes:
        own = [r for r in rows if source[r.doc_id] == s]
        assert own[0].source_size == sizes[s] and own[0].target == pytest.approx(targets[s])
        assert abs(sum(r.taken for r in own) - targets[s]) <= 1
    mixed = source_mix.mixed_documents(frame)
    assert mixed.columns == frame.columns
    taken = Counter()
    for r in mixed.collect():
        taken[r.doc_id] += len(words_of(r.text))
    assert taken == Counter({r.doc_id: r.taken for r in rows if r.taken})


@pytest.mark.parametrize("seed", range(3))
def test_repeated_passages(spark, seed):
    texts = odd_texts(seed, 50) + [" ".join(["la"] * 70)]
    rows = repeated_passages.remove_repeated_passages(documents(spark, texts)).orderBy("doc_id").collect()
    seen = set()
    for row, text in zip(rows, texts, strict=True):
        words, covered = words_of(text), set()
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                covered |= set(range(i, i + 20))
            seen.add(window)
        kept = " ".join(w for i, w in enumerate(words) if i not in covered)
        assert (row.n_words, row.n_removed, row.kept_text) == (len(words), len(covered), kept)


def test_licenses(spark):
    mit = next(text for name, text in licenses.KNOWN_LICENSES if name == "MIT")
    wrapped = "Copyright (c) 2020 Jane Example\n\n" + mit.upper().replace(". ", ".\n ").replace("SUBLICENSE", "SUB-LICENCE")
    notice = "Some prose.\nLicenced under the  Apache Licence, version 2.0\nReleased under the MIT License."
    frame = documents(spark, [wrapped, notice, mit + " And more.", None, ""])
    rows = licenses.scan_licenses(frame, licenses.known_digests(spark)).orderBy("doc_id").collect()
    assert [row.license_id for row in rows] == ["MIT", None, None, None, None]
    assert rows[1].notices == ["Apache-2.0", "MIT"] and rows[3].notices == []


def test_whole_license_files(spark):
    short = {name: text for name, text in licenses.KNOWN_LICENSES if len(text) > 500}
    holder = "\n\nCopyright (c) 2020, Jane Example\nAll rights reserved.\n\n"
    bullets = short["BSD-2-Clause"].replace(" 1. ", "\n\n* ").replace(" 2. ", "\n\n* ")
    folder = Path(licenses.__file__).parent / "license_texts"
    long = {name: (folder / f"{name}.txt").read_text() for name in ("Apache-2.0", "GPL-3.0-only", "MPL-2.0", "CC0-1.0")}
    apache_terms = long["Apache-2.0"].split("APPENDIX")[0]
    cases = [
        ("MIT", "MIT License" + holder + short["MIT"]), ("MIT", "The MIT License (MIT)" + holder + short["MIT"]),
        ("ISC", "ISC License" + holder + short["ISC"]), ("BSD-2-Clause", "BSD 2-Clause License" + holder + bullets),
        ("BSD-3-Clause", "BSD 3-Clause License" + holder + short["BSD-3-Clause"]), *long.items(),
        ("Apache-2.0", apache_terms), ("Apache-2.0", apache_terms[apache_terms.index("TERMS AND") :]),
        (None, "Some prose.\n" + short["BSD-2-Clause"] + "\nMore prose."),
    ]
    frame = documents(spark, [text for _, text in cases])
    rows = licenses.scan_licenses(frame, licenses.known_digests(spark)).orderBy("doc_id").collect()
    assert [row.license_id for row in rows] == [name for name, _ in cases]
    assert rows[-1].notices == ["BSD-2-Clause"]


def made_up_language(rng, syllables, count):
    return " ".join("".join(rng.choice(syllables, rng.integers(1, 4))) for _ in range(count))


def test_language_mixture(spark):
    rng = np.random.default_rng(5)
    syllables = {"en": ["the", "ing", "er", "and"], "fr": ["eau", "é", "que", "ment"], "de": ["sch", "ung", "ß", "keit"]}
    texts = [made_up_language(rng, syllables[name], 40) for name in list(syllables) * 100]
    frame = documents(spark, texts, languages=list(syllables))
    both = made_up_language(rng, syllables["en"], 120) + " " + made_up_language(rng, syllables["de"], 60)
    model = language_mixture.learn_languages(frame)
    odd = documents(spark, [both, None, "", "123 !?", "é"])
    found = [r.m for r in odd.orderBy("doc_id").select(language_mixture.language_mixture(spark, model).alias("m")).collect()]
    assert found[0].languages == ["en", "de"] and 0.4 < found[0].score < 0.8
    assert [(m.lang_pred, m.score) for m in found[1:4]] == [("und", 0)] * 3 and found[4].lang_pred in syllables
    held = frame.where(language_mixture.held_out(frame)).select("lang", language_mixture.language_mixture(spark, model).alias("m"))
    assert all(r.lang == r.m.lang_pred for r in held.collect())
    kept = language_mixture.keep_identified(frame.union(odd))
    assert kept.columns == frame.columns and kept.count() == len(texts) + 2
    assert language_mixture.keep_identified(frame.limit(0)).count() == 0


def test_documents_stay_if_no_language_can_be_learned(spark):
    frame = documents(spark, ["some words", "é", None, "", "12 !?"], languages=[None])
    assert sorted((r.text, r.lang) for r in language_mixture.keep_identified(frame).collect()) == [
        ("some words", None), ("é", None)
    ]
    held = documents(spark, ["des mots"] * 40, languages=["fr"])
    held = held.where(language_mixture.held_out(held))
    assert [r.lang for r in language_mixture.keep_identified(held).collect()] == ["fr"] * held.count() != []


def test_toxicity(spark):
    rng = np.random.default_rng(6)
    prose = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(600)]
    # Invented insults stand for toxic words.
    insults = ["blorg", "snarfle", "grumpf"]
    texts, toxic = [], []
    for i in range(1200):
        words = rng.choice(prose, rng.integers(20, 200)).tolist()
        toxic.append(int(i % 5 == 0))
        if toxic[-1]:
            words[rng.integers(len(words))] = str(rng.choice(insults)) + "!"
        texts.append(" ".join(words))
    frame = documents(spark, texts)
    labels = spark.createDataFrame(list(enumerate(toxic)) + [(5000, 1), (3, None)], "doc_id long, toxic int")
    model = toxicity.train_toxicity(frame, labels)
    held = frame.where(toxicity.held_out(frame)).select("doc_id", toxicity.toxicity(spark, model).alias("s")).collect()
    right = [(r.s >= toxicity.THRESHOLD) == toxic[r.doc_id] for r in held]
    assert np.mean(right) > 0.97
    odd = documents(spark, [None, "", "??", "Blorg"]).orderBy("doc_id").select(toxicity.toxicity(spark, model).alias("s")).collect()
    assert all(0 <= r.s < toxicity.THRESHOLD for r in odd[:3]) and odd[3].s >= toxicity.THRESHOLD
    untrained = toxicity.train_toxicity(frame, labels.limit(0))
    assert all(0 <= r.s < toxicity.THRESHOLD for r in frame.limit(5).select(toxicity.toxicity(spark, untrained).alias("s")).collect())


def test_training_shuffles_words_once_and_no_texts(spark):
    frame = documents(spark, ["one two"] * 20)
    labels = spark.createDataFrame([(i, i % 2) for i in range(10)], "doc_id long, toxic int")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        # Large tables of labels aren't broadcast either.
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        words = toxicity.labelled_words(frame, labels, 3)
        plan = words._jdf.queryExecution().executedPlan().toString()
        kept = {r.doc_id for r in words.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert plan.count("Exchange") == 2 and plan.index("Exchange") < plan.index("MapInArrow")
    assert kept == {r.doc_id for r in frame.where(~toxicity.held_out(frame)).collect()} & set(range(10))


def test_every_labelled_document_trains_the_toxicity_model(spark):
    # Made-up words, each in a dozen of 24,000 short texts.
    texts = [f"w{''.join(chr(97 + int(d)) for d in str(i % 2000))}" for i in range(24_000)]
    frame = documents(spark, texts)
    model = toxicity.train_toxicity(frame, frame.selectExpr("doc_id", "int(doc_id % 2000 = 7) AS toxic"))
    # Three fourths of the texts aren't held out; of these, three fourths train.
    calibrates = F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(4)) == 3
    training = frame.where(~toxicity.held_out(frame) & ~calibrates)
    often = training.groupBy("text").count().where(F.col("count") >= toxicity.MIN_DOCUMENTS).count()
    # A few words share a bucket.
    assert 0.98 * often <= len(model.vocabulary) <= often


def test_rows_of_one_id_lose_nothing_to_each_other(spark):
    passage = " ".join(f"w{i}" for i in range(30))
    texts = [passage + " tail", "head " * 3 + passage, passage + " " + " ".join(f"v{i}" for i in range(50))]
    frame = documents(spark, texts).withColumn("doc_id", F.lit(4).cast("long"))
    alone = repeated_passages.remove_repeated_passages(frame).collect()
    assert sorted(row.kept_text for row in alone) == sorted(texts)
    earlier = documents(spark, [passage])
    cleaned = repeated_passages.remove_repeated_passages(frame.union(earlier)).where("doc_id = 4").collect()
    assert sorted((row.n_words, row.n_removed) for row in cleaned) == [(31, 30), (33, 30), (80, 30)]


@pytest.mark.parametrize("job", [
    simhash.keep_one_per_group, source_mix.mixed_documents, language_mixture.keep_identified, personal_data.mask_documents,
])
def test_further_columns_may_have_any_name(spark, job):
    frame = documents(spark, ["a b c d e", "some other words", "third"])
    names = ["size", "taken", "_size", "n_words", "row", "found", "count", "fingerprint", "component_id", "a.b"]
    wide = frame.select("*", *(F.lit(name).alias(name) for name in names))
    result = job(wide)
    assert result.columns == wide.columns
    assert all(list(row)[-len(names):] == names for row in result.collect())


@pytest.mark.parametrize("job", [
    simhash.near_duplicate_groups, source_mix.mix_sources, source_mix.mixed_documents, line_quality.quality_rules,
    repeated_passages.remove_repeated_passages, simhash.keep_one_per_group,
    lambda frame: packing.pack_documents(frame, packing.default_vocabulary()),
])
def test_empty_tables_give_empty_results(spark, job):
    assert job(documents(spark, [])).count() == 0
