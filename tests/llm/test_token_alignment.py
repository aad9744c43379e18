"""Token alignment against a search for common ends, one text at a time."""

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from starforge.llm import packing, token_alignment
from tests.llm.texts import documents, odd_texts


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, packing.VOCABULARY), os.path.join(folder, token_alignment.PIECE_MODEL)


def piece_bytes(piece):
    if re.fullmatch("<0x[0-9A-F]{2}>", piece):
        return bytes([int(piece[3:5], 16)])
    return piece.replace("▁", " ").encode()


def expected(texts, files):
    tokenizer, model = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    tokenizer.encode_special_tokens = True
    bytes_of = {i: token for token, i in packing.read_vocabulary(files[0])[0].items()}
    groups, counts = [], Counter()
    for text in texts:
        source = " " + (text or "")
        sides = []
        for ids, spell in (
            (tokenizer.encode(source, add_special_tokens=False).ids, bytes_of.get),
            (model.encode(source[1:]), lambda i: piece_bytes(model.id_to_piece(i))),
        ):
            parts = [spell(i) for i in ids]
            sides.append((b"".join(parts), list(zip(np.cumsum(list(map(len, parts))).tolist(), ids))))
        if not text or any(joined != source.encode() for joined, _ in sides):
            groups.append([])
            continue
        (_, a), (_, b) = sides
        found, start = [], 0
        for end in sorted({end for end, _ in a} & {end for end, _ in b}):
            found.append(tuple([i for at, i in side if start < at <= end] for side in (a, b)))
            start = end
        groups.append(found)
        counts.update((x[-1], y[-1]) for x, y in found)
    best = Counter()
    for (_, y), n in counts.items():
        best[y] = max(best[y], n)
    rows = []
    for found in groups:
        links = [(x[-1], y[-1]) for x, y in found]
        written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in found)
        rows.append((
            sum(len(x) for x, _ in found), sum(len(y) for _, y in found), len(found), len(links),
            sum(counts[link] == best[link[1]] for link in links), sum(counts[link] for link in links),
            hashlib.sha256(written.encode()).hexdigest() if found else "",
        ))
    return rows


def test_summary_of_odd_texts(spark, files):
    texts = odd_texts(count=50) + [
        "a▁b", "x <s> </s> <0x41> <|endoftext|> y", "nul\0 x", "  two  \n\n tabs\t\t x ", "🙂 ok  ", "�", "▁", "long" * 3000,
    ]
    aligned = token_alignment.align_tokens(documents(spark, texts), *files)
    rows = token_alignment.summarise_alignment(aligned).orderBy("doc_id").collect()
    assert [tuple(row)[1:] for row in rows] == expected(texts, files)


def test_repeated_rows_and_empty_tables(spark, files):
    frame = documents(spark, ["same text", "same text"]).drop("lang")
    twice = token_alignment.summarise_alignment(token_alignment.align_tokens(frame.union(frame), *files)).collect()
    assert len(twice) == 4 and len({row.count_sum for row in twice}) == 1
    assert token_alignment.summarise_alignment(token_alignment.align_tokens(frame.limit(0), *files)).count() == 0


def test_groups_end_where_both_sides_do():
    a, b = token_alignment.token_groups(np.array([1, 4, 5, 9]), np.array([3, 4, 7, 8, 9]))
    assert a.tolist() == [0, 0, 1, 1] and b.tolist() == [0, 0, 1, 1, 1]


def test_rows_reach_python_in_small_batches(spark, files, monkeypatch):
    before = spark.conf.get(token_alignment.BATCH_SETTING)
    store, largest = token_alignment.stored, []

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["size"])

    def measured(frame, name):
        texts = spark.range(4000).selectExpr("repeat('made-up ', 1000) AS text").coalesce(1)
        largest.append(max(row.size for row in texts.mapInArrow(sizes, "size long").collect()))
        return store(frame, name)

    monkeypatch.setattr(token_alignment, "stored", measured)
    token_alignment.summarise_alignment(token_alignment.align_tokens(documents(spark, ["one two"]), *files)).collect()
    assert len(largest) == 2 and max(largest) < 8 << 20
    assert spark.conf.get(token_alignment.BATCH_SETTING) == before
