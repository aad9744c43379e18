"""Groups of alike documents against a comparison of all pairs."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from starforge.llm import minhash
from tests.llm.test_documents import groups, words_of
from tests.llm.texts import documents, odd_texts


def shingles(text):
    words = [w.translate({c: c + 32 for c in range(65, 91)}) for w in words_of(text)]
    return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def edited_copies(seed, count):
    """Copies of two texts, each with some words changed, so that many pairs are near the limit."""
    rng = random.Random(seed)
    texts = []
    for i in range(count):
        words = [f"w{i % 2}x{k}" for k in range(rng.choice([7, 90, 90]))]
        for _ in range(rng.randrange(5)):
            words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
        texts.append(" ".join(words))
    return texts


def test_groups(spark):
    texts = odd_texts(count=50) + edited_copies(1, 150)
    sets = list(map(shingles, texts))
    linked = [
        (i, k) for i, k in combinations(range(len(texts)), 2)
        if sets[i] and 100 * len(sets[i] & sets[k]) >= 85 * len(sets[i] | sets[k])
    ]
    rows = minhash.near_duplicate_groups(documents(spark, texts)).collect()
    assert {row.doc_id: (row.n_shingles, row.component_id) for row in rows} == {
        i: (len(sets[i]), component) for i, component in groups(linked, range(len(texts))).items()
    }
    assert len(rows) == len(texts)


def test_large_buckets_are_compared_in_blocks(spark, monkeypatch):
    texts = edited_copies(2, 60)
    whole = minhash.near_duplicate_groups(documents(spark, texts)).collect()
    monkeypatch.setattr(minhash, "_GROUP_MEMBERS", 8)
    assert sorted(minhash.near_duplicate_groups(documents(spark, texts)).collect()) == sorted(whole)


def test_registers_estimate_resemblance():
    rng = np.random.default_rng(2)
    for size, common in ((5, 5), (40, 36), (3000, 2700), (3000, 900)):
        errors = []
        for _ in range(30):
            values = np.unique(rng.integers(0, 2**64, 2 * size - common, np.uint64))
            both = rng.permutation(values)
            a, b = (minhash.registers(np.sort(part)) for part in (both[:size], both[size - common :]))
            errors.append(minhash.estimated_resemblance((a == b).sum()) - common / (2 * size - common))
        assert abs(np.mean(errors)) < 0.03 and np.max(np.abs(errors)) < 0.25
    empty = next(minhash.shingle_sets(pa.array([None], pa.string())))
    assert len(empty) == 0 and not minhash.registers(empty).any()


def test_ids_may_repeat_or_be_missing(spark):
    frame = documents(spark, ["a b c d", "a b c d", None, "e"])
    rows = minhash.near_duplicate_groups(frame.union(frame.where("doc_id = 0")).withColumn(
        "doc_id", F.when(F.col("doc_id") != 3, F.col("doc_id")))).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0, r.component_id) for r in rows if r.doc_id != 2) == [
        (False, 0, 0), (False, 0, 0), (False, 1, 0), (True, 0, None)
    ]
    assert minhash.near_duplicate_groups(frame.limit(0)).count() == 0
