"""Matching of misspelled names against the edit distance of all pairs."""

import random

from starforge.operators.matching import closest_names


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for k, y in enumerate(b, 1):
            last, row[k] = row[k], min(row[k] + 1, row[k - 1] + 1, last + (x != y))
    return row[-1]


def test_closest_names(spark):
    rng = random.Random(5)
    names = ["", "a", "ab", "aaaa", "aaaaaa", "élan", "日本", "san jose", "san josé", "st. paul"]
    names += ["".join(rng.choices("abn é", k=rng.randint(1, 9))) for _ in range(150)]
    wanted = [(rng.choice("XYZ"), name) for name in names] + [(None, "a"), ("X", None), ("X", "a"), ("X", "a")]
    known = [(rng.choice("XYW"), name) for name in rng.sample(names, 90)] + [(None, "a"), ("X", None)]
    found = closest_names(*(spark.createDataFrame(side, "state STRING, name STRING") for side in (wanted, known)), "state", "name")
    expected = set()
    for state, name in {row for row in wanted if None not in row}:
        pairs = [(edits(name, other), other) for where, other in set(known) if where == state and other is not None]
        least = min(pairs, default=(9,))[0]
        expected |= {(state, name, other, n) for n, other in pairs if n == least <= 2}
    rows = [tuple(row) for row in found.collect()]
    assert set(rows) == expected and len(rows) == len(expected) > 100
