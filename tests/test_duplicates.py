"""Whole-row repeats are counted without shuffling whole rows."""

import re

from starforge.plans import checks
from tests.fixtures import write_raw_tables


def test_row_identities_differ_exactly_where_rows_do(spark):
    nan = float("nan")
    rows = [("a", None, 1.0), (None, "a", 1.0), ("a", "", 1.0), ("", "a", 1.0), ("ab", "c", 1.0), ("a", "bc", 1.0),
            ("a", None, nan), ("a", None, None), (None, None, None), ("a", None, 0.0)]
    frame = spark.createDataFrame(rows * 2 + [("a", None, -0.0)], "x STRING, y STRING, z DOUBLE")
    assert checks.row_identities(frame).distinct().count() == frame.distinct().count() == len(rows)


def test_only_identities_are_shuffled(spark, tmp_path):
    plan = checks.duplicate_record_report(spark, write_raw_tables(spark, str(tmp_path)))._jdf.queryExecution().executedPlan().toString()
    shuffled = re.findall(r"Exchange hashpartitioning\(([^)]*)", plan)
    assert len(shuffled) == 4 and all(re.fullmatch(r"one#\d+L, other#\d+L, \d+", columns) for columns in shuffled)
