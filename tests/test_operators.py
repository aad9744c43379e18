"""Generic operators on small made-up rows, odd values included (NULL, NaN, repeats)."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from starforge.functions import (
    calendar_parts,
    composite_key,
    date_from_parts,
    epoch_days_to_date,
    hemisphere_label,
    number_to_text,
    round_half_even,
    split_coordinates,
    suffix,
    truncate_to_int,
)
from starforge.operators.clean import (
    backfill_columns,
    bucket_unknown,
    cast_to_int,
    dedupe_rows,
    drop_incomplete,
    fill_from_column,
    incomplete_rows,
    split_table,
)
from starforge.operators.impute import impute_mean, impute_ratio
from starforge.operators.lookup import decode, encode_label, invert_codes
from starforge.operators.quality import orphan_keys, uncovered_keys
from starforge.operators.sets import merge_distinct, new_rows, stack_columns
from starforge.sources.files import literal_table, row_count_audit, sql_over_views


def col(df, name):
    return [r[name] for r in df.collect()]


def test_truncating_casts(spark):
    df = spark.createDataFrame([(2.9,), (-2.9,), (None,), (float("nan"),), (1e20,)], "x DOUBLE")
    assert col(df.select(truncate_to_int("x").alias("x")), "x") == [2, -2, None, None, None]
    assert col(cast_to_int(df, ["x"]), "x") == [2, -2, None, None, None]


def test_epoch_days_and_calendar(spark):
    df = spark.createDataFrame([(20545.0,), (20545.9,), (None,), (float("nan"),)], "d DOUBLE")
    dates = col(df.select(epoch_days_to_date("d").alias("d")), "d")
    assert dates == [dt.date(2016, 4, 1), dt.date(2016, 4, 1), None, None]
    parts = df.select(*[e.alias(n) for n, e in calendar_parts(epoch_days_to_date("d")).items()]).first()
    assert tuple(parts) == (1, 13, 4, 2016, 6)


def test_date_from_parts_rejects_impossible_days(spark):
    df = spark.createDataFrame([(2016, 2, 30), (2016, 2, 29), (2015, 1, 0)], "y INT, m INT, d INT")
    assert col(df.select(date_from_parts("y", "m", "d").alias("x")), "x") == [None, dt.date(2016, 2, 29), None]


def test_rounding_and_labels(spark):
    df = spark.createDataFrame([(0.125,), (1.015,), (-96.851,), (0.0,), (None,)], "x DOUBLE")
    rounded = col(df.select(round_half_even("x").alias("x")), "x")
    assert rounded[:4] == [0.12, 1.01, -96.85, 0.0] and rounded[4] is None
    labels = col(df.select(hemisphere_label(round_half_even("x"), "N", "S").alias("x")), "x")
    assert labels == ["0.12N", "1.01N", "96.85S", "0.0S", None]
    assert col(df.select(number_to_text(F.lit(487)).alias("x")), "x")[0] == "487.0"


def test_coordinates_split_longitude_first(spark):
    df = spark.createDataFrame([("-81.5, 28.125",), ("12",), ("a, b",), (None,)], "c STRING")
    lon, lat = split_coordinates("c")
    got = [tuple(r) for r in df.select(lon, lat).collect()]
    assert got == [(-81.5, 28.125), (12.0, None), (None, None), (None, None)]


def test_keys_and_suffix(spark):
    df = spark.createDataFrame([("Alder", "TX"), ("Birch", None), ("K", "AB")], "c STRING, s STRING")
    assert col(df.select(composite_key("c", "s").alias("k")), "k") == ["Alder_TX", None, "K_AB"]
    assert col(df.select(suffix("c", 3).alias("k")), "k") == ["der", "rch", "K"]


def test_lookups_keep_row_count(spark):
    # Made-up code list with a repeated label and a leading-zero code.
    codes = spark.createDataFrame([("1", "AIR"), ("2", "SEA"), ("01", "AIR"), ("9", "Not reported")],
                                  "code STRING, label STRING")
    df = spark.createDataFrame([(1.0,), (1.0,), (None,), (float("nan"),), (7.0,)], "m DOUBLE")
    out = decode(df, "m", codes, "mode", default="Not reported", code_type="double")
    assert out.count() == 5
    assert sorted(col(out, "mode")) == ["AIR", "AIR", "Not reported", "Not reported", "Not reported"]
    names = spark.createDataFrame([("AIR",), ("air",), (None,)], "n STRING")
    got = col(encode_label(names, "n", invert_codes(codes), "code"), "code")
    assert got == ["01", None, None]
    got = col(encode_label(names, "n", invert_codes(codes), "code", aliases={"air": "AIR"}), "code")
    assert got == ["01", "01", None]


def test_bucket_and_backfill(spark):
    df = spark.createDataFrame([("TX", "TEXAS", None), ("zz", "All Other Codes", "B")], "c STRING, l STRING, t STRING")
    assert col(bucket_unknown(df, "c", "l", "All Other Codes", "99"), "c") == ["TX", "99"]
    assert col(backfill_columns(df, "c", ["t"]), "t") == ["TX", "B"]
    assert col(backfill_columns(df, "c", ["t"], overwrite=True), "t") == ["TX", "zz"]
    assert col(fill_from_column(df, "t", "l"), "t") == ["(TEXAS)", "B"]


def test_missing_values_and_repeats(spark):
    df = spark.createDataFrame([(1.0, "a"), (float("nan"), "b"), (None, "c"), (1.0, "a"), (2.0, None)],
                               "x DOUBLE, s STRING")
    assert drop_incomplete(df).count() == 2
    assert incomplete_rows(df).count() == 3
    assert dedupe_rows(df).count() == 4
    nan_twice = spark.createDataFrame([(float("nan"),), (float("nan"),)], "x DOUBLE")
    assert dedupe_rows(nan_twice).count() == 1


def test_imputation_from_means(spark):
    df = spark.createDataFrame([(1000, 50, 2.0), (1000, 50, 2.0), (2000, 110, 3.5), (800, None, None)],
                               "total BIGINT, vet BIGINT, hh DOUBLE")
    hh = col(impute_mean(df, ["hh"]), "hh")
    assert hh[3] == pytest.approx(2.5) and hh[:3] == [2.0, 2.0, 3.5]
    vet = col(impute_ratio(df, ["vet"], "total"), "vet")
    assert vet == [50, 50, 110, math.trunc(800 * 70 / 1200)]


def test_split_table_and_sets(spark):
    df = spark.createDataFrame([("A", 1, "x", 5), ("A", 1, "y", 6), ("A", 1, "x", 5)],
                               "k STRING, v INT, d STRING, n INT")
    parent, detail = split_table(df, "k", ["d", "n"])
    assert parent.count() == 1 and detail.count() == 2
    both = spark.createDataFrame([(1, 2), (3, None)], "a INT, b INT")
    assert sorted(col(stack_columns(both, ["a", "b"], "v"), "v"), key=repr) == [1, 2, 3, None]
    old = spark.createDataFrame([(1,), (2,)], "k INT")
    new = spark.createDataFrame([(2,), (3,), (3,)], "k INT")
    assert sorted(col(merge_distinct(old, new), "k")) == [1, 2, 3]
    assert col(new_rows(new, old, ["k"]), "k") == [3]


def test_orphans_ignore_nulls(spark):
    fact = spark.createDataFrame([("a",), ("b",), (None,), ("b",)], "k STRING")
    dim = spark.createDataFrame([("a",), (None,)], "k STRING")
    assert col(orphan_keys(fact, "k", dim, "k"), "key") == ["b"]
    assert col(uncovered_keys(dim, "k", fact, "k"), "key") == []


def test_sinks_and_sql(spark, tmp_path):
    t = literal_table(spark, [(1, "a"), (2, "b")], "n INT, s STRING")
    written = row_count_audit(t, lambda d: d.write.mode("overwrite").parquet(str(tmp_path / "t")))
    assert written == 2 and spark.read.parquet(str(tmp_path / "t")).count() == 2
    out = sql_over_views(spark, "SELECT sum(n) AS total FROM {t} WHERE s <> 'z'", t=t)
    assert out.first().total == 3


def test_code_lists_from_stored_lines(spark, tmp_path):
    from starforge.schemas import LABEL_LINES
    from starforge.sources.labels import read_code_lists
    from tests.fixtures import label_rows

    path = str(tmp_path / "label_lines.parquet")
    spark.createDataFrame(label_rows(), LABEL_LINES).write.parquet(path)
    assert read_code_lists(spark, path).count() == 13
