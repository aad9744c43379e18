"""Profiles of the raw arrival records for assessment before loading.

Each profile is one aggregate pass over the table (every statistic of every
column computed together), turned into one row per column afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.functions.scalars import nan_to_null, present
from starforge.plans.warehouse import Warehouse


def describe_frame(df: DataFrame) -> DataFrame:
    """Count, mean, sample standard deviation, minimum and maximum of every double column.

    NULL and NaN are both missing. The standard deviation is NULL below two
    values; mean, minimum and maximum are NULL without values.
    """
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    aggs = []
    for c in cols:
        v = nan_to_null(F.col(c).cast("double"))
        aggs += [
            F.count(v).alias(f"{c}__count"), F.avg(v).alias(f"{c}__mean"), F.stddev_samp(v).alias(f"{c}__sd"),
            F.min(v).alias(f"{c}__min"), F.max(v).alias(f"{c}__max"),
        ]
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"), F.col(f"{c}__count").alias("count"), F.col(f"{c}__mean").alias("mean"),
            F.when(F.col(f"{c}__count") >= 2, F.col(f"{c}__sd")).alias("stddev"),
            F.col(f"{c}__min").alias("min"), F.col(f"{c}__max").alias("max"),
        )
        for c in cols
    ])
    return wide.select(F.inline(rows))


def describe_columns(spark: SparkSession, root: str) -> DataFrame:
    """Summary statistics for every numeric column of the raw arrival records."""
    return describe_frame(Warehouse(spark, root).raw.arrival_records)


def null_profile_frame(df: DataFrame) -> DataFrame:
    """Position, name, type and non-missing / missing counts of every column (NaN is missing)."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, f in enumerate(fields):
        c = F.col(f.name)
        ok = present(c) if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else c.isNotNull()
        aggs.append(F.count(F.when(ok, F.lit(1))).alias(f"__n{i}"))
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"), F.col(f"__n{i}").alias("non_missing"),
            (F.col("__rows") - F.col(f"__n{i}")).alias("missing"),
        )
        for i, f in enumerate(fields)
    ])
    return wide.select(F.inline(rows))


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per-column type and non-missing count of the raw arrival records."""
    return null_profile_frame(Warehouse(spark, root).raw.arrival_records)


def preview(df: DataFrame, n: int = 5, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows in a total order (NULLs first, NaN last), numbered by ``rank``.

    ``orderBy(...).limit(n)`` runs as a per-task top-n followed by a merge of
    ``n`` rows per task, so no task ever sorts the whole table; the numbering
    runs on the ``n`` rows that remain.
    """
    cols = order_by or df.columns
    keys = [F.col(c).asc_nulls_first() for c in cols]
    top = df.orderBy(*keys).limit(n)
    rank = F.row_number().over(Window.orderBy(*keys))
    return top.select(rank.cast("int").alias("rank"), *df.columns)


def preview_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """A repeatable five-row preview of the raw arrival records, ordered by record number first."""
    raw = Warehouse(spark, root).raw.arrival_records
    return preview(raw, 5, raw.columns)


# DuckDB statements of the profiles above, used by the tests as independent definitions.
_DOUBLE_COLUMNS = ["cicid", "i94yr", "i94mon", "i94cit", "i94res", "arrdate", "i94mode", "depdate", "i94bir",
                   "i94visa", "count", "biryear", "admnum"]

DESCRIBE_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(v) AS count, avg(v) AS mean,
       CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS stddev, min(v) AS min, max(v) AS max
FROM (SELECT CASE WHEN isnan("{c}") THEN NULL ELSE "{c}" END AS v FROM arrival_records)"""
    for c in _DOUBLE_COLUMNS
)

_ARRIVAL_COLUMNS = [
    "cicid", "i94yr", "i94mon", "i94cit", "i94res", "i94port", "arrdate", "i94mode", "i94addr", "depdate",
    "i94bir", "i94visa", "count", "dtadfile", "visapost", "occup", "entdepa", "entdepd", "entdepu", "matflag",
    "biryear", "dtaddto", "gender", "insnum", "airline", "admnum", "fltno", "visatype",
]

PREVIEW_ARRIVALS_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY "
    + ", ".join(f'"{c}" ASC NULLS FIRST' for c in _ARRIVAL_COLUMNS)
    + ") AS INTEGER) AS rank, * FROM arrival_records QUALIFY rank <= 5"
)
