"""Validate raw arrival records, load the clean ones and quarantine the rest with reasons.

Rules, each applied independently:

- ``missing_arrival_date``: the arrival day number is NULL or NaN.
- ``unknown_port``: the port of entry is not a port-list code (exact match).
- ``unknown_country``: citizenship is present but is no whole number equal to a country code.
- ``departure_before_arrival``: both day numbers are present and departure is earlier.

Both outcomes are written by one job from one scan: rows go to
``outcome=clean`` or ``outcome=quarantine`` folders of the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starforge.config import run_folder
from starforge.functions.scalars import present
from starforge.operators.lookup import CodeLists
from starforge.plans.warehouse import COUNTRY_LIST, PORT_LIST, Warehouse
from starforge.schemas import ARRIVAL_RECORDS

QUARANTINE_REASONS = [
    "missing_arrival_date",
    "unknown_port",
    "unknown_country",
    "departure_before_arrival",
]


def with_reasons(raw: DataFrame, codes: CodeLists) -> DataFrame:
    """Raw records plus ``reasons``: the sorted, distinct rules each record fails (empty when clean)."""
    ports = codes.entries(PORT_LIST).select(F.col("code").alias("__port"))
    countries = codes.entries(COUNTRY_LIST).select(F.col("code").try_cast("double").alias("__cit")).distinct()
    df = raw.join(ports, F.col("i94port") == F.col("__port"), "left")
    df = df.join(countries, F.col("i94cit") == F.col("__cit"), "left")
    checks = [
        F.when(~present("arrdate"), F.lit("missing_arrival_date")),
        F.when(F.col("__port").isNull(), F.lit("unknown_port")),
        F.when(present("i94cit") & F.col("__cit").isNull(), F.lit("unknown_country")),
        F.when(present("arrdate") & present("depdate") & (F.col("depdate") < F.col("arrdate")),
               F.lit("departure_before_arrival")),
    ]
    reasons = F.array_sort(F.array_distinct(F.array_compact(F.array(*checks))))
    return df.select(*ARRIVAL_RECORDS.fieldNames(), reasons.alias("reasons"))


def split_load(spark: SparkSession, raw: DataFrame, codes: CodeLists, out: str) -> dict[str, int]:
    """Write clean and quarantined records under ``out`` in one pass; returns both row counts."""
    tagged = with_reasons(raw, codes).withColumn(
        "outcome", F.when(F.size("reasons") > 0, F.lit("quarantine")).otherwise(F.lit("clean"))
    )
    obs = Observation("arrival_load")
    tagged = tagged.observe(
        obs,
        F.count(F.when(F.col("outcome") == "clean", F.lit(1))).alias("clean"),
        F.count(F.when(F.col("outcome") == "quarantine", F.lit(1))).alias("quarantine"),
    )
    tagged.write.mode("overwrite").partitionBy("outcome").parquet(out)
    return {k: int(v) for k, v in obs.get.items()}


# Stored outcome tables: the 28 raw columns plus the reasons a record failed.
LOADED_SCHEMA = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ARRIVAL_RECORDS.fields) + (
    ", reasons ARRAY<STRING>"
)


def read_outcome(spark: SparkSession, out: str, outcome: str, rows: int) -> DataFrame:
    """Read one outcome folder back; an outcome with no rows has no folder and reads as empty."""
    if rows == 0:
        return spark.createDataFrame([], LOADED_SCHEMA)
    return spark.read.schema(LOADED_SCHEMA).parquet(f"{out.rstrip('/')}/outcome={outcome}")


def arrivals_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Load clean arrival records, quarantine failing ones; returns the quarantined keys and reasons."""
    w = Warehouse(spark, root)
    out = run_folder(spark, "arrival_load")
    counts = split_load(spark, w.raw.arrival_records, w.codes, out)
    return read_outcome(spark, out, "quarantine", counts["quarantine"]).select("cicid", "admnum", "reasons")
