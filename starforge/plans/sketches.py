"""Approximate reports: distinct counts and heavy hitters with stated error bounds.

Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``), whose
per-group state is a fixed-size register array merged after the shuffle, so a
hot state or port costs no more memory than a cold one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.scalars import nan_to_null
from starforge.plans.warehouse import Warehouse

# Relative standard deviation asked of HyperLogLog++; the reports promise 5%,
# which this meets at five standard deviations.
DISTINCT_RSD = 0.01

# Share of all arrivals above which a port is a heavy hitter.
HEAVY_HITTER_SHARE = 0.02


def approx_distinct_admissions_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct admission numbers per destination state."""
    a = Warehouse(spark, root).arrivals(["state"])
    return a.groupBy(F.col("i94addr").alias("state")).agg(
        F.approx_count_distinct(nan_to_null("admnum"), DISTINCT_RSD).alias("est_admissions")
    )


def approx_distinct_countries_by_port(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct citizenship countries seen at each port of entry."""
    raw = Warehouse(spark, root).raw.arrival_records
    return raw.where(F.col("i94port").isNotNull()).groupBy("i94port").agg(
        F.approx_count_distinct(nan_to_null("i94cit"), DISTINCT_RSD).alias("est_countries")
    )


def approx_top_ports(spark: SparkSession, root: str, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Ports of entry carrying at least ``share`` of all arrivals, with their counts.

    Port counts are combined on the map side, so each task ships one row per
    port it saw; the ports number in the hundreds whatever the record count,
    which makes the exact count as cheap as a sketch and its error zero.
    """
    raw = Warehouse(spark, root).raw.arrival_records.where(F.col("i94port").isNotNull())
    counts = raw.groupBy("i94port").agg(F.count(F.lit(1)).alias("est_arrivals"))
    total = counts.agg(F.sum("est_arrivals").alias("__n"))
    return counts.crossJoin(F.broadcast(total)).where(
        F.col("est_arrivals") >= F.lit(share) * F.col("__n")
    ).select("i94port", "est_arrivals")
