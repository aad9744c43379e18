"""Reports over all arrivals so far that read only the newest delivery.

Each delivery leaves a summary with a row per destination state: counts, a HyperLogLog sketch of its
admission numbers and a KLL sketch of its stay lengths. Summaries merge, so a report over any number
of deliveries reads a few kilobytes per state and delivery, and none of the records.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.functions.scalars import nan_to_null
from starforge.operators.lookup import CodeLists
from starforge.plans.stays import stay_days
from starforge.plans.warehouse import build_arrivals
from starforge.sources.files import folders_like

# Registers of the distinct count, as a power of two: a standard error of 0.8%.
DISTINCT_REGISTERS = 14
# Size of the stay-length sketch: ranks are off by about 0.3%, and exact up to this many stays.
QUANTILE_SIZE = 1000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def summarise(arrivals: DataFrame) -> DataFrame:
    """One row per state: records, sketch of admission numbers, stays and sketch of their lengths."""
    return arrivals.withColumn("days", stay_days()).groupBy(F.col("i94addr").alias("state")).agg(
        F.count(F.lit(1)).alias("arrivals"),
        # The sketch takes no doubles; hashes of different numbers are all but surely different.
        F.hll_sketch_agg(F.when(nan_to_null("admnum").isNotNull(), F.xxhash64("admnum")), DISTINCT_REGISTERS)
        .alias("admissions"),
        F.count("days").alias("stays"),
        F.kll_sketch_agg_bigint(F.col("days").cast("long"), QUANTILE_SIZE).alias("stay_lengths"),
    )


def store_summary(records: DataFrame, codes: CodeLists, path: str, delivery: str) -> bool:
    """Summarise a delivery of raw records under its date (yyyy-MM-dd); False if it is there already.

    A delivery is known by its date, so sent again it isn't even read. What a stopped load left is
    never read, and the delivery can be loaded again.
    """
    if delivery in complete_summaries(records.sparkSession, path):
        return False
    # One small file: a row per state.
    summary = summarise(build_arrivals(records, codes, ["state", "dates"])).coalesce(1)
    summary.write.parquet(f"{path}/{delivery}/{uuid.uuid4().hex[:12]}")
    return True


def complete_summaries(spark: SparkSession, path: str) -> dict[str, str]:
    """The folder of each stored delivery's summary, by the delivery's date."""
    folders = [done.rsplit("/", 1)[0] for done in folders_like(spark, f"{path}/*/*/_SUCCESS")]
    return {folder.rsplit("/", 2)[1]: folder for folder in sorted(folders)}


def totals_by_delivery(spark: SparkSession, path: str) -> DataFrame:
    """What was known of each state after each delivery, from the stored summaries.

    Returns ``(delivery, state, arrivals, est_admissions, stays, p50, p90, p99)``, a row per delivery
    and state seen until then. Deliveries count in the order of their dates, whenever they were stored.
    """
    folders = complete_summaries(spark, path)
    if not folders:
        raise FileNotFoundError(f"no summaries under {path}")
    date = F.element_at(F.split("_metadata.file_path", "/"), -3).cast("date")
    summaries = spark.read.parquet(*folders.values()).withColumn("delivery", date)
    by_date = Window.partitionBy("state").orderBy("delivery")
    so_far = by_date.rowsBetween(Window.unboundedPreceding, 0)
    totals = summaries.select(
        "state", "delivery", F.lead("delivery").over(by_date).alias("next"),
        F.sum("arrivals").over(so_far).alias("arrivals"),
        F.hll_sketch_estimate(F.hll_union_agg("admissions").over(so_far)).alias("est_admissions"),
        F.sum("stays").over(so_far).alias("stays"),
        F.kll_merge_agg_bigint("stay_lengths").over(so_far).alias("stay_lengths"),
    )
    quantiles = [
        F.when(F.col("stays") > 0, F.kll_sketch_get_quantile_bigint("stay_lengths", F.lit(q))).cast("int").alias(name)
        for name, q in QUANTILES.items()
    ]
    # A delivery without records of a state leaves the state's totals as they were.
    dates = F.array(*(F.lit(delivery).cast("date") for delivery in folders))
    valid = F.filter(dates, lambda d: (d >= F.col("delivery")) & (F.col("next").isNull() | (d < F.col("next"))))
    return totals.select(valid.alias("valid"), "state", "arrivals", "est_admissions", "stays", *quantiles).select(
        F.explode("valid").alias("delivery"), "state", "arrivals", "est_admissions", "stays", *QUANTILES
    )
