"""Length-of-stay reports: completed stays per state, country, visa class and admission date.

A stay is an arrival record with both dates present and the departure not
before the arrival. Medians use Spark's exact ``percentile``, which keeps a count
per distinct value (stay lengths take a few hundred values), so a hot state costs
memory in its number of distinct lengths, not in its number of records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.functions.dates import text_to_date
from starforge.functions.scalars import present, truncate_to_int
from starforge.plans.warehouse import WAREHOUSE_WITH, Warehouse

# Relative accuracy parameter of the approximate percentile sketch: the rank
# error is at most 1 / APPROX_ACCURACY of the group size.
APPROX_ACCURACY = 10_000


def stay_days() -> Column:
    """Whole days from arrival to departure; NULL unless both are dated and in this order."""
    days = F.datediff("stdDepdate", "stdArrdate")
    return F.when(days >= 0, days)


def stays(arrivals: DataFrame) -> DataFrame:
    """Completed stays with ``stay_days``, the whole days from arrival to departure."""
    return arrivals.withColumn("stay_days", stay_days()).where("stay_days IS NOT NULL")


def _stay_stats(median: bool = True) -> list[Column]:
    out = [F.count(F.lit(1)).alias("stays"), F.avg("stay_days").alias("avg_stay_days")]
    if median:
        out.append(F.percentile(F.col("stay_days"), F.lit(0.5)).alias("median_stay_days"))
    return out


def stay_length_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Completed stays per destination state: count, mean, median and longest stay in days."""
    s = stays(Warehouse(spark, root).arrivals(["state", "dates"]))
    return s.groupBy(F.col("i94addr").alias("state")).agg(
        *_stay_stats(), F.max("stay_days").alias("max_stay_days")
    )


def visitors_present_by_state_day(spark: SparkSession, root: str) -> DataFrame:
    """Visitors staying in each destination state on each day, from arrival to departure day inclusive.

    Days are counted up to the latest arrival in any state; days without visitors have no row.
    Stays are first reduced to how a state's count changes on a day, so all further work is on
    one row per state and day of change.
    """
    a = Warehouse(spark, root).arrivals(["state", "dates"]).where(F.col("stdArrdate").isNotNull())
    stays_on = F.coalesce(F.col("stdDepdate") >= F.col("stdArrdate"), F.lit(False))
    arrival = F.struct(F.col("stdArrdate").alias("day"), stays_on.cast("int").alias("change"), F.lit(True).alias("arrives"))
    leaving = F.struct(
        F.when(stays_on, F.date_add("stdDepdate", 1)).alias("day"), F.lit(-1).alias("change"), F.lit(False).alias("arrives")
    )
    changes = (
        a.select(F.col("i94addr").alias("state"), F.explode(F.array(arrival, leaving)).alias("c"))
        .where(F.col("c.day").isNotNull())
        .groupBy("state", "c.day")
        .agg(F.sum("c.change").alias("change"), F.max("c.arrives").alias("arrives"))
    )
    in_state = Window.partitionBy("state").orderBy("day")
    last = F.max(F.when(F.col("arrives"), F.col("day"))).over(Window.partitionBy())
    until = F.least(F.coalesce(F.date_sub(F.lead("day").over(in_state), 1), F.col("last")), F.col("last"))
    return (
        changes.withColumn("last", last)
        .select("state", "day", "last", F.sum("change").over(in_state).alias("visitors"), until.alias("until"))
        .where((F.col("visitors") > 0) & (F.col("day") <= F.col("last")))
        .select("state", F.explode(F.sequence("day", "until")).alias("day"), "visitors")
    )


def stay_length_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Completed stays per citizenship country with its decoded name: count, mean and median."""
    s = stays(Warehouse(spark, root).arrivals(["country", "dates"]))
    return s.groupBy(F.col("i94cit").alias("country_code"), F.col("descI94cit").alias("country")).agg(
        *_stay_stats()
    )


# Stay-length bins: (label, lowest day, highest day or None), in display order.
STAY_BINS = [
    ("0", 0, 0), ("1-3", 1, 3), ("4-7", 4, 7), ("8-14", 8, 14),
    ("15-30", 15, 30), ("31-90", 31, 90), ("91-180", 91, 180), ("181+", 181, None),
]


def stay_bin(days: Column) -> tuple[Column, Column]:
    label = order = None
    for i, (name, lo, hi) in enumerate(STAY_BINS, start=1):
        cond = days >= lo if hi is None else days.between(lo, hi)
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
        order = F.when(cond, F.lit(i)) if order is None else order.when(cond, F.lit(i))
    return label, order


def stay_length_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Stays per visa category in fixed day bins (0, 1-3, 4-7, 8-14, 15-30, 31-90, 91-180, 181+)."""
    raw = Warehouse(spark, root).raw.arrival_records
    days = F.floor("depdate") - F.floor("arrdate")
    s = raw.where(present("arrdate") & present("depdate") & (days >= 0)).withColumn("__d", days)
    label, order = stay_bin(F.col("__d"))
    return s.groupBy(truncate_to_int("i94visa").alias("visa"), label.alias("bin"), order.alias("bin_order")).agg(
        F.count(F.lit(1)).alias("stays")
    ).select("visa", "bin", "bin_order", "stays")


def stays_past_admit_until(spark: SparkSession, root: str) -> DataFrame:
    """Per state and class of admission, travellers who left after their admitted-until date."""
    a = Warehouse(spark, root).arrivals(["state", "dates"])
    until = text_to_date("dtaddto", "MMddyyyy")
    checked = a.withColumn("__until", until).where(
        F.col("stdDepdate").isNotNull() & F.col("__until").isNotNull()
    )
    return checked.groupBy(F.col("i94addr").alias("state"), "visatype").agg(
        F.count(F.lit(1)).alias("checked"),
        F.count(F.when(F.col("stdDepdate") > F.col("__until"), F.lit(1))).alias("late_departures"),
    )


def approx_stay_quantiles_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile stays per state from a mergeable quantile sketch.

    ``percentile_approx`` keeps a bounded-size summary per group and merges the
    partial summaries after the shuffle, so memory does not grow with the group.
    """
    s = stays(Warehouse(spark, root).arrivals(["state", "dates"]))
    q = F.percentile_approx("stay_days", [0.5, 0.9, 0.99], APPROX_ACCURACY)
    out = s.groupBy(F.col("i94addr").alias("state")).agg(F.count(F.lit(1)).alias("stays"), q.alias("q"))
    return out.select(
        "state", "stays",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


# DuckDB statements of the reports above, used by the tests as independent definitions.
_STAYS = WAREHOUSE_WITH + """,
st AS (SELECT *, CAST(stdDepdate - stdArrdate AS INTEGER) AS stay_days FROM arrivals
       WHERE stdArrdate IS NOT NULL AND stdDepdate IS NOT NULL AND stdDepdate >= stdArrdate)
"""

STAY_LENGTH_BY_STATE_SQL = _STAYS + """
SELECT i94addr AS state, count(*) AS stays, avg(stay_days) AS avg_stay_days,
       quantile_cont(stay_days, 0.5) AS median_stay_days, max(stay_days) AS max_stay_days
FROM st GROUP BY ALL"""

STAY_LENGTH_BY_COUNTRY_SQL = _STAYS + """
SELECT i94cit AS country_code, descI94cit AS country, count(*) AS stays, avg(stay_days) AS avg_stay_days,
       quantile_cont(stay_days, 0.5) AS median_stay_days
FROM st GROUP BY ALL"""

STAY_LENGTH_HISTOGRAM_SQL = """
WITH s AS (
  SELECT TRY_CAST(trunc(i94visa) AS INTEGER) AS visa, floor(depdate) - floor(arrdate) AS d
  FROM arrival_records
  WHERE arrdate IS NOT NULL AND NOT isnan(arrdate) AND depdate IS NOT NULL AND NOT isnan(depdate)
    AND floor(depdate) - floor(arrdate) >= 0
), b AS (
  SELECT visa,
    CASE WHEN d = 0 THEN '0' WHEN d <= 3 THEN '1-3' WHEN d <= 7 THEN '4-7' WHEN d <= 14 THEN '8-14'
         WHEN d <= 30 THEN '15-30' WHEN d <= 90 THEN '31-90' WHEN d <= 180 THEN '91-180' ELSE '181+' END AS bin,
    CAST(CASE WHEN d = 0 THEN 1 WHEN d <= 3 THEN 2 WHEN d <= 7 THEN 3 WHEN d <= 14 THEN 4
         WHEN d <= 30 THEN 5 WHEN d <= 90 THEN 6 WHEN d <= 180 THEN 7 ELSE 8 END AS INTEGER) AS bin_order
  FROM s
)
SELECT visa, bin, bin_order, count(*) AS stays FROM b GROUP BY ALL"""

STAYS_PAST_ADMIT_UNTIL_SQL = WAREHOUSE_WITH + """,
c AS (SELECT i94addr AS state, visatype, stdDepdate, try_strptime(dtaddto, '%m%d%Y')::DATE AS until FROM arrivals)
SELECT state, visatype, count(*) AS checked, count(*) FILTER (WHERE stdDepdate > until) AS late_departures
FROM c WHERE stdDepdate IS NOT NULL AND until IS NOT NULL GROUP BY ALL"""
