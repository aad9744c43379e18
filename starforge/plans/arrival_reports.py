"""Reports over the arrivals fact: counts by state, time, port, country, mode and visa.

Every report aggregates the fact before joining anything else, so the only
shuffles carry partial aggregates (one row per group per task), and a hot state
or port is collapsed on the map side before it moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.functions.dates import calendar_parts, epoch_days_to_date, text_to_date
from starforge.functions.scalars import truncate_to_int
from starforge.operators.lookup import bounded_broadcast
from starforge.plans.checks import LATE_AFTER_DAYS
from starforge.plans.warehouse import PORT_LIST, STATE_LIST, STATE_OTHER_CODE, WAREHOUSE_WITH, Warehouse, build_arrivals

# Labels of the three visa categories, by i94visa code.
VISA_LABELS = {1: "Business", 2: "Pleasure", 3: "Student"}


def visa_label(c="i94visa"):
    expr = None
    for code, label in VISA_LABELS.items():
        cond = F.col(c) == F.lit(float(code))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def state_month_counts(arrivals: DataFrame) -> DataFrame:
    """Arrivals per bucketed state and calendar month of the arrival date."""
    return (
        arrivals.groupBy(
            F.col("i94addr").alias("state"),
            F.year("stdArrdate").alias("year"),
            F.month("stdArrdate").alias("month"),
        )
        .agg(F.count(F.lit(1)).alias("arrivals"))
    )


def arrivals_by_state_month(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per destination state and arrival month; invalid or missing states count under 99."""
    return state_month_counts(Warehouse(spark, root).arrivals(["state", "dates"]))


def arrivals_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per state and month with that state's mean temperature, city population and airports.

    Each input is first aggregated to the state (and month) grain, so joining
    never multiplies arrivals; the joins are between small aggregates.
    """
    w = Warehouse(spark, root)
    arrivals = (
        w.arrivals(["state"])
        .groupBy(F.col("i94addr").alias("state"), F.col("i94yr").alias("year"), F.col("i94mon").alias("month"))
        .agg(F.count(F.lit(1)).alias("arrivals"))
    )
    temps = w.temperatures().groupBy(
        F.col("stateCode").alias("t_state"), F.col("Year").alias("t_year"), F.col("Month").alias("t_month")
    ).agg(F.avg("AvgTemperature").alias("avg_temperature"))
    cities = w.cities().groupBy(F.col("state_code").alias("c_state")).agg(
        F.sum("total_population").alias("city_population")
    )
    airports = w.airports().groupBy(F.col("state_code").alias("a_state")).agg(F.count(F.lit(1)).alias("airports"))
    out = (
        arrivals.join(
            temps,
            (F.col("state") == F.col("t_state")) & (F.col("year") == F.col("t_year"))
            & (F.col("month") == F.col("t_month")),
            "left",
        )
        .join(cities, F.col("state") == F.col("c_state"), "left")
        .join(airports, F.col("state") == F.col("a_state"), "left")
    )
    return out.select("state", "year", "month", "arrivals", "avg_temperature",
                      F.col("city_population").cast("bigint").alias("city_population"), "airports")


def daily_state_counts(arrivals: DataFrame) -> DataFrame:
    return (
        arrivals.where(F.col("stdArrdate").isNotNull())
        .groupBy(F.col("i94addr").alias("state"), F.col("stdArrdate").alias("arrival_date"))
        .agg(F.count(F.lit(1)).alias("arrivals"))
    )


def daily_arrivals_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per destination state and arrival day."""
    return daily_state_counts(Warehouse(spark, root).arrivals(["state", "dates"]))


def arrivals_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Monthly arrivals per citizenship country and per residence country, with country names.

    Both roles come from one scan: each record yields one row per role, and a
    single aggregate counts them.
    """
    a = Warehouse(spark, root).arrivals(["country"])
    roles = F.array(
        F.struct(F.lit("citizenship").alias("role"), F.col("i94cit").alias("country_code"),
                 F.col("descI94cit").alias("country")),
        F.struct(F.lit("residence").alias("role"), F.col("i94res").alias("country_code"),
                 F.col("descI94res").alias("country")),
    )
    exploded = a.select(F.inline(roles), F.col("i94yr").alias("year"), F.col("i94mon").alias("month"))
    return exploded.groupBy("role", "country_code", "country", "year", "month").agg(
        F.count(F.lit(1)).alias("arrivals")
    )


def arrivals_by_port_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly arrivals per port of entry with the port's decoded (padded) name."""
    a = Warehouse(spark, root).arrivals(["port"])
    return a.groupBy(
        "i94port", F.col("newI94port").alias("port_name"), F.col("i94yr").alias("year"),
        F.col("i94mon").alias("month"),
    ).agg(F.count(F.lit(1)).alias("arrivals")).select("i94port", "port_name", "year", "month", "arrivals")


def top_ports_by_month(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """The ``top`` busiest ports of entry per arrival month; ties go to the smaller port code.

    Ranking runs over per-(month, port) counts, so each month's window holds one
    row per port, however many records the port carries.
    """
    raw = Warehouse(spark, root).raw.arrival_records
    counts = (
        raw.where(F.col("i94port").isNotNull())
        .groupBy(truncate_to_int("i94yr").alias("year"), truncate_to_int("i94mon").alias("month"), "i94port")
        .agg(F.count(F.lit(1)).alias("arrivals"))
    )
    w = Window.partitionBy("year", "month").orderBy(F.desc("arrivals"), F.asc("i94port"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select("year", "month", "rank", "i94port", "arrivals")


def arrivals_by_mode_visa(spark: SparkSession, root: str) -> DataFrame:
    """Monthly arrivals by decoded travel mode and visa category."""
    a = Warehouse(spark, root).arrivals(["mode"])
    return a.groupBy(
        F.col("descrI94mode").alias("mode"), visa_label().alias("visa"), F.col("i94yr").alias("year"),
        F.col("i94mon").alias("month"),
    ).agg(F.count(F.lit(1)).alias("arrivals"))


def visatype_share_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per state and class of admission, with its share of the state's arrivals."""
    a = Warehouse(spark, root).arrivals(["state"])
    counts = a.groupBy(F.col("i94addr").alias("state"), "visatype").agg(F.count(F.lit(1)).alias("arrivals"))
    total = F.sum("arrivals").over(Window.partitionBy("state"))
    return counts.withColumn("share", F.col("arrivals") / total)


def arrivals_cube(spark: SparkSession, root: str) -> DataFrame:
    """Arrival counts over every subset of (state, mode, visa), with subtotals and the grand total."""
    a = Warehouse(spark, root).arrivals(["state", "mode"])
    dims = a.select(
        F.col("i94addr").alias("state"), F.col("descrI94mode").alias("mode"),
        truncate_to_int("i94visa").alias("visa"),
    )
    return dims.cube("state", "mode", "visa").agg(
        F.grouping_id().cast("int").alias("grouping_id"), F.count(F.lit(1)).alias("arrivals")
    ).select("state", "mode", "visa", "grouping_id", "arrivals")


def visa_mix_by_state(spark: SparkSession, root: str) -> DataFrame:
    """One row per state with business, pleasure, student and other arrivals side by side."""
    a = Warehouse(spark, root).arrivals(["state"])

    def n(cond):
        return F.count(F.when(cond, F.lit(1)))

    v = F.col("i94visa")
    known = (v == 1.0) | (v == 2.0) | (v == 3.0)
    return a.groupBy(F.col("i94addr").alias("state")).agg(
        n(v == 1.0).alias("business"),
        n(v == 2.0).alias("pleasure"),
        n(v == 3.0).alias("student"),
        n(~known | v.isNull()).alias("other"),
        F.count(F.lit(1)).alias("total"),
    )


def arrivals_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per (year, month, weekday) as the date dimension has them for the arrival date.

    Every arrival date is in the dimension, so its calendar parts are taken from
    the date itself. Arrivals are first counted per date.
    """
    w = Warehouse(spark, root)
    per_day = (
        w.arrivals(["dates"]).where(F.col("stdArrdate").isNotNull())
        .groupBy("stdArrdate").agg(F.count(F.lit(1)).alias("n"))
    )
    parts = calendar_parts("stdArrdate")
    return per_day.groupBy(*(parts[name].alias(name) for name in ("year", "month", "weekday"))).agg(F.sum("n").alias("arrivals"))


def arrivals_by_week(spark: SparkSession, root: str) -> DataFrame:
    """Weekly arrivals per state by the date dimension's calendar year and ISO week."""
    w = Warehouse(spark, root)
    per_day = (
        w.arrivals(["state", "dates"]).where(F.col("stdArrdate").isNotNull())
        .groupBy(F.col("i94addr").alias("state"), "stdArrdate").agg(F.count(F.lit(1)).alias("n"))
    )
    parts = calendar_parts("stdArrdate")
    return per_day.groupBy("state", *(parts[name].alias(name) for name in ("year", "week"))).agg(F.sum("n").alias("arrivals"))


# Age bands: (label, lower bound inclusive) in ascending order of whole years.
AGE_BANDS = [("0-17", 0), ("18-34", 18), ("35-54", 35), ("55-64", 55), ("65+", 65)]


def age_band(c="i94bir"):
    age = F.col(c)
    years = F.floor(age)
    expr = F.when(age.isNull() | F.isnan(age) | (age < 0), F.lit("unknown"))
    for label, low in reversed(AGE_BANDS):
        expr = expr.when(years >= low, F.lit(label))
    return expr


def arrivals_by_age_gender(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals by age band and recorded sex, per visa category."""
    raw = Warehouse(spark, root).raw.arrival_records
    return raw.groupBy(
        truncate_to_int("i94visa").alias("visa"), age_band().alias("age_band"), "gender"
    ).agg(F.count(F.lit(1)).alias("arrivals"))


def arrivals_by_airline_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly air arrivals per carrier with the carrier's share of that month's air arrivals."""
    raw = Warehouse(spark, root).raw.arrival_records
    counts = (
        raw.where(F.col("i94mode") == 1.0)
        .groupBy(truncate_to_int("i94yr").alias("year"), truncate_to_int("i94mon").alias("month"), "airline")
        .agg(F.count(F.lit(1)).alias("arrivals"))
    )
    total = F.sum("arrivals").over(Window.partitionBy("year", "month"))
    return counts.withColumn("share", F.col("arrivals") / total)


def missing_departures_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Share of arrivals per state and month with no recorded departure date."""
    a = Warehouse(spark, root).arrivals(["state", "dates"])
    out = a.groupBy(
        F.col("i94addr").alias("state"), F.col("i94yr").alias("year"), F.col("i94mon").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("arrivals"),
        F.count(F.when(F.col("stdDepdate").isNull(), F.lit(1))).alias("no_departure"),
    )
    return out.withColumn("share", F.col("no_departure") / F.col("arrivals"))


def month_over_month_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Monthly arrivals per state with the preceding calendar month's count and percent change.

    The preceding month is found by a join on a month index (year * 12 + month),
    so a month without arrivals gives NULL rather than an older month's count.
    """
    a = Warehouse(spark, root).arrivals(["state"])
    monthly = a.groupBy(
        F.col("i94addr").alias("state"), F.col("i94yr").alias("year"), F.col("i94mon").alias("month")
    ).agg(F.count(F.lit(1)).alias("arrivals"))
    idx = F.col("year") * 12 + F.col("month") - 1
    cur = monthly.withColumn("__idx", idx)
    prev = monthly.select(
        F.col("state").alias("__pstate"), (idx + 1).alias("__pidx"), F.col("arrivals").alias("prev_arrivals")
    )
    out = cur.join(prev, (F.col("state") == F.col("__pstate")) & (F.col("__idx") == F.col("__pidx")), "left")
    return out.select(
        "state", "year", "month", "arrivals", "prev_arrivals",
        (F.lit(100.0) * (F.col("arrivals") - F.col("prev_arrivals")) / F.col("prev_arrivals")).alias("change_pct"),
    )


def rolling_7day_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Trailing seven-day arrival totals per state for every day of its arrival span.

    Each day with arrivals is followed by the days up to the next one, with 0
    arrivals; the window then runs over one row per state and day.
    """
    daily = daily_state_counts(Warehouse(spark, root).arrivals(["state", "dates"]))
    following = F.lead("arrival_date").over(Window.partitionBy("state").orderBy("arrival_date"))
    last_day = F.coalesce(F.date_sub(following, 1), "arrival_date")
    arrivals = F.when(F.col("day") == F.col("arrival_date"), F.col("arrivals")).otherwise(F.lit(0).cast("bigint"))
    filled = (
        daily.withColumn("last_day", last_day)
        .withColumn("day", F.explode(F.sequence("arrival_date", "last_day")))
        .select("state", "day", arrivals.alias("arrivals"))
    )
    w = Window.partitionBy("state").orderBy("day").rowsBetween(-6, 0)
    return filled.select("state", "day", "arrivals", F.sum("arrivals").over(w).alias("arrivals_7d"))


def arrivals_per_capita_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Total arrivals per state per thousand people living in the state's listed cities."""
    w = Warehouse(spark, root)
    arrivals = w.arrivals(["state"]).groupBy(F.col("i94addr").alias("state")).agg(
        F.count(F.lit(1)).alias("arrivals")
    )
    pop = w.cities().groupBy(F.col("state_code").alias("__s")).agg(
        F.sum("total_population").cast("bigint").alias("city_population")
    )
    out = arrivals.join(pop, F.col("state") == F.col("__s"), "left").drop("__s")
    per = F.when(F.col("city_population") != 0, F.lit(1000.0) * F.col("arrivals") / F.col("city_population"))
    return out.select("state", "arrivals", "city_population", per.alias("arrivals_per_1000"))


def port_states(w: Warehouse) -> DataFrame:
    """``(i94port, port_state)`` for ports whose label ends in ``, <state code>`` of a listed state."""
    ports = w.codes.entries(PORT_LIST).select(
        F.col("code").alias("i94port"),
        F.trim(F.regexp_extract("label", r",([^,]*)$", 1)).alias("port_state"),
    )
    states = w.codes.entries(STATE_LIST).where(F.col("code") != STATE_OTHER_CODE).select(
        F.col("code").alias("__state")
    )
    return ports.join(states, F.col("port_state") == F.col("__state"), "left_semi")


def port_state_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Per US port of entry, arrivals heading for a state other than the port's own."""
    w = Warehouse(spark, root)
    per_port_state = w.arrivals(["state"]).groupBy("i94port", "i94addr").agg(F.count(F.lit(1)).alias("n"))
    joined = per_port_state.join(bounded_broadcast(port_states(w), w.codes.rows), "i94port")
    return joined.groupBy("i94port", "port_state").agg(
        F.sum("n").alias("arrivals"),
        F.sum(F.when(F.col("i94addr") != F.col("port_state"), F.col("n")).otherwise(0)).alias("other_state"),
    )


def sample_arrivals_by_state(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 20160401) -> DataFrame:
    """A reproducible sample of arrival records, each kept with probability ``fraction``.

    Whether a record is kept depends on the seed and its place in its input file only, so the
    sample is the same for any number of cores and any way to split the files. Records are kept
    independently, which makes each state's sample one of that state's records.
    """
    w = Warehouse(spark, root)
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    kept = w.raw.arrival_records.where(F.pmod(place, F.lit(1_000_000)) < round(fraction * 1_000_000))
    arrivals = build_arrivals(kept, w.codes, ["state", "dates"])
    return arrivals.select("cicid", F.col("i94addr").alias("state"), "stdArrdate")


def file_lag_by_port(spark: SparkSession, root: str) -> DataFrame:
    """Per port of entry, how long records take to reach the files after arrival.

    lag_days is the file date (``dtadfile``) minus the arrival date, over records
    with both; median_lag_days is exact (a count per distinct lag is kept per port,
    so the busiest port costs no more memory than its number of distinct lags).
    """
    raw = Warehouse(spark, root).raw.arrival_records
    lag = F.datediff(text_to_date("dtadfile", "yyyyMMdd"), epoch_days_to_date("arrdate"))
    dated = raw.where(F.col("i94port").isNotNull()).select("i94port", lag.alias("lag"))
    return dated.groupBy("i94port").agg(
        F.count(F.lit(1)).alias("records"),
        F.count("lag").alias("dated_records"),
        F.percentile(F.col("lag"), F.lit(0.5)).alias("median_lag_days"),
        F.max("lag").alias("max_lag_days"),
        F.count(F.when(F.col("lag") > LATE_AFTER_DAYS, F.lit(1))).alias("late_records"),
    )


# Countries listed per state by top_countries_by_state.
TOP_COUNTRIES = 5


def top_countries_by_state(spark: SparkSession, root: str, top: int = TOP_COUNTRIES) -> DataFrame:
    """The ``top`` citizenship countries of each destination state's arrivals, ranked 1 to ``top``.

    Ties go to the smaller country code; records without a citizenship code are
    not ranked. Ranking runs over per-(state, country) counts.
    """
    a = Warehouse(spark, root).arrivals(["state", "country"]).where(F.col("i94cit").isNotNull())
    counts = a.groupBy(F.col("i94addr").alias("state"), F.col("i94cit").alias("country_code"),
                       F.col("descI94cit").alias("country")).agg(F.count(F.lit(1)).alias("arrivals"))
    w = Window.partitionBy("state").orderBy(F.desc("arrivals"), F.asc("country_code"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select("state", "rank", "country_code", "country", "arrivals")


# DuckDB statements of the reports above, used by the tests as independent definitions.
ARRIVALS_BY_STATE_MONTH_SQL = WAREHOUSE_WITH + """
SELECT i94addr AS state, CAST(year(stdArrdate) AS INTEGER) AS year, CAST(month(stdArrdate) AS INTEGER) AS month,
       count(*) AS arrivals
FROM arrivals GROUP BY ALL"""

ARRIVALS_BY_STATE_SQL = WAREHOUSE_WITH + """,
a AS (SELECT i94addr AS state, i94yr AS year, i94mon AS month, count(*) AS arrivals FROM arrivals GROUP BY ALL),
t AS (SELECT stateCode, Year, Month, avg(AvgTemperature) AS avg_temperature FROM temperatures GROUP BY ALL),
c AS (SELECT state_code, CAST(sum(total_population) AS BIGINT) AS city_population FROM cities GROUP BY ALL),
p AS (SELECT state_code, count(*) AS airports FROM airports GROUP BY ALL)
SELECT a.state, a.year, a.month, a.arrivals, t.avg_temperature, c.city_population, p.airports
FROM a LEFT JOIN t ON t.stateCode = a.state AND t.Year = a.year AND t.Month = a.month
LEFT JOIN c ON c.state_code = a.state LEFT JOIN p ON p.state_code = a.state"""

DAILY_ARRIVALS_BY_STATE_SQL = WAREHOUSE_WITH + """
SELECT i94addr AS state, stdArrdate AS arrival_date, count(*) AS arrivals
FROM arrivals WHERE stdArrdate IS NOT NULL GROUP BY ALL"""

ARRIVALS_BY_COUNTRY_SQL = WAREHOUSE_WITH + """
SELECT 'citizenship' AS role, i94cit AS country_code, descI94cit AS country, i94yr AS year, i94mon AS month,
       count(*) AS arrivals FROM arrivals GROUP BY ALL
UNION ALL
SELECT 'residence', i94res, descI94res, i94yr, i94mon, count(*) FROM arrivals GROUP BY ALL"""

ARRIVALS_BY_PORT_MONTH_SQL = WAREHOUSE_WITH + """
SELECT i94port, newI94port AS port_name, i94yr AS year, i94mon AS month, count(*) AS arrivals
FROM arrivals GROUP BY ALL"""

TOP_PORTS_BY_MONTH_SQL = """
WITH c AS (
  SELECT TRY_CAST(trunc(i94yr) AS INTEGER) AS year, TRY_CAST(trunc(i94mon) AS INTEGER) AS month, i94port,
         count(*) AS arrivals
  FROM arrival_records WHERE i94port IS NOT NULL GROUP BY ALL
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY year, month ORDER BY arrivals DESC, i94port ASC) AS INTEGER) AS rank
  FROM c
)
SELECT year, month, rank, i94port, arrivals FROM r WHERE rank <= 10"""

ARRIVALS_BY_MODE_VISA_SQL = WAREHOUSE_WITH + """
SELECT descrI94mode AS mode,
       CASE i94visa WHEN 1 THEN 'Business' WHEN 2 THEN 'Pleasure' WHEN 3 THEN 'Student' END AS visa,
       i94yr AS year, i94mon AS month, count(*) AS arrivals
FROM arrivals GROUP BY ALL"""

VISATYPE_SHARE_BY_STATE_SQL = WAREHOUSE_WITH + """,
c AS (SELECT i94addr AS state, visatype, count(*) AS arrivals FROM arrivals GROUP BY ALL)
SELECT state, visatype, arrivals, arrivals / sum(arrivals) OVER (PARTITION BY state) AS share FROM c"""

ARRIVALS_CUBE_SQL = WAREHOUSE_WITH + """
SELECT i94addr AS state, descrI94mode AS mode, TRY_CAST(trunc(i94visa) AS INTEGER) AS visa,
       CAST(grouping_id(i94addr, descrI94mode, TRY_CAST(trunc(i94visa) AS INTEGER)) AS INTEGER) AS grouping_id,
       count(*) AS arrivals
FROM arrivals GROUP BY CUBE (i94addr, descrI94mode, TRY_CAST(trunc(i94visa) AS INTEGER))"""

VISA_MIX_BY_STATE_SQL = WAREHOUSE_WITH + """
SELECT i94addr AS state, count(*) FILTER (WHERE i94visa = 1) AS business,
       count(*) FILTER (WHERE i94visa = 2) AS pleasure, count(*) FILTER (WHERE i94visa = 3) AS student,
       count(*) FILTER (WHERE i94visa IS NULL OR i94visa NOT IN (1, 2, 3)) AS other, count(*) AS total
FROM arrivals GROUP BY ALL"""

ARRIVALS_BY_WEEKDAY_SQL = WAREHOUSE_WITH + """
SELECT CAST(year(stdArrdate) AS INTEGER) AS year, CAST(month(stdArrdate) AS INTEGER) AS month,
       CAST(dayofweek(stdArrdate) + 1 AS INTEGER) AS weekday, count(*) AS arrivals
FROM arrivals WHERE stdArrdate IS NOT NULL GROUP BY ALL"""

ARRIVALS_BY_WEEK_SQL = WAREHOUSE_WITH + """
SELECT i94addr AS state, CAST(year(stdArrdate) AS INTEGER) AS year, CAST(week(stdArrdate) AS INTEGER) AS week,
       count(*) AS arrivals
FROM arrivals WHERE stdArrdate IS NOT NULL GROUP BY ALL"""

ARRIVALS_BY_AGE_GENDER_SQL = """
SELECT TRY_CAST(trunc(i94visa) AS INTEGER) AS visa,
  CASE WHEN i94bir IS NULL OR isnan(i94bir) OR i94bir < 0 THEN 'unknown'
       WHEN floor(i94bir) >= 65 THEN '65+' WHEN floor(i94bir) >= 55 THEN '55-64'
       WHEN floor(i94bir) >= 35 THEN '35-54' WHEN floor(i94bir) >= 18 THEN '18-34' ELSE '0-17' END AS age_band,
  gender, count(*) AS arrivals
FROM arrival_records GROUP BY ALL"""

ARRIVALS_BY_AIRLINE_MONTH_SQL = """
WITH c AS (
  SELECT TRY_CAST(trunc(i94yr) AS INTEGER) AS year, TRY_CAST(trunc(i94mon) AS INTEGER) AS month, airline,
         count(*) AS arrivals
  FROM arrival_records WHERE i94mode = 1 GROUP BY ALL
)
SELECT *, arrivals / sum(arrivals) OVER (PARTITION BY year, month) AS share FROM c"""

MISSING_DEPARTURES_BY_STATE_SQL = WAREHOUSE_WITH + """
SELECT i94addr AS state, i94yr AS year, i94mon AS month, count(*) AS arrivals,
       count(*) FILTER (WHERE stdDepdate IS NULL) AS no_departure,
       count(*) FILTER (WHERE stdDepdate IS NULL) / count(*) AS share
FROM arrivals GROUP BY ALL"""

MONTH_OVER_MONTH_ARRIVALS_SQL = WAREHOUSE_WITH + """,
m AS (SELECT i94addr AS state, i94yr AS year, i94mon AS month, count(*) AS arrivals FROM arrivals GROUP BY ALL)
SELECT m.state, m.year, m.month, m.arrivals, p.arrivals AS prev_arrivals,
       100.0 * (m.arrivals - p.arrivals) / p.arrivals AS change_pct
FROM m LEFT JOIN m p ON p.state = m.state AND p.year * 12 + p.month = m.year * 12 + m.month - 1"""

ROLLING_7DAY_ARRIVALS_SQL = WAREHOUSE_WITH + """,
d AS (SELECT i94addr AS state, stdArrdate AS day, count(*) AS arrivals FROM arrivals
      WHERE stdArrdate IS NOT NULL GROUP BY ALL),
s AS (SELECT state, min(day) AS lo, max(day) AS hi FROM d GROUP BY ALL),
g AS (SELECT state, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM s)
SELECT g.state, g.day, coalesce(d.arrivals, 0) AS arrivals,
  (SELECT coalesce(sum(x.arrivals), 0) FROM d x WHERE x.state = g.state AND x.day BETWEEN g.day - 6 AND g.day)
    AS arrivals_7d
FROM g LEFT JOIN d ON d.state = g.state AND d.day = g.day"""

ARRIVALS_PER_CAPITA_BY_STATE_SQL = WAREHOUSE_WITH + """,
a AS (SELECT i94addr AS state, count(*) AS arrivals FROM arrivals GROUP BY ALL),
c AS (SELECT state_code, CAST(sum(total_population) AS BIGINT) AS city_population FROM cities GROUP BY ALL)
SELECT a.state, a.arrivals, c.city_population,
       CASE WHEN c.city_population <> 0 THEN 1000.0 * a.arrivals / c.city_population END AS arrivals_per_1000
FROM a LEFT JOIN c ON c.state_code = a.state"""

PORT_STATE_MISMATCH_SQL = WAREHOUSE_WITH + """,
ps AS (
  SELECT p.code AS i94port, trim(regexp_extract(p.label, ',([^,]*)$', 1)) AS port_state
  FROM code_lists p WHERE p.list_name = 'i94prtl'
    AND trim(regexp_extract(p.label, ',([^,]*)$', 1)) IN
        (SELECT code FROM code_lists WHERE list_name = 'i94addrl' AND code <> '99')
)
SELECT a.i94port, ps.port_state, count(*) AS arrivals,
       count(*) FILTER (WHERE a.i94addr <> ps.port_state) AS other_state
FROM arrivals a JOIN ps ON ps.i94port = a.i94port GROUP BY ALL"""

FILE_LAG_BY_PORT_SQL = """
WITH l AS (
  SELECT i94port, try_strptime(dtadfile, '%Y%m%d')::DATE
         - (CASE WHEN arrdate IS NULL OR isnan(arrdate) THEN NULL
                 ELSE DATE '1960-01-01' + CAST(floor(arrdate) AS INTEGER) END) AS lag
  FROM arrival_records WHERE i94port IS NOT NULL
)
SELECT i94port, count(*) AS records, count(lag) AS dated_records, quantile_cont(lag, 0.5) AS median_lag_days,
       CAST(max(lag) AS INTEGER) AS max_lag_days, count(*) FILTER (WHERE lag > 30) AS late_records
FROM l GROUP BY ALL"""

TOP_COUNTRIES_BY_STATE_SQL = WAREHOUSE_WITH + """,
c AS (SELECT i94addr AS state, i94cit AS country_code, descI94cit AS country, count(*) AS arrivals
      FROM arrivals WHERE i94cit IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY state ORDER BY arrivals DESC, country_code ASC) AS INTEGER)
        AS rank FROM c)
SELECT state, rank, country_code, country, arrivals FROM r WHERE rank <= 5"""
