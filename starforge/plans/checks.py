"""Data-quality and validation reports over raw inputs and built tables.

Checks reduce each side to distinct keys (or per-key counts) before any anti
join, so what shuffles is one row per key, never one per record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.dates import epoch_days_to_date, text_to_date
from starforge.functions.scalars import (
    composite_key,
    present,
    split_part_double,
    text_of_number,
    truncate_to_int,
)
from starforge.operators.clean import incomplete_rows as rows_with_missing
from starforge.operators.quality import distinct_keys, orphan_keys
from starforge.plans.warehouse import (
    COUNTRY_LIST,
    MODE_LIST,
    PORT_LIST,
    STATE_LIST,
    STATE_OTHER_CODE,
    WAREHOUSE_WITH,
    Warehouse,
    build_date_dimension,
    quality_checks,
    with_state_code,
)
from starforge.sources.labels import CODE_LISTS_SQL

LATE_AFTER_DAYS = 30


def cities_without_airports(spark: SparkSession, root: str) -> DataFrame:
    """City codes of the city dimension that no US facility serves."""
    w = Warehouse(spark, root)
    return orphan_keys(w.cities(), "city_code", w.airports(), "city_code").select(F.col("key").alias("city_code"))


def airports_without_city(spark: SparkSession, root: str) -> DataFrame:
    """Facility city codes missing from the city dimension, with how many facilities carry each."""
    w = Warehouse(spark, root)
    per_code = w.airports().where(F.col("city_code").isNotNull()).groupBy("city_code").agg(
        F.count(F.lit(1)).alias("facilities")
    )
    return per_code.join(
        distinct_keys(w.cities(), "city_code", "__k"), F.col("city_code") == F.col("__k"), "left_anti"
    )


def arrival_states_without_cities(spark: SparkSession, root: str) -> DataFrame:
    """Destination states with arrivals but no city in the city dimension."""
    w = Warehouse(spark, root)
    per_state = (
        w.arrivals(["state"]).where(F.col("i94addr") != STATE_OTHER_CODE)
        .groupBy(F.col("i94addr").alias("state")).agg(F.count(F.lit(1)).alias("arrivals"))
    )
    return per_state.join(
        distinct_keys(w.cities(), "state_code", "__k"), F.col("state") == F.col("__k"), "left_anti"
    )


def unlinked_ports_frame(w: Warehouse) -> DataFrame:
    return orphan_keys(w.raw.arrival_records, "i94port", w.airports(), "iata_code").select(
        F.col("key").alias("i94port")
    )



def match_flag_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Per month, match flags without a departure and departures without a match flag."""
    raw = Warehouse(spark, root).raw.arrival_records
    dep = present("depdate")
    matched = F.coalesce(F.col("matflag") == "M", F.lit(False))
    return raw.groupBy(truncate_to_int("i94yr").alias("year"), truncate_to_int("i94mon").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(matched & ~dep, F.lit(1))).alias("flag_without_departure"),
        F.count(F.when(dep & ~matched, F.lit(1))).alias("departure_without_flag"),
    )


def code_list_label_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Labels shared by two or more codes of one list, compared trimmed and upper-cased."""
    codes = Warehouse(spark, root).codes.table
    keyed = codes.select("list_name", F.upper(F.trim("label")).alias("label"), "code")
    out = keyed.groupBy("list_name", "label").agg(
        F.count(F.lit(1)).alias("codes"), F.array_sort(F.collect_list("code")).alias("code_list")
    )
    return out.where(F.col("codes") >= 2)


def unmatched_state_names(spark: SparkSession, root: str) -> DataFrame:
    """US temperature state names that map to no state code, so the temperature load drops them."""
    w = Warehouse(spark, root)
    us = w.raw.city_temperature.where(F.col("Country") == "US")
    names = us.groupBy(F.col("State").alias("state_name")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("City").alias("cities")
    )
    keyed = with_state_code(names, "state_name", w.codes, "__code")
    return keyed.where(F.col("__code").isNull()).select("state_name", "rows", "cities")


# Raw input tables checked for whole-row repeats.
DUPLICATE_CHECK_TABLES = ["arrival_records", "city_temperature", "city_demographics", "airport_codes"]


def row_identities(df: DataFrame) -> DataFrame:
    """Two hashes per row that stand for all its values, so that whole rows needn't be shuffled to compare them.

    Equal rows have equal pairs, with NULL equal to NULL and NaN to NaN. Different rows share a pair of
    128 bits with a chance below one in a billion billion, even among billions of rows.
    """
    # Hashes pass over NULLs, so where they are is hashed as well.
    missing = F.concat(*(F.col(c).isNull().cast("int").cast("string") for c in df.columns))
    return df.select(
        F.xxhash64(missing, *df.columns).alias("one"), F.xxhash64(F.lit("other"), *reversed(df.columns), missing).alias("other")
    )


def duplicate_record_report(spark: SparkSession, root: str) -> DataFrame:
    """Whole-row repeats in each raw input table: rows, distinct rows and extra copies."""
    w = Warehouse(spark, root)
    parts = []
    for name in DUPLICATE_CHECK_TABLES:
        df = w.raw.read(name)
        total = df.agg(F.count(F.lit(1)).alias("rows"))
        distinct = row_identities(df).distinct().agg(F.count(F.lit(1)).alias("distinct_rows"))
        parts.append(total.crossJoin(distinct).select(F.lit(name).alias("table_name"), "rows", "distinct_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("extra_copies", F.col("rows") - F.col("distinct_rows"))


def late_records(raw: DataFrame) -> DataFrame:
    """Arrival date, file date and their lag in days for records with an arrival date."""
    arrival = epoch_days_to_date("arrdate")
    added = text_to_date("dtadfile", "yyyyMMdd")
    return raw.select(arrival.alias("__arr"), added.alias("__added")).where(F.col("__arr").isNotNull()).withColumn(
        "lag_days", F.datediff("__added", "__arr")
    )


def late_record_aggregates():
    return [
        F.count(F.lit(1)).alias("rows"),
        F.count("__added").alias("dated_rows"),
        F.count(F.when(F.col("lag_days") > LATE_AFTER_DAYS, F.lit(1))).alias("late_rows"),
        F.max("lag_days").alias("max_lag_days"),
    ]


def late_record_report(spark: SparkSession, root: str) -> DataFrame:
    """Per arrival month: records, dated records, records added over 30 days late, longest delay."""
    lr = late_records(Warehouse(spark, root).raw.arrival_records)
    return lr.groupBy(F.year("__arr").alias("year"), F.month("__arr").alias("month")).agg(*late_record_aggregates())


# City-level columns of the demographics table (repeated on each race row of a city).
CITY_LEVEL_COLUMNS = [
    "City", "State", "median_age", "male_population", "female_population", "total_population",
    "number_of_veterans", "foreign_born", "average_household_size", "state_code",
]


def city_grain_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Cities whose race rows disagree on city-level values, with the number of variants."""
    raw = Warehouse(spark, root).raw.city_demographics
    keyed = raw.withColumn("city_code", composite_key("City", "state_code")).where(F.col("city_code").isNotNull())
    combos = keyed.groupBy("city_code", *CITY_LEVEL_COLUMNS).agg(F.count(F.lit(1)).alias("__n"))
    out = combos.groupBy("city_code").agg(
        F.count(F.lit(1)).alias("variants"), F.sum("__n").cast("bigint").alias("race_rows")
    )
    return out.where(F.col("variants") > 1)


def population_sum_check(spark: SparkSession, root: str) -> DataFrame:
    """Cities whose male and female counts do not add up to the total population."""
    raw = Warehouse(spark, root).raw.city_demographics
    cols = ["male_population", "female_population", "total_population"]
    rows = raw.select("City", "state_code", *cols).distinct().where(
        F.col(cols[0]).isNotNull() & F.col(cols[1]).isNotNull() & F.col(cols[2]).isNotNull()
    )
    diff = F.col("male_population") + F.col("female_population") - F.col("total_population")
    return rows.where(diff != 0).select(
        composite_key("City", "state_code").alias("city_code"), *cols, diff.alias("difference")
    )


# A plain decimal number: optional sign, digits with an optional fraction (or a bare fraction).
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"


def invalid_airport_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """Facilities whose coordinate text lacks two numbers within longitude and latitude ranges."""
    raw = Warehouse(spark, root).raw.airport_codes
    parts = F.split(F.col("coordinates"), ",", 2)
    lon_t, lat_t = F.trim(F.get(parts, 0)), F.trim(F.get(parts, 1))
    readable = F.coalesce(lon_t.rlike(DECIMAL_PATTERN) & lat_t.rlike(DECIMAL_PATTERN), F.lit(False))
    lon, lat = split_part_double("coordinates", 0), split_part_double("coordinates", 1)
    out_of_range = ~lon.between(-180, 180) | ~lat.between(-90, 90)
    reason = F.when(~readable, F.lit("unparsable")).when(out_of_range, F.lit("out_of_range"))
    return raw.select("ident", "coordinates", reason.alias("reason")).where(F.col("reason").isNotNull()).distinct()


# Coded arrival columns and the code list each is checked against; numeric
# columns match by value, text columns exactly.
NUMERIC_CODE_COLUMNS = [("i94cit", COUNTRY_LIST), ("i94res", COUNTRY_LIST), ("i94mode", MODE_LIST)]
TEXT_CODE_COLUMNS = [("i94port", PORT_LIST), ("i94addr", STATE_LIST)]


def unknown_code_profile(spark: SparkSession, root: str) -> DataFrame:
    """Raw coded values of arrival records missing from their code list, with their frequency.

    Values are counted per column first (one pass, exploded per checked column
    and pre-aggregated), so the code-list anti joins see distinct values only.
    """
    w = Warehouse(spark, root)
    raw = w.raw.arrival_records
    cells = [
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("num"), F.lit(None).cast("string").alias("txt"))
        for c, _ in NUMERIC_CODE_COLUMNS
    ] + [
        F.struct(F.lit(c).alias("column_name"), F.lit(None).cast("double").alias("num"), F.col(c).alias("txt"))
        for c, _ in TEXT_CODE_COLUMNS
    ]
    counts = (
        raw.select(F.inline(F.array(*cells)))
        .where(F.col("num").isNotNull() | F.col("txt").isNotNull())
        .groupBy("column_name", "num", "txt").agg(F.count(F.lit(1)).alias("rows"))
    )
    lists = [(c, lst) for c, lst in NUMERIC_CODE_COLUMNS + TEXT_CODE_COLUMNS]
    known = None
    for c, lst in lists:
        one = w.codes.entries(lst).select(
            F.lit(c).alias("__col"), F.col("code").try_cast("double").alias("__num"), F.col("code").alias("__txt")
        )
        known = one if known is None else known.unionByName(one)
    numeric = counts.where(F.col("num").isNotNull()).join(
        known, (F.col("column_name") == F.col("__col")) & (F.col("num") == F.col("__num")), "left_anti"
    )
    text = counts.where(F.col("txt").isNotNull()).join(
        known, (F.col("column_name") == F.col("__col")) & (F.col("txt") == F.col("__txt")), "left_anti"
    )
    both = numeric.unionByName(text)
    raw_value = F.coalesce(F.col("txt"), text_of_number("num"))
    return both.groupBy("column_name", raw_value.alias("raw_value")).agg(F.sum("rows").cast("bigint").alias("rows"))


def incomplete_rows(spark: SparkSession, root: str) -> DataFrame:
    """Demographics rows with any missing value (NULL, or NaN in a double column), unchanged."""
    return rows_with_missing(Warehouse(spark, root).raw.city_demographics)


def date_dimension_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Calendar dates strictly between the date dimension's first and last date that it lacks."""
    dim = build_date_dimension(Warehouse(spark, root).raw.arrival_records)
    span = dim.agg(F.min("dateEvent").alias("lo"), F.max("dateEvent").alias("hi")).where(
        F.datediff("hi", "lo") >= 2
    )
    inner = span.select(F.explode(F.sequence(F.date_add("lo", 1), F.date_add("hi", -1))).alias("missing_date"))
    return inner.join(dim, F.col("missing_date") == F.col("dateEvent"), "left_anti")


def temperature_coverage_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Per state of the city dimension: its cities, how many have temperature readings, and the share.

    Both sides are reduced to distinct city codes before the join, so a city
    with years of daily readings contributes one row.
    """
    w = Warehouse(spark, root)
    cities = w.cities().where(F.col("city_code").isNotNull()).select("state_code", "city_code").distinct()
    measured = distinct_keys(w.temperatures(), "cityCode", "__measured")
    joined = cities.join(measured, F.col("city_code") == F.col("__measured"), "left")
    out = joined.groupBy("state_code").agg(
        F.count(F.lit(1)).alias("cities"), F.count("__measured").alias("cities_with_temperature")
    )
    return out.withColumn("coverage", F.col("cities_with_temperature") / F.col("cities"))


# DuckDB statements of the checks above, used by the tests as independent definitions.
CITIES_WITHOUT_AIRPORTS_SQL = WAREHOUSE_WITH + """
SELECT DISTINCT city_code FROM cities WHERE city_code IS NOT NULL
EXCEPT SELECT city_code FROM airports WHERE city_code IS NOT NULL"""

AIRPORTS_WITHOUT_CITY_SQL = WAREHOUSE_WITH + """
SELECT city_code, count(*) AS facilities FROM airports
WHERE city_code IS NOT NULL AND city_code NOT IN (SELECT city_code FROM cities WHERE city_code IS NOT NULL)
GROUP BY ALL"""

ARRIVAL_STATES_WITHOUT_CITIES_SQL = WAREHOUSE_WITH + """
SELECT i94addr AS state, count(*) AS arrivals FROM arrivals
WHERE i94addr <> '99' AND i94addr NOT IN (SELECT state_code FROM cities WHERE state_code IS NOT NULL)
GROUP BY ALL"""

UNLINKED_PORTS_SQL = WAREHOUSE_WITH + """
SELECT DISTINCT i94port FROM arrival_records WHERE i94port IS NOT NULL
EXCEPT SELECT iata_code FROM airports WHERE iata_code IS NOT NULL"""

QUALITY_REPORT_SQL = WAREHOUSE_WITH + """
SELECT 'states_without_temperatures' AS check_name, key FROM (
  SELECT DISTINCT state_code AS key FROM cities WHERE state_code IS NOT NULL
  EXCEPT SELECT stateCode FROM temperatures WHERE stateCode IS NOT NULL)
UNION ALL
SELECT 'temperature_cities_without_city', key FROM (
  SELECT DISTINCT cityCode AS key FROM temperatures WHERE cityCode IS NOT NULL
  EXCEPT SELECT city_code FROM cities WHERE city_code IS NOT NULL)"""

MATCH_FLAG_CONSISTENCY_SQL = """
SELECT TRY_CAST(trunc(i94yr) AS INTEGER) AS year, TRY_CAST(trunc(i94mon) AS INTEGER) AS month, count(*) AS rows,
  count(*) FILTER (WHERE coalesce(matflag = 'M', false) AND (depdate IS NULL OR isnan(depdate)))
    AS flag_without_departure,
  count(*) FILTER (WHERE NOT coalesce(matflag = 'M', false) AND depdate IS NOT NULL AND NOT isnan(depdate))
    AS departure_without_flag
FROM arrival_records GROUP BY ALL"""

CODE_LIST_LABEL_CONFLICTS_SQL = "WITH " + CODE_LISTS_SQL + """
SELECT list_name, upper(trim(label, ' ')) AS label, count(*) AS codes, list_sort(list(code)) AS code_list
FROM code_lists GROUP BY ALL HAVING count(*) >= 2"""

UNMATCHED_STATE_NAMES_SQL = "WITH " + CODE_LISTS_SQL + """,
states AS (SELECT DISTINCT label FROM code_lists WHERE list_name = 'i94addrl'),
us AS (SELECT * FROM city_temperature WHERE Country = 'US')
SELECT State AS state_name, count(*) AS rows, count(DISTINCT City) AS cities FROM us
WHERE State IS NULL OR (upper(State) NOT IN (SELECT label FROM states)
  AND regexp_replace(regexp_replace(regexp_replace(regexp_replace(upper(State),
      '^NORTH ', 'N. '), '^SOUTH ', 'S. '), '^EAST ', 'E. '), '^WEST ', 'W. ') NOT IN (SELECT label FROM states))
GROUP BY ALL"""

DUPLICATE_RECORD_REPORT_SQL = """
SELECT 'arrival_records' AS table_name, (SELECT count(*) FROM arrival_records) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM arrival_records)) AS distinct_rows
UNION ALL SELECT 'city_temperature', (SELECT count(*) FROM city_temperature),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM city_temperature))
UNION ALL SELECT 'city_demographics', (SELECT count(*) FROM city_demographics),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM city_demographics))
UNION ALL SELECT 'airport_codes', (SELECT count(*) FROM airport_codes),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM airport_codes))"""
DUPLICATE_RECORD_REPORT_SQL = (
    "SELECT table_name, rows, distinct_rows, rows - distinct_rows AS extra_copies FROM ("
    + DUPLICATE_RECORD_REPORT_SQL + ")"
)

LATE_RECORD_REPORT_SQL = """
WITH r AS (
  SELECT DATE '1960-01-01' + CAST(floor(arrdate) AS INTEGER) AS arr,
         try_strptime(dtadfile, '%Y%m%d')::DATE AS added
  FROM arrival_records WHERE arrdate IS NOT NULL AND NOT isnan(arrdate)
)
SELECT CAST(year(arr) AS INTEGER) AS year, CAST(month(arr) AS INTEGER) AS month, count(*) AS rows,
       count(added) AS dated_rows, count(*) FILTER (WHERE added - arr > 30) AS late_rows,
       CAST(max(added - arr) AS INTEGER) AS max_lag_days
FROM r GROUP BY ALL"""

CITY_GRAIN_CONFLICTS_SQL = """
WITH k AS (SELECT City || '_' || state_code AS city_code, * FROM city_demographics
           WHERE City IS NOT NULL AND state_code IS NOT NULL),
v AS (SELECT city_code, City, State, median_age, male_population, female_population, total_population,
             number_of_veterans, foreign_born, average_household_size, state_code, count(*) AS n
      FROM k GROUP BY ALL)
SELECT city_code, count(*) AS variants, CAST(sum(n) AS BIGINT) AS race_rows FROM v GROUP BY ALL
HAVING count(*) > 1"""

POPULATION_SUM_CHECK_SQL = """
WITH r AS (SELECT DISTINCT City, state_code, male_population, female_population, total_population
           FROM city_demographics
           WHERE male_population IS NOT NULL AND female_population IS NOT NULL AND total_population IS NOT NULL)
SELECT City || '_' || state_code AS city_code, male_population, female_population, total_population,
       male_population + female_population - total_population AS difference
FROM r WHERE male_population + female_population <> total_population"""

INCOMPLETE_ROWS_SQL = """
SELECT * FROM city_demographics
WHERE City IS NULL OR State IS NULL OR median_age IS NULL OR isnan(median_age) OR male_population IS NULL
   OR female_population IS NULL OR total_population IS NULL OR number_of_veterans IS NULL
   OR foreign_born IS NULL OR average_household_size IS NULL OR isnan(average_household_size)
   OR state_code IS NULL OR Race IS NULL OR count IS NULL"""

INVALID_AIRPORT_COORDINATES_SQL = r"""
WITH p AS (
  SELECT ident, coordinates, trim(split_part(coordinates, ',', 1)) AS lon_t,
         CASE WHEN strpos(coordinates, ',') > 0 THEN trim(substr(coordinates, strpos(coordinates, ',') + 1)) END
           AS lat_t
  FROM airport_codes
), r AS (
  SELECT ident, coordinates,
    CASE WHEN NOT coalesce(regexp_full_match(lon_t, '[+-]?(\d+(\.\d*)?|\.\d+)')
                           AND regexp_full_match(lat_t, '[+-]?(\d+(\.\d*)?|\.\d+)'), false) THEN 'unparsable'
         WHEN CAST(lon_t AS DOUBLE) NOT BETWEEN -180 AND 180 OR CAST(lat_t AS DOUBLE) NOT BETWEEN -90 AND 90
           THEN 'out_of_range' END AS reason
  FROM p
)
SELECT DISTINCT ident, coordinates, reason FROM r WHERE reason IS NOT NULL"""

UNKNOWN_CODE_PROFILE_SQL = "WITH " + CODE_LISTS_SQL + """,
num AS (
  SELECT 'i94cit' AS column_name, i94cit AS v FROM arrival_records WHERE i94cit IS NOT NULL
  UNION ALL SELECT 'i94res', i94res FROM arrival_records WHERE i94res IS NOT NULL
  UNION ALL SELECT 'i94mode', i94mode FROM arrival_records WHERE i94mode IS NOT NULL
), numcodes AS (
  SELECT 'i94cit' AS column_name, TRY_CAST(code AS DOUBLE) AS c FROM code_lists WHERE list_name = 'i94cntyl'
  UNION ALL SELECT 'i94res', TRY_CAST(code AS DOUBLE) FROM code_lists WHERE list_name = 'i94cntyl'
  UNION ALL SELECT 'i94mode', TRY_CAST(code AS DOUBLE) FROM code_lists WHERE list_name = 'i94model'
), txt AS (
  SELECT 'i94port' AS column_name, i94port AS v FROM arrival_records WHERE i94port IS NOT NULL
  UNION ALL SELECT 'i94addr', i94addr FROM arrival_records WHERE i94addr IS NOT NULL
), txtcodes AS (
  SELECT 'i94port' AS column_name, code AS c FROM code_lists WHERE list_name = 'i94prtl'
  UNION ALL SELECT 'i94addr', code FROM code_lists WHERE list_name = 'i94addrl'
)
SELECT column_name, raw_value, count(*) AS rows FROM (
  SELECT column_name, v,
         CASE WHEN lower(CAST(v AS VARCHAR)) LIKE '%nan' THEN 'NaN'
              WHEN v = floor(v) THEN CAST(TRY_CAST(v AS BIGINT) AS VARCHAR)
              ELSE CAST(v AS VARCHAR) END AS raw_value
  FROM num) n
WHERE NOT EXISTS (SELECT 1 FROM numcodes k WHERE k.column_name = n.column_name AND k.c = n.v)
GROUP BY ALL
UNION ALL
SELECT column_name, v, count(*) FROM txt t
WHERE NOT EXISTS (SELECT 1 FROM txtcodes k WHERE k.column_name = t.column_name AND k.c = t.v)
GROUP BY ALL"""

ARRIVALS_QUARANTINE_SQL = "WITH " + CODE_LISTS_SQL + """,
r AS (
  SELECT a.cicid, a.admnum, list_sort(list_filter([
    CASE WHEN a.arrdate IS NULL OR isnan(a.arrdate) THEN 'missing_arrival_date' END,
    CASE WHEN a.i94port IS NULL OR a.i94port NOT IN (SELECT code FROM code_lists WHERE list_name = 'i94prtl')
         THEN 'unknown_port' END,
    CASE WHEN a.i94cit IS NOT NULL AND NOT isnan(a.i94cit) AND a.i94cit NOT IN
         (SELECT TRY_CAST(code AS DOUBLE) FROM code_lists WHERE list_name = 'i94cntyl') THEN 'unknown_country' END,
    CASE WHEN a.arrdate IS NOT NULL AND NOT isnan(a.arrdate) AND a.depdate IS NOT NULL AND NOT isnan(a.depdate)
         AND a.depdate < a.arrdate THEN 'departure_before_arrival' END], lambda x: x IS NOT NULL)) AS reasons
  FROM arrival_records a
)
SELECT cicid, admnum, reasons FROM r WHERE len(reasons) > 0"""

DATE_DIMENSION_GAPS_SQL = """
WITH d AS (
  SELECT DISTINCT x AS dateEvent FROM (
    SELECT unnest([
      CASE WHEN arrdate IS NULL OR isnan(arrdate) THEN NULL
           ELSE DATE '1960-01-01' + CAST(floor(arrdate) AS INTEGER) END,
      CASE WHEN depdate IS NULL OR isnan(depdate) THEN NULL
           ELSE DATE '1960-01-01' + CAST(floor(depdate) AS INTEGER) END]) AS x
    FROM arrival_records) WHERE x IS NOT NULL
), s AS (SELECT min(dateEvent) AS lo, max(dateEvent) AS hi FROM d),
g AS (SELECT CAST(unnest(generate_series(lo + 1, hi - 1, INTERVAL 1 DAY)) AS DATE) AS missing_date FROM s
      WHERE hi - lo >= 2)
SELECT missing_date FROM g WHERE missing_date NOT IN (SELECT dateEvent FROM d)"""

TEMPERATURE_COVERAGE_BY_STATE_SQL = WAREHOUSE_WITH + """,
c AS (SELECT DISTINCT state_code, city_code FROM cities WHERE city_code IS NOT NULL),
m AS (SELECT DISTINCT cityCode FROM temperatures WHERE cityCode IS NOT NULL)
SELECT state_code, count(*) AS cities, count(m.cityCode) AS cities_with_temperature,
       count(m.cityCode) / count(*) AS coverage
FROM c LEFT JOIN m ON m.cityCode = c.city_code GROUP BY ALL"""
