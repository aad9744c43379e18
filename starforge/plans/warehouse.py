"""The warehouse loaders: raw inputs in, star-schema tables out.

Each ``build_*`` function is a pure ``DataFrame -> DataFrame`` plan; storing the
results is left to ``starforge.plans.load``. ``Warehouse`` bundles the raw inputs
of one folder with the parsed code lists so reports can reuse them.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.dates import calendar_parts, date_from_parts, epoch_days_to_date
from starforge.functions.scalars import (
    composite_key,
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
    dedupe_rows,
    drop_incomplete,
    fill_constant,
    fill_from_column,
    filter_equals,
    impute_remainder,
)
from starforge.operators.impute import impute_means_and_ratios
from starforge.operators.lookup import CodeLists, decode, encode_label
from starforge.operators.quality import orphan_keys
from starforge.operators.sets import stack_columns
from starforge.schemas import ARRIVAL_RECORDS
from starforge.sources.labels import CODE_LISTS_SQL, parse_label_file
from starforge.sources.tables import RawTables

# Names of the four code lists in the label file.
COUNTRY_LIST = "i94cntyl"
PORT_LIST = "i94prtl"
MODE_LIST = "i94model"
STATE_LIST = "i94addrl"

# Fallback labels and the catch-all state code.
MODE_UNKNOWN = "Not reported"
STATE_OTHER_LABEL = "All Other Codes"
STATE_OTHER_CODE = "99"

RAW_ARRIVAL_COLUMNS = ARRIVAL_RECORDS.fieldNames()
INT_ARRIVAL_COLUMNS = ["cicid", "i94yr", "i94mon", "i94cit", "i94res"]

# Groups of derived arrival columns; reports ask only for the groups they use,
# so unused lookups never enter their plans.
ARRIVAL_DECODES = ("country", "port", "mode", "state", "dates")


def type_arrivals(raw: DataFrame) -> DataFrame:
    """Record number, year, month and both country codes become INT, truncated toward zero."""
    return raw.withColumns({c: truncate_to_int(c) for c in INT_ARRIVAL_COLUMNS})


def with_arrival_state(df: DataFrame, codes: CodeLists) -> DataFrame:
    """Decode ``i94addr`` to ``descrI94addr`` and bucket unknown, lower-case and NULL states under 99."""
    out = decode(df, "i94addr", codes.entries(STATE_LIST), "descrI94addr", default=STATE_OTHER_LABEL)
    return bucket_unknown(out, "i94addr", "descrI94addr", STATE_OTHER_LABEL, STATE_OTHER_CODE)


def with_arrival_dates(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"stdArrdate": epoch_days_to_date("arrdate"), "stdDepdate": epoch_days_to_date("depdate")}
    )


def build_arrivals(raw: DataFrame, codes: CodeLists, decodes: Iterable[str] = ARRIVAL_DECODES,
                   gather: Iterable[str] = ()) -> DataFrame:
    """The arrivals fact: typed, decoded, unknown states under 99; one row per input row.

    Every lookup is a broadcast hash join against a code list, so the records are
    never shuffled and the whole step runs as one code-generated stage. To store the fact, name its
    partition columns in ``gather``: rows then move to their partitions before most labels are added.
    """
    decodes, gather = set(decodes), list(gather)
    df = type_arrivals(raw)
    if "state" in decodes:
        df = with_arrival_state(df, codes)
    if gather:
        df = df.hint("rebalance", *gather)
    extra: list[str] = []
    if "country" in decodes:
        countries = codes.entries(COUNTRY_LIST)
        df = decode(df, F.col("i94cit").cast("string"), countries, "descI94cit")
        df = decode(df, F.col("i94res").cast("string"), countries, "descI94res")
        extra += ["descI94cit", "descI94res"]
    if "port" in decodes:
        df = decode(df, "i94port", codes.entries(PORT_LIST), "newI94port")
        extra.append("newI94port")
    if "mode" in decodes:
        df = decode(df, "i94mode", codes.entries(MODE_LIST), "descrI94mode", default=MODE_UNKNOWN,
                    code_type="double")
        extra.append("descrI94mode")
    if "state" in decodes:
        extra.append("descrI94addr")
    if "dates" in decodes:
        df = with_arrival_dates(df)
        extra += ["stdArrdate", "stdDepdate"]
    return df.select(*RAW_ARRIVAL_COLUMNS, *extra)


def date_events(dates: DataFrame, col: str = "dateEvent") -> DataFrame:
    """Calendar parts for a column of distinct dates."""
    return dates.select(F.col(col).alias("dateEvent"), *[e.alias(n) for n, e in calendar_parts(col).items()])


def arrival_dates(raw: DataFrame) -> DataFrame:
    """Distinct non-NULL arrival and departure dates of raw arrival records.

    Both dates of a row come from one scan (an array exploded per row), and the
    distinct is pre-aggregated on the map side, so only distinct dates shuffle.
    """
    dated = raw.select(epoch_days_to_date("arrdate").alias("a"), epoch_days_to_date("depdate").alias("d"))
    return stack_columns(dated, ["a", "d"], "dateEvent").where(F.col("dateEvent").isNotNull()).distinct()


def build_date_dimension(raw: DataFrame) -> DataFrame:
    """One row per distinct arrival or departure date with day, ISO week, month, year and weekday."""
    return date_events(arrival_dates(raw))


# Leading compass words that the state list writes as an initial and a dot (NORTH X -> N. X).
COMPASS_WORDS = ["NORTH", "SOUTH", "EAST", "WEST"]


def compass_short(c):
    """Shorten the leading compass word of an upper-cased name to its initial and a dot."""
    for word in COMPASS_WORDS:
        c = F.regexp_replace(c, f"^{word} ", f"{word[0]}. ")
    return c


def with_state_code(df: DataFrame, name_col: str, codes: CodeLists, out: str) -> DataFrame:
    """Add the state list's code for a full state name, matched upper-cased and untrimmed.

    A name that misses and starts with a compass word (North, South, East or
    West and a space, in any case) is retried with that word shortened, so
    ``North X`` and ``north x`` match ``N. X``. Both lookups are broadcast joins.
    """
    states = codes.inverted(STATE_LIST)
    name = F.col(name_col)
    keyed = encode_label(df, F.upper(name), states, "__exact")
    keyed = encode_label(keyed, compass_short(F.upper(name)), states, "__short")
    return keyed.withColumn(out, F.coalesce("__exact", "__short")).drop("__exact", "__short")


def build_temperatures(raw: DataFrame, codes: CodeLists) -> DataFrame:
    """Daily US city temperatures keyed by state code and city code.

    The state code is the state list's code whose label equals the upper-cased
    state name; a name that misses and starts with North, South, East or West is
    retried with that word shortened (North X matches ``N. X``). Rows without a
    reading, state code or city code are dropped; an impossible date becomes NULL
    and is kept.
    """
    return complete_temperatures(with_state_code(us_temperatures(raw), "State", codes, "stateCode"))


def us_temperatures(raw: DataFrame) -> DataFrame:
    """US readings without whole-row repeats."""
    return dedupe_rows(filter_equals(raw, "Country", "US").drop("Region", "Country"))


def complete_temperatures(keyed: DataFrame) -> DataFrame:
    """Rows of the temperatures fact from readings with a ``stateCode``; incomplete ones go."""
    keyed = keyed.withColumn("cityCode", composite_key("City", "stateCode"))
    kept = drop_incomplete(keyed, ["Month", "Day", "Year", "AvgTemperature", "stateCode", "cityCode"])
    return kept.select(
        "Month", "Day", "Year", "AvgTemperature", "stateCode", "cityCode",
        date_from_parts("Year", "Month", "Day").alias("temperatureDate"),
    )


def demographic_state_names(demographics: DataFrame, codes: CodeLists) -> DataFrame:
    """``(name, stateCode)``: upper-cased state names that the demographics give one known code each."""
    named = demographics.groupBy(F.upper("State").alias("name")).agg(
        F.min("state_code").alias("stateCode"),
        ((F.count("state_code") == F.count(F.lit(1))) & (F.min("state_code") == F.max("state_code"))).alias("__one"),
    )
    known = codes.entries(STATE_LIST).where(F.col("code") != STATE_OTHER_CODE)
    return named.where("__one").drop("__one").join(known, F.col("stateCode") == F.col("code"), "left_semi")


def recover_temperatures(raw: DataFrame, demographics: DataFrame, codes: CodeLists) -> DataFrame:
    """Readings that ``build_temperatures`` drops for their state's name only, keyed by the demographics' names.

    The state list abbreviates and misspells some names; the demographics write them in full.
    No reading is in both results.
    """
    missed = with_state_code(us_temperatures(raw), "State", codes, "stateCode").where(F.col("stateCode").isNull())
    names = demographic_state_names(demographics, codes)
    return complete_temperatures(missed.drop("stateCode").join(names, F.upper("State") == F.col("name")))


CITY_COLUMNS = [
    "City", "State", "median_age", "male_population", "female_population", "total_population",
    "number_of_veterans", "foreign_born", "average_household_size", "state_code", "city_code",
]


def build_cities(raw: DataFrame) -> DataFrame:
    """City dimension from city-by-race rows, with missing counts and household size imputed.

    Means are taken over all input rows, so a city weighs once per race row; all
    of them come from one aggregate pass, joined back as a one-row broadcast.
    """
    df = impute_means_and_ratios(
        raw, ["average_household_size"], ["number_of_veterans", "foreign_born", "male_population"],
        "total_population",
    )
    df = impute_remainder(df, "female_population", "total_population", "male_population")
    df = df.withColumn("city_code", composite_key("City", "state_code"))
    return df.select(*CITY_COLUMNS).distinct()


def build_population(raw: DataFrame) -> DataFrame:
    """City-by-race people counts, one row per distinct (city_code, race, count)."""
    return raw.select(
        composite_key("City", "state_code").alias("city_code"),
        F.col("Race").alias("race"),
        F.col("count"),
    ).distinct()


AIRPORT_COLUMNS = [
    "ident", "type", "name", "elevation_ft", "iso_country", "iso_region", "municipality",
    "gps_code", "iata_code", "local_code", "latitude", "longitude", "state_code", "city_code",
]


def build_airports(raw: DataFrame) -> DataFrame:
    """US airport dimension with formatted coordinates, filled codes and derived keys."""
    us = filter_equals(raw, "iso_country", "US")
    lon, lat = (round_half_even(c) for c in split_coordinates("coordinates"))
    df = us.withColumns(
        {
            "latitude": hemisphere_label(lat, "N", "S"),
            "longitude": hemisphere_label(lon, "E", "W"),
        }
    )
    df = fill_constant(df, {"elevation_ft": 0.0}).withColumn("elevation_ft", number_to_text("elevation_ft"))
    df = backfill_columns(
        df, "ident", {"gps_code": F.col("ident"), "local_code": F.col("ident"), "iata_code": suffix("ident", 3)}
    )
    df = fill_from_column(df, "municipality", "name")
    df = df.withColumn("state_code", suffix("iso_region", 2))
    df = df.withColumn("city_code", composite_key("municipality", "state_code"))
    return df.select(*AIRPORT_COLUMNS).distinct()


def quality_checks(cities: DataFrame, temperatures: DataFrame) -> DataFrame:
    """``(check_name, key)`` rows for the two referential checks between cities and temperatures.

    NULL keys are dropped on both sides before the anti joins, so one NULL can
    never hide a gap. Both sides are reduced to distinct keys first.
    """
    states = orphan_keys(cities, "state_code", temperatures, "stateCode")
    cities_missing = orphan_keys(temperatures, "cityCode", cities, "city_code")
    return states.select(F.lit("states_without_temperatures").alias("check_name"), F.col("key")).unionByName(
        cities_missing.select(F.lit("temperature_cities_without_city").alias("check_name"), F.col("key"))
    )


# Code lists already materialised, by application id, label file path and time of its last change.
_CODE_LISTS: dict[tuple, CodeLists] = {}


class Warehouse:
    """Raw inputs under one folder, with the code lists parsed once and shared by every plan."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.raw = RawTables(spark, root)

    @cached_property
    def codes(self) -> CodeLists:
        """The parsed code lists, materialised once per Spark application and version of the label file."""
        changed = self.raw.label_lines.agg(F.max("_metadata.file_modification_time")).first()[0]
        key = (self.spark.sparkContext.applicationId, self.raw.path("label_lines"), changed)
        if key not in _CODE_LISTS:
            _CODE_LISTS[key] = CodeLists.materialise(self.spark, parse_label_file(self.raw.label_lines))
        return _CODE_LISTS[key]

    def arrivals(self, decodes: Iterable[str] = ARRIVAL_DECODES) -> DataFrame:
        return build_arrivals(self.raw.arrival_records, self.codes, decodes)

    def temperatures(self) -> DataFrame:
        return build_temperatures(self.raw.city_temperature, self.codes)

    def cities(self) -> DataFrame:
        return build_cities(self.raw.city_demographics)

    def population(self) -> DataFrame:
        return build_population(self.raw.city_demographics)

    def airports(self) -> DataFrame:
        return build_airports(self.raw.airport_codes)

    def date_dimension(self) -> DataFrame:
        return build_date_dimension(self.raw.arrival_records)


# DuckDB definition of the arrivals fact (CTE ``arrivals``, after ``code_lists``),
# used by the tests as an independent statement of ``build_arrivals``.
ARRIVALS_SQL = r"""
arrivals AS (
  WITH typed AS (
    SELECT r.*,
      TRY_CAST(CASE WHEN isnan(r.cicid) THEN NULL ELSE trunc(r.cicid) END AS INTEGER) AS cicid_i,
      TRY_CAST(CASE WHEN isnan(r.i94yr) THEN NULL ELSE trunc(r.i94yr) END AS INTEGER) AS i94yr_i,
      TRY_CAST(CASE WHEN isnan(r.i94mon) THEN NULL ELSE trunc(r.i94mon) END AS INTEGER) AS i94mon_i,
      TRY_CAST(CASE WHEN isnan(r.i94cit) THEN NULL ELSE trunc(r.i94cit) END AS INTEGER) AS i94cit_i,
      TRY_CAST(CASE WHEN isnan(r.i94res) THEN NULL ELSE trunc(r.i94res) END AS INTEGER) AS i94res_i
    FROM arrival_records r
  ), modes AS (
    SELECT TRY_CAST(code AS DOUBLE) AS m, min(label) AS label FROM code_lists
    WHERE list_name = 'i94model' GROUP BY 1
  )
  SELECT t.cicid_i AS cicid, t.i94yr_i AS i94yr, t.i94mon_i AS i94mon, t.i94cit_i AS i94cit,
    t.i94res_i AS i94res, t.i94port, t.arrdate, t.i94mode,
    CASE WHEN s.label IS NULL THEN '99' ELSE t.i94addr END AS i94addr,
    t.depdate, t.i94bir, t.i94visa, t.count, t.dtadfile, t.visapost, t.occup, t.entdepa, t.entdepd,
    t.entdepu, t.matflag, t.biryear, t.dtaddto, t.gender, t.insnum, t.airline, t.admnum, t.fltno, t.visatype,
    c1.label AS descI94cit, c2.label AS descI94res, p.label AS newI94port,
    coalesce(m.label, 'Not reported') AS descrI94mode,
    coalesce(s.label, 'All Other Codes') AS descrI94addr,
    CASE WHEN t.arrdate IS NULL OR isnan(t.arrdate) THEN NULL
         ELSE DATE '1960-01-01' + CAST(floor(t.arrdate) AS INTEGER) END AS stdArrdate,
    CASE WHEN t.depdate IS NULL OR isnan(t.depdate) THEN NULL
         ELSE DATE '1960-01-01' + CAST(floor(t.depdate) AS INTEGER) END AS stdDepdate
  FROM typed t
  LEFT JOIN code_lists c1 ON c1.list_name = 'i94cntyl' AND c1.code = CAST(t.i94cit_i AS VARCHAR)
  LEFT JOIN code_lists c2 ON c2.list_name = 'i94cntyl' AND c2.code = CAST(t.i94res_i AS VARCHAR)
  LEFT JOIN code_lists p ON p.list_name = 'i94prtl' AND p.code = t.i94port
  LEFT JOIN modes m ON m.m = t.i94mode
  LEFT JOIN code_lists s ON s.list_name = 'i94addrl' AND s.code = t.i94addr
)"""


# DuckDB definition of the temperatures fact (CTE ``temperatures``, after ``code_lists``).
TEMPERATURES_SQL = r"""
temperatures AS (
  WITH us AS (
    SELECT DISTINCT State, City, Month, Day, Year, AvgTemperature FROM city_temperature WHERE Country = 'US'
  ), states AS (
    SELECT label, min(code) AS code FROM code_lists WHERE list_name = 'i94addrl' GROUP BY label
  ), keyed AS (
    SELECT us.*, coalesce(a.code, b.code) AS stateCode
    FROM us
    LEFT JOIN states a ON a.label = upper(us.State)
    LEFT JOIN states b ON b.label = regexp_replace(regexp_replace(regexp_replace(regexp_replace(
        upper(us.State), '^NORTH ', 'N. '), '^SOUTH ', 'S. '), '^EAST ', 'E. '), '^WEST ', 'W. ')
  )
  SELECT Month, Day, Year, AvgTemperature, stateCode, City || '_' || stateCode AS cityCode,
         try_strptime(CAST(Year AS VARCHAR) || '-' || lpad(CAST(Month AS VARCHAR), 2, '0') || '-'
                      || lpad(CAST(Day AS VARCHAR), 2, '0'), '%Y-%m-%d')::DATE AS temperatureDate
  FROM keyed
  WHERE Month IS NOT NULL AND Day IS NOT NULL AND Year IS NOT NULL AND AvgTemperature IS NOT NULL
    AND NOT isnan(AvgTemperature) AND stateCode IS NOT NULL AND City IS NOT NULL
)"""

# DuckDB definition of the city dimension (CTE ``cities``).
CITIES_SQL = r"""
cities AS (
  WITH m AS (
    SELECT avg(CASE WHEN isnan(average_household_size) THEN NULL ELSE average_household_size END) AS hh,
           avg(number_of_veterans) AS vet, avg(foreign_born) AS fb, avg(male_population) AS male,
           avg(total_population) AS tot
    FROM city_demographics
  ), filled AS (
    SELECT d.City, d.State, d.median_age,
      coalesce(d.male_population, TRY_CAST(trunc(d.total_population * m.male / m.tot) AS BIGINT)) AS male_population,
      d.female_population, d.total_population,
      coalesce(d.number_of_veterans, TRY_CAST(trunc(d.total_population * m.vet / m.tot) AS BIGINT))
        AS number_of_veterans,
      coalesce(d.foreign_born, TRY_CAST(trunc(d.total_population * m.fb / m.tot) AS BIGINT)) AS foreign_born,
      coalesce(CASE WHEN isnan(d.average_household_size) THEN NULL ELSE d.average_household_size END, m.hh)
        AS average_household_size,
      d.state_code
    FROM city_demographics d CROSS JOIN m
  )
  SELECT DISTINCT City, State, median_age, male_population,
    coalesce(female_population, total_population - male_population) AS female_population,
    total_population, number_of_veterans, foreign_born, average_household_size, state_code,
    City || '_' || state_code AS city_code
  FROM filled
)"""

# DuckDB definition of the US airport dimension (CTE ``airports``).
AIRPORTS_SQL = r"""
airports AS (
  WITH us AS (
    SELECT *,
      round_even(TRY_CAST(trim(split_part(coordinates, ',', 1)) AS DOUBLE) * 100, 0) / 100 AS lon,
      round_even(TRY_CAST(trim(CASE WHEN strpos(coordinates, ',') > 0
                 THEN substr(coordinates, strpos(coordinates, ',') + 1) END) AS DOUBLE) * 100, 0) / 100 AS lat,
      coalesce(municipality, '(' || name || ')') AS muni
    FROM airport_codes WHERE iso_country = 'US'
  )
  SELECT DISTINCT ident, type, name, CAST(coalesce(elevation_ft, 0.0) AS VARCHAR) AS elevation_ft,
    iso_country, iso_region, muni AS municipality, coalesce(gps_code, ident) AS gps_code,
    coalesce(iata_code, right(ident, 3)) AS iata_code, coalesce(local_code, ident) AS local_code,
    CAST(abs(lat) AS VARCHAR) || CASE WHEN lat > 0 THEN 'N' ELSE 'S' END AS latitude,
    CAST(abs(lon) AS VARCHAR) || CASE WHEN lon > 0 THEN 'E' ELSE 'W' END AS longitude,
    right(iso_region, 2) AS state_code, muni || '_' || right(iso_region, 2) AS city_code
  FROM us
)"""

# Prefix of every statement that reads the decoded facts and dimensions.
WAREHOUSE_WITH = ("WITH " + CODE_LISTS_SQL + "," + ARRIVALS_SQL + "," + TEMPERATURES_SQL + "," + CITIES_SQL
                  + "," + AIRPORTS_SQL + "\n")

RECOVERED_TEMPERATURES_SQL = WAREHOUSE_WITH + r""",
names AS (
  SELECT upper(State) AS name, min(state_code) AS code FROM city_demographics GROUP BY 1
  HAVING count(DISTINCT state_code) = 1 AND count(*) = count(state_code)
), listed AS (
  SELECT code, label FROM code_lists WHERE list_name = 'i94addrl'
), us AS (
  SELECT DISTINCT State, City, Month, Day, Year, AvgTemperature FROM city_temperature
  WHERE Country = 'US' AND Month IS NOT NULL AND Day IS NOT NULL AND Year IS NOT NULL AND City IS NOT NULL
    AND AvgTemperature IS NOT NULL AND NOT isnan(AvgTemperature)
)
SELECT Month, Day, Year, AvgTemperature, n.code AS stateCode, City || '_' || n.code AS cityCode,
       try_strptime(CAST(Year AS VARCHAR) || '-' || lpad(CAST(Month AS VARCHAR), 2, '0') || '-'
                    || lpad(CAST(Day AS VARCHAR), 2, '0'), '%Y-%m-%d')::DATE AS temperatureDate
FROM us JOIN names n ON n.name = upper(us.State)
WHERE n.code IN (SELECT code FROM listed WHERE code <> '99')
  AND upper(us.State) NOT IN (SELECT label FROM listed)
  AND regexp_replace(upper(us.State), '^(N|S|E|W)(ORTH|OUTH|AST|EST) ', '\1. ') NOT IN (SELECT label FROM listed)"""

BUILD_ARRIVALS_SQL = WAREHOUSE_WITH + "SELECT * FROM arrivals"
BUILD_TEMPERATURES_SQL = WAREHOUSE_WITH + "SELECT * FROM temperatures"
BUILD_CITIES_SQL = WAREHOUSE_WITH + "SELECT * FROM cities"
BUILD_AIRPORTS_SQL = WAREHOUSE_WITH + "SELECT * FROM airports"
BUILD_POPULATION_SQL = (
    "SELECT DISTINCT City || '_' || state_code AS city_code, Race AS race, count FROM city_demographics"
)
BUILD_DATE_DIMENSION_SQL = r"""
WITH d AS (
  SELECT DISTINCT x AS dateEvent FROM (
    SELECT unnest([
      CASE WHEN arrdate IS NULL OR isnan(arrdate) THEN NULL
           ELSE DATE '1960-01-01' + CAST(floor(arrdate) AS INTEGER) END,
      CASE WHEN depdate IS NULL OR isnan(depdate) THEN NULL
           ELSE DATE '1960-01-01' + CAST(floor(depdate) AS INTEGER) END]) AS x
    FROM arrival_records) WHERE x IS NOT NULL
)
SELECT dateEvent, CAST(day(dateEvent) AS INTEGER) AS day, CAST(week(dateEvent) AS INTEGER) AS week,
  CAST(month(dateEvent) AS INTEGER) AS month, CAST(year(dateEvent) AS INTEGER) AS year,
  CAST(dayofweek(dateEvent) + 1 AS INTEGER) AS weekday
FROM d"""
