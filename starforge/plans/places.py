"""Reports over the city, population and airport dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.functions.scalars import composite_key, nan_to_null, present, split_part_double, suffix
from starforge.plans.warehouse import WAREHOUSE_WITH, Warehouse


def city_race_share(spark: SparkSession, root: str) -> DataFrame:
    """Each race group's share of the people counted across a city's race rows."""
    pop = Warehouse(spark, root).population().where(F.col("city_code").isNotNull())
    total = F.sum("count").over(Window.partitionBy("city_code"))
    out = pop.withColumn("__total", total)
    share = F.when(F.col("__total") != 0, F.col("count") / F.col("__total"))
    return out.select("city_code", "race", "count", share.alias("share"))


def state_population_by_race(spark: SparkSession, root: str) -> DataFrame:
    """People per state and race group, summed over the state's cities (repeated rows once)."""
    raw = Warehouse(spark, root).raw.city_demographics
    rows = raw.select("City", "state_code", "Race", "count").distinct()
    return rows.groupBy("state_code", F.col("Race").alias("race")).agg(
        F.sum("count").alias("people"), F.count_distinct("City").alias("cities")
    )


def airports_by_state_type(spark: SparkSession, root: str) -> DataFrame:
    """Number of US facilities per state code and facility type."""
    a = Warehouse(spark, root).airports()
    return a.groupBy("state_code", "type").agg(F.count(F.lit(1)).alias("facilities"))


def us_facilities(raw: DataFrame) -> DataFrame:
    return raw.where(F.col("iso_country") == "US").distinct().withColumn("state_code", suffix("iso_region", 2))


def airport_elevation_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Elevation statistics of US facilities per state over recorded elevations only."""
    us = us_facilities(Warehouse(spark, root).raw.airport_codes)
    elev = nan_to_null("elevation_ft")
    return us.groupBy("state_code").agg(
        F.count(F.lit(1)).alias("facilities"),
        F.count(F.when(present("elevation_ft"), F.lit(1))).alias("with_elevation"),
        F.avg(elev).alias("avg_elevation_ft"),
        F.min(elev).alias("min_elevation_ft"),
        F.max(elev).alias("max_elevation_ft"),
    )


def city_summary_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Per state: cities, summed population, foreign-born share and median-age range."""
    c = Warehouse(spark, root).cities()
    both = F.col("foreign_born").isNotNull() & F.col("total_population").isNotNull()
    return c.groupBy("state_code").agg(
        F.count_distinct("city_code").alias("cities"),
        F.sum("total_population").cast("bigint").alias("population"),
        F.try_divide(F.sum(F.when(both, F.col("foreign_born"))), F.sum(F.when(both, F.col("total_population"))))
        .alias("foreign_born_share"),
        F.min("median_age").alias("min_median_age"),
        F.max("median_age").alias("max_median_age"),
    )


def city_locations_from_airports(spark: SparkSession, root: str) -> DataFrame:
    """Approximate city location: mean unrounded coordinates of the US facilities serving it."""
    us = us_facilities(Warehouse(spark, root).raw.airport_codes).where(F.col("municipality").isNotNull())
    pts = us.select(
        composite_key("municipality", "state_code").alias("city_code"),
        split_part_double("coordinates", 0).alias("lon"),
        split_part_double("coordinates", 1).alias("lat"),
    ).where(F.col("lon").isNotNull() & F.col("lat").isNotNull())
    return pts.groupBy("city_code").agg(
        F.count(F.lit(1)).alias("facilities"),
        F.avg("lon").alias("mean_longitude"),
        F.avg("lat").alias("mean_latitude"),
    )


def port_to_temperature_links(spark: SparkSession, root: str) -> DataFrame:
    """Per port of entry: arrivals, and how many airports, cities and cities with temperatures it leads to."""
    w = Warehouse(spark, root)
    cities = w.cities().select("city_code").distinct().withColumn("__city", F.col("city_code"))
    readings = w.temperatures().select(F.col("cityCode").alias("city_code")).distinct()
    readings = readings.withColumn("__reading", F.col("city_code"))
    links = w.airports().join(cities, "city_code", "left").join(readings, "city_code", "left")
    linked = links.groupBy(F.col("iata_code").alias("__port")).agg(
        F.count_distinct("ident").alias("airports"),
        F.count_distinct("__city").alias("cities"),
        F.count_distinct(F.when(F.col("__city").isNotNull(), F.col("__reading"))).alias("temperature_cities"),
    )
    arrivals = w.raw.arrival_records.groupBy("i94port").agg(F.count(F.lit(1)).alias("arrivals"))
    out = arrivals.join(linked, F.col("i94port") == F.col("__port"), "left").drop("__port")
    return out.fillna(0, ["airports", "cities", "temperature_cities"])


# DuckDB statements of the reports above, used by the tests as independent definitions.
CITY_RACE_SHARE_SQL = """
WITH p AS (SELECT DISTINCT City || '_' || state_code AS city_code, Race AS race, count FROM city_demographics),
q AS (SELECT *, sum(count) OVER (PARTITION BY city_code) AS tot FROM p WHERE city_code IS NOT NULL)
SELECT city_code, race, count, CASE WHEN tot <> 0 THEN count / tot END AS share FROM q"""

STATE_POPULATION_BY_RACE_SQL = """
WITH r AS (SELECT DISTINCT City, state_code, Race, count FROM city_demographics)
SELECT state_code, Race AS race, CAST(sum(count) AS BIGINT) AS people, count(DISTINCT City) AS cities
FROM r GROUP BY ALL"""

AIRPORTS_BY_STATE_TYPE_SQL = WAREHOUSE_WITH + """
SELECT state_code, type, count(*) AS facilities FROM airports GROUP BY ALL"""

AIRPORT_ELEVATION_BY_STATE_SQL = """
WITH u AS (SELECT DISTINCT * FROM airport_codes WHERE iso_country = 'US'),
v AS (SELECT right(iso_region, 2) AS state_code,
             CASE WHEN isnan(elevation_ft) THEN NULL ELSE elevation_ft END AS e FROM u)
SELECT state_code, count(*) AS facilities, count(e) AS with_elevation, avg(e) AS avg_elevation_ft,
       min(e) AS min_elevation_ft, max(e) AS max_elevation_ft
FROM v GROUP BY ALL"""

CITY_SUMMARY_BY_STATE_SQL = WAREHOUSE_WITH + """
SELECT state_code, count(DISTINCT city_code) AS cities, CAST(sum(total_population) AS BIGINT) AS population,
  sum(foreign_born) FILTER (WHERE foreign_born IS NOT NULL AND total_population IS NOT NULL)
    / sum(total_population) FILTER (WHERE foreign_born IS NOT NULL AND total_population IS NOT NULL)
    AS foreign_born_share,
  min(median_age) AS min_median_age, max(median_age) AS max_median_age
FROM cities GROUP BY ALL"""

PORT_TO_TEMPERATURE_LINKS_SQL = WAREHOUSE_WITH + """
SELECT i94port, count(*) AS arrivals,
  (SELECT count(DISTINCT ident) FROM airports WHERE iata_code = i94port) AS airports,
  (SELECT count(DISTINCT city_code) FROM airports
   WHERE iata_code = i94port AND city_code IN (SELECT city_code FROM cities)) AS cities,
  (SELECT count(DISTINCT city_code) FROM airports
   WHERE iata_code = i94port AND city_code IN (SELECT city_code FROM cities)
     AND city_code IN (SELECT cityCode FROM temperatures)) AS temperature_cities
FROM arrival_records GROUP BY i94port"""

CITY_LOCATIONS_FROM_AIRPORTS_SQL = """
WITH u AS (SELECT DISTINCT * FROM airport_codes WHERE iso_country = 'US' AND municipality IS NOT NULL),
p AS (SELECT municipality || '_' || right(iso_region, 2) AS city_code,
             TRY_CAST(trim(split_part(coordinates, ',', 1)) AS DOUBLE) AS lon,
             TRY_CAST(trim(CASE WHEN strpos(coordinates, ',') > 0
                  THEN substr(coordinates, strpos(coordinates, ',') + 1) END) AS DOUBLE) AS lat FROM u)
SELECT city_code, count(*) AS facilities, avg(lon) AS mean_longitude, avg(lat) AS mean_latitude
FROM p WHERE lon IS NOT NULL AND lat IS NOT NULL GROUP BY ALL"""
