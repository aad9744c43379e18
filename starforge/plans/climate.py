"""Temperature reports over the cleaned temperatures fact, alone and next to arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.config import checkpoint_dir
from starforge.operators.nearest import nearest_places
from starforge.plans.arrival_reports import daily_state_counts
from starforge.plans.places import CITY_LOCATIONS_FROM_AIRPORTS_SQL, city_locations_from_airports
from starforge.plans.warehouse import WAREHOUSE_WITH, Warehouse

EPOCH_1970 = "1970-01-01"
DAYS_PER_YEAR = 365.25


def dated(temps: DataFrame) -> DataFrame:
    return temps.where(F.col("temperatureDate").isNotNull())


def monthly_temperature_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Monthly mean, minimum and maximum daily temperature per state."""
    t = Warehouse(spark, root).temperatures()
    return t.groupBy("stateCode", "Year", "Month").agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("AvgTemperature").alias("avg_temperature"),
        F.min("AvgTemperature").alias("min_temperature"),
        F.max("AvgTemperature").alias("max_temperature"),
    )


def monthly_temperature_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Monthly mean daily temperature and number of days with a reading per city."""
    t = dated(Warehouse(spark, root).temperatures())
    return t.groupBy(
        "cityCode", F.year("temperatureDate").alias("year"), F.month("temperatureDate").alias("month")
    ).agg(
        F.count_distinct("temperatureDate").alias("days"),
        F.avg("AvgTemperature").alias("avg_temperature"),
    )


def state_daily_temperature(temps: DataFrame) -> DataFrame:
    return dated(temps).groupBy(
        F.col("stateCode").alias("__state"), F.col("temperatureDate").alias("__day")
    ).agg(F.avg("AvgTemperature").alias("avg_temperature"))


def state_day_arrivals_temperature(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per state and day next to the state's mean temperature that day.

    Temperatures are averaged per state and day before the join, so each
    (state, day) of arrivals meets at most one temperature row.
    """
    w = Warehouse(spark, root)
    daily = daily_state_counts(w.arrivals(["state", "dates"]))
    temps = state_daily_temperature(w.temperatures())
    out = daily.join(
        temps, (F.col("state") == F.col("__state")) & (F.col("arrival_date") == F.col("__day")), "left"
    )
    return out.select("state", F.col("arrival_date").alias("day"), "arrivals", "avg_temperature")


def temperature_arrivals_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation per state between daily arrivals and the state's daily mean temperature."""
    days = state_day_arrivals_temperature(spark, root).where(F.col("avg_temperature").isNotNull())
    x = F.col("arrivals").cast("double")
    y = F.col("avg_temperature")
    out = days.groupBy("state").agg(
        F.count(F.lit(1)).alias("days"),
        F.corr(x, y).alias("__r"),
        F.var_pop(x).alias("__vx"),
        F.var_pop(y).alias("__vy"),
    )
    ok = (F.col("days") >= 3) & (F.col("__vx") > 0) & (F.col("__vy") > 0)
    return out.select("state", "days", F.when(ok, F.col("__r")).alias("correlation"))


def temperature_day_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per city and year, days without a reading between the first and last reading."""
    t = dated(Warehouse(spark, root).temperatures())
    out = t.groupBy("cityCode", F.year("temperatureDate").alias("year")).agg(
        F.min("temperatureDate").alias("first_day"),
        F.max("temperatureDate").alias("last_day"),
        F.count_distinct("temperatureDate").alias("days_with_reading"),
    )
    span = F.datediff("last_day", "first_day") + 1
    return out.withColumn("missing_days", (span - F.col("days_with_reading")).cast("bigint"))


def temperature_daily_anomaly(spark: SparkSession, root: str) -> DataFrame:
    """Daily city temperature against the city's mean for the same calendar month over all years."""
    t = dated(Warehouse(spark, root).temperatures())
    daily = t.groupBy("cityCode", "temperatureDate").agg(F.avg("AvgTemperature").alias("temperature"))
    w = Window.partitionBy("cityCode", F.month("temperatureDate"))
    out = daily.withColumn("month_mean", F.avg("temperature").over(w))
    return out.select(
        "cityCode", "temperatureDate", "temperature", "month_mean",
        (F.col("temperature") - F.col("month_mean")).alias("anomaly"),
    )


def temperature_trend_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares temperature trend per city in degrees per year, from all its dated readings."""
    t = dated(Warehouse(spark, root).temperatures())
    x = F.datediff("temperatureDate", F.lit(EPOCH_1970)).cast("double")
    y = F.col("AvgTemperature")
    out = t.select("cityCode", x.alias("x"), y.alias("y")).groupBy("cityCode").agg(
        F.count(F.lit(1)).alias("readings"),
        F.covar_pop("x", "y").alias("__cxy"),
        F.var_pop("x").alias("__vx"),
        F.min("x").alias("__lo"),
        F.max("x").alias("__hi"),
        F.avg("y").alias("mean_temperature"),
    )
    slope = F.when(F.col("__lo") < F.col("__hi"), F.lit(DAYS_PER_YEAR) * F.col("__cxy") / F.col("__vx"))
    return out.select("cityCode", "readings", slope.alias("slope_per_year"), "mean_temperature")


def fill_city_temperatures(spark: SparkSession, root: str) -> DataFrame:
    """Monthly temperatures for cities without readings, from the nearest city that has them."""
    checkpoint_dir(spark)
    monthly = monthly_temperature_by_city(spark, root).checkpoint()
    places = city_locations_from_airports(spark, root).select(
        "city_code", F.col("mean_longitude").alias("longitude"), F.col("mean_latitude").alias("latitude")
    )
    with_readings = monthly.select(F.col("cityCode").alias("city_code")).distinct()
    cities = Warehouse(spark, root).cities().join(with_readings, "city_code", "left_anti")
    donors = places.join(with_readings, "city_code", "left_semi")
    nearest = nearest_places(places.join(cities, "city_code", "left_semi"), donors, "city_code")
    return nearest.join(monthly, F.col("nearest") == F.col("cityCode")).select(
        "city_code", "year", "month", F.col("nearest").alias("donor_city"), "distance_km", "avg_temperature"
    )


# DuckDB statements of the reports above, used by the tests as independent definitions.
MONTHLY_TEMPERATURE_BY_STATE_SQL = WAREHOUSE_WITH + """
SELECT stateCode, Year, Month, count(*) AS readings, avg(AvgTemperature) AS avg_temperature,
       min(AvgTemperature) AS min_temperature, max(AvgTemperature) AS max_temperature
FROM temperatures GROUP BY ALL"""

MONTHLY_TEMPERATURE_BY_CITY_SQL = WAREHOUSE_WITH + """
SELECT cityCode, CAST(year(temperatureDate) AS INTEGER) AS year, CAST(month(temperatureDate) AS INTEGER) AS month,
       count(DISTINCT temperatureDate) AS days, avg(AvgTemperature) AS avg_temperature
FROM temperatures WHERE temperatureDate IS NOT NULL GROUP BY ALL"""

FILL_CITY_TEMPERATURES_SQL = WAREHOUSE_WITH + f""",
monthly AS (
  SELECT cityCode, CAST(year(temperatureDate) AS INTEGER) AS year, CAST(month(temperatureDate) AS INTEGER) AS month,
         avg(AvgTemperature) AS avg_temperature
  FROM temperatures WHERE temperatureDate IS NOT NULL GROUP BY ALL
), places AS ({CITY_LOCATIONS_FROM_AIRPORTS_SQL}
), pairs AS (
  SELECT a.city_code, b.city_code AS donor_city,
    2 * 6371 * asin(least(1, sqrt(pow(sin(radians(b.mean_latitude - a.mean_latitude) / 2), 2)
      + cos(radians(a.mean_latitude)) * cos(radians(b.mean_latitude))
      * pow(sin(radians(b.mean_longitude - a.mean_longitude) / 2), 2)))) AS distance_km
  FROM places a, places b
  WHERE a.city_code IN (SELECT city_code FROM cities) AND a.city_code NOT IN (SELECT cityCode FROM monthly)
    AND b.city_code IN (SELECT cityCode FROM monthly)
), best AS (
  SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY city_code ORDER BY distance_km, donor_city) = 1
)
SELECT b.city_code, m.year, m.month, b.donor_city, b.distance_km, m.avg_temperature
FROM best b JOIN monthly m ON m.cityCode = b.donor_city"""

STATE_DAY_ARRIVALS_TEMPERATURE_SQL = WAREHOUSE_WITH + """,
a AS (SELECT i94addr AS state, stdArrdate AS day, count(*) AS arrivals FROM arrivals
      WHERE stdArrdate IS NOT NULL GROUP BY ALL),
t AS (SELECT stateCode, temperatureDate, avg(AvgTemperature) AS avg_temperature FROM temperatures
      WHERE temperatureDate IS NOT NULL GROUP BY ALL)
SELECT a.state, a.day, a.arrivals, t.avg_temperature
FROM a LEFT JOIN t ON t.stateCode = a.state AND t.temperatureDate = a.day"""

TEMPERATURE_DAY_GAPS_SQL = WAREHOUSE_WITH + """
SELECT cityCode, CAST(year(temperatureDate) AS INTEGER) AS year, min(temperatureDate) AS first_day,
       max(temperatureDate) AS last_day, count(DISTINCT temperatureDate) AS days_with_reading,
       CAST(max(temperatureDate) - min(temperatureDate) + 1 - count(DISTINCT temperatureDate) AS BIGINT)
         AS missing_days
FROM temperatures WHERE temperatureDate IS NOT NULL GROUP BY ALL"""

TEMPERATURE_DAILY_ANOMALY_SQL = WAREHOUSE_WITH + """,
d AS (SELECT cityCode, temperatureDate, avg(AvgTemperature) AS temperature FROM temperatures
      WHERE temperatureDate IS NOT NULL GROUP BY ALL),
m AS (SELECT *, avg(temperature) OVER (PARTITION BY cityCode, month(temperatureDate)) AS month_mean FROM d)
SELECT cityCode, temperatureDate, temperature, month_mean, temperature - month_mean AS anomaly FROM m"""

TEMPERATURE_TREND_BY_CITY_SQL = WAREHOUSE_WITH + """,
p AS (SELECT cityCode, CAST(temperatureDate - DATE '1970-01-01' AS DOUBLE) AS x, AvgTemperature AS y
      FROM temperatures WHERE temperatureDate IS NOT NULL)
SELECT cityCode, count(*) AS readings,
       CASE WHEN count(DISTINCT x) >= 2 THEN 365.25 * regr_slope(y, x) END AS slope_per_year,
       avg(y) AS mean_temperature
FROM p GROUP BY ALL"""

TEMPERATURE_ARRIVALS_CORRELATION_SQL = WAREHOUSE_WITH + """,
a AS (SELECT i94addr AS state, stdArrdate AS day, count(*) AS arrivals FROM arrivals
      WHERE stdArrdate IS NOT NULL GROUP BY ALL),
t AS (SELECT stateCode, temperatureDate, avg(AvgTemperature) AS avg_temperature FROM temperatures
      WHERE temperatureDate IS NOT NULL GROUP BY ALL),
j AS (SELECT a.state, CAST(a.arrivals AS DOUBLE) AS x, t.avg_temperature AS y FROM a
      JOIN t ON t.stateCode = a.state AND t.temperatureDate = a.day)
SELECT state, count(*) AS days,
       CASE WHEN count(*) >= 3 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS correlation
FROM j GROUP BY ALL"""
