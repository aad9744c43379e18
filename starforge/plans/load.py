"""Storing the star schema: the full warehouse run and incremental upkeep of stored tables.

``run_warehouse`` writes all six tables and the quality reports. Facts grow by
deliveries: each is stored under an identity of its own, so a further delivery
keeps every row stored before, and the same delivery sent again adds nothing. Dimensions are overwritten, and the date dimension only receives dates
it does not hold yet. A rerun after a stop at any point therefore leaves the same
stored tables as one uninterrupted run. Files of an unfinished write lie in
folders that readers skip.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from starforge.config import run_folder
from starforge.operators.lookup import CodeLists
from starforge.plans.checks import unlinked_ports_frame
from starforge.plans.warehouse import (
    WAREHOUSE_WITH,
    Warehouse,
    arrival_dates,
    build_arrivals,
    date_events,
    quality_checks,
    recover_temperatures,
)
from starforge.schemas import (
    DATE_EVENTS,
    IMMIGRATIONS_PARTITIONS,
    PORT_REPORT,
    REPORT_KEYS,
    STORED_TABLES,
    TEMPERATURES,
    TEMPERATURES_PARTITIONS,
)
from starforge.sources.files import (
    create_marker,
    folders_like,
    path_exists,
    read_csv,
    read_partitioned,
    write_append,
    write_csv_report,
    write_overwrite,
    write_partitioned,
)
from starforge.sources.versions import current_folders, read_folders

# Partition column that holds the identity of the delivery a fact row came with.
DELIVERY = "delivery"

# Folder inside a fact with the merged copies of its small files; plain readers of the fact skip it.
COMPACTED = "_compacted"

# Folder inside a fact with an empty file for each delivery that is stored in full.
FINISHED = "_deliveries"

TABLE_ORDER = ["immigrations", "temperatures", "cities", "population", "airports", "dateevents"]


def table_path(out: str, name: str) -> str:
    return f"{out.rstrip('/')}/{name}"


def fact_folders(spark: SparkSession, path: str, by: list[str]) -> dict[str, list[str]]:
    """The folders to read for the fact at ``path``, by the folder that their partition levels start from.

    A compacted fact has a list of folders: merged ones, and those whose rows the merged ones hold.
    """
    listed = current_folders(spark, path)
    if not listed:
        return {path: [path]}
    merged = [f"{path}/{folder}" for folder in listed if folder.startswith(f"{COMPACTED}/")]
    covered = set(listed)
    single = folders_like(spark, f"{path}{'/*=*' * len(by)}/{DELIVERY}=*")
    single = [folder for folder in single if folder_name(folder, by) not in covered]
    return {base: folders for base, folders in ((f"{path}/{COMPACTED}", merged), (path, single)) if folders}


def folder_name(folder: str, by: list[str]) -> str:
    """A delivery's folder without the path of the fact: one level per partition column and the delivery."""
    return "/".join(folder.split("/")[-len(by) - 1:])


def read_fact(spark: SparkSession, path: str, schema: StructType, by: list[str]) -> DataFrame:
    """Every row of a fact filled by deliveries, from merged files where a compaction made some."""
    parts = [read_folders(spark, base, schema, folders).select(*schema.fieldNames())
             for base, folders in fact_folders(spark, path, by).items()]
    return reduce(DataFrame.unionAll, parts)


def read_stored(spark: SparkSession, out: str, name: str) -> DataFrame:
    """Read a stored table back with its declared schema (partition columns typed)."""
    schema, parts = STORED_TABLES[name]
    path = table_path(out, name)
    if parts:
        return read_fact(spark, path, schema, parts)
    return spark.read.schema(schema).parquet(path)


def append_new_dates(spark: SparkSession, dates: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Append to the stored date dimension only the dates it lacks; returns (new rows, count).

    An empty append first makes sure the table exists, so the stored dates can
    always be read with the declared schema. The new rows are checkpointed
    before the append, so the plan that writes the table never reads it.
    Repeating the same load finds nothing new.
    """
    spark.createDataFrame([], DATE_EVENTS).write.mode("append").parquet(path)
    stored = spark.read.schema(DATE_EVENTS).parquet(path).select(F.col("dateEvent").alias("__d"))
    new = date_events(dates).join(stored, F.col("dateEvent") == F.col("__d"), "left_anti")
    new = new.checkpoint(eager=True)
    written = write_append(new, path)
    return new, written


def save_quality_reports(out: str, cities: DataFrame, temperatures: DataFrame) -> int:
    """Run the referential checks between cities and temperatures; save each check's keys as headed CSV.

    Each report's filter on the check name is pushed into its branch of the
    checks' union, so each write computes only its own check.
    """
    checks = quality_checks(cities, temperatures)
    written = 0
    for name in ("states_without_temperatures", "temperature_cities_without_city"):
        keys = checks.where(F.col("check_name") == name).select("key")
        written += write_csv_report(keys, table_path(out, f"reports/{name}"))
    return written


def delivery_id(records: DataFrame) -> str:
    """An identity of a delivery's content: the same rows give the same one, wherever they lie."""
    hashes = F.xxhash64(*records.columns)
    count, total, mixed = records.agg(
        F.count(F.lit(1)), F.coalesce(F.sum(F.pmod(hashes, F.lit(1 << 31))), F.lit(0)),
        F.coalesce(F.bit_xor(hashes), F.lit(0)),
    ).first()
    return f"d{count:x}-{total:x}-{mixed % (1 << 64):x}"


def store_delivery(df: DataFrame, path: str, by: list[str], delivery: str, gathered: bool = False) -> int:
    """Add a delivery to a stored fact; returns the rows written, none if it is there already.

    The delivery's identity is the last partition level, which readers drop. Rows of other
    deliveries stay, also in partitions that this one fills. A delivery that is stored in full leaves
    a marker, by which it is known when it comes again, also after a compaction. One without a
    marker, for example after a stop, replaces what it had written. ``gathered`` is for rows that
    have moved to their partitions already.
    """
    spark, marker = df.sparkSession, f"{path}/{FINISHED}/{delivery}"
    if path_exists(spark, marker):
        return 0
    mode = "replace" if path_exists(spark, path) else "append"
    rows = df.withColumn(DELIVERY, F.lit(delivery))
    written = write_partitioned(rows, path, [*by, DELIVERY], mode=mode, gathered=gathered)
    create_marker(spark, marker)
    return written


def store_arrivals(records: DataFrame, codes: CodeLists, path: str, delivery: str) -> int:
    """Decode a delivery of raw arrival records and add it to the stored fact; returns the rows written."""
    arrivals = build_arrivals(records, codes, gather=IMMIGRATIONS_PARTITIONS)
    return store_delivery(arrivals, path, IMMIGRATIONS_PARTITIONS, delivery, gathered=True)


def run_at_once(spark: SparkSession, jobs: dict[str, Callable[[], int]]) -> dict[str, int]:
    """Run independent jobs side by side, so that a small one doesn't leave the cluster idle.

    They keep the job group of the caller. If one fails, its error is raised when all have ended.
    """
    with ThreadPoolExecutor(len(jobs)) as pool:
        running = {name: pool.submit(inheritable_thread_target(spark)(job)) for name, job in jobs.items()}
    return {name: job.result() for name, job in running.items()}


def load_warehouse(spark: SparkSession, root: str, out: str, delivery: str | None = None) -> dict[str, int]:
    """Load one delivery of raw inputs under ``root`` into all six tables; rows written per table.

    ``delivery`` names it. Without a name, its rows are read once more to tell it by its content.
    """
    w = Warehouse(spark, root)
    records, temperatures = w.raw.arrival_records, w.temperatures()
    written = run_at_once(spark, {
        "immigrations": lambda: store_arrivals(
            records, w.codes, table_path(out, "immigrations"), delivery or delivery_id(records)
        ),
        "temperatures": lambda: store_delivery(
            temperatures, table_path(out, "temperatures"), TEMPERATURES_PARTITIONS, delivery or delivery_id(w.raw.city_temperature)
        ),
        "cities": lambda: write_overwrite(w.cities(), table_path(out, "cities")),
        "population": lambda: write_overwrite(w.population(), table_path(out, "population")),
        "airports": lambda: write_overwrite(w.airports(), table_path(out, "airports")),
        "dateevents": lambda: append_new_dates(
            spark, arrival_dates(records), table_path(out, "dateevents")
        )[1],
    })
    save_quality_reports(out, read_stored(spark, out, "cities"), read_stored(spark, out, "temperatures"))
    write_csv_report(unlinked_ports_frame(w), table_path(out, "reports/unlinked_ports"))
    return written


def rows_frame(spark: SparkSession, counts: dict[str, int], col: str) -> DataFrame:
    return spark.createDataFrame([(t, int(counts[t])) for t in TABLE_ORDER], f"table_name STRING, {col} BIGINT")


def run_warehouse(spark: SparkSession, root: str, out: str | None = None, delivery: str | None = None) -> DataFrame:
    """Build and store the star schema, run the quality checks; one row per table with rows written.

    Without ``out`` it goes to a new folder, where no earlier delivery can be mistaken for this one.
    """
    if out is None:
        out, delivery = run_folder(spark, "warehouse"), delivery or "first"
    return rows_frame(spark, load_warehouse(spark, root, out, delivery), "rows_written")


def stored_row_counts(spark: SparkSession, out: str) -> DataFrame:
    """``(table_name, rows)`` read back from storage for the six tables."""
    parts = [read_stored(spark, out, t).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(t).alias("table_name"), "rows") for t in TABLE_ORDER]
    res = parts[0]
    for p in parts[1:]:
        res = res.unionByName(p)
    return res


def read_quality_report(spark: SparkSession, out: str) -> DataFrame:
    """The stored quality reports as ``(check_name, key)`` rows."""
    parts = []
    for name in ("states_without_temperatures", "temperature_cities_without_city"):
        keys = read_csv(spark, table_path(out, f"reports/{name}"), schema=REPORT_KEYS)
        parts.append(keys.select(F.lit(name).alias("check_name"), "key"))
    return parts[0].unionByName(parts[1])


def _load_one(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    out = run_folder(spark, name)
    _, parts = STORED_TABLES[name]
    path = table_path(out, name)
    if parts:
        write_partitioned(df, path, parts, mode="append")
    else:
        write_overwrite(df, path)
    return read_stored(spark, out, name)


def load_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Append the decoded arrivals fact partitioned by state, year and month; returns the stored fact."""
    return _load_one(spark, "immigrations", Warehouse(spark, root).arrivals())


def load_temperatures(spark: SparkSession, root: str) -> DataFrame:
    """Append the cleaned temperatures fact partitioned by state, year and month; returns the stored fact."""
    return _load_one(spark, "temperatures", Warehouse(spark, root).temperatures())


def load_cities(spark: SparkSession, root: str) -> DataFrame:
    """Overwrite the imputed city dimension; returns the stored table."""
    return _load_one(spark, "cities", Warehouse(spark, root).cities())


def load_population(spark: SparkSession, root: str) -> DataFrame:
    """Overwrite the city-by-race population dimension; returns the stored table."""
    return _load_one(spark, "population", Warehouse(spark, root).population())


def load_airports(spark: SparkSession, root: str) -> DataFrame:
    """Overwrite the US airport dimension; returns the stored table."""
    return _load_one(spark, "airports", Warehouse(spark, root).airports())


def load_date_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Merge every arrival and departure date into a stored date dimension; returns the stored table."""
    path = table_path(run_folder(spark, "dateevents"), "dateevents")
    append_new_dates(spark, arrival_dates(Warehouse(spark, root).raw.arrival_records), path)
    return spark.read.schema(DATE_EVENTS).parquet(path)


def months(df: DataFrame, first: int, last: int) -> DataFrame:
    return df.where(F.col("i94mon").between(float(first), float(last)))


def append_dates_in_two_loads(spark: SparkSession, root: str) -> DataFrame:
    """Incremental date upkeep: store months 1-6, then merge months 6-12; returns the dates added.

    The second merge reads the stored table only through a checkpointed anti
    join, so it never reads and writes the same path in one plan.
    """
    raw = Warehouse(spark, root).raw.arrival_records
    path = table_path(run_folder(spark, "dateevents"), "dateevents")
    append_new_dates(spark, arrival_dates(months(raw, 1, 6)), path)
    added, _ = append_new_dates(spark, arrival_dates(months(raw, 6, 12)), path)
    return added


def partition_counts(fact: DataFrame, by: list[str]) -> DataFrame:
    return fact.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"))


def reload_arrival_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Load months 1-6, then reload months 4-6 replacing only the partitions the reload covers.

    Returns one row per stored (i94addr, i94yr, i94mon) partition with its row count.
    """
    w = Warehouse(spark, root)
    path = table_path(run_folder(spark, "reload"), "immigrations")
    write_partitioned(build_month_span(w, 1, 6), path, IMMIGRATIONS_PARTITIONS, mode="append")
    write_partitioned(build_month_span(w, 4, 6), path, IMMIGRATIONS_PARTITIONS, mode="replace")
    stored = read_partitioned(spark, path, STORED_TABLES["immigrations"][0])
    return partition_counts(stored, IMMIGRATIONS_PARTITIONS)


def build_month_span(w: Warehouse, first: int, last: int) -> DataFrame:
    return build_arrivals(months(w.raw.arrival_records, first, last), w.codes)


def read_partitioned_facts(spark: SparkSession, root: str) -> DataFrame:
    """Store the temperatures fact partitioned by state, year and month and read it back typed."""
    out = run_folder(spark, "temperatures")
    path = table_path(out, "temperatures")
    write_partitioned(Warehouse(spark, root).temperatures(), path, TEMPERATURES_PARTITIONS, mode="append")
    return read_stored(spark, out, "temperatures")


def recover_dropped_temperatures(spark: SparkSession, root: str) -> DataFrame:
    """Add the readings lost to unlisted state names to the stored temperatures fact; returns them.

    They are a delivery of their own, so recovering them again adds nothing.
    """
    w = Warehouse(spark, root)
    path = table_path(run_folder(spark, "temperatures"), "temperatures")
    source = delivery_id(w.raw.city_temperature)
    store_delivery(w.temperatures(), path, TEMPERATURES_PARTITIONS, source)
    recovered = recover_temperatures(w.raw.city_temperature, w.raw.city_demographics, w.codes)
    store_delivery(recovered, path, TEMPERATURES_PARTITIONS, f"recovered-{source}")
    stored = read_partitioned(spark, path, StructType([*TEMPERATURES.fields, StructField(DELIVERY, StringType())]))
    return stored.where(F.col(DELIVERY) == f"recovered-{source}").select(*TEMPERATURES.fieldNames())


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Referential checks between the built cities and temperatures, saved as CSV reports and read back."""
    w = Warehouse(spark, root)
    out = run_folder(spark, "quality")
    save_quality_reports(out, w.cities(), w.temperatures())
    return read_quality_report(spark, out)


def unlinked_ports(spark: SparkSession, root: str) -> DataFrame:
    """Arrival ports of entry matching no US facility's IATA code, saved as a CSV report and read back."""
    path = table_path(run_folder(spark, "reports"), "unlinked_ports")
    write_csv_report(unlinked_ports_frame(Warehouse(spark, root)), path)
    return read_csv(spark, path, schema=PORT_REPORT)


# DuckDB statements of the storage jobs' results, used by the tests as independent definitions.
_DATES_OF = r"""
SELECT DISTINCT x AS dateEvent FROM (
  SELECT unnest([
    CASE WHEN arrdate IS NULL OR isnan(arrdate) THEN NULL
         ELSE DATE '1960-01-01' + CAST(floor(arrdate) AS INTEGER) END,
    CASE WHEN depdate IS NULL OR isnan(depdate) THEN NULL
         ELSE DATE '1960-01-01' + CAST(floor(depdate) AS INTEGER) END]) AS x
  FROM arrival_records WHERE i94mon BETWEEN {lo} AND {hi}) WHERE x IS NOT NULL"""

APPEND_NEW_DATES_SQL = (
    "WITH a AS (" + _DATES_OF.format(lo=1, hi=6) + "), b AS (" + _DATES_OF.format(lo=6, hi=12) + "), "
    "d AS (SELECT dateEvent FROM b EXCEPT SELECT dateEvent FROM a) "
    "SELECT dateEvent, CAST(day(dateEvent) AS INTEGER) AS day, CAST(week(dateEvent) AS INTEGER) AS week, "
    "CAST(month(dateEvent) AS INTEGER) AS month, CAST(year(dateEvent) AS INTEGER) AS year, "
    "CAST(dayofweek(dateEvent) + 1 AS INTEGER) AS weekday FROM d"
)

RELOAD_ARRIVAL_PARTITIONS_SQL = WAREHOUSE_WITH + """
SELECT i94addr, i94yr, i94mon, count(*) AS rows FROM arrivals WHERE i94mon BETWEEN 1 AND 6 GROUP BY ALL"""

_TABLE_ROWS = WAREHOUSE_WITH + """
SELECT 'immigrations' AS table_name, (SELECT count(*) FROM arrivals) AS {col}
UNION ALL SELECT 'temperatures', (SELECT count(*) FROM temperatures)
UNION ALL SELECT 'cities', (SELECT count(*) FROM cities)
UNION ALL SELECT 'population', (SELECT count(*) FROM (SELECT DISTINCT City || '_' || state_code, Race, count
                                                    FROM city_demographics))
UNION ALL SELECT 'airports', (SELECT count(*) FROM airports)
UNION ALL SELECT 'dateevents', (SELECT count(*) FROM (""" + _DATES_OF.format(lo=-1e9, hi=1e9) + "))"

RUN_WAREHOUSE_SQL = _TABLE_ROWS.replace("{col}", "rows_written")
STORED_TABLE_ROWS_SQL = _TABLE_ROWS.replace("{col}", "rows")
