"""Publish each warehouse load as one version of all six tables.

A load writes only new folders. A version lists the folders that each table consists of, and appears
at once when all tables are written, so readers never mix tables of different loads. Facts and the
date dimension add a folder to those of the version before, so earlier rows aren't copied; the other
dimensions are written anew. Earlier versions stay readable. What a stopped load leaves is in no
version. Let one load run at a time.
"""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from starforge.plans.checks import unlinked_ports_frame
from starforge.plans.load import TABLE_ORDER, delivery_id, run_at_once, save_quality_reports, table_path
from starforge.plans.warehouse import Warehouse, arrival_dates, date_events
from starforge.schemas import STORED_TABLES
from starforge.sources.files import newest_complete, write_append, write_csv_report, write_partitioned
from starforge.sources.versions import read_folders

# First partition level of each table, which readers drop: the load that wrote the rows.
LOAD = "load"
GROWING = ("immigrations", "temperatures", "dateevents")


def current_version(spark: SparkSession, out: str) -> int:
    """The number of the newest version; 0 if there is none."""
    newest = newest_complete(spark, f"{out}/_versions")
    return int(newest.rsplit("/", 1)[1]) if newest else 0


def version_folders(spark: SparkSession, out: str, version: int) -> list[Row]:
    """``(table_name, delivery, folder)`` of a version: a few rows for each load."""
    return spark.read.parquet(f"{out}/_versions/{version:012d}").collect() if version else []


def _read(spark: SparkSession, out: str, name: str, listed: list) -> DataFrame:
    schema, _ = STORED_TABLES[name]
    folders = [folder for table, _, folder in listed if table == name]
    return read_folders(spark, table_path(out, name), schema, folders).select(*schema.fieldNames())


def read_version(spark: SparkSession, out: str, version: int | None = None) -> dict[str, DataFrame]:
    """All six tables of one version, by name; of the newest one unless a number is given."""
    listed = version_folders(spark, out, version or current_version(spark, out))
    if not listed:
        raise FileNotFoundError(f"no version is published under {out}")
    return {name: _read(spark, out, name, listed) for name in TABLE_ORDER}


def publish_load(spark: SparkSession, root: str, out: str, delivery: str | None = None) -> int:
    """Load one delivery of raw inputs on top of the newest version; returns the new version's number.

    ``delivery`` names it; without a name it is told by its content. A fact that holds the delivery
    already gains no row.
    """
    w = Warehouse(spark, root)
    number, load = current_version(spark, out), uuid.uuid4().hex[:12]
    listed = [tuple(row) for row in version_folders(spark, out, number) if row.table_name in GROWING]
    stored = {(table, name) for table, name, _ in listed}
    known = _read(spark, out, "dateevents", listed).select("dateEvent")

    def store(name: str, table: DataFrame, records: DataFrame | None = None) -> int:
        source = load if records is None else delivery or delivery_id(records)
        if (name, source) in stored:
            return 0
        by, folder = STORED_TABLES[name][1], f"{table_path(out, name)}/{LOAD}={load}"
        rows = write_partitioned(table, folder, by) if by else write_append(table, folder)
        listed.append((name, source, folder))
        return rows

    dates = date_events(arrival_dates(w.raw.arrival_records))
    run_at_once(spark, {
        "immigrations": partial(store, "immigrations", w.arrivals(), w.raw.arrival_records),
        "temperatures": partial(store, "temperatures", w.temperatures(), w.raw.city_temperature),
        "cities": partial(store, "cities", w.cities()),
        "population": partial(store, "population", w.population()),
        "airports": partial(store, "airports", w.airports()),
        "dateevents": partial(store, "dateevents", dates.join(known, "dateEvent", "left_anti")),
    })
    reports = f"{out}/checks/{load}"
    save_quality_reports(reports, _read(spark, out, "cities", listed), _read(spark, out, "temperatures", listed))
    write_csv_report(unlinked_ports_frame(w), f"{reports}/reports/unlinked_ports")
    listing = spark.createDataFrame(listed, "table_name STRING, delivery STRING, folder STRING")
    listing.coalesce(1).write.parquet(f"{out}/_versions/{number + 1:012d}")
    return number + 1


def version_row_counts(spark: SparkSession, out: str, version: int) -> DataFrame:
    """``(version, table_name, rows)`` read back from the tables of a version."""
    counts = None
    for name, table in read_version(spark, out, version).items():
        rows = table.agg(F.count(F.lit(1)).alias("rows"))
        rows = rows.select(F.lit(version).alias("version"), F.lit(name).alias("table_name"), "rows")
        counts = rows if counts is None else counts.union(rows)
    return counts
