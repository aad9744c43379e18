"""Laws the loaders and reports must keep on the real tables, odd rows included."""

import math

import pytest
from pyspark.sql import functions as F

from starforge.config import run_folder
from starforge.plans import arrival_reports, load, quarantine
from starforge.plans.warehouse import STATE_LIST, Warehouse, arrival_dates, build_date_dimension
from starforge.schemas import IMMIGRATIONS, IMMIGRATIONS_PARTITIONS
from starforge.sources.files import read_partitioned, write_partitioned

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_arrivals_keep_every_row(spark, data_root, scale):
    w = Warehouse(spark, str(data_root / scale))
    assert w.arrivals().count() == w.raw.arrival_records.count()


@pytest.mark.parametrize("scale", SCALES)
def test_state_month_counts_sum_to_records(spark, data_root, scale):
    root = str(data_root / scale)
    w = Warehouse(spark, root)
    out = arrival_reports.arrivals_by_state_month(spark, root)
    assert out.agg(F.sum("arrivals")).first()[0] == w.raw.arrival_records.count()
    listed = {r.code for r in w.codes.entries(STATE_LIST).collect()}
    assert {r.state for r in out.select("state").distinct().collect()} <= listed


@pytest.mark.parametrize("scale", SCALES)
def test_date_merge_is_incremental_and_idempotent(spark, data_root, scale):
    root = str(data_root / scale)
    raw = Warehouse(spark, root).raw.arrival_records
    added = load.append_dates_in_two_loads(spark, root)
    first_half = {r.dateEvent for r in arrival_dates(load.months(raw, 1, 6)).collect()}
    assert not first_half & {r.dateEvent for r in added.collect()}
    path = f"{run_folder(spark, 'dates-twice')}/dateevents"
    load.append_new_dates(spark, arrival_dates(raw), path)
    _, again = load.append_new_dates(spark, arrival_dates(raw), path)
    assert again == 0
    stored = spark.read.parquet(path)
    assert stored.count() == stored.select("dateEvent").distinct().count()
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, build_date_dimension(raw).collect()))


def test_reload_replaces_only_touched_partitions(spark, data_root):
    root = str(data_root / "sf0.01")
    w = Warehouse(spark, root)
    got = {(r.i94addr, r.i94yr, r.i94mon): r.rows for r in load.reload_arrival_partitions(spark, root).collect()}
    want = {
        (r.i94addr, r.i94yr, r.i94mon): r["count"]
        for r in load.build_month_span(w, 1, 6).groupBy(*IMMIGRATIONS_PARTITIONS).count().collect()
    }
    assert got == want


def test_partition_types_survive_storage(spark, data_root):
    w = Warehouse(spark, str(data_root / "sf0.01"))
    only_99 = w.arrivals().where(F.col("i94addr") == "99")
    path = f"{run_folder(spark, 'only99')}/immigrations"
    written = write_partitioned(only_99, path, IMMIGRATIONS_PARTITIONS)
    back = read_partitioned(spark, path, IMMIGRATIONS)
    assert back.schema == IMMIGRATIONS
    assert back.count() == written == only_99.count()
    assert {r.i94addr for r in back.select("i94addr").distinct().collect()} == {"99"}


def test_run_warehouse_counts_match_storage(spark, data_root):
    root = str(data_root / "sf0.01")
    out = run_folder(spark, "warehouse-test")
    written = {r.table_name: r.rows_written for r in load.run_warehouse(spark, root, out).collect()}
    stored = {r.table_name: r.rows for r in load.stored_row_counts(spark, out).collect()}
    assert written == stored
    w = Warehouse(spark, root)
    assert written["immigrations"] == w.raw.arrival_records.count()
    assert written["cities"] == w.cities().count()
    # A second full run changes nothing: facts replace their own partitions, dates only append new ones.
    load.load_warehouse(spark, root, out)
    assert {r.table_name: r.rows for r in load.stored_row_counts(spark, out).collect()} == stored


@pytest.mark.parametrize("scale", SCALES)
def test_quarantine_partitions_the_input(spark, data_root, scale):
    w = Warehouse(spark, str(data_root / scale))
    out = run_folder(spark, "quarantine-test")
    counts = quarantine.split_load(spark, w.raw.arrival_records, w.codes, out)
    assert counts["clean"] + counts["quarantine"] == w.raw.arrival_records.count()
    clean = quarantine.read_outcome(spark, out, "clean", counts["clean"])
    assert clean.count() == counts["clean"] and clean.where(F.size("reasons") > 0).count() == 0


def test_imputation_leaves_present_values(spark, data_root):
    w = Warehouse(spark, str(data_root / "odd"))
    raw = w.raw.city_demographics
    cities = w.cities()
    for c in ["male_population", "number_of_veterans", "foreign_born", "average_household_size"]:
        present = {(r.City, r.state_code, r[c]) for r in raw.where(F.col(c).isNotNull()).collect()}
        built = {(r.City, r.state_code, r[c]) for r in cities.collect()}
        assert present <= built


def test_shares_sum_to_one(spark, data_root):
    root = str(data_root / "sf0.01")
    for fn, key in [(arrival_reports.visatype_share_by_state, ["state"]),
                    (arrival_reports.arrivals_by_airline_month, ["year", "month"])]:
        sums = fn(spark, root).groupBy(*key).agg(F.sum("share").alias("s")).collect()
        assert all(math.isclose(r.s, 1.0, rel_tol=1e-9) for r in sums)
