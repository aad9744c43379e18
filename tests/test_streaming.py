"""Streaming jobs over small made-up arrival files: exactly-once appends, restarts, watermarks."""

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from starforge.operators.lookup import CodeLists
from starforge.plans.load import delivery_id, store_delivery
from starforge.plans.warehouse import build_arrivals
from starforge.schemas import ARRIVAL_RECORDS, IMMIGRATIONS, IMMIGRATIONS_PARTITIONS, LABEL_LINES
from starforge.sources.files import read_partitioned
from starforge.sources.labels import parse_label_file
from starforge.streaming import arrivals as streaming
from tests.fixtures import label_rows

WIDTH = len(ARRIVAL_RECORDS.fields)


def record(cicid, arrdate, state="TX", port="ALD", depdate=None):
    # Made-up arrival record: number, year, month, citizenship, residence, port, dates, mode, state.
    row = (float(cicid), 2016.0, 4.0, 1.0, 1.0, port, arrdate, 1.0, state, depdate)
    return row + (None,) * (WIDTH - len(row))


@pytest.fixture(scope="module")
def codes(spark):
    return CodeLists.materialise(spark, parse_label_file(spark.createDataFrame(label_rows(), LABEL_LINES)))


def land(spark, folder, rows, pause=0.0):
    # Files are taken oldest first; a pause keeps modification times apart when order matters.
    time.sleep(pause)
    spark.createDataFrame(rows, ARRIVAL_RECORDS).coalesce(1).write.mode("append").parquet(folder)


def test_ingest_appends_each_file_once(spark, codes, tmp_path):
    src, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    first = [record(1, 20545.0), record(2, 20546.0, state="zz"), record(2, 20546.0, state="zz")]
    land(spark, src, first)
    land(spark, src, [record(3, 20547.0, port="QQQ")])
    streaming.ingest_arrivals(streaming.arrival_file_stream(spark, src, 1), codes, out, ck).awaitTermination()
    # Rerunning from the same checkpoint with nothing new appends nothing.
    streaming.ingest_arrivals(streaming.arrival_file_stream(spark, src, 1), codes, out, ck).awaitTermination()
    assert spark.read.schema(IMMIGRATIONS).parquet(out).count() == 4
    land(spark, src, [record(4, 20548.0)])
    streaming.ingest_arrivals(streaming.arrival_file_stream(spark, src, 1), codes, out, ck).awaitTermination()
    stored = spark.read.schema(IMMIGRATIONS).parquet(out)
    batch = build_arrivals(spark.read.schema(ARRIVAL_RECORDS).parquet(src), codes)
    key = ["cicid", "i94addr", "newI94port", "stdArrdate"]
    assert sorted(map(tuple, stored.select(*key).collect()), key=repr) == sorted(
        map(tuple, batch.select(*key).collect()), key=repr)
    assert stored.where(F.col("i94addr") == "99").count() == 2


def test_running_counts_and_dates_after_restart(spark, codes, tmp_path):
    src = str(tmp_path / "in")
    land(spark, src, [record(1, 20545.0, depdate=20550.0), record(2, 20545.0)])
    land(spark, src, [record(3, 20455.0), record(4, 20545.0, state="OH", depdate=20550.0)])
    counts_out, counts_ck = str(tmp_path / "counts"), str(tmp_path / "counts_ck")
    dates_out, dates_ck = str(tmp_path / "dates"), str(tmp_path / "dates_ck")
    for _ in range(2):
        streaming.running_aggregate(
            streaming.state_month_aggregate(streaming.arrival_file_stream(spark, src, 1), codes),
            counts_out, counts_ck).awaitTermination()
        streaming.stream_dates(streaming.arrival_file_stream(spark, src, 1), dates_out, dates_ck).awaitTermination()
    # A result whose write was stopped is not read.
    (tmp_path / "counts" / "999999999999").mkdir()
    got = sorted(tuple(r) for r in streaming.read_snapshot(spark, counts_out).collect())
    assert got == [("OH", 2016, 4, 1), ("TX", 2016, 1, 1), ("TX", 2016, 4, 2)]
    dates = sorted(r.dateEvent for r in spark.read.parquet(dates_out).collect())
    assert dates == [dt.date(2016, 1, 2), dt.date(2016, 4, 1), dt.date(2016, 4, 6)]


def test_watermark_drops_records_behind_it(spark, codes, tmp_path):
    src, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    land(spark, src, [record(1, 20545.0), record(2, 20545.0)])
    land(spark, src, [record(3, 20645.0)], pause=1.5)
    land(spark, src, [record(4, 20646.0)], pause=1.5)
    # Arrives two batches after event time moved 100 days past its day: dropped.
    land(spark, src, [record(5, 20545.0)], pause=1.5)
    land(spark, src, [record(6, 20700.0)], pause=1.5)
    streaming.finalised_daily_state_counts(
        streaming.arrival_file_stream(spark, src, 1), codes, out, ck, tolerance="30 days").awaitTermination()
    got = {(r.state, r.day): r.arrivals for r in spark.read.parquet(out).collect()}
    assert got[("TX", dt.date(2016, 4, 1))] == 2
    assert ("TX", dt.date(2016, 7, 10)) in got


def test_streams_and_batch_loads_share_a_fact(spark, codes, tmp_path):
    src, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")

    def batch_load(*rows):
        records = spark.createDataFrame(rows, ARRIVAL_RECORDS)
        store_delivery(build_arrivals(records, codes), out, IMMIGRATIONS_PARTITIONS, delivery_id(records))

    def stored():
        return sorted(r.cicid for r in read_partitioned(spark, out, IMMIGRATIONS).collect())

    batch_load(record(1, 20545.0), record(1, 20545.0))
    land(spark, src, [record(2, 20545.0)])
    stream = lambda: streaming.arrival_file_stream(spark, src, 1)
    streaming.ingest_arrivals(stream(), codes, out, ck).awaitTermination()
    assert stored() == [1, 1, 2]
    batch_load(record(3, 20545.0))
    assert stored() == [1, 1, 2, 3]
    # A delivery sent again and a batch replayed from a lost commit add nothing.
    batch_load(record(1, 20545.0), record(1, 20545.0))
    for commit in (tmp_path / "ck" / "commits").iterdir():
        commit.unlink()
    streaming.ingest_arrivals(stream(), codes, out, ck).awaitTermination()
    assert stored() == [1, 1, 2, 3]
