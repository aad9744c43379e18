"""Reports kept up to date by deliveries and by a stream, on small made-up rows."""

import datetime as dt

from pyspark.sql import functions as F

from starforge.plans.stored_summaries import store_summary, totals_by_delivery
from starforge.plans.warehouse import Warehouse
from starforge.streaming import overdue
from tests.fixtures import write_raw_tables


def test_summaries_add_up_and_repeats_add_nothing(spark, tmp_path):
    w = Warehouse(spark, write_raw_tables(spark, str(tmp_path / "raw")))
    records, path = w.raw.arrival_records.withColumn("admnum", F.col("cicid")), str(tmp_path / "summaries")
    # The later delivery is stored first; totals follow the dates all the same.
    assert store_summary(records.where("cicid = 4"), w.codes, path, "2016-06-01")
    assert store_summary(records.where("cicid < 4"), w.codes, path, "2016-05-01")
    (tmp_path / "summaries/2016-07-01/stopped").mkdir(parents=True)
    expected = [
        ("2016-05-01", "99", 2, 2, 1, 20, 20, 20), ("2016-05-01", "TX", 1, 1, 1, 9, 9, 9),
        ("2016-06-01", "99", 2, 2, 1, 20, 20, 20), ("2016-06-01", "TX", 2, 2, 2, 9, 20, 20),
    ]
    totals = [(str(row[0]), *row[1:]) for row in totals_by_delivery(spark, path).orderBy("delivery", "state").collect()]
    assert totals == expected
    assert not store_summary(records, w.codes, path, "2016-06-01")
    assert [(str(row[0]), *row[1:]) for row in totals_by_delivery(spark, path).orderBy("delivery", "state").collect()] == expected
    # A delivery without any record changes nothing, but has its rows.
    assert store_summary(records.where("false"), w.codes, path, "2016-07-01")
    assert totals_by_delivery(spark, path).where("delivery = '2016-07-01'").count() == 2


def test_overdue_visitors_are_reported_when_their_day_has_passed(spark, tmp_path):
    def land(*events):
        days = [(dt.date(2016, 1, day), number, kind, until and dt.date(2016, 1, until)) for day, number, kind, until in events]
        spark.createDataFrame(days, overdue.EVENTS).coalesce(1).write.mode("append").parquet(str(tmp_path / "events"))

    def report():
        events = overdue.event_file_stream(spark, str(tmp_path / "events"))
        overdue.report_overdue(events, str(tmp_path / "out"), str(tmp_path / "checkpoint")).awaitTermination()
        rows = spark.read.schema("admnum DOUBLE, admitted_until DATE").parquet(str(tmp_path / "out")).collect()
        return sorted((row.admnum, row.admitted_until.day) for row in rows)

    land((1, 1.0, "arrival", 5), (1, 1.0, "arrival", 5), (1, 2.0, "arrival", 5), (2, 3.0, "departure", None),
         (3, 4.0, "arrival", 9), (3, None, "arrival", 4))
    assert report() == []
    # On the last allowed day a visitor may still leave, also in a later file of that day.
    land((5, 5.0, "arrival", 5))
    land((5, 2.0, "departure", None), (5, 3.0, "arrival", 4))
    assert report() == []
    land((6, None, "clock", None))
    assert report() == [(1.0, 5), (5.0, 5)]
    # Leaving late changes nothing, nor does the same stay when it is recorded again.
    land((8, 1.0, "departure", None), (8, 1.0, "arrival", 5), (9, 6.0, "arrival", 2))
    assert report() == [(1.0, 5), (5.0, 5), (6.0, 2)]
    land((10, None, "clock", None))
    assert report() == [(1.0, 5), (4.0, 9), (5.0, 5), (6.0, 2)]


def test_visitors_are_followed_in_groups(spark, tmp_path):
    day = dt.date(2016, 1, 1)
    visitors = spark.range(100_000).select(
        F.lit(day).alias("day"), F.col("id").cast("double").alias("admnum"), F.lit("arrival").alias("kind"),
        F.date_add(F.lit(day), (F.col("id") % 3).cast("int")).alias("admitted_until"),
    )
    clock = spark.createDataFrame([(dt.date(2016, 1, 3), None, "clock", None)], overdue.EVENTS)
    visitors.union(clock).write.parquet(str(tmp_path / "events"))
    events = overdue.event_file_stream(spark, str(tmp_path / "events"))
    query = overdue.report_overdue(events, str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    query.awaitTermination()
    # One entry in the state store for each of 100,000 visitors would take a call of its own each time.
    assert 0 < max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress) <= overdue.GROUPS
    got = spark.read.parquet(str(tmp_path / "out"))
    assert got.count() == got.distinct().count() == 66_667
    assert got.where("admnum % 3 != datediff(admitted_until, DATE'2016-01-01') OR admnum % 3 = 2").count() == 0
