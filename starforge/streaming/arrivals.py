"""Structured Streaming jobs over arrival files as they land in a folder.

- The decoded fact is stored batch by batch in the same way as batch loads store
  it, so streams and batch loads can fill one table.
- Other appending jobs (quarantine, date dimension) write through the Parquet file sink, whose commit log under ``_spark_metadata`` makes each batch
  visible exactly once, even when the job is stopped and restarted from its
  checkpoint; readers of the output folder never see uncommitted files.
- Running aggregates keep their counts in the checkpointed state store. Each
  batch writes the complete, small result table (one row per group) to a new
  folder, and readers take the newest complete one; a replayed batch rewrites its
  own folder instead of double counting.
- The watermarked job finalises daily counts once event time has passed them
  and drops records that arrive after that.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starforge.functions.dates import epoch_days_to_date
from starforge.operators.lookup import CodeLists
from starforge.plans.checks import late_record_aggregates, late_records
from starforge.plans.load import store_arrivals
from starforge.plans.quarantine import with_reasons
from starforge.plans.warehouse import WAREHOUSE_WITH, date_events, with_arrival_state
from starforge.schemas import ARRIVAL_RECORDS
from starforge.sources.files import newest_complete

# Watermark of the finalised daily counts: how long after a day's latest event
# time records for that day are still accepted.
LATE_ARRIVAL_TOLERANCE = "30 days"


def arrival_file_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Arrival files landing in ``source`` as a stream, read with the declared 28-column schema."""
    reader = spark.readStream.schema(ARRIVAL_RECORDS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _start(df: DataFrame, checkpoint: str, available_now: bool, query_name: str | None = None):
    writer = df.writeStream.option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime="0 seconds")
    return writer


def ingest_arrivals(stream: DataFrame, codes: CodeLists, out: str, checkpoint: str,
                    available_now: bool = True) -> StreamingQuery:
    """Decode each batch and add it to the arrivals fact, which batch loads may fill as well.

    A batch is a delivery named after the stream's checkpoint folder and its number, so a batch
    replayed after a stop replaces itself, and readers see the rows of all loads.
    """
    name = hashlib.sha256(checkpoint.encode()).hexdigest()[:12]

    def store(batch: DataFrame, batch_id: int) -> None:
        store_arrivals(batch, codes, out, f"s{name}-{batch_id}")

    return _start(stream, checkpoint, available_now).foreachBatch(store).start()


def quarantine_arrivals(stream: DataFrame, codes: CodeLists, out: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Append clean records under ``outcome=clean`` and failing ones, with reasons, under ``outcome=quarantine``."""
    tagged = with_reasons(stream, codes).withColumn(
        "outcome", F.when(F.size("reasons") > 0, F.lit("quarantine")).otherwise(F.lit("clean"))
    )
    w = _start(tagged, checkpoint, available_now).format("parquet").partitionBy("outcome")
    return w.outputMode("append").start(out)


def stream_dates(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append each arrival or departure date once, with its calendar parts.

    The set of dates already emitted lives in the state store of a streaming
    de-duplication, so a date seen again in a later batch (or after a restart)
    is not appended again. Dates are bounded by the calendar, not by volume.
    """
    both = F.array(epoch_days_to_date("arrdate"), epoch_days_to_date("depdate"))
    dates = stream.select(F.explode(both).alias("dateEvent")).where(F.col("dateEvent").isNotNull())
    new = date_events(dates.dropDuplicates(["dateEvent"]))
    return _start(new, checkpoint, available_now).format("parquet").outputMode("append").start(out)


def snapshot_writer(path: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function storing each batch's complete result in a folder of its own."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/{batch_id:012d}")

    return write


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete result of a running aggregate.

    A result is complete once its write has succeeded, so readers never see a part of one,
    also after a stop during a write.
    """
    newest = newest_complete(spark, path)
    if newest is None:
        raise FileNotFoundError(f"no complete result under {path}")
    return spark.read.parquet(newest)


def running_aggregate(agg: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep a streaming aggregate in the state store and store its complete result after each batch."""
    w = _start(agg, checkpoint, available_now).outputMode("complete").foreachBatch(snapshot_writer(out))
    return w.start()


def state_month_aggregate(stream: DataFrame, codes: CodeLists) -> DataFrame:
    """Running arrivals per bucketed state and arrival month; late records still update their month."""
    a = with_arrival_state(stream, codes).withColumn("__d", epoch_days_to_date("arrdate"))
    return a.groupBy(
        F.col("i94addr").alias("state"), F.year("__d").alias("year"), F.month("__d").alias("month")
    ).agg(F.count(F.lit(1)).alias("arrivals"))


def daily_port_aggregate(stream: DataFrame) -> DataFrame:
    """Running arrivals per port of entry and arrival day.

    Keys are (port, day), so even the busiest port spreads over one state entry
    per day, and map-side partial counts shrink its rows before the shuffle.
    """
    d = stream.select("i94port", epoch_days_to_date("arrdate").alias("arrival_date")).where(
        F.col("arrival_date").isNotNull()
    )
    return d.groupBy("i94port", "arrival_date").agg(F.count(F.lit(1)).alias("arrivals"))


def late_month_aggregate(stream: DataFrame) -> DataFrame:
    """Running per-arrival-month counts of records, dated records, late records and the longest delay."""
    lr = late_records(stream)
    return lr.groupBy(F.year("__arr").alias("year"), F.month("__arr").alias("month")).agg(*late_record_aggregates())


def finalised_daily_state_counts(stream: DataFrame, codes: CodeLists, out: str, checkpoint: str,
                                 tolerance: str = LATE_ARRIVAL_TOLERANCE,
                                 available_now: bool = True) -> StreamingQuery:
    """Daily arrivals per state, emitted once the watermark passes the day; later records are dropped.

    Event time is the arrival day. A day is emitted, and its state dropped, in
    the first batch whose watermark has passed it; a record for that day is
    dropped once the previous batch's watermark has passed it (Spark compares late
    rows against the previous batch's watermark). Days within the tolerance of
    the latest event time stay open, and unwritten, until later records move the
    watermark past them. The state store holds only those open days.
    """
    a = with_arrival_state(stream, codes).withColumn(
        "__event", epoch_days_to_date("arrdate").cast("timestamp")
    ).where(F.col("__event").isNotNull())
    counts = (
        a.withWatermark("__event", tolerance)
        .groupBy(F.col("i94addr").alias("state"), "__event")
        .agg(F.count(F.lit(1)).alias("arrivals"))
        .select("state", F.to_date("__event").alias("day"), "arrivals")
    )
    return _start(counts, checkpoint, available_now).format("parquet").outputMode("append").start(out)


# DuckDB statements of what the streams hold once their input is drained, used by
# the tests as independent definitions.
INGESTED_ARRIVALS_SQL = WAREHOUSE_WITH + """
SELECT cicid, i94addr, i94port, newI94port, descrI94mode, stdArrdate, stdDepdate FROM arrivals"""

DAILY_PORT_COUNTS_SQL = """
SELECT i94port, DATE '1960-01-01' + CAST(floor(arrdate) AS INTEGER) AS arrival_date, count(*) AS arrivals
FROM arrival_records WHERE arrdate IS NOT NULL AND NOT isnan(arrdate) GROUP BY ALL"""
