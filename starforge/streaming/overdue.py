"""Report visitors who are still here after the date they were admitted until, while events stream in.

Events come in date order as ``(day DATE, admnum DOUBLE, kind STRING, admitted_until DATE)``:

- ``arrival``: the visitor came on this day and may stay until ``admitted_until``;
- ``departure``: the visitor left;
- ``clock``: nothing but the day itself, for days on which nobody comes or goes.

A visitor is overdue once the stream has passed ``admitted_until`` without a departure dated on or
before it. A later departure doesn't withdraw the report.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

EVENTS = "day DATE, admnum DOUBLE, kind STRING, admitted_until DATE"

_DAY_MS = 86_400_000
# Visitors are followed in this many groups, each by one call per batch. A hundred million visitors
# make groups of about 100,000, a few megabytes each.
GROUPS = 1024
# Each field holds pairs of an admission number and a day number: first departures, dates still
# ahead, dates reported.
_STATE = "departed BINARY, ahead BINARY, reported BINARY"
_PAIR = np.dtype([("admnum", "<f8"), ("day", "<i4")])


def event_file_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Event files landing in ``source`` as a stream; the oldest files are read first."""
    reader = spark.readStream.schema(EVENTS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _pairs(events: pd.DataFrame, name: str) -> np.ndarray:
    """Distinct pairs of admission number and day, in order; events without either are left out."""
    known = events[["admnum", name]].dropna()
    pairs = np.empty(len(known), _PAIR)
    pairs["admnum"], pairs["day"] = known["admnum"], known[name]
    return np.unique(pairs)


def _first_days(pairs: np.ndarray) -> np.ndarray:
    """The earliest day of each admission number."""
    pairs = np.unique(pairs)
    return pairs[np.unique(pairs["admnum"], return_index=True)[1]]


def _left_in_time(pairs: np.ndarray, departed: np.ndarray) -> np.ndarray:
    """Whether the visitor of each pair left on its day or before."""
    if not len(departed):
        return np.zeros(len(pairs), bool)
    at = np.minimum(np.searchsorted(departed["admnum"], pairs["admnum"]), len(departed) - 1)
    return (departed["admnum"][at] == pairs["admnum"]) & (departed["day"][at] <= pairs["day"])


def _follow_visitors(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Take in the events of a group of visitors, then report the dates that the stream has passed."""
    stored = state.get if state.exists else (b"", b"", b"")
    departed, ahead, reported = (np.frombuffer(field, _PAIR) for field in stored)
    if not state.hasTimedOut:
        for events in batches:
            departed = _first_days(np.concatenate([departed, _pairs(events, "departed")]))
            ahead = np.union1d(ahead, _pairs(events, "until"))
    # Who left in time is never overdue for that date.
    ahead = np.setdiff1d(ahead[~_left_in_time(ahead, departed)], reported, assume_unique=True)
    now = state.getCurrentWatermarkMs()
    passed = ahead["day"].astype(np.int64) * _DAY_MS < now
    overdue, ahead = ahead[passed], ahead[~passed]
    reported = np.union1d(reported, overdue)
    state.update((departed.tobytes(), ahead.tobytes(), reported.tobytes()))
    if len(ahead):
        state.setTimeoutTimestamp(max(int(ahead["day"].min()) * _DAY_MS, now + 1))
    if len(overdue):
        yield pd.DataFrame({"admnum": overdue["admnum"], "until": overdue["day"]})


def overdue_visitors(events: DataFrame) -> DataFrame:
    """Each overdue ``(admnum, admitted_until)`` once, however often its events repeat.

    An admission number keeps its first departure and the admitted-until dates that it may miss or has
    missed in the state store, as a departure counts also if it comes before the arrival. So state grows
    with the number of visitors, but not with their events. Events without a number are left out.
    """
    # A day is over when an event of a later one has come; until then its events are no late ones.
    timed = events.withColumn("at", F.timestamp_seconds(F.unix_date("day") * 86_400)).withWatermark("at", "1 hour")
    followed = timed.select(
        "at", "admnum", F.pmod(F.xxhash64("admnum"), F.lit(GROUPS)).alias("visitors"),
        F.when(F.col("kind") == "departure", F.unix_date("day")).alias("departed"),
        F.when(F.col("kind") == "arrival", F.unix_date("admitted_until")).alias("until"),
    )
    found = followed.groupBy("visitors").applyInPandasWithState(
        _follow_visitors, "admnum DOUBLE, until INT", _STATE, "append", GroupStateTimeout.EventTimeTimeout
    )
    return found.select("admnum", F.date_from_unix_date("until").alias("admitted_until"))


def report_overdue(events: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append overdue visitors to ``out``, each once, also if the stream is stopped and resumed."""
    trigger = {"availableNow": True} if available_now else {"processingTime": "0 seconds"}
    writer = overdue_visitors(events).writeStream.option("checkpointLocation", checkpoint).trigger(**trigger)
    return writer.format("parquet").outputMode("append").start(out)
