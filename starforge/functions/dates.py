"""Date expressions: SAS day numbers, text dates and calendar parts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from starforge.functions.scalars import col_of, nan_to_null

SAS_EPOCH = dt.date(1960, 1, 1)


def epoch_days_to_date(c: Column | str, epoch: dt.date = SAS_EPOCH) -> Column:
    """Day number counted from ``epoch`` to DATE: epoch plus floor(days).

    NULL and NaN give NULL (``floor(NaN)`` would otherwise read as day 0), and a
    day number beyond the date range gives NULL instead of failing the job.
    """
    days = F.floor(nan_to_null(c)).try_cast("int")
    return F.date_add(F.lit(epoch), days)


def date_from_parts(year: Column | str, month: Column | str, day: Column | str) -> Column:
    """The date year-month-day, or NULL when that day does not exist (30 February, day 0)."""
    text = F.concat(
        col_of(year).cast("string"),
        F.lit("-"),
        F.lpad(col_of(month).cast("string"), 2, "0"),
        F.lit("-"),
        F.lpad(col_of(day).cast("string"), 2, "0"),
    )
    return F.try_to_date(text, "yyyy-MM-dd")


def text_to_date(c: Column | str, pattern: str) -> Column:
    """Parse text with a fixed pattern such as ``yyyyMMdd``; unreadable text gives NULL."""
    return F.try_to_date(col_of(c), pattern)


def calendar_parts(c: Column | str) -> dict[str, Column]:
    """Day of month, ISO week, month, calendar year and weekday (1 Sunday to 7 Saturday)."""
    c = col_of(c)
    return {
        "day": F.dayofmonth(c),
        "week": F.weekofyear(c),
        "month": F.month(c),
        "year": F.year(c),
        "weekday": F.dayofweek(c),
    }
