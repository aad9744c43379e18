"""Words of a text as Spark column expressions.

A word is a run of characters other than space and tab to carriage return.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_BETWEEN_WORDS = r"[\x20\x09-\x0D]+"
_WHITE_SPACE = " \t\n\x0b\x0c\r"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Compute ``value`` once and pass it to ``body``, however often that mentions it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words_of(text: Column) -> Column:
    """The words of a text in order; a NULL text has none."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(_WHITE_SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, _BETWEEN_WORDS))


def without_white_space(text: Column) -> Column:
    return F.translate(text, _WHITE_SPACE, "")


def positions(first: int, last: Column) -> Column:
    """The numbers from ``first`` to ``last``; none if ``last`` is smaller."""
    none = F.array().cast("array<int>")
    return F.when(last < first, none).otherwise(F.sequence(F.lit(first), last.cast("int")))
