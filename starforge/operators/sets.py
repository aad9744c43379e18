"""Set operations: stacking columns into one, and merging key sets."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stack_columns(df: DataFrame, cols: Iterable[str], out: str) -> DataFrame:
    """All values of several columns as one column ``out`` (a positional UNION ALL).

    Done within one scan: each row yields one output row per column, instead of
    one scan of the table per column.
    """
    return df.select(F.explode(F.array(*[F.col(c) for c in cols])).alias(out))


def merge_distinct(existing: DataFrame, new: DataFrame) -> DataFrame:
    """Set union of stored and incoming rows (by column name); each row once."""
    return existing.unionByName(new).distinct()


def new_rows(incoming: DataFrame, stored: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct incoming rows whose keys the stored table lacks (a left anti join on ``keys``)."""
    renamed = stored.select(*[F.col(k).alias(f"__stored_{k}") for k in keys])
    cond = None
    for k in keys:
        c = F.col(k) == F.col(f"__stored_{k}")
        cond = c if cond is None else cond & c
    return incoming.distinct().join(renamed, cond, "left_anti")
