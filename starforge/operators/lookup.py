"""Code-list lookups: decode a coded column to its label, or a label back to its code.

Code lists are tiny next to the facts, so lookups are broadcast hash joins: the
fact is never shuffled and the join stays inside one code-generated stage. The
broadcast is taken only after the list's row count has been checked against
``MAX_BROADCAST_ROWS``; a larger list falls back to a shuffled join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.config import MAX_BROADCAST_ROWS, checkpoint_dir
from starforge.functions.scalars import col_of


def bounded_broadcast(df: DataFrame, rows: int, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Hint ``df`` for broadcast when its known row count is within the bound."""
    return F.broadcast(df) if rows <= max_rows else df


@dataclass(frozen=True)
class CodeLists:
    """The parsed ``(list_name, code, label)`` table, materialised once with its size known.

    The table is checkpointed to the shared checkpoint folder, which cuts the
    lineage back to the label file and survives the loss of any executor.
    """

    table: DataFrame
    rows: int

    @classmethod
    def materialise(cls, spark: SparkSession, codes: DataFrame) -> "CodeLists":
        checkpoint_dir(spark)
        table = codes.checkpoint(eager=True)
        return cls(table, table.count())

    def entries(self, list_name: str) -> DataFrame:
        """``(code, label)`` of one list, hinted for broadcast when small enough."""
        one = self.table.where(F.col("list_name") == list_name).select("code", "label")
        return bounded_broadcast(one, self.rows)

    def inverted(self, list_name: str) -> DataFrame:
        """``(label, code)`` of one list with one code per label, for label-to-code lookups."""
        one = self.table.where(F.col("list_name") == list_name).select("code", "label")
        return bounded_broadcast(invert_codes(one), self.rows)


def decode(
    df: DataFrame,
    key: Column | str,
    codes: DataFrame,
    out: str,
    default: str | None = None,
    code_type: str | None = None,
) -> DataFrame:
    """Add column ``out`` holding the label of ``key``; a miss gives NULL or ``default``.

    ``codes`` has unique ``code`` values, so the row count never changes.
    ``code_type`` casts the list's codes (``try_cast``) to compare by value, e.g.
    ``double`` so that a code ``1`` matches ``1.0``.
    """
    k = f"__code_{out}"
    code = F.col("code")
    if code_type is not None:
        code = code.try_cast(code_type)
    right = codes.select(code.alias(k), F.col("label").alias(out))
    if code_type is not None:
        # Distinct texts can cast to one value ('1' and '01'); keep one label per value.
        right = right.groupBy(k).agg(F.min(out).alias(out))
    joined = df.join(right, col_of(key) == F.col(k), "left").drop(k)
    if default is not None:
        joined = joined.withColumn(out, F.coalesce(F.col(out), F.lit(default)))
    return joined


def decode_with_default(
    df: DataFrame, key: Column | str, codes: DataFrame, out: str, default: str, code_type: str | None = None
) -> DataFrame:
    """``decode`` with a fallback label for misses and NULL keys."""
    return decode(df, key, codes, out, default=default, code_type=code_type)


def invert_codes(codes: DataFrame) -> DataFrame:
    """``(label, code)`` with one row per label; a label shared by several codes keeps the smallest."""
    return codes.groupBy("label").agg(F.min("code").alias("code"))


def encode_label(
    df: DataFrame, label: Column | str, inverted: DataFrame, out: str, aliases: dict[str, str] | None = None
) -> DataFrame:
    """Add column ``out`` holding the code whose label equals ``label``; a miss gives NULL.

    ``inverted`` comes from ``invert_codes``, so each label matches at most one
    code and the row count never changes. ``aliases`` maps other spellings to the
    labels of the list, for lists that abbreviate or misspell a name.
    """
    if aliases:
        spellings = F.create_map(*(F.lit(text) for pair in aliases.items() for text in pair))
        label = F.coalesce(F.try_element_at(spellings, col_of(label)), col_of(label))
    k = f"__label_{out}"
    right = inverted.select(F.col("label").alias(k), F.col("code").alias(out))
    return df.join(right, col_of(label) == F.col(k), "left").drop(k)
