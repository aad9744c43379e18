"""Row-level cleaning steps: filters, projections, repairs and whole-row de-duplication."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.functions.scalars import col_of, truncate_to_int


def filter_equals(df: DataFrame, col: str, value) -> DataFrame:
    """Rows whose ``col`` equals ``value`` exactly; NULL never matches."""
    return df.where(F.col(col) == F.lit(value))





def missing_any(df: DataFrame, cols: Iterable[str] | None = None) -> Column:
    """True when any listed column is NULL, or NaN for floating columns."""
    types = dict(df.dtypes)
    names = list(cols) if cols is not None else df.columns
    conds = []
    for name in names:
        c = F.col(name)
        if types[name] in ("double", "float"):
            conds.append(c.isNull() | F.isnan(c))
        else:
            conds.append(c.isNull())
    out = F.lit(False)
    for cond in conds:
        out = out | cond
    return out


def drop_incomplete(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """Drop rows holding NULL or NaN in any (listed) column."""
    return df.where(~missing_any(df, cols))


def incomplete_rows(df: DataFrame) -> DataFrame:
    """Rows holding NULL in any column or NaN in a floating column, unchanged."""
    return df.where(missing_any(df))


def cast_to_int(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Truncate double columns toward zero into INT; NULL, NaN and overflow give NULL."""
    return df.withColumns({c: truncate_to_int(c) for c in cols})


def backfill_columns(df: DataFrame, source: Column | str, targets: Mapping[str, Column] | Iterable[str],
                     overwrite: bool = False) -> DataFrame:
    """Fill NULL target columns from ``source`` (or from a per-target expression of it).

    With ``overwrite`` the targets are replaced even when present.
    """
    src = col_of(source)
    exprs = targets if isinstance(targets, Mapping) else {t: src for t in targets}
    return df.withColumns(
        {t: (e if overwrite else F.coalesce(F.col(t), e)) for t, e in exprs.items()}
    )


def fill_constant(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace NULL in each listed column with its constant."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in values.items()})


def fill_from_column(df: DataFrame, col: str, source: Column | str, prefix: str = "(",
                     suffix: str = ")") -> DataFrame:
    """Replace NULL in ``col`` with ``prefix + source + suffix`` of the same row."""
    return df.withColumn(
        col, F.coalesce(F.col(col), F.concat(F.lit(prefix), col_of(source), F.lit(suffix)))
    )


def impute_remainder(df: DataFrame, col: str, total: str, other: str) -> DataFrame:
    """Missing ``col`` becomes ``total - other`` (as long), for parts that add up to a total."""
    return df.withColumn(
        col, F.coalesce(F.col(col), (F.col(total) - F.col(other)).try_cast("long"))
    )


def bucket_unknown(df: DataFrame, code: str, label: str, other_label: str, other_code: str) -> DataFrame:
    """Rewrite ``code`` to ``other_code`` where its decoded ``label`` is the catch-all label."""
    return df.withColumn(
        code, F.when(F.col(label) == F.lit(other_label), F.lit(other_code)).otherwise(F.col(code))
    )


def dedupe_rows(df: DataFrame) -> DataFrame:
    """Remove whole-row repeats; NULLs compare equal, and so do NaNs.

    Spark's hash aggregate pre-aggregates on the map side, so each task ships at
    most one copy of every distinct row it holds; a hot group of copies is
    collapsed before the shuffle.
    """
    return df.dropDuplicates()



def split_table(df: DataFrame, key: str, detail_cols: Iterable[str]) -> tuple[DataFrame, DataFrame]:
    """Normalise a wide table into a de-duplicated parent and a de-duplicated detail table."""
    detail_cols = list(detail_cols)
    parent = df.drop(*detail_cols).distinct()
    detail = df.select(key, *detail_cols).distinct()
    return parent, detail
