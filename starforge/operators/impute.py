"""Statistical imputation from column means.

All means come from one aggregate pass over the table. The result is a single
row, so it is joined back as a broadcast: its size is one row by construction,
whatever the size of the table.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.scalars import nan_to_null


def column_means(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """One row with ``__mean_<col>`` for each column; NULL and NaN are skipped."""
    return df.agg(*[F.avg(nan_to_null(F.col(c).cast("double"))).alias(f"__mean_{c}") for c in cols])


def _with_means(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    return df.crossJoin(F.broadcast(column_means(df, cols)))


def impute_mean(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Missing values (NULL or NaN) become the unrounded mean of the column's present values."""
    cols = list(cols)
    withm = _with_means(df, cols)
    return withm.withColumns(
        {c: F.coalesce(nan_to_null(F.col(c)), F.col(f"__mean_{c}")) for c in cols}
    ).drop(*[f"__mean_{c}" for c in cols])


def ratio_estimate(base: str, col: str) -> F.Column:
    """trunc(base * mean(col) / mean(base)), multiplied before dividing; NULL when undefined."""
    est = F.try_divide(F.col(base).cast("double") * F.col(f"__mean_{col}"), F.col(f"__mean_{base}"))
    return est.try_cast("long")


def impute_ratio(df: DataFrame, cols: Iterable[str], base: str) -> DataFrame:
    """Missing count columns become ``trunc(base * mean(col) / mean(base))``.

    ``mean(base)`` covers every row, including rows where ``col`` is missing.
    Present values never change, and a row without ``base`` keeps NULL.
    """
    cols = list(cols)
    withm = _with_means(df, [*cols, base])
    return withm.withColumns(
        {c: F.coalesce(F.col(c), ratio_estimate(base, c)).cast(dict(df.dtypes)[c]) for c in cols}
    ).drop(*[f"__mean_{c}" for c in [*cols, base]])


def impute_means_and_ratios(df: DataFrame, mean_cols: Iterable[str], ratio_cols: Iterable[str],
                            base: str) -> DataFrame:
    """``impute_mean`` on ``mean_cols`` and ``impute_ratio`` on ``ratio_cols`` from a single aggregate pass."""
    mean_cols, ratio_cols = list(mean_cols), list(ratio_cols)
    every = list(dict.fromkeys([*mean_cols, *ratio_cols, base]))
    withm = _with_means(df, every)
    types = dict(df.dtypes)
    filled = {c: F.coalesce(nan_to_null(F.col(c)), F.col(f"__mean_{c}")) for c in mean_cols}
    filled.update({c: F.coalesce(F.col(c), ratio_estimate(base, c)).cast(types[c]) for c in ratio_cols})
    return withm.withColumns(filled).drop(*[f"__mean_{c}" for c in every])
