"""Referential-integrity checks: keys of one table that another table lacks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_keys(df: DataFrame, key: str, alias: str = "key") -> DataFrame:
    """Distinct non-NULL values of ``key``; the map-side partial aggregate keeps the shuffle small."""
    return df.where(F.col(key).isNotNull()).select(F.col(key).alias(alias)).distinct()


def orphan_keys(fact: DataFrame, fact_key: str, dim: DataFrame, dim_key: str) -> DataFrame:
    """Distinct non-NULL ``fact_key`` values equal to no non-NULL ``dim_key`` value (column ``key``).

    Both sides are reduced to distinct keys before a left anti join. NULLs are
    dropped on both sides, so unlike ``NOT IN`` a single NULL never hides a gap.
    """
    return distinct_keys(fact, fact_key).join(
        distinct_keys(dim, dim_key, "__dim_key"), F.col("key") == F.col("__dim_key"), "left_anti"
    )


def uncovered_keys(dim: DataFrame, key: str, fact: DataFrame, fact_key: str) -> DataFrame:
    """Distinct dimension keys with no fact row: ``orphan_keys`` with the roles swapped."""
    return orphan_keys(dim, key, fact, fact_key)
