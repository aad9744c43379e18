"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge import config


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write a table to a new folder of this run and read it back.

    Work behind it is done once, and a lost executor never repeats it.
    """
    folder = config.run_folder(frame.sparkSession, name)
    frame.write.option("compression", "zstd").parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def stored_rows(frame: DataFrame, name: str) -> DataFrame:
    """Store a table as (row_id, row), so that each row can be told from all others.

    Kept whole as one column, a row can have columns of any name.
    """
    return stored(frame.select(F.monotonically_increasing_id().alias("row_id"), F.struct("*").alias("row")), name)
