"""Read the raw input tables of the warehouse from a folder of Parquet files.

``RawTables(spark, root)`` opens ``<root>/<name>.parquet`` with the declared schema
of each input, so types never depend on inference.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starforge.schemas import RAW_TABLES


def read_parquet(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a Parquet file or folder, with a declared schema when one is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


@dataclass(frozen=True)
class RawTables:
    """The five raw inputs under one folder."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return read_parquet(self.spark, self.path(name), RAW_TABLES[name])

    @property
    def arrival_records(self) -> DataFrame:
        return self.read("arrival_records")

    @property
    def city_temperature(self) -> DataFrame:
        return self.read("city_temperature")

    @property
    def city_demographics(self) -> DataFrame:
        return self.read("city_demographics")

    @property
    def airport_codes(self) -> DataFrame:
        return self.read("airport_codes")

    @property
    def label_lines(self) -> DataFrame:
        return self.read("label_lines")
