"""Hand the stored warehouse to a database as delimited text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starforge.config import run_folder
from starforge.plans.load import TABLE_ORDER, load_warehouse, read_stored, run_at_once, table_path
from starforge.schemas import STORED_TABLES
from starforge.sources.delimited import read_delimited, write_delimited


def export_tables(spark: SparkSession, warehouse: str, out: str) -> None:
    """Write all columns of the six stored tables, each to a folder of its own under ``out``."""
    def export(name: str) -> int:
        write_delimited(read_stored(spark, warehouse, name), table_path(out, name))
        return 1

    run_at_once(spark, {name: lambda name=name: export(name) for name in TABLE_ORDER})


def exported_contents(spark: SparkSession, out: str) -> DataFrame:
    """What the files under ``out`` hold: ``(table_name, rows, null_values, empty_values)``."""
    contents = None
    for name in TABLE_ORDER:
        schema, _ = STORED_TABLES[name]
        texts = [F.count_if(F.col(f.name) == "") for f in schema.fields if isinstance(f.dataType, StringType)]
        nulls = [F.count_if(F.col(f.name).isNull()) for f in schema.fields]
        counted = read_delimited(spark, table_path(out, name), schema).agg(
            F.count(F.lit(1)).alias("rows"), sum(nulls, F.lit(0)).cast("long").alias("null_values"),
            sum(texts, F.lit(0)).cast("long").alias("empty_values"),
        ).select(F.lit(name).alias("table_name"), "*")
        contents = counted if contents is None else contents.union(counted)
    return contents


def export_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Load the warehouse from raw inputs, export it and count what can be read back."""
    work = run_folder(spark, "export")
    load_warehouse(spark, root, f"{work}/warehouse", "first")
    export_tables(spark, f"{work}/warehouse", f"{work}/files")
    return exported_contents(spark, f"{work}/files")
