"""File readers and sinks with declared schemas and row counts taken from the write itself.

Sinks attach an ``Observation`` to the written DataFrame, so the number of rows
written comes from the write job, not from a second scan of the input.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# CSV options shared by the reader and the writer: double-quote quoting with
# doubled quotes inside values, NULL as an empty field, and no trimming.
CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None, sep: str = ",",
             header: bool = True, null_tokens: Iterable[str] = (), multi_line: bool = False) -> DataFrame:
    """Read headed CSV files; with a schema, header names are checked against it.

    Tokens such as ``NA`` stay text unless listed in ``null_tokens``, which map
    to NULL in every string column. ``multi_line`` accepts quoted values that span
    lines, at the cost of reading each file in one task instead of splitting it.
    """
    reader = spark.read.options(**CSV_OPTIONS).option("sep", sep).option("header", header)
    reader = reader.option("multiLine", multi_line)
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", False)
    else:
        reader = reader.option("inferSchema", True)
    df = reader.csv(path)
    tokens = list(null_tokens)
    if tokens:
        df = df.withColumns({
            f.name: F.when(~F.col(f.name).isin(tokens), F.col(f.name))
            for f in df.schema.fields if isinstance(f.dataType, T.StringType)
        })
    return df


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", header: bool = True) -> None:
    """Write headed CSV files (one per task) with the shared quoting options."""
    df.write.mode(mode).options(**CSV_OPTIONS).option("header", header).csv(path)


def observed_write(df: DataFrame, name: str = "rows") -> tuple[DataFrame, Observation]:
    """Attach a row counter to ``df``; read it from the observation after the write."""
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def _count(obs: Observation) -> int:
    return int(obs.get.get("rows", 0))


def write_overwrite(df: DataFrame, path: str) -> int:
    """Replace the table at ``path``; returns the rows written."""
    out, obs = observed_write(df)
    out.write.mode("overwrite").parquet(path)
    return _count(obs)


def write_append(df: DataFrame, path: str) -> int:
    """Append to the table at ``path``, creating it if absent; returns the rows written."""
    out, obs = observed_write(df)
    out.write.mode("append").parquet(path)
    return _count(obs)


def write_partitioned(df: DataFrame, path: str, by: list[str], mode: str = "append", gathered: bool = False) -> int:
    """Write a fact partitioned by ``by``; returns the rows written.

    ``mode="append"`` adds files; ``mode="replace"`` replaces only the partitions
    present in ``df`` and keeps every other partition (dynamic partition
    overwrite), so reloading a batch never duplicates it. Rows are rebalanced on
    the partition columns first, so each directory is written by few tasks and a
    large partition is split across several tasks instead of one. ``gathered`` says
    that ``df`` has done so itself.
    """
    out, obs = observed_write(df if gathered else df.hint("rebalance", *by))
    writer = out.write.partitionBy(*by)
    if mode == "replace":
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode(mode)
    writer.parquet(path)
    return _count(obs)


def write_csv_report(df: DataFrame, path: str) -> int:
    """Save a report as a headed CSV folder; returns the rows written."""
    out, obs = observed_write(df)
    write_csv(out, path)
    return _count(obs)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned Parquet table with partition columns typed by the declared schema.

    Without a schema a folder such as ``i94addr=99`` would read back as an
    integer; with it, a filter on a partition column prunes directories.
    """
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def row_count_audit(df: DataFrame, write) -> int:
    """Run ``write`` on ``df`` with a row counter attached; returns the rows that write wrote.

    ``write`` receives the observed DataFrame, e.g.
    ``row_count_audit(df, lambda d: d.write.mode("append").parquet(path))``.
    """
    out, obs = observed_write(df)
    write(out)
    return _count(obs)


def literal_table(spark: SparkSession, rows: list[tuple], schema: T.StructType | str) -> DataFrame:
    """A small table from literal rows with a declared schema (seed rows, fixtures)."""
    return spark.createDataFrame(rows, schema)


def sql_over_views(spark: SparkSession, query: str, **tables: DataFrame) -> DataFrame:
    """Run SQL whose ``{name}`` placeholders refer to the given DataFrames.

    Spark binds each DataFrame to the query itself, so no temporary view is left
    behind in the session.
    """
    return spark.sql(query, **tables)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True if there is a file or folder at ``path``, in whatever storage it names."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def create_marker(spark: SparkSession, path: str) -> None:
    """Leave an empty file at ``path``."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).createNewFile(place)


def folders_like(spark: SparkSession, pattern: str) -> list[str]:
    """The paths of all files and folders that match a pattern; none if there are none."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(place)
    return [status.getPath().toString() for status in found or []]


def file_names(spark: SparkSession, path: str) -> list[str]:
    """The names of the files and folders in the folder at ``path``; none if it doesn't exist."""
    return [found.rsplit("/", 1)[1] for found in folders_like(spark, f"{path}/*")]


def newest_complete(spark: SparkSession, path: str) -> str | None:
    """The last of the numbered tables under ``path`` whose write has succeeded, if any.

    Readers that go through it never see a part of a table, also after a stop during a write.
    """
    return max((done.rsplit("/", 1)[0] for done in folders_like(spark, f"{path}/*/_SUCCESS")), default=None)
