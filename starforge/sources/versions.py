"""A partitioned table that changes in steps, each visible at once.

Rows lie in folders that are written once. A version is a list of the folders that make up the
table, so a step rewrites only folders that hold replaced rows, and readers see the table before or
after a step, never in between. What a stopped step leaves behind is in no list. Earlier versions
stay readable until someone deletes their folders.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from starforge.config import checkpoint_dir
from starforge.sources.files import folders_like, newest_complete, write_partitioned

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# Last partition level, which readers drop: the step that wrote a folder.
STEP = "step"


def current_folders(spark: SparkSession, path: str) -> list[str]:
    """The folders of the newest version; as many as the table has partitions, or a few times that."""
    newest = newest_complete(spark, f"{path}/_versions")
    return [row.folder for row in spark.read.parquet(newest).collect()] if newest else []


def read_folders(spark: SparkSession, path: str, schema: StructType, folders: list[str]) -> DataFrame:
    """Rows of some folders of the table, with its partition columns; none without folders."""
    if not folders:
        return spark.createDataFrame([], schema)
    # By default Spark lists each folder in a task of its own, which takes longer than reading small ones.
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, min(int(before), 4 * spark.sparkContext.defaultParallelism))
    try:
        return spark.read.schema(schema).option("basePath", path).parquet(*folders)
    finally:
        spark.conf.set(LISTING_TASKS, before)


def read_current(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The newest version of the table."""
    return read_folders(spark, path, schema, current_folders(spark, path)).select(*schema.fieldNames())


def newest_rows(rows: DataFrame, key: str, order: str) -> DataFrame:
    """One whole row for each ``key``, with the highest ``order``; NULL is lowest.

    Rows are reduced before they are shuffled, so a key with very many rows is no burden.
    """
    known = F.struct(F.col(order).isNotNull().alias("known"), F.col(order).alias("order"))
    return rows.groupBy(key).agg(F.max_by(F.struct(*rows.columns), known).alias("row")).select("row.*")


def merge_newest(spark: SparkSession, path: str, schema: StructType, by: list[str], rows: DataFrame,
                 key: str, order: str) -> int:
    """Merge rows into the table, which keeps one row for each ``key``; returns how many rows came in.

    A row replaces the stored one of its key if its ``order`` is higher; NULL is lowest and replaces
    nothing. So neither the order of merges nor repeating one matters. ``key`` must not be NULL.
    """
    checkpoint_dir(spark)
    folders = current_folders(spark, path)
    stored = read_folders(spark, path, StructType([*schema.fields, StructField(STEP, StringType())]), folders)
    # A folder by its partition levels alone: rows of some folders are then found without reading the others.
    folder = F.to_json(F.struct(*by, STEP))
    place = F.regexp_replace("_metadata.file_path", "/[^/]*$", "") if folders else F.lit("")
    known = stored.select(
        F.col(key).alias("__key"), F.col(order).alias("__order"), folder.alias("__folder"), place.alias("__place")
    )
    higher = F.col("__key").isNull() | (F.col(order).isNotNull() & (F.col("__order").isNull() | (F.col(order) > F.col("__order"))))
    # Checkpointed, as the rest of the step must see the same rows throughout.
    incoming = newest_rows(rows.select(*schema.fieldNames()), key, order)
    incoming = incoming.join(known, F.col(key) == F.col("__key"), "left").where(higher).checkpoint()
    replaced = incoming.where("__folder IS NOT NULL").select("__folder", "__place").distinct().collect()

    after = incoming.select(*schema.fieldNames())
    if replaced:
        kept = stored.where(folder.isin([r[0] for r in replaced]))
        kept = kept.join(incoming.select("__key"), F.col(key) == F.col("__key"), "left_anti")
        after = after.unionByName(kept.select(*schema.fieldNames()))
    step = uuid.uuid4().hex[:12]
    write_partitioned(after.withColumn(STEP, F.lit(step)), path, [*by, STEP])
    outdated = {_plain(unquote(r[1])) for r in replaced}
    publish(spark, path, [f for f in folders if _plain(f) not in outdated] + folders_like(spark, f"{path}{'/*' * len(by)}/{STEP}={step}"))
    return incoming.count()


def publish(spark: SparkSession, path: str, folders: list[str]) -> None:
    """Make these folders the newest version of the table."""
    newest = newest_complete(spark, f"{path}/_versions")
    number = int(newest.rsplit("/", 1)[1]) + 1 if newest else 1
    listed = spark.createDataFrame(pa.table({"folder": pa.array(folders, pa.string())}))
    listed.coalesce(1).write.parquet(f"{path}/_versions/{number:012d}")


def _plain(folder: str) -> str:
    """A path without the different ways to write its scheme."""
    return folder.split(":", 1)[-1].lstrip("/")
