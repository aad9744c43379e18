"""Mix document sources to target weights by weighted fair queueing.

Each source serves its documents in shuffled order. A document's virtual finish time is the
number of words its source has served with it, divided by the source's target. Served in the
order of finish times, all sources advance in proportion to their targets, and the budget is
used up at virtual time 1, where the queue is cut.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.llm.storage import stored, stored_rows
from starforge.llm.words import words_of
from starforge.sources.tables import read_parquet

# Weights of the sources in order, starting over after the last.
WEIGHTS = (3, 1, 2)
# Words in the mix, as a share of the words there are.
BUDGET = 1.5
# How often the mix may take a document.
MOST_COPIES = 2
# Slices of a source's shuffled order; running totals are taken within and across slices.
_SLICE_BITS = 10
_SHUFFLE = "source mix"


def source_targets(sources: DataFrame, weights: Sequence[float] = WEIGHTS, budget: float = BUDGET) -> DataFrame:
    """Add ``target`` to a table of (source, source_size), which has a row per source.

    Sources are ordered by code point with NULL last, and take the weights in turn. The budget
    is shared by weight; no target exceeds MOST_COPIES times its source's size, and what that
    leaves over is shared among the others. That is one level of words per weight, below the
    limit of all sources that aren't at theirs.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (turn % len(weights) + 1).cast("int"))
    limit = MOST_COPIES * F.col("source_size")
    weighed = sources.withColumn("weight", weight).withColumn("limit", limit)

    everything = Window.partitionBy()
    first_at_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = first_at_limit.rowsBetween(Window.unboundedPreceding, -1)
    left_over = budget * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0))
    open_weight = F.sum("weight").over(first_at_limit.rowsBetween(0, Window.unboundedFollowing))
    levels = weighed.withColumn("level", left_over / open_weight)
    # The level that holds is that of the first source whose limit it doesn't exceed; from there
    # on levels only fall. Without one, all sources are at their limits.
    holds = F.max(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))).over(everything)
    return levels.select(
        "source", "source_size", F.least(F.col("limit").cast("double"), holds * F.col("weight")).alias("target")
    )


def mix_sources(
    documents: DataFrame, weights: Sequence[float] = WEIGHTS, budget: float = BUDGET, key: str = "doc_id"
) -> DataFrame:
    """Return per document (doc_id, size, source_size, target, taken, finish), in queue order.

    ``taken`` is how many words the mix takes, counting repeats: a source whose target exceeds
    its size serves its documents again, and the document in service at the cut is taken in
    part. ``finish`` is the virtual finish time of a document's first copy, NULL if the target
    is 0. NULL texts have size 0. The order depends on doc_id and text only, so reruns agree.
    ``key`` names the column that the result has in place of doc_id.
    """
    # With the text, rows that share a doc_id or have none are spread over the slices too.
    order = F.xxhash64("doc_id", "text", F.lit(_SHUFFLE))
    size = F.size(words_of(F.col("text"))).cast("long")
    sizes = stored(
        documents.select(key, "source", size.alias("size"), order.alias("order")), "sizes"
    ).withColumn("slice", F.shiftright("order", 64 - _SLICE_BITS))

    slices = stored(sizes.groupBy("source", "slice").agg(F.sum("size").alias("slice_size")), "slices")
    sources = source_targets(slices.groupBy("source").agg(F.sum("slice_size").alias("source_size")), weights, budget)
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.withColumn("offset", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)))
    # A row per source and slice; NULL is a source too.
    offsets = offsets.alias("s").join(sources.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source"))).select(
        "s.source", "slice", "offset", "source_size", "target"
    )
    within = Window.partitionBy("source", "slice").orderBy("order", key)
    served = sizes.withColumn("served", F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)))
    queue = served.alias("d").join(
        offsets.alias("o"), F.col("d.source").eqNullSafe(F.col("o.source")) & (F.col("d.slice") == F.col("o.slice"))
    ).select(key, "size", "source_size", "target", (F.col("served") + F.col("offset")).alias("served"))

    taken = sum(
        F.greatest(F.lit(0), F.least("size", F.round("target").cast("long") - copy * F.col("source_size")
                                     - F.col("served") + F.col("size")))
        for copy in range(MOST_COPIES)
    )
    finish = F.when(F.col("target") > 0, F.col("served") / F.col("target"))
    return queue.select(
        key, "size", "source_size", "target", taken.cast("long").alias("taken"), finish.alias("finish")
    ).orderBy("finish", key)


def mix_document_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document the mix takes."""
    return mix_sources(read_parquet(spark, f"{folder}/documents.parquet"))


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The documents of the mix: repeated, whole, cut or left out as the mix takes them.

    Columns are unchanged; ``n_chars`` follows the text. Rows may share a doc_id or have none.
    """
    rows = stored_rows(documents, "documents")
    fields = (F.col("row")[name].alias(name) for name in ("doc_id", "source", "text"))
    plan = mix_sources(rows.select("row_id", *fields), key="row_id").where("taken > 0").select("row_id", "size", "taken")
    whole = F.array_repeat(F.col("size"), F.floor(F.col("taken") / F.col("size")).cast("int"))
    rest = F.col("taken") % F.col("size")
    copies = F.concat(whole, F.when(rest > 0, F.array(rest)).otherwise(F.array().cast("array<bigint>")))
    # A text's first words with the white space before them.
    words = F.regexp_extract_all("row.text", F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0))
    start = F.array_join(F.slice(words, 1, F.col("n_words").cast("int")), "")
    mixed = (
        rows.join(plan, "row_id")
        .withColumn("n_words", F.explode(copies))
        .withColumn("text", F.when(F.col("n_words") == F.col("size"), F.col("row.text")).otherwise(start))
    )
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long").alias("n_chars")}
    return mixed.select([new.get(name, F.col("row")[name].alias(name)) for name in documents.columns])
