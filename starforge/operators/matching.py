"""Match names despite typing errors, without comparing all with all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM = 2


def numbered_grams(name: Column, size: int = GRAM) -> Column:
    """The runs of ``size`` characters of a name, each with how often it came before.

    The name is padded, so that its ends count as well; it has ``length + size - 1`` runs.
    """
    pad = F.lit("\u0001" * (size - 1))
    padded = F.concat(pad, name, pad)
    runs = F.transform(F.sequence(F.lit(1), F.length(name) + size - 1), lambda i: F.substring(padded, i, F.lit(size)))
    earlier = lambda run, i: F.size(F.filter(F.slice(runs, F.lit(1), i), lambda other: other == run))
    return F.transform(runs, lambda run, i: F.concat(run, earlier(run, i).cast("string")))


def closest_names(wanted: DataFrame, known: DataFrame, group: str, name: str, max_edits: int = 2) -> DataFrame:
    """(group, name, match, edits): for each wanted name the known ones of its group with the fewest edits.

    An edit inserts, deletes or replaces one character. Names with more than ``max_edits`` are no
    match. An inverted index of short runs of characters finds the candidates: each edit changes
    at most ``GRAM`` runs, so names within the limit share the others. Names so short that they may
    share none are few, and are compared within their group. Both inputs are reduced to distinct
    rows; NULL in either column matches nothing.
    """
    wanted, known = (side.select(group, name).dropna().distinct() for side in (wanted, known))
    theirs = known.withColumnsRenamed({name: "match", group: "__group"})
    lost = max_edits * GRAM
    ours_index = wanted.select(group, name, F.explode(numbered_grams(F.col(name))).alias("__run"))
    theirs_index = theirs.select("__group", "match", F.explode(numbered_grams(F.col("match"))).alias("__other"))
    longest = F.greatest(F.length(name), F.length("match"))
    near = F.abs(F.length(name) - F.length("match")) <= max_edits
    long = (
        ours_index.join(theirs_index, (F.col(group) == F.col("__group")) & (F.col("__run") == F.col("__other")) & near)
        .groupBy(group, name, "match").agg(F.count("*").alias("__shared"))
        .where(F.col("__shared") >= longest + GRAM - 1 - lost).select(group, name, "match")
    )
    few = lambda column: F.length(column) + GRAM - 1 <= lost
    short = wanted.where(few(name)).join(
        theirs.where(few("match")), (F.col(group) == F.col("__group")) & near
    ).select(group, name, "match")
    compared = long.union(short).distinct().withColumn("edits", F.levenshtein(name, "match", max_edits)).where("edits >= 0")
    best = compared.groupBy(group, name).agg(F.min("edits").alias("edits"))
    return compared.join(best, [group, name, "edits"]).select(group, name, "match", "edits")
