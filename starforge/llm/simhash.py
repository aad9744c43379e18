"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; a bit is set if more than half of the text's shingle hashes set it.
Links between fingerprints come from an inverted index on byte positions: fingerprints that
differ in few bits must agree in most of their eight bytes.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.components import connected_components
from starforge.llm.storage import stored, stored_rows
from starforge.sources.tables import read_parquet

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
_HASHES_AT_ONCE = 1 << 18


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned fingerprint of one text; 0 if it has no words.

    A-Z are lower-cased. A text of fewer words than a shingle has one shingle, all its words.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    total = np.zeros(64, np.int64)
    count = len(words) - width + 1
    for start in range(0, count, _HASHES_AT_ONCE):
        size = min(_HASHES_AT_ONCE, count - start)
        hashes = np.fromiter((xxhash.xxh64_intdigest(next(shingles), HASH_SEED) for _ in range(size)), ">u8", size)
        total += np.unpackbits(hashes.view(np.uint8).reshape(size, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(total * 2 > count).tobytes(), "big")


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Return (doc_id, fingerprint) for every document, the 64 bits as a signed long."""

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        values = (text_fingerprint(text.as_py(), shingle_words) for text in texts)
        return pa.array(np.fromiter(values, np.uint64, len(texts)).view(np.int64))

    return documents.select("doc_id", fingerprint(F.col("text")).alias("fingerprint"))


def fingerprint_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Return (low, high) for every two fingerprints that differ in 1 to ``max_bits`` bits.

    ``distinct`` has each fingerprint once. Two fingerprints that differ in up to ``max_bits``
    bits share at least ``8 - max_bits`` positional bytes. The bytes are cut into groups, more
    than ``max_bits`` of them, so that two such fingerprints agree in some combination of whole
    groups; the index lists fingerprints by these combinations. Where two of them meet, their
    shared positional bytes are counted, and pairs that reach the minimum are verified bit by bit.
    """
    groups = np.array_split(range(8), max_bits + 2)
    masks = [
        sum(0xFF << (8 * byte) for group in kept for byte in group.tolist())
        for kept in combinations(groups, len(groups) - max_bits)
    ]
    keys = F.array(*(
        F.struct(F.lit(i).alias("entry"), F.col("fingerprint").bitwiseAND(F.lit(_signed(mask))).alias("bytes"))
        for i, mask in enumerate(masks)
    ))
    index = distinct.select("fingerprint", F.explode(keys).alias("key")).select(
        "fingerprint", "key.entry", "key.bytes"
    )
    low = index.withColumnRenamed("fingerprint", "low")
    high = index.withColumnRenamed("fingerprint", "high")
    different = F.col("low").bitwiseXOR(F.col("high"))
    shared_bytes = sum(
        (different.bitwiseAND(F.lit(_signed(0xFF << (8 * byte)))) == 0).cast("int") for byte in range(8)
    )
    return (
        low.join(high, ["entry", "bytes"])
        .where(F.col("low") < F.col("high"))
        .where(shared_bytes >= 8 - max_bits)
        .where(F.bit_count(different) <= max_bits)
        .select("low", "high")
        .distinct()
    )


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id), one row per document.

    component_id is the smallest doc_id that a chain of links reaches. Documents with equal
    fingerprints are linked through their smallest doc_id, so copies never form pairs. NULL and
    empty texts share the fingerprint zero. Repeated doc_ids keep their rows; a group in which
    every doc_id is NULL has component_id NULL.
    """
    marked = stored(fingerprints(documents, shingle_words), "fingerprints")
    first = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct")
    links = fingerprint_links(first.select("fingerprint"), max_bits)
    nodes = connected_components(links, "low", "high")
    linked = stored(first.join(nodes, first["fingerprint"] == nodes["node"]).drop("node"), "linked")
    smallest = stored(linked.groupBy("component").agg(F.min("first_id").alias("component_id")), "smallest")
    moved = linked.join(smallest, "component").select("fingerprint", "component_id")
    classes = first.join(moved, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_id", "first_id").alias("component_id")
    )
    # Stored, so that the last join deals both sides anew and can split a text with very many copies.
    classes = stored(classes, "classes")
    return marked.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the document table, fingerprints as 16 hexadecimal digits."""
    groups = near_duplicate_groups(read_parquet(spark, f"{folder}/documents.parquet"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def keep_one_per_group(documents: DataFrame) -> DataFrame:
    """The documents without near-duplicates: of each group the one with the smallest doc_id stays.

    Columns are unchanged. Only texts decide what is a duplicate: different texts under one
    doc_id all stay, and rows without a doc_id stay if their group has no other.
    """
    rows = stored_rows(documents, "documents")
    # Ordered by doc_id with NULL last; rows of one doc_id by their text, so that reruns agree.
    key = F.struct(
        F.col("row.doc_id").isNull().alias("unnamed"), F.col("row.doc_id").alias("doc_id"),
        F.xxhash64("row.text").alias("text"), "row_id",
    )
    groups = near_duplicate_groups(rows.select(key.alias("doc_id"), F.col("row.text").alias("text")))
    kept = groups.where(F.col("doc_id.row_id") == F.col("component_id.row_id")).select("doc_id.row_id")
    return rows.join(kept, "row_id", "left_semi").select("row.*")


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask
