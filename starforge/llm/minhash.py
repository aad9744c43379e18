"""Near-duplicate documents by the resemblance of their word shingles, found with HyperMinHash.

A text's shingles are dealt over buckets by their hash. Of each bucket's smallest hash a register
keeps the number of leading zeros and a few bits after them, two bytes in all. Registers of two
texts agree about as often as their shingles do, so texts that share a whole band of registers are
candidates. The registers then estimate the resemblance, and full shingle sets decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from starforge.llm.blocks import WHITE_SPACE, mixed, text_blocks, window_hashes, word_hashes, word_spans
from starforge.llm.components import connected_components
from starforge.llm.storage import stored
from starforge.sources.tables import read_parquet

SHINGLE_WORDS = 3
# Least share of common shingles, in percent.
MIN_PERCENT = 85

BANDS, BAND_REGISTERS = 32, 6
REGISTERS = BANDS * BAND_REGISTERS
_MANTISSA_BITS = 10
# Share of registers that agree although their hashes differ: equal leading zeros and mantissa.
_COLLISIONS = 2.0**-_MANTISSA_BITS / 3
# A pair at the least resemblance is estimated this low with a chance below one in a billion.
_MARGIN = 6 * (0.85 * 0.15 / REGISTERS) ** 0.5

# Members and shingles of one group that are compared at once.
_GROUP_MEMBERS = 1024
_GROUP_SHINGLES = 4 << 20
_COLUMNS_AT_ONCE = 4096

# An empty bucket takes the register of the filled bucket that ranks first for it.
_RANKS = np.random.default_rng(13).permuted(np.tile(np.arange(REGISTERS, dtype=np.int16), (REGISTERS, 1)), axis=1)


def shingle_sets(texts: pa.Array, shingle_words: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """For each text the sorted 64-bit hashes of its distinct shingles.

    A-Z are lower-cased. A text of fewer words than a shingle has one shingle, all its words; NULL
    and texts without words have none.
    """
    for _, offsets, data in text_blocks(texts):
        data = np.where((data >= 0x41) & (data <= 0x5A), data + np.uint8(0x20), data)
        starts, ends, first = word_spans(WHITE_SPACE[data], offsets)
        words = word_hashes(data, starts, ends)
        shingles = window_hashes(words, shingle_words)
        for low, high in zip(first[:-1].tolist(), first[1:].tolist()):
            if high - low >= shingle_words:
                yield np.unique(shingles[low : high - shingle_words + 1])
            else:
                yield window_hashes(words[low:high], high - low) if high > low else np.empty(0, np.uint64)


def registers(shingles: np.ndarray) -> np.ndarray:
    """The compressed registers of sorted shingle hashes; all zero if there are none."""
    if not len(shingles):
        return np.zeros(REGISTERS, np.uint16)
    buckets = (mixed(shingles) % np.uint64(REGISTERS)).astype(np.int64)
    smallest = np.zeros(REGISTERS, np.uint64)
    filled = np.zeros(REGISTERS, bool)
    filled[buckets] = True
    # Of values put in one place the last one stays, here the smallest.
    smallest[buckets[::-1]] = shingles[::-1]
    # The exponent of the number tells the leading zeros, its first fraction bits are the mantissa.
    exact = smallest >> np.uint64(11)
    fraction, exponent = np.frexp(exact.astype(np.float64))
    mantissa = (fraction * (2 << _MANTISSA_BITS)).astype(np.int64) & ((1 << _MANTISSA_BITS) - 1)
    packed = ((exponent.astype(np.int64) << _MANTISSA_BITS) | mantissa).astype(np.uint16)
    if not filled.all():
        full = np.flatnonzero(filled)
        empty = np.flatnonzero(~filled)
        packed[empty] = packed[full[_RANKS[np.ix_(empty, full)].argmin(axis=1)]]
    return packed


def estimated_resemblance(agreeing: np.ndarray) -> np.ndarray:
    """Resemblance from the number of agreeing registers, without those that agree by chance."""
    return (agreeing / REGISTERS - _COLLISIONS) / (1 - _COLLISIONS)


def near_duplicate_groups(documents: DataFrame, min_percent: int = MIN_PERCENT) -> DataFrame:
    """Return (doc_id, n_shingles, component_id), one row per document.

    Documents are linked if they share at least ``min_percent`` of all their shingles;
    component_id is the smallest doc_id that a chain of links reaches. A document without words is
    linked with nothing. Repeated doc_ids keep their rows; a group in which every doc_id is NULL has
    component_id NULL. Other columns play no part.

    First every text is compared with the smallest member of its buckets only, which links most
    groups of copies at linear cost. Only buckets that then still hold several groups are compared in full.
    """
    marked = stored(_marked(documents), "shingles")
    filled = marked.where("n_shingles > 0")
    # Equal sets are one node; its registers are those of any of them.
    sets = stored(
        filled.groupBy("content").agg(
            F.min("row_id").alias("node"), F.min("doc_id").alias("first_id"), F.any_value("n_shingles").alias("size"),
            F.any_value("registers").alias("registers"),
        ),
        "distinct",
    )
    members = stored(_members(sets), "buckets")
    wanted = members.select(F.col("node").alias("row_id")).distinct()
    contents = stored(_contents(marked.join(wanted, "row_id", "left_semi")), "contents")
    links = stored(_links_to_leaders(members, contents, min_percent), "links")
    groups = connected_components(links, "node", "leader")
    rest = stored(_links_between_groups(members, groups, contents, min_percent), "links")
    groups = connected_components(links.union(rest), "node", "leader")

    # Stored, so that the last join deals both sides anew and can split a text with very many copies.
    named = sets.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = stored(named.groupBy("component").agg(F.min("first_id").alias("component_id")), "smallest")
    classes = stored(named.join(smallest, "component").select("content", "component_id"), "classes")
    linked = filled.join(classes, "content").select("doc_id", "n_shingles", "component_id")
    return linked.union(marked.where("n_shingles = 0").select("doc_id", "n_shingles", "doc_id"))


def group_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of the document table, and which document of each is kept."""
    groups = near_duplicate_groups(read_parquet(spark, f"{folder}/documents.parquet"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def _marked(documents: DataFrame) -> DataFrame:
    """(row_id, doc_id, text, n_shingles, content, registers); content tells equal sets."""
    rows = documents.select(F.monotonically_increasing_id().alias("row_id"), "doc_id", "text")
    schema = StructType([
        *rows.schema.fields, StructField("n_shingles", LongType()), StructField("content", BinaryType()),
        StructField("registers", BinaryType()),
    ])

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, contents, packed = [], [], []
            for shingles in shingle_sets(batch["text"]):
                sizes.append(len(shingles))
                contents.append(np.array([shingles.sum(), mixed(shingles).sum()], np.uint64).tobytes())
                packed.append(registers(shingles).tobytes())
            columns = [*batch.columns, pa.array(sizes, pa.int64()), pa.array(contents, pa.binary()), pa.array(packed, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return rows.mapInArrow(mark, schema)


def _members(sets: DataFrame) -> DataFrame:
    """(key, node, size, leader) of the buckets of bands that several sets share; leader is the smallest."""
    width = BAND_REGISTERS * 2
    keys = F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)),
        lambda band: F.xxhash64(band, F.col("registers").substr(band * width + 1, F.lit(width))),
    )
    index = sets.select("node", "size", F.explode(keys).alias("key"))
    shared = index.groupBy("key").agg(F.min("node").alias("leader"), F.count("*").alias("n")).where("n > 1")
    return index.join(shared, "key").select("key", "node", "size", "leader")


def _contents(rows: DataFrame) -> DataFrame:
    """(node, registers, shingles) with the full shingle sets as bytes."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles = pa.array([s.tobytes() for s in shingle_sets(batch["text"])], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["row_id"], batch["registers"], shingles], ["node", "registers", "shingles"])

    return rows.select("row_id", "registers", "text").mapInArrow(read, "node long, registers binary, shingles binary")


def _links_to_leaders(members: DataFrame, contents: DataFrame, min_percent: int) -> DataFrame:
    """(node, leader) for members that are linked with the leader of one of their buckets."""
    cut = min_percent / 100 - _MARGIN

    @F.arrow_udf("boolean")
    def linked(a_registers: pa.Array, b_registers: pa.Array, a_shingles: pa.Array, b_shingles: pa.Array) -> pa.Array:
        packed = [np.array([np.frombuffer(r.as_buffer(), np.uint16) for r in side]) for side in (a_registers, b_registers)]
        likely = estimated_resemblance((packed[0] == packed[1]).sum(axis=1)) >= cut
        for i in np.flatnonzero(likely).tolist():
            a, b = (np.frombuffer(side[i].as_buffer(), np.uint64) for side in (a_shingles, b_shingles))
            common = len(np.intersect1d(a, b, assume_unique=True))
            likely[i] = 100 * common >= min_percent * (len(a) + len(b) - common)
        return pa.array(likely)

    pairs = members.where("node != leader").select("node", "leader").distinct()
    leaders = contents.toDF("leader", "leader_registers", "leader_shingles")
    return (
        pairs.join(contents, "node").join(leaders, "leader")
        .where(linked("registers", "leader_registers", "shingles", "leader_shingles"))
        .select("node", "leader")
    )


def _links_between_groups(members: DataFrame, groups: DataFrame, contents: DataFrame, min_percent: int) -> DataFrame:
    """(node, leader) links in buckets that still hold several groups, enough to connect what is linked.

    A large bucket is cut into blocks, and each two of them are compared in a task of their own.
    """
    named = members.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    named = stored(named, "named")
    open_keys = named.groupBy("key").agg(
        F.count("*").alias("n"), F.sum("size").alias("total"), F.min("component").alias("low"), F.max("component").alias("high")
    ).where("n > 2 and low < high")
    blocks = F.ceil(F.greatest(F.col("n") * 2 / _GROUP_MEMBERS, F.col("total") * 2 / _GROUP_SHINGLES)).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    placed = (
        named.join(open_keys.select("key", blocks.alias("blocks")), "key")
        .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
        .select("key", "node", "block", other.alias("other"))
        .select("key", "node", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    )

    def compare(group: pa.Table) -> pa.Table:
        nodes = group["node"].to_numpy()
        labels = _connected(_linked_pairs([np.frombuffer(s.as_buffer(), np.uint64) for s in group["shingles"]], min_percent))
        moved = labels != np.arange(len(nodes))
        return pa.table({"node": nodes[moved], "leader": nodes[labels[moved]]})

    return (
        placed.join(contents.drop("registers"), "node").groupBy("key", "low", "high")
        .applyInArrow(compare, "node long, leader long").distinct()
    )


def _linked_pairs(sets: list[np.ndarray], min_percent: int) -> np.ndarray:
    """Matrix of which sets are linked; common shingles of all pairs are counted by matrix products."""
    sizes = np.array(list(map(len, sets)))
    owners = np.repeat(np.arange(len(sets)), sizes)
    _, columns, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # Shingles of a single set are common to no pair.
    often = counts > 1
    number = np.cumsum(often) - 1
    shared = often[columns]
    owners, columns = owners[shared], number[columns[shared]]
    order = np.argsort(columns, kind="stable")
    owners, columns = owners[order], columns[order]
    common = np.zeros((len(sets), len(sets)))
    for low in range(0, int(often.sum()), _COLUMNS_AT_ONCE):
        part = slice(*np.searchsorted(columns, [low, low + _COLUMNS_AT_ONCE]))
        has = np.zeros((len(sets), _COLUMNS_AT_ONCE), np.float32)
        has[owners[part], columns[part] - low] = 1
        common += has @ has.T
    return 100 * common >= min_percent * (sizes[:, None] + sizes[None, :] - common)


def _connected(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix the smallest row that a chain of links reaches."""
    labels = np.arange(len(linked))
    while True:
        moved = np.minimum(labels, np.where(linked, labels, len(labels)).min(axis=1))
        if (moved == labels).all():
            return labels
        labels = moved
