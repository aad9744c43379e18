"""Align the tokens of two tokenizers on the same text.

Tokens are intervals of bytes. Sorted by start, they fall into groups: a group ends where the next
token starts at or after the furthest end so far, so both tokenizers have a boundary there. How often
two tokens end a group together, over the whole corpus, tells which are counterparts.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm import packing
from starforge.llm.blocks import text_blocks
from starforge.llm.storage import stored
from starforge.sources.tables import read_parquet

PIECE_MODEL = "piece_bpe_32k.model"
_SPACE_MARK = "▁"
# More than any token id, so that two ids fit in one number.
_IDS = 1 << 31
# Bytes of text and of token ids that a task works on at once.
_PART_BYTES = 1 << 20
# Spark's setting for the bytes that it hands to a Python worker at once, and how many suffice here.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


class Pieces:
    """Piece ids of distinct chunks of text that begin with a space each."""

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.token_bytes = np.array(list(map(self._length, range(self.processor.get_piece_size()))))

    def _length(self, i: int) -> int:
        """Bytes that a piece stands for. The unknown piece gets more than any text has, as it spells nothing."""
        if self.processor.is_unknown(i):
            return 1 << 40
        return 1 if self.processor.is_byte(i) else len(self.processor.id_to_piece(i).replace(_SPACE_MARK, " ").encode())

    def of_chunks(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids, where those of each chunk begin, and which chunks the pieces spell exactly.

        Only a space mark in a text is spelled as something else, a space, which is shorter.
        """
        # The model puts a space before every text.
        found = self.processor.encode([chunk[1:] for chunk in chunks.to_pylist()], num_threads=1)
        bounds = np.concatenate([[0], np.cumsum(list(map(len, found)), dtype=np.int64)])
        ids = np.fromiter(chain.from_iterable(found), np.uint32, bounds[-1])
        spelled = np.concatenate([[0], np.cumsum(self.token_bytes[ids])])[bounds]
        return ids, bounds, np.diff(spelled) == pc.binary_length(chunks).to_numpy()


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Jobs that run meanwhile hand over rows in small batches.

    By default a batch has up to 64 MB, which both Spark and the Python worker of each task hold several times.
    """
    before = spark.conf.get(BATCH_SETTING)
    spark.conf.set(BATCH_SETTING, _BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.set(BATCH_SETTING, before)


def token_groups(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of each token of both sides, from where tokens end; both sides cover the same bytes."""
    ends = np.concatenate([a_ends, b_ends])
    starts = np.concatenate([[0], a_ends[:-1], [0], b_ends[:-1]])[: len(ends)] if len(ends) else ends
    side = np.repeat([0, 1], [len(a_ends), len(b_ends)])
    order = np.lexsort((side, starts))
    reached = np.maximum.accumulate(ends[order])
    groups = np.zeros(len(ends), np.int64)
    groups[order[1:]] = np.cumsum(starts[order[1:]] >= reached[:-1])
    return groups[: len(a_ends)], groups[len(a_ends) :]


def align_tokens(documents: DataFrame, vocabulary: str, model: str) -> DataFrame:
    """Store and return (doc_id, a_ids, b_ids, a_counts, b_counts), one row per document.

    A are the tokens of a byte-level vocabulary, B the pieces of a model, both for the text with a
    space before it. Counts are the numbers of tokens in each group. All four are little-endian
    unsigned 32-bit numbers. Special tokens in a text are plain text. NULL and empty texts, and
    those that the pieces don't spell exactly, have no tokens. Repeated rows stay repeated, and
    other columns play no part. Both files are read on the driver only.
    """
    ranks, _ = packing.read_vocabulary(vocabulary)
    with open(model, "rb") as file:
        shared = documents.sparkSession.sparkContext.broadcast((ranks, file.read()))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, pieces = packing.Tokens(shared.value[0]), Pieces(shared.value[1])
        nothing, space = (pa.scalar(text, pa.large_string()) for text in ("", " "))
        for batch in _parts(batches, "text"):
            texts = pc.binary_join_element_wise(nothing, batch["text"].cast(pa.large_string()), space)
            for row, offsets, data in text_blocks(texts):
                columns = _aligned_block(tokens, pieces, offsets, data)
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(row, len(offsets) - 1), *columns], names)

    names = ["doc_id", "a_ids", "b_ids", "a_counts", "b_counts"]
    rows = documents.select(F.col("doc_id").cast("long"), "text")
    aligned = rows.mapInArrow(align, "doc_id long, a_ids binary, b_ids binary, a_counts binary, b_counts binary")
    with small_batches(documents.sparkSession):
        return stored(aligned, "aligned")


class PairCounts(NamedTuple):
    """How often each pair of tokens ends a group, sorted by pair, and whether B has no more frequent partner."""

    pairs: np.ndarray
    counts: np.ndarray
    best: np.ndarray


def count_pairs(aligned: DataFrame) -> PairCounts:
    """Count the linked pairs of all documents.

    Where two tokens end together, the bytes of one end with those of the other. So there are at
    most as many different pairs as the tokens of both vocabularies have bytes, whatever the
    corpus; that is under a million, which the driver can hold.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches, "a_ids"):
            pairs, counts = np.unique(_links(*map(_numbers, batch.columns))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], ["pair", "n"])

    found = aligned.select("a_ids", "b_ids", "a_counts", "b_counts").mapInArrow(count, "pair long, n long")
    with small_batches(aligned.sparkSession):
        table = found.groupBy("pair").agg(F.sum("n").alias("n")).orderBy("pair").toArrow()
    pairs, counts = table["pair"].to_numpy(), table["n"].to_numpy()
    highest = np.zeros(int((pairs % _IDS).max(initial=0)) + 1, np.int64)
    np.maximum.at(highest, pairs % _IDS, counts)
    return PairCounts(pairs, counts, counts == highest[pairs % _IDS])


def summarise_alignment(aligned: DataFrame) -> DataFrame:
    """Store and return per document the numbers of tokens, groups and links, how common its links are, and a digest of its groups."""
    counted = aligned.sparkSession.sparkContext.broadcast(count_pairs(aligned))
    numbers = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts, best = counted.value
        for batch in _parts(batches, "a_ids"):
            a_ids, b_ids, a_counts, b_counts = (_numbers(batch[name]) for name in ("a_ids", "b_ids", "a_counts", "b_counts"))
            links, bounds = _links(a_ids, b_ids, a_counts, b_counts)
            place = np.searchsorted(pairs, links)
            totals = [np.concatenate([[0], np.cumsum(values[place])])[bounds] for values in (best, counts)]
            per_row = [np.diff(a_ids[1]), np.diff(b_ids[1]), np.diff(bounds), np.diff(bounds), *map(np.diff, totals)]
            columns = [pa.array(values.astype(np.int64)) for values in per_row]
            digests = pa.array(_group_digests(a_ids, b_ids, a_counts, b_counts), pa.string())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns, digests], ["doc_id", *numbers, "groups_sha256"])

    summary = aligned.mapInArrow(summarise, f"doc_id long, {' long, '.join(numbers)} long, groups_sha256 string")
    with small_batches(aligned.sparkSession):
        return stored(summary, "alignment-summary")


def align_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Align two public vocabularies, in the folder that TOKENIZER_DIR names, over the document table."""
    vocabulary, model = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (packing.VOCABULARY, PIECE_MODEL))
    return summarise_alignment(align_tokens(read_parquet(spark, f"{folder}/documents.parquet"), vocabulary, model))


def _aligned_block(tokens: packing.Tokens, pieces: Pieces, offsets: np.ndarray, data: np.ndarray) -> list[pa.Array]:
    """The columns of a block of texts with a space before each."""
    starts, chunks = packing.text_chunks(offsets, data)
    a_ids, a_last = packing.spread_ids(*tokens.of_chunks(chunks.dictionary), starts, chunks, offsets)
    found, bounds, exact = pieces.of_chunks(chunks.dictionary)
    b_ids, b_last = packing.spread_ids(found, bounds, starts, chunks, offsets)
    wrong = np.concatenate([[0], np.cumsum(~exact[chunks.indices.to_numpy()])])[np.searchsorted(starts, offsets)]
    aligned = (np.diff(offsets) > 1) & (np.diff(wrong) == 0)
    a_sizes, b_sizes = (np.diff(last, prepend=0) for last in (a_last, b_last))
    a_ids, b_ids = a_ids[np.repeat(aligned, a_sizes)], b_ids[np.repeat(aligned, b_sizes)]
    a_sizes, b_sizes = a_sizes * aligned, b_sizes * aligned

    a_groups, b_groups = token_groups(np.cumsum(tokens.token_bytes[a_ids]), np.cumsum(pieces.token_bytes[b_ids]))
    # A text begins with a group of its own, as both sides have a boundary there.
    last = np.concatenate([[-1], a_groups])[np.cumsum(a_sizes)]
    group_sizes = np.diff(last, prepend=-1)
    counts = [np.bincount(groups) for groups in (a_groups, b_groups)]
    return [
        _binary(a_ids, a_sizes), _binary(b_ids, b_sizes), _binary(counts[0], group_sizes), _binary(counts[1], group_sizes)
    ]


def _binary(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(sizes)]) * 4
    return pa.Array.from_buffers(
        pa.binary(), len(sizes), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(values.astype("<u4"))]
    )


def _parts(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The same rows in parts with a bounded size of one column; a larger row is a part of its own."""
    for batch in batches:
        reached = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(), dtype=np.int64)
        row = 0
        while row < len(batch):
            limit = (reached[row - 1] if row else 0) + _PART_BYTES
            end = max(row + 1, int(np.searchsorted(reached, limit, "right")))
            yield batch.slice(row, end - row)
            row = end


def _numbers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of a binary column in one row, and where those of each value begin."""
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    values = np.frombuffer(data, "<u4", (offsets[-1] - offsets[0]) // 4, offsets[0]) if data else np.empty(0, np.uint32)
    return values.astype(np.int64), (offsets - offsets[0]) // 4


def _links(a_ids, b_ids, a_counts, b_counts) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of tokens that end together, one for each group, and where those of each text begin."""
    return a_ids[0][np.cumsum(a_counts[0]) - 1] * _IDS + b_ids[0][np.cumsum(b_counts[0]) - 1], a_counts[1]


def _group_digests(a_ids, b_ids, a_counts, b_counts) -> Iterator[str]:
    """SHA-256 of each text's groups, written as ``a1,a2|b1;a3|b2,b3``; empty without tokens."""
    counts = np.stack([a_counts[0], b_counts[0]], axis=1).ravel()
    before = np.concatenate([[0], np.cumsum(counts)])
    ids = np.empty(before[-1], np.int64)
    on_a = np.repeat(np.arange(len(counts)) % 2 == 0, counts)
    ids[on_a], ids[~on_a] = a_ids[0], b_ids[0]
    # Each token is written with the sign that follows it, in eight bytes at most.
    signs = np.full(len(ids), ord(","), np.uint64)
    signs[before[1::2] - 1], signs[before[2::2] - 1] = ord("|"), ord(";")
    digits, widths = _written_ids(1 << int(ids.max(initial=0)).bit_length())
    written = (digits[ids] | signs << (widths[ids] * np.uint64(8))).astype("<u8", copy=False).view(np.uint8)
    written = written[written != 0].tobytes()
    lengths = np.concatenate([[0], np.cumsum(widths[ids].astype(np.int64) + 1)])
    bounds = lengths[before[a_counts[1] * 2]].tolist()
    for low, high in zip(bounds, bounds[1:]):
        yield hashlib.sha256(written[low : high - 1]).hexdigest() if high > low else ""


@lru_cache(maxsize=4)
def _written_ids(count: int) -> tuple[np.ndarray, np.ndarray]:
    """The decimal digits of the numbers below ``count``, the first in the lowest byte, and how many there are."""
    texts = [str(i).encode() for i in range(count)]
    return np.array([int.from_bytes(text, "little") for text in texts], np.uint64), np.array(list(map(len, texts)), np.uint64)
