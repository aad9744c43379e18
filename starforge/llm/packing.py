"""Pack tokenised documents into sequences of equal length: concatenate, then cut.

A first pass tokenises and numbers the tokens of each partition. Prefix sums over the partition
totals give every document its place in the whole stream, and fixed windows cut the stream into
sequences. Only the last sequence can be short.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.llm.blocks import text_blocks
from starforge.llm.storage import stored
from starforge.sources.tables import read_parquet

SEQUENCE_TOKENS = 2048
# The token that ends every document.
END_TOKEN = 1
VOCABULARY = "byte_bpe_50k.json"
# How this vocabulary splits a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# First bytes of the UTF-8 characters among which white space beyond ASCII is.
_MAYBE_SPACE_2, _MAYBE_SPACE_3 = (0xC2,), (0xE1, 0xE2, 0xE3)
_BLOCK_BYTES = 8 << 20


class Tokens:
    """Token ids of many texts at once. Every distinct word of a block is tokenised only once.

    Texts that spell out one of the ``special`` tokens have its id there.
    """

    def __init__(self, ranks: dict[bytes, int], special: dict[str, int] | None = None):
        special = special or {}
        self.encoding = tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        lengths = {**{i: len(token) for token, i in ranks.items()}, **{i: len(text.encode()) for text, i in special.items()}}
        self.token_bytes = np.zeros(max(lengths) + 1, np.int64)
        self.token_bytes[list(lengths)] = list(lengths.values())

    def of_block(self, offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a block of texts in one row, and where those of each text end; no end tokens."""
        starts, chunks = text_chunks(offsets, data)
        return spread_ids(*self.of_chunks(chunks.dictionary), starts, chunks, offsets)

    def of_chunks(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of distinct chunks, and where those of each begin."""
        offsets = np.frombuffer(chunks.buffers()[1], np.int64)[: len(chunks) + 1]
        joined = chunks.buffers()[2].to_pybytes()[: offsets[-1]] if len(chunks) else b""
        data = np.frombuffer(joined + b"  ", np.uint8)
        second = data[offsets[:-1] + 1]
        alone = (data[offsets[:-1]] != 0x20) | (second <= 0x20) | np.isin(second, _MAYBE_SPACE_2 + _MAYBE_SPACE_3)
        # A chunk that begins with one space is split off by the pattern, so such chunks can be
        # tokenised in one go; the lengths of the tokens tell which belong to which chunk.
        parts, counts = [], np.zeros(len(chunks), np.int64)
        begin = 0
        for stop in [*np.flatnonzero(alone).tolist(), len(chunks)]:
            if stop > begin:
                parts.append(self._ids(joined[offsets[begin] : offsets[stop]]))
                reached = np.cumsum(self.token_bytes[parts[-1]])
                ends = np.searchsorted(reached, offsets[begin + 1 : stop + 1] - offsets[begin])
                counts[begin:stop] = np.diff(ends + 1, prepend=0)
            if stop < len(chunks):
                parts.append(self._ids(joined[offsets[stop] : offsets[stop + 1]]))
                counts[stop] = len(parts[-1])
            begin = stop + 1
        return np.concatenate([*parts, np.empty(0, np.uint32)]), np.concatenate([[0], np.cumsum(counts)])

    def _ids(self, text: bytes) -> np.ndarray:
        return np.array(self.encoding.encode(text.decode(), allowed_special="all"), np.uint32)


def text_chunks(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Cut texts before single spaces, where the tokens of both sides don't depend on each other.

    Returns where the chunks start, with the end, and the chunks.
    """
    cuts = np.flatnonzero(data == 0x20)
    cuts = cuts[(cuts > 2) & (cuts < len(data) - 1)]
    joins = (data[cuts - 1] > 0x20) & (data[cuts + 1] > 0x20)
    joins &= ~np.isin(data[cuts - 2], _MAYBE_SPACE_2) & ~np.isin(data[cuts - 3], _MAYBE_SPACE_3)
    joins &= ~np.isin(data[cuts + 1], _MAYBE_SPACE_2 + _MAYBE_SPACE_3)
    begins = np.zeros(len(data) + 1, bool)
    begins[cuts[joins]] = begins[offsets] = True
    starts = np.flatnonzero(begins)
    buffers = [None, pa.py_buffer(starts.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))]
    return starts, pa.Array.from_buffers(pa.large_binary(), len(starts) - 1, buffers).dictionary_encode()


def spread_ids(
    ids: np.ndarray, bounds: np.ndarray, starts: np.ndarray, chunks: pa.DictionaryArray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """From the ids of distinct chunks those of all texts in one row, and where those of each text end."""
    chosen = chunks.indices.to_numpy()
    first, count = bounds[:-1][chosen], np.diff(bounds)[chosen]
    ends = np.cumsum(count)
    total = int(ends[-1]) if len(ends) else 0
    stream = ids[np.repeat((first - ends + count).astype(np.int32), count) + np.arange(total, dtype=np.int32)]
    return stream, np.concatenate([[0], ends])[np.searchsorted(starts, offsets[1:])].astype(np.int64)


def read_vocabulary(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """The byte sequences of a JSON vocabulary with their ids, and its special tokens."""
    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)
    special = {token["content"]: token["id"] for token in vocabulary["added_tokens"]}
    # Visible bytes stand for themselves; the others follow from code point 256 on.
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in visible]
    byte_of = {chr(byte): byte for byte in visible} | {chr(256 + i): byte for i, byte in enumerate(hidden)}
    entries = vocabulary["model"]["vocab"].items()
    return {bytes(map(byte_of.get, text)): i for text, i in entries if text not in special}, special


def token_table(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Store and return (part, start, doc_id, n_tokens, ids) for every document.

    ``ids`` are little-endian unsigned 32-bit numbers and end with END_TOKEN; ``start`` counts
    the tokens before the document in its part. ``vocabulary`` is read on the driver only.
    """
    tokens = documents.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))
    schema = "part int, start long, doc_id long, n_tokens long, ids binary"
    rows = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(_tokenise(tokens), schema)
    return stored(rows, "tokens")


def pack_documents(documents: DataFrame, vocabulary: str, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Return the pieces of all documents with their place in the packed sequences.

    Columns: doc_id, start (the document's tokens before the piece), length, ids, doc_tokens,
    sequence_id, offset (in the sequence). Each token is in exactly one piece. NULL and empty
    texts have just the end token. Repeated documents are packed as often as they come.
    """
    tokens = token_table(documents, vocabulary)
    totals = tokens.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition of the first pass.
    offsets = totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("offset"))
    placed = tokens.join(F.broadcast(offsets), "part").withColumn("first", F.col("start") + F.col("offset"))

    end = F.col("first") + F.col("n_tokens")

    def piece(sequence):
        low = F.greatest(F.col("first"), sequence * sequence_tokens)
        length = F.least(end, (sequence + 1) * sequence_tokens) - low
        start = low - F.col("first")
        return F.struct(
            start.alias("start"),
            length.alias("length"),
            F.substring("ids", (start * 4 + 1).cast("int"), (length * 4).cast("int")).alias("ids"),
            sequence.alias("sequence_id"),
            (low - sequence * sequence_tokens).alias("offset"),
        )

    sequences = F.sequence(F.floor(F.col("first") / sequence_tokens), F.floor((end - 1) / sequence_tokens))
    return placed.select(
        "doc_id", F.col("n_tokens").alias("doc_tokens"), F.explode(F.transform(sequences, piece)).alias("piece")
    ).select("doc_id", "piece.start", "piece.length", "piece.ids", "doc_tokens", "piece.sequence_id", "piece.offset")


def pack_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the document table, with a checksum in place of each piece's tokens."""
    return with_checksums(pack_documents(read_parquet(spark, f"{folder}/documents.parquet"), default_vocabulary()))


def with_checksums(pieces: DataFrame) -> DataFrame:
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def default_vocabulary() -> str:
    """The vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def _tokenise(vocabulary) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = Tokens(*vocabulary.value)
        part, done = TaskContext.get().partitionId(), 0
        for batch in batches:
            for row, offsets, data in text_blocks(batch["text"], _BLOCK_BYTES):
                stream, ends = tokens.of_block(offsets, data)
                count = len(ends)
                stream = np.insert(stream, ends, END_TOKEN).astype("<u4", copy=False)
                bounds = np.concatenate([[0], ends + np.arange(1, count + 1)])
                buffers = [None, pa.py_buffer((bounds * 4).astype(np.int32)), pa.py_buffer(stream)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(count, part, np.int32)),
                        pa.array(done + bounds[:-1]),
                        batch["doc_id"].slice(row, count),
                        pa.array(np.diff(bounds)),
                        pa.Array.from_buffers(pa.binary(), count, buffers),
                    ],
                    ["part", "start", "doc_id", "n_tokens", "ids"],
                )
                done += int(bounds[-1])

    return rows
