"""Remove passages that already occur earlier in the corpus.

A passage counts as repeated from a window of consecutive words on. Windows are compared by
64-bit hashes, but only where a repeat is possible: each window is assigned the smallest hash of
the shorter word runs in it, its anchor. Equal windows have equal anchors, and neighbouring
windows mostly share one, so few anchors are enough to rule out most of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.blocks import WHITE_SPACE, text_blocks, window_hashes, word_hashes, word_spans
from starforge.llm.storage import stored
from starforge.sources.tables import read_parquet

WINDOW_WORDS = 20
ANCHOR_WORDS = 8


def remove_repeated_passages(documents: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Return (doc_id, n_words, n_removed, kept_text) per document.

    A word is removed if a window of ``window_words`` words covers it whose words also start
    earlier: in a document of smaller doc_id, or earlier in the same one. Windows are judged on
    the input. kept_text joins the kept words by single spaces. NULL texts have no words. Rows
    without doc_id have no place in the order: they lose only what they repeat themselves, and
    others lose nothing to them. Rows of the same doc_id lose nothing to each other.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    earlier = _windows_seen_earlier(texts, window_words)
    marked = texts.join(earlier, "doc_id", "left")

    @F.arrow_udf("n_words long, n_removed long, kept_text string")
    def cleaned(text: pa.Array, hashes: pa.Array) -> pa.Array:
        return _without(text, hashes, window_words)

    return marked.select("doc_id", cleaned("text", "hashes").alias("cleaned")).select("doc_id", "cleaned.*")


def remove_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the document table of repeated passages, with a digest in place of each text."""
    cleaned = remove_repeated_passages(read_parquet(spark, f"{folder}/documents.parquet"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def _windows_seen_earlier(texts: DataFrame, width: int) -> DataFrame:
    """Return (doc_id, hashes): the windows of each document that an earlier document has too."""
    runs = texts.where(F.col("doc_id").isNotNull()).mapInArrow(
        lambda batches: _anchor_runs(batches, width), "doc_id long, anchor long, start int, n int"
    )
    shared = stored(runs.groupBy("anchor").count().where("count > 1").select("anchor"), "anchors")
    possible = stored(
        runs.join(shared, "anchor").groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("runs")), "runs"
    )
    windows = stored(
        texts.join(possible, "doc_id").mapInArrow(
            lambda batches: _possible_windows(batches, width), "doc_id long, hash long"
        ),
        "windows",
    )
    first = windows.groupBy("hash").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    repeated = stored(first.where("first_id < last_id").select("hash", "first_id"), "repeated")
    later = windows.join(repeated, "hash").where(F.col("doc_id") > F.col("first_id"))
    return stored(later.groupBy("doc_id").agg(F.collect_list("hash").alias("hashes")), "later")


def _word_runs(texts: pa.Array) -> Iterator[tuple[np.ndarray, bytes, np.ndarray, np.ndarray]]:
    """Yield (word hashes, bytes, word starts, word ends) of each text."""
    for _, offsets, data in text_blocks(texts):
        starts, ends, firsts = word_spans(WHITE_SPACE[data], offsets)
        hashes = word_hashes(data, starts, ends)
        for first, end in zip(firsts, firsts[1:]):
            yield hashes[first:end], data, starts[first:end], ends[first:end]


def _anchor_runs(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Runs of neighbouring windows with the same anchor."""
    span = width - ANCHOR_WORDS + 1
    for batch in batches:
        ids, anchors, starts, sizes = [], [], [], []
        for doc_id, (hashes, *_) in zip(batch["doc_id"].to_pylist(), _word_runs(batch["text"])):
            if len(hashes) < width:
                continue
            smallest = np.lib.stride_tricks.sliding_window_view(window_hashes(hashes, ANCHOR_WORDS), span).min(axis=1)
            begins = np.concatenate([[0], np.flatnonzero(smallest[1:] != smallest[:-1]) + 1])
            ids.append(np.full(len(begins), doc_id, np.int64))
            anchors.append(smallest[begins])
            starts.append(begins)
            sizes.append(np.diff(begins, append=len(smallest)))
        if ids:
            yield _rows(doc_id=ids, anchor=anchors, start=starts, n=sizes)


def _possible_windows(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """The distinct windows of each document that lie in the given runs."""
    for batch in batches:
        ids, found = [], []
        for doc_id, runs, (hashes, *_) in zip(
            batch["doc_id"].to_pylist(), batch["runs"], _word_runs(batch["text"])
        ):
            first, n = (runs.values.field(k).to_numpy().astype(np.int64) for k in ("start", "n"))
            starts = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
            windows = window_hashes(hashes, width)
            # Runs of a longer text with the same doc_id may reach beyond this one.
            windows = np.unique(windows[starts[starts < len(windows)]])
            ids.append(np.full(len(windows), doc_id, np.int64))
            found.append(windows)
        if ids:
            yield _rows(doc_id=ids, hash=found)


def _rows(**columns: list[np.ndarray]) -> pa.RecordBatch:
    arrays = []
    for name, parts in columns.items():
        values = np.concatenate(parts)
        arrays.append(pa.array(values.view(np.int64) if values.dtype == np.uint64 else values.astype(
            np.int32 if name in ("start", "n") else np.int64)))
    return pa.RecordBatch.from_arrays(arrays, list(columns))


def _without(texts: pa.Array, earlier: pa.Array, width: int) -> pa.Array:
    n_words, n_removed, kept_texts = [], [], []
    for seen_earlier, (hashes, data, begins, ends) in zip(earlier, _word_runs(texts)):
        windows = window_hashes(hashes, width)
        covered = np.zeros(len(hashes) + 1, np.int64)
        _, first = np.unique(windows, return_index=True)
        repeated = np.ones(len(windows), bool)
        repeated[first] = False
        if seen_earlier.is_valid:
            repeated |= np.isin(windows, seen_earlier.values.to_numpy().view(np.uint64))
        at = np.flatnonzero(repeated)
        np.add.at(covered, at, 1)
        np.add.at(covered, at + width, -1)
        kept = np.cumsum(covered[:-1]) == 0
        n_words.append(len(hashes))
        n_removed.append(len(hashes) - int(kept.sum()))
        kept_texts.append(b" ".join(data[a:b].tobytes() for a, b in zip(begins[kept], ends[kept])).decode())
    return pa.StructArray.from_arrays(
        [pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept_texts, pa.string())],
        ["n_words", "n_removed", "kept_text"],
    )
