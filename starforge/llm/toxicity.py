"""Toxicity scores from a small convolutional text classifier, trained on every labelled document.

Tasks train side by side, each on its own documents in numpy; after each pass over them, the mean of
what they changed makes the model that all go on with. Words are known by hashes only, dealt over a
fixed number of buckets, so the model stays small however many words there are. Filters of several widths slide over the word
embeddings, the strongest answer of each filter in a text is kept (max pooling), and a
logistic layer turns the answers into a score. The score at which a text counts as toxic is
calibrated per language; the language is recognised from the words, never taken from a column.
"""

from __future__ import annotations

import copy
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.blocks import text_blocks, word_hashes, word_spans
from starforge.sources.tables import read_parquet

# Labelled documents that one task trains on, about.
DOCUMENTS_PER_TASK = 4_000
# Buckets that the hashes of words are dealt over.
BUCKETS = 1 << 18
# Documents whose id has this remainder are held out from training.
HELD_OUT_FOLD, FOLDS = 2, 4
# A score from here on means toxic.
THRESHOLD = 0.3
DIMENSIONS = 8
WIDTHS = (1, 2, 3)
FILTERS = 8
EPOCHS = 4
BATCH = 64
RATE = 0.05
# Training documents that a word must occur in to get an embedding of its own.
MIN_DOCUMENTS = 3
# Toxic documents that a language needs for a threshold of its own.
MIN_TOXIC = 10

_PAD = max(WIDTHS) - 1
# Everything in ASCII but letters separates words.
_SEPARATORS = np.array([byte < 128 and not chr(byte).isalpha() for byte in range(256)])


@dataclass
class ToxicityModel:
    """``vocabulary`` has sorted buckets of words; row 0 of the tables stands for all other words."""

    vocabulary: np.ndarray
    embeddings: np.ndarray
    filters: list[np.ndarray]
    biases: np.ndarray
    weights: np.ndarray
    bias: float
    language_words: np.ndarray
    thresholds: np.ndarray

    def word_ids(self, buckets: np.ndarray) -> np.ndarray:
        if not len(self.vocabulary):
            return np.zeros(len(buckets), np.int64)
        at = np.minimum(np.searchsorted(self.vocabulary, buckets), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == buckets, at + 1, 0)

    def answers(self, ids: np.ndarray) -> np.ndarray:
        """What each filter answers at each word."""
        out = np.tile(self.biases, (len(ids), 1))
        words = self.embeddings[ids]
        for k, taps in enumerate(self.filters):
            part = out[:, k * FILTERS : (k + 1) * FILTERS]
            for shift, tap in enumerate(taps):
                part[: len(ids) - shift] += words[shift:] @ tap
        return out

    def raw_scores(self, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Log-odds for texts that begin at ``starts`` and are followed by padding."""
        strongest = np.maximum(np.maximum.reduceat(self.answers(ids), starts), 0)
        return strongest @ self.weights + self.bias

    def languages(self, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return np.add.reduceat(self.language_words[ids], starts).argmax(axis=1)

    def scores(self, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1, moved so that each language's own threshold falls on THRESHOLD."""
        raw = self.raw_scores(ids, starts) - self.thresholds[self.languages(ids, starts)]
        return 1 / (1 + np.exp(-np.clip(raw + np.log(THRESHOLD / (1 - THRESHOLD)), -30, 30)))

    def parameters(self) -> np.ndarray:
        """All that training changes, in rows of DIMENSIONS numbers: first the embeddings, then the layers."""
        layers = np.concatenate([self.biases, self.weights, [self.bias], *(taps.ravel() for taps in self.filters)])
        layers = np.pad(layers, (0, -len(layers) % DIMENSIONS))
        return np.concatenate([self.embeddings, layers.reshape(-1, DIMENSIONS)])

    def set_parameters(self, rows: np.ndarray) -> None:
        self.embeddings = rows[: len(self.embeddings)].astype(np.float32)
        layers, n = rows[len(self.embeddings) :].ravel(), len(self.biases)
        self.biases, self.weights, self.bias = layers[:n].copy(), layers[n : 2 * n].copy(), float(layers[2 * n])
        at = 2 * n + 1
        for k, taps in enumerate(self.filters):
            self.filters[k] = layers[at : at + taps.size].reshape(taps.shape).astype(np.float32)
            at += taps.size


def held_out(documents: DataFrame) -> Column:
    """Whether a document is kept out of training, by a checksum of its id; false without id."""
    checksum = F.crc32(documents["doc_id"].cast("string"))
    return F.coalesce(checksum % FOLDS == HELD_OUT_FOLD, F.lit(False))


def train_toxicity(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on every labelled document that isn't held out; a fourth of them only calibrates.

    Rows of ``labels`` without a value or a document teach nothing. Without toxic or clean rows
    every score is low.
    """
    known = labels.where(F.col("toxic").isNotNull()).select("doc_id", "toxic")
    known = known.where(~held_out(known))
    tasks = -(-known.count() // DOCUMENTS_PER_TASK) or 1
    texts = labelled_words(documents, known, tasks).sortWithinPartitions("doc_id")
    # Read once for the counts, for each epoch and for the thresholds.
    texts.persist(StorageLevel.DISK_ONLY)
    try:
        training = texts.where(~F.col("calibrates"))
        sizes = training.groupBy("lang", "toxic").count().toArrow()
        names = np.unique(np.array(sizes["lang"].to_pylist(), str))
        model = start_model(_word_counts(training), sizes, names)
        if len(set(sizes["toxic"].to_pylist())) == 2:
            for epoch in range(EPOCHS):
                _train_epoch(model, training, epoch)
            _calibrate(model, texts.where("calibrates"), names)
        return model
    finally:
        texts.unpersist()


def labelled_words(documents: DataFrame, known: DataFrame, tasks: int) -> DataFrame:
    """``(doc_id, lang, toxic, calibrates, words)`` of the documents in ``known``, dealt over so many tasks by id.

    Words are found before documents meet their labels, so that no text is shuffled, and they move only once.
    """
    texts = documents.where(~held_out(documents)).select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("lang"))
    words = texts.mapInArrow(_find_words, _WORDS_SCHEMA).repartition(tasks, "doc_id")
    toxic = known.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int")).repartition(tasks, "doc_id")
    calibrates = F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(4)) == 3
    return words.join(toxic, "doc_id").select("doc_id", "lang", "toxic", calibrates.alias("calibrates"), "words")


def toxicity(spark: SparkSession, model: ToxicityModel) -> Column:
    """Column expression over ``text``: a score from 0 to 1; NULL counts as an empty text."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [np.empty(0)]
        for buckets, firsts in _word_blocks(texts):
            parts.append(shared.value.scores(*_padded(shared.value.word_ids(buckets), firsts)))
        return pa.array(np.concatenate(parts))

    return score(F.col("text"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document, trained on the labelled documents that aren't held out."""
    documents = read_parquet(spark, f"{folder}/documents.parquet")
    model = train_toxicity(documents, read_parquet(spark, f"{folder}/labels.parquet"))
    scored = documents.select("doc_id", held_out(documents).alias("held_out"), toxicity(spark, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


_WORDS_SCHEMA = "doc_id long, lang string, words binary"


def _word_blocks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (buckets of the words, number of each text's first word and the end) for blocks of texts."""
    for _, offsets, data in text_blocks(pc.utf8_lower(texts)):
        starts, ends, firsts = word_spans(_SEPARATORS[data], offsets)
        yield (word_hashes(data, starts, ends) % BUCKETS).astype(np.int32), firsts


def _padded(ids: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words with padding after each text, so that no filter reaches into the next text."""
    lengths = np.diff(firsts)
    starts = firsts[:-1] + _PAD * np.arange(len(lengths))
    out = np.zeros(len(ids) + _PAD * len(lengths), np.int64)
    out[np.arange(len(ids)) + _PAD * np.repeat(np.arange(len(lengths)), lengths)] = ids
    return out, starts


def _find_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = [
            buckets[first:end].tobytes()
            for buckets, firsts in _word_blocks(batch["text"])
            for first, end in zip(firsts, firsts[1:])
        ]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"].cast("int64"), batch["lang"], pa.array(words, pa.binary())], ["doc_id", "lang", "words"]
        )


def _texts(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [np.frombuffer(words, np.int32) for words in batch["words"].to_pylist()]


def _word_counts(training: DataFrame) -> pa.Table:
    """``(word, toxic, lang, documents)``: in how many training documents each bucket's words occur."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [np.unique(text) for text in _texts(batch)]
            document = np.repeat(np.arange(len(words)), [len(found) for found in words])
            rows = pa.table({
                "word": pa.array(np.concatenate([*words, np.empty(0, np.int32)])),
                "toxic": batch["toxic"].take(pa.array(document)), "lang": batch["lang"].take(pa.array(document)),
            })
            counts = rows.group_by(["word", "toxic", "lang"]).aggregate([([], "count_all")])
            yield from counts.select(["word", "toxic", "lang", "count_all"]).rename_columns(
                ["word", "toxic", "lang", "documents"]).combine_chunks().to_batches()

    parts = training.select("toxic", "lang", "words").mapInArrow(count, "word int, toxic int, lang string, documents long")
    return parts.groupBy("word", "toxic", "lang").agg(F.sum("documents").alias("documents")).toArrow()


def start_model(counts: pa.Table, sizes: pa.Table, names: np.ndarray) -> ToxicityModel:
    """The model before training, from how many documents of each class and language have a word."""
    word, documents = counts["word"].to_numpy(), counts["documents"].to_numpy()
    totals = np.bincount(word, documents, BUCKETS)
    vocabulary = np.flatnonzero(totals >= MIN_DOCUMENTS).astype(np.int32)
    model = ToxicityModel(
        vocabulary, np.empty(0), [], np.zeros(FILTERS * len(WIDTHS)), np.empty(0), 0.0, np.empty(0), np.empty(0)
    )
    ids = model.word_ids(word)
    in_class = np.zeros((len(vocabulary) + 1, 2))
    np.add.at(in_class, (ids, counts["toxic"].to_numpy()), documents)
    in_language = np.zeros((len(vocabulary) + 1, max(1, len(names))))
    np.add.at(in_language, (ids, np.searchsorted(names, np.array(counts["lang"].to_pylist(), str))), documents)
    in_language[0] = 0
    language = np.searchsorted(names, np.array(sizes["lang"].to_pylist(), str))
    share = in_language / np.maximum(1, np.bincount(language, sizes["count"].to_numpy(), in_language.shape[1]))
    model.language_words = np.log((share + 1e-4) / (share + 1e-4).sum(axis=1, keepdims=True)).astype(np.float32)

    # The first dimension starts as how much likelier toxic texts have the word, which lets
    # max pooling find the few telling words of long texts from the first step on.
    random = np.random.default_rng(0)
    of_class = np.bincount(sizes["toxic"].to_numpy(), sizes["count"].to_numpy(), 2)[:2] + 1
    prior = 4 * of_class / of_class.sum()
    odds = np.log((in_class[:, 1] + prior[1]) / (in_class[:, 0] + prior[0])) - np.log(of_class[1] / of_class[0])
    model.embeddings = random.normal(0, 0.1, (len(vocabulary) + 1, DIMENSIONS)).astype(np.float32)
    model.embeddings[:, 0] = odds
    model.embeddings[0] = 0
    model.filters = [random.normal(0, 0.1, (width, DIMENSIONS, FILTERS)).astype(np.float32) for width in WIDTHS]
    for taps in model.filters:
        taps[:, 0, : FILTERS // 2] += 1 / len(taps)
    model.weights = np.full(FILTERS * len(WIDTHS), 1 / (FILTERS * len(WIDTHS)))
    model.bias = -1.0
    model.thresholds = np.zeros(in_language.shape[1])
    return model


def _train_epoch(model: ToxicityModel, training: DataFrame, epoch: int) -> None:
    """One pass over all training documents; each row of parameters moves by the mean of the tasks that changed it."""
    shared = training.sparkSession.sparkContext.broadcast(model)
    columns = [f"p{k}" for k in range(DIMENSIONS)]

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = copy.deepcopy(shared.value)
        texts, toxic = [], []
        for batch in batches:
            texts += [own.word_ids(text) for text in _texts(batch)]
            toxic += batch["toxic"].to_pylist()
        if not texts:
            return
        labels = np.array(toxic)
        order = np.random.default_rng(epoch).permutation(len(texts))
        for some in np.array_split(order, max(1, len(texts) // BATCH)):
            _descend(own, [texts[i] for i in some], labels[some], RATE / (1 + epoch))
        moved = own.parameters() - shared.value.parameters()
        rows = np.flatnonzero(moved.any(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(rows), pa.array(np.full(len(rows), float(len(texts)))), *map(pa.array, moved[rows].T * len(texts))],
            ["row", "documents", *columns],
        )

    schema = ", ".join(["row long", "documents double", *(f"{c} double" for c in columns)])
    moves = training.select("toxic", "words").mapInArrow(train, schema).groupBy("row")
    moves = moves.agg(*((F.sum(c) / F.sum("documents")).alias(c) for c in columns)).toArrow()
    parameters = model.parameters()
    parameters[moves["row"].to_numpy()] += np.stack([moves[c].to_numpy() for c in columns], axis=1)
    model.set_parameters(parameters)
    shared.unpersist()


def _joined(ids: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return _padded(np.concatenate(ids), np.cumsum([0, *map(len, ids)]))


def _descend(model: ToxicityModel, texts: list[np.ndarray], toxic: np.ndarray, rate: float) -> None:
    """One step of gradient descent on the logistic loss of a few texts."""
    ids, starts = _joined(texts)
    answers = model.answers(ids)
    ends = [*starts[1:], len(ids)]
    peaks = np.stack([start + answers[start:end].argmax(axis=0) for start, end in zip(starts, ends)])
    strongest = np.maximum(answers[peaks, np.arange(answers.shape[1])], 0)
    error = 1 / (1 + np.exp(-np.clip(strongest @ model.weights + model.bias, -30, 30))) - toxic
    back = error[:, None] * model.weights * (strongest > 0) / len(texts)
    model.weights -= rate * (error @ strongest) / len(texts)
    model.bias -= rate * error.mean()
    model.biases -= rate * back.sum(axis=0)
    for k, taps in enumerate(model.filters):
        part = slice(k * FILTERS, (k + 1) * FILTERS)
        for shift, tap in enumerate(taps):
            words = ids[np.minimum(peaks[:, part] + shift, len(ids) - 1)]
            known = model.embeddings[words]
            step = back[:, part, None] * tap.T[None]
            tap -= rate * np.einsum("tf,tfd->df", back[:, part], known)
            np.add.at(model.embeddings, words, -rate * step)
    model.embeddings[0] = 0


def _calibrate(model: ToxicityModel, texts: DataFrame, names: np.ndarray) -> None:
    """Set each language's threshold where it separates the calibration texts best."""
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [shared.value.word_ids(text) for text in _texts(batch)]
            raw = [shared.value.raw_scores(*_joined(ids[k : k + BATCH])) for k in range(0, len(ids), BATCH)]
            yield pa.RecordBatch.from_arrays(
                [batch["lang"], batch["toxic"], pa.array(np.concatenate([*raw, np.empty(0)]))], ["lang", "toxic", "raw"]
            )

    scored = texts.select("lang", "toxic", "words").mapInArrow(score, "lang string, toxic int, raw double")
    # Scores are counted in steps of a hundredth, so that few numbers tell of any number of texts.
    steps = scored.groupBy("lang", F.floor(F.col("raw") * 100).alias("step")).agg(
        F.count(F.lit(1)).alias("texts"), F.sum("toxic").alias("toxic"), F.min("raw").alias("low"), F.max("raw").alias("high")
    ).toPandas()
    if not len(steps):
        return
    model.thresholds[:] = _best_threshold(steps)
    for k, name in enumerate(names):
        own = steps[steps["lang"] == name]
        if own["toxic"].sum() >= MIN_TOXIC:
            model.thresholds[k] = _best_threshold(own)
    shared.unpersist()


def _best_threshold(steps: pd.DataFrame) -> float:
    """The middle of the gap between steps of scores that gives the best F1."""
    merged = steps.groupby("step", sort=True).agg({"texts": "sum", "toxic": "sum", "low": "min", "high": "max"})[::-1]
    low, high, hits = merged["low"].to_numpy(), merged["high"].to_numpy(), merged["toxic"].cumsum().to_numpy()
    if not hits[-1]:
        return float(high[0] + 1)
    best = int((2 * hits / (merged["texts"].cumsum().to_numpy() + hits[-1])).argmax())
    return float((low[best] + high[min(best + 1, len(high) - 1)]) / 2)
