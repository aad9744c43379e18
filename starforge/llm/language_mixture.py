"""Language identification that allows for several languages in one document.

Each language is a distribution over letter n-grams. Expectation-maximisation estimates what
share of a document's n-grams each language explains; languages whose removal costs less
likelihood than a penalty are left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.blocks import text_blocks
from starforge.sources.tables import read_parquet

UNDETERMINED = "und"
GRAM_BYTES = 3
BUCKET_BITS = 15
# Documents per language from which the n-gram distributions are learned, about.
SAMPLE_PER_LANGUAGE = 4_000
# Documents whose id has this remainder are held out from learning.
HELD_OUT_FOLD, FOLDS = 0, 5
STEPS = 12
# Log-likelihood that a further language has to add, times the logarithm of the n-gram count.
PENALTY = 2.0

_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)
# Letters keep their bytes, everything else in ASCII counts as a space.
_LETTERS = np.where([byte >= 128 or chr(byte).isalpha() for byte in range(256)], np.arange(256), 32).astype(np.uint32)


@dataclass(frozen=True)
class LanguageModel:
    """``likelihood[bucket, language]``, scaled so that the likeliest language of a bucket has 1."""

    languages: list[str]
    likelihood: np.ndarray


def held_out(documents: DataFrame) -> Column:
    """Whether a document is kept out of learning, by a checksum of its id; false without id."""
    checksum = F.crc32(documents["doc_id"].cast("string"))
    return F.coalesce(checksum % FOLDS == HELD_OUT_FOLD, F.lit(False))


def learn_languages(documents: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn n-gram distributions from ``text`` and ``lang`` of the documents that aren't held out.

    About ``per_language`` documents of each language are read, chosen by a hash of their id.
    Rows without text, language or id teach nothing.
    """
    documents = documents.select("doc_id", "lang", "text")
    labelled = documents.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out(documents))
    sizes = labelled.groupBy("lang").count()
    chance = F.pmod(F.xxhash64("doc_id", F.lit("language sample")), F.lit(1_000_000)) / 1_000_000
    sample = labelled.join(F.broadcast(sizes), "lang").where(chance * F.col("count") < per_language)
    counts = (
        sample.select("lang", "text")
        .mapInArrow(_count_grams, "lang string, bucket int, n long")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    languages = sorted(counts["lang"].unique())
    table = np.full((1 << BUCKET_BITS, len(languages)), 0.5)
    table[counts["bucket"], pd.Categorical(counts["lang"], languages).codes] += counts["n"]
    table /= table.sum(axis=0)
    return LanguageModel(languages, table / table.max(axis=1, keepdims=True) if languages else table)


def language_mixture(spark: SparkSession, model: LanguageModel) -> Column:
    """Column expression over ``text``: struct(lang_pred, score, languages).

    languages are those in the text, largest share first; lang_pred is the first, and score its
    share. NULL and texts without a letter are ``und`` with score 0, and so is every text if no
    language was learned.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double, languages array<string>")
    def mixture(texts: pa.Array) -> pa.Array:
        found = _mixtures(texts, shared.value)
        return pa.StructArray.from_arrays(
            [
                pa.array([names[0] if names else UNDETERMINED for names, _ in found], pa.string()),
                pa.array([score for _, score in found], pa.float64()),
                pa.array([names for names, _ in found], pa.list_(pa.string())),
            ],
            ["lang_pred", "score", "languages"],
        )

    # A filter on the result must not compute it a second time.
    return mixture.asNondeterministic()(F.col("text"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the languages of every document, learned from the documents that aren't held out."""
    documents = read_parquet(spark, f"{folder}/documents.parquet")
    mixture = language_mixture(spark, learn_languages(documents))
    return documents.select("doc_id", held_out(documents).alias("held_out"), mixture.alias("found")).select(
        "doc_id", "held_out", "found.lang_pred", "found.score", "found.languages"
    )


def keep_identified(documents: DataFrame) -> DataFrame:
    """The documents that have a language, with ``lang`` set to the main one; other columns stay.

    Texts that are NULL or have no letter go. If no language can be learned, ``lang`` stays as it is.
    """
    spark = documents.sparkSession
    model = learn_languages(documents)
    if not model.languages:
        return documents.where(F.col("text").rlike(r"\p{L}"))
    mixture = language_mixture(spark, model)
    language = F.col("found.lang_pred").alias("lang")
    columns = [language if name == "lang" else F.col("row")[name].alias(name) for name in documents.columns]
    return (
        documents.select(F.struct("*").alias("row"), mixture.alias("found"))
        .where(F.col("found.lang_pred") != UNDETERMINED)
        .select(columns)
    )


def _gram_blocks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, row offsets, n-gram bucket at each byte) for blocks of texts."""
    for row, offsets, data in text_blocks(pc.utf8_lower(texts)):
        letters = _LETTERS[data]
        buckets = np.zeros(len(letters), np.uint32)
        for shift, factor in enumerate(_FACTORS):
            buckets[: len(letters) - shift] += letters[shift:] * factor
        yield row, offsets, buckets >> np.uint32(32 - BUCKET_BITS)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        languages = batch["lang"].to_pylist()
        for row, offsets, buckets in _gram_blocks(batch["text"]):
            for i, (start, end) in enumerate(zip(offsets, offsets[1:])):
                total = totals.setdefault(languages[row + i], np.zeros(1 << BUCKET_BITS, np.int64))
                total += np.bincount(buckets[start : max(start, end - GRAM_BYTES + 1)], minlength=len(total))
    for language, total in totals.items():
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array([language] * len(seen), pa.string()), pa.array(seen, pa.int32()), pa.array(total[seen])],
            ["lang", "bucket", "n"],
        )


def _mixtures(texts: pa.Array, model: LanguageModel) -> list[tuple[list[str], float]]:
    found: list[tuple[list[str], float]] = []
    for row, offsets, buckets in _gram_blocks(texts):
        for i, (start, end) in enumerate(zip(offsets, offsets[1:])):
            if not model.languages or not _has_letter(texts[row + i].as_py()):
                found.append(([], 0.0))
                continue
            # A text shorter than an n-gram counts as one.
            counts = np.bincount(buckets[start : max(start + 1, end - GRAM_BYTES + 1)])
            seen = np.flatnonzero(counts)
            found.append(_mixture(model, model.likelihood[seen], counts[seen].astype(float)))
    return found


def _has_letter(text: str | None) -> bool:
    return bool(text) and (text[0].isalpha() or any(map(str.isalpha, text)))


def _mixture(model: LanguageModel, likelihood: np.ndarray, counts: np.ndarray) -> tuple[list[str], float]:
    """The languages of one text by penalised likelihood, and the share of the first."""
    chosen = np.arange(likelihood.shape[1])
    shares, fit = _estimate_shares(likelihood, counts)
    needed = PENALTY * np.log(counts.sum() + 1)
    while len(chosen) > 1:
        rest = np.delete(np.arange(len(chosen)), shares.argmin())
        fewer, fit_of_fewer = _estimate_shares(likelihood[:, chosen[rest]], counts)
        if fit - fit_of_fewer > needed:
            break
        chosen, shares, fit = chosen[rest], fewer, fit_of_fewer
    order = np.argsort(-shares, kind="stable")
    return [model.languages[i] for i in chosen[order]], float(min(1.0, shares[order[0]]))


def _estimate_shares(likelihood: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, float]:
    shares = np.full(likelihood.shape[1], 1 / likelihood.shape[1])
    if len(shares) > 1:
        for _ in range(STEPS):
            shares = shares * (counts / (likelihood @ shares) @ likelihood) / counts.sum()
    return shares, float(counts @ np.log(likelihood @ shares))
