"""Document fingerprints as bottom-k sketches of shingle hashes.

A sketch holds the k smallest distinct hashes of a text's word shingles, in order. Sketches of
parts merge into the sketch of the whole, and two sketches estimate how much their texts share.
Everything is a Spark column expression over ``array<bigint>`` columns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starforge.llm.words import bind, positions, words_of

SIZE = 128
SHINGLE_WORDS = 5


def sketch(text: Column, size: int = SIZE, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The sketch of a text. A shorter text than a shingle is one shingle; without words it is empty."""

    def hashes(words: Column) -> Column:
        count = F.when(F.size(words) == 0, 0).otherwise(F.greatest(F.size(words) - shingle_words + 1, F.lit(1)))
        return F.transform(positions(1, count), lambda i: F.xxhash64(F.slice(words, i, shingle_words)))

    return _smallest(F.array_distinct(bind(words_of(text), hashes)), size)


def merged(left: Column, right: Column, size: int = SIZE) -> Column:
    """The sketch of two parts together."""
    return _smallest(F.array_union(left, right), size)


def resemblance(left: Column, right: Column, size: int = SIZE) -> Column:
    """Estimated share of all shingles of two texts that both have; 1 if both are empty."""

    def shared(both: Column) -> Column:
        common = F.size(F.array_intersect(F.array_intersect(both, left), right))
        return F.when(F.size(both) == 0, 1.0).otherwise(common / F.size(both))

    return bind(merged(left, right, size), shared)


def distinct_shingles(sketched: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles; exact for texts with fewer than ``size``."""
    share = (F.element_at(sketched, -1).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(sketched) < size, F.size(sketched).cast("double")).otherwise((size - 1) / share)


def containment(part: Column, whole: Column, size: int = SIZE) -> Column:
    """Estimated share of the shingles of ``part`` that ``whole`` has too; 1 for an empty part."""
    alike = resemblance(part, whole, size)
    own = distinct_shingles(part, size)
    common = alike / (1 + alike) * (own + distinct_shingles(whole, size))
    return F.when(own == 0, 1.0).otherwise(F.least(F.lit(1.0), common / own))


def as_text(sketched: Column) -> Column:
    """A sketch as text, its hashes packed in base 64."""
    digits = F.transform(sketched, lambda value: F.lpad(F.hex(value), 16, "0"))
    return F.base64(F.unhex(F.array_join(digits, "")))


def _smallest(hashes: Column, size: int) -> Column:
    return F.slice(F.sort_array(hashes), 1, size)
