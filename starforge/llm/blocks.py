"""Vectorised access to the words of Arrow text columns, inside Spark tasks.

Texts are handled as byte blocks of bounded size, so memory does not depend on how
many documents an Arrow batch holds. A document longer than a block is a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 4 << 20

# Bytes that separate words: tab to carriage return, and space.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[*range(0x09, 0x0E), 0x20]] = True

_RANDOM = np.random.default_rng(20)
_BYTE_CODES = _RANDOM.integers(1, 2**64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)


def text_blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, row offsets, UTF-8 bytes) for runs of whole texts; NULL counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.empty(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        start, stop = offsets[row], offsets[end]
        yield row, offsets[row : end + 1] - start, data[start:stop]
        row = end


def word_spans(separators: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words of a block, and for each text the number of its first word.

    ``separators`` marks the bytes between words; words never reach across texts.
    """
    inside = ~separators
    starts_here = inside.copy()
    starts_here[1:] &= separators[:-1]
    first_bytes = offsets[:-1][offsets[:-1] < offsets[1:]]
    starts_here[first_bytes] = inside[first_bytes]
    ends_here = inside.copy()
    ends_here[:-1] &= separators[1:]
    last_bytes = offsets[1:][offsets[:-1] < offsets[1:]] - 1
    ends_here[last_bytes] = inside[last_bytes]
    starts = np.flatnonzero(starts_here)
    return starts, np.flatnonzero(ends_here) + 1, np.searchsorted(starts, offsets)


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (_BASE, _BASE_INVERSE):
        steps = np.full(length, base, np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps))
    return out[0], out[1]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each word, from prefix sums of a polynomial."""
    out = np.empty(len(starts), np.uint64)
    word = 0
    while word < len(starts):
        stop = max(word + 1, int(np.searchsorted(ends, starts[word] + BLOCK_BYTES, "right")))
        low, high = starts[word], ends[stop - 1]
        # Powers come in few sizes, so that they are computed once per process.
        powers, inverses = _powers(max(BLOCK_BYTES + 1, 1 << int(high - low).bit_length()))
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data[low:high]] * powers[: high - low], out=sums[1:])
        first, last = starts[word:stop] - low, ends[word:stop] - low
        out[word:stop] = (sums[last] - sums[first]) * inverses[first]
        word = stop
    return mixed(out)


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of each run of ``width`` consecutive words, by doubling."""
    if len(words) < width:
        return np.empty(0, np.uint64)
    total, done = None, 0
    power, size = words, 1
    while size <= width:
        if width & size:
            if total is None:
                total, done = power, size
            else:
                length = len(words) - done - size + 1
                factor = np.uint64(pow(_BASE, done, 2**64))
                total, done = total[:length] + factor * power[done : done + length], done + size
        factor = np.uint64(pow(_BASE, size, 2**64))
        power, size = power[: max(0, len(power) - size)] + factor * power[size:], size * 2
    return mixed(total[: len(words) - width + 1])
