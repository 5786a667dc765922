"""Vectorised work on UTF-8 text inside a task: chunks of Arrow text, words and hashes.

Texts arrive as Arrow batches. ``text_chunks`` cuts a batch into runs of whole texts of a
few megabytes, so that a task's memory does not depend on the batch size, and everything
else works on a chunk's bytes at once with NumPy.

A string's hash is a polynomial over its bytes modulo 2**64, computed from running sums, so
the hash of any substring costs two look-ups. Bytes go through a table of random numbers
first and results are mixed, so that every bit depends on every byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 4 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


@dataclass
class TextChunk:
    """Whole texts of a batch: rows ``first`` to ``last``, their bytes end to end, and
    where each text starts (one more entry than texts)."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


def text_chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[TextChunk]:
    """Runs of whole texts of at most ``limit`` bytes; a longer text is a run of its own.
    Null texts count as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield TextChunk(first, last, data[offsets[first]:offsets[last]],
                        offsets[first:last + 1] - offsets[first])
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def random_numbers(seed: int, count: int) -> np.ndarray:
    """A fixed sequence of 64-bit numbers, the same in every task."""
    return mix((np.arange(1, count + 1, dtype=np.uint64) + np.uint64(seed << 20)) * _BASE)


_powers: dict[int, np.ndarray] = {}


def powers(count: int, inverse: bool = False) -> np.ndarray:
    """The first ``count`` powers of the polynomial's base, or of its inverse."""
    found = _powers.get(inverse)
    if found is None or len(found) < count:
        factors = np.full(max(count, CHUNK_BYTES + 1), _INVERSE if inverse else _BASE)
        factors[0] = 1
        found = np.multiply.accumulate(factors)
        if count <= CHUNK_BYTES + 1:
            _powers[inverse] = found
    return found[:count]


class SubstringHashes:
    """Hashes of any substrings of a byte array."""

    def __init__(self, data: np.ndarray, table: np.ndarray):
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(table[data] * powers(len(data)), out=self._sums[1:])
        self._inverse = powers(len(data) + 1, inverse=True)

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._inverse[starts]

    def every(self, width: int) -> np.ndarray:
        """Of the substring of ``width`` bytes at each start."""
        last = len(self._sums) - width
        return (self._sums[width:] - self._sums[:last]) * self._inverse[:last]


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_IS_WORD = np.zeros(256, bool)
_IS_WORD[ord("0"):ord("9") + 1] = True
_IS_WORD[ord("A"):ord("Z") + 1] = True
_IS_WORD[ord("a"):ord("z") + 1] = True
_IS_WORD[0x80:] = True
_WORD_TABLE = random_numbers(1, 256)[_LOWER]


def words(chunk: TextChunk) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word of a chunk, in order, and where each text's words start (one
    more entry than texts).

    A word is a run of ASCII letters, digits and characters beyond ASCII; the case of ASCII
    letters doesn't count.
    """
    inside = np.zeros(len(chunk.data) + 2, np.int8)
    inside[1:-1] = _IS_WORD[chunk.data]
    steps = np.diff(inside)
    starts, ends = np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)
    # A word that runs over the end of a text is two words.
    cuts = np.unique(chunk.offsets[1:-1])
    cuts = cuts[(cuts > 0) & (cuts < len(chunk.data))]
    cuts = cuts[(inside[cuts] == 1) & (inside[cuts + 1] == 1)]
    if len(cuts):
        starts = np.sort(np.concatenate([starts, cuts]))
        ends = np.sort(np.concatenate([ends, cuts]))
    hashes = mix(SubstringHashes(chunk.data, _WORD_TABLE).between(starts, ends))
    return hashes, np.searchsorted(starts, chunk.offsets)


def signed(x: np.ndarray) -> pa.Array:
    """64-bit hashes as a column of Spark longs."""
    return pa.array(x.view(np.int64))
