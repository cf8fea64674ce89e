"""Hashes of word shingles and their MinHash signatures, for whole Arrow batches at a time.

Words are runs of bytes other than ASCII white space, with A-Z lower-cased. All
hashes have 64 bits and depend on the bytes only, so they agree between tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BLOCK_BYTES = 1 << 20
BLOCK_TEXTS = 1024

_RANDOM = np.random.Generator(np.random.PCG64(20240229))
_BYTE = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE[ord("A"):ord("Z") + 1] = _BYTE[ord("a"):ord("z") + 1]
_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
BASE = 0x9E3779B97F4A7C15
_PAD = np.uint64(0x5851F42D4C957F2D)
_powers: dict[int, np.ndarray] = {}


def powers_of(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64, from the power of 0."""
    if base not in _powers or len(_powers[base]) < n:
        steps = np.full(max(n, BLOCK_BYTES), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values whose output bits all depend on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def sliding_minimum(x: np.ndarray, window: int) -> np.ndarray:
    """Minimum of each ``window`` values in a row, by where they start."""
    span = 1
    while 2 * span <= window:
        x = np.minimum(x[:-span], x[span:])
        span *= 2
    return np.minimum(x[:len(x) - (window - span)], x[window - span:]) if span < window else x


def text_blocks(texts: pa.Array, most: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Consecutive runs of texts: first row, their UTF-8 bytes, and where each starts (with the end).

    A run has at most ``most`` bytes or one text, and ``BLOCK_TEXTS`` texts. A null text is empty.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, min(first + BLOCK_TEXTS, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_spans(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of each word of a run of texts, and the byte after its last."""
    inside = ~_SPACE[data]
    before = np.zeros(len(data), np.bool_)
    before[1:] = inside[:-1]
    before[starts[:-1][starts[:-1] < len(data)]] = False
    begin = np.flatnonzero(inside & ~before)
    after = np.zeros(len(data), np.bool_)
    after[:-1] = inside[1:]
    after[starts[1:][starts[1:] > 0] - 1] = False
    return begin, np.flatnonzero(inside & ~after) + 1


def word_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of a run of texts, and where each text's words start (with the end)."""
    begin, end = word_spans(data, starts)
    return span_hashes(data, begin, end), np.searchsorted(begin, starts)


def span_hashes(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the words with these first bytes and bytes after the last."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * powers_of(BASE, len(data)), out=sums[1:])
    inverse = pow(BASE, -1, 1 << 64)
    return mix((sums[end] - sums[begin]) * powers_of(inverse, len(data) + 1)[begin])


def shingle_hashes(words: np.ndarray, starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words within a text; a shorter text is one shingle, an empty one has none.

    Returns the hashes and where each text's shingles start (with the end).
    """
    counts = np.diff(starts)
    ends = np.repeat(starts[1:], counts)
    at = np.arange(len(words))
    first = np.flatnonzero((at + width <= ends) | ((at == np.repeat(starts[:-1], counts)) & (at < ends)))
    h = np.zeros(len(first), np.uint64)
    for i in range(width):
        there = first + i < ends[first]
        word = np.where(there, words[np.minimum(first + i, len(words) - 1)], _PAD) if len(first) else h
        h = (h + word) * np.uint64(BASE + 2 * i)
    return mix(h), np.searchsorted(first, starts)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each run of texts: its first row, each text's sorted distinct shingles, and where they start (with the end)."""
    for first, data, starts in text_blocks(texts):
        hashes, at = shingle_hashes(*word_hashes(data, starts), width)
        sets = [np.unique(hashes[a:b]) for a, b in zip(at[:-1], at[1:])]
        yield first, np.concatenate(sets) if sets else hashes, np.concatenate([[0], np.cumsum([len(s) for s in sets])])


def full_sets(docs: DataFrame, width: int) -> DataFrame:
    """``id, shingles`` of every row of ``docs(doc_id, text)``."""

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, sets, starts in shingle_sets(batch.column(1), width):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(starts) - 1),
                     pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(sets.view(np.int64)))],
                    names=["id", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(
        sets_of, f"id {docs.schema['doc_id'].dataType.simpleString()}, shingles array<long>")


class MinHash:
    """Minima of ``bands * rows`` hash functions, kept as band keys and as packed low bits."""

    LANES = 32  # two-bit lanes in a 64-bit word

    def __init__(self, bands: int, rows: int):
        self.bands, self.rows = bands, rows
        self.hashes = -(-bands * rows // self.LANES) * self.LANES
        random = np.random.Generator(np.random.PCG64(7))
        self.factor = random.integers(0, 1 << 31, self.hashes, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
        self.shift = random.integers(0, 1 << 32, self.hashes, dtype=np.uint32)

    def minima(self, shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """One row of minima for each text that has shingles."""
        short = (shingles >> np.uint64(32)).astype(np.uint32)
        begin = starts[:-1][np.diff(starts) > 0]
        out = np.empty((len(begin), self.hashes), np.uint32)
        if len(begin):
            for k in range(self.hashes):
                out[:, k] = np.minimum.reduceat(short * self.factor[k] + self.shift[k], begin)
        return out

    def band_keys(self, minima: np.ndarray) -> np.ndarray:
        """A key for each band: equal where all minima of the band are."""
        h = np.zeros((len(minima), self.bands), np.uint64) + np.arange(self.bands, dtype=np.uint64)
        for i in range(self.rows):
            h = mix(h * np.uint64(BASE) + minima[:, i:self.bands * self.rows:self.rows].astype(np.uint64))
        return h.view(np.int64)

    def packed(self, minima: np.ndarray) -> np.ndarray:
        """Two bits of every minimum, 32 in each long.

        They come from a hash of the minimum and its function, so that one shingle which is
        the minimum of several functions does not give them all the same bits.
        """
        function = np.arange(self.hashes, dtype=np.uint64) << np.uint64(32)
        low = (mix(minima.astype(np.uint64) | function) & np.uint64(3)).reshape(len(minima), -1, self.LANES)
        return np.bitwise_or.reduce(low << np.arange(0, 64, 2, dtype=np.uint64), axis=2).view(np.int64)
