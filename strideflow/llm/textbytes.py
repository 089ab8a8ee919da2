"""Vectorised work on the UTF-8 bytes of whole text columns.

Spark hands tasks Arrow batches; the helpers here cut a batch into slices of a
quarter of a megabyte, so that memory in a task is bounded by the slice size (or
by one text, where a single text is larger), and hash words and byte windows of
a slice without a Python loop over characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SLICE_BYTES = 1 << 18
_U = np.uint64
_BASE = _U(0x9E3779B97F4A7C15 | 1)

# Space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, bytes, offsets) for runs of rows of at most
    ``limit`` bytes together (one row at least). Null texts count as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    rows = len(texts)
    if not rows:
        return
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offs, data = texts.buffers()
    offsets = np.frombuffer(offs, np.int64 if wide else np.int32)[texts.offset:texts.offset + rows + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < rows:
        end = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        end = min(max(end, first + 1), rows)
        yield first, end, raw[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on all bits."""
    h = h ^ (h >> _U(32))
    h = h * _U(0xD6E8FEB86659FD93)
    h ^= h >> _U(32)
    h *= _U(0xD6E8FEB86659FD93)
    h ^= h >> _U(32)
    return h


@lru_cache(maxsize=2)
def _byte_values(lower: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=_U) * _U(0xA24BAED4963EE407))
    return values[LOWER] if lower else values


@lru_cache(maxsize=4)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    inverse = _U(pow(int(_BASE), -1, 1 << 64))
    out = []
    for base in (_BASE, inverse):
        p = np.full(length, base, _U)
        p[:1] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


def powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    size = 1 << max(16, (max(length, 1) - 1).bit_length())
    if size > 1 << 22:  # a single very long text: not worth keeping
        return _powers.__wrapped__(length)
    return _powers(size)


def prefix_hashes(raw: np.ndarray, lower: bool = False) -> np.ndarray:
    """Running polynomial hash H, one longer than the bytes: see span_hashes."""
    out = np.zeros(len(raw) + 1, _U)
    np.cumsum(_byte_values(lower)[raw] * powers(len(raw))[0][:len(raw)], out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans [start, end); equal spans hash alike anywhere."""
    spans = (prefix[ends] - prefix[starts]) * powers(len(prefix))[1][starts]
    return mix(spans + (ends - starts).astype(_U) * _U(0x8CB92BA72F3D8DD7))


def words(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, first word of each text): maximal runs without white space;
    a word never crosses from one text into the next."""
    solid = np.zeros(len(raw) + 1, bool)
    np.logical_not(SPACE[raw], out=solid[:-1])
    cut = np.zeros(len(raw) + 1, bool)
    cut[offsets] = True
    before = np.zeros(len(raw) + 1, bool)
    before[1:] = solid[:-1]
    starts = np.flatnonzero(solid & (cut | ~before))
    ends = np.flatnonzero(before & (cut | ~solid))
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words with A-Z lower-cased, and the first word of each text."""
    starts, ends, first = words(raw, offsets)
    return span_hashes(prefix_hashes(raw, lower=True), starts, ends), first


def shingles(raw: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of ``width`` words for each text.

    Returns (hashes, bounds): text i has the sorted hashes
    ``hashes[bounds[i]:bounds[i + 1]]``. A text with fewer words has one
    shingle, its whole word sequence; a text without words has none.
    """
    hashed, first = word_hashes(raw, offsets)
    counts = np.diff(first)
    texts = len(counts)
    grams = np.zeros(max(len(hashed) - width + 1, 0), _U)
    for k in range(width):
        grams += hashed[k:k + len(grams)] * _U(pow(int(_BASE), k + 1, 1 << 64))
    owner = np.repeat(np.arange(texts), counts)
    grams = grams[owner[:len(grams)] == owner[width - 1:]]
    short = np.flatnonzero((counts > 0) & (counts < width))
    single = np.zeros(len(short), _U)
    for k in range(width - 1):
        has = counts[short] > k
        single[has] += hashed[first[short[has]] + k] * _U(pow(int(_BASE), k + 1, 1 << 64))
    bounds = np.zeros(texts + 1, np.int64)
    np.cumsum(np.maximum(counts - width + 1, counts > 0), out=bounds[1:])
    values = np.zeros(bounds[-1], _U)
    long = np.ones(len(values), bool)
    long[bounds[short]] = False
    values[long] = mix(grams)
    values[bounds[short]] = mix(single + counts[short].astype(_U))
    return distinct_by_row(values, bounds)


def distinct_by_row(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values of each row ``values[bounds[i]:bounds[i + 1]]``, and
    the bounds of what is left. Sorts ``values`` in place."""
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a > 1:
            values[a:b].sort()
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    new[bounds[:-1][bounds[:-1] < len(values)]] = True
    kept = np.zeros(len(values) + 1, np.int64)
    np.cumsum(new, out=kept[1:])
    return values[new], kept[bounds]


def with_columns(df: DataFrame, more: str) -> str:
    """The schema of ``df`` with further columns, as mapInArrow takes it."""
    return ", ".join([*(f"`{c.replace('`', '``')}` {t}" for c, t in df.dtypes), more])
