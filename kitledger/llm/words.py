"""Word hashing over whole Arrow columns of text.

Texts are split at runs of ASCII white space (0x20 and 0x09-0x0D) and every
word becomes a 64-bit hash.  All work happens on the column's UTF-8 buffer
with numpy, a block of about ``BLOCK_BYTES`` at a time, so memory follows the
block (or the longest single text), not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
BLOCK_ROWS = 1024

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _byte_values() -> np.ndarray:
    """A fixed random odd value per byte; 0 for white space, A-Z valued as a-z."""
    values = np.random.default_rng(20240630).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    values[65:91] = values[97:123]
    values[[32, 9, 10, 11, 12, 13]] = 0
    return values


BYTE_VALUES = _byte_values()
# The same values where ASCII punctuation separates words too.
LETTER_VALUES = BYTE_VALUES * np.array([b >= 128 or chr(b).isalnum() for b in range(256)], np.uint64)

_powers: dict[str, np.ndarray] = {}


def _power_table(name: str, base: np.uint64, size: int) -> np.ndarray:
    """base ** i mod 2 ** 64 for i below ``size`` (kept between calls, grown when a longer text comes)."""
    table = _powers.get(name)
    if table is None or len(table) < size:
        table = np.full(max(size, BLOCK_BYTES * 2), base, dtype=np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        _powers[name] = table
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Finish a 64-bit hash so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def distinct(x: np.ndarray) -> np.ndarray:
    """Sorted different values; sorting 64-bit hashes is many times faster than numpy's own ``unique``, which builds a hash table."""
    x = np.sort(x)
    return x[np.concatenate((np.ones(min(len(x), 1), bool), x[1:] != x[:-1]))]


def text_blocks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, row offsets into the bytes) for blocks of rows; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    for start in range(0, len(texts), BLOCK_ROWS):  # only so many rows are ever copied at once
        part = texts.slice(start, BLOCK_ROWS).cast(pa.large_string()).fill_null("")
        _, offset_buffer, data = part.buffers()
        offsets = np.frombuffer(offset_buffer, dtype=np.int64)[part.offset:part.offset + len(part) + 1]
        data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
        first = 0
        while first < len(part):
            last = int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, side="right")) - 1
            last = min(max(last, first + 1), len(part))
            yield start + first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
            first = last


def hash_words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray = BYTE_VALUES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash every word of a block.

    Returns the hashes, the byte position of each word, and per row the index
    of its first word (one entry more than rows).  ASCII case is ignored, and
    bytes that ``table`` values at 0 stand between words.
    """
    if len(data) == 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    values = table[data]
    solid = values != 0
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    row_starts = offsets[:-1][offsets[:-1] < len(data)]
    begins[row_starts] = solid[row_starts]
    starts = np.flatnonzero(begins)
    bounds = np.searchsorted(starts, offsets)
    if len(starts) == 0:
        return np.zeros(0, np.uint64), starts, bounds
    values *= _power_table("up", _BASE, len(data))[:len(data)]
    hashes = np.add.reduceat(values, starts)
    hashes *= _power_table("down", _BASE_INVERSE, len(data))[starts]
    return mix(hashes), starts, bounds


def shingle_sets(hashes: np.ndarray, bounds: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """Per row, its distinct shingles of ``width`` words as sorted 64-bit hashes.

    A row with fewer words has its whole word sequence as its one shingle; a
    row without words has the empty set.
    """
    rolled = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
    for k in range(width):
        rolled = rolled * _BASE + hashes[k:k + len(rolled)]
    rolled = mix(rolled)
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if end - start >= width:
            found = np.sort(rolled[start:end - width + 1])
            yield found[np.concatenate(([True], found[1:] != found[:-1]))]
        elif end > start:
            whole = np.array([end - start], np.uint64)
            for k in range(start, end):
                whole = whole * _BASE + hashes[k:k + 1]
            yield mix(whole)
        else:
            yield np.zeros(0, np.uint64)
