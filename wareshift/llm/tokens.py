"""Word and shingle hashes of Arrow text columns, computed for many rows at once.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; A-Z count as a-z.  Hashes are 64-bit and depend on
the words alone, so equal words hash alike in every task and every run.
Null and empty texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_BYTE = np.random.Generator(np.random.PCG64(20)).integers(1, 2**63, 256, np.uint64)
_CASED_BYTE = _BYTE.copy()
_BYTE[65:91] = _BYTE[97:123]
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_STEP = np.uint64(0xD6E8FEB86659FD93)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    if len(_powers[base]) < n:
        factors = np.full(max(n, SLICE_BYTES), base, np.uint64)
        factors[0] = 1
        _powers[base] = np.multiply.accumulate(factors)
    return _powers[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offset at which each row begins."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def row_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows with about ``limit`` bytes of text each; one long row is a range of its own."""
    _, offsets = text_buffers(column)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, last
        first = last


def word_hashes(column: pa.Array, cased: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the number of words of each row.

    With ``cased``, A-Z differ from a-z.
    The bytes are worked through in pieces that end between words, so a very
    long text needs memory for its words only.
    """
    data, offsets = text_buffers(column)
    table = _CASED_BYTE if cased else _BYTE
    begins = np.zeros(len(data) + 1, bool)
    begins[offsets] = True
    hashes, places, at = [], [], 0
    while at < len(data):
        end = min(len(data), at + SLICE_BYTES)
        if end < len(data):
            gaps = np.flatnonzero(_SPACE[data[at:end]])
            while not len(gaps) and end < len(data):  # one word longer than a piece
                end = min(len(data), end + SLICE_BYTES)
                gaps = np.flatnonzero(_SPACE[data[at:end]])
            if len(gaps):
                end = at + int(gaps[-1]) + 1
        piece = data[at:end]
        inside = ~_SPACE[piece]
        cut = begins[at:end + 1].copy()
        cut[0] = cut[-1] = True
        cut[:-1] |= ~inside
        cut[1:] |= ~inside
        first = np.flatnonzero(inside & cut[:-1])
        last = np.flatnonzero(inside & cut[1:]) + 1
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(table[piece] * _power(_BASE, len(piece)), out=sums[1:])
        hashes.append(mix((sums[last] - sums[first]) * _power(_INVERSE, len(piece))[first]))
        places.append(first + at)
        at = end
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(column), np.int64)
    places = np.concatenate(places)
    return np.concatenate(hashes), np.diff(np.searchsorted(places, offsets))


def shingle_sets(column: pa.Array, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of ``size`` words of each row, sorted within the row, and their number.

    A row with fewer words has its whole word sequence as its one shingle; a
    row without words has none.
    """
    words, counts = word_hashes(column)
    ends = np.cumsum(counts)
    rows = np.repeat(np.arange(len(counts)), counts)
    left = np.repeat(ends, counts) - np.arange(len(words))
    shingles, padded = np.zeros(len(words), np.uint64), np.append(words, np.zeros(size, np.uint64))
    for k in range(size):
        shingles = shingles * _STEP + np.where(left > k, padded[k:k + len(words)], np.uint64(k))
    whole = (left >= size) | ((left == np.repeat(counts, counts)) & (left > 0))
    shingles, rows = mix(shingles[whole]), rows[whole]
    order = np.lexsort((shingles, rows))
    shingles, rows = shingles[order], rows[order]
    new = np.ones(len(rows), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (rows[1:] != rows[:-1])
    return shingles[new], np.bincount(rows[new], minlength=len(counts))


def running_sums(words: np.ndarray) -> np.ndarray:
    """Sums over the hashes before each position, from which ``span_hash`` reads any stretch."""
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * _power(_BASE, len(words)), out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, first: np.ndarray, last: np.ndarray, origin: np.ndarray) -> np.ndarray:
    """Unmixed hash of the words ``first`` to ``last - 1``, with places counted from ``origin``.

    Hashes of two stretches with the same origin add up to the hash of both.
    """
    return (sums[last] - sums[first]) * _power(_INVERSE, len(sums) + 1)[origin]
