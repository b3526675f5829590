"""Vectorised word and shingle hashes over Arrow string columns.

Words are runs of bytes other than ASCII white space, compared after folding
A-Z to a-z.  Hashes are 64 bits wide and depend only on a word's bytes, so they
agree between tasks, runs and machines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
PIECE_BYTES = 1 << 20

_rng = np.random.Generator(np.random.PCG64(20240229))
_BYTE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_SLOT = _rng.integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 3
_MASK = (1 << 64) - 1


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_tables: dict[str, np.ndarray] = {}


def _power_tables() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, built once per process."""
    if not _tables:
        _tables["up"] = _powers(_BASE, PIECE_BYTES + 1)
        _tables["down"] = _powers(pow(_BASE, -1, 1 << 64), PIECE_BYTES + 1)
    return _tables["up"], _tables["down"]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def string_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and its row offsets; nulls are empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def _text_words(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of neighbouring texts of at most PIECE_BYTES, and words per text."""
    up, down = _power_tables()
    inside = ~_SPACE[raw]
    first = np.zeros(len(raw) + 1, bool)
    first[offsets] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | first[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | first[1:-1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_BYTE[raw] * up[:len(raw)], out=sums[1:])
    words = mix((sums[ends] - sums[starts]) * down[starts])
    return words, np.diff(np.searchsorted(starts, offsets))


def _long_words(raw: np.ndarray) -> np.ndarray:
    """Word hashes of one text longer than a piece, cut only at white space."""
    out, at = [], 0
    while at < len(raw):
        end = min(len(raw), at + PIECE_BYTES)
        if end < len(raw):
            gaps = np.flatnonzero(_SPACE[raw[at:end]])
            if not len(gaps):  # one word longer than a piece: hash it by parts
                stop = end
                while stop < len(raw) and not _SPACE[raw[stop]]:
                    stop += 1
                parts = [_text_words(raw[i:min(i + PIECE_BYTES, stop)], np.array([0, min(PIECE_BYTES, stop - i)]))[0]
                         for i in range(at, stop, PIECE_BYTES)]
                whole = np.uint64(len(parts))
                for part in parts:
                    whole = mix(np.array([whole * _SLOT[0]], np.uint64) + part)[0]
                out.append(np.array([whole], np.uint64))
                at = stop
                continue
            end = at + int(gaps[-1]) + 1
        out.append(_text_words(raw[at:end], np.array([0, end - at]))[0])
        at = end
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def word_hashes(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, word hashes, words per row) for runs of neighbouring rows.

    A run holds about a megabyte of text, or one longer text, which bounds the
    memory that the hashes of a batch take.
    """
    raw, offsets = string_bytes(column)
    row = 0
    while row < len(offsets) - 1:
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + PIECE_BYTES, "right")) - 1)
        part = raw[offsets[row]:offsets[stop]]
        if len(part) > PIECE_BYTES:
            words = _long_words(part)
            yield row, words, np.array([len(words)])
        else:
            yield row, *_text_words(part, offsets[row:stop + 1] - offsets[row])
        row = stop


def shingles(words: np.ndarray, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of a text's runs of ``width`` words.

    A text of fewer words is one shingle; a text without words has none.
    """
    n = len(words)
    if not n:
        return words
    k = min(n, width)
    sums = np.full(n - k + 1, k, np.uint64)
    for i in range(k):
        sums += words[i:n - k + 1 + i] * _SLOT[i]
    return np.unique(mix(sums))
