"""Near-duplicate documents by circulant MinHash and exact set comparison.

Two permutations give every signature coordinate: the first scatters a
document's shingles over ``POSITIONS`` places, and coordinate k is the least
value that the second permutation, shifted circularly by k, has at those
places.  A coordinate thus costs one step along an array instead of a hash
function of its own.

A band of coordinates is one signature.  Documents that share one are compared
on their full shingle sets, as ``setlinks`` describes.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shinglesets import similar_documents
from .tables import keep_documents, stored
from .wordhash import SHINGLE_WORDS

POSITIONS_LOG2 = 22
BANDS, BAND_ROWS = 32, 4   # a pair of similarity 0.75 misses every band once in 170,000 times
COORDINATES = BANDS * BAND_ROWS
PERCENT = 75

_cache: dict[str, np.ndarray] = {}


def _second_permutation() -> np.ndarray:
    """Windows of the second permutation: row p holds its values at p, p+1, ... circularly."""
    if not _cache:
        order = np.random.Generator(np.random.PCG64(7)).permutation(1 << POSITIONS_LOG2).astype(np.int32)
        ring = np.concatenate([order, order[:COORDINATES]])
        _cache["windows"] = np.lib.stride_tricks.sliding_window_view(ring, COORDINATES)
    return _cache["windows"]


def signature(shingle_hashes: np.ndarray) -> np.ndarray:
    """The circulant MinHash coordinates of a non-empty shingle set."""
    windows = _second_permutation()
    places = (shingle_hashes * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - POSITIONS_LOG2)
    least = None
    for i in range(0, len(places), 2048):
        part = windows[places[i:i + 2048]].min(axis=0)
        least = part if least is None else np.minimum(least, part)
    return least


def _bands(coordinates: np.ndarray) -> np.ndarray:
    rows = coordinates[:BANDS * BAND_ROWS].reshape(BANDS, BAND_ROWS).astype(np.uint64)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for i in range(BAND_ROWS):
        keys = (keys ^ rows[:, i]) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(29)
    return keys.view(np.int64)


def signatures(shingle_hashes: np.ndarray) -> np.ndarray:
    """One key for every band of a non-empty set's coordinates."""
    return np.unique(_bands(signature(shingle_hashes)))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose sets of five-word shingles are at least 0.75 similar.

    Returns one row per input row: the id, ``n_shingles``, ``component_id``
    (the smallest id reachable over links, the document's own included),
    ``kept`` (the id equals ``component_id``) and ``text_key``.  See
    ``shinglesets.similar_documents`` for short, empty and null texts, null ids
    and repeated rows.
    """
    found = similar_documents(docs, id_col, text_col, SHINGLE_WORDS, PERCENT, signatures)
    return found.withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))


def distinct_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``near_duplicates`` keeps, with all their columns; repeated rows once."""
    verdicts = stored(near_duplicates(docs, id_col, text_col).select(
        F.col(id_col).alias("id"), "text_key", "kept"), "verdicts")
    return keep_documents(docs, verdicts, id_col, text_col)
