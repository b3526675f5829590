"""Exact Jaccard join of documents by partition-and-enumerate signatures.

Two sets that are similar enough differ in few shingles.  Sets of similar size
share a band, and a band says how many shingles may differ: at most k.  The
space of shingles is cut into groups of partitions, more groups than could all
lose two partitions to k differences.  Every subset that leaves one partition of
a group out makes a signature from what the set holds in it, so two linked sets
share at least one signature, always.

More signatures agree than the one that is needed, so each set can do without
its weakest ones, those made from the fewest shingles.  These are the ones
that unrelated sets would share.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from .shinglesets import similar_documents
from .wordhash import mix

SHINGLE_WORDS, PERCENT = 4, 85
BAND_RATIO = 1.5           # largest to smallest set size of a band
SPARE = 1.25               # groups of partitions, as a multiple of those that the guarantee needs
SMALL_DIFFERENCE = 16      # up to here groups have three partitions, later two


def _bands(low: int = 1) -> list[tuple[int, int]]:
    """Smallest and largest set size of every band."""
    found = []
    while low < 1 << 40:
        found.append((low, max(low, int(low * BAND_RATIO))))
        low = found[-1][1] + 1
    return found


BANDS = _bands()


def _partitions(high: int, percent: int) -> tuple[int, int, int]:
    """Groups, partitions per group and signatures to keep, for sets of at most ``high`` shingles."""
    k = 2 * high * (100 - percent) // (100 + percent)       # shingles in which two linked sets can differ
    parts = 3 if k <= SMALL_DIFFERENCE else 2
    groups = int(np.ceil(SPARE * (k // 2 + 1)))
    # What k differences can spoil: a group's first one spoils all subsets that
    # hold its partition, a second one in another partition the rest of the group.
    spoilt = (parts - 1) * min(k, groups) + min(max(k - groups, 0), groups)
    return groups, parts, spoilt + 1


def _band_signatures(members: np.ndarray, number: int, percent: int) -> np.ndarray:
    groups, parts, keep = _partitions(BANDS[number][1], percent)
    limits = (np.arange(1, groups * parts) * (2.0 ** 64 / (groups * parts))).astype(np.uint64)
    cuts = np.concatenate([[0], np.searchsorted(members, limits), [len(members)]])
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(members))])
    counts = np.diff(cuts).reshape(groups, parts)
    sums = np.diff(sums[cuts]).reshape(groups, parts)
    # A subset leaves out one partition: its content is the group's less that partition's.
    held = (counts.sum(axis=1, keepdims=True) - counts).ravel()
    place = np.arange(groups * parts, dtype=np.uint64) + np.uint64(number << 40)
    found = mix((sums.sum(axis=1, keepdims=True) - sums).ravel() * np.uint64(0x9E3779B97F4A7C15) + mix(place + np.uint64(1)))
    return found[np.lexsort([found, -held])[:keep]]


def signatures(members: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """Signatures of a set of well-mixed 64-bit hashes, sorted; linked sets share one."""
    size = len(members)
    number = next(i for i, (_, high) in enumerate(BANDS) if size <= high)
    found = _band_signatures(members, number, percent)
    if size * 100 // percent > BANDS[number][1]:      # a larger partner may lie in the next band
        found = np.concatenate([found, _band_signatures(members, number + 1, percent)])
    return np.unique(found).view(np.int64)


def jaccard_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group all documents whose sets of four-word shingles have a Jaccard similarity of at least 0.85.

    No link is missed.  Returns the id, ``n_shingles``, ``component_id`` and
    ``text_key``; see ``shinglesets.similar_documents`` for short, empty and
    null texts, null ids and repeated rows.
    """
    return similar_documents(docs, id_col, text_col, SHINGLE_WORDS, PERCENT, signatures)
