"""Maximal periodic runs of words: stretches that repeat one block of words over and over.

Whether two places of a text go on alike, and for how long, is answered from
an order of only some suffixes: those that start at the positions of a
difference cover, six in every 31.  Any two positions reach two covered ones
within 31 words, by the same number of steps, so a query compares those few
words and reads the rest off a range minimum over the sorted suffixes.

Runs come from a harmonic grid: for every period p, the multiples of p.  A run
of four periods covers four neighbouring grid points, so four equal words in a
row tell where to ask how far the period reaches in both directions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MIN_PERIODS, MIN_WORDS = 4, 6
# Every difference modulo 31 is the difference of two of these positions.
MODULUS, COVER = 31, (1, 5, 11, 24, 25, 27)
SLICE_BYTES = 2 << 20      # texts that share one suffix order; a longer text has its own
GRID_POINTS = 1 << 21      # grid points compared at once

_IN_COVER = np.isin(np.arange(MODULUS), COVER)
# For a difference d, a covered position whose d-th successor is covered too.
_MEET = np.array([next(a for a in COVER if (a + d) % MODULUS in COVER) for d in range(MODULUS)])


def _matching(words: np.ndarray, i: np.ndarray, j: np.ndarray, most: np.ndarray) -> np.ndarray:
    """How many words from i and j on are equal, up to ``most`` (below MODULUS)."""
    out = np.zeros(len(i), np.int64)
    open_ = np.flatnonzero(most > 0)
    for step in range(MODULUS):
        open_ = open_[words[i[open_] + step] == words[j[open_] + step]]
        out[open_] = step + 1
        open_ = open_[most[open_] > step + 1]
        if not len(open_):
            break
    return out


class CommonExtension:
    """Longest common extensions of a word sequence, from sorted cover-sampled suffixes.

    The last word must occur nowhere else, so that no match runs past the end.
    """

    def __init__(self, words: np.ndarray):
        self.words = np.concatenate([words, np.full(MODULUS, -1, words.dtype)])
        covered = _IN_COVER[np.arange(len(words)) % MODULUS]
        at = np.flatnonzero(covered)
        self.slot = np.cumsum(covered) - 1
        columns = [self.words[at + k] for k in range(MODULUS)]
        ranks = self._ranks(columns)
        levels, step = [ranks], len(COVER)
        while len(ranks) and ranks.max() + 1 < len(ranks):      # each level orders by twice as many words
            ahead = np.full(len(ranks), -1)
            ahead[:-step] = ranks[step:]
            ranks = self._ranks([ranks, ahead])
            levels.append(ranks)
            step *= 2
        self.rank = ranks
        order = np.argsort(ranks)
        self.minima = [self._neighbours(order, at, levels)]
        while len(self.minima[-1]) > 1 << len(self.minima) - 1:
            last, width = self.minima[-1], 1 << len(self.minima) - 1
            self.minima.append(np.minimum(last[:-width], last[width:]))

    @staticmethod
    def _ranks(columns: list[np.ndarray]) -> np.ndarray:
        order = np.lexsort(columns[::-1])
        new = np.zeros(len(order), bool)
        for column in columns:
            new[1:] |= column[order[1:]] != column[order[:-1]]
        ranks = np.empty(len(order), np.int64)
        ranks[order] = np.cumsum(new)
        return ranks

    def _neighbours(self, order: np.ndarray, at: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
        """Common words of each sampled suffix and the next one in order."""
        a, b = order[:-1].copy(), order[1:].copy()
        found = np.zeros(len(a), np.int64)
        for level in range(len(levels) - 1, -1, -1):
            ranks = np.append(levels[level], -1)
            same = (ranks[np.minimum(a, len(ranks) - 1)] == ranks[np.minimum(b, len(ranks) - 1)]) & (
                np.maximum(a, b) < len(ranks) - 1)
            found[same] += MODULUS << level
            a[same] += len(COVER) << level
            b[same] += len(COVER) << level
        return found + _matching(self.words, at[order[:-1]] + found, at[order[1:]] + found,
                                 np.full(len(a), MODULUS - 1))

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Number of equal words from positions i and j on (i and j differ)."""
        reach = (_MEET[(j - i) % MODULUS] - i) % MODULUS
        out = _matching(self.words, i, j, reach)
        on = np.flatnonzero(out == reach)
        a, b = self.rank[self.slot[(i + reach)[on]]], self.rank[self.slot[(j + reach)[on]]]
        low, high = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp((high - low).astype(float))[1] - 1
        for k in np.unique(level):
            of = level == k
            least = self.minima[k]
            out[on[of]] += np.minimum(least[low[of]], least[high[of] - (1 << int(k))])
        return out


def _grid_hits(words: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, ...]:
    """(text, position in it, period) wherever four neighbouring grid points hold one word."""
    most = lengths // MIN_PERIODS
    text = np.repeat(np.arange(len(lengths)), most)
    period = np.arange(len(text)) - np.repeat(np.cumsum(most) - most, most) + 1
    points = np.maximum((lengths[text] - 1) // period - 2, 0)
    ends = np.cumsum(points)
    found, at = [], 0
    while at < len(text):
        stop = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + GRID_POINTS, "right")))
        n = points[at:stop]
        which = np.repeat(np.arange(at, stop), n)
        p = period[which]
        i = (np.arange(len(which)) - np.repeat(np.cumsum(n) - n, n)) * p
        base = starts[text[which]] + i
        for k in (1, 2, 3):
            same = words[base] == words[base + k * p]
            which, p, i, base = which[same], p[same], i[same], base[same]
        found.append((text[which], i, p))
        at = stop
    return tuple(np.concatenate(c) if found else np.zeros(0, np.int64) for c in (zip(*found) if found else ((), (), ())))


def find_runs(words: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, ...]:
    """All runs of neighbouring texts as (text, start, length, period), in that order.

    ``words`` holds the word numbers of all texts, ``lengths`` their counts.
    """
    starts = np.cumsum(lengths) - lengths
    text, i, p = _grid_hits(words, starts, lengths)
    none = (np.zeros(0, np.int64),) * 4
    if not len(text):
        return none
    # Only texts with a hit are put in order, parted by words that occur once.
    texts, number = np.unique(text, return_inverse=True)
    size = lengths[texts]
    first = np.cumsum(size + 1) - size
    joined = np.empty(int(size.sum()) + len(texts) + 1, np.int64)
    marks = np.append(first - 1, len(joined) - 1)
    inside = np.ones(len(joined), bool)
    inside[marks] = False
    joined[marks] = int(words.max()) + 1 + np.arange(len(marks))
    joined[inside] = words[np.repeat(starts[texts] - (np.cumsum(size) - size), size) + np.arange(int(size.sum()))]
    at = first[number] + i
    onward = CommonExtension(joined)(at, at + p)
    back = CommonExtension(joined[::-1])(len(joined) - at, len(joined) - at - p)
    start, length = i - back, back + onward + p
    keep = np.flatnonzero(length >= np.maximum(MIN_WORDS, MIN_PERIODS * p))
    # Multiples of a period give the same stretch again: the smallest one names it.
    keep = keep[np.lexsort([p[keep], length[keep], start[keep], text[keep]])]
    out = [c[keep] for c in (text, start, length, p)]
    new = np.ones(len(keep), bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in out[:3]], axis=0)
    out = [c[new] for c in out]
    order = np.lexsort([out[3], out[1], out[0]])
    return tuple(c[order] for c in out)


def _slices(sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    ends, row = np.cumsum(sizes), 0
    while row < len(sizes):
        stop = max(row + 1, int(np.searchsorted(ends, (ends[row - 1] if row else 0) + SLICE_BYTES, "right")))
        yield row, stop
        row = stop


def _runs_of(ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
    lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts.cast(pa.large_string()).fill_null("")))
    words, lengths = lists.flatten(), pc.list_value_length(lists).to_numpy().astype(np.int64)
    blank = pc.equal(words, "").to_numpy(zero_copy_only=False)       # what a text without words is split into
    if blank.any():
        lengths = np.add.reduceat(np.append(~blank, False).astype(np.int64), np.cumsum(lengths) - lengths)
        words = words.filter(pa.array(~blank))
    numbers = words.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
    text, start, length, period = find_runs(numbers, lengths)
    bounds = np.searchsorted(text, np.arange(len(ids) + 1)).astype(np.int32)
    runs = pa.ListArray.from_arrays(pa.array(bounds), pa.StructArray.from_arrays(
        [pa.array(c, pa.int64()) for c in (start, length, period)], ["start", "length", "period"]))
    firsts = np.cumsum(lengths) - lengths
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, firsts[text] + start + period, 1)
    np.add.at(change, firsts[text] + start + length, -1)
    kept = np.cumsum(change)[:-1] == 0
    left = np.concatenate([[0], np.cumsum(kept)])[np.append(firsts, len(words))]
    collapsed = pc.binary_join(pa.LargeListArray.from_arrays(pa.array(left), words.filter(pa.array(kept))),
                               pa.scalar(" ", pa.large_string()))
    return pa.RecordBatch.from_arrays([ids, pa.array(lengths, pa.int64()), runs, collapsed.cast(pa.string())],
                                      ["id", "n_words", "runs", "collapsed"])


def _periodic(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy()
        for row, stop in _slices(sizes):
            part = batch.slice(row, stop - row)
            yield _runs_of(part.column("id"), part.column("text"))


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All periodic runs of every text, and the text with each run cut to one period.

    Words are what ASCII white space parts.  A run is a stretch of at least
    ``MIN_WORDS`` words and ``MIN_PERIODS`` times its smallest period that can't
    be extended with that period.  Returns per row the id, ``n_words``, ``runs``
    (start, length and period in words, by start, then period) and
    ``collapsed``: the words that no run repeats, joined by single spaces.
    Null, empty and blank texts have no words and no runs.  Rows with null or
    repeated ids are returned like any others; further columns are ignored.
    """
    given = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    run = T.StructType([T.StructField(c, T.LongType()) for c in ("start", "length", "period")])
    schema = T.StructType([T.StructField("id", given.schema["id"].dataType), T.StructField("n_words", T.LongType()),
                           T.StructField("runs", T.ArrayType(run)), T.StructField("collapsed", T.StringType())])
    return given.mapInArrow(_periodic, schema).withColumnRenamed("id", id_col)


def run_summary(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Number of runs, the run of most periods and digests of all runs and of the collapsed text.

    Of runs with equally many periods the first is shown, of those that start
    together the one with the smallest period; texts without runs have nulls.
    """
    found = periodic_runs(docs, id_col, text_col)
    # Negated start and period make the least ones win among equal exponents.
    best = F.array_max(F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("exponent"), (-r["start"]).alias("start"), (-r["period"]).alias("period"),
        r["length"].alias("length"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.withColumn("best", best).select(
        id_col, F.size("runs").cast("long").alias("n_runs"), (-F.col("best.start")).alias("start"),
        F.col("best.length").alias("length"), (-F.col("best.period")).alias("period"),
        F.floor(F.col("best.length") * 1000 / -F.col("best.period")).alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
