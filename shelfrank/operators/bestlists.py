"""The best matches of a block of entities while others stream past it (NumPy, inside a task)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from ..functions.ranking import SCORE_DECIMALS

# Keep candidates within this much of a k-th score so that rounding
# to 9 decimals in the final ranking can never miss a tied candidate.
TIE_SLACK = 2e-9
# Vectors of the streaming side, and scores, that are taken at once: the scores fit a core's cache.
TILE_ROWS, TILE_SCORES = 2048, 1 << 19


def list_width(k: int) -> int:
    """Places of a list of ``k``: it is cut back to ``k`` whenever they are full."""
    return k + max(16, k // 2)


def vector_rows(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def best_columns(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """The columns of each row's ``k`` highest scores in any order; of equal scores those with the smaller ids."""
    first = np.argpartition(-scores, k - 1, axis=1)[:, :k]
    last = np.take_along_axis(scores, first, 1).min(axis=1)
    tied = np.flatnonzero(((scores >= last[:, None]).sum(axis=1) > k) & (last > -np.inf))
    if len(tied):
        first[tied] = np.lexsort((ids[tied], -scores[tied]))[:, :k]
    return first


class BestLists:
    """Per id the ``k`` highest scores above ``threshold`` among the others met so far."""

    def __init__(self, ids: np.ndarray, k: int, threshold: float, exclude_self: bool):
        self.ids, self.k, self.threshold, self.exclude_self = ids, k, threshold, exclude_self
        shape = (len(ids), list_width(k))
        self.scores, self.found = np.full(shape, -np.inf), np.zeros(shape, np.int64)
        self.filled = np.zeros(len(ids), np.int64)
        # what a newcomer must beat: the rounded score and the id of the last of k
        self.last, self.last_id = np.full(len(ids), -np.inf), np.zeros(len(ids), np.int64)

    def low(self, rows) -> np.ndarray:
        """Scores up to which nothing enters the lists of ``rows``."""
        return np.maximum(self.threshold, self.last[rows] - TIE_SLACK)

    def meet_scores(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Put what fits of a block of scores, one row for each of ``rows``, into their lists."""
        row, column = np.divmod(np.flatnonzero(scores > self.low(rows)[:, None]), len(ids))
        if len(row):
            self._enter(rows, row, ids[column], scores[row, column])

    def _enter(self, rows: np.ndarray, row: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Put the candidates (place in ``rows``, ascending; id; score) into their lists."""
        of, rounded = rows[row], np.round(scores, SCORE_DECIMALS)
        fits = (scores > self.threshold) & ((rounded > self.last[of]) | ((rounded == self.last[of]) & (ids < self.last_id[of])))
        if self.exclude_self:
            fits &= self.ids[of] != ids
        row, of, ids, scores = row[fits], of[fits], ids[fits], scores[fits]
        counts = np.bincount(row, minlength=len(rows))
        nth = np.arange(len(row)) - (np.cumsum(counts) - counts)[row]
        full = np.flatnonzero(self.filled[rows] + counts > self.scores.shape[1])
        if len(full):
            self._cut(rows, full, row, nth, ids, scores, int(counts[full].max()))
            rest = ~np.isin(row, full)
            of, nth, ids, scores = of[rest], nth[rest], ids[rest], scores[rest]
            counts[full] = 0
        self.scores[of, self.filled[of] + nth], self.found[of, self.filled[of] + nth] = scores, ids
        self.filled[rows] += counts

    def _cut(self, rows, full, row, nth, ids, scores, most: int) -> None:
        """Merge the candidates of the lists that they would overfill, and cut those lists to ``k``."""
        place = np.full(len(rows), -1)
        place[full] = np.arange(len(full))
        mine = place[row] >= 0
        new_scores, new_ids = np.full((len(full), most), -np.inf), np.zeros((len(full), most), np.int64)
        new_scores[place[row[mine]], nth[mine]], new_ids[place[row[mine]], nth[mine]] = scores[mine], ids[mine]
        lists, k = rows[full], self.k
        all_scores, all_ids = np.hstack([self.scores[lists], new_scores]), np.hstack([self.found[lists], new_ids])
        rounded = np.round(all_scores, SCORE_DECIMALS)
        best = best_columns(rounded, all_ids, k)
        rounded, kept = np.take_along_axis(rounded, best, 1), np.take_along_axis(all_ids, best, 1)
        self.scores[lists, k:] = -np.inf
        self.scores[lists, :k], self.found[lists, :k] = np.take_along_axis(all_scores, best, 1), kept
        self.filled[lists], self.last[lists] = k, rounded.min(axis=1)
        self.last_id[lists] = np.where(rounded == self.last[lists][:, None], kept, np.iinfo(np.int64).min).max(axis=1)

    def batches(self, rows: int = 1024):
        """The finished lists as record batches (a, rank, b, s)."""
        for at in range(0, len(self.ids), rows):
            some = slice(at, at + rows)
            order = np.lexsort((self.found[some], -np.round(self.scores[some], SCORE_DECIMALS)))[:, :self.k]
            scores, found = np.take_along_axis(self.scores[some], order, 1), np.take_along_axis(self.found[some], order, 1)
            row, rank = np.nonzero(np.arange(order.shape[1]) < np.minimum(self.filled[some], self.k)[:, None])
            yield pa.record_batch({"a": self.ids[some][row], "rank": (rank + 1).astype(np.int32),
                                   "b": found[row, rank], "s": scores[row, rank]})


class VectorLists(BestLists):
    """Lists of held vectors by dot product or cosine.

    Scores are first taken in single precision; only those that could enter a list are computed in double.
    """

    def __init__(self, held: list[pa.RecordBatch], k: int, threshold: float, cosine: bool, exclude_self: bool):
        table = pa.Table.from_batches(held).combine_chunks()
        super().__init__(table["id"].to_numpy(), k, threshold, exclude_self)
        self.cosine = cosine
        self.vectors = self._scaled(vector_rows(table["v"].combine_chunks()))
        self.single = self.vectors.astype(np.float32)
        self.lengths = np.linalg.norm(self.vectors, axis=1)
        groups = table["groups"].combine_chunks()
        members = np.repeat(np.arange(len(self.ids)), groups.value_lengths().to_numpy())
        wanted = groups.flatten().to_numpy()
        order = np.argsort(wanted, kind="stable")
        names, starts = np.unique(wanted[order], return_index=True)
        self.members = dict(zip(names.tolist(), np.split(members[order], starts[1:])))

    def _scaled(self, vectors: np.ndarray) -> np.ndarray:
        return vectors / np.linalg.norm(vectors, axis=1, keepdims=True) if self.cosine else vectors

    def meet(self, batch: pa.RecordBatch) -> None:
        """Score rows (g, id, v, cell), ordered by g and cell, against the held vectors of their group."""
        groups, ids, cells = (batch.column(c).to_numpy() for c in ("g", "id", "cell"))
        vectors = self._scaled(vector_rows(batch.column("v")))
        cuts = [0, *(np.flatnonzero((np.diff(groups) != 0) | (np.diff(cells) != 0)) + 1).tolist(), len(groups)]
        for begin, end in zip(cuts, cuts[1:]):
            members = self.members.get(int(groups[begin]))
            for at in range(begin, end if members is not None else begin, TILE_ROWS):
                some = slice(at, min(at + TILE_ROWS, end))
                self._meet(members, ids[some], vectors[some])

    def _meet(self, members: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Score vectors against the ``members`` whose lists they could enter.

        No score exceeds the product of both lengths, nor the score of the vectors' centre by more than
        the member's length times the distance of the farthest vector from it.
        """
        centre = vectors.mean(axis=0)
        radius = np.linalg.norm(vectors - centre, axis=1).max()
        everyone = len(members) == len(self.ids)
        lengths, single = (self.lengths, self.single) if everyone else (self.lengths[members], self.single[members])
        reach = lengths * np.linalg.norm(vectors, axis=1).max() * (1 + 1e-12)
        error = (lengths * np.linalg.norm(centre) + reach) * (vectors.shape[1] + 4) * 2.0 ** -23
        low = self.low(slice(None) if everyone else members)
        open_ = np.flatnonzero(~(reach < low) & ~(single @ centre.astype(np.float32) + lengths * radius + error < low))
        members, low = members[open_], low[open_] - error[open_]
        single = np.ascontiguousarray(vectors.T, dtype=np.float32)
        low = np.nextafter(low.astype(np.float32), np.float32(-np.inf))[:, None]
        step = max(1, TILE_SCORES // len(ids))
        for at in range(0, len(members), step):
            rows = members[at:at + step]
            near = np.flatnonzero(~(self.single[rows] @ single <= low[at:at + step]))
            if len(near):
                row, column = np.divmod(near, len(ids))
                self._enter(rows, row, ids[column], np.einsum("ij,ij->i", self.vectors[rows[row]], vectors[column]))
