"""Blocked all-pairs operators: exact results without materialising every pair.

Two shapes of pairwise work recur in recommendation jobs:

* ``dense_top_k`` scores every left vector against every right vector
  (dot product or cosine) and keeps the best ``k`` per left id, and
  ``longest_first_top_k`` does so for positive dot products;
* ``sparse_pair_sums``, ``sparse_pair_top_k`` and ``sparse_top_k`` combine entities that share a key
  (products rated by one user, products carrying one tag).

The first give each Spark task one block of left vectors, past which the right
ones stream; the others give it one pair of blocks.  The task multiplies (NumPy)
or merges (pandas) in memory and emits only what can survive: the per-row top-k
for ranking queries, or partial sums per pair for aggregates.  Block counts come from
the data's size, so a task's work stays bounded when the input grows, and a
key held by many entities (a heavy user, a common tag) is spread over many
tasks instead of one.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ranking import SCORE_DECIMALS, score_key, top_k_per_group
from ..functions.vectors import as_doubles, norm
from .bestlists import BestLists, VectorLists, list_width, vector_rows

# Rows per dense block: a 2048 x 2048 score block is 32 MB of doubles.
DENSE_BLOCK_ROWS = 2048
# Entries of all lists that a task of the vector search holds, 16 bytes each.
LIST_CELLS = 24_000_000
# Left vectors below which another task of the vector search isn't worth its start.
MIN_BLOCK_ROWS = 256
# Right vectors of one cell, and cells at most: near vectors that a search can skip together.
CELL_ROWS, MOST_CELLS = 512, 4096
# Entities of a block that travels whole; tasks score it in smaller parts.
SENT_BLOCK_ROWS = 1 << 17
# Key-sharing row combinations a sparse task may build in memory.
SPARSE_TASK_PAIRS = 4_000_000
# A key goes into the dense product when its pair count times this gain
# exceeds the block's size (a sparse pair costs about that many dense cells).
DENSE_KEY_GAIN = 50
# Scores that take about as long as the start of another part.
PART_CELLS = 50_000


def _block(col: str, n: int):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(n)).cast("int")


def _parallelism(df: DataFrame) -> int:
    return max(1, df.sparkSession.sparkContext.defaultParallelism)


def dense_top_k(left: DataFrame, right: DataFrame, left_id: str, right_id: str,
                k: int, threshold: float = -math.inf, cosine: bool = False,
                exclude_self: bool = False, vec_col: str = "features",
                out_left: str | None = None, out_right: str | None = None,
                score_col: str = "score") -> DataFrame:
    """Per left id, the ``k`` right ids with the highest score strictly above ``threshold``.

    score = dot product, or cosine when ``cosine`` (zero vectors must be removed
    beforehand).  Ranking is by score rounded to 9 decimals descending, then
    right id ascending; ``rank`` runs 1..k.
    """
    lhs = left.select(F.array(F.lit(0)).alias("g"), F.col(left_id).alias("id"), F.col(vec_col).alias("v"))
    rhs = right.select(F.lit(0).alias("g"), F.col(right_id).alias("id"), as_doubles(vec_col).alias("v"))
    return grouped_dense_top_k(lhs, _in_cells(rhs) if cosine else rhs, k, threshold, cosine, exclude_self,
                               out_left or left_id, out_right or right_id, score_col)


def longest_first_top_k(left: DataFrame, right: DataFrame, left_id: str, right_id: str, k: int,
                        vec_col: str = "features", score_col: str = "score",
                        block_rows: int | None = None) -> DataFrame:
    """``dense_top_k`` of positive dot products, which skips right vectors too short to get into a list.

    ``block_rows`` bounds the left vectors of a task.
    """
    lhs = left.select(F.array(F.lit(0)).alias("g"), F.col(left_id).alias("id"), F.col(vec_col).alias("v"))
    rhs = right.select(F.lit(0).alias("g"), F.col(right_id).alias("id"), F.col(vec_col).alias("v"))
    return grouped_dense_top_k(lhs, rhs, k, 0.0, out_left=left_id, out_right=right_id, score_col=score_col,
                               block_rows=block_rows)


def _in_cells(rhs: DataFrame) -> DataFrame:
    """Number right rows (g, id, v) so that vectors of like direction share a ``cell``, which a search can skip as a whole.

    Cells surround vectors drawn by the hash of their ids, at most ``MOST_CELLS``.  A 64th of all rows comes
    first (cell 0), then a 16th, a quarter and the rest, each by cells: lists are good early, so most cells can't enter them.
    """
    cells = min(MOST_CELLS, rhs.count() // CELL_ROWS)
    if cells < 2:
        return rhs.withColumn("cell", F.lit(0))
    drawn = rhs.select("v", F.xxhash64("id").alias("h"), "id").orderBy("h", "id").limit(cells).collect()

    centres = np.array([r["v"] for r in drawn], np.float64)
    centres = (centres / np.linalg.norm(centres, axis=1, keepdims=True)).astype(np.float32)

    def number(batches):
        for batch in batches:
            vectors = vector_rows(batch.column("v")).astype(np.float32) if len(batch) else centres[:0]
            near = [np.argmax(vectors[at:at + 256] @ centres.T, axis=1) for at in range(0, len(vectors), 256)]
            wave = batch.column("wave").to_numpy()
            cell = np.where(wave > 0, wave * cells + np.concatenate([np.zeros(0, np.int64), *near]), 0)
            yield pa.record_batch({"g": batch.column("g"), "id": batch.column("id"), "v": batch.column("v"),
                                   "cell": cell.astype(np.int32)})

    draw = F.pmod(F.xxhash64("id", F.lit("wave")), F.lit(64))
    wave = F.when(draw == 0, 0).when(draw < 4, 1).when(draw < 16, 2).otherwise(3)
    return rhs.select("g", "id", "v", wave.alias("wave")).mapInArrow(number, "g int, id long, v array<double>, cell int")


def grouped_dense_top_k(lhs: DataFrame, rhs: DataFrame, k: int, threshold: float = -math.inf,
                        cosine: bool = False, exclude_self: bool = False, out_left: str = "a",
                        out_right: str = "b", score_col: str = "score",
                        block_rows: int | None = None) -> DataFrame:
    """``dense_top_k`` restricted to right rows (g, id, v) whose group is in the array ``g`` of the left row (g, id, v).

    Each task holds one block of left vectors with their best ``k`` so far, and the right
    vectors stream past it by ``cell``, if they have one, and the longest first.  So a left vector travels once, a right one once
    per block, and only final lists leave a task.
    """
    n, cores = lhs.count(), _parallelism(lhs)
    most = block_rows or max(1, LIST_CELLS // list_width(k))
    blocks = max(math.ceil(n / most), min(cores, math.ceil(n / MIN_BLOCK_ROWS)), 1)
    if blocks > cores and not block_rows:
        blocks = math.ceil(blocks / cores) * cores
    vectors = F.col("v").cast("array<double>").alias("v")
    size = F.lit(1.0) if cosine else norm(F.col("v").cast("array<double>"))
    own = lhs.select(_block("id", blocks).alias("block"), F.lit(None).cast("int").alias("g"), "id", vectors,
                     F.col("g").cast("array<int>").alias("groups"), F.lit(0.0).alias("len"), F.lit(0).alias("cell"))
    others = rhs.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.col("g").cast("int"), "id",
                        vectors, F.lit(None).cast("array<int>").alias("groups"), size.alias("len"),
                        F.col("cell") if "cell" in rhs.columns else F.lit(0).alias("cell"))
    dealt = (own.unionByName(others).repartitionById(blocks, "block")
                .sortWithinPartitions(F.col("g").asc_nulls_first(), F.col("cell").asc(), F.col("len").desc(), F.col("id").asc())
                .select("g", "id", "v", "groups", "cell"))

    def search(batches):
        held, lists = [], None
        for batch in batches:
            n_own = batch.column("g").null_count
            if n_own:
                held.append(batch.slice(0, n_own))
            if n_own < batch.num_rows and held:
                lists = lists or VectorLists(held, k, threshold, cosine, exclude_self)
                lists.meet(batch.slice(n_own))
        if lists:
            yield from lists.batches()

    found = dealt.mapInArrow(search, "a long, rank int, b long, s double")
    return found.select(F.col("a").alias(out_left), "rank", F.col("b").alias(out_right), F.col("s").alias(score_col))


def _block_pairs(rows: DataFrame, entity: str, key: str, weight: str, blocks: int) -> DataFrame:
    """Send each row to every block pair (i <= j) containing its block."""
    keyed = rows.select(F.col(entity).alias("e"), F.col(key).alias("k"),
                        F.col(weight).cast("double").alias("w"))
    keyed = keyed.withColumn("blk", _block("e", blocks))
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    return (keyed.withColumn("_j", other)
                 .withColumn("bi", F.least("blk", "_j"))
                 .withColumn("bj", F.greatest("blk", "_j"))
                 .drop("_j"))


def _shared_pairs(pdf: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Places of the rows of one block pair that share a key, each pair of rows once; rows of two blocks only meet the other's."""
    i, j = int(pdf["bi"].iloc[0]), int(pdf["bj"].iloc[0])
    half = pd.factorize(pdf["k"], use_na_sentinel=False)[0] * 2 + (pdf["blk"] != i).to_numpy()
    order = np.argsort(half, kind="stable")
    half = half[order]
    begin = np.arange(1, len(half) + 1) if i == j else np.searchsorted(half, half + 1)
    counts = np.searchsorted(half, half | 1, "right") - begin
    left = np.repeat(np.arange(len(half)), counts)
    right = np.arange(len(left)) + np.repeat(begin - np.cumsum(counts) + counts, counts)
    return order[left], order[right]


def _starts(*columns: np.ndarray) -> np.ndarray:
    """Places at which another value begins in columns that are sorted together."""
    changed = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return np.flatnonzero(np.concatenate([np.ones(min(len(columns[0]), 1), bool), changed]))


def _summed_pairs(pdf: pd.DataFrame) -> pd.DataFrame:
    """Sums of one block pair for every two entities a < b that share a key, ordered by them."""
    left, right = _shared_pairs(pdf)
    ids, first, code = np.unique(pdf["e"].to_numpy(np.int64), return_index=True, return_inverse=True)
    weights, carried = pdf["w"].to_numpy(), pdf["c"].to_numpy()[first]
    other = code[left] != code[right]
    left, right = left[other], right[other]
    pair = np.minimum(code[left], code[right]) * len(ids) + np.maximum(code[left], code[right])
    order = np.argsort(pair)
    pair = pair[order]
    at = _starts(pair)
    a, b = np.divmod(pair[at], len(ids))
    wsum = np.add.reduceat((weights[left] * weights[right])[order], at) if len(at) else np.zeros(0)
    return pd.DataFrame({"a": ids[a], "b": ids[b], "wsum": wsum, "keys": np.diff(np.append(at, len(pair))),
                         "ca": carried[a], "cb": carried[b]})


def _deal_by_key(rows: DataFrame, entity: str, key: str, weight: str, task_pairs: int,
                 carry: str | None) -> tuple[DataFrame, DataFrame, float]:
    """Rows dealt to groups (bi, bj, s) of about ``task_pairs`` pairs that share a key, rows per key, and the number of pairs."""
    per_key = rows.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    work = per_key.agg(F.sum(F.col("n").cast("double") * F.col("n"))).first()[0] or 0.0
    shards = max(_parallelism(rows), math.ceil(work / task_pairs))
    side = math.isqrt(task_pairs)
    heavy = per_key.filter(F.col("n") > side).select(
        F.col(key).alias("k"), F.ceil(F.col("n") / side).cast("int").alias("parts"))
    keyed = (rows.select(F.col(entity).alias("e"), F.col(key).alias("k"), F.col(weight).cast("double").alias("w"),
                         (F.col(carry) if carry else F.lit(0)).cast("bigint").alias("c")).filter("e is not null")
                 .join(heavy, "k", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
                 .withColumn("s", _block("k", shards))
                 .withColumn("blk", F.pmod(F.xxhash64("e"), F.col("parts")).cast("int")))
    routed = (keyed.withColumn("_j", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
                   .withColumn("bi", F.least("blk", "_j")).withColumn("bj", F.greatest("blk", "_j"))
                   .drop("_j", "parts"))
    return routed, per_key, work


def sparse_pair_sums(rows: DataFrame, entity: str, key: str, weight: str,
                     task_pairs: int = SPARSE_TASK_PAIRS, carry: str | None = None) -> DataFrame:
    """For entity pairs a != b sharing a key: ``wsum`` = sum of w_a * w_b, ``keys`` = shared keys.

    ``rows`` holds one row per (entity, key).  Output has both orders of
    every pair, so it is symmetric; only one of them is shuffled.  ``carry`` names a
    whole number that each entity has; pairs get it as ``carry_a`` and ``carry_b``,
    which saves joins of the pairs.  Work is dealt by key, so an entity that
    most keys share is spread like all others.  A key with too many entities
    for one task is split into parts, and only its own rows are copied to
    every pair of them.
    """
    routed, _, work = _deal_by_key(rows, entity, key, weight, task_pairs, carry)
    # sorted rows take less room in the shuffle
    partial = routed.groupBy("bi", "bj", "s").applyInPandas(
        _summed_pairs, "a long, b long, wsum double, keys long, ca long, cb long")
    # the number of tasks follows the number of pairs, so that the sums of one fit its memory
    tasks = max(_parallelism(rows), math.ceil(work / task_pairs))
    sums = partial.repartition(tasks, "a", "b").groupBy("a", "b").agg(
        F.sum("wsum").alias("wsum"), F.sum("keys").alias("keys"), F.first("ca").alias("ca"), F.first("cb").alias("cb"))
    both = sums.select(F.inline(F.array(*[
        F.struct(F.col(a).alias("a"), F.col(b).alias("b"), "wsum", "keys", F.col(f"c{a}").alias("carry_a"),
                 F.col(f"c{b}").alias("carry_b")) for a, b in (("a", "b"), ("b", "a"))])))
    return both if carry else both.drop("carry_a", "carry_b")


def _mixed(ids: np.ndarray) -> np.ndarray:
    return (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)


def _best_pairs(k: int):
    """Sum up the packed pairs of a task and keep the ``k`` best of every entity."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.frombuffer(p.as_buffer(), np.int64).reshape(4, -1) for batch in batches for p in batch.column("pairs")]
        if held:
            a, b, wsum, divisor = np.hstack(held)
            held.clear()
            order = np.lexsort((b, a))
            a, b = a[order], b[order]
            at = _starts(a, b)
            score = np.add.reduceat(wsum.view(np.float64)[order], at) / divisor.view(np.float64)[order[at]]
            a, b = a[at], b[at]
            order = np.lexsort((-np.floor(score * 10.0 ** SCORE_DECIMALS + 0.5), a))     # equal scores stay in the order of b
            a = a[order]
            best = np.arange(len(a)) - np.searchsorted(a, a) < k
            for at in range(0, int(best.sum()), 1 << 16):
                some = order[best][at:at + (1 << 16)]
                yield pa.record_batch({"a": a[best][at:at + (1 << 16)], "b": b[some], "s": score[some]})
    return run


def sparse_pair_top_k(rows: DataFrame, entity: str, key: str, weight: str, carry: str, k: int,
                      divisor: Callable[[np.ndarray, np.ndarray], np.ndarray], out_left: str = "product_id",
                      out_right: str = "neighbor_id", score_col: str = "similarity",
                      task_pairs: int = SPARSE_TASK_PAIRS) -> DataFrame:
    """Per entity the ``k`` others with the largest wsum / ``divisor``(carry_a, carry_b) of ``sparse_pair_sums``.

    All pairs of an entity meet in one task, which ranks them, so only short lists are
    shuffled afterwards, however large the table is.  An entity with too many pairs for one task is
    spread over several by its partners.  Pairs travel packed, one row for each two tasks.
    """
    routed, per_key, work = _deal_by_key(rows, entity, key, weight, task_pairs, carry)
    tasks = max(_parallelism(rows), math.ceil(2 * work / task_pairs))
    spread = (rows.select(entity, key).join(per_key, key).groupBy(F.col(entity).alias("e")).agg(F.sum("n").alias("pairs"))
              .select("e", F.ceil(2 * F.col("pairs") / task_pairs).alias("spread")).filter("spread > 1"))
    routed = routed.join(spread, "e", "left").withColumn("spread", F.coalesce("spread", F.lit(1)))

    def pack(pdf: pd.DataFrame) -> pd.DataFrame:
        found = _summed_pairs(pdf)
        parts = pdf.drop_duplicates("e").set_index("e")["spread"]
        low, high, wsum = (found[c].to_numpy() for c in ("a", "b", "wsum"))
        by = np.asarray(divisor(found["ca"].to_numpy(), found["cb"].to_numpy()), np.float64)
        back = np.argsort(high, kind="stable")
        a, b = np.concatenate([low, high[back]]), np.concatenate([high, low[back]])
        part = _mixed(b) % parts.reindex(a).to_numpy().astype(np.uint64)
        place = (_mixed(a) + part) % np.uint64(tasks)
        order = np.argsort(place, kind="stable")
        columns = np.stack([a, b, np.concatenate([wsum, wsum[back]]).view(np.int64), np.concatenate([by, by[back]]).view(np.int64)])
        columns, place = columns[:, order], place[order]
        at = _starts(place)
        return pd.DataFrame({"place": place[at].astype(np.int32),
                             "pairs": [columns[:, i:j].tobytes() for i, j in zip(at, np.append(at[1:], len(place)))]})

    packed = routed.groupBy("bi", "bj", "s").applyInPandas(pack, "place int, pairs binary")
    best = packed.repartitionById(tasks, "place").mapInArrow(_best_pairs(k), "a long, b long, s double")
    ranked = top_k_per_group(best, ["a"], [score_key("s").desc(), F.col("b").asc()], k)
    return ranked.select(F.col("a").alias(out_left), F.col("rank").cast("int"),
                         F.col("b").alias(out_right), F.col("s").alias(score_col))


def _score_block(left: pd.DataFrame, right: pd.DataFrame,
                 gain: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Dense score block sum over shared keys of w_a * w_b for two (e, k, w) frames.

    Keys common in both blocks go through one matrix product; the rest (rare
    keys, where a dense column would be mostly zeros) are merged as sparse
    pairs and added in.  Returns the left ids, right ids and the score block.
    """
    lid, li = np.unique(left["e"].to_numpy(np.int64), return_inverse=True)
    rid, ri = np.unique(right["e"].to_numpy(np.int64), return_inverse=True)
    scores = np.zeros((len(lid), len(rid)))
    lw, rw = left["w"].to_numpy(np.float64), right["w"].to_numpy(np.float64)
    shared = pd.Index(pd.unique(left["k"])).intersection(pd.Index(pd.unique(right["k"])))
    if len(shared) == 0:
        return lid, rid, scores
    lc = shared.get_indexer(left["k"])
    rc = shared.get_indexer(right["k"])
    l_count = np.bincount(lc[lc >= 0], minlength=len(shared)).astype(np.float64)
    r_count = np.bincount(rc[rc >= 0], minlength=len(shared)).astype(np.float64)
    # a dense column costs |L| x |R| multiply-adds, a sparse pair about ``gain`` of them
    is_dense = l_count * r_count * gain >= float(len(lid)) * len(rid)
    if is_dense.any():
        column = np.cumsum(is_dense) - 1
        lm = np.zeros((len(lid), int(is_dense.sum())))
        rm = np.zeros((len(rid), int(is_dense.sum())))
        ls = (lc >= 0) & is_dense[np.maximum(lc, 0)]
        rs = (rc >= 0) & is_dense[np.maximum(rc, 0)]
        lm[li[ls], column[lc[ls]]] = lw[ls]
        rm[ri[rs], column[rc[rs]]] = rw[rs]
        scores += lm @ rm.T
    if not is_dense.all():
        ls = (lc >= 0) & ~is_dense[np.maximum(lc, 0)]
        rs = (rc >= 0) & ~is_dense[np.maximum(rc, 0)]
        lp = pd.DataFrame({"i": li[ls], "c": lc[ls], "w": lw[ls]})
        rp = pd.DataFrame({"j": ri[rs], "c": rc[rs], "w": rw[rs]})
        m = lp.merge(rp, on="c")
        np.add.at(scores, (m["i"].to_numpy(), m["j"].to_numpy()),
                  m["w_x"].to_numpy() * m["w_y"].to_numpy())
    return lid, rid, scores


def most_shared_keys(left: DataFrame, right: DataFrame, left_id: str, right_id: str, key: str, k: int,
                     block_rows: int = DENSE_BLOCK_ROWS) -> DataFrame:
    """Per left entity the ``k`` right entities that share most keys with it, at least one.

    Both sides hold one row per (entity, key).  Ties go to the smaller right
    id.  A task counts the keys that one block of each side shares and emits
    ``k`` candidates per left entity, however many share a key.
    """
    bl = max(1, math.ceil(left.select(left_id).distinct().count() / block_rows))
    br = max(1, math.ceil(right.select(right_id).distinct().count() / block_rows))

    def side(rows: DataFrame, entity: str, own: str, n: int, other: str, n_other: int) -> DataFrame:
        return (rows.select(F.col(entity).alias("e"), F.col(key).alias("k"), F.lit(1.0).alias("w"))
                    .withColumn(own, _block("e", n))
                    .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1)))))

    def best(lp: pd.DataFrame, rp: pd.DataFrame) -> pd.DataFrame:
        lid, rid, shared = _score_block(lp, rp, DENSE_KEY_GAIN)
        if not shared.size:
            return pd.DataFrame({"a": lid[:0], "b": rid[:0], "s": np.zeros(0, np.int64)})
        # right ids ascend, so one number orders by shared keys and then by id
        order = np.arange(len(rid)) - np.rint(shared) * len(rid)
        first = np.argpartition(order, min(k, len(rid)) - 1, axis=1)[:, :k]
        ii, jj = np.repeat(np.arange(len(lid)), first.shape[1]), first.ravel()
        counts = np.rint(shared[ii, jj]).astype(np.int64)
        some = counts > 0
        return pd.DataFrame({"a": lid[ii][some], "b": rid[jj][some], "s": counts[some]})

    candidates = (side(left, left_id, "bl", bl, "br", br).groupBy("bl", "br")
                  .cogroup(side(right, right_id, "br", br, "bl", bl).groupBy("bl", "br"))
                  .applyInPandas(best, "a long, b long, s long"))
    ranked = top_k_per_group(candidates, ["a"], [F.col("s").desc(), F.col("b").asc()], k)
    return ranked.select(F.col("a").alias(left_id), F.col("rank").cast("int"),
                         F.col("b").alias(right_id), F.col("s").alias("shared"))


def _ranges(starts: np.ndarray, which: np.ndarray) -> np.ndarray:
    """Places of all rows of the entities ``which``, if those of entity i are starts[i] to starts[i + 1]."""
    counts = starts[which + 1] - starts[which]
    return np.arange(counts.sum()) + np.repeat(starts[which] - np.cumsum(counts) + counts, counts)


def _by_weight(side: pd.DataFrame) -> tuple[pd.DataFrame, np.ndarray, np.ndarray]:
    """Rows (e, k, w) by entity and the heaviest key first, with the ``place`` of a key, the ids, and where each entity starts.

    ``rest`` is the length of what an entity's vector holds from a key on.
    """
    side = side[["e", "k", "w"]].assign(size=side["w"].abs()).sort_values(["e", "size", "k"], ascending=[True, False, True])
    ids, starts, of = np.unique(side["e"].to_numpy(np.int64), return_index=True, return_inverse=True)
    squares = np.cumsum(side["w"].to_numpy()[::-1] ** 2)[::-1]
    starts = np.append(starts, len(side))
    later = np.append(squares, 0.0)[starts[of + 1]]
    return side.drop(columns="size").assign(of=of, place=np.arange(len(side)) - starts[of],
                                            rest=np.sqrt(np.maximum(squares - later, 0.0))), ids, starts


def _key_parts(left: np.ndarray, right: np.ndarray, part_rows: int) -> list[tuple[int, int]]:
    """Cut the sorted keys ``left`` into parts that meet together; ``right`` holds the other side's rows of every key.

    Entities of a part also meet those of its other keys, so keys share one only as long as that costs less than another part.
    """
    keys, starts = np.unique(left, return_index=True)
    cuts, rows, met = [0], 0, 0
    for start, n, others in zip(starts.tolist(), np.diff(np.append(starts, len(left))).tolist(), right[keys].tolist()):
        if rows and (rows * others + n * met > PART_CELLS or rows + n > part_rows):
            cuts.append(start)
            rows = met = 0
        rows, met = rows + n, met + others
    return [(at, min(at + part_rows, end)) for begin, end in zip(cuts, [*cuts[1:], len(left)])
            for at in range(begin, end, part_rows)]


def _meet_by_key(lists: BestLists, left: tuple, right: tuple, part_rows: int, gain: float) -> None:
    """Put the best of ``right`` into the ``lists`` of ``left``, both from ``_by_weight``.

    An entity first meets those that have its heaviest key, then those that have the next one, and so on. It
    stops once the rest of its vector is too short for a score that could enter its list.
    """
    (mine, ids, starts), (others, other_ids, other_starts) = left, right
    longest = others["rest"].max() * (1 + 1e-6) + 1e-6      # sums of squares lose a little
    per_key = np.bincount(others["k"], minlength=mine["k"].max() + 1)
    for place in range(int(mine["place"].max()) + 1):
        now = mine[mine["place"] == place]
        now = now[(now["rest"] + 1e-6) * longest > lists.low(now["of"].to_numpy())].sort_values(["k", "of"])
        if now.empty:
            break
        for at, end in _key_parts(now["k"].to_numpy(), per_key, part_rows):
            some = now.iloc[at:end]
            one = mine.iloc[_ranges(starts, np.sort(some["of"].to_numpy()))]
            first = one[one["place"] <= place]
            first = first.assign(w=np.where(first["place"] < place, 2.0, 1.0))
            wanted = np.zeros(len(per_key), bool)
            wanted[some["k"]] = True
            met = np.unique(others["of"].to_numpy()[wanted[others["k"]]])
            for begin in range(0, len(met), part_rows):
                other = others.iloc[_ranges(other_starts, met[begin:begin + part_rows])]
                lid, rid, scores = _score_block(one, other, gain)
                if len(first) > len(some) or some["k"].nunique() > 1:
                    # 1: they share this key and no heavier one, so they haven't met before
                    scores[_score_block(first, other.assign(w=1.0), gain)[2] != 1.0] = -np.inf
                lists.meet_scores(np.searchsorted(ids, lid), rid, scores)


def sparse_top_k(rows: DataFrame, entity: str, key: str, weight: str, k: int,
                 out_left: str = "product_id", out_right: str = "neighbor_id",
                 score_col: str = "similarity", entity_block_rows: int = 2048,
                 task_pairs: int = SPARSE_TASK_PAIRS,
                 dense_key_gain: float = DENSE_KEY_GAIN) -> DataFrame:
    """Per entity the ``k`` others with the largest positive sum of w_a * w_b over shared keys.

    Keys are not sharded, so each block pair sees whole entity vectors and
    scores are exact inside the task; it emits only per-entity top-k
    candidates, and a final window merges them across block pairs.  Blocks are
    large, so that rows and candidates are copied few times; a task scores them
    in parts of at most ``entity_block_rows`` squared doubles, and only
    entities that share a key heavy enough to matter (see ``_meet_by_key``).
    """
    per_key = rows.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    stats = per_key.agg(F.sum(F.col("n").cast("double") * F.col("n")).alias("work")).first()
    work = float(stats["work"] or 0.0)
    n_entities = rows.select(entity).distinct().count()
    parts = max(1, math.ceil(n_entities / entity_block_rows), math.ceil(math.sqrt(work / task_pairs)))
    part_rows = max(1, math.ceil(n_entities / parts))
    blocks = max(math.ceil(n_entities / SENT_BLOCK_ROWS), min(parts, math.ceil(2 * math.sqrt(_parallelism(rows)))))
    routed = _block_pairs(rows, entity, key, weight, blocks)

    def best(pdf: pd.DataFrame) -> pd.DataFrame:
        i, j = int(pdf["bi"].iloc[0]), int(pdf["bj"].iloc[0])
        pdf = pdf.assign(k=pd.factorize(pdf["k"], use_na_sentinel=False)[0])
        sides = [_by_weight(pdf.loc[pdf["blk"] == b]) for b in ([i] if i == j else [i, j])]
        lists = [BestLists(ids, k, 0.0, True) for _, ids, _ in sides]
        for own, side, other in zip(lists, sides, sides[::-1]):
            if len(side[1]) and len(other[1]):
                _meet_by_key(own, side, other, part_rows, dense_key_gain)
        found = [b.to_pandas() for side in lists for b in side.batches()]
        return pd.concat(found)[["a", "b", "s"]] if found else pd.DataFrame({"a": [], "b": [], "s": []})

    # a block pair is long work on little data, so pairs get tasks of their own, of which few hold two
    candidates = (routed.repartition(2 * blocks * (blocks + 1), "bi", "bj").groupBy("bi", "bj")
                  .applyInPandas(best, "a long, b long, s double"))
    ranked = top_k_per_group(candidates, ["a"], [score_key("s").desc(), F.col("b").asc()], k)
    return ranked.select(F.col("a").alias(out_left), F.col("rank").cast("int"),
                         F.col("b").alias(out_right), F.col("s").alias(score_col))
