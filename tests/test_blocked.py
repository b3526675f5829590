"""Blocked pairwise operators against brute force, with one key holding a third of the rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyspark
import pytest

from shelfrank.operators import blocked


def _hot_rows(seed: int = 7) -> pd.DataFrame:
    """Made-up (product, user, weight) rows: user 0 holds every product, about a
    third of all rows; the other users hold a few products each, some repeated
    weights and some products with no partner."""
    rng = np.random.default_rng(seed)
    rows = [(p, 0, 1.0 + (p % 3)) for p in range(1, 61)]
    for u in range(1, 40):
        for p in rng.choice(np.arange(1, 61), size=rng.integers(1, 5), replace=False):
            rows.append((int(p), u, float(rng.integers(1, 4))))
    rows += [(100, 500, 2.0), (101, 501, 1.0)]
    return pd.DataFrame(rows, columns=["product_id", "user_id", "w"])


def _brute_pairs(pdf: pd.DataFrame) -> pd.DataFrame:
    m = pdf.merge(pdf, on="user_id", suffixes=("_a", "_b"))
    m = m[m["product_id_a"] != m["product_id_b"]]
    m = m.assign(p=m["w_a"] * m["w_b"])
    return m.groupby(["product_id_a", "product_id_b"]).agg(wsum=("p", "sum"), keys=("p", "size")) \
            .reset_index().rename(columns={"product_id_a": "a", "product_id_b": "b"})


@pytest.mark.parametrize("task_pairs", [40, 10**6])
def test_pair_sums_split_hot_key(spark, compare, task_pairs):
    pdf = _hot_rows()
    rows = spark.createDataFrame(pdf, "product_id long, user_id long, w double")
    got = blocked.sparse_pair_sums(rows, "product_id", "user_id", "w", task_pairs=task_pairs)
    compare(got.select("a", "b", "wsum", "keys"), _brute_pairs(pdf)[["a", "b", "wsum", "keys"]])


def test_hot_entity_is_spread_over_tasks(spark, monkeypatch):
    """Made-up rows: every user holds product 1, so it has half of all rows."""
    rows = [(p, u, 1.0) for u in range(400) for p in (1, 2 + u % 50)] + [(p, 400, 1.0) for p in range(1, 52)]
    table = spark.createDataFrame(rows, "product_id long, user_id long, w double")
    groups = []
    original = pyspark.sql.GroupedData.applyInPandas

    def watched(self, func, schema):
        groups.append(self._df)
        return original(self, func, schema)

    monkeypatch.setattr(pyspark.sql.GroupedData, "applyInPandas", watched)
    got = blocked.sparse_pair_sums(table, "product_id", "user_id", "w", task_pairs=400)
    largest = groups[0].groupBy("bi", "bj", "s").count().agg({"count": "max"}).first()[0]
    assert largest <= 0.2 * len(rows)
    assert {r.b: r.keys for r in got.filter("a = 1").collect()} == {p: 9 for p in range(2, 52)}


@pytest.mark.parametrize("block_rows, gain", [(8, 0), (8, 10**9), (2048, 50)])
def test_top_k_with_hot_key(spark, block_rows, gain):
    pdf = _hot_rows(11)
    rows = spark.createDataFrame(pdf, "product_id long, user_id long, w double")
    got = blocked.sparse_top_k(rows, "product_id", "user_id", "w", 5, entity_block_rows=block_rows,
                               task_pairs=40, dense_key_gain=gain).toPandas()
    pairs = _brute_pairs(pdf)
    pairs = pairs[pairs["wsum"] > 0].assign(key=lambda d: d["wsum"].round(9))
    want = (pairs.sort_values(["a", "key", "b"], ascending=[True, False, True])
                 .groupby("a").head(5))
    assert len(got) == len(want)
    got_pairs = sorted(zip(got["product_id"], got["neighbor_id"]))
    assert got_pairs == sorted(zip(want["a"], want["b"]))
    ranks = got.sort_values(["product_id", "rank"])
    assert (ranks.groupby("product_id")["rank"].apply(list)
            .map(lambda r: r == list(range(1, len(r) + 1))).all())


@pytest.mark.parametrize("block_rows", [16, 10**6])
def test_longest_first_search_skips_blocks_and_keeps_the_lists(spark, monkeypatch, block_rows):
    """Made-up vectors of very different lengths, ties included; the last users have a zero vector and few positive scores."""
    rng = np.random.default_rng(5)
    right = rng.normal(size=(400, 4)) * np.exp(rng.normal(size=(400, 1)))
    right[50:60] = right[40]
    left = np.vstack([rng.normal(size=(40, 4)), np.zeros((1, 4)), -right.sum(0, keepdims=True)])
    frame = lambda v, name: spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)], f"{name} long, features array<double>")
    sent, score = [], blocked.grouped_dense_top_k
    monkeypatch.setattr(blocked, "grouped_dense_top_k", lambda lhs, *a, **k: sent.append(lhs.count()) or score(lhs, *a, **k))
    got = blocked.longest_first_top_k(frame(left, "u"), frame(right, "p"), "u", "p", 5, block_rows=block_rows)
    scores = np.round(left @ right.T, 9)
    want = {(u, n + 1, int(p)) for u in range(len(left))
            for n, p in enumerate(np.lexsort((np.arange(len(right)), -scores[u]))[:5]) if scores[u, p] > 0}
    assert {(r.u, r["rank"], r.p) for r in got.collect()} == want
    if block_rows == 16:
        assert sum(sent) < len(left) * len(right) / block_rows / 2


def test_longest_first_search_without_rows(spark):
    none = spark.createDataFrame([], "u long, features array<double>")
    some = spark.createDataFrame([(1, [1.0])], "p long, features array<double>")
    assert blocked.longest_first_top_k(none, some, "u", "p", 5).isEmpty()
    assert blocked.longest_first_top_k(some, none, "p", "u", 5).isEmpty()


def test_vector_search_sends_each_vector_once_per_task(spark, monkeypatch):
    """Made-up vectors, more than one block of scores on each side."""
    rng = np.random.default_rng(8)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rng.normal(size=(5000, 3)))],
                                  "p long, features array<double>")
    dealt, deal = [], type(table).repartitionById
    monkeypatch.setattr(type(table), "repartitionById", lambda df, *a: dealt.append(df.count()) or deal(df, *a))
    blocked.dense_top_k(table, table, "p", "p", 3, cosine=True, exclude_self=True, out_right="q")
    assert len(dealt) == 1 and dealt[0] <= 5000 * (1 + spark.sparkContext.defaultParallelism)


@pytest.mark.parametrize("k", [3, 40])
def test_equal_vectors_keep_the_smallest_ids(spark, k):
    """Made-up vectors: 3,000 equal ones among others, far more than a list holds."""
    rng = np.random.default_rng(2)
    vectors = np.vstack([np.tile([1.0, 2.0], (3000, 1)), rng.normal(size=(500, 2))])[rng.permutation(3500)]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "p long, features array<double>")
    got = blocked.dense_top_k(table, table, "p", "p", k, 0.4, cosine=True, exclude_self=True, out_right="q").toPandas()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    for p in range(0, 3500, 97):
        scores = np.round(unit @ unit[p], 9)
        scores[p] = -1
        want = [q for q in np.lexsort((np.arange(3500), -scores))[:k] if scores[q] > 0.4]
        assert got[got["p"] == p].sort_values("rank")["q"].tolist() == want


def test_top_k_copies_rows_few_times(spark, monkeypatch):
    """However small the parts that are scored at once, rows travel in large blocks."""
    sent, apply = [], pyspark.sql.GroupedData.applyInPandas
    monkeypatch.setattr(pyspark.sql.GroupedData, "applyInPandas", lambda g, *a: sent.append(g._df.count()) or apply(g, *a))
    rows = spark.createDataFrame(_hot_rows(), "product_id long, user_id long, w double")
    blocked.sparse_top_k(rows, "product_id", "user_id", "w", 5, entity_block_rows=1)
    assert sent[0] <= rows.count() * 2 * (spark.sparkContext.defaultParallelism ** 0.5 + 1)


def test_cosine_search_skips_cells_of_other_directions(spark, monkeypatch):
    monkeypatch.setattr(blocked, "CELL_ROWS", 40)
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(1200, 4)) * rng.uniform(0.1, 9, (1200, 1))
    vectors[600:640] = vectors[:40]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, features array<double>")
    dealt = blocked._in_cells(table.selectExpr("0 as g", "id", "features as v")).toPandas()
    assert len(dealt) == 1200 and dealt["cell"].nunique() > 30
    got = blocked.dense_top_k(table, table, "id", "id", 7, 0.4, cosine=True, exclude_self=True, out_right="other")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scores = np.round(unit @ unit.T, 9)
    np.fill_diagonal(scores, -1)
    order = np.argsort(-scores, axis=1, kind="stable")[:, :7]
    want = {(i, r + 1, int(j)) for i in range(1200) for r, j in enumerate(order[i]) if scores[i, j] > 0.4}
    assert {(r.id, r.rank, r.other) for r in got.collect()} == want


def test_sparse_search_scores_only_entities_that_share_a_heavy_key(monkeypatch):
    random = np.random.default_rng(5)
    rows = pd.DataFrame({"e": np.repeat(np.arange(3000), 3), "k": 0, "w": 1.0})
    rows["k"] = np.where(np.arange(len(rows)) % 3 == 0, 0, random.integers(1, 60, len(rows)))     # all share key 0
    rows = rows.drop_duplicates(["e", "k"])
    rows["w"] = np.where(rows["k"] == 0, 0.1, random.uniform(0.5, 1.0, len(rows)))
    rows["w"] /= np.sqrt((rows["w"] ** 2).groupby(rows["e"]).transform("sum"))
    scored, score = [], blocked._score_block

    def count(left, right, gain):
        found = score(left, right, gain)
        scored.append(found[2].size)
        return found

    monkeypatch.setattr(blocked, "_score_block", count)
    monkeypatch.setattr(blocked, "PART_CELLS", 1000)
    side = blocked._by_weight(rows)
    lists = blocked.BestLists(side[1], 5, 0.0, True)
    blocked._meet_by_key(lists, side, side, 256, blocked.DENSE_KEY_GAIN)
    assert sum(scored) < 3000 * 3000 / 2

    vectors = np.zeros((3000, 60))
    vectors[rows["e"], rows["k"]] = rows["w"]
    scores = np.round(vectors @ vectors.T, 9)
    np.fill_diagonal(scores, -1)
    found = pd.concat([batch.to_pandas() for batch in lists.batches()])
    expected = np.argsort(-scores, axis=1, kind="stable")[:, :5]
    assert found["b"].to_numpy().reshape(3000, 5).tolist() == expected.tolist()
