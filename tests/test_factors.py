"""Stored-factor scoring against reference SQL and the worked example."""

from __future__ import annotations

import pytest

from shelfrank.operators import factors

ITEMS = [(1, [1.0, 0.0]), (2, [1.0, 1.0]), (3, [0.0, 1.0]), (4, [-1.0, 0.0]), (5, [0.0, 0.0])]


def test_example_similarity_and_lists(spark):
    items = spark.createDataFrame(ITEMS, "product_id long, features array<double>")
    users = spark.createDataFrame([(7, [2.0, 1.0])], "user_id long, features array<double>")
    sims = {(r.product_id, r.neighbor_id): round(r.similarity, 6)
            for r in factors.factor_similarity(items, dims=2).collect()}
    assert sims == {(1, 2): 0.707107, (2, 1): 0.707107, (2, 3): 0.707107, (3, 2): 0.707107}
    recs = [(r.rank, r.product_id, r.score)
            for r in factors.recommend_for_users(users, items, dims=2).orderBy("rank").collect()]
    assert recs == [(1, 2, 3.0), (2, 1, 2.0), (3, 3, 1.0)]
    observed = spark.createDataFrame([(7, 1, 3.0), (7, 2, 5.0), (7, 99, 4.0)],
                                     "user_id long, product_id long, score double")
    preds = factors.predict_scores(observed, users, items, dims=2)
    row = factors.prediction_rmse(observed, preds).first()
    assert round(row.rmse, 6) == 1.581139 and (row.rows_scored, row.rows_dropped) == (2, 1)


def test_small_k_cut_and_ties(spark):
    # four identical directions: every pair ties, so ranks follow neighbor ids
    items = spark.createDataFrame([(i, [1.0, 1.0]) for i in range(1, 6)],
                                  "product_id long, features array<double>")
    got = factors.factor_similarity(items, k=2, dims=2).filter("product_id = 3").orderBy("rank")
    assert [r.neighbor_id for r in got.collect()] == [1, 2]


def test_approx_neighbors_of_small_catalogues_are_exact(spark):
    rows = [(i, [float((i * 7 + j * 3) % 5 + 1) for j in range(8)]) for i in range(12)]
    table = spark.createDataFrame(rows, "product_id long, features array<double>")
    for n in (0, 1, 2, 12):
        some = table.filter(f"product_id < {n}")
        pairs = [{(r.product_id, r.neighbor_id) for r in found.collect()}
                 for found in (factors.approx_similar_products(some), factors.factor_similarity(some))]
        assert pairs[0] == pairs[1]
