"""Shelf measurements against SQL, and vectors of new raters against a plain solver."""

from __future__ import annotations

import numpy as np

from shelfrank.operators.factors import fold_in_users


def test_fold_in_solves_the_regularised_problem(spark):
    """Made-up vectors and ratings; products 8 and 9 have no usable vector, user 2 has one already."""
    rng = np.random.default_rng(3)
    vectors = {p: rng.normal(size=8) for p in range(4)}
    items = spark.createDataFrame([(p, v.tolist()) for p, v in vectors.items()] + [(8, [float("inf")] * 8), (9, None)],
                                  "product_id long, features array<double>")
    users = spark.createDataFrame([(2, [1.0] * 8), (1, None)], "user_id long, features array<double>")
    ratings = spark.createDataFrame([(1, 0, 5.0, 10), (1, 0, 2.0, 5), (1, 1, 1.0, 7), (1, 1, 1.0, 7), (1, 9, 4.0, 8), (1, 8, 4.0, 8),
                                     (2, 0, 3.0, 1), (3, 9, 3.0, 1)],
                                    "user_id long, product_id long, score double, epoch_seconds long")
    got = {r.user_id: r.features for r in fold_in_users(ratings, users, items, 0.5).collect()}
    y, s = np.array([vectors[0], vectors[1]]), np.array([5.0, 1.0])
    assert list(got) == [1] and np.allclose(got[1], np.linalg.solve(y.T @ y + 0.5 * 2 * np.eye(8), y.T @ s))
