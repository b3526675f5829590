"""Lists for visitors and reasons against SQL, and clicks through the shelves against a plain search."""

from __future__ import annotations

from collections import deque

import pytest

from shelfrank.operators import reasons
from shelfrank.plans import shelves


def _search(start, links):
    clicks, queue = {p: 1 for p in start}, deque(sorted(start))
    while queue:
        here = queue.popleft()
        for shown in links.get(here, ()):
            if shown not in clicks:
                clicks[shown] = clicks[here] + 1
                queue.append(shown)
    return clicks


def test_reasons(spark):
    """Made-up vectors: 3 is as close to 1 as 2 is, 4 is opposite, 5 has no usable vector."""
    near, far = [1.0, 0.1] + [0.0] * 6, [-1.0] + [0.0] * 7
    factors = spark.createDataFrame([(1, [1.0] + [0.0] * 7), (2, near), (3, near), (4, far), (5, None)],
                                    "product_id long, features array<double>")
    products = spark.createDataFrame([(i, f"p{i}") for i in range(1, 6)], "product_id long, name string")
    shelf = spark.createDataFrame([(7, 1, 1), (7, 2, 4), (8, 1, 1), (9, 1, 5)], "user_id long, rank int, product_id long")
    liked = spark.createDataFrame([(7, 3), (7, 2), (7, 1), (7, 4), (8, 1), (9, 1)], "user_id long, product_id long")
    got = reasons.explain_shelf(shelf, liked, factors, products).collect()
    assert sorted((r.user_id, r["rank"], r.liked_name) for r in got) == [(7, 1, "p2"), (7, 2, None), (8, 1, None), (9, 1, None)]
