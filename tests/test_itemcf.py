"""Item co-occurrence and neighbors against reference SQL and the worked example."""

from __future__ import annotations

import pytest

from shelfrank.operators import blocked

EXAMPLE = [(1, 10, 5.0, 1640995199), (1, 20, 3.0, 1640995200), (2, 10, 4.0, 1641081600),
           (2, 20, 2.0, 1641168000), (2, 30, 5.0, 1643673600), (3, 10, 1.0, 1643760000),
           (4, 40, 4.0, 1643846400)]
SCHEMA = "user_id long, product_id long, score double, epoch_seconds long"


def test_tasks_follow_the_number_of_pairs(spark, monkeypatch):
    """Made-up ratings: 300 users rate the same twelve products, 43,200 ordered pairs of rows."""
    rows = spark.range(300).selectExpr("id as e", "explode(sequence(1L, 12L)) as k", "1 as w").selectExpr("k as e", "e as k", "w")
    dealt, deal = [], type(rows).repartition
    monkeypatch.setattr(type(rows), "repartition", lambda df, *a: dealt.append((a, df.filter("a > b").count())) or deal(df, *a))
    got = blocked.sparse_pair_sums(rows, "e", "k", "w", task_pairs=1000)
    (tasks, *keys), twice = dealt[0]
    assert tasks >= 43 and keys == ["a", "b"] and twice == 0
    assert got.count() == 12 * 11 and got.filter("keys = 300").count() == 12 * 11
