"""Log parsing, rating-table views and the real-time chain against reference SQL."""

from __future__ import annotations

import pytest

from shelfrank.operators import ratings as rt

SCHEMA = "user_id long, product_id long, score double, epoch_seconds long"


def test_upsert_rules(spark):
    stored = spark.createDataFrame([(1, 1, 3.0, 100), (1, 1, 3.0, 100), (1, 2, 4.0, 200),
                                    (2, 1, 1.0, 50)], SCHEMA)
    events = spark.createDataFrame([(1, 2, 5.0, 150), (2, 1, 2.0, 60), (3, 3, 4.0, 70),
                                    (2, 1, 5.0, 60)], SCHEMA)
    once = rt.upsert_ratings(stored, events)
    got = sorted(tuple(r) for r in once.collect())
    assert got == [(1, 1, 3.0, 100), (1, 1, 3.0, 100), (1, 2, 4.0, 200), (2, 1, 5.0, 60),
                   (3, 3, 4.0, 70)]
    twice = sorted(tuple(r) for r in rt.upsert_ratings(once, events).collect())
    assert twice == got
