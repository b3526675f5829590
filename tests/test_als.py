"""Model quality on planted low-rank data and the split's properties."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F
from shelfrank.operators.ratings import split_ratings


def planted(spark, users=300, items=120, rank=3, seed=7):
    rng = np.random.default_rng(seed)
    u, v = rng.normal(size=(users, rank)), rng.normal(size=(items, rank))
    full = np.clip(np.rint(3 + u @ v.T), 1, 5)
    mask = rng.random((users, items)) < 0.3
    rows = [(int(i), int(j + 1000), float(full[i, j]), int(1_600_000_000 + i * items + j))
            for i, j in zip(*np.nonzero(mask))]
    return spark.createDataFrame(rows, "user_id long, product_id long, score double, epoch_seconds long")


def test_split_is_by_pair_and_repeatable(spark, sf01):
    ratings = spark.read.parquet(f"{sf01}/ratings.parquet")
    a, b = split_ratings(ratings), split_ratings(ratings.repartition(7))
    assert a.exceptAll(b).count() == 0 and a.count() == ratings.count()
    sides = a.groupBy("user_id", "product_id").agg(F.countDistinct("side").alias("n"))
    assert sides.filter("n > 1").count() == 0
    other = split_ratings(ratings, seed=43)
    assert a.exceptAll(other).count() > 0
    share = a.select("user_id", "product_id", "side").distinct().agg(
        F.avg((F.col("side") == "test").cast("double"))).first()[0]
    assert abs(share - 0.2) < 0.02
