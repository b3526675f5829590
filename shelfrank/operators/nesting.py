"""Nested recommendation lists: one row per key holding its ordered list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def nest_recommendations(recs: DataFrame, key: str, item_col: str, score_col: str) -> DataFrame:
    """Collapse ranked rows into ``recs`` = [(product_id, score), ...] in rank order.

    Lists are bounded by the ranking that produced them (top-k), so each
    group collects at most k elements.
    """
    entry = F.struct(F.col("rank"), F.col(item_col).alias("product_id"),
                     F.col(score_col).alias("score"))
    nested = recs.groupBy(key).agg(F.array_sort(F.collect_list(entry)).alias("_ranked"))
    return nested.select(
        key,
        F.transform("_ranked", lambda e: F.struct(e["product_id"].alias("product_id"),
                                                  e["score"].alias("score"))).alias("recs"),
        F.size("_ranked").cast("int").alias("n"))


def flatten_recommendations(nested: DataFrame, key: str) -> DataFrame:
    """Inverse of ``nest_recommendations``: (key, rank, product_id, score) rows."""
    exploded = nested.select(key, F.posexplode("recs").alias("pos", "rec"))
    return exploded.select(key, (F.col("pos") + 1).cast("int").alias("rank"),
                           F.col("rec.product_id").alias("product_id"),
                           F.col("rec.score").alias("score"))
