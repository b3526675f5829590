"""Per-user and per-pair views of the rating table, and rating upserts.

The stored table is dirty: nothing enforces one row per (user, product).
Where a single current rating per pair is needed, the row with the largest
``epoch_seconds`` wins and, at equal times, the higher score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ranking import top_k_per_group
from ..functions.timefmt import epoch_to_timestamp

RATING_COLUMNS = ["user_id", "product_id", "score", "epoch_seconds"]
HISTORY_LENGTH = 21


def with_timestamp(ratings: DataFrame) -> DataFrame:
    """Bind the stored columns to the declared schema with a real ``ts`` column."""
    return ratings.select(
        F.col("user_id").cast("bigint"), F.col("product_id").cast("bigint"),
        F.col("score").cast("double"), epoch_to_timestamp("epoch_seconds").alias("ts"))


def latest_rating_per_pair(ratings: DataFrame) -> DataFrame:
    """One row per (user, product): latest time, then highest score."""
    best = F.max(F.struct("epoch_seconds", "score")).alias("_best")
    return (ratings.groupBy("user_id", "product_id").agg(best)
                   .select("user_id", "product_id", "_best.score", "_best.epoch_seconds"))


def upsert_ratings(ratings: DataFrame, events: DataFrame) -> DataFrame:
    """Apply rating events: one winning row per touched pair, the rest unchanged.

    A touched pair keeps the row with the largest time (then score) among its
    stored rows and its events, so an event older than the stored rating
    changes nothing and re-applying the same events is a no-op.  Only touched
    pairs are aggregated; untouched rows pass through with their duplicates.
    """
    events = events.select(*RATING_COLUMNS)
    touched = events.select("user_id", "product_id").distinct()
    untouched = ratings.select(*RATING_COLUMNS).join(
        touched, ["user_id", "product_id"], "left_anti")
    contenders = ratings.select(*RATING_COLUMNS).join(
        touched, ["user_id", "product_id"], "left_semi").unionByName(events)
    return untouched.unionByName(latest_rating_per_pair(contenders))


def rating_history(ratings: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """Each user's ratings oldest first, with their 1-based position."""
    if users is not None:
        ratings = ratings.join(users.select("user_id").distinct(), "user_id", "left_semi")
    ranked = top_k_per_group(
        ratings, ["user_id"],
        [F.col("epoch_seconds").asc(), F.col("product_id").asc(), F.col("score").asc()],
        None, "position")
    return ranked.select("user_id", F.col("position").cast("int"),
                         "product_id", "score", "epoch_seconds")


def recent_ratings(ratings: DataFrame, n: int = HISTORY_LENGTH) -> DataFrame:
    """Each user's ``n`` newest rows: time descending, product ascending, score descending."""
    ranked = top_k_per_group(
        ratings, ["user_id"],
        [F.col("epoch_seconds").desc(), F.col("product_id").asc(), F.col("score").desc()],
        n, "position")
    return ranked.select("user_id", F.col("position").cast("int"),
                         "product_id", "score", "epoch_seconds")


def rated_products_per_user(ratings: DataFrame) -> DataFrame:
    """The sorted set of products each user rated.

    Pairs are made distinct first (a partial aggregate), so repeats never
    reach the per-user list.
    """
    pairs = ratings.select("user_id", "product_id").distinct()
    return (pairs.groupBy("user_id")
                 .agg(F.array_sort(F.collect_list("product_id")).alias("products"))
                 .select("user_id", "products", F.size("products").cast("int").alias("n_products")))


def split_ratings(ratings: DataFrame, test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Mark every row 'train' or 'test' by a seeded hash of its (user, product) pair.

    The side depends only on the pair and the seed, so it is the same on any
    run and partitioning, and all rows of one pair land together.
    """
    bucket = F.pmod(F.xxhash64(F.col("user_id"), F.col("product_id"), F.lit(seed)),
                    F.lit(1_000_000_007)) / F.lit(1_000_000_007.0)
    return ratings.select(*RATING_COLUMNS, F.when(bucket < test_fraction, "test")
                          .otherwise("train").alias("side"))
