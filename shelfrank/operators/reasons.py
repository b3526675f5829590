"""Reasons for recommendations: the liked product that each one resembles most."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ranking import score_key
from ..functions.vectors import dot, norm
from .factors import FACTOR_DIMS, SIMILARITY_THRESHOLD, usable_vectors
from .ratings import latest_rating_per_pair

LIKED_ABOVE = 3     # stars


def liked_products(ratings: DataFrame, products: DataFrame, liked_above: float = LIKED_ABOVE) -> DataFrame:
    """(user_id, product_id) of catalogue products to which the user's current rating gives more than ``liked_above``."""
    return (latest_rating_per_pair(ratings).filter(F.col("score") > liked_above)
            .join(products.select("product_id"), "product_id", "left_semi").select("user_id", "product_id"))


def explain_shelf(shelf: DataFrame, liked: DataFrame, product_factors: DataFrame, products: DataFrame,
                  threshold: float = SIMILARITY_THRESHOLD, dims: int = FACTOR_DIMS) -> DataFrame:
    """Name for every row (user_id, rank, product_id) of ``shelf`` the user's liked product most similar to it.

    Only pairs of one user's own shelf and liked products are compared, and each task keeps
    one reason per shelf row.  Rows without a liked product of cosine above ``threshold`` keep
    nulls.  Equal similarities go to the smaller id; a product is never its own reason.
    """
    unit = usable_vectors(product_factors, "product_id", dims, nonzero=True).select(
        "product_id", F.transform("features", lambda x: x / norm("features")).alias("v"))
    mine = liked.join(unit, "product_id").select("user_id", F.col("product_id").alias("liked_id"), F.col("v").alias("w"))
    pairs = (shelf.select("user_id", "rank", "product_id").join(unit, "product_id", "left").join(mine, "user_id", "left")
             .withColumn("similarity", dot("v", "w")))
    fits = ((F.col("similarity") > threshold) & ~F.isnan("similarity") & (F.col("liked_id") != F.col("product_id")))
    best = F.min(F.when(fits, F.struct((-score_key("similarity")).alias("order"), "liked_id", "similarity")))
    found = pairs.groupBy("user_id", "rank", "product_id").agg(best.alias("best")).select(
        "user_id", "rank", "product_id", "best.liked_id", "best.similarity")
    names = products.select(F.col("product_id").alias("liked_id"), F.col("name").alias("liked_name"))
    return found.join(names, "liked_id", "left").select(
        "user_id", "rank", "product_id", "liked_id", "liked_name", "similarity")
