"""Serving tables: the shop's product shelves and product-page data.

Each builder produces the answer for every key in one job instead of one
request at a time.  Shelves are cut to their length first and joined to the
catalogue afterwards, so a product missing from the catalogue shortens a
shelf (ranks are kept) rather than pulling in a replacement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .ratings import latest_rating_per_pair

SHELF_LENGTH = 8


def _details(products: DataFrame, *cols: str) -> DataFrame:
    return products.select("product_id", *cols)


def most_rated_shelf(popular: DataFrame, products: DataFrame, n: int = SHELF_LENGTH) -> DataFrame:
    """Global top ``n`` products by rating count, with catalogue details."""
    top = popular.filter(F.col("rank") <= n).select("rank", "product_id", "rating_count")
    return top.join(_details(products, "name", "image_url", "categories", "tags"), "product_id") \
              .select("rank", "product_id", "rating_count", "name", "image_url", "categories", "tags")


def trending_shelf(monthly: DataFrame, products: DataFrame, n: int = SHELF_LENGTH) -> DataFrame:
    """First ``n`` monthly-count rows (latest month, then count), one entry per product.

    The global cut is a distributed take-ordered (each task keeps ``n``
    rows); only those ``n`` rows are numbered, so the window is bounded.
    """
    order = [F.col("yearmonth").desc(), F.col("rating_count").desc(), F.col("product_id").asc()]
    head = monthly.orderBy(*order).limit(n)
    numbered = head.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    first = (numbered.groupBy("product_id")
                     .agg(F.min(F.struct("rank", "yearmonth", "rating_count")).alias("_f"))
                     .select("product_id", "_f.rank", "_f.yearmonth", "_f.rating_count"))
    return first.join(_details(products, "name", "image_url"), "product_id").select(
        F.col("rank").cast("int"), "product_id", "yearmonth", "rating_count", "name", "image_url")


def neighbor_shelf(neighbors: DataFrame, products: DataFrame, k: int = SHELF_LENGTH,
                   score_col: str = "similarity") -> DataFrame:
    """Per product its best ``k`` neighbors with the neighbor's name and image."""
    top = neighbors.filter(F.col("rank") <= k)
    details = products.select(F.col("product_id").alias("neighbor_id"), "name", "image_url")
    # merge joins here and below: a broadcast of the catalogue, even of its ids alone, grows with it and fills the driver
    return top.join(details.hint("merge"), "neighbor_id").select(
        "product_id", "rank", "neighbor_id", score_col, "name", "image_url")


def user_shelf(recs: DataFrame, products: DataFrame, k: int = SHELF_LENGTH,
               score_col: str = "score") -> DataFrame:
    """Per user their best ``k`` recommendations with product name and image."""
    top = recs.filter(F.col("rank") <= k)
    return top.join(_details(products, "name", "image_url").hint("merge"), "product_id").select(
        "user_id", "rank", "product_id", score_col, "name", "image_url")


def displayed_mean(ratings: DataFrame) -> DataFrame:
    """Mean score per product rounded half-up to 2 decimals on the exact decimal value.

    Summing as decimals keeps 107/40 at exactly 2.675, which rounds to 2.68;
    a double mean would hold 2.67499... and round down.
    """
    total = F.sum(F.col("score").cast("decimal(20,6)"))
    mean = total / F.count(F.lit(1)).cast("decimal(20,0)")
    return ratings.groupBy("product_id").agg(
        F.round(mean, 2).cast("double").alias("avg_score"))


def product_details(requests: DataFrame, products: DataFrame, ratings: DataFrame) -> DataFrame:
    """Product-page data per (user, product) request.

    ``my_score`` is null for anonymous requests (user_id null), the score of
    the pair's current rating otherwise, and 0.0 if the user never rated it.
    """
    current = latest_rating_per_pair(ratings).select(
        "user_id", "product_id", F.col("score").alias("_mine"))
    found = requests.select("user_id", "product_id").join(
        _details(products, "name", "image_url"), "product_id")
    withmean = found.join(displayed_mean(ratings), "product_id", "left")
    joined = withmean.join(current, ["user_id", "product_id"], "left")
    return joined.select(
        "user_id", "product_id", "name", "image_url", "avg_score",
        F.when(F.col("user_id").isNull(), F.lit(None).cast("double"))
         .otherwise(F.coalesce("_mine", F.lit(0.0))).alias("my_score"))


def homepage_shelves(most_rated: DataFrame, trending: DataFrame, offline: DataFrame) -> DataFrame:
    """All home-page shelves as one table keyed by (shelf, user_id, rank)."""
    cols = ["shelf", "user_id", "rank", "product_id", "name", "image_url"]
    none = F.lit(None).cast("bigint").alias("user_id")
    return (most_rated.select(F.lit("most_rated").alias("shelf"), none, "rank",
                              "product_id", "name", "image_url")
            .unionByName(trending.select(F.lit("trending").alias("shelf"), none, "rank",
                                         "product_id", "name", "image_url"))
            .unionByName(offline.select(F.lit("offline").alias("shelf"), "user_id", "rank",
                                        "product_id", "name", "image_url"))
            .select(*cols))


def ordered_ids(shelf: DataFrame, key: str = "product_id", item: str = "neighbor_id",
                out: str = "ids") -> DataFrame:
    """One row per key with its shelf's item ids in rank order (shelves are short)."""
    return shelf.groupBy(key).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", item))),
                    lambda s: s[item]).alias(out))


def product_page(products: DataFrame, ratings: DataFrame, similar: DataFrame,
                 itemcf: DataFrame, content: DataFrame) -> DataFrame:
    """Per catalogue product: mean score and the neighbor ids of three shelves."""
    page = products.select("product_id", "name").join(displayed_mean(ratings), "product_id", "left")
    empty = F.array().cast("array<bigint>")
    for name, shelf in (("similar", similar), ("itemcf", itemcf), ("content", content)):
        page = page.join(ordered_ids(shelf, out=name), "product_id", "left") \
                   .withColumn(name, F.coalesce(F.col(name), empty))
    return page.select("product_id", "name", "avg_score", "similar", "itemcf", "content")
