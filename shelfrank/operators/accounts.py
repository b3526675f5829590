"""What accounts have done, and what deleted ones leave behind."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.timefmt import utc_yearmonth
from .ratings import HISTORY_LENGTH


def _month_number(epoch: str) -> Column:
    """Months since year 0 of an epoch second's UTC month."""
    month = utc_yearmonth(epoch)
    return F.floor(month / 100) * 12 + month % 100


def activity_segments(users: DataFrame, ratings: DataFrame) -> DataFrame:
    """Every account's activity, idle months and the shelf that suits it.

    ``products_rated`` counts products, not rows.  ``activity`` is ``full`` from
    a whole recent history on, ``partial`` below it and ``none`` without
    ratings; such accounts get the cold-start shelf.  ``months_idle`` counts
    calendar months up to the newest rating of anybody, null without ratings.
    """
    pairs = ratings.groupBy("user_id", "product_id").agg(F.max(_month_number("epoch_seconds")).alias("month"))
    active = pairs.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), F.max("month").alias("month"))
    newest = F.broadcast(ratings.agg(F.max(_month_number("epoch_seconds")).alias("now")))     # one row
    n = F.coalesce("n", F.lit(0)).cast("bigint")
    return users.select("user_id").join(active, "user_id", "left").crossJoin(newest).select(
        "user_id", n.alias("products_rated"),
        F.when(n == 0, "none").when(n < HISTORY_LENGTH, "partial").otherwise("full").alias("activity"),
        (F.col("now") - F.col("month")).cast("int").alias("months_idle"),
        F.when(n == 0, "cold_start").otherwise("personalised").alias("shelf"))


def deleted_accounts(changes: DataFrame) -> DataFrame:
    """Ids with a delete request and the time of the latest one."""
    return (changes.filter("op = 'delete' and user_id is not null")
            .groupBy("user_id").agg(F.max("changed_at").alias("deleted_at")))


def mark_leftovers(rows: DataFrame, deleted: DataFrame, at: Column | None) -> DataFrame:
    """Add ``leftover``: the row belongs to a deleted id and isn't younger than its deletion.

    ``at`` is the row's time; without one all rows of a deleted id are leftovers.
    """
    old = F.col("deleted_at").isNotNull() if at is None else at <= F.col("deleted_at")
    return (rows.join(deleted, "user_id", "left").withColumn("leftover", F.coalesce(old, F.lit(False)))
            .select(*rows.columns, "leftover"))
