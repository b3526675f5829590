"""Account table jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timefmt import epoch_to_timestamp
from ..operators.accounts import activity_segments, deleted_accounts, mark_leftovers
from ..operators.users import merge_users
from ..session import work_path
from ..sources.tables import publish_table, read_table


def run_merge_users(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Apply account change requests and publish the merged user table."""
    merged = merge_users(read_table(spark, tables_dir, "shop_users"),
                         read_table(spark, tables_dir, "account_changes"))
    return spark.read.parquet(publish_table(merged, out_root or work_path(spark, "serving"),
                                            "shop_users_merged"))


def run_user_activity_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity, idle months and suitable shelf of every account."""
    return activity_segments(read_table(spark, tables_dir, "shop_users"), read_table(spark, tables_dir, "ratings"))


def run_erase_deleted_users(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Publish ratings, interests and user factors without what deleted accounts left behind.

    Rows younger than the deletion stay, since the id may belong to somebody
    new.  Returns how many rows of each deleted id went from each table.
    """
    out_root = out_root or work_path(spark, "serving")
    deleted = deleted_accounts(read_table(spark, tables_dir, "account_changes"))
    removed = []
    for name, at, count in (("ratings", epoch_to_timestamp("epoch_seconds"), "ratings_removed"),
                            ("user_interests", F.col("chosen_at"), "interests_removed"),
                            ("user_factors", None, "vectors_removed")):
        marked = mark_leftovers(read_table(spark, tables_dir, name), deleted, at)
        publish_table(marked.filter(~F.col("leftover")).drop("leftover"), out_root, f"{name}_erased")
        removed.append(marked.filter("leftover").groupBy("user_id").agg(F.count(F.lit(1)).alias(count)))
    return reduce(lambda a, b: a.join(b, "user_id", "left"), removed, deleted).fillna(0)


# Reference SQL (DuckDB dialect) over the tables registered as views by name.
USER_ACTIVITY_SEGMENTS_SQL = """
WITH r AS (SELECT user_id, product_id, make_timestamp(CAST(epoch_seconds AS BIGINT) * 1000000) AS t FROM ratings),
     per_user AS (SELECT user_id, count(DISTINCT product_id) AS n, max(t) AS last FROM r GROUP BY user_id)
SELECT u.user_id, coalesce(n, 0) AS products_rated,
       CASE WHEN n IS NULL THEN 'none' WHEN n <= 20 THEN 'partial' ELSE 'full' END AS activity,
       CAST(date_diff('month', last, (SELECT max(t) FROM r)) AS INT) AS months_idle,
       CASE WHEN n IS NULL THEN 'cold_start' ELSE 'personalised' END AS shelf
FROM shop_users u LEFT JOIN per_user USING (user_id)
"""

ERASE_DELETED_USERS_SQL = """
WITH gone AS (SELECT user_id, max(changed_at) AS deleted_at FROM account_changes
              WHERE op = 'delete' AND user_id IS NOT NULL GROUP BY user_id)
SELECT user_id, CAST(deleted_at AS TIMESTAMP) AS deleted_at,
       (SELECT count(*) FROM ratings r WHERE r.user_id = g.user_id AND r.epoch_seconds <= epoch(g.deleted_at)) AS ratings_removed,
       (SELECT count(*) FROM user_interests i WHERE i.user_id = g.user_id AND i.chosen_at <= g.deleted_at) AS interests_removed,
       (SELECT count(*) FROM user_factors f WHERE f.user_id = g.user_id) AS vectors_removed
FROM gone g
"""
