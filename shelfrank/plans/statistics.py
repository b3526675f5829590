"""Rating statistics jobs over the stored rating table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import statistics as stats
from ..session import shared_dir, work_path
from ..sources.tables import publish_table, read_published, read_table


def _ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ratings")


def run_popular_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating rows per product, ranked by count."""
    return stats.popular_products(_ratings(spark, tables_dir))


def run_monthly_popular_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating rows per product and UTC month."""
    return stats.monthly_popular_products(_ratings(spark, tables_dir))


def run_average_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean score per product, best first."""
    return stats.average_scores(_ratings(spark, tables_dir))


def run_ratings_with_item_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rating row with its product's row count."""
    return stats.ratings_with_item_counts(_ratings(spark, tables_dir))


def run_approx_distinct_raters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raters per product and month, sketched for large groups."""
    return stats.approx_distinct_raters(_ratings(spark, tables_dir))


def run_catalog_rating_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly share of rating rows and rated products missing from the catalogue."""
    return stats.catalog_rating_coverage(_ratings(spark, tables_dir),
                                         read_table(spark, tables_dir, "products"))


def run_rating_statistics_job(spark: SparkSession, tables_dir: str,
                              out_root: str | None = None) -> DataFrame:
    """Publish the most-rated, monthly most-rated and average-score tables.

    Returns count and mean per rated product.  The rating table is read once,
    for monthly sums that yield all tables; each publish replaces its table as a whole.
    """
    out_root = out_root or work_path(spark, "serving")
    shared_dir(spark)
    monthly = stats.monthly_sums(_ratings(spark, tables_dir)).checkpoint()
    summary = stats.product_rating_summary(monthly)
    publish_table(stats.rank_by_count(summary), out_root, "rate_more_products")
    publish_table(monthly.select("product_id", "yearmonth", "rating_count"), out_root, "rate_more_recently_products")
    publish_table(stats.rank_by_mean(summary), out_root, "average_products")
    return summary


def run_publish_table_overwrite(spark: SparkSession, tables_dir: str,
                                out_root: str | None = None) -> DataFrame:
    """Publish the popularity ranking to its serving table and read it back."""
    out_root = out_root or work_path(spark, "serving")
    publish_table(stats.popular_products(_ratings(spark, tables_dir)), out_root,
                  "rate_more_products_published")
    return read_published(spark, out_root, "rate_more_products_published")


# Reference SQL (DuckDB dialect) over the tables registered as views by name.
POPULAR_PRODUCTS_SQL = """
SELECT product_id, count(*) AS rating_count,
       CAST(row_number() OVER (ORDER BY count(*) DESC, product_id) AS INT) AS rank
FROM ratings GROUP BY product_id
"""

MONTHLY_POPULAR_PRODUCTS_SQL = """
SELECT product_id,
       CAST(year(make_timestamp(epoch_seconds * 1000000)) * 100
            + month(make_timestamp(epoch_seconds * 1000000)) AS INT) AS yearmonth,
       count(*) AS rating_count
FROM ratings GROUP BY 1, 2
"""

AVERAGE_SCORES_SQL = """
SELECT product_id, avg(score) AS avg_score,
       CAST(row_number() OVER (ORDER BY round(avg(score), 9) DESC, product_id) AS INT) AS rank
FROM ratings GROUP BY product_id
"""

RATINGS_WITH_ITEM_COUNTS_SQL = """
SELECT r.user_id, r.product_id, r.score, r.epoch_seconds, c.n AS product_count
FROM ratings r JOIN (SELECT product_id, count(*) AS n FROM ratings GROUP BY 1) c USING (product_id)
"""

DISTINCT_RATERS_SQL = """
SELECT product_id,
       CAST(year(make_timestamp(epoch_seconds * 1000000)) * 100
            + month(make_timestamp(epoch_seconds * 1000000)) AS INT) AS yearmonth,
       count(DISTINCT user_id) AS raters_estimate
FROM ratings GROUP BY 1, 2
"""

RATING_SUMMARY_SQL = """
SELECT product_id, count(*) AS rating_count, avg(score) AS avg_score
FROM ratings GROUP BY product_id
"""

CATALOG_RATING_COVERAGE_SQL = """
WITH pm AS (SELECT product_id,
                   CAST(year(make_timestamp(epoch_seconds * 1000000)) * 100
                        + month(make_timestamp(epoch_seconds * 1000000)) AS INT) AS yearmonth,
                   count(*) AS n
            FROM ratings GROUP BY 1, 2),
     f AS (SELECT pm.*, product_id NOT IN (SELECT product_id FROM products) AS missing FROM pm),
     m AS (SELECT yearmonth, sum(n) AS rating_rows,
                  sum(CASE WHEN missing THEN n ELSE 0 END) AS missing_rows,
                  count(*) AS rated_products, count(*) FILTER (WHERE missing) AS missing_products
           FROM f GROUP BY yearmonth)
SELECT yearmonth, CAST(rating_rows AS BIGINT) AS rating_rows,
       CAST(missing_rows AS BIGINT) AS missing_rows, rated_products, missing_products,
       missing_rows / rating_rows AS missing_row_share,
       missing_products / rated_products AS missing_product_share
FROM m
"""
