"""Serving jobs: shelves with catalogue details and product pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import shelves
from ..operators.content import content_similarity, tag_tfidf
from ..operators.factors import factor_similarity, recommend_for_users
from ..operators.itemcf import itemcf_neighbors
from ..operators.statistics import monthly_popular_products, top_products
from ..sources.tables import read_table
from .content import CONTENT_SIMILARITY_SQL
from .factors import FACTOR_SIMILARITY_SQL, RECOMMEND_FOR_USERS_SQL
from .itemcf import ITEMCF_NEIGHBORS_SQL
from .statistics import MONTHLY_POPULAR_PRODUCTS_SQL, POPULAR_PRODUCTS_SQL


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def run_most_rated_shelf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Global top eight most-rated products with details."""
    return shelves.most_rated_shelf(top_products(_t(spark, tables_dir, "ratings"), shelves.SHELF_LENGTH),
                                    _t(spark, tables_dir, "products"))


def run_trending_shelf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trending shelf: first eight monthly rows, latest month first."""
    return shelves.trending_shelf(monthly_popular_products(_t(spark, tables_dir, "ratings")),
                                  _t(spark, tables_dir, "products"))


def run_itemcf_shelf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight best co-rated neighbors per product with details."""
    return shelves.neighbor_shelf(itemcf_neighbors(_t(spark, tables_dir, "ratings")),
                                  _t(spark, tables_dir, "products"))


def run_similar_shelf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight most factor-similar products per product with details."""
    return shelves.neighbor_shelf(factor_similarity(_t(spark, tables_dir, "product_factors"), k=shelves.SHELF_LENGTH),
                                  _t(spark, tables_dir, "products"))


def run_content_shelf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight most content-similar products per product with details."""
    products = _t(spark, tables_dir, "products")
    return shelves.neighbor_shelf(content_similarity(tag_tfidf(products)), products)


def run_offline_shelf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's eight best factor-model recommendations with details."""
    recs = recommend_for_users(_t(spark, tables_dir, "user_factors"),
                               _t(spark, tables_dir, "product_factors"), k=shelves.SHELF_LENGTH)
    return shelves.user_shelf(recs, _t(spark, tables_dir, "products"))


def run_homepage_shelves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most-rated, trending and every user's offline shelf in one table."""
    return shelves.homepage_shelves(run_most_rated_shelf(spark, tables_dir),
                                    run_trending_shelf(spark, tables_dir),
                                    run_offline_shelf(spark, tables_dir))


def run_product_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product: displayed mean and the similar, item-CF and content shelves."""
    return shelves.product_page(_t(spark, tables_dir, "products"), _t(spark, tables_dir, "ratings"),
                                run_similar_shelf(spark, tables_dir),
                                run_itemcf_shelf(spark, tables_dir),
                                run_content_shelf(spark, tables_dir))


# Reference SQL (DuckDB dialect) over the tables registered as views by name.
MOST_RATED_SHELF_SQL = f"""
SELECT pp.rank, pp.product_id, pp.rating_count, p.name, p.image_url, p.categories, p.tags
FROM ({POPULAR_PRODUCTS_SQL}) pp JOIN products p USING (product_id) WHERE pp.rank <= 8
"""

TRENDING_SHELF_SQL = f"""
WITH head AS (SELECT *, row_number() OVER (ORDER BY yearmonth DESC, rating_count DESC,
                                                    product_id) AS rank
              FROM ({MONTHLY_POPULAR_PRODUCTS_SQL})
              ORDER BY yearmonth DESC, rating_count DESC, product_id LIMIT 8),
     first AS (SELECT * FROM head QUALIFY row_number() OVER (PARTITION BY product_id
                                                            ORDER BY rank) = 1)
SELECT CAST(f.rank AS INT) AS rank, f.product_id, f.yearmonth, f.rating_count, p.name, p.image_url
FROM first f JOIN products p USING (product_id)
"""

_NEIGHBOR_SHELF = """
SELECT n.product_id, n.rank, n.neighbor_id, n.similarity, p.name, p.image_url
FROM ({0}) n JOIN products p ON p.product_id = n.neighbor_id WHERE n.rank <= 8
"""

ITEMCF_SHELF_SQL = _NEIGHBOR_SHELF.format(ITEMCF_NEIGHBORS_SQL)
SIMILAR_SHELF_SQL = _NEIGHBOR_SHELF.format(FACTOR_SIMILARITY_SQL)
CONTENT_SHELF_SQL = _NEIGHBOR_SHELF.format(CONTENT_SIMILARITY_SQL)

OFFLINE_SHELF_SQL = f"""
SELECT r.user_id, r.rank, r.product_id, r.score, p.name, p.image_url
FROM ({RECOMMEND_FOR_USERS_SQL}) r JOIN products p USING (product_id) WHERE r.rank <= 8
"""

HOMEPAGE_SHELVES_SQL = f"""
SELECT 'most_rated' AS shelf, CAST(NULL AS BIGINT) AS user_id, rank, product_id, name, image_url
FROM ({MOST_RATED_SHELF_SQL})
UNION ALL
SELECT 'trending', NULL, rank, product_id, name, image_url FROM ({TRENDING_SHELF_SQL})
UNION ALL
SELECT 'offline', user_id, rank, product_id, name, image_url FROM ({OFFLINE_SHELF_SQL})
"""

DISPLAYED_MEAN_SQL = """
SELECT product_id, floor(sum(score) * 100 / count(*) + 0.5) / 100 AS avg_score
FROM ratings GROUP BY product_id
"""

PRODUCT_PAGE_SQL = f"""
WITH s AS ({SIMILAR_SHELF_SQL}), i AS ({ITEMCF_SHELF_SQL}), c AS ({CONTENT_SHELF_SQL})
SELECT p.product_id, p.name, m.avg_score,
       coalesce((SELECT list(neighbor_id ORDER BY rank) FROM s WHERE s.product_id = p.product_id),
                []) AS similar,
       coalesce((SELECT list(neighbor_id ORDER BY rank) FROM i WHERE i.product_id = p.product_id),
                []) AS itemcf,
       coalesce((SELECT list(neighbor_id ORDER BY rank) FROM c WHERE c.product_id = p.product_id),
                []) AS content
FROM products p LEFT JOIN ({DISPLAYED_MEAN_SQL}) m USING (product_id)
"""
