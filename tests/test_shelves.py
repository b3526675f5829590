"""Shelves and product pages against reference SQL and the worked examples."""

from __future__ import annotations

import pytest

from shelfrank.operators import shelves
from shelfrank.plans import shelves as plans

EXAMPLE = [(1, 10, 5.0, 1640995199), (1, 20, 3.0, 1640995200), (2, 10, 4.0, 1641081600),
           (2, 20, 2.0, 1641168000), (2, 30, 5.0, 1643673600), (3, 10, 1.0, 1643760000),
           (4, 40, 4.0, 1643846400)]
SCHEMA = "user_id long, product_id long, score double, epoch_seconds long"


def test_displayed_mean_rounds_half_up(spark):
    scores = [(1, 1, 3.0, 1)] * 27 + [(1, 1, 2.0, 1)] * 13  # sums to 107 over 40 rows
    got = shelves.displayed_mean(spark.createDataFrame(scores, SCHEMA)).first().avg_score
    assert got == 2.68


@pytest.mark.parametrize("query, sql", [
    (plans.run_most_rated_shelf, plans.MOST_RATED_SHELF_SQL),
    (plans.run_trending_shelf, plans.TRENDING_SHELF_SQL),
    (plans.run_itemcf_shelf, plans.ITEMCF_SHELF_SQL),
    (plans.run_similar_shelf, plans.SIMILAR_SHELF_SQL),
    (plans.run_content_shelf, plans.CONTENT_SHELF_SQL),
    (plans.run_offline_shelf, plans.OFFLINE_SHELF_SQL),
    (plans.run_homepage_shelves, plans.HOMEPAGE_SHELVES_SQL),
    (plans.run_product_page, plans.PRODUCT_PAGE_SQL),
])
def test_against_sql(spark, sf01, compare, duckdb_sql, query, sql):
    compare(query(spark, sf01), duckdb_sql(sf01, sql))


def test_shelves_do_not_broadcast_the_catalogue(spark):
    """Made-up catalogue, small enough that Spark would broadcast it."""
    products = spark.createDataFrame([(i, f"p{i}", f"img/{i}") for i in range(30)],
                                     "product_id long, name string, image_url string")
    lists = spark.createDataFrame([(1, 1, 2, 0.5)], "product_id long, rank int, neighbor_id long, similarity double")
    recs = spark.createDataFrame([(1, 1, 2, 0.5)], "user_id long, rank int, product_id long, score double")
    for shelf in (shelves.neighbor_shelf(lists, products), shelves.user_shelf(recs, products)):
        plan = shelf._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
        assert shelf.count() == 1
