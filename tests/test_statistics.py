"""Rating statistics against reference SQL and the worked example."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from shelfrank.plans import statistics as plans

EXAMPLE = [(1, 10, 5.0, 1640995199), (1, 20, 3.0, 1640995200), (2, 10, 4.0, 1641081600),
           (2, 20, 2.0, 1641168000), (2, 30, 5.0, 1643673600), (3, 10, 1.0, 1643760000),
           (4, 40, 4.0, 1643846400)]
SCHEMA = "user_id long, product_id long, score double, epoch_seconds long"


@pytest.fixture
def example(spark):
    return spark.createDataFrame(EXAMPLE, SCHEMA)


@pytest.mark.parametrize("query, sql", [
    (plans.run_popular_products, plans.POPULAR_PRODUCTS_SQL),
    (plans.run_monthly_popular_products, plans.MONTHLY_POPULAR_PRODUCTS_SQL),
    (plans.run_average_scores, plans.AVERAGE_SCORES_SQL),
    (plans.run_ratings_with_item_counts, plans.RATINGS_WITH_ITEM_COUNTS_SQL),
    (plans.run_rating_statistics_job, plans.RATING_SUMMARY_SQL),
    (plans.run_catalog_rating_coverage, plans.CATALOG_RATING_COVERAGE_SQL),
])
def test_against_sql(spark, sf01, compare, duckdb_sql, query, sql):
    compare(query(spark, sf01), duckdb_sql(sf01, sql))


def test_distinct_raters_within_bounds(spark, sf01, duckdb_sql):
    got = plans.run_approx_distinct_raters(spark, sf01).toPandas()
    exact = duckdb_sql(sf01, plans.DISTINCT_RATERS_SQL)
    merged = got.merge(exact, on=["product_id", "yearmonth"], suffixes=("", "_exact"), how="outer")
    assert len(merged) == len(got) == len(exact)
    small = merged[merged["raters_estimate_exact"] <= 100]
    assert (small["raters_estimate"] == small["raters_estimate_exact"]).all()
    rel = (merged["raters_estimate"] - merged["raters_estimate_exact"]).abs() / merged["raters_estimate_exact"]
    assert rel.max() <= 0.15 and (rel <= 0.05).mean() >= 0.95


def test_publish_replaces_whole_table(spark, sf001, compare, duckdb_sql, tmp_path):
    root = str(tmp_path / "serving")
    first = plans.run_publish_table_overwrite(spark, sf001, out_root=root)
    second = plans.run_publish_table_overwrite(spark, sf001, out_root=root)
    assert second.count() == first.count()
    compare(second, duckdb_sql(sf001, plans.POPULAR_PRODUCTS_SQL))
    assert second.filter(F.col("rank") == 1).count() == 1


def test_catalog_coverage_odd_tables(spark, compare, duckdb_sql):
    import os

    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    compare(plans.run_catalog_rating_coverage(spark, odd),
            duckdb_sql(odd, plans.CATALOG_RATING_COVERAGE_SQL))
