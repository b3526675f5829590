"""Catalogue and marketplace feeds against reference SQL and edge cases."""

from __future__ import annotations

import pytest

from shelfrank.plans import feeds as plans
from shelfrank.sources import feeds


@pytest.mark.parametrize("query, sql", [
    (plans.run_load_catalog, plans.LOAD_CATALOG_SQL),
    (plans.run_catalog_quality_report, plans.CATALOG_QUALITY_REPORT_SQL),
    (plans.run_refresh_catalog, plans.REFRESH_CATALOG_SQL),
    (plans.run_parse_metadata_lines, plans.PARSE_METADATA_LINES_SQL),
    (plans.run_parse_rating_lines, plans.PARSE_RATING_LINES_SQL),
    (plans.run_build_user_dictionary, plans.BUILD_USER_DICTIONARY_SQL),
    (plans.run_build_product_dictionary, plans.BUILD_PRODUCT_DICTIONARY_SQL),
    (plans.run_encode_marketplace_ratings, plans.ENCODE_MARKETPLACE_RATINGS_SQL),
    (plans.run_encode_marketplace_products, plans.ENCODE_MARKETPLACE_PRODUCTS_SQL),
    (plans.run_import_marketplace_dump, plans.ENCODE_MARKETPLACE_RATINGS_SQL),
])
def test_against_sql(spark, sf01, compare, duckdb_sql, query, sql):
    compare(query(spark, sf01), duckdb_sql(sf01, sql))


def test_metadata_trailing_fields(spark):
    lines = spark.createDataFrame(
        [(1, "k^n^p^u^c^"), (2, "k^n^p^u^c^x^^"), (3, ' k ^"A ""Pro"" B"\t^p^u^c^x'), (4, " ^n^p^u^c^x")],
        "line_no long, line string")
    kept, rejects = feeds.parse_metadata_lines(lines)
    got = {r.line_no: (r.product_key, r.name) for r in kept.collect()}
    assert got == {2: ("k", "n"), 3: ("k", 'A "Pro" B')}
    assert {r.line_no: r.reason for r in rejects.collect()} == {1: "field_count", 4: "empty_key"}


def test_catalog_rules(spark):
    lines = spark.createDataFrame(
        [(1, " 10 ^ Mug\t^1,2^X^ img/10.jpg ^Home| kitchen||^steel|steel"), (2, "   "),
         (3, "x^a^b^c^d^e^f"), (4, "10^Newer^1^X^^^"), (5, "11^a^b")],
        "line_no long, line string")
    products, quarantine = feeds.load_catalog(lines)
    rows = [tuple(r) for r in products.collect()]
    assert rows == [(10, "Newer", None, [], [])]
    assert {r.line_no: r.reason for r in quarantine.collect()} == {
        1: "duplicate_id", 2: "blank", 3: "bad_id", 5: "field_count"}
    parsed = feeds.load_catalog(lines.filter("line_no = 1"))[0].first()
    assert parsed.categories == ["Home", "kitchen"] and parsed.tags == ["steel", "steel"]
    assert parsed.image_url == "img/10.jpg" and parsed.name == "Mug"
