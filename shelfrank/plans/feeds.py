"""Catalogue export and marketplace dump jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.encoding import build_id_dictionary, encode_products, encode_ratings
from ..session import work_path
from ..sources import feeds
from ..sources.tables import publish_table, read_table


def _out(spark: SparkSession, out_root: str | None) -> str:
    return out_root or work_path(spark, "serving")


def run_load_catalog(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Parse the catalogue export, quarantine bad lines, publish the product table."""
    out = _out(spark, out_root)
    products, quarantine = feeds.load_catalog(read_table(spark, tables_dir, "catalog_lines"))
    publish_table(quarantine, out, "catalog_quarantine")
    return spark.read.parquet(publish_table(products, out, "catalog_products"))


def run_catalog_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line counts per catalogue defect kind."""
    return feeds.catalog_quality_report(read_table(spark, tables_dir, "catalog_lines"))


def run_refresh_catalog(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Merge the parsed export into the stored product table and publish it."""
    out = _out(spark, out_root)
    parsed, quarantine = feeds.load_catalog(read_table(spark, tables_dir, "catalog_lines"))
    publish_table(quarantine, out, "catalog_quarantine")
    merged = feeds.refresh_catalog(read_table(spark, tables_dir, "products"), parsed)
    return spark.read.parquet(publish_table(merged, out, "products_refreshed"))


def run_parse_metadata_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six-field marketplace metadata rows."""
    return feeds.parse_metadata_lines(read_table(spark, tables_dir, "metadata_lines"))[0]


def run_parse_rating_lines(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Typed marketplace ratings; malformed lines are written to a reject table."""
    valid, rejects = feeds.parse_rating_lines(read_table(spark, tables_dir, "rating_lines"))
    publish_table(rejects, _out(spark, out_root), "rating_line_rejects")
    return valid


def _dump(spark: SparkSession, tables_dir: str):
    ratings, rating_rejects = feeds.parse_rating_lines(read_table(spark, tables_dir, "rating_lines"))
    metadata, metadata_rejects = feeds.parse_metadata_lines(read_table(spark, tables_dir, "metadata_lines"))
    users = build_id_dictionary(ratings, "user_key", "user_id")
    products = build_id_dictionary(ratings, "product_key", "product_id")
    return ratings, rating_rejects, metadata, metadata_rejects, users, products


def run_build_user_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense ids for the dump's user keys."""
    valid, _ = feeds.parse_rating_lines(read_table(spark, tables_dir, "rating_lines"))
    return build_id_dictionary(valid, "user_key", "user_id")


def run_build_product_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense ids for the rated product keys of the dump."""
    valid, _ = feeds.parse_rating_lines(read_table(spark, tables_dir, "rating_lines"))
    return build_id_dictionary(valid, "product_key", "product_id")


def run_encode_marketplace_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dump ratings with dictionary ids in place of keys."""
    ratings, _, _, _, users, products = _dump(spark, tables_dir)
    return encode_ratings(ratings, users, products)


def run_encode_marketplace_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dump metadata with dictionary product ids; unrated keys drop out."""
    _, _, metadata, _, _, products = _dump(spark, tables_dir)
    return encode_products(metadata, products)


def run_import_marketplace_dump(spark: SparkSession, tables_dir: str,
                                out_root: str | None = None) -> DataFrame:
    """Whole import: parse, build dictionaries, encode, publish all tables.

    The dictionaries are published first and the encodings read them back,
    so every output agrees on the ids of one run.
    """
    out = _out(spark, out_root)
    ratings, rating_rejects, metadata, metadata_rejects, users, products = _dump(spark, tables_dir)
    publish_table(rating_rejects, out, "marketplace_rating_rejects")
    publish_table(metadata_rejects, out, "marketplace_metadata_rejects")
    users = spark.read.parquet(publish_table(users, out, "marketplace_user_dictionary"))
    products = spark.read.parquet(publish_table(products, out, "marketplace_product_dictionary"))
    publish_table(encode_products(metadata, products), out, "marketplace_products")
    return spark.read.parquet(publish_table(encode_ratings(ratings, users, products), out,
                                            "marketplace_ratings"))


# Reference SQL (DuckDB dialect) over the tables registered as views by name.
_TRIM = "regexp_replace({0}, '^[ \t]+|[ \t]+$', '', 'g')"
_UNQUOTE = ("CASE WHEN len({0}) >= 2 AND starts_with({0}, '\"') AND ends_with({0}, '\"') "
            "THEN replace({0}[2:len({0}) - 1], '\"\"', '\"') ELSE {0} END")
_LIST = ("list_filter(list_transform(string_split({0}, '|'), lambda x: "
         + _TRIM.format("x") + "), lambda x: x <> '')")

CATALOG_CLASSIFIED_SQL = f"""
WITH s AS (SELECT line_no, line, string_split(line, '^') AS f FROM catalog_lines),
     t AS (SELECT *, {_TRIM.format('f[1]')} AS idt FROM s),
     r AS (SELECT *, CASE WHEN {_TRIM.format('line')} = '' THEN 'blank'
                          WHEN len(f) <> 7 THEN 'field_count'
                          WHEN NOT regexp_full_match(idt, '[+-]?[0-9]+') THEN 'bad_id' END AS bad
           FROM t)
SELECT line_no, f, CASE WHEN bad IS NULL THEN CAST(idt AS BIGINT) END AS product_id,
       coalesce(bad, CASE WHEN row_number() OVER (PARTITION BY (bad IS NULL), idt_key
                                                  ORDER BY line_no DESC) = 1
                          THEN 'ok' ELSE 'duplicate_id' END) AS reason
FROM (SELECT *, CASE WHEN bad IS NULL THEN CAST(idt AS BIGINT) END AS idt_key FROM r)
"""

CATALOG_QUALITY_REPORT_SQL = f"""
SELECT reason, count(*) AS lines FROM ({CATALOG_CLASSIFIED_SQL}) GROUP BY reason
"""

LOAD_CATALOG_SQL = f"""
WITH ok AS (SELECT * FROM ({CATALOG_CLASSIFIED_SQL}) WHERE reason = 'ok'),
     n AS (SELECT *, {_TRIM.format('f[2]')} AS nm, {_TRIM.format('f[5]')} AS img FROM ok)
SELECT product_id, {_UNQUOTE.format('nm')} AS name, nullif(img, '') AS image_url,
       {_LIST.format('f[6]')} AS categories, {_LIST.format('f[7]')} AS tags
FROM n
"""

REFRESH_CATALOG_SQL = f"""
WITH c AS ({LOAD_CATALOG_SQL})
SELECT p.product_id, p.name, p.price, p.image_url, p.categories, p.tags
FROM products p ANTI JOIN c USING (product_id)
UNION ALL
SELECT c.product_id, c.name, p.price, c.image_url,
       CASE WHEN len(c.categories) > 0 THEN array_to_string(c.categories, '|') END,
       CASE WHEN len(c.tags) > 0 THEN array_to_string(c.tags, '|') END
FROM c LEFT JOIN products p USING (product_id)
"""

PARSE_METADATA_LINES_SQL = f"""
WITH s AS (SELECT line_no, string_split(regexp_replace(line, '\\^+$', ''), '^') AS f
           FROM metadata_lines),
     t AS (SELECT line_no, {_TRIM.format('f[1]')} AS product_key, {_TRIM.format('f[2]')} AS nm,
                  {_TRIM.format('f[3]')} AS price, {_TRIM.format('f[4]')} AS image_url,
                  {_TRIM.format('f[5]')} AS categories
           FROM s WHERE len(f) = 6)
SELECT line_no, product_key, {_UNQUOTE.format('nm')} AS name, price, image_url, categories
FROM t WHERE product_key <> ''
"""

PARSE_RATING_LINES_SQL = f"""
WITH s AS (SELECT line_no, string_split(line, ',') AS f FROM rating_lines),
     t AS (SELECT line_no, {_TRIM.format('f[1]')} AS user_key, {_TRIM.format('f[2]')} AS product_key,
                  {_TRIM.format('f[3]')} AS s, {_TRIM.format('f[4]')} AS e
           FROM s WHERE len(f) = 4)
SELECT line_no, user_key, product_key, CAST(s AS DOUBLE) AS score, CAST(e AS BIGINT) AS epoch_seconds
FROM t
WHERE user_key <> '' AND product_key <> '' AND regexp_full_match(e, '[+-]?[0-9]+')
  AND regexp_full_match(s, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
  AND isfinite(CAST(s AS DOUBLE))
"""

BUILD_USER_DICTIONARY_SQL = f"""
SELECT user_key, row_number() OVER (ORDER BY user_key) - 1 AS user_id
FROM (SELECT DISTINCT user_key FROM ({PARSE_RATING_LINES_SQL}))
"""

BUILD_PRODUCT_DICTIONARY_SQL = f"""
SELECT product_key, row_number() OVER (ORDER BY product_key) - 1 AS product_id
FROM (SELECT DISTINCT product_key FROM ({PARSE_RATING_LINES_SQL}))
"""

ENCODE_MARKETPLACE_RATINGS_SQL = f"""
SELECT r.line_no, u.user_id, p.product_id, r.score, r.epoch_seconds
FROM ({PARSE_RATING_LINES_SQL}) r JOIN ({BUILD_USER_DICTIONARY_SQL}) u USING (user_key)
JOIN ({BUILD_PRODUCT_DICTIONARY_SQL}) p USING (product_key)
"""

ENCODE_MARKETPLACE_PRODUCTS_SQL = f"""
SELECT m.line_no, p.product_id, m.name, m.price, m.image_url, m.categories
FROM ({PARSE_METADATA_LINES_SQL}) m JOIN ({BUILD_PRODUCT_DICTIONARY_SQL}) p USING (product_key)
"""
