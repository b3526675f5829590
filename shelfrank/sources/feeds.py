"""Parsers for the text feeds: catalogue export, marketplace metadata and ratings.

Each parser returns the typed rows and a reject table of ``line_no`` and
``reason``; a bad line never stops a job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import clean_list, parse_finite_double, parse_long, strip_blanks, unquote

CATALOG_FIELDS = 7
METADATA_FIELDS = 6
RATING_LINE_FIELDS = 4


def _fields(line: str | Column, sep_regex: str) -> Column:
    return F.split(F.col(line) if isinstance(line, str) else line, sep_regex, -1)


def _first_reason(*checks: tuple[Column, str]) -> Column:
    """The reason of the first failing check, null when all pass."""
    expr = None
    for failed, reason in reversed(checks):
        expr = F.when(failed, F.lit(reason)) if expr is None else F.when(failed, F.lit(reason)).otherwise(expr)
    return expr


def classify_catalog_lines(catalog_lines: DataFrame) -> DataFrame:
    """Catalogue lines with parsed fields and a ``reason``: blank, field_count,
    bad_id, duplicate_id or ok (the line that wins for its id)."""
    f = _fields("line", r"\^")
    parsed = catalog_lines.select(
        "line_no", "line", f.alias("f"),
        parse_long(F.get(f, 0)).alias("product_id"))
    reason = _first_reason(
        (strip_blanks("line") == "", "blank"),
        (F.size("f") != CATALOG_FIELDS, "field_count"),
        (F.col("product_id").isNull(), "bad_id"))
    parsed = parsed.withColumn("reason", reason)
    latest = (parsed.filter(F.col("reason").isNull())
                    .groupBy("product_id").agg(F.max("line_no").alias("_winner")))
    return (parsed.join(latest, "product_id", "left")
                  .withColumn("reason", F.coalesce(
                      "reason", F.when(F.col("line_no") == F.col("_winner"), F.lit("ok"))
                                 .otherwise(F.lit("duplicate_id"))))
                  .drop("_winner"))


def load_catalog(catalog_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed products from the seven-field export, and the quarantined lines.

    name is trimmed and unquoted, image_url is null when empty, categories
    and tags become cleaned lists (order, case and repeats kept).  The line
    with the largest ``line_no`` wins for an id.
    """
    classified = classify_catalog_lines(catalog_lines)
    f = F.col("f")
    image = strip_blanks(F.get(f, 4))
    products = classified.filter(F.col("reason") == "ok").select(
        "product_id",
        unquote(strip_blanks(F.get(f, 1))).alias("name"),
        F.when(image != "", image).alias("image_url"),
        clean_list(F.get(f, 5)).alias("categories"),
        clean_list(F.get(f, 6)).alias("tags"))
    quarantine = classified.filter(F.col("reason") != "ok").select("line_no", "reason", "line")
    return products, quarantine


def catalog_quality_report(catalog_lines: DataFrame) -> DataFrame:
    """Line counts per defect kind (every line counted once)."""
    return classify_catalog_lines(catalog_lines).groupBy("reason").agg(
        F.count(F.lit(1)).alias("lines"))


def parse_metadata_lines(metadata_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Metadata lines with exactly six fields once trailing empty fields are dropped.

    Trailing empty fields are exactly the trailing carets, so they are cut
    from the line before splitting.  Fields 1-5 are trimmed, the name is
    unquoted, the sixth field is ignored.
    """
    f = _fields(F.regexp_replace("line", r"\^+$", ""), r"\^")
    parsed = metadata_lines.select("line_no", "line", f.alias("f")).withColumn(
        "product_key", strip_blanks(F.get(F.col("f"), 0)))
    reason = _first_reason(
        (F.size("f") != METADATA_FIELDS, "field_count"),
        (F.col("product_key") == "", "empty_key"))
    parsed = parsed.withColumn("reason", reason)
    g = lambda i: strip_blanks(F.get(F.col("f"), i))
    kept = parsed.filter(F.col("reason").isNull()).select(
        "line_no", "product_key", unquote(g(1)).alias("name"), g(2).alias("price"),
        g(3).alias("image_url"), g(4).alias("categories"))
    rejects = parsed.filter(F.col("reason").isNotNull()).select("line_no", "reason", "line")
    return kept, rejects


def parse_rating_lines(rating_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """String-keyed ``user,product,score,epoch`` lines to typed rows and rejects."""
    f = _fields("line", ",")
    parsed = rating_lines.select(
        "line_no", "line", f.alias("f"),
        strip_blanks(F.get(f, 0)).alias("user_key"),
        strip_blanks(F.get(f, 1)).alias("product_key"),
        parse_finite_double(F.get(f, 2)).alias("score"),
        parse_long(F.get(f, 3)).alias("epoch_seconds"))
    reason = _first_reason(
        (F.size("f") != RATING_LINE_FIELDS, "field_count"),
        ((F.col("user_key") == "") | (F.col("product_key") == ""), "empty_key"),
        (F.col("score").isNull(), "bad_score"),
        (F.col("epoch_seconds").isNull(), "bad_time"))
    parsed = parsed.withColumn("reason", reason)
    valid = parsed.filter(F.col("reason").isNull()).select(
        "line_no", "user_key", "product_key", "score", "epoch_seconds")
    rejects = parsed.filter(F.col("reason").isNotNull()).select("line_no", "reason", "line")
    return valid, rejects


def refresh_catalog(products: DataFrame, parsed: DataFrame) -> DataFrame:
    """Upsert parsed export rows into the stored product table by product_id.

    Ids in the export take name, image and cleaned lists (joined with '|',
    null when empty) from it and keep their stored price; ids only in the
    store pass through unchanged; no id is removed.
    """
    def joined(c: str) -> Column:
        return F.when(F.size(c) > 0, F.array_join(c, "|"))

    prices = products.select("product_id", "price")
    updated = parsed.join(prices, "product_id", "left").select(
        "product_id", "name", "price", "image_url",
        joined("categories").alias("categories"), joined("tags").alias("tags"))
    kept = products.join(parsed.select("product_id"), "product_id", "left_anti").select(
        "product_id", "name", "price", "image_url", "categories", "tags")
    return kept.unionByName(updated)
