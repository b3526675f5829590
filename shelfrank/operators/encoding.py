"""Dense integer ids for string keys (marketplace dumps use string codes)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ranking import global_positions


def build_id_dictionary(keys: DataFrame, key_col: str, id_col: str) -> DataFrame:
    """Number the distinct keys 0, 1, 2, ... in code-point order, without gaps.

    Spark compares strings by their UTF-8 bytes, which orders them by code
    point; keys differing only in case stay distinct.  Numbering is by range
    buckets (see ``global_positions``), so no single task sees every key and
    the ids do not depend on input order or partitioning.
    """
    distinct = keys.select(key_col).distinct()
    numbered = global_positions(distinct, [F.col(key_col).asc()], out_col=id_col, start=0)
    return numbered.select(key_col, F.col(id_col).cast("bigint"))


def encode_ratings(ratings: DataFrame, user_dict: DataFrame, product_dict: DataFrame) -> DataFrame:
    """Replace user and product keys by their dictionary ids (inner joins)."""
    return (ratings.join(user_dict, "user_key").join(product_dict, "product_key")
                   .select("line_no", "user_id", "product_id", "score", "epoch_seconds"))


def encode_products(metadata: DataFrame, product_dict: DataFrame) -> DataFrame:
    """Attach product ids to parsed metadata; keys nobody rated drop out."""
    return metadata.join(product_dict, "product_key").select(
        "line_no", "product_id", "name", "price", "image_url", "categories")
