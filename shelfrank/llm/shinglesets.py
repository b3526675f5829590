"""Documents as sets of word shingles, and groups of documents whose sets are similar.

Documents with equal sets form one node, so that copies are compared once.
What brings two nodes together is up to the caller: a function that gives every
set some signatures, of which similar sets share at least one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .setlinks import similar_components
from .tables import attach_groups, stored, text_key
from .wordhash import shingles, word_hashes

SET_BATCH_ROWS = 256


def _documents(batch: pa.RecordBatch, width: int) -> Iterator[np.ndarray]:
    """The shingle set of every text of a batch, in order."""
    for _, words, counts in word_hashes(batch.column("text")):
        ends = np.cumsum(counts)
        for end, count in zip(ends, counts):
            yield shingles(words[end - count:end], width)


def _set_key(members: np.ndarray) -> bytes:
    return hashlib.blake2b(members.tobytes(), digest_size=16).digest()


def _sketch(width: int, signatures: Callable[[np.ndarray], np.ndarray]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, SET_BATCH_ROWS):
                batch = whole.slice(at, SET_BATCH_ROWS)
                sets = list(_documents(batch, width))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), batch.column("text_key"),
                     pa.array([_set_key(m) if len(m) else None for m in sets], pa.binary()),
                     pa.array([len(m) for m in sets], pa.int64()),
                     pa.array([signatures(m) if len(m) else None for m in sets], pa.list_(pa.int64()))],
                    ["id", "text_key", "key", "n_shingles", "signatures"])
    return run


def _read_sets(width: int):
    """The shingle sets of rows with a text and its set's key; a text of another set counts as empty."""
    def run(rows: pa.Table) -> list[np.ndarray]:
        found = [m for batch in rows.combine_chunks().to_batches() for m in _documents(batch, width)]
        return [m if _set_key(m) == key else m[:0] for m, key in zip(found, rows["key"].to_pylist())]
    return run


def similar_documents(docs: DataFrame, id_col: str, text_col: str, width: int, percent: int,
                      signatures: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles are ``percent`` / 100 similar.

    ``signatures`` takes the sorted hashes of a non-empty set and returns
    distinct 64-bit numbers; only sets that share one are compared, in full.

    Returns one row per input row: the id, ``n_shingles``, ``component_id``
    (the smallest id reachable over links, the document's own included) and
    ``text_key``.  A text of fewer than ``width`` words is one shingle.  Null,
    empty and blank texts have no shingles and are linked with nothing.
    Rows with a null id are grouped like others but never name a component;
    if all rows of a component lack an id, ``component_id`` is null.
    Repeated rows are returned as often as they come.  Other columns are ignored.
    """
    given = docs.select(F.col(id_col).alias("id"), text_key(text_col).alias("text_key"),
                        F.col(text_col).cast("string").alias("text"))
    given = given.withColumn("row_key", F.xxhash64("id", "text_key"))
    sketches = stored(given.mapInArrow(_sketch(width, signatures), T.StructType([
        T.StructField("id", given.schema["id"].dataType), T.StructField("text_key", T.LongType()),
        T.StructField("key", T.BinaryType()), T.StructField("n_shingles", T.LongType()),
        T.StructField("signatures", T.ArrayType(T.LongType()))])), "sketches")
    nodes = stored(sketches.filter("key is not null").groupBy("key").agg(
        F.min("id").alias("least_id"), F.count(F.lit(1)).alias("rows"), F.min(F.xxhash64("id", "text_key")).alias("row_key"),
        F.first("n_shingles").alias("size"), F.first("signatures").alias("signatures"))
        .withColumn("node", F.monotonically_increasing_id()), "nodes")

    def with_texts(placed: DataFrame) -> DataFrame:
        return placed.join(nodes.select("node", "key", "row_key"), "node").join(
            given.select("row_key", "text").hint("merge"), "row_key").drop("row_key")

    roots = similar_components(nodes.select("node", F.explode("signatures").alias("bucket")),
                               nodes.select("node", "size"), with_texts, _read_sets(width), percent)
    rooted = (nodes.select("node", "key", "least_id", "rows").join(roots, "node", "left")
              .withColumn("root", F.coalesce("root", "node")))
    least = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    facts = stored(rooted.join(least, "root").select("key", "rows", "component_id"), "components")
    rows = sketches.select("id", "text_key", "n_shingles", "key")
    grouped = attach_groups(rows.filter("key is not null"), facts, "key", "rows", sketches.count())
    alone = rows.filter("key is null").withColumn("component_id", F.col("id"))
    return grouped.unionByName(alone, allowMissingColumns=True).select(
        F.col("id").alias(id_col), "n_shingles", "component_id", "text_key")
