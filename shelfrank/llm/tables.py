"""Table helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import work_path

# A key counts as heavy from 1/HEAVY_KEYS of all rows on, so there are at most
# HEAVY_KEYS heavy keys however large the table is.
HEAVY_KEYS = 256


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder once and read it back.

    Later steps then neither repeat the work behind it nor depend on
    executors that may be gone by then.
    """
    spark = df.sparkSession
    path = work_path(spark, name, fresh=True)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def attach_groups(rows: DataFrame, groups: DataFrame, key: str, size_col: str,
                  total: int) -> DataFrame:
    """Join every row to its group's one row of facts without gathering hot groups.

    ``groups`` holds each key once with the number of its rows in
    ``size_col``; ``total`` is the number of all rows.  Heavy groups, at most
    ``HEAVY_KEYS`` of them, are broadcast, so their rows stay where they are;
    only the others are shuffled.  Rows with a null key or an unknown key drop.
    """
    is_heavy = F.col(size_col) * HEAVY_KEYS >= F.lit(max(total, HEAVY_KEYS * 64))
    heavy = F.broadcast(groups.filter(is_heavy))
    near = rows.join(heavy, key)
    far = rows.join(heavy.select(key), key, "left_anti").join(groups.filter(~is_heavy), key)
    return near.unionByName(far)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Cut a stream sorted by the integer column ``key`` only between groups.

    Yields tables of whole groups with the offsets at which groups start,
    followed by the table's length.
    """
    held: list[pa.RecordBatch] = []

    def out(parts):
        table = pa.Table.from_batches(parts).combine_chunks()
        keys = table[key].to_numpy()
        cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        return table, np.concatenate([[0], cuts, [len(keys)]])

    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        changes = np.flatnonzero(keys[1:] != keys[:-1])
        cut = int(changes[-1]) + 1 if len(changes) else 0
        if not cut and held and held[-1].column(key)[-1].as_py() == keys[0]:
            held.append(batch)
            continue
        done = [*held, batch.slice(0, cut)] if cut else held
        if done:
            yield out(done)
        held = [batch.slice(cut)]
    if held:
        yield out(held)




def text_key(text_col: str):
    """A key that tells rows of one id apart by their text; null counts as empty."""
    return F.xxhash64(F.coalesce(F.col(text_col).cast("string"), F.lit("")))


def keep_documents(docs: DataFrame, verdicts: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The rows of ``docs`` that ``verdicts`` (id, text_key, kept) keeps, with all their columns.

    Of rows equal in id and text one stays.  Rows without a verdict stay.
    """
    names = docs.columns
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"),
                       F.col(id_col).alias("id"), text_key(text_col).alias("text_key"))

    def same(a: DataFrame, b: DataFrame):
        return a["id"].eqNullSafe(b["id"]) & (a["text_key"] == b["text_key"])

    dropped = verdicts.filter(~F.col("kept")).select("id", "text_key")
    left = rows.join(dropped, same(rows, dropped), "left_anti")
    repeated = (verdicts.filter("kept").groupBy("id", "text_key").agg(F.count(F.lit(1)).alias("n"))
                .filter("n > 1").select("id", "text_key"))
    if not repeated.isEmpty():
        once = left.join(repeated, same(left, repeated), "left_anti")
        left = once.union(left.join(repeated, same(left, repeated), "left_semi").dropDuplicates(["id", "text_key"]))
    return left.select(*[F.col("row").getField(c).alias(c) for c in names])
