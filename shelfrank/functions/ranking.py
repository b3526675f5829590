"""Ranking helpers: per-group top-k and distributed global positions.

Scores are compared after rounding to 9 decimals so that summation order
(which differs between partitionings and engines) cannot reorder near-equal
values; ties then fall to the id columns, which makes every ranking total.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCORE_DECIMALS = 9


def score_key(col: str | Column) -> Column:
    """The rounded value a score is ordered by."""
    return F.round(F.col(col) if isinstance(col, str) else col, SCORE_DECIMALS)


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                    k: int | None, rank_col: str = "rank") -> DataFrame:
    """Number rows 1.. within each group by ``order`` and keep the first ``k``.

    Filtering on ``row_number`` lets Spark plan a ``WindowGroupLimit`` that
    keeps only ``k`` rows per group before and after the shuffle, so a hot
    group never travels whole.
    """
    window = Window.partitionBy(*group_cols).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(window))
    if k is not None:
        ranked = ranked.filter(F.col(rank_col) <= k)
    return ranked


def global_positions(df: DataFrame, order: Sequence[Column], out_col: str = "rank",
                     start: int = 1, num_buckets: int | None = None) -> DataFrame:
    """Dense positions ``start, start+1, ...`` over the whole table by ``order``.

    ``order`` must be a total order (end it with a unique key).  A global
    window would put every row in one task; instead the rows are range
    partitioned on the order, numbered inside each range, and shifted by the
    sizes of the ranges before them.  Only one number per range reaches the
    broadcast side.  The numbered ranges are checkpointed to the shared
    folder: sizes and row numbers must come from the same materialised
    ranges, even if a lost executor forces a recomputation.
    """
    from ..session import shared_dir

    spark = df.sparkSession
    shared_dir(spark)
    n = num_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order)
                .sortWithinPartitions(*order)
                .withColumn("_mid", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    # monotonically_increasing_id = partition index << 33 | row index in partition
    ranged = (ranged.withColumn("_bucket", F.shiftrightunsigned("_mid", 33))
                    .withColumn("_local", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))))
    sizes = ranged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_size").over(Window.orderBy("_bucket").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)))
    joined = ranged.join(F.broadcast(offsets.select("_bucket", "_offset")), "_bucket")
    return (joined.withColumn(out_col, (F.col("_offset") + F.col("_local") + F.lit(start)))
                  .drop("_mid", "_bucket", "_local", "_offset"))


def running_total(df: DataFrame, position: str, value: str, out_col: str, slice_rows: int = 1 << 16) -> DataFrame:
    """The sum of ``value`` over all rows up to each one, in the order of ``position``.

    ``position`` holds distinct whole numbers without wide gaps.  Sums form within slices of
    it; only one number per slice is summed in one place.
    """
    cut = df.withColumn("_slice", F.floor(F.col(position) / slice_rows))
    sums = cut.groupBy("_slice").agg(F.sum(value).alias("_sum"))
    earlier = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select("_slice", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    within = F.sum(value).over(Window.partitionBy("_slice").orderBy(position))
    return (cut.withColumn(out_col, within).join(before, "_slice")
            .withColumn(out_col, F.col(out_col) + F.col("_before")).drop("_slice", "_before"))
