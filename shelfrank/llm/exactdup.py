"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest.  A new batch is reduced to
one row per distinct text, anti-joined with the index by a sort-merge join
that leaves the index where it lies, and what is new is appended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import attach_groups, keep_documents, stored, text_key


class DigestIndex:
    """Digests of all texts seen so far, kept under ``path`` across sessions.

    ``name`` is the table's name in the session's catalogue, ``buckets`` the
    number of files that each append adds at most; it must stay the same for
    the life of an index.
    """

    def __init__(self, spark: SparkSession, name: str, path: str, id_type: str = "bigint", buckets: int = 64):
        self.spark, self.name, self.buckets = spark, name, buckets
        location = path.replace("'", "\\'")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} (digest BINARY, keep_id {id_type}, batch STRING) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{location}'")

    def table(self) -> DataFrame:
        return self.spark.table(self.name)

    def ingest(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               batch: str | None = None) -> DataFrame:
        """Decide for every row of ``docs`` whether its text is new, and remember the new texts.

        Texts are equal when all their characters are; null counts as empty.
        Of equal texts in a batch the row with the largest id stays (null ids
        come last), unless an earlier batch held the text: then none does.
        Returns one row per input row: the id, ``keep_id`` (the id that stays),
        ``group_size`` (rows of this batch with that text), ``kept``,
        ``digest`` and ``text_key``.  Other columns are ignored.

        The index keeps the name of the batch that brought each text.  A batch that is ingested
        again, as after a failure, adds nothing and gets its first answer again.
        Without a name in ``batch`` it is known by its contents, whatever their order.
        """
        text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
        rows = stored(docs.select(F.col(id_col).alias("id"), F.unhex(F.sha2(text, 256)).alias("digest"),
                                  text_key(text_col).alias("text_key")), "digests")
        if batch is None:
            mark = F.xxhash64("id", "digest")
            batch = "-".join(map(str, rows.agg(F.count(F.lit(1)), F.bit_xor(mark), F.sum(mark % (1 << 31))).first()))
        groups = rows.groupBy("digest").agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        known = self.table().select("digest", F.col("keep_id").alias("known_id"),
                                    (F.col("batch") != batch).alias("known"))
        facts = stored(groups.join(known.hint("merge"), "digest", "left")
                       .select("digest", "group_size", F.coalesce("known", F.lit(False)).alias("known"),
                               F.when(F.col("known").isNotNull(), F.col("known_id")).otherwise(F.col("keep_id")).alias("keep_id")),
                       "digest-groups")
        fresh = facts.filter(~F.col("known")).select("digest", "keep_id", F.lit(batch).alias("batch"))
        (fresh.join(self.table().hint("merge"), "digest", "left_anti").repartition(self.buckets, "digest")
         .write.mode("append").format("parquet").bucketBy(self.buckets, "digest").sortBy("digest")
         .saveAsTable(self.name))
        return (attach_groups(rows, facts, "digest", "group_size", rows.count())
                .select(F.col("id").alias(id_col), "keep_id", "group_size",
                        (F.col("id").eqNullSafe(F.col("keep_id")) & ~F.col("known")).alias("kept"),
                        "digest", "text_key"))

    def new_documents(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      batch: str | None = None) -> DataFrame:
        """The rows of ``docs`` whose text is new, one for each text, with all their columns."""
        verdicts = stored(self.ingest(docs, id_col, text_col, batch).withColumnRenamed(id_col, "id"), "verdicts")
        return keep_documents(docs, verdicts, id_col, text_col)
