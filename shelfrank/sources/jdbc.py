"""Relational tables over JDBC: parallel, schema-bound reads and whole-table publishes.

Needs the database's JDBC driver on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_jdbc_table(spark: SparkSession, url: str, table: str, schema: StructType,
                    partition_column: str | None = None, lower_bound: int | None = None,
                    upper_bound: int | None = None, num_partitions: int | None = None,
                    **options: str) -> DataFrame:
    """Scan a table in parallel slices and bind it to the declared schema.

    With ``partition_column`` and bounds, Spark issues ``num_partitions``
    range queries instead of one sequential read; the union of the slices is
    the same multiset of rows.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                        .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                        .option("numPartitions", str(num_partitions or spark.sparkContext.defaultParallelism)))
    raw = reader.options(**options).load()
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def write_jdbc_table(df: DataFrame, url: str, table: str, **options: str) -> None:
    """Replace a serving table's whole content.

    Spark empties the table (``truncate`` keeps its definition and grants) and
    loads it again in several transactions, so readers may see a part of the
    rows meanwhile, and a failed load leaves the table incomplete until it is repeated.
    """
    (df.write.format("jdbc").option("url", url).option("dbtable", table)
       .option("truncate", "true").options(**options).mode("overwrite").save())
