"""Named Parquet tables and versioned, all-or-nothing publishing.

``publish_table`` writes every result to a new version folder; readers see a
version only once Spark has committed it (its ``_SUCCESS`` marker exists), so
a failed write never leaves a mix of old and new rows as the visible state,
and publishing twice still shows exactly one copy.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

VERSION_PREFIX = "v="


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def committed_versions(spark: SparkSession, root: str, name: str) -> list[str]:
    """Committed version folders of a published table, oldest first."""
    fs, base = _fs(spark, f"{root.rstrip('/')}/{name}")
    if not fs.exists(base):
        return []
    jvm = spark.sparkContext._jvm
    found = []
    for status in fs.listStatus(base):
        child = status.getPath()
        if (status.isDirectory() and child.getName().startswith(VERSION_PREFIX)
                and fs.exists(jvm.org.apache.hadoop.fs.Path(child, "_SUCCESS"))):
            found.append(child.toString())
    return sorted(found)


def publish_table(df: DataFrame, root: str, name: str, fmt: str = "parquet",
                  partition_by: list[str] | None = None) -> str:
    """Publish ``df`` as the new whole content of table ``name``; return its folder."""
    version = f"{VERSION_PREFIX}{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    path = f"{root.rstrip('/')}/{name}/{version}"
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def read_published(spark: SparkSession, root: str, name: str, fmt: str = "parquet",
                   schema=None) -> DataFrame:
    """The latest committed version of a published table."""
    versions = committed_versions(spark, root, name)
    if not versions:
        raise FileNotFoundError(f"no committed version of {name} under {root}")
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(versions[-1])
