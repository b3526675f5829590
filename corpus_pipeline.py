"""From raw documents to tokens: filter, deduplicate, decontaminate and encode a corpus.

Every stage takes (spark, docs, tables_dir), works on all that the stage
before it kept, and returns the columns of ``documents``; the last one returns
tokens.  Rows with nulls, empty texts or repeated ids pass through as each
operator documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfrank.llm import contamination, jobs, neardup, quality
from shelfrank.llm.tables import stored
from shelfrank.sources.tables import read_table


def drop_poor_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier, fitted on them, finds good."""
    return quality.good_documents(docs, quality.fit_quality(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each distinct text: the one with the largest id."""
    return jobs.new_index(spark).new_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: the one with the smallest id."""
    return neardup.distinct_documents(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that hold no passage of a benchmark item."""
    return contamination.clean_documents(docs, read_table(spark, tables_dir, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Turn every document into tokens: doc_id, n_tokens and digests of the tokens and the decoded text."""
    return jobs.token_digests(docs, jobs.tokenizer_ranks(spark))


STAGES = [
    ("quality", drop_poor_documents),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("benchmark_passages", drop_benchmark_passages),
    ("tokens", encode_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written before the next one reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name}")
    return STAGES[-1][1](spark, docs, tables_dir)
