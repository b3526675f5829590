"""Whole-table jobs: each applies one corpus operator to all rows of a table."""

from __future__ import annotations

import os
import uuid

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_path
from ..sources.tables import read_table
from . import bpe, contamination, exactdup, jaccardjoin, langid, licenses, neardup, quality, secrets, toxicity, warc

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def _fold(id_col: str, folds: int) -> Column:
    """The fold of a document, from the checksum of its id."""
    return F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(folds))


def tokenizer_ranks(spark: SparkSession, folder: str | None = None) -> dict[bytes, int]:
    """Ranks of the multilingual byte-level vocabulary in ``folder``, else in $TOKENIZER_DIR."""
    return bpe.read_ranks(spark, f"{folder or os.environ['TOKENIZER_DIR']}/{RANK_FILE}")


def new_index(spark: SparkSession) -> exactdup.DigestIndex:
    """A fresh digest index in the shared work folder."""
    name = f"digests_{uuid.uuid4().hex}"
    return exactdup.DigestIndex(spark, name, work_path(spark, "digest-index", name))


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return neardup.near_duplicates(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_shingles", "component_id", "kept")


def run_jaccard_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of all documents that similar sets of four-word shingles link."""
    return jaccardjoin.jaccard_components(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_shingles", "component_id")


def run_secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in all documents, with a ledger that starts empty."""
    ledger = secrets.ScanLedger(spark, work_path(spark, "secret-ledger", fresh=True))
    found = ledger.scan(read_table(spark, tables_dir, "documents"))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, r.kind))).cast("long").alias(f"n_{r.kind}")
              for r in secrets.RULES]
    text = secrets.span_text(F.col("spans"))
    return found.select("doc_id", *counts, F.sha2(text, 256).alias("base_sha256"), text.alias("spans"))


def run_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents, learnt from the labels of four folds in five."""
    docs, held_out = read_table(spark, tables_dir, "documents"), _fold("doc_id", 5) == 0
    model = toxicity.fit_toxicity(docs, read_table(spark, tables_dir, "labels").filter(~held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def run_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact copies among all documents, ingested into an index that starts empty."""
    found = new_index(spark).ingest(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def _token_digests(batches):
    """Digests of every row's decoded bytes and of its token ids, written in decimal and joined by commas."""
    import hashlib

    import numpy as np

    digits = np.zeros((1 << 17, 7), np.uint8)
    for i in range(len(digits)):
        digits[i, :len(str(i)) + 1] = list(f"{i},".encode())
    for batch in batches:
        tokens = batch.column("tokens")
        ids, ends = tokens.flatten().to_numpy(), np.cumsum(np.diff(tokens.offsets.to_numpy()))
        starts = np.concatenate([[0], ends[:-1]]).astype(int)
        found = []
        for a, b in zip(starts, ends):
            chars = digits[ids[a:b]].ravel()
            found.append(hashlib.sha256(chars[chars != 0][:-1].tobytes()).hexdigest())
        decoded = [hashlib.sha256(b.as_buffer()).hexdigest() for b in batch.column("bytes")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(ends - starts, pa.int64()), pa.array(found, pa.string()),
             pa.array(decoded, pa.string())], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])


def token_digests(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Encode and decode all texts; return the number of tokens and digests of both results.

    One pass does all three steps, so that a task needs one Python process with one vocabulary.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches):
        encoding = bpe.shared_encoding(shared)
        return _token_digests(bpe.decode_batches(bpe.encode_batches(batches, encoding), encoding))

    return bpe.text_rows(docs).mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def run_token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of all documents, and what decoding them gives."""
    return token_digests(read_table(spark, tables_dir, "documents"), tokenizer_ranks(spark))


def run_license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    docs = read_table(spark, tables_dir, "documents")
    return licenses.find_licenses(docs, licenses.fit_licenses(docs))


def run_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of all documents, learnt from three folds in four."""
    docs, held_out = read_table(spark, tables_dir, "documents"), _fold("doc_id", 4) == 2
    trees = langid.fit_languages(docs.filter(~held_out))
    return langid.identify_language(docs, trees).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def run_warc_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC archives and list what reading them back gives."""
    path = work_path(spark, "warc", fresh=True)
    warc.write_warc(read_table(spark, tables_dir, "pages"), path)
    page = lambda c: F.regexp_extract(c, r"^urn:page:(-?\d+)$", 1).cast("long")
    return warc.read_warc(spark, path).filter("problem is null").select(
        page("record_id").alias("page_id"), F.col("payload_length").alias("payload_bytes"),
        F.col("payload_sha1").alias("payload_digest"), F.col("type").alias("record_type"),
        F.when(F.col("refers_to").isNotNull(), page("refers_to")).alias("refers_to"))


def run_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in all documents."""
    found = contamination.contaminated_documents(read_table(spark, tables_dir, "documents"),
                                                 read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "n_near")


def run_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of all documents, learnt without labels."""
    docs = read_table(spark, tables_dir, "documents")
    return quality.score_quality(docs, quality.fit_quality(docs)).select("doc_id", "score", "kept")
