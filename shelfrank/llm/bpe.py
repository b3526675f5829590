"""Byte-level BPE encoding by overlapping chunks, and decoding.

Long texts are cut into overlapping chunks, which are split into pre-tokens
independently of each other.  In an overlap the pre-tokens of both chunks
soon start at the same places again; from such a place on the later chunk is
right, so the text is cut there and the pieces are encoded by themselves.
Decoding joins the bytes of the tokens.
"""

from __future__ import annotations

import base64
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The split pattern that the byte-level vocabularies were made with.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 1 << 10
SLICE_ROWS = 128    # rows whose tokens are Python numbers at the same time
_LOOKAHEAD = 2      # characters after its end that can have shaped a pre-token: 've needs three from its start

_encodings: dict[int, tiktoken.Encoding] = {}


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Read a rank file (base64 token, space, rank per line); its size is that of one vocabulary."""
    if "://" in path:
        lines = (r["value"] for r in spark.read.text(path).toLocalIterator())
    else:
        with open(path, encoding="ascii") as file:
            lines = file.read().splitlines()
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line)}


def _pre_tokens(text: str, start: int, end: int) -> list[int]:
    """Starts of the pre-tokens of text[start:end] that text after ``end`` can't change."""
    starts = []
    for match in _SPLIT.finditer(text[start:end]):
        starts.append(start + match.start())
        if end < len(text) and start + match.end() + _LOOKAHEAD > end:
            break
    return starts


_SPLIT = regex.compile(SPLIT_PATTERN)


def cut_places(text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> list[int]:
    """Where ``text`` can be cut so that its pieces encode to the tokens of the whole.

    A chunk that doesn't fall into step with the one before it within the
    overlap (one endless word, say) is joined to it.
    """
    cuts, at = [0], 0
    before = None
    for start in range(0, len(text), chunk):
        own = _pre_tokens(text, start, min(len(text), start + chunk + overlap))
        if before is not None:
            known = before[bisect_left(before, start):]
            # A piece that ends in white space would be split differently without what follows.
            common = next((p for p in known if p > start and own[min(bisect_left(own, p), len(own) - 1)] == p
                           and not text[p - 1].isspace()), None)
            if common is None:
                own = _pre_tokens(text, at, min(len(text), start + chunk + overlap))
            else:
                cuts.append(common)
                at = common
        before = own
    return cuts


def encode_text(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """Tokens of one text, the same as from encoding it whole."""
    if len(text) <= CHUNK_CHARS:
        return encoding.encode_ordinary(text)
    cuts = [*cut_places(text), len(text)]
    return [t for a, b in zip(cuts[:-1], cuts[1:]) for t in encoding.encode_ordinary(text[a:b])]


def shared_encoding(ranks) -> tiktoken.Encoding:
    """The encoder for broadcast ranks, built once per Python process."""
    key = id(ranks.value)
    if key not in _encodings:
        _encodings.clear()
        _encodings[key] = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks.value,
                                                 special_tokens={})
    return _encodings[key]


def encode_batches(batches: Iterator[pa.RecordBatch], encoding: tiktoken.Encoding) -> Iterator[pa.RecordBatch]:
    """Turn batches of (id, text) into small batches of (id, tokens), since tokens take more room than text."""
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE_ROWS):
            part = batch.slice(at, SLICE_ROWS)
            tokens = [encode_text(encoding, t) for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(tokens, pa.list_(pa.int32()))],
                                             ["id", "tokens"])


def decode_batches(batches: Iterator[pa.RecordBatch], encoding: tiktoken.Encoding) -> Iterator[pa.RecordBatch]:
    """Add ``bytes`` to small batches of (id, tokens); null tokens give none."""
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE_ROWS):
            part = batch.slice(at, SLICE_ROWS)
            found = [encoding.decode_bytes(t or []) for t in part.column("tokens").to_pylist()]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found, pa.binary())], ["id", "tokens", "bytes"])


def text_rows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The columns (id, text) that ``encode_batches`` takes; null counts as the empty text."""
    return docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))


def encode(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text with the vocabulary ``ranks``, without special tokens: the id and ``tokens``.

    Null counts as the empty text, which has no tokens.  Repeated rows are
    encoded as often as they come; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    rows = text_rows(docs, id_col, text_col)
    return rows.mapInArrow(lambda batches: encode_batches(batches, shared_encoding(shared)), T.StructType([
        T.StructField("id", rows.schema["id"].dataType), T.StructField("tokens", T.ArrayType(T.IntegerType()))])
    ).withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", tokens_col: str = "tokens") -> DataFrame:
    """Join the bytes of every row's tokens: the id, the tokens and ``bytes``; null tokens give none."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)
    rows = encoded.select(F.col(id_col).alias("id"), F.col(tokens_col).alias("tokens"))
    return rows.mapInArrow(lambda batches: decode_batches(batches, shared_encoding(shared)),
                           T.StructType([*rows.schema.fields, T.StructField("bytes", T.BinaryType())])
                           ).withColumnRenamed("id", id_col)
