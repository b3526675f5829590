"""Language identification by prediction by partial matching.

Every language has a context tree: how often each byte followed the up to
three bytes before it.  A byte that a context never saw costs an escape and is
looked up in the next shorter context.  The counts stay frozen after training,
so the exact code length of a text under each tree is a sum of table entries;
the language that codes the text in the fewest bits wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .wordhash import PIECE_BYTES, string_bytes

TRAIN_DOCS = 1_500    # labelled documents per language that the trees are built from, about
ORDER = 3
UNKNOWN = "und"


@dataclass
class ContextTrees:
    """Frozen trees of all languages.

    ``symbols`` maps bytes to symbols; ``node`` maps the code of the last three
    symbols to the longest context that any tree knows; ``cost`` holds the
    bits of each symbol in each context and language.
    """

    langs: list[str]
    symbols: np.ndarray
    node: np.ndarray
    cost: np.ndarray

    def _piece(self, symbols: np.ndarray, offsets: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Code lengths (texts, languages); ``last`` are the three symbols before a text."""
        n_symbols = self.cost.shape[1]
        filled = np.flatnonzero(np.diff(offsets))
        starts = offsets[filled]
        code, shifted = np.zeros(len(symbols), np.int32), symbols
        for i in range(ORDER):
            shifted = np.roll(shifted, 1)
            shifted[starts] = last[-1 - i]
            code += shifted.astype(np.int32) * np.int32(n_symbols ** i)
        bits = np.zeros((len(offsets) - 1, len(self.langs)))
        if len(filled):
            bits[filled] = np.add.reduceat(self.cost[self.node[code], symbols], starts, axis=0, dtype=np.float64)
        return bits

    def code_lengths(self, column: pa.Array) -> np.ndarray:
        """Bits of every text of a lower-cased string column under each language."""
        raw, offsets = string_bytes(column)
        space = self.symbols[32]
        out, row = [], 0
        while row < len(offsets) - 1:
            stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + PIECE_BYTES, "right")) - 1)
            start, end = offsets[row], offsets[stop]
            if end - start <= PIECE_BYTES:
                out.append(self._piece(self.symbols[raw[start:end]], offsets[row:stop + 1] - start,
                                       np.array([space] * ORDER)))
            else:
                bits, last = np.zeros((1, len(self.langs))), np.array([space] * ORDER)
                for at in range(start, end, PIECE_BYTES):
                    part = self.symbols[raw[at:min(at + PIECE_BYTES, end)]]
                    bits += self._piece(part, np.array([0, len(part)]), last)
                    last = np.concatenate([last, part])[-ORDER:]
                out.append(bits)
            row = stop
        return np.concatenate(out) if out else np.zeros((0, len(self.langs)))


def _fold(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of lower-cased texts with every ASCII character other than a letter as a space."""
    raw, offsets = string_bytes(column)
    return np.where((raw >= 128) | ((raw >= 97) & (raw <= 122)), raw, 32).astype(np.uint8), offsets


def _grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of four-byte runs per language."""
    for batch in batches:
        raw, offsets = _fold(batch.column("text"))
        langs = np.array(batch.column("lang").to_pylist(), object)
        for lang in set(langs):
            parts = [np.concatenate([[32] * ORDER, raw[offsets[i]:offsets[i + 1]]]).astype(np.uint32)
                     for i in np.flatnonzero(langs == lang)]
            codes, n = np.unique(np.concatenate(
                [(p[:-3] << 24) | (p[1:-2] << 16) | (p[2:-1] << 8) | p[3:] for p in parts]), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(codes)), pa.array(codes.astype(np.int64)), pa.array(n.astype(np.int64))],
                ["lang", "gram", "n"])


def _costs(grams: np.ndarray, owner: np.ndarray, counts: np.ndarray, n_langs: int, n_symbols: int):
    """Tables of the longest known context per code and of the bits per context, symbol and language."""
    base = np.full((1, n_symbols, n_langs), np.log2(n_symbols))
    tables = [base]
    node = np.zeros(1, np.int64)          # code of a context of the current order -> row of its costs
    first = 1
    for order in range(ORDER + 1):
        context = grams[:, ORDER - order:ORDER] @ n_symbols ** np.arange(order)[::-1] if order else np.zeros(len(grams), int)
        seen, row = np.unique(context, return_inverse=True)
        n = np.zeros((len(seen), n_symbols, n_langs))
        np.add.at(n, (row, grams[:, ORDER], owner), counts)
        total, kinds = n.sum(1, keepdims=True), (n > 0).sum(1, keepdims=True)
        parents = node[seen % n_symbols ** max(order - 1, 0)]
        shorter = np.concatenate(tables)[parents]
        with np.errstate(divide="ignore", invalid="ignore"):
            escape = np.where(total > 0, -np.log2(kinds / (total + kinds)), 0)
            tables.append(np.where(n > 0, -np.log2(n / (total + kinds)), shorter + escape))
        wider = np.tile(node, n_symbols) if order else node.copy()
        wider[seen] = first + np.arange(len(seen))
        node, first = wider, first + len(seen)
    return node, np.concatenate(tables)


def fit_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                  train_docs: int = TRAIN_DOCS, seed: int = 5) -> ContextTrees | None:
    """Build the trees from about ``train_docs`` whole texts of every language.

    Rows without a text or a language are left out; None if nothing remains.
    The driver receives one count per language and four-byte run.
    """
    known = docs.select(F.col(text_col).cast("string").alias("text"), F.col(lang_col).cast("string").alias("lang")
                        ).filter("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return None
    sample = known.sampleBy("lang", {k: min(1.0, train_docs / n) for k, n in sizes.items()}, seed)
    grams = (sample.withColumn("text", F.lower("text")).mapInArrow(_grams, "lang string, gram long, n long")
             .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    if not len(grams):
        return None
    langs = sorted(grams["lang"].unique())
    codes = grams["gram"].to_numpy()
    raw = np.stack([(codes >> s) & 255 for s in (24, 16, 8, 0)], axis=1)
    used = np.union1d(np.unique(raw), [32])
    symbols = np.zeros(256, np.uint8)     # bytes never seen in training share symbol 0
    symbols[used] = np.arange(1, len(used) + 1)
    symbols[:128] = np.where((np.arange(128) >= 97) & (np.arange(128) <= 122), symbols[:128], symbols[32])
    node, cost = _costs(symbols[raw].astype(np.int64), np.searchsorted(langs, grams["lang"]),
                        grams["n"].to_numpy(float), len(langs), len(used) + 1)
    return ContextTrees(langs, symbols, node.astype(np.int32), cost.astype(np.float32))


def identify_language(docs: DataFrame, trees: ContextTrees | None, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Predict every row's language: the id, ``lang_pred`` and ``score`` (its posterior, 0 to 1).

    A text without letters, a null text, and any text without trees to score
    it get ``und`` and score 0.  Equal code lengths go to the first language
    in alphabetical order.  Other columns are ignored.
    """
    text = F.lower(F.coalesce(F.col(text_col).cast("string"), F.lit("")))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"),
                       F.coalesce(F.col(text_col).cast("string").rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    if trees is None:
        return rows.select(F.col("id").alias(id_col), F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def identify(batches):
        langs = np.array([*shared.value.langs, UNKNOWN], object)
        for batch in batches:
            bits = shared.value.code_lengths(batch.column("text"))
            best, letters = bits.argmin(1), batch.column("letters").to_numpy(zero_copy_only=False)
            score = 1 / np.exp2(np.clip(bits.min(1, keepdims=True) - bits, -1000, 0)).sum(1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(langs[np.where(letters, best, len(langs) - 1)], pa.string()),
                 pa.array(np.where(letters, score, 0.0))], ["id", "lang_pred", "score"])

    return rows.mapInArrow(identify, T.StructType([
        T.StructField("id", rows.schema["id"].dataType), T.StructField("lang_pred", T.StringType()),
        T.StructField("score", T.DoubleType())])).withColumnRenamed("id", id_col)
