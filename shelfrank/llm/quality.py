"""Quality classifier trained without labels.

Overlapping heuristics vote on every document.  Expectation-maximisation
estimates how accurate each of them is from how they agree over the whole
corpus, and gives every pattern of votes a probability of being good text.
Those posterior labels train a linear scorer on hashed features of a bounded
sample, which then scores all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tables import stored, text_key
from .wordhash import PIECE_BYTES, string_bytes, word_hashes

TRAIN_DOCS = 10_000    # documents the scorer is fitted on, at most about this many
FEATURES = 512
SHAPES = 448           # features for runs of character classes; the rest are for repetition
SHORT_BYTES = 40       # most heuristics say nothing about shorter texts
ABSTAIN, BAD, GOOD = 0, 1, 2

# Each heuristic measures a share; below the first bound it votes good, above
# the second bad, in between it abstains.  Those with first bound 0 know one
# kind of bad text and say nothing about others.
HEURISTICS = {
    "symbols": (0.02, 0.06),        # bytes that are symbols other than . and ,
    "capitals": (0.0, 0.40),        # capitals among ASCII letters
    "repeats": (0.0, 0.15),         # words equal to the one before
    "sameness": (0.45, 0.65),       # words that have occurred before in the text
    "clusters": (0.0, 0.04),        # symbols that follow a symbol
    "loose_symbols": (0.0, 0.08),   # symbols between spaces, per word
}

# Character classes: other letters, a-z, A-Z, digits, space, line end, full stop, comma, symbols.
_CLASS = np.zeros(256, np.uint8)
_CLASS[0:128] = 8
_CLASS[97:123], _CLASS[65:91], _CLASS[48:58] = 1, 2, 3
_CLASS[[9, 11, 12, 13, 32]], _CLASS[10], _CLASS[46], _CLASS[44] = 4, 5, 6, 7
_RUNS = ((np.arange(4096, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40)).astype(np.int64) % SHAPES


def _shape_counts(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed counts of three-class runs and the class measures of neighbouring texts."""
    n = len(offsets) - 1
    owner = np.repeat(np.arange(n, dtype=np.int64), np.diff(offsets))
    kind = _CLASS[raw]
    before, after = np.roll(kind, 1), np.roll(kind, -1)
    filled = np.flatnonzero(np.diff(offsets))
    before[offsets[filled]] = 5
    after[offsets[filled + 1] - 1] = 5
    runs = _RUNS[(before.astype(np.int64) << 8) | (kind.astype(np.int64) << 4) | after]
    counts = np.bincount(owner * SHAPES + runs, minlength=n * SHAPES).reshape(n, SHAPES)
    symbol = kind == 8
    loose = symbol & ((before == 4) | (before == 5)) & ((after == 4) | (after == 5))
    marks = [symbol, kind == 2, kind <= 2, symbol & (before == 8), loose]
    return counts, np.stack([np.bincount(owner[m], minlength=n) for m in marks], axis=1)


def features(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, hashed features, votes) for runs of neighbouring texts."""
    raw, offsets = string_bytes(column)
    for row, words, counts in word_hashes(column):
        n, start = len(counts), offsets[row]
        ends = offsets[row:row + n + 1] - start
        if n == 1 and ends[-1] > PIECE_BYTES:
            parts = [_shape_counts(raw[start + i:start + min(i + PIECE_BYTES, ends[-1])],
                                   np.array([0, min(PIECE_BYTES, ends[-1] - i)]))
                     for i in range(0, ends[-1], PIECE_BYTES)]
            shapes, marks = (sum(p[i] for p in parts) for i in (0, 1))
        else:
            shapes, marks = _shape_counts(raw[start:start + ends[-1]], ends)
        size, n_words = np.maximum(np.diff(ends), 1), np.maximum(counts, 1)
        owner = np.repeat(np.arange(n), counts)
        again = (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])
        repeats = np.bincount(owner[1:][again], minlength=n) / n_words
        bounds = np.concatenate([[0], np.cumsum(counts)])
        distinct = np.array([len(np.unique(words[a:b])) for a, b in zip(bounds[:-1], bounds[1:])])
        # Longer texts repeat more words, so sameness is measured against what their length suggests.
        usual = np.maximum(n_words, 100.0) / 100.0
        sameness = 1 - np.minimum(1.0, distinct / n_words * usual ** 0.15)
        shares = np.stack([marks[:, 0] / size, marks[:, 1] / np.maximum(marks[:, 2], 1), repeats, sameness,
                           marks[:, 3] / size, marks[:, 4] / n_words], axis=1)
        limits = np.array(list(HEURISTICS.values()))
        votes = np.where(shares > limits[:, 1], BAD, np.where(shares < limits[:, 0], GOOD, ABSTAIN))
        votes[size < SHORT_BYTES] = ABSTAIN
        x = np.zeros((n, FEATURES), np.float32)
        x[:, :SHAPES] = np.sqrt(shapes / size[:, None])
        enough = n_words >= 8
        for i, share in enumerate((repeats, sameness)):
            step = SHAPES + 32 * i + np.minimum(31, (share * 32).astype(int))
            x[np.arange(n)[enough], step[enough]] = 1
        yield row, x, votes


@dataclass
class QualityModel:
    """Weights over hashed features; ``accuracy`` is each heuristic's estimated share of right votes."""

    weights: np.ndarray
    accuracy: dict[str, float]

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(x @ self.weights[:-1] + self.weights[-1], -30, 30)))


def agree(votes: np.ndarray, counts: np.ndarray, steps: int = 100) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Posterior of good text per vote pattern, and per heuristic P(good vote | good), P(bad vote | bad).

    ``votes`` holds one row per pattern, ``counts`` its number of documents.
    """
    said, good = votes != ABSTAIN, votes == GOOD
    posterior = (good.sum(1) + 1.5) / (said.sum(1) + 2)
    right_good = right_bad = np.full(votes.shape[1], 0.5)
    for _ in range(steps):
        up, down = (posterior * counts)[:, None], ((1 - posterior) * counts)[:, None]
        right_good = ((up * good).sum(0) + 9) / ((up * said).sum(0) + 10)
        right_bad = ((down * (said & ~good)).sum(0) + 9) / ((down * said).sum(0) + 10)
        prior = (up.sum() + 1) / (counts.sum() + 2)
        odds = np.log(prior / (1 - prior)) + np.where(
            good, np.log(right_good / (1 - right_bad)), np.where(said, np.log((1 - right_good) / right_bad), 0)).sum(1)
        posterior = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return posterior, right_good, right_bad


def _fit_linear(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Logistic regression on probabilities ``y`` by Newton steps; the last weight is the constant."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)]).astype(np.float64)
    w = np.zeros(x.shape[1])
    ridge = np.full(len(w), penalty)
    ridge[-1] = 1e-3
    for _ in range(12):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + ridge * w
        w -= np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(ridge), slope)
    return w


def _texts(docs: DataFrame, text_col: str) -> DataFrame:
    return docs.select(F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))


def fit_quality(docs: DataFrame, text_col: str = "text", train_docs: int = TRAIN_DOCS, seed: int = 11) -> QualityModel:
    """Fit the model on ``docs``: votes of all documents, features of about ``train_docs`` of them.

    The driver receives one count per vote pattern (at most three to the
    power of the number of heuristics) and the sampled features.  Without any documents
    the scorer finds everything good.
    """
    total = docs.count()
    share = min(1.0, train_docs / max(total, 1))
    limit = int(share * (1 << 32))

    def measure(batches):
        for batch in batches:
            for row, x, votes in features(batch.column("text")):
                chosen = batch.column("pick")[row:row + len(x)].to_numpy() < limit
                code = votes @ 3 ** np.arange(votes.shape[1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(code, pa.int32()),
                     pa.array([v.tobytes() if c else None for v, c in zip(x.astype(np.float16), chosen)], pa.binary())],
                    ["votes", "features"])

    picked = _texts(docs, text_col).withColumn("pick", F.floor(F.rand(seed) * (1 << 32)).cast("long"))
    measured = stored(picked.mapInArrow(measure, "votes int, features binary"), "quality-votes")
    patterns = measured.groupBy("votes").count().toPandas()
    if not len(patterns):
        return QualityModel(np.append(np.zeros(FEATURES), 1.0), {})
    codes = patterns["votes"].to_numpy()
    votes = codes[:, None] // 3 ** np.arange(len(HEURISTICS)) % 3
    posterior, right_good, right_bad = agree(votes, patterns["count"].to_numpy(float))
    known = dict(zip(codes, posterior))
    sample = measured.filter("features is not null").toPandas()
    if len(sample):
        x = np.frombuffer(b"".join(sample["features"]), np.float16).reshape(-1, FEATURES).astype(np.float32)
        weights = _fit_linear(x, np.array([known[v] for v in sample["votes"]]))
    else:
        weights = np.append(np.zeros(FEATURES), 1.0)
    return QualityModel(weights, {k: float((a + b) / 2) for k, a, b in zip(HEURISTICS, right_good, right_bad)})


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every row: the id, ``score`` (0 to 1, higher is better), ``kept`` (0.5 or more), ``text_key``.

    Null and empty texts carry no sign of bad text and get the model's
    constant.  Repeated rows get equal scores.  Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), text_key(text_col).alias("text_key"),
                       F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))

    def score(batches):
        for batch in batches:
            found = [model.score(x) for _, x, _ in features(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("text_key"),
                 pa.array(np.concatenate(found) if found else [], pa.float64())], ["id", "text_key", "score"])

    scored = rows.mapInArrow(score, T.StructType([
        T.StructField("id", rows.schema["id"].dataType), T.StructField("text_key", T.LongType()),
        T.StructField("score", T.DoubleType())]))
    return scored.select(F.col("id").alias(id_col), "score", (F.col("score") >= 0.5).alias("kept"), "text_key")


def good_documents(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that the model finds good, with all their columns, without a shuffle."""
    schema = docs.schema

    def good(batches):
        for batch in batches:
            text = batch.column(schema.fieldNames().index(text_col))
            found = [model.score(x) for _, x, _ in features(text)]
            yield batch.filter(pa.array(np.concatenate(found) >= 0.5 if found else [], pa.bool_()))

    return docs.mapInArrow(good, schema)
