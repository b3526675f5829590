"""Toxicity scores from a subsequence string kernel with Nyström landmarks.

Two words are alike if they share four-letter subsequences, also with up to
two letters between; each letter in between weakens a match a little.  Insults
with gaps or inserted characters therefore stay close to the plain word.  A
support vector machine on similarities to a few hundred landmark words (the
Nyström approximation of the kernel) separates the words of toxic sentences
from others.  It also learns altered copies of these words, and the clean words
that it first takes for insults.  Its decision is linear in the subsequences, so
it is stored as one table of weights, and scoring a text means adding up table
entries.
"""

from __future__ import annotations

import random
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tables import stored
from .wordhash import PIECE_BYTES, string_bytes

TRAIN_DOCS = 12_000    # labelled documents of each class that are drawn for training, about
LANDMARKS = 500
TRAIN_WORDS = 6_000
HARD_WORDS = 8_000     # clean words most like insults that the second fit learns from
DECAY = 0.8
# Long words hold more subsequences; scaling by this power of their length lets an insult inside one still stand out.
LENGTH_POWER = 0.4
SINGLE_INSULTS = 0.12  # weight of a clean text with one insult put into it, next to the text itself
# Offsets of the second, third and fourth letter of a subsequence from its first.
PATTERNS = tuple(sorted(((a, b, c) for c in (3, 4, 5) for b in range(2, c) for a in range(1, b)), key=lambda p: p[2]))
CODES = 1 << 20        # of subsequences; one more stands for those that would cross a word's end

# Letters 1-26, other letters' bytes 27-31, white space 0; digits that stand in for letters
# are read as these letters, everything else inside a word is skipped.
_SKIP = 255
_LETTER = np.full(256, _SKIP, np.uint8)
_LETTER[97:123] = np.arange(1, 27)
_LETTER[65:91] = np.arange(1, 27)
_LETTER[128:192] = 27 + np.arange(64) % 5
_LETTER[[9, 10, 11, 12, 13, 32]] = 0
for _digit, _letter in {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "@": "a"}.items():
    _LETTER[ord(_digit)] = ord(_letter) - 96


def _letters(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Letter codes of neighbouring texts, a 0 before each word and text, and the texts' new offsets."""
    codes = _LETTER[raw]
    keep = codes != _SKIP
    where = np.concatenate([[0], np.cumsum(keep)])[offsets]
    return codes[keep], where


def _spans(codes: np.ndarray) -> Iterator[tuple[np.float32, np.ndarray]]:
    """For every pattern its weight and the code of its subsequence at every place."""
    n = len(codes)
    padded = np.concatenate([codes, np.zeros(5, np.uint8)]).astype(np.int32)
    gap = padded == 0
    crossed, last = gap[1:n + 1], 1
    for a, b, c in PATTERNS:
        while last < c:
            last += 1
            crossed = crossed | gap[last:n + last]
        found = (padded[:n] << 15) | (padded[a:n + a] << 10) | (padded[b:n + b] << 5) | padded[c:n + c]
        yield np.float32(DECAY ** (c - 3)), np.where(crossed, CODES, found)


def _size(places: np.ndarray) -> np.ndarray:
    """What the features of a word with its leading gap are divided by, all subsequences taken as different."""
    found = sum(np.maximum(places - c, 0) * DECAY ** (2 * (c - 3)) for _, _, c in PATTERNS)
    return np.sqrt(found).clip(0.5) ** LENGTH_POWER


def _word_codes(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letter codes of a list of words, where each word's leading gap is, and the words' sizes."""
    codes, _ = _letters(np.frombuffer("".join(f" {w}" for w in words).encode(), np.uint8), np.array([0]))
    gaps = np.flatnonzero(codes == 0)
    return codes, gaps, _size(np.diff(np.append(gaps, len(codes))))


class Landmarks:
    """Kernel values between any words and a few landmark words."""

    def __init__(self, words: list[str]):
        codes, gaps, size = _word_codes(words)
        word = np.searchsorted(gaps, np.arange(len(codes)), "right") - 1
        spans = list(_spans(codes))
        self.codes = np.setdiff1d(np.concatenate([found for _, found in spans]), [CODES])
        self.column = np.full(CODES + 1, len(self.codes), np.int32)
        self.column[self.codes] = np.arange(len(self.codes))
        self.features = np.zeros((len(self.codes) + 1, len(words)), np.float32)
        for weight, found in spans:
            np.add.at(self.features, (self.column[found], word), weight)
        self.features[-1] = 0
        self.features /= size

    def likeness(self, words: list[str]) -> np.ndarray:
        out = []
        for i in range(0, len(words), 1000):
            codes, gaps, size = _word_codes(words[i:i + 1000])
            sums = np.zeros((len(codes), self.features.shape[1]), np.float32)
            for weight, found in _spans(codes):
                sums += weight * self.features[self.column[found]]
            out.append(np.add.reduceat(sums, gaps) / size[:, None])
        return np.concatenate(out)


def _telling(decisions: np.ndarray) -> np.ndarray:
    """How telling words are, from 0 to 1; none tells more than one that the machine is sure of (decision 1)."""
    return 1 / (1 + np.exp(-6 * (np.minimum(decisions, 1.0) - 0.3)))


@dataclass
class ToxicityModel:
    """``table`` holds the machine's weight of every subsequence, ``bias`` its constant;
    ``scale`` turns a text's strongest words and its length into a log-odds."""

    table: np.ndarray
    bias: float
    scale: np.ndarray

    def word_scores(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts of words (their leading gap) and the machine's decision on each."""
        sums = np.zeros(len(codes), np.float32)
        for weight, found in _spans(codes):
            sums += weight * self.table[found]
        gaps = np.flatnonzero(codes == 0)
        if not len(gaps):
            return gaps, np.zeros(0)
        width = np.diff(np.append(gaps, len(codes)))
        return gaps, np.where(width > 3, np.add.reduceat(sums, gaps) / _size(width) + self.bias, -2.0)

    def evidence(self, column: pa.Array) -> np.ndarray:
        """Per text: how telling its two strongest words are (0 to 1), and the logarithm of its words."""
        raw, offsets = string_bytes(column)
        out = np.tile([-2.0, -2.0, 0.0], (len(offsets) - 1, 1))
        row = 0
        while row < len(out):
            stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + PIECE_BYTES, "right")) - 1)
            for at in range(offsets[row], offsets[stop], PIECE_BYTES):
                end = min(at + PIECE_BYTES, offsets[stop])
                codes, where = _letters(raw[at:end], np.clip(offsets[row:stop + 1], at, end) - at)
                if not len(codes):
                    continue
                gaps, scores = self.word_scores(codes)
                cuts = np.searchsorted(gaps, where)
                for i in np.flatnonzero(np.diff(cuts)):
                    part = scores[cuts[i]:cuts[i + 1]]
                    top = np.partition(np.append(part, out[row + i, :2]), -2)[-2:]
                    out[row + i] = top[1], top[0], out[row + i, 2] + len(part)
            row = stop
        out[:, :2] = _telling(out[:, :2])
        out[:, 2] = np.log1p(out[:, 2])
        return out

    def score(self, column: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.evidence(column) @ self.scale[:-1] + self.scale[-1], -30, 30)))


def _newton(x: np.ndarray, gradient, curvature, ridge: np.ndarray, steps: int) -> np.ndarray:
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        f = x @ w
        w -= np.linalg.solve((x * curvature(f)[:, None]).T @ x + np.diag(ridge + 1e-9), x.T @ gradient(f) + ridge * w)
    return w


def _support_vectors(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Linear support vector machine with squared hinge loss; the last weight is the constant."""
    x = np.hstack([x, np.ones((len(x), 1))])
    share = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1)) * len(y)
    ridge = np.append(np.full(x.shape[1] - 1, 1.0), 1e-6)
    return _newton(x, lambda f: -share * y * np.maximum(0, 1 - y * f), lambda f: share * (y * f < 1), ridge, 15)


def _altered(words: list[str], seed: int = 2) -> list[str]:
    """For every word a copy with a letter too many and one with a letter missing."""
    rng, out = random.Random(seed), []
    for word in words:
        at = rng.randrange(1, len(word))
        out.append(word[:at] + rng.choice(string.ascii_lowercase) + word[at:])
        if len(word) > 3:
            at = rng.randrange(1, len(word))
            out.append(word[:at] + word[at + 1:])
    return out


def fit_machine(toxic: list[str], clean: list[str], hard: list[str]) -> tuple[np.ndarray, float]:
    """Subsequence weights and constant that separate words, in lists with the most telling first.

    ``hard`` are clean words that look like toxic ones.
    """
    half = LANDMARKS // 2
    marks = toxic[:half] + (hard[:half * 3 // 4] + clean[:half // 4] if hard else clean[:half])
    known = Landmarks(marks)
    toxic, clean = toxic + _altered(toxic), clean + hard
    values, basis = np.linalg.eigh((known.likeness(marks)).astype(np.float64))
    good = values > 1e-6 * values.max()
    root = basis[:, good] / np.sqrt(values[good])
    w = _support_vectors(known.likeness(toxic + clean) @ root, np.array([1.0] * len(toxic) + [-1.0] * len(clean)))
    table = np.zeros(CODES + 1, np.float32)
    table[known.codes] = known.features[:-1] @ (root @ w[:-1])
    return table, float(w[-1])


# A word of one letter, or of a sign read as one, and the white space between it and another such word.
_SINGLE = r"[^\p{L}\s01345@]*+[\p{L}01345@][^\p{L}\s01345@]*+"
_SPACED = rf"(?<!\S)({_SINGLE})\s+(?={_SINGLE}(?!\S))"


def _prepared(text_col: str) -> Column:
    """The text in lower case, with a space ahead so that its first word starts like others.

    Runs of single letters become one word, as white space may part the letters of an insult.
    """
    return F.concat(F.lit(" "), F.regexp_replace(F.lower(F.col(text_col).cast("string")), _SPACED, "$1"))


def _sentence_words(labelled: DataFrame) -> DataFrame:
    """For every word: in how many different toxic and clean sentences it stands.

    A sentence has its document's label, and counts as clean if any clean
    document has it too; repeated and copied sentences count once.
    """
    sentences = (labelled.select("toxic", F.explode(F.array_distinct(F.split("text", r"[.!?\n]+"))).alias("s"))
                 .groupBy("s").agg(F.min("toxic").alias("toxic")))
    words = sentences.select("toxic", F.explode(F.array_distinct(F.split(
        F.regexp_replace("s", r"[^\p{L}\s]+", ""), r"\s+"))).alias("word")).filter(F.length("word") > 2)
    return words.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", train_docs: int = TRAIN_DOCS, seed: int = 3) -> ToxicityModel | None:
    """Fit on the texts of about ``train_docs`` labelled ids of each class (label 1 toxic, 0 clean).

    ``labels`` holds ids and labels, ``docs`` ids and texts.  Training ids are
    drawn before texts are looked up, so that their number is bounded and
    only their texts leave the scan.  Rows without an id, a text or a label are
    left out.  None if either class is missing or no word tells them apart.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic")
                          ).filter("id is not null and toxic in (0, 1)")
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return None
    drawn = known.sampleBy("toxic", {k: min(1.0, train_docs / n) for k, n in sizes.items()}, seed)
    texts = docs.select(F.col(id_col).alias("id"), _prepared(text_col).alias("text")).filter("text is not null")
    sample = stored(texts.join(F.broadcast(drawn), "id").select("toxic", "text").dropDuplicates(["text"]), "labelled-texts")
    words = _sentence_words(sample).cache()
    # A word marks toxic sentences if it stands in them more often than chance explains for any word.
    total = words.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"), F.count(F.lit(1)).alias("n")).first()
    if not total["toxic"] or not total["clean"]:
        return None
    n, usual = F.col("toxic") + F.col("clean"), total["toxic"] / (total["toxic"] + total["clean"])
    share = F.col("toxic") / n
    surprise = (F.col("toxic") * F.log(share / usual)
                + F.when(F.col("clean") > 0, F.col("clean") * F.log((1 - share) / (1 - usual))).otherwise(0.0))
    marking = (share >= 0.7) & (surprise > float(np.log(total["n"])))

    def listed(found: DataFrame, n: int, *order: Column) -> list[str]:
        return [r["word"] for r in found.orderBy(*order, "word").limit(n).collect()]

    toxic = listed(words.filter(marking), TRAIN_WORDS // 4, F.desc("toxic"))
    clean = listed(words.filter((n > 2) & (share < 0.5)), TRAIN_WORDS // 2, F.desc("clean"))
    clean += listed(words.filter("toxic = 0 and clean <= 2"), TRAIN_WORDS, F.xxhash64("word"))
    if not toxic or not clean:
        words.unpersist()
        return None
    first = ToxicityModel(*fit_machine(toxic, clean, []), np.zeros(4))

    def judge(batches):
        for batch in batches:
            if batch.num_rows:
                codes, _, _ = _word_codes(batch.column("word").to_pylist())
                yield pa.RecordBatch.from_arrays([batch.column("word"), pa.array(first.word_scores(codes)[1])],
                                                 ["word", "decision"])

    hard = listed(words.filter("toxic = 0").select("word").mapInArrow(judge, "word string, decision double"),
                  HARD_WORDS, F.desc("decision"))
    words.unpersist()
    model = ToxicityModel(*fit_machine(toxic, clean, hard), np.zeros(4))

    def measure(batches):
        for batch in batches:
            seen = model.evidence(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), *map(pa.array, seen.T)], ["toxic", "top", "second", "n"])

    seen = sample.mapInArrow(measure, "toxic int, top double, second double, n double").toPandas()
    x, y = seen[["top", "second", "n"]].to_numpy(), seen["toxic"].to_numpy(float)
    # the sample may hold the classes in other shares than the data
    share = np.array([sizes[int(v)] / max((y == v).sum(), 1) for v in (0.0, 1.0)])[y.astype(int)]
    # Labelled toxic texts mostly hold several insults.  So that one is enough, also if altered, every clean
    # text comes again as it would be with one such word.
    one = x[y == 0]
    codes, _, _ = _word_codes(toxic + _altered(toxic, seed))
    insult = np.random.default_rng(seed).choice(_telling(model.word_scores(codes)[1]), len(one))
    one[:, 1] = np.maximum(np.minimum(one[:, 0], insult), one[:, 1])
    one[:, 0] = np.maximum(one[:, 0], insult)
    share = np.concatenate([share, share[y == 0] * SINGLE_INSULTS])
    x, y = np.vstack([x, one]), np.concatenate([y, np.ones(len(one))])
    x = np.hstack([x, np.ones((len(x), 1))])
    share *= len(y) / share.sum()
    logistic = lambda f: 1 / (1 + np.exp(-np.clip(f, -30, 30)))
    model.scale = _newton(x, lambda f: share * (logistic(f) - y),
                          lambda f: share * logistic(f) * (1 - logistic(f)) + 1e-6, np.full(4, 0.1), 15)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Score every row: the id and ``score`` from 0 (clean) to 1 (toxic).

    Null and empty texts count as texts without words.  Without a model every
    score is 0.  Repeated rows get equal scores.  Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"),
                       F.coalesce(_prepared(text_col), F.lit(" ")).alias("text"))
    if model is None:
        return rows.select(F.col("id").alias(id_col), F.lit(0.0).alias("score"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(model.score(batch.column("text")))],
                                             ["id", "score"])

    return rows.mapInArrow(score, T.StructType([
        T.StructField("id", rows.schema["id"].dataType), T.StructField("score", T.DoubleType())])
    ).withColumnRenamed("id", id_col)
