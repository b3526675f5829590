"""Spelling variants of a vocabulary: words one edit apart, and the form each goes back to.

Letters are hashed to a few symbols, which makes the neighbourhood of a word
small enough to write out in full: every reduced word that one inserted,
deleted or replaced symbol can give.  Neighbourhoods are joined with the
reduced vocabulary, and each meeting is verified on the words themselves within
the join, so words that only look alike when reduced leave no rows behind.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stored
from .wordhash import mix

LETTERS = "a-zA-ZÀ-ÿ"
SYMBOLS = 8                # a letter's symbol is its code point modulo this
MIN_LENGTH, MIN_COUNT = 6, 5
FORM_RATIO = 5             # a form is at least this many times as frequent as its variant
CARRIED = 64               # longer words travel as their digest and are verified afterwards

_BASE = 0x9E3779B97F4A7C15 | 3


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Letter runs of at least ``MIN_LENGTH`` letters with ``MIN_COUNT`` or more occurrences: word, n.

    Only A-Z are lower-cased.  Null and empty texts have no words.
    """
    lower = F.translate(F.col(text_col).cast("string"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return (docs.select(F.explode(F.split(lower, f"[^{LETTERS}]+")).alias("word"))
            .filter(F.length("word") >= MIN_LENGTH)
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= MIN_COUNT))


def _reduced(word: str) -> np.ndarray:
    """The symbols of a word, from 1 on."""
    return np.frombuffer(word.encode("utf-32-le"), np.uint32).astype(np.uint64) % np.uint64(SYMBOLS) + np.uint64(1)


def _powers(n: int) -> np.ndarray:
    out = np.full(n, _BASE, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def reduced_key(word: str) -> np.ndarray:
    """The key of a word's own reduced form, as an array of one."""
    symbols = _reduced(word)
    return mix((symbols * _powers(len(symbols))).sum(keepdims=True)).view(np.int64)


def neighbourhood(word: str) -> np.ndarray:
    """Distinct keys of all reduced words within one edit of a word's reduced form.

    The key of a reduced word is a polynomial of its symbols, so that of an
    edited word follows from sums over the parts before and behind the edit.
    """
    symbols, n = _reduced(word), len(word)
    powers = _powers(n + 1)
    before = np.concatenate([np.zeros(1, np.uint64), np.cumsum(symbols * powers[:n])])
    after = before[-1] - before                                    # from each position on
    any_symbol = np.arange(1, SYMBOLS + 1, dtype=np.uint64)[:, None]
    replaced = before[:-1] + after[1:] + any_symbol * powers[:n]   # holds the unchanged word too
    inserted = before + after * np.uint64(_BASE) + any_symbol * powers
    deleted = before[:-1] + after[1:] * np.uint64(pow(_BASE, -1, 1 << 64))
    return np.unique(mix(np.concatenate([replaced.ravel(), inserted.ravel(), deleted]))).view(np.int64)


def _keys(of) -> callable:
    """A task function that returns every name once for each key that ``of`` gives its word."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, words = batch.column("name"), batch.column("word").to_pylist()
            at, found, size = [], [], 0
            for i, word in enumerate(words):
                keys = of(word)
                at.append(np.full(len(keys), i))
                found.append(keys)
                size += len(keys)
                if size > 1 << 17 or i == len(words) - 1:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(found)), names.take(pa.array(np.concatenate(at)))], ["key", "name"])
                    at, found, size = [], [], 0
    return run


def near_words(words: DataFrame) -> DataFrame:
    """Pairs (word, near) of distinct words exactly one edit apart, both ways round.

    ``words`` has a column word with each word once.
    """
    long_word = F.length("word") > CARRIED
    named = words.select("word", F.when(long_word, F.concat(F.lit("#"), F.sha2("word", 256)))
                         .otherwise(F.col("word")).alias("name"))
    around = named.mapInArrow(_keys(neighbourhood), "key long, name string")
    own = named.mapInArrow(_keys(reduced_key), "key long, name string").withColumnRenamed("name", "near")
    is_long = F.col("name").startswith("#") | F.col("near").startswith("#")
    met = around.join(own, (around["key"] == own["key"]) & (F.col("name") != F.col("near")) & (
        is_long | (F.levenshtein("name", "near", 1) == 1))).select("name", "near")
    long_names = named.filter(long_word)
    return (met.join(long_names.select("name", F.col("word").alias("w")), "name", "left")
            .join(long_names.select(F.col("name").alias("near"), F.col("word").alias("v")), "near", "left")
            .select(F.coalesce("w", "name").alias("word"), F.coalesce("v", "near").alias("near"),
                    (F.col("w").isNull() & F.col("v").isNull()).alias("verified"))
            .filter(F.col("verified") | (F.levenshtein("word", "near", 1) == 1)).select("word", "near"))


def spelling_variants(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The vocabulary of all texts with each word's more usual form.

    Returns one row per word that ``count_words`` finds: ``word``; ``form``, its
    most frequent near word (of ties the first in code-point order) if that is
    at least ``FORM_RATIO`` times as frequent, else null; ``root``, where
    following forms ends, the word itself if it has none; ``n`` occurrences;
    ``n_near`` near words; ``form_n`` occurrences of the form.  Tables without
    such words give no rows.  Only the text column is read.
    """
    words = stored(count_words(docs, text_col), "vocabulary")
    frequent = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    best = (near_words(words).join(frequent, "near").groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")))
    is_form = -F.col("best.less") >= FORM_RATIO * F.col("n")
    forms = stored(words.join(best, "word", "left").select(
        "word", F.when(is_form, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, -F.col("best.less")).alias("form_n")), "forms")

    # Each step to a form multiplies the count, which bounds the way to the root;
    # each round doubles the steps taken.
    most = forms.agg(F.max("n")).first()[0] or 1
    steps = max(1, math.ceil(math.log(max(most / MIN_COUNT, FORM_RATIO), FORM_RATIO)))
    roots = forms.filter("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(steps + 1))):
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
