"""Licence notices in documents, found by a trained paragraph classifier.

A sparse logistic regression on word n-grams names the licence family of every
paragraph.  It is trained on parts of known notices and on paragraphs of the
corpus itself as the unknown class, whose scores also set how sure the
classifier must be.  A comparison with the family's notices confirms each
prediction.  Only n-grams with a weight take part in scoring, so nearly all
text drops out at the first join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import stored, text_key

UNKNOWN = "unknown"
TRAIN_PARAGRAPHS = 5_000   # paragraphs of the corpus in the unknown class, about
FALSE_ALARMS = 0.001       # share of these that may score as licences
COMMON = 0.005             # n-grams in a larger share of the corpus' different paragraphs without a notice say nothing about licences
CONFIRMED = 0.6            # share of a notice's n-grams that a paragraph must have

# Usual notices of common licence families.
NOTICES = {
    "apache": ("Licensed under the Apache License, Version 2.0", "SPDX-License-Identifier: Apache-2.0",
               "You may not use this file except in compliance with the License"),
    "bsd": ("Released under the BSD License", "SPDX-License-Identifier: BSD-3-Clause",
            "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    "cc-by": ("Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    "cc-by-nc": ("Licensed under CC BY-NC 4.0",
                 "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    "gpl": ("This work is licensed under the GNU General Public License, version 3", "SPDX-License-Identifier: GPL-3.0-or-later",
            "You can redistribute it and/or modify it under the terms of the GNU General Public License"),
    "lgpl": ("This library is licensed under the GNU Lesser General Public License, version 3",
             "SPDX-License-Identifier: LGPL-3.0-or-later"),
    "mit": ("Released under the MIT License", "SPDX-License-Identifier: MIT",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    "mpl": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
            "SPDX-License-Identifier: MPL-2.0"),
}


def _words(text: Column) -> Column:
    return F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")


def _grams(text: Column) -> Column:
    """The distinct words and pairs of neighbouring words of a text."""
    words = _words(text)
    pairs = F.transform(F.arrays_zip(words.alias("a"), F.slice(words, 2, 1 << 30).alias("b")),
                        lambda p: F.concat(p["a"], F.lit(" "), p["b"]))
    return F.array_distinct(F.concat(words, F.array_compact(pairs)))     # the last word has no pair


@dataclass(frozen=True)
class LicenseModel:
    """Classes, their constants, the weights (gram, one per class), and the
    least probability ``sure`` of a licence.  Any text with a weighted n-gram has
    one of the ``keys``.  Size follows from the notices alone."""

    families: tuple[str, ...]
    constants: tuple[float, ...]
    weights: tuple[tuple[str, list[float]], ...]
    keys: tuple[str, ...]
    sure: float = 0.5

    def score(self, grams: DataFrame, keys: list[str]) -> DataFrame:
        """Score paragraphs given as one row per ``gram``: the keys, ``family``,
        ``probability`` and ``found``, their n-grams with a weight.  Paragraphs without any don't appear."""
        table = F.broadcast(grams.sparkSession.createDataFrame(list(self.weights), "gram string, weight array<double>"))
        sums = [F.sum(F.col("weight")[i]).alias(f"s{i}") for i in range(len(self.families))]
        summed = grams.join(table, "gram").groupBy(*keys).agg(F.collect_set("gram").alias("found"), *sums)
        odds = [F.exp(F.col(f"s{i}") + c) for i, c in enumerate(self.constants)]
        best = F.greatest(*[F.struct(o.alias("odds"), F.lit(f).alias("family")) for o, f in zip(odds[1:], self.families[1:])])
        return (summed.withColumn("all", sum(odds[1:], odds[0])).withColumn("best", best)
                .select(*keys, "found", (F.col("best.odds") / F.col("all")).alias("probability"), "best.family"))


def _notices(spark) -> DataFrame:
    return spark.createDataFrame([(f, n) for f, notices in NOTICES.items() for n in notices], "family string, notice string")


def _lines(docs: DataFrame, text_col: str, *keep: Column) -> DataFrame:
    """One row per line of text, with its place in the document."""
    return docs.select(*keep, F.posexplode(F.split(F.coalesce(F.col(text_col).cast("string"), F.lit("")), r"\n"))
                       .alias("paragraph", "line"))


def fit_licenses(docs: DataFrame, text_col: str = "text", paragraphs: int = TRAIN_PARAGRAPHS, seed: int = 17) -> LicenseModel:
    """Fit the classifier; about ``paragraphs`` lines of ``docs`` stand for the unknown class.

    Without any documents, words that no notice has form the unknown class.
    """
    spark, families = docs.sparkSession, (UNKNOWN, *sorted(NOTICES))
    # Parts of a notice, from every second word on, teach which words carry a family's name.
    words = F.split("notice", " ")
    parts = _notices(spark).select("family", F.explode(F.sequence(
        F.lit(0), F.floor(F.size(words) / 2).cast("int"))).alias("skip"), words.alias("words")).select(
        "family", _grams(F.array_join(F.slice("words", F.col("skip") + 1, F.size("words")), " ")).alias("grams"))
    share = min(1.0, paragraphs / 8 / max(docs.count(), 1))
    corpus = stored(_lines(docs.sample(share, seed), text_col).select(F.lit(UNKNOWN).alias("family"), _grams(F.col("line")).alias("grams"))
                    .union(spark.sql(f"SELECT '{UNKNOWN}', array('')")), "license-paragraphs")
    known = parts.select(F.explode("grams").alias("gram")).distinct()
    # Notices may stand in any share of the documents, so they don't make their own words common.
    notices = F.broadcast(_notices(spark).select(_grams(F.col("notice")).alias("telling")))
    alike = F.size(F.array_intersect("grams", "telling")) >= CONFIRMED * F.size("telling")
    ordinary = corpus.join(notices, alike, "left_anti").select("grams").distinct().cache()
    counts = ordinary.select(F.explode("grams").alias("gram")).groupBy("gram").count()
    often = {r["gram"]: r["count"] or 0 for r in known.join(counts, "gram", "left").collect()}
    size = ordinary.count()
    ordinary.unpersist()
    grams = sorted(g for g, n in often.items() if n <= COMMON * size)
    # Lines of the corpus that look like notices themselves are no examples of unknown text.
    other = corpus.filter(F.size(F.array_intersect("grams", F.array(*map(F.lit, grams)))) < 3)
    place = F.array_position(F.array(*map(F.lit, families)), F.col("family")).cast("double") - 1
    rows = parts.union(other).withColumn("label", place)
    sizes = {r["family"]: r["count"] for r in rows.groupBy("family").count().collect()}
    weight = F.element_at(F.create_map(*[F.lit(x) for f, n in sizes.items() for x in (f, 1000.0 / n)]), F.col("family"))
    counter = CountVectorizerModel.from_vocabulary(grams, inputCol="grams", outputCol="features")
    train = counter.transform(rows).select("features", "label", weight.alias("weight")).coalesce(1).cache()
    machine = LogisticRegression(weightCol="weight", family="multinomial", regParam=0.002, elasticNetParam=1.0,
                                 maxIter=40, standardization=False).fit(train)
    train.unpersist()
    matrix = machine.coefficientMatrix.toArray()
    weights = tuple((g, [float(x) for x in w]) for g, w in zip(grams, matrix.T) if abs(w).max() > 0)
    keys = sorted({min(g.split(" "), key=lambda w: often[w]) for g, _ in weights})     # the rarest word of each
    model = LicenseModel(families, tuple(map(float, machine.interceptVector)), weights, tuple(keys))
    lines = other.select(F.monotonically_increasing_id().alias("line"), F.explode("grams").alias("gram"))
    wrong = model.score(lines, ["line"]).orderBy(F.desc("probability")).limit(int(FALSE_ALARMS * paragraphs) + 1).collect()
    alarm = wrong[-1]["probability"] if len(wrong) > FALSE_ALARMS * paragraphs else 0.0
    return LicenseModel(model.families, model.constants, model.weights, model.keys, min(0.95, max(0.5, alarm)))


def find_licenses(docs: DataFrame, model: LicenseModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence families named in every row of ``docs``.

    Returns the id, ``licenses`` (sorted distinct families), ``n_notices``
    (lines that carry one) and ``probability`` (of the surest one, else
    null).  Null, empty and other texts without a notice have none.  Repeated
    rows get equal results; other columns are ignored.
    """
    own = [F.col(id_col).alias("id"), text_key(text_col).alias("text_key")]
    # Splitting off lines without a key word first changes nothing but the time that it takes.
    lines = _lines(docs, text_col, *own).filter(
        F.arrays_overlap(_words(F.col("line")), F.array(*map(F.lit, model.keys)).cast("array<string>"))
    ).dropDuplicates(["id", "text_key", "paragraph"])     # copies of a row must not add up
    grams = lines.select("id", "text_key", "paragraph", F.explode(_grams(F.col("line"))).alias("gram"))
    named = model.score(grams, ["id", "text_key", "paragraph"]).filter(F.col("probability") >= model.sure)
    telling = F.array_intersect(_grams(F.col("notice")), F.array(*[F.lit(g) for g, _ in model.weights]))
    notices = F.broadcast(_notices(docs.sparkSession).select("family", telling.alias("telling")))
    agree = F.size(F.array_intersect("found", "telling")) >= F.greatest(F.lit(1), CONFIRMED * F.size("telling"))
    found = (named.join(notices, "family").filter(agree)
             .groupBy(F.col("id").alias("its_id"), F.col("text_key").alias("its_key")).agg(
        F.sort_array(F.collect_set("family")).alias("licenses"), F.countDistinct("paragraph").alias("n_notices"),
        F.max("probability").alias("probability")))
    rows = docs.select(*own)
    return (rows.join(found, rows["id"].eqNullSafe(found["its_id"]) & (rows["text_key"] == found["its_key"]), "left")
            .select(F.col("id").alias(id_col), F.coalesce("licenses", F.array().cast("array<string>")).alias("licenses"),
                    F.coalesce("n_notices", F.lit(0)).alias("n_notices"), "probability"))
