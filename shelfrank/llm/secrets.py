"""Secret scans with an incremental ledger of content-addressed texts.

A text is known by its digest, whatever path or version it stands under.  The
ledger remembers for each digest which version of which rule has scanned it and what it
found.  A new scan therefore reads only texts that some current rule hasn't
seen, each once, and joins the findings back to all paths.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import attach_groups, stored, text_key


@dataclass(frozen=True)
class Rule:
    """``pattern`` finds candidates from left to right; those of fewer than
    ``least`` characters in group ``group`` (0: the whole match) are dropped.
    Raise ``version`` with every change, so that texts are scanned again."""

    kind: str
    pattern: str
    group: int
    least: int
    version: int = 1


# In the order in which findings at the same place are listed.
RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]+", 0, 32),
)
# What any finding of a rule contains; texts without it need no closer look.
_SIGNS = {"hex": r"[0-9a-f]{32}"}
LEDGER_SCHEMA = "digest binary, kind string, version int, spans array<struct<start:int,end:int>>"


def rule_spans(text: Column, rule: Rule) -> Column:
    """Where a rule matches: an array of (start, end), in characters, end exclusive."""
    if rule.kind == "hex":      # shorter runs can't be part of a finding, so they are passed over at once
        pattern = r"[0-9a-f]{32,}"
    else:
        pattern = rule.pattern
    # Each match of this pattern begins where the last one ended: the text in between, then the rule's own match.
    step = F.lit(rf"(?s)\G(.*?)({pattern})")
    found = F.arrays_zip(F.regexp_extract_all(text, step, F.lit(1)).alias("skipped"),
                         F.regexp_extract_all(text, step, F.lit(2)).alias("match"),
                         F.regexp_extract_all(text, step, F.lit(2 + rule.group)).alias("value"))
    none = F.array().cast("array<struct<start:int,end:int>>")

    def add(done: Column, x: Column) -> Column:
        start = done["at"] + F.length(x["skipped"])
        end = start + F.length(x["match"])
        here = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(F.length(x["value"]) >= rule.least, F.concat(done["spans"], here))
                        .otherwise(done["spans"]).alias("spans"))

    walked = F.aggregate(found, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda done: done["spans"])
    return F.when(text.rlike(_SIGNS.get(rule.kind, rule.pattern)), walked).otherwise(none)


class ScanLedger:
    """What every rule version found in every text so far, kept as Parquet under ``path``."""

    def __init__(self, spark: SparkSession, path: str, rules: tuple[Rule, ...] = RULES):
        self.spark, self.path, self.rules = spark, path, rules
        spark.createDataFrame([], LEDGER_SCHEMA).write.mode("append").parquet(path)

    def findings(self) -> DataFrame:
        """Ledger rows of the current rule versions; a batch recorded twice shows once."""
        current = F.lit(False)
        for r in self.rules:
            current = current | ((F.col("kind") == r.kind) & (F.col("version") == r.version))
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(self.path).filter(current)

    def scan(self, versions: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """Scan every version of every path in ``versions`` (one row each).

        Returns one row per input row: the id, ``digest`` of the text and
        ``spans``, an array of (start, place of the kind in the rules, kind, end)
        in that order.  Null counts as the empty text, which holds no secrets.
        Rows with null or repeated ids are scanned like others.  Other columns
        are ignored.
        """
        text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
        rows = stored(versions.select(F.col(id_col).alias("id"), text_key(text_col).alias("text_key"),
                                      F.unhex(F.sha2(text, 256)).alias("digest")), "blobs")
        blobs = rows.groupBy("digest").agg(F.count(F.lit(1)).alias("rows"), F.min(F.struct("id", "text_key")).alias("path"))
        done = self.findings().groupBy("digest").agg(F.collect_set("kind").alias("done"))
        todo = stored(blobs.join(done, "digest", "left")
                      .withColumn("kinds", F.array_except(F.array(*[F.lit(r.kind) for r in self.rules]),
                                                          F.coalesce("done", F.array().cast("array<string>"))))
                      .filter("size(kinds) > 0").select("digest", "kinds", "path.id", "path.text_key"), "unseen-blobs")
        source = versions.select(F.col(id_col).alias("own_id"), text_key(text_col).alias("own_key"), text.alias("text"))
        unseen = (source.join(todo, source["own_id"].eqNullSafe(todo["id"]) & (source["own_key"] == todo["text_key"]))
                  .select("digest", "kinds", "text"))
        scanned = unseen.select("digest", F.explode(F.array(*[
            F.when(F.array_contains("kinds", r.kind), F.struct(
                F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version"), rule_spans(F.col("text"), r).alias("spans")))
            for r in self.rules])).alias("found")).filter("found is not null").select("digest", "found.*")
        scanned.write.mode("append").parquet(self.path)

        place = F.create_map(*[F.lit(x) for i, r in enumerate(self.rules) for x in (r.kind, i)])
        spans = F.transform("spans", lambda s: F.struct(s["start"].alias("start"), place[F.col("kind")].alias("place"),
                                                        F.col("kind").alias("kind"), s["end"].alias("end")))
        by_blob = self.findings().groupBy("digest").agg(
            F.sort_array(F.array_distinct(F.flatten(F.collect_list(spans)))).alias("spans"))
        facts = stored(blobs.select("digest", "rows").join(by_blob, "digest"), "blob-findings")
        return attach_groups(rows.select("id", "digest"), facts, "digest", "rows", rows.count()).select(
            F.col("id").alias(id_col), "digest", "spans")


def span_text(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
