"""Benchmark passages in training documents, found with a positional inverted index.

The index stores where each word of the benchmark stands in the training
documents.  Every window of an item starts from its rarest words: only places
that hold two of them at the right distance are candidates.  As many more words
are tried as may differ, so no match is missed.  Each posting also has three bits of
every word around it, so most places that can't match drop out where they are read.
The remaining words of candidates are then looked up in the index too, which yields
exact phrases and, where some words differ, proximity matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import keep_documents, stored, text_key

WINDOW_WORDS = 10
NEAR_WORDS = 8       # words in place, of a window's ten, that make a proximity match
# Words are runs of digits, Latin letters without regard to case, and all characters outside ASCII.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


# One bit for each word around a posting and for the posting's own, three bits apart.
_PLACES = sum(1 << 3 * i for i in range(2 * WINDOW_WORDS - 1))


def _placed_words(texts: DataFrame, *keep: str) -> DataFrame:
    """(pos, word, around) of the column ``text``, next to the columns ``keep``.

    Words count from 1 on; an empty word stands before the first and after the
    last.  ``around`` has three bits of each word up to nine places away.
    """
    words = F.split(F.concat(F.lit(" "), F.coalesce(F.col("text").cast("string"), F.lit("")), F.lit(" ")), SEPARATORS)
    digits = F.array_join(F.transform("words", lambda w: F.pmod(F.xxhash64(F.lower(w)), F.lit(8)).cast("string")), "")
    edge = F.lit("0" * (WINDOW_WORDS - 1))
    # Parts of binary values are cut out without reading the value from its start.
    near = F.expr(f"substring(digits, pos + 1, {2 * WINDOW_WORDS - 1})").cast("string")
    return (texts.select(*keep, words.alias("words"))
            .select(*keep, "words", F.concat(edge, digits, edge).cast("binary").alias("digits"))
            .select(*keep, "digits", F.posexplode("words").alias("pos", "word"))
            .select(*keep, "pos", "word", F.conv(near, 8, 10).cast("long").alias("around")))


def _words_in_place(a: str, b: str) -> Column:
    """At most how many words around two postings are the same, their own included."""
    differ = F.col(a).bitwiseXOR(F.col(b))
    differ = differ.bitwiseOR(F.shiftright(differ, 1)).bitwiseOR(F.shiftright(differ, 2))
    return F.bit_count(F.bitwise_not(differ).bitwiseAND(F.lit(_PLACES)))


def item_words(items: DataFrame, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """(item, item_id, size, pos, term, around) of all words of the benchmark; ``item`` tells repeated ids apart."""
    texts = items.select(F.col(id_col).cast("string").alias("item_id"), F.xxhash64(id_col, text_col).alias("item"),
                         F.translate(F.col(text_col).cast("string"), _UPPER, _LOWER).alias("text")).distinct()
    words = _placed_words(texts, "item", "item_id").filter("word != ''")
    return words.select("item", "item_id", F.count(F.lit(1)).over(Window.partitionBy("item")).alias("size"),
                        "pos", F.col("word").alias("term"), "around")


def build_index(docs: DataFrame, terms: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Store the postings (doc, pos, term, around) of all ``terms`` in ``docs``.

    The empty term marks both ends of each document.  Postings are written where
    they are found, so building the index shuffles nothing.
    """
    wanted = stored(terms.select("term").distinct().union(docs.sparkSession.sql("SELECT ''"))
                    .select("term", F.lower("term").alias("low")), "index-terms")
    placed = _placed_words(docs.select(F.xxhash64(F.col(id_col), text_key(text_col)).alias("doc"),
                                       F.col(text_col).alias("text")), "doc")
    # lower() also folds letters outside ASCII, which must match as they are
    same = (F.col("word") == F.col("term")) | (F.translate("word", _UPPER, _LOWER) == F.col("term"))
    return stored(placed.withColumn("low", F.lower("word")).join(wanted, "low").filter(same)
                  .select("doc", F.col("pos").cast("int").alias("pos"), "term", "around"), "postings")


def _anchors(words: DataFrame, index: DataFrame) -> DataFrame:
    """Rarest words of every window: (item, seeds), as positions in the item.

    Any match of the window has two of them in place, or the only one.  Words
    that no document has use up some of those that may differ.
    """
    frequency = index.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    last = F.greatest(F.col("size") - WINDOW_WORDS + 1, F.lit(1))
    starts = F.sequence(F.greatest(F.col("pos") - WINDOW_WORDS + 1, F.lit(1)).cast("long"),
                        F.least(F.col("pos").cast("long"), last))
    ranked = (words.join(frequency, "term", "left").fillna(0, ["df"]).select("item", "pos", "df", F.explode(starts).alias("start"))
              .groupBy("item", "start").agg(F.sort_array(F.collect_list(F.struct("df", "pos"))).alias("by_df")))
    occurring = F.filter("by_df", lambda w: w["df"] > 0)
    spare = F.greatest(F.size("by_df") - NEAR_WORDS, F.lit(0)) - F.size("by_df") + F.size("occurring")
    return (ranked.withColumn("occurring", occurring).withColumn("spare", spare).filter("spare >= 0")
            .select("item", F.slice("occurring.pos", F.lit(1), F.col("spare") + 2).alias("seeds")).distinct())


def find_passages(index: DataFrame, words: DataFrame) -> DataFrame:
    """Where items of ``words`` occur in the indexed documents.

    Returns (doc, item_id, start, stop, exact): word positions, from 1, stop
    included.  An exact match is a longest run of at least ten consecutive item words; an item of
    fewer words must occur whole.  Where no run is that long but eight words of
    a window of ten stand in place, one row with ``exact`` false tells from where to where.
    """
    words = stored(words, "item-words")
    anchors = stored(_anchors(words, index), "anchors")
    tried = anchors.select("item", F.explode("seeds").alias("pos")).distinct()
    seeds = stored(words.join(tried, ["item", "pos"]).select("item", F.col("pos").alias("at"), "term", "size",
                                                             F.col("around").alias("expected")), "anchor-terms")
    hits = (index.join(seeds, "term")
            .filter(_words_in_place("around", "expected") >= F.least("size", F.lit(NEAR_WORDS)))
            .select("doc", "item", (F.col("pos") - F.col("at")).alias("shift"), "at")
            .groupBy("doc", "item", "shift").agg(F.collect_set("at").alias("found")))
    windows = anchors.groupBy("item").agg(F.collect_set("seeds").alias("windows"))
    needed = F.least(F.lit(2), F.size(F.col("windows")[0]))
    together = F.exists("windows", lambda w: F.size(F.array_intersect("found", w)) >= needed)
    candidates = stored(hits.join(windows, "item").filter((F.size("found") >= needed) & together)
                        .select("doc", "item", "shift"), "candidates")
    touched = stored(candidates.select("doc").distinct(), "candidate-documents")

    expected = candidates.join(words.drop("around"), "item").select(
        "doc", "item", "item_id", "size", "shift", (F.col("pos") + F.col("shift")).cast("int").alias("pos"), "term")
    # repeated rows of a document have their postings repeated too
    found = index.select("doc", "pos", "term").join(touched, "doc", "left_semi").join(expected, ["doc", "pos", "term"]).distinct()
    line = Window.partitionBy("doc", "item", "shift").orderBy("pos")
    window = line.rangeBetween(0, WINDOW_WORDS - 1)
    close = F.col("in_window") >= NEAR_WORDS
    runs = (found.withColumn("run", F.col("pos") - F.row_number().over(line))
            .withColumn("in_window", F.count(F.lit(1)).over(window)).withColumn("window_stop", F.max("pos").over(window))
            .groupBy("doc", "item", "item_id", "size", "shift", "run")
            .agg(F.min("pos").alias("start"), F.max("pos").alias("stop"), F.count(F.lit(1)).alias("n"),
                 F.min(F.when(close, F.col("pos"))).alias("near_start"), F.max(F.when(close, F.col("window_stop"))).alias("near_stop"))
            .withColumn("exact", F.col("n") >= F.least("size", F.lit(WINDOW_WORDS))))
    exact = runs.filter("exact").select("doc", "item_id", "start", "stop", "exact")
    near = (runs.groupBy("doc", "item", "item_id", "shift")
            .agg(F.min("near_start").alias("start"), F.max("near_stop").alias("stop"), F.max("exact").alias("exact"))
            .filter("start is not null and not exact"))
    return stored(exact.union(near.select("doc", "item_id", "start", "stop", "exact")), "passages")


def contaminated_documents(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Report for every row of ``docs`` how much of it stands in benchmark items.

    Returns the id, ``n_words``, ``n_hit`` (words inside exact matches),
    ``item_ids`` (sorted distinct ids of the matching items), ``n_near`` (proximity matches) and
    ``text_key``.  Null, empty and wordless texts have no words and match nothing, nor do
    such items; items without an id match but are not listed.  Repeated rows
    get equal results.  Other columns are ignored.
    """
    words = item_words(items, item_id_col, item_text_col)
    index = build_index(docs, words, id_col, text_col)
    passages = find_passages(index, words)
    lengths = index.filter("term = ''").groupBy("doc").agg((F.max("pos") - 1).cast("long").alias("n_words"))
    exact = passages.filter("exact")
    hit = (exact.select("doc", F.explode(F.sequence("start", "stop")).alias("pos")).distinct()
           .groupBy("doc").agg(F.count(F.lit(1)).alias("n_hit")))
    found = exact.groupBy("doc").agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    near = passages.filter("not exact").groupBy("doc").agg(F.count(F.lit(1)).alias("n_near"))
    facts = hit.join(found, "doc", "full").join(near, "doc", "full")
    rows = docs.select(F.col(id_col).alias("id"), text_key(text_col).alias("text_key")).withColumn(
        "doc", F.xxhash64("id", "text_key"))
    return (rows.join(lengths, "doc").join(facts, "doc", "left")
            .select(F.col("id").alias(id_col), "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
                    F.coalesce("n_near", F.lit(0)).alias("n_near"), "text_key"))


def clean_documents(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without any exact benchmark passage, with all their columns."""
    found = contaminated_documents(docs, items, id_col, text_col)
    dropped = found.filter("n_hit > 0").select(F.col(id_col).alias("id"), "text_key", F.lit(False).alias("kept"))
    return keep_documents(docs, stored(dropped, "contaminated"), id_col, text_col)
