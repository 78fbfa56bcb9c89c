"""Benchmark passages in a corpus, found through a positional inverted index.

The index holds a posting (term, document, position) for every corpus word that
occurs in the benchmark. A phrase is looked up from its rarest term: the
positions of that term, less the term's offset in the phrase, are where the
phrase could begin; intersecting them with the next rarest term's leaves few
places, and only there the lists of all other terms are read.

All of it is DataFrame work inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.work_tables import broadcast_if_small, saved

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Words: runs of letters, digits and characters outside ASCII, with A-Z lower-cased."""
    # lower() is much faster than translate(), and the same on ASCII
    lowered = F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.array_remove(F.split(F.coalesce(lowered, F.lit("")), SEPARATORS), "")


def benchmark_terms(items: DataFrame, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """One row per word of each benchmark item: ``item``, ``item_id``, ``length``, ``at``, ``term``.

    ``item`` tells items apart even where ids repeat or are null.
    """
    words = items.select(F.col(id_col).cast("string").alias("item_id"), words_of(F.col(text_col)).alias("words"))
    return (
        words.distinct()
        .select(F.struct("item_id", F.xxhash64("words")).alias("item"), "item_id", F.size("words").alias("length"), F.posexplode("words").alias("at", "term"))
    )


def postings(docs: DataFrame, terms: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The positional index of ``docs`` for the given terms: ``term``, ``doc_id``, ``text_key``, ``pos``.

    ``text_key`` keeps texts apart whose ids are null or repeat.
    """
    words = docs.select(
        F.col(id_col).alias("doc_id"),
        F.xxhash64(text_col).alias("text_key"),
        F.posexplode(words_of(F.col(text_col))).alias("pos", "term"),
    )
    return words.join(terms, "term").select("term", "doc_id", "text_key", "pos")


def phrase_matches(index: DataFrame, terms: DataFrame, window: int = 13) -> DataFrame:
    """Document words inside an exact occurrence of ``window`` consecutive words of an item.

    An item of fewer words is one phrase. ``index`` and ``terms`` are saved
    tables of :func:`postings` and :func:`benchmark_terms`. Returns distinct
    ``doc`` (id and text key), ``item_id`` and ``pos``.
    """
    size = F.least(F.lit(window), "length")
    counts = index.groupBy("term").agg(F.count("*").alias("postings"))
    # A phrase with a term that the corpus lacks occurs nowhere, so its window is short of rows here.
    phrases = (
        terms.join(counts, "term")
        .withColumn("begins", F.explode(F.sequence(F.greatest(F.lit(0), F.col("at") - size + 1), F.least("at", F.col("length") - size))))
        .groupBy("item", "length", "begins")
        .agg(F.sort_array(F.collect_list(F.struct("postings", "at", "term"))).alias("rarest"))
        .where(F.size("rarest") == size)
    )
    # Neighbouring phrases mostly share their rarest terms, so one look-up serves many of them.
    first, second = F.col("rarest")[0], F.element_at("rarest", F.least(F.lit(2), F.size("rarest")))
    lookups = phrases.select(
        "item", first.term.alias("term"), first.at.alias("at"), second.term.alias("next_term"), second.at.alias("next_at")
    ).distinct()
    lookups = saved(lookups, "phrase-lookups")

    doc = F.struct("doc_id", "text_key").alias("doc")
    begun = index.join(broadcast_if_small(lookups), "term").select(
        doc, "item", (F.col("pos") - F.col("at")).alias("shift"), "next_term", "next_at"
    )
    next_terms = lookups.select(F.col("next_term").alias("term")).distinct()
    nearby = index.join(broadcast_if_small(saved(next_terms, "next-terms")), "term", "left_semi").select(
        doc, F.col("term").alias("next_term"), F.col("pos").alias("next_pos")
    )
    places = (
        begun.withColumn("next_pos", F.col("shift") + F.col("next_at"))
        .join(nearby, ["doc", "next_term", "next_pos"], "left_semi")
        .select("doc", "item", "shift")
        .distinct()
    )
    places = saved(places, "phrase-places")

    wanted = places.join(terms, "item").select(
        "doc", "item", "item_id", "length", "shift", "at", "term", (F.col("shift") + F.col("at")).alias("pos")
    )
    docs = saved(places.select("doc.*").distinct(), "phrase-documents")
    listed = index.join(
        broadcast_if_small(docs.select(F.col("doc_id").alias("id"), F.col("text_key").alias("key"))),
        F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")),
        "left_semi",
    ).select(doc, "term", "pos").distinct()  # repeated rows have repeated postings
    along = Window.partitionBy("doc", "item", "shift")
    matched = wanted.join(listed, ["doc", "term", "pos"]).withColumn(
        "run", F.col("at") - F.row_number().over(along.orderBy("at"))
    )
    run = Window.partitionBy("doc", "item", "shift", "run")
    matched = matched.withColumn("together", F.count("*").over(run)).where(F.col("together") >= size)
    return matched.select("doc", "item_id", "pos").distinct()


def proximity_matches(index: DataFrame, terms: DataFrame, span: int = 26) -> DataFrame:
    """Documents that hold all different words of an item within ``span`` words, in any order.

    Returns ``doc``, ``item_id`` and ``pos``, the first word of each such span
    that begins with a word of the item. ``index`` and ``terms`` are as in
    :func:`phrase_matches`.
    """
    doc = F.struct("doc_id", "text_key").alias("doc")
    counts = index.groupBy("term").agg(F.count("*").alias("postings"))
    words = terms.select("item", "item_id", "term").distinct()
    items = words.join(counts, "term", "left").groupBy("item", "item_id").agg(
        F.min(F.struct(F.coalesce("postings", F.lit(0)).alias("postings"), "term")).alias("rarest"), F.count("*").alias("words")
    )
    # Only stretches around the item's rarest word can match.
    stretch = F.floor(F.col("pos") / span)
    anchors = index.join(items.select("item", "item_id", "words", F.col("rarest.term").alias("term")), "term").select(
        doc, "item", "item_id", "words", F.explode(F.sequence(stretch - 1, stretch + 1)).alias("stretch")
    ).distinct()
    around = anchors.join(words.drop("item_id"), "item").join(
        index.select(doc, "term", "pos", stretch.alias("stretch")), ["doc", "term", "stretch"]
    )
    around = around.select("doc", "item", "item_id", "words", "term", "pos").distinct()
    ahead = Window.partitionBy("doc", "item").orderBy("pos").rangeBetween(0, span - 1)
    held = around.withColumn("held", F.size(F.collect_set("term").over(ahead)))
    return held.where("held = words").select("doc", "item_id", "pos")


def contamination(
    docs: DataFrame,
    items: DataFrame,
    window: int = 13,
    one_in: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """How much of each document is text of a benchmark.

    Returns one row per row of ``docs``: ``doc_id``, ``text_key``, ``n_words``,
    ``n_hit`` (words inside an occurrence of ``window`` consecutive words of
    an item), ``item_ids`` (text, sorted; null ids are left out) and
    ``contaminated`` (some word is hit, and at least one in ``one_in``).
    A null or empty text has no words; it is never contaminated, and an item
    without words matches nothing.
    """
    terms = saved(benchmark_terms(items, item_id_col, item_text_col), "benchmark-terms")
    vocabulary = saved(terms.select("term").distinct(), "benchmark-vocabulary")
    index = saved(postings(docs, broadcast_if_small(vocabulary), id_col, text_col), "postings")
    hits = (
        phrase_matches(index, terms, window)
        .groupBy("doc")
        .agg(F.count_distinct("pos").alias("n_hit"), F.sort_array(F.collect_set("item_id")).alias("item_ids"))
        .select(F.col("doc.doc_id").alias("hit_id"), F.col("doc.text_key").alias("hit_key"), "n_hit", "item_ids")
    )
    sizes = docs.select(
        F.col(id_col).alias("doc_id"),
        F.xxhash64(text_col).alias("text_key"),
        F.size(words_of(F.col(text_col))).cast("long").alias("n_words"),
    )
    same = F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("text_key") == F.col("hit_key"))
    n_hit = F.coalesce("n_hit", F.lit(0))
    return sizes.join(hits, same, "left").select(
        "doc_id",
        "text_key",
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        ((n_hit > 0) & (one_in * n_hit >= F.col("n_words"))).alias("contaminated"),
    )


def without_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """Drop the documents that :func:`contamination` calls contaminated."""
    id_col, text_col = options.get("id_col", "doc_id"), options.get("text_col", "text")
    found = contamination(docs, items, **options).where("contaminated")
    found = found.select(F.col("doc_id").alias("bad_id"), F.col("text_key").alias("bad_key")).distinct()
    same = docs[id_col].eqNullSafe(found.bad_id) & (F.xxhash64(docs[text_col]) == found.bad_key)
    return docs.join(found, same, "left_anti")
