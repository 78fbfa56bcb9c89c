"""Phrases of two or three words that occur together more often than their parts suggest.

The texts become a weighted de Bruijn graph: its nodes are runs of two words,
and an edge of three words leads from its first two to its last two. Only
edges are counted in the texts. How often a shorter run occurs follows from
the graph: every occurrence of a node leaves it by an edge, unless a piece of
text ends there, and those ends are counted beside the edges. So are a node's
rare edges, which no frequent phrase can use.

A node that is always entered and left by the same two edges only ever occurs
inside a longer phrase. Such unary paths are compacted into passages, so
boilerplate is one passage rather than a phrase for each of its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.text_hashing import text_chunks
from tallyhouse.llm.work_tables import first_of_each, join_spread, saved

LONGEST = 3
UNKNOWN = "und"
PIECE_ENDS = r"[.,;:!?\x0A-\x0D]"
CHUNK_BYTES = 2 << 20
COUNT = "decimal(18,0)"  # a product of two and a million fits the 38 digits of a decimal


def _words(gram: str | Column) -> Column:
    return F.size(F.split(gram, " "))


def _ending(gram: str, words: Column) -> Column:
    """The first words of a run, or the last ones for a negative number."""
    return F.call_function("substring_index", F.col(gram), F.lit(" "), words)


def _count_in_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the run of up to three words that starts at each word, in two megabytes of text at a time."""
    for batch in batches:
        for row, _, ends in text_chunks(batch.column(1), CHUNK_BYTES):
            part = batch.slice(row, len(ends) - 1)
            texts = pc.ascii_lower(part.column(1).fill_null(""))
            marked = pc.binary_join_element_wise(pc.replace_substring_regex(texts, PIECE_ENDS, " \n "), "\n", " ")
            listed = pc.split_pattern(pc.replace_substring(marked, "\t", " "), " ")
            kept = pc.not_equal(listed.flatten(), "")
            words, texts = listed.flatten().filter(kept), pc.list_parent_indices(listed).filter(kept)
            ends = np.append(pc.equal(words, "\n").to_numpy(zero_copy_only=False), [True, True])  # a line feed ends a piece
            following = [pa.concat_arrays([words.slice(k), pa.nulls(min(k, len(words)), words.type)]) for k in range(LONGEST)]
            beyond = np.zeros(len(words), bool)
            for k in range(1, LONGEST):
                beyond |= ends[k : len(words) + k]
                following[k] = pc.if_else(beyond, None, following[k])
            grams = pc.binary_join_element_wise(*following, " ", null_handling="skip")
            found = pa.table({"lang": part.column(0).take(texts), "gram": grams}).filter(~ends[:-2])
            yield from found.group_by(["lang", "gram"], use_threads=False).aggregate([([], "count_all")]).to_batches(50_000)


def count_grams(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", at_least: int = 1) -> DataFrame:
    """How often each run of three words occurs in each language, and each shorter one that ends there.

    A run ends with its piece of text, and also where it would go on in a way
    that occurs fewer than ``at_least`` times: rare edges are merged. Every
    word of the texts thus starts exactly one ``gram``, and the counts ``f``
    add up to the number of words. A-Z count as a-z. A null text has no words,
    and texts without a language belong to ``und``.

    The counts of each chunk of text are dealt by their first two words, so a
    node's edges are added up and merged in one place.
    """
    texts = docs.select(F.coalesce(lang_col, F.lit(UNKNOWN)).alias("lang"), F.col(text_col).alias("text"))
    node = F.substring_index("gram", " ", 2)
    found = texts.mapInArrow(_count_in_chunks, "lang string, gram string, f long").repartition("lang", node)
    edges = found.groupBy("lang", node.alias("node"), "gram").agg(F.sum("f").alias("f"))
    edges = edges.withColumn("through", F.sum("f").over(Window.partitionBy("lang", "node")))
    known = (
        F.when(F.col("through") < at_least, F.substring_index("node", " ", 1))
        .when(F.col("f") < at_least, F.col("node"))
        .otherwise(F.col("gram"))
    )
    return edges.groupBy("lang", known.alias("gram")).agg(F.sum("f").alias("f"))


def shorter_counts(grams: DataFrame, words: int) -> DataFrame:
    """How often each run of ``words`` words occurs: the flow out of it and the pieces that end with it."""
    start = F.substring_index("gram", " ", words)
    return grams.where(_words("gram") >= words).groupBy("lang", start.alias("gram")).agg(F.sum("f").alias("f"))


def flow_through(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Each node with its strongest edge in and out: ``comes`` and ``goes``, null without any."""
    ends = edges.select("lang", F.explode(F.array(
        F.struct(F.substring_index("gram", " ", 2).alias("gram"), F.struct("f", F.col("gram").alias("edge")).alias("goes"), F.lit(None).cast("struct<f:long,edge:string>").alias("comes")),
        F.struct(F.substring_index("gram", " ", -2).alias("gram"), F.lit(None).cast("struct<f:long,edge:string>").alias("goes"), F.struct("f", F.col("gram").alias("edge")).alias("comes")),
    )).alias("end")).select("lang", "end.*")
    strongest = ends.groupBy("lang", "gram").agg(F.max("goes").alias("goes"), F.max("comes").alias("comes"))
    return nodes.join(strongest, ["lang", "gram"], "left")


def compact_paths(edges: DataFrame, flow: DataFrame) -> DataFrame:
    """Join edges that only ever follow each other into passages.

    Returns each edge's ``gram`` with the ``passage`` it belongs to, its place
    ``at`` in it and the passage's count ``f``. Each step doubles how far an
    edge sees back along its path; paths end where pieces of text do.
    """
    inner = flow.where("goes.f = f AND comes.f = f").select("lang", F.col("goes.edge").alias("gram"), F.col("comes.edge").alias("before"))
    paths = edges.join(inner, ["lang", "gram"], "left").select(
        "lang", "gram", "f", F.coalesce("before", "gram").alias("head"), F.when(F.col("before").isNull(), 0).otherwise(1).cast("long").alias("at")
    )
    reach = None
    while True:
        paths = saved(paths, "phrase-paths")
        total = paths.agg(F.sum("at")).first()[0]
        if total == reach:
            break
        reach = total
        further = paths.where("at > 0").select("lang", F.col("gram").alias("head"), F.col("head").alias("further"), F.col("at").alias("more"))
        paths = paths.join(further, ["lang", "head"], "left").select(
            "lang", "gram", "f", F.coalesce("further", "head").alias("head"), (F.col("at") + F.coalesce("more", F.lit(0))).alias("at")
        )
    steps = F.sort_array(F.collect_list(F.struct("at", F.substring_index("gram", " ", -1).alias("word"))))
    long = paths.where("at > 0").groupBy("lang", "head").agg(steps.alias("steps"))
    long = long.select("lang", "head", F.concat_ws(" ", "head", F.array_join(F.col("steps.word"), " ")).alias("passage"))
    return paths.join(long, ["lang", "head"], "left").select("lang", "gram", "f", "at", F.coalesce("passage", "head").alias("passage"))


def phrase_scores(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Score phrases ``gram`` with count ``f`` by their weakest cut.

    A cut splits a phrase in two parts that occur ``l`` and ``r`` times, and
    scores a million times the phrase's count squared by their product,
    rounded down; among equal ones the earlier cut counts. ``counts`` has the
    runs of one and two words.
    """
    cuts = F.transform(F.sequence(F.lit(1), _words("gram") - 1), lambda k: F.struct(
        k.alias("k"), _ending("gram", k).alias("left"), _ending("gram", k - _words("gram")).alias("right")
    ))
    parts = phrases.select("lang", "gram", "f", F.explode(cuts).alias("cut")).select("lang", "gram", "f", "cut.*")
    for side, name in (("left", "l"), ("right", "r")):
        part = F.struct("lang", F.col(side).alias("gram")).alias("part")
        known = counts.select(F.struct("lang", "gram").alias("part"), F.col("f").alias(name))
        parts = join_spread(saved(parts.select("*", part), f"phrases-{side}"), known, "part").drop("part")
    a, l, r = (F.col(name).cast(COUNT) for name in ("f", "l", "r"))
    score = F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), l * r)
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    return parts.groupBy("lang", "gram", "f").agg(weakest).select("lang", F.col("gram").alias("phrase"), F.col("f").alias("a"), "cut.l", "cut.r", "cut.score")


def collocations(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", at_least: int = 10, covered_percent: int = 50, first: int = 2000
) -> DataFrame:
    """The highest-scoring phrases of each language.

    A phrase of two or three words counts if it occurs ``at_least`` times and
    no longer phrase that holds it, itself that frequent, has
    ``covered_percent`` of its occurrences. Returns ``lang``, ``rank``,
    ``phrase``, its count ``a``, those of its parts ``l`` and ``r``, the
    language's words ``n``, ``score`` and the ``passage`` that the phrase is
    always part of, or itself.
    """
    grams = saved(count_grams(docs, text_col, lang_col, at_least), "grams")
    nodes, words = (saved(shorter_counts(grams, size), f"grams-of-{size}") for size in (2, 1))
    sizes = words.groupBy("lang").agg(F.sum("f").alias("n"))
    frequent = F.col("f") >= at_least
    edges = saved(grams.where((_words("gram") == LONGEST) & frequent), "edges")
    flow = saved(flow_through(edges, nodes.where(frequent)), "flow")
    covered = F.coalesce(F.greatest("goes.f", "comes.f"), F.lit(0)) * 100 >= F.col("f") * covered_percent
    phrases = edges.select("lang", "gram", "f").unionByName(flow.where(~covered).select("lang", "gram", "f"))
    counts = nodes.where(frequent).unionByName(words.where(frequent))
    best = first_of_each(phrase_scores(phrases, counts), "lang", [F.desc("score"), F.desc("a"), F.asc("phrase")], first)
    passages = compact_paths(edges, flow).select("lang", F.col("gram").alias("phrase"), "passage")
    best = best.join(passages, ["lang", "phrase"], "left").join(sizes, "lang")
    return best.select("lang", "rank", "phrase", "a", "l", "r", "n", "score", F.coalesce("passage", "phrase").alias("passage"))
