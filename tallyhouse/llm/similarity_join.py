"""Join of documents whose word n-grams have a high Jaccard similarity.

Bands of MinHash values propose candidates: texts that agree in all values of
a band meet. How many values a band has follows from the threshold and the
wanted recall, before any text is read. The exact similarity of the
candidates then decides.

Hot groups never become a list of pairs. Equal texts are joined as one;
near copies meet in blocks of bounded size, and each block gives at most one
link and one count per text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.components import component_labels, connected_components
from tallyhouse.llm.text_hashing import ALNUM_WORDS, hash_constants, mix64, text_chunks, word_hashes
from tallyhouse.llm.work_tables import broadcast_if_small, saved

TREES = 20
FULL_DEPTH = 8
BLOCK_TEXTS = 1024
BLOCK_CHARS = 16_000_000


def prefix_depth(threshold: float, trees: int = TREES, full_depth: int = FULL_DEPTH, recall: float = 0.999) -> int:
    """The longest prefix at which the trees find a pair at ``threshold`` with ``recall``."""
    depth = full_depth
    while depth > 1 and 1 - (1 - threshold**depth) ** trees < recall:
        depth -= 1
    return depth


def word_ngrams(words: np.ndarray, firsts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the word n-grams of each text, and where each text's begin.

    A text of fewer than ``n`` words, but not none, is one n-gram.
    """
    factors = hash_constants(n, 11)
    counts = np.diff(firsts)
    grams = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    begins = np.concatenate([[0], np.cumsum(grams)])
    padded = np.concatenate([words, np.zeros(n, np.uint64)])
    at = np.arange(begins[-1]) + np.repeat(firsts[:-1] - begins[:-1], grams)
    left = np.repeat(counts, grams)
    total = np.zeros(len(at), np.uint64)
    for k in range(n):
        word = padded[at + k]
        total += np.where(k < left, word, np.uint64(0)) * factors[k]
    return mix64(total), begins


def _signatures(ngram: int, trees: int, depth: int):
    """Fingerprints and MinHash signatures of texts, batch by batch."""
    factors = hash_constants(trees * depth, 23)
    schema = pa.schema(
        [
            ("doc_id", pa.int64()),
            ("words", pa.int64()),
            ("print_a", pa.int64()),
            ("print_b", pa.int64()),
            ("chars", pa.int64()),
            ("nodes", pa.list_(pa.int64())),
            ("signature", pa.binary()),
        ]
    )

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for row, data, offsets in text_chunks(batch.column(1)):
                words, firsts = word_hashes(data, offsets, ALNUM_WORDS)
                counts = np.diff(firsts)
                some = np.flatnonzero(counts)
                prints = np.zeros((2, len(counts)), np.int64)
                least = np.zeros((len(counts), trees * depth), np.uint64)
                if len(some):
                    order = np.arange(len(words)) - np.repeat(firsts[:-1], counts)
                    for k, seed in enumerate(hash_constants(2, 31)):
                        placed = mix64(words + order.astype(np.uint64) * seed)
                        prints[k, some] = np.add.reduceat(placed, firsts[:-1][some]).view(np.int64)
                    grams, begins = word_ngrams(words, firsts, ngram)
                    for k, factor in enumerate(factors):
                        least[some, k] = np.minimum.reduceat(mix_light(grams, factor), begins[:-1][some])
                keys = np.zeros((len(counts), trees), np.uint64)
                for k in range(depth):
                    keys = mix64(keys + least[:, k::depth] + np.arange(1, trees + 1, dtype=np.uint64))
                signature = np.ascontiguousarray((least & np.uint64(255)).astype(np.uint8))
                ends = np.arange(len(counts) + 1, dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.slice(row, len(counts)),
                        pa.array(counts),
                        pa.array(prints[0]),
                        pa.array(prints[1]),
                        pa.array(np.diff(offsets)),
                        pa.ListArray.from_arrays(ends * trees, pa.array(keys.view(np.int64).ravel())),
                        pa.Array.from_buffers(
                            pa.binary(), len(counts), [None, pa.py_buffer(ends * trees * depth), pa.py_buffer(signature)]
                        ),
                    ],
                    schema=schema,
                )

    return sign


def mix_light(grams: np.ndarray, factor: np.uint64) -> np.ndarray:
    """One hash function of a MinHash family over n-grams that are already mixed."""
    return (grams * factor) >> np.uint64(24)


def in_blocks(df: DataFrame, group: str, member: str, blocks: Column) -> DataFrame:
    """Deal large groups into blocks, and send each row to all pairs of blocks with its own.

    Rows of one pair share a ``part`` and arrive together, sorted; any two
    members of a group share at least one part. ``crossed`` tells parts that
    join two different blocks.
    """
    columns = df.columns
    dealt = df.withColumn("blocks", F.coalesce(blocks, F.lit(1)).cast("int"))
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64(member), F.col("blocks")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    part = F.xxhash64(group, F.least("block", "other"), F.greatest("block", "other"))
    dealt = dealt.select(part.alias("part"), "block", (F.col("block") != F.col("other")).alias("crossed"), *columns)
    return dealt.repartition("part").sortWithinPartitions("part", member)


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables of whole groups from sorted batches whose first column is the group."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        part = batch.column(0).to_numpy(zero_copy_only=False)
        before = held[-1].column(0)[-1].as_py() if held else part[0]
        cuts = np.flatnonzero(np.concatenate([[part[0] != before], part[1:] != part[:-1]]))
        if len(cuts):
            yield pa.Table.from_batches([*held, batch.slice(0, cuts[-1])])
            held = []
            batch = batch.slice(cuts[-1])
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def _meet_in_nodes(size: int, threshold: float):
    """Link the texts of each node whose whole signatures agree nearly as often as the threshold asks.

    Six standard errors of slack make it a test that only drops chance meetings.
    """
    enough = size * (threshold - 6 * (threshold * (1 - threshold) / size) ** 0.5)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches):
            part, ids = (table.column(k).to_numpy() for k in ("part", "doc_id"))
            joined = b"".join(table.column("signature").to_pylist())
            signatures = np.frombuffer(joined, np.uint8).reshape(len(ids), size)
            left, right = [], []
            for lag in range(1, len(ids)):
                at = np.flatnonzero(part[lag:] == part[:-lag])
                if not len(at):
                    break
                at = at[np.count_nonzero(signatures[at] == signatures[at + lag], axis=1) >= enough]
                left.append(at)
                right.append(at + lag)
            if left:
                labels = component_labels(len(ids), np.concatenate(left), np.concatenate(right))
                moved = np.flatnonzero(labels != np.arange(len(ids)))
                yield pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(ids[labels[moved]])], ["a", "b"])

    return link


def shared_ngrams(sets: list[np.ndarray]) -> np.ndarray:
    """How many n-grams each two of the given sets share."""
    shared = np.zeros((len(sets), len(sets)), np.float32)
    grams, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    common = np.bincount(column, minlength=len(grams)) > 1
    kept = common[column]
    row, column = row[kept], (np.cumsum(common) - 1)[column[kept]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    width = max(64, 4_000_000 // len(sets))
    for first in range(0, int(common.sum()), width):
        span = slice(*np.searchsorted(column, [first, first + width]))
        marks = np.zeros((len(sets), width), np.float32)
        marks[row[span], column[span] - first] = 1
        shared += marks @ marks.T
    return shared


def _verify(ngram: int, threshold: float):
    """Exact similarity of all texts that share a part: one link and one count for each text."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches):
            sets: list[np.ndarray] = []
            for _, data, offsets in text_chunks(table.column("text").combine_chunks()):
                grams, begins = word_ngrams(*word_hashes(data, offsets, ALNUM_WORDS), ngram)
                sets += [np.unique(grams[i:j]) for i, j in zip(begins[:-1], begins[1:], strict=True)]
            part, ids, block, crossed, copies = (
                table.column(k).to_numpy() for k in ("part", "doc_id", "block", "crossed", "copies")
            )
            sizes = np.array([len(x) for x in sets])
            first = np.concatenate([[True], ids[1:] != ids[:-1]]) | np.concatenate([[True], part[1:] != part[:-1]])
            borders = np.concatenate([np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]])), [len(part)]])
            out: list[list[np.ndarray]] = [[], [], []]
            for i, j in zip(borders[:-1], borders[1:], strict=True):
                rows = np.arange(i, j)[first[i:j]]
                if len(rows) < 2:
                    continue
                shared = shared_ngrams([sets[k] for k in rows])
                union = sizes[rows][:, None] + sizes[rows][None, :] - shared
                near = shared >= threshold * union - 1e-3
                np.fill_diagonal(near, False)
                if crossed[rows].any():
                    near &= block[rows][:, None] != block[rows][None, :]
                left, right = np.nonzero(near)
                labels = component_labels(len(rows), left, right)
                linked = np.flatnonzero(near.any(axis=1))
                out[0].append(ids[rows[linked]])
                out[1].append(ids[rows[labels[linked]]])
                out[2].append((near @ copies[rows])[linked])
            if out[0]:
                columns = [pa.array(np.concatenate(x).astype(np.int64)) for x in out]
                yield pa.RecordBatch.from_arrays(columns, ["a", "b", "near"])

    return verify


def similar_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    ngram: int = 5,
    threshold: float = 0.8,
    trees: int = TREES,
    recall: float = 0.999,
) -> DataFrame:
    """Join documents of a similarity of ``threshold`` or more, and class them.

    Words are runs of letters, digits and characters outside ASCII, with A-Z
    read as a-z. Returns one row per row of ``docs``:

    * ``doc_id``
    * ``class_id``: the smallest id of all documents that links lead to
    * ``n_links``: the other documents that are equal or similar to this one

    Texts of fewer words than ``ngram`` are one n-gram. Texts without words,
    nulls among them, have no links. Rows with a null id are returned without
    a class. Ids are integers; rows that repeat an id are copies of it.
    """
    depth = prefix_depth(threshold, trees, recall=recall)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    signed = saved(
        texts.where("doc_id IS NOT NULL").mapInArrow(
            _signatures(ngram, trees, depth),
            "doc_id long, words long, print_a long, print_b long, chars long, nodes array<long>, signature binary",
        ),
        "signatures",
    )
    same = ["words", "print_a", "print_b"]
    distinct = saved(
        signed.where("words > 0")
        .groupBy(*same)
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("copies"),
            F.first("chars").alias("chars"),
            F.first("nodes").alias("nodes"),
            F.first("signature").alias("signature"),
        ),
        "distinct-texts",
    )

    nodes = distinct.select(F.explode("nodes").alias("node"))
    full = saved(nodes.groupBy("node").count().where(F.col("count") > BLOCK_TEXTS), "full-nodes")
    members = distinct.select("doc_id", "signature", F.explode("nodes").alias("node"))
    members = in_blocks(
        members.join(broadcast_if_small(full), "node", "left"), "node", "doc_id", F.ceil(F.col("count") / BLOCK_TEXTS)
    ).select("part", "doc_id", "signature")
    meetings = members.mapInArrow(_meet_in_nodes(trees * depth, threshold), "a long, b long")

    groups = saved(connected_components(meetings), "candidate-groups")
    candidates = groups.join(distinct.select("doc_id", "copies", "chars"), groups.vertex == distinct.doc_id)
    candidates = candidates.select("component", "doc_id", "copies", "chars")
    blocks = candidates.groupBy("component").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("chars") / BLOCK_CHARS)).alias("count")
    )
    blocks = saved(blocks.where(F.col("count") > 1), "full-groups")
    candidates = candidates.join(broadcast_if_small(blocks), "component", "left").drop("chars")
    candidates = in_blocks(candidates.join(texts, "doc_id"), "component", "doc_id", F.col("count"))
    links = saved(
        candidates.select("part", "doc_id", "block", "crossed", "copies", "text").mapInArrow(
            _verify(ngram, threshold), "a long, b long, near long"
        ),
        "similar-texts",
    )

    near = links.groupBy(F.col("a").alias("doc_id")).agg(F.sum("near").alias("near"))
    classes = connected_components(links).withColumnRenamed("vertex", "doc_id")
    classes = (
        distinct.select("doc_id", "copies", *same)
        .join(near, "doc_id", "left")
        .join(classes, "doc_id", "left")
        .where("copies > 1 OR near > 0")
        .select(
            *same,
            F.coalesce("component", "doc_id").alias("class_id"),
            (F.col("copies") - 1 + F.coalesce("near", F.lit(0))).alias("n_links"),
        )
    )
    found = signed.select("doc_id", *same).join(classes, same, "left")
    return found.select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    ).unionByName(
        texts.where("doc_id IS NULL").select("doc_id", F.lit(None).cast("long").alias("class_id"), F.lit(0).cast("long").alias("n_links"))
    )


def one_of_each_class(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """Keep the document with the smallest id of each class, once; rows with a null id stay.

    Rows that repeat an id are copies of it. Of those the one with the smallest
    hash stays, found by an aggregate that shrinks them before they are shuffled.
    """
    classes = similar_documents(docs, id_col, **options)
    spare = classes.where("class_id != doc_id").select(F.col("doc_id").alias("spare_id")).distinct()
    kept = docs.join(spare, docs[id_col] == spare.spare_id, "left_anti")
    repeated = docs.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("repeated_id")).count().where("count > 1")
    repeated = saved(repeated.select("repeated_id"), "repeated-ids")
    if repeated.isEmpty():
        return kept
    repeated = broadcast_if_small(repeated)
    again = kept[id_col] == repeated.repeated_id
    hashed = F.xxhash64(*(F.col(name) for name, kind in docs.dtypes if "map<" not in kind and "variant" not in kind))
    once = kept.join(repeated, again, "left_semi").groupBy(id_col).agg(F.min_by(F.struct("*"), hashed).alias("row"))
    return kept.join(repeated, again, "left_anti").unionByName(once.select("row.*"))
