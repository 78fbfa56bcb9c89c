"""Near duplicates by SimHash fingerprints that differ in few bits.

Every pair of different fingerprints within the radius is found: fingerprints
lie in tiles, and two tiles are compared whole with exclusive-or and bit
counts. Changing one bit changes the number of ones in one part of a
fingerprint by one, so two tiles whose population counts lie further apart
than the radius hold no pair and are skipped.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.components import component_labels, connected_components
from tallyhouse.llm.work_tables import join_spread, saved

BITS = 64
PARTS = 4  # population counts are taken of 16 bits each
TILE = 4096
TILES_PER_TASK = 64
ROWS_AT_ONCE = 64
SEED = 42


def text_fingerprint(text: bytes, words: int = 3) -> int:
    """SimHash of a text's shingles of some words, repeats included.

    A bit is set if more than half of the shingles' hashes (XXH64) have it. A
    text of fewer words is one shingle; without any word all bits are clear.
    """
    joined = b" ".join(text.lower().split())  # bytes know ASCII letters and white space only
    if not joined:
        return 0
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts, ends = [0, *(gaps + 1).tolist()], [*gaps.tolist(), len(joined)]
    ends = ends[words - 1 :] or ends[-1:]
    ones, count = np.zeros(BITS, np.int64), len(ends)
    for first in range(0, count, 1 << 16):
        some = zip(starts[first : first + (1 << 16)], ends[first : first + (1 << 16)], strict=False)
        hashes = np.array([xxhash.xxh64_intdigest(joined[i:j], SEED) for i, j in some], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def fingerprint(text: Column, words: int = 3) -> Column:
    """The fingerprints of whole texts as signed longs; a null is an empty text."""

    @F.arrow_udf("long")
    def prints(texts: pa.Array) -> pa.Array:
        found = (text_fingerprint(x.as_py() or b"", words) for x in texts)
        return pa.array(np.fromiter(found, np.uint64, len(texts)).view(np.int64))

    return prints(text.cast("binary"))


def neighbour_steps(radius: int) -> list[int]:
    """How far apart the cells of two fingerprints within ``radius`` bits can be, once for each pair of cells."""
    spans = itertools.product(range(-radius, radius + 1), repeat=PARTS)
    near = (sum(step << (8 * part) for part, step in enumerate(span)) for span in spans if sum(map(abs, span)) <= radius)
    return sorted(step for step in near if step >= 0)


def _cell(fingerprint: Column) -> Column:
    """The population counts of a fingerprint's parts as one number, a byte for each."""
    width = BITS // PARTS
    counts = [F.bit_count(F.shiftrightunsigned(fingerprint, width * part).bitwiseAND(F.lit((1 << width) - 1))) for part in range(PARTS)]
    return sum((count.cast("long") * (1 << (8 * part)) for part, count in enumerate(counts)), F.lit(0).cast("long"))


def near_links(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the fingerprints of two tiles as all pairs within the radius do.

    There are fewer links than fingerprints, also among near copies that all resemble each other.
    """
    values = np.concatenate([left, right])
    vertices = np.arange(len(values))
    a, b = vertices[:0], vertices[:0]
    for first in range(0, len(left), ROWS_AT_ONCE):
        i, j = np.nonzero(np.bitwise_count((left[first : first + ROWS_AT_ONCE, None] ^ right).view(np.uint64)) <= radius)
        if len(i):
            labels = component_labels(len(values), np.concatenate([a, i + first]), np.concatenate([b, j + len(left)]))
            a = np.flatnonzero(labels < vertices)
            b = labels[a]
    a, b = values[a], values[b]
    return a[a != b], b[a != b]


def fingerprint_links(prints: DataFrame, radius: int = 3) -> DataFrame:
    """Links ``a`` and ``b`` that connect all fingerprints within ``radius`` bits of each other.

    ``prints`` has each ``fingerprint`` once. Fingerprints of equal population
    counts share a cell, which is cut into tiles of a few thousand; there are
    at most 17^4 cells, whose sizes are broadcast.
    """
    prints = saved(prints.select("fingerprint", _cell(F.col("fingerprint")).alias("cell")), "cells")
    sizes = prints.groupBy("cell").agg(F.ceil(F.count("*") / TILE).alias("tiles"))
    tile = F.pmod(F.xxhash64("fingerprint"), "tiles").alias("tile")
    tiles = prints.join(F.broadcast(sizes), "cell").groupBy("cell", tile).agg(F.collect_list("fingerprint").alias("prints"))
    tiles = saved(tiles, "tiles")
    steps = F.explode(F.array(*[F.lit(step).cast("long") for step in neighbour_steps(radius)])).alias("step")
    left = tiles.select("cell", F.col("tile").alias("left_tile"), F.col("prints").alias("left"), steps)
    left = left.select((F.col("cell") + F.col("step")).alias("cell"), "step", "left_tile", "left").join(F.broadcast(sizes), "cell")
    left = left.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)).alias("tile")).where("step > 0 OR left_tile <= tile")
    # small tiles take long for their size, so the number of tasks follows that of the tiles
    tasks = max(int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions")), tiles.count() // TILES_PER_TASK)
    pairs = left.repartition(tasks, "cell", "tile").join(tiles.repartition(tasks, "cell", "tile"), ["cell", "tile"])
    pairs = pairs.select("left", F.col("prints").alias("right"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [(side.offsets.to_numpy(), side.values.to_numpy()) for side in batch.columns]
            for row in range(batch.num_rows):
                a, b = near_links(*(values[ends[row] : ends[row + 1]] for ends, values in sides), radius)
                if len(a):
                    yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return pairs.mapInArrow(compare, "a long, b long").distinct()


def simhash_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3, radius: int = 3) -> DataFrame:
    """Group the documents that chains of near fingerprints connect.

    Returns each row's id and ``fingerprint`` (a signed long) with
    ``component_id``, the smallest id in its group. Rows that repeat an id
    each have their own text and group; rows without an id link others, but
    give no group its name, so a group of such rows alone has a null.
    """
    prints = saved(docs.select(F.col(id_col), fingerprint(F.col(text_col), words).alias("fingerprint")), "fingerprints")
    kinds = saved(prints.groupBy("fingerprint").agg(F.min(id_col).alias("least")), "fingerprint-ids")
    groups = saved(connected_components(saved(fingerprint_links(kinds, radius), "near-links")), "fingerprint-groups")
    kinds = kinds.join(groups.withColumnRenamed("vertex", "fingerprint"), "fingerprint", "left")
    kinds = saved(kinds.withColumn("component", F.coalesce("component", "fingerprint")), "grouped-fingerprints")
    names = kinds.groupBy("component").agg(F.min("least").alias("component_id"))
    named = join_spread(kinds.select("fingerprint", "component"), names, "component")
    return join_spread(prints, named.select("fingerprint", "component_id"), "fingerprint")
