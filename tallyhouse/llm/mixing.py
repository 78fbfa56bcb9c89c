"""Interleaving of sources by target weight, with Pfair scheduling.

Each source's documents come in blocks. Of a source with weight w, block j
(from 0) is released at slot floor(j / w) and due by slot ceil((j + 1) / w).
Taking the released block that is due first keeps every source less than one
block away from its target at every moment.

Releases and deadlines come from the weights themselves over a whole stretch,
which ends when a source runs out; the others then go on in proportion to
their weights, so no document is lost. The order takes one number for each
block, and there are at most a million blocks: beyond 16 million documents,
blocks grow with the table. The driver thus plans any table in seconds.
"""

from __future__ import annotations

import heapq
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BITS = 12  # a source's documents are counted in 4,096 ranges of their hash
UNITS = 1 << 60  # weights are compared as whole numbers, so that no rounding adds up
PIECE_BLOCKS = 1024
MOST_BLOCKS = 1_000_000


def block_slots(blocks: dict, weights: dict) -> dict:
    """The slots that each source's blocks take until one source has none left: earliest deadline first."""
    if len(blocks) == 1:
        return {name: np.arange(n) for name, n in blocks.items()}
    names, total = sorted(blocks, key=str), sum(weights[k] for k in blocks)
    units = [max(1, round(weights[k] / total * UNITS)) for k in names]
    whole, counts = sum(units), [blocks[k] for k in names]
    slots = [array("q") for _ in names]
    ready, waiting = [(-(-whole // n), i) for i, n in enumerate(units)], []
    heapq.heapify(ready)
    slot = 0
    while True:
        while waiting and waiting[0][0] <= slot:
            heapq.heappush(ready, heapq.heappop(waiting)[1:])
        _, i = heapq.heappop(ready)
        slots[i].append(slot)
        slot += 1
        j = len(slots[i])
        if j == counts[i]:
            return {name: np.array(x, np.int64) for name, x in zip(names, slots, strict=True)}
        heapq.heappush(waiting, (j * whole // units[i], -(-(j + 1) * whole // units[i]), i))


@dataclass(frozen=True)
class Stretch:
    """A source's blocks between two moments at which some source runs out."""

    source: object
    first: int  # block of the source
    end: int
    begins: np.ndarray  # row of the whole mix at which each block begins
    weight: float


def block_size(rows: int, least: int) -> int:
    """Rows in a block: ``least``, or more where that would give too many blocks to plan."""
    return max(least, -(-rows // MOST_BLOCKS))


def stretches(rows: dict, weights: dict, block_rows: int) -> Iterator[Stretch]:
    """Plan the mix of sources with the given row counts."""
    blocks = {k: -(-n // block_rows) for k, n in rows.items() if n}
    done, row = dict.fromkeys(blocks, 0), 0
    while left := {k: n - done[k] for k, n in blocks.items() if done[k] < n}:
        slots, total = block_slots(left, weights), sum(weights[k] for k in left)
        for k, taken in slots.items():
            yield Stretch(k, done[k], done[k] + len(taken), row + taken * block_rows, weights[k] / total)
            done[k] += len(taken)
        # the block that ends a stretch is its source's last, and the only one that may be short
        last = next(k for k in left if done[k] == blocks[k])
        row += sum(map(len, slots.values())) * block_rows - (blocks[last] * block_rows - rows[last])


def plan_table(plan: Iterator[Stretch]) -> pa.Table:
    """The stretches in pieces of at most ``PIECE_BLOCKS`` blocks, to be found by source and piece."""
    pieces = []
    for s in plan:
        for piece in range(s.first // PIECE_BLOCKS, -(-s.end // PIECE_BLOCKS)):
            first, end = max(s.first, piece * PIECE_BLOCKS), min(s.end, (piece + 1) * PIECE_BLOCKS)
            if first < end:
                pieces.append((s.source, piece, first, end, s.weight, s.begins[first - s.first : end - s.first]))
    names = ["of", "part", "first", "end", "weight", "begins"]
    kinds = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.list_(pa.int64())]
    columns = zip(*pieces, strict=True) if pieces else [()] * len(names)
    return pa.table([pa.array(list(x), kind) for x, kind in zip(columns, kinds, strict=True)], names)


def mix_sources(
    docs: DataFrame,
    weights: dict | None = None,
    block_rows: int = 16,
    damping: float = 0.7,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Give each document its place in a mix of the sources by weight.

    Returns the rows of ``docs`` as a struct ``doc`` with ``source``,
    ``weight`` (the source's share where the document stands) and
    ``position``, which counts all rows from 0. Within a source, the order is
    that of a hash of the id, so equal tables are mixed equally.

    ``weights`` has a weight above 0 for each source, a null source being one
    of them; without it, a source weighs its row count to the power
    ``damping``. The sources are as few as a list of weights can be; their
    sizes don't matter. Blocks have ``block_rows`` rows, or a millionth of the
    table's if that is more.
    """
    spark = docs.sparkSession
    hashed = docs.select(
        F.struct("*").alias("doc"), F.col(source_col).cast("string").alias("source"), F.xxhash64(id_col).alias("key")
    ).withColumn("bucket", F.shiftright("key", 64 - BUCKET_BITS))
    counts = hashed.groupBy("source", "bucket").agg(F.count("*").alias("rows"))
    rows = {r.source: r.rows for r in counts.groupBy("source").agg(F.sum("rows").alias("rows")).collect()}
    weights = weights or {k: n**damping for k, n in rows.items()}
    if missing := [k for k in rows if not weights.get(k, 0) > 0]:
        raise ValueError(f"sources without a weight above 0: {missing[:10]}")

    block_rows = block_size(sum(rows.values()), block_rows)

    # A source's rows are numbered by range of the hash, so that a large source is no single task.
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    begins = counts.select("source", "bucket", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("begin"))
    begins = begins.select(F.col("source").alias("of"), F.col("bucket").alias("range"), "begin")
    in_bucket = Window.partitionBy("source", "bucket").orderBy("key", f"doc.{id_col}")
    numbered = (
        hashed.withColumn("nth", F.row_number().over(in_bucket) - 1)
        .join(begins, F.col("source").eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("range")))
        .select("doc", "source", (F.col("begin") + F.col("nth")).alias("nth"))
        .withColumn("block", F.floor(F.col("nth") / block_rows))
    )
    # eight bytes a block, so never more than a few megabytes
    plan = F.broadcast(spark.createDataFrame(plan_table(stretches(rows, weights, block_rows))))
    here = F.col("source").eqNullSafe(F.col("of")) & (F.floor(F.col("block") / PIECE_BLOCKS) == F.col("part"))
    here &= (F.col("block") >= F.col("first")) & (F.col("block") < F.col("end"))
    begin = F.get("begins", (F.col("block") - F.col("first")).cast("int"))
    return numbered.join(plan, here).select("doc", "source", "weight", (begin + F.col("nth") % block_rows).alias("position"))


def in_mixed_order(docs: DataFrame, position_col: str | None = None, **options) -> DataFrame:
    """The rows of ``docs`` in the order of their mix, over partitions and within them.

    ``position_col`` names a column to add with each row's position; it
    replaces a column of that name.
    """
    mixed = mix_sources(docs, **options).repartitionByRange("position").sortWithinPartitions("position")
    if position_col is None:
        return mixed.select("doc.*")
    kept = [mixed["doc"][name].alias(name) for name in docs.columns if name.lower() != position_col.lower()]
    return mixed.select(*kept, F.col("position").alias(position_col))
