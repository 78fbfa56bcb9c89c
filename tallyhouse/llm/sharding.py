"""Shards of near equal size by way of a fixed number of virtual slots.

A record's hash names its slot for good. What changes is a small map from
slots to shards, kept in versions: it is made from the bytes in each slot, and
rebalancing edits as few of its entries as it can.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 8192
RECORD_BYTES = 8  # of each record besides its text
ORDER_ROWS = 4096  # rows of a given order that are numbered together


def slot_of(*columns: Column | str, slots: int = SLOTS) -> Column:
    """The virtual slot of a record, by a hash of the columns that identify it."""
    return F.pmod(F.xxhash64(*columns), F.lit(slots)).cast("int")


def assign_slots(slot_bytes: dict[int, int], shards: int, current: dict[int, int] | None = None) -> dict[int, int]:
    """Map slots to shards so that the shards' bytes are near equal.

    ``current`` is the map to edit: slots leave only shards that hold more
    than their part or no longer exist. Without it, all slots are dealt, the
    largest first, each to the shard with the fewest bytes.
    """
    fair = sum(slot_bytes.values()) / shards
    held: list[list[tuple[int, int]]] = [[] for _ in range(shards)]
    free = []
    for slot, size in slot_bytes.items():
        shard = (current or {}).get(slot, shards)
        (held[shard] if shard < shards else free).append((size, slot))
    for slots in held:
        excess = sum(size for size, _ in slots) - fair
        kept = []
        for size, slot in sorted(slots, reverse=True):
            if size <= excess:
                excess -= size
                free.append((size, slot))
            else:
                kept.append((size, slot))
        slots[:] = kept
    loads = [(sum(size for size, _ in slots), len(slots), shard) for shard, slots in enumerate(held)]
    heapq.heapify(loads)
    for size, slot in sorted(free, key=lambda x: (-x[0], x[1])):
        load, count, shard = heapq.heappop(loads)
        held[shard].append((size, slot))
        heapq.heappush(loads, (load + size, count + 1, shard))
    return {slot: shard for shard, slots in enumerate(held) for _, slot in slots}


def write_slot_map(spark: SparkSession, path: str, assignment: dict[int, int], version: int) -> None:
    """Store one version of a slot map; an existing version is an error."""
    rows = sorted(assignment.items())
    spark.createDataFrame(rows, "slot int, shard int").coalesce(1).write.parquet(f"{path}/version={version}")


def read_slot_map(spark: SparkSession, path: str, version: int) -> dict[int, int]:
    return {r.slot: r.shard for r in spark.read.parquet(f"{path}/version={version}").collect()}


def shard_documents(
    docs: DataFrame,
    shards: int,
    map_path: str,
    version: int = 1,
    slots: int = SLOTS,
    id_col: str = "doc_id",
    text_col: str = "text",
    order_col: str | None = None,
) -> DataFrame:
    """Deal documents to ``shards`` shards of near equal bytes.

    Returns the rows of ``docs`` as a struct ``doc`` with ``size`` (UTF-8 bytes
    of the text, a null having none, and 8 more), ``virtual_slot``, ``shard``
    and ``place``, which counts the rows of each shard from 0. The slot map is
    stored under ``map_path`` as ``version``; from version 2 on, it is the
    version before, rebalanced.

    ``order_col`` names a column that numbers the rows from 0. The places of
    each shard then follow it, so a shard read from its beginning is a sample of
    that order; without it, they follow the slots.

    The slot hashes id and text, so neither a frequent text nor many null ids
    crowd one slot; only rows that repeat both share one. Per slot there is
    one number for the driver to see, whatever the size of the input.
    """
    spark = docs.sparkSession
    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long") + RECORD_BYTES
    sized = docs.select(
        F.struct("*").alias("doc"), size.alias("size"), slot_of(id_col, text_col, slots=slots).alias("virtual_slot")
    )
    totals = sized.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).collect()
    current = read_slot_map(spark, map_path, version - 1) if version > 1 else None
    filled = {r.virtual_slot: r.bytes for r in totals}
    assignment = assign_slots({slot: filled.get(slot, 0) for slot in range(slots)}, shards, current)
    write_slot_map(spark, map_path, assignment, version)

    rows, begins, ahead = {r.virtual_slot: r.rows for r in totals}, [], [0] * shards
    for slot, shard in sorted(assignment.items()):
        begins.append((slot, shard, ahead[shard]))
        ahead[shard] += rows.get(slot, 0)
    places = spark.createDataFrame(begins, "virtual_slot int, shard int, begin long")
    if order_col is not None:
        return _placed_in_order(sized.join(F.broadcast(places.drop("begin")), "virtual_slot"), f"doc.{order_col}", f"doc.{id_col}")
    in_slot = Window.partitionBy("virtual_slot").orderBy(F.col(f"doc.{id_col}"), F.col("size"))
    numbered = sized.withColumn("nth", F.row_number().over(in_slot))
    return numbered.join(F.broadcast(places), "virtual_slot").select(
        "doc", "size", "virtual_slot", "shard", (F.col("begin") + F.col("nth") - 1).alias("place")
    )


def _placed_in_order(dealt: DataFrame, order: str, tie: str) -> DataFrame:
    """Number the rows of each shard by ``order``, in many short ranges, so that no shard is a single task."""
    dealt = dealt.withColumn("range", F.coalesce(F.floor(F.col(order) / ORDER_ROWS), F.lit(-1)))
    before = Window.partitionBy("shard").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    counts = dealt.groupBy("shard", "range").agg(F.count("*").alias("rows"))
    begins = counts.select("shard", "range", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("begin"))
    in_range = Window.partitionBy("shard", "range").orderBy(order, tie)
    return dealt.withColumn("nth", F.row_number().over(in_range)).join(begins, ["shard", "range"]).select(
        "doc", "size", "virtual_slot", "shard", (F.col("begin") + F.col("nth") - 1).alias("place")
    )
