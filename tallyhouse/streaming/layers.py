"""Structured Streaming queries that keep the lake layers up to date.

Each layer is its own query with its own checkpoint, so each resumes after a
stop exactly where it left off: the file sinks' commit logs make output
exactly-once for readers that read the folder root. Bronze and Silver append
every 10 seconds; Gold keeps per-window state and appends a group once,
when the watermark closes its window, every 30 seconds. A bounded run
(``available_now``) processes everything available and stops.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.gold import WATERMARK_DELAY, WINDOW, gold_measures
from tallyhouse.operators.layers import bronze_rows, gold_input_rows, silver_rows
from tallyhouse.schemas import DIMENSIONS, SILVER_PARTITIONS
from tallyhouse.sinks.layer_files import BRONZE_WRITE_OPTIONS
from tallyhouse.sources.topic import Topic, read_topic

BRONZE_TRIGGER = "10 seconds"
SILVER_TRIGGER = "10 seconds"
GOLD_TRIGGER = "30 seconds"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class LayerPaths:
    """Output and checkpoint folders of one layer."""

    data: str
    checkpoint: str


@dataclass(frozen=True)
class LakePaths:
    """Folders of the three layers under one root."""

    bronze: LayerPaths
    silver: LayerPaths
    gold: LayerPaths

    @classmethod
    def under(cls, root: str) -> "LakePaths":
        root = root.rstrip("/")
        return cls(
            *[
                LayerPaths(f"{root}/{layer}", f"{root}/_checkpoints/{layer}")
                for layer in ("bronze", "silver", "gold")
            ]
        )


def _trigger(writer, interval: str, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=interval
    )


def start_bronze(
    messages: DataFrame,
    paths: LayerPaths,
    available_now: bool = False,
    interval: str = BRONZE_TRIGGER,
    keep_raw_value: bool = False,
    name: str | None = None,
) -> StreamingQuery:
    """Append Bronze rows of a message stream as JSON lines."""
    writer = (
        bronze_rows(messages, keep_raw_value=keep_raw_value)
        .writeStream.format("json")
        .options(**BRONZE_WRITE_OPTIONS)
        .outputMode("append")
        .option("checkpointLocation", paths.checkpoint)
    )
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, interval, available_now).start(paths.data)


def start_silver(
    messages: DataFrame,
    paths: LayerPaths,
    available_now: bool = False,
    interval: str = SILVER_TRIGGER,
    name: str | None = None,
) -> StreamingQuery:
    """Append Silver rows of a message stream as Parquet by Year and Month.

    Each micro-batch is rebalanced on Year and Month: small months share a
    task and give one file each, and a month that holds most of a batch is
    spread over as many tasks as its size asks for.
    """
    writer = (
        silver_rows(bronze_rows(messages))
        .hint("rebalance", *SILVER_PARTITIONS)
        .writeStream.format("parquet")
        .partitionBy(*SILVER_PARTITIONS)
        .outputMode("append")
        .option("checkpointLocation", paths.checkpoint)
    )
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, interval, available_now).start(paths.data)


def gold_stream_rows(
    messages: DataFrame,
    time_col: str = "processing_timestamp",
    duration: str = WINDOW,
    watermark_delay: str = WATERMARK_DELAY,
    dimensions: Sequence[str] = DIMENSIONS,
    clock: Column | None = None,
) -> DataFrame:
    """Watermarked Gold aggregate of a message stream.

    ``processing_timestamp`` windows by when the batch ran, or by ``clock``, a
    column of the messages; pass ``kafka_timestamp`` to window by broker time,
    which makes replays give the same windows and lets late rows be dropped.
    """
    return gold_measures(
        gold_input_rows(messages, clock),
        time_col=time_col,
        duration=duration,
        watermark_delay=watermark_delay,
        dimensions=dimensions,
    )


@contextmanager
def _shuffle_partitions(spark: SparkSession, count: int | None) -> Iterator[None]:
    """Queries started inside shuffle into ``count`` partitions; None leaves the session's setting."""
    before = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, str(count or before))
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, before)


def start_gold(
    messages: DataFrame,
    paths: LayerPaths,
    available_now: bool = False,
    interval: str = GOLD_TRIGGER,
    time_col: str = "processing_timestamp",
    watermark_delay: str = WATERMARK_DELAY,
    name: str | None = None,
    clock: Column | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Append closed Gold windows as unpartitioned Parquet.

    Every batch reads and writes files for each partition of the state, even
    an empty one. Gold's state is small, so ``state_partitions`` need not be
    more than the cores; by default it is the session's number of shuffle
    partitions. A checkpoint keeps the number it was started with.
    """
    writer = (
        gold_stream_rows(messages, time_col=time_col, watermark_delay=watermark_delay, clock=clock)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", paths.checkpoint)
    )
    if name:
        writer = writer.queryName(name)
    with _shuffle_partitions(messages.sparkSession, state_partitions):
        return _trigger(writer, interval, available_now).start(paths.data)


def append_available(rows: DataFrame, paths: LayerPaths) -> DataFrame:
    """Append what a stream gives so far to a Parquet folder, and read the folder back.

    A later call on the same folders goes on where this one stopped.
    """
    writer = rows.writeStream.format("parquet").outputMode("append").option("checkpointLocation", paths.checkpoint)
    writer.trigger(availableNow=True).start(paths.data).awaitTermination()
    return rows.sparkSession.read.schema(rows.schema).parquet(paths.data)


class StreamFailure(RuntimeError):
    """A layer query failed; the other layers were stopped."""


def await_all(queries: Sequence[StreamingQuery], poll_seconds: int = 1) -> None:
    """Wait for the given queries; if one fails, stop the others and raise.

    Returns when every query has ended cleanly, which only bounded runs do.
    Other queries of the session play no part.
    """
    pending = list(queries)
    try:
        while pending:
            pending = [q for q in pending if not q.awaitTermination(poll_seconds)]
    except StreamingQueryException as error:
        raise StreamFailure(f"a layer stream failed: {error}") from error
    finally:
        for query in queries:
            query.stop()


def run_medallion(
    spark: SparkSession,
    topic: Topic,
    lake: LakePaths,
    available_now: bool = False,
    gold_time_col: str = "processing_timestamp",
) -> list[StreamingQuery]:
    """Feed Bronze, Silver and Gold from one topic as three concurrent queries.

    Blocks until all end (bounded runs) or one fails, in which case the
    others are stopped and :class:`StreamFailure` is raised.
    """
    queries: list[StreamingQuery] = []
    try:
        queries.append(start_bronze(read_topic(spark, topic), lake.bronze, available_now))
        queries.append(start_silver(read_topic(spark, topic), lake.silver, available_now))
        queries.append(
            start_gold(read_topic(spark, topic), lake.gold, available_now, time_col=gold_time_col)
        )
    except Exception:
        for q in queries:
            q.stop()
        raise
    await_all(queries)
    return queries
