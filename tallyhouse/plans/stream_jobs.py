"""Streaming jobs: the topic source, Bronze and Silver streams, sinks and runs.

Each job runs its streams over the order topic under the session's work
root, as bounded (``availableNow``) runs or on their periodic triggers until
caught up, then returns the written folder read back, which only includes
committed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.layers import bronze_rows, silver_rows
from tallyhouse.plans.tables import order_topic, read_messages
from tallyhouse.schemas import ENVELOPE, GOLD
from tallyhouse.session import new_work_dir
from tallyhouse.sinks.layer_files import write_bronze, write_silver
from tallyhouse.sinks.silver_folder import read_silver_folder
from tallyhouse.sources.bronze_files import read_bronze
from tallyhouse.sources.topic import read_topic
from tallyhouse.streaming.layers import (
    LakePaths,
    LayerPaths,
    run_medallion,
    start_bronze,
    start_gold,
    start_silver,
)


def topic_stream_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic read as a stream from the earliest offset, as written out."""
    work = new_work_dir(spark, "topic-stream")
    query = (
        read_topic(spark, order_topic(tables_dir))
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{work}/_checkpoint")
        .trigger(availableNow=True)
        .start(f"{work}/messages")
    )
    query.awaitTermination()
    return spark.read.schema(ENVELOPE).parquet(f"{work}/messages")


def bronze_stream_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the topic into Bronze JSON lines and read the folder back."""
    lake = LakePaths.under(new_work_dir(spark, "bronze-stream"))
    start_bronze(read_topic(spark, order_topic(tables_dir)), lake.bronze, available_now=True).awaitTermination()
    return read_bronze(spark, lake.bronze.data)


def bronze_sink_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append Bronze rows to a JSON folder in one batch and read it back."""
    folder = f"{new_work_dir(spark, 'bronze-sink')}/bronze"
    write_bronze(bronze_rows(read_messages(spark, tables_dir)), folder)
    return read_bronze(spark, folder)


def silver_stream_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the topic into Silver Parquet by Year and Month; read it back."""
    lake = LakePaths.under(new_work_dir(spark, "silver-stream"))
    start_silver(read_topic(spark, order_topic(tables_dir)), lake.silver, available_now=True).awaitTermination()
    return read_silver_folder(spark, lake.silver.data)


def silver_sink_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append Silver rows to a partitioned folder in one batch; read it back."""
    folder = f"{new_work_dir(spark, 'silver-sink')}/silver"
    write_silver(silver_rows(bronze_rows(read_messages(spark, tables_dir))), folder)
    return read_silver_folder(spark, folder)


def gold_sink_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event-time Gold appended to its folder, started twice on one checkpoint.

    The second start finds no new input and must add nothing, so each
    closed group appears once.
    """
    work = new_work_dir(spark, "gold-sink")
    paths = LayerPaths(f"{work}/gold", f"{work}/_checkpoints/gold")
    for _ in range(2):
        start_gold(
            read_topic(spark, order_topic(tables_dir)),
            paths,
            available_now=True,
            time_col="kafka_timestamp",
        ).awaitTermination()
    return spark.read.schema(GOLD).parquet(paths.data)


def _layer_counts(spark: SparkSession, lake: LakePaths) -> DataFrame:
    bronze = read_bronze(spark, lake.bronze.data).agg(F.count(F.lit(1)).alias("rows"))
    silver = read_silver_folder(spark, lake.silver.data).agg(F.count(F.lit(1)).alias("rows"))
    return bronze.select(F.lit("bronze").alias("layer"), "rows").unionByName(
        silver.select(F.lit("silver").alias("layer"), "rows")
    )


def incremental_layer_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the three layers on their periodic triggers until caught up.

    They are stopped once they have processed everything available, which is
    the state that a bounded run also reaches. One row for Bronze and Silver.
    """
    lake = LakePaths.under(new_work_dir(spark, "incremental"))
    topic = order_topic(tables_dir)
    queries = [
        start_bronze(read_topic(spark, topic), lake.bronze),
        start_silver(read_topic(spark, topic), lake.silver),
        start_gold(read_topic(spark, topic), lake.gold),
    ]
    try:
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    return _layer_counts(spark, lake)


def medallion_run_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the three layer streams concurrently to completion; rows per layer."""
    lake = LakePaths.under(new_work_dir(spark, "medallion"))
    run_medallion(spark, order_topic(tables_dir), lake, available_now=True)
    return _layer_counts(spark, lake)
