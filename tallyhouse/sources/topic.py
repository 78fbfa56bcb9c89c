"""The order topic: a Kafka topic, or envelope files standing in for one.

Both transports carry the broker's envelope schema, so every layer reads the
same columns whichever is used. The file transport keeps the envelope as
Parquet in a folder; a streaming read of that folder sees each new file once,
which gives the same replay and resume behaviour as a topic read from its
earliest offset.

The Kafka path needs the ``spark-sql-kafka`` connector matching the Spark
build on the classpath.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.schemas import ENVELOPE

DEFAULT_TOPIC = "retail-orders"


@dataclass(frozen=True)
class FileTopic:
    """Envelope Parquet files in ``folder`` standing in for a topic.

    ``folder`` may be a glob pattern for reading. ``max_files_per_trigger``
    cuts a backlog into several micro-batches.
    """

    folder: str
    name: str = DEFAULT_TOPIC
    partitions: int = 3
    max_files_per_trigger: int | None = None


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic read from its earliest offset, tolerating expired ones."""

    bootstrap_servers: str
    name: str = DEFAULT_TOPIC
    starting_offsets: str = "earliest"
    fail_on_data_loss: bool = False
    acks: str = "all"
    retries: int = 3
    max_offsets_per_trigger: int | None = None
    min_partitions: int | None = None


Topic = FileTopic | KafkaTopic


def kafka_read_options(topic: KafkaTopic) -> dict[str, str]:
    """Source options: subscribe from the earliest offset, skip lost ones."""
    options = {
        "kafka.bootstrap.servers": topic.bootstrap_servers,
        "subscribe": topic.name,
        "startingOffsets": topic.starting_offsets,
        "failOnDataLoss": str(topic.fail_on_data_loss).lower(),
    }
    if topic.max_offsets_per_trigger:
        options["maxOffsetsPerTrigger"] = str(topic.max_offsets_per_trigger)
    if topic.min_partitions:
        options["minPartitions"] = str(topic.min_partitions)
    return options


def kafka_write_options(topic: KafkaTopic) -> dict[str, str]:
    """Sink options: acknowledgement from all replicas, retried sends."""
    return {
        "kafka.bootstrap.servers": topic.bootstrap_servers,
        "topic": topic.name,
        "kafka.acks": topic.acks,
        "kafka.retries": str(topic.retries),
    }


def _file_reader(spark: SparkSession, topic: FileTopic, streaming: bool):
    reader = (spark.readStream if streaming else spark.read).schema(ENVELOPE)
    reader = reader.option("recursiveFileLookup", "true")
    if streaming and topic.max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(topic.max_files_per_trigger))
    return reader.format("parquet")


def read_topic(spark: SparkSession, topic: Topic, streaming: bool = True) -> DataFrame:
    """The topic's messages with the envelope schema, as a stream or a batch."""
    if isinstance(topic, KafkaTopic):
        reader = spark.readStream if streaming else spark.read
        options = kafka_read_options(topic)
        if not streaming:
            options.pop("maxOffsetsPerTrigger", None)
        return reader.format("kafka").options(**options).load().select(*ENVELOPE.fieldNames())
    return _file_reader(spark, topic, streaming).load(topic.folder).select(*ENVELOPE.fieldNames())


PUBLISH_PREFIX = "publish-"


def _publish_folders(spark: SparkSession, folder: str) -> list[str] | None:
    """Names of the topic's publish folders; None when the topic is absent."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    return sorted(
        status.getPath().getName()
        for status in fs.listStatus(path)
        if status.isDirectory() and status.getPath().getName().startswith(PUBLISH_PREFIX)
    )


def _next_publish(spark: SparkSession, topic: FileTopic) -> tuple[str, int]:
    """Folder name and first offset for the next publish to a file topic.

    Offsets only grow from one publish to the next, so the largest offset is
    in the newest publish folder and only that folder is read. A topic that
    holds only files written by other tools is read whole, once.
    """
    publishes = _publish_folders(spark, topic.folder)
    if publishes is None:
        return f"{PUBLISH_PREFIX}{0:010d}", 0
    if publishes:
        sequence = int(publishes[-1][len(PUBLISH_PREFIX):]) + 1
        newest = f"{topic.folder.rstrip('/')}/{publishes[-1]}"
        existing = spark.read.schema(ENVELOPE).parquet(newest)
    else:
        sequence = 0
        existing = read_topic(spark, topic, streaming=False)
    top = existing.agg(F.max("offset")).first()[0]
    return f"{PUBLISH_PREFIX}{sequence:010d}", 0 if top is None else int(top) + 1


def publish(values: DataFrame, topic: Topic) -> None:
    """Append one unkeyed message per row of ``values`` (a binary ``value``).

    To Kafka the broker assigns partition and offset. To envelope files each
    publish writes its own ``publish-<sequence>`` folder; each task's rows go
    to one of the topic's partitions, and offsets continue after the largest
    of the previous publish, so (topic, partition, offset) stays unique.
    Publishes to one file topic must not run concurrently.
    """
    if isinstance(topic, KafkaTopic):
        (
            values.select(F.lit(None).cast("binary").alias("key"), "value")
            .write.format("kafka")
            .options(**kafka_write_options(topic))
            .save()
        )
        return
    folder_name, base = _next_publish(values.sparkSession, topic)
    envelope = values.select(
        F.lit(None).cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic.name).alias("topic"),
        F.pmod(F.spark_partition_id(), F.lit(topic.partitions)).cast("int").alias("partition"),
        (F.lit(base) + F.monotonically_increasing_id()).cast("long").alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).cast("int").alias("timestampType"),
    )
    envelope.write.mode("errorifexists").parquet(f"{topic.folder.rstrip('/')}/{folder_name}")
