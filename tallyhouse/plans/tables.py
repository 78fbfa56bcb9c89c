"""Locating the raw input tables of a lake deployment.

A tables folder holds one Parquet dataset per raw input: ``order_text`` (the
order export as read by header), ``order_messages`` (the order topic's
envelopes), ``message_arrivals`` (when the broker got each of them),
``bronze_lines`` (JSON lines of an older Bronze folder), ``minute_kpis`` (the
Gold folder of an earlier streaming run) and ``events`` (what users did).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.schemas import ENVELOPE
from tallyhouse.sources.topic import FileTopic

ORDER_TEXT = "order_text"
ORDER_MESSAGES = "order_messages"
BRONZE_LINES = "bronze_lines"
MINUTE_KPIS = "minute_kpis"
MESSAGE_ARRIVALS = "message_arrivals"
EVENTS = "events"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A raw table with the schema of its files."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order topic's messages as a batch, with the envelope schema."""
    return spark.read.schema(ENVELOPE).parquet(table_path(tables_dir, ORDER_MESSAGES))


def order_topic(tables_dir: str) -> FileTopic:
    """The ``order_messages`` dataset read as the order topic.

    The dataset may be one file or a folder of files. A stream accepts a
    single file only as the match of a glob pattern, so the path is one.
    """
    return FileTopic(folder=_pattern(table_path(tables_dir, ORDER_MESSAGES)))


def stream_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A raw table as a stream of its files."""
    schema = read_table(spark, tables_dir, name).schema
    return spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(_pattern(table_path(tables_dir, name)))


def _pattern(path: str) -> str:
    """A pattern that only the path itself matches."""
    return f"{path[:-1]}[{path[-1]}]"
