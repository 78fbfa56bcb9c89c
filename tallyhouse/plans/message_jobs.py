"""Per-message jobs over the order topic: decoding, Bronze rows, Silver columns.

Each job reads the topic's messages as a batch and returns one row per
message keyed by (topic, partition, offset), so every Silver rule can be
checked on its own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.layers import (
    bronze_rows,
    decoded_messages,
    enriched_rows,
    quality_filter,
    silver_rows,
)
from tallyhouse.plans.tables import read_messages
from tallyhouse.schemas import MESSAGE_ID


def decoded_order_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message id and the 20 decoded record fields."""
    return decoded_messages(read_messages(spark, tables_dir))


def bronze_projection_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Bronze row of every message."""
    return bronze_rows(read_messages(spark, tables_dir))


def bronze_rows_with_raw_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows that also keep the message text."""
    return bronze_rows(read_messages(spark, tables_dir), keep_raw_value=True)


def audit_clock_columns(
    spark: SparkSession, tables_dir: str, clock: dt.datetime | None = None
) -> DataFrame:
    """Ingestion and processing time stamped on every message by its batch.

    Without ``clock`` each stamp is the batch's own ``current_timestamp()``;
    with it, every row carries the given instant.
    """
    fixed = None if clock is None else F.lit(clock).cast("timestamp")
    silver_clock = F.current_timestamp() if fixed is None else fixed
    bronze = bronze_rows(read_messages(spark, tables_dir), clock=fixed)
    return bronze.select(*MESSAGE_ID, "ingestion_timestamp", silver_clock.alias("processing_timestamp"))


def _enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enriched_rows(bronze_rows(read_messages(spark, tables_dir)))


def parsed_order_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order date of every message; null when not a yyyy-MM-dd day."""
    return _enriched(spark, tables_dir).select(*MESSAGE_ID, "OrderDate")


def order_calendar_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year, month, quarter and day of week of every message's order date."""
    return _enriched(spark, tables_dir).select(*MESSAGE_ID, "Year", "Month", "Quarter", "DayOfWeek")


def line_revenue_by_message(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantity times unit price for every message."""
    return _enriched(spark, tables_dir).select(*MESSAGE_ID, "Revenue")


def discount_amount_by_message(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue times the discount fraction for every message."""
    return _enriched(spark, tables_dir).select(*MESSAGE_ID, "DiscountAmount")


def net_revenue_by_message(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue minus discount amount for every message."""
    return _enriched(spark, tables_dir).select(*MESSAGE_ID, "NetRevenue")


def quality_passing_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids of the messages that pass the Silver quality filter."""
    decoded = decoded_messages(read_messages(spark, tables_dir))
    return quality_filter(decoded).select(*MESSAGE_ID)


def silver_batch_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows of every message, computed as a batch."""
    return silver_rows(bronze_rows(read_messages(spark, tables_dir)))
