"""Bronze and Silver layer transforms.

Every function maps a DataFrame to a DataFrame and works the same on batch
and streaming input. The clock is an argument: by default each batch stamps
its rows with ``current_timestamp()``, which Spark folds into one value per
query or micro-batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.functions.dates import calendar_parts, parse_order_date
from tallyhouse.functions.json_codec import decode_record, value_text
from tallyhouse.functions.money import discount_amount, line_revenue, net_revenue
from tallyhouse.functions.rows import struct_fields_once
from tallyhouse.schemas import AMOUNT_FIELDS, BRONZE, DIMENSIONS, MESSAGE_ID, RECORD, RECORD_FIELDS, SILVER


def _clock(clock: Column | None) -> Column:
    return F.current_timestamp() if clock is None else clock.cast("timestamp")


def _parsed_once(text: Column, fields: list[str] = RECORD_FIELDS) -> Column:
    """The decoded record's fields, parsed once per message."""
    schema = T.StructType([RECORD[name] for name in fields])
    return struct_fields_once(decode_record(text, schema), schema)


def _record_columns(raw: Column, fields: list[str] = RECORD_FIELDS) -> list[Column]:
    """Record fields after parsing, with quoted infinities rejected.

    A producer writes non-finite amounts as the bare words NaN, Infinity and
    -Infinity; as a JSON string only "NaN" is accepted for an amount. Spark's
    parser also reads the strings "Infinity" and "-INF", so an infinite
    amount is checked against the raw text (only then, so the check is rare)
    and nulled when its value was quoted.
    """
    out = []
    for name in fields:
        column = F.col(name)
        if name in AMOUNT_FIELDS:
            quoted = raw.rlike(f'"{name}"\\s*:\\s*"')
            column = F.when((F.abs(column) == F.lit(float("inf"))) & quoted, F.lit(None)).otherwise(column)
        out.append(column.alias(name))
    return out


def decoded_messages(envelope: DataFrame) -> DataFrame:
    """Message id and the 20 decoded record fields of every message."""
    raw = value_text(F.col("value"))
    parsed = envelope.select(*MESSAGE_ID, raw.alias("_raw"), _parsed_once(raw))
    return parsed.select(*MESSAGE_ID, *_record_columns(F.col("_raw")))


def bronze_rows(
    envelope: DataFrame, clock: Column | None = None, keep_raw_value: bool = False
) -> DataFrame:
    """One Bronze row per message.

    Broker time, topic, partition and offset, then the decoded record, then
    ``ingestion_timestamp``. A malformed message keeps its row with all 20
    record fields null. With ``keep_raw_value`` the message text is kept as
    ``raw_value`` so nothing that failed to parse is lost.
    """
    raw = value_text(F.col("value"))
    staged = envelope.select(
        F.col("timestamp").alias("kafka_timestamp"),
        *MESSAGE_ID,
        raw.alias("_raw"),
        _clock(clock).alias("ingestion_timestamp"),
        _parsed_once(raw),
    )
    return staged.select(
        "kafka_timestamp",
        *MESSAGE_ID,
        *_record_columns(F.col("_raw")),
        "ingestion_timestamp",
        *([F.col("_raw").alias("raw_value")] if keep_raw_value else []),
    )


def enriched_rows(bronze: DataFrame) -> DataFrame:
    """Bronze rows with the parsed date, calendar parts and revenue columns.

    No row is dropped here; see :func:`quality_filter`.
    """
    return with_sales_columns(bronze.select(*BRONZE.fieldNames()))


def with_sales_columns(records: DataFrame) -> DataFrame:
    """Rows that hold a record, with ``OrderDate`` as a date and with calendar parts and revenue columns added."""
    return with_derived_columns(records.withColumn("OrderDate", parse_order_date(F.col("OrderDate"))))


def with_derived_columns(records: DataFrame) -> DataFrame:
    """Rows that hold a record with a date, with the calendar parts and revenue columns that follow from it."""
    revenue = line_revenue(F.col("Quantity"), F.col("UnitPrice"))
    discount_amt = discount_amount(revenue, F.col("Discount"))
    return records.select(
        "*",
        *[expr.alias(name) for name, expr in calendar_parts(F.col("OrderDate")).items()],
        revenue.alias("Revenue"),
        discount_amt.alias("DiscountAmount"),
        net_revenue(revenue, discount_amt).alias("NetRevenue"),
    )


def passes_quality(total_amount: Column, quantity: Column) -> Column:
    """Positive amount and positive quantity; null fails, NaN passes."""
    return (total_amount > 0) & (quantity > 0)


def quality_filter(rows: DataFrame) -> DataFrame:
    """Keep rows with ``TotalAmount > 0`` and ``Quantity > 0``.

    Order status plays no part, so cancelled and returned orders pass.
    """
    return rows.filter(passes_quality(F.col("TotalAmount"), F.col("Quantity")))


def silver_rows(bronze: DataFrame, clock: Column | None = None) -> DataFrame:
    """The Silver layer: enriched, quality-filtered rows with a processing time."""
    kept = quality_filter(enriched_rows(bronze))
    return kept.select(
        *[F.col(n) for n in SILVER.fieldNames() if n != "processing_timestamp"],
        _clock(clock).alias("processing_timestamp"),
    )


# What Gold's measures read of a record.
GOLD_FIELDS = ["OrderID", "CustomerID", *DIMENSIONS, "Quantity", "UnitPrice", "Discount", "TotalAmount"]


def gold_input_rows(envelope: DataFrame, clock: Column | None = None) -> DataFrame:
    """The Silver rows of a topic with only the columns that Gold reads.

    Both clock columns are ``clock``. The other record fields are not even
    parsed, which makes this much cheaper than Gold over whole Silver rows.
    """
    raw = value_text(F.col("value"))
    staged = envelope.select(
        F.col("timestamp").alias("kafka_timestamp"),
        *MESSAGE_ID,
        raw.alias("_raw"),
        _clock(clock).alias("processing_timestamp"),
        _parsed_once(raw, GOLD_FIELDS),
    )
    rows = quality_filter(
        staged.select("kafka_timestamp", *MESSAGE_ID, *_record_columns(F.col("_raw"), GOLD_FIELDS), "processing_timestamp")
    )
    revenue = line_revenue(F.col("Quantity"), F.col("UnitPrice"))
    return rows.withColumn("NetRevenue", net_revenue(revenue, discount_amount(revenue, F.col("Discount"))))


def category_orders(envelope: DataFrame, arrived: Column) -> DataFrame:
    """The ``Category`` of each message in lower case without outer spaces, and when it ``arrived``.

    The category is null where Silver would not hold the message.
    """
    fields = ["Category", "Quantity", "TotalAmount"]
    raw = value_text(F.col("value"))
    staged = envelope.select(arrived.alias("arrived"), raw.alias("_raw"), _parsed_once(raw, fields))
    rows = staged.select("arrived", *_record_columns(F.col("_raw"), fields))
    counted = passes_quality(F.col("TotalAmount"), F.col("Quantity"))
    return rows.select(F.when(counted, F.lower(F.trim("Category"))).alias("Category"), "arrived")
