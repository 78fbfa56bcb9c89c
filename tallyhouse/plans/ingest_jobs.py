"""Jobs over the order export: typing, rejects, counts, encoding, publishing.

Each job takes a session and the tables folder and returns a DataFrame.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.ingest import (
    SOURCE_FILE,
    accepted_count,
    accepted_from_staged,
    encoded_records,
    reconcile_by_file,
    rejected_from_staged,
    rejected_records,
    rejection_reasons,
    require_record_fields,
    roundtrip_mismatches,
    typed_records,
    with_typing,
)
from tallyhouse.plans.tables import ORDER_TEXT, read_table
from tallyhouse.session import new_work_dir
from tallyhouse.sources.topic import DEFAULT_TOPIC, FileTopic, Topic, publish, read_topic
from tallyhouse.functions.json_codec import encode_record


def typed_order_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order rows that type cleanly into the 20-field record."""
    return typed_records(read_table(spark, tables_dir, ORDER_TEXT))


def rejected_order_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order rows that fail typing, with the first failing field."""
    return rejected_records(read_table(spark, tables_dir, ORDER_TEXT))


def accepted_record_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of order rows a load accepts."""
    return accepted_count(read_table(spark, tables_dir, ORDER_TEXT))


def ingest_counts_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, accepted records and rejected rows per source file."""
    return reconcile_by_file(read_table(spark, tables_dir, ORDER_TEXT))


def rejection_reasons_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected order rows counted per source file and failing field."""
    return rejection_reasons(read_table(spark, tables_dir, ORDER_TEXT))


def encoded_order_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each typed record as one UTF-8 JSON message value."""
    return encoded_records(typed_order_records(spark, tables_dir))


def codec_roundtrip_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose JSON encoding does not decode back to the same record."""
    return roundtrip_mismatches(typed_order_records(spark, tables_dir))


@dataclass(frozen=True)
class LoadResult:
    """What a load published and where its rejects went."""

    accepted: int
    rejected_path: str


def load_and_publish(
    text_rows: DataFrame, topic: Topic, rejected_path: str
) -> LoadResult:
    """Type order rows, write rejects with their reason, publish the rest.

    Fails before anything is written when a record field is missing from the
    header. The input is parsed and typed once: the typed rows are kept on
    the executors' disks while both outputs are written, then released (a
    lost executor's part is recomputed from the input). Accepted rows are
    counted while they are published.
    """
    require_record_fields(text_rows)
    staged = with_typing(text_rows).persist(StorageLevel.DISK_ONLY)
    try:
        rejected_from_staged(staged).write.mode("append").parquet(rejected_path)
        observed = Observation("accepted")
        values = (
            accepted_from_staged(staged)
            .select(encode_record().alias("value"))
            .observe(observed, F.count(F.lit(1)).alias("records"))
        )
        publish(values, topic)
        accepted = int(observed.get["records"])
    finally:
        staged.unpersist()
    return LoadResult(accepted=accepted, rejected_path=rejected_path)


def ingest_and_publish_orders(
    spark: SparkSession, tables_dir: str, topic_name: str = DEFAULT_TOPIC
) -> DataFrame:
    """Load the order export and publish accepted records to a topic.

    The topic is an envelope-file folder under the session's work root; the
    result is the messages it holds afterwards.
    """
    work = new_work_dir(spark, "ingest")
    topic = FileTopic(folder=f"{work}/topic", name=topic_name)
    load_and_publish(read_table(spark, tables_dir, ORDER_TEXT), topic, f"{work}/rejected")
    return read_topic(spark, topic, streaming=False).select(
        "key", "value", "topic", "partition", "offset", "timestamp"
    )


def publish_typed_records(
    spark: SparkSession, tables_dir: str, topic_name: str = DEFAULT_TOPIC
) -> DataFrame:
    """Publish every typed record as an unkeyed JSON message."""
    work = new_work_dir(spark, "publish")
    topic = FileTopic(folder=f"{work}/topic", name=topic_name)
    records = typed_order_records(spark, tables_dir).drop(SOURCE_FILE)
    publish(records.select(encode_record().alias("value")), topic)
    return read_topic(spark, topic, streaming=False).select(
        "key", "value", "topic", "partition", "offset", "timestamp"
    )


# Reference SQL (DuckDB dialect, over a view named order_text) for the typing
# jobs, used by the tests to check them independently.
_TYPED_ORDER_TEXT = r"""
WITH cores AS (
  SELECT *,
    regexp_extract(Quantity, '^\s*([+-]?[0-9]+)\s*$', 1) AS q_core,
    regexp_extract(UnitPrice, '^\s*([+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:nan|inf|infinity)))\s*$', 1) AS p_core,
    regexp_extract(Discount, '^\s*([+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:nan|inf|infinity)))\s*$', 1) AS d_core,
    regexp_extract(Tax, '^\s*([+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:nan|inf|infinity)))\s*$', 1) AS t_core,
    regexp_extract(ShippingCost, '^\s*([+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:nan|inf|infinity)))\s*$', 1) AS s_core,
    regexp_extract(TotalAmount, '^\s*([+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:nan|inf|infinity)))\s*$', 1) AS a_core
  FROM order_text
), typed AS (
  SELECT *,
    CASE WHEN q_core <> '' THEN TRY_CAST(q_core AS INTEGER) END AS q_val,
    CASE WHEN p_core <> '' THEN TRY_CAST(p_core AS DOUBLE) END AS p_val,
    CASE WHEN d_core <> '' THEN TRY_CAST(d_core AS DOUBLE) END AS d_val,
    CASE WHEN t_core <> '' THEN TRY_CAST(t_core AS DOUBLE) END AS t_val,
    CASE WHEN s_core <> '' THEN TRY_CAST(s_core AS DOUBLE) END AS s_val,
    CASE WHEN a_core <> '' THEN TRY_CAST(a_core AS DOUBLE) END AS a_val
  FROM cores
)
"""
TYPED_ORDER_RECORDS_SQL = _TYPED_ORDER_TEXT + """
SELECT source_file, OrderID, OrderDate, CustomerID, CustomerName, ProductID, ProductName,
       Category, Brand, q_val AS Quantity, p_val AS UnitPrice, d_val AS Discount, t_val AS Tax,
       s_val AS ShippingCost, a_val AS TotalAmount, PaymentMethod, OrderStatus, City, State,
       Country, SellerID
FROM typed
WHERE q_val IS NOT NULL AND p_val IS NOT NULL AND d_val IS NOT NULL
  AND t_val IS NOT NULL AND s_val IS NOT NULL AND a_val IS NOT NULL
"""
REJECTED_ORDER_ROWS_SQL = _TYPED_ORDER_TEXT + """
SELECT source_file, OrderID, OrderDate, CustomerID, CustomerName, ProductID, ProductName,
       Category, Brand, Quantity, UnitPrice, Discount, Tax, ShippingCost, TotalAmount,
       PaymentMethod, OrderStatus, City, State, Country, SellerID,
       CASE WHEN q_val IS NULL THEN 'Quantity' WHEN p_val IS NULL THEN 'UnitPrice'
            WHEN d_val IS NULL THEN 'Discount' WHEN t_val IS NULL THEN 'Tax'
            WHEN s_val IS NULL THEN 'ShippingCost' ELSE 'TotalAmount' END AS reason
FROM typed
WHERE q_val IS NULL OR p_val IS NULL OR d_val IS NULL
   OR t_val IS NULL OR s_val IS NULL OR a_val IS NULL
"""
ACCEPTED_RECORD_COUNT_SQL = f"SELECT CAST(COUNT(*) AS BIGINT) AS records FROM ({TYPED_ORDER_RECORDS_SQL})"
REJECTION_REASONS_BY_FILE_SQL = f"""
SELECT source_file, reason, CAST(COUNT(*) AS BIGINT) AS rows
FROM ({REJECTED_ORDER_ROWS_SQL}) GROUP BY source_file, reason
"""
INGEST_COUNTS_BY_FILE_SQL = _TYPED_ORDER_TEXT + """
SELECT source_file, CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(COUNT(*) FILTER (WHERE q_val IS NOT NULL AND p_val IS NOT NULL AND d_val IS NOT NULL
             AND t_val IS NOT NULL AND s_val IS NOT NULL AND a_val IS NOT NULL) AS BIGINT) AS accepted,
       CAST(COUNT(*) FILTER (WHERE q_val IS NULL OR p_val IS NULL OR d_val IS NULL
             OR t_val IS NULL OR s_val IS NULL OR a_val IS NULL) AS BIGINT) AS rejected
FROM typed GROUP BY source_file
"""
