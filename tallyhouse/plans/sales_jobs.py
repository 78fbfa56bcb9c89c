"""Jobs over all of Silver: repeated records, sales reports, segments, forecasts and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.json_codec import decode_record
from tallyhouse.operators import customers, sales, summaries
from tallyhouse.operators.layers import bronze_rows, passes_quality
from tallyhouse.plans.message_jobs import silver_batch_rows
from tallyhouse.plans.tables import read_messages
from tallyhouse.schemas import MESSAGE_ID
from tallyhouse.session import new_work_dir
from tallyhouse.sinks.layer_files import write_bronze, write_silver
from tallyhouse.sinks.silver_folder import read_silver_folder
from tallyhouse.sources.bronze_files import read_bronze


def silver_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver with each record once, written as a Silver folder and read back."""
    folder = f"{new_work_dir(spark, 'silver-distinct')}/silver"
    write_silver(sales.distinct_records(silver_batch_rows(spark, tables_dir)), folder)
    return read_silver_folder(spark, folder)


def sales_calendar_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales by year, quarter, month and category, with subtotals."""
    return sales.sales_calendar(silver_batch_rows(spark, tables_dir))


def customer_segments(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    """The segment of each customer by recency, frequency and spend."""
    return sales.customer_segments(sales.customer_figures(silver_batch_rows(spark, tables_dir)), k)


def demand_forecast(spark: SparkSession, tables_dir: str, ahead: int = 3) -> DataFrame:
    """Units of each category in the last year and the coming months, with forecasts."""
    return sales.demand_forecast(sales.monthly_units(silver_batch_rows(spark, tables_dir)), ahead)


def repeat_purchase_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely a customer is to order again within some days."""
    return customers.repeat_purchase_curve(silver_batch_rows(spark, tables_dir))


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products that one in 1,000 orders or more hold together."""
    return customers.bought_together(silver_batch_rows(spark, tables_dir))


def true_customers_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers of each day, month and category, from stored summaries of days and categories."""
    folder = f"{new_work_dir(spark, 'customer-summaries')}/summaries"
    summaries.customer_summaries(silver_batch_rows(spark, tables_dir)).write.parquet(folder)
    return summaries.customers_by_period(spark.read.parquet(folder))


def order_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typical and the high order value of each period, from stored summaries of months."""
    folder = f"{new_work_dir(spark, 'value-summaries')}/summaries"
    summaries.order_value_summaries(silver_batch_rows(spark, tables_dir)).write.parquet(folder)
    return summaries.order_value_quantiles(spark.read.parquet(folder))


def quarantined_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that never reach Silver, with their text as Bronze kept it and the reason."""
    folder = f"{new_work_dir(spark, 'bronze-raw')}/bronze"
    write_bronze(bronze_rows(read_messages(spark, tables_dir), keep_raw_value=True), folder)
    kept = read_bronze(spark, folder, with_raw_value=True)
    amount = F.col("TotalAmount") > 0
    reason = (
        F.when(decode_record(F.col("raw_value")).isNull(), "unparsable")
        .when(~F.coalesce(amount, F.lit(False)), "TotalAmount")
        .otherwise("Quantity")
    )
    passes = F.coalesce(passes_quality(F.col("TotalAmount"), F.col("Quantity")), F.lit(False))
    return kept.where(~passes).select(*MESSAGE_ID, "kafka_timestamp", "raw_value", reason.alias("reason"))
