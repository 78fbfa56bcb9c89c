"""Gold jobs: windows, the six measures, batch backfill and the Gold streams.

Gold here windows on broker time (``kafka_timestamp``), so a replay gives the
same windows and a batch backfill can be checked against the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.gold import WATERMARK_DELAY, gold_measures, window_bounds
from tallyhouse.operators.layers import gold_input_rows
from tallyhouse.plans.message_jobs import silver_batch_rows
from tallyhouse.plans.tables import order_topic, read_messages
from tallyhouse.schemas import DIMENSIONS, GOLD, MESSAGE_ID
from tallyhouse.session import new_work_dir
from tallyhouse.sinks.layer_files import write_gold
from tallyhouse.sources.topic import read_topic
from tallyhouse.streaming.layers import LayerPaths, start_gold

EVENT_TIME = "kafka_timestamp"
GROUP_KEY = ["window_start", "window_end", *DIMENSIONS]


def silver_minute_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The one-minute window of every Silver row."""
    silver = silver_batch_rows(spark, tables_dir)
    return window_bounds(silver, EVENT_TIME).select(*MESSAGE_ID, "window_start", "window_end")


def batch_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold over all Silver rows, every window included."""
    return gold_measures(gold_input_rows(read_messages(spark, tables_dir)), time_col=EVENT_TIME)


def gold_group_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window bounds and dimensions of every Gold group, in Gold's order."""
    return batch_gold(spark, tables_dir).select(*GROUP_KEY)


def _measure(name: str):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return batch_gold(spark, tables_dir).select(*GROUP_KEY, name)

    job.__name__ = f"gold_{name}"
    job.__doc__ = f"Gold {name} per window and dimensions."
    return job


gold_total_orders = _measure("TotalOrders")
gold_total_quantity = _measure("TotalQuantity")
gold_total_revenue = _measure("TotalRevenue")
gold_total_net_revenue = _measure("TotalNetRevenue")
gold_avg_order_value = _measure("AvgOrderValue")
gold_unique_customers = _measure("UniqueCustomers")


def gold_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write batch Gold as unpartitioned Parquet and read the folder back."""
    folder = f"{new_work_dir(spark, 'gold-backfill')}/gold"
    write_gold(batch_gold(spark, tables_dir), folder)
    return spark.read.schema(GOLD).parquet(folder)


def _run_event_time_gold(spark: SparkSession, tables_dir: str) -> str:
    work = new_work_dir(spark, "gold-stream")
    paths = LayerPaths(f"{work}/gold", f"{work}/_checkpoints/gold")
    query = start_gold(
        read_topic(spark, order_topic(tables_dir)),
        paths,
        available_now=True,
        time_col=EVENT_TIME,
        watermark_delay=WATERMARK_DELAY,
    )
    query.awaitTermination()
    return paths.data


def stateful_gold_closed_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming Gold on broker time: the groups whose window has closed."""
    return spark.read.schema(GOLD).parquet(_run_event_time_gold(spark, tables_dir))


def stream_batch_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare streamed Gold with batch Gold on the windows the stream closed.

    One row: ``closed_groups`` (batch groups with window_end at most the
    largest Silver broker time minus the watermark delay) and ``mismatches``
    (groups in only one result or differing in a measure beyond 1e-9
    relative; NaN equals NaN). The horizon is one global maximum, fetched as
    a single value.
    """
    streamed = stateful_gold_closed_windows(spark, tables_dir)
    latest = silver_batch_rows(spark, tables_dir).agg(F.max(EVENT_TIME)).first()[0]
    batch = batch_gold(spark, tables_dir)
    if latest is None:
        batch = batch.filter(F.lit(False))
    else:
        horizon = F.lit(latest) - F.expr(f"INTERVAL {WATERMARK_DELAY}")
        batch = batch.filter(F.col("window_end") <= horizon)
    return compare_gold(batch, streamed)


def compare_gold(batch: DataFrame, streamed: DataFrame) -> DataFrame:
    """Count the groups of ``batch``, and those that ``streamed`` lacks, adds or measures differently.

    Finite measures may differ by 1e-9 of the larger; NaN and infinities
    only equal themselves.
    """
    measures = ["TotalOrders", "TotalQuantity", "TotalRevenue", "TotalNetRevenue", "AvgOrderValue"]
    b = batch.select(*GROUP_KEY, *[F.col(m).alias(f"b_{m}") for m in measures], F.lit(1).alias("_b"))
    s = streamed.select(*GROUP_KEY, *[F.col(m).alias(f"s_{m}") for m in measures], F.lit(1).alias("_s"))
    joined = b.join(s, [b[k].eqNullSafe(s[k]) for k in GROUP_KEY], "full_outer")

    def differs(m: str):
        x, y = F.col(f"b_{m}").cast("double"), F.col(f"s_{m}").cast("double")
        largest = F.greatest(F.abs(x), F.abs(y))  # NaN counts as larger than any number
        close = (largest < float("inf")) & (F.abs(x - y) <= 1e-9 * largest)
        return ~(x.eqNullSafe(y) | F.coalesce(close, F.lit(False)))

    bad = F.col("_b").isNull() | F.col("_s").isNull()
    for m in measures:
        bad = bad | differs(m)
    return joined.agg(
        F.count_if(F.col("_b").isNotNull()).alias("closed_groups"),
        F.count_if(bad).alias("mismatches"),
    )
