"""The history of order statuses, into which later loads merge their changes."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.sinks.monthly_versions import read_months, replace_months

STATUS_HISTORY = T.StructType(
    [
        T.StructField("OrderID", T.StringType()),
        T.StructField("order_day", T.DateType()),
        T.StructField("status", T.StringType()),
        T.StructField("valid_from", T.DateType()),
        T.StructField("valid_to", T.DateType()),
    ]
)


def with_periods(changes: DataFrame) -> DataFrame:
    """Each status with the day on which the next one begins; null for the current one.

    A status that follows itself is no change and is left out.
    """
    in_order = Window.partitionBy("OrderID", "order_day").orderBy("valid_from")
    news = changes.withColumn("before", F.lag("status").over(in_order)).where("NOT status <=> before")
    return news.withColumn("valid_to", F.lead("valid_from").over(in_order)).select(*STATUS_HISTORY.fieldNames())


def merge_statuses(spark: SparkSession, folder: str, load: DataFrame) -> int:
    """Merge a load of statuses into the history in ``folder``; returns how many months changed.

    ``load`` has ``OrderID``, ``order_day``, ``status`` and ``valid_from``, the
    status's first day. ``order_day`` belongs to the order and never changes; it
    says in which month the order is kept. Only months that the load names are
    read, and only those it really changes are written, so merging a load again
    writes nothing. For one order and day, the later load counts, and within a
    load the status that sorts last. Rows with a null are left out.
    """
    load = load.select("OrderID", "order_day", "status", "valid_from").dropna()
    month = F.trunc("order_day", "month")
    # a list of months is bounded by the calendar
    named = [r.month for r in load.select(month.alias("month")).distinct().collect()]
    held = read_months(spark, folder, STATUS_HISTORY, named)
    both = held.drop("valid_to").withColumn("load", F.lit(0)).unionByName(load.withColumn("load", F.lit(1)))
    latest = both.groupBy("OrderID", "order_day", "valid_from").agg(F.max(F.struct("load", "status")).status.alias("status"))
    merged = with_periods(latest).persist(StorageLevel.DISK_ONLY)
    try:
        # whatever a change drops or replaces also alters a row that stays
        changed = [r.month for r in merged.subtract(held).select(month.alias("month")).distinct().collect()]
        if changed:
            replace_months(merged.where(month.isin(changed)), folder, "order_day")
    finally:
        merged.unpersist()
    return len(changed)


def read_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every status of every order with its period."""
    return read_months(spark, folder, STATUS_HISTORY)
