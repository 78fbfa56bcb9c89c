"""The Gold layer: one-minute KPIs per category, country and payment method.

One hash aggregate over Silver. Spark runs it as a partial aggregate in
every task followed by a final aggregate after the shuffle, so a hot group
(one busy minute, one dominant payment method) is combined map-side and
never lands whole in a single task. All six measures merge associatively,
including the HyperLogLog++ distinct-customer sketch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.schemas import DIMENSIONS, GOLD

WINDOW = "1 minute"
WATERMARK_DELAY = "10 minutes"
DISTINCT_RSD = 0.05


def time_window(time_col: str, duration: str = WINDOW) -> Column:
    """Half-open, epoch-aligned tumbling window holding ``time_col``.

    The column is used as is: a cast would hide the event-time marker a
    watermark puts on it.
    """
    return F.window(F.col(time_col), duration)


def window_bounds(rows: DataFrame, time_col: str, duration: str = WINDOW) -> DataFrame:
    """Rows with ``window_start`` and ``window_end`` flattened from the window."""
    return rows.withColumn("_window", time_window(time_col, duration)).select(
        "*",
        F.col("_window.start").alias("window_start"),
        F.col("_window.end").alias("window_end"),
    ).drop("_window")


def gold_measures(
    silver: DataFrame,
    time_col: str = "processing_timestamp",
    duration: str = WINDOW,
    watermark_delay: str | None = None,
    dimensions: Sequence[str] = DIMENSIONS,
    distinct_rsd: float = DISTINCT_RSD,
    money_accumulator: str | None = None,
) -> DataFrame:
    """Aggregate Silver rows into Gold, in Gold's column order.

    TotalOrders counts rows with an order id (not distinct orders);
    TotalQuantity is a 64-bit sum; TotalRevenue sums the source's
    TotalAmount; TotalNetRevenue sums non-null NetRevenue; AvgOrderValue is
    the mean TotalAmount over all rows; UniqueCustomers is a HyperLogLog++
    estimate. Null dimension values form their own groups.

    ``watermark_delay`` bounds streaming state: with append output a group
    is emitted once, when the watermark passes its window end, and rows for
    windows already closed are dropped.

    ``money_accumulator`` (for example ``"decimal(18,4)"``) sums the money
    columns exactly in that type and returns doubles, so totals and means do
    not depend on the order rows were added in. It is off by default because
    a NaN amount cannot be a decimal and would be skipped instead of
    propagating.
    """
    rows = silver
    if watermark_delay:
        rows = rows.withWatermark(time_col, watermark_delay)
    grouped = rows.groupBy(time_window(time_col, duration).alias("window"), *dimensions)
    if money_accumulator:
        amount = F.col("TotalAmount").try_cast(money_accumulator)
        revenue = F.sum(amount).cast("double")
        net = F.sum(F.col("NetRevenue").try_cast(money_accumulator)).cast("double")
        mean = F.try_divide(revenue, F.count(amount).cast("double"))
    else:
        revenue, net, mean = F.sum("TotalAmount"), F.sum("NetRevenue"), F.avg("TotalAmount")
    measures = grouped.agg(
        F.count("OrderID").alias("TotalOrders"),
        F.sum(F.col("Quantity").cast("long")).alias("TotalQuantity"),
        revenue.alias("TotalRevenue"),
        net.alias("TotalNetRevenue"),
        mean.alias("AvgOrderValue"),
        F.approx_count_distinct("CustomerID", distinct_rsd).alias("UniqueCustomers"),
    )
    return measures.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *dimensions,
        *[n for n in GOLD.fieldNames() if n not in ("window_start", "window_end", *DIMENSIONS)],
    )
