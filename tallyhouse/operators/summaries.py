"""Figures for any period from small stored summaries.

Distinct counts and quantiles can't be added up: a customer of two days would
count twice in their month, and a median of medians is no median. Sketches of
each day or month can be merged instead, so a report over years reads a few
kilobytes for each day rather than all of Silver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CUSTOMER_PRECISION = 14  # 2^14 registers: a standard error of 0.8%
VALUE_PRECISION = 1000  # a rank error of about 0.3%


def customer_summaries(silver: DataFrame) -> DataFrame:
    """One sketch of the customers of each order date and category; rows without a date are left out."""
    sketch = F.hll_sketch_agg("CustomerID", F.lit(CUSTOMER_PRECISION)).alias("customers")
    return silver.where("OrderDate IS NOT NULL").groupBy("OrderDate", "Category").agg(sketch)


def customers_by_period(summaries: DataFrame) -> DataFrame:
    """Distinct customers of each day, month and category and in total, each counted once in its group."""
    levels = {
        "day": (F.col("OrderDate"), F.lit(None)),
        "month": (F.trunc("OrderDate", "month"), F.lit(None)),
        "category": (F.lit(None), F.col("Category")),
        "total": (F.lit(None), F.lit(None)),
    }
    merged = [
        summaries.groupBy(F.lit(level).alias("level"), period.cast("date").alias("period"), category.cast("string").alias("Category"))
        .agg(F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("customers"))
        for level, (period, category) in levels.items()
    ]
    return reduce(DataFrame.unionByName, merged)


def order_value_summaries(silver: DataFrame) -> DataFrame:
    """The number of order values of each month and a sketch of them; values that aren't numbers are left out."""
    values = silver.where("NOT isnan(TotalAmount)")
    return values.groupBy("Year", "Quarter", "Month").agg(
        F.count("*").alias("rows"), F.kll_sketch_agg_double("TotalAmount", F.lit(VALUE_PRECISION)).alias("values")
    )


def order_value_quantiles(summaries: DataFrame) -> DataFrame:
    """Median and 95th percentile of the order values of each year, quarter and month.

    Orders without a date are a group of their own at each level.
    """
    columns = ["Year", "Quarter", "Month"]
    merged = []
    for depth, level in enumerate(("year", "quarter", "month"), 1):
        keys = [F.col(name) if k < depth else F.lit(None).cast("int").alias(name) for k, name in enumerate(columns)]
        groups = summaries.groupBy(F.lit(level).alias("level"), *keys).agg(
            F.sum("rows").alias("rows"), F.kll_merge_agg_double("values", F.lit(VALUE_PRECISION)).alias("values")
        )
        quantile = lambda share: F.kll_sketch_get_quantile_double("values", F.lit(share))
        merged.append(groups.select("level", *columns, "rows", quantile(0.5).alias("median"), quantile(0.95).alias("p95")))
    return reduce(DataFrame.unionByName, merged)
