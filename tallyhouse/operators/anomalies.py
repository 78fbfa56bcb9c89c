"""Days on which a category's revenue was unusually high."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WEEKS = 6
SPREADS = 6.0
RAREST = 0.017
NORMAL_SPREAD = 1.4826  # standard deviations in a median absolute deviation of normal figures


def daily_revenue(silver: DataFrame) -> DataFrame:
    """Revenue of each category on every day from the first order to the last, 0 on days without any.

    Case and outer spaces of categories don't count, nor do amounts of NaN.
    Rows without a category or date are left out, and so are categories
    without any revenue.
    """
    amount = F.when(~F.isnan("TotalAmount"), F.col("TotalAmount"))
    sold = silver.where("Category IS NOT NULL AND OrderDate IS NOT NULL").groupBy(
        F.lower(F.trim("Category")).alias("Category"), F.col("OrderDate").alias("day")
    ).agg(F.coalesce(F.sum(amount), F.lit(0.0)).alias("revenue"))
    categories = sold.groupBy("Category").agg(F.sum("revenue").alias("total")).where("total != 0").select("Category")
    first, last = sold.agg(F.min("day"), F.max("day")).first()
    days = F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))).alias("day")
    return categories.select("Category", days).join(sold, ["Category", "day"], "left").fillna(0.0, "revenue")


def unusual_days(daily: DataFrame, weeks: int = WEEKS, spreads: float = SPREADS, rarest: float = RAREST) -> DataFrame:
    """Compare each day's revenue with what is usual for the category, weekday and season.

    ``expected`` is the median of the same weekday over the ``weeks`` before
    and after. A day is unusual if it lies more than ``spreads`` times the usual
    spread above that, and its revenue is among the highest ``rarest`` share of the
    category's days. The second rule matters where most days have no order at
    all, so that each single sale stands out. Medians keep the spikes themselves
    from raising what counts as usual.
    """
    # a category has one row a day, so its history is small whatever the number of orders
    season = Window.partitionBy("Category", F.dayofweek("day")).orderBy("day").rowsBetween(-weeks, weeks)
    expected = daily.withColumn("expected", F.percentile("revenue", F.lit(0.5)).over(season))
    whole = Window.partitionBy("Category")
    spread = NORMAL_SPREAD * F.percentile(F.abs(F.col("revenue") - F.col("expected")), F.lit(0.5)).over(whole)
    high = F.percentile("revenue", F.lit(1 - rarest)).over(whole)
    judged = expected.withColumns({"spread": spread, "high": high})
    unusual = (F.col("revenue") > F.col("expected") + spreads * F.col("spread")) & (F.col("revenue") > F.col("high"))
    return judged.select("Category", "day", "revenue", "expected", unusual.alias("unusual"))
