"""What customers buy together, and when they come back."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def repeat_purchase_curve(silver: DataFrame) -> DataFrame:
    """The chance of a further order within a number of days, as a Kaplan-Meier estimate.

    Every day on which a customer ordered starts a spell, which ends at the
    next such day or, without one, with the data. Spells cut off like that
    count as long as they last. Rows without a customer or date are left out.
    There is at most one row for each length in days.
    """
    days = silver.where("CustomerID IS NOT NULL AND OrderDate IS NOT NULL").select("CustomerID", "OrderDate").distinct()
    latest = days.agg(F.max("OrderDate")).first()[0]
    following = F.lead("OrderDate").over(Window.partitionBy("CustomerID").orderBy("OrderDate"))
    spells = days.select("OrderDate", following.alias("back"))
    lengths = spells.groupBy(F.date_diff(F.coalesce("back", F.lit(latest).cast("date")), "OrderDate").alias("days")).agg(
        F.count("*").alias("spells"), F.count("back").alias("returned")
    )
    longer = F.sum("spells").over(Window.orderBy(F.desc("days")))
    at_risk = lengths.select("days", longer.alias("at_risk"), "returned").where("returned > 0")
    stays_away = F.product(1 - F.col("returned") / F.col("at_risk")).over(Window.orderBy("days"))
    return at_risk.select("days", "at_risk", "returned", (1 - stays_away).alias("chance"))


def bought_together(silver: DataFrame, per_thousand: int = 1, at_least: int = 2) -> DataFrame:
    """Sets of products that many orders hold, with each product's part in them.

    A set is frequent if ``at_least`` orders and ``per_thousand`` in 1,000 of
    them hold all of it. Each of its products gives a row: the others are
    ``bought``, and it was ``also_bought`` in ``orders`` orders. ``confidence``
    is the share of orders with the others that hold it, ``lift`` how many
    times likelier that is than in any order.
    """
    lines = silver.where("OrderID IS NOT NULL AND ProductID IS NOT NULL")
    baskets = lines.groupBy("OrderID").agg(F.collect_set("ProductID").alias("items")).select("items").persist()
    total = baskets.count()
    least = max(at_least, -(-total * per_thousand // 1000))
    # half an order less than the least count, so that rounding can't change it
    frequent = FPGrowth(minSupport=min(1.0, (least - 0.5) / max(total, 1))).fit(baskets).freqItemsets
    sets = frequent.select(F.array_sort("items").alias("items"), F.col("freq").alias("orders")).where(F.col("orders") >= least).persist()
    rows = sets.where(F.size("items") > 1).select("items", "orders", F.explode("items").alias("also_bought"))
    rows = rows.withColumn("bought", F.array_remove("items", F.col("also_bought")))
    others = sets.select(F.col("items").alias("bought"), F.col("orders").alias("with_others"))
    alone = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("also_bought"), F.col("orders").alias("with_it"))
    confidence = F.col("orders") / F.col("with_others")
    return rows.join(others, "bought").join(alone, "also_bought").select(
        "bought",
        "also_bought",
        "orders",
        (F.col("orders") / total).alias("support"),
        confidence.alias("confidence"),
        (confidence / (F.col("with_it") / total)).alias("lift"),
    )
