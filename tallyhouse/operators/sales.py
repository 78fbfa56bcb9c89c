"""Reports over whole Silver tables: repeats, calendar, customers and demand."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.schemas import RECORD_FIELDS, SILVER

CALENDAR_LEVELS = {
    "total": [],
    "year": ["Year"],
    "quarter": ["Year", "Quarter"],
    "month": ["Year", "Quarter", "Month"],
    "category": ["Year", "Quarter", "Month", "Category"],
}


def distinct_records(silver: DataFrame) -> DataFrame:
    """Each record once, as its earliest message has it.

    A producer that runs twice sends every record again under a new offset.
    Rows are the same record when all 20 record fields are equal, nulls and
    NaN included. Ties in time go to the smallest topic, partition and offset.
    """
    # Silver's columns begin with the time and the message id, so the least row is the earliest.
    row = F.struct(*SILVER.fieldNames())
    return silver.groupBy(*[F.col(n).alias(f"same_{n}") for n in RECORD_FIELDS]).agg(F.min(row).alias("row")).select("row.*")


def sales_calendar(silver: DataFrame) -> DataFrame:
    """Sales by year, quarter, month and category, with subtotals.

    ``level`` names the columns a row is grouped by; the others are null.
    Orders and customers are exact distinct counts, so they don't add up.
    """
    finest = CALENDAR_LEVELS["category"]
    # A column is grouped away exactly in the levels above it, so the first such column names the level.
    level = F.lit("category")
    for name, missing in reversed(list(zip(CALENDAR_LEVELS, finest))):
        level = F.when(F.grouping(missing) == 1, F.lit(name)).otherwise(level)
    groups = silver.groupingSets([[F.col(c) for c in columns] for columns in CALENDAR_LEVELS.values()], *finest)
    return groups.agg(
        level.alias("level"),
        F.count_distinct("OrderID").alias("orders"),
        F.count_distinct("CustomerID").alias("customers"),
        F.sum(F.col("Quantity").cast("long")).alias("units"),
        F.sum("TotalAmount").alias("revenue"),
        F.sum("DiscountAmount").alias("discounts"),
        F.sum("NetRevenue").alias("net_revenue"),
    ).select("level", *finest, "orders", "customers", "units", "revenue", "discounts", "net_revenue")


def customer_figures(silver: DataFrame) -> DataFrame:
    """How recently, how often and for how much each customer ordered."""
    dated = silver.where("CustomerID IS NOT NULL AND OrderDate IS NOT NULL")
    latest = dated.agg(F.max("OrderDate")).first()[0]
    amount = F.when(~F.isnan("TotalAmount"), F.col("TotalAmount"))
    return dated.groupBy("CustomerID").agg(
        F.datediff(F.lit(latest), F.max("OrderDate")).alias("recency_days"),
        F.count_distinct("OrderID").alias("orders"),
        F.coalesce(F.sum(amount), F.lit(0.0)).alias("spend"),
    )


def customer_segments(figures: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Group customers of like figures into ``k`` segments by k-means.

    Orders and spend count by their logarithm, and every figure is scaled to
    the same spread. If there are no more than ``k`` different customers, each
    kind is a segment.
    """
    names = ["recency_days", "orders", "spend"]
    kinds = figures.select(*names).distinct().limit(k + 1).collect()
    if len(kinds) <= k:
        numbered = figures.sparkSession.createDataFrame(
            [(*kind, i) for i, kind in enumerate(sorted(kinds))], "recency_days int, orders long, spend double, segment int"
        )
        return figures.join(F.broadcast(numbered), names).select("CustomerID", *names, "segment")
    measures = {"r": F.col("recency_days").cast("double"), "o": F.log1p("orders"), "s": F.log1p("spend")}
    measured = figures.select("CustomerID", *names, *[c.alias(n) for n, c in measures.items()])
    spread = measured.agg(*[f(n).alias(f"{f.__name__}_{n}") for n in measures for f in (F.mean, F.stddev_pop)]).first()
    scaled = {n: (F.col(n) - spread[f"mean_{n}"]) / (spread[f"stddev_pop_{n}"] or 1.0) for n in measures}
    points = VectorAssembler(inputCols=list(measures), outputCol="point").transform(measured.withColumns(scaled))
    model = KMeans(k=k, seed=seed, maxIter=100, tol=1e-6, featuresCol="point", predictionCol="segment").fit(points)
    return model.transform(points).select("CustomerID", *names, "segment")


def monthly_units(silver: DataFrame) -> DataFrame:
    """Units of each category in every month from the first order to the last."""
    sold = silver.where("Category IS NOT NULL AND OrderDate IS NOT NULL").groupBy(
        "Category", F.trunc("OrderDate", "month").alias("month")
    ).agg(F.sum(F.col("Quantity").cast("long")).alias("units"))
    first, last = sold.agg(F.min("month"), F.max("month")).first()
    months = F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 MONTH"))).alias("month")
    every = sold.select("Category").distinct().select("Category", months)
    return every.join(sold, ["Category", "month"], "left").fillna(0, "units")


def demand_forecast(monthly: DataFrame, ahead: int = 3, shown: int = 12) -> DataFrame:
    """Forecast each category's units for the coming months, and for the last ones as a test.

    Four simple forecasts compete: the month before, and the mean of the last
    3, the last 12 and all months before. Each month takes the one that was
    best for the category so far, so a forecast never looks ahead.
    """
    by_month = Window.partitionBy("Category").orderBy("month")
    last = monthly.agg(F.max("month")).first()[0]
    coming = monthly.select("Category").distinct().select(
        "Category", F.explode(F.sequence(F.lit(1), F.lit(ahead))).alias("n")
    ).select("Category", F.add_months(F.lit(last), F.col("n")).alias("month"), F.lit(None).cast("long").alias("units"))

    def before(months: int | None) -> Column:
        return F.avg("units").over(by_month.rowsBetween(-months if months else Window.unboundedPreceding, -1))

    # Coming months repeat the forecast for the first of them, which is the last to know its predecessor.
    rows = monthly.unionByName(coming.where(F.col("month") == F.add_months(F.lit(last), 1)))
    rows = rows.withColumns({f"by_{n}": before(n) for n in (1, 3, 12)} | {"by_all": before(None)})
    names = ["by_all", "by_12", "by_3", "by_1"]
    so_far = by_month.rowsBetween(Window.unboundedPreceding, -1)
    errors = {f"error_{n}": F.coalesce(F.sum(F.pow(F.col(n) - F.col("units"), 2)).over(so_far), F.lit(0.0)) for n in names}
    rows = rows.withColumns(errors)
    best = F.least(*[F.struct(F.col(f"error_{n}").alias("error"), F.lit(i).alias("i"), F.col(n).alias("units")) for i, n in enumerate(names)])
    rows = rows.withColumn("forecast", best.units).select("Category", "month", "units", "forecast")
    steady = rows.where(F.col("month") > F.lit(last)).select("Category", "forecast")
    past = rows.where((F.col("month") > F.add_months(F.lit(last), -shown)) & (F.col("month") <= F.lit(last)) & F.col("forecast").isNotNull())
    return past.unionByName(coming.join(steady, "Category").select("Category", "month", "units", "forecast"))
