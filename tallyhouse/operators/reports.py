"""Reports over Gold: latest rows, headline KPIs, series, frequencies, trend.

Reports read Gold through its snake_case view. Most work on the *latest*
rows: the newest ``n`` rows by window start with a total tie-break, which
Spark plans as a per-task top-k merged into one bounded result
(``TakeOrderedAndProject``), never a full sort. ``n=None`` reports on all
of Gold instead; every report below is then a distributed aggregate.

Some definitions are deliberately kept as the dashboard defines them:
average order value is a mean of per-row means, unique customers is a sum
of per-row distinct counts (a customer counts once per row it appears in),
and frequencies count Gold rows, not orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import as_timestamp
from tallyhouse.functions.money import finite_or_null, units_per_order
from tallyhouse.schemas import GOLD_VIEW_COLUMNS, GOLD_VIEW_NAMES, VIEW_DIMENSIONS

LATEST_ROWS = 1000
TOP_K = 10


def gold_view_frame(gold: DataFrame) -> DataFrame:
    """Gold with nine columns renamed to snake_case, in view order."""
    return gold.withColumnsRenamed(GOLD_VIEW_NAMES).select(*GOLD_VIEW_COLUMNS)


def latest_order() -> list[Column]:
    """Newest window first, then a total order over the remaining columns.

    Ascending keys put nulls first and NaN above every number.
    """
    rest = [c for c in GOLD_VIEW_COLUMNS if c not in ("window_start", *VIEW_DIMENSIONS)]
    return [F.col("window_start").desc_nulls_last()] + [
        F.col(c).asc_nulls_first() for c in (*VIEW_DIMENSIONS, *rest)
    ]


def latest_rows(view: DataFrame, n: int | None = LATEST_ROWS) -> DataFrame:
    """The newest ``n`` Gold view rows; all rows when ``n`` is None."""
    if n is None:
        return view
    return view.orderBy(*latest_order()).limit(n)


def with_units_per_order(rows: DataFrame) -> DataFrame:
    """Rows plus ``avg_quantity`` = total_quantity / total_orders."""
    return rows.withColumn(
        "avg_quantity", units_per_order(F.col("total_quantity"), F.col("total_orders"))
    )


def window_timestamps(rows: DataFrame) -> DataFrame:
    """Window bounds coerced to timestamps."""
    return rows.select(
        as_timestamp(F.col("window_start")).alias("window_start"),
        as_timestamp(F.col("window_end")).alias("window_end"),
    )


def series(rows: DataFrame, measure: str) -> DataFrame:
    """One point per row: window start and the measure, unchanged."""
    if measure == "avg_quantity" and measure not in rows.columns:
        rows = with_units_per_order(rows)
    return rows.select("window_start", measure)


def headline_kpis(rows: DataFrame) -> DataFrame:
    """One row: total orders, total revenue, mean order value, customers.

    Null and NaN values are skipped; the average is an unweighted mean of
    the rows' averages.
    """
    return rows.agg(
        F.sum("total_orders").alias("total_orders"),
        F.sum(finite_or_null(F.col("total_revenue"))).alias("total_revenue"),
        F.avg(finite_or_null(F.col("avg_order_value"))).alias("avg_order_value"),
        F.sum("unique_customers").alias("unique_customers"),
    )


def frequency(
    rows: DataFrame, column: str, weight: str | None = None, label: str = "rows"
) -> DataFrame:
    """Rows (or the sum of ``weight``) per non-null value of ``column``."""
    measure = F.count(F.lit(1)) if weight is None else F.sum(weight)
    return rows.filter(F.col(column).isNotNull()).groupBy(column).agg(measure.alias(label))


def shares(rows: DataFrame, column: str) -> DataFrame:
    """Rows per non-null value of ``column`` and each value's share.

    The total is one global count, fetched as a single number and applied
    as a literal, so no join and no single-task window is needed.
    """
    counts = frequency(rows, column)
    total = rows.filter(F.col(column).isNotNull()).count()
    share = F.col("rows") / F.lit(float(total)) if total else F.lit(None).cast("double")
    return counts.select(column, "rows", share.alias("share"))


def top_values(rows: DataFrame, column: str, k: int = TOP_K) -> DataFrame:
    """The ``k`` most frequent non-null values, ranked 1..k, ties by value.

    The counts are cut to ``k`` rows first; the ranking window then numbers
    only those k rows.
    """
    order = [F.col("rows").desc(), F.col(column).asc()]
    top = frequency(rows, column).orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), column, "rows"
    )


def customers_per_window(rows: DataFrame) -> DataFrame:
    """Sum of unique customers per window start (bars of one start stack)."""
    return rows.groupBy("window_start").agg(F.sum("unique_customers").alias("unique_customers"))


def window_rollup(rows: DataFrame) -> DataFrame:
    """Orders and revenue per window start with the dimensions rolled up."""
    return rows.groupBy("window_start").agg(
        F.sum("total_orders").alias("total_orders"),
        F.sum(finite_or_null(F.col("total_revenue"))).alias("total_revenue"),
    )


def revenue_trend(rows: DataFrame) -> DataFrame:
    """Least-squares line total_revenue = intercept + slope * total_orders.

    One row: the number of points (rows with both values present and not
    NaN), slope, intercept and R squared. Fit terms are null with fewer than
    two distinct order counts; R squared is null when revenue is constant.
    """
    x = F.col("total_orders").cast("double")
    y = F.col("total_revenue").cast("double")
    points = rows.filter(x.isNotNull() & y.isNotNull() & ~F.isnan(x) & ~F.isnan(y)).select(
        x.alias("x"), y.alias("y")
    )
    return points.agg(
        F.count(F.lit(1)).alias("points"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.when(F.var_pop("y") > 0, F.regr_r2("y", "x")).alias("r_squared"),
    )


def fitted_values(rows: DataFrame) -> DataFrame:
    """Each point with its fitted revenue from :func:`revenue_trend`.

    The fit is one row; its slope and intercept are fetched as two numbers
    and applied as literals.
    """
    fit = revenue_trend(rows).first()
    if fit is None or fit["slope"] is None:
        fitted = F.lit(None).cast("double")
    else:
        fitted = F.lit(fit["intercept"]) + F.lit(fit["slope"]) * F.col("total_orders")
    return rows.select("window_start", "total_orders", "total_revenue", fitted.alias("fitted_revenue"))
