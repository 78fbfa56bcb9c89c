"""Report jobs over the Gold folder, read through the snake_case view.

``n`` is the number of latest rows a report covers (1000 by default, as on
the dashboard); ``None`` covers all of Gold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators import reports
from tallyhouse.plans.tables import MINUTE_KPIS, table_path
from tallyhouse.schemas import GOLD
from tallyhouse.session import shared_work_root

LATEST = reports.LATEST_ROWS


def gold_view_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every Gold row with its 11 snake_case columns."""
    gold = spark.read.schema(GOLD).parquet(table_path(tables_dir, MINUTE_KPIS))
    return reports.gold_view_frame(gold)


def latest_gold(spark: SparkSession, tables_dir: str, n: int | None = LATEST) -> DataFrame:
    """The newest ``n`` Gold rows by window start, ties broken on all columns."""
    return reports.latest_rows(gold_view_rows(spark, tables_dir), n)


def latest_with_units_per_order(spark: SparkSession, tables_dir: str, n: int | None = LATEST) -> DataFrame:
    """Latest rows plus units per order."""
    return reports.with_units_per_order(latest_gold(spark, tables_dir, n))


def latest_window_timestamps(spark: SparkSession, tables_dir: str, n: int | None = LATEST) -> DataFrame:
    """Window bounds of the latest rows as timestamps."""
    return reports.window_timestamps(latest_gold(spark, tables_dir, n))


def revenue_points(spark: SparkSession, tables_dir: str, n: int | None = LATEST) -> DataFrame:
    """Revenue by window start, one point per latest row."""
    return reports.series(latest_gold(spark, tables_dir, n), "total_revenue")


def order_points(spark: SparkSession, tables_dir: str, n: int | None = LATEST) -> DataFrame:
    """Orders by window start, one point per latest row."""
    return reports.series(latest_gold(spark, tables_dir, n), "total_orders")


def units_per_order_points(spark: SparkSession, tables_dir: str, n: int | None = LATEST) -> DataFrame:
    """Units per order by window start, one point per latest row."""
    return reports.series(latest_gold(spark, tables_dir, n), "avg_quantity")


def headline_kpis(spark: SparkSession, tables_dir: str, n: int | None = LATEST) -> DataFrame:
    """Total orders, revenue, mean order value and customers of the latest rows."""
    return reports.headline_kpis(latest_gold(spark, tables_dir, n))


def total_orders_kpi(spark: SparkSession, tables_dir: str, n: int | None = LATEST) -> DataFrame:
    return headline_kpis(spark, tables_dir, n).select("total_orders")


def total_revenue_kpi(spark: SparkSession, tables_dir: str, n: int | None = LATEST) -> DataFrame:
    return headline_kpis(spark, tables_dir, n).select("total_revenue")


def avg_order_value_kpi(spark: SparkSession, tables_dir: str, n: int | None = LATEST) -> DataFrame:
    return headline_kpis(spark, tables_dir, n).select("avg_order_value")


def unique_customers_kpi(spark: SparkSession, tables_dir: str, n: int | None = LATEST) -> DataFrame:
    return headline_kpis(spark, tables_dir, n).select("unique_customers")


def category_row_counts(spark: SparkSession, tables_dir: str, n: int | None = LATEST) -> DataFrame:
    """Latest rows per category (rows, not orders)."""
    return reports.frequency(latest_gold(spark, tables_dir, n), "category")


def category_order_totals(spark: SparkSession, tables_dir: str, n: int | None = LATEST) -> DataFrame:
    """Orders per category over the latest rows."""
    return reports.frequency(
        latest_gold(spark, tables_dir, n), "category", weight="total_orders", label="orders"
    )


def top_categories(spark: SparkSession, tables_dir: str, n: int | None = LATEST, k: int = reports.TOP_K) -> DataFrame:
    """The ``k`` categories with the most latest rows."""
    return reports.top_values(latest_gold(spark, tables_dir, n), "category", k)


def payment_method_shares(spark: SparkSession, tables_dir: str, n: int | None = LATEST) -> DataFrame:
    """Latest rows per payment method and each method's share."""
    return reports.shares(latest_gold(spark, tables_dir, n), "payment_method")


def customers_by_window(spark: SparkSession, tables_dir: str, n: int | None = LATEST) -> DataFrame:
    """Unique customers per window start, stacking the rows of one start."""
    return reports.customers_per_window(latest_gold(spark, tables_dir, n))


def window_rollup_points(spark: SparkSession, tables_dir: str, n: int | None = LATEST) -> DataFrame:
    """Orders and revenue per window start, dimensions rolled up."""
    return reports.window_rollup(latest_gold(spark, tables_dir, n))


def revenue_orders_fit(spark: SparkSession, tables_dir: str, n: int | None = LATEST) -> DataFrame:
    """Least-squares line of revenue on orders over the latest rows."""
    return reports.revenue_trend(latest_gold(spark, tables_dir, n))


def revenue_trend_points(spark: SparkSession, tables_dir: str, n: int | None = LATEST) -> DataFrame:
    """Each latest row with the revenue the least-squares line predicts for it."""
    return reports.fitted_values(latest_gold(spark, tables_dir, n))


def dashboard_page(spark: SparkSession, tables_dir: str, n: int | None = LATEST) -> DataFrame:
    """Every Gold figure of the report page from one read of the latest rows.

    A long table: ``section`` names the figure, ``label`` the category,
    payment method or KPI, ``x`` a window start and ``value``/``share`` the
    number. The latest rows are computed once, checkpointed to the shared
    work folder, and reused by every section.
    """
    shared_work_root(spark)
    latest = latest_gold(spark, tables_dir, n).checkpoint(eager=True)
    null_ts = F.lit(None).cast("timestamp")
    null_label = F.lit(None).cast("string")
    null_share = F.lit(None).cast("double")
    kpis = reports.headline_kpis(latest)
    sections = [
        kpis.select(
            F.lit("kpi").alias("section"),
            F.explode(
                F.array(
                    *[
                        F.struct(F.lit(c).alias("label"), F.col(c).cast("double").alias("value"))
                        for c in ("total_orders", "total_revenue", "avg_order_value", "unique_customers")
                    ]
                )
            ).alias("kv"),
        ).select("section", F.col("kv.label").alias("label"), null_ts.alias("x"), "kv.value", null_share.alias("share")),
    ]
    for measure in ("total_revenue", "total_orders", "avg_quantity"):
        sections.append(
            reports.series(latest, measure).select(
                F.lit(f"series_{measure}").alias("section"), null_label.alias("label"),
                F.col("window_start").alias("x"), F.col(measure).cast("double").alias("value"), null_share.alias("share"),
            )
        )
    sections.append(
        reports.frequency(latest, "category").select(
            F.lit("category_rows").alias("section"), F.col("category").alias("label"), null_ts.alias("x"),
            F.col("rows").cast("double").alias("value"), null_share.alias("share"),
        )
    )
    sections.append(
        reports.shares(latest, "payment_method").select(
            F.lit("payment_share").alias("section"), F.col("payment_method").alias("label"), null_ts.alias("x"),
            F.col("rows").cast("double").alias("value"), "share",
        )
    )
    sections.append(
        reports.customers_per_window(latest).select(
            F.lit("customers_per_window").alias("section"), null_label.alias("label"), F.col("window_start").alias("x"),
            F.col("unique_customers").cast("double").alias("value"), null_share.alias("share"),
        )
    )
    trend = reports.revenue_trend(latest)
    sections.append(
        trend.select(
            F.lit("trend").alias("section"),
            F.explode(
                F.array(
                    *[
                        F.struct(F.lit(c).alias("label"), F.col(c).cast("double").alias("value"))
                        for c in ("points", "slope", "intercept", "r_squared")
                    ]
                )
            ).alias("kv"),
        ).select("section", F.col("kv.label").alias("label"), null_ts.alias("x"), "kv.value", null_share.alias("share"))
    )
    page = sections[0]
    for part in sections[1:]:
        page = page.unionByName(part)
    return page


# Reference SQL (DuckDB dialect, over a view named minute_kpis) for the
# reports above, used by the tests to check them independently.
LATEST_ROWS_SQL = """
SELECT window_start, window_end, Category AS category, Country AS country,
       PaymentMethod AS payment_method, TotalOrders AS total_orders,
       TotalQuantity AS total_quantity, TotalRevenue AS total_revenue,
       TotalNetRevenue AS total_net_revenue, AvgOrderValue AS avg_order_value,
       UniqueCustomers AS unique_customers
FROM minute_kpis
ORDER BY window_start DESC, category ASC NULLS FIRST, country ASC NULLS FIRST,
         payment_method ASC NULLS FIRST, window_end ASC NULLS FIRST,
         total_orders ASC NULLS FIRST, total_quantity ASC NULLS FIRST,
         total_revenue ASC NULLS FIRST, total_net_revenue ASC NULLS FIRST,
         avg_order_value ASC NULLS FIRST, unique_customers ASC NULLS FIRST
LIMIT 1000
"""


def _over_latest(body: str) -> str:
    return f"WITH latest AS ({LATEST_ROWS_SQL})\n{body}"


GOLD_VIEW_SQL = """
SELECT window_start, window_end, Category AS category, Country AS country,
       PaymentMethod AS payment_method, TotalOrders AS total_orders,
       TotalQuantity AS total_quantity, TotalRevenue AS total_revenue,
       TotalNetRevenue AS total_net_revenue, AvgOrderValue AS avg_order_value,
       UniqueCustomers AS unique_customers
FROM minute_kpis
"""
UNITS_PER_ORDER_SQL = _over_latest(
    "SELECT *, CASE WHEN total_orders = 0 THEN NULL "
    "ELSE CAST(total_quantity AS DOUBLE) / total_orders END AS avg_quantity FROM latest"
)
WINDOW_TIMESTAMPS_SQL = _over_latest("SELECT window_start, window_end FROM latest")
REVENUE_POINTS_SQL = _over_latest("SELECT window_start, total_revenue FROM latest")
ORDER_POINTS_SQL = _over_latest("SELECT window_start, total_orders FROM latest")
UNITS_PER_ORDER_POINTS_SQL = _over_latest(
    "SELECT window_start, CASE WHEN total_orders = 0 THEN NULL "
    "ELSE CAST(total_quantity AS DOUBLE) / total_orders END AS avg_quantity FROM latest"
)
HEADLINE_KPIS_SQL = _over_latest(
    """SELECT CAST(SUM(total_orders) AS BIGINT) AS total_orders,
       SUM(total_revenue) FILTER (WHERE total_revenue <> 'NaN'::DOUBLE) AS total_revenue,
       AVG(avg_order_value) FILTER (WHERE avg_order_value <> 'NaN'::DOUBLE) AS avg_order_value,
       CAST(SUM(unique_customers) AS BIGINT) AS unique_customers
FROM latest"""
)
TOTAL_ORDERS_KPI_SQL = f"SELECT total_orders FROM ({HEADLINE_KPIS_SQL})"
TOTAL_REVENUE_KPI_SQL = f"SELECT total_revenue FROM ({HEADLINE_KPIS_SQL})"
AVG_ORDER_VALUE_KPI_SQL = f"SELECT avg_order_value FROM ({HEADLINE_KPIS_SQL})"
UNIQUE_CUSTOMERS_KPI_SQL = f"SELECT unique_customers FROM ({HEADLINE_KPIS_SQL})"
CATEGORY_ROW_COUNTS_SQL = _over_latest(
    "SELECT category, CAST(COUNT(*) AS BIGINT) AS rows FROM latest "
    "WHERE category IS NOT NULL GROUP BY category"
)
CATEGORY_ORDER_TOTALS_SQL = _over_latest(
    "SELECT category, CAST(SUM(total_orders) AS BIGINT) AS orders FROM latest "
    "WHERE category IS NOT NULL GROUP BY category"
)
TOP_CATEGORIES_SQL = _over_latest(
    """SELECT CAST(ROW_NUMBER() OVER (ORDER BY rows DESC, category) AS INTEGER) AS rank,
       category, rows
FROM (SELECT category, CAST(COUNT(*) AS BIGINT) AS rows FROM latest
      WHERE category IS NOT NULL GROUP BY category)
ORDER BY rank LIMIT 10"""
)
PAYMENT_METHOD_SHARES_SQL = _over_latest(
    """SELECT payment_method, rows, rows / SUM(rows) OVER () AS share
FROM (SELECT payment_method, CAST(COUNT(*) AS BIGINT) AS rows FROM latest
      WHERE payment_method IS NOT NULL GROUP BY payment_method)"""
)
CUSTOMERS_BY_WINDOW_SQL = _over_latest(
    "SELECT window_start, CAST(SUM(unique_customers) AS BIGINT) AS unique_customers "
    "FROM latest GROUP BY window_start"
)
WINDOW_ROLLUP_POINTS_SQL = _over_latest(
    """SELECT window_start, CAST(SUM(total_orders) AS BIGINT) AS total_orders,
       SUM(total_revenue) FILTER (WHERE total_revenue <> 'NaN'::DOUBLE) AS total_revenue
FROM latest GROUP BY window_start"""
)
