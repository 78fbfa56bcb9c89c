"""Reports over Gold: golden rows, reference SQL and a NumPy least-squares fit."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pytest

from conftest import multiset, spark_rows
from tallyhouse.operators import reports
from tallyhouse.plans import report_jobs
from tallyhouse.schemas import GOLD

W0, W1 = dt.datetime(2026, 3, 2, 10, 0), dt.datetime(2026, 3, 2, 10, 1)
END = dt.timedelta(minutes=1)


@pytest.fixture()
def golden_view(spark):
    # Made-up Gold rows for the test.
    rows = [
        (W0, W0 + END, "Books", "DE", "Card", 1, 2, 100.0, 90.0, 100.0, 1),
        (W0, W0 + END, "Toys", "DE", "Card", 3, 6, 60.0, 50.0, 20.0, 2),
        (W1, W1 + END, "Books", "DE", "Cash", 2, 5, 80.0, 70.0, 40.0, 2),
        (W1, W1 + END, None, "DE", "Card", 0, 1, 120.0, None, 120.0, 1),
    ]
    return reports.gold_view_frame(spark.createDataFrame(rows, GOLD))


def test_golden_kpis(golden_view):
    k = reports.headline_kpis(golden_view).first()
    assert (k.total_orders, k.total_revenue, k.avg_order_value, k.unique_customers) == (6, 360.0, 70.0, 6)


def test_golden_units_per_order(golden_view):
    got = {(r.window_start, r.category): r.avg_quantity for r in reports.with_units_per_order(golden_view).collect()}
    assert got == {(W0, "Books"): 2.0, (W0, "Toys"): 2.0, (W1, "Books"): 2.5, (W1, None): None}


def test_golden_frequencies_and_shares(golden_view):
    assert sorted(spark_rows(reports.frequency(golden_view, "category"))) == [("Books", 2), ("Toys", 1)]
    shares = sorted(spark_rows(reports.shares(golden_view, "payment_method")))
    assert shares == [("Card", 3, 0.75), ("Cash", 1, 0.25)]
    top = spark_rows(reports.top_values(golden_view, "category", k=1))
    assert top == [(1, "Books", 2)]


def test_golden_customers_and_trend(golden_view):
    per_window = sorted(spark_rows(reports.customers_per_window(golden_view)))
    assert per_window == [(W0, 3), (W1, 3)]
    t = reports.revenue_trend(golden_view).first()
    assert t.points == 4
    assert t.slope == pytest.approx(-20.0) and t.intercept == pytest.approx(120.0)
    assert t.r_squared == pytest.approx(1.0)


def test_trend_degenerate_cases(spark):
    rows = [(W0, W0 + END, "A", "B", "C", 2, 1, 10.0, 1.0, 1.0, 1),
            (W1, W1 + END, "A", "B", "C", 2, 1, 30.0, 1.0, 1.0, 1)]
    same_x = reports.revenue_trend(reports.gold_view_frame(spark.createDataFrame(rows, GOLD))).first()
    assert same_x.points == 2 and same_x.slope is None and same_x.intercept is None and same_x.r_squared is None
    rows = [(W0, W0 + END, "A", "B", "C", 1, 1, 10.0, 1.0, 1.0, 1),
            (W1, W1 + END, "A", "B", "C", 2, 1, 10.0, 1.0, 1.0, 1),
            (W1, W1 + END, "A", "B", "D", 3, 1, float("nan"), 1.0, 1.0, 1)]
    flat = reports.revenue_trend(reports.gold_view_frame(spark.createDataFrame(rows, GOLD))).first()
    assert flat.points == 2 and flat.slope == 0.0 and flat.r_squared is None


def test_latest_rows_order_and_ties(spark):
    rows = [(W1, W1 + END, c, "X", "P", o, 1, r, 1.0, 1.0, 1)
            for c, o, r in [("B", 1, 1.0), (None, 1, 1.0), ("A", 2, float("nan")), ("A", 2, 5.0), ("A", 1, 1.0)]]
    rows.append((W0, W0 + END, "A", "X", "P", 1, 1, 1.0, 1.0, 1.0, 1))
    view = reports.gold_view_frame(spark.createDataFrame(rows, GOLD))
    got = [(r.category, r.total_orders, r.total_revenue) for r in reports.latest_rows(view, 5).collect()]
    assert got[0] == (None, 1, 1.0) and got[1] == ("A", 1, 1.0) and got[2] == ("A", 2, 5.0)
    assert got[3][0] == "A" and math.isnan(got[3][2]) and got[4] == ("B", 1, 1.0)
    assert reports.latest_rows(view, None).count() == 6


def test_latest_rows_plan_is_a_top_k(spark, sf001):
    plan = report_jobs.latest_gold(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


SQL_CASES = [
    (report_jobs.gold_view_rows, report_jobs.GOLD_VIEW_SQL),
    (report_jobs.latest_gold, report_jobs.LATEST_ROWS_SQL),
    (report_jobs.latest_window_timestamps, report_jobs.WINDOW_TIMESTAMPS_SQL),
    (report_jobs.latest_with_units_per_order, report_jobs.UNITS_PER_ORDER_SQL),
    (report_jobs.revenue_points, report_jobs.REVENUE_POINTS_SQL),
    (report_jobs.order_points, report_jobs.ORDER_POINTS_SQL),
    (report_jobs.units_per_order_points, report_jobs.UNITS_PER_ORDER_POINTS_SQL),
    (report_jobs.headline_kpis, report_jobs.HEADLINE_KPIS_SQL),
    (report_jobs.total_orders_kpi, report_jobs.TOTAL_ORDERS_KPI_SQL),
    (report_jobs.total_revenue_kpi, report_jobs.TOTAL_REVENUE_KPI_SQL),
    (report_jobs.avg_order_value_kpi, report_jobs.AVG_ORDER_VALUE_KPI_SQL),
    (report_jobs.unique_customers_kpi, report_jobs.UNIQUE_CUSTOMERS_KPI_SQL),
    (report_jobs.category_row_counts, report_jobs.CATEGORY_ROW_COUNTS_SQL),
    (report_jobs.category_order_totals, report_jobs.CATEGORY_ORDER_TOTALS_SQL),
    (report_jobs.top_categories, report_jobs.TOP_CATEGORIES_SQL),
    (report_jobs.payment_method_shares, report_jobs.PAYMENT_METHOD_SHARES_SQL),
    (report_jobs.customers_by_window, report_jobs.CUSTOMERS_BY_WINDOW_SQL),
    (report_jobs.window_rollup_points, report_jobs.WINDOW_ROLLUP_POINTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", SQL_CASES, ids=[j.__name__ for j, _ in SQL_CASES])
def test_reports_match_reference_sql(spark, data_root, folder, job, sql):
    tables = f"{data_root}/{folder}"
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    con.sql(f"CREATE VIEW minute_kpis AS SELECT * FROM '{tables}/minute_kpis.parquet'")
    assert multiset(spark_rows(job(spark, tables))) == multiset(con.sql(sql).fetchall())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_trend_matches_numpy_fit(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    latest = report_jobs.latest_gold(spark, tables).toPandas()
    pts = latest[latest.total_orders.notna() & latest.total_revenue.notna()]
    pts = pts[~np.isnan(pts.total_revenue.astype(float))]
    x, y = pts.total_orders.astype(float).to_numpy(), pts.total_revenue.astype(float).to_numpy()
    slope, intercept = np.polyfit(x, y, 1)
    r2 = 1 - ((y - (intercept + slope * x)) ** 2).sum() / ((y - y.mean()) ** 2).sum()
    got = report_jobs.revenue_orders_fit(spark, tables).first()
    assert got.points == len(x)
    assert got.slope == pytest.approx(slope, rel=1e-9)
    assert got.intercept == pytest.approx(intercept, rel=1e-9)
    assert got.r_squared == pytest.approx(r2, rel=1e-9)


def test_dashboard_page_has_every_section(spark, sf001):
    sections = {r.section for r in report_jobs.dashboard_page(spark, sf001).select("section").distinct().collect()}
    assert sections == {"kpi", "series_total_revenue", "series_total_orders", "series_avg_quantity",
                        "category_rows", "payment_share", "customers_per_window", "trend"}


def test_fitted_values_lie_on_the_line(golden_view):
    rows = reports.fitted_values(golden_view).collect()
    assert len(rows) == 4
    for r in rows:
        assert r.fitted_revenue == pytest.approx(120.0 - 20.0 * r.total_orders)


def test_reports_over_all_of_gold(spark, odd):
    con = duckdb.connect()
    con.sql(f"CREATE VIEW minute_kpis AS SELECT * FROM '{odd}/minute_kpis.parquet'")
    kpis = report_jobs.headline_kpis(spark, odd, n=None).first()
    want = con.sql(
        "SELECT CAST(SUM(TotalOrders) AS BIGINT), "
        "SUM(TotalRevenue) FILTER (WHERE TotalRevenue <> 'NaN'::DOUBLE), "
        "CAST(SUM(UniqueCustomers) AS BIGINT) FROM minute_kpis"
    ).fetchall()[0]
    assert kpis.total_orders == want[0] and kpis.unique_customers == want[2]
    assert kpis.total_revenue == pytest.approx(want[1], rel=1e-12)
    counts = dict(spark_rows(report_jobs.category_row_counts(spark, odd, n=None)))
    want_counts = dict(con.sql(
        "SELECT Category, COUNT(*) FROM minute_kpis WHERE Category IS NOT NULL GROUP BY Category").fetchall())
    assert counts == want_counts


def test_latest_rows_when_fewer_than_n(spark, sf0001):
    everything = report_jobs.gold_view_rows(spark, sf0001)
    latest = report_jobs.latest_gold(spark, sf0001, n=10**6)
    assert latest.count() == everything.count()
    assert multiset(spark_rows(latest)) == multiset(spark_rows(everything))
