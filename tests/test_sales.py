"""Jobs over all of Silver, against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import multiset, norm, spark_rows
from tallyhouse.operators import sales
from tallyhouse.plans import message_jobs, sales_jobs
from tallyhouse.plans.lake_jobs import month_of, sample_of
from tallyhouse.schemas import MESSAGE_ID, RECORD_FIELDS, SILVER
from tallyhouse.session import new_work_dir
from tallyhouse.sinks.layer_files import read_csv_export, write_silver
from tallyhouse.sinks.silver_folder import changed_rows, compact_silver, export_months, month_files, read_silver_folder


@pytest.fixture(scope="module")
def silver(spark, odd):
    """Silver of the odd rows, written in several batches."""
    folder = f"{new_work_dir(spark, 'sales')}/silver"
    rows = message_jobs.silver_batch_rows(spark, odd)
    for batch in range(3):
        write_silver(rows.where(F.col("offset") % 3 == batch), folder)
    return folder


@pytest.fixture(scope="module")
def rows(spark, silver):
    return read_silver_folder(spark, silver).collect()


def test_each_record_stays_once(spark, silver, rows):
    first = {}
    for r in sorted(rows, key=lambda r: (r.kafka_timestamp, r.topic, r.partition, r.offset)):
        first.setdefault(tuple(norm(r[n]) for n in RECORD_FIELDS), r)
    distinct = sales.distinct_records(read_silver_folder(spark, silver))
    assert distinct.columns == SILVER.fieldNames()
    assert multiset(spark_rows(distinct)) == multiset(first.values())
    assert len(first) < len(rows)
    assert multiset(spark_rows(sales.distinct_records(distinct))) == multiset(first.values())


def test_calendar_levels(spark, silver, rows):
    groups = defaultdict(list)
    for r in rows:
        for level, columns in sales.CALENDAR_LEVELS.items():
            groups[(level, *(r[c] if c in columns else None for c in ("Year", "Quarter", "Month", "Category")))].append(r)
    got = sales.sales_calendar(read_silver_folder(spark, silver)).collect()
    assert len(got) == len(groups)
    for r in got:
        mine = groups[tuple(r)[:5]]
        assert r.orders == len({x.OrderID for x in mine} - {None}) and r.customers == len({x.CustomerID for x in mine} - {None})
        assert r.units == sum(x.Quantity for x in mine)
        for name, column in (("revenue", "TotalAmount"), ("discounts", "DiscountAmount"), ("net_revenue", "NetRevenue")):
            values = [x[column] for x in mine if x[column] is not None]
            assert r[name] == (pytest.approx(sum(values), nan_ok=True) if values else None)


def test_segments_hold_like_customers(spark, silver, rows):
    figures = sales.customer_figures(read_silver_folder(spark, silver))
    dated = [r for r in rows if r.CustomerID is not None and r.OrderDate is not None]
    latest = max(r.OrderDate for r in dated)
    got = {r.CustomerID: r for r in sales.customer_segments(figures).collect()}
    assert set(got) == {r.CustomerID for r in dated}
    some = max(got, key=lambda k: got[k].orders)
    mine = [r for r in dated if r.CustomerID == some]
    assert got[some].recency_days == (latest - max(r.OrderDate for r in mine)).days
    assert got[some].spend == pytest.approx(sum(r.TotalAmount for r in mine if not math.isnan(r.TotalAmount)))
    points = np.array([[r.recency_days, math.log1p(r.orders), math.log1p(r.spend)] for r in got.values()])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    segment = np.array([r.segment for r in got.values()])
    means = np.array([points[segment == k].mean(axis=0) for k in range(4)])
    far = ((points[:, None] - means[None]) ** 2).sum(axis=2)
    own = far[np.arange(len(points)), segment]
    assert np.mean(own <= far.min(axis=1) + 1e-9) >= 0.99
    assert own.sum() <= 0.45 * (points**2).sum()


def test_few_kinds_of_customers_are_a_segment_each(spark):
    figures = spark.createDataFrame([("a", 1, 1, 2.0), ("b", 1, 1, 2.0), ("c", 9, 1, 2.0)], "CustomerID string, recency_days int, orders long, spend double")
    got = {r.CustomerID: r.segment for r in sales.customer_segments(figures).collect()}
    assert got["a"] == got["b"] != got["c"]


def test_forecasts_use_the_past_and_beat_the_month_before(spark, sf001):
    monthly = sales.monthly_units(message_jobs.silver_batch_rows(spark, sf001))
    got = sales.demand_forecast(monthly).collect()
    units = {(r.Category, r.month): r.units for r in monthly.collect()}
    months = sorted({m for _, m in units})
    shown = sorted({r.month for r in got})
    assert shown[:12] == months[-12:] and len(shown) == 15 and len(got) == 15 * len({c for c, _ in units})
    past = [r for r in got if r.month <= months[-1]]
    assert all(r.units == units[r.Category, r.month] for r in past) and all(r.units is None for r in got if r.month > months[-1])
    assert all(r.forecast >= 0 for r in got)
    before = {m: months[i - 1] for i, m in enumerate(months) if i}
    naive = sum((r.units - units[r.Category, before[r.month]]) ** 2 for r in past)
    assert sum((r.units - r.forecast) ** 2 for r in past) <= naive
    cut = months[-3]
    earlier = sales.demand_forecast(monthly.where(F.col("month") <= F.lit(cut))).collect()
    assert {(r.Category, r.forecast) for r in earlier if r.month == cut} == {(r.Category, r.forecast) for r in got if r.month == cut}


def test_quarantine_and_silver_are_all_messages(spark, odd, rows):
    held = sales_jobs.quarantined_messages(spark, odd).collect()
    sent = {tuple(r)[:3]: r.value for r in message_jobs.read_messages(spark, odd).select(*MESSAGE_ID, "value").collect()}
    assert Counter(tuple(r)[:3] for r in held) + Counter(tuple(r[n] for n in MESSAGE_ID) for r in rows) == Counter(list(sent))
    for r in held:
        value = sent[tuple(r)[:3]]
        assert r.raw_value == (None if value is None else value.decode())
        if not r.raw_value or r.raw_value == "{bad":
            assert r.reason == "unparsable"
    assert {r.reason for r in held} == {"unparsable", "TotalAmount", "Quantity"}


def test_compaction_changes_no_row(spark, silver, rows):
    folder = new_work_dir(spark, "compact")
    compact_silver(spark, silver, f"{folder}/a")
    compact_silver(spark, f"{folder}/a", f"{folder}/b")
    before = {(r.Year, r.Month): r for r in month_files(spark, silver).collect()}
    assert max(r.files for r in before.values()) >= 3
    for name in ("a", "b"):
        after = month_files(spark, f"{folder}/{name}").collect()
        assert {(r.Year, r.Month): (r.rows, r.files) for r in after} == {k: (r.rows, 1) for k, r in before.items()}
        assert changed_rows(read_silver_folder(spark, silver), read_silver_folder(spark, f"{folder}/{name}")).where("changed_rows > 0").count() == 0
    lost = read_silver_folder(spark, silver).where(F.col("offset") != rows[0].offset)
    assert changed_rows(read_silver_folder(spark, silver), lost).agg(F.sum("changed_rows")).first()[0] == len(rows) - lost.count()
    compact_silver(spark, silver, f"{folder}/small", target_bytes=1)
    small = {(r.Year, r.Month): r.files for r in month_files(spark, f"{folder}/small").collect()}
    assert all(n <= before[k].files for k, n in small.items())


def test_export_by_month_is_exact(spark, silver, rows):
    folder = f"{new_work_dir(spark, 'export')}/csv"
    export_months(read_silver_folder(spark, silver), folder)
    back = read_csv_export(spark, folder, SILVER)
    want = [tuple(None if v == "" else v for v in r) for r in rows]
    assert multiset(spark_rows(back)) == multiset(want)
    one = read_csv_export(spark, f"{folder}/order_year=2022/order_month=3", SILVER).select("Year", "Month").distinct()
    assert spark_rows(one) == [(2022, 3)]


def test_drill_down_reads_an_existing_folder(spark, silver, rows):
    month = month_of(read_silver_folder(spark, silver), 2022, 3)
    assert month.count() == sum((r.Year, r.Month) == (2022, 3) for r in rows) > 0
    assert sample_of(month, 2).count() == 2
    least = min(r.offset for r in rows if r.OrderDate and (r.OrderDate.year, r.OrderDate.month) == (2022, 3))
    assert sample_of(month, 1, ["offset"]).first().offset == least
    assert isinstance(rows[0].kafka_timestamp, dt.datetime)
