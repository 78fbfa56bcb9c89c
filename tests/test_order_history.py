"""Status histories, unusual days and incremental file loads, against plain Python."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from conftest import multiset, spark_rows
from tallyhouse.operators.anomalies import daily_revenue, unusual_days
from tallyhouse.operators.ingest import rejected_records, typed_records
from tallyhouse.operators.layers import quality_filter, with_sales_columns
from tallyhouse.operators.order_statuses import merge_statuses, read_status_history
from tallyhouse.schemas import RECORD_FIELDS
from tallyhouse.session import new_work_dir
from tallyhouse.sinks.monthly_versions import current_months
from tallyhouse.sources.order_csv import read_order_csv
from tallyhouse.streaming.order_files import FILE_SILVER, FileLoadPaths, load_new_files, new_records, read_file_silver

LOAD = "OrderID string, order_day date, status string, valid_from date"
JAN, FEB = dt.date(2024, 1, 30), dt.date(2024, 2, 3)


def day(n: int) -> dt.date:
    return JAN + dt.timedelta(n)


def test_later_loads_extend_a_history(spark):
    folder = f"{new_work_dir(spark, 'history')}/history"
    merge = lambda rows: merge_statuses(spark, folder, spark.createDataFrame(rows, LOAD))
    history = lambda: {(r.OrderID, r.valid_from): (r.status, r.valid_to) for r in read_status_history(spark, folder).collect()}
    first = [("A", JAN, "Pending", JAN), ("A", JAN, "Pending", JAN), ("B", FEB, "Pending", FEB), (None, FEB, "Pending", FEB), ("C", FEB, None, FEB)]
    assert merge(first) == 2
    assert history() == {("A", JAN): ("Pending", None), ("B", FEB): ("Pending", None)}
    february = current_months(spark, folder)[dt.date(2024, 2, 1)]

    second = [("A", JAN, "Shipped", day(5)), ("A", JAN, "Delivered", day(9))]
    assert merge(second) == 1
    expected = {("A", JAN): ("Pending", day(5)), ("A", day(5)): ("Shipped", day(9)), ("A", day(9)): ("Delivered", None), ("B", FEB): ("Pending", None)}
    assert history() == expected
    assert current_months(spark, folder)[dt.date(2024, 2, 1)] == february
    assert merge(second) == merge(first) == merge([]) == 0
    assert history() == expected

    # a late message in between, a repeated status, and a correction of a day
    assert merge([("A", JAN, "Packed", day(2)), ("A", JAN, "Delivered", day(12)), ("A", JAN, "Returned", day(9))]) == 1
    assert [status for (order, _), (status, _) in sorted(history().items()) if order == "A"] == ["Pending", "Packed", "Shipped", "Returned", "Delivered"]


def test_a_load_that_was_cut_off_is_passed_over(spark):
    folder = f"{new_work_dir(spark, 'history')}/history"
    load = lambda status, start: spark.createDataFrame([("A", JAN, status, start)], LOAD)
    merge_statuses(spark, folder, load("Pending", JAN))
    merge_statuses(spark, folder, load("Shipped", day(1)))
    load_folder = f"{folder}/load=0000000001".removeprefix("file:")
    os.rename(f"{load_folder}/_SUCCESS", f"{load_folder}/_unfinished")
    assert [r.status for r in read_status_history(spark, folder).collect()] == ["Pending"]
    merge_statuses(spark, folder, load("Shipped", day(1)))
    assert {r.status for r in read_status_history(spark, folder).collect()} == {"Pending", "Shipped"}


@pytest.mark.parametrize("sales_a_day", [0.01, 0.2, 30])
def test_spikes_stand_out_whether_sales_are_rare_or_many(spark, sales_a_day):
    # made-up sales with a weekly pattern and a few planted spikes
    draw, start = random.Random(5), dt.date(2023, 1, 1)
    revenue = []
    for n in range(730):
        sales = int(sales_a_day * (2 if n % 7 == 0 else 1)) if sales_a_day > 1 else int(draw.random() < sales_a_day)
        revenue.append(sum((draw.lognormvariate(4, 0.5) for _ in range(sales)), 0.0))
    spikes, mean = {100, 300, 500, 650}, sum(revenue) / len(revenue)
    rows = [("toys", start + dt.timedelta(n), x + (100 * mean if n in spikes else 0)) for n, x in enumerate(revenue)]
    found = {(r.day - start).days for r in unusual_days(spark.createDataFrame(rows, "Category string, day date, revenue double")).collect() if r.unusual}
    assert spikes <= found and len(found - spikes) <= 0.015 * len(rows)


def test_daily_revenue_fills_every_day(spark):
    sales = [("Toys ", JAN, 2.0), ("toys", JAN, 3.0), ("TOYS", day(2), float("nan")), ("books", day(3), 1.0), ("none", day(4), float("nan")), (None, day(9), 1.0), ("books", None, 1.0)]
    got = daily_revenue(spark.createDataFrame(sales, "Category string, OrderDate date, TotalAmount double")).collect()
    want = {(c, day(n)): 0.0 for c in ("toys", "books") for n in range(5)} | {("toys", JAN): 5.0, ("books", day(3)): 1.0}
    assert {(r.Category, r.day): r.revenue for r in got} == want and len(got) == len(want)
    assert daily_revenue(spark.createDataFrame([], "Category string, OrderDate date, TotalAmount double")).count() == 0


def test_files_and_records_load_once(spark, odd):
    work = new_work_dir(spark, "order-files").removeprefix("file:")
    exports, lake = f"{work}/exports", FileLoadPaths.under(f"{work}/lake")
    os.makedirs(exports)
    text = spark.read.parquet(f"{odd}/order_text.parquet").limit(600).toPandas().fillna("")

    def export(name, rows):
        rows.drop(columns="source_file").to_csv(f"{work}/{name}", index=False)
        os.rename(f"{work}/{name}", f"{exports}/{name}")
        load_new_files(spark, exports, lake)
        return read_file_silver(spark, lake.silver)

    export("a.csv", text[:300])
    export("b.csv", text[200:])
    once = spark_rows(export("c.csv", text))  # the whole export again
    load_new_files(spark, exports, lake)
    loaded = read_file_silver(spark, lake.silver)
    assert loaded.columns == FILE_SILVER.fieldNames()
    assert multiset(spark_rows(loaded)) == multiset(once)

    whole = spark.read.option("recursiveFileLookup", "true")
    files = read_order_csv(spark, exports)
    want = {}
    for row in sorted(spark_rows(quality_filter(with_sales_columns(typed_records(files)))), key=lambda row: row[0]):
        want.setdefault(next(iter(multiset([row[1 : 1 + len(RECORD_FIELDS)]]))), row)
    assert multiset(once) == multiset(want.values())
    assert multiset(spark_rows(whole.parquet(lake.rejects))) == multiset(spark_rows(rejected_records(files)))


def test_new_records_are_shuffled_once(spark):
    held = spark.range(3).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in FILE_SILVER])
    rows = held.withColumn("source_file", F.lit("b.csv")).withColumn("OrderID", F.lit("1"))
    rows = rows.unionByName(rows.withColumn("source_file", F.lit("a.csv"))).unionByName(held.withColumn("source_file", F.lit("a.csv")))
    added = new_records(rows, held)
    assert [(r.source_file, r.OrderID) for r in added.collect()] == [("a.csv", "1")]
    plan = added._jdf.queryExecution().sparkPlan().toString()
    assert "SortAggregate" not in plan and "SortMergeJoin" not in plan
    assert added._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0].count("hashpartitioning") == 1
