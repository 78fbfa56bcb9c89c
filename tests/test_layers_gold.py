"""Silver rules, Gold measures and windows, against golden rows and brute force."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.gold import gold_measures, window_bounds
from tallyhouse.operators.layers import bronze_rows, enriched_rows, quality_filter, silver_rows
from tallyhouse.plans import gold_jobs, message_jobs
from tallyhouse.schemas import BRONZE, ENVELOPE, GOLD, RECORD_FIELDS, SILVER
from tallyhouse.sinks.layer_files import write_bronze
from tallyhouse.sources.bronze_files import read_bronze

T0 = dt.datetime(2026, 3, 2, 10, 0, 5)


def envelope(spark, records, times=None):
    """Made-up broker envelopes for the test, one per record (or raw text)."""
    rows = []
    for i, rec in enumerate(records):
        value = None if rec is None else (rec if isinstance(rec, str) else json.dumps(rec)).encode()
        ts = times[i] if times else T0
        rows.append((None, value, "retail-orders", 0, i, ts, 0))
    return spark.createDataFrame(rows, ENVELOPE)


def record(**fields):
    """A made-up order record for the test; keyword arguments override fields."""
    base = dict(OrderID="O", OrderDate="2020-01-05", CustomerID="C", Category="Books",
                Country="DE", PaymentMethod="Card", Quantity=1, UnitPrice=1.0, Discount=0.0,
                TotalAmount=1.0)
    base.update(fields)
    return base


# Golden Silver rows: the last seven values are Year, Month, Quarter, DayOfWeek,
# Revenue, DiscountAmount, NetRevenue; None in Year's place means dropped.
GOLDEN = [
    (record(OrderID="O1", OrderDate="2020-01-05", CustomerID="C1", Quantity=2, UnitPrice=50.0, Discount=0.25, TotalAmount=85.0), (2020, 1, 1, 1, 100.0, 25.0, 75.0)),
    (record(OrderID="O1", OrderDate="2020-02-29", CustomerID="C1", Quantity=1, UnitPrice=20.0, Discount=0.0, TotalAmount=25.0), (2020, 2, 1, 7, 20.0, 0.0, 20.0)),
    (record(OrderID=None, OrderDate="2020-12-31", CustomerID="C2", Quantity=4, UnitPrice=10.0, Discount=0.5, TotalAmount=30.0), (2020, 12, 4, 5, 40.0, 20.0, 20.0)),
    (record(OrderID="O4", OrderDate="2020-02-30", CustomerID=None, Quantity=1, UnitPrice=8.0, Discount=None, TotalAmount=10.0), (None, None, None, None, 8.0, None, None)),
    (record(OrderID="O5", Quantity=0, UnitPrice=5.0, TotalAmount=5.0), "dropped"),
    (record(OrderID="O6", Quantity=1, UnitPrice=5.0, TotalAmount=0.0), "dropped"),
    (record(OrderID="O7", Quantity=1, UnitPrice=5.0, TotalAmount=None), "dropped"),
]


def test_golden_silver_rows(spark):
    silver = silver_rows(bronze_rows(envelope(spark, [r for r, _ in GOLDEN])))
    got = {
        r.offset: (r.Year, r.Month, r.Quarter, r.DayOfWeek, r.Revenue, r.DiscountAmount, r.NetRevenue)
        for r in silver.collect()
    }
    for i, (_, want) in enumerate(GOLDEN):
        if want == "dropped":
            assert i not in got
        else:
            assert got[i] == want
    assert silver.columns == SILVER.fieldNames()


def test_golden_gold_row(spark):
    silver = silver_rows(bronze_rows(envelope(spark, [r for r, _ in GOLDEN])))
    rows = gold_measures(silver, time_col="kafka_timestamp").collect()
    assert len(rows) == 1
    g = rows[0]
    assert (g.TotalOrders, g.TotalQuantity, g.TotalRevenue, g.TotalNetRevenue, g.AvgOrderValue, g.UniqueCustomers) == (
        3, 8, 150.0, 115.0, 37.5, 2)
    assert (g.window_start, g.window_end) == (dt.datetime(2026, 3, 2, 10, 0), dt.datetime(2026, 3, 2, 10, 1))


@pytest.mark.parametrize(
    "text, expected",
    [("2020-01-05", dt.date(2020, 1, 5)), ("2020-1-5", None), ("2020-02-30", None),
     ("2020-01-05 10:00:00", None), ("05/01/2020", None), ("", None), (None, None),
     ("2024-02-29", dt.date(2024, 2, 29)), (" 2020-01-05", None)],
)
def test_order_date_parsing_keeps_row(spark, text, expected):
    rows = enriched_rows(bronze_rows(envelope(spark, [record(OrderDate=text)]))).collect()
    assert len(rows) == 1 and rows[0].OrderDate == expected


def test_nan_amount_passes_filter_and_poisons_sums(spark):
    silver = silver_rows(bronze_rows(envelope(spark, ['{"TotalAmount": NaN, "Quantity": 1, "OrderID": "A"}',
                                                     '{"TotalAmount": 2, "Quantity": 1, "OrderID": "B"}'])))
    assert silver.count() == 2
    g = gold_measures(silver, time_col="kafka_timestamp").first()
    assert math.isnan(g.TotalRevenue) and math.isnan(g.AvgOrderValue) and g.TotalOrders == 2


def test_bad_messages_stay_in_bronze_and_leave_silver(spark):
    env = envelope(spark, ["{bad", "", None, record()])
    bronze = bronze_rows(env)
    assert bronze.count() == 4
    assert bronze.filter(F.col("OrderID").isNull()).count() == 3
    assert silver_rows(bronze).count() == 1
    assert bronze.columns == BRONZE.fieldNames()


def test_window_is_half_open_and_epoch_aligned(spark):
    times = [dt.datetime(2026, 3, 2, 10, 0, 0), dt.datetime(2026, 3, 2, 10, 0, 59, 999999),
             dt.datetime(2026, 3, 2, 10, 1, 0)]
    silver = silver_rows(bronze_rows(envelope(spark, [record()] * 3, times)))
    got = sorted((r.offset, r.window_start) for r in window_bounds(silver, "kafka_timestamp").collect())
    assert [w for _, w in got] == [dt.datetime(2026, 3, 2, 10, 0)] * 2 + [dt.datetime(2026, 3, 2, 10, 1)]


def _python_silver(messages_path):
    """Brute-force decode + Silver rules for every message."""
    out = []
    for m in pq.read_table(messages_path).to_pylist():
        try:
            obj = json.loads(m["value"].decode()) if m["value"] else None
        except Exception:
            obj = None
        obj = obj if isinstance(obj, dict) else {}

        def get(f, kind):
            x = obj.get(f)
            if kind == "int":
                return x if isinstance(x, int) and not isinstance(x, bool) and -(2**31) <= x < 2**31 else None
            if kind == "double":
                return float(x) if isinstance(x, (int, float)) and not isinstance(x, bool) else None
            return x if isinstance(x, str) else None

        q, amount = get("Quantity", "int"), get("TotalAmount", "double")
        if q is None or amount is None or not (amount > 0 or math.isnan(amount)) or q <= 0:
            continue
        price, disc = get("UnitPrice", "double"), get("Discount", "double")
        revenue = q * price if price is not None else None
        damt = revenue * disc if revenue is not None and disc is not None else None
        net = revenue - damt if damt is not None else None
        ts = m["timestamp"].replace(tzinfo=None)
        out.append(dict(ts=ts, Category=get("Category", "s"), Country=get("Country", "s"),
                        PaymentMethod=get("PaymentMethod", "s"), OrderID=get("OrderID", "s"),
                        CustomerID=get("CustomerID", "s"), Quantity=q, TotalAmount=amount, NetRevenue=net))
    return out


def test_gold_matches_brute_force_on_odd_rows(spark, odd):
    groups = defaultdict(list)
    for r in _python_silver(f"{odd}/order_messages.parquet"):
        start = r["ts"].replace(second=0, microsecond=0)
        groups[(start, r["Category"], r["Country"], r["PaymentMethod"])].append(r)
    got = {(g.window_start, g.Category, g.Country, g.PaymentMethod): g for g in gold_jobs.batch_gold(spark, odd).collect()}
    assert set(got) == set(groups)
    for key, rows in groups.items():
        g = got[key]
        assert g.window_end == key[0] + dt.timedelta(minutes=1)
        assert g.TotalOrders == sum(r["OrderID"] is not None for r in rows)
        assert g.TotalQuantity == sum(r["Quantity"] for r in rows)
        amounts = [r["TotalAmount"] for r in rows]
        if any(math.isnan(a) for a in amounts):
            assert math.isnan(g.TotalRevenue) and math.isnan(g.AvgOrderValue)
        else:
            assert g.TotalRevenue == pytest.approx(sum(amounts), rel=1e-12)
            assert g.AvgOrderValue == pytest.approx(sum(amounts) / len(amounts), rel=1e-12)
        nets = [r["NetRevenue"] for r in rows if r["NetRevenue"] is not None]
        if not nets:
            assert g.TotalNetRevenue is None
        elif not any(math.isnan(n) for n in nets):
            assert g.TotalNetRevenue == pytest.approx(sum(nets), rel=1e-12)
        exact = len({r["CustomerID"] for r in rows if r["CustomerID"] is not None})
        assert abs(g.UniqueCustomers - exact) <= max(1, 0.15 * exact)


def test_per_message_jobs_cover_every_message(spark, odd):
    n = message_jobs.read_messages(spark, odd).count()
    for job in (message_jobs.decoded_order_messages, message_jobs.parsed_order_dates,
                message_jobs.order_calendar_parts, message_jobs.line_revenue_by_message,
                message_jobs.discount_amount_by_message, message_jobs.net_revenue_by_message,
                message_jobs.bronze_projection_rows, message_jobs.bronze_rows_with_raw_value):
        df = job(spark, odd)
        assert df.count() == n
        assert df.select("topic", "partition", "offset").distinct().count() == n


def test_raw_value_keeps_unparsable_text(spark):
    rows = bronze_rows(envelope(spark, ["{bad", "", None]), keep_raw_value=True).collect()
    assert sorted(rows, key=lambda r: r.offset)[0].raw_value == "{bad"
    assert [r.raw_value for r in sorted(rows, key=lambda r: r.offset)][1:] == ["", None]


def test_audit_clock_is_one_value_per_batch(spark, sf0001):
    df = message_jobs.audit_clock_columns(spark, sf0001)
    assert df.select("ingestion_timestamp").distinct().count() == 1
    clock = F.lit(dt.datetime(2030, 1, 1))
    bronze = bronze_rows(message_jobs.read_messages(spark, sf0001), clock=clock)
    assert {r.ingestion_timestamp for r in bronze.select("ingestion_timestamp").distinct().collect()} == {
        dt.datetime(2030, 1, 1)}


def test_quality_filter_ignores_status(spark):
    env = envelope(spark, [record(OrderStatus="Cancelled"), record(OrderStatus="Returned"), record(Quantity=-1)])
    assert quality_filter(bronze_rows(env)).count() == 2


def test_gold_column_order(spark, sf0001):
    assert gold_jobs.batch_gold(spark, sf0001).columns == GOLD.fieldNames()
    assert RECORD_FIELDS[:2] == ["OrderID", "OrderDate"]


def test_decimal_money_accumulator_matches_exact_sums(spark):
    # Made-up amounts whose double sum depends on the order of addition.
    amounts = [0.1, 0.2, 0.3, 1e-4, 12.3456]
    env = envelope(spark, [record(TotalAmount=a, OrderID=f"O{i}") for i, a in enumerate(amounts)])
    silver = silver_rows(bronze_rows(env))
    g = gold_measures(silver, time_col="kafka_timestamp", money_accumulator="decimal(18,4)").first()
    assert g.TotalRevenue == 12.9457 and g.AvgOrderValue == pytest.approx(12.9457 / 5)


def test_quoted_infinity_is_not_an_amount(spark):
    env = envelope(spark, ['{"TotalAmount": "Infinity", "UnitPrice": Infinity, "Tax": "NaN", "Discount": -Infinity}',
                           '{"TotalAmount": "-INF", "ShippingCost": "+Infinity"}'])
    rows = sorted(bronze_rows(env).collect(), key=lambda r: r.offset)
    assert rows[0].TotalAmount is None and rows[0].UnitPrice == math.inf
    assert math.isnan(rows[0].Tax) and rows[0].Discount == -math.inf
    assert rows[1].TotalAmount is None and rows[1].ShippingCost is None


NOT_ONE_OBJECT = ['{"OrderID":"A"},null] junk', '{"OrderID":"A"} {"OrderID":"B"}', '{"OrderID":"A"},{"OrderID":"B"}', '{"OrderID":"A"}}', '{"OrderID":"A"} x',
                  "{'OrderID':'A'}", '{"OrderID":"A"', '[{"OrderID":"A"}]', '"A"', "7", "null", "", " ", '{"OrderID":"A"}] [{"OrderID":"B"}']


def test_only_one_whole_object_is_a_record(spark, tmp_path):
    good = [' {"OrderID":"A","Quantity":"3","Tax":1}\t', '{"OrderID":"A","Quantity":2.5,"Tax":1,"Other":[{}]}']
    rows = sorted(bronze_rows(envelope(spark, [*NOT_ONE_OBJECT, *good])).collect(), key=lambda r: r.offset)
    assert all(r[name] is None for r in rows[: len(NOT_ONE_OBJECT)] for name in RECORD_FIELDS)
    assert [(r.OrderID, r.Quantity, r.Tax) for r in rows[len(NOT_ONE_OBJECT) :]] == [("A", None, 1.0)] * 2
    (tmp_path / "lines.json").write_text("\n".join([*NOT_ONE_OBJECT, *good]) + "\n")
    read = read_bronze(spark, str(tmp_path)).collect()
    assert sorted(str(r.OrderID) for r in read) == ["A", "A"] + ["None"] * len(NOT_ONE_OBJECT)


def test_bronze_returns_the_raw_text(spark, tmp_path):
    texts = ["{bad", "", None, ' {"OrderID": "\\u00e9"}\n', '{"Tax": 1}']
    write_bronze(bronze_rows(envelope(spark, texts), keep_raw_value=True), str(tmp_path / "bronze"))
    rows = read_bronze(spark, str(tmp_path / "bronze"), with_raw_value=True).collect()
    assert [r.raw_value for r in sorted(rows, key=lambda r: r.offset)] == texts
    assert "raw_value" not in read_bronze(spark, str(tmp_path / "bronze")).columns
