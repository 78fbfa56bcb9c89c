"""Typing of order text rows, rejects, counts and the JSON codec."""

from __future__ import annotations

import json
import math
import re

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import multiset, spark_rows
from tallyhouse.functions.json_codec import decode_record, record_json
from tallyhouse.operators.ingest import (
    MissingFieldsError,
    accepted_count,
    reconcile_by_file,
    rejected_records,
    roundtrip_mismatches,
    typed_records,
)
from tallyhouse.plans import ingest_jobs
from tallyhouse.schemas import AMOUNT_FIELDS, CSV_FIELDS, RECORD, RECORD_FIELDS

TEXT_SCHEMA = ", ".join(f"`{c}` string" for c in ["source_file", *CSV_FIELDS])


def text_row(**fields):
    base = {c: "x" for c in CSV_FIELDS}
    base.update(Quantity="1", UnitPrice="1.0", Discount="0.0", Tax="0.0", ShippingCost="0.0", TotalAmount="1.0")
    base.update(fields)
    return tuple([base.pop("source_file", "f.csv")] + [base[c] for c in CSV_FIELDS])


@pytest.mark.parametrize(
    "quantity, expected",
    [("3", 3), (" 3", 3), ("3 ", 3), ("\t+3 ", 3), ("-2", -2), ("0", 0),
     ("3.0", None), ("", None), (None, None), ("3000000000", None), ("2147483647", 2147483647),
     ("1_000", None), ("1e3", None), ("3d", None)],
)
def test_quantity_typing(spark, quantity, expected):
    df = spark.createDataFrame([text_row(Quantity=quantity)], TEXT_SCHEMA)
    rows = typed_records(df).collect()
    assert [r.Quantity for r in rows] == ([] if expected is None else [expected])


@pytest.mark.parametrize(
    "amount, expected",
    [("1e3", 1000.0), ("nan", "nan"), ("NaN", "nan"), ("inf", math.inf), ("-Infinity", -math.inf),
     (" 12.50 ", 12.5), (".5", 0.5), ("5.", 5.0), ("-0.25", -0.25), ("1E-2", 0.01),
     ("12,50", None), ("", None), (None, None), ("1d", None), ("0x1p3", None), ("abc", None)],
)
def test_amount_typing(spark, amount, expected):
    df = spark.createDataFrame([text_row(TotalAmount=amount)], TEXT_SCHEMA)
    rows = typed_records(df).collect()
    if expected is None:
        assert rows == []
    elif expected == "nan":
        assert math.isnan(rows[0].TotalAmount)
    else:
        assert rows[0].TotalAmount == expected


def test_reject_reason_is_first_failing_field(spark):
    df = spark.createDataFrame(
        [
            text_row(Quantity="x", UnitPrice="y"),
            text_row(Tax="", TotalAmount="bad"),
            text_row(TotalAmount="12,5"),
            text_row(),
        ],
        TEXT_SCHEMA,
    )
    rejected = rejected_records(df).collect()
    assert [r.reason for r in rejected] == ["Quantity", "Tax", "TotalAmount"]
    # Text fields come back exactly as read.
    assert rejected[0].Quantity == "x" and rejected[2].TotalAmount == "12,5"
    assert accepted_count(df).first().records == 1


def test_missing_header_field_fails_before_work(spark):
    df = spark.createDataFrame([text_row()], TEXT_SCHEMA).drop("SellerID")
    with pytest.raises(MissingFieldsError, match="SellerID"):
        typed_records(df)


def _python_typing(text_path):
    """Brute-force typing of every row, following the stated rules."""
    qp = re.compile(r"^\s*([+-]?[0-9]+)\s*$")
    ap = re.compile(r"^\s*([+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|nan|inf|infinity))\s*$", re.I)

    def tq(s):
        m = qp.match(s) if s is not None else None
        return int(m.group(1)) if m and -(2**31) <= int(m.group(1)) < 2**31 else None

    def ta(s):
        m = ap.match(s) if s is not None else None
        return float(m.group(1)) if m else None

    accepted, rejected = [], []
    for r in pq.read_table(text_path).to_pylist():
        vals = [tq(r["Quantity"])] + [ta(r[f]) for f in AMOUNT_FIELDS]
        if all(v is not None for v in vals):
            typed = dict(r, Quantity=vals[0], **dict(zip(AMOUNT_FIELDS, vals[1:])))
            accepted.append(tuple(typed[c] for c in ["source_file", *RECORD_FIELDS]))
        else:
            reason = (["Quantity", *AMOUNT_FIELDS])[[v is None for v in vals].index(True)]
            rejected.append(tuple(r[c] for c in ["source_file", *RECORD_FIELDS]) + (reason,))
    return accepted, rejected


def test_typing_matches_brute_force_on_odd_rows(spark, odd):
    accepted, rejected = _python_typing(f"{odd}/order_text.parquet")
    assert multiset(spark_rows(ingest_jobs.typed_order_records(spark, odd))) == multiset(accepted)
    assert multiset(spark_rows(ingest_jobs.rejected_order_rows(spark, odd))) == multiset(rejected)


@pytest.mark.parametrize(
    "job, sql",
    [
        (ingest_jobs.typed_order_records, ingest_jobs.TYPED_ORDER_RECORDS_SQL),
        (ingest_jobs.rejected_order_rows, ingest_jobs.REJECTED_ORDER_ROWS_SQL),
        (ingest_jobs.accepted_record_count, ingest_jobs.ACCEPTED_RECORD_COUNT_SQL),
        (ingest_jobs.ingest_counts_by_file, ingest_jobs.INGEST_COUNTS_BY_FILE_SQL),
    ],
)
def test_typing_jobs_match_reference_sql(spark, sf001, job, sql):
    con = duckdb.connect()
    con.sql(f"CREATE VIEW order_text AS SELECT * FROM '{sf001}/order_text.parquet'")
    assert multiset(spark_rows(job(spark, sf001))) == multiset(con.sql(sql).fetchall())


def test_reconciliation_law(spark, odd):
    for r in reconcile_by_file(ingest_jobs.read_table(spark, odd, "order_text")).collect():
        assert r.accepted + r.rejected == r.lines


# --- JSON codec -------------------------------------------------------------


def test_encoding_keeps_nulls_order_and_specials(spark):
    # Made-up record for the test, with non-finite amounts and odd text.
    row = {f: None for f in RECORD_FIELDS}
    row.update(OrderID='O"1', CustomerName="Zoë 名前\nline", Quantity=2, UnitPrice=float("nan"),
               Discount=float("inf"), Tax=-float("inf"), ShippingCost=0.1 + 0.2, TotalAmount=1e300)
    df = spark.createDataFrame([tuple(row[f] for f in RECORD_FIELDS)], RECORD)
    text = df.select(record_json().alias("v")).first().v
    parsed = json.loads(text)
    assert list(parsed) == RECORD_FIELDS
    assert parsed["OrderDate"] is None and parsed["OrderID"] == 'O"1'
    assert parsed["CustomerName"] == "Zoë 名前\nline" and parsed["Quantity"] == 2
    assert math.isnan(parsed["UnitPrice"]) and parsed["Discount"] == math.inf and parsed["Tax"] == -math.inf
    assert parsed["ShippingCost"] == 0.1 + 0.2 and parsed["TotalAmount"] == 1e300
    assert '"UnitPrice":NaN' in text


@pytest.mark.parametrize(
    "value, expected",
    [
        ("{bad", {}),
        ("", {}),
        (None, {}),
        ('{"OrderID": "A", "Quantity": "3"', {}),
        ('{"OrderID": "A", "Quantity": "3"}', {"OrderID": "A"}),
        ('{"OrderID": "A", "Quantity": 2.5}', {"OrderID": "A"}),
        ('{"orderid": "A", "Quantity": 3}', {"Quantity": 3}),
        ('{"OrderID": "A", "CouponCode": "X"}', {"OrderID": "A"}),
        ('{"TotalAmount": NaN, "UnitPrice": 4}', {"TotalAmount": "nan", "UnitPrice": 4.0}),
        ('{"TotalAmount": "12.5"}', {}),
        ('{"CustomerName": "Caf\\u00e9 ", "City": " x "}', {"CustomerName": "Café ", "City": " x "}),
        ('[{"OrderID": "A"}]', {}),
    ],
)
def test_decoding_is_permissive(spark, value, expected):
    df = spark.createDataFrame([(value,)], "v string")
    row = df.select(decode_record(F.col("v")).alias("r")).select("r.*").first().asDict()
    for field in RECORD_FIELDS:
        want = expected.get(field)
        if want == "nan":
            assert math.isnan(row[field])
        else:
            assert row[field] == want, field


def test_roundtrip_has_no_mismatches(spark, odd):
    result = roundtrip_mismatches(ingest_jobs.typed_order_records(spark, odd)).first()
    assert result.records > 0 and result.mismatches == 0


def test_encoded_values_parse_back_exactly_in_python(spark, odd):
    typed = ingest_jobs.typed_order_records(spark, odd)
    pairs = typed.select(*RECORD_FIELDS, record_json().alias("_v")).collect()
    for r in pairs:
        parsed = json.loads(r["_v"])
        for f in RECORD_FIELDS:
            a, b = r[f], parsed[f]
            assert (isinstance(a, float) and math.isnan(a) and math.isnan(b)) or a == b, f


def test_publish_assigns_unique_offsets_across_publishes(spark, sf0001):
    from tallyhouse.session import new_work_dir
    from tallyhouse.sources.topic import FileTopic, publish, read_topic

    topic = FileTopic(folder=f"{new_work_dir(spark, 'publish-test')}/topic")
    values = ingest_jobs.encoded_order_records(spark, sf0001).select("value")
    publish(values, topic)
    publish(values, topic)
    messages = read_topic(spark, topic, streaming=False)
    n = values.count()
    assert messages.count() == 2 * n
    assert messages.select("topic", "partition", "offset").distinct().count() == 2 * n
    assert messages.filter(F.col("key").isNotNull()).count() == 0
    assert {r.partition for r in messages.select("partition").distinct().collect()} <= {0, 1, 2}


def test_load_and_publish_counts_and_rejects(spark, odd):
    from tallyhouse.session import new_work_dir
    from tallyhouse.sources.topic import FileTopic, read_topic

    work = new_work_dir(spark, "load-test")
    topic = FileTopic(folder=f"{work}/topic")
    text = ingest_jobs.read_table(spark, odd, "order_text")
    result = ingest_jobs.load_and_publish(text, topic, f"{work}/rejected")
    assert result.accepted == accepted_count(text).first().records
    assert read_topic(spark, topic, streaming=False).count() == result.accepted
    assert spark.read.parquet(result.rejected_path).count() == text.count() - result.accepted
    with pytest.raises(MissingFieldsError):
        ingest_jobs.load_and_publish(text.drop("Quantity"), topic, f"{work}/rejected2")


def test_rejection_reasons_match_reference_sql(spark, odd):
    con = duckdb.connect()
    con.sql(f"CREATE VIEW order_text AS SELECT * FROM '{odd}/order_text.parquet'")
    got = multiset(spark_rows(ingest_jobs.rejection_reasons_by_file(spark, odd)))
    assert got == multiset(con.sql(ingest_jobs.REJECTION_REASONS_BY_FILE_SQL).fetchall())


def test_file_topic_publishes_into_sequenced_folders(spark, sf0001, tmp_path):
    from tallyhouse.sources.topic import FileTopic, publish, read_topic

    folder = tmp_path / "topic"
    # Loose envelope files written by another tool before the first publish.
    spark.read.parquet(f"{sf0001}/order_messages.parquet").write.parquet(str(folder / "loose"))
    loose_max = spark.read.parquet(str(folder / "loose")).agg(F.max("offset")).first()[0]
    topic = FileTopic(folder=str(folder))
    values = ingest_jobs.encoded_order_records(spark, sf0001).select("value")
    publish(values, topic)
    publish(values, topic)
    names = sorted(p.name for p in folder.iterdir() if p.name.startswith("publish-"))
    assert names == ["publish-0000000000", "publish-0000000001"]
    first = spark.read.parquet(str(folder / names[0]))
    second = spark.read.parquet(str(folder / names[1]))
    assert first.agg(F.min("offset")).first()[0] > loose_max
    assert second.agg(F.min("offset")).first()[0] > first.agg(F.max("offset")).first()[0]
    everything = read_topic(spark, topic, streaming=False)
    assert everything.count() == everything.select("topic", "partition", "offset").distinct().count()
