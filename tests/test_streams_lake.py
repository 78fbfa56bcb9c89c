"""Streams, restarts, lake folders, catalog tables and CSV files."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from conftest import multiset, spark_rows
from tallyhouse.operators.layers import bronze_rows, silver_rows
from tallyhouse.plans import gold_jobs, lake_jobs, message_jobs, stream_jobs
from tallyhouse.schemas import BRONZE, CSV_FIELDS, ENVELOPE, GOLD, SILVER
from tallyhouse.session import new_work_dir
from tallyhouse.sinks.layer_files import export_csv, read_csv_export, write_silver
from tallyhouse.sources.catalog import LakeNames, register_lake
from tallyhouse.sources.order_csv import read_order_csv
from tallyhouse.sources.topic import FileTopic, KafkaTopic, kafka_read_options, kafka_write_options, read_topic
from tallyhouse.streaming.layers import LakePaths, LayerPaths, StreamFailure, await_all, start_gold


def _messages(spark, times, offset0=0):
    """Made-up order messages for the test, created at the given times."""
    rows = []
    for i, t in enumerate(times):
        value = json.dumps({"OrderID": f"O{offset0 + i}", "Quantity": 1, "TotalAmount": 1.0,
                            "Category": "Books", "Country": "DE", "PaymentMethod": "Card",
                            "CustomerID": "C1"}).encode()
        rows.append((None, value, "retail-orders", 0, offset0 + i, t, 0))
    return spark.createDataFrame(rows, ENVELOPE)


def test_watermark_closes_windows_across_restarts(spark):
    work = new_work_dir(spark, "scenario")
    topic = FileTopic(folder=f"{work}/topic")
    paths = LayerPaths(f"{work}/gold", f"{work}/_ck")

    def at(h, m, s=0):
        return dt.datetime(2026, 3, 2, h, m, s)

    runs = [
        [at(10, 0, 0), at(10, 0, 59), at(10, 1, 0), at(10, 11, 0)],
        [at(10, 0, 30), at(10, 1, 30), at(10, 30, 0)],
        [],
    ]
    expected_new = [{at(10, 0): 2}, {at(10, 1): 2, at(10, 11): 1}, {}]
    seen = {}
    offset = 0
    for times, want in zip(runs, expected_new):
        if times:
            _messages(spark, times, offset).write.mode("append").parquet(topic.folder)
            offset += len(times)
        start_gold(read_topic(spark, topic), paths, available_now=True, time_col="kafka_timestamp").awaitTermination()
        now = {r.window_start: r.TotalOrders for r in spark.read.schema(GOLD).parquet(paths.data).collect()}
        new = {k: v for k, v in now.items() if k not in seen}
        assert new == want
        assert all(now[k] == v for k, v in seen.items())
        seen = now


def test_bronze_and_silver_streams_equal_batch(spark, odd):
    batch_bronze = message_jobs.bronze_projection_rows(spark, odd).drop("ingestion_timestamp")
    streamed = stream_jobs.bronze_stream_rows(spark, odd).drop("ingestion_timestamp")
    assert multiset(spark_rows(streamed)) == multiset(spark_rows(batch_bronze))
    batch_silver = message_jobs.silver_batch_rows(spark, odd).drop("ingestion_timestamp", "processing_timestamp")
    silver = stream_jobs.silver_stream_rows(spark, odd)
    assert silver.columns == SILVER.fieldNames()
    assert multiset(spark_rows(silver.drop("ingestion_timestamp", "processing_timestamp"))) == multiset(
        spark_rows(batch_silver))


def test_stream_agrees_with_batch_on_closed_windows(spark, odd):
    r = gold_jobs.stream_batch_agreement(spark, odd).first()
    assert r.closed_groups > 0 and r.mismatches == 0


def test_medallion_counts(spark, sf0001):
    counts = dict(spark_rows(stream_jobs.medallion_run_counts(spark, sf0001)))
    assert counts["bronze"] == message_jobs.read_messages(spark, sf0001).count()
    assert counts["silver"] == message_jobs.silver_batch_rows(spark, sf0001).count()


def _start(rows, work, name, **trigger):
    return rows.writeStream.format("parquet").option("checkpointLocation", f"{work}/{name}-ck").trigger(**trigger).start(f"{work}/{name}")


def test_a_failed_stream_stops_the_others(spark):
    work = new_work_dir(spark, "failure")
    topic = FileTopic(folder=f"{work}/topic")
    _messages(spark, [dt.datetime(2026, 3, 2, 10, 0, s) for s in range(9)]).write.parquet(topic.folder)
    stream = read_topic(spark, topic)
    broken = stream.select(F.when(F.col("offset") > 5, F.raise_error(F.lit("made up"))).otherwise("x").alias("x"))
    earlier = _start(broken, work, "earlier", availableNow=True)
    with pytest.raises(StreamingQueryException):
        earlier.awaitTermination()

    await_all([_start(stream, work, "bounded", availableNow=True)])
    assert spark.read.parquet(f"{work}/bounded").count() == 9

    healthy = _start(stream, work, "healthy", processingTime="1 second")
    with pytest.raises(StreamFailure, match="made up"):
        await_all([healthy, _start(broken, work, "broken", processingTime="1 second")])
    assert not healthy.isActive and healthy.exception() is None


def test_topic_of_several_files_is_read_whole(spark, odd):
    tables = new_work_dir(spark, "tables")
    message_jobs.read_messages(spark, odd).repartition(3).write.parquet(f"{tables}/order_messages.parquet")
    want = multiset(spark_rows(message_jobs.read_messages(spark, odd).select("partition", "offset")))
    for folder in (odd, tables):
        assert multiset(spark_rows(stream_jobs.topic_stream_rows(spark, folder).select("partition", "offset"))) == want
    assert dict(spark_rows(stream_jobs.medallion_run_counts(spark, tables))) == dict(
        spark_rows(stream_jobs.incremental_layer_counts(spark, odd)))


def test_stream_check_sees_numbers_that_are_none(spark):
    at = dt.datetime(2026, 3, 2, 10)
    row = (at, at, "Books", None, "Card", 1, 1, 5.0, None, 5.0, 1)
    for value, mismatches in ((5.0, 0), (5.0 + 1e-9, 0), (5.001, 1), (float("nan"), 1), (float("inf"), 1), (None, 1)):
        other = (*row[:7], value, *row[8:])
        found = gold_jobs.compare_gold(spark.createDataFrame([row], GOLD), spark.createDataFrame([other], GOLD)).first()
        assert tuple(found) == (1, mismatches), value
        same = gold_jobs.compare_gold(spark.createDataFrame([other], GOLD), spark.createDataFrame([other], GOLD)).first()
        assert tuple(same) == (1, 0)


def test_gold_on_a_clock_of_the_messages(spark):
    work = new_work_dir(spark, "clock")
    paths = LayerPaths(f"{work}/gold", f"{work}/_ck")
    schema = StructType([*ENVELOPE.fields, StructField("clock", TimestampType())])
    for part, clock in enumerate([dt.datetime(2026, 3, 2, 10, 0), dt.datetime(2026, 3, 2, 10, 20), dt.datetime(2026, 3, 2, 10, 40)]):
        rows = _messages(spark, [dt.datetime(2026, 3, 1)] * (part + 2), part * 10).withColumn("clock", F.lit(clock))
        rows.write.mode("append").parquet(f"{work}/topic")
        stream = spark.readStream.schema(schema).parquet(f"{work}/topic")
        start_gold(stream, paths, available_now=True, clock=F.col("clock")).awaitTermination()
    got = sorted((r.window_start, r.TotalOrders) for r in spark.read.schema(GOLD).parquet(paths.data).collect())
    assert got == [(dt.datetime(2026, 3, 2, 10, 0), 2), (dt.datetime(2026, 3, 2, 10, 20), 3)]


def test_kafka_options(spark):
    topic = KafkaTopic("broker:9092")
    assert kafka_read_options(topic) == {
        "kafka.bootstrap.servers": "broker:9092", "subscribe": "retail-orders",
        "startingOffsets": "earliest", "failOnDataLoss": "false"}
    assert kafka_write_options(topic)["kafka.acks"] == "all"
    assert kafka_write_options(topic)["kafka.retries"] == "3"


def test_silver_table_prunes_partitions_and_recovers(spark, sf001):
    month = lake_jobs.silver_month(spark, sf001, 2020, 1)
    plan = month._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "Year" in plan
    table = lake_jobs.silver_table_rows(spark, sf001)
    batch = message_jobs.silver_batch_rows(spark, sf001)
    assert table.count() == batch.count()
    assert month.count() == batch.filter((F.col("Year") == 2020) & (F.col("Month") == 1)).count()
    assert table.filter(F.col("Year").isNull()).count() == batch.filter(F.col("OrderDate").isNull()).count()
    counts = dict(((r.Year, r.Month), r.rows) for r in lake_jobs.silver_partition_recovery(spark, sf001).collect())
    expected = {(r.Year, r.Month): r["count"] for r in batch.groupBy("Year", "Month").count().collect()}
    assert counts == expected


def test_register_lake_twice_changes_nothing(spark, sf0001):
    work = new_work_dir(spark, "register")
    silver = f"{work}/silver"
    write_silver(message_jobs.silver_batch_rows(spark, sf0001), silver)
    bronze = f"{work}/bronze"
    spark.read.parquet(f"{sf0001}/bronze_lines.parquet").select("line").write.text(bronze)
    names = LakeNames(database=f"lake_{work.rsplit('-', 1)[-1]}")
    for _ in range(2):
        register_lake(spark, names, bronze, silver, f"{sf0001}/minute_kpis.parquet", f"{work}/db")
    assert spark.table(names.qualified(names.bronze)).columns == BRONZE.fieldNames()
    assert spark.table(names.qualified(names.silver)).count() == spark.read.parquet(silver).count()
    assert spark.table(names.qualified(names.gold_view)).columns[2:5] == ["category", "country", "payment_method"]
    assert spark.table(names.qualified(names.gold)).count() == spark.read.parquet(
        f"{sf0001}/minute_kpis.parquet").count()


def test_bronze_lines_parse_like_the_json_reader(spark, odd):
    from tallyhouse.sources.bronze_files import read_bronze

    folder = f"{new_work_dir(spark, 'lines')}/bronze"
    spark.read.parquet(f"{odd}/bronze_lines.parquet").select("line").write.text(folder)
    assert multiset(spark_rows(read_bronze(spark, folder))) == multiset(
        spark_rows(lake_jobs.bronze_line_rows(spark, odd)))


def test_bronze_reprocess_rows(spark, odd):
    rebuilt = lake_jobs.bronze_reprocess(spark, odd)
    expected = silver_rows(lake_jobs.bronze_line_rows(spark, odd))
    cols = [c for c in SILVER.fieldNames() if c != "processing_timestamp"]
    assert multiset(spark_rows(rebuilt.select(*cols))) == multiset(spark_rows(expected.select(*cols)))


def test_order_csv_reads_by_header(spark, tmp_path):
    # Made-up export lines for the test: reordered header, quotes, commas,
    # a line break, padding, an extra trailing field and a short line.
    header = ["SellerID", *[c for c in CSV_FIELDS if c != "SellerID"]]
    def line(values):
        return ",".join(values) + "\n"
    base = {c: c.lower() for c in CSV_FIELDS}
    r1 = dict(base, CustomerName='"say ""hi"", ok"', ProductName='"two\nlines"', City="  padded ", Quantity=" 3")
    text = line(header) + line([r1[c] for c in header] + ["extra"]) + line([base[c] for c in header[:5]])
    path = tmp_path / "orders_a.csv"
    path.write_text(text, encoding="utf-8")
    rows = read_order_csv(spark, str(path)).collect()
    assert len(rows) == 2
    first = [r for r in rows if r.SellerID == "sellerid" and r.CustomerName.startswith("say")][0]
    assert first.CustomerName == 'say "hi", ok' and first.ProductName == "two\nlines"
    assert first.City == "  padded " and first.Quantity == " 3" and first.source_file == "orders_a.csv"
    short = [r for r in rows if r is not first][0]
    assert short.PhoneNumber == "" and short.OrderID == "orderid"
    with pytest.raises(AnalysisException):
        read_order_csv(spark, str(tmp_path / "missing.csv")).collect()


def test_csv_export_round_trip_is_exact(spark, odd):
    clock = F.lit(dt.datetime(2026, 3, 2, 12, 0, 0, 123456))
    bronze = bronze_rows(message_jobs.read_messages(spark, odd), clock=clock)
    month = silver_rows(bronze, clock=clock).filter(F.col("Year").isNotNull())
    folder = f"{new_work_dir(spark, 'export')}/csv"
    export_csv(month, folder)
    back = read_csv_export(spark, folder, SILVER)
    blank_to_null = [F.when(F.col(f.name) != "", F.col(f.name)).alias(f.name) if f.dataType.simpleString() == "string"
                     else F.col(f.name) for f in SILVER.fields]
    assert multiset(spark_rows(back)) == multiset(spark_rows(month.select(*blank_to_null)))
    sample = lake_jobs.silver_month_export(spark, odd, 2020, 1, n=5)
    assert sample.count() == min(5, lake_jobs.silver_month(spark, odd, 2020, 1).count())
    assert sample.select("topic", "partition", "offset").distinct().count() == sample.count()


def test_no_python_udfs_in_plans(spark, sf001):
    for df in (gold_jobs.batch_gold(spark, sf001), message_jobs.silver_batch_rows(spark, sf001)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_backlog_cut_into_triggers_keeps_every_message(spark):
    work = new_work_dir(spark, "triggers")
    topic = FileTopic(folder=f"{work}/topic", max_files_per_trigger=1)
    for part in range(3):
        times = [dt.datetime(2026, 3, 2, 10, part, s) for s in range(5)]
        _messages(spark, times, offset0=part * 5).coalesce(1).write.mode("append").parquet(topic.folder)
    lake = LakePaths.under(f"{work}/lake")
    from tallyhouse.streaming.layers import start_bronze

    query = start_bronze(read_topic(spark, topic), lake.bronze, available_now=True)
    query.awaitTermination()
    batches = [p for p in query.recentProgress if p["numInputRows"] > 0]
    assert len(batches) == 3
    from tallyhouse.sources.bronze_files import read_bronze

    offsets = sorted(r.offset for r in read_bronze(spark, lake.bronze.data).collect())
    assert offsets == list(range(15))


def test_ordered_silver_sample_is_the_first_rows(spark, sf001):
    month = lake_jobs.silver_month(spark, sf001, 2020, 1)
    order = ["offset", "partition"]
    want = [(r.partition, r.offset) for r in month.orderBy(*order).limit(5).collect()]
    got = [(r.partition, r.offset) for r in lake_jobs.silver_sample(spark, sf001, 2020, 1, 5, order).collect()]
    assert got == want
    assert lake_jobs.silver_sample(spark, sf001, 2020, 1, 10**6).count() == month.count()


def test_gold_plan_parses_once_and_pre_aggregates(spark, sf001):
    gold = gold_jobs.batch_gold(spark, sf001)
    optimized = gold._jdf.queryExecution().optimizedPlan().toString()
    assert optimized.count("from_json(") == 1
    assert "UnitPrice" in optimized and "CustomerName" not in optimized and "SellerID" not in optimized
    physical = gold._jdf.queryExecution().executedPlan().toString()
    assert "partial_count(OrderID" in physical and "partial_approx_count_distinct" in physical
    assert physical.count("Exchange hashpartitioning") == 1
    assert "ReadSchema: struct<value:binary,timestamp:timestamp>" in physical


def test_batch_silver_write_keeps_few_files_per_month(spark, sf001):
    folder = f"{new_work_dir(spark, 'silver-files')}/silver"
    write_silver(message_jobs.silver_batch_rows(spark, sf001).repartition(6), folder)
    files = spark.read.parquet(folder).select(F.input_file_name().alias("f")).distinct()
    per_month = files.select(F.regexp_extract("f", r"(Year=[^/]+/Month=[^/]+)/", 1).alias("m")).groupBy("m").count()
    most = per_month.agg(F.max("count")).first()[0]
    assert most == 1


def test_progress_frame_reports_late_rows_and_state(spark):
    from tallyhouse.streaming.monitor import progress_frame

    work = new_work_dir(spark, "progress")
    topic = FileTopic(folder=f"{work}/topic")
    paths = LayerPaths(f"{work}/gold", f"{work}/_ck")
    at = [dt.datetime(2026, 3, 2, 10, 0), dt.datetime(2026, 3, 2, 10, 30)]
    _messages(spark, at).write.mode("append").parquet(topic.folder)
    start_gold(read_topic(spark, topic), paths, available_now=True, time_col="kafka_timestamp").awaitTermination()
    late = [dt.datetime(2026, 3, 2, 10, 5, s) for s in range(8)]
    _messages(spark, late, offset0=2).coalesce(1).write.mode("append").parquet(topic.folder)
    query = start_gold(read_topic(spark, topic), paths, available_now=True, time_col="kafka_timestamp")
    query.awaitTermination()
    rows = progress_frame(spark, query).collect()
    assert sum(r.input_rows for r in rows) == 8
    assert sum(r.dropped_late_groups for r in rows) == 1  # all eight are in one group of one task
