"""The command-line entry point drives a whole lake from CSV files to reports."""

from __future__ import annotations

import pyarrow.parquet as pq

from tallyhouse.__main__ import main
from tallyhouse.schemas import CSV_FIELDS


def test_cli_runs_ingest_stream_backfill_register_and_report(spark, sf0001, tmp_path, capsys):
    # Made-up export for the test: the order_text rows of the smallest tables,
    # written back out as one CSV file.
    rows = pq.read_table(f"{sf0001}/order_text.parquet").to_pylist()
    text = spark.createDataFrame([tuple(r[c] for c in CSV_FIELDS) for r in rows],
                                 ", ".join(f"`{c}` string" for c in CSV_FIELDS))
    csv_dir = tmp_path / "exports"
    text.coalesce(1).write.options(header="true", escape='"', ignoreLeadingWhiteSpace="false",
                                   ignoreTrailingWhiteSpace="false").csv(str(csv_dir))
    topic, lake = str(tmp_path / "topic"), str(tmp_path / "lake")

    assert main(["ingest", "--csv", str(csv_dir), "--rejects", str(tmp_path / "rejects"),
                 "--topic-folder", topic]) == 0
    assert "accepted" in capsys.readouterr().out
    assert main(["stream", "--lake", lake, "--topic-folder", topic, "--bounded", "--event-time"]) == 0
    assert spark.read.parquet(f"{lake}/silver").count() > 0
    assert main(["backfill", "--silver", f"{lake}/silver", "--gold", str(tmp_path / "gold")]) == 0
    assert main(["register", "--lake", lake, "--database", "cli_lake_test"]) == 0
    assert main(["report", "--gold", str(tmp_path / "gold"), "--n", "50"]) == 0
    out = capsys.readouterr().out
    assert "total_orders" in out and "slope" in out
