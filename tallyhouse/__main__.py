"""Command-line entry point: ``python -m tallyhouse <command> ...``.

Commands:

* ``ingest``   read order CSV files, write rejects, publish accepted records
* ``stream``   run the Bronze, Silver and Gold streams from the order topic
* ``backfill`` rebuild Gold from a Silver folder in one batch
* ``register`` register the lake folders as catalog tables and the Gold view
* ``drill``    show a sample of one month of a Silver folder, or export it as CSV
* ``compact``  write a Silver folder anew in few files
* ``report``   print the headline KPIs and the revenue trend of the latest Gold rows

A topic is either ``--bootstrap host:port`` (Kafka) or ``--topic-folder DIR``
(envelope Parquet files).
"""

from __future__ import annotations

import argparse
import sys

from tallyhouse.operators import reports
from tallyhouse.operators.gold import gold_measures
from tallyhouse.plans.ingest_jobs import load_and_publish
from tallyhouse.plans.lake_jobs import SAMPLE_ROWS, month_of, sample_of
from tallyhouse.schemas import GOLD
from tallyhouse.session import build_session
from tallyhouse.sinks.layer_files import export_csv, write_gold
from tallyhouse.sinks.silver_folder import compact_silver, read_silver_folder
from tallyhouse.sources.catalog import LakeNames, register_lake
from tallyhouse.sources.order_csv import read_order_csv
from tallyhouse.sources.topic import DEFAULT_TOPIC, FileTopic, KafkaTopic, Topic
from tallyhouse.streaming.layers import LakePaths, run_medallion


def _topic(args: argparse.Namespace) -> Topic:
    if args.bootstrap:
        return KafkaTopic(args.bootstrap, name=args.topic)
    if args.topic_folder:
        return FileTopic(args.topic_folder, name=args.topic)
    raise SystemExit("give --bootstrap or --topic-folder")


def _add_topic(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--bootstrap", help="Kafka bootstrap servers")
    parser.add_argument("--topic-folder", help="folder of envelope Parquet files")
    parser.add_argument("--topic", default=DEFAULT_TOPIC)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__.splitlines()[0])
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    commands = parser.add_subparsers(dest="command", required=True)

    ingest = commands.add_parser("ingest", help="load order CSV files and publish them")
    ingest.add_argument("--csv", required=True, nargs="+", help="CSV files or folders")
    ingest.add_argument("--rejects", required=True, help="folder for rejected rows")
    ingest.add_argument("--plain-lines", action="store_true", help="no field holds a line break, so large files can be split")
    _add_topic(ingest)

    stream = commands.add_parser("stream", help="run the three layer streams")
    stream.add_argument("--lake", required=True, help="lake root folder")
    stream.add_argument("--bounded", action="store_true", help="process what is available, then stop")
    stream.add_argument("--event-time", action="store_true", help="window Gold on broker time")
    _add_topic(stream)

    backfill = commands.add_parser("backfill", help="rebuild Gold from Silver")
    backfill.add_argument("--silver", required=True)
    backfill.add_argument("--gold", required=True)
    backfill.add_argument("--time-col", default="kafka_timestamp")

    register = commands.add_parser("register", help="register lake tables and the Gold view")
    register.add_argument("--lake", required=True)
    register.add_argument("--database", default=LakeNames.database)

    drill = commands.add_parser("drill", help="look into one month of Silver")
    drill.add_argument("--silver", required=True, help="Silver folder")
    drill.add_argument("--year", required=True, type=int)
    drill.add_argument("--month", required=True, type=int)
    drill.add_argument("--n", type=int, default=SAMPLE_ROWS, help="rows at most")
    drill.add_argument("--csv", help="new folder for the sample as one CSV file")

    compact = commands.add_parser("compact", help="merge the small files of a Silver folder")
    compact.add_argument("--silver", required=True)
    compact.add_argument("--target", required=True, help="new folder; the old one stays")

    report = commands.add_parser("report", help="headline KPIs and trend of the latest Gold rows")
    report.add_argument("--gold", required=True, help="Gold folder")
    report.add_argument("--n", type=int, default=reports.LATEST_ROWS, help="latest rows; 0 for all")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    spark = build_session(args.master)
    if args.command == "ingest":
        result = load_and_publish(read_order_csv(spark, args.csv, multi_line=not args.plain_lines), _topic(args), args.rejects)
        print(f"accepted {result.accepted} records; rejects in {result.rejected_path}")
    elif args.command == "stream":
        lake = LakePaths.under(args.lake)
        time_col = "kafka_timestamp" if args.event_time else "processing_timestamp"
        run_medallion(spark, _topic(args), lake, available_now=args.bounded, gold_time_col=time_col)
    elif args.command == "backfill":
        silver = read_silver_folder(spark, args.silver)
        write_gold(gold_measures(silver, time_col=args.time_col), args.gold)
        print(f"wrote Gold to {args.gold}")
    elif args.command == "register":
        lake = LakePaths.under(args.lake)
        names = LakeNames(database=args.database)
        register_lake(spark, names, lake.bronze.data, lake.silver.data, lake.gold.data)
        print(f"registered {names.database}: {names.bronze}, {names.silver}, {names.gold}, {names.gold_view}")
    elif args.command == "drill":
        sample = sample_of(month_of(read_silver_folder(spark, args.silver), args.year, args.month), args.n)
        if args.csv:
            export_csv(sample, args.csv, single_file=True)
        else:
            sample.show(args.n, truncate=False)
    elif args.command == "compact":
        compact_silver(spark, args.silver, args.target)
    elif args.command == "report":
        view = reports.gold_view_frame(spark.read.schema(GOLD).parquet(args.gold))
        latest = reports.latest_rows(view, args.n or None)
        reports.headline_kpis(latest).show(truncate=False)
        reports.revenue_trend(latest).show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
