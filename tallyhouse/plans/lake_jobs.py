"""Lake jobs: Bronze reprocessing, Silver and Gold tables, drill-down and export.

Jobs that need a Silver folder build it from the order topic with the same
rules as the Silver stream, written as a batch under the session's work
root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.layers import silver_rows
from tallyhouse.plans.message_jobs import silver_batch_rows
from tallyhouse.plans.tables import BRONZE_LINES, MINUTE_KPIS, read_table, table_path
from tallyhouse.schemas import GOLD, GOLD_VIEW_COLUMNS, SILVER
from tallyhouse.session import new_work_dir
from tallyhouse.sinks.layer_files import export_csv, read_csv_export, write_silver
from tallyhouse.sinks.silver_folder import read_silver_folder
from tallyhouse.sources.bronze_files import parse_bronze_lines
from tallyhouse.sources.catalog import (
    LakeNames,
    create_database,
    refresh_partitions,
    register_gold_table,
    register_silver_table,
    replace_gold_view,
)

DRILL_YEAR = 2020
DRILL_MONTH = 1
SAMPLE_ROWS = 1000


def month_of(silver: DataFrame, year: int, month: int) -> DataFrame:
    """The rows of one order year and month of any Silver table or folder; only that partition is read."""
    return silver.filter((F.col("Year") == year) & (F.col("Month") == month))


def sample_of(silver: DataFrame, n: int = SAMPLE_ROWS, order_by: list[str] | None = None) -> DataFrame:
    """Up to ``n`` rows for a drill-down view.

    Without ``order_by`` any ``n`` rows are taken and the scan stops early;
    with it, the first ``n`` rows in that order (a bounded top-k).
    """
    return (silver.orderBy(*order_by) if order_by else silver).limit(n)


def bronze_line_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows parsed from the JSON lines of an older Bronze folder."""
    return parse_bronze_lines(read_table(spark, tables_dir, BRONZE_LINES))


def bronze_reprocess(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild Silver from Bronze lines and read the written folder back."""
    folder = f"{new_work_dir(spark, 'silver-reprocess')}/silver"
    write_silver(silver_rows(bronze_line_rows(spark, tables_dir)), folder)
    return read_silver_folder(spark, folder)


def _lake_names(work: str) -> LakeNames:
    # One database per run, so repeated runs never see each other's folders.
    return LakeNames(database=f"retail_lake_{work.rsplit('-', 1)[-1]}")


def _silver_table(spark: SparkSession, tables_dir: str) -> str:
    work = new_work_dir(spark, "silver-table")
    names = _lake_names(work)
    folder = f"{work}/silver"
    write_silver(silver_batch_rows(spark, tables_dir), folder)
    create_database(spark, names.database, f"{work}/catalog")
    qualified = names.qualified(names.silver)
    register_silver_table(spark, qualified, folder)
    refresh_partitions(spark, qualified)
    return qualified


def silver_table_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of the registered, partitioned Silver table."""
    return spark.table(_silver_table(spark, tables_dir)).select(*SILVER.fieldNames())


def silver_month(
    spark: SparkSession, tables_dir: str, year: int = DRILL_YEAR, month: int = DRILL_MONTH
) -> DataFrame:
    """Silver rows of one order year and month; only that partition is read."""
    return month_of(silver_table_rows(spark, tables_dir), year, month)


def silver_sample(
    spark: SparkSession,
    tables_dir: str,
    year: int = DRILL_YEAR,
    month: int = DRILL_MONTH,
    n: int = SAMPLE_ROWS,
    order_by: list[str] | None = None,
) -> DataFrame:
    """Up to ``n`` rows of one Silver month for a drill-down view; see :func:`sample_of`."""
    return sample_of(silver_month(spark, tables_dir, year, month), n, order_by)


def silver_month_export(
    spark: SparkSession,
    tables_dir: str,
    year: int = DRILL_YEAR,
    month: int = DRILL_MONTH,
    n: int = SAMPLE_ROWS,
    order_by: list[str] | None = None,
) -> DataFrame:
    """Export a Silver month sample as one CSV file and read it back."""
    folder = f"{new_work_dir(spark, 'silver-export')}/csv"
    sample = silver_sample(spark, tables_dir, year, month, n, order_by)
    export_csv(sample, folder, single_file=True)
    return read_csv_export(spark, folder, SILVER)


def silver_month_csv_export(
    spark: SparkSession, tables_dir: str, year: int = DRILL_YEAR, month: int = DRILL_MONTH
) -> DataFrame:
    """Export every row of a Silver month as CSV and read it back."""
    folder = f"{new_work_dir(spark, 'csv-export')}/csv"
    export_csv(silver_month(spark, tables_dir, year, month), folder)
    return read_csv_export(spark, folder, SILVER)


def silver_partition_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register Silver while empty, write it, recover partitions, count them."""
    work = new_work_dir(spark, "silver-recovery")
    names = _lake_names(work)
    folder = f"{work}/silver"
    create_database(spark, names.database, f"{work}/catalog")
    qualified = names.qualified(names.silver)
    register_silver_table(spark, qualified, folder)
    write_silver(silver_batch_rows(spark, tables_dir), folder)
    refresh_partitions(spark, qualified)
    return spark.table(qualified).groupBy("Year", "Month").agg(F.count(F.lit(1)).alias("rows"))


def _gold_catalog(spark: SparkSession, tables_dir: str) -> LakeNames:
    work = new_work_dir(spark, "gold-table")
    names = _lake_names(work)
    create_database(spark, names.database, f"{work}/catalog")
    register_gold_table(spark, names.qualified(names.gold), table_path(tables_dir, MINUTE_KPIS))
    replace_gold_view(spark, names.qualified(names.gold_view), names.qualified(names.gold))
    return names


def gold_table_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of the external Gold table."""
    names = _gold_catalog(spark, tables_dir)
    return spark.table(names.qualified(names.gold)).select(*GOLD.fieldNames())


def gold_view_table_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of the snake_case Gold view."""
    names = _gold_catalog(spark, tables_dir)
    return spark.table(names.qualified(names.gold_view)).select(*GOLD_VIEW_COLUMNS)
