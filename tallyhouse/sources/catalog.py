"""Registering the lake folders as catalog tables and the reporting view.

Table schemas are generated from the schemas the layers write, so the DDL
can never disagree with the files. Every statement is idempotent: the
database and tables are created only if absent and the view is replaced,
so registering again changes nothing.

Register tables before streams start writing when possible. A partitioned
table over files written later needs its partitions recovered; a table over
a streaming sink's folder reads the sink's commit log instead and only needs
a refresh. :func:`refresh_partitions` handles both.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from tallyhouse.schemas import BRONZE, GOLD, GOLD_VIEW_NAMES, SILVER, SILVER_PARTITIONS, ddl_columns


@dataclass(frozen=True)
class LakeNames:
    """Database, table and view names of one lake."""

    database: str = "retail_lake"
    bronze: str = "bronze_orders"
    silver: str = "silver_orders"
    gold: str = "gold_minute_kpis"
    gold_view: str = "gold_minute_kpis_view"

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"


def _quote(path: str) -> str:
    return "'" + path.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create the database if it does not exist."""
    where = f" LOCATION {_quote(location)}" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")


def register_bronze_table(spark: SparkSession, qualified: str, path: str) -> None:
    """External JSON table over the Bronze folder, if not there yet.

    Timestamps parse as ISO-8601 with any fraction, so lines written with
    milliseconds and with microseconds both read back. The table reads with
    Spark's JSON reader, which ignores what follows an object on its line;
    ``read_bronze`` is strict.
    """
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {qualified} ({ddl_columns(BRONZE)}) USING json "
        f"OPTIONS ('allowSingleQuotes' 'false') LOCATION {_quote(path)}"
    )


def register_silver_table(spark: SparkSession, qualified: str, path: str) -> None:
    """External Parquet table over Silver, partitioned by Year and Month."""
    parts = ", ".join(f"`{p}`" for p in SILVER_PARTITIONS)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {qualified} ({ddl_columns(SILVER)}) USING parquet "
        f"PARTITIONED BY ({parts}) LOCATION {_quote(path)}"
    )


def register_gold_table(spark: SparkSession, qualified: str, path: str) -> None:
    """External Parquet table over the Gold folder."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {qualified} ({ddl_columns(GOLD)}) USING parquet "
        f"LOCATION {_quote(path)}"
    )


def replace_gold_view(spark: SparkSession, qualified_view: str, qualified_gold: str) -> None:
    """Drop and recreate the snake_case view over Gold."""
    columns = ", ".join(
        f"`{name}` AS `{GOLD_VIEW_NAMES.get(name, name)}`" for name in GOLD.fieldNames()
    )
    spark.sql(f"DROP VIEW IF EXISTS {qualified_view}")
    spark.sql(f"CREATE VIEW {qualified_view} AS SELECT {columns} FROM {qualified_gold}")


def refresh_partitions(spark: SparkSession, qualified: str) -> bool:
    """Make files written after registration visible.

    Always refreshes the cached file listing; adds partitions found on disk
    when the catalog records partition columns. Returns whether it did.
    """
    spark.catalog.refreshTable(qualified)
    partitioned = any(c.isPartition for c in spark.catalog.listColumns(qualified))
    if partitioned:
        spark.catalog.recoverPartitions(qualified)
        spark.catalog.refreshTable(qualified)
    return partitioned


def register_lake(
    spark: SparkSession,
    names: LakeNames,
    bronze_path: str,
    silver_path: str,
    gold_path: str,
    database_location: str | None = None,
) -> None:
    """Database, three external tables, Silver partitions and the Gold view."""
    create_database(spark, names.database, database_location)
    register_bronze_table(spark, names.qualified(names.bronze), bronze_path)
    register_silver_table(spark, names.qualified(names.silver), silver_path)
    refresh_partitions(spark, names.qualified(names.silver))
    register_gold_table(spark, names.qualified(names.gold), gold_path)
    replace_gold_view(spark, names.qualified(names.gold_view), names.qualified(names.gold))
