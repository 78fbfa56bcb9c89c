"""Parquet tables by year and month whose loads replace whole months.

A load writes the months that it changes to a folder of its own,
``load=<n>/Year=<y>/Month=<m>``, and leaves every other file alone. A month's
rows are those of its latest finished load, so readers see a load whole or not
at all, and one that was cut off is passed over. Older versions stay until
they are archived or expire.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.schemas import SILVER_PARTITIONS


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Files and folders that match a glob pattern, in order; none if its folder is missing."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(status.getPath().toString() for status in found or [])


def current_months(spark: SparkSession, folder: str) -> dict[dt.date, str]:
    """Where the current rows of each month are, by its first day."""
    finished = {path.rsplit("/", 1)[0] for path in matching_paths(spark, f"{folder}/load=*/_SUCCESS")}
    newest = {}
    for path in matching_paths(spark, f"{folder}/load=*/Year=*/Month=*"):
        load, year, month = path.rsplit("/", 2)
        if load in finished:
            newest[dt.date(int(year.partition("=")[2]), int(month.partition("=")[2]), 1)] = path
    return newest


def read_months(spark: SparkSession, folder: str, schema: StructType, months: list[dt.date] | None = None) -> DataFrame:
    """The current rows of the given months, or of all."""
    paths = [path for month, path in current_months(spark, folder).items() if months is None or month in months]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths).select(*schema.fieldNames())


def replace_months(rows: DataFrame, folder: str, day_col: str) -> None:
    """Make ``rows`` the current version of all months that ``day_col`` falls in. One load runs at a time."""
    before = matching_paths(rows.sparkSession, f"{folder}/load=*")
    load = 1 + int(before[-1].rpartition("=")[2]) if before else 0
    placed = rows.withColumns({"Year": F.year(day_col), "Month": F.month(day_col)}).hint("rebalance", *SILVER_PARTITIONS)
    placed.write.mode("errorifexists").partitionBy(*SILVER_PARTITIONS).parquet(f"{folder}/load={load:010d}")
