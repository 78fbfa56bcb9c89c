"""Keeping a Silver folder in shape: merging its small files, and exporting it by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.schemas import MESSAGE_ID, SILVER, SILVER_PARTITIONS
from tallyhouse.sinks.layer_files import CSV_WRITE_OPTIONS

TARGET_BYTES = 128 << 20


def read_silver_folder(spark: SparkSession, path: str) -> DataFrame:
    """Silver rows of a folder, columns in Silver order."""
    return spark.read.schema(SILVER).parquet(path).select(*SILVER.fieldNames())


def month_files(spark: SparkSession, path: str) -> DataFrame:
    """Rows, data files and their bytes of each Year and Month of a Silver folder."""
    rows = spark.read.schema(SILVER).parquet(path)
    files = rows.groupBy(*SILVER_PARTITIONS, "_metadata.file_path").agg(
        F.count("*").alias("rows"), F.first("_metadata.file_size").alias("bytes")
    )
    return files.groupBy(*SILVER_PARTITIONS).agg(
        F.sum("rows").alias("rows"), F.count("*").alias("files"), F.sum("bytes").alias("bytes")
    )


def compact_silver(spark: SparkSession, path: str, target: str, target_bytes: int = TARGET_BYTES) -> None:
    """Write a Silver folder anew at ``target``, each month in as few files as ``target_bytes`` allows.

    The old folder stays as it is. Once this returns, point the Silver table at
    the new one; a failed run leaves the table untouched.
    """
    months = month_files(spark, path).select(
        *[F.col(c).alias(f"of_{c}") for c in SILVER_PARTITIONS],
        F.least("files", F.ceil(F.col("bytes") / target_bytes)).cast("int").alias("parts"),
    )
    rows = read_silver_folder(spark, path)
    same = [rows[c].eqNullSafe(months[f"of_{c}"]) for c in SILVER_PARTITIONS]
    # one row for each month, so the list of months is always small
    placed = rows.join(F.broadcast(months), same).withColumn("part", F.pmod(F.xxhash64(*MESSAGE_ID), "parts"))
    placed = placed.repartition(*SILVER_PARTITIONS, "part").select(*SILVER.fieldNames())
    placed.write.mode("errorifexists").partitionBy(*SILVER_PARTITIONS).parquet(target)


def changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """How many Silver rows of each Year and Month are in only one of two tables, repeats counted."""
    sides = before.withColumn("side", F.lit(1)).unionByName(after.withColumn("side", F.lit(-1)))
    surplus = sides.groupBy(*SILVER.fieldNames()).agg(F.abs(F.sum("side")).alias("surplus"))
    return surplus.groupBy(*SILVER_PARTITIONS).agg(F.sum("surplus").alias("changed_rows"))


def export_months(silver: DataFrame, path: str) -> None:
    """Write all of Silver as CSV with a header, each Year and Month in a folder of its own.

    The files hold every column; the folders are named ``order_year`` and
    ``order_month``, with Spark's default name for rows without a date.
    """
    rows = silver.select("*", F.col("Year").alias("order_year"), F.col("Month").alias("order_month"))
    rows = rows.hint("rebalance", "order_year", "order_month")
    rows.write.mode("errorifexists").partitionBy("order_year", "order_month").options(**CSV_WRITE_OPTIONS).csv(path)
