"""Batch writers for the lake folders and the CSV export.

Bronze is unpartitioned JSON lines with microsecond timestamps; Silver is
Parquet partitioned by order Year and Month (rows without a date land in the
default partition); Gold is unpartitioned Parquet. Every writer appends.

Partitioned writes go through a rebalance on the partition columns:
adaptive execution then merges small partitions and splits a hot month over
several tasks, so no single task writes a month that holds a third of the
data, and the file count stays near one file per task per month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.schemas import SILVER, SILVER_PARTITIONS

BRONZE_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

BRONZE_WRITE_OPTIONS = {"timestampFormat": BRONZE_TIMESTAMP_FORMAT}

CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": CSV_TIMESTAMP_FORMAT,
    "dateFormat": "yyyy-MM-dd",
}


def write_bronze(rows: DataFrame, path: str, mode: str = "append") -> None:
    """Append Bronze rows as unpartitioned JSON lines."""
    rows.write.mode(mode).options(**BRONZE_WRITE_OPTIONS).json(path)


def write_silver(rows: DataFrame, path: str, mode: str = "append") -> None:
    """Append Silver rows as Parquet under Year=/Month= folders."""
    (
        rows.select(*SILVER.fieldNames())
        .hint("rebalance", *SILVER_PARTITIONS)
        .write.mode(mode)
        .partitionBy(*SILVER_PARTITIONS)
        .parquet(path)
    )


def write_gold(rows: DataFrame, path: str, mode: str = "append") -> None:
    """Append Gold rows as unpartitioned Parquet."""
    rows.write.mode(mode).parquet(path)


def export_csv(rows: DataFrame, path: str, single_file: bool = False) -> None:
    """Write rows as CSV with a header row and no index column.

    Text is written exactly: fields holding a comma, quote or line break are
    quoted with doubled inner quotes, and surrounding white space is kept.
    ``single_file`` gathers a bounded result (a sample) into one file.
    """
    out = rows.coalesce(1) if single_file else rows
    out.write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv_export(spark, path: str, rows_schema: StructType) -> DataFrame:
    """Read an export back by header, typed to ``rows_schema``; '' reads as null."""
    raw = (
        spark.read.options(**CSV_WRITE_OPTIONS)
        .option("multiLine", "true")
        .option("enforceSchema", "false")
        .csv(path)
    )
    return raw.select(
        *[
            F.when(F.col(f"`{f.name}`") != "", F.col(f"`{f.name}`"))
            .cast(f.dataType)
            .alias(f.name)
            for f in rows_schema.fields
        ]
    )
