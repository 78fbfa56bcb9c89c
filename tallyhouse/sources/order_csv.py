"""Reading the order export CSV files by header name.

Every field is read as text. Fields are bound by the header's names, not by
position, and a field beyond the header is ignored. Quotes are escaped by
doubling them, as spreadsheet exports and Python's csv module write them.
Empty and missing fields both read as the empty string, matching what a
header-keyed reader hands a loader.

``multi_line`` is on by default because names may hold line breaks; it makes
each file one task, so large exports should be split into many files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.ingest import SOURCE_FILE, require_record_fields
from tallyhouse.schemas import CSV_FIELDS

CSV_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "encoding": "UTF-8",
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "enforceSchema": "false",
}


def read_order_csv(
    spark: SparkSession, path: str | list[str], multi_line: bool = True
) -> DataFrame:
    """Order CSV rows as text, plus ``source_file`` from each file's name.

    Raises when the path does not exist or when the header lacks one of the
    20 record fields.
    """
    raw = (
        spark.read.options(**CSV_READ_OPTIONS)
        .option("multiLine", str(multi_line).lower())
        .csv(path)
    )
    require_record_fields(raw)
    present = set(raw.columns)
    return raw.select(
        F.col("_metadata.file_name").alias(SOURCE_FILE),
        *[
            F.coalesce(F.col(f"`{n}`"), F.lit("")).alias(n) if n in present else F.lit("").alias(n)
            for n in CSV_FIELDS
        ],
    )
