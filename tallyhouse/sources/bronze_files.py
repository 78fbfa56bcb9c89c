"""Reading Bronze JSON lines back with the fixed Bronze schema.

Bronze is always read with its schema, never inferred: absent fields read as
null, a line that is not a JSON object gives an all-null row, a field of the
wrong type is null on its own, and the text ``"NaN"`` in an amount reads as
NaN. Timestamps are ISO-8601 text with any fraction up to microseconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.functions.json_codec import decode_record
from tallyhouse.functions.rows import struct_fields_once
from tallyhouse.schemas import BRONZE

# Bronze rows that were written with their raw message text.
RAW_BRONZE = T.StructType([*BRONZE.fields, T.StructField("raw_value", T.StringType())])


def read_bronze(spark: SparkSession, path: str, with_raw_value: bool = False) -> DataFrame:
    """Bronze rows from a folder of JSON lines (committed files only).

    ``with_raw_value`` also returns the message text, which is null where the
    folder was written without it.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    return parse_bronze_lines(lines, "value", RAW_BRONZE if with_raw_value else BRONZE)


def parse_bronze_lines(lines: DataFrame, column: str = "line", schema: T.StructType = BRONZE) -> DataFrame:
    """Bronze rows from a column of JSON line text, one row per line."""
    return lines.select(struct_fields_once(decode_record(F.col(column), schema), schema))
