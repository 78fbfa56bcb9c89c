"""Typing of order text rows into sales records, and their JSON encoding.

The input is the order export as read by header: every field is text. Each
row either types cleanly into the 20-field record or is rejected with the
name of the first field that failed. Both outcomes come from one
projection, so a load never types a row twice, and the counts obey
``accepted + rejected = lines`` per source file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.functions.json_codec import decode_record, encode_record, record_json
from tallyhouse.functions.rows import struct_fields_once
from tallyhouse.functions.text_typing import first_failed_field, typed_columns
from tallyhouse.schemas import RECORD, RECORD_FIELDS

SOURCE_FILE = "source_file"
REASON = "reason"


class MissingFieldsError(ValueError):
    """The order header lacks some record fields; nothing may be loaded."""


def require_record_fields(text_rows: DataFrame) -> None:
    """Fail before any work when a record field is missing from the header."""
    present = set(text_rows.columns)
    missing = [name for name in RECORD_FIELDS if name not in present]
    if missing:
        raise MissingFieldsError(f"order header lacks record fields: {', '.join(missing)}")


def _carried(text_rows: DataFrame) -> list[str]:
    return [SOURCE_FILE] if SOURCE_FILE in text_rows.columns else []


def with_typing(text_rows: DataFrame) -> DataFrame:
    """Text rows plus the typed record fields and a ``reason`` column.

    ``reason`` is null for a row that types cleanly and otherwise names the
    first failing field in the order Quantity, UnitPrice, Discount, Tax,
    ShippingCost, TotalAmount. The text fields are kept as ``_text_<name>``.
    """
    require_record_fields(text_rows)
    typed = typed_columns()
    outcome = T.StructType(
        [T.StructField(name, RECORD[name].dataType) for name in typed]
        + [T.StructField(REASON, T.StringType())]
    )
    computed = F.struct(*[expr.alias(name) for name, expr in typed.items()],
                        first_failed_field(typed).alias(REASON))
    staged = text_rows.select(
        *[F.col(c) for c in _carried(text_rows)],
        *[F.col(n).alias(f"_text_{n}") if n in typed else F.col(n) for n in RECORD_FIELDS],
        struct_fields_once(computed, outcome),
    )
    return staged.select(
        *_carried(text_rows),
        *[c for n in RECORD_FIELDS for c in ((n, f"_text_{n}") if n in typed else (n,))],
        REASON,
    )


def accepted_from_staged(staged: DataFrame) -> DataFrame:
    """The cleanly typed rows of a :func:`with_typing` frame."""
    carried = [SOURCE_FILE] if SOURCE_FILE in staged.columns else []
    return staged.filter(F.col(REASON).isNull()).select(
        *carried, *[F.col(n).cast(RECORD[n].dataType) for n in RECORD_FIELDS]
    )


def rejected_from_staged(staged: DataFrame) -> DataFrame:
    """The rejected rows of a :func:`with_typing` frame, fields as read."""
    carried = [SOURCE_FILE] if SOURCE_FILE in staged.columns else []
    typed_names = set(typed_columns())
    return staged.filter(F.col(REASON).isNotNull()).select(
        *carried,
        *[F.col(f"_text_{n}").alias(n) if n in typed_names else F.col(n) for n in RECORD_FIELDS],
        REASON,
    )


def typed_records(text_rows: DataFrame) -> DataFrame:
    """Rows that type cleanly, as ``source_file`` (if present) + the record."""
    return accepted_from_staged(with_typing(text_rows))


def rejected_records(text_rows: DataFrame) -> DataFrame:
    """Rows that fail typing: the record fields as read, plus the reason."""
    return rejected_from_staged(with_typing(text_rows))


def accepted_count(text_rows: DataFrame) -> DataFrame:
    """One row: ``records``, the number of rows that type cleanly."""
    staged = with_typing(text_rows)
    return staged.agg(F.count_if(F.col(REASON).isNull()).alias("records"))


def reconcile_by_file(text_rows: DataFrame) -> DataFrame:
    """Per source file: lines read, records accepted and rows rejected."""
    staged = with_typing(text_rows)
    return staged.groupBy(SOURCE_FILE).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col(REASON).isNull()).alias("accepted"),
        F.count_if(F.col(REASON).isNotNull()).alias("rejected"),
    )


def rejection_reasons(text_rows: DataFrame) -> DataFrame:
    """Rejected rows per source file and failing field, for data-quality review."""
    staged = with_typing(text_rows)
    return (
        staged.filter(F.col(REASON).isNotNull())
        .groupBy(SOURCE_FILE, REASON)
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def encoded_records(records: DataFrame) -> DataFrame:
    """Each typed record as a UTF-8 JSON ``value``, with its source file."""
    return records.select(*_carried(records), encode_record().alias("value"))


def roundtrip_mismatches(records: DataFrame) -> DataFrame:
    """Encode and decode every record; count those that do not come back.

    One row: ``records`` and ``mismatches``. Fields compare null-safely and
    NaN equals NaN, so a faithful codec gives zero.
    """
    back = T.StructType([T.StructField(f"_back_{f.name}", f.dataType) for f in RECORD.fields])
    decoded = records.select(
        *[F.col(n).alias(f"_orig_{n}") for n in RECORD_FIELDS],
        struct_fields_once(decode_record(record_json()), RECORD).alias(*back.fieldNames()),
    )
    differs = [~F.col(f"_orig_{n}").eqNullSafe(F.col(f"_back_{n}")) for n in RECORD_FIELDS]
    any_diff = differs[0]
    for d in differs[1:]:
        any_diff = any_diff | d
    return decoded.agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(any_diff).alias("mismatches"),
    )
