"""Column expressions: typing, JSON codec, dates, money and one-pass structs."""

from tallyhouse.functions.dates import as_timestamp, calendar_parts, parse_order_date
from tallyhouse.functions.json_codec import decode_record, encode_record, record_json, value_text
from tallyhouse.functions.money import (
    discount_amount,
    finite_or_null,
    line_revenue,
    net_revenue,
    units_per_order,
)
from tallyhouse.functions.rows import struct_fields_once
from tallyhouse.functions.text_typing import (
    amount_from_text,
    first_failed_field,
    quantity_from_text,
    typed_columns,
)

__all__ = [
    "amount_from_text",
    "as_timestamp",
    "calendar_parts",
    "decode_record",
    "discount_amount",
    "encode_record",
    "finite_or_null",
    "first_failed_field",
    "line_revenue",
    "net_revenue",
    "parse_order_date",
    "quantity_from_text",
    "record_json",
    "struct_fields_once",
    "typed_columns",
    "units_per_order",
    "value_text",
]
