"""JSON encoding and decoding of sales records.

A message value is one UTF-8 JSON object holding the 20 record fields.
Encoding keeps nulls and writes non-finite amounts as the bare JSON words
``NaN``, ``Infinity`` and ``-Infinity`` that producers conventionally emit.
Decoding is permissive: a value that is not one JSON object gives an
all-null record, and a field of the wrong JSON type is null on its own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.schemas import AMOUNT_FIELDS, RECORD, RECORD_FIELDS

# Marks the end of a message's text while it is parsed. No message can hold it.
_END_MARK = uuid.uuid4().hex

_ENCODE_OPTIONS = {"ignoreNullFields": "false"}
_DECODE_OPTIONS = {"mode": "PERMISSIVE", "allowNonNumericNumbers": "true", "allowSingleQuotes": "false"}

# Spark's JSON writer quotes non-finite doubles; this turns the quoted word
# back into a bare one, only for the amount keys. Inside a text value every
# quote is escaped, so the pattern can only meet a real key and value.
_QUOTED_SPECIAL = '"(' + "|".join(AMOUNT_FIELDS) + ')":"(NaN|Infinity|-Infinity)"'


def record_json(fields: list[str] | None = None) -> Column:
    """The record columns as one JSON object text, keys in record order."""
    names = fields or RECORD_FIELDS
    text = F.to_json(F.struct(*[F.col(n) for n in names]), _ENCODE_OPTIONS)
    amounts = [F.col(n) for n in AMOUNT_FIELDS if n in names]
    if not amounts:
        return text
    special = None
    for amount in amounts:
        flag = F.isnan(amount) | (F.abs(amount) == F.lit(float("inf")))
        special = flag if special is None else special | flag
    return F.when(special, F.regexp_replace(text, _QUOTED_SPECIAL, '"$1":$2')).otherwise(text)


def encode_record(fields: list[str] | None = None) -> Column:
    """The record columns as UTF-8 JSON bytes, ready to be a message value."""
    return record_json(fields).cast("binary")


def value_text(value: Column) -> Column:
    """A binary message value decoded from UTF-8 to text; null stays null."""
    return value.cast("string")


def decode_record(text: Column, schema: T.StructType = RECORD) -> Column:
    """Parse JSON text into a struct of ``schema``, null unless it is one well-formed object.

    Spark's parser stops at the end of the first value, so an object followed
    by anything else would pass. The text is therefore parsed as the first of
    two items of an array, the second of which is a mark: only one whole value
    leaves exactly these two. Only the schema's fields are converted, so a
    caller that needs few should name few.
    """
    marked = T.StructType([*schema.fields, T.StructField("_end", T.StringType())])
    items = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"_end":"{_END_MARK}"}}]')), T.ArrayType(marked), _DECODE_OPTIONS)
    first, second = (lambda x: F.get(x, F.lit(0))), (lambda x: F.get(x, F.lit(1)))
    # A lambda's argument is evaluated once, however often it is named.
    whole = F.filter(F.array(items), lambda x: (F.size(x) == 2) & first(x).isNotNull() & (second(x)["_end"] == _END_MARK))
    return first(F.transform(whole, lambda x: F.struct(*[first(x)[name].alias(name) for name in schema.fieldNames()])))
