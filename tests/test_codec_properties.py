"""Encoding then decoding a record returns it exactly, for generated records."""

from __future__ import annotations

import math
import struct

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.functions.json_codec import decode_record, record_json
from tallyhouse.schemas import AMOUNT_FIELDS, RECORD, RECORD_FIELDS

TEXT = st.one_of(st.none(), st.text(max_size=20))
QUANTITY = st.one_of(st.none(), st.integers(min_value=-(2**31), max_value=2**31 - 1))
AMOUNT = st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=True))


def record_strategy():
    fields = {}
    for name in RECORD_FIELDS:
        fields[name] = QUANTITY if name == "Quantity" else AMOUNT if name in AMOUNT_FIELDS else TEXT
    return st.fixed_dictionaries(fields)


def bits(x):
    return struct.pack(">d", x)


@settings(max_examples=5, deadline=None)
@given(records=st.lists(record_strategy(), min_size=20, max_size=120))
def test_encode_then_decode_is_identity(spark, records):
    rows = [tuple(r[n] for n in RECORD_FIELDS) for r in records]
    df = spark.createDataFrame(rows, RECORD)
    back = df.select(F.monotonically_increasing_id().alias("_i"), *RECORD_FIELDS,
                     decode_record(record_json()).alias("_back")).collect()
    for row in back:
        for name in RECORD_FIELDS:
            a, b = row[name], row["_back"][name]
            if isinstance(a, float):
                assert (math.isnan(a) and math.isnan(b)) or bits(a) == bits(b), (name, a, b)
            else:
                assert a == b, (name, a, b)
