"""Typing agrees with Python's own number parsing on generated text."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.functions.text_typing import amount_from_text, quantity_from_text

# Characters that make up numbers, words and separators; underscores and
# non-ASCII white space are left out because the order format never allows
# them although Python's parsers do.
AMOUNT_ALPHABET = "0123456789+-.eE nNaAiIfFtTyY,x\t"
QUANTITY_ALPHABET = "0123456789+- .\te"


def python_float(text):
    try:
        return float(text)
    except ValueError:
        return None


def python_int(text):
    try:
        value = int(text)
    except ValueError:
        return None
    return value if -(2**31) <= value < 2**31 else None


def same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return a == b


samples = st.lists(st.text(alphabet=AMOUNT_ALPHABET, max_size=12), min_size=50, max_size=300)
special = st.sampled_from(["nan", "-NaN", "+inf", "Infinity", "-infinity", "1e400", "1.", ".5", "-.5e-3", "+0"])


@settings(max_examples=6, deadline=None)
@given(texts=samples, extra=st.lists(special, max_size=10))
def test_amounts_match_python_float(spark, texts, extra):
    texts = texts + extra
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.v for r in df.select("i", amount_from_text(F.col("t")).alias("v")).collect()}
    for i, t in enumerate(texts):
        assert same(got[i], python_float(t)), repr(t)


@settings(max_examples=6, deadline=None)
@given(texts=st.lists(st.text(alphabet=QUANTITY_ALPHABET, max_size=12), min_size=50, max_size=300),
       big=st.lists(st.integers(min_value=-(2**40), max_value=2**40).map(str), max_size=20))
def test_quantities_match_python_int(spark, texts, big):
    texts = texts + big
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.v for r in df.select("i", quantity_from_text(F.col("t")).alias("v")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == python_int(t), repr(t)
