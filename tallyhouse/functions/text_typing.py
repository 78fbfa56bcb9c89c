"""Typing of order text fields, as JVM-side column expressions.

A CSV field is text. The record needs ``Quantity`` as a 32-bit integer and
five money fields as doubles. A regular expression decides what text is a
number at all (Spark's own casts also accept forms such as ``1d`` or
``0x1p3`` that an order file never means), and the cast then does the exact
conversion. Everything stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.schemas import AMOUNT_FIELDS, QUANTITY_FIELD

# Optional white space, optional sign, decimal digits, optional white space.
QUANTITY_PATTERN = r"^\s*([+-]?[0-9]+)\s*$"

# A decimal number with optional sign and exponent, or nan / inf / infinity
# in any case, with optional surrounding white space.
AMOUNT_PATTERN = (
    r"^\s*([+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
    r"|[nN][aA][nN]|[iI][nN][fF](?:[iI][nN][iI][tT][yY])?))\s*$"
)


def quantity_from_text(text: Column) -> Column:
    """Integer quantity, or null when the text is not a 32-bit integer."""
    digits = F.regexp_extract(text, QUANTITY_PATTERN, 1)
    return F.when(digits != "", digits.try_cast("int"))


def amount_from_text(text: Column) -> Column:
    """Double amount, or null when the text is not a number.

    Spark's cast reads ``nan``, ``inf`` and ``infinity`` in any case with an
    optional sign; only a signed NaN (``-nan``) is left for the fallback.
    """
    core = F.regexp_extract(text, AMOUNT_PATTERN, 1)
    return F.when(core != "", F.coalesce(core.try_cast("double"), F.lit(float("nan"))))


def typed_columns() -> dict[str, Column]:
    """Typed expressions for Quantity and the five amounts, keyed by field."""
    out = {QUANTITY_FIELD: quantity_from_text(F.col(QUANTITY_FIELD))}
    for name in AMOUNT_FIELDS:
        out[name] = amount_from_text(F.col(name))
    return out


def first_failed_field(typed: dict[str, Column]) -> Column:
    """Name of the first field whose typed value is null, else null."""
    return F.coalesce(*[F.when(expr.isNull(), F.lit(name)) for name, expr in typed.items()])
