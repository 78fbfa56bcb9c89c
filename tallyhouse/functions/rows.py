"""Evaluating an expensive per-row struct exactly once."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def struct_fields_once(struct: Column, schema: T.StructType) -> Column:
    """The struct's fields as output columns of a one-row generator.

    Catalyst pushes filters below projections by substituting the projected
    expression, so a filter on a parsed or typed field would evaluate the
    parse again. Fields that come out of a generator cannot be substituted
    that way, so the struct is computed once per row. A null struct yields
    one row of nulls; no row is ever dropped or repeated.
    """
    empty = F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
    return F.inline(F.array(F.coalesce(struct, empty)))
