"""Date and time columns: order dates, calendar parts, window bounds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ORDER_DATE_FORMAT = "yyyy-MM-dd"
_ORDER_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_order_date(text: Column) -> Column:
    """Date when the text is exactly yyyy-MM-dd and a real calendar day.

    Anything else (``2020-1-5``, ``2020-02-30``, a time part, another order
    of fields, empty text) gives null and never raises, whatever the
    session's parser policy.
    """
    return F.when(text.rlike(_ORDER_DATE_SHAPE), F.try_to_date(text, ORDER_DATE_FORMAT))


def calendar_parts(date: Column) -> dict[str, Column]:
    """Year, Month, Quarter and DayOfWeek (1 = Sunday ... 7 = Saturday)."""
    return {
        "Year": F.year(date),
        "Month": F.month(date),
        "Quarter": F.quarter(date),
        "DayOfWeek": F.dayofweek(date),
    }


def as_timestamp(value: Column) -> Column:
    """Coerce a window bound to a timestamp; timestamps pass unchanged."""
    return F.to_timestamp(value)
