"""Revenue arithmetic on double columns.

All values stay unrounded, and the order of operations is fixed, because
floating point does not reassociate: net revenue is always
``(Quantity * UnitPrice) - ((Quantity * UnitPrice) * Discount)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def line_revenue(quantity: Column, unit_price: Column) -> Column:
    """Quantity times unit price."""
    return quantity * unit_price


def discount_amount(revenue: Column, discount: Column) -> Column:
    """Revenue times the discount fraction; null when the discount is null."""
    return revenue * discount


def net_revenue(revenue: Column, discount_amt: Column) -> Column:
    """Revenue minus the discount amount, without tax or shipping."""
    return revenue - discount_amt


def units_per_order(total_quantity: Column, total_orders: Column) -> Column:
    """Units per order as a double; null when there are no orders."""
    return F.try_divide(total_quantity.cast("double"), total_orders.cast("double"))


def finite_or_null(value: Column) -> Column:
    """The value with NaN turned into null, so aggregates skip it."""
    return F.when(~F.isnan(value), value)
