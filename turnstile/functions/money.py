"""Exact decimal arithmetic for prices, line totals, tax and rates.

Every amount stays a Spark decimal: no step goes through a binary double, and
rounding is half up (Spark's ``round`` on decimals), as invoices require.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from turnstile.schema import TAX_RATE

AMOUNT = "decimal(12,2)"
REVENUE = "decimal(22,2)"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def line_total(qty: Column | str = "qty", unit_price: Column | str = "unit_price") -> Column:
    """Quantity times the line's own price as decimal(12,2); NULL when either is NULL."""
    return (_c(qty).cast("decimal(20,0)") * _c(unit_price)).cast(AMOUNT)


def line_amount(qty: Column | str = "qty", unit_price: Column | str = "unit_price") -> Column:
    """The same for summing up: wide enough for any quantity at any price."""
    return (_c(qty).cast("decimal(20,0)") * _c(unit_price)).cast("decimal(28,2)")


def tax_of(subtotal: Column | str, rate: Decimal = TAX_RATE, amount: str = AMOUNT) -> Column:
    """Tax on a subtotal, rounded half up to cents once per order."""
    return F.round(_c(subtotal) * F.lit(rate), 2).cast(amount)


def revenue_sum(col: Column | str) -> Column:
    """Exact sum of amounts, wide enough for any number of orders."""
    return F.sum(_c(col)).cast(REVENUE)


def rounded_ratio(num: Column, den: Column, scale: int, places: int, out: str) -> Column:
    """scale x num / den rounded half up; NULL when den is NULL or zero.

    Both operands are made exact decimals first, so the quotient never passes
    through a double and is rounded once.
    """
    n = num.cast("decimal(20,0)") * F.lit(Decimal(scale))
    d = F.nullif(den.cast("decimal(20,0)"), F.lit(Decimal(0)))
    return F.round(n / d, places).cast(out)


def exact_mean(total: Column, count: Column, places: int, out: str) -> Column:
    """Sum over count, divided as decimals and rounded half up once."""
    return F.round(total.cast("decimal(20,0)") / F.nullif(count.cast("decimal(20,0)"), F.lit(Decimal(0))),
                   places).cast(out)
