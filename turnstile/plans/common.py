"""Building blocks shared by the report and maintenance jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.functions import money
from turnstile.functions.text import canonical_label
from turnstile.operators.maintenance import distinct_by, recompute_totals
from turnstile.schema import PRODUCT_CATEGORIES
from turnstile.sources.tables import Tables


def order_totals(db: Tables, amount: str = money.REVENUE) -> DataFrame:
    """Every distinct order with recomputed subtotal, tax_amount and total_amount."""
    return recompute_totals(db.shop_orders, db.order_items, amount=amount)


def month_key(col: Column | str) -> Column:
    """Calendar month of a timestamp or date as 'yyyy-MM'."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, "yyyy-MM")


def category_label(col: Column | str = "category") -> Column:
    """Category in its declared spelling when it matches one without case, else as stored."""
    return canonical_label(col, PRODUCT_CATEGORIES)


def members_once(db: Tables, *cols: str) -> DataFrame:
    return distinct_by(db.members, "member_id", *cols)


def priced_lines(db: Tables, *cols: str) -> DataFrame:
    """Distinct order lines that carry a price."""
    return (distinct_by(db.order_items, "order_item_id", *cols)
            .where(F.col("unit_price").isNotNull()))
