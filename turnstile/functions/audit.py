"""Audit-log record expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Action and target table written for every merchandise stock decrement.
STOCK_DECREMENT = "STOCK_DECREMENT"
STOCK_TABLE = "products"


def stock_details(order_id: str = "order_id", qty: str = "qty",
                  order_item_id: str = "order_item_id") -> Column:
    """JSON object of the line behind a stock decrement: order id, quantity and item id."""
    return F.to_json(F.struct(
        F.col(order_id).cast("bigint").alias("order_id"),
        F.col(qty).cast("bigint").alias("qty"),
        F.col(order_item_id).cast("bigint").alias("order_item_id"),
    ))


def details_order_id(details: Column | str = "details") -> Column:
    """The order id inside a stock-decrement JSON object, read as a number."""
    c = F.col(details) if isinstance(details, str) else details
    return F.get_json_object(c, "$.order_id").cast("bigint")
