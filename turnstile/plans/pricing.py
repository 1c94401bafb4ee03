"""Prices as they were valid at a moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnstile.operators.maintenance import distinct_by
from turnstile.schema import PRICE_CHANGES
from turnstile.sources.tables import Tables, read_table


def price_periods(changes: DataFrame) -> DataFrame:
    """List prices with the time from which and before which each is valid: (product_id, valid_from, valid_to, list_price).

    Of several changes of a product with one ``valid_from``, the one entered last counts. A null price means off sale.
    """
    last = changes.groupBy("product_id", "valid_from").agg(F.max_by("unit_price", "price_change_id").alias("list_price"))
    return last.withColumn("valid_to", F.lead("valid_from").over(Window.partitionBy("product_id").orderBy("valid_from")))


def list_price_at_sale(spark: SparkSession, root: str) -> DataFrame:
    """The price charged on each order line beside the list price valid when the order was placed.

    Lines are matched with the period their order date lies in, so each price is stored once and
    a product that is on a large share of all lines needs no sorting of its lines.
    """
    db = Tables(spark, root)
    orders = distinct_by(db.shop_orders, "order_id", "order_date")
    lines = distinct_by(db.order_items, "order_item_id", "order_id", "product_id", "unit_price").join(orders, "order_id")
    periods = price_periods(read_table(spark, root, "price_changes", PRICE_CHANGES)).withColumnRenamed("product_id", "priced")
    valid = ((F.col("product_id") == F.col("priced")) & (F.col("order_date") >= F.col("valid_from"))
             & (F.col("valid_to").isNull() | (F.col("order_date") < F.col("valid_to"))))
    return lines.join(periods, valid, "left").select(
        "order_item_id", "product_id", F.col("order_date").alias("sold_at"), "unit_price", "list_price",
        (F.col("unit_price") - F.col("list_price")).cast("decimal(11,2)").alias("difference"))
