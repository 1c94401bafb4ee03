"""What-if previews: the effect of a batch or a sale, with nothing written.

A Spark DataFrame is a plan, not a copy, so a preview is simply the plan of
the change joined to the current state and never written. The inputs are
read-only Parquet and stay unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.functions import money
from turnstile.functions.text import full_name
from turnstile.operators.maintenance import apply_stock, check_in_counts, distinct_by, is_merch
from turnstile.operators.numbering import assign_keys
from turnstile.sources.tables import Tables


def what_if_visits(spark: SparkSession, root: str) -> DataFrame:
    """Visit counts before and after applying the check-in batch, for members it names."""
    db = Tables(spark, root)
    members = distinct_by(db.members, "member_id", "first_name", "last_name", "visit_count")
    return (members.join(check_in_counts(db.check_ins), "member_id")
            .select("member_id", full_name("first_name", "last_name").alias("name"),
                    F.col("visit_count").alias("visits_before"),
                    (F.col("visit_count") + F.col("new_visits")).cast("bigint").alias("visits_after"))
            .orderBy("member_id"))


def preview_sales(db: Tables, headers: DataFrame, lines: DataFrame) -> DataFrame:
    """What recording new sales would do, per new line, without writing anything.

    ``headers`` has (sale_ref, member_id); ``lines`` has (sale_ref, line_ref,
    product_id, qty). Orders and lines get the ids the store would give them
    (dense above the current maxima), lines are priced from the catalogue,
    orders are totalled with tax, and each line shows its product's stock
    before and after the whole proposal, and whether it writes an audit row.
    """
    products = distinct_by(db.products, "product_id", "unit_price", "category", "stock_qty")
    orders = assign_keys(headers.select("sale_ref", "member_id"),
                         db.shop_orders.select("order_id"), ["sale_ref"], "order_id", preview=True)
    priced = (lines.select("sale_ref", "line_ref", "product_id", "qty")
              .join(products.select("product_id", "unit_price", "category"), "product_id")
              .join(orders.select("sale_ref", "order_id"), "sale_ref"))
    keyed = assign_keys(priced, db.order_items.select("order_item_id"), ["order_id", "line_ref"], "order_item_id",
                        preview=True)
    totals = (keyed.groupBy("order_id").agg(F.sum(money.line_total()).alias("_sub"))
              .select("order_id", F.col("_sub").cast(money.AMOUNT).alias("subtotal"),
                      money.tax_of("_sub").alias("tax_amount")))
    touched = keyed.select("product_id").distinct()
    before = (apply_stock(products.join(touched, "product_id", "left_semi"),
                          db.order_items.join(touched, "product_id", "left_semi"))
              .select("product_id", F.col("stock_qty").alias("stock_before")))
    sold_now = keyed.groupBy("product_id").agg(F.sum("qty").alias("_sold_now"))
    return (keyed.join(totals, "order_id").join(before, "product_id").join(sold_now, "product_id")
            .select("order_id", "order_item_id", "subtotal", "tax_amount",
                    (F.col("subtotal") + F.col("tax_amount")).cast(money.AMOUNT).alias("total_amount"),
                    F.col("stock_before").cast("bigint").alias("stock_before"),
                    F.when(is_merch(), F.col("stock_before") - F.col("_sold_now"))
                    .otherwise(F.col("stock_before")).cast("bigint").alias("stock_after"),
                    F.when(is_merch(), F.lit(1)).otherwise(F.lit(0)).cast("int").alias("audit_rows"))
            .orderBy("order_item_id"))
