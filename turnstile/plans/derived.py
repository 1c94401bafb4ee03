"""Jobs that bring derived state up to date and write the changed tables.

Each job computes the new table lazily, writes it to a new folder under
``out`` (by default a fresh folder in the session's shared checkpoint
folder) and returns its report read back from what was written, so the
returned DataFrame no longer depends on the input lineage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.functions import money, ntz
from turnstile.operators import maintenance as mt
from turnstile.session import scratch_dir
from turnstile.sources.tables import Tables, read_store, read_store_if_present, write_table


def _out(spark: SparkSession, out: str | None, label: str) -> str:
    return out or scratch_dir(spark, label)


def store_products(df: DataFrame) -> DataFrame:
    """Products in their declared column order and types, for writing."""
    return df.select("product_id", "sku", "product_name", "category", "unit_price", "unit_cost",
                     F.col("stock_qty").cast("bigint").alias("stock_qty"), "is_active", "created_at")


def store_orders(df: DataFrame) -> DataFrame:
    """Orders in their declared column order, with the generated total."""
    return df.select("order_id", "member_id", "order_date", "status", "payment_method",
                     "subtotal", "tax_amount",
                     (F.col("subtotal") + F.col("tax_amount")).cast(money.AMOUNT).alias("total_amount"),
                     "created_at")


def visit_counts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Add each member's check-ins to the stored counter and write the new members table."""
    db = Tables(spark, root)
    out = _out(spark, out, "visit-counts")
    write_table(mt.apply_check_ins(db.members, db.check_ins), out, "members")
    return read_store(spark, out, "members").select("member_id", "visit_count")


def apply_stock(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Reduce merchandise stock by the quantities sold and write the new products table."""
    db = Tables(spark, root)
    out = _out(spark, out, "apply-stock")
    write_table(store_products(mt.apply_stock(db.products, db.order_items)), out, "products")
    return read_store(spark, out, "products").select(
        "product_id", "sku", F.col("stock_qty").cast("bigint").alias("stock_qty"))


def _logged_line() -> Column:
    return F.get_json_object("details", "$.order_item_id").cast("bigint").alias("order_item_id")


def stock_audit(spark: SparkSession, root: str, out: str | None = None,
                event_time: dt.datetime | None = None, actor: str | None = None) -> DataFrame:
    """Append one audit record per merchandise line to the audit log and return the records.

    The records carry the load time and the current user (both may be fixed
    by the caller for reproducible runs). Lines already in the log are skipped
    and new log ids continue above the largest one, so a rerun changes nothing.
    """
    db = Tables(spark, root)
    out = _out(spark, out, "stock-audit")
    records = mt.stock_audit(db.order_items, db.products)
    logged = read_store_if_present(spark, out, "log_events")
    if logged is not None:
        records = records.join(logged.select(_logged_line()), "order_item_id", "left_anti")
    when = ntz(event_time) if event_time else F.localtimestamp()
    who = F.lit(actor) if actor is not None else F.current_user()
    log_ids = logged.select("log_id") if logged is not None else None
    write_table(mt.audit_log(records, when, who, log_ids), out, "log_events", mode="append")
    return (read_store(spark, out, "log_events")
            .select(_logged_line(),
                    "action", "table_name", "record_id", "details"))


def recompute_order_totals(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Recompute every order's amounts from its lines and write the merged orders table."""
    db = Tables(spark, root)
    out = _out(spark, out, "order-totals")
    write_table(store_orders(mt.recompute_totals(db.shop_orders, db.order_items)), out, "shop_orders")
    return read_store(spark, out, "shop_orders").select("order_id", "subtotal", "tax_amount", "total_amount")


def december_2025(orders: DataFrame) -> DataFrame:
    """Orders dated in December 2025: the default choice for a selective recompute."""
    start, end = dt.datetime(2025, 12, 1), dt.datetime(2026, 1, 1)
    return orders.where((F.col("order_date") >= ntz(start))
                        & (F.col("order_date") < ntz(end))).select("order_id")


def recompute_selected_totals(spark: SparkSession, root: str, out: str | None = None,
                              chosen: DataFrame | None = None) -> DataFrame:
    """Recompute amounts of the chosen orders only; others are written as stored."""
    db = Tables(spark, root)
    out = _out(spark, out, "selected-totals")
    ids = chosen if chosen is not None else december_2025(db.shop_orders)
    merged = mt.recompute_selected(db.shop_orders, db.order_items, ids)
    write_table(store_orders(merged), out, "shop_orders")
    written = read_store(spark, out, "shop_orders")
    return (written.join(ids.distinct(), "order_id", "left_semi")
            .select("order_id", "subtotal", "tax_amount", "total_amount"))
