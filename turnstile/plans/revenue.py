"""Monthly revenue that is kept current as late orders and order lines arrive.

Orders are stored by month. A batch touches the orders it adds and those that gain a line; each
is totalled again over all its lines, and the month's revenue changes by the difference. Other months are not read
beyond their order ids, and not written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.functions import money
from turnstile.operators.maintenance import distinct_by, order_subtotals, recompute_totals, with_amounts
from turnstile.plans.common import month_key
from turnstile.schema import SHOP_ORDERS
from turnstile.session import scratch_dir
from turnstile.sources.batches import finish_batch, write_batch, write_months
from turnstile.sources.tables import read_store, write_table


def _orders(spark: SparkSession, store: str) -> DataFrame:
    """Stored orders with their totals and month."""
    types = {c.name: c.type for c in SHOP_ORDERS.columns} | dict.fromkeys(("subtotal", "tax_amount", "total_amount"), money.REVENUE) | {"ym": "string"}
    return spark.read.schema(", ".join(f"{c} {t}" for c, t in types.items())).parquet(f"{store.rstrip('/')}/shop_orders")


def store_sales_by_month(orders: DataFrame, lines: DataFrame, store: str) -> None:
    """Write a store of distinct orders by month with their totals, their lines, and the revenue of each month."""
    totals = recompute_totals(orders, lines, amount=money.REVENUE).withColumn("ym", month_key("order_date"))
    write_months(totals.repartition("ym", F.pmod(F.hash("order_id"), F.lit(16))), store, "shop_orders")
    write_table(distinct_by(lines, "order_item_id"), store, "order_items")
    spark = orders.sparkSession
    write_table(_orders(spark, store).groupBy("ym").agg(money.revenue_sum("total_amount").alias("revenue")), store, "monthly_revenue")


def update_monthly_revenue(spark: SparkSession, store: str, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Add orders and order lines to a store written by :func:`store_sales_by_month`.

    Orders and lines that are stored already are skipped, so the same batch again changes nothing. Lines
    may come before their order. Returns each month's revenue before and after, and whether the batch ``touched`` it.
    """
    finish_batch(spark, store)
    stored, stored_lines, before = _orders(spark, store), read_store(spark, store, "order_items"), read_store(spark, store, "monthly_revenue")
    folder = scratch_dir(spark, "late-sales")
    write_table(distinct_by(lines, "order_item_id").join(stored_lines, "order_item_id", "left_anti"), folder, "lines")
    new_lines = read_store(spark, folder, "lines")

    added = distinct_by(orders, "order_id").join(stored, "order_id", "left_anti").withColumn("ym", month_key("order_date"))
    gaining = stored.join(new_lines, "order_id", "left_semi").withColumnRenamed("total_amount", "old_total")
    write_table(gaining.unionByName(added, allowMissingColumns=True), folder, "touched")
    touched = read_store(spark, folder, "touched").withColumn("ym", F.col("ym").cast("string"))
    every = stored_lines.unionByName(new_lines).join(touched, "order_id", "left_semi")
    write_table(with_amounts(touched, order_subtotals(every), amount=money.REVENUE), folder, "totalled")
    totalled = read_store(spark, folder, "totalled")

    change = totalled.groupBy("ym").agg(F.sum(F.col("total_amount") - F.coalesce("old_total", F.lit(0))).alias("change"))
    after = before.withColumnRenamed("revenue", "revenue_before").join(change, "ym", "full_outer").select(
        "ym", "revenue_before", (F.coalesce("revenue_before", F.lit(0)) + F.coalesce("change", F.lit(0))).cast(money.REVENUE).alias("revenue"),
        F.col("change").isNotNull().alias("touched"))
    write_table(after, folder, "report")
    report = read_store(spark, folder, "report")

    months = [r.ym for r in report.where("touched").select("ym").collect()]  # a row for each month at most
    kept = stored.where(F.col("ym").isin(months)).join(totalled, "order_id", "left_anti")
    write_batch(spark, store, {"monthly_revenue": report.select("ym", "revenue")}, {"order_items": (new_lines, ["order_item_id"])},
                {"shop_orders": kept.unionByName(totalled.select(*kept.columns))})
    return report
