"""Invoice views: one header per order and numbered lines per order.

Both are published as temporary views (``invoice_head`` and
``invoice_lines``) so SQL users can read them by name, as they would a
database view. Lines are numbered on their narrow columns, within their order,
before the catalogue's texts join them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnstile.functions import money
from turnstile.functions.text import full_name
from turnstile.operators.maintenance import distinct_by
from turnstile.plans.common import members_once, order_totals
from turnstile.session import scratch_dir
from turnstile.sources.tables import Tables

HEAD_COLUMNS = ["order_id", "order_date", "member_id", "member_name", "member_email",
                "subtotal", "tax_amount", "total_amount"]
LINE_COLUMNS = ["order_id", "line_no", "sku", "product_name", "category", "qty", "unit_price", "line_total"]


def invoice_head_of(db: Tables) -> DataFrame:
    members = members_once(db, "first_name", "last_name", "email")
    return (order_totals(db, money.AMOUNT).join(members, "member_id")
            .select("order_id", "order_date", "member_id",
                    full_name("first_name", "last_name").alias("member_name"),
                    F.col("email").alias("member_email"),
                    "subtotal", "tax_amount", "total_amount"))


def invoice_lines_of(items: DataFrame, products: DataFrame) -> DataFrame:
    """Lines of existing products, numbered within their order by item id."""
    lines = distinct_by(items, "order_item_id", "order_id", "product_id", "qty", "unit_price")
    catalogue = distinct_by(products, "product_id", "sku", "product_name", "category")
    sold = lines.join(catalogue.select("product_id"), "product_id", "left_semi")
    number = F.row_number().over(Window.partitionBy("order_id").orderBy("order_item_id"))
    return (sold.withColumn("line_no", number).join(catalogue, "product_id")
            .select(*LINE_COLUMNS[:-1], money.line_total().alias("line_total")))


def invoice_head(spark: SparkSession, root: str) -> DataFrame:
    """One row per order of a known member with name, e-mail and recomputed amounts."""
    df = invoice_head_of(Tables(spark, root))
    df.createOrReplaceTempView("invoice_head")
    return spark.table("invoice_head")


def invoice_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line of an existing product, numbered within its order, at its own price."""
    db = Tables(spark, root)
    df = invoice_lines_of(db.order_items, db.products)
    df.createOrReplaceTempView("invoice_lines")
    return spark.table("invoice_lines")


def first_invoices(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The k invoice headers with the lowest order ids; only their lines are totalled."""
    db = Tables(spark, root)
    first = F.broadcast(db.shop_orders.join(db.members.select("member_id"), "member_id", "left_semi")  # k rows
                        .select("order_id").distinct().orderBy("order_id").limit(k))
    picked = db.replace(shop_orders=db.shop_orders.join(first, "order_id", "left_semi"),
                        order_items=db.order_items.join(first, "order_id", "left_semi"))
    return invoice_head_of(picked).orderBy("order_id")


def invoice_for_order(spark: SparkSession, root: str, order_id: int | None = None) -> DataFrame:
    """Printed lines of one invoice; by default the lowest order id that has a line.

    The order filter is applied to the line scan before numbering, so only
    that order's lines are read past the Parquet row-group statistics.
    """
    db = Tables(spark, root)
    items = db.order_items
    wanted: Column = (F.lit(order_id).cast("bigint") if order_id is not None
                      else items.select(F.min("order_id")).scalar())
    picked = items.where(F.col("order_id") == wanted)
    return invoice_lines_of(picked, db.products).orderBy("line_no")


def export_invoices(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write every invoice as one JSON document a line, its numbered lines inside, and read the documents back."""
    db = Tables(spark, root)
    lines = invoice_lines_of(db.order_items, db.products).groupBy("order_id").agg(
        F.sort_array(F.collect_list(F.struct(*LINE_COLUMNS[1:]))).alias("lines"))
    documents = invoice_head_of(db).join(lines, "order_id", "left").withColumn("lines", F.coalesce("lines", F.array()))
    path = f"{out or scratch_dir(spark, 'invoices')}/invoices"
    exact = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    documents.write.mode("overwrite").options(ignoreNullFields="false", **exact).json(path)
    return spark.read.schema(documents.schema).options(**exact).json(path)
