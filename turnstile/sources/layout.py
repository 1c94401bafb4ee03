"""Write tables laid out for date and member lookups.

Orders are written partitioned by month of order date and, inside each
month, range-partitioned and sorted by member and date: a month filter
prunes whole folders, and the Parquet min/max statistics of each file cover
a narrow member range, so member lookups skip most row groups. A busy month
is spread over many files by the range partitioning instead of landing in
one task. Check-ins get the same layout by month, member and time.

:func:`write_store_layout` lays out the other tables for their common
lookups as well: classes by start time, bookings by class and status,
reviews by target type and target, products by active flag. Member lookups
on bookings and reviews are served by Parquet bloom filters on member_id,
which let a reader skip every row group that cannot hold the member.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.functions import money
from turnstile.operators.maintenance import distinct_by
from turnstile.schema import CHECK_INS, RAW_TABLES, SHOP_ORDERS
from turnstile.session import scratch_dir
from turnstile.sources.tables import Tables


def write_by_month(df: DataFrame, path: str, time_col: str, sort_cols: list[str],
                   partitions: int | None = None) -> str:
    """Write ``df`` partitioned by the month of ``time_col``, sorted by ``sort_cols`` within."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    laid = (df.withColumn("ym", F.date_format(time_col, "yyyy-MM"))
            .repartitionByRange(n, "ym", *sort_cols)
            .sortWithinPartitions("ym", *sort_cols))
    laid.write.mode("overwrite").partitionBy("ym").parquet(path)
    return path


def read_by_month(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """Read a month-partitioned table back with exact column types (``ym`` as text)."""
    return spark.read.schema(f"{ddl}, ym string").parquet(path)


def write_layout(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write orders by month, member and date (and check-ins by month, member and time).

    Returns the written orders read back: one row per distinct order with
    all order columns plus ``ym``.
    """
    db = Tables(spark, root)
    out = out or scratch_dir(spark, "layout")
    write_by_month(distinct_by(db.shop_orders, "order_id"), f"{out}/shop_orders", "order_date",
                   ["member_id", "order_date"])
    write_by_month(distinct_by(db.check_ins, "check_in_id"), f"{out}/check_ins", "check_in_time",
                   ["member_id", "check_in_time"])
    return read_by_month(spark, f"{out}/shop_orders", SHOP_ORDERS.ddl).select(*SHOP_ORDERS.column_names, "ym")


def orders_in_month(spark: SparkSession, path: str, ym: str) -> DataFrame:
    """One month of a laid-out orders table; only that month's folder is read."""
    return read_by_month(spark, path, SHOP_ORDERS.ddl).where(F.col("ym") == ym)


def check_ins_in_month(spark: SparkSession, path: str, ym: str) -> DataFrame:
    return read_by_month(spark, path, CHECK_INS.ddl).where(F.col("ym") == ym)


def write_sorted(df: DataFrame, path: str, sort_cols: list[str], partition_by: list[str] = (),
                 bloom: list[str] = (), partitions: int | None = None) -> str:
    """Write ``df`` range-partitioned and sorted by ``sort_cols``, optionally in folders
    by ``partition_by`` and with Parquet bloom filters on the ``bloom`` columns."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [*partition_by, *sort_cols]
    writer = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys).write.mode("overwrite")
    for col in bloom:
        writer = writer.option(f"parquet.bloom.filter.enabled#{col}", "true")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_store_layout(spark: SparkSession, root: str, out: str | None = None) -> dict[str, str]:
    """Write every table of a store in the layout of its common lookups; returns the paths."""
    db = Tables(spark, root)
    out = out or scratch_dir(spark, "store-layout")
    paths = {
        "shop_orders": write_by_month(distinct_by(db.shop_orders, "order_id"), f"{out}/shop_orders",
                                      "order_date", ["member_id", "order_date"]),
        "check_ins": write_by_month(distinct_by(db.check_ins, "check_in_id"), f"{out}/check_ins",
                                    "check_in_time", ["member_id", "check_in_time"]),
        "gym_classes": write_sorted(distinct_by(db.gym_classes, "class_id"), f"{out}/gym_classes",
                                    ["start_time", "class_id"]),
        "class_bookings": write_sorted(distinct_by(db.class_bookings, "booking_id"), f"{out}/class_bookings",
                                       ["class_id", "status", "booking_id"], bloom=["member_id"]),
        "reviews": write_sorted(distinct_by(db.reviews, "review_id").withColumn("target", F.lower("target_type")),
                                f"{out}/reviews", ["class_id", "trainer_id", "review_id"],
                                partition_by=["target"], bloom=["member_id"]),
        "products": write_sorted(distinct_by(db.products, "product_id"), f"{out}/products",
                                 ["is_active", "product_id"]),
    }
    for name in RAW_TABLES:
        if name not in paths:
            paths[name] = write_sorted(distinct_by(db[name], RAW_TABLES[name].key), f"{out}/{name}",
                                       [RAW_TABLES[name].key])
    return paths


def write_buckets(df: DataFrame, path: str, table: str, key: str, buckets: int) -> DataFrame:
    """Write rows as a catalogue table of ``buckets`` files by a hash of ``key``, and return the table.

    Tables written with the same number of buckets join and group by the key without moving rows.
    """
    (df.repartition(buckets, key).write.mode("overwrite").bucketBy(buckets, key).sortBy(key).option("path", path).saveAsTable(table))
    return df.sparkSession.table(table)


def store_sales_by_order(spark: SparkSession, root: str, out: str | None = None, buckets: int | None = None) -> DataFrame:
    """Store distinct orders and order lines laid out alike by order, and total every order from the stored tables.

    The tables are named like their folder, with ``_shop_orders`` and ``_order_items`` added. Choose ``buckets`` so that
    one of them, which a task reads whole, fits its memory; by default there are as many as shuffle partitions.
    """
    db = Tables(spark, root)
    out = out or scratch_dir(spark, "sales-by-order")
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    prefix = re.sub(r"\W", "_", out.rstrip("/").rsplit("/", 1)[-1])
    orders, items = (write_buckets(distinct_by(db[name], key), f"{out}/{name}", f"{prefix}_{name}", "order_id", buckets)
                     for name, key in (("shop_orders", "order_id"), ("order_items", "order_item_id")))
    lines = items.groupBy("order_id").agg(F.count("*").alias("n_lines"), F.sum(money.line_amount()).cast(money.REVENUE).alias("lines_total"))
    return orders.join(lines, "order_id", "left").select(
        "order_id", "member_id", "order_date", F.coalesce("n_lines", F.lit(0)).alias("n_lines"), "lines_total")
