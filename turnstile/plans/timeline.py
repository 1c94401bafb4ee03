"""What the audit log says about orders, whatever fields its details hold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.operators.maintenance import distinct_by
from turnstile.operators.numbering import number_rows
from turnstile.schema import LOG_ARCHIVE
from turnstile.session import scratch_dir
from turnstile.sources.tables import read_store, read_table, write_table


def store_log(records: DataFrame, out: str) -> DataFrame:
    """Write distinct log records with their details as VARIANT values, which can be searched by field, and read them back.

    Details that are no valid JSON become null.
    """
    write_table(distinct_by(records, "log_id").withColumn("details", F.try_parse_json("details")), out, "log_archive")
    return read_store(records.sparkSession, out, "log_archive")


def _id(text: Column) -> Column:
    """A whole number written in digits, else null."""
    return F.when(text.rlike(r"\A[0-9]+\z"), text.try_cast("bigint"))


def orders_named(log: DataFrame) -> DataFrame:
    """Log records with each order they belong to, once: by record id for the orders table, by field or list in the details."""
    listed = F.transform(F.expr("try_variant_get(details, '$.order_ids', 'array<variant>')"), lambda v: _id(F.try_variant_get(v, "$", "string")))
    single = F.array(F.when(F.lower("table_name") == "orders", _id(F.col("record_id"))), _id(F.try_variant_get("details", "$.order_id", "string")))
    named = F.array_distinct(F.array_compact(F.concat(single, F.coalesce(listed, F.array().cast("array<bigint>")))))
    return log.select(F.explode(named).alias("order_id"), "log_id", "event_time", "action")


def order_timeline(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every log record about each order, numbered in time order. Writes the searchable log under ``out``.

    An order with a large share of the log is numbered in many tasks.
    """
    log = store_log(read_table(spark, root, "log_archive", LOG_ARCHIVE), out or scratch_dir(spark, "log-archive"))
    steps = number_rows(orders_named(log), ["event_time", "log_id"], "step", within=["order_id"])
    return steps.select("order_id", F.col("step").cast("int").alias("step"), "log_id", "event_time", "action")
