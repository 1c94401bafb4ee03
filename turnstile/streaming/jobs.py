"""Streaming jobs that keep derived state current as rows arrive.

Each job reads one table as a stream (the others it needs are static),
runs over everything available, and returns its final result: after all
input is processed it equals its batch twin. Given a ``trigger`` (for
example ``{"processingTime": "1 minute"}``) a job instead starts its queries
to run on, named after the job in ``spark.streams.active``, and returns the
result as it stands in the sinks at that moment. Rerunning a job with the same
``out`` resumes from its checkpoint: new files are processed, old ones are
not counted again.

No job uses a watermark: a check-in or order line counts however late it
arrives or old its time is, so every id seen is kept. The ids lie in Parquet
files under ``out``, which each micro-batch is compared with by an ordinary
join; neither memory nor a state store has to hold them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.functions import money
from turnstile.functions.text import entrance_key
from turnstile.operators import maintenance as mt
from turnstile.operators.quality import target_verdict
from turnstile.schema import REVIEWS
from turnstile.session import scratch_dir
from turnstile.sources.tables import Tables
from turnstile.streaming.core import first_arrivals, latest, read_sink, run_batches, run_totals, stream_table


def _paths(spark: SparkSession, out: str | None, label: str) -> tuple[str, str]:
    out = out or scratch_dir(spark, label)
    return out, f"{out}/_checkpoints"


def stream_visit_counts(spark: SparkSession, root: str, out: str | None = None,
                        source: str | None = None, max_files_per_trigger: int | None = None,
                        trigger: dict | None = None) -> DataFrame:
    """Visit counters kept current from a stream of check-ins (members are static).

    Each micro-batch logs the new counter of every member it touched.
    """
    db = Tables(spark, root)
    out, ck = _paths(spark, out, "stream-visits")
    members = mt.distinct_by(db.members, "member_id", "visit_count")
    arrivals = stream_table(spark, source or root, "check_ins", max_files_per_trigger)

    def to_counters(batch: DataFrame) -> DataFrame:
        return (batch.join(members, "member_id")
                .select("member_id", (F.col("visit_count") + F.col("new_visits")).cast("bigint").alias("visit_count")))

    run_totals(arrivals.select("check_in_id", "member_id"), "check_in_id", ["member_id"], "new_visits", F.lit(1),
               f"{out}/visit_counts", f"{ck}/visit_counts", "stream_visit_counts", to_counters, trigger)
    now = latest(spark, f"{out}/visit_counts", ["member_id"], ["visit_count"],
                 "member_id bigint, visit_count bigint").withColumnRenamed("visit_count", "_now")
    return (members.join(now, "member_id", "left")
            .select("member_id", F.coalesce("_now", "visit_count").alias("visit_count")).orderBy("member_id"))


def stream_stock_levels(spark: SparkSession, root: str, out: str | None = None,
                        source: str | None = None, max_files_per_trigger: int | None = None,
                        trigger: dict | None = None) -> DataFrame:
    """Merchandise stock kept current from a stream of order lines (products are static)."""
    db = Tables(spark, root)
    out, ck = _paths(spark, out, "stream-stock")
    products = mt.distinct_by(db.products, "product_id", "sku", "category", "stock_qty")
    lines = stream_table(spark, source or root, "order_items", max_files_per_trigger)
    lines = lines.select("order_item_id", "product_id", "qty").where(F.col("product_id").isNotNull())

    def to_stock(batch: DataFrame) -> DataFrame:
        return (batch.join(products, "product_id")
                .select("product_id",
                        F.when(mt.is_merch(), F.col("stock_qty") - F.col("sold"))
                        .otherwise(F.col("stock_qty")).cast("bigint").alias("stock_qty")))

    run_totals(lines, "order_item_id", ["product_id"], "sold", F.col("qty"),
               f"{out}/stock_levels", f"{ck}/stock_levels", "stream_stock_levels", to_stock, trigger)
    now = latest(spark, f"{out}/stock_levels", ["product_id"], ["stock_qty"],
                 "product_id bigint, stock_qty bigint").withColumnRenamed("stock_qty", "_now")
    return (products.join(now, "product_id", "left")
            .select("product_id", "sku", F.coalesce("_now", F.col("stock_qty").cast("bigint")).alias("stock_qty"))
            .orderBy("product_id"))


def stream_order_totals(spark: SparkSession, root: str, out: str | None = None,
                        source: str | None = None, max_files_per_trigger: int | None = None,
                        trigger: dict | None = None) -> DataFrame:
    """Order amounts kept current from a stream of order lines (orders are static).

    The subtotal per order is kept; tax is recomputed from it on
    every update, so it is rounded once per order however the lines arrive.
    """
    db = Tables(spark, root)
    out, ck = _paths(spark, out, "stream-totals")
    orders = mt.distinct_by(db.shop_orders, "order_id", "subtotal", "tax_amount")
    lines = stream_table(spark, source or root, "order_items", max_files_per_trigger)

    def to_amounts(batch: DataFrame) -> DataFrame:
        return (mt.with_amounts(orders.join(batch.select("order_id"), "order_id", "left_semi"), batch)
                .select("order_id", "subtotal", "tax_amount", "total_amount"))

    run_totals(lines.select("order_item_id", "order_id", "qty", "unit_price"), "order_item_id", ["order_id"], "line_subtotal",
               money.line_total(), f"{out}/order_totals", f"{ck}/order_totals", "stream_order_totals", to_amounts, trigger)
    schema = "order_id bigint, subtotal decimal(12,2), tax_amount decimal(12,2), total_amount decimal(12,2)"
    now = latest(spark, f"{out}/order_totals", ["order_id"], ["subtotal", "tax_amount", "total_amount"], schema)
    stored = (orders.join(now.select("order_id"), "order_id", "left_anti")
              .select("order_id", "subtotal", "tax_amount",
                      (F.col("subtotal") + F.col("tax_amount")).cast(money.AMOUNT).alias("total_amount")))
    return now.unionByName(stored).orderBy("order_id")


def stream_stock_audit(spark: SparkSession, root: str, out: str | None = None,
                       source: str | None = None, max_files_per_trigger: int | None = None,
                       trigger: dict | None = None) -> DataFrame:
    """Audit records emitted as merchandise order lines arrive."""
    db = Tables(spark, root)
    out, ck = _paths(spark, out, "stream-audit")
    lines = (stream_table(spark, source or root, "order_items", max_files_per_trigger)
             .select("order_item_id", "order_id", "product_id", "qty"))

    def log_records(batch: DataFrame, batch_id: int) -> None:
        new = first_arrivals(batch, f"{out}/stock_audit_arrivals", "order_item_id", batch_id)
        mt.audit_records(new, db.products).write.mode("overwrite").parquet(f"{out}/stock_audit/batch={batch_id}")

    run_batches(lines, log_records, f"{ck}/stock_audit", "stream_stock_audit", trigger)
    return (read_sink(spark, f"{out}/stock_audit", "order_item_id bigint, action string, table_name string, "
                                                   "record_id string, details string, batch bigint")
            .drop("batch").orderBy("order_item_id"))


def stream_review_gate(spark: SparkSession, root: str, out: str | None = None,
                       source: str | None = None, max_files_per_trigger: int | None = None,
                       trigger: dict | None = None) -> DataFrame:
    """Route arriving reviews to accepted or rejected by the review-target rule.

    Each micro-batch has a folder of its own, with one for each verdict in it.
    """
    out, ck = _paths(spark, out, "stream-reviews")
    reviews = stream_table(spark, source or root, "reviews", max_files_per_trigger)

    def judge(batch: DataFrame, batch_id: int) -> None:
        new = first_arrivals(batch, f"{out}/review_gate_arrivals", "review_id", batch_id)
        (new.withColumn("verdict", target_verdict())
         .write.mode("overwrite").partitionBy("verdict").parquet(f"{out}/review_gate/batch={batch_id}"))

    run_batches(reviews, judge, f"{ck}/review_gate", "stream_review_gate", trigger)
    return (read_sink(spark, f"{out}/review_gate", f"{REVIEWS.ddl}, batch bigint, verdict string")
            .select("review_id", "verdict").orderBy("review_id"))


def stream_daily_check_ins(spark: SparkSession, root: str, out: str | None = None,
                           source: str | None = None, max_files_per_trigger: int | None = None,
                        trigger: dict | None = None) -> DataFrame:
    """Check-ins per day and cleaned entrance, counted as they arrive, late ones included."""
    out, ck = _paths(spark, out, "stream-daily")
    daily = (stream_table(spark, source or root, "check_ins", max_files_per_trigger)
             .where(F.col("check_in_time").isNotNull())
             .select("check_in_id", F.to_date("check_in_time").alias("day"), entrance_key("location").alias("location_key")))
    run_totals(daily, "check_in_id", ["day", "location_key"], "check_ins", F.lit(1),
               f"{out}/daily_check_ins", f"{ck}/daily_check_ins", "stream_daily_check_ins", trigger=trigger)
    return latest(spark, f"{out}/daily_check_ins", ["day", "location_key"], ["check_ins"],
                  "day date, location_key string, check_ins bigint").orderBy("day", "location_key")


def stream_check_in_quarantine(spark: SparkSession, root: str, out: str | None = None,
                               source: str | None = None, max_files_per_trigger: int | None = None,
                               trigger: dict | None = None) -> DataFrame:
    """Split arriving check-ins into an accepted sink and a quarantine with rules.

    The first copy of a check-in that keeps every rule goes to the accepted
    sink; one breaking a rule goes to the quarantine. An id arriving a
    second time is quarantined as 'repeat'. Each micro-batch is split like a
    batch load (unknown members found from its distinct member ids) and
    writes its own ``batch=<id>`` folders, so a replayed micro-batch replaces
    its output. Returns the quarantine.
    """
    from turnstile.plans.ingest import split_check_ins

    db = Tables(spark, root)
    out, ck = _paths(spark, out, "stream-quarantine")
    members = mt.distinct_by(db.members, "member_id").select("member_id")
    arrivals = stream_table(spark, source or root, "check_ins", max_files_per_trigger)

    def split_batch(batch: DataFrame, batch_id: int) -> None:
        new = first_arrivals(batch, f"{out}/arrivals", "check_in_id", batch_id)
        accepted, quarantined = split_check_ins(new, members)
        accepted.write.mode("overwrite").parquet(f"{out}/accepted/batch={batch_id}")
        (quarantined.select("check_in_id", F.explode("rules").alias("rule"))
         .write.mode("overwrite").parquet(f"{out}/quarantine/batch={batch_id}"))
        copies = batch.select("check_in_id", F.lit(1).alias("copies")).unionByName(new.select("check_in_id", F.lit(-1).alias("copies")))
        (copies.groupBy("check_in_id").agg(F.sum("copies").alias("copies")).where(F.col("copies") > 0)
         .write.mode("overwrite").parquet(f"{out}/repeats/batch={batch_id}"))

    run_batches(arrivals, split_batch, f"{ck}/split", "stream_check_ins_split", trigger)
    repeated = read_sink(spark, f"{out}/repeats", "check_in_id bigint, copies bigint, batch bigint").select("check_in_id").distinct()
    quarantine = read_sink(spark, f"{out}/quarantine", "check_in_id bigint, rule string, batch bigint")
    return (quarantine.select("check_in_id", "rule")
            .unionByName(repeated.select("check_in_id", F.lit("repeat").alias("rule")))
            .orderBy("check_in_id", "rule"))
