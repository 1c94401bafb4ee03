"""Attendance, retention, capacity, stock and data-hygiene reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnstile.functions import ntz
from turnstile.functions.text import entrance_key
from turnstile.operators.maintenance import apply_stock, distinct_by, is_merch
from turnstile.plans.common import month_key, order_totals
from turnstile.sources.tables import Tables


def _timed_check_ins(db: Tables, *cols: str) -> DataFrame:
    return (distinct_by(db.check_ins, "check_in_id", "check_in_time", *cols)
            .where(F.col("check_in_time").isNotNull()))


def monthly_visits(spark: SparkSession, root: str) -> DataFrame:
    """Check-ins and distinct visiting members per calendar month of the check-in time."""
    db = Tables(spark, root)
    return (_timed_check_ins(db, "member_id")
            .groupBy(month_key("check_in_time").alias("ym"))
            .agg(F.count(F.lit(1)).alias("check_ins"), F.countDistinct("member_id").alias("members"))
            .orderBy("ym"))


def location_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Check-ins per cleaned entrance name and hour of day."""
    db = Tables(spark, root)
    return (_timed_check_ins(db, "location")
            .groupBy(entrance_key("location").alias("location_key"),
                     F.hour("check_in_time").alias("hour"))
            .agg(F.count(F.lit(1)).alias("check_ins"))
            .orderBy("location_key", "hour"))


def overbooked_classes(spark: SparkSession, root: str) -> DataFrame:
    """Classes whose live bookings (booked, attended, no-show) exceed their capacity."""
    db = Tables(spark, root)
    live = (distinct_by(db.class_bookings, "booking_id", "class_id", "status")
            .where(F.lower("status").isin("booked", "attended", "no_show"))
            .groupBy("class_id").agg(F.count(F.lit(1)).alias("live_bookings")))
    classes = distinct_by(db.gym_classes, "class_id", "class_name", "capacity")
    return (classes.join(live, "class_id")
            .where(F.col("live_bookings") > F.col("capacity"))
            .select("class_id", "class_name", "capacity", "live_bookings",
                    (F.col("live_bookings") - F.col("capacity")).alias("excess"))
            .orderBy(F.col("excess").desc(), "class_id"))


def negative_stock_products(spark: SparkSession, root: str) -> DataFrame:
    """Merchandise whose stock after all order lines is below zero."""
    db = Tables(spark, root)
    return (apply_stock(db.products, db.order_items)
            .where(is_merch() & (F.col("stock_qty") < 0))
            .select("product_id", "sku", F.col("opening_stock").cast("int").alias("opening_stock"),
                    F.col("sold").cast("bigint").alias("sold"), "stock_qty")
            .orderBy("stock_qty", "product_id"))


def trainer_workload(spark: SparkSession, root: str) -> DataFrame:
    """Classes taught and hours scheduled per trainer and month of the class start."""
    db = Tables(spark, root)
    trainers = distinct_by(db.trainers, "trainer_id").select("trainer_id")
    classes = (distinct_by(db.gym_classes, "class_id", "trainer_id", "start_time", "end_time")
               .where(F.col("end_time") > F.col("start_time"))
               .join(trainers, "trainer_id", "left_semi"))
    seconds = F.expr("timestampdiff(SECOND, start_time, end_time)")
    return (classes.groupBy("trainer_id", month_key("start_time").alias("ym"))
            .agg(F.count(F.lit(1)).alias("classes"), F.sum(seconds).alias("_seconds"))
            .select("trainer_id", "ym", "classes",
                    F.round(F.col("_seconds").cast("decimal(20,0)") / F.lit(3600).cast("decimal(20,0)"), 2)
                    .cast("decimal(12,2)").alias("hours"))
            .orderBy("trainer_id", "ym"))


def inactive_members(spark: SparkSession, root: str, as_of: dt.datetime = dt.datetime(2026, 1, 1),
                     days: int = 90) -> DataFrame:
    """Active members with no check-in during the ``days`` days before ``as_of``."""
    db = Tables(spark, root)
    cutoff = as_of - dt.timedelta(days=days)
    last = (db.check_ins.where(F.col("check_in_time").isNotNull())
            .groupBy("member_id").agg(F.max("check_in_time").alias("last_check_in")))
    active = (distinct_by(db.members, "member_id", "email", "status")
              .where(F.lower("status") == "active"))
    return (active.join(last, "member_id", "left")
            .where(F.col("last_check_in").isNull()
                   | (F.col("last_check_in") < ntz(cutoff)))
            .select("member_id", "email", "last_check_in")
            .orderBy("member_id"))


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Per start-month cohort and month offset k, how many cohort members checked in."""
    db = Tables(spark, root)
    members = (distinct_by(db.members, "member_id", "start_date")
               .where(F.col("start_date").isNotNull())
               .select("member_id", F.trunc("start_date", "month").alias("cohort_month")))
    sizes = members.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (db.check_ins.where(F.col("check_in_time").isNotNull())
              .select("member_id", F.trunc(F.to_date("check_in_time"), "month").alias("month"))
              .distinct())
    offset = F.months_between("month", "cohort_month").cast("int")
    return (active.join(members, "member_id")
            .withColumn("k", offset)
            .where(F.col("k") >= 0)
            .groupBy("cohort_month", "k").agg(F.count(F.lit(1)).alias("active"))
            .join(sizes, "cohort_month")
            .select(F.date_format("cohort_month", "yyyy-MM").alias("cohort"), "k", "cohort_size", "active")
            .orderBy("cohort", "k"))


def orders_without_lines(spark: SparkSession, root: str) -> DataFrame:
    """Orders that no line names; their stored amounts stand unrecomputed."""
    db = Tables(spark, root)
    with_lines = db.order_items.select("order_id").distinct()
    return (distinct_by(db.shop_orders, "order_id")
            .join(with_lines, "order_id", "left_anti")
            .select("order_id", "member_id", "order_date", "status", "subtotal", "tax_amount")
            .orderBy("order_id"))


def price_drift(spark: SparkSession, root: str) -> DataFrame:
    """Order lines charged a price other than their product's catalogue price."""
    db = Tables(spark, root)
    lines = (distinct_by(db.order_items, "order_item_id", "product_id", "unit_price")
             .where(F.col("unit_price").isNotNull())
             .withColumnRenamed("unit_price", "line_price"))
    catalogue = (distinct_by(db.products, "product_id", "unit_price")
                 .withColumnRenamed("unit_price", "catalogue_price"))
    return (lines.join(catalogue, "product_id")
            .where(F.col("line_price") != F.col("catalogue_price"))
            .select("order_item_id", "product_id", "line_price", "catalogue_price",
                    (F.col("line_price") - F.col("catalogue_price")).cast("decimal(11,2)").alias("difference"))
            .orderBy("order_item_id"))


def rebooked_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Member and class pairs booked under two or more booking ids."""
    db = Tables(spark, root)
    return (distinct_by(db.class_bookings, "booking_id", "class_id", "member_id", "status")
            .groupBy("class_id", "member_id")
            .agg(F.count(F.lit(1)).alias("bookings"), F.min("booking_id").alias("first_booking_id"),
                 F.sort_array(F.collect_set(F.lower("status"))).alias("statuses"))
            .where(F.col("bookings") >= 2)
            .orderBy("class_id", "member_id"))


# ---------------------------------------------------------------- approximate dashboards

def approx_monthly_active_members(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct visiting members per month (relative error ``rsd``).

    Sketches merge across partitions, so no member list is ever shuffled.
    """
    db = Tables(spark, root)
    return (db.check_ins.where(F.col("check_in_time").isNotNull())
            .groupBy(month_key("check_in_time").alias("ym"))
            .agg(F.approx_count_distinct("member_id", rsd).cast("bigint").alias("members"))
            .orderBy("ym"))


def approx_order_total_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of order totals per month.

    ``percentile_approx`` keeps a mergeable quantile summary per partition;
    the rank error is at most 1/accuracy of the month's orders.
    """
    db = Tables(spark, root)
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy)
    return (order_totals(db).groupBy(month_key("order_date").alias("ym"))
            .agg(q.alias("_q"))
            .select("ym", *[F.col("_q")[i].cast("decimal(12,2)").alias(name)
                            for i, name in enumerate(["p50", "p90", "p99"])])
            .orderBy("ym"))


def approx_hot_members(spark: SparkSession, root: str, share: float = 0.0075) -> DataFrame:
    """Members holding more than ``share`` of all distinct check-ins, such as guest accounts.

    One aggregation pass with map-side combining counts check-ins per member;
    the total comes from the same aggregated counts through a scalar
    subquery, so nothing is collected. The counts reported are exact, which
    is within any error allowance; ``share`` sits between the shares that
    must be reported (1%) and must not be (0.5%).
    """
    db = Tables(spark, root)
    per_member = (distinct_by(db.check_ins, "check_in_id", "member_id")
                  .groupBy("member_id").agg(F.count(F.lit(1)).alias("check_ins")))
    total = per_member.select(F.sum("check_ins")).scalar()
    return (per_member.where(F.col("check_ins") > total * F.lit(share))
            .orderBy(F.col("check_ins").desc(), "member_id"))


def member_churn(spark: SparkSession, root: str) -> DataFrame:
    """Members whose check-ins in a month fell to half or less of their previous three months.

    Visits are distinct check-ins with a time, per member and calendar month.
    A member's baseline for month M is the mean of its visits in M-1, M-2 and
    M-3 (a month without visits counts as 0). One row per member and month M
    that has a positive baseline, lies within the months the data covers, and
    where 2 x visits(M) <= baseline: member_id, ym, visits, baseline (2
    places), drop_pct = 100 x (baseline - visits) / baseline (1 place). Each
    month's visits feed the three following baselines through a three-way
    explode, so no member is ever paired with all months.
    """
    db = Tables(spark, root)
    index = F.year("check_in_time") * 12 + F.month("check_in_time") - 1
    monthly = (_timed_check_ins(db, "member_id")
               .groupBy("member_id", index.alias("m")).agg(F.count(F.lit(1)).alias("visits")))
    months = monthly.select("m").distinct()
    baseline = (monthly.select("member_id", F.explode(F.array(*[F.col("m") + i for i in (1, 2, 3)])).alias("m"),
                               "visits")
                .groupBy("member_id", "m").agg(F.sum("visits").alias("_prior")))
    three = F.lit(3).cast("decimal(20,0)")
    joined = (baseline.join(months, "m", "left_semi")
              .join(monthly, ["member_id", "m"], "left")
              .withColumn("visits", F.coalesce("visits", F.lit(0)).cast("bigint"))
              .where(F.col("visits") * 6 <= F.col("_prior")))
    ym = F.format_string("%04d-%02d", (F.col("m") / 12).cast("int"), (F.col("m") % 12 + 1).cast("int"))
    drop = (F.col("_prior") - F.col("visits") * 3).cast("decimal(20,0)") * F.lit(100) / F.col("_prior").cast(
        "decimal(20,0)")
    return (joined.select("member_id", ym.alias("ym"), "visits",
                          F.round(F.col("_prior").cast("decimal(20,0)") / three, 2).cast("decimal(10,2)")
                          .alias("baseline"),
                          F.round(drop, 1).cast("decimal(5,1)").alias("drop_pct"))
            .orderBy("member_id", "ym"))


def schedule_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Trainers and members who are due in two classes at the same time, one row per person and pair of classes.

    Classes meet on a person's days: the later class of a pair looks, on the
    day it begins, for those that still run. No pair is found twice, and a person with
    many classes is spread over their days.
    """
    db = Tables(spark, root)
    classes = distinct_by(db.gym_classes, "class_id", "trainer_id", "start_time", "end_time").where("end_time > start_time")
    live = F.lower("status").isin("booked", "attended", "no_show")
    booked = db.class_bookings.where(live).select("class_id", "member_id").distinct().join(classes, "class_id")
    due = classes.select(F.lit("trainer").alias("role"), F.col("trainer_id").alias("person_id"), "class_id", "start_time", "end_time")
    due = due.unionByName(booked.select(F.lit("member").alias("role"), F.col("member_id").alias("person_id"),
                                        "class_id", "start_time", "end_time"))
    later = due.withColumn("day", F.to_date("start_time"))
    running = due.select("role", "person_id", F.col("class_id").alias("_class"), F.col("start_time").alias("_start"),
                         F.col("end_time").alias("_end"),
                         F.explode(F.sequence(F.to_date("start_time"), F.to_date("end_time"))).alias("day"))
    before = (F.col("_start") < F.col("start_time")) | ((F.col("_start") == F.col("start_time")) & (F.col("_class") < F.col("class_id")))
    return (later.join(running, ["role", "person_id", "day"]).where(before & (F.col("start_time") < F.col("_end")))
            .select("role", "person_id", F.least("class_id", "_class").alias("class_id"),
                    F.greatest("class_id", "_class").alias("other_class_id"),
                    F.col("start_time").alias("overlap_start"), F.least("end_time", "_end").alias("overlap_end")))


def sold_out_dates(spark: SparkSession, root: str) -> DataFrame:
    """When each merchandise product ran out of stock, with which order line, and what is left after all lines.

    Stock is followed by day first. Only the lines of the day on which a
    product can have run out are then put in order, so no task sorts all
    lines of a best-seller.
    """
    db = Tables(spark, root)
    goods = distinct_by(db.products, "product_id", "sku", "category", "stock_qty").where(is_merch()).drop("category")
    sold = distinct_by(db.order_items, "order_item_id", "order_id", "product_id", "qty").join(
        goods.select("product_id"), "product_id", "left_semi")
    lines = sold.join(distinct_by(db.shop_orders, "order_id", "order_date"), "order_id").withColumn("day", F.to_date("order_date"))
    # Raw quantities may be negative, so stock can dip within a day and recover.
    days = lines.groupBy("product_id", "day").agg(F.sum("qty").alias("sold"), F.sum(F.greatest("qty", F.lit(0))).alias("most"))
    so_far = Window.partitionBy("product_id").orderBy("day")
    days = (days.join(goods.select("product_id", "stock_qty"), "product_id")
            .withColumn("left_after", F.col("stock_qty") - F.sum("sold").over(so_far))
            .withColumn("opening", F.col("left_after") + F.col("sold"))
            .withColumn("out_on", F.min(F.when(F.col("left_after") <= 0, F.col("day"))).over(Window.partitionBy("product_id"))))
    totals = days.groupBy("product_id").agg(F.sum("sold").alias("sold"))
    suspects = days.where((F.col("stock_qty") > 0) & (F.col("opening") <= F.col("most"))
                          & (F.col("out_on").isNull() | (F.col("day") <= F.col("out_on")))).select("product_id", "day", "opening")
    in_day = Window.partitionBy("product_id", "day").orderBy("order_date", "order_item_id").rowsBetween(Window.unboundedPreceding, 0)
    emptied = (lines.join(suspects, ["product_id", "day"]).withColumn("left", F.col("opening") - F.sum("qty").over(in_day))
               .where("left <= 0").groupBy("product_id").agg(F.min(F.struct("order_date", "order_item_id")).alias("first")))
    return (goods.join(totals, "product_id", "left").join(emptied, "product_id", "left")
            .where((F.col("stock_qty") <= 0) | F.col("first").isNotNull())
            .select("product_id", "sku", F.col("first.order_date").alias("sold_out_at"), F.col("first.order_item_id").alias("order_item_id"),
                    (F.col("stock_qty") - F.coalesce("sold", F.lit(0))).cast("bigint").alias("stock_left")))
