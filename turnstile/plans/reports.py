"""Revenue, product-mix, rating and attendance reports.

All revenue is exact decimal arithmetic. Order totals are always recomputed
from the order lines (sum of quantity times the line's own price, 23% tax
rounded half up once per order); orders without priced lines keep their
stored amounts. Every order status counts. Aggregation happens before joins
to dimension tables, so hot keys are collapsed by partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.functions import money
from turnstile.functions.text import full_name
from turnstile.operators.maintenance import distinct_by
from turnstile.plans.common import category_label, members_once, month_key, order_totals, priced_lines
from turnstile.sources.tables import Tables


def member_revenue(db: Tables) -> DataFrame:
    """(member_id, orders, revenue, first_order, last_order) over orders of each member id."""
    return (order_totals(db).groupBy("member_id")
            .agg(F.count(F.lit(1)).alias("orders"),
                 money.revenue_sum("total_amount").alias("revenue"),
                 F.min("order_date").alias("first_order"),
                 F.max("order_date").alias("last_order")))


def top_customers(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The k members who brought the most revenue, tax included; ties go to the lower id."""
    db = Tables(spark, root)
    per_member = member_revenue(db).select("member_id", "revenue")
    members = members_once(db, "first_name", "last_name")
    return (per_member.join(members, "member_id")
            .select("member_id", full_name("first_name", "last_name").alias("member"),
                    F.col("revenue").alias("total_revenue"))
            .orderBy(F.col("total_revenue").desc(), F.col("member_id").asc())
            .limit(k))


def monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue with tax per calendar month of order date, in month order."""
    db = Tables(spark, root)
    return (order_totals(db).groupBy(month_key("order_date").alias("ym"))
            .agg(money.revenue_sum("total_amount").alias("revenue"))
            .orderBy("ym"))


def _line_revenue_by_product(db: Tables) -> DataFrame:
    return (priced_lines(db, "product_id", "qty", "unit_price")
            .groupBy("product_id")
            .agg(F.sum(money.line_amount()).alias("revenue"), F.sum("qty").alias("units")))


def product_mix(spark: SparkSession, root: str) -> DataFrame:
    """Line revenue per product category, tax excluded, highest first."""
    db = Tables(spark, root)
    products = distinct_by(db.products, "product_id", "category")
    return (_line_revenue_by_product(db).join(products, "product_id")
            .groupBy(category_label().alias("category"))
            .agg(money.revenue_sum("revenue").alias("revenue"))
            .orderBy(F.col("revenue").desc(), F.col("category")))


def monthly_category_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Line revenue and units per month of order date and product category, tax excluded."""
    db = Tables(spark, root)
    lines = priced_lines(db, "order_id", "product_id", "qty", "unit_price")
    orders = distinct_by(db.shop_orders, "order_id", "order_date").select(
        "order_id", month_key("order_date").alias("ym"))
    per_product = (lines.join(orders, "order_id")
                   .groupBy("ym", "product_id")
                   .agg(F.sum(money.line_amount()).alias("revenue"), F.sum("qty").alias("units")))
    products = distinct_by(db.products, "product_id", "category")
    return (per_product.join(products, "product_id")
            .groupBy("ym", category_label().alias("category"))
            .agg(money.revenue_sum("revenue").alias("revenue"),
                 F.sum("units").cast("bigint").alias("units"))
            .orderBy("ym", "category"))


def _rating_report(reviews: DataFrame, target: str, id_col: str) -> DataFrame:
    picked = (distinct_by(reviews, "review_id", "target_type", id_col, "rating")
              .where((F.lower("target_type") == target) & F.col(id_col).isNotNull()))
    return (picked.groupBy(id_col)
            .agg(F.sum("rating").alias("_sum"), F.count(F.lit(1)).alias("n"))
            .select(id_col, money.exact_mean(F.col("_sum"), F.col("n"), 2, "decimal(8,2)").alias("avg_rating"),
                    "n"))


def trainer_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Average star rating (2 places, half up) and review count of each reviewed trainer."""
    db = Tables(spark, root)
    trainers = distinct_by(db.trainers, "trainer_id", "first_name", "last_name")
    return (_rating_report(db.reviews, "trainer", "trainer_id").join(trainers, "trainer_id")
            .select("trainer_id", full_name("first_name", "last_name").alias("trainer"), "avg_rating", "n")
            .orderBy(F.col("avg_rating").desc(), F.col("n").desc(), F.col("trainer_id")))


def class_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Average star rating and review count of each reviewed class, with its trainer."""
    db = Tables(spark, root)
    classes = distinct_by(db.gym_classes, "class_id", "class_name", "trainer_id")
    return (_rating_report(db.reviews, "class", "class_id").join(classes, "class_id")
            .select("class_id", "class_name", "trainer_id", "avg_rating", "n")
            .orderBy(F.col("avg_rating").desc(), F.col("n").desc(), F.col("class_id")))


def class_attendance(spark: SparkSession, root: str) -> DataFrame:
    """Per class: bookings still open, attendances, and attendance rate in percent.

    The rate is 100 x attended / (booked + attended + no-show), one place, half
    up. A class without bookings has NULL counts; one with only cancellations
    has 0, 0 and a NULL rate.
    """
    db = Tables(spark, root)
    status = F.lower("status")
    per_class = (distinct_by(db.class_bookings, "booking_id", "class_id", "status")
                 .groupBy("class_id")
                 .agg(F.sum((status == "booked").cast("bigint")).alias("booked"),
                      F.sum((status == "attended").cast("bigint")).alias("attended"),
                      F.sum(status.isin("booked", "attended", "no_show").cast("bigint")).alias("_den")))
    classes = distinct_by(db.gym_classes, "class_id", "class_name")
    return (classes.join(per_class, "class_id", "left")
            .select("class_id", "class_name", "booked", "attended",
                    money.rounded_ratio(F.col("attended"), F.col("_den"), 100, 1, "decimal(8,1)")
                    .alias("attend_rate_pct"))
            .orderBy(F.col("attend_rate_pct").desc_nulls_last(), F.col("class_id")))


def member_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    """Every member's order count, spend with tax and first and last order dates."""
    db = Tables(spark, root)
    members = members_once(db).select("member_id")
    return (members.join(member_revenue(db), "member_id", "left")
            .select("member_id",
                    F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
                    F.coalesce("revenue", F.lit(0).cast(money.REVENUE)).cast(money.REVENUE).alias("revenue"),
                    "first_order", "last_order"))


def revenue_by_plan(spark: SparkSession, root: str) -> DataFrame:
    """Members and revenue with tax per plan; members without a known plan form one group."""
    db = Tables(spark, root)
    plans = distinct_by(db.plans, "plan_id", "plan_name")
    members = (members_once(db, "plan_id")
               .join(plans.select(F.col("plan_id").alias("_known")),
                     F.col("plan_id") == F.col("_known"), "left")
               .select("member_id", F.col("_known").alias("plan_id")))
    revenue = member_revenue(db).select("member_id", "revenue")
    per_plan = (members.join(revenue, "member_id", "left")
                .groupBy("plan_id")
                .agg(F.count(F.lit(1)).alias("members"),
                     F.coalesce(money.revenue_sum("revenue"), F.lit(0).cast(money.REVENUE)).alias("revenue")))
    return (per_plan.join(plans, "plan_id", "left")
            .select("plan_id", "plan_name", "members", F.col("revenue").cast(money.REVENUE).alias("revenue"))
            .orderBy(F.col("plan_id").asc_nulls_last()))


def payment_mix(spark: SparkSession, root: str) -> DataFrame:
    """Order count and revenue with tax by status and payment method (trimmed, lower case)."""
    db = Tables(spark, root)
    return (order_totals(db)
            .groupBy(F.lower(F.trim("status")).alias("status"),
                     F.lower(F.trim("payment_method")).alias("payment_method"))
            .agg(F.count(F.lit(1)).alias("orders"), money.revenue_sum("total_amount").alias("revenue"))
            .orderBy("status", "payment_method"))


def product_margin(spark: SparkSession, root: str) -> DataFrame:
    """Units, revenue, cost and margin per product and month of order date, tax excluded.

    Revenue is the sum of line totals of priced lines whose order and product
    exist; cost is quantity times the product's unit cost. A product without
    a known unit cost has NULL cost and margin, so missing costs never pass
    for free goods.
    """
    db = Tables(spark, root)
    lines = priced_lines(db, "order_id", "product_id", "qty", "unit_price")
    orders = distinct_by(db.shop_orders, "order_id", "order_date").select(
        "order_id", month_key("order_date").alias("ym"))
    per_product = (lines.join(orders, "order_id")
                   .groupBy("ym", "product_id")
                   .agg(F.sum("qty").cast("bigint").alias("units"),
                        money.revenue_sum(money.line_amount()).alias("revenue")))
    products = distinct_by(db.products, "product_id", "sku", "category", "unit_cost")
    cost = (F.col("units").cast("decimal(20,0)") * F.col("unit_cost")).cast(money.REVENUE)
    return (per_product.join(products, "product_id")
            .select("ym", "product_id", "sku", category_label().alias("category"), "units", "revenue",
                    cost.alias("cost"), (F.col("revenue") - cost).cast(money.REVENUE).alias("margin"))
            .orderBy("ym", "product_id"))


def class_utilization(spark: SparkSession, root: str) -> DataFrame:
    """Seats offered against live bookings per trainer and month of class start.

    Live bookings are distinct bookings whose status is booked, attended or
    no_show (case ignored). fill_rate_pct = 100 x live / seats, one place,
    half up (NULL without seats); overbooked counts sessions whose live
    bookings exceed their capacity.
    """
    db = Tables(spark, root)
    live = (distinct_by(db.class_bookings, "booking_id", "class_id", "status")
            .where(F.lower("status").isin("booked", "attended", "no_show"))
            .groupBy("class_id").agg(F.count(F.lit(1)).alias("live")))
    classes = distinct_by(db.gym_classes, "class_id", "trainer_id", "capacity", "start_time")
    per_class = classes.join(live, "class_id", "left").withColumn("live", F.coalesce("live", F.lit(0)))
    return (per_class.groupBy("trainer_id", month_key("start_time").alias("ym"))
            .agg(F.count(F.lit(1)).alias("sessions"), F.sum("capacity").cast("bigint").alias("seats"),
                 F.sum("live").cast("bigint").alias("live_bookings"),
                 F.sum((F.col("live") > F.col("capacity")).cast("bigint")).alias("overbooked"))
            .select("trainer_id", "ym", "sessions", "seats", "live_bookings",
                    money.rounded_ratio(F.col("live_bookings"), F.col("seats"), 100, 1, "decimal(10,1)")
                    .alias("fill_rate_pct"), "overbooked")
            .orderBy("trainer_id", "ym"))
