"""Deletes and key changes across related tables.

Each job takes a request (by default the business rule in its docstring),
checks restricting rows first, follows cascade and set-null rules, writes the
changed tables under ``out`` and returns a per-request report. Copies of rows
in untouched tables stay as they are; counts are of distinct ids.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.functions import ntz
from turnstile.functions.text import fold
from turnstile.operators import referential as ref
from turnstile.operators.maintenance import distinct_by
from turnstile.operators.quality import UNIQUE_KEYS, sent_if_few, unique_violations
from turnstile.schema import RAW_TABLES
from turnstile.session import checkpoint_root, run_concurrently, scratch_dir
from turnstile.sources.tables import Tables, read_store, write_table

# Offset added to the id of a renumbered member: far above any id in use.
RENUMBER_OFFSET = 1000000000000000


def _keys(df: DataFrame, col: str) -> DataFrame:
    return df.select(F.col(col).alias("_key")).distinct()


def _write_all(spark: SparkSession, tables: dict[str, DataFrame], out: str) -> dict[str, DataFrame]:
    for name, df in tables.items():
        write_table(df, out, name)
    return {name: read_store(spark, out, name) for name in tables}


def _count_children(child: DataFrame, fk: str, key: str, alias: str, keys: DataFrame) -> DataFrame:
    """(_key, alias): distinct child ids naming each key.

    Children are counted before they meet the keys, so a key with many of them
    is one row by then.
    """
    return (child.select(F.col(fk).alias("_key"), F.col(key).alias("_child")).distinct()
            .groupBy("_key").agg(F.count(F.lit(1)).alias(alias))
            .join(keys, "_key", "left_semi"))


def _outcome(requested: DataFrame, blocked: DataFrame) -> DataFrame:
    flagged = blocked.withColumn("_blocked", F.lit(True))
    return (requested.join(flagged, "_key", "left")
            .withColumn("outcome", F.when(F.col("_blocked"), F.lit("blocked")).otherwise(F.lit("deleted")))
            .drop("_blocked"))


def delete_members(spark: SparkSession, root: str, out: str | None = None,
                   requested: DataFrame | None = None) -> DataFrame:
    """Delete cancelled members: blocked when they have orders, else with their bookings,
    check-ins and reviews. Visit counts and stock are not restored."""
    db = Tables(spark, root)
    checkpoint_root(spark)
    out = out or scratch_dir(spark, "delete-members")
    names = ["members", "shop_orders", "class_bookings", "check_ins", "reviews"]
    tables = {n: db[n] for n in names}
    req = requested if requested is not None else _keys(
        db.members.where(F.lower("status") == "cancelled"), "member_id")
    blocked = ref.blocked_keys(tables, "members", req).checkpoint(eager=True)
    deletable = sent_if_few(req.join(blocked, "_key", "left_anti"), "deleted-members")
    requests = {"members": deletable}
    new = ref.apply_deletes(tables, ref.cascade_closure(tables, requests), requests)
    _write_all(spark, {n: new[n] for n in ["members", "class_bookings", "check_ins", "reviews"]}, out)
    counts = [_count_children(db.class_bookings, "member_id", "booking_id", "bookings_removed", deletable),
              _count_children(db.check_ins, "member_id", "check_in_id", "check_ins_removed", deletable),
              _count_children(db.reviews, "member_id", "review_id", "reviews_removed", deletable)]
    report = _outcome(req, blocked)
    for c in counts:
        report = report.join(c, "_key", "left")
    return report.select(
        F.col("_key").alias("member_id"), "outcome",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ["bookings_removed", "check_ins_removed", "reviews_removed"]]).orderBy("member_id")


def delete_classes(spark: SparkSession, root: str, out: str | None = None,
                   before: dt.datetime = dt.datetime(2024, 2, 1),
                   requested: DataFrame | None = None) -> DataFrame:
    """Delete classes held before ``before``: their bookings go, their reviews lose the class."""
    db = Tables(spark, root)
    checkpoint_root(spark)
    out = out or scratch_dir(spark, "delete-classes")
    tables = {n: db[n] for n in ["gym_classes", "class_bookings", "reviews"]}
    req = requested if requested is not None else _keys(
        db.gym_classes.where(F.col("start_time") < ntz(before)), "class_id")
    blocked = ref.blocked_keys(tables, "gym_classes", req)
    deletable = req.join(blocked, "_key", "left_anti").checkpoint(eager=True)
    requests = {"gym_classes": deletable}
    new = ref.apply_deletes(tables, ref.cascade_closure(tables, requests), requests)
    _write_all(spark, new, out)
    report = (deletable
              .join(_count_children(db.class_bookings, "class_id", "booking_id", "bookings_removed", deletable),
                    "_key", "left")
              .join(_count_children(db.reviews, "class_id", "review_id", "reviews_detached", deletable),
                    "_key", "left"))
    return report.select(F.col("_key").alias("class_id"),
                         *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                           for c in ["bookings_removed", "reviews_detached"]]).orderBy("class_id")


def delete_trainers(spark: SparkSession, root: str, out: str | None = None,
                    requested: DataFrame | None = None) -> DataFrame:
    """Delete trainers with no hire date unless they still teach a class; detach their reviews."""
    db = Tables(spark, root)
    checkpoint_root(spark)
    out = out or scratch_dir(spark, "delete-trainers")
    tables = {n: db[n] for n in ["trainers", "gym_classes", "reviews"]}
    req = requested if requested is not None else _keys(
        db.trainers.where(F.col("hire_date").isNull()), "trainer_id")
    blocked = ref.blocked_keys(tables, "trainers", req).checkpoint(eager=True)
    deletable = req.join(blocked, "_key", "left_anti")
    requests = {"trainers": deletable}
    new = ref.apply_deletes(tables, ref.cascade_closure(tables, requests), requests)
    _write_all(spark, {n: new[n] for n in ["trainers", "reviews"]}, out)
    report = _outcome(req, blocked).join(
        _count_children(db.reviews, "trainer_id", "review_id", "reviews_detached", deletable), "_key", "left")
    return report.select(F.col("_key").alias("trainer_id"), "outcome",
                         F.coalesce("reviews_detached", F.lit(0)).cast("bigint").alias("reviews_detached")
                         ).orderBy("trainer_id")


def delete_orders(spark: SparkSession, root: str, out: str | None = None,
                  requested: DataFrame | None = None) -> DataFrame:
    """Delete cancelled orders with their lines; stock and audit records are not restored."""
    db = Tables(spark, root)
    checkpoint_root(spark)
    out = out or scratch_dir(spark, "delete-orders")
    tables = {n: db[n] for n in ["shop_orders", "order_items"]}
    req = requested if requested is not None else _keys(
        db.shop_orders.where(F.lower("status") == "cancelled"), "order_id")
    blocked = ref.blocked_keys(tables, "shop_orders", req)
    deletable = req.join(blocked, "_key", "left_anti").checkpoint(eager=True)
    requests = {"shop_orders": deletable}
    new = ref.apply_deletes(tables, ref.cascade_closure(tables, requests), requests)
    _write_all(spark, new, out)
    report = deletable.join(
        _count_children(db.order_items, "order_id", "order_item_id", "lines_removed", deletable), "_key", "left")
    return report.select(F.col("_key").alias("order_id"),
                         F.coalesce("lines_removed", F.lit(0)).cast("bigint").alias("lines_removed")
                         ).orderBy("order_id")


def delete_products(spark: SparkSession, root: str, out: str | None = None,
                    requested: DataFrame | None = None) -> DataFrame:
    """Delete inactive products unless an order line sold them."""
    db = Tables(spark, root)
    checkpoint_root(spark)
    out = out or scratch_dir(spark, "delete-products")
    tables = {n: db[n] for n in ["products", "order_items"]}
    req = requested if requested is not None else _keys(
        db.products.where(~F.col("is_active")), "product_id")
    blocked = ref.blocked_keys(tables, "products", req).checkpoint(eager=True)
    deletable = req.join(blocked, "_key", "left_anti")
    requests = {"products": deletable}
    new = ref.apply_deletes(tables, ref.cascade_closure(tables, requests), requests)
    _write_all(spark, {"products": new["products"]}, out)
    report = _outcome(req, blocked).join(
        _count_children(db.order_items, "product_id", "order_item_id", "lines", req), "_key", "left")
    return report.select(F.col("_key").alias("product_id"), "outcome",
                         F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines")).orderBy("product_id")


def delete_plans(spark: SparkSession, root: str, out: str | None = None,
                 requested: DataFrame | None = None) -> DataFrame:
    """Delete inactive plans; members on them keep their rows with no plan."""
    db = Tables(spark, root)
    checkpoint_root(spark)
    out = out or scratch_dir(spark, "delete-plans")
    tables = {n: db[n] for n in ["plans", "members"]}
    req = requested if requested is not None else _keys(db.plans.where(~F.col("is_active")), "plan_id")
    blocked = ref.blocked_keys(tables, "plans", req)
    deletable = req.join(blocked, "_key", "left_anti").checkpoint(eager=True)
    requests = {"plans": deletable}
    new = ref.apply_deletes(tables, ref.cascade_closure(tables, requests), requests)
    _write_all(spark, new, out)
    report = deletable.join(
        _count_children(db.members, "plan_id", "member_id", "members_detached", deletable), "_key", "left")
    return report.select(F.col("_key").alias("plan_id"),
                         F.coalesce("members_detached", F.lit(0)).cast("bigint").alias("members_detached")
                         ).orderBy("plan_id")


def renumber_members(spark: SparkSession, root: str, out: str | None = None,
                     key_map: DataFrame | None = None) -> DataFrame:
    """Give members on hold new ids (old id plus a large offset) and carry the change.

    Fails before writing anything when a new id collides with an existing
    member id. Returns the distinct ids changed per table.
    """
    db = Tables(spark, root)
    checkpoint_root(spark)
    out = out or scratch_dir(spark, "renumber-members")
    names = ["members", "class_bookings", "check_ins", "shop_orders", "reviews"]
    tables = {n: db[n] for n in names}
    if key_map is None:
        key_map = (db.members.where(F.lower("status") == "on_hold")
                   .select(F.col("member_id").alias("old_key")).distinct()
                   .withColumn("new_key", F.col("old_key") + F.lit(RENUMBER_OFFSET)))
    key_map = sent_if_few(key_map, "new-member-ids")
    clash = key_map.join(db.members.select(F.col("member_id").alias("new_key")), "new_key", "left_semi")
    if clash.limit(1).count():
        raise ValueError("renumber_members: a new member id collides with an existing one")
    new = ref.update_keys(tables, "members", key_map)
    _write_all(spark, new, out)
    old_ids = key_map.select(F.col("old_key").alias("member_id"))
    parts = []
    for name in names:
        key = RAW_TABLES[name].key
        parts.append(db[name].join(old_ids, "member_id", "left_semi")
                     .select(F.lit(name).alias("table_name"), F.col(key).alias("_id")).distinct()
                     .groupBy("table_name").agg(F.count(F.lit(1)).alias("rows_changed")))
    names_df = spark.createDataFrame([(n, 0) for n in names], "table_name string, rows_changed bigint")
    union = names_df
    for p in parts:
        union = union.unionByName(p)
    return union.groupBy("table_name").agg(F.sum("rows_changed").cast("bigint").alias("rows_changed")
                                           ).orderBy("table_name")


def default_delete_requests(db: Tables) -> dict[str, DataFrame]:
    """The routine clean-up: cancelled members and orders, classes before February 2024,
    trainers without a hire date, inactive products and plans."""
    return {
        "plans": _keys(db.plans.where(~F.col("is_active")), "plan_id"),
        "products": _keys(db.products.where(~F.col("is_active")), "product_id"),
        "trainers": _keys(db.trainers.where(F.col("hire_date").isNull()), "trainer_id"),
        "members": _keys(db.members.where(F.lower("status") == "cancelled"), "member_id"),
        "gym_classes": _keys(db.gym_classes.where(
            F.col("start_time") < ntz(dt.datetime(2024, 2, 1))), "class_id"),
        "shop_orders": _keys(db.shop_orders.where(F.lower("status") == "cancelled"), "order_id"),
    }


def cascade_deletes_to_fixpoint(spark: SparkSession, root: str, out: str | None = None,
                                requests: dict[str, DataFrame] | None = None) -> DataFrame:
    """Apply a mix of delete requests across all tables until nothing more changes.

    A restricted key is blocked only by rows that stay: an inactive product
    whose only sales are in cancelled orders being deleted is deleted too.
    Returns per table: requested, blocked and deleted keys and rows_after.
    """
    db = Tables(spark, root)
    checkpoint_root(spark)
    out = out or scratch_dir(spark, "cascade-deletes")
    tables = {n: db[n] for n in RAW_TABLES}
    requests = requests or default_delete_requests(db)
    new, deleted, blocked = ref.delete_to_fixpoint(tables, requests)
    written = _write_all(spark, new, out)
    parts = []
    zero = F.lit(0).cast("bigint")
    for name in RAW_TABLES:
        pieces = [written[name].select(F.col(RAW_TABLES[name].key).alias("_id")).distinct()
                  .select(zero.alias("requested"), zero.alias("blocked"), zero.alias("deleted"),
                          F.lit(1).cast("bigint").alias("rows_after"))]
        if name in requests:
            pieces.append(requests[name].select(F.lit(1).cast("bigint").alias("requested"), zero.alias("blocked"),
                                                zero.alias("deleted"), zero.alias("rows_after")))
        if name in blocked:
            pieces.append(blocked[name].select(zero.alias("requested"), F.lit(1).cast("bigint").alias("blocked"),
                                               zero.alias("deleted"), zero.alias("rows_after")))
        if name in deleted:
            pieces.append(deleted[name].select(zero.alias("requested"), zero.alias("blocked"),
                                               F.lit(1).cast("bigint").alias("deleted"), zero.alias("rows_after")))
        frame = pieces[0]
        for p in pieces[1:]:
            frame = frame.unionByName(p)
        parts.append(frame.agg(F.lit(name).alias("table_name"),
                               *[F.coalesce(F.sum(c), zero).cast("bigint").alias(c)
                                 for c in ["requested", "blocked", "deleted", "rows_after"]]))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report.orderBy("table_name")


def merge_duplicate_members(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge member accounts whose e-mails are equal without regard to case or accents into the oldest one.

    Bookings, check-ins, orders and reviews of the other accounts pass to the
    one that is kept, and so do their visits. Of its bookings of one class,
    and of its reviews of one class or trainer, the first stays. Writes the five tables and
    returns one row per kept account. Merging the result again finds nothing.
    """
    db = Tables(spark, root)
    out = out or scratch_dir(spark, "merge-members")
    people = distinct_by(db.members, "member_id", "email", "visit_count").withColumn("_email", fold("email"))
    groups = people.groupBy("_email").agg(F.min("member_id").alias("_keeper"), (F.count("*") - 1).alias("merged"),
                                          F.sum("visit_count").alias("_visits")).where("merged > 0 AND _email IS NOT NULL")
    write_table(people.join(groups, "_email").select("member_id", "_keeper", "merged", "_visits"), out, "_merged")
    merged = read_store(spark, out, "_merged")

    members = db.members.join(merged, "member_id", "left").where("_keeper IS NULL OR member_id = _keeper").withColumn(
        "visit_count", F.coalesce("_visits", "visit_count").cast("bigint"))
    write_table(members.select(*db.members.columns), out, "members")

    def moved(name: str) -> None:
        rows = db[name].join(merged.select("member_id", "_keeper"), "member_id", "left")
        rows = rows.withColumn("member_id", F.coalesce("_keeper", "member_id"))
        table = RAW_TABLES[name]
        if name in UNIQUE_KEYS:
            second = unique_violations(table, rows.where("_keeper IS NOT NULL").select(*table.column_names).distinct())
            rows = rows.join(second.select(table.key).distinct(), table.key, "left_anti")
        write_table(rows.select(*table.column_names), out, name)

    children = {"class_bookings": "bookings", "check_ins": "check_ins", "shop_orders": "orders", "reviews": "reviews"}
    run_concurrently({name: (lambda n=name: moved(n)) for name in children})
    kept = merged.where("member_id = _keeper").select("member_id", "merged", F.col("_visits").alias("visit_count"))
    for name, alias in children.items():
        counts = _count_children(read_store(spark, out, name), "member_id", RAW_TABLES[name].key, alias, _keys(kept, "member_id"))
        kept = kept.join(counts.withColumnRenamed("_key", "member_id"), "member_id", "left").withColumn(
            alias, F.coalesce(alias, F.lit(0)))
    return kept
