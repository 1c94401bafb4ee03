"""Deletes leave no orphans; renumbering round-trips; the fixpoint unblocks what it should."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.tables import check_in, line, member, order, product, write_tables
from turnstile.plans import changes, ingest
from turnstile.schema import RAW_TABLES
from turnstile.sources.tables import read_store, read_table


def _orphans(spark, root):
    return ingest.check_foreign_keys(spark, root).collect()


def _store_over(spark, raw_root, out, written, tmp_path):
    """A root holding the written tables plus the untouched raw ones."""
    merged = str(tmp_path / "merged")
    for name in RAW_TABLES:
        src = read_store(spark, out, name) if name in written else read_table(spark, raw_root, name)
        src.write.parquet(f"{merged}/{name}")
    return merged


def test_delete_members_and_orders_leave_no_new_orphans(spark, odd, tmp_path):
    before = {(r.table_name, r.column_name, r.row_id) for r in _orphans(spark, odd)}
    out = str(tmp_path / "m")
    report = changes.delete_members(spark, odd, out=out)
    deleted = [r.member_id for r in report.where(F.col("outcome") == "deleted").collect()]
    blocked = [r.member_id for r in report.where(F.col("outcome") == "blocked").collect()]
    merged = _store_over(spark, odd, out, ["members", "class_bookings", "check_ins", "reviews"], tmp_path)
    after = {(r.table_name, r.column_name, r.row_id) for r in _orphans(spark, merged)}
    assert after <= before
    kept = {r.member_id for r in read_store(spark, out, "members").collect()}
    assert not set(deleted) & kept and set(blocked) <= kept
    for name in ["class_bookings", "check_ins", "reviews"]:
        assert read_store(spark, out, name).where(F.col("member_id").isin(deleted)).count() == 0


def test_delete_classes_detaches_reviews(spark, odd, tmp_path):
    out = str(tmp_path / "c")
    gone = [r.class_id for r in changes.delete_classes(spark, odd, out=out).collect()]
    assert gone
    assert read_store(spark, out, "class_bookings").where(F.col("class_id").isin(gone)).count() == 0
    assert read_store(spark, out, "reviews").where(F.col("class_id").isin(gone)).count() == 0
    assert read_store(spark, out, "reviews").count() == read_table(spark, odd, "reviews").count()


def test_renumber_then_inverse_restores_input(spark, odd, tmp_path):
    out = str(tmp_path / "r")
    changes.renumber_members(spark, odd, out=out).collect()
    inverse = (read_table(spark, odd, "members").where(F.lower("status") == "on_hold")
               .select((F.col("member_id") + F.lit(changes.RENUMBER_OFFSET)).alias("old_key"),
                       F.col("member_id").alias("new_key")).distinct())
    merged = _store_over(spark, odd, out, ["members", "class_bookings", "check_ins", "shop_orders", "reviews"],
                         tmp_path)
    back = str(tmp_path / "back")
    changes.renumber_members(spark, merged, out=back, key_map=inverse).collect()
    for name in ["members", "class_bookings", "check_ins", "shop_orders", "reviews"]:
        a = sorted(map(tuple, read_table(spark, odd, name).collect()), key=str)
        b = sorted(map(tuple, read_store(spark, back, name).select(*RAW_TABLES[name].column_names).collect()),
                   key=str)
        assert a == b, name


def test_fixpoint_unblocks_products_sold_only_in_deleted_orders(spark, tmp_path):
    root = str(tmp_path / "raw")
    write_tables(spark, root, {
        "members": [member(1, status="cancelled"), member(2)],
        "products": [product(1, active=False), product(2, active=False), product(3)],
        "shop_orders": [order(1, 1, status="cancelled"), order(2, 2, status="paid")],
        "order_items": [line(1, 1, 1), line(2, 2, 2), line(3, 1, 3)],
        "check_ins": [check_in(1, 1), check_in(2, 2)],
    })
    report = {r.table_name: r for r in changes.cascade_deletes_to_fixpoint(spark, root,
                                                                          out=str(tmp_path / "o")).collect()}
    # Member 1's only order is cancelled and deleted, so the member goes too;
    # product 1 was sold only in that order, product 2 in a paid one.
    assert (report["members"].deleted, report["members"].blocked) == (1, 0)
    assert (report["products"].requested, report["products"].deleted, report["products"].blocked) == (2, 1, 1)
    assert report["order_items"].deleted == 2 and report["check_ins"].deleted == 1
    single = {r.member_id: r.outcome for r in changes.delete_members(spark, root, out=str(tmp_path / "s")).collect()}
    assert single == {1: "blocked"}


def test_delete_products_blocked_by_any_line(spark, tmp_path):
    root = str(tmp_path / "raw")
    write_tables(spark, root, {
        "products": [product(1, active=False), product(2, active=False)],
        "order_items": [line(1, 1, 1), line(1, 1, 1)],
    })
    got = {r.product_id: (r.outcome, r.lines) for r in changes.delete_products(spark, root,
                                                                              out=str(tmp_path / "o")).collect()}
    assert got == {1: ("blocked", 1), 2: ("deleted", 0)}


def test_classes_before_cutoff_default(spark, tmp_path):
    root = str(tmp_path / "raw")
    t = dt.datetime(2024, 1, 31, 23, 0)
    write_tables(spark, root, {
        "gym_classes": [(1, "A", 1, None, 5, t, t + dt.timedelta(hours=1), None, t),
                        (2, "B", 1, None, 5, t + dt.timedelta(hours=1), t + dt.timedelta(hours=2), None, t)],
    })
    assert [r.class_id for r in changes.delete_classes(spark, root, out=str(tmp_path / "o")).collect()] == [1]


def test_delete_orders_plans_trainers_leave_nothing_naming_deleted_keys(spark, odd, tmp_path):
    out = str(tmp_path / "o")
    gone = [r.order_id for r in changes.delete_orders(spark, odd, out=out).collect()]
    assert gone and read_store(spark, out, "order_items").where(F.col("order_id").isin(gone)).count() == 0
    assert read_store(spark, out, "shop_orders").where(F.col("order_id").isin(gone)).count() == 0

    out = str(tmp_path / "p")
    plans = [r.plan_id for r in changes.delete_plans(spark, odd, out=out).collect()]
    members = read_store(spark, out, "members")
    assert members.where(F.col("plan_id").isin(plans)).count() == 0
    assert members.count() == read_table(spark, odd, "members").count()

    out = str(tmp_path / "t")
    report = changes.delete_trainers(spark, odd, out=out).collect()
    deleted = [r.trainer_id for r in report if r.outcome == "deleted"]
    assert read_store(spark, out, "reviews").where(F.col("trainer_id").isin(deleted)).count() == 0


def test_fixpoint_leaves_no_orphan_on_the_odd_tables(spark, odd, tmp_path):
    before = {(r.table_name, r.column_name, r.row_id) for r in _orphans(spark, odd)}
    out = str(tmp_path / "f")
    report = {r.table_name: r for r in changes.cascade_deletes_to_fixpoint(spark, odd, out=out).collect()}
    assert report["members"].requested == report["members"].deleted + report["members"].blocked
    after = {(r.table_name, r.column_name, r.row_id) for r in _orphans(spark, out)}
    assert after <= before
    for name in RAW_TABLES:
        assert read_store(spark, out, name).count() <= read_table(spark, odd, name).count()
