"""Edits of reviews, prices by date, kept revenue, comparisons, and sales stored by order, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from tests.tables import T0, d, line, member, order, write_tables
from turnstile.plans import edits, pricing, reports, revenue
from turnstile.plans.compare import compare_stores, compare_tables
from turnstile.schema import ORDER_ITEMS, PRICE_CHANGES, REVIEW_CHANGES, SHOP_ORDERS
from turnstile.sources import layout
from turnstile.sources.tables import read_store


def review(rid, mid, kind, cid, tid, rating=3, comment=None):
    return (rid, mid, kind, cid, tid, rating, comment, T0)


def change(cid, rid, day, kind="class", target=1, rating=5, comment="new"):
    return (cid, rid, dt.datetime(2025, 2, day), kind, target if kind.lower() == "class" else None,
            target if kind.lower() == "trainer" else None, rating, comment)


REVIEWS = [review(1, 1, "class", 1, None), review(2, 1, "Class", 2, None), review(3, 2, "class", 1, None), review(4, 2, "trainer", None, 1),
           review(5, 3, "class", 1, None), review(6, 3, "class", 2, None)]
CHANGES = [
    change(10, 1, 3, rating=4), change(11, 1, 2, rating=1),          # the later one counts, whatever its id
    change(12, 2, 1, target=1),                                       # the member rates class 1 already
    change(13, 3, 1, rating=6), change(14, 3, 1, kind="gym"), change(15, 3, 1, target=99),   # break rules
    change(16, 99, 1),                                                # no such review
    change(17, 4, 5, kind="TRAINER", comment=None), change(18, 4, 5, kind="Trainer", rating=2),  # equal times: the higher id
    change(19, 5, 1, target=3), change(20, 6, 1, target=3),           # both go to class 3: the lower id does
]


@pytest.fixture()
def store(spark, tmp_root):
    classes = [(i, "Yoga", 1, None, 10, T0, T0 + dt.timedelta(hours=1), None, T0) for i in (1, 2, 3)]
    write_tables(spark, tmp_root, {"reviews": REVIEWS, "gym_classes": classes, "trainers": [(1, "Ann", "Lee", None, None, None, None, T0)]})
    return tmp_root


def write_changes(spark, root, rows):
    spark.createDataFrame(rows, REVIEW_CHANGES.ddl).write.mode("overwrite").parquet(f"{root}/review_changes")


def test_last_valid_edit_of_each_review_is_applied_once(spark, store):
    write_changes(spark, store, [*CHANGES, CHANGES[0]])
    out = f"{store}/edited"
    expected = {1: ("class", 1, 4, 10), 2: ("Class", 2, 3, None), 3: ("class", 1, 3, None), 4: ("trainer", 1, 2, 18), 5: ("class", 3, 5, 19),
                6: ("class", 2, 3, None)}

    def state():
        return {r.review_id: (r.target_type, r.class_id or r.trainer_id, r.rating, r.change_id)
                for r in edits.apply_review_changes(spark, store, out).collect()}

    assert state() == expected
    assert state() == expected  # the same batch again
    rules = {r.change_id: r.rules for r in read_store(spark, out, "review_changes_quarantine").collect()}
    assert rules == {12: ["taken"], 13: ["check:rating"], 14: ["label:target_type"], 15: ["orphan:class_id"], 16: ["orphan:review_id"], 20: ["taken"]}

    write_changes(spark, store, [change(30, 1, 2, rating=2), change(31, 5, 9, target=1, rating=1)])
    later = state()
    assert later[1] == expected[1] and later[5] == ("class", 1, 1, 31)  # an older edit that comes late is ignored


def test_order_of_edits_does_not_matter(spark, store):
    results = []
    for i, rows in enumerate([CHANGES, CHANGES[::-1]]):
        write_changes(spark, store, rows)
        results.append(sorted(map(repr, edits.apply_review_changes(spark, store, f"{store}/{i}").collect())))
    assert results[0] == results[1]


def test_price_is_the_one_valid_at_the_order_date(spark, tmp_root):
    day = [dt.datetime(2025, 1, i) for i in range(1, 9)]
    write_tables(spark, tmp_root, {
        "shop_orders": [order(i, 1, when=day[i]) for i in range(1, 7)],
        "order_items": [*[line(i, i, 1, price="10.00") for i in range(1, 7)], line(7, 3, 2), line(8, 3, 1, price=None), line(9, 99, 1)]})
    spark.createDataFrame([(1, 1, day[2], d("9.00")), (3, 1, day[3], d("8.00")), (2, 1, day[3], d("7.00")), (4, 1, day[5], None), (5, 1, day[6], d("11.00"))],
                          PRICE_CHANGES.ddl).write.parquet(f"{tmp_root}/price_changes")
    found = {r.order_item_id: (r.list_price, r.difference) for r in pricing.list_price_at_sale(spark, tmp_root).collect()}
    nothing = (None, None)
    assert found == {1: nothing, 2: (d("9.00"), d("1.00")), 3: (d("8.00"), d("2.00")), 4: (d("8.00"), d("2.00")), 5: nothing,
                     6: (d("11.00"), d("-1.00")), 7: nothing, 8: (d("8.00"), None)}


def test_one_oversized_line_stops_no_revenue_report(spark, tmp_root):
    write_tables(spark, tmp_root, {"members": [member(1)], "shop_orders": [order(1, 1)], "order_items": [line(1, 1, 1, 4_000_000_000, "10000000.00")]})
    total = d("49200000000000000.00")
    assert reports.top_customers(spark, tmp_root).first().total_revenue == total
    assert reports.monthly_revenue(spark, tmp_root).first().revenue == total
    for report in (reports.member_lifetime_value, reports.revenue_by_plan, reports.payment_mix):
        assert total in tuple(report(spark, tmp_root).first())


def test_late_sales_change_only_their_months(spark, tmp_root):
    when = [dt.datetime(2025, m, 5) for m in (1, 2, 3)]
    orders = [order(i, 1, when=when[(i - 1) % 3]) for i in range(1, 7)]
    lines = [line(i, 1 + i % 6, 1, i, "3.33") for i in range(1, 25)] + [line(99, 7, 1)]
    frames = [spark.createDataFrame(rows, t.ddl) for rows, t in ((orders, SHOP_ORDERS), (lines, ORDER_ITEMS))]
    write_tables(spark, f"{tmp_root}/raw", {"shop_orders": [*orders, order(7, 1, when=when[1])], "order_items": lines})
    store = f"{tmp_root}/store"
    # Order 5 (February) comes late, and so do the lines of order 2 (February) after the tenth.
    late_line = F.col("order_id").isin(5) | ((F.col("order_id") == 2) & (F.col("order_item_id") > 10))
    revenue.store_sales_by_month(frames[0].where("order_id != 5"), frames[1].where(~late_line), store)

    def files(month):
        return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{store}/shop_orders/ym=2025-{month}/*.parquet")}

    before = {m: files(m) for m in ("01", "02", "03")}
    report = {r.ym: r for r in revenue.update_monthly_revenue(spark, store, frames[0].where("order_id = 5"), frames[1].where(late_line)).collect()}
    assert {m for m, r in report.items() if r.touched} == {"2025-02"}
    assert files("01") == before["01"] and files("03") == before["03"] and files("02") != before["02"]
    new = spark.createDataFrame([order(7, 1, when=when[1])], SHOP_ORDERS.ddl)  # its line came before it
    for again in (False, True):
        report = {r.ym: r for r in revenue.update_monthly_revenue(spark, store, new, frames[1].limit(0)).collect()}
        assert any(r.touched for r in report.values()) != again
        assert {m: r.revenue for m, r in report.items()} == {r.ym: r.revenue for r in reports.monthly_revenue(spark, f"{tmp_root}/raw").collect()}


def test_comparison_lists_changed_columns_with_both_values(spark):
    ddl = "id bigint, b string, a decimal(4,2), t timestamp_ntz"
    old = spark.createDataFrame([(1, "x", d("1.00"), T0), (2, None, None, None), (3, "É", d("0.00"), T0), (4, "x ", None, None)], ddl)
    new = spark.createDataFrame([(1, "x", d("1.00"), T0), (2, "", d("0.00"), None), (4, "x", None, T0), (5, None, None, None)], ddl)
    found = {r.row_id: (r.change, [tuple(x) for x in r.differences]) for r in compare_tables(old, new, "id").collect()}
    assert found == {2: ("changed", [("a", None, "0.00"), ("b", None, "")]), 3: ("removed", []),
                     4: ("changed", [("b", "x ", "x"), ("t", None, "2025-01-01 09:00:00")]), 5: ("added", [])}
    assert compare_stores({"t": old}, {"t": old}, {"t": "id"}).collect() == []


def test_orders_and_lines_stored_by_order_join_without_a_shuffle(spark, tmp_root):
    write_tables(spark, tmp_root, {"shop_orders": [order(i, 1) for i in range(50)], "order_items": [line(i, i % 40, 1) for i in range(200)]})
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        stored = layout.store_sales_by_order(spark, tmp_root, f"{tmp_root}/by-order")
        assert "Exchange" not in stored._jdf.queryExecution().executedPlan().toString()
        assert {(r.order_id, r.n_lines, r.lines_total) for r in stored.collect()} == {
            (i, 5 if i < 40 else 0, d("50.00") if i < 40 else None) for i in range(50)}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
