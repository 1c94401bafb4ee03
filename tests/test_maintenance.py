"""Derived-state laws and the edge cases a seed never exercises, on small built tables."""

from __future__ import annotations

from decimal import Decimal

from tests.tables import check_in, line, member, order, product, write_tables
from turnstile.operators import maintenance as mt
from turnstile.plans import derived, invoices, reports
from turnstile.sources.tables import read_table


def test_visit_counts_law_batches_split_give_same_counts(spark, odd):
    members, ins = read_table(spark, odd, "members"), read_table(spark, odd, "check_ins")
    whole = {r.member_id: r.visit_count for r in mt.apply_check_ins(members, ins).collect()}
    a, b = ins.randomSplit([0.5, 0.5], seed=1)
    first = mt.apply_check_ins(members, a)
    # Copies of one check-in may fall in both halves; the second must not count again.
    b_new = b.join(a.select("check_in_id"), "check_in_id", "left_anti")
    twice = {r.member_id: r.visit_count for r in mt.apply_check_ins(first, b_new).collect()}
    assert whole == twice
    stored = {r.member_id: r.visit_count for r in members.collect()}
    assert all(whole[m] >= stored[m] for m in whole)


def test_stock_law_batches_split_give_same_stock(spark, odd):
    products, items = read_table(spark, odd, "products"), read_table(spark, odd, "order_items")
    whole = {r.product_id: r.stock_qty for r in mt.apply_stock(products, items).collect()}
    a, b = items.randomSplit([0.3, 0.7], seed=2)
    step = mt.apply_stock(products, a).drop("sold", "opening_stock")
    b_new = b.join(a.select("order_item_id"), "order_item_id", "left_anti")
    twice = {r.product_id: r.stock_qty for r in mt.apply_stock(step, b_new).collect()}
    assert whole == twice


def test_recompute_is_idempotent(spark, odd):
    orders, items = read_table(spark, odd, "shop_orders"), read_table(spark, odd, "order_items")
    once = mt.recompute_totals(orders, items)
    twice = mt.recompute_totals(once.drop("total_amount"), items)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_edge_cases(spark, tmp_root):
    write_tables(spark, tmp_root, {
        "members": [member(1), member(2), member(2)],
        "products": [product(1, "Merch", "1.50", stock=1), product(2, "Class", "10.00"),
                     product(3, "merch", "5.00", stock=0)],
        "shop_orders": [order(1, 1), order(2, 1, subtotal="7.00", tax="1.61"), order(3, 2, status="cancelled"),
                        order(4, 99)],
        "order_items": [line(1, 1, 1, qty=1, price="1.50"), line(2, 3, 3, qty=4, price="5.00"),
                        line(3, 3, 1, qty=2, price=None), line(4, 4, 2, qty=1, price="10.00"),
                        line(4, 4, 2, qty=1, price="10.00")],
        "check_ins": [check_in(1, 1), check_in(1, 1), check_in(2, 2), check_in(3, 42)],
    })
    totals = {r.order_id: (r.subtotal, r.tax_amount, r.total_amount)
              for r in derived.recompute_order_totals(spark, tmp_root).collect()}
    assert totals[1] == (Decimal("1.50"), Decimal("0.35"), Decimal("1.85"))     # half up, not 0.34
    assert totals[2] == (Decimal("7.00"), Decimal("1.61"), Decimal("8.61"))     # no lines: stored amounts
    assert totals[3] == (Decimal("20.00"), Decimal("4.60"), Decimal("24.60"))   # cancelled still totals
    assert totals[4] == (Decimal("10.00"), Decimal("2.30"), Decimal("12.30"))   # repeated line counts once
    stock = {r.product_id: r.stock_qty for r in derived.apply_stock(spark, tmp_root).collect()}
    assert stock == {1: -2, 2: 10, 3: -4}       # no floor, any order status, category case ignored
    visits = {r.member_id: r.visit_count for r in derived.visit_counts(spark, tmp_root).collect()}
    assert visits == {1: 1, 2: 1}               # copies once, unknown member ignored
    heads = {r.order_id for r in invoices.invoice_head(spark, tmp_root).collect()}
    assert heads == {1, 2, 3}                   # order of an unknown member drops out
    lines = invoices.invoice_lines(spark, tmp_root).collect()
    assert {(r.order_id, r.line_no) for r in lines} == {(1, 1), (3, 1), (3, 2), (4, 1)}
    assert spark.sql("SELECT count(*) FROM invoice_lines").first()[0] == 4
    top = reports.top_customers(spark, tmp_root).collect()
    assert [(r.member_id, r.total_revenue) for r in top] == [(2, Decimal("24.60")), (1, Decimal("10.46"))]


def test_class_attendance_null_rules(spark, tmp_root):
    import datetime as dt
    t = dt.datetime(2025, 3, 1, 10)
    write_tables(spark, tmp_root, {
        "gym_classes": [(1, "Spin", 1, None, 20, t, t + dt.timedelta(hours=1), None, t),
                        (2, "Yoga", 1, None, 20, t, t + dt.timedelta(hours=1), None, t),
                        (3, "HIIT", 1, None, 20, t, t + dt.timedelta(hours=1), None, t)],
        "class_bookings": [(1, 1, 1, t, "Attended"), (2, 1, 2, t, "no_show"), (3, 1, 3, t, "booked"),
                           (4, 2, 1, t, "cancelled")],
    })
    got = {r.class_id: (r.booked, r.attended, r.attend_rate_pct)
           for r in reports.class_attendance(spark, tmp_root).collect()}
    assert got == {1: (1, 1, Decimal("33.3")), 2: (0, 0, None), 3: (None, None, None)}
