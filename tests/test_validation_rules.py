"""Every validation rule on hand-made rows: one that breaks it, and one that just keeps to it.

All people, addresses and reviews are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from tests.tables import T0, check_in, d, line, member, order, product, write_tables
from turnstile.plans import activity, ingest

UNSIGNED_MAX = 4_294_967_295
HOUR = dt.timedelta(hours=1)


def trainer(tid, first="Bo", last="Li", rate="20.00", email=None, phone=None, created=T0):
    return (tid, first, last, email, phone, None, d(rate) if rate else None, created)


def gym_class(cid, name="Yoga", by=1, room=None, capacity=20, start=T0, end=T0 + HOUR, level="beginner"):
    return (cid, name, by, room, capacity, start, end, level, T0)


def review(rid, who=1, kind="class", cid=None, tid=None, rating=5, comment=None):
    return (rid, who, kind, cid, tid, rating, comment, T0)


def changed(row: tuple, **values) -> tuple:
    """The row with columns at some places (``_3`` for the fourth) replaced."""
    return tuple(values.get(f"_{i}", v) for i, v in enumerate(row))


PARENTS = {
    "plans": [(1, "Basic", d("10.00"), None, True, T0)],
    "trainers": [trainer(1), trainer(2)],
    "members": [member(i) for i in range(1, 4)],
    "gym_classes": [gym_class(1), gym_class(2)],
    "products": [product(1)],
    "shop_orders": [order(1, 1)],
}

# For each table: rows, and the rules that they break by id.
CASES = {
    "plans": ([
        (1, "x" * 100, d("0.00"), "y" * 255, False, T0),
        (2, "x" * 101, d("-0.01"), "y" * 256, True, T0),
        (3, None, None, None, None, None),
        (4, "Twice", d("1.00"), None, True, T0), (4, "Twice", d("1.00"), None, True, T0),
    ], {2: ["check:monthly_fee", "length:description", "length:plan_name"],
        3: ["null:created_at", "null:is_active", "null:monthly_fee", "null:plan_name"], 4: ["repeat"]}),
    "products": ([
        product(1, category="mErCh", price="0.00", stock=-5, sku="é-1"),
        product(2, sku="E-1"),
        product(3, category="Service", price="-0.01"),
        changed(product(4), _1="s" * 65, _2="n" * 161, _5=d("-1.00")),
        changed(product(5), _1="s" * 64, _2="n" * 160, _5=d("0.00")),
        changed(product(6), _1=None, _3=None, _6=None),
    ], {2: ["unique:sku"], 3: ["check:unit_price", "label:category"],
        4: ["check:unit_cost", "length:product_name", "length:sku"], 6: ["null:category", "null:sku", "null:stock_qty"]}),
    "trainers": ([
        trainer(1, first="f" * 80, last="l" * 80, rate="0.00", email="e" * 160, phone="1" * 40),
        trainer(2, first="f" * 81, last="l" * 81, rate="-0.01", email="e" * 161, phone="1" * 41),
        trainer(3, first=None, last=None, rate=None, created=None),
    ], {2: ["check:hourly_rate", "length:email", "length:first_name", "length:last_name", "length:phone"],
        3: ["null:created_at", "null:first_name", "null:last_name"]}),
    "gym_classes": ([
        gym_class(1, name="n" * 120, room="r" * 60, capacity=UNSIGNED_MAX, end=T0 + dt.timedelta(seconds=1), level="ADVANCED"),
        gym_class(2, name="n" * 121, room="r" * 61, capacity=UNSIGNED_MAX + 1, end=T0, level="expert"),
        gym_class(3, capacity=-1, level=None),
        gym_class(4, by=99), gym_class(5, by=None, end=None, capacity=0),
    ], {2: ["check:end_time", "label:difficulty", "length:class_name", "length:room", "range:capacity"], 3: ["range:capacity"],
        4: ["orphan:trainer_id"], 5: ["null:end_time", "null:trainer_id"]}),
    "members": ([
        member(1, "ann@example.com", status="ON_HOLD", plan=1, visits=UNSIGNED_MAX, first="f" * 80),
        member(2, "ÁNN@example.com"),
        member(3, status="frozen", plan=99, visits=-1, first="f" * 81),
        member(4, visits=UNSIGNED_MAX + 1, last=None),
        changed(member(5), _4=None, _7=None), changed(member(6), _4=None, _5="1" * 41),
        member(7), member(7), member(7),
    ], {2: ["unique:email"], 3: ["label:status", "length:first_name", "orphan:plan_id", "range:visit_count"],
        4: ["null:last_name", "range:visit_count"], 5: ["null:email", "null:status"], 6: ["length:phone", "null:email"], 7: ["repeat"]}),
    "class_bookings": ([
        (1, 1, 1, T0, "No_Show"), (2, 1, 1, T0, "cancelled"), (3, 1, 2, T0, "waitlist"),
        (4, 99, 98, T0, "booked"), (5, None, 1, None, "booked"), (6, None, 1, T0, None),
    ], {2: ["unique:class_member"], 3: ["label:status"], 4: ["orphan:class_id", "orphan:member_id"],
        5: ["null:booked_at", "null:class_id"], 6: ["null:class_id", "null:status"]}),
    "check_ins": ([
        check_in(1, 1, location="l" * 100), check_in(2, 99, location="l" * 101), check_in(3, None, when=None, location=None),
        check_in(4, 1), check_in(4, 1),
    ], {2: ["length:location", "orphan:member_id"], 3: ["null:check_in_time", "null:member_id"], 4: ["repeat"]}),
    "shop_orders": ([
        order(1, 1, status="PAID", method=None, subtotal="-1.00"), order(2, 99, status="refunded", method="voucher"),
        order(3, None, status=None, when=None, method="CASH"),
    ], {2: ["label:payment_method", "label:status", "orphan:member_id"], 3: ["null:member_id", "null:order_date", "null:status"]}),
    "order_items": ([
        line(1, 1, 1, qty=0, price="0.00"), line(2, 99, 98, qty=-1, price="-0.01"), line(3, 1, 1, qty=None, price=None),
        line(4, 1, 1, qty=100, price="99999999.99"), line(5, 1, 1, qty=101, price="99999999.99"),
        line(6, 1, 1, qty=UNSIGNED_MAX + 1, price="0.00"), changed(line(7, 1, 1), _3="t" * 201), changed(line(8, 1, 1), _3="t" * 200),
    ], {2: ["check:unit_price", "orphan:order_id", "orphan:product_id", "range:qty"], 3: ["null:qty", "null:unit_price"],
        5: ["range:line_total"], 6: ["range:qty"], 7: ["length:description"]}),
    "reviews": ([
        review(1, cid=1, rating=1, comment="c" * 400), review(2, cid=1), review(3, kind="CLASS", cid=1),
        review(4, who=2, cid=1, rating=0), review(5, who=3, cid=1, rating=6, comment="c" * 401),
        review(6, kind="trainer", tid=1), review(7, who=2, kind="trainer", cid=2), review(8, who=3, kind="class", cid=2, tid=2),
        review(9, who=2, kind="class"), review(10, who=3, kind="gym", tid=1), review(11, who=99, kind="trainer", tid=98),
        review(12, who=None, kind=None, rating=None),
    ], {2: ["unique:member_class"], 3: ["unique:member_class"], 4: ["check:rating"], 5: ["check:rating", "length:comment"],
        7: ["target"], 8: ["target"], 9: ["target"], 10: ["label:target_type"], 11: ["orphan:member_id", "orphan:trainer_id"],
        12: ["null:member_id", "null:rating", "null:target_type"]}),
}

VALIDATE = {
    "plans": ingest.validate_plans, "products": ingest.validate_products, "trainers": ingest.validate_trainers,
    "gym_classes": ingest.validate_gym_classes, "members": ingest.validate_members,
    "class_bookings": ingest.validate_class_bookings, "check_ins": ingest.validate_check_ins,
    "shop_orders": ingest.validate_shop_orders, "order_items": ingest.validate_order_items, "reviews": ingest.validate_reviews,
}


@pytest.mark.parametrize("table", CASES)
def test_rules_are_broken_by_exactly_these_rows(spark, tmp_root, table):
    rows, broken = CASES[table]
    write_tables(spark, tmp_root, PARENTS | {table: rows})
    got = [tuple(r) for r in VALIDATE[table](spark, tmp_root).collect()]
    assert sorted(got) == [(key, rule) for key, rules in sorted(broken.items()) for rule in rules]


def test_classes_at_the_same_time(spark, tmp_root):
    at = lambda hours: T0 + dt.timedelta(hours=hours)
    write_tables(spark, tmp_root, {
        "gym_classes": [gym_class(1, by=1, start=at(0), end=at(2)), gym_class(2, by=1, start=at(2), end=at(3)),   # one follows the other
                        gym_class(3, by=2, start=at(1), end=at(20)), gym_class(4, by=2, start=at(19), end=at(21)),  # past midnight
                        gym_class(5, by=3, start=at(2), end=at(2))],                                                # no length
        "class_bookings": [(1, 1, 7, T0, "booked"), (2, 3, 7, T0, "Attended"), (3, 3, 7, T0, "booked"),
                           (4, 1, 8, T0, "booked"), (5, 3, 8, T0, "cancelled")]})
    assert {tuple(r) for r in activity.schedule_conflicts(spark, tmp_root).collect()} == {
        ("trainer", 2, 3, 4, at(19), at(20)), ("member", 7, 1, 3, at(1), at(2))}


def test_products_that_ran_out(spark, tmp_root):
    day = lambda n: T0 + dt.timedelta(days=n)
    write_tables(spark, tmp_root, {
        "products": [product(1, stock=5), product(2, stock=5), product(3, stock=0), product(4, stock=5, category="Class"), product(5, stock=2)],
        "shop_orders": [order(1, 1, when=day(2)), order(2, 1, when=day(1)), order(3, 1, when=day(3))],
        "order_items": [line(1, 1, 1, qty=2), line(2, 2, 1, qty=3), line(3, 3, 1, qty=4),  # by date: 3, then 2 empties it
                        line(4, 1, 2, qty=4), line(5, 1, 4, qty=9),
                        line(6, 1, 5, qty=1), line(7, 1, 5, qty=1), line(7, 1, 5, qty=1)]})  # the second line empties it, once
    assert {tuple(r) for r in activity.sold_out_dates(spark, tmp_root).collect()} == {
        (1, "SKU-1", day(2), 1, -4), (3, "SKU-3", None, None, 0), (5, "SKU-5", day(2), 7, 0)}
