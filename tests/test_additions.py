"""Adding batches to stored tables: who takes a unique key, defaults, quarantines, repeated and interrupted runs.

All people, addresses and reviews are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from tests.tables import T0, check_in, d, line, member, order, product, write_tables
from turnstile.plans import additions, changes, ingest
from turnstile.schema import CLASS_BOOKINGS, MEMBERS, PLANS, RAW_TABLES, REVIEWS, SHOP_ORDERS
from turnstile.sources.tables import read_store, write_table


def _frame(spark, table, rows):
    return spark.createDataFrame(rows, table.ddl)


def _class(cid, trainer=1, start=T0, hours=1):
    return (cid, f"Class {cid}", trainer, None, 20, start, start + dt.timedelta(hours=hours), "beginner", T0)


def _store(spark, path, table, rows):
    write_table(_frame(spark, table, rows), path, table.name)
    return path


def _everything(spark, store, *names):
    return {n: sorted(map(str, read_store(spark, store, n).collect())) for n in names}


def test_second_booking_of_a_class_is_refused(spark, tmp_path):
    store = _store(spark, str(tmp_path), CLASS_BOOKINGS, [(1, 1, 1, T0, "cancelled")])
    batch = _frame(spark, CLASS_BOOKINGS, [
        (10, 1, 1, T0, "booked"),       # held by the stored booking, though that was cancelled
        (11, 2, 1, T0, "waiting"),      # no such status, so it does not take the place
        (12, 2, 1, T0, "BOOKED"), (12, 2, 1, T0, "BOOKED"), (13, 2, 1, T0, "booked"), (14, 2, 9, T0, "booked")])
    classes, members = _frame(spark, RAW_TABLES["gym_classes"], [_class(1), _class(2)]), _frame(spark, MEMBERS, [member(1)])
    run = lambda: sorted(map(tuple, additions.record_bookings(spark, store, batch, classes, members).collect()))
    want = [(10, "rejected", 1), (11, "rejected", None), (12, "added", None), (13, "rejected", 12), (14, "rejected", None)]
    assert run() == want
    before = _everything(spark, store, "class_bookings", "class_bookings_quarantine")
    assert {(r.booking_id, r.status) for r in read_store(spark, store, "class_bookings").collect()} == {(1, "cancelled"), (12, "booked")}
    assert run() == want and _everything(spark, store, "class_bookings", "class_bookings_quarantine") == before


def test_stop_after_the_quarantine_is_made_up_for(spark, tmp_path, monkeypatch):
    store = _store(spark, str(tmp_path), CLASS_BOOKINGS, [(1, 1, 1, T0, "booked")])
    batch = _frame(spark, CLASS_BOOKINGS, [(10, 1, 1, T0, "booked"), (11, 2, 1, T0, "booked")])
    classes, members = _frame(spark, RAW_TABLES["gym_classes"], [_class(1), _class(2)]), _frame(spark, MEMBERS, [member(1)])

    def stop_at_bookings(rows, root, name, **how):
        if name == "class_bookings":
            raise RuntimeError("stopped")
        return write_table(rows, root, name, **how)

    with monkeypatch.context() as m:
        m.setattr(additions, "write_table", stop_at_bookings)
        try:
            additions.record_bookings(spark, store, batch, classes, members)
        except RuntimeError:
            pass
    additions.record_bookings(spark, store, batch, classes, members)
    assert sorted(r.booking_id for r in read_store(spark, store, "class_bookings").collect()) == [1, 11]
    assert [r.booking_id for r in read_store(spark, store, "class_bookings_quarantine").collect()] == [10]


def test_second_review_of_a_target_is_refused(spark, tmp_path):
    store = _store(spark, str(tmp_path), REVIEWS, [(1, 1, "class", 1, None, 5, None, T0)])
    batch = _frame(spark, REVIEWS, [
        (10, 1, "Class", 1, None, 4, None, T0), (11, 1, "trainer", None, 1, 4, None, T0), (12, 1, "trainer", None, 1, 4, None, T0),
        (13, 1, "trainer", 1, None, 4, None, T0), (14, 1, "class", 2, None, 6, None, T0), (15, 1, "class", 2, None, 5, None, T0)])
    got = additions.record_reviews(spark, store, batch, _frame(spark, MEMBERS, [member(1)]),
                                   _frame(spark, RAW_TABLES["gym_classes"], [_class(1), _class(2)]),
                                   spark.createDataFrame([(1, "Bo", "Li", None, None, None, None, T0)], RAW_TABLES["trainers"].ddl))
    assert sorted(map(tuple, got.collect())) == [
        (10, "rejected", 1), (11, "added", None), (12, "rejected", 11), (13, "rejected", None), (14, "rejected", None), (15, "added", None)]


def test_signups_get_defaults_and_ids(spark, tmp_path):
    store = _store(spark, str(tmp_path), MEMBERS, [member(7, "ann@example.com")])
    signups = spark.createDataFrame(
        [(1, "Ann", "Lee", "\u00c1NN@example.com"), (2, "Bo", None, "bo@example.com"), (3, "Bo", "Li", "BO@example.com"),
         (4, "Bo", "Li", "bo@example.com"), (5, "Cy", "Ng", "cy@example.com")],
        "signup_id bigint, first_name string, last_name string, email string")
    none = _frame(spark, PLANS, [])
    got = sorted(map(tuple, additions.record_members(spark, store, signups, none, T0).collect()))
    no = ("rejected", None, None, None)
    assert got == [(1, *no), (2, *no), (3, "added", 8, "active", 0), (4, *no), (5, "added", 9, "active", 0)]
    before = _everything(spark, store, "members", "signups_quarantine")
    assert sorted(map(tuple, additions.record_members(spark, store, signups, none, T0).collect())) == got
    assert _everything(spark, store, "members", "signups_quarantine") == before and len(before["members"]) == 3


def test_text_that_is_no_value_is_set_aside(spark, tmp_path):
    text = spark.createDataFrame([("1", " 5 ", "2025-01-31", "10.005"), ("2", "", "2025-02-30", "12345678901.00"), ("3", None, None, "-0.005")],
                                 "order_id string, member_id string, order_date string, subtotal string")
    got = {r.order_id: r for r in additions.load_text(spark, SHOP_ORDERS, text, str(tmp_path)).collect()}
    assert (got[1].member_id, got[1].order_date, str(got[1].subtotal), got[1].failed) == (5, dt.datetime(2025, 1, 31), "10.01", [])
    assert got[2].failed == ["member_id", "order_date", "subtotal"]
    assert (str(got[3].subtotal), got[3].failed) == ("-0.01", [])
    assert read_store(spark, str(tmp_path), "shop_orders_quarantine").first().order_date == "2025-02-30"


def test_merged_accounts_lose_nothing_and_merge_once(spark, tmp_path):
    raw, out, again = (str(tmp_path / n) for n in ("raw", "out", "again"))
    write_tables(spark, raw, {
        "members": [member(1, "a@example.com", visits=2), member(2, "A@example.com", visits=3), member(3)],
        "class_bookings": [(1, 1, 2, T0, "booked"), (2, 1, 1, T0, "booked"), (3, 2, 2, T0, "booked"), (4, 1, 3, T0, "booked"), (5, 1, 3, T0, "booked")],
        "check_ins": [check_in(1, 2), check_in(2, 1), check_in(2, 1)], "shop_orders": [order(1, 2)], "order_items": [line(1, 1, 1)]})
    assert [tuple(r) for r in changes.merge_duplicate_members(spark, raw, out).collect()] == [(1, 1, 5, 2, 2, 1, 0)]
    bookings = {(r.booking_id, r.member_id) for r in read_store(spark, out, "class_bookings").collect()}
    assert bookings == {(1, 1), (3, 1), (4, 3), (5, 3)}
    assert changes.merge_duplicate_members(spark, out, again).count() == 0


def test_raw_rows_are_read_once_for_all_rules(spark, sf0001):
    files = ingest.validate_reviews(spark, sf0001).inputFiles()
    assert not any("/reviews.parquet" in f for f in files)


def test_later_batch_of_all_tables_and_the_same_again(spark, tmp_path):
    raw, later, store, out, again = (str(tmp_path / n) for n in ("raw", "later", "store", "out", "again"))
    write_tables(spark, raw, {"members": [member(1, "a@example.com")], "products": [product(1, stock=10)], "check_ins": [check_in(1, 1)],
                              "shop_orders": [order(10, 1)], "order_items": [line(100, 10, 1, qty=2)]})
    write_tables(spark, later, {
        "members": [member(1, "a@example.com"), member(2, "A@example.com"), member(3)],   # 2 has the address of 1
        "check_ins": [check_in(1, 1), check_in(2, 1), check_in(3, 3), check_in(4, 2)], "shop_orders": [order(11, 3), order(12, 2)],
        "order_items": [line(101, 10, 1), line(102, 11, 1), line(103, 12, 1)]})
    ingest.load_gym_store(spark, raw, store, T0, "a")
    batch = {name: read_store(spark, later, name) for name in RAW_TABLES}
    run = lambda a, b: {r[0]: tuple(r)[1:] for r in additions.update_gym_store(spark, a, batch, b, T0, "a").collect()}
    got = run(store, out)
    assert {n: got[n] for n in ("plans", "members", "check_ins", "shop_orders", "order_items", "log_events")} == {
        "plans": (0, 0, 0), "members": (1, 1, 1), "check_ins": (1, 2, 1), "shop_orders": (1, 1, 1), "order_items": (1, 2, 1), "log_events": (1, 2, 0)}
    assert {r.member_id: r.visit_count for r in read_store(spark, out, "members").collect()} == {1: 2, 3: 1}
    assert {r.order_id: r.subtotal for r in read_store(spark, out, "shop_orders").collect()} == {10: d("30.00"), 11: d("10.00")}
    assert read_store(spark, out, "products").first().stock_qty == 6
    assert {x[1] for x in run(out, again).values()} == {0}
    assert _everything(spark, again, *RAW_TABLES, "log_events") == _everything(spark, out, *RAW_TABLES, "log_events")
