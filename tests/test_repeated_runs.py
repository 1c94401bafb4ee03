"""Jobs that are run again, on later batches or on the same one."""

from __future__ import annotations

import os
import sys
from decimal import Decimal

from tests.tables import T0, check_in, line, member, order, product, write_tables
from turnstile.functions.text import entrance_key, fold, fold_python
from turnstile.plans import derived, ingest, reports, whatif
from turnstile.sources.tables import Tables, read_store


def _rows(spark, store, name):
    return sorted(map(str, read_store(spark, store, name).collect()))


def test_fold_covers_every_code_point(spark):
    codes = spark.createDataFrame([(chr(c),) for c in range(sys.maxunicode + 1) if not 0xD800 <= c < 0xE000 and c], "c string")
    wrong = [r.c for r in codes.select("c", fold("c").alias("f")).toLocalIterator() if r.f != fold_python(r.c)]
    assert wrong == []


def test_fold_is_case_folding(spark):
    pairs = spark.createDataFrame([("straße", "STRASSE"), ("が", "が"), ("ﬁt", "FIT"), ("ΣΑΣ", "σας")], "a string, b string")
    assert all(r[0] for r in pairs.select(fold("a") == fold("b")).collect())


def test_entrance_with_edge_tab(spark):
    names = spark.createDataFrame([("\tFront  Desk ",)], "c string")
    assert names.select(entrance_key("c")).first()[0] == "front desk"


def test_later_line_of_a_booked_order_and_replay(spark, tmp_path):
    store = str(tmp_path / "store")
    people, goods = [member(1)], [product(1, "Merch", "10.00", stock=10)]
    first, second = str(tmp_path / "a"), str(tmp_path / "b")
    bad = [line(102, 999, 1)]
    write_tables(spark, first, {"members": people, "products": goods, "shop_orders": [order(10, 1)],
                                "order_items": [line(100, 10, 1, qty=2), *bad]})
    write_tables(spark, second, {"members": people, "products": goods, "shop_orders": [order(11, 1)],
                                 "order_items": [line(101, 10, 1, qty=3), line(103, 11, 1)]})
    ingest.record_sales(spark, first, store, load_time=T0, actor="a").collect()
    ingest.record_sales(spark, second, store, load_time=T0, actor="a").collect()
    totals = {r.order_id: r.subtotal for r in read_store(spark, store, "shop_orders").collect()}
    assert totals == {10: Decimal("50.00"), 11: Decimal("10.00")}
    assert read_store(spark, store, "products").first().stock_qty == 4
    names = ["shop_orders", "order_items", "products", "log_events", "order_items_quarantine"]
    before = {n: _rows(spark, store, n) for n in names}
    ingest.record_sales(spark, first, store, load_time=T0, actor="a").collect()
    assert {n: _rows(spark, store, n) for n in names} == before


def test_new_member_in_a_second_batch_of_check_ins(spark, tmp_path):
    store, first, second = (str(tmp_path / n) for n in ("store", "a", "b"))
    write_tables(spark, first, {"members": [member(1)], "check_ins": [check_in(1, 1), check_in(2, 77)]})
    write_tables(spark, second, {"members": [member(1), member(2)], "check_ins": [check_in(3, 2), check_in(4, 1)]})
    ingest.record_check_ins(spark, first, store).collect()
    for _ in range(2):
        got = dict(map(tuple, ingest.record_check_ins(spark, second, store).collect()))
        assert got == {1: 2, 2: 1}
    ingest.record_check_ins(spark, first, store).collect()
    assert read_store(spark, store, "check_ins_quarantine").count() == 1


def test_stock_audit_again_logs_nothing_twice(spark, tmp_path):
    raw, out = str(tmp_path / "raw"), str(tmp_path / "out")
    write_tables(spark, raw, {"products": [product(1)], "order_items": [line(1, 1, 1), line(2, 1, 1)]})
    first = derived.stock_audit(spark, raw, out, event_time=T0, actor="a").count()
    assert (first, derived.stock_audit(spark, raw, out, event_time=T0, actor="a").count()) == (2, 2)


def test_oversized_line_does_not_stop_the_product_mix(spark, tmp_path):
    raw = str(tmp_path / "raw")
    write_tables(spark, raw, {"products": [product(1)], "order_items": [line(1, 1, 1, qty=10**9, price="99999999.00")]})
    assert reports.product_mix(spark, raw).collect()[0][1] == Decimal("99999999000000000.00")


def test_sale_preview_writes_nothing(spark, tmp_path):
    raw = str(tmp_path / "raw")
    write_tables(spark, raw, {"products": [product(1)], "order_items": [line(1, 1, 1)], "shop_orders": [order(1, 1)]})
    shared = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    files = lambda: sum(len(f) for _, _, f in os.walk(shared))
    before = files()
    headers = spark.createDataFrame([(1, 1)], "sale_ref int, member_id bigint")
    lines = spark.createDataFrame([(1, 1, 1, 2)], "sale_ref int, line_ref int, product_id bigint, qty bigint")
    assert whatif.preview_sales(Tables(spark, raw), headers, lines).first().order_id == 2
    assert files() == before
