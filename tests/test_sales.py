"""Placing sales by SKU into a loaded store; appending partial rows; coercing text input."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from tests.tables import T0, line, member, order, product, write_tables
from turnstile.operators.defaults import append_rows
from turnstile.operators.quality import coerce_types
from turnstile.plans import ingest
from turnstile.schema import MEMBERS, SHOP_ORDERS
from turnstile.sources.tables import read_store


def test_place_orders_by_sku(spark, tmp_path):
    raw, store = str(tmp_path / "raw"), str(tmp_path / "store")
    write_tables(spark, raw, {
        "members": [member(1), member(2)],
        "products": [product(1, "Merch", "20.00", stock=5, sku="TEE-1"), product(2, "Class", "10.00", sku="CLS-1")],
        "shop_orders": [order(10, 1)],
        "order_items": [line(100, 10, 1, qty=2, price="20.00")],
    })
    ingest.load_gym_store(spark, raw, out=store, load_time=T0, actor="loader").collect()
    headers = spark.createDataFrame([(1, 2)], "sale_ref int, member_id bigint")
    lines = spark.createDataFrame([(1, 1, "tee-1", 1), (1, 2, "CLS-1", 3), (1, 3, "NOPE", 1)],
                                  "sale_ref int, line_ref int, sku string, qty bigint")
    booked = ingest.place_orders(spark, store, headers, lines, load_time=T0, actor="clerk").collect()
    assert [(r.order_id, r.member_id, r.n_lines, r.subtotal, r.tax_amount, r.total_amount) for r in booked] == [
        (11, 2, 2, Decimal("50.00"), Decimal("11.50"), Decimal("61.50"))]
    items = {r.order_item_id: (r.order_id, r.product_id, r.unit_price)
             for r in read_store(spark, store, "order_items").collect()}
    assert items[101] == (11, 1, Decimal("20.00")) and items[102] == (11, 2, Decimal("10.00"))
    stock = {r.product_id: r.stock_qty for r in read_store(spark, store, "products").collect()}
    assert stock == {1: 2, 2: 10}      # merchandise only: 5 - 2 - 1
    logs = read_store(spark, store, "log_events").orderBy("log_id").collect()
    assert [(r.log_id, r.actor) for r in logs] == [(1, "loader"), (2, "clerk")]
    assert read_store(spark, store, "sales_lines_quarantine").collect()[0].line_ref == 3


def test_append_rows_fills_omitted_columns_only(spark):
    existing = spark.createDataFrame([], SHOP_ORDERS.ddl + ", total_amount decimal(12,2)")
    batch = spark.createDataFrame([(1, 5, T0, None)], "order_id bigint, member_id bigint, "
                                                      "order_date timestamp_ntz, payment_method string")
    rows = append_rows(existing, SHOP_ORDERS, batch, F.lit(T0).cast("timestamp_ntz")).collect()
    r = rows[0]
    assert (r.status, r.payment_method, r.subtotal, r.total_amount, r.created_at) == (
        "new", None, Decimal("0.00"), Decimal("0.00"), T0)


def test_coerce_types_reports_failed_casts(spark):
    # Made-up text rows for the test, one with a malformed date and one with a bad count.
    text = spark.createDataFrame([("1", "Ann", "Lee", "a@example.com", "2024-02-30", "3"),
                                  ("2", "Bo", "Li", "b@example.com", "2024-02-01", "x")],
                                 "member_id string, first_name string, last_name string, email string, "
                                 "start_date string, visit_count string")
    typed, bad = coerce_types(MEMBERS, text)
    assert sorted(map(tuple, bad.collect())) == [(1, "type:start_date"), (2, "type:visit_count")]
    assert dict(typed.select("member_id", "visit_count").collect()) == {1: 3, 2: None}


def test_unique_keys_against_stored_rows(spark):
    from turnstile.operators.quality import violations
    from turnstile.schema import MEMBERS
    from tests.tables import member

    # Made-up addresses for the test.
    stored = spark.createDataFrame([member(1, "ann@example.com"), member(2, "bo@example.com")], MEMBERS.ddl)
    batch = spark.createDataFrame([member(2, "BO@example.com"), member(3, "Ánn@example.com"),
                                   member(4, "cy@example.com")], MEMBERS.ddl)
    got = sorted(map(tuple, violations(MEMBERS, batch, existing=stored).collect()))
    # Member 2 re-sends its own address in another case: no clash with itself.
    assert got == [(3, "unique:email")]
