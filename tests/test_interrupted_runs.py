"""Jobs that stop between two of their writes and run again."""

from __future__ import annotations

import pytest

from tests.tables import T0, check_in, line, member, order, product, write_tables
from turnstile.plans import ingest
from turnstile.sources import batches
from turnstile.sources.tables import read_store, write_table


class Stopped(Exception):
    pass


def _stop_after(monkeypatch, writes: int) -> None:
    """Let a batch make so many writes and then fail, once."""
    left = [writes]

    def write(*args, **kwargs):
        if not left[0]:
            raise Stopped
        left[0] -= 1
        return write_table(*args, **kwargs)

    monkeypatch.setattr(batches, "write_table", write)


def _content(spark, store, names):
    return {n: sorted(map(str, read_store(spark, store, n).select(*sorted(read_store(spark, store, n).columns)).collect())) for n in names}


# Three tables are staged and listed with four writes; three more change them, and the last one closes the list.
@pytest.mark.parametrize("writes", [3, 4, 6, 7])
def test_check_ins_count_once(spark, tmp_path, monkeypatch, writes):
    store, first, second = (str(tmp_path / n) for n in ("store", "a", "b"))
    write_tables(spark, first, {"members": [member(1)], "check_ins": [check_in(1, 1)]})
    write_tables(spark, second, {"members": [member(1)], "check_ins": [check_in(2, 1), check_in(3, 1), check_in(4, 99)]})
    ingest.record_check_ins(spark, first, store)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        _stop_after(patch, writes)
        ingest.record_check_ins(spark, second, store)
    assert dict(map(tuple, ingest.record_check_ins(spark, second, store).collect())) == {1: 3}
    assert read_store(spark, store, "check_ins").count() == 3
    assert read_store(spark, store, "check_ins_quarantine").count() == 1


def test_first_batch_of_sales_stops(spark, tmp_path, monkeypatch):
    raw = str(tmp_path / "raw")
    write_tables(spark, raw, {"members": [member(1)], "products": [product(1, "Merch", "10.00", stock=10)],
                              "shop_orders": [order(10, 1)], "order_items": [line(100, 10, 1, qty=2), line(101, 99, 1)]})
    names = ["shop_orders", "order_items", "products", "log_events", "order_items_quarantine"]
    whole = str(tmp_path / "whole")
    ingest.record_sales(spark, raw, whole, load_time=T0, actor="a")
    for writes in (8, 11):
        store = str(tmp_path / f"store-{writes}")
        with monkeypatch.context() as patch, pytest.raises(Stopped):
            _stop_after(patch, writes)
            ingest.record_sales(spark, raw, store, load_time=T0, actor="a")
        ingest.record_sales(spark, raw, store, load_time=T0, actor="a")
        assert _content(spark, store, names) == _content(spark, whole, names)


def test_requests_are_placed_once(spark, tmp_path, monkeypatch):
    raw, store = str(tmp_path / "raw"), str(tmp_path / "store")
    write_tables(spark, raw, {"members": [member(1)], "products": [product(1, "Merch", "20.00", stock=5, sku="TEE-1")],
                              "shop_orders": [order(10, 1)], "order_items": [line(100, 10, 1, price="20.00")]})
    ingest.load_gym_store(spark, raw, out=store, load_time=T0, actor="loader")
    headers = spark.createDataFrame([(1, 1), (2, 99)], "sale_ref int, member_id bigint")
    lines = spark.createDataFrame([(1, 1, "tee-1", 1), (1, 2, "NOPE", 1), (2, 1, "TEE-1", 1)],
                                  "sale_ref int, line_ref int, sku string, qty bigint")
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        _stop_after(patch, 13)
        ingest.place_orders(spark, store, headers, lines, load_time=T0, actor="clerk")
    for _ in range(2):
        placed = ingest.place_orders(spark, store, headers, lines, load_time=T0, actor="clerk").collect()
        assert [(r.sale_ref, r.order_id, r.n_lines) for r in placed] == [(1, 11, 1)]
    assert read_store(spark, store, "products").first().stock_qty == 3
    assert {n: read_store(spark, store, n).count() for n in (
        "shop_orders", "order_items", "log_events", "sales_quarantine", "sales_lines_quarantine")} == {
        "shop_orders": 2, "order_items": 2, "log_events": 2, "sales_quarantine": 1, "sales_lines_quarantine": 2}
