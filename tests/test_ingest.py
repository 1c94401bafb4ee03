"""Laws of the ingest jobs: nothing lost, reruns stable, replays not counted twice."""

from __future__ import annotations

from pyspark.sql import functions as F

from turnstile.plans import ingest
from turnstile.schema import RAW_TABLES
from turnstile.sources.tables import read_store, read_table


def test_load_gym_store_accounts_for_every_row(spark, odd, tmp_path):
    out = str(tmp_path / "store")
    report = {r.table_name: r for r in ingest.load_gym_store(spark, odd, out=out).collect()}
    assert len(report) == 11
    for name in RAW_TABLES:
        raw = read_table(spark, odd, name)
        copies = raw.count() - raw.select(RAW_TABLES[name].key).distinct().count()
        r = report[name]
        assert r.rows_in == r.rows_written + r.rows_rejected + copies, name
    # Accepted children name accepted parents only.
    for name, table in RAW_TABLES.items():
        for fk in table.foreign_keys:
            child = read_store(spark, out, name).where(F.col(fk.column).isNotNull())
            parent = read_store(spark, out, fk.parent).select(F.col(fk.parent_column).alias(fk.column))
            assert child.join(parent, fk.column, "left_anti").count() == 0, (name, fk.column)
    first = sorted(map(tuple, read_store(spark, out, "shop_orders").collect()))
    ingest.load_gym_store(spark, odd, out=out).collect()
    assert sorted(map(tuple, read_store(spark, out, "shop_orders").collect())) == first
    labels = {r.status for r in read_store(spark, out, "members").select("status").distinct().collect()}
    assert labels <= {"active", "on_hold", "cancelled"}


def test_quarantine_loses_no_id(spark, odd, tmp_path):
    out = str(tmp_path / "q")
    quarantine = ingest.ingest_quarantine(spark, odd, out=out)
    for name, table in RAW_TABLES.items():
        ids = read_table(spark, odd, name).select(table.key).distinct().count()
        accepted = read_store(spark, f"{out}/accepted", name)
        bad = quarantine.where(F.col("table_name") == name).select("row_id").distinct().count()
        assert accepted.count() == accepted.select(table.key).distinct().count()
        assert accepted.count() + bad == ids, name


def test_strict_writes_only_clean_tables(spark, odd, tmp_path):
    out = str(tmp_path / "s")
    report = {r.table_name: r for r in ingest.ingest_strict(spark, odd, out=out).collect()}
    for name, r in report.items():
        import os
        assert os.path.isdir(f"{out}/store/{name}") == (r.verdict == "loaded")
        assert (r.first_rule is None) == (r.violations == 0)


def test_replayed_check_ins_are_not_counted_twice(spark, odd, tmp_path):
    out = str(tmp_path / "c")
    once = {r.member_id: r.visit_count for r in ingest.record_check_ins(spark, odd, out=out).collect()}
    twice = {r.member_id: r.visit_count for r in ingest.record_check_ins(spark, odd, out=out).collect()}
    assert once == twice
    assert read_store(spark, out, "check_ins").groupBy("check_in_id").count().where("count > 1").count() == 0


def test_replayed_sales_are_not_booked_twice(spark, odd, tmp_path):
    out = str(tmp_path / "s")
    ingest.record_sales(spark, odd, out=out).collect()
    stock = {r.product_id: r.stock_qty for r in read_store(spark, out, "products").collect()}
    logs = read_store(spark, out, "log_events").count()
    again = ingest.record_sales(spark, odd, out=out).collect()
    assert again == []
    assert {r.product_id: r.stock_qty for r in read_store(spark, out, "products").collect()} == stock
    assert read_store(spark, out, "log_events").count() == logs
    ids = read_store(spark, out, "log_events").select("log_id")
    assert ids.count() == ids.distinct().count()
