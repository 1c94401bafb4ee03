"""Physical plans: no Python on the hot path, no all-pairs joins, filters and pruning at the scan."""

from __future__ import annotations

import re

import pytest

from turnstile.plans import invoices, reports
from turnstile.sources import layout


def plan_of(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_columns_are_pruned_at_the_scan(spark, sf001, capsys):
    plan = plan_of(reports.product_mix(spark, sf001), capsys)
    scans = [line for line in plan.splitlines() if line.startswith("ReadSchema:")]
    assert scans and all("description" not in line and "product_name" not in line for line in scans)


def test_month_read_touches_one_folder(spark, sf001, tmp_path, capsys):
    out = str(tmp_path / "layout")
    written = layout.write_layout(spark, sf001, out=out)
    one = layout.orders_in_month(spark, f"{out}/shop_orders", "2025-03")
    plan = plan_of(one, capsys)
    assert re.search(r"PartitionFilters: \[isnotnull\(ym#\d+\), \(ym#\d+ = 2025-03\)\]", plan)
    assert one.count() == written.where("ym = '2025-03'").count() > 0


def test_one_invoice_has_only_its_lines(spark, sf001):
    rows = invoices.invoice_for_order(spark, sf001, order_id=7).collect()
    assert rows and {r.order_id for r in rows} == {7}
    assert [r.line_no for r in rows] == list(range(1, len(rows) + 1))


def test_store_layout_round_trip(spark, odd, tmp_path):
    from pyspark.sql import functions as F

    from turnstile.schema import RAW_TABLES
    from turnstile.sources.tables import read_table

    paths = layout.write_store_layout(spark, odd, out=str(tmp_path / "store"))
    assert set(paths) == set(RAW_TABLES)
    for name, table in RAW_TABLES.items():
        back = spark.read.parquet(paths[name]).select(*table.column_names)
        raw = read_table(spark, odd, name).distinct()
        assert back.count() == raw.count() and back.exceptAll(raw).count() == 0, name
    reviews = spark.read.parquet(paths["reviews"])
    assert reviews.where(F.col("target") == "trainer").count() == \
        read_table(spark, odd, "reviews").distinct().where(F.lower("target_type") == "trainer").count()
