"""Build small raw tables for tests under a temporary root.

Every name, address and amount here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from turnstile.schema import RAW_TABLES

T0 = dt.datetime(2025, 1, 1, 9, 0, 0)


def write_tables(spark, root: str, rows: dict[str, list[tuple]]) -> str:
    """Write every raw table under ``root``: the given rows, empty for the rest."""
    for name, table in RAW_TABLES.items():
        df = spark.createDataFrame(rows.get(name, []), table.ddl)
        df.coalesce(1).write.mode("overwrite").parquet(f"{root}/{name}")
    return root


def d(x: str) -> Decimal:
    return Decimal(x)


def member(mid, email=None, status="active", plan=None, visits=0, first="Ann", last="Lee"):
    return (mid, plan, first, last, email or f"m{mid}@example.com", None, dt.date(2024, 5, 1), status, visits, T0)


def product(pid, category="Merch", price="10.00", stock=10, sku=None, active=True):
    return (pid, sku or f"SKU-{pid}", f"Product {pid}", category, d(price), None, stock, active, T0)


def order(oid, mid, status="paid", subtotal="0.00", tax="0.00", when=T0, method="card"):
    return (oid, mid, when, status, method, d(subtotal), d(tax), T0)


def line(iid, oid, pid, qty=1, price="10.00"):
    return (iid, oid, pid, None, qty, d(price) if price is not None else None)


def check_in(cid, mid, when=T0, location="Front Desk"):
    return (cid, mid, when, location)
