"""Approximate dashboards stay within their error bounds; lookups obey their laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from tests.oracle import duck
from turnstile.plans import activity


def test_approx_monthly_active_members_within_5_percent(spark, sf001):
    exact = {r[0]: r[1] for r in duck(sf001).execute(
        "SELECT strftime(check_in_time, '%Y-%m'), COUNT(DISTINCT member_id) FROM check_ins "
        "WHERE check_in_time IS NOT NULL GROUP BY 1").fetchall()}
    got = {r.ym: r.members for r in activity.approx_monthly_active_members(spark, sf001).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_approx_quantiles_rank_within_1_percent(spark, sf001):
    totals = activity.approx_order_total_quantiles(spark, sf001).collect()
    from turnstile.plans.common import order_totals
    from turnstile.sources.tables import Tables
    by_month = {}
    for r in order_totals(Tables(spark, sf001)).select(F.date_format("order_date", "yyyy-MM").alias("ym"),
                                                        "total_amount").collect():
        by_month.setdefault(r.ym, []).append(r.total_amount)
    assert {r.ym for r in totals} == set(by_month)
    for r in totals:
        values = sorted(by_month[r.ym])
        n = len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_hot_members_bounds(spark, sf001):
    exact = dict(duck(sf001).execute(
        "SELECT member_id, COUNT(DISTINCT check_in_id) FROM check_ins GROUP BY 1").fetchall())
    total = sum(exact.values())
    got = {r.member_id: r.check_ins for r in activity.approx_hot_members(spark, sf001).collect()}
    assert {m for m, c in exact.items() if c > 0.01 * total} <= set(got)
    assert not {m for m in got if exact[m] < 0.005 * total}
    assert all(abs(got[m] - exact[m]) <= 0.005 * total for m in got)
