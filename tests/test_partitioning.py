"""Results do not depend on how many partitions the shuffles use."""

from __future__ import annotations

import pytest

from turnstile.plans import activity, ingest, invoices, reports

JOBS = [invoices.invoice_lines, reports.top_customers, reports.class_attendance, ingest.validate_members,
        ingest.check_foreign_keys, activity.cohort_retention, activity.member_churn]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_same_result_for_any_partition_count(spark, odd, job):
    results = []
    for n in ("1", "3", "16"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        try:
            results.append(sorted(map(tuple, job(spark, odd).collect()), key=repr))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1] == results[2]
