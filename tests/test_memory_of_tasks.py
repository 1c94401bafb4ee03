"""Larger batches are validated by more tasks, not by tasks that hold more rows."""

from __future__ import annotations

from tests.tables import check_in, member
from turnstile.operators import quality as q
from turnstile.schema import CHECK_INS, MEMBERS


def test_copies_of_a_large_batch_are_merged_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(q, "ROWS_A_TASK", 3)
    rows = [check_in(i, 1) for i in range(1, 40)] + [check_in(1, 1)] * 5 + [check_in(None, i) for i in range(1, 20)]
    merged = q.one_copy(CHECK_INS, spark.createDataFrame(rows, CHECK_INS.ddl))
    held = [len(part) for part in merged.rdd.glom().collect()]
    assert len(held) == 21 and sum(held) == 58
    assert max(held) < 19  # rows without an id are spread too
    assert {r.check_in_id: r[q.COPIES] for r in merged.collect() if r[q.COPIES] > 1} == {1: 6}


def test_unknown_parents_are_found_among_distinct_values(spark, monkeypatch):
    monkeypatch.setattr(q, "sent_if_few", lambda ids, label: ids)
    rows = [check_in(i, 1) for i in range(1, 40)] + [check_in(50, 7), check_in(51, 7), check_in(52, None)]
    missing = q.missing_parents(spark.createDataFrame(rows, CHECK_INS.ddl).select("member_id"),
                                spark.createDataFrame([member(1), member(2), member(None, "x@example.com")], MEMBERS.ddl).select("member_id"))
    assert "Join" not in missing._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in missing.collect()] == [(7,)]
