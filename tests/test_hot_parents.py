"""Rows of a parent with very many child rows are not gathered in one task to find unknown parents."""

from __future__ import annotations

import pytest

from tests.tables import check_in, member, write_tables
from turnstile.operators import quality as q
from turnstile.plans import ingest
from turnstile.schema import CHECK_INS
from turnstile.sources.tables import Tables


@pytest.fixture()
def root(spark, tmp_path):
    rows = [check_in(i, 1) for i in range(1, 40)] + [check_in(50, 7), check_in(50, 7), check_in(51, None)]
    return write_tables(spark, str(tmp_path), {"members": [member(1)], "check_ins": rows})


def joins(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_few_unknown_parents_leave_child_rows_in_place(spark, root):
    db = Tables(spark, root)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = [q.orphan_violations(CHECK_INS, db.check_ins.distinct(), {"members": db.members}), ingest.check_foreign_keys(spark, root),
                 ingest.split_check_ins(db.check_ins, db.members)[1]]
        assert all("BroadcastHashJoin" in joins(df) and "SortMergeJoin" not in joins(df) for df in found)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert [tuple(r) for r in found[0].collect()] == [(50, "orphan:member_id")]


@pytest.mark.parametrize("sent", [0, q.SENT_IDS])
def test_any_number_of_unknown_parents_gives_the_same_rows(spark, root, monkeypatch, sent):
    monkeypatch.setattr(q, "SENT_IDS", sent)
    assert [tuple(r) for r in ingest.check_foreign_keys(spark, root).collect()] == [("check_ins", "member_id", 50, 7)]
    rules = {tuple(r) for r in ingest.validate_check_ins(spark, root).collect()}
    assert rules == {(50, "repeat"), (50, "orphan:member_id"), (51, "null:member_id")}
