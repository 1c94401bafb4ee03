"""Large tables are not moved between tasks to meet verdicts, deleted parents or new ids that are few."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.tables import check_in, member, write_tables
from turnstile.operators import maintenance as mt
from turnstile.operators import quality as q
from turnstile.operators import referential as ref
from turnstile.schema import CHECK_INS
from turnstile.sources.tables import Tables


@pytest.fixture()
def db(spark, tmp_path):
    """Tables read while Spark sends nothing to all tasks by itself, as it does with tables of real size."""
    rows = [check_in(i, 1) for i in range(1, 6)] + [check_in(7, 9), check_in(8, 1), check_in(8, 1), check_in(9, None)]
    root = write_tables(spark, str(tmp_path / "raw"), {"members": [member(1), member(2)], "check_ins": rows})
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield Tables(spark, root)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_accepted_rows_are_not_moved_to_drop_rejected_ones(db, tmp_path):
    accepted, rejected = q.split(CHECK_INS, db.check_ins, {"members": db.members}, str(tmp_path / "work"))
    assert "hashpartitioning" not in plan(accepted)
    assert {r.check_in_id for r in accepted.collect()} == {1, 2, 3, 4, 5}
    assert {r.check_in_id: r.rules for r in rejected.collect()} == {
        7: ["orphan:member_id"], 8: ["repeat"], 9: ["null:member_id"]}


def test_stored_check_ins_are_counted_where_they_are(db):
    counted = mt.apply_check_ins(db.members, db.check_ins.distinct(), once=True)
    assert "hashpartitioning(check_in_id#" not in plan(mt.apply_check_ins(db.members, db.check_ins, once=True))
    before = {r.member_id: r.visit_count for r in db.members.collect()}
    assert {r.member_id: r.visit_count - before[r.member_id] for r in counted.collect()} == {1: 6, 2: 0}


def test_additions_are_judged_where_they_are(db):
    judged = q.judge_additions(CHECK_INS, db.check_ins, db.check_ins.limit(0), {"members": db.members})
    assert "hashpartitioning" not in plan(judged)
    assert {r.check_in_id: r.rules for r in judged.collect() if r.rules} == {7: ["orphan:member_id"], 9: ["null:member_id"]}


def test_check_ins_of_deleted_members_are_found_by_member(db):
    gone = F.broadcast(db.members.where("member_id = 1").select(F.col("member_id").alias("_key")))
    tables, requests = {"members": db.members, "check_ins": db.check_ins}, {"members": gone}
    left = ref.apply_deletes(tables, ref.cascade_closure(tables, requests), requests)
    assert "SortMergeJoin" not in plan(left["check_ins"])
    assert {r.check_in_id for r in left["check_ins"].collect()} == {7, 9}
    assert [r.member_id for r in left["members"].collect()] == [2]
