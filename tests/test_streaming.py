"""Streaming jobs equal their batch twin after several micro-batches and a restart."""

from __future__ import annotations

import pytest

from tests.oracle import assert_matches_sql
from tests.tables import check_in, member, write_tables
from turnstile.plans import expected_sql
from turnstile.schema import CHECK_INS
from turnstile.sources.tables import read_table
from turnstile.streaming import jobs

# stream job -> (source table, expected-result statement)
STREAMS = {
    "stream_visit_counts": ("check_ins", "visit_counts"),
    "stream_stock_levels": ("order_items", "apply_stock"),
    "stream_order_totals": ("order_items", "recompute_order_totals"),
    "stream_stock_audit": ("order_items", "stock_audit"),
    "stream_review_gate": ("reviews", "stream_review_gate"),
    "stream_daily_check_ins": ("check_ins", "stream_daily_check_ins"),
    "stream_check_in_quarantine": ("check_ins", "stream_check_in_quarantine"),
}


def test_rerun_without_new_files_changes_nothing(spark, odd, tmp_path):
    source, out = str(tmp_path / "source"), str(tmp_path / "out")
    read_table(spark, odd, "check_ins").repartition(2).write.parquet(f"{source}/check_ins")
    once = sorted(map(tuple, jobs.stream_visit_counts(spark, odd, out=out, source=source).collect()))
    twice = sorted(map(tuple, jobs.stream_visit_counts(spark, odd, out=out, source=source).collect()))
    assert once == twice


def test_compacted_changelog_reads_the_same(spark, odd, tmp_path):
    from turnstile.streaming.core import compact_changelog, latest

    source, out = str(tmp_path / "source"), str(tmp_path / "out")
    rows = read_table(spark, odd, "check_ins")
    first, second = rows.randomSplit([0.5, 0.5], seed=3)
    first.repartition(2).write.parquet(f"{source}/check_ins")
    jobs.stream_visit_counts(spark, odd, out=out, source=source, max_files_per_trigger=1).collect()
    args = (f"{out}/visit_counts", ["member_id"], ["visit_count"], "member_id bigint, visit_count bigint")
    before = sorted(map(tuple, latest(spark, *args).collect()))
    assert compact_changelog(spark, *args) is not None
    assert sorted(map(tuple, latest(spark, *args).collect())) == before
    second.repartition(2).write.mode("append").parquet(f"{source}/check_ins")
    final = jobs.stream_visit_counts(spark, odd, out=out, source=source, max_files_per_trigger=1)
    assert_matches_sql(final, odd, expected_sql("visit_counts"))


def test_ids_are_kept_in_files_and_a_replayed_micro_batch_counts_once(spark, tmp_path):
    root, out = write_tables(spark, str(tmp_path / "raw"), {"members": [member(1), member(2, visits=5)]}), tmp_path / "out"

    def arrive(*rows):
        spark.createDataFrame(rows, CHECK_INS.ddl).coalesce(1).write.mode("append").parquet(str(tmp_path / "source/check_ins"))
        return sorted(map(tuple, jobs.stream_visit_counts(spark, root, str(out), str(tmp_path / "source")).collect()))

    assert arrive(check_in(10, 1), check_in(10, 1), check_in(12, 2)) == [(1, 1), (2, 6)]
    assert arrive(check_in(10, 1), check_in(11, 1), check_in(9, 3)) == [(1, 2), (2, 6)]
    checkpoint = out / "_checkpoints/visit_counts"
    (checkpoint / "commits/1").unlink()  # as if the job had stopped before the second micro-batch was committed
    (checkpoint / "commits/.1.crc").unlink(missing_ok=True)
    assert arrive(check_in(12, 2), check_in(13, 2)) == [(1, 2), (2, 7)]
    assert not (checkpoint / "state").exists()
