"""The command-line runner finds every job and runs one."""

from __future__ import annotations

from turnstile.__main__ import available_jobs, main


def test_jobs_are_discovered():
    jobs = available_jobs()
    for name in ["top_customers", "load_gym_store", "validate_reviews", "stream_visit_counts", "write_layout",
                 "cascade_deletes_to_fixpoint", "member_churn"]:
        assert name in jobs
    assert "write_store_layout" not in jobs     # returns paths, not a DataFrame


def test_runs_a_job_and_saves_the_result(spark, sf0001, tmp_path):
    out = str(tmp_path / "result")
    main(["top_customers", sf0001, "--save", out])
    assert spark.read.parquet(out).count() == 5
