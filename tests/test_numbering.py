"""Skew-safe numbering against a brute-force numbering."""

from __future__ import annotations

import random

from turnstile.operators.numbering import assign_keys, number_rows


def _rows(n=3000, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # One hot group holds about a third of the rows; a few rows have no group.
        g = 7 if rnd.random() < 0.35 else (None if rnd.random() < 0.02 else rnd.randint(0, 200))
        rows.append((i * 7 % 10007, g))
    return rows


def test_grouped_numbering_matches_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k bigint, g bigint")
    got = {(r.g, r.k): r.n for r in number_rows(df, ["k"], name="n", within=["g"]).collect()}
    want = {}
    for g in {g for _, g in rows}:
        for i, k in enumerate(sorted(k for k, gg in rows if gg == g), start=1):
            want[(g, k)] = i
    assert got == want


def test_global_numbering_is_dense_and_independent_of_partitions(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k bigint, g bigint")
    a = {r.k: r.n for r in number_rows(df, ["k"], name="n", partitions=8).collect()}
    b = {r.k: r.n for r in number_rows(df, ["k"], name="n", partitions=3).collect()}
    assert a == b
    assert sorted(a.values()) == list(range(1, len(rows) + 1))
    assert [k for k, _ in sorted(a.items(), key=lambda kv: kv[1])] == sorted(a)


def test_assign_keys_continues_above_existing(spark):
    batch = spark.createDataFrame([(30,), (10,), (20,)], "ref bigint")
    existing = spark.createDataFrame([(5,), (41,)], "id bigint")
    got = sorted((r.ref, r.new_id) for r in assign_keys(batch, existing, ["ref"], "new_id").collect())
    assert got == [(10, 42), (20, 43), (30, 44)]
    empty = spark.createDataFrame([], "id bigint")
    assert sorted(r.new_id for r in assign_keys(batch, empty, ["ref"], "new_id").collect()) == [1, 2, 3]
