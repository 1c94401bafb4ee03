"""Additions to an existing store: sign-ups, bookings, reviews, orders delivered as text, and batches of all tables.

A batch is judged once, by its own rules and against the unique keys of the
stored rows, and the verdicts are written before anything is added. Rejected rows go
to a quarantine first and accepted ones are appended last, each only if
it is not there yet, so a job that stopped half-way can simply run again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.functions import ntz
from turnstile.operators import maintenance as mt
from turnstile.operators import quality as q
from turnstile.operators.defaults import apply_defaults, with_generated
from turnstile.operators.numbering import assign_keys
from turnstile.plans.derived import store_orders, store_products
from turnstile.schema import ALL_TABLES, CLASS_BOOKINGS, MEMBERS, RAW_TABLES, REVIEWS, Table, load_levels
from turnstile.session import run_concurrently, scratch_dir
from turnstile.sources.batches import finish_batch, not_stored, write_batch
from turnstile.sources.tables import read_store, read_store_if_present, rebuild_tables, write_table


def _once(rows: DataFrame, label: str) -> DataFrame:
    """Rows written to the shared folder and read back."""
    folder = scratch_dir(rows.sparkSession, label)
    write_table(rows, folder, "rows")
    return read_store(rows.sparkSession, folder, "rows")


def _add(spark: SparkSession, store: str, table: Table, batch: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    finish_batch(spark, store)
    stored = read_store(spark, store, table.name)
    # Rows of this batch that an earlier run added do not stand in their own way.
    others = stored.join(batch.select(table.key), table.key, "left_anti")
    judged = _once(q.judge_additions(table, batch, others, parents), f"judged-{table.name}")
    added = F.size("rules") == 0
    rejected = judged.where(~added).drop("taken_by")
    write_table(not_stored(spark, store, f"{table.name}_quarantine", rejected, table.key),
                store, f"{table.name}_quarantine", mode="append")
    accepted = q.canonical_rows(table, judged.where(added))
    write_table(not_stored(spark, store, table.name, accepted, table.key), store, table.name, mode="append")
    return judged.select(table.key, F.when(added, "added").otherwise("rejected").alias("verdict"), "taken_by")


def record_bookings(spark: SparkSession, store: str, batch: DataFrame, classes: DataFrame, members: DataFrame) -> DataFrame:
    """Add class bookings to the store, refusing a second booking of a member into the same class.

    Returns (booking_id, verdict, taken_by), where ``taken_by`` is the booking
    that already holds the place. A full class refuses nobody. The same batch again changes nothing.
    """
    return _add(spark, store, CLASS_BOOKINGS, batch, {"gym_classes": classes, "members": members})


def record_reviews(spark: SparkSession, store: str, batch: DataFrame, members: DataFrame, classes: DataFrame,
                   trainers: DataFrame) -> DataFrame:
    """Add reviews to the store, refusing mismatched targets and a member's second review of a class or trainer.

    Returns (review_id, verdict, taken_by), where ``taken_by`` is the member's
    earlier review of the target. The same batch again changes nothing.
    """
    return _add(spark, store, REVIEWS, batch, {"members": members, "gym_classes": classes, "trainers": trainers})


def record_members(spark: SparkSession, store: str, signups: DataFrame, plans: DataFrame,
                   load_time: dt.datetime | None = None) -> DataFrame:
    """Add sign-ups to the stored members, with defaults for the columns that they do not name.

    ``signups`` has a ``signup_id`` and any columns of the members but
    ``member_id``, which accepted ones get without gaps above the largest stored one. An
    e-mail address that a member or an earlier sign-up has, whatever its case or
    accents, is refused. ``recorded_signups`` keeps who became which member, so the same sign-ups
    again add nobody and get the same verdicts. Returns (signup_id, verdict, member_id, status, visit_count).
    """
    finish_batch(spark, store)
    clock = ntz(load_time) if load_time else F.localtimestamp()
    stored = read_store(spark, store, "members")
    new = not_stored(spark, store, "recorded_signups", signups, "signup_id")
    filled = apply_defaults(new.withColumnRenamed("signup_id", "member_id"), MEMBERS, clock)
    judged = _once(q.judge_additions(MEMBERS, filled, stored, {"plans": plans})
                   .withColumnRenamed("member_id", "signup_id").drop("taken_by"), "judged-signups")
    rejected = judged.where(F.size("rules") > 0)
    added = _once(assign_keys(judged.where(F.size("rules") == 0), stored.select("member_id"), ["signup_id"], "member_id"), "new-members")
    write_batch(spark, store, {}, {
        "signups_quarantine": (not_stored(spark, store, "signups_quarantine", rejected, "signup_id"), ["signup_id"]),
        "members": (q.canonical_rows(MEMBERS, added), ["member_id"]),
        "recorded_signups": (added.select("signup_id", "member_id", "status", "visit_count"), ["signup_id"])})
    recorded = read_store(spark, store, "recorded_signups").join(signups.select("signup_id"), "signup_id", "left_semi")
    nothing = [F.lit(None).cast(t).alias(c) for c, t in (("member_id", "bigint"), ("status", "string"), ("visit_count", "bigint"))]
    return recorded.select("signup_id", F.lit("added").alias("verdict"), "member_id", "status", "visit_count").unionByName(
        rejected.select("signup_id", F.lit("rejected").alias("verdict"), *nothing))


def load_text(spark: SparkSession, table: Table, text: DataFrame, out: str | None = None) -> DataFrame:
    """Load rows delivered as text into the declared types; set aside those with a text that is no valid value.

    Typed rows go to ``out/<table>``, the others with their original text to
    ``out/<table>_quarantine``. Returns the typed columns of every distinct row, null where the text failed,
    and ``failed``, the names of such columns in order.
    """
    out = out or scratch_dir(spark, f"text-{table.name}")
    present = [c for c in table.columns if c.name in text.columns]
    typed = {c.name: F.col(f"text.{c.name}").try_cast(c.type) for c in present}
    failed = [F.when(F.col(f"text.{name}").isNotNull() & value.isNull(), F.lit(name)) for name, value in typed.items()]
    rows = _once(text.distinct().select(F.struct("*").alias("text")).select(
        "text", *[value.alias(name) for name, value in typed.items()],
        F.sort_array(F.array_compact(F.array(*failed))).alias("failed")), f"typed-{table.name}")
    write_table(rows.where(F.size("failed") == 0).select(*typed), out, table.name)
    write_table(rows.where(F.size("failed") > 0).select("text.*", "failed"), out, f"{table.name}_quarantine")
    return rows.drop("text")


def update_gym_store(spark: SparkSession, store: str, batch: Mapping[str, DataFrame], out: str | None = None,
                     load_time: dt.datetime | None = None, actor: str | None = None) -> DataFrame:
    """Add a later batch of all raw tables to a loaded store, giving a new store under ``out``.

    Batch rows whose id is stored already are skipped. Others are judged with parents first, against
    the rows that the store and the batch accept. New check-ins, order lines and audit records then move visit
    counters, stock and the totals of the orders that they touch. Once an interrupted change to it
    is finished, the old store is only read, so a run that stopped is simply repeated, and the same batch on the new store adds
    nothing. Rejected rows go to ``out/<table>_quarantine``. Returns (table_name, rows_before, rows_added, rows_rejected).
    """
    out = out or scratch_dir(spark, "updated-store")
    finish_batch(spark, store)
    receipts = {name: read_store_if_present(spark, store, name) for name in ("placed_sales", "recorded_signups")}
    old = {name: read_store(spark, store, name) for name in ALL_TABLES}
    new, judged, known = {}, {}, {}

    def judge(name: str) -> None:
        table = RAW_TABLES[name]
        fresh = batch[name].join(old[name].select(table.key), table.key, "left_anti")
        judged[name] = _once(q.judge_additions(table, fresh, old[name], {fk.parent: known[fk.parent] for fk in table.foreign_keys}),
                             f"judged-{name}")
        new[name] = q.canonical_rows(table, judged[name].where(F.size("rules") == 0))
        known[name] = old[name].select(table.key).unionByName(new[name].select(table.key))

    for level in load_levels():
        run_concurrently({name: (lambda n=name: judge(n)) for name in level})

    every = {name: old[name].unionByName(with_generated(new[name], RAW_TABLES[name])) for name in RAW_TABLES}
    lines = new["order_items"]
    records = mt.audit_log(mt.stock_audit(lines, every["products"], once=True), ntz(load_time) if load_time else F.localtimestamp(),
                           F.lit(actor) if actor is not None else F.current_user(), old["log_events"].select("log_id"))
    new["log_events"] = _once(records, "new-log-events")
    rebuild_tables(every | {
        "members": mt.apply_check_ins(every["members"], new["check_ins"], once=True),
        "products": store_products(mt.apply_stock(every["products"], lines, once=True)),
        "shop_orders": store_orders(mt.recompute_selected(every["shop_orders"], every["order_items"], lines.select("order_id"), once=True)),
        "log_events": old["log_events"].unionByName(new["log_events"]),
    } | {f"{name}_quarantine": rows.where(F.size("rules") > 0) for name, rows in judged.items()}
      | {name: rows for name, rows in receipts.items() if rows is not None}, out)

    def count(name: str, rows: DataFrame, column: str) -> DataFrame:
        return rows.select(F.lit(name).alias("table_name"), F.lit(column).alias("what"))

    marks = [count(name, rows, what) for what, tables in (("before", old), ("added", new)) for name, rows in tables.items()]
    marks += [count(name, rows.where(F.size("rules") > 0), "rejected") for name, rows in judged.items()]
    names = spark.createDataFrame([(name,) for name in ALL_TABLES], "table_name string")
    counted = reduce(DataFrame.unionByName, marks).groupBy("table_name").agg(
        *[F.count_if(F.col("what") == what).alias(f"rows_{what}") for what in ("before", "added", "rejected")])
    return names.join(counted, "table_name", "left").na.fill(0)
