"""Edits of stored reviews: several changes of one row reduce to the last valid one."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.functions.text import canonical_label
from turnstile.operators import quality as q
from turnstile.operators.maintenance import distinct_by
from turnstile.schema import REVIEW_CHANGES, REVIEW_TARGETS, REVIEWS
from turnstile.session import scratch_dir
from turnstile.sources.batches import finish_batch, not_stored, write_batch
from turnstile.sources.tables import Tables, read_store, read_store_if_present, read_table, write_table

EDITED = ["target_type", "class_id", "trainer_id", "rating", "comment"]
# The rules of reviews that concern the edited columns, with the change as the row that breaks them.
_RULES = replace(REVIEWS, columns=(REVIEW_CHANGES.columns[0], *(REVIEWS.col(c) for c in EDITED)),
                 foreign_keys=tuple(fk for fk in REVIEWS.foreign_keys if fk.column in EDITED))
_WHEN = "changed_at", "change_id"


def _same_target(*prefixes: str):
    """Whether two rows name the same class or trainer; prefixes tell their columns apart."""
    left, right = prefixes
    return ((F.lower(f"{left}target_type") == F.lower(f"{right}target_type"))
            & F.col(f"{left}class_id").eqNullSafe(F.col(f"{right}class_id"))
            & F.col(f"{left}trainer_id").eqNullSafe(F.col(f"{right}trainer_id")))


def judge_edits(reviews: DataFrame, changes: DataFrame, classes: DataFrame, trainers: DataFrame,
                decided: DataFrame | None = None) -> DataFrame:
    """Distinct changes with the sorted ``rules`` that each breaks, and whether it ``counts`` and is ``applied``.

    A change counts if it is the last valid one of its review and later than those that ``decided``
    (review_id, changed_at, change_id) holds. It is not applied if it moves the review to
    a target that the member rates already, or that an earlier counting change gives to another review.
    """
    rows = distinct_by(changes, "change_id")
    bad = q.row_violations(_RULES, rows.withColumn(q.COPIES, F.lit(1))).unionByName(
        q.orphan_violations(_RULES, rows, {"gym_classes": classes, "trainers": trainers})).unionByName(
        rows.join(reviews, "review_id", "left_anti").select("change_id", F.lit("orphan:review_id").alias("rule")))
    judged = rows.join(bad.groupBy("change_id").agg(F.sort_array(F.collect_set("rule")).alias("rules")), "change_id", "left")

    last = judged.where("rules IS NULL").groupBy("review_id").agg(F.max(F.struct(*_WHEN)).alias("last"))
    if decided is not None:
        earlier = decided.groupBy("review_id").agg(F.max(F.struct(*_WHEN)).alias("earlier"))
        last = last.join(earlier, "review_id", "left").where(F.col("earlier").isNull() | (F.col("last") > F.col("earlier")))
    counting = judged.join(last.select(F.col("last.change_id").alias("change_id")), "change_id", "left_semi")

    old = reviews.select("review_id", "member_id", *[F.col(c).alias(f"old_{c}") for c in EDITED[:3]])
    moves = counting.select("change_id", "review_id", *EDITED[:3]).join(old, "review_id").where(
        ~F.coalesce(_same_target("", "old_"), F.lit(False)))
    target = [F.lower("target_type").alias("kind"), F.coalesce("class_id", "trainer_id").alias("target")]  # a valid change has one
    moves = moves.select("change_id", "member_id", *target)
    held = reviews.where(q.target_verdict() == "accepted").select("member_id", *target).distinct()
    first = moves.groupBy("member_id", "kind", "target").agg(F.min("change_id").alias("first"))
    taken = moves.join(held, ["member_id", "kind", "target"], "left_semi").select("change_id").unionByName(
        moves.join(first, ["member_id", "kind", "target"]).where("change_id > first").select("change_id")).distinct()

    return (judged.join(counting.select("change_id", F.lit(True).alias("counts")), "change_id", "left")
            .join(taken.withColumn("taken", F.lit(True)), "change_id", "left")
            .withColumn("counts", F.coalesce("counts", F.lit(False)))
            .withColumn("applied", F.col("counts") & F.col("taken").isNull())
            .withColumn("rules", F.when(F.col("taken"), F.array(F.lit("taken"))).otherwise(F.coalesce("rules", F.array().cast("array<string>"))))
            .drop("taken"))


def apply_review_changes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply the edits in ``review_changes`` to the reviews, whatever order they come in.

    Writes under ``out`` the changed ``reviews``, the changes that decided (``review_edits``), and
    those set aside with the rules they break (``review_changes_quarantine``). Given an ``out`` that holds
    reviews, goes on from these: the same edits again change nothing, and an edit older than the one applied is ignored.
    Returns every review as it stands, with the ``change_id`` applied last.
    """
    out = out or scratch_dir(spark, "review-edits")
    finish_batch(spark, out)
    db = Tables(spark, root)
    stored = read_store_if_present(spark, out, "reviews")
    reviews = distinct_by(db.reviews, "review_id") if stored is None else stored
    decided = read_store_if_present(spark, out, "review_edits")
    folder = scratch_dir(spark, "judged-edits")
    write_table(judge_edits(reviews, read_table(spark, root, "review_changes", REVIEW_CHANGES), db.gym_classes, db.trainers, decided),
                folder, "changes")
    judged = read_store(spark, folder, "changes")

    new = judged.where("applied").select("review_id", F.lit(True).alias("edited"), *[
        (canonical_label(c, REVIEW_TARGETS) if c == "target_type" else F.col(c)).alias(f"new_{c}") for c in EDITED])
    changed = reviews.join(new, "review_id", "left").select(*[
        F.when(F.col("edited"), F.col(f"new_{c}")).otherwise(F.col(c)).alias(c) if c in EDITED else F.col(c) for c in REVIEWS.column_names])
    edits = judged.where("counts").select("change_id", "review_id", "changed_at", "applied")
    aside = judged.where(F.size("rules") > 0).drop("counts", "applied")
    write_batch(spark, out, {"reviews": changed}, {
        "review_edits": (not_stored(spark, out, "review_edits", edits, "change_id"), ["change_id"]),
        "review_changes_quarantine": (not_stored(spark, out, "review_changes_quarantine", aside, "change_id"), ["change_id"])})
    applied = read_store(spark, out, "review_edits").where("applied").groupBy("review_id").agg(F.max(F.struct(*_WHEN))["change_id"].alias("change_id"))
    return read_store(spark, out, "reviews").select("review_id", *EDITED).join(applied, "review_id", "left")
