"""Validation of raw batches against the declared schema.

Every check runs on the whole batch at once and reports violations as rows
``(id, rule)``. Rule names are ``repeat``, ``null:C``, ``length:C``,
``range:C``, ``check:C``, ``label:C``, ``unique:K``, ``orphan:C`` and
``target`` (a review naming exactly the target its type says).

How the work is laid out:

* One aggregation counts the copies of each row and keeps one copy, in as many
  tasks as the batch needs, so that a larger batch takes more tasks, not more memory.
  The distinct rows are written once and every rule reads them from there.
* All single-row rules are evaluated in one projection into an array of rule
  names, then exploded: one scan, no per-rule pass.
* Unique keys group the folded key values and keep the lowest id; only
  groups of two or more are joined back.
* Foreign keys first reduce the child and parent columns to their distinct values, find
  the values no parent has, write those, and only then pick the child rows holding
  them, so the rows of a hot key never meet in one task.
* Where rows are kept with the rules that they break, the rules are worked out
  beside each row, so the rows are not moved again to meet their verdicts.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.functions.text import canonical_label, fold, is_label
from turnstile.schema import AMOUNT_12_2_MAX, UNSIGNED_MAX, Table
from turnstile.session import scratch_dir

COPIES = "_copies"
SENT_IDS = 500_000
ROWS_A_TASK = 1_000_000


@dataclass(frozen=True)
class UniqueKey:
    rule: str
    parts: Callable[[], list[Column]]


def _target_broken() -> Column:
    kind = F.lower("target_type")
    return (((kind == "class") & (F.col("class_id").isNull() | F.col("trainer_id").isNotNull()))
            | ((kind == "trainer") & (F.col("trainer_id").isNull() | F.col("class_id").isNotNull())))


# Rules beyond those the column declarations imply, by table.
EXTRA_RULES: dict[str, Callable[[], list[tuple[str, Column]]]] = {
    "gym_classes": lambda: [("check:end_time", F.col("end_time") <= F.col("start_time"))],
    "order_items": lambda: [("range:line_total",
                             F.col("qty").cast("decimal(20,0)") * F.col("unit_price") > F.lit(AMOUNT_12_2_MAX))],
    "reviews": lambda: [("check:rating", (F.col("rating") < 1) | (F.col("rating") > 5)),
                        ("target", _target_broken())],
}

UNIQUE_KEYS: dict[str, list[UniqueKey]] = {
    "products": [UniqueKey("unique:sku", lambda: [fold("sku")])],
    "members": [UniqueKey("unique:email", lambda: [fold("email")])],
    "class_bookings": [UniqueKey("unique:class_member", lambda: [F.col("class_id"), F.col("member_id")])],
    "reviews": [
        UniqueKey("unique:member_class",
                  lambda: [F.col("member_id"), F.lower("target_type"), F.col("class_id")]),
        UniqueKey("unique:member_trainer",
                  lambda: [F.col("member_id"), F.lower("target_type"), F.col("trainer_id")]),
    ],
}


def coerce_types(table: Table, text: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cast text input to the declared types; (typed rows, violations).

    Each column is cast with ``try_cast``: a value that is present but does
    not convert (a malformed date, a number out of range) becomes NULL in the
    typed rows and is reported as ``type:C`` against the row's id. Columns the
    input lacks are left out, for :func:`turnstile.operators.defaults.apply_defaults`.
    """
    present = [c for c in table.columns if c.name in text.columns]
    typed_cols = [F.col(c.name).try_cast(c.type).alias(c.name) for c in present]
    flags = [F.when(F.col(c.name).isNotNull() & F.col(c.name).try_cast(c.type).isNull(), F.lit(f"type:{c.name}"))
             for c in present]
    key = F.col(table.key).try_cast(table.columns[0].type).alias(table.key)
    bad = text.select(key, F.explode(F.array_compact(F.array(*flags))).alias("rule"))
    return text.select(*typed_cols), bad


def one_copy(table: Table, raw: DataFrame) -> DataFrame:
    """One row per id with the number of copies delivered.

    Copies are equal in every column, so grouping by all columns gives one
    row per id. A task holds its distinct rows in memory, so a batch of more than
    ``ROWS_A_TASK`` rows is first dealt out to enough tasks. All columns say
    where a row goes, so that rows without an id do not meet in one task.
    """
    count = raw.count()
    if count > ROWS_A_TASK:
        tasks = max(math.ceil(count / ROWS_A_TASK), int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        raw = raw.repartition(tasks, *table.column_names)
    return raw.groupBy(*table.column_names).agg(F.count(F.lit(1)).alias(COPIES))


def row_rules(table: Table) -> list[tuple[str, Column]]:
    """(rule, broken) pairs that need only the row itself."""
    rules: list[tuple[str, Column]] = [("repeat", F.col(COPIES) > 1)]
    for c in table.columns[1:]:
        col = F.col(c.name)
        if c.required:
            rules.append((f"null:{c.name}", col.isNull()))
        if c.max_len is not None:
            rules.append((f"length:{c.name}", F.char_length(col) > c.max_len))
        if c.unsigned:
            rules.append((f"range:{c.name}", (col < 0) | (col > UNSIGNED_MAX)))
        if c.non_negative:
            rules.append((f"check:{c.name}", col < 0))
        if c.labels:
            rules.append((f"label:{c.name}", col.isNotNull() & ~is_label(col, c.labels)))
    rules.extend(EXTRA_RULES.get(table.name, lambda: [])())
    return rules


def row_violations(table: Table, rows: DataFrame) -> DataFrame:
    """(id, rule) for every single-row rule broken, from one projection."""
    flags = [F.when(broken, F.lit(rule)) for rule, broken in row_rules(table)]
    return (rows.select(table.key, F.explode(F.array_compact(F.array(*flags))).alias("rule")))


def unique_violations(table: Table, rows: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """(id, rule) for every row but the lowest id among rows sharing a unique key.

    A key with a NULL part never collides. With ``existing`` (rows already
    in the store), a batch row whose key an existing row of another id holds
    breaks the rule too; the existing keys are reduced to distinct values
    before they meet the batch.
    """
    key = table.key
    frames = []
    for uk in UNIQUE_KEYS.get(table.name, []):
        parts = uk.parts()
        names = [f"_uk{i}" for i in range(len(parts))]
        not_null = F.expr(" AND ".join(f"{n} IS NOT NULL" for n in names))
        keyed = rows.select(key, *[p.alias(n) for p, n in zip(parts, names)]).where(not_null)
        groups = (keyed.groupBy(*names).agg(F.count(F.lit(1)).alias("_n"), F.min(key).alias("_keeper"))
                  .where(F.col("_n") >= 2))
        frames.append(keyed.join(groups, names)
                      .where(F.col(key) != F.col("_keeper"))
                      .select(key, F.lit(uk.rule).alias("rule")))
        if existing is not None:
            held = (existing.select(F.col(key).alias("_holder"), *[p.alias(n) for p, n in zip(parts, names)])
                    .where(not_null)
                    .groupBy(*names).agg(F.min("_holder").alias("_holder"), F.max("_holder").alias("_holder2")))
            clash = keyed.join(held, names).where((F.col(key) != F.col("_holder")) | (F.col(key) != F.col("_holder2")))
            frames.append(clash.select(key, F.lit(uk.rule).alias("rule")))
    out = _union(frames)
    return out.distinct() if out is not None and existing is not None else out


def taken_keys(table: Table, batch: DataFrame, stored: DataFrame) -> DataFrame:
    """(id, taken_by) for every batch row whose unique key a stored row or an earlier accepted batch row holds.

    ``batch`` has a boolean ``valid``: whether the row breaks no other rule. Of
    the valid rows that share a key no stored row has, the one with the lowest
    id takes it. A valid row has one unique key at most (a review has one target).
    """
    def keys(rows: DataFrame, *cols: str) -> DataFrame:
        return _union([rows.select(F.col(table.key).alias("id"), *cols, F.lit(uk.rule).alias("rule"),
                                   F.array(*[p.cast("string") for p in uk.parts()]).alias("parts"))
                       .where(~F.exists("parts", lambda p: p.isNull())) for uk in UNIQUE_KEYS[table.name]])

    claims = keys(batch, "valid")
    held = keys(stored).select("rule", "parts", F.col("id").alias("old"), F.lit(None).cast("bigint").alias("new"))
    first = held.unionByName(claims.select("rule", "parts", F.lit(None).cast("bigint").alias("old"),
                                           F.when(F.col("valid"), F.col("id")).alias("new")))
    first = first.groupBy("rule", "parts").agg(F.min("old").alias("old"), F.min("new").alias("new"))
    return (claims.join(first, ["rule", "parts"]).where(F.col("old").isNotNull() | (F.col("new") < F.col("id")))
            .groupBy(F.col("id").alias(table.key)).agg(F.min(F.coalesce("old", "new")).alias("taken_by")))


def judge_additions(table: Table, batch: DataFrame, stored: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct rows of a batch with ``rules``, the sorted rules that keep each out of the stored table, and ``taken_by``.

    Copies of a row count once. ``taken`` stands for a unique key that another row holds. The
    batch is written once, so that it is not worked out again for every rule.
    """
    from turnstile.sources.tables import read_store, write_table

    folder = scratch_dir(batch.sparkSession, f"additions-{table.name}")
    write_table(one_copy(table, batch), folder, "rows")
    judged = with_rules(table, read_store(batch.sparkSession, folder, "rows"), parents, ignore=("repeat",)).drop(COPIES)
    if table.name not in UNIQUE_KEYS:
        return judged.withColumn("taken_by", F.lit(None).cast("bigint"))
    taken = taken_keys(table, judged.withColumn("valid", F.size("rules") == 0), stored)
    return judged.join(taken, table.key, "left").withColumn("rules", F.when(
        F.col("taken_by").isNotNull(), F.array_append("rules", F.lit("taken"))).otherwise(F.col("rules")))


def missing_parents(child_values: DataFrame, parent_ids: DataFrame) -> DataFrame:
    """Distinct non-null values of the single column of ``child_values`` no parent id has.

    They are written once and read back. Up to ``SENT_IDS`` of them are marked to be sent to every task, so that
    child rows joined with them are not moved. A join with more shuffles both sides and nothing else,
    which lets adaptive execution split the partition of a parent with very many child rows.

    One aggregation over both columns finds them. An anti-join would run before the values are
    made distinct, and so move and sort one value for every child row.
    """
    col = child_values.columns[0]
    parent_col = parent_ids.columns[0]
    named = child_values.where(F.col(col).isNotNull()).withColumn("_held", F.lit(False))
    held = parent_ids.select(F.col(parent_col).alias(col), F.lit(True).alias("_held"))
    values = named.unionByName(held).groupBy(col).agg(F.max("_held").alias("_held"))
    return sent_if_few(values.where(~F.col("_held")).select(col), "missing-parents")


def sent_if_few(ids: DataFrame, label: str) -> DataFrame:
    """Rows about single ids, written once and read back; up to ``SENT_IDS`` of them are marked to be sent to every task."""
    from turnstile.sources.tables import read_store, write_table

    folder = scratch_dir(ids.sparkSession, label)
    write_table(ids, folder, "ids")
    written = read_store(ids.sparkSession, folder, "ids")
    return F.broadcast(written) if written.count() <= SENT_IDS else written


def with_rules(table: Table, rows: DataFrame, parents: Mapping[str, DataFrame], ignore: tuple[str, ...] = ()) -> DataFrame:
    """Distinct rows with ``rules``: the sorted rules that each breaks, except those about unique keys and those in ``ignore``."""
    columns = rows.columns
    flags = [F.when(broken, F.lit(rule)) for rule, broken in row_rules(table) if rule not in ignore]
    judged = rows
    for fk in table.foreign_keys:
        if fk.parent in parents:
            missing = missing_parents(rows.select(fk.column), parents[fk.parent].select(fk.parent_column))
            judged = judged.join(missing.withColumn(f"_no_{fk.column}", F.lit(True)), fk.column, "left")
            flags.append(F.when(F.col(f"_no_{fk.column}"), F.lit(f"orphan:{fk.column}")))
    return judged.select(*columns, F.sort_array(F.array_compact(F.array(*flags))).alias("rules"))


def orphan_violations(table: Table, rows: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """(id, rule) for every non-null foreign key naming no parent row."""
    frames = []
    for fk in table.foreign_keys:
        if fk.parent not in parents:
            continue
        parent_ids = parents[fk.parent].select(fk.parent_column)
        missing = missing_parents(rows.select(fk.column), parent_ids)
        frames.append(rows.select(table.key, fk.column)
                      .join(missing, fk.column, "left_semi")
                      .select(table.key, F.lit(f"orphan:{fk.column}").alias("rule")))
    return _union(frames)


def _union(frames: list[DataFrame]) -> DataFrame | None:
    out = None
    for f in frames:
        out = f if out is None else out.unionByName(f)
    return out


def violations(table: Table, raw: DataFrame, parents: Mapping[str, DataFrame] | None = None,
               rows: DataFrame | None = None, existing: DataFrame | None = None) -> DataFrame:
    """Every (id, rule) the raw batch breaks.

    ``parents`` maps parent table name to its rows; ``existing`` holds the
    table's rows already stored, for unique keys across batches.
    """
    rows = rows if rows is not None else one_copy(table, raw)
    frames = [row_violations(table, rows), unique_violations(table, rows, existing),
              orphan_violations(table, rows, parents or {})]
    return _union([f for f in frames if f is not None])


def canonical_rows(table: Table, rows: DataFrame) -> DataFrame:
    """Rows in declared column order with labels in their declared spelling."""
    cols = []
    for c in table.columns:
        expr = canonical_label(c.name, c.labels) if c.labels else F.col(c.name)
        cols.append(expr.alias(c.name))
    return rows.select(*cols)


def split(table: Table, raw: DataFrame, parents: Mapping[str, DataFrame] | None,
          workdir: str, ignore: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) rows of a raw batch, computed through ``workdir``.

    The batch is made distinct once and written to ``workdir/_distinct``,
    where every row is judged in place. Rejected
    rows (one copy per id, with the sorted list of rules they break) are
    written to ``workdir/rejected``; accepted rows are the remaining ids with
    canonical labels, left for the caller to write. Rules named in
    ``ignore`` do not reject a row (a load that merges copies ignores
    ``repeat``).
    """
    from turnstile.sources.tables import read_store, write_table

    spark = raw.sparkSession
    write_table(one_copy(table, raw), f"{workdir}/_distinct", table.name)
    rows = read_store(spark, f"{workdir}/_distinct", table.name)
    judged = with_rules(table, rows, parents or {}, ignore).drop(COPIES)
    if table.name in UNIQUE_KEYS:
        seconds = unique_violations(table, rows).groupBy(table.key).agg(F.collect_set("rule").alias("_taken"))
        judged = judged.join(sent_if_few(seconds, "taken-keys"), table.key, "left").withColumn(
            "rules", F.when(F.col("_taken").isNull(), F.col("rules")).otherwise(F.sort_array(F.concat("rules", "_taken")))).drop("_taken")
    write_table(judged.where(F.size("rules") > 0), f"{workdir}/rejected", table.name)
    return canonical_rows(table, judged.where(F.size("rules") == 0)), read_store(spark, f"{workdir}/rejected", table.name)


def target_verdict(target_type: Column | str = "target_type", class_id: Column | str = "class_id",
                   trainer_id: Column | str = "trainer_id") -> Column:
    """'accepted' when a review names exactly the target its type says, else 'rejected'.

    The type is compared without case; a type other than class or trainer is
    rejected.
    """
    def c(x):
        return F.col(x) if isinstance(x, str) else x

    kind = F.lower(c(target_type))
    ok = (((kind == "class") & c(class_id).isNotNull() & c(trainer_id).isNull())
          | ((kind == "trainer") & c(trainer_id).isNotNull() & c(class_id).isNull()))
    return F.when(F.coalesce(ok, F.lit(False)), F.lit("accepted")).otherwise(F.lit("rejected"))


def gate_review_changes(reviews: DataFrame, changes: DataFrame) -> DataFrame:
    """Judge each review as it would stand after ``changes`` are applied.

    ``changes`` holds (review_id, target_type, class_id, trainer_id), the new
    values of the changed reviews. Returns (review_id, changed, verdict) for
    every distinct review.
    """
    cols = ["target_type", "class_id", "trainer_id"]
    current = reviews.select("review_id", *cols).distinct()
    new = changes.select("review_id", *[F.col(x).alias(f"_new_{x}") for x in cols]).withColumn("_changed", F.lit(True))
    after = current.join(new, "review_id", "left")
    changed = F.coalesce(F.col("_changed"), F.lit(False))
    vals = [F.when(changed, F.col(f"_new_{x}")).otherwise(F.col(x)) for x in cols]
    return after.select("review_id", changed.alias("changed"), target_verdict(*vals).alias("verdict"))
