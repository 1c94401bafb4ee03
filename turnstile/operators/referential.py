"""Referential actions: deletes that follow restrict, cascade and set-null rules,
and key changes carried to every referring table.

Everything is expressed as joins between key sets and tables, driven by the
foreign keys declared in :mod:`turnstile.schema`:

* ``restrict``: a parent key named by a child row that stays is blocked;
* ``cascade``: child rows naming a deleted parent are deleted as well;
* ``set_null``: child rows naming a deleted parent keep their row with the
  key cleared.

Key sets stay DataFrames; only the number of newly blocked keys reaches the
driver, to decide whether another round is needed.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.schema import RAW_TABLES, children_of
from turnstile.session import checkpoint_root

Frames = Mapping[str, DataFrame]


def _keys(df: DataFrame, col: str, as_name: str = "_key") -> DataFrame:
    return df.select(F.col(col).alias(as_name)).where(F.col(as_name).isNotNull()).distinct()


def blocked_keys(tables: Frames, parent: str, keys: DataFrame,
                 deleted: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Keys of ``parent`` (column ``_key``) that a restricting child row still names.

    Child rows that are themselves being deleted (``deleted[child]`` holds
    their keys in ``_key``) do not block.
    """
    deleted = deleted or {}
    blocked = None
    for child, fk in children_of(parent):
        if fk.on_delete != "restrict" or child not in tables:
            continue
        rows = tables[child]
        if child in deleted:
            rows = rows.join(deleted[child], rows[RAW_TABLES[child].key] == deleted[child]["_key"], "left_anti")
        named = _keys(rows, fk.column)
        hit = keys.join(named, "_key", "left_semi")
        blocked = hit if blocked is None else blocked.unionByName(hit)
    if blocked is None:
        return keys.limit(0)
    return blocked.distinct()


def cascade_closure(tables: Frames, requests: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Keys deleted per table when ``requests`` are deleted and cascades are followed.

    ``requests`` maps a table to a one-column frame of keys (``_key``). The
    foreign-key graph is acyclic, so following it in declaration order
    reaches every cascaded row in one pass.
    """
    closure: dict[str, DataFrame] = {t: k.select("_key").distinct() for t, k in requests.items()}
    for parent in RAW_TABLES:
        if parent not in closure:
            continue
        for child, fk in children_of(parent):
            if fk.on_delete != "cascade" or child not in tables:
                continue
            child_key = RAW_TABLES[child].key
            rows = tables[child].select(child_key, fk.column)
            hit = (rows.join(closure[parent], rows[fk.column] == closure[parent]["_key"], "left_semi")
                   .select(F.col(child_key).alias("_key")))
            closure[child] = (closure[child].unionByName(hit) if child in closure else hit).distinct()
    return closure


def apply_deletes(tables: Frames, closure: Mapping[str, DataFrame], requests: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """New tables: deleted rows removed, set-null keys of deleted parents cleared.

    ``closure`` holds all deleted keys that follow from ``requests``. Cascaded rows are found by the parent that they
    name, since deleted parents are far fewer than their child rows.
    """
    out = dict(tables)
    for name, keys in requests.items():
        if name in out:
            out[name] = _without(out[name], RAW_TABLES[name].key, keys)
    for parent, keys in closure.items():
        for child, fk in children_of(parent):
            if fk.on_delete == "cascade" and child in out:
                out[child] = _without(out[child], fk.column, keys)
    for parent, keys in closure.items():
        for child, fk in children_of(parent):
            if fk.on_delete != "set_null" or child not in out:
                continue
            gone = keys.select(F.col("_key").alias("_gone")).withColumn("_hit", F.lit(True))
            df = out[child]
            cols = df.columns
            df = df.join(gone, df[fk.column] == gone["_gone"], "left")
            out[child] = df.select(*[
                F.when(F.col("_hit"), F.lit(None).cast(df.schema[c].dataType)).otherwise(F.col(c)).alias(c)
                if c == fk.column else F.col(c) for c in cols])
    return out


def _without(rows: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    return rows.join(keys, rows[column] == keys["_key"], "left_anti")


def delete_to_fixpoint(tables: Frames, requests: Mapping[str, DataFrame]
                       ) -> tuple[dict[str, DataFrame], dict[str, DataFrame], dict[str, DataFrame]]:
    """Apply a mix of delete requests until nothing more changes.

    Each round cascades the surviving requests, then blocks every requested
    key that a row outside the deletion still names through a restricting
    key. Blocking only removes deletions, so the rounds end when none is left
    to block. Returns
    (new tables, deleted keys per table, blocked keys per table).
    """
    checkpoint_root(next(iter(tables.values())).sparkSession)
    pending = {t: k.select("_key").distinct() for t, k in requests.items()}
    blocked_all = {t: k.limit(0) for t, k in pending.items()}
    while True:
        closure = cascade_closure(tables, pending)
        newly = {}
        count = 0
        for parent, keys in closure.items():
            hit = blocked_keys(tables, parent, keys, closure).checkpoint(eager=True)
            n = hit.count()
            if not n:
                continue
            if parent not in pending:
                raise ValueError(f"a cascaded delete of {parent} is restricted; request its parent keys instead")
            newly[parent] = hit
            count += n
        if not count:
            return apply_deletes(tables, closure, pending), closure, blocked_all
        for t, hit in newly.items():
            pending[t] = pending[t].join(hit, "_key", "left_anti").checkpoint(eager=True)
            blocked_all[t] = blocked_all[t].unionByName(hit)


def update_keys(tables: Frames, table: str, key_map: DataFrame) -> dict[str, DataFrame]:
    """Carry a key change (``old_key`` to ``new_key``) to the table and every child.

    Children follow through their foreign keys; tables outside the declared
    keys (the audit log) keep the old ids.
    """
    out = dict(tables)
    m = key_map.select("old_key", "new_key")

    def remap(df: DataFrame, col: str) -> DataFrame:
        cols = df.columns
        j = df.join(m, df[col] == m["old_key"], "left")
        return j.select(*[F.coalesce(F.col("new_key"), F.col(c)).alias(c) if c == col else F.col(c)
                          for c in cols])

    out[table] = remap(out[table], RAW_TABLES[table].key)
    for child, fk in children_of(table):
        if child in out:
            out[child] = remap(out[child], fk.column)
    return out
