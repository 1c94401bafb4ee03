"""Changes to several tables of a store that take effect together, even if the job stops half-way.

The new rows of all tables are first written to the shared working folder. A
short table in the store then lists them, and only after that do the store's tables
change. A job that finds such a list starts by finishing it. One job at a
time may change a store.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.session import scratch_dir
from turnstile.sources.tables import read_store, read_store_if_present, write_table

OPEN_BATCH = "_open_batch"
# An empty key means that the rows replace the table, a null one that they replace the months they hold; others are appended.
STEPS = "folder string, table_name string, key array<string>"


def not_stored(spark: SparkSession, store: str, name: str, rows: DataFrame, *key: str) -> DataFrame:
    """Rows whose key is not in a written table yet, so that a replayed batch adds nothing. Null keys equal each other."""
    stored = read_store_if_present(spark, store, name, rows.select(*key).schema)
    if stored is None:
        return rows
    known = stored.select(*[F.col(k).alias(f"_stored_{k}") for k in key]).distinct()
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_stored_{k}")) for k in key])
    return rows.join(known, same, "left_anti")


def write_batch(spark: SparkSession, store: str, replaced: Mapping[str, DataFrame],
                appended: Mapping[str, tuple[DataFrame, list[str]]], months: Mapping[str, DataFrame] | None = None) -> None:
    """Replace some tables of a store and append to others, given new rows and the key that tells them apart.

    Tables in ``months`` lie in folders by their column ``ym``; only folders of months that the new rows hold are replaced.
    The rows may be computed from the tables that they change.
    """
    folder = scratch_dir(spark, "batch")
    changes = {name: (rows, []) for name, rows in replaced.items()} | dict(appended)
    changes |= {name: (rows, None) for name, rows in (months or {}).items()}
    for name, (rows, _) in changes.items():
        write_table(rows, folder, name)
    steps = [(folder, name, key) for name, (_, key) in changes.items()]
    write_table(spark.createDataFrame(steps, STEPS).coalesce(1), store, OPEN_BATCH)
    for _, name, key in steps:
        _change(read_store(spark, folder, name), store, name, key)
    _close(spark, store)


def finish_batch(spark: SparkSession, store: str) -> None:
    """Finish the changes of a job that stopped while it made them; do nothing if there are none."""
    steps = read_store_if_present(spark, store, OPEN_BATCH, STEPS)
    open_steps: Iterable = steps.collect() if steps is not None else []  # one row for each table
    for folder, name, key in open_steps:
        rows = read_store(spark, folder, name)
        _change(not_stored(spark, store, name, rows, *key) if key else rows, store, name, key)
    if open_steps:
        _close(spark, store)


def _change(rows: DataFrame, store: str, name: str, key: list[str] | None) -> None:
    if key is None:
        write_months(rows, store, name)
    else:
        write_table(rows, store, name, mode="append" if key else "overwrite")


def write_months(rows: DataFrame, store: str, name: str) -> None:
    """Write rows in folders by ``ym``, replacing only the months that they hold."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("ym").parquet(f"{store.rstrip('/')}/{name}")


def _close(spark: SparkSession, store: str) -> None:
    write_table(spark.createDataFrame([], STEPS), store, OPEN_BATCH)
