"""Defaults for columns a batch omits, and generated columns.

A column present in the batch keeps its values, NULLs included; only absent
columns are filled, with the declared constant or the load clock.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.functions import money
from turnstile.schema import NOW, Table


def apply_defaults(batch: DataFrame, table: Table, now: Column | None = None) -> DataFrame:
    """The batch with every declared column present, in declared order.

    ``now`` is the load clock for NOW defaults (the current local time when
    not given). Columns with no default are added as NULL.
    """
    clock = now if now is not None else F.localtimestamp()
    present = set(batch.columns)
    cols = []
    for c in table.columns:
        if c.name in present:
            cols.append(F.col(c.name).cast(c.type).alias(c.name))
        elif c.default is NOW:
            cols.append(clock.cast(c.type).alias(c.name))
        elif c.default is not None:
            cols.append(F.lit(c.default).cast(c.type).alias(c.name))
        else:
            cols.append(F.lit(None).cast(c.type).alias(c.name))
    return with_generated(batch.select(*cols), table)


def with_generated(df: DataFrame, table: Table) -> DataFrame:
    """Add the table's generated columns (order total, line total)."""
    if "total_amount" in table.generated:
        df = df.withColumn("total_amount", (F.col("subtotal") + F.col("tax_amount")).cast(money.AMOUNT))
    if "line_total" in table.generated:
        df = df.withColumn("line_total", money.line_total())
    return df


def append_rows(existing: DataFrame, table: Table, batch: DataFrame, now: Column | None = None) -> DataFrame:
    """Existing rows plus a batch naming any subset of columns (literal rows or a query result).

    The batch gets declared defaults for the columns it omits; both sides are
    aligned by column name. Keys are not assigned here: see
    :func:`turnstile.operators.numbering.assign_keys`.
    """
    filled = apply_defaults(batch, table, now).select(*existing.columns)
    return existing.unionByName(filled)
