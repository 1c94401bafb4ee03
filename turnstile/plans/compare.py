"""Two states of a store side by side, such as before and after a change."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIFFERENCES = "array<struct<name:string,old:string,new:string>>"


def compare_tables(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Rows that only one of two tables holds or that differ: (row_id, change, differences).

    Rows correspond by ``key``, which must be unique in each table. Columns that both tables have are compared;
    null equals null only. ``differences`` lists the columns that differ by name, with both values as text.
    """
    shared = sorted(set(before.columns) & set(after.columns) - {key})
    old, new = (rows.select(F.col(key).alias(side), F.struct(F.lit(0).alias(key), *shared).alias(f"{side}_row"))
                for rows, side in ((before, "old"), (after, "new")))
    both = old.join(new, F.col("old") == F.col("new"), "full_outer").where(~F.col("old_row").eqNullSafe(F.col("new_row")))
    changed = F.col("old").isNotNull() & F.col("new").isNotNull()
    pairs = [(F.col(f"old_row.`{c}`"), F.col(f"new_row.`{c}`"), c) for c in shared]
    differing = F.array_compact(F.array(*[
        F.when(~a.eqNullSafe(b), F.struct(F.lit(c).alias("name"), a.cast("string").alias("old"), b.cast("string").alias("new")))
        for a, b, c in pairs])) if pairs else F.array().cast(DIFFERENCES)
    return both.select(
        F.coalesce("old", "new").alias("row_id"),
        F.when(changed, "changed").when(F.col("new").isNull(), "removed").otherwise("added").alias("change"),
        F.when(changed, differing).otherwise(F.array().cast(DIFFERENCES)).alias("differences"))


def compare_stores(before: Mapping[str, DataFrame], after: Mapping[str, DataFrame], keys: Mapping[str, str]) -> DataFrame:
    """Everything that differs between two states of the tables named in ``keys``, which gives each table's key column.

    Returns (table_name, row_id, change, differences); see :func:`compare_tables`. A store compared with itself gives no row.
    """
    return reduce(DataFrame.unionByName, [
        compare_tables(before[name], after[name], key).select(F.lit(name).alias("table_name"), "*") for name, key in keys.items()])
