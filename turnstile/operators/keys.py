"""New keys for a batch of headers and their lines.

Headers get dense ids above the largest existing id; their lines follow the
header's new id and get dense line ids of their own, numbered in (new header
id, original line id) order. Numbering uses the skew-safe operator, so the
result does not depend on how the data is partitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.operators.numbering import assign_keys


def assign_header_ids(batch: DataFrame, existing_ids: DataFrame, order_by: list[str],
                      old: str = "order_id") -> DataFrame:
    """(old_<key>, new_<key>) for a batch of headers."""
    keyed = assign_keys(batch, existing_ids, order_by, "_new")
    return keyed.select(F.col(old).alias(f"old_{old}"), F.col("_new").alias(f"new_{old}"))


def link_children(lines: DataFrame, key_map: DataFrame, existing_line_ids: DataFrame,
                  parent: str = "order_id", line_key: str = "order_item_id") -> DataFrame:
    """(old_item_id, new_item_id, new_order_id) for the lines of newly keyed headers.

    ``key_map`` has (old_<parent>, new_<parent>); only lines naming a mapped
    header are keyed.
    """
    m = key_map.select(F.col(f"old_{parent}").alias(parent), F.col(f"new_{parent}"))
    linked = lines.select(line_key, parent).distinct().join(m, parent)
    keyed = assign_keys(linked, existing_line_ids, [f"new_{parent}", line_key], "_new_line")
    return keyed.select(F.col(line_key).alias("old_item_id"), F.col("_new_line").alias("new_item_id"),
                        F.col(f"new_{parent}").alias("new_order_id"))
