"""Dense numbering of rows without sending a whole group to one task.

``row_number()`` over an unpartitioned window, or over a window whose group
holds a large share of the rows, runs in a single task. These operators keep
the work spread out instead:

1. range-partition the rows by (group, order) so a large group is cut into
   many partitions, each sorted;
2. number rows inside each partition;
3. count rows per (partition, group) - a table with at most one row per
   partition and group - and turn the counts into offsets with a running sum;
4. add each row's offset to its number inside the partition.

Range bounds come from sampling, so the partition a row lands in is only
stable for one materialisation. The locally numbered rows are therefore
written once with a reliable ``checkpoint()`` to the shared checkpoint folder,
and both the counts and the final join read that copy. The order must be
total (break ties with a key column) so every row gets one number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnstile.session import checkpoint_root

_PART = "_nb_part"
_LOCAL = "_nb_local"
_COUNT = "_nb_count"
_OFFSET = "_nb_offset"


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def number_rows(df: DataFrame, order_by: Sequence[str], name: str = "row_no",
                within: Sequence[str] = (), start: int = 1,
                partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1, 2, ... in ``order_by`` order, restarting for each ``within`` group."""
    within, order_by = list(within), list(order_by)
    n = partitions or _partitions(df)
    ranged = df.repartitionByRange(n, *within, *order_by).withColumn(_PART, F.spark_partition_id())
    if not within:
        # Position inside each sorted partition, from the partition-local id.
        local = (ranged.sortWithinPartitions(*order_by)
                 .withColumn(_LOCAL, F.monotonically_increasing_id()
                             - F.shiftleft(F.col(_PART).cast("bigint"), 33)))
    else:
        local = ranged.withColumn(
            _LOCAL, F.row_number().over(Window.partitionBy(_PART, *within).orderBy(*order_by)) - 1)
    checkpoint_root(df.sparkSession)
    local = local.checkpoint(eager=True)
    if not within:
        counts = local.groupBy(_PART).agg(F.count(F.lit(1)).alias(_COUNT))
    else:
        counts = local.groupBy(_PART, *within).agg(F.count(F.lit(1)).alias(_COUNT))
    before = Window.partitionBy(*within).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PART, *within,
                            F.coalesce(F.sum(_COUNT).over(before), F.lit(0)).alias(_OFFSET))
    if not within:
        # At most one row per partition: a bounded broadcast.
        offsets = F.broadcast(offsets)
    # Null-safe on the group columns, so a NULL group is numbered like any other.
    right = offsets.select(*[F.col(c).alias(f"_nb_r_{c}") for c in [_PART, *within]], _OFFSET)
    cond = [F.col(_PART) == F.col(f"_nb_r_{_PART}")]
    cond += [F.col(c).eqNullSafe(F.col(f"_nb_r_{c}")) for c in within]
    return (local.join(right, cond)
            .withColumn(name, (F.col(_OFFSET) + F.col(_LOCAL) + F.lit(start)).cast("bigint"))
            .drop(_PART, _LOCAL, _OFFSET, *[f"_nb_r_{c}" for c in [_PART, *within]]))


def assign_keys(batch: DataFrame, existing_ids: DataFrame, order_by: Sequence[str],
                name: str, preview: bool = False) -> DataFrame:
    """Auto-increment: dense ids above the largest existing id, in ``order_by`` order.

    ``existing_ids`` has one column of ids already in use; the largest is read
    through a scalar subquery, so no id list reaches the driver. With no
    existing ids the batch starts at 1. A ``preview`` numbers a handful of
    proposed rows in one task and writes nothing.
    """
    id_col = existing_ids.columns[0]
    base = existing_ids.select(F.coalesce(F.max(id_col), F.lit(0)).cast("bigint")).scalar()
    numbered = (batch.withColumn("_nb_rank", F.row_number().over(Window.orderBy(*order_by))) if preview
                else number_rows(batch, order_by, name="_nb_rank"))
    return (numbered
            .withColumn(name, base + F.col("_nb_rank"))
            .drop("_nb_rank"))
