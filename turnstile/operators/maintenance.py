"""Derived state kept current from change batches.

Each job aggregates the change batch first (map-side partial aggregation
collapses hot keys such as the walk-in guest account before the shuffle) and
only then joins the small per-key result to the table it updates. Copies of a
row delivered twice count once: batches are made distinct by their id first.
``once`` says that the rows hold no copies, as those of a store; they then
need not be moved to be compared.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.functions import audit, money
from turnstile.schema import TAX_RATE


def distinct_by(df: DataFrame, key: str, *cols: str, once: bool = False) -> DataFrame:
    """One row per id, keeping ``key`` and ``cols`` (all columns when none are named).

    Copies of a row are equal in every column, so keeping any one row per id
    is exact. The aggregation combines copies map-side (however many copies a
    row has, each map task sends at most one through the shuffle) and leaves
    the rows hash-partitioned by the id, so a following join or aggregation
    on the id needs no second shuffle.
    """
    frame = df.select(key, *cols) if cols else df
    return frame if once else frame.dropDuplicates([key])


def is_merch(category: Column | str = "category") -> Column:
    c = F.col(category) if isinstance(category, str) else category
    return F.lower(c) == "merch"


# ---------------------------------------------------------------- visits

def check_in_counts(check_ins: DataFrame, once: bool = False) -> DataFrame:
    """(member_id, new_visits): distinct check-ins per member, copies counted once."""
    return (distinct_by(check_ins, "check_in_id", "member_id", once=once)
            .groupBy("member_id").agg(F.count(F.lit(1)).alias("new_visits")))


def apply_check_ins(members: DataFrame, check_ins: DataFrame, once: bool = False) -> DataFrame:
    """Members with visit_count raised by their check-ins in the batch.

    Every check-in counts, whatever its time or day; check-ins of unknown
    members are ignored. All member columns are kept.
    """
    m = distinct_by(members, "member_id", once=once)
    return (m.join(check_in_counts(check_ins, once), "member_id", "left")
            .withColumn("visit_count",
                        (F.col("visit_count") + F.coalesce(F.col("new_visits"), F.lit(0))).cast("bigint"))
            .drop("new_visits")
            .select(*m.columns))


# ---------------------------------------------------------------- stock

def units_sold(items: DataFrame, once: bool = False) -> DataFrame:
    """(product_id, sold): quantity over distinct order lines per product."""
    return (distinct_by(items, "order_item_id", "product_id", "qty", once=once)
            .where(F.col("product_id").isNotNull())
            .groupBy("product_id").agg(F.sum("qty").cast("bigint").alias("sold")))


def apply_stock(products: DataFrame, items: DataFrame, once: bool = False) -> DataFrame:
    """Products with merchandise stock reduced by the quantities sold.

    Only Merch products move (category compared without case); every line
    counts whatever its order's status; stock has no floor. Adds ``sold``
    (NULL when nothing was sold) and keeps ``opening_stock``.
    """
    p = distinct_by(products, "product_id", once=once)
    sold = units_sold(items, once)
    return (p.join(sold, "product_id", "left")
            .withColumn("opening_stock", F.col("stock_qty"))
            .withColumn("stock_qty",
                        F.when(is_merch() & F.col("sold").isNotNull(),
                               F.col("stock_qty").cast("bigint") - F.col("sold"))
                        .otherwise(F.col("stock_qty").cast("bigint"))))


def stock_audit(items: DataFrame, products: DataFrame, once: bool = False) -> DataFrame:
    """One STOCK_DECREMENT record per distinct line of a Merch product.

    Columns: order_item_id, action, table_name, record_id (product id as
    text) and details (JSON with order_id, qty and order_item_id).
    """
    lines = distinct_by(items, "order_item_id", "order_id", "product_id", "qty", once=once)
    return audit_records(lines, products)


def audit_records(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Audit records of already distinct lines (also for streams, which cannot ``distinct``)."""
    merch = distinct_by(products, "product_id", "category").where(is_merch()).select("product_id")
    return (lines.join(merch, "product_id", "left_semi")
            .select("order_item_id",
                    F.lit(audit.STOCK_DECREMENT).alias("action"),
                    F.lit(audit.STOCK_TABLE).alias("table_name"),
                    F.col("product_id").cast("string").alias("record_id"),
                    audit.stock_details().alias("details")))


def audit_log(records: DataFrame, event_time: Column, actor: Column,
              existing_ids: DataFrame | None = None) -> DataFrame:
    """Stamp audit records as log_events rows with dense log ids in line order.

    Ids continue above the largest of ``existing_ids`` (a one-column frame of
    log ids already written), so appended batches never reuse an id.
    """
    from turnstile.operators.numbering import assign_keys, number_rows

    numbered = (assign_keys(records, existing_ids, ["order_item_id"], "log_id")
                if existing_ids is not None else number_rows(records, ["order_item_id"], name="log_id"))
    return (numbered
            .select("log_id", event_time.cast("timestamp_ntz").alias("event_time"),
                    actor.cast("string").alias("actor"), "action", "table_name", "record_id", "details"))


# ---------------------------------------------------------------- order totals

def order_subtotals(items: DataFrame, once: bool = False) -> DataFrame:
    """(order_id, line_subtotal, n_lines): sums of non-null line totals over distinct lines.

    ``line_subtotal`` is NULL for an order whose lines all lack a price.
    """
    lines = distinct_by(items, "order_item_id", "order_id", "qty", "unit_price", once=once)
    return (lines.groupBy("order_id")
            .agg(F.sum(money.line_amount()).alias("line_subtotal"),
                 F.count(F.lit(1)).alias("n_lines")))


def with_amounts(orders: DataFrame, subtotals: DataFrame, rate: Decimal = TAX_RATE, amount: str = money.AMOUNT) -> DataFrame:
    """Orders with subtotal, tax_amount and total_amount recomputed from their lines.

    An order with at least one priced line gets the sum of its line totals and
    the tax on it, rounded half up once per order; any other order keeps its
    stored amounts. ``total_amount`` is always subtotal plus tax. Amounts have
    the type ``amount``; reports take a wide one, which no raw line exceeds.
    """
    joined = orders.join(subtotals.select("order_id", "line_subtotal"), "order_id", "left")
    has_lines = F.col("line_subtotal").isNotNull()
    return (joined
            .withColumn("subtotal", F.when(has_lines, F.col("line_subtotal").cast(amount))
                        .otherwise(F.col("subtotal")))
            .withColumn("tax_amount", F.when(has_lines, money.tax_of("line_subtotal", rate, amount))
                        .otherwise(F.col("tax_amount")))
            .withColumn("total_amount", (F.col("subtotal") + F.col("tax_amount")).cast(amount))
            .drop("line_subtotal"))


def recompute_totals(orders: DataFrame, items: DataFrame, rate: Decimal = TAX_RATE, amount: str = money.AMOUNT,
                     once: bool = False) -> DataFrame:
    """Every distinct order with amounts recomputed from its distinct lines (idempotent)."""
    return with_amounts(distinct_by(orders, "order_id", once=once), order_subtotals(items, once), rate, amount)


def recompute_selected(orders: DataFrame, items: DataFrame, chosen: DataFrame,
                       rate: Decimal = TAX_RATE, once: bool = False) -> DataFrame:
    """Orders with amounts recomputed only for the ids in ``chosen`` (column order_id).

    Lines are narrowed to the chosen orders before aggregating, so the work
    grows with the choice, not with the whole line table. Orders without such
    lines keep their stored amounts.
    """
    picked_lines = items.join(chosen.select("order_id").distinct(), "order_id", "left_semi")
    return with_amounts(distinct_by(orders, "order_id", once=once), order_subtotals(picked_lines, once), rate)
