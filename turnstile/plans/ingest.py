"""Validated ingest of raw batches into the gym store.

``validate_<table>`` reports every rule a raw table breaks. The ingest jobs
build on it:

* ``ingest_quarantine`` splits every table into accepted rows and a
  quarantine of rejected rows with their rules;
* ``ingest_strict`` loads a table only when it breaks nothing, as a
  rejected statement changes nothing;
* ``load_gym_store`` validates parents before children (a foreign key must
  name an accepted parent), applies check-ins and stock, totals the orders,
  writes the audit log and all eleven tables;
* ``record_check_ins`` and ``record_sales`` take one batch of arrivals or
  sales into an existing store, refusing to count a replayed batch twice;
* ``place_orders`` books new sales named by SKU into a store, giving them
  ids and catalogue prices first.

Foreign-key checks against parents read the written parent tables, so each
table's plan stays short however many tables come before it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.functions import money, ntz
from turnstile.functions.text import fold
from turnstile.operators import maintenance as mt
from turnstile.operators import quality as q
from turnstile.operators.defaults import apply_defaults
from turnstile.operators.numbering import assign_keys
from turnstile.plans.derived import store_orders, store_products
from turnstile.schema import CHECK_INS, ORDER_ITEMS, RAW_TABLES, SHOP_ORDERS, Table, foreign_keys, load_levels
from turnstile.session import checkpoint_root, run_concurrently, scratch_dir
from turnstile.sources.batches import finish_batch, not_stored, write_batch
from turnstile.sources.tables import Tables, read_store, read_store_if_present, rebuild_tables, write_table


def _rows_once(db: Tables, table: Table, folder: str) -> DataFrame:
    """One copy of each raw row, written so that every rule reads only its columns of it."""
    write_table(q.one_copy(table, db[table.name]), f"{folder}/_distinct", table.name)
    return read_store(db.spark, f"{folder}/_distinct", table.name)


def _validate(spark: SparkSession, root: str, name: str) -> DataFrame:
    db = Tables(spark, root)
    table = RAW_TABLES[name]
    parents = {fk.parent: db[fk.parent] for fk in table.foreign_keys}
    several_reads = table.foreign_keys or name in q.UNIQUE_KEYS
    rows = _rows_once(db, table, scratch_dir(spark, f"validate-{name}")) if several_reads else None
    return q.violations(table, db[name], parents, rows).orderBy(table.key, "rule")


def validate_plans(spark: SparkSession, root: str) -> DataFrame:
    """Every rule a raw plans row breaks: (plan_id, rule)."""
    return _validate(spark, root, "plans")


def validate_products(spark: SparkSession, root: str) -> DataFrame:
    """Every rule a raw catalogue row breaks, duplicate SKUs included: (product_id, rule)."""
    return _validate(spark, root, "products")


def validate_trainers(spark: SparkSession, root: str) -> DataFrame:
    """Every rule a raw trainers row breaks: (trainer_id, rule)."""
    return _validate(spark, root, "trainers")


def validate_gym_classes(spark: SparkSession, root: str) -> DataFrame:
    """Every rule a raw class row breaks, times, labels and unknown trainers included."""
    return _validate(spark, root, "gym_classes")


def validate_members(spark: SparkSession, root: str) -> DataFrame:
    """Every rule a raw members row breaks, repeated e-mails without case or accents included."""
    return _validate(spark, root, "members")


def validate_class_bookings(spark: SparkSession, root: str) -> DataFrame:
    """Every rule a raw booking breaks, second bookings of a member into a class included."""
    return _validate(spark, root, "class_bookings")


def validate_check_ins(spark: SparkSession, root: str) -> DataFrame:
    """Every rule a raw check-in breaks: (check_in_id, rule)."""
    return _validate(spark, root, "check_ins")


def validate_shop_orders(spark: SparkSession, root: str) -> DataFrame:
    """Every rule a raw order header breaks: (order_id, rule)."""
    return _validate(spark, root, "shop_orders")


def validate_order_items(spark: SparkSession, root: str) -> DataFrame:
    """Every rule a raw order line breaks: (order_item_id, rule)."""
    return _validate(spark, root, "order_items")


def validate_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Every rule a raw review breaks, the review-target rule included: (review_id, rule)."""
    return _validate(spark, root, "reviews")


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Every child row whose non-null foreign key names no parent row, across all keys.

    Returns (table_name, column_name, row_id, missing_id); copies of a child
    row give one row. Each key is checked by reducing the child column to
    its distinct values, finding those no parent has, and only then picking
    the child rows that hold them. Copies are merged last, over all keys at
    once, so that no key's join has to keep its rows together.
    """
    db = Tables(spark, root)
    keys = {(child, fk.column): fk for child, fk in foreign_keys()}
    missing = run_concurrently({(child, column): (lambda c=child, k=fk: q.missing_parents(
        db[c].select(k.column), db[k.parent].select(k.parent_column))) for (child, column), fk in keys.items()})
    frames = [db[child].join(ids, column, "left_semi").select(
        F.lit(child).alias("table_name"), F.lit(column).alias("column_name"),
        F.col(RAW_TABLES[child].key).alias("row_id"), F.col(column).alias("missing_id")) for (child, column), ids in missing.items()]
    return _union_all(frames).distinct().orderBy("table_name", "column_name", "row_id")


def _tagged(table: Table, bad: DataFrame) -> DataFrame:
    return bad.select(F.lit(table.name).alias("table_name"), F.col(table.key).alias("row_id"), "rule")


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def ingest_quarantine(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Split every raw table into accepted rows and a quarantine; return the quarantine.

    Foreign keys are checked against the raw parent tables as read. Accepted
    rows are written one copy per id with canonical labels under
    ``out/accepted/<table>``; rejected rows with their rules under
    ``out/rejected/<table>``; the quarantine (table_name, row_id, rule)
    under ``out/quarantine``.
    """
    db = Tables(spark, root)
    out = out or scratch_dir(spark, "ingest-quarantine")

    def one(name: str) -> DataFrame:
        table = RAW_TABLES[name]
        parents = {fk.parent: db[fk.parent] for fk in table.foreign_keys}
        accepted, rejected = q.split(table, db[name], parents, out)
        write_table(accepted, f"{out}/accepted", name)
        return _tagged(table, rejected.select(table.key, F.explode("rules").alias("rule")))

    # Parents are the raw tables as read, so every table is independent.
    done = run_concurrently({name: (lambda n=name: one(n)) for name in RAW_TABLES})
    tagged = [done[name] for name in RAW_TABLES]
    write_table(_union_all(tagged), out, "quarantine")
    return read_store(spark, out, "quarantine").orderBy("table_name", "row_id", "rule")


def ingest_strict(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load each raw table only when it breaks no rule; otherwise fail it with a reason.

    Returns (table_name, violations, verdict, first_rule). A failed table
    writes nothing; a loaded table is written whole, one copy per id.
    """
    db = Tables(spark, root)
    out = out or scratch_dir(spark, "ingest-strict")
    rows = run_concurrently({name: (lambda t=table: _rows_once(db, t, out)) for name, table in RAW_TABLES.items()})
    summaries = []
    for name, table in RAW_TABLES.items():
        parents = {fk.parent: db[fk.parent] for fk in table.foreign_keys}
        bad = q.violations(table, db[name], parents, rows[name])
        summaries.append(bad.agg(F.lit(name).alias("table_name"),
                                 F.count(F.lit(1)).alias("violations"),
                                 F.min("rule").alias("first_rule")))
    summary = _union_all(summaries).select(
        "table_name", "violations",
        F.when(F.col("violations") == 0, F.lit("loaded")).otherwise(F.lit("failed")).alias("verdict"),
        "first_rule")
    write_table(summary, out, "load_report")
    report = read_store(spark, out, "load_report")
    # One row per table: the verdicts decide which tables are written.
    loaded = [row.table_name for row in report.where(F.col("verdict") == "loaded").select("table_name").collect()]

    def load(name: str) -> str:
        return write_table(q.canonical_rows(RAW_TABLES[name], rows[name]), f"{out}/store", name)

    run_concurrently({name: (lambda n=name: load(n)) for name in loaded})
    return report.orderBy("table_name")


def _generated(name: str, df: DataFrame) -> DataFrame:
    if name == "order_items":
        return df.withColumn("line_total", money.line_total())
    return df


def load_gym_store(spark: SparkSession, root: str, out: str | None = None,
                   load_time: dt.datetime | None = None, actor: str | None = None) -> DataFrame:
    """Validate all raw tables in foreign-key order and write the eleven store tables.

    Copies of a row merge: one copy is judged by every other rule and the
    rest are dropped. Returns (table_name, rows_in, rows_written,
    rows_rejected) per written table, where rows_in counts raw rows with
    their copies. Rerunning on the same input and ``out`` replaces the store
    with the same tables.
    """
    db = Tables(spark, root)
    out = out or scratch_dir(spark, "gym-store")
    staged = f"{out}/_staged"
    # Tables whose accepted rows change further (counters, stock, totals, line totals).
    derived = {"members", "products", "shop_orders", "order_items"}
    home = {name: (staged if name in derived else out) for name in RAW_TABLES}

    def one(name: str) -> None:
        table = RAW_TABLES[name]
        parents = {fk.parent: read_store(spark, home[fk.parent], fk.parent) for fk in table.foreign_keys}
        # Copies of a row merge: one copy is judged, the rest are dropped.
        accepted, _ = q.split(table, db[name], parents, out, ignore=("repeat",))
        write_table(accepted, home[name], name)

    # Tables of one level only name parents of earlier levels, already written.
    for level in load_levels():
        run_concurrently({name: (lambda n=name: one(n)) for name in level})

    st = {name: read_store(spark, staged, name) for name in derived}
    clock = ntz(load_time) if load_time else F.localtimestamp()
    who = F.lit(actor) if actor is not None else F.current_user()
    final = {
        "members": mt.apply_check_ins(st["members"], read_store(spark, out, "check_ins"), once=True),
        "products": store_products(mt.apply_stock(st["products"], st["order_items"], once=True)),
        "shop_orders": store_orders(mt.recompute_totals(st["shop_orders"], st["order_items"], once=True)),
        "order_items": _generated("order_items", st["order_items"]),
        "log_events": mt.audit_log(mt.stock_audit(st["order_items"], st["products"], once=True), clock, who),
    }
    rebuild_tables(final, out)

    parts = []
    for name in [*RAW_TABLES, "log_events"]:
        written = read_store(spark, out, name).agg(F.lit(name).alias("table_name"),
                                                   F.lit(0).cast("bigint").alias("rows_in"),
                                                   F.count(F.lit(1)).alias("rows_written"),
                                                   F.lit(0).cast("bigint").alias("rows_rejected"))
        parts.append(written)
        if name in RAW_TABLES:
            # rows_in counts raw rows with their copies, from the distinct copy's counters.
            parts.append(read_store(spark, f"{out}/_distinct", name).agg(
                F.lit(name).alias("table_name"), F.coalesce(F.sum(q.COPIES), F.lit(0)).cast("bigint").alias("rows_in"),
                F.lit(0).cast("bigint").alias("rows_written"), F.lit(0).cast("bigint").alias("rows_rejected")))
            parts.append(read_store(spark, f"{out}/rejected", name).agg(
                F.lit(name).alias("table_name"), F.lit(0).cast("bigint").alias("rows_in"),
                F.lit(0).cast("bigint").alias("rows_written"), F.count(F.lit(1)).alias("rows_rejected")))
    report = (_union_all(parts).groupBy("table_name")
              .agg(*[F.sum(c).cast("bigint").alias(c) for c in ("rows_in", "rows_written", "rows_rejected")]))
    write_table(report, out, "_load_report")
    return read_store(spark, out, "_load_report").orderBy("table_name")


def _base(spark: SparkSession, store: str, name: str, raw: DataFrame) -> DataFrame:
    """The store's current table when it exists, else the raw table."""
    current = read_store_if_present(spark, store, name)
    return current if current is not None else raw


def check_in_rules() -> list[tuple[str, Column]]:
    """Rules an arriving check-in must meet: a time, a short location and a known member."""
    return [("null:check_in_time", F.col("check_in_time").isNull()),
            ("length:location", F.char_length("location") > CHECK_INS.col("location").max_len),
            ("orphan:member_id", F.col("_orphan").isNotNull())]


def split_check_ins(batch: DataFrame, members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, quarantined) check-ins; copies are merged, each id judged once.

    Unknown members are found among the distinct member ids of the batch
    first, so the check-ins themselves only meet that small set.
    """
    rows = q.one_copy(CHECK_INS, batch).drop(q.COPIES)
    missing = (q.missing_parents(batch.select("member_id"), members.select("member_id"))
               .withColumn("_orphan", F.lit(True)))
    flagged = rows.join(missing, "member_id", "left")
    flags = [F.when(broken, F.lit(rule)) for rule, broken in check_in_rules()]
    flagged = flagged.withColumn("rules", F.array_compact(F.array(*flags))).drop("_orphan")
    accepted = flagged.where(F.size("rules") == 0).drop("rules").select(*CHECK_INS.column_names)
    quarantined = flagged.where(F.size("rules") > 0).select(*CHECK_INS.column_names, "rules")
    return accepted, quarantined


def with_new_rows(stored: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Stored rows and those of the batch whose key the store lacks."""
    new = batch.join(stored.select(key), key, "left_anti")
    return stored.unionByName(new.select(*[F.col(c) for c in stored.columns if c in new.columns]), allowMissingColumns=True)


def record_check_ins(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Take a batch of door check-ins into the store and bring visit counters up to date.

    Accepted check-ins are appended to ``out/check_ins``; rejected ones go to
    ``out/check_ins_quarantine`` with their rules; ``out/members`` gets the
    new counts. Check-ins already in the store are skipped, so a replayed
    batch is not counted twice. If a run stops half-way, the next one finishes its changes first.
    """
    db = Tables(spark, root)
    out = out or scratch_dir(spark, "record-check-ins")
    finish_batch(spark, out)
    members = with_new_rows(_base(spark, out, "members", db.members), mt.distinct_by(db.members, "member_id"), "member_id")
    accepted, quarantined = split_check_ins(db.check_ins, members)
    quarantined = not_stored(spark, out, "check_ins_quarantine", quarantined, "check_in_id")
    seen = read_store_if_present(spark, out, "check_ins")
    if seen is not None:
        accepted = accepted.join(seen.select("check_in_id"), "check_in_id", "left_anti")
    checkpoint_root(spark)
    accepted = accepted.checkpoint(eager=True)
    write_batch(spark, out, {"members": mt.apply_check_ins(members, accepted)}, {
        "check_ins": (accepted.select(*CHECK_INS.column_names), ["check_in_id"]),
        "check_ins_quarantine": (quarantined, ["check_in_id"])})
    return read_store(spark, out, "members").select("member_id", "visit_count").orderBy("member_id")


def record_sales(spark: SparkSession, root: str, out: str | None = None,
                 load_time: dt.datetime | None = None, actor: str | None = None) -> DataFrame:
    """Book a batch of orders and lines: validate, add, reduce stock, audit and total.

    An order is accepted when it breaks no order rule; a line when it breaks
    no line rule and its order is accepted. Copies of a row merge into one,
    judged once. Returns one row per accepted order: order_id, member_id,
    n_lines, subtotal, tax_amount, total_amount.
    """
    db = Tables(spark, root)
    out = out or scratch_dir(spark, "record-sales")
    finish_batch(spark, out)
    return book_sales(spark, out, db.shop_orders, db.order_items,
                      _base(spark, out, "members", db.members), _base(spark, out, "products", db.products),
                      load_time, actor)


def book_sales(spark: SparkSession, out: str, orders: DataFrame, items: DataFrame, members: DataFrame,
               products: DataFrame, load_time: dt.datetime | None = None, actor: str | None = None,
               requests: DataFrame | None = None, quarantines: dict | None = None) -> DataFrame:
    """Validate and book order headers and lines into the store at ``out``.

    Orders and lines already in the store are skipped, so a replayed batch
    changes nothing. Accepted orders and lines are appended (lines with their
    line total, orders with recomputed amounts), rejected ones go to the
    quarantine tables with their rules, merchandise stock is reduced, and one
    audit record per merchandise line is appended with log ids above the
    existing ones. All tables change as one batch (see :mod:`turnstile.sources.batches`), together with
    ``placed_sales``, if ``requests`` gives the ``sale_ref`` of each order, and with further ``quarantines``.
    """
    work = scratch_dir(spark, "book-sales-work")
    orders_ok, orders_bad = q.split(SHOP_ORDERS, orders, {"members": members}, work, ignore=("repeat",))
    booked_orders = read_store_if_present(spark, out, "shop_orders")
    known_orders = orders.select("order_id")
    if booked_orders is not None:
        known_orders = known_orders.unionByName(booked_orders.select("order_id"))
    lines_ok, lines_bad = q.split(ORDER_ITEMS, items, {"shop_orders": known_orders, "products": products}, work,
                                  ignore=("repeat",))
    if booked_orders is not None:
        orders_ok = orders_ok.join(booked_orders.select("order_id"), "order_id", "left_anti")
    booked_lines = read_store_if_present(spark, out, "order_items")
    if booked_lines is not None:
        lines_ok = lines_ok.join(booked_lines.select("order_item_id"), "order_item_id", "left_anti")
    checkpoint_root(spark)
    orders_ok = orders_ok.checkpoint(eager=True)
    order_ids = orders_ok.select("order_id")
    if booked_orders is not None:  # a later line of an order booked before
        order_ids = order_ids.unionByName(booked_orders.select("order_id"))
    orphaned = (lines_ok.join(order_ids, "order_id", "left_anti")
                .withColumn("rules", F.array(F.lit("rejected:order_id"))))
    lines_ok = lines_ok.join(order_ids, "order_id", "left_semi").checkpoint(eager=True)

    all_lines, untouched = lines_ok, None
    if booked_orders is not None and booked_lines is not None:
        touched = lines_ok.join(booked_orders, "order_id", "left_semi").select("order_id").distinct().checkpoint(eager=True)
        if not touched.isEmpty():
            columns = ["order_item_id", "order_id", "qty", "unit_price"]
            all_lines = lines_ok.select(*columns).unionByName(
                booked_lines.join(touched, "order_id", "left_semi").select(*columns))
            again = booked_orders.join(touched, "order_id", "left_semi")
            untouched = booked_orders.join(touched, "order_id", "left_anti")
            orders_ok = orders_ok.unionByName(again.select(*orders_ok.columns))
    subtotals = mt.order_subtotals(all_lines)
    totals = mt.with_amounts(orders_ok, subtotals).join(
        subtotals.select("order_id", "n_lines"), "order_id", "left").checkpoint(eager=True)
    new_products = store_products(mt.apply_stock(products, lines_ok))
    clock = ntz(load_time) if load_time else F.localtimestamp()
    who = F.lit(actor) if actor is not None else F.current_user()
    logs = read_store_if_present(spark, out, "log_events")
    existing_logs = logs.select("log_id") if logs is not None else None
    audit = mt.audit_log(mt.stock_audit(lines_ok, products), clock, who, existing_logs)

    orders_bad = not_stored(spark, out, "shop_orders_quarantine", orders_bad, "order_id")
    lines_bad = lines_bad.unionByName(orphaned.select(*lines_bad.columns))
    lines_bad = not_stored(spark, out, "order_items_quarantine", lines_bad, "order_item_id")
    report = totals.select("order_id", "member_id", F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"),
                           "subtotal", "tax_amount", "total_amount")

    replaced = {"_sales_report": report, "products": new_products}
    appended = {
        "order_items": (_generated("order_items", lines_ok), ["order_item_id"]),
        "shop_orders_quarantine": (orders_bad, ["order_id"]),
        "order_items_quarantine": (lines_bad, ["order_item_id"]),
        "log_events": (audit, ["log_id"])} | (quarantines or {})
    if untouched is None:
        appended["shop_orders"] = store_orders(totals), ["order_id"]
    else:
        replaced["shop_orders"] = untouched.unionByName(store_orders(totals))
    if requests is not None:
        appended["placed_sales"] = report.join(requests.select("order_id", "sale_ref"), "order_id"), ["sale_ref"]
    write_batch(spark, out, replaced, appended)
    return read_store(spark, out, "_sales_report").orderBy("order_id")


def place_orders(spark: SparkSession, store: str, headers: DataFrame, lines: DataFrame,
                 load_time: dt.datetime | None = None, actor: str | None = None) -> DataFrame:
    """Record new sales named by SKU into a store written by :func:`load_gym_store`.

    ``headers`` has (sale_ref, member_id) and optionally order_date, status
    and payment_method; ``lines`` has (sale_ref, line_ref, sku, qty) and optionally a
    description. ``sale_ref`` and ``line_ref`` are integers. Requests that break a rule of orders go to
    ``sales_quarantine``; the others get order ids without gaps above the store's
    largest, by date and reference. SKUs are matched without regard to case or accents. A line goes to
    ``sales_lines_quarantine`` with rule 'lookup:sku' if its SKU matches no
    product or several, with 'rejected:sale_ref' if its request was rejected. Other lines are priced from the
    catalogue and booked like those of :func:`record_sales`. Requests placed before are skipped with their lines, so the
    same ones again change nothing. Returns the orders of all accepted requests with their ``sale_ref``.
    """
    finish_batch(spark, store)
    headers = headers.withColumn("sale_ref", F.col("sale_ref").cast("bigint"))
    lines = lines.withColumns({ref: F.col(ref).cast("bigint") for ref in ("sale_ref", "line_ref")})
    asked = headers.select("sale_ref").distinct()
    headers, lines = (not_stored(spark, store, "placed_sales", rows, "sale_ref") for rows in (headers, lines))
    clock = ntz(load_time) if load_time else F.localtimestamp()
    products, members = read_store(spark, store, "products"), read_store(spark, store, "members")
    work = scratch_dir(spark, "place-orders")
    filled = apply_defaults(headers.withColumnRenamed("sale_ref", "order_id"), SHOP_ORDERS, clock).drop("total_amount")
    write_table(q.judge_additions(SHOP_ORDERS, filled, filled.limit(0), {"members": members})
                .withColumnRenamed("order_id", "sale_ref").drop("taken_by"), work, "requests")
    requests = read_store(spark, work, "requests")
    refused = not_stored(spark, store, "sales_quarantine", requests.where(F.size("rules") > 0), "sale_ref")
    write_table(assign_keys(requests.where(F.size("rules") == 0).drop("rules"), read_store(spark, store, "shop_orders").select("order_id"),
                            ["order_date", "sale_ref"], "order_id"), work, "orders")
    orders = read_store(spark, work, "orders")

    catalogue = products.groupBy(fold("sku").alias("_sku")).agg(
        F.count("*").alias("_n"), F.min("product_id").alias("product_id"), F.min("unit_price").alias("unit_price"))
    matched = (lines.withColumn("_sku", fold("sku")).join(catalogue.where("_n = 1"), "_sku", "left")
               .join(orders.select("sale_ref", "order_id"), "sale_ref", "left").drop("_sku", "_n"))
    reason = (F.when(F.col("order_id").isNull(), "rejected:sale_ref").when(F.col("product_id").isNull(), "lookup:sku"))
    write_table(matched.withColumn("rule", reason), work, "lines")
    matched = read_store(spark, work, "lines")
    refused_lines = not_stored(spark, store, "sales_lines_quarantine", matched.where("rule IS NOT NULL").select(
        "sale_ref", "line_ref", "sku", "rule"), "sale_ref", "line_ref")
    write_table(assign_keys(matched.where("rule IS NULL").drop("rule"), read_store(spark, store, "order_items").select("order_item_id"),
                            ["order_id", "line_ref"], "order_item_id"), work, "items")
    items = apply_defaults(read_store(spark, work, "items"), ORDER_ITEMS, clock).drop("line_total")
    book_sales(spark, store, orders.drop("sale_ref"), items, members, products, load_time, actor, orders, {
        "sales_quarantine": (refused, ["sale_ref"]), "sales_lines_quarantine": (refused_lines, ["sale_ref", "line_ref"])})
    return read_store(spark, store, "placed_sales").join(asked, "sale_ref", "left_semi")
