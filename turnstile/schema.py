"""Declared schema of the gym store: types, defaults, rules and keys.

One declaration drives reading (every raw table is read under its declared
Spark schema), validation (required columns, text lengths, unsigned ranges,
non-negative amounts, allowed labels, unique keys, foreign keys), defaults for
omitted columns and the referential actions of deletes and key changes.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from decimal import Decimal

# Largest value of an unsigned 32-bit column (capacity, visit_count, qty).
UNSIGNED_MAX = 4294967295
# Largest amount a decimal(12,2) column can hold (a line total).
AMOUNT_12_2_MAX = Decimal("9999999999.99")
# Value-added tax rate applied to order subtotals.
TAX_RATE = Decimal("0.23")


class _Now:
    """Marker for a default taken from the load clock."""

    def __repr__(self) -> str:
        return "NOW"


NOW = _Now()


@dataclass(frozen=True)
class Col:
    name: str
    type: str
    required: bool = False
    max_len: int | None = None
    unsigned: bool = False
    non_negative: bool = False
    labels: tuple[str, ...] = ()
    default: object = None


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str
    on_delete: str  # 'cascade', 'set_null' or 'restrict'


@dataclass(frozen=True)
class Table:
    name: str
    columns: tuple[Col, ...]
    foreign_keys: tuple[ForeignKey, ...] = ()
    generated: dict = field(default_factory=dict)

    @property
    def key(self) -> str:
        return self.columns[0].name

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def col(self, name: str) -> Col:
        return next(c for c in self.columns if c.name == name)

    @property
    def ddl(self) -> str:
        return ", ".join(f"{c.name} {c.type}" for c in self.columns)


MONEY = "decimal(10,2)"
AMOUNT = "decimal(12,2)"
TS = "timestamp_ntz"

# Allowed labels of the enumerated columns, in their declared spelling.
MEMBER_STATUSES = ("active", "on_hold", "cancelled")
DIFFICULTIES = ("beginner", "intermediate", "advanced")
BOOKING_STATUSES = ("booked", "cancelled", "attended", "no_show")
PRODUCT_CATEGORIES = ("Merch", "Membership", "Class")
ORDER_STATUSES = ("new", "paid", "cancelled")
PAYMENT_METHODS = ("cash", "card", "online")
REVIEW_TARGETS = ("class", "trainer")

PLANS = Table("plans", (
    Col("plan_id", "bigint", required=True),
    Col("plan_name", "string", required=True, max_len=100),
    Col("monthly_fee", MONEY, required=True, non_negative=True),
    Col("description", "string", max_len=255),
    Col("is_active", "boolean", required=True, default=True),
    Col("created_at", TS, required=True, default=NOW),
))

MEMBERS = Table("members", (
    Col("member_id", "bigint", required=True),
    Col("plan_id", "bigint"),
    Col("first_name", "string", required=True, max_len=80),
    Col("last_name", "string", required=True, max_len=80),
    Col("email", "string", required=True, max_len=160),
    Col("phone", "string", max_len=40),
    Col("start_date", "date"),
    Col("status", "string", required=True, labels=MEMBER_STATUSES, default="active"),
    Col("visit_count", "bigint", required=True, unsigned=True, default=0),
    Col("created_at", TS, required=True, default=NOW),
), foreign_keys=(ForeignKey("plan_id", "plans", "plan_id", "set_null"),))

TRAINERS = Table("trainers", (
    Col("trainer_id", "bigint", required=True),
    Col("first_name", "string", required=True, max_len=80),
    Col("last_name", "string", required=True, max_len=80),
    Col("email", "string", max_len=160),
    Col("phone", "string", max_len=40),
    Col("hire_date", "date"),
    Col("hourly_rate", MONEY, non_negative=True),
    Col("created_at", TS, required=True, default=NOW),
))

GYM_CLASSES = Table("gym_classes", (
    Col("class_id", "bigint", required=True),
    Col("class_name", "string", required=True, max_len=120),
    Col("trainer_id", "bigint", required=True),
    Col("room", "string", max_len=60),
    Col("capacity", "bigint", required=True, unsigned=True, default=20),
    Col("start_time", TS, required=True),
    Col("end_time", TS, required=True),
    Col("difficulty", "string", labels=DIFFICULTIES, default="beginner"),
    Col("created_at", TS, required=True, default=NOW),
), foreign_keys=(ForeignKey("trainer_id", "trainers", "trainer_id", "restrict"),))

CLASS_BOOKINGS = Table("class_bookings", (
    Col("booking_id", "bigint", required=True),
    Col("class_id", "bigint", required=True),
    Col("member_id", "bigint", required=True),
    Col("booked_at", TS, required=True, default=NOW),
    Col("status", "string", required=True, labels=BOOKING_STATUSES, default="booked"),
), foreign_keys=(
    ForeignKey("class_id", "gym_classes", "class_id", "cascade"),
    ForeignKey("member_id", "members", "member_id", "cascade"),
))

CHECK_INS = Table("check_ins", (
    Col("check_in_id", "bigint", required=True),
    Col("member_id", "bigint", required=True),
    Col("check_in_time", TS, required=True, default=NOW),
    Col("location", "string", max_len=100),
), foreign_keys=(ForeignKey("member_id", "members", "member_id", "cascade"),))

PRODUCTS = Table("products", (
    Col("product_id", "bigint", required=True),
    Col("sku", "string", required=True, max_len=64),
    Col("product_name", "string", required=True, max_len=160),
    Col("category", "string", required=True, labels=PRODUCT_CATEGORIES),
    Col("unit_price", MONEY, required=True, non_negative=True),
    Col("unit_cost", MONEY, non_negative=True),
    Col("stock_qty", "bigint", required=True, default=0),
    Col("is_active", "boolean", required=True, default=True),
    Col("created_at", TS, required=True, default=NOW),
))

SHOP_ORDERS = Table("shop_orders", (
    Col("order_id", "bigint", required=True),
    Col("member_id", "bigint", required=True),
    Col("order_date", TS, required=True, default=NOW),
    Col("status", "string", required=True, labels=ORDER_STATUSES, default="new"),
    Col("payment_method", "string", labels=PAYMENT_METHODS, default="card"),
    Col("subtotal", AMOUNT, required=True, default=Decimal("0.00")),
    Col("tax_amount", AMOUNT, required=True, default=Decimal("0.00")),
    Col("created_at", TS, required=True, default=NOW),
), foreign_keys=(ForeignKey("member_id", "members", "member_id", "restrict"),),
   generated={"total_amount": "subtotal + tax_amount"})

ORDER_ITEMS = Table("order_items", (
    Col("order_item_id", "bigint", required=True),
    Col("order_id", "bigint", required=True),
    Col("product_id", "bigint", required=True),
    Col("description", "string", max_len=200),
    Col("qty", "bigint", required=True, unsigned=True, default=1),
    Col("unit_price", MONEY, required=True, non_negative=True),
), foreign_keys=(
    ForeignKey("order_id", "shop_orders", "order_id", "cascade"),
    ForeignKey("product_id", "products", "product_id", "restrict"),
), generated={"line_total": "qty * unit_price"})

REVIEWS = Table("reviews", (
    Col("review_id", "bigint", required=True),
    Col("member_id", "bigint", required=True),
    Col("target_type", "string", required=True, labels=REVIEW_TARGETS),
    Col("class_id", "bigint"),
    Col("trainer_id", "bigint"),
    Col("rating", "smallint", required=True),
    Col("comment", "string", max_len=400),
    Col("created_at", TS, required=True, default=NOW),
), foreign_keys=(
    ForeignKey("member_id", "members", "member_id", "cascade"),
    ForeignKey("class_id", "gym_classes", "class_id", "set_null"),
    ForeignKey("trainer_id", "trainers", "trainer_id", "set_null"),
))

LOG_EVENTS = Table("log_events", (
    Col("log_id", "bigint", required=True),
    Col("event_time", TS, required=True, default=NOW),
    Col("actor", "string", max_len=120),
    Col("action", "string", required=True, max_len=60),
    Col("table_name", "string", required=True, max_len=60),
    Col("record_id", "string", required=True, max_len=60),
    Col("details", "string"),
))

# What arrives beside the tables of the store: edits of stored reviews, the catalogue's price history,
# and the log of the application used before.
REVIEW_CHANGES = Table("review_changes", (
    Col("change_id", "bigint", required=True),
    Col("review_id", "bigint", required=True),
    Col("changed_at", TS, required=True),
    Col("target_type", "string", required=True, labels=REVIEW_TARGETS),
    Col("class_id", "bigint"),
    Col("trainer_id", "bigint"),
    Col("rating", "smallint", required=True),
    Col("comment", "string", max_len=400),
))

PRICE_CHANGES = Table("price_changes", (
    Col("price_change_id", "bigint", required=True),
    Col("product_id", "bigint", required=True),
    Col("valid_from", TS, required=True),
    Col("unit_price", MONEY),
))

LOG_ARCHIVE = Table("log_archive", LOG_EVENTS.columns)

# Raw tables in foreign-key order: every parent precedes its children.
RAW_TABLES: dict[str, Table] = {t.name: t for t in (
    PLANS, PRODUCTS, TRAINERS, MEMBERS, GYM_CLASSES, CLASS_BOOKINGS, CHECK_INS,
    SHOP_ORDERS, ORDER_ITEMS, REVIEWS)}

ALL_TABLES: dict[str, Table] = {**RAW_TABLES, LOG_EVENTS.name: LOG_EVENTS}


def foreign_keys() -> list[tuple[str, ForeignKey]]:
    """All foreign keys as (child table, key), in foreign-key order."""
    return [(t.name, fk) for t in RAW_TABLES.values() for fk in t.foreign_keys]


def children_of(parent: str) -> list[tuple[str, ForeignKey]]:
    return [(child, fk) for child, fk in foreign_keys() if fk.parent == parent]


def load_levels() -> list[list[str]]:
    """Raw tables grouped so every table's parents sit in an earlier group."""
    level: dict[str, int] = {}
    for name, table in RAW_TABLES.items():
        level[name] = 1 + max((level[fk.parent] for fk in table.foreign_keys), default=-1)
    return [[n for n in RAW_TABLES if level[n] == i] for i in range(max(level.values()) + 1)]
