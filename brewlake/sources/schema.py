"""Declared schemas of the shop's extract tables and their constraints.

Every extract is read with the schema declared here, never an inferred one.
The relational constraints of the shop database (column rules, keys and
foreign keys) are kept as data so that the quality checks and the loader
share one definition.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
PERCENT = T.DecimalType(5, 2)
TS = T.TimestampNTZType()
LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
BOOL = T.BooleanType()
DOUBLE = T.DoubleType()


def _schema(*cols: tuple[str, T.DataType], stamps: bool = True) -> T.StructType:
    fields = [T.StructField(n, t, True) for n, t in cols]
    if stamps:
        fields += [T.StructField("created_at", TS, True), T.StructField("updated_at", TS, True)]
    return T.StructType(fields)


SCHEMAS: dict[str, T.StructType] = {
    "lookups": _schema(("kind", STR), ("id", LONG), ("name", STR), ("additional_price", MONEY), ("img", STR)),
    "promotions": _schema(
        ("kind", STR), ("id", LONG), ("name", STR), ("start_at", TS), ("end_at", TS),
        ("is_active", BOOL), ("percent_discount", DOUBLE),
    ),
    "products": _schema(
        ("id", LONG), ("name", STR), ("description", STR), ("price", MONEY), ("stock", INT),
        ("category_id", LONG), ("is_favorite", BOOL),
    ),
    "product_img": _schema(("id", LONG), ("image", STR), ("product_id", LONG)),
    "product_links": _schema(("kind", STR), ("id", LONG), ("product_id", LONG), ("ref_id", LONG), ("price", MONEY)),
    "users": _schema(("id", LONG), ("email", STR), ("password", STR), ("role", STR)),
    "profile": _schema(
        ("id", LONG), ("users_id", LONG), ("username", STR), ("phone", STR), ("address", STR),
        ("profile_picture", STR),
    ),
    "cart": _schema(("id", LONG), ("user_id", LONG)),
    "cart_items": _schema(
        ("id", LONG), ("cart_id", LONG), ("product_id", LONG), ("variant_id", LONG), ("size_id", LONG), ("qty", INT),
    ),
    "shop_orders": _schema(
        ("id", LONG), ("users_id", LONG), ("payment_id", LONG), ("shipping_id", LONG), ("method_id", LONG),
        ("order_date", TS), ("customer_name", STR), ("customer_phone", STR), ("customer_address", STR),
        ("total", MONEY), ("invoice", STR), ("tax", MONEY),
    ),
    "order_items": _schema(
        ("id", LONG), ("order_id", LONG), ("product_id", LONG), ("variant_id", LONG), ("size_id", LONG),
        ("qty", INT), ("subtotal", MONEY), ("base_price", MONEY), ("discount_price", MONEY),
        ("discount_percent", PERCENT),
    ),
    "api_requests": _schema(
        ("seq", LONG), ("ts", TS), ("method", STR), ("path", STR), ("user_id", LONG), ("body", STR), stamps=False,
    ),
}

# The eleven database tables (the request log is not one of them).
DATABASE_TABLES = [t for t in SCHEMAS if t != "api_requests"]

# Tables that are unions of several database tables; (kind, id) is their key.
KINDED_TABLES = {"lookups", "promotions", "product_links"}

# Column defaults declared by the database, used when an older extract lacks
# the column.  Columns not listed default to NULL.
DEFAULTS: dict[str, dict[str, object]] = {
    "shop_orders": {"tax": 0},
    "products": {"is_favorite": False},
    "lookups": {"additional_price": 0},
}


@dataclass(frozen=True)
class ColumnRule:
    """A declared column rule: NOT NULL or a VARCHAR length limit."""

    table: str
    column: str
    rule: str  # "not_null" or "too_long"
    max_len: int | None = None
    kind: str | None = None  # restrict to rows of this kind (union tables)
    exclude_kind: tuple[str, ...] = field(default_factory=tuple)


# NOT NULL and VARCHAR(n) declarations of the shop database.  Lengths are in
# Unicode code points and are checked on the untrimmed value.
COLUMN_RULES: list[ColumnRule] = [
    ColumnRule("users", "email", "not_null"),
    ColumnRule("products", "is_favorite", "not_null"),
    ColumnRule("cart", "user_id", "not_null"),
    ColumnRule("cart_items", "cart_id", "not_null"),
    ColumnRule("cart_items", "product_id", "not_null"),
    ColumnRule("cart_items", "qty", "not_null"),
    ColumnRule("product_links", "product_id", "not_null", kind="method"),
    ColumnRule("product_links", "ref_id", "not_null", kind="method"),
    ColumnRule("product_links", "price", "not_null", kind="size"),
    ColumnRule("users", "email", "too_long", 100),
    ColumnRule("profile", "username", "too_long", 100),
    ColumnRule("profile", "phone", "too_long", 20),
    ColumnRule("profile", "address", "too_long", 100),
    ColumnRule("products", "name", "too_long", 100),
    ColumnRule("promotions", "name", "too_long", 100),
    ColumnRule("lookups", "name", "too_long", 100, exclude_kind=("size",)),
    ColumnRule("lookups", "name", "too_long", 50, kind="size"),
    ColumnRule("lookups", "img", "too_long", 150),
    ColumnRule("shop_orders", "customer_name", "too_long", 150),
    ColumnRule("shop_orders", "customer_phone", "too_long", 20),
]


@dataclass(frozen=True)
class ForeignKey:
    """A reference from ``table.column`` to ``parent`` (optionally of one kind)."""

    table: str
    column: str
    parent: str
    parent_kind: str | None = None
    child_kind: str | None = None  # only rows of this kind carry the reference


FOREIGN_KEYS: list[ForeignKey] = [
    ForeignKey("profile", "users_id", "users"),
    ForeignKey("cart", "user_id", "users"),
    ForeignKey("shop_orders", "users_id", "users"),
    ForeignKey("product_img", "product_id", "products"),
    ForeignKey("product_links", "product_id", "products"),
    ForeignKey("cart_items", "product_id", "products"),
    ForeignKey("order_items", "product_id", "products"),
    ForeignKey("products", "category_id", "lookups", "category"),
    ForeignKey("cart_items", "cart_id", "cart"),
    ForeignKey("order_items", "order_id", "shop_orders"),
    ForeignKey("cart_items", "variant_id", "lookups", "variant"),
    ForeignKey("cart_items", "size_id", "lookups", "size"),
    ForeignKey("order_items", "variant_id", "lookups", "variant"),
    ForeignKey("order_items", "size_id", "lookups", "size"),
    ForeignKey("shop_orders", "payment_id", "lookups", "payment"),
    ForeignKey("shop_orders", "shipping_id", "lookups", "status"),
    ForeignKey("shop_orders", "method_id", "lookups", "method"),
    ForeignKey("product_links", "ref_id", "lookups", "variant", child_kind="variant"),
    ForeignKey("product_links", "ref_id", "lookups", "size", child_kind="size"),
    ForeignKey("product_links", "ref_id", "lookups", "method", child_kind="method"),
    ForeignKey("product_links", "ref_id", "promotions", "discount", child_kind="discount"),
    ForeignKey("product_links", "ref_id", "promotions", "promo", child_kind="promo"),
]
