"""The shop's API request log as typed per-route feeds.

Each log row is one HTTP request: method, raw path with query string, the
user id from the login token and the raw JSON body.  Retried requests were
logged more than once with the same ``seq``; they are one request.

``route`` is the method plus the path without query string, with each segment
that the shop's router declares as an id replaced by ``:id``.  A request is
malformed when its route takes a JSON body (every POST and PUT route) and the
body is NULL, empty, not a JSON object, or holds a field of the wrong JSON
type, or when its path id is not an integer.  Missing fields are not
malformed, and unknown fields are ignored.

All parsing is JVM-side.  ``from_json`` with the route's schema and a
corrupt-record column detects bad JSON and anything but an integer in an
integer field.  It would turn any value into text and accept quoted decimals,
so those fields are first read as variants, which keep their JSON type; this
also covers list entries and the fields inside them.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The shop's routes: (method, path pattern).  ``:id`` marks an id segment.
ROUTES: list[tuple[str, str]] = [
    ("POST", "/admin/user/:id/profile/upload"),
    ("PUT", "/admin/:id/update"),
    ("GET", "/admin/user"),
    ("GET", "/admin/product"),
    ("POST", "/admin/product-create"),
    ("PUT", "/admin/product/:id"),
    ("DELETE", "/admin/product/:id"),
    ("POST", "/admin/product/:id/pictures"),
    ("GET", "/admin/orders"),
    ("PUT", "/admin/orders/:id/status"),
    ("GET", "/admin/order/:id"),
    ("POST", "/admin/category"),
    ("GET", "/admin/category"),
    ("PUT", "/admin/category/:id"),
    ("DELETE", "/admin/category/:id"),
    ("POST", "/auth/register"),
    ("POST", "/auth/login"),
    ("POST", "/auth/forgot-password"),
    ("POST", "/auth/reset-password"),
    ("GET", "/user/profile"),
    ("PUT", "/user/profile/update"),
    ("POST", "/user/profile/upload"),
    ("POST", "/cart"),
    ("GET", "/cart"),
    ("DELETE", "/cart/delete/:id"),
    ("GET", "/favorite-product"),
    ("GET", "/"),
    ("POST", "/user/order"),
    ("GET", "/user/history"),
    ("GET", "/user/order/:id"),
    ("GET", "/products"),
    ("GET", "/products/:id"),
]

# Route names used by the jobs.
CART_ADD = "POST /cart"
CART_REMOVE = "DELETE /cart/delete/:id"
CHECKOUT = "POST /user/order"
SEARCH = "GET /products"
PRODUCT_VIEW = "GET /products/:id"
PRODUCT_CREATE = "POST /admin/product-create"
PRODUCT_UPDATE = "PUT /admin/product/:id"
PRODUCT_DELETE = "DELETE /admin/product/:id"
PRODUCT_PICTURE = "POST /admin/product/:id/pictures"
CATEGORY_CREATE = "POST /admin/category"
CATEGORY_RENAME = "PUT /admin/category/:id"
CATEGORY_DELETE = "DELETE /admin/category/:id"
ORDER_STATUS = "PUT /admin/orders/:id/status"
REGISTER = "POST /auth/register"
LOGIN = "POST /auth/login"
FORGOT = "POST /auth/forgot-password"
RESET = "POST /auth/reset-password"
PROFILE_UPDATE = "PUT /user/profile/update"
ADMIN_USER_UPDATE = "PUT /admin/:id/update"
PROFILE_UPLOAD = "POST /user/profile/upload"
ADMIN_PROFILE_UPLOAD = "POST /admin/user/:id/profile/upload"

SIZES_TYPE = "array<struct<size_id:bigint,size_name:string,price:decimal(12,2)>>"
_PRODUCT = (
    f"name string, description string, stock bigint, category_id bigint, images array<string>, "
    f"variants array<bigint>, sizes {SIZES_TYPE}, base_price bigint"
)
_USER_UPDATE = "username string, phone string, address string, password string"
_UPLOAD = "filename string, bytes bigint"
_LOGIN = "email string, password string"

# JSON body fields per route, as the shop's request structs declare them.
BODY_SCHEMAS: dict[str, str] = {
    CART_ADD: "user_id bigint, product_id bigint, variant_id bigint, size_id bigint, quantity bigint, subtotal double",
    CHECKOUT: (
        "payment_id bigint, shipping_id bigint, method_id bigint, customer_name string, "
        "customer_phone string, customer_address string"
    ),
    PRODUCT_CREATE: _PRODUCT,
    PRODUCT_UPDATE: _PRODUCT,
    PRODUCT_PICTURE: _UPLOAD,
    CATEGORY_CREATE: "name string",
    CATEGORY_RENAME: "name string",
    ORDER_STATUS: "status bigint",
    REGISTER: "email string, password string, username string, phone string, address string",
    LOGIN: _LOGIN,
    FORGOT: _LOGIN,
    RESET: _LOGIN,
    PROFILE_UPDATE: _USER_UPDATE,
    ADMIN_USER_UPDATE: _USER_UPDATE + ", role string",
    PROFILE_UPLOAD: _UPLOAD,
    ADMIN_PROFILE_UPLOAD: _UPLOAD,
}

_CORRUPT = "_corrupt_body"


def _route_regex(pattern: str) -> str:
    return "^" + re.escape(pattern).replace(":id", "[^/]+") + "$"


def _priority(pattern: str) -> tuple[int, int]:
    # Static segments win over id segments, as in the shop's router.
    ids = [i for i, s in enumerate(pattern.split("/")) if s == ":id"]
    return (len(ids), -(ids[0] if ids else 0))


def body_routes() -> list[str]:
    """Routes that take a JSON body: every POST and PUT route."""
    return [f"{m} {p}" for m, p in ROUTES if m in ("POST", "PUT")]


def _known_route(method: str, path: Column) -> Column:
    """The route of ``method`` that ``path`` fits and the place of its id segment, else NULL."""
    found = F.lit(None)
    for pattern in sorted((p for m, p in ROUTES if m == method), key=_priority, reverse=True):
        place = pattern.split("/").index(":id") if ":id" in pattern else None
        hit = path.rlike(_route_regex(pattern)) if ":id" in pattern else path == pattern
        known = F.struct(F.lit(f"{method} {pattern}").alias("route"), F.lit(place).cast("int").alias("id_place"))
        found = F.when(hit, known).otherwise(found)
    return found


def with_route(df: DataFrame) -> DataFrame:
    """Add ``route``, ``path_only``, ``query`` and the raw ``path_id_raw`` segment."""
    df = df.withColumn("path_only", F.split(F.col("path"), "\\?", 2).getItem(0))
    known = F.lit(None)
    for method in sorted({m for m, _ in ROUTES}):
        known = F.when(F.col("method") == method, _known_route(method, F.col("path_only"))).otherwise(known)
    return (
        df.withColumn("query", F.when(F.col("path").contains("?"), F.expr("substr(path, instr(path, '?') + 1)")))
        .withColumn("_known", known)
        .withColumn("route", F.coalesce("_known.route", F.concat_ws(" ", F.col("method"), F.col("path_only"))))
        .withColumn("path_id_raw", F.get(F.split("path_only", "/"), F.col("_known.id_place")))
        .drop("_known")
    )


def integer_text(c: Column) -> Column:
    """A BIGINT parsed from text that is an optionally signed run of digits."""
    return F.when(c.rlike("^[+-]?[0-9]+$"), c.try_cast("bigint"))


def one_per_seq(requests: DataFrame) -> DataFrame:
    """One row per request: rows sharing a ``seq`` are copies of one request."""
    return requests.dropDuplicates(["seq"])


def _well_typed(value: Column, kind: T.DataType) -> Column:
    """Whether a value read with ``_untyped_text`` has its declared type; a missing or null one has."""
    if isinstance(kind, T.ArrayType):
        fits = F.forall(value, lambda entry: _well_typed(entry, kind.elementType))
    elif isinstance(kind, T.StructType):
        fits = F.lit(True)
        for f in kind.fields:
            if not isinstance(f.dataType, T.LongType):
                fits = fits & _well_typed(value.getField(f.name), f.dataType)
    elif isinstance(kind, T.LongType):
        fits = F.lit(True)
    else:
        names = "STRING|VOID" if isinstance(kind, T.StringType) else "BIGINT|DECIMAL.*|DOUBLE|VOID"
        fits = F.schema_of_variant(value).rlike(f"^({names})$")
    return F.coalesce(fits, F.lit(True))


def _untyped_text(ddl: str) -> str:
    """``ddl`` with texts and fractional numbers as variants, which keep the type they were sent with."""
    return re.sub(r"\b(string|double|decimal\(\d+,\d+\))", "variant", ddl)


def _bad_body(ddl: str) -> Column:
    """Whether ``body`` is no JSON object or has a field of another type than ``ddl`` declares."""
    parsed = F.from_json(
        F.col("body"),
        f"{_untyped_text(ddl)}, {_CORRUPT} string",
        {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT},
    )
    broken = parsed.isNull() | parsed.getField(_CORRUPT).isNotNull()
    return broken | ~_well_typed(parsed, T.StructType.fromDDL(ddl))


def classify(requests: DataFrame) -> DataFrame:
    """Routes, path ids and the malformed flag for every logged row.

    Adds ``route``, ``path_only``, ``query``, ``path_id`` (BIGINT or NULL),
    ``id_ok`` (the route has no id segment, or it is an integer),
    ``takes_body`` and ``malformed``.
    """
    df = with_route(requests)
    df = df.withColumn("path_id", integer_text(F.col("path_id_raw")))
    df = df.withColumn("id_ok", F.col("path_id_raw").isNull() | F.col("path_id").isNotNull())
    takes_body = F.col("route").isin(body_routes())
    bad_body = F.lit(False)
    for route, ddl in BODY_SCHEMAS.items():
        bad_body = F.when(F.col("route") == route, _bad_body(ddl)).otherwise(bad_body)
    empty = F.col("body").isNull() | (F.col("body") == "")
    body_malformed = takes_body & (empty | bad_body)
    return (
        df.withColumn("takes_body", takes_body)
        .withColumn("malformed", body_malformed | ~F.col("id_ok"))
        .drop("path_id_raw")
    )


def feed(requests: DataFrame, route: str, keep_malformed: bool = False) -> DataFrame:
    """The typed feed of one route: one row per seq with its body fields.

    ``requests`` is the raw log or the output of ``classify``.  Columns are
    ``seq, ts, user_id, path_id, malformed`` and the route's body fields.
    Malformed requests are dropped unless ``keep_malformed``.
    """
    df = requests if "route" in requests.columns else classify(requests)
    df = df.where(F.col("route") == route)
    df = one_per_seq(df)
    base = ["seq", "ts", "user_id", "path_id", "malformed"]
    if route in BODY_SCHEMAS:
        # A malformed request's body carries no trustworthy field values.
        body = F.when(~F.col("malformed"), F.from_json(F.col("body"), BODY_SCHEMAS[route]))
        # Body fields that repeat a log column (the cart body's user_id) are
        # checked for type but not kept: the shop takes the user from the token.
        names = [n for n in body_fields(route) if n not in base]
        out = df.withColumn("_body", body).select(*base, *[F.col("_body").getField(n).alias(n) for n in names])
    else:
        out = df.select(*base, "query")
    if not keep_malformed:
        out = out.where(~F.col("malformed"))
    return out


def with_body_fields(classified: DataFrame) -> DataFrame:
    """All routes' typed body fields as columns, from one reading of each body.

    A field has one type wherever it is declared.  It is NULL in requests of
    routes that do not declare it and in malformed requests.
    """
    routes: dict[str, list[str]] = {}
    types: dict[str, str] = {}
    for route, ddl in BODY_SCHEMAS.items():
        for field in _split_ddl(ddl):
            name, kind = field.split(" ", 1)
            if name not in classified.columns:
                routes.setdefault(name, []).append(route)
                types[name] = kind
    body = F.when(~F.col("malformed"), F.from_json(F.col("body"), ", ".join(f"{n} {t}" for n, t in types.items())))
    fields = [F.when(F.col("route").isin(routes[n]), F.col("_body").getField(n)).alias(n) for n in types]
    return classified.withColumn("_body", body).select(*classified.columns, *fields)


def with_zero_values(feed: DataFrame) -> DataFrame:
    """Fields left out of a well-formed request as the shop stores them: 0 for numbers, empty for texts."""
    zeros = {"string": F.lit(""), "bigint": F.lit(0).cast("bigint")}
    out = {
        name: F.when(F.col("malformed"), F.col(name)).otherwise(F.coalesce(name, zeros[kind]))
        for name, kind in feed.dtypes
        if kind in zeros and name not in ("seq", "user_id", "path_id")
    }
    if "images" in feed.columns:
        out["images"] = F.transform("images", lambda image: F.coalesce(image, F.lit("")))
    if "sizes" in feed.columns:
        out["sizes"] = F.transform(
            "sizes",
            lambda size: F.struct(
                F.coalesce(size["size_id"], F.lit(0)).alias("size_id"),
                F.coalesce(size["size_name"], F.lit("")).alias("size_name"),
                F.coalesce(size["price"], F.lit(0)).cast("decimal(12,2)").alias("price"),
            ),
        )
    return feed.withColumns(out)


def body_fields(route: str) -> list[str]:
    """Names of the JSON body fields a route declares."""
    return [f.split(" ")[0] for f in _split_ddl(BODY_SCHEMAS[route])]


def _split_ddl(ddl: str) -> list[str]:
    """Split a DDL field list on top-level commas."""
    parts, depth, cur = [], 0, ""
    for ch in ddl:
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        if ch == "," and depth == 0:
            parts.append(cur)
            cur = ""
        else:
            cur += ch
    if cur.strip():
        parts.append(cur)
    return [p.strip() for p in parts]


def query_param(query: Column, name: str) -> Column:
    """First URL-decoded value of a query-string parameter, NULL if absent."""
    return F.get(query_values(query, name), 0)


def query_values(query: Column, name: str) -> Column:
    """All URL-decoded values of a (possibly repeated) query-string parameter."""
    pairs = F.split(F.coalesce(query, F.lit("")), "&")
    decoded = F.transform(
        F.filter(pairs, lambda kv: kv != ""),
        lambda kv: F.struct(
            F.try_url_decode(F.substring_index(kv, "=", 1)).alias("k"),
            F.when(F.locate("=", kv) > 0, F.try_url_decode(F.substr(kv, F.locate("=", kv) + 1)))
            .otherwise(F.lit(""))
            .alias("v"),
        ),
    )
    return F.transform(F.filter(decoded, lambda p: p.getField("k") == name), lambda p: p.getField("v"))
