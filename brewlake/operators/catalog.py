"""Catalog views: product cards, search, detail, recommendations, admin lists.

Every child table (images, size, variant and method links) is aggregated to
one row per product *before* it is joined to products.  All those aggregates
are hash-partitioned on ``product_id``, so the joins that assemble a card
share one partitioning and never multiply rows (images x variants x sizes).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewlake.functions import paging
from brewlake.functions.text import contains_ci
from brewlake.sources.tables import links, lookup

CARD_COLUMNS = [
    "id", "name", "description", "min_price", "stock", "category", "images", "variants", "sizes",
    "created_at", "updated_at",
]


def category_names(lookups: DataFrame) -> DataFrame:
    """``(category_id, category)`` for every category id."""
    return lookup(lookups, "category", "category", "category_id")


def size_price_floor(product_links: DataFrame) -> DataFrame:
    """Lowest size price per product: ``(product_id, size_min)``."""
    return links(product_links, "size").groupBy("product_id").agg(F.min("price").alias("size_min"))


def product_images(product_img: DataFrame) -> DataFrame:
    """Distinct non-NULL image URLs per product, sorted by code point."""
    return (
        product_img.where(F.col("image").isNotNull())
        .groupBy("product_id")
        .agg(F.sort_array(F.collect_set("image")).alias("images"))
    )


def first_image(product_img: DataFrame) -> DataFrame:
    """Image of each product's lowest-id product_img row (may be NULL)."""
    return product_img.groupBy("product_id").agg(F.min_by("image", "id").alias("image"))


def linked_names(product_links: DataFrame, lookups: DataFrame, kind: str, alias: str) -> DataFrame:
    """Distinct lookup names reached through one kind of link, sorted."""
    names = lookup(lookups, kind, "_name", "ref_id")
    return (
        links(product_links, kind)
        .select("product_id", "ref_id")
        .join(names, "ref_id")
        .groupBy("product_id")
        .agg(F.sort_array(F.collect_set("_name")).alias(alias))
    )


def _or_empty(c: str) -> Column:
    return F.coalesce(F.col(c), F.array().cast("array<string>")).alias(c)


def card_frame(products: DataFrame, product_img: DataFrame, product_links: DataFrame, lookups: DataFrame) -> DataFrame:
    """Product cards plus ``size_min`` (lowest size price, NULL when no sizes)."""
    cards = (
        products.join(category_names(lookups), "category_id", "left")
        .join(size_price_floor(product_links), F.col("id") == F.col("product_id"), "left")
        .drop("product_id")
        .join(product_images(product_img).withColumnRenamed("product_id", "id"), "id", "left")
        .join(linked_names(product_links, lookups, "variant", "variants").withColumnRenamed("product_id", "id"), "id", "left")
        .join(linked_names(product_links, lookups, "size", "sizes").withColumnRenamed("product_id", "id"), "id", "left")
    )
    return cards.select(
        "id",
        "name",
        "description",
        F.coalesce("size_min", "price").alias("min_price"),
        "stock",
        F.coalesce("category", F.lit("")).alias("category"),
        _or_empty("images"),
        _or_empty("variants"),
        _or_empty("sizes"),
        "created_at",
        "updated_at",
        "size_min",
        "category_id",
        "is_favorite",
        "price",
    )


def product_cards(products: DataFrame, product_img: DataFrame, product_links: DataFrame, lookups: DataFrame) -> DataFrame:
    """One nested card per product: display price, category name, images, variant and size names.

    ``min_price`` is the lowest size price, else the base price.  Lists hold
    distinct non-NULL values sorted by code point and are never NULL.
    """
    return card_frame(products, product_img, product_links, lookups).select(*CARD_COLUMNS)


def search_match(name: Column, category: Column, text: str) -> Column:
    """Name or category name contains ``text``, letter case ignored."""
    return contains_ci(name, text) | contains_ci(category, text)


# The shop's sort orders: column and whether the largest value comes first.
# NULL counts as the largest value; ties go by id.
SORTS = {
    "newest": ("created_at", True),
    "oldest": ("created_at", False),
    "price_low": ("min_price", False),
    "price_high": ("min_price", True),
    "name_asc": ("name", False),
    "name_desc": ("name", True),
}


def sort_columns(sort: str) -> list[Column]:
    column, largest_first = SORTS[sort]
    return [F.desc_nulls_first(column) if largest_first else F.asc_nulls_last(column), F.asc("id")]


def _search_hits(
    products: DataFrame, lookups: DataFrame, text: str, categories: list[int] | None, lowest: int, highest: int
) -> DataFrame:
    """The products that a search finds; for price bounds they need ``size_min``."""
    found = (
        products.join(category_names(lookups), "category_id", "left")
        .withColumn("category", F.coalesce("category", F.lit("")))
        .where(search_match(F.col("name"), F.col("category"), text))
    )
    if categories:
        found = found.where(F.col("category_id").isin(categories))
    if lowest > 0:
        found = found.where(F.coalesce("size_min", F.lit(0)) >= lowest)
    if highest > 0:
        found = found.where(F.coalesce("size_min", F.lit(0)) <= highest)
    return found


def _with_size_min(products: DataFrame, product_links: DataFrame) -> DataFrame:
    return products.join(size_price_floor(product_links).withColumnRenamed("product_id", "id"), "id", "left")


def product_search(
    products: DataFrame,
    product_links: DataFrame,
    lookups: DataFrame,
    text: str = "latte",
    sort: str = "price_high",
    categories: list[int] | None = None,
    lowest: int = 0,
    highest: int = 0,
    page_size: int = 10,
) -> DataFrame:
    """Every product whose name or category name contains ``text``, with its position and page in the sort order.

    ``categories`` keeps products of these category ids.  ``lowest`` and
    ``highest`` bound the lowest size price, which counts as 0 for products
    without sizes; a bound of 0 is none.
    """
    found = _search_hits(_with_size_min(products, product_links), lookups, text, categories, lowest, highest)
    hits = found.select("id", "name", F.coalesce("size_min", "price").alias("min_price"), "category", "created_at")
    ranked = paging.global_position(hits, sort_columns(sort))
    return paging.with_page(ranked, page_size).drop("created_at")


def product_search_count(
    products: DataFrame,
    product_links: DataFrame,
    lookups: DataFrame,
    text: str = "latte",
    categories: list[int] | None = None,
    lowest: int = 0,
    highest: int = 0,
    page_size: int = 10,
) -> DataFrame:
    """Number of matches and pages of ``product_search`` with the same text and filters.

    Size prices are read only for a price bound.
    """
    priced = _with_size_min(products, product_links) if lowest > 0 or highest > 0 else products
    return paging.count_summary(_search_hits(priced, lookups, text, categories, lowest, highest), page_size, with_next=True)


def product_detail(
    requested_ids: DataFrame,
    products: DataFrame,
    product_img: DataFrame,
    product_links: DataFrame,
    lookups: DataFrame,
) -> DataFrame:
    """Detail view of requested products, with variants as ``{variant_id, name}``.

    ``requested_ids`` holds one row per request with column ``id``; ``views``
    counts them.  Ids that are not products give no row.
    """
    views = requested_ids.groupBy("id").agg(F.count(F.lit(1)).alias("views"))
    wanted = products.join(views.select("id"), "id", "left_semi")
    cards = card_frame(wanted, product_img.join(views.select(F.col("id").alias("product_id")), "product_id", "left_semi"),
                       product_links.join(views.select(F.col("id").alias("product_id")), "product_id", "left_semi"), lookups)
    variant_names = lookup(lookups, "variant", "name", "variant_id")
    variants = (
        links(product_links, "variant")
        .join(views.select(F.col("id").alias("product_id")), "product_id", "left_semi")
        .select("product_id", F.col("ref_id").alias("variant_id"))
        .join(variant_names, "variant_id")
        .groupBy("product_id")
        .agg(F.sort_array(F.collect_set(F.struct("variant_id", "name"))).alias("variant_structs"))
        .withColumnRenamed("product_id", "id")
    )
    return (
        cards.join(variants, "id", "left")
        .join(views, "id")
        .select(
            "id", "name", "description", "min_price", "stock", "category", "images", "sizes",
            F.coalesce("variant_structs", F.array().cast("array<struct<variant_id:bigint,name:string>>")).alias("variants"),
            "views",
        )
    )


def product_recommendations(products: DataFrame, lookups: DataFrame, product_links: DataFrame, k: int = 3) -> DataFrame:
    """For every product, the ``k`` newest other products whose category has exactly its name.

    Categories with equal names pool together.  Per category name only the
    ``k + 1`` newest products can be picks (an anchor drops itself), so a
    ``row_number`` limit keeps them; Spark plans it as a window group limit
    that cuts each category to ``k + 1`` rows on the map side before the
    shuffle, so a large category never lands whole in one task.  Each anchor
    then joins to the few picks of its name.
    """
    named = (
        products.join(category_names(lookups), "category_id", "left")
        .select("id", "name", "created_at", F.coalesce("category", F.lit("")).alias("category"))
        .where(F.col("category") != "")
    )
    floor = size_price_floor(product_links)
    order = [F.col("created_at").desc_nulls_first(), F.col("id").asc()]
    top = paging.group_position(named, ["category"], order, "_pick").where(F.col("_pick") <= k + 1)
    picks = top.join(floor, F.col("id") == F.col("product_id"), "left").select(
        F.col("category"),
        F.col("_pick"),
        F.col("id").alias("product_id"),
        F.col("name"),
        F.coalesce("size_min", F.lit(0).cast("decimal(10,2)")).alias("min_price"),
    )
    anchors = named.select(F.col("id").alias("anchor_id"), "category")
    paired = anchors.join(picks, "category").where(F.col("anchor_id") != F.col("product_id"))
    ranked = paging.group_position(paired, ["anchor_id"], [F.col("_pick")], "rank").where(F.col("rank") <= k)
    return ranked.select(
        "anchor_id", F.col("rank").cast("int").alias("rank"), "product_id", "name", "category", "min_price"
    )


def favorite_products(
    products: DataFrame, product_img: DataFrame, product_links: DataFrame, lookups: DataFrame, page_size: int = 4
) -> DataFrame:
    """The shop-wide favourites, newest first, with the size-price floor as price (0 when no sizes)."""
    favs = products.where(F.col("is_favorite"))
    cards = card_frame(favs, product_img, product_links, lookups).select(
        "id", "name", "description", "category", "images",
        F.coalesce("size_min", F.lit(0).cast("decimal(10,2)")).alias("min_price"),
        "created_at",
    )
    ranked = paging.global_position(cards, [F.col("created_at").desc_nulls_first(), F.col("id").asc()])
    return paging.with_page(ranked, page_size).drop("created_at")


def favorite_count(products: DataFrame, page_size: int = 4) -> DataFrame:
    """Number of distinct favourite product ids and their pages."""
    ids = products.where(F.col("is_favorite")).select("id").distinct()
    return paging.count_summary(ids, page_size)


def _joined(names: str) -> Column:
    return F.coalesce(F.array_join(F.col(names), ", "), F.lit(""))


def admin_products(
    products: DataFrame,
    product_img: DataFrame,
    product_links: DataFrame,
    lookups: DataFrame,
    search: str | None = None,
    page_size: int = 5,
) -> DataFrame:
    """The admin product table: first image, base price, size and method names, newest first."""
    base = products if not search else products.where(contains_ci(F.col("name"), search))
    rows = (
        base.join(first_image(product_img).withColumnRenamed("product_id", "id"), "id", "left")
        .join(linked_names(product_links, lookups, "size", "size_names").withColumnRenamed("product_id", "id"), "id", "left")
        .join(linked_names(product_links, lookups, "method", "method_names").withColumnRenamed("product_id", "id"), "id", "left")
        .select(
            "id",
            F.coalesce("image", F.lit("")).alias("image"),
            "name",
            "description",
            F.coalesce("price", F.lit(0).cast("decimal(10,2)")).alias("price"),
            _joined("size_names").alias("sizes"),
            _joined("method_names").alias("methods"),
            "stock",
            "created_at",
        )
    )
    ranked = paging.global_position(rows, [F.col("created_at").desc_nulls_first(), F.col("id").asc()])
    return paging.with_page(ranked, page_size).drop("created_at")


def admin_products_count(products: DataFrame, search: str = "brew", page_size: int = 5) -> DataFrame:
    """Number of products whose name contains ``search`` (case ignored), and pages."""
    return paging.count_summary(products.where(contains_ci(F.col("name"), search)), page_size)


def category_list(lookups: DataFrame) -> DataFrame:
    """Every category row, highest id first, with its position."""
    cats = lookups.where(F.col("kind") == "category").select("id", "name").dropDuplicates(["id"])
    return paging.global_position(cats, [F.col("id").desc()])
