"""What logged catalog searches showed, and what they sold.

Neither job compares each search with each product or each purchase.  Searches
read the first results of whole stretches of the catalog, and purchases look back
in time in stretches that grow until they have found a search.  So the work for a
search follows how much it shows, not the size of the catalog or of the log.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brewlake.functions import paging
from brewlake.functions.storage import materialize
from brewlake.functions.text import matches_search, search_pattern
from brewlake.operators import activity, catalog
from brewlake.sources import requests as rq

#: Searches with these in common have the same results in the same order.
VIEW = ["mkey", "cats", "min_price", "max_price", "sort"]
#: Neighbouring matches in the shortest stretches, and how much longer each further stretch is.
STRETCH, GROWTH = 1024, 8
#: Neighbouring events of the log that a purchase looks at together.
BLOCK = 64
#: How long after a search a purchase can be due to it.
CREDIT_DAYS = 7


def _filters_fit() -> Column:
    """The product passes the search's category and price filters."""
    return ((F.size("cats") == 0) | F.array_contains("cats", F.col("category_id"))) & activity.price_ok(F.col("f"))


def _asked_places(params: DataFrame, classes: DataFrame) -> DataFrame:
    """``(seq, *VIEW, first, last)``: the places among its matches that each search shows, if any."""
    counts = activity.search_match_counts(params, classes)
    shown = params.join(counts, ["q", "cats", "min_price", "max_price"]).where(
        F.col("page") <= F.ceil(F.col("total_items") / F.col("limit"))
    )
    before = (F.col("page") - 1) * F.col("limit")
    return shown.select(
        "seq",
        activity.match_key(F.col("q")).alias("mkey"),
        *VIEW[1:],
        (before + 1).alias("first"),
        (before + F.least(F.col("limit"), F.col("total_items") - before)).alias("last"),
    )


def _run(first: Column, last: Column) -> Column:
    """The numbers from ``first`` to ``last``, none if ``last`` is smaller."""
    return F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<bigint>"))


def _on_shelves(views: DataFrame, matches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Matches in order of text, shelf and price, and between which places of that order each view looks.

    A shelf holds the matches of a text in one category, or in ``all``.
    """
    price = "decimal(21,2)"
    shelves = F.when(F.size("cats") == 0, F.array(F.lit("all"))).otherwise(F.col("cats").cast("array<string>"))
    looks = views.select(
        "view", "sort", "wanted", "mkey", F.explode(shelves).alias("shelf"),
        *[F.when(F.col(c) > 0, F.col(c)).otherwise(F.lit(open_end)).cast(price).alias(c) for c, open_end in (("min_price", -(2**62)), ("max_price", 2**62))],
    )
    ends = [looks.select("mkey", "shelf", F.col(c).alias("price"), F.lit(side).alias("side")).distinct() for c, side in (("min_price", -1), ("max_price", 1))]
    stock = matches.select(
        "mkey", F.explode(F.array_compact(F.array(F.lit("all"), F.col("category_id").cast("string")))).alias("shelf"),
        F.col("f").cast(price).alias("price"), F.lit(0).alias("side"), "id",
    )
    events = reduce(lambda x, y: x.unionByName(y, allowMissingColumns=True), ends, stock)
    placed = materialize(paging.global_position(events, [F.col(c) for c in ("mkey", "shelf", "price", "side", "id")], "place"))
    for c, side, name in (("min_price", -1, "from"), ("max_price", 1, "to")):
        end = placed.where(F.col("side") == side).select("mkey", "shelf", F.col("price").alias(c), F.col("place").alias(name))
        looks = looks.join(end, ["mkey", "shelf", c])
    return placed.where("side = 0").select("place", "id"), materialize(looks.where("from < to").select("view", "sort", "wanted", "from", "to"))


def _stretches(size: int) -> Column:
    """The stretches of ``size`` places to ask for what lies between the places ``from`` and ``to``.

    Longer stretches that lie wholly inside stand for the shorter ones in them;
    only the shortest may reach beyond the two ends.
    """

    def inside(length: int) -> tuple[Column, Column]:
        return F.ceil(F.col("from") / length), F.floor((F.col("to") + 1) / length) - 1

    first, last = inside(size) if size > STRETCH else (F.floor(F.col("from") / size), F.floor(F.col("to") / size))
    inner, outer = inside(size * GROWTH)
    around = F.concat(_run(first, inner * GROWTH - 1), _run((outer + 1) * GROWTH, last))
    return F.when(inner > outer, _run(first, last)).otherwise(around)


def _first_matches(views: DataFrame, matches: DataFrame, ranks: DataFrame) -> DataFrame:
    """``(view, position, id)``: the first ``wanted`` matches of each view in its sort order.

    Matches lie on shelves in order of price, so those of a view are neighbours.
    Stretches of neighbours know their first matches in each sort order, and a
    view asks the fewest stretches that make up what it looks at.
    """
    stock, looks = _on_shelves(views, matches)
    end, most = looks.agg(F.coalesce(F.max("to"), F.lit(0)), F.coalesce(F.max("wanted"), F.lit(0))).first()
    size, found = STRETCH, []
    rows = stock.join(ranks, "id").withColumn("stretch", F.floor(F.col("place") / size))
    while not found or 2 * size <= end + 1:
        in_order = Window.partitionBy("stretch", "sort").orderBy("rank")
        rows = rows.withColumn("nth", F.row_number().over(in_order))
        rows = materialize(rows.where(F.col("nth") <= most) if found else rows)
        cut = (F.col("from") > F.col("stretch") * size) | (F.col("to") < (F.col("stretch") + 1) * size - 1)
        found.append(
            looks.withColumn("stretch", F.explode(_stretches(size)))
            .join(rows, ["stretch", "sort"])
            .where(F.col("place").between(F.col("from"), F.col("to")) & ((F.col("nth") <= F.col("wanted")) | cut))
            .select("view", "wanted", "rank", "id")
        )
        rows = rows.where(F.col("nth") <= most).withColumn("stretch", F.floor(F.col("stretch") / GROWTH))
        size *= GROWTH
    position = F.row_number().over(Window.partitionBy("view").orderBy("rank"))
    hits = reduce(DataFrame.unionByName, found).withColumn("position", position.cast("long"))
    return hits.where(F.col("position") <= F.col("wanted")).select("view", "position", "id")


def search_result_pages(classified: DataFrame, products: DataFrame, product_links: DataFrame, lookups: DataFrame) -> DataFrame:
    """The products on the page that each logged catalog search asked for.

    One row per request and product: ``seq, position, product_id, name,
    min_price, category``.  ``position`` counts all matches of the request in
    its sort order; pages past the end have no rows.
    """
    params = materialize(activity.search_params(classified))
    searched = materialize(activity.searched_products(products, product_links, lookups))
    classes = materialize(activity.product_classes(searched))
    asked = materialize(_asked_places(params, classes))

    cards = materialize(
        products.join(catalog.category_names(lookups), "category_id", "left")
        .join(catalog.size_price_floor(product_links).withColumnRenamed("product_id", "id"), "id", "left")
        .select("id", "name", F.coalesce("size_min", "price").alias("min_price"), F.coalesce("category", F.lit("")).alias("category"), "created_at")
    )
    ranks = [
        paging.global_position(cards, catalog.sort_columns(sort), "rank").select("id", "rank", F.lit(sort).alias("sort"))
        for sort in catalog.SORTS
    ]
    matches = materialize(
        activity.text_matches(params.select("q").distinct(), classes, ["class_id"])
        .join(searched.select("class_id", "id", "category_id", "f"), "class_id")
        .select("mkey", "id", "category_id", "f")
    )

    views = materialize(asked.groupBy(*VIEW).agg(F.max("last").alias("wanted")).withColumn("view", F.monotonically_increasing_id()))
    shown = materialize(_first_matches(views, matches, materialize(reduce(DataFrame.unionByName, ranks))))

    places = asked.join(views, VIEW).select("seq", "view", F.explode(F.sequence("first", "last")).alias("position"))
    return (
        places.join(shown, ["view", "position"])
        .select("seq", "position", "id")
        .join(cards, "id")
        .select("seq", "position", F.col("id").alias("product_id"), "name", "min_price", "category")
    )


def _credited(adds: DataFrame, searches: DataFrame) -> DataFrame:
    """``(seq, search)``: the latest search that found the product of each cart add, for adds that have one.

    Both have ``user_id``, ``ts`` and ``place``, their place in the log ordered
    by user and time.
    """
    block = F.floor(F.col("place") / BLOCK)
    blocked = searches.select(
        "user_id", block.alias("block"), F.col("place").alias("searched"), F.col("ts").alias("search_ts"), F.col("seq").alias("search"),
        search_pattern(F.col("q")).alias("pattern"), "cats", "min_price", "max_price",
    )
    # The first search of each day tells how far back an add has to look.
    days = searches.groupBy("user_id", F.to_date("ts").alias("day")).agg(F.min("place").alias("from"))
    earliest = F.col("ts") - F.expr(f"INTERVAL {CREDIT_DAYS} DAYS")
    reach = (
        adds.select("seq", "user_id", F.explode(F.sequence(F.to_date(earliest), F.to_date("ts"))).alias("day"))
        .join(days, ["user_id", "day"])
        .groupBy("seq")
        .agg(F.floor(F.min("from") / BLOCK).alias("oldest"))
    )
    waiting = materialize(adds.join(reach, "seq").withColumns({"newest": block, "earliest": earliest}).where("oldest <= newest"))
    found, width = [], 2
    while not found or not waiting.isEmpty():
        fits = (
            (F.col("searched") < F.col("place"))
            & (F.col("search_ts") >= F.col("earliest"))
            & (matches_search(F.col("name"), F.col("pattern")) | matches_search(F.col("category"), F.col("pattern")))
            & _filters_fit()
        )
        looked = waiting.withColumn("block", F.explode(F.sequence(F.greatest(F.col("oldest"), F.col("newest") - (width - 1)), F.col("newest"))))
        hits = looked.join(blocked, ["user_id", "block"]).where(fits)
        found.append(materialize(hits.groupBy("seq").agg(F.max_by("search", "searched").alias("search"))))
        waiting = materialize(
            waiting.join(found[-1], "seq", "left_anti").withColumn("newest", F.col("newest") - width).where("oldest <= newest")
        )
        width *= GROWTH
    return reduce(DataFrame.unionByName, found)


def search_conversion(classified: DataFrame, products: DataFrame, product_links: DataFrame, lookups: DataFrame) -> DataFrame:
    """Per search term of signed-in users: searches, those that led to a cart add, and what was added.

    A cart add is credited to the same user's latest search of the last seven
    days that the added product matches, on whatever page.
    """
    searches = activity.search_params(classified).where(F.col("user_id").isNotNull())
    adds = (
        rq.feed(classified, rq.CART_ADD)
        .where(F.col("user_id").isNotNull() & (F.col("quantity") > 0))
        .select("seq", "user_id", "ts", "product_id", F.col("quantity").cast("long").alias("quantity"))
    )
    # At the same time, a search stands before an add.
    events = searches.withColumn("add", F.lit(False)).unionByName(adds.withColumn("add", F.lit(True)), allowMissingColumns=True)
    placed = materialize(paging.global_position(events, [F.col(c) for c in ("user_id", "ts", "add", "seq")], "place"))
    searches = placed.where(~F.col("add"))
    facts = activity.searched_products(products, product_links, lookups).select(
        F.col("id").alias("product_id"), "name", "category", "category_id", "f"
    )
    adds = materialize(placed.where("add").select("seq", "user_id", "ts", "place", "product_id", "quantity").join(facts, "product_id"))
    sold = (
        _credited(adds, searches)
        .join(adds.select("seq", "quantity"), "seq")
        .groupBy(F.col("search").alias("seq"))
        .agg(F.count(F.lit(1)).alias("adds"), F.sum("quantity").alias("units"))
    )
    per_term = (
        searches.select("seq", activity.search_term(F.col("q")).alias("term"))
        .join(sold, "seq", "left")
        .groupBy("term")
        .agg(
            F.count(F.lit(1)).alias("searches"),
            F.count("adds").alias("converted"),
            F.coalesce(F.sum("adds"), F.lit(0)).alias("adds"),
            F.coalesce(F.sum("units"), F.lit(0)).alias("units"),
        )
    )
    return per_term.withColumn("conversion", F.col("converted") / F.col("searches"))
