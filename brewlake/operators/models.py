"""Customer models: repurchase recommendations and churn probability.

Both learn from per-user aggregates computed by Spark (one row per user or per
user and product), so training data grows with users, not with raw lines, and
the fitting runs in Spark ML.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewlake.functions import paging
from brewlake.functions.storage import materialize
from brewlake.functions.timeutil import micros_between, ntz

DAY = 86_400_000_000
#: Purchases and users whose candidates one task ranks, which bounds its memory however many there are.
TASK_ROWS = 100_000


def _days(start, end):
    return micros_between(start, end) / F.lit(float(DAY))


def _purchases(order_items: DataFrame, shop_orders: DataFrame, products: DataFrame) -> DataFrame:
    """``(user_id, order_id, order_date, product_id, qty)`` of dated orders with a user and an existing product."""
    known = products.select(F.col("id").alias("product_id")).dropDuplicates(["product_id"])
    orders = shop_orders.where(F.col("users_id").isNotNull() & F.col("order_date").isNotNull()).select(
        F.col("id").alias("order_id"), F.col("users_id").alias("user_id"), "order_date"
    )
    return order_items.where(F.col("product_id").isNotNull()).join(orders, "order_id").join(known, "product_id").select(
        "user_id", "order_id", "order_date", "product_id", F.coalesce("qty", F.lit(0)).alias("qty")
    )


def _candidates(train: DataFrame, users: DataFrame, k: int) -> DataFrame:
    """``(user_id, product_id, pop, share)`` for each user's own products and the ``2k`` best sellers.

    ``pop`` is a product's units relative to the best seller, ``share`` the
    part of the user's orders that held it.  The best-seller list is short
    (a distributed top-k) and travels as a literal array: a user moves between
    tasks as one row, which becomes a row for each best seller only there.
    The rows of a user end up in one task.
    """
    popular = train.groupBy("product_id").agg(F.sum("qty").alias("units"))
    leaders = popular.orderBy(F.col("units").desc(), F.col("product_id").asc()).limit(2 * k).collect()
    top_units = float(max(leaders[0].units, 1)) if leaders else 1.0
    pop = popular.select("product_id", (F.col("units") / F.lit(top_units)).alias("pop"))
    orders_per_user = train.groupBy("user_id").agg(F.count_distinct("order_id").alias("_orders"))
    own = (
        train.groupBy("user_id", "product_id")
        .agg(F.count_distinct("order_id").alias("_with"))
        .join(orders_per_user, "user_id")
        .select("user_id", "product_id", (F.col("_with") / F.col("_orders")).alias("share"))
        .join(pop, "product_id")
    )
    if not leaders:
        return own.select("user_id", "product_id", "pop", "share")
    best = F.array(*[F.struct(F.lit(r.product_id).cast("long").alias("product_id"), F.lit(r.units / top_units).alias("pop")) for r in leaders])
    tasks = (train.count() + users.count()) // TASK_ROWS + 1
    rows = own.unionByName(users.select("user_id"), allowMissingColumns=True).repartition(tasks, "user_id")
    mine = F.array(F.struct("product_id", "pop"))
    return (
        rows.select("user_id", F.coalesce("share", F.lit(0.0)).alias("share"), F.explode(F.when(F.col("product_id").isNull(), best).otherwise(mine)).alias("_p"))
        .groupBy("user_id", F.col("_p.product_id").alias("product_id"))
        .agg(F.max("_p.pop").alias("pop"), F.max("share").alias("share"))
    )


def _top(candidates: DataFrame, weights: list[float], k: int) -> DataFrame:
    """Top ``k`` per user under each weight ``w``: score = ``pop + w x share``."""
    scored = candidates.withColumn("w", F.explode(F.array(*[F.lit(float(w)) for w in weights]))).withColumn(
        "score", F.col("pop") + F.col("w") * F.col("share")
    )
    ranked = paging.group_position(scored, ["w", "user_id"], [F.col("score").desc(), F.col("product_id").asc()], "rank")
    return ranked.where(F.col("rank") <= k)


def hit_rates(recommendations: DataFrame, actual: DataFrame) -> dict[float, float]:
    """Per weight, the share of users with later purchases for whom any recommendation was bought."""
    bought = actual.select("user_id", "product_id").distinct()
    buyers = bought.select("user_id").distinct()
    judged = recommendations.select("w", "user_id").distinct().join(buyers, "user_id")
    hits = recommendations.join(bought, ["user_id", "product_id"]).select("w", "user_id").distinct()
    rates = (
        judged.groupBy("w").agg(F.count(F.lit(1)).alias("n"))
        .join(hits.groupBy("w").agg(F.count(F.lit(1)).alias("h")), "w", "left")
        .collect()
    )
    return {r.w: (r.h or 0) / r.n for r in rates if r.n}


WEIGHTS = (0.0, 0.05, 0.1, 0.3, 1.0)


def repurchase_recommender(
    order_items: DataFrame,
    shop_orders: DataFrame,
    products: DataFrame,
    cutoff: dt.datetime = dt.datetime(2025, 10, 1),
    k: int = 10,
    validation_days: int = 92,
) -> DataFrame:
    """Ten products per customer, learnt from purchases before ``cutoff``.

    Scores blend how much everyone buys a product with how often the
    customer's own orders held it.  The blend weight is learnt inside the
    training period: every candidate weight recommends from the purchases
    before the last ``validation_days`` in one pass, and is scored by its hit
    rate on those last days; the best weight (the smallest on ties) is then
    refitted on all purchases before ``cutoff``.
    """
    bought = materialize(_purchases(order_items, shop_orders, products))
    train = bought.where(F.col("order_date") < ntz(cutoff))
    split = cutoff - dt.timedelta(days=validation_days)
    early = train.where(F.col("order_date") < ntz(split))
    late = train.where(F.col("order_date") >= ntz(split))
    rates = hit_rates(_top(_candidates(early, early.select("user_id").distinct(), k), list(WEIGHTS), k), late)
    best_w = max(WEIGHTS, key=lambda w: (rates.get(float(w), 0.0), -w))
    customers = (
        shop_orders.where(F.col("users_id").isNotNull() & (F.col("order_date") < ntz(cutoff)))
        .select(F.col("users_id").alias("user_id"))
        .distinct()
    )
    top = _top(_candidates(train, customers, k), [best_w], k)
    return top.select(
        "user_id", F.col("rank").cast("int").alias("rank"), "product_id", F.col("score").cast("double").alias("score")
    )


FEATURES = [
    "orders", "recency", "tenure", "spend", "orders_90", "orders_180", "months_active",
    "lines", "units", "requests", "requests_90", "cart_adds_90",
    "account",
]


def churn_features(
    shop_orders: DataFrame, order_items: DataFrame, requests: DataFrame, cutoff: dt.datetime
) -> DataFrame:
    """One row per customer with an order before ``cutoff``: features from before it, and the label.

    ``account`` is the customer's id: ids are given in sign-up order, so it
    tells old accounts from new ones.
    """
    c = ntz(cutoff)
    dated = shop_orders.where(F.col("users_id").isNotNull() & F.col("order_date").isNotNull())
    before = dated.where(F.col("order_date") < c)
    lines = order_items.groupBy("order_id").agg(F.count(F.lit(1)).alias("_l"), F.sum("qty").alias("_u"))
    per_user = (
        before.join(lines.withColumnRenamed("order_id", "id"), "id", "left")
        .groupBy(F.col("users_id").alias("user_id"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            _days(F.max("order_date"), c).alias("recency"),
            _days(F.min("order_date"), c).alias("tenure"),
            F.sum(F.coalesce("total", F.lit(0))).cast("double").alias("spend"),
            F.count(F.when(_days(F.col("order_date"), c) <= 90, 1)).alias("orders_90"),
            F.count(F.when(_days(F.col("order_date"), c) <= 180, 1)).alias("orders_180"),
            F.count_distinct(F.date_format("order_date", "yyyy-MM")).alias("months_active"),
            F.coalesce(F.sum("_l"), F.lit(0)).alias("lines"),
            F.coalesce(F.sum("_u"), F.lit(0)).alias("units"),
        )
    )
    req = requests.where(F.col("user_id").isNotNull() & (F.col("ts") < c)).dropDuplicates(["seq"])
    per_user_req = req.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(_days(F.col("ts"), c) <= 90, 1)).alias("requests_90"),
        F.count(F.when((_days(F.col("ts"), c) <= 90) & (F.col("method") == "POST") & (F.col("path") == "/cart"), 1)).alias(
            "cart_adds_90"
        ),
    )
    later = dated.where(F.col("order_date") >= c).select(F.col("users_id").alias("user_id")).distinct().withColumn(
        "_returned", F.lit(True)
    )
    out = per_user.join(per_user_req, "user_id", "left").join(later, "user_id", "left")
    out = out.fillna(0, subset=["requests", "requests_90", "cart_adds_90"]).withColumn("account", F.col("user_id"))
    for f in FEATURES:
        out = out.withColumn(f, F.log1p(F.greatest(F.col(f).cast("double"), F.lit(0.0))))
    return out.withColumn("label", F.when(F.col("_returned"), 0.0).otherwise(1.0)).drop("_returned")


def churn_model(
    shop_orders: DataFrame,
    order_items: DataFrame,
    requests: DataFrame,
    cutoff: dt.datetime = dt.datetime(2025, 7, 1),
    holdout_mod: int = 5,
) -> DataFrame:
    """Probability that each customer active before ``cutoff`` orders nothing from it on.

    A logistic regression on standardised, log-scaled behaviour features is
    fitted on every customer except the holdout (``user_id mod holdout_mod
    = 0``), and scores all customers.
    """
    data = churn_features(shop_orders, order_items, requests, cutoff)
    train = data.where(F.col("user_id") % holdout_mod != 0)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01),
        ]
    )
    model = pipeline.fit(train)
    scored = model.transform(data)
    return scored.select("user_id", vector_to_array("probability")[1].cast("double").alias("churn_probability"))
