"""Order-status and account changes applied from the request log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewlake.functions.text import code_points
from brewlake.operators.changes import first_reason, max_id, reason_if, save
from brewlake.operators.quality import field_rules
from brewlake.sources import requests as rq
from brewlake.sources.tables import lookup


def order_status_apply(changes: DataFrame, shop_orders: DataFrame, lookups: DataFrame, folder: str) -> DataFrame:
    """Apply the last valid logged status change per order; one row per order.

    ``changes`` has ``seq, path_id, status, malformed``.  A status that is not
    a known order status is rejected; a valid change for an unknown order
    does nothing.
    """
    statuses = lookup(lookups, "status", "_s", "status").select("status", F.lit(True).alias("_ok"))
    checked = (
        changes.where(F.col("path_id").isNotNull())
        .join(statuses, "status", "left")
        .withColumn(
            "reason",
            first_reason(reason_if(F.col("malformed"), "malformed"), reason_if(F.col("_ok").isNull(), "unknown_status")),
        )
    )
    last = checked.where(F.col("reason").isNull()).groupBy(F.col("path_id").alias("id")).agg(
        F.max_by("status", "seq").alias("_status")
    )
    new_orders = shop_orders.join(last, "id", "left").withColumn(
        "shipping_id", F.coalesce("_status", "shipping_id")
    ).drop("_status")
    out = save(folder, {"shop_orders": new_orders}, checked.where(F.col("reason").isNotNull()))
    return out["shop_orders"].select("id", "shipping_id")


def user_register_apply(registrations: DataFrame, users: DataFrame, profile: DataFrame, folder: str) -> DataFrame:
    """Append a user and a profile per valid logged registration; the first request per email wins.

    A registration is accepted or rejected whole.  Emails compare exactly.
    """
    rules = [reason_if(F.col("malformed"), "malformed"), *field_rules(rq.REGISTER)]
    checked = registrations.withColumn(
        "reason", first_reason(*rules, reason_if(code_points(F.col("email")) > 100, "email_too_long"))
    )
    taken = users.select("email").where(F.col("email").isNotNull()).distinct().withColumn("_taken", F.lit(True))
    candidates = checked.where(F.col("reason").isNull()).join(taken, "email", "left")
    first = candidates.where(F.col("_taken").isNull()).groupBy("email").agg(F.min("seq").alias("_first"))
    judged = checked.join(
        candidates.join(first, "email", "left").select(
            "seq", reason_if(F.col("_first").isNull() | (F.col("seq") != F.col("_first")), "email_taken").alias("_r2")
        ),
        "seq",
        "left",
    ).withColumn("reason", first_reason(F.col("reason"), F.col("_r2")))
    ok = judged.where(F.col("reason").isNull())
    base_user = max_id(users)
    base_profile = max_id(profile)
    new_users = ok.select(
        (F.lit(base_user) + F.col("seq")).alias("id"),
        "email",
        "password",
        F.lit("user").alias("role"),
        F.col("ts").alias("created_at"),
        F.col("ts").alias("updated_at"),
    )
    new_profiles = ok.select(
        (F.lit(base_profile) + F.col("seq")).alias("id"),
        (F.lit(base_user) + F.col("seq")).alias("users_id"),
        *[F.coalesce(c, F.lit("")).alias(c) for c in ("username", "phone", "address")],
        F.lit(None).cast("string").alias("profile_picture"),
        F.col("ts").alias("created_at"),
        F.col("ts").alias("updated_at"),
    )
    save(
        folder,
        {"users": users.unionByName(new_users), "profile": profile.unionByName(new_profiles)},
        judged.where(F.col("reason").isNotNull()),
    )
    return judged.select("seq", "email", F.col("reason").isNull().alias("accepted"), "reason")


def user_update_apply(
    user_updates: DataFrame, admin_updates: DataFrame, users: DataFrame, profile: DataFrame, folder: str
) -> DataFrame:
    """Apply logged profile updates by users and admins.

    The last valid request per target overwrites username, phone and address
    on all the target's profiles (even with ''); the password comes from the
    last valid request that sends one, the role from the last valid admin
    request that sends one.  Neither table's ``updated_at`` changes.
    """
    def checked(feed: DataFrame, route: str, target: str, admin: bool) -> DataFrame:
        rules = [reason_if(F.col("malformed"), "malformed"), *field_rules(route)]
        return feed.select(
            "seq",
            F.col(target).alias("target"),
            *[F.coalesce(c, F.lit("")).alias(c) for c in ("username", "phone", "address", "password")],
            (F.coalesce("role", F.lit("")) if admin else F.lit("")).alias("role"),
            first_reason(*rules).alias("reason"),
        )

    both = checked(user_updates, rq.PROFILE_UPDATE, "user_id", False).unionByName(
        checked(admin_updates, rq.ADMIN_USER_UPDATE, "path_id", True)
    )
    known = users.select(F.col("id").alias("target"), F.lit(True).alias("_known"))
    judged = both.join(known, "target", "left").withColumn(
        "reason", first_reason(F.col("reason"), reason_if(F.col("_known").isNull(), "unknown_user"))
    )
    valid = judged.where(F.col("reason").isNull())
    last = valid.groupBy("target").agg(
        F.max_by(F.struct("username", "phone", "address"), "seq").alias("p"),
        F.max_by("password", F.when(F.col("password") != "", F.col("seq"))).alias("_password"),
        F.max_by("role", F.when(F.col("role") != "", F.col("seq"))).alias("_role"),
    )
    new_users = users.join(last.withColumnRenamed("target", "id"), "id", "left").select(
        "id",
        "email",
        F.coalesce("_password", "password").alias("password"),
        F.coalesce("_role", "role").alias("role"),
        "created_at",
        "updated_at",
    )
    new_profiles = profile.join(last.select(F.col("target").alias("users_id"), "p"), "users_id", "left").select(
        "id",
        "users_id",
        *[F.when(F.col("p").isNotNull(), F.col(f"p.{c}")).otherwise(F.col(c)).alias(c) for c in ("username", "phone", "address")],
        "profile_picture",
        "created_at",
        "updated_at",
    )
    out = save(folder, {"users": new_users, "profile": new_profiles}, judged.where(F.col("reason").isNotNull()))
    has_profile = out["profile"].where(F.col("users_id").isNotNull()).select(F.col("users_id").alias("user_id")).distinct()
    return (
        last.select(F.col("target").alias("user_id"), "p")
        .join(has_profile.withColumn("_hp", F.lit(True)), "user_id", "left")
        .join(out["users"].select(F.col("id").alias("user_id"), "password", "role"), "user_id")
        .select(
            "user_id",
            *[F.when(F.col("_hp"), F.col(f"p.{c}")).alias(c) for c in ("username", "phone", "address")],
            "password",
            "role",
        )
    )


def profile_picture_apply(uploads: DataFrame, profile: DataFrame, folder: str) -> DataFrame:
    """Set profile pictures from accepted uploads; the latest upload per user wins and sets ``updated_at``.

    ``uploads`` are accepted manifest rows of the two profile upload routes
    (``seq, ts, route, target_id, filename, stored_name``).  Admin uploads
    for a target id of 0 or below are rejected.
    """
    judged = uploads.withColumn(
        "reason", reason_if((F.col("route") == rq.ADMIN_PROFILE_UPLOAD) & (F.col("target_id") <= 0), "bad_target")
    )
    valid = judged.where(F.col("reason").isNull() & F.col("target_id").isNotNull())
    url = F.coalesce(
        F.col("stored_name"),
        F.concat(F.col("target_id").cast("string"), F.lit("-"), F.col("seq").cast("string"), F.lit("-"), F.col("filename")),
    )
    last = valid.groupBy(F.col("target_id").alias("users_id")).agg(
        F.max("seq").alias("seq"), F.max_by(url, "seq").alias("_url"), F.max_by("ts", "seq").alias("_ts")
    )
    new_profiles = profile.join(last, "users_id", "left").select(
        "id",
        "users_id",
        "username",
        "phone",
        "address",
        F.when(F.col("_ts").isNotNull(), F.concat(F.lit("uploads/profiles/"), F.col("_url"))).otherwise(F.col("profile_picture")).alias("profile_picture"),
        "created_at",
        F.coalesce("_ts", "updated_at").alias("updated_at"),
    )
    save(folder, {"profile": new_profiles}, judged.where(F.col("reason").isNotNull()))
    changed = profile.where(F.col("users_id").isNotNull()).groupBy("users_id").agg(F.count(F.lit(1)).alias("profiles"))
    return last.join(changed, "users_id").select(
        F.col("users_id").alias("user_id"), "seq", F.col("_ts").alias("updated_at"), "profiles"
    )


def credential_update_apply(resets: DataFrame, users: DataFrame, folder: str) -> DataFrame:
    """Replace stored password hashes from logged resets matched by exact email; the last reset per user wins."""
    valid = resets.where(
        ~F.col("malformed") & (F.coalesce("email", F.lit("")) != "") & (F.coalesce("password", F.lit("")) != "")
    )
    accounts = users.select(F.col("id"), "email").where(F.col("email").isNotNull())
    last = valid.join(accounts, "email").groupBy("id").agg(F.max_by("password", "seq").alias("_password"))
    new_users = users.join(last, "id", "left").withColumn("password", F.coalesce("_password", "password")).drop("_password")
    save(folder, {"users": new_users})
    return last.select("id", F.col("_password").alias("password"))
