"""User views: admin list, profiles, login lookups, duplicate accounts, households."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewlake.functions import paging
from brewlake.functions.storage import materialize
from brewlake.functions.text import digits_only, squash_ws, strip_ws


def user_profile_pairs(users: DataFrame, profile: DataFrame) -> DataFrame:
    """Every (user, profile) pair with ``profile.users_id = users.id``."""
    prof = profile.select(
        F.col("users_id").alias("id"), F.col("id").alias("profile_id"), "username", "phone", "address", "profile_picture"
    )
    return users.select("id", "email", "role").join(prof, "id")


def user_list(users: DataFrame, profile: DataFrame, page_size: int = 10) -> DataFrame:
    """Users that have a profile, newest id first, in admin pages; never the password."""
    rows = user_profile_pairs(users, profile).select(
        "id", "profile_id", "email", "role", "username", "phone", "address",
        F.coalesce("profile_picture", F.lit("")).alias("profile_picture"),
    )
    ranked = paging.global_position(rows, [F.col("id").desc(), F.col("profile_id").asc()])
    return paging.with_page(ranked, page_size)


def user_count(users: DataFrame, profile: DataFrame, page_size: int = 10) -> DataFrame:
    return paging.count_summary(user_profile_pairs(users, profile), page_size)


def user_profile(users: DataFrame, profile: DataFrame) -> DataFrame:
    """Each user's own profile page data: one row per user and profile, NULL fields without one."""
    prof = profile.select(
        F.col("users_id").alias("id"), F.col("id").alias("profile_id"), "username", "phone", "address", "profile_picture"
    )
    return users.select("id", "created_at", "email").join(prof, "id", "left")


def login_lookup(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Resolve each login-type request's email to a user by exact match.

    ``requests`` has ``seq, email``.  The stored emails are unique, so the
    join adds at most one user per request.
    """
    accounts = users.select(F.col("email"), F.col("id").alias("user_id"), "role").where(F.col("email").isNotNull())
    return requests.select("seq", "email").join(accounts, "email", "left").select("seq", "email", "user_id", "role")


def email_key(c) -> F.Column:
    """An email with surrounding white space removed and letters lower-cased."""
    return F.lower(strip_ws(c))


def account_duplicates(users: DataFrame) -> DataFrame:
    """Groups of accounts whose emails differ only in letter case or surrounding white space."""
    return (
        users.where(F.col("email").isNotNull())
        .groupBy(email_key(F.col("email")).alias("email_key"))
        .agg(
            F.count(F.lit(1)).alias("users"),
            F.sort_array(F.collect_list("id")).alias("user_ids"),
            F.min("id").alias("first_user_id"),
        )
        .where(F.col("users") >= 2)
    )


def contact_keys(profile: DataFrame) -> DataFrame:
    """``(user_id, key)`` edges: normalised phone (10+ digits) and address of each profile."""
    owned = profile.where(F.col("users_id").isNotNull())
    digits = digits_only(F.col("phone"))
    phones = owned.where(F.length(digits) >= 10).select(
        F.col("users_id").alias("user_id"), F.concat(F.lit("p:"), digits).alias("key")
    )
    addr = F.lower(squash_ws(F.col("address")))
    addresses = owned.where(F.coalesce(F.length(addr), F.lit(0)) > 0).select(
        F.col("users_id").alias("user_id"), F.concat(F.lit("a:"), addr).alias("key")
    )
    return phones.unionByName(addresses).distinct()


def connected_components(edges: DataFrame, node: str = "user_id", group: str = "key") -> DataFrame:
    """Component of each node of a bipartite node-group graph: ``(node, component)``.

    The component is the smallest node id connected to it.  Each round
    spreads the smallest label through every group (a group may hold a large
    share of all nodes: its minimum is a partial aggregation, never a list of
    pairs), then jumps each label to its own label (path halving), and cuts
    the lineage with a checkpoint.  Rounds repeat until no label changes.
    """
    labels = materialize(edges.select(node).distinct().withColumn("label", F.col(node)))
    while True:
        group_min = edges.join(labels, node).groupBy(group).agg(F.min("label").alias("g"))
        spread = edges.join(group_min, group).groupBy(node).agg(F.min("g").alias("g"))
        step = labels.join(spread, node, "left").select(node, F.least("label", F.coalesce("g", "label")).alias("label"))
        reps = step.select(F.col(node).alias("label"), F.col("label").alias("rep"))
        jumped = step.join(reps, "label", "left").select(node, F.least("label", F.coalesce("rep", "label")).alias("label"))
        jumped = materialize(jumped)
        changed = jumped.join(labels.withColumnRenamed("label", "old"), node).where(F.col("label") != F.col("old")).limit(1).count()
        labels = jumped
        if changed == 0:
            return labels.withColumnRenamed("label", "component")


def household_clusters(profile: DataFrame) -> DataFrame:
    """Users linked directly or through others by a shared phone or address, in groups of two or more."""
    comp = connected_components(contact_keys(profile))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (
        comp.join(sizes, "component")
        .where(F.col("cluster_size") >= 2)
        .select("user_id", F.col("component").alias("cluster_id"), "cluster_size")
    )


def user_directory(users: DataFrame, profile: DataFrame) -> DataFrame:
    """Every user with the fields of their lowest-id profile; the password is never selected."""
    first = (
        profile.where(F.col("users_id").isNotNull())
        .groupBy(F.col("users_id").alias("id"))
        .agg(
            F.min_by(F.struct("username", "phone", "address", "profile_picture"), "id").alias("p")
        )
    )
    return users.select("id", "email", "role").join(first, "id", "left").select(
        "id", "email", "role", "p.username", "p.phone", "p.address", "p.profile_picture"
    )
