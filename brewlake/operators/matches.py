"""Accounts that probably belong to one customer, by record linkage.

Accounts are compared on name, phone, address and email.  How much each
agreement says is learnt without labelled pairs (the Fellegi-Sunter model):

* Random pairs show how often different people agree by chance.
* Candidate pairs agree on one field; expectation-maximisation over their
  other fields tells true matches from chance ones.
* Accounts with one mailbox are taken to belong to one customer, which anchors
  what the model calls a match.
* A family shares both its phone and its address, so the two count as one piece
  of evidence, the home.

Candidates are neighbours: for each field all accounts are sorted by it and
then by the other fields, and each meets the next one if they share the field.
That makes at most one pair an account and field, even if very many accounts
share a phone, and puts the most similar accounts of a group side by side.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewlake.functions.paging import global_position
from brewlake.functions.storage import materialize
from brewlake.functions.text import digits_only, squash_ws

FIELDS = ("name", "phone", "address", "email")
#: What is learnt from: fields that say the same thing count once, by the better of them.
EVIDENCE = {"name": ("name",), "home": ("phone", "address"), "email": ("email",)}
#: How two values compare.
DIFFERENT, CLOSE, SAME = 0, 1, 2
ROUNDS = 100
#: How surely two accounts with the same mailbox belong to one customer.
MAILBOX = 0.99


def accounts(users: DataFrame, profile: DataFrame) -> DataFrame:
    """``(user_id, name, phone, address, email)`` in a form to compare; NULL for missing values."""
    own = profile.where(F.col("users_id").isNotNull()).groupBy(F.col("users_id").alias("id")).agg(
        *(F.min_by(c, "id").alias(c) for c in ("username", "phone", "address"))
    )
    form = lambda c: F.nullif(F.lower(squash_ws(F.col(c))), F.lit(""))
    return users.join(own, "id", "left").select(
        F.col("id").alias("user_id"), form("username").alias("name"), F.nullif(digits_only(F.col("phone")), F.lit("")).alias("phone"),
        form("address").alias("address"), form("email").alias("email"),
    )


def _neighbours(table: DataFrame, first: Column, by: str | None = None) -> DataFrame:
    """Pairs of accounts side by side in the order of ``first``, those that share ``by`` if given."""
    rest = [F.col(c) for c in FIELDS if c != by]
    placed = global_position(table, [first, *rest, F.col("user_id")], "place")
    side = lambda letter, place: placed.select(place.alias("place"), *(F.col(c).alias(f"{c}_{letter}") for c in table.columns))
    pairs = side("a", F.col("place") + 1).join(side("b", F.col("place")), "place").drop("place")
    return pairs.where(F.col(f"{by}_a") == F.col(f"{by}_b")) if by else pairs


def _compared(pairs: DataFrame) -> DataFrame:
    """Replace each pair's values by how they compare; NULL if one is missing."""

    def level(field: str) -> Column:
        a, b = F.col(f"{field}_a"), F.col(f"{field}_b")
        if field == "email":  # the same name at another provider
            close = F.substring_index(a, "@", 1) == F.substring_index(b, "@", 1)
        else:  # a typo in every eight characters
            close = F.levenshtein(a, b) * 8 <= F.greatest(F.length(a), F.length(b))
        return F.when(a.isNull() | b.isNull(), None).when(a == b, SAME).when(close, CLOSE).otherwise(DIFFERENT).alias(field)

    kept = [c for c in pairs.columns if c.rsplit("_", 1)[0] not in FIELDS]
    return pairs.select(*kept, *map(level, FIELDS))


def _levels(rows: list, name: str) -> np.ndarray:
    """One column per level, 1 where a row has it; missing values have none."""
    return np.array([[r[name] == level for level in (DIFFERENT, CLOSE, SAME)] for r in rows], float).reshape(-1, 3)


def _shares(counts: np.ndarray) -> np.ndarray:
    return (counts + 0.5) / (counts + 0.5).sum()


def _agreement(table: DataFrame, field: str) -> float:
    """The share of all pairs of accounts that agree on a field."""
    groups = table.groupBy(field).agg(F.count(F.lit(1)).cast("double").alias("n"))
    alike, total = groups.agg(F.sum(F.when(F.col(field).isNotNull(), F.col("n") * (F.col("n") - 1))), F.sum("n")).first()
    return (alike or 0.0) / max((total or 0.0) ** 2, 1.0)


def learn_weights(chance: list, candidates: list, agreement: dict[str, float]) -> tuple[dict[str, np.ndarray], float]:
    """Bits for the levels of each piece of evidence, and the expected number of matches.

    ``chance`` and ``candidates`` count pairs (``n``) by their levels, the
    latter also by what they share (``by``).  ``agreement`` is the share of all
    pairs with the highest level, too rare to be seen in ``chance``.
    """
    n = np.array([r["n"] for r in chance], float)
    by_chance = {f: _shares(n @ _levels(chance, f)) if chance else np.full(3, 1 / 3) for f in EVIDENCE}
    for f, share in agreement.items():
        by_chance[f][SAME] = max(share * (1 - MAILBOX if f == "email" else 1), 1e-18)
    n, levels = np.array([r["n"] for r in candidates], float), {f: _levels(candidates, f) for f in EVIDENCE}
    shared = {f: np.array([r["by"] == f for r in candidates], bool) for f in EVIDENCE}
    if_match = {f: np.array([0.05, 0.15, 0.8]) for f in EVIDENCE}
    prior = {f: 0.5 for f in EVIDENCE} | {"email": MAILBOX}
    match = np.zeros(len(n))
    for _ in range(ROUNDS if len(n) else 0):
        odds = sum(np.where(shared[f], np.log(prior[f] / (1 - prior[f])), levels[f] @ np.log(if_match[f] / by_chance[f])) for f in EVIDENCE)
        match = 1 / (1 + np.exp(-odds))
        for f in EVIDENCE:
            if shared[f].any() and f != "email":
                prior[f] = np.clip((n * match)[shared[f]].sum() / n[shared[f]].sum(), 1e-6, 1 - 1e-6)
            # What all candidates of a kind share is learnt from the other kinds, but for the mailbox.
            if_match[f] = _shares((n * match * (~shared[f] if f != "email" else 1)) @ levels[f])
    expected = max(((n * match)[shared[f]].sum() for f in EVIDENCE), default=0.0)
    return {f: np.log2(if_match[f] / by_chance[f]) for f in EVIDENCE}, float(expected)


def customer_matches(users: DataFrame, profile: DataFrame, least: float = 0.5) -> DataFrame:
    """``(user_a, user_b, name, phone, address, email, weight, probability)`` of probable matches, ``user_a`` < ``user_b``.

    The fields say how the two accounts compare: 2 the same, 1 close, 0
    different, NULL missing in one.  ``weight`` is the evidence for a match in
    bits, ``probability`` what follows from it and from how rare matches are.
    Of many accounts of one customer each is paired with its most similar ones,
    not with all.
    """
    table = materialize(accounts(users, profile))
    total = table.count()
    pieces = {name: F.greatest(*fields) if fields[1:] else F.col(fields[0]) for name, fields in EVIDENCE.items()}
    counted = lambda df, *keys: df.groupBy(*keys, *(c.alias(name) for name, c in pieces.items())).agg(F.count(F.lit(1)).alias("n")).collect()  # a row per combination of levels
    chance = counted(_compared(_neighbours(table, F.xxhash64("user_id"))))
    met = materialize(reduce(DataFrame.unionByName, (
        _compared(_neighbours(table.where(F.col(f).isNotNull()), F.col(f), f)).withColumn("by", F.lit(name))
        for name, fields in EVIDENCE.items() for f in fields
    )))
    agreement = {name: sum(_agreement(table, f) for f in fields) for name, fields in EVIDENCE.items()}
    weights, expected = learn_weights(chance, counted(met, "by"), agreement)
    rarity = np.log2(max(expected, 1.0) / max(total * (total - 1) / 2, 1.0))

    bits = lambda f: F.coalesce(F.get(F.array(*(F.lit(float(w)) for w in weights[f])), pieces[f]), F.lit(0.0))
    pairs = met.select(F.least("user_id_a", "user_id_b").alias("user_a"), F.greatest("user_id_a", "user_id_b").alias("user_b"), *FIELDS).distinct()
    scored = pairs.withColumn("weight", reduce(Column.__add__, map(bits, EVIDENCE)))
    return scored.withColumn("probability", 1 / (1 + F.pow(F.lit(2.0), -(F.col("weight") + float(rarity))))).where(F.col("probability") >= least)
