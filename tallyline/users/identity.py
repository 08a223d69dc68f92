"""Identity resolution for related accounts with different ids."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.text import ascii_lower, digits_only, normalize_words
from tallyline.models.blocking import (
    block_pairs,
    candidate_links,
    exact_blocking_keys,
    range_blocking_keys,
    nearly_spelled,
)
from tallyline.models.linkage import score_links
from tallyline.operators.components import connected_components, edges_by_shared_value
from tallyline.operators.frames import alias_columns, union_all, unpivot_cells
from tallyline.operators.joins import lookup
from tallyline.session import run_concurrently
from tallyline.sources.scratch import materialize

_AGE_TOLERANCE_YEARS = 2


def cluster_accounts(users: DataFrame, bank: DataFrame) -> DataFrame:
    """Assign each account ``id`` to a cluster of accounts connected by shared emails, phones or cards.

    Emails are compared ignoring surrounding spaces and ASCII case; phones and cards by their digits only.
    ``cluster_id`` is the minimum id in the cluster.
    """
    accounts = materialize(users.select("id").distinct())
    cards = lookup(
        bank.withColumnRenamed("user_id", "id"), accounts, ["id"], "left_semi"
    )
    contact_columns = {
        "email": ascii_lower(F.trim("email")),
        "phone": digits_only(F.col("phone")),
    }
    identifiers = unpivot_cells(users, ["id"], contact_columns).unionByName(
        unpivot_cells(cards, ["id"], {"card": digits_only(F.col("card_number"))})
    )
    edges = edges_by_shared_value(
        identifiers.filter("value <> ''"), "id", ["column_name", "value"]
    )
    return connected_components(accounts, edges).toDF(
        "id", "cluster_id", "cluster_size"
    )


def score_account_pairs(
    users: DataFrame, address: DataFrame, bank: DataFrame
) -> DataFrame:
    """Score similar account pairs with the learned probability that they belong to the same person.

    Accounts are compared if they share an email local part or a card, or if their names, phones or addresses
    are one edit apart. ``is_match`` flags pairs with a match probability above 0.5, which are always returned.
    Non-matches are returned too, unless they share only high-frequency values, such as a placeholder phone.
    """
    profiles = materialize(_build_normalized_profiles(users, address, bank))
    fuzzy_columns = [
        F.concat("first_name", F.lit(" "), "last_name"),
        F.col("home"),
        F.col("phone"),
    ]
    blocking_keys = [
        exact_blocking_keys(F.col("card")),
        exact_blocking_keys(_extract_email_local_part(F.col("email"))),
        *map(nearly_spelled, fuzzy_columns),
    ]
    context_keys = [
        exact_blocking_keys(F.col("city")),
        range_blocking_keys(F.col("age"), _AGE_TOLERANCE_YEARS),
    ]
    jobs = {
        "candidates": partial(block_pairs, profiles, blocking_keys),
        "links": partial(candidate_links, profiles, blocking_keys, context_keys),
    }
    candidates, links = run_concurrently(users.sparkSession, jobs).values()
    comparators = {
        "last_name": _is_fuzzy_match,
        "first_name": _is_fuzzy_match,
        "city": None,
        "age": lambda a, b: F.try_subtract(a, b).between(
            -_AGE_TOLERANCE_YEARS, _AGE_TOLERANCE_YEARS
        ),
        "gender": None,
        "home": _is_fuzzy_match,
        "email": lambda a, b: _extract_email_local_part(a)
        == _extract_email_local_part(b),
        "phone": _is_fuzzy_match,
        "card": None,
    }
    return score_links(profiles, comparators, candidates, links)


def _is_fuzzy_match(a: Column, b: Column) -> Column:
    """Check for a Levenshtein distance of 1, also allowing 2 if both strings are longer than six characters."""
    return F.levenshtein(a, b, 2).between(
        1, F.ceil(F.least(F.length(a), F.length(b)) / 6)
    )


def _extract_email_local_part(email: Column) -> Column:
    return F.substring_index(email, "@", 1)


def _build_normalized_profiles(
    users: DataFrame, address: DataFrame, bank: DataFrame
) -> DataFrame:
    """Build one normalized row per account, resolving conflicting values by taking the minimum."""
    user_columns = {
        "first_name": normalize_words(F.col("first_name")),
        "last_name": normalize_words(F.col("last_name")),
        "gender": normalize_words(F.col("gender")),
        "email": F.lower(F.trim("email")),
        "phone": digits_only(F.col("phone")),
    }
    address_columns = {
        "city": normalize_words(F.col("city")),
        "home": normalize_words(
            F.concat(F.nullif(F.trim("address"), F.lit("")), F.lit(" "), "postal_code")
        ),
    }
    card_columns = {"card": digits_only(F.col("card_number"))}
    combined = union_all(
        [
            users.select(
                "id",
                F.lit(True).alias("is_account"),
                "age",
                *alias_columns(user_columns),
            ),
            address.select(
                F.col("user_id").alias("id"), *alias_columns(address_columns)
            ),
            bank.select(F.col("user_id").alias("id"), *alias_columns(card_columns)),
        ],
        fill_missing=True,
    )
    min_exprs = [
        F.min(F.nullif(F.col(name), F.lit(""))).alias(name)
        for name in user_columns | address_columns | card_columns
    ]
    profiles = combined.groupBy("id").agg(
        F.some("is_account").alias("is_account"), F.min("age").alias("age"), *min_exprs
    )
    return profiles.filter("is_account").drop("is_account")
