"""Unnesting of packed list fields (cuisines, top dishes).

A listing packs its cuisines and dishes into one comma-separated text. These
operators split and explode them into long tables, one row per listing and
token. ``posexplode`` keeps the token position; explosion is a narrow,
per-row operation, so nothing here shuffles unless a result is grouped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from menuscope.functions.text import split_list, trim_spaces

SENTINEL = "Invalid"


def cuisine_token_lists(raw: DataFrame) -> DataFrame:
    """The untrimmed token list of each raw cuisine text and its length
    (NULL list and length for a NULL text)."""
    tokens = split_list("cuisine")
    return raw.select(
        "url",
        "cuisine",
        tokens.alias("tokens"),
        F.when(tokens.isNotNull(), F.size(tokens)).alias("n_tokens"),
    )


def listing_cuisines(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per listing and trimmed cuisine token.

    Empty tokens and ``Invalid`` stay as tokens; repeated tokens repeat rows; a
    NULL cuisine gives no row. ``name`` is raw. ``token_no`` is the 1-based
    position of the token in its list.
    """
    exploded = raw.select(
        "url", "name", *keep, F.posexplode(split_list("cuisine")).alias("pos", "token")
    )
    return exploded.select(
        "url",
        "name",
        (F.col("pos") + 1).cast("int").alias("token_no"),
        trim_spaces("token").alias("cuisine"),
        *keep,
    )


def listing_dishes(raw: DataFrame) -> DataFrame:
    """One row per listing and untrimmed dish token, the ``Invalid`` sentinel
    token removed."""
    return (
        raw.select("url", "name", "address", F.explode(split_list("top_dishes")).alias("dish"))
        .where(F.col("dish") != F.lit(SENTINEL))
    )


def dishes_in_location(raw: DataFrame, location: str, n: int = 100) -> DataFrame:
    """The first ``n`` (name, address, dish) rows of listings filed exactly under
    ``location``, in dish order (Unicode code point order, untrimmed tokens).

    The location filter reaches the Parquet scan; sort and limit run as a
    top-k, so only ``n`` rows per task travel to the final merge.
    """
    return (
        listing_dishes(raw.where(F.col("location") == F.lit(location)))
        .select("name", "address", "dish")
        .orderBy(F.col("dish").asc(), F.asc_nulls_first("name"), F.asc_nulls_first("address"))
        .limit(n)
    )


def cuisine_token_padding_audit(raw: DataFrame) -> DataFrame:
    """Each distinct raw cuisine token with its trimmed form, both lengths in
    code points, and how often it occurs."""
    tokens = raw.select(F.explode(split_list("cuisine")).alias("token"))
    return (
        tokens.groupBy("token")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .select(
            "token",
            trim_spaces("token").alias("trimmed"),
            F.char_length("token").alias("raw_length"),
            F.char_length(trim_spaces("token")).alias("trimmed_length"),
            "occurrences",
        )
    )


def dish_popularity(raw: DataFrame) -> DataFrame:
    """Dishes ranked by how many listing rows feature them.

    Tokens are trimmed; empty and ``Invalid`` tokens are dropped. ``listings``
    counts token occurrences; ``locations`` counts distinct trimmed non-NULL
    locations. The distinct count is computed from (dish, location) pairs that
    are deduplicated map-side first, so a hot dish or locality never funnels
    its raw rows through one task.
    """
    tokens = raw.select(
        trim_spaces("location").alias("location"),
        F.explode(split_list("top_dishes")).alias("t"),
    ).select("location", trim_spaces("t").alias("dish"))
    tokens = tokens.where((F.col("dish") != "") & (F.col("dish") != F.lit(SENTINEL)))
    per_pair = tokens.groupBy("dish", "location").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_pair.groupBy("dish")
        .agg(F.sum("n").alias("listings"), F.count("location").alias("locations"))
        .orderBy(F.desc("listings"))
    )


def cuisine_counts_by_location(raw: DataFrame) -> DataFrame:
    """Token occurrences per (trimmed location, trimmed cuisine token)."""
    tokens = raw.select(
        trim_spaces("location").alias("location"),
        F.explode(split_list("cuisine")).alias("t"),
    ).select("location", trim_spaces("t").alias("cuisine"))
    return tokens.groupBy("location", "cuisine").agg(F.count(F.lit(1)).alias("count"))


def name_suffix_listings(raw: DataFrame, suffix: str) -> DataFrame:
    """Listing-cuisine rows whose raw name ends with ``suffix`` exactly
    (case-sensitive, untrimmed). Used to cut clustering input down to a
    family of names."""
    return listing_cuisines(raw.where(F.col("name").endswith(suffix)))
