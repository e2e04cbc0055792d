"""Batch jobs that clean, unnest and profile the raw listings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from menuscope.operators import cleaning, combinations, history, matching, profiling, unnest
from menuscope.sources import store
from menuscope.sources.keyed_table import KeyedTable, buckets_for
from menuscope.sources.tables import LISTINGS_RAW, listings_raw, table_path

# Locality, cuisine word and name suffix used by the exploration reports.
FOCUS_LOCATION = "Central Bazaar"
FOCUS_CUISINE_PART = "Biry"
FOCUS_LOCATION_PART = "Bazaar"
FOCUS_NAME_SUFFIX = "Kitchen"


def load_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean listings computed from the raw table (not written)."""
    return cleaning.clean_listings(listings_raw(spark, tables_dir))


def clean_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return the clean listings table."""
    clean = load_clean(spark, tables_dir)
    return store.write_table(clean, spark, "clean_listings")


def listing_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return the quarantine of rows that cleaning drops."""
    rejects = cleaning.listing_rejects(listings_raw(spark, tables_dir))
    return store.write_table(rejects, spark, "listing_rejects")


def price_rating_as_double(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.price_rating_as_double(listings_raw(spark, tables_dir))


def votes_as_integer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.votes_as_integer(listings_raw(spark, tables_dir))


def numeric_field_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.numeric_field_audit(listings_raw(spark, tables_dir))


def current_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the raw table, as one batch, into the current listings table."""
    table = stored_table(spark, tables_dir, "current_listings", "url")
    return table.merge(history.current_listings(listings_raw(spark, tables_dir)), history.current_listings)


def stored_table(spark: SparkSession, tables_dir: str, name: str, key: str) -> KeyedTable:
    """The stored table ``name`` that belongs to this folder's raw listings."""
    path = table_path(tables_dir, LISTINGS_RAW)
    return KeyedTable(spark, f"{name}/{store.source_digest(spark, path)}", key, buckets_for(spark, path))


def listing_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the raw table, as one batch, into the stored scrapes of all listings, and
    return the versions they make. Another batch, late rows included, can follow at any time."""
    table = stored_table(spark, tables_dir, "listing_scrapes", "url")
    return history.versions(table.merge(history.scrapes(listings_raw(spark, tables_dir)), history.scrapes))


def distinct_names_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the raw table into the stored sketches, one per week, and answer every span of
    weeks from these."""
    table = stored_table(spark, tables_dir, "weekly_names", "week")
    return history.names_by_span(table.merge(history.name_sketches(listings_raw(spark, tables_dir)), history.merged_sketches))


def repaired_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.repaired_listings(listings_raw(spark, tables_dir))


def location_rating_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.rating_trend(listings_raw(spark, tables_dir))


def duplicate_listing_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.duplicate_rows(listings_raw(spark, tables_dir))


def distinct_listing_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.distinct_pairs(load_clean(spark, tables_dir), ["name", "location"])


def count_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.count_by_location(listings_raw(spark, tables_dir))


def count_by_trimmed_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.count_by_trimmed_location(listings_raw(spark, tables_dir))


def top_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.top_locations(listings_raw(spark, tables_dir), 100)


def location_group_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.location_group_size(listings_raw(spark, tables_dir))


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.preview_rows(listings_raw(spark, tables_dir), 20)


def top_rated_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.top_rated(load_clean(spark, tables_dir), 1000)


def price_rating_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.crosstab_long(load_clean(spark, tables_dir), "price", "rating")


def summary_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.summary_stats(load_clean(spark, tables_dir), ("price", "rating"))


def text_field_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.text_summary(load_clean(spark, tables_dir), ("name", "address", "location"))


def chain_footprint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many urls and localities each chain has among current listings."""
    return profiling.chain_footprint(listings_raw(spark, tables_dir))


def approx_price_quantiles_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.approx_quantiles_by(load_clean(spark, tables_dir), "location", "price")


def location_price_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.location_price_rating_stats(load_clean(spark, tables_dir))


def location_listing_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.location_listing_votes(listings_raw(spark, tables_dir), FOCUS_LOCATION)


def cuisine_location_substring_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.cuisine_location_substring_filter(
        listings_raw(spark, tables_dir), FOCUS_CUISINE_PART, FOCUS_LOCATION_PART
    )


def listing_cuisines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return the listing-cuisine long table."""
    long = unnest.listing_cuisines(listings_raw(spark, tables_dir))
    return store.write_table(long, spark, "listing_cuisines")


def listing_dishes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unnest.listing_dishes(listings_raw(spark, tables_dir))


def dishes_in_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unnest.dishes_in_location(listings_raw(spark, tables_dir), FOCUS_LOCATION, 100)


def cuisine_token_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unnest.cuisine_token_lists(listings_raw(spark, tables_dir))


def cuisine_token_padding_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unnest.cuisine_token_padding_audit(listings_raw(spark, tables_dir))


def dish_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unnest.dish_popularity(listings_raw(spark, tables_dir))


def dish_combinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dishes that menus hold together, and how strongly some point to another."""
    return combinations.dish_combinations(listings_raw(spark, tables_dir))


def matching_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restaurant names that one or two edits turn into each other."""
    return matching.matching_names(listings_raw(spark, tables_dir))


def cuisine_counts_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unnest.cuisine_counts_by_location(listings_raw(spark, tables_dir))


def name_suffix_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unnest.name_suffix_listings(listings_raw(spark, tables_dir), FOCUS_NAME_SUFFIX)


LATE_AFTER_HOURS = 48


def late_listing_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows that landed more than 48 hours after they were scraped, with
    the delay in hours: the rows a daily count closed 48 hours after each day
    would miss."""
    raw = listings_raw(spark, tables_dir)
    delay = (F.unix_micros("landed_at") - F.unix_micros("scraped_at")) / 3_600_000_000
    return raw.where(
        F.col("landed_at") > F.col("scraped_at") + F.expr(f"INTERVAL {LATE_AFTER_HOURS} HOURS")
    ).withColumn("delay_hours", delay)


def price_rating_crosstab_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean listings cross-tabulated as a wide table: one row per price
    with a map from rating to rows."""
    return profiling.crosstab_wide(load_clean(spark, tables_dir), "price", "rating")
