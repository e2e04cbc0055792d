"""Readers for the listing tables.

Every job takes the folder that holds the tables (one Parquet dataset per
table, ``<folder>/<name>.parquet``) and reads them through these functions,
so column pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

LISTINGS_RAW = "listings_raw"
SCRAPE_FILES = "scrape_files"
SCORE_REQUESTS = "score_requests"
SIMILARITY_PROBES = "similarity_probes"

# Columns of a raw listing record, in their stored order.
RAW_LISTING_COLUMNS = [
    "url",
    "name",
    "address",
    "location",
    "cuisine",
    "top_dishes",
    "price",
    "rating",
    "votes",
    "scraped_at",
    "landed_at",
]


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def listings_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw scraped listing records: every field is the text the scrape produced."""
    return read_table(spark, tables_dir, LISTINGS_RAW)


def scrape_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per scraped CSV file, its whole text in ``content``."""
    return read_table(spark, tables_dir, SCRAPE_FILES)


def score_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New (name, cuisine) pairs to place into learned segments."""
    return read_table(spark, tables_dir, SCORE_REQUESTS)


def similarity_probes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(name, cuisine) lookups for similar restaurants."""
    return read_table(spark, tables_dir, SIMILARITY_PROBES)
