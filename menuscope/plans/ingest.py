"""Batch jobs over the scraped CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from menuscope.operators.cleaning import clean_listings
from menuscope.operators.clustering import training_rows
from menuscope.operators.history import latest_per_key
from menuscope.operators.saved_segments import fit_segments
from menuscope.sources import scraped_csv, store
from menuscope.sources.tables import SCRAPE_FILES, scrape_files, table_path

CATALOGUE_K = 500


def ingest_listing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse every scraped file into raw listing records keyed by (file_id,
    record_no); broken records go to a quarantine table. The tokenised files
    are written once, and both outputs are derived from that table."""
    tokenised = store.write_table(
        scraped_csv.tokenise_files(scrape_files(spark, tables_dir)), spark, "scrape_records"
    )
    good, broken = scraped_csv.map_records(tokenised)
    store.write_table(broken, spark, "ingest_quarantine")
    return store.write_table(good, spark, "ingested_listings")


def segment_listing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From scraped files to a segmented catalogue: the newest record of every url, cleaned
    and clustered. Files of equal content are read once. The labelled catalogue and the
    model are stored together; broken records go to a quarantine table."""
    files = scrape_files(spark, tables_dir)
    arrived = files.groupBy(F.sha2("content", 256)).agg(F.min("landed_at").alias("landed_at"), F.min("file_id").alias("file_id"))
    arrived = store.write_table(arrived.select("file_id", "landed_at"), spark, "distinct_files")
    tokenised = scraped_csv.tokenise_files(files.join(arrived, "file_id", "left_semi"))
    good, broken = scraped_csv.map_records(store.write_table(tokenised, spark, "scrape_records"))
    store.write_table(broken, spark, "listing_files_quarantine")
    dated = good.where("url is not null").join(arrived, "file_id")
    newest = latest_per_key(dated, "url", ("landed_at", "file_id", "record_no"))
    rows = training_rows(clean_listings(newest, keep=("url", "cuisine")))
    source = store.source_digest(spark, table_path(tables_dir, SCRAPE_FILES), by_content=True)
    saved = fit_segments(rows, CATALOGUE_K, "standard", f"listing_files/{source}", ("url", "cuisine"))
    return saved.labelled.select("url", "name", "address", "location", "cuisine", "price", "rating", "prediction")


def listing_file_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file and header column, the value type its records support."""
    tokenised = scraped_csv.tokenise_files(scrape_files(spark, tables_dir))
    return scraped_csv.column_types(tokenised)
