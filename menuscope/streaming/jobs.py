"""Restartable streaming jobs over landing folders of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from menuscope.operators import cleaning, history
from menuscope.operators import clustering as cl
from menuscope.functions.text import trim_spaces
from menuscope.sources import scraped_csv, store
from menuscope.sources.keyed_table import KeyedTable, buckets_for
from menuscope.sources.tables import LISTINGS_RAW, SCORE_REQUESTS, SCRAPE_FILES, table_path

LATE_AFTER = "48 hours"


def read_stream(
    spark: SparkSession, source_dir: str, pattern: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files of ``source_dir`` whose names match ``pattern``,
    oldest first. The schema is taken from the files already there."""
    schema = spark.read.option("pathGlobFilter", pattern).parquet(source_dir).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def run_available(writer, checkpoint: str) -> None:
    """Process everything available now, then stop; progress is kept in
    ``checkpoint`` so the next run resumes after it."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _batch_writer(path: str):
    """foreachBatch sink writing each batch to ``path/batch_id=N``, replacing
    that folder, so a batch replayed after a failure is written once."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def _read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All batches written under ``path``; an empty table before the first one."""
    if not store.is_folder(spark, path):
        return spark.createDataFrame([], schema + ", batch_id int")
    return spark.read.parquet(path)


def _location(spark: SparkSession, name: str, source_dir: str, pattern: str) -> str:
    return store.stream_location(spark, name, source_dir, pattern)


# --- jobs -------------------------------------------------------------------------


def clean_listings_stream(
    spark: SparkSession, source_dir: str, pattern: str = "*.parquet", max_files_per_trigger=None
) -> DataFrame:
    """Clean raw listing rows as they land, appending to the clean table
    (scrape and landing times carried along)."""
    loc = _location(spark, "clean_listings", source_dir, pattern)
    raw = read_stream(spark, source_dir, pattern, max_files_per_trigger)
    clean = cleaning.clean_listings(raw, keep=("scraped_at", "landed_at"))
    writer = clean.writeStream.format("parquet").option("path", f"{loc}/table").outputMode("append")
    run_available(writer, f"{loc}/checkpoint")
    return spark.read.parquet(f"{loc}/table")


def location_counts_stream(
    spark: SparkSession, source_dir: str, pattern: str = "*.parquet", max_files_per_trigger=None
) -> DataFrame:
    """Running row counts per trimmed locality. The running totals live in the
    stream's state; each batch writes the totals it changed, and the current
    table is the latest total per locality."""
    loc = _location(spark, "location_counts", source_dir, pattern)
    raw = read_stream(spark, source_dir, pattern, max_files_per_trigger)
    counts = raw.groupBy(trim_spaces("location").alias("location")).agg(F.count(F.lit(1)).alias("count"))
    writer = counts.writeStream.outputMode("update").foreachBatch(_batch_writer(f"{loc}/updates"))
    run_available(writer, f"{loc}/checkpoint")
    updates = _read_batches(spark, f"{loc}/updates", "location string, count bigint")
    return updates.groupBy("location").agg(F.max_by("count", "batch_id").alias("count"))


def daily_location_counts_stream(
    spark: SparkSession, source_dir: str, pattern: str = "*.parquet", max_files_per_trigger=None
) -> DataFrame:
    """Scrapes per (trimmed locality, UTC scrape day).

    A row that lands more than 48 hours after it was scraped is late: it goes to a
    late-rows table and is not counted. That depends on the row's own two times alone,
    so files may be read in any order: every batch writes its counts under its batch
    id, and the counts of a day are the sum over batches.
    """
    loc = _location(spark, "daily_location_counts", source_dir, pattern)
    raw = read_stream(spark, source_dir, pattern, max_files_per_trigger)
    is_late = F.coalesce(F.col("landed_at") > F.col("scraped_at") + F.expr(f"INTERVAL {LATE_AFTER}"), F.lit(False))
    day = F.date_from_unix_date(F.floor(F.unix_micros("scraped_at") / 86_400_000_000).cast("int"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        counts = batch.where(~is_late).groupBy(trim_spaces("location").alias("location"), day.alias("day"))
        for name, table in (
            ("late", batch.where(is_late)),
            ("updates", counts.agg(F.count(F.lit(1)).alias("count"))),
            ("clock", batch.agg(F.max("landed_at").alias("landed_at"))),
        ):
            table.write.mode("overwrite").parquet(f"{loc}/{name}/batch_id={batch_id}")

    run_available(raw.writeStream.foreachBatch(write_batch), f"{loc}/checkpoint")
    updates = _read_batches(spark, f"{loc}/updates", "location string, day date, count bigint")
    return updates.groupBy("location", "day").agg(F.sum("count").alias("count"))


def closed_days(spark: SparkSession, source_dir: str, pattern: str = "*.parquet") -> DataFrame:
    """The counted days, and whether each is closed: rows have landed 48 hours after its
    end, so no row that lands from now on can count toward it."""
    loc = _location(spark, "daily_location_counts", source_dir, pattern)
    now = _read_batches(spark, f"{loc}/clock", "landed_at timestamp").agg(F.max("landed_at")).scalar()
    days = _read_batches(spark, f"{loc}/updates", "location string, day date, count bigint").select("day").distinct()
    end = F.timestamp_micros((F.unix_date("day") + 1).cast("bigint") * 86_400_000_000)
    return days.withColumn("closed", end + F.expr(f"INTERVAL {LATE_AFTER}") <= now)


def late_rows(spark: SparkSession, source_dir: str, pattern: str = "*.parquet") -> DataFrame:
    """The late rows set aside by ``daily_location_counts_stream``."""
    loc = _location(spark, "daily_location_counts", source_dir, pattern)
    return spark.read.parquet(f"{loc}/late").drop("batch_id")


def current_listings_stream(
    spark: SparkSession, source_dir: str, pattern: str = "*.parquet", max_files_per_trigger=None
) -> DataFrame:
    """Current record per url, merged from the scrape stream.

    Each batch is merged into a stored table and rewrites only the parts that hold its
    urls. The rule (latest scrape, then latest landing) is order-free and idempotent, so
    late and repeated rows are handled and a replayed batch changes nothing.
    """
    loc = _location(spark, "current_listings", source_dir, pattern)
    raw = read_stream(spark, source_dir, pattern, max_files_per_trigger)
    table = KeyedTable(spark, f"stream_current_listings/{loc.rsplit('/', 1)[-1]}", "url", buckets_for(spark, source_dir))

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        table.merge(history.current_listings(batch), history.current_listings)

    run_available(raw.writeStream.foreachBatch(merge_batch), f"{loc}/checkpoint")
    return table.read()


def ingest_files_stream(
    spark: SparkSession, source_dir: str, pattern: str = "*.parquet", max_files_per_trigger=None
) -> DataFrame:
    """Parse scraped CSV files as they land: well-formed records are appended
    to the raw listings table, broken ones to the quarantine table."""
    loc = _location(spark, "ingest_files", source_dir, pattern)
    files = read_stream(spark, source_dir, pattern, max_files_per_trigger)
    tokenised = scraped_csv.tokenise_files(files)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        good, broken = scraped_csv.map_records(batch)
        good.write.mode("overwrite").parquet(f"{loc}/records/batch_id={batch_id}")
        broken.write.mode("overwrite").parquet(f"{loc}/quarantine/batch_id={batch_id}")
        batch.unpersist()

    run_available(tokenised.writeStream.foreachBatch(write_batch), f"{loc}/checkpoint")
    return spark.read.parquet(f"{loc}/records").drop("batch_id")


def score_requests_stream(
    spark: SparkSession,
    model: cl.CategoricalModel,
    source_dir: str,
    pattern: str = "*.parquet",
    max_files_per_trigger=None,
) -> DataFrame:
    """Score requests as they arrive against one loaded categorical model."""
    loc = _location(spark, "score_requests", source_dir, pattern)
    requests = read_stream(spark, source_dir, pattern, max_files_per_trigger)
    scored = model.transform(requests.select("request_id", "name", "cuisine")).select(
        "request_id", "name", "cuisine", "prediction"
    )
    writer = scored.writeStream.format("parquet").option("path", f"{loc}/table").outputMode("append")
    run_available(writer, f"{loc}/checkpoint")
    return spark.read.parquet(f"{loc}/table")


# --- the same jobs over a folder holding one Parquet dataset per table ------------------


def _source(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str]:
    """Folder and file pattern of a table: its own folder, or its single file."""
    path = table_path(tables_dir, name)
    return (path, "*.parquet") if store.is_folder(spark, path) else (tables_dir, f"{name}.parquet")


def stream_clean_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_listings_stream(spark, *_source(spark, tables_dir, LISTINGS_RAW))


def stream_location_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return location_counts_stream(spark, *_source(spark, tables_dir, LISTINGS_RAW))


def stream_daily_location_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_location_counts_stream(spark, *_source(spark, tables_dir, LISTINGS_RAW))


def stream_current_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_listings_stream(spark, *_source(spark, tables_dir, LISTINGS_RAW))


def stream_ingest_listing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_files_stream(spark, *_source(spark, tables_dir, SCRAPE_FILES))


def stream_score_new_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the request stream against one categorical segmentation. The first start
    trains it; later starts of the same stream use the model that start has chosen."""
    from menuscope.plans import segments

    source = _source(spark, tables_dir, SCORE_REQUESTS)
    chosen = f"{_location(spark, 'score_requests', *source)}/model"
    if not store.is_folder(spark, chosen):
        path = segments.train_categorical(spark, tables_dir)
        spark.createDataFrame([(path,)], "path string").coalesce(1).write.parquet(chosen)
    model = cl.CategoricalModel.load(spark, spark.read.parquet(chosen).first().path)
    return score_requests_stream(spark, model, *source)
