"""Streams stopped and restarted over a growing landing folder end with the
batch result: nothing lost, nothing repeated."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from menuscope.operators import cleaning, history, profiling
from menuscope.streaming import jobs
from tests.conftest import as_bag


@pytest.fixture(scope="module")
def landing(spark, medium_dir):
    raw = spark.read.parquet(os.path.join(medium_dir, "listings_raw.parquet"))
    pdf = raw.toPandas().sort_values("landed_at", kind="stable").reset_index(drop=True)
    folder = tempfile.mkdtemp(prefix="menuscope-landing-", dir="/tmp")
    n = len(pdf)
    parts = [pdf.iloc[i * n // 4 : (i + 1) * n // 4] for i in range(4)]
    return raw, folder, parts, None


def land(spark, folder, part, i):
    """Land one chunk as one file, rows in landing order, as the scraper does."""
    spark.createDataFrame(part).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"tmp{i}"))
    src = os.path.join(folder, f"tmp{i}")
    for f in sorted(os.listdir(src)):
        if f.endswith(".parquet"):
            os.replace(os.path.join(src, f), os.path.join(folder, f"batch{i}_{f}"))


def test_streams_survive_restarts(spark, landing):
    raw, folder, parts, _ = landing
    for i, part in enumerate(parts):
        land(spark, folder, part, i)
        # a run per landing: each run resumes from the previous checkpoint
        clean = jobs.clean_listings_stream(spark, folder, "*.parquet", max_files_per_trigger=2)
        counts = jobs.location_counts_stream(spark, folder, "*.parquet", max_files_per_trigger=2)
        current = jobs.current_listings_stream(spark, folder, "*.parquet", max_files_per_trigger=2)
    want_clean = cleaning.clean_listings(raw, keep=("scraped_at", "landed_at"))
    assert as_bag(clean.collect()) == as_bag(want_clean.collect())
    assert as_bag(counts.collect()) == as_bag(profiling.count_by_trimmed_location(raw).collect())
    assert as_bag(current.collect()) == as_bag(history.current_listings(raw).collect())
    # a further run with nothing new changes nothing
    again = jobs.clean_listings_stream(spark, folder, "*.parquet")
    assert again.count() == want_clean.count()


def test_daily_counts_set_aside_late_rows(spark, landing):
    raw, folder, parts, _ = landing
    counts = jobs.daily_location_counts_stream(spark, folder, "*.parquet", max_files_per_trigger=1)
    late = jobs.late_rows(spark, folder, "*.parquet")
    is_late = F.col("landed_at") > F.col("scraped_at") + F.expr("INTERVAL 48 HOURS")
    assert late.count() == raw.where(is_late).count()
    day = F.to_date(F.col("scraped_at"))
    want = raw.where(~is_late).groupBy(F.trim("location", F.lit(" ")).alias("location"), day.alias("day")).count()
    assert as_bag(counts.collect()) == as_bag(want.collect())


def test_daily_counts_do_not_depend_on_file_order(spark, landing, tmp_path):
    """Newest file first, a restart after each: no on-time row is lost."""
    raw, _, parts, _ = landing
    folder = str(tmp_path)
    for i, part in enumerate(reversed(parts)):
        land(spark, folder, part, i)
        counts = jobs.daily_location_counts_stream(spark, folder)
    late = jobs.late_rows(spark, folder)
    assert counts.agg(F.sum("count")).first()[0] + late.count() == raw.count()
    # days are closed by the latest landing, read here from the first file
    newest = raw.agg(F.to_date(F.max("landed_at"))).first()[0]
    days = jobs.closed_days(spark, folder).collect()
    assert all(r.closed == ((newest - r.day).days >= 3) for r in days) and days


def test_streams_read_tables_of_several_files(spark, small_dir, tmp_path):
    tables = str(tmp_path)
    for name in ("listings_raw", "scrape_files"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").repartition(3).write.parquet(f"{tables}/{name}.parquet")
    for job in (
        jobs.stream_clean_listings,
        jobs.stream_location_counts,
        jobs.stream_daily_location_counts,
        jobs.stream_current_listings,
        jobs.stream_ingest_listing_files,
    ):
        assert as_bag(job(spark, tables).collect()) == as_bag(job(spark, small_dir).collect())


def test_a_stream_writes_large_buckets_by_several_tasks(spark, medium_dir, small_tasks):
    """All urls fall into eight buckets, each too large for one task."""
    got = jobs.current_listings_stream(spark, medium_dir, "listings_raw.parquet")
    want = history.current_listings(spark.read.parquet(f"{medium_dir}/listings_raw.parquet"))
    assert len(got.inputFiles()) > 8 and got.count() == want.count()


def test_a_stream_merges_a_large_table_in_more_partitions(spark, medium_dir, small_tasks, tmp_path, monkeypatch):
    """As many as the table has buckets; the votes show here where a row was combined."""
    current = history.current_listings
    monkeypatch.setattr(jobs, "buckets_for", lambda *_: 40)
    monkeypatch.setattr(history, "current_listings", lambda rows: current(rows).withColumn("votes", F.spark_partition_id().cast("string")))
    spark.read.parquet(f"{medium_dir}/listings_raw.parquet").coalesce(1).write.parquet(f"{tmp_path}/in")
    assert jobs.current_listings_stream(spark, f"{tmp_path}/in").select("votes").distinct().count() == 40
