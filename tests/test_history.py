"""Stored histories: batches in any order or twice give the same table."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from menuscope.operators import history
from menuscope.plans import listings
from menuscope.sources.keyed_table import KeyedTable
from menuscope.sources.tables import listings_raw
from tests.conftest import as_bag


def text(v):
    return (v is not None, v or "")


def plain_versions(rows):
    """Versions of all listings by a loop over their scrapes."""
    won = {}
    for r in rows:
        key, rank = (r.url, r.scraped_at), (r.landed_at, *[text(r[c]) for c in history.VERSIONED])
        if key not in won or rank > won[key][0]:
            won[key] = (rank, tuple(None if r[c] is None else r[c].strip(" ") for c in history.VERSIONED))
    by_url = {}
    for (url, time), (_, fields) in sorted(won.items()):
        found = by_url.setdefault(url, [])
        if not found or found[-1][3] != fields:
            if found:
                found[-1][1] = time
            found.append([time, None, 0, fields])
        found[-1][2] += 1
    return [(u, i + 1, v[0], v[1], v[2], *v[3]) for u, found in by_url.items() for i, v in enumerate(found)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_against_a_loop(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    got = listings.listing_history(spark, tables)
    assert as_bag(got.collect()) == as_bag(plain_versions(listings_raw(spark, tables).collect()))
    assert as_bag(listings.listing_history(spark, tables).collect()) == as_bag(got.collect())


def test_batches_in_any_order_and_twice(spark, small_dir):
    raw = listings_raw(spark, small_dir)
    want = as_bag(history.versions(history.scrapes(raw)).collect())
    parts = raw.randomSplit([1.0] * 4, seed=5)
    for i, order in enumerate(([0, 1, 2, 3], [3, 1, 1, 0, 2, 3])):
        table = KeyedTable(spark, f"test_history_{i}", "url", 5)
        for k in order:
            table.merge(history.scrapes(parts[k]), history.scrapes)
        assert as_bag(history.versions(table.read()).collect()) == want


def test_merge_rewrites_only_touched_buckets(spark):
    rows = spark.createDataFrame([(f"u{i}", i) for i in range(200)], "url string, n int")
    table = KeyedTable(spark, "test_touched", "url", 16)

    def newest(df):
        return df.groupBy("url").agg({"n": "max"}).toDF("url", "n")

    assert table.merge(rows.limit(0), newest).count() == 0
    table.merge(rows, newest)
    before = table._folders()
    merged = table.merge(spark.createDataFrame([("u7", 999)], rows.schema), newest)
    after = table._folders()
    assert sum(before[b] != after[b] for b in before) == 1
    assert as_bag(merged.collect()) == as_bag([(f"u{i}", 999 if i == 7 else i) for i in range(200)])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_names_in_every_span(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    by_week = {}
    for r in listings_raw(spark, tables).select("scraped_at", "name").collect():
        if r.name and r.name.strip(" "):
            day = r.scraped_at.date()
            by_week.setdefault(day - dt.timedelta(days=day.weekday()), set()).add(r.name.strip(" "))
    weeks = sorted(by_week)
    want = {(a, b): len(set().union(*[by_week[w] for w in weeks if a <= w <= b])) for a in weeks for b in weeks if a <= b}
    for _ in range(2):  # the same rows again change nothing
        got = {(r.from_week, r.to_week): r.names for r in listings.distinct_names_by_period(spark, tables).collect()}
        assert got.keys() == want.keys()
        assert all(abs(got[k] - n) <= max(1, 0.05 * n) for k, n in want.items())


def test_a_large_bucket_of_scrapes_is_written_by_several_tasks(spark, medium_dir, small_tasks):
    table = KeyedTable(spark, "one_bucket_of_scrapes", "url", 1)
    scrapes = history.scrapes(listings_raw(spark, medium_dir))
    got = table.merge(scrapes, history.scrapes)
    assert len(got.inputFiles()) > 1 and as_bag(got.collect()) == as_bag(scrapes.collect())


def test_a_large_bucket_of_listings_is_written_by_several_tasks(spark, medium_dir, small_tasks):
    current = history.current_listings(listings_raw(spark, medium_dir))
    got = KeyedTable(spark, "one_bucket_of_listings", "url", 1).merge(current, history.current_listings)
    assert len(got.inputFiles()) > 1 and as_bag(got.collect()) == as_bag(current.collect())


def test_a_large_table_is_combined_in_more_partitions(spark, small_tasks):
    """As many as it has buckets, however few the session asks for."""
    rows = spark.range(2000).select(F.col("id").cast("string").alias("url"), F.lit(-1).alias("part"))
    before = spark.conf.get("spark.sql.shuffle.partitions")

    def where_combined(df):
        return df.groupBy("url").agg(F.max("part").alias("part")).withColumn("part", F.spark_partition_id())

    got = KeyedTable(spark, "test_partitions", "url", 40).merge(rows, where_combined)
    assert got.count() == 2000 and got.select("part").distinct().count() == 40
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
