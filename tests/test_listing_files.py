"""From scraped files to segments: what the catalogue holds, in any order of files."""

from menuscope.plans import ingest
from menuscope.sources import store
from tests.conftest import as_bag

FIXED = ["url", "name", "address", "location", "cuisine", "price", "rating"]


def number(text):
    try:
        return float(text.strip())
    except (AttributeError, ValueError):
        return None


def test_catalogue_against_a_loop(spark, medium_dir, tmp_path):
    files = {}
    for f in spark.read.parquet(f"{medium_dir}/scrape_files.parquet").collect():
        landed, number_ = files.get(f.content, (f.landed_at, f.file_id))
        files[f.content] = min(landed, f.landed_at), min(number_, f.file_id)
    landed = {number_: time for time, number_ in files.values()}
    newest = {}
    for r in ingest.ingest_listing_files(spark, medium_dir).collect():
        if r.url is not None and r.file_id in landed:
            rank = (landed[r.file_id], r.file_id, r.record_no)
            if r.url not in newest or rank > newest[r.url][0]:
                newest[r.url] = rank, r
    want = []
    for _, r in newest.values():
        price, rating = number(r.price), number(r.rating)
        if r.location is not None and price is not None and rating is not None and price == price and rating == rating:
            texts = [v and v.strip(" ") for v in (r.name, r.address, r.location)]
            want.append((r.url, *texts, r.cuisine, price, rating))
    got = ingest.segment_listing_files(spark, medium_dir)
    assert as_bag(got.select(*FIXED).collect()) == as_bag(want) and want
    assert got.where("prediction between 0 and 499").count() == len(want)
    # The same files in another order, and some delivered again.
    again = spark.read.parquet(f"{medium_dir}/scrape_files.parquet")
    copies = again.limit(3).selectExpr("file_id + 1000000 AS file_id", "file_name", "landed_at + interval 9 days AS landed_at", "content")
    again.unionByName(copies).orderBy("content").coalesce(2).write.parquet(f"{tmp_path}/scrape_files.parquet")
    assert as_bag(ingest.segment_listing_files(spark, str(tmp_path)).select(*FIXED).collect()) == as_bag(want)
    broken = [r for r in store.read_stored_table(spark, "ingest_quarantine").collect() if r.file_id in landed]
    assert as_bag(store.read_stored_table(spark, "listing_files_quarantine").collect()) == as_bag(broken) and broken
