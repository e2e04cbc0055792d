"""Jobs without reference SQL, each against what its tables say."""

from collections import Counter

import pytest

from menuscope.operators.cleaning import clean_listings
from menuscope.plans import ingest, listings, segments
from menuscope.sources import store
from menuscope.sources.tables import listings_raw, score_requests, similarity_probes
from menuscope.streaming import jobs as streams
from tests.conftest import as_bag


def test_preview_rows(spark, small_dir):
    got = listings.preview_rows(spark, small_dir)
    rows = as_bag(listings_raw(spark, small_dir).collect())
    assert got.count() == 20 and not as_bag(got.collect()) - rows


def test_wide_crosstab(spark, small_dir):
    want = Counter((r.price, r.rating) for r in clean_listings(listings_raw(spark, small_dir)).collect())
    got = listings.price_rating_crosstab_wide(spark, small_dir).collect()
    cells = {(float(r[0]), float(k)): n for r in got for k, n in r[1].items() if n}
    assert cells == want and len(got) == len({p for p, _ in want})


@pytest.mark.parametrize(
    ("job", "columns", "descending", "n"),
    [
        (listings.count_by_location, ["count"], True, None),
        (listings.count_by_trimmed_location, ["count"], True, None),
        (listings.top_locations, ["count"], True, 100),
        (listings.top_rated_listings, ["rating"], True, 1000),
        (listings.dishes_in_location, ["top_dishes"], False, 100),
    ],
)
def test_stated_order(spark, medium_dir, job, columns, descending, n):
    got = job(spark, medium_dir)
    column = columns[0] if columns[0] in got.columns else got.columns[-1]
    values = [r[column] for r in got.collect() if r[column] is not None]
    assert values == sorted(values, reverse=descending) and (n is None or len(values) <= n) and values


def test_ingested_records_and_their_types(spark, small_dir):
    """Every record is ingested or set aside, and every header column gets a type."""
    rows = ingest.ingest_listing_files(spark, small_dir)
    broken = store.read_stored_table(spark, "ingest_quarantine")
    tokenised = store.read_stored_table(spark, "scrape_records").where("record_no > 0")
    assert rows.count() + broken.count() == tokenised.count()
    assert rows.select("file_id", "record_no").distinct().count() == rows.count()
    types = ingest.listing_file_schema(spark, small_dir).collect()
    by_file = {}
    for r in types:
        by_file.setdefault(r.file_id, []).append(r)
    assert all(sorted(c.position for c in cs) == list(range(1, len(cs) + 1)) for cs in by_file.values())
    assert {c.inferred_type for c in types} <= {"int", "bigint", "double", "string"}
    assert {c.inferred_type for c in types if c.column == "Listing URL"} == {"string"}


@pytest.fixture(scope="module")
def categorical(spark, small_dir):
    """One fit for all jobs on categorical segments."""
    run = segments._categorical_run(spark, small_dir)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(segments, "_categorical_run", lambda *_: run)
        yield run[1].collect()


def test_categorical_reports(spark, small_dir, categorical):
    want = Counter((r.prediction, r.cuisine) for r in categorical)
    got = segments.categorical_cluster_report(spark, small_dir).collect()
    assert {(r.prediction, r.cuisine): r.rest_in_cluster for r in got} == want
    counts = [r.rest_in_cluster for r in got]
    assert counts == sorted(counts, reverse=True)
    assert -1 <= segments.categorical_silhouette(spark, small_dir).first()[0] <= 1


def test_requests_and_names_like_them(spark, small_dir, categorical):
    scored = segments.score_new_rows(spark, small_dir).collect()
    requests = score_requests(spark, small_dir).select("request_id", "name", "cuisine").collect()
    assert as_bag([r[:3] for r in scored]) == as_bag(requests)
    label = {(r.name, r.cuisine): r.prediction for r in categorical}
    known = [r for r in scored if (r.name, r.cuisine) in label]
    assert known and all(label[r.name, r.cuisine] == r.prediction for r in known)
    hits = Counter(r.prediction for r in scored)
    want = {(r.prediction, r.name, hits[r.prediction]) for r in categorical if r.prediction in hits}
    assert as_bag(segments.similar_to_new_rows(spark, small_dir).collect()) == as_bag(want)


def test_names_that_share_a_segment_with_a_probe(spark, small_dir, categorical):
    members = {}
    for r in categorical:
        members.setdefault(r.prediction, set()).add(r.name)
    want = set()
    for p in similarity_probes(spark, small_dir).collect():
        for c in {r.prediction for r in categorical if (r.name, r.cuisine) == (p.name, p.cuisine)}:
            want |= {(p.probe_id, n) for n in members[c]}
    assert as_bag(segments.cuisine_similarity_lookup(spark, small_dir).select("probe_id", "name").collect()) == as_bag(want)


def test_streamed_requests_keep_their_model(spark, small_dir, categorical):
    got = as_bag(streams.stream_score_new_rows(spark, small_dir).collect())
    assert got == as_bag(segments.score_new_rows(spark, small_dir).collect())
    assert as_bag(streams.stream_score_new_rows(spark, small_dir).collect()) == got


def test_normalized_report(spark, small_dir, monkeypatch):
    monkeypatch.setattr(segments, "REPORT_K", 12)
    got = segments.normalized_cluster_report(spark, small_dir).collect()
    clean = Counter((r.price, r.rating, r.location) for r in segments.numeric_training_rows(spark, small_dir).collect())
    found = Counter()
    for r in got:
        found[r.price, r.rating, r.location] += r["count"]
    assert found == clean and 1 < len({r.prediction for r in got}) <= 12
