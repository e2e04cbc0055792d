"""Reports on stored segmentations: nothing is fitted twice, and they add up."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from menuscope.operators import clustering as cl
from menuscope.operators import saved_segments as saved
from menuscope.plans import segments
from menuscope.sources import store
from menuscope.sources.tables import listings_raw
from tests.conftest import as_bag


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def stored(spark, tables):
    return segments.stored_segments(spark, tables)


@pytest.fixture
def no_fit(monkeypatch):
    """Fails when anything is fitted."""
    monkeypatch.setattr(cl, "fit_weighted", None)


def test_location_report(spark, tables, stored, no_fit):
    groups = defaultdict(list)
    for r in stored.labelled.collect():
        groups[r.prediction, r.location].append(r)
    got = segments.saved_segment_report(spark, tables).collect()
    assert len(got) == len(groups)
    for g in got:
        rows = groups[g.prediction, g.location]
        best = max(r.rating for r in rows)
        assert (g.listings, g.best_rating) == (len(rows), best)
        assert math.isclose(g.avg_price, sum(r.price for r in rows) / len(rows))
        assert g.best_name in {r.name for r in rows if r.rating == best}


def test_cube_levels_equal_their_own_counts(spark, tables, stored, no_fit):
    names = ("prediction", "location", "price", "rating")
    rows = stored.labelled.select(*names).collect()
    want = Counter()
    for mask in range(16):
        kept = [bool(mask >> i & 1) for i in range(4)]
        level = ",".join(n for n, k in zip(names, kept) if k) or "all"
        for r in rows:
            want[(level, *[v if k else None for v, k in zip(r, kept)])] += 1
    got = segments.cluster_profile_cube(spark, tables).collect()
    assert {tuple(r)[:-1]: r["count"] for r in got} == want and len(got) == len(want)


def test_incomplete_rows_get_the_nearest_centre(spark, tables, stored, no_fit):
    centres = np.array([c[1:] for c in saved.centres(stored.labelled)])
    labels = [c[0] for c in saved.centres(stored.labelled)]
    got = segments.segment_incomplete_listings(spark, tables).collect()
    complete = segments.numeric_training_rows(spark, tables).count()
    assert len(got) + complete == listings_raw(spark, tables).count() and got
    known = {r.location: r.f_location for r in stored.labelled.select("location", "f_location").distinct().collect()}
    for r in got:
        point = np.array([r.f_location, r.f_price, r.f_rating], dtype=float)
        assert r.f_location is None if r.location not in known else math.isclose(r.f_location, known[r.location])
        if np.isnan(point).all():
            assert r.prediction is None and r.c_price is None
            continue
        away = np.nansum((centres - point) ** 2, axis=1)
        own = labels.index(r.prediction)
        assert away[own] <= away.min() * (1 + 1e-6) + 1e-12
        assert np.allclose(centres[own], [r.c_location, r.c_price, r.c_rating])


def test_moves_follow_the_stored_labels(spark, tables, stored, no_fit):
    label = {(r.location, r.price, r.rating): r.prediction for r in stored.labelled.collect()}
    got = segments.segment_moves(spark, tables).collect()
    assert got and len({(r.url, r.scraped_at) for r in got}) == len(got)
    before = {(r.url, r.scraped_at): r for r in got}
    for r in got:
        assert r.prediction == label[r.location, r.price, r.rating]
        assert r.old_prediction == label[r.old_location, r.old_price, r.old_rating]
        assert r.old_scraped_at < r.scraped_at
        if (r.url, r.old_scraped_at) in before:
            assert before[r.url, r.old_scraped_at].prediction == r.old_prediction


def test_other_listings_get_their_own_segments(spark, small_dir, tmp_path):
    rows = spark.read.parquet(f"{small_dir}/listings_raw.parquet")
    path = f"{tmp_path}/listings_raw.parquet"
    rows.limit(300).write.parquet(path)
    first = segments.stored_segments(spark, str(tmp_path))
    assert segments.stored_segments(spark, str(tmp_path)).path == first.path
    rows.limit(20).write.mode("append").parquet(path)
    assert segments.stored_segments(spark, str(tmp_path)).path != first.path


def test_sweep_profiles_every_k(spark, small_dir):
    got = segments.k_sweep(spark, small_dir, (3, 8)).collect()
    rows = segments.numeric_training_rows(spark, small_dir).count()
    for k in (3, 8):
        fit = [r for r in got if r.k == k]
        assert sum(r.rows for r in fit) == rows and {r.clusters for r in fit} == {len(fit)} and len(fit) <= k
        assert all(r.locations > 0 and 0 <= r.prediction < k for r in fit)
        assert len({r.model for r in fit}) == 1 and store.is_folder(spark, fit[0].model)


def test_a_model_stored_meanwhile_is_not_used(spark, small_dir, monkeypatch):
    """Another job saves a model after this one: scores still follow this run's labels."""
    load = cl.CategoricalModel.load

    def disturbed(session, path):
        rows = session.createDataFrame([("A", "Cafe")], "name string, cuisine string")
        other = store.model_location(session, "categorical")
        cl.fit_categorical(rows, 2).save(other)
        store.publish(session, other)
        return load(session, path)

    monkeypatch.setattr(cl.CategoricalModel, "load", staticmethod(disturbed))
    scored, labelled = segments._score(spark, small_dir)
    known = labelled.select("name", "cuisine", "prediction").distinct()
    both = scored.join(known.withColumnRenamed("prediction", "want"), ["name", "cuisine"])
    assert both.count() > 0 and both.where("prediction <> want").count() == 0


def counted(spark, rows, column):
    """The rows, and a counter of how often one is computed."""
    passed = spark.sparkContext.accumulator(0)

    def seen(value):
        passed.add(1)
        return value

    return rows.withColumn(column, F.udf(seen, "string").asNondeterministic()(column)), passed


def test_a_fit_computes_its_rows_once(spark, small_dir):
    clean = segments.numeric_training_rows(spark, small_dir)
    rows, passed = counted(spark, spark.createDataFrame(clean.collect(), clean.schema), "name")
    assert saved.fit_segments(rows, 3, "l1", "rows_once").labelled.count() == passed.value == clean.count()


def test_a_categorical_fit_computes_its_rows_once(spark, small_dir, monkeypatch):
    raw = listings_raw(spark, small_dir)
    rows, passed = counted(spark, raw, "cuisine")
    monkeypatch.setattr(segments, "listings_raw", lambda *_: rows)
    monkeypatch.setattr(segments, "CATEGORICAL_K", 3)
    segments.train_categorical(spark, small_dir)
    assert passed.value == raw.count()


def test_equal_categorical_rows_are_labelled_once(spark, small_dir, monkeypatch):
    given = []
    transform = cl.CategoricalModel.transform
    monkeypatch.setattr(cl.CategoricalModel, "transform", lambda model, rows: given.append(rows) or transform(model, rows))
    segments.categorical_cluster_report(spark, small_dir)
    rows = segments.categorical_training_rows(spark, small_dir)
    assert given[0].count() == rows.distinct().count() < rows.count()
    labelled = store.read_stored_table(spark, "categorical_labels")
    assert as_bag(labelled.select("name", "cuisine").collect()) == as_bag(rows.collect())
