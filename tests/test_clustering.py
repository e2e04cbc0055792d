import os
import random
import tempfile

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler

from menuscope.operators import clustering as cl
from menuscope.plans import segments
from menuscope.operators import features as feat


def blobs(spark):
    rnd = random.Random(7)
    rows = []
    centres = {0: (0.0, 0.0), 1: (50.0, 50.0), 2: (100.0, 0.0)}
    i = 0
    for blob, (cx, cy) in centres.items():
        for _ in range(60):
            rows.append((i, cx + rnd.uniform(-1, 1), cy + rnd.uniform(-1, 1), blob))
            i += 1
    df = spark.createDataFrame(rows, "id bigint, x double, y double, blob int")
    return VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(df).withColumn(
        cl.WEIGHT, __import__("pyspark.sql.functions", fromlist=["lit"]).lit(1.0)
    )


def test_kmeans_recovers_separated_blobs(spark):
    df = blobs(spark)
    model = cl.kmeans(3, "features").fit(df)
    out = model.transform(df).select("blob", "prediction").distinct().collect()
    assert len(out) == 3
    assert len({r.prediction for r in out}) == 3


def test_too_few_points_give_fewer_clusters(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(float(i % 3), 0.0) for i in range(30)], "x double, y double")
    df = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(df).withColumn(cl.WEIGHT, F.lit(1.0))
    model = cl.kmeans(10, "features").fit(df)
    labelled = model.transform(df)
    assert cl.occupied_clusters(labelled).first().clusters == 3


def numeric_rows(spark):
    rnd = random.Random(3)
    locs = ["North", "North", "South", "East", "Invalid"]
    rows = [
        (f"n{i}", f"a{i}", rnd.choice(locs), float(rnd.choice([200, 300, 450, 1200])), rnd.choice([3.1, 4.0, 4.5, 15.0]))
        for i in range(300)
    ]
    rows = spark.createDataFrame(rows, "name string, address string, location string, price double, rating double")
    dictionary = feat.label_dictionary(rows, "location")
    return feat.apply_dictionary(rows, dictionary, "location", "location_index", "null")


def test_weighted_fit_save_load_and_properties(spark):
    rows = numeric_rows(spark)
    folder = tempfile.mkdtemp(prefix="menuscope-model-", dir="/tmp")
    pipeline = cl.save_pipeline(cl.numeric_pipeline(8, "standard"), os.path.join(folder, "p"))
    model = cl.fit_weighted(pipeline, rows, cl.NUMERIC_INPUTS)
    reloaded = cl.save_model(model, os.path.join(folder, "m"))
    a = cl.label_numeric(model, rows).toPandas()
    b = cl.label_numeric(reloaded, rows).toPandas()
    assert (a.prediction.to_numpy() == b.prediction.to_numpy()).all()
    assert a.prediction.between(0, 7).all()
    # equal features share a prediction
    assert a.groupby(["f_location", "f_price", "f_rating"]).prediction.nunique().max() == 1
    # every row is nearest the mean of its own cluster
    X = a[["f_location", "f_price", "f_rating"]].to_numpy()
    labs = np.unique(a.prediction)
    C = np.stack([X[a.prediction.to_numpy() == l].mean(0) for l in labs])
    d = ((X[:, None, :] - C[None]) ** 2).sum(-1)
    own = d[np.arange(len(X)), np.searchsorted(labs, a.prediction.to_numpy())]
    assert (d.min(1) >= own - 1e-9).mean() >= 0.99


def test_categorical_scoring_reproduces_training_labels(spark):
    rows = spark.createDataFrame(
        [(f"R{i % 40}", c) for i in range(200) for c in (["Chinese", "Cafe"] if i % 2 else ["Biryani"])],
        "name string, cuisine string",
    )
    model = cl.fit_categorical(rows, k=6)
    folder = tempfile.mkdtemp(prefix="menuscope-cat-", dir="/tmp")
    model.save(folder)
    loaded = cl.CategoricalModel.load(spark, folder)
    train = model.transform(rows).select("name", "cuisine", "prediction").distinct()
    scored = loaded.transform(train.select("name", "cuisine")).select("name", "cuisine", "prediction")
    assert sorted(map(tuple, train.collect())) == sorted(map(tuple, scored.collect()))
    # an unseen name and a NULL cuisine still get a cluster
    new = spark.createDataFrame([("Nowhere", None), (None, "Cafe")], "name string, cuisine string")
    assert loaded.transform(new).where("prediction IS NULL").count() == 0


def test_silhouette_matches_brute_force(spark):
    df = blobs(spark).withColumn("prediction", __import__("pyspark.sql.functions", fromlist=["col"]).col("blob"))
    got = cl.silhouette(df)
    pdf = df.select("x", "y", "blob").toPandas()
    X = pdf[["x", "y"]].to_numpy()
    y = pdf.blob.to_numpy()
    D = ((X[:, None] - X[None]) ** 2).sum(-1)
    s = []
    for i in range(len(X)):
        own = y == y[i]
        a = D[i, own].sum() / (own.sum() - 1)
        b = min(D[i, y == g].mean() for g in set(y) if g != y[i])
        s.append((b - a) / max(a, b))
    assert abs(got - float(np.mean(s))) < 1e-6


def test_silhouette_of_one_cluster_is_none(spark):
    from pyspark.sql import functions as F

    df = blobs(spark).withColumn("prediction", F.lit(0))
    assert cl.silhouette(df) is None


def test_one_hot_silhouette_matches_brute_force(spark):
    from menuscope.operators.silhouette import one_hot_silhouette

    rnd = random.Random(11)
    rows = []
    for _ in range(120):
        c = rnd.choice([0, 1, 2, None])
        n = rnd.choice([3, 4, 5, 6, 7, None])
        rows.append((c, n, rnd.randrange(4)))
    rows.append((0, 3, 9))  # a cluster of one row
    df = spark.createDataFrame(rows, "c int, n int, p int")
    got = one_hot_silhouette(df, "c", "n", "p").first()[0]
    X = np.zeros((len(rows), 8))
    for i, (c, n, _) in enumerate(rows):
        if c is not None:
            X[i, c] = 1
        if n is not None:
            X[i, n] = 1
    y = np.array([r[2] for r in rows])
    D = ((X[:, None] - X[None]) ** 2).sum(-1)
    s = []
    for i in range(len(rows)):
        own = y == y[i]
        if own.sum() == 1:
            s.append(0.0)
            continue
        a = D[i, own].sum() / (own.sum() - 1)
        b = min(D[i, y == g].mean() for g in set(y.tolist()) if g != y[i])
        s.append(0.0 if a == b else (b - a) / max(a, b))
    assert abs(got - float(np.mean(s))) < 1e-9


def test_one_hot_silhouette_single_cluster_is_null(spark):
    from menuscope.operators.silhouette import one_hot_silhouette

    df = spark.createDataFrame([(0, 1, 0), (1, None, 0)], "c int, n int, p int")
    assert one_hot_silhouette(df, "c", "n", "p").first()[0] is None


@pytest.mark.parametrize("job", [segments.cluster_standardized, segments.cluster_unscaled, segments.cluster_normalized, segments.cluster_scaled_normalized])
def test_numeric_segments_hold_their_nearest_rows(spark, small_dir, job):
    """At least 99% of the rows are nearest the centre of their own cluster."""
    a = job(spark, small_dir).toPandas()
    points = a[["f_location", "f_price", "f_rating"]].to_numpy()
    labels, own = np.unique(a.prediction, return_inverse=True)
    centres = np.stack([points[own == i].mean(0) for i in range(len(labels))])
    away = ((points[:, None, :] - centres[None]) ** 2).sum(-1)
    assert (away.min(1) >= away[np.arange(len(a)), own] - 1e-9).mean() >= 0.99


def test_categorical_rows_are_nearest_their_own_centre(spark, small_dir):
    """Distances to the mean features of every cluster, with plain one-hot vectors."""
    a = segments.cluster_categorical(spark, small_dir).toPandas()
    blocks = []
    for column in ("cuisine_index", "name_index"):
        one_hot = np.eye(a[column].max() + 1)[a[column]]
        blocks.append(one_hot[:, :-1])
    points = np.concatenate(blocks, axis=1)
    labels, own = np.unique(a.prediction, return_inverse=True)
    centres = np.stack([points[own == i].mean(0) for i in range(len(labels))])
    away = (points**2).sum(1)[:, None] + (centres**2).sum(1)[None] - 2 * points @ centres.T
    assert (away.min(1) >= away[np.arange(len(a)), own] - 1e-6).mean() >= 0.99
    assert a.groupby(["cuisine_index", "name_index"]).prediction.nunique().max() == 1
    assert a.prediction.between(0, 199).all() and len(labels) >= 50


def test_categorical_fit_of_few_and_no_rows(spark):
    rows = spark.createDataFrame([("A", "Cafe"), ("A", None), ("B", "Cafe")], "name string, cuisine string")
    assert cl.fit_categorical(rows, k=5).transform(rows).where("prediction between 0 and 4").count() == 3
    assert cl.fit_categorical(rows.limit(0), k=5).transform(rows.limit(0)).count() == 0


def test_pairs_together_match_brute_force(spark):
    rnd = random.Random(5)
    rows = [(rnd.randrange(4), rnd.randrange(3)) for _ in range(60)]
    pairs = [(x, y) for i, x in enumerate(rows) for y in rows[:i]]
    first, second = sum(x[0] == y[0] for x, y in pairs), sum(x[1] == y[1] for x, y in pairs)
    both = sum(x == y for x, y in pairs)
    df = spark.createDataFrame(rows, "p int, q int")
    assert tuple(cl.pairs_together(df, "p", "q").first()) == (60, first, second, both, both / first)
    assert tuple(cl.pairs_together(df.limit(0), "p", "q").first()) == (0, 0, 0, 0, None)


def test_stability_of_the_categorical_segmentation(spark, small_dir):
    got = segments.categorical_cluster_stability(spark, small_dir).first()
    assert got["rows"] == segments.categorical_training_rows(spark, small_dir).count()
    assert 0 < got.pairs_both <= min(got.pairs_first, got.pairs_second)
