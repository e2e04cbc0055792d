import pytest
from pyspark.ml.feature import OneHotEncoder
from pyspark.sql import functions as F

from menuscope.operators import features as feat


def test_dictionary_ranks_by_frequency_then_label(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), (None,)], "x string")
    got = [tuple(r) for r in feat.label_dictionary(df, "x").orderBy("index").collect()]
    assert got == [("c", 0, 2), ("a", 1, 1), ("b", 2, 1)]


def test_global_rank_is_dense_across_partitions(spark):
    df = spark.range(0, 5000, numPartitions=7).select((F.col("id") * 7 % 5000).alias("v"))
    ranked = feat.global_rank(df, [F.desc("v")], "pos")
    rows = ranked.collect()
    assert sorted(r.pos for r in rows) == list(range(5000))
    assert all(r.pos == 4999 - r.v for r in rows)


def test_unseen_labels(spark):
    dictionary = feat.label_dictionary(
        spark.createDataFrame([("b",), ("a",), ("c",), ("c",)], "x string"), "x"
    )
    probe = spark.createDataFrame([("zz",), (None,), ("a",)], "x string")
    keep = [r.i for r in feat.apply_dictionary(probe, dictionary, "x", "i", "keep").orderBy("x").collect()]
    last = [r.i for r in feat.apply_dictionary(probe, dictionary, "x", "i", "last").orderBy("x").collect()]
    assert sorted(keep) == [1, 3, 3]
    assert sorted(last) == [1, 2, 2]
    with pytest.raises(Exception):
        feat.apply_dictionary(probe, dictionary, "x", "i", "error").collect()


def test_one_hot_position_agrees_with_encoder(spark):
    df = spark.createDataFrame([(0,), (1,), (2,)], "i int")
    n = 3
    width, active = feat.one_hot_position(F.col("i"), F.lit(n))
    encoded = (
        OneHotEncoder(inputCols=["_i"], outputCols=["v"], dropLast=True)
        .fit(df.withColumn("_i", feat.with_category_count("i", n)))
        .transform(df.withColumn("_i", feat.with_category_count("i", n)))
        .select("i", "v", width.alias("w"), active.alias("a"))
        .orderBy("i")
        .collect()
    )
    for r in encoded:
        assert r.v.size == r.w == 2
        assert list(r.v.indices) == ([] if r.a is None else [r.a])


def test_constant_feature_scaling(spark):
    from pyspark.ml.feature import VectorAssembler

    df = spark.createDataFrame([(5.0, float(i)) for i in range(4)], "c double, x double")
    vec = VectorAssembler(inputCols=["c", "x"], outputCol="features").transform(df)
    scaled = feat.standard_scaler("features", "scaled").fit(vec).transform(vec)
    mm = feat.min_max_scaler("scaled", "mm").fit(scaled).transform(scaled)
    for r in mm.collect():
        assert r.scaled[0] == 0.0
        assert r.mm[0] == 0.5
