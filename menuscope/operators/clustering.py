"""Segmentation with k-means, numeric and categorical.

Two families of segmentations:

* **numeric** - clean listings on (location rank, price, rating), raw, scaled
  by standard deviation, L1-normalised, or both;
* **categorical** - listing-cuisine rows on a one-hot cuisine followed by a
  one-hot restaurant name.

Training is weighted: the features of a row depend only on a few input
columns, so the rows are first reduced to their distinct inputs with a
multiplicity, and k-means trains on those with ``weightCol``. The weighted
objective and centres equal those over all rows, and the training set is
bounded by the number of distinct inputs rather than the row count. Every
row is then labelled by the fitted model.

Numeric models are standard ``pyspark.ml`` objects (``Pipeline`` / ``PipelineModel``),
saved and reloaded with their own writers. The categorical model is a set of tables,
because its features are as wide as the catalogue has names.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from menuscope.operators import features as feat
from menuscope.sources import store

DEFAULT_SEED = 20240601
WEIGHT = "weight"
NUMERIC_INPUTS = ("location_index", "price", "rating")

# Scaling variants of the numeric segmentation.
SCALINGS = ("none", "standard", "l1", "standard_l1")


def kmeans(
    k: int, features_col: str, seed: int = DEFAULT_SEED, max_iter: int = 300, init_mode: str = "k-means||"
) -> KMeans:
    """Euclidean k-means trained on weighted distinct feature rows. The fit ends when
    no centre moves by more than the tolerance; ``max_iter`` only stops a runaway.

    ``init_mode="random"`` starts from k distinct training rows. For wide
    one-hot features it avoids the k-means|| candidate pass, whose dense
    candidate centres cost k x width each, and it gives every cluster a
    member at the start.
    """
    return KMeans(
        k=k,
        featuresCol=features_col,
        predictionCol="prediction",
        weightCol=WEIGHT,
        seed=seed,
        maxIter=max_iter,
        initMode=init_mode,
    )


def numeric_pipeline(k: int, scaling: str = "standard", seed: int = DEFAULT_SEED) -> Pipeline:
    """The unfitted stage chain of a numeric segmentation.

    (location_index, price, rating) -> vector, the index being the location's rank
    in a label dictionary; then
    optional standard scaling (divide by sample stddev, no centring) and/or
    L1 normalisation; then k-means on the last vector.
    """
    if scaling not in SCALINGS:
        raise ValueError(f"scaling must be one of {SCALINGS}")
    stages = [
        feat.numeric_assembler(("location_index", "price", "rating"), "features"),
    ]
    col = "features"
    if scaling in ("standard", "standard_l1"):
        stages.append(feat.standard_scaler(col, "scaled"))
        col = "scaled"
    if scaling in ("l1", "standard_l1"):
        stages.append(feat.l1_normalizer(col, "normalized"))
        col = "normalized"
    stages.append(kmeans(k, col, seed))
    return Pipeline(stages=stages)


def weighted_inputs(rows: DataFrame, inputs) -> DataFrame:
    """Distinct ``inputs`` with their row count. They are few beside the rows, so adaptive
    execution would put them into one partition; k-means passes over them again and again,
    so they are spread over all cores."""
    distinct = rows.groupBy(*inputs).agg(F.count(F.lit(1)).cast("double").alias(WEIGHT))
    return distinct.repartition(rows.sparkSession.sparkContext.defaultParallelism, *inputs)


def fit_weighted(pipeline: Pipeline, rows: DataFrame, inputs) -> PipelineModel:
    """Fit a stage chain that ends in k-means.

    The feature stages are fitted on all rows (their statistics - label
    frequencies, deviations - must count every row). k-means is fitted on the
    distinct ``inputs`` combinations carrying their row count as weight.
    """
    stages = pipeline.getStages()
    feature_model = Pipeline(stages=stages[:-1]).fit(rows)
    train = feature_model.transform(weighted_inputs(rows, inputs))
    km_model = stages[-1].fit(train)
    return PipelineModel(stages=[*feature_model.stages, km_model])


def clustered_vector_col(model: PipelineModel) -> str:
    return model.stages[-1].getFeaturesCol()


def label_numeric(model: PipelineModel, rows: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
    """Label rows with a fitted numeric segmentation; the clustered vector is
    expanded to f_location, f_price, f_rating. ``carried`` columns come along."""
    out = model.transform(rows)
    vec = clustered_vector_col(model)
    out = feat.vector_columns(out, vec, ["f_location", "f_price", "f_rating"])
    return out.select(
        "name",
        "address",
        "location",
        "price",
        "rating",
        "location_index",
        "f_location",
        "f_price",
        "f_rating",
        "prediction",
        *carried,
    )


def training_rows(clean: DataFrame) -> DataFrame:
    """Clean listings usable for numeric segmentation: a location is required."""
    return clean.where(F.col("location").isNotNull())


def save_pipeline(pipeline: Pipeline, path: str) -> Pipeline:
    """Save an unfitted stage chain, replacing what is there, and load it back."""
    pipeline.write().overwrite().save(path)
    return Pipeline.load(path)


def save_model(model: PipelineModel, path: str) -> PipelineModel:
    """Save a fitted model, replacing what is there, and load it back."""
    model.write().overwrite().save(path)
    return PipelineModel.load(path)


def occupied_clusters(labelled: DataFrame) -> DataFrame:
    """How many clusters have members (exact distinct count)."""
    return labelled.select("prediction").distinct().agg(F.count(F.lit(1)).alias("clusters"))


# --- categorical segmentation -------------------------------------------------
#
# A row of two one-hot blocks has at most two active positions, so its distance to a
# centre follows from the centre's weights there and its squared norm:
#
#     |x - c|^2 = |x| + |c|^2 - 2 * (c[cuisine] + c[name])
#
# Centres are therefore kept by label: for each cuisine the score of every cluster,
# for each name the few clusters that hold it. The nearest cluster is the best for the
# cuisine or one that holds the name. No vector of the feature width is built.

MOVED = 0.001  # a fit ends when no larger share of the rows changes its cluster
_NO_CLUSTER = float("inf")


@dataclass
class CategoricalModel:
    """A cuisine-and-name segmentation: the label dictionaries, each label with its part
    of the centres, and the squared norm of every centre."""

    cuisines: DataFrame  # cuisine, index, frequency, scores
    names: DataFrame  # name, index, frequency, holders
    n_cuisines: int
    n_names: int
    norms: list[float]

    def save(self, path: str) -> None:
        spark = self.cuisines.sparkSession
        self.cuisines.write.parquet(f"{path}/cuisines")
        self.names.write.parquet(f"{path}/names")
        sizes = (self.n_cuisines, self.n_names, self.norms)
        spark.createDataFrame([sizes], "n_cuisines int, n_names int, norms array<double>").write.parquet(f"{path}/clusters")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CategoricalModel":
        sizes = spark.read.parquet(f"{path}/clusters").first()
        return cls(spark.read.parquet(f"{path}/cuisines"), spark.read.parquet(f"{path}/names"), *sizes)

    def transform(self, rows: DataFrame) -> DataFrame:
        """Append cuisine_index, name_index and prediction. Labels match exactly; an unseen
        or NULL one gets the last index, which adds nothing to the features."""
        cuisines = self.cuisines.select(F.col("cuisine").alias("_cuisine"), F.col("index").alias("_ci"), "scores")
        names = self.names.select(F.col("name").alias("_name"), F.col("index").alias("_ni"), "holders")
        # Names first: if that join shuffles, rows do not yet carry the scores of their cuisine.
        joined = rows.join(names, F.col("name") == F.col("_name"), "left").join(
            cuisines, F.col("cuisine") == F.col("_cuisine"), "left"
        )
        return joined.withColumns(
            {
                "cuisine_index": F.coalesce("_ci", F.lit(self.n_cuisines - 1)),
                "name_index": F.coalesce("_ni", F.lit(self.n_names - 1)),
                "prediction": _nearest(self.norms),
            }
        ).drop("_cuisine", "_ci", "scores", "_name", "_ni", "holders")


def _numbers(values: list[float]) -> Column:
    """A constant array. One text is much quicker to hand to Spark than many literals."""
    return F.split(F.lit(" ".join(map(repr, values))), " ").cast("array<double>")


def _best(scores: Column) -> Column:
    """The lowest score and its cluster, the lower id if tied."""
    return F.array_min(F.transform(scores, lambda v, c: F.struct(v.alias("score"), c.alias("cluster"))))


def _nearest(norms: list[float]) -> Column:
    """Nearest cluster of a row with ``scores`` of its cuisine and ``holders`` of its name,
    either NULL where the row has no active position."""
    lowest = min(range(len(norms)), key=lambda c: (norms[c], c))
    bare = F.struct(F.lit(norms[lowest]).alias("score"), F.lit(lowest).alias("cluster"))
    plain = _numbers(norms)

    def held(e: Column) -> Column:
        score = F.coalesce(F.get(F.col("scores.all"), e.cluster), F.get(plain, e.cluster)) - 2 * e.weight
        return F.struct(score.alias("score"), e.cluster.alias("cluster"))

    by_name = F.coalesce(F.array_min(F.transform("holders", held)), bare)
    return F.least(F.coalesce(F.col("scores.best"), bare), by_name).cluster


def _centres(labelled: DataFrame, k: int) -> tuple[list[float], DataFrame, DataFrame]:
    """Squared norms (k numbers), and the tables ``cuisine_pos, scores`` and
    ``name_pos, holders``, from rows with their cluster."""
    active = F.array(
        F.struct(F.lit("all").alias("block"), F.lit(0).alias("pos")),
        F.struct(F.lit("cuisine").alias("block"), F.col("cuisine_pos").alias("pos")),
        F.struct(F.lit("name").alias("block"), F.col("name_pos").alias("pos")),
    )
    cells = store.write_table(
        labelled.select("cluster", WEIGHT, F.inline(active)).where("pos is not null").groupBy("block", "pos", "cluster").agg(F.sum(WEIGHT).alias("n")),
        labelled.sparkSession,
        "categorical_centres",
    )
    whole = F.col("block") == "all"
    sizes, norms = [1.0] * k, [_NO_CLUSTER] * k
    for row in cells.groupBy("cluster").agg(F.sum(F.when(whole, F.col("n"))).alias("n"), F.sum(F.when(~whole, F.col("n") ** 2)).alias("squares")).collect():
        sizes[row.cluster], norms[row.cluster] = row.n, (row.squares or 0.0) / row.n**2
    weight = F.col("n") / F.get(_numbers(sizes), F.col("cluster"))
    parts = F.collect_list(F.struct("cluster", weight.alias("weight")))
    by_cluster = F.map_from_entries("parts")
    scores = F.transform(_numbers(norms), lambda v, c: v - 2 * F.coalesce(F.try_element_at(F.col("by_cluster"), c), F.lit(0.0)))
    cuisines = (
        cells.where("block = 'cuisine'")
        .groupBy(F.col("pos").alias("cuisine_pos"))
        .agg(parts.alias("parts"))
        .select("cuisine_pos", by_cluster.alias("by_cluster"))
        .select("cuisine_pos", scores.alias("all"))
        .select("cuisine_pos", F.struct("all", _best(F.col("all")).alias("best")).alias("scores"))
    )
    names = cells.where("block = 'name'").groupBy(F.col("pos").alias("name_pos")).agg(parts.alias("holders"))
    return norms, cuisines, names


def categorical_rows(listing_cuisines: DataFrame) -> DataFrame:
    """Training rows of the categorical segmentation: listing-cuisine rows with
    a name."""
    return listing_cuisines.where(F.col("name").isNotNull()).select("name", "cuisine")


def fit_categorical(rows: DataFrame, k: int = 200, seed: int = DEFAULT_SEED) -> CategoricalModel:
    """Learn the cuisine and name dictionaries and cluster (name, cuisine) rows.

    k-means trains on the distinct features, weighted by their row count, and starts from
    ``k`` of them in the order of a seeded hash. Every step is a written table.
    """
    spark = rows.sparkSession
    cuisines = store.write_table(feat.label_dictionary(rows, "cuisine"), spark, "categorical_cuisines")
    names = store.write_table(feat.label_dictionary(rows, "name"), spark, "categorical_names")
    n_cuisines, n_names = cuisines.count(), names.count()

    def position(label: str, n: int) -> Column:
        return F.when(F.col("index") < n - 1, F.col("index")).alias(f"{label}_pos")

    pairs = rows.groupBy("name", "cuisine").agg(F.count(F.lit(1)).cast("double").alias(WEIGHT))
    labelled = store.write_table(
        pairs.join(cuisines.select("cuisine", position("cuisine", n_cuisines)), "cuisine", "left")
        .join(names.select("name", position("name", n_names)), "name", "left")
        .groupBy("cuisine_pos", "name_pos")
        .agg(F.sum(WEIGHT).alias(WEIGHT), F.lit(-1).alias("cluster")),
        spark,
        "categorical_training",
    )
    order = [F.xxhash64(F.lit(seed), "cuisine_pos", "name_pos"), F.col("cuisine_pos"), F.col("name_pos")]
    first = labelled.orderBy(*order).limit(k)
    centres = _centres(first.withColumn("cluster", F.row_number().over(Window.orderBy(*order)) - 1), k)
    moved = 1.0
    while moved > MOVED:
        norms, by_cuisine, by_name = centres
        step = labelled.join(by_name, "name_pos", "left").join(by_cuisine, "cuisine_pos", "left")
        step = step.select("cuisine_pos", "name_pos", WEIGHT, F.col("cluster").alias("before"), _nearest(norms).alias("cluster"))
        labelled = store.write_table(step, spark, "categorical_training")
        moved = labelled.agg(F.sum(F.when(F.col("before") != F.col("cluster"), F.col(WEIGHT)).otherwise(0.0)) / F.sum(WEIGHT)).first()[0] or 0.0
        if moved > MOVED:
            centres = _centres(labelled, k)
    return CategoricalModel(
        cuisines.join(by_cuisine, F.col("index") == F.col("cuisine_pos"), "left").drop("cuisine_pos"),
        names.join(by_name, F.col("index") == F.col("name_pos"), "left").drop("name_pos"),
        n_cuisines,
        n_names,
        norms,
    )


def pairs_together(labelled: DataFrame, first: str, second: str) -> DataFrame:
    """How many pairs of rows share a cluster in one labelling, in another and in both.

    Pairs are counted from cluster sizes, never formed: ``n`` rows make ``n (n - 1) / 2``.
    """
    cells = labelled.groupBy(F.col(first).alias("a"), F.col(second).alias("b")).agg(F.count(F.lit(1)).alias("n"))
    none = F.lit(None).cast("int")
    groups = [("all", none, none), ("first", F.col("a"), none), ("second", none, F.col("b")), ("both", F.col("a"), F.col("b"))]
    each = F.inline(F.array(*[F.struct(F.lit(kind).alias("kind"), x.alias("x"), y.alias("y")) for kind, x, y in groups]))
    sizes = cells.select("n", each).groupBy("kind", "x", "y").agg(F.sum("n").alias("n"))

    def total(kind: str, value: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("kind") == kind, F.expr(value))), F.lit(0))

    pairs = "n * (n - 1) div 2"
    return sizes.agg(
        total("all", "n").alias("rows"),
        *[total(kind, pairs).alias(f"pairs_{kind}") for kind in ("first", "second", "both")],
    ).withColumn("share", F.try_divide("pairs_both", "pairs_first"))


def silhouette(labelled: DataFrame, features_col: str = "features") -> float | None:
    """Mean silhouette under squared Euclidean distance (exact, two passes).

    Returns None when fewer than two clusters are occupied, where the measure
    is undefined. The evaluator broadcasts one dense sum vector per cluster, so it
    suits narrow features; ``silhouette.one_hot_silhouette`` is for wide ones.
    """
    used = labelled.select("prediction").distinct().limit(2).count()
    if used < 2:
        return None
    evaluator = ClusteringEvaluator(
        featuresCol=features_col,
        predictionCol="prediction",
        metricName="silhouette",
        distanceMeasure="squaredEuclidean",
    )
    return float(evaluator.evaluate(labelled.withColumn("prediction", F.col("prediction").cast("double"))))
