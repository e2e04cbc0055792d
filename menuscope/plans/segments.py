"""Batch jobs that build features, segment listings with k-means, score new
rows and answer similarity lookups."""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from menuscope.functions.numbers import parse_double
from menuscope.functions.text import trim_spaces
from menuscope.operators import clustering as cl
from menuscope.operators import features as feat
from menuscope.operators import saved_segments as saved
from menuscope.operators import reports, similarity, unnest
from menuscope.operators.silhouette import one_hot_silhouette
from menuscope.operators.cleaning import clean_listings
from menuscope.sources import store
from menuscope.sources.tables import LISTINGS_RAW, listings_raw, score_requests, similarity_probes, table_path

# k values of the segmentations.
CATEGORICAL_K = 200
STANDARDIZED_K = 500
UNSCALED_K = 500
NORMALIZED_K = 400
SCALED_NORMALIZED_K = 500
REPORT_K = 3000
SWEEP_KS = (50, 150, 400, 500, 1500, 2000, 3000)


def numeric_training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean listings with a location: the rows numeric segmentations learn from."""
    return cl.training_rows(clean_listings(listings_raw(spark, tables_dir)))


def categorical_training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing-cuisine rows with a name: the rows categorical segmentation learns from."""
    return cl.categorical_rows(unnest.listing_cuisines(listings_raw(spark, tables_dir)))


# --- dictionaries and features ------------------------------------------------


def indexed_training_rows(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Training rows with the frequency rank of their location, and the dictionary that
    gave it. Dirty text brings ever more localities, so the ranks stay a table."""
    rows = numeric_training_rows(spark, tables_dir)
    dictionary = feat.label_dictionary(rows, "location")
    indexed = feat.apply_dictionary(rows, dictionary, "location", "location_index", "null")
    return indexed.withColumn("location_index", F.col("location_index").cast("double")), dictionary


def location_index_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feat.label_dictionary(numeric_training_rows(spark, tables_dir), "location")


def cuisine_index_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feat.label_dictionary(categorical_training_rows(spark, tables_dir), "cuisine")


def name_index_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feat.label_dictionary(categorical_training_rows(spark, tables_dir), "name")


def cuisine_index_keep_unseen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index request cuisines with the training dictionary; unseen and NULL
    cuisines share one extra index."""
    dictionary = feat.label_dictionary(categorical_training_rows(spark, tables_dir), "cuisine")
    requests = score_requests(spark, tables_dir).select("request_id", "cuisine")
    return feat.apply_dictionary(requests, dictionary, "cuisine", "cuisine_index", "keep")


def _with_positions(rows: DataFrame, dictionary: DataFrame, col: str, index_col: str) -> DataFrame:
    return feat.apply_dictionary(rows, dictionary, col, index_col, "null")


def cuisine_one_hot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-hot position of each training row's cuisine (last label dropped)."""
    rows = categorical_training_rows(spark, tables_dir)
    dictionary = feat.label_dictionary(rows, "cuisine")
    n = dictionary.agg(F.count(F.lit(1))).scalar()
    out = _with_positions(rows, dictionary, "cuisine", "cuisine_index")
    width, active = feat.one_hot_position(F.col("cuisine_index"), n)
    return out.select("name", "cuisine", "cuisine_index", width.alias("width"), active.alias("active"))


def cuisine_name_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active positions of the assembled cuisine-then-name one-hot feature."""
    rows = categorical_training_rows(spark, tables_dir)
    cuisines = feat.label_dictionary(rows, "cuisine")
    names = feat.label_dictionary(rows, "name")
    n_c = cuisines.agg(F.count(F.lit(1))).scalar()
    n_n = names.agg(F.count(F.lit(1))).scalar()
    out = _with_positions(rows, cuisines, "cuisine", "cuisine_index")
    out = _with_positions(out, names, "name", "name_index")
    c_width, c_pos = feat.one_hot_position(F.col("cuisine_index"), n_c)
    n_width, n_pos = feat.one_hot_position(F.col("name_index"), n_n)
    return out.select(
        "name",
        "cuisine",
        "cuisine_index",
        "name_index",
        (c_width + n_width).alias("width"),
        c_pos.alias("cuisine_pos"),
        (c_width + n_pos).alias("name_pos"),
    )


def _numeric_features(rows: DataFrame, extra_stages) -> DataFrame:
    stages = [
        feat.numeric_assembler(("location_index", "price", "rating"), "features"),
        *extra_stages,
    ]
    return Pipeline(stages=stages).fit(rows).transform(rows)


def standardized_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(location index, price, rating) divided by their sample deviations."""
    rows = indexed_training_rows(spark, tables_dir)[0].select("name", "location", "price", "rating", "location_index")
    out = _numeric_features(rows, [feat.standard_scaler("features", "scaled")])
    out = feat.vector_columns(out, "scaled", ["scaled_location", "scaled_price", "scaled_rating"])
    return out.select(
        "name", "location", "price", "rating", "location_index",
        "scaled_location", "scaled_price", "scaled_rating",
    )


def l1_normalized_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(location index, price, rating) scaled to unit absolute sum."""
    rows = indexed_training_rows(spark, tables_dir)[0].select("name", "location", "price", "rating", "location_index")
    out = _numeric_features(rows, [feat.l1_normalizer("features", "normalized")])
    out = feat.vector_columns(out, "normalized", ["n_location", "n_price", "n_rating"])
    return out.select(
        "name", "location", "price", "rating", "location_index", "n_location", "n_price", "n_rating"
    )


def min_max_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standardised features rescaled to [0, 1]."""
    rows = indexed_training_rows(spark, tables_dir)[0].select("name", "location", "price", "rating", "location_index")
    out = _numeric_features(
        rows, [feat.standard_scaler("features", "scaled"), feat.min_max_scaler("scaled", "min_max")]
    )
    out = feat.vector_columns(out, "min_max", ["mm_location", "mm_price", "mm_rating"])
    return out.select("name", "location", "price", "rating", "mm_location", "mm_price", "mm_rating")


# --- numeric segmentations ----------------------------------------------------


def _segments_name(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Where a segmentation of this folder's listings, as they are now, is filed."""
    return f"{name}/{store.source_digest(spark, table_path(tables_dir, LISTINGS_RAW), by_content=True)}"


def _segment_numeric(spark: SparkSession, tables_dir: str, k: int, scaling: str, name: str) -> DataFrame:
    rows = numeric_training_rows(spark, tables_dir)
    return saved.fit_segments(rows, k, scaling, _segments_name(spark, tables_dir, name)).labelled


def cluster_standardized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segment on standardised features (k=500); the stage chain and the fitted
    model are saved and reloaded, and the reloaded model labels the rows."""
    return _segment_numeric(spark, tables_dir, STANDARDIZED_K, "standard", "cluster_standardized")


def cluster_unscaled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _segment_numeric(spark, tables_dir, UNSCALED_K, "none", "cluster_unscaled")


def cluster_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _segment_numeric(spark, tables_dir, NORMALIZED_K, "l1", "cluster_normalized")


def cluster_scaled_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _segment_numeric(spark, tables_dir, SCALED_NORMALIZED_K, "standard_l1", "cluster_scaled_normalized")


def normalized_cluster_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit-sum segmentation with k=3000, reported as counts per (cluster,
    price, rating, location); the labelled rows are stored with the model."""
    labelled = _segment_numeric(spark, tables_dir, REPORT_K, "l1", "normalized_report")
    return reports.cluster_full_profile(labelled, None)


def k_sweep(spark: SparkSession, tables_dir: str, ks=SWEEP_KS) -> DataFrame:
    """Refit the unit-sum segmentation for several k and compare them, one row per k and
    occupied cluster: its rows, localities, mean price and mean rating. ``clusters`` and
    ``cost`` describe the whole fit, whose model stays stored at ``model``.

    The features are built once, for distinct inputs with their row count; every k trains
    on that table and is profiled from it.
    """
    rows, _ = indexed_training_rows(spark, tables_dir)
    base = cl.numeric_pipeline(ks[0], "l1").getStages()
    features = Pipeline(stages=base[:-1]).fit(rows).transform(cl.weighted_inputs(rows, cl.NUMERIC_INPUTS))
    train = store.write_table(features.select(*cl.NUMERIC_INPUTS, "normalized", cl.WEIGHT), spark, "k_sweep_features")
    train = train.repartition(spark.sparkContext.defaultParallelism, *cl.NUMERIC_INPUTS)
    weighted = {f"avg_{c}": F.sum(F.col(c) * F.col(cl.WEIGHT)) / F.sum(cl.WEIGHT) for c in ("price", "rating")}
    profiles = []
    for k in ks:
        model = cl.kmeans(k, "normalized").fit(train)
        path = store.model_location(spark, _segments_name(spark, tables_dir, f"k_sweep_{k}"))
        model.save(f"{path}/kmeans")
        store.publish(spark, path)
        clusters = (
            model.transform(train)
            .groupBy("prediction")
            .agg(
                F.sum(cl.WEIGHT).cast("bigint").alias("rows"),
                F.countDistinct("location_index").alias("locations"),
                *[v.alias(c) for c, v in weighted.items()],
            )
        )
        clusters = store.write_table(clusters, spark, "k_sweep_clusters")
        of_fit = {"k": F.lit(k), "clusters": F.lit(clusters.count()), "cost": F.lit(float(model.summary.trainingCost)), "model": F.lit(path)}
        profiles.append(clusters.withColumns(of_fit))
    return store.write_table(reduce(DataFrame.unionByName, profiles), spark, "k_sweep")


# --- reports on the stored segmentation ----------------------------------------------


def stored_segments(spark: SparkSession, tables_dir: str) -> saved.SavedSegments:
    """The standardised segmentation last stored for these listings; it is made now only
    if there is none."""
    name = _segments_name(spark, tables_dir, "cluster_standardized")
    if saved.find_segments(spark, name) is None:
        cluster_standardized(spark, tables_dir)
    return saved.find_segments(spark, name)


def saved_segment_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cluster's localities, their prices and their best-rated listing."""
    return saved.location_report(stored_segments(spark, tables_dir).labelled)


def cluster_profile_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of labelled rows at every level of cluster, locality, price and rating."""
    return saved.profile_cube(stored_segments(spark, tables_dir).labelled)


def segment_incomplete_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A cluster for every raw row that the segmentation could not learn from, judged by the
    values it does have."""
    segments = stored_segments(spark, tables_dir)
    numbers = {c: F.when(~F.isnan(parse_double(c)), parse_double(c)) for c in ("price", "rating")}
    raw = listings_raw(spark, tables_dir).select(
        "url", trim_spaces("location").alias("location"), *[v.alias(c) for c, v in numbers.items()]
    )
    incomplete = store.write_table(raw.where("location is null or price is null or rating is null"), spark, "incomplete_listings")
    return saved.nearest_centre(segments.with_features(incomplete), saved.centres(segments.labelled))


def segment_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listing's cluster at every usable scrape but its first, beside the one before."""
    segments = stored_segments(spark, tables_dir)
    last = F.max(F.struct("landed_at", "location", "price", "rating")).alias("s")
    scrapes = listings_raw(spark, tables_dir).groupBy("url", "scraped_at").agg(last).select("url", "scraped_at", "s.*")
    # Cleaning expects all text columns; only the ones kept here matter.
    named = scrapes.withColumns({"name": F.lit(None).cast("string"), "address": F.lit(None).cast("string")})
    used = cl.training_rows(clean_listings(named, keep=("url", "scraped_at")))
    indexed = feat.apply_dictionary(used, segments.dictionary, "location", "location_index", "null")
    facts = ("location", "price", "rating", "prediction")
    now = segments.model.transform(indexed).select("url", "scraped_at", *facts)
    before = F.lag(F.struct("scraped_at", *facts)).over(Window.partitionBy("url").orderBy("scraped_at"))
    moved = now.withColumn("old", before).where("old is not null")
    return moved.select(
        "url", "scraped_at", F.col("old.scraped_at").alias("old_scraped_at"), *facts, *[F.col(f"old.{c}").alias(f"old_{c}") for c in facts]
    )


# --- categorical segmentation, scoring and lookups ----------------------------


def _written_categorical_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The categorical training rows as a table: fitting and labelling pass over them often."""
    return store.write_table(categorical_training_rows(spark, tables_dir), spark, "categorical_rows")


def _categorical_run(spark: SparkSession, tables_dir: str) -> tuple[str, DataFrame]:
    """Fit the cuisine-and-name segmentation (k=200), save it and write the labelled
    listing-cuisine table; returns the model's path and that table."""
    rows = _written_categorical_rows(spark, tables_dir)
    model = cl.fit_categorical(rows, CATEGORICAL_K)
    path = store.model_location(spark, "categorical")
    model.save(path)
    store.publish(spark, path)
    n_c, n_n = model.n_cuisines, model.n_names
    c_width, c_pos = feat.one_hot_position(F.col("cuisine_index"), F.lit(n_c))
    _, n_pos = feat.one_hot_position(F.col("name_index"), F.lit(n_n))
    # Equal rows share a label, so each is labelled once and then repeated.
    equal = rows.groupBy("name", "cuisine").agg(F.count(F.lit(1)).cast("int").alias("copies"))
    repeated = model.transform(equal).withColumn("copy", F.explode(F.array_repeat(F.lit(0), F.col("copies"))))
    labelled = repeated.select(
        "name",
        "cuisine",
        "cuisine_index",
        "name_index",
        c_pos.alias("cuisine_pos"),
        (c_width + n_pos).alias("name_pos"),
        "prediction",
    )
    return path, store.write_table(labelled, spark, "categorical_labels")


def train_categorical(spark: SparkSession, tables_dir: str) -> str:
    """Fit and save the categorical segmentation; returns the path of its model."""
    return _categorical_run(spark, tables_dir)[0]


def cluster_categorical(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segment listing-cuisine rows by cuisine and name; also record the mean
    silhouette of the run."""
    _, labelled = _categorical_run(spark, tables_dir)
    _write_silhouette(spark, labelled, "categorical_silhouette")
    return labelled.select("name", "cuisine", "cuisine_index", "name_index", "prediction")


def _write_silhouette(spark: SparkSession, labelled: DataFrame, name: str) -> DataFrame:
    """Exact mean silhouette of the run, computed from the written labelled
    table's active one-hot positions (no dense feature-width vectors)."""
    return store.write_table(one_hot_silhouette(labelled, "cuisine_pos", "name_pos"), spark, name)


def categorical_cluster_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, labelled = _categorical_run(spark, tables_dir)
    _write_silhouette(spark, labelled, "categorical_silhouette")
    return reports.cluster_cuisine_counts(labelled)


def categorical_silhouette(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean silhouette of the cuisine-and-name segmentation, from its written
    labelled feature table."""
    _, labelled = _categorical_run(spark, tables_dir)
    return _write_silhouette(spark, labelled, "categorical_silhouette")


def categorical_cluster_stability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the cuisine-and-name segmentation from two seeds and count the pairs of rows
    that stay together; the rows with both labels are written as a side table."""
    rows = _written_categorical_rows(spark, tables_dir)
    labelled = rows
    for name, seed in (("first", cl.DEFAULT_SEED), ("second", cl.DEFAULT_SEED + 1)):
        model = cl.fit_categorical(rows, CATEGORICAL_K, seed)
        labelled = model.transform(labelled).withColumnRenamed("prediction", name)
    both = store.write_table(labelled.select("name", "cuisine", "first", "second"), spark, "categorical_stability_labels")
    return cl.pairs_together(both, "first", "second")


def _score(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    path, labelled = _categorical_run(spark, tables_dir)
    model = cl.CategoricalModel.load(spark, path)
    requests = score_requests(spark, tables_dir).select("request_id", "name", "cuisine")
    scored = model.transform(requests).select("request_id", "name", "cuisine", "prediction")
    return store.write_table(scored, spark, "request_predictions"), labelled


def score_new_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place score requests into the categorical segments with the saved
    training dictionaries and model."""
    scored, _ = _score(spark, tables_dir)
    return scored


def similar_to_new_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    scored, labelled = _score(spark, tables_dir)
    return similarity.names_in_predicted_clusters(labelled, scored)


def cuisine_similarity_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, labelled = _categorical_run(spark, tables_dir)
    probes = similarity_probes(spark, tables_dir)
    return similarity.similar_listings(labelled, probes)


def recommend_restaurants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each probe, the ten restaurants with the most similar menus."""
    return similarity.recommendations(listings_raw(spark, tables_dir), similarity_probes(spark, tables_dir))
