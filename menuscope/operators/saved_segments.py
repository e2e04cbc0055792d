"""Numeric segmentations that are stored whole and found again.

A segmentation is one folder: the unfitted stages, the fitted model, the location
dictionary and the labelled rows. It is published when all of them are written, so its
parts always belong together. It is filed under the source it was made from, files
included: a job over the same listings finds it, a job over others never does.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.feature import StandardScalerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from menuscope.operators import clustering as cl
from menuscope.operators import features as feat
from menuscope.sources import store

LABELLED = ["name", "address", "location", "price", "rating", "location_index", "f_location", "f_price", "f_rating", "prediction"]
FEATURES = ["f_location", "f_price", "f_rating"]
CHUNK = 1000  # rows compared with all centres at once


@dataclass
class SavedSegments:
    """A stored segmentation at ``path``."""

    spark: SparkSession
    path: str

    @property
    def labelled(self) -> DataFrame:
        """The rows it was learnt from, with their features and cluster."""
        return self.spark.read.parquet(f"{self.path}/labels")

    @property
    def dictionary(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/location_dictionary")

    @property
    def model(self) -> PipelineModel:
        return PipelineModel.load(f"{self.path}/model")

    def with_features(self, rows: DataFrame) -> DataFrame:
        """Rows with ``f_location, f_price, f_rating`` by the stored dictionary and standard
        deviations; NULL where the value is missing or the location unknown."""
        deviations = next(s for s in self.model.stages if isinstance(s, StandardScalerModel)).std.toArray().tolist()
        indexed = feat.apply_dictionary(rows, self.dictionary, "location", "location_index", "null")
        scaled = [F.col(c) * F.lit(1 / d if d else 0.0) for c, d in zip(cl.NUMERIC_INPUTS, deviations)]
        return indexed.withColumns(dict(zip(FEATURES, scaled))).drop("location_index")


def fit_segments(rows: DataFrame, k: int, scaling: str, name: str, carried: tuple[str, ...] = ()) -> SavedSegments:
    """Segment rows (``location, price, rating`` and texts) and store all that belongs to it.
    The stages and the model are loaded back before they are used, so what labels the rows
    is what is stored. ``carried`` names further columns for the labelled rows. The rows are
    written first, as every step below passes over them and cleaning is dear."""
    spark = rows.sparkSession
    rows = store.write_table(rows, spark, "segment_training_rows")
    path = store.model_location(spark, name)
    feat.label_dictionary(rows, "location").write.parquet(f"{path}/location_dictionary")
    saved = SavedSegments(spark, path)
    indexed = feat.apply_dictionary(rows, saved.dictionary, "location", "location_index", "null")
    indexed = indexed.withColumn("location_index", F.col("location_index").cast("double"))
    pipeline = cl.save_pipeline(cl.numeric_pipeline(k, scaling), f"{path}/pipeline")
    model = cl.save_model(cl.fit_weighted(pipeline, indexed, cl.NUMERIC_INPUTS), f"{path}/model")
    cl.label_numeric(model, indexed, carried).write.parquet(f"{path}/labels")
    store.publish(spark, path)
    return saved


def find_segments(spark: SparkSession, name: str) -> SavedSegments | None:
    """The segmentation last stored under a name, if there is one."""
    found = store.has_version(spark, "models", name)
    return SavedSegments(spark, store.current_version(spark, "models", name)) if found else None


# --- reports on labelled rows ---------------------------------------------------------


def location_report(labelled: DataFrame) -> DataFrame:
    """Per cluster and locality: rows, mean price, and the best-rated listing."""
    return labelled.groupBy("prediction", "location").agg(
        F.count(F.lit(1)).alias("listings"),
        F.avg("price").alias("avg_price"),
        F.max("rating").alias("best_rating"),
        F.max_by("name", "rating").alias("best_name"),
    )


def profile_cube(labelled: DataFrame, columns: tuple[str, ...] = ("prediction", "location", "price", "rating")) -> DataFrame:
    """Row counts by every subset of ``columns``. Equal rows are counted first, so only
    distinct combinations are spread over the subsets."""
    counted = labelled.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))
    cube = counted.cube(*columns).agg(F.sum("n").alias("count"), F.grouping_id().alias("left_out"))

    def named(i: int, column: str) -> Column:
        return F.when(F.col("left_out").bitwiseAND(1 << (len(columns) - 1 - i)) == 0, F.lit(column))

    level = F.concat_ws(",", *[named(i, c) for i, c in enumerate(columns)])
    return cube.select(F.when(level == "", "all").otherwise(level).alias("level"), *columns, "count")


# --- rows outside the training data -----------------------------------------------------


def centres(labelled: DataFrame) -> list[tuple]:
    """``prediction`` and mean features of every occupied cluster: at most k rows."""
    means = labelled.groupBy("prediction").agg(*[F.avg(c).alias(c) for c in FEATURES])
    return sorted(tuple(r) for r in means.collect())


def nearest_centre(rows: DataFrame, found: list[tuple]) -> DataFrame:
    """Append ``prediction`` and its centre ``c_location, c_price, c_rating``: the centre
    nearest by the features a row has, the lower cluster if tied. Without features or centres
    they are NULL."""
    kind = "struct<prediction:int,c_location:double,c_price:double,c_rating:double>"
    places = np.array([c[1:] for c in found], dtype=float).reshape(-1, len(FEATURES))
    centres = pd.DataFrame(found, columns=["prediction", "c_location", "c_price", "c_rating"])

    @F.pandas_udf(kind)
    def nearest(location: pd.Series, price: pd.Series, rating: pd.Series) -> pd.DataFrame:
        points = pd.concat([location, price, rating], axis=1).to_numpy(dtype=float)
        at = np.zeros(len(points), dtype=np.int64)
        for start in range(0, len(points), CHUNK):
            part = points[start : start + CHUNK]
            away = np.zeros((len(part), len(places)))
            for i in range(len(FEATURES)):  # a missing value counts for no centre
                away += np.where(np.isnan(part[:, i, None]), 0.0, (part[:, i, None] - places[:, i]) ** 2)
            at[start : start + CHUNK] = away.argmin(axis=1)
        return centres.iloc[at].reset_index(drop=True)

    known = F.coalesce(*FEATURES).isNotNull()
    return rows.withColumn("_c", F.when(known, nearest(*FEATURES)) if found else F.lit(None).cast(kind)).select("*", "_c.*").drop("_c")
