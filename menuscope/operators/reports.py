"""Reports over labelled tables: any table with a ``prediction`` column.

They work on k-means output and on any other labelling alike. Counts are
hash aggregations with map-side combine; top-n reports keep ``limit`` next
to ``orderBy`` so they run as a per-task top-k, and each has a total order so
the cut is deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cluster_sizes(labelled: DataFrame) -> DataFrame:
    """Rows with a non-NULL name per cluster (not distinct names)."""
    return labelled.groupBy("prediction").agg(F.count("name").alias("members"))


def cluster_cuisine_counts(labelled: DataFrame) -> DataFrame:
    """Named rows per (cluster, cuisine), largest first."""
    return (
        labelled.groupBy("prediction", "cuisine")
        .agg(F.count("name").alias("rest_in_cluster"))
        .orderBy(F.desc("rest_in_cluster"))
    )


def _top_groups(labelled: DataFrame, keys: list[str], n: int | None) -> DataFrame:
    counts = labelled.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))
    ordered = counts.orderBy(F.desc("count"), *[F.asc_nulls_first(k) for k in keys])
    return ordered.limit(n) if n is not None else ordered


def cluster_price_rating_profile(labelled: DataFrame, n: int = 200) -> DataFrame:
    """The ``n`` most common (cluster, price, rating) groups."""
    return _top_groups(labelled, ["prediction", "price", "rating"], n)


def cluster_full_profile(labelled: DataFrame, n: int | None = 200) -> DataFrame:
    """The ``n`` most common (cluster, price, rating, location) groups; all
    groups when ``n`` is None."""
    return _top_groups(labelled, ["prediction", "price", "rating", "location"], n)


def cluster_location_price_profile(labelled: DataFrame, n: int = 100) -> DataFrame:
    """Counts per (cluster, location, price), the first ``n`` groups in
    descending location order."""
    counts = labelled.groupBy("prediction", "location", "price").agg(F.count(F.lit(1)).alias("count"))
    return counts.orderBy(
        F.desc_nulls_last("location"), F.asc("prediction"), F.asc_nulls_first("price")
    ).limit(n)


def occupied_cluster_count(labelled: DataFrame) -> DataFrame:
    """Exact number of clusters with members (0 for an empty table)."""
    return labelled.agg(F.count_distinct("prediction").alias("clusters"))


def cluster_members(labelled: DataFrame, cluster: int) -> DataFrame:
    """Every row of one cluster."""
    return labelled.where(F.col("prediction") == F.lit(cluster))


def cluster_top_rated(labelled: DataFrame, cluster: int, n: int = 500) -> DataFrame:
    """The ``n`` best-rated rows of one cluster."""
    rows = cluster_members(labelled, cluster)
    tiebreak = [F.asc_nulls_first(c) for c in rows.columns if c != "rating"]
    return rows.orderBy(F.desc("rating"), *tiebreak).limit(n)
