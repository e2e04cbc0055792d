"""Exact silhouette for one-hot features, as joins and aggregations.

For 0/1 features the mean squared distance from a row x to the rows of a
cluster C is

    d(x, C) = |x| + S_C - 2 * sum_{p active in x} N_C[p] / n_C

where |x| is the number of active positions of x, n_C the cluster size, S_C
the mean number of active positions of C's rows and N_C[p] how many of C's
rows have position p active. So only clusters sharing an active position
with x differ from the bare S_C, and the term to subtract is never negative.

Rows carry two one-hot blocks: a small-domain block (cuisine) and a large one
(name). The nearest other cluster of x is the smallest of

* clusters containing x's large-block position, computed exactly (a join on
  that position; a name sits in few clusters);
* clusters containing x's small-block position, without the large-block
  term - the two smallest per small position suffice to skip x's own;
* any cluster, by S_C alone - the two smallest overall.

Each candidate value is at least the true distance of its cluster and the
true nearest cluster appears among them, so the minimum is exact. The work is
proportional to rows plus (distinct rows x clusters per name), and no dense
vector of the feature width is ever built. Rows are first reduced to distinct
(positions, cluster) combinations with a multiplicity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def one_hot_silhouette(
    labelled: DataFrame, small: str = "cuisine_pos", large: str = "name_pos", cluster: str = "prediction"
) -> DataFrame:
    """Mean silhouette (squared Euclidean) of rows whose features are two
    one-hot blocks given by their active positions ``small`` and ``large``
    (NULL = no active position). One row, ``silhouette``; NULL when fewer than
    two clusters are occupied."""
    # -1 marks "no active position", so every join below is a plain equi-join
    rows = labelled.select(
        F.coalesce(F.col(small), F.lit(-1)).alias("ps"),
        F.coalesce(F.col(large), F.lit(-1)).alias("pl"),
        F.col(cluster).alias("own"),
    )
    width = (F.col("ps") >= 0).cast("double") + (F.col("pl") >= 0).cast("double")
    combos = rows.groupBy("ps", "pl", "own").agg(F.count(F.lit(1)).alias("m")).withColumn("x2", width)

    stats = rows.groupBy(F.col("own").alias("c")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(width).alias("s")
    )
    small_counts = rows.where(F.col("ps") >= 0).groupBy("ps", F.col("own").alias("c")).agg(
        F.count(F.lit(1)).alias("ns")
    )
    large_counts = rows.where(F.col("pl") >= 0).groupBy("pl", F.col("own").alias("c")).agg(
        F.count(F.lit(1)).alias("nl")
    )

    # exact values over the clusters holding the row's large-block position
    via_large = (
        combos.join(large_counts, "pl")
        .where(F.col("c") != F.col("own"))
        .join(stats, "c")
        .join(small_counts, ["ps", "c"], "left")
        .select(
            "ps", "pl", "own",
            (F.col("s") - 2 * (F.coalesce("ns", F.lit(0)) + F.col("nl")) / F.col("n")).alias("v"),
        )
        .groupBy("ps", "pl", "own")
        .agg(F.min("v").alias("t_large"))
    )

    # per small position: the two clusters with the smallest value
    ranked_small = (
        small_counts.join(stats, "c")
        .select("ps", "c", (F.col("s") - 2 * F.col("ns") / F.col("n")).alias("v"))
        .withColumn("r", F.row_number().over(Window.partitionBy("ps").orderBy("v", "c")))
        .where(F.col("r") <= 2)
        .groupBy("ps")
        .agg(
            F.min_by(F.struct("c", "v"), "r").alias("s1"),
            F.max_by(F.struct("c", "v"), "r").alias("s2"),
        )
    )

    # over all clusters (one row each, k rows): the two smallest bare values,
    # as scalar subqueries
    top_two = stats.withColumn("r", F.row_number().over(Window.orderBy("s", "c"))).where(F.col("r") <= 2)
    a1 = top_two.agg(F.min_by(F.struct("c", "s"), "r")).scalar()
    a2 = top_two.agg(F.max_by(F.struct("c", "s"), "r")).scalar()
    occupied = stats.agg(F.count(F.lit(1))).scalar()

    own_stats = stats.select(F.col("c").alias("own"), F.col("n").alias("n_own"), F.col("s").alias("s_own"))
    own_small = small_counts.select("ps", F.col("c").alias("own"), F.col("ns").alias("ns_own"))
    own_large = large_counts.select("pl", F.col("c").alias("own"), F.col("nl").alias("nl_own"))

    def other(first, second, value):
        """Value of the first of two ranked clusters that is not the row's own."""
        return F.when(first.getField("c") != F.col("own"), first.getField(value)).otherwise(
            F.when(second.getField("c") != F.col("own"), second.getField(value))
        )

    scored = (
        combos.join(via_large, ["ps", "pl", "own"], "left")
        .join(ranked_small, "ps", "left")
        .join(own_stats, "own")
        .join(own_small, ["ps", "own"], "left")
        .join(own_large, ["pl", "own"], "left")
        .select(
            "m",
            "n_own",
            (
                F.col("x2")
                + F.least(F.col("t_large"), other(F.col("s1"), F.col("s2"), "v"), other(a1, a2, "s"))
            ).alias("b"),
            (
                (
                    F.col("x2")
                    + F.col("s_own")
                    - 2 * (F.coalesce("ns_own", F.lit(0)) + F.coalesce("nl_own", F.lit(0))) / F.col("n_own")
                )
                * F.try_divide(F.col("n_own"), F.col("n_own") - 1)
            ).alias("a"),
        )
    )
    s = (
        F.when((F.col("n_own") <= 1) | (F.col("a") == F.col("b")), F.lit(0.0))
        .otherwise(F.try_divide(F.col("b") - F.col("a"), F.greatest("a", "b")))
    )
    return scored.agg(
        F.when(occupied >= 2, F.sum(F.col("m") * s) / F.sum("m")).alias("silhouette")
    )
