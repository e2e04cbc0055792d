"""Similarity lookups, by segment and by menu.

By segment, "similar" means "in the same segment". These lookups are equi-joins on the
cluster id. The probe side is reduced to distinct (probe, cluster) pairs first - at most one
row per probe and cluster - and the catalogue side to distinct (cluster, name) pairs, so the
join output is exactly the answer and no pair of listings is ever formed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from menuscope.functions.text import split_list, trim_spaces
from menuscope.operators.cleaning import SENTINEL
from menuscope.operators.features import label_dictionary
from menuscope.sources import store


def similar_listings(labelled: DataFrame, probes: DataFrame) -> DataFrame:
    """For each probe (probe_id, name, cuisine), the distinct names of labelled
    rows sharing a cluster with a labelled row of exactly that name and
    cuisine. The probe's own name is included; a probe that matches nothing
    gives no rows."""
    hits = (
        probes.select("probe_id", F.col("name").alias("_pn"), F.col("cuisine").alias("_pc"))
        .join(
            labelled.select("name", "cuisine", "prediction"),
            (F.col("_pn") == F.col("name")) & (F.col("_pc") == F.col("cuisine")),
            "inner",
        )
        .select("probe_id", "prediction")
        .distinct()
    )
    members = labelled.where(F.col("name").isNotNull()).select("prediction", "name").distinct()
    return hits.join(members, "prediction").select("probe_id", "name")


def names_in_predicted_clusters(labelled: DataFrame, scored: DataFrame) -> DataFrame:
    """For every cluster predicted for at least one scored request, the distinct
    training names in it and the number of requests predicted into it."""
    per_cluster = scored.groupBy("prediction").agg(F.count(F.lit(1)).alias("requests"))
    members = labelled.where(F.col("name").isNotNull()).select("prediction", "name").distinct()
    return members.join(per_cluster, "prediction").select("prediction", "name", "requests")


GROUP_NAMES = 20_000  # restaurants that one task compares with its share of the probes
GROUP_PROBES = 500
MENU_FIELDS = (("c", "cuisine"), ("d", "top_dishes"))


def menu_elements(raw: DataFrame) -> DataFrame:
    """``name, element``: the distinct cuisines and dishes over all rows of each restaurant
    (trimmed name), led by a letter for their field, so equal texts of both fields differ."""

    def tokens(letter: str, field: str) -> Column:
        known = F.filter(F.transform(split_list(field), trim_spaces), lambda t: (t != "") & (t != SENTINEL))
        return F.coalesce(F.transform(known, lambda t: F.concat(F.lit(letter), t)), F.array().cast("array<string>"))

    named = raw.select(trim_spaces("name").alias("name"), F.explode(F.concat(*[tokens(*f) for f in MENU_FIELDS])).alias("element"))
    return named.where("name <> ''").distinct()


def _most_similar(asked: pd.DataFrame, menus: pd.DataFrame, most: int) -> pd.DataFrame:
    """For each asked menu and each of its cuisines, the ``most`` restaurants of that cuisine
    with the most similar menus. The restaurants are listed by element, so what two menus
    share is counted along the elements of the asked one."""
    menus = menus.sort_values("name", ignore_index=True)
    names, sizes = menus["name"].to_numpy(), menus["menu"].str.len().to_numpy(dtype=np.int64)
    elements = np.concatenate(menus["menu"].to_list())
    by_element = np.argsort(elements, kind="stable")
    elements, holders = elements[by_element], np.repeat(np.arange(len(names)), sizes)[by_element]

    def holding(wanted: np.ndarray) -> list[np.ndarray]:
        ends = zip(np.searchsorted(elements, wanted, "left"), np.searchsorted(elements, wanted, "right"))
        return [holders[a:b] for a, b in ends]

    found = []
    for own, menu, cuisines in zip(asked["name"], asked["menu"], asked["cuisines"]):
        shared = np.bincount(np.concatenate(holding(menu)), minlength=len(names))
        similarity = shared / (sizes + len(menu) - shared)
        for cuisine, candidates in zip(cuisines, holding(cuisines)):
            scores = similarity[candidates]
            if len(scores) > most:  # restaurants are in the order of their names, which settles ties
                least = np.partition(scores, -most)[-most]
                above = np.flatnonzero(scores > least)
                kept = np.concatenate([above, np.flatnonzero(scores == least)[: most - len(above)]])
                candidates, scores = candidates[kept], scores[kept]
            found.append(pd.DataFrame({"own": own, "cuisine": cuisine, "name": names[candidates], "similarity": scores}))
    return pd.concat(found)


def recommendations(raw: DataFrame, probes: DataFrame, most: int = 10) -> DataFrame:
    """For each probe (probe_id, name, cuisine), the restaurants of that cuisine whose menus
    are most like the probed one's: shared elements divided by all elements of both.

    Restaurants and probed menus are dealt to groups, and every pair of groups meets in one
    task, which keeps its best few per probe before these are ranked together. Equal probes
    are answered once.
    """
    spark = raw.sparkSession
    elements = store.write_table(menu_elements(raw), spark, "menu_elements")
    numbers = store.write_table(label_dictionary(elements, "element"), spark, "menu_element_numbers")
    numbered = elements.join(numbers.select("element", "index"), "element")
    menus = store.write_table(numbered.groupBy("name").agg(F.collect_list("index").alias("menu")), spark, "menus")

    asked = probes.select("probe_id", trim_spaces("name").alias("name"), F.concat(F.lit("c"), trim_spaces("cuisine")).alias("element"))
    asked = asked.join(numbers.select("element", F.col("index").alias("cuisine")), "element").select("probe_id", "name", "cuisine")
    mine = asked.groupBy("name").agg(F.collect_set("cuisine").alias("cuisines")).join(menus, "name")
    mine = mine.withColumn("cuisines", F.array_intersect("cuisines", "menu")).where(F.size("cuisines") > 0)
    mine = store.write_table(mine, spark, "probed_menus")

    name_groups = -(-menus.count() // GROUP_NAMES) or 1
    probe_groups = -(-mine.count() // GROUP_PROBES) or 1

    def grouped(rows: DataFrame, own: str, n: int, other: str, others: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other)
        return rows.select("*", F.pmod(F.xxhash64("name"), F.lit(n)).cast("int").alias(own), every).groupBy("names", "probes")

    # The probed restaurant is its own best match: one more is kept, then it is left out.
    best = (
        grouped(mine, "probes", probe_groups, "names", name_groups)
        .cogroup(grouped(menus, "names", name_groups, "probes", probe_groups))
        .applyInPandas(
            lambda a, m: _most_similar(a, m, most + 1) if len(a) and len(m) else pd.DataFrame(columns=["own", "cuisine", "name", "similarity"]),
            "own string, cuisine int, name string, similarity double",
        )
        .where("name <> own")
    )
    order = Window.partitionBy("own", "cuisine").orderBy(F.desc("similarity"), "name")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return asked.withColumnRenamed("name", "own").join(ranked, ["own", "cuisine"]).select("probe_id", "rank", "name", "similarity")
