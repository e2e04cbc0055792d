"""Dishes that restaurants offer together.

A menu is the set of dishes of one listing. Menus are reduced to their frequent dishes, and
equal ones are counted once with their number. Frequent combinations then grow from these by
one dish at a time; what follows are joins of the combinations found. No pair of menus is
ever compared.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from menuscope.functions.text import split_list, trim_spaces
from menuscope.operators.cleaning import SENTINEL
from menuscope.sources import store

LEAST_MENUS = 10
LEAST_SHARE = 500  # one in so many menus


def dish_menus(raw: DataFrame) -> DataFrame:
    """``url, dishes``: the distinct dishes of each listing over all its rows."""
    tokens = raw.select("url", F.explode(split_list("top_dishes")).alias("token"))
    dishes = tokens.select("url", trim_spaces("token").alias("dish")).where((F.col("dish") != "") & (F.col("dish") != SENTINEL))
    return dishes.groupBy("url").agg(F.collect_set("dish").alias("dishes"))


def _grown(held: DataFrame) -> DataFrame:
    """Sets grown by one dish: ``items`` joined by each of ``rest``, and what follows it."""
    return held.select("items", "rest", "n", F.posexplode("rest").alias("at", "dish")).select(
        F.array_append("items", F.col("dish")).alias("items"), F.slice("rest", F.col("at") + 2, F.size("rest")).alias("rest"), "n"
    )


def frequent_sets(menus: DataFrame, needed: int) -> DataFrame:
    """``items, menus``: every set of dishes that at least ``needed`` menus contain.

    Sets are kept in order and grow by the dishes that follow on a menu. Only frequent ones
    grow, so each pass reads just the menus that hold one and what follows it there.
    """
    spark = menus.sparkSession
    single = menus.select(F.explode("dishes").alias("dish")).groupBy("dish").agg(F.count(F.lit(1)).alias("menus"))
    single = store.write_table(single.where(F.col("menus") >= needed), spark, "dish_sets")
    # Each is on one in LEAST_SHARE menus, so they are few however many menus there are.
    frequent = [r.dish for r in single.select("dish").collect()]
    rest = F.array_sort(F.filter("dishes", lambda d: d.isin(frequent)))
    equal = menus.select(rest.alias("rest")).where(F.size("rest") > 1).groupBy("rest").agg(F.count(F.lit(1)).alias("n"))
    equal = store.write_table(equal.withColumn("items", F.array().cast("array<string>")), spark, "dish_sets_held")
    found = [single.select(F.array("dish").alias("items"), "menus")]
    held = _grown(equal)
    while not held.isEmpty():
        larger = _grown(held)
        counted = larger.groupBy("items").agg(F.sum("n").alias("menus")).where(F.col("menus") >= needed)
        found.append(store.write_table(counted, spark, "dish_sets"))
        growing = larger.where(F.size("rest") > 0).join(found[-1].select("items"), "items", "left_semi")
        held = store.write_table(growing, spark, "dish_sets_held")
    return reduce(DataFrame.unionByName, found)


def dish_combinations(raw: DataFrame) -> DataFrame:
    """For every dish of every frequent combination, how strongly the others point to it.

    A combination has two or more dishes and stands on at least ``LEAST_MENUS`` menus and on
    one in ``LEAST_SHARE``. One that a further dish could join without losing a menu is left
    out, as the larger one says more.
    """
    spark = raw.sparkSession
    menus = store.write_table(dish_menus(raw), spark, "dish_menus")
    n = menus.count()
    needed = max(LEAST_MENUS, -(-n // LEAST_SHARE))
    sets = frequent_sets(menus, needed)
    # Each combination without one of its dishes: a smaller one, which is frequent as well.
    parts = sets.where(F.size("items") > 1).select("items", "menus", F.explode("items").alias("dish"))
    parts = parts.withColumn("rest", F.filter("items", lambda i: i != F.col("dish")))
    absorbed = parts.select(F.col("rest").alias("items"), "menus").distinct()
    closed = parts.join(absorbed, ["items", "menus"], "left_anti")
    with_rest = closed.join(sets.select(F.col("items").alias("rest"), F.col("menus").alias("rest_menus")), "rest")
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("dish"), F.col("menus").alias("dish_menus"))
    confidence = F.col("menus") / F.col("rest_menus")
    return with_rest.join(single, "dish").select(
        F.array_join("rest", ", ").alias("with_dishes"),
        "dish",
        "menus",
        confidence.alias("confidence"),
        (confidence / (F.col("dish_menus") / F.lit(n))).alias("lift"),
    )
