"""Names that one or two edits turn into each other.

Two names at most two edits apart become equal when each loses at most two letters. So every
name is filed under all it can become that way, and names that meet there are compared.

The number of these keys grows with the square of a name's length. Names of over ``SHORT``
letters are therefore cut in two: of two edits, one half gets at most one. The other name
then has that half as its beginning or end, but for one edit, so it is enough to file halves
with no or one letter left out. For short names this would not do, as very many share a half
such as "Kitchen". No list of all pairs is made either way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from menuscope.functions.text import trim_spaces
from menuscope.sources import store

MOST_EDITS = 2
SHORT = 40


def _without(text: Column, place: Column) -> Column:
    return F.concat(F.substring(text, F.lit(1), place - 1), F.substring(text, place + 1, F.length(text)))


def _places(first: Column, last: Column) -> Column:
    return F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))


def _with_one_left_out(text: Column) -> Column:
    """A text, and the same without each of its letters in turn."""
    return F.concat(F.array(text), F.transform(_places(F.lit(1), F.length(text)), lambda i: _without(text, i)))


def _with_two_left_out(text: Column) -> Column:
    """Hashes of a text with no, one or two letters left out."""

    def second(i: Column) -> Column:
        """Without letter ``i``, then also without each one after it."""
        return F.transform(_places(i, F.length(text) - 1), lambda j: F.xxhash64(_without(_without(text, i), j)))

    one = F.transform(_with_one_left_out(text), lambda t: F.xxhash64(t))
    return F.array_distinct(F.concat(one, F.flatten(F.transform(_places(F.lit(1), F.length(text)), second))))


def _keys(name: str, beginnings: Column, ends: Column) -> Column:
    """Hashed keys of a name for beginnings and ends of the given lengths."""
    size, text = F.length(name), F.col(name)

    def hashed(side: str, lengths: Column, part) -> Column:
        fitting = F.filter(lengths, lambda n: (n >= 0) & (n <= size))
        each = F.transform(fitting, lambda n: F.transform(_with_one_left_out(part(n)), lambda t: F.xxhash64(F.lit(side), t)))
        return F.flatten(each)

    first = hashed("beginning", beginnings, lambda n: F.substring(text, F.lit(1), n))
    last = hashed("end", ends, lambda n: F.substring(text, size - n + 1, n))
    return F.array_distinct(F.concat(first, last))


def matching_names(raw: DataFrame) -> DataFrame:
    """Each pair of different trimmed names at most two edits apart, in code point order."""
    names = raw.select(trim_spaces("name").alias("name")).where("name <> ''").distinct()
    # Names are small but make many keys. Stored in as many files as there are tasks, they
    # are keyed on all cores, and Spark can't move that work to the rows they came from.
    spark = raw.sparkSession
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    names = store.write_table(names.repartition(tasks, "name"), spark, "distinct_names")
    short, long = names.where(F.length("name") <= SHORT), names.where(F.length("name") > SHORT - MOST_EDITS)
    keyed = short.select("name", F.explode(_with_two_left_out(F.col("name"))).alias("key"))
    # The names are small enough to broadcast, their keys are not.
    met = keyed.join(keyed.withColumnRenamed("name", "other").hint("merge"), "key").where(F.col("name") < F.col("other"))
    # A name meets itself at all its keys; those pairs are not measured.
    edits = F.when(F.col("name") != F.col("other"), F.levenshtein("name", "other", MOST_EDITS))
    pairs = met.select("name", "other").unionByName(_long_pairs(long)).select(
        F.least("name", "other").alias("name"),
        F.greatest("name", "other").alias("other_name"),
        edits.alias("edits"),
    )
    return pairs.where("edits > 0").distinct()


def _long_pairs(names: DataFrame) -> DataFrame:
    """Pairs of names with a half in common, but for one edit."""
    size = F.length("name")
    half = F.floor(size / 2).cast("int")
    filed = names.select("name", F.explode(_keys("name", F.array(half), F.array(size - half))).alias("key"))
    # The filed name is as long as this one or up to two letters shorter, its half one edit away.
    near = F.sequence(half - MOST_EDITS, half + 1)
    near_end = F.sequence(size - half - MOST_EDITS, size - half + 1)
    asked = names.select(F.col("name").alias("other"), F.explode(_keys("name", near, near_end)).alias("key"))
    shorter = F.length("other") - size
    return filed.join(asked.hint("merge"), "key").where(shorter.between(0, MOST_EDITS)).select("name", "other")
