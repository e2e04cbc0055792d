"""Profiling of listing tables: grouped counts, group sizes, top-k lists,
cross-tabulations and summary statistics.

Grouped counts use hash aggregation with map-side partial aggregation, so a
locality holding a large share of the rows is reduced on every task before
the shuffle. Group sizes are attached by aggregating first and joining the
small result back (null-safe), instead of a window partitioned by the key,
which would put a whole hot locality into one task. Top-k lists keep
``limit`` directly after ``orderBy`` so Spark plans a ``TakeOrderedAndProject``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from menuscope.functions.numbers import number_label, parse_int32
from menuscope.functions.text import trim_spaces
from menuscope.operators.features import global_rank
from menuscope.operators.history import current_listings
from menuscope.sources import store


def count_by(df: DataFrame, key, name: str = "count") -> DataFrame:
    """Rows per key, largest first. ``key`` is a column name or expression;
    NULL is its own group."""
    k = F.col(key) if isinstance(key, str) else key
    return df.groupBy(k).agg(F.count(F.lit(1)).alias(name)).orderBy(F.desc(name))


def count_by_location(raw: DataFrame) -> DataFrame:
    """Rows per raw location value (exact: padding and case make groups)."""
    return count_by(raw, "location")


def count_by_trimmed_location(raw: DataFrame) -> DataFrame:
    """Rows per location trimmed of outer spaces."""
    return count_by(raw, trim_spaces("location").alias("location"))


def top_locations(raw: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` trimmed localities with the most rows."""
    return (
        raw.groupBy(trim_spaces("location").alias("location"))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), F.asc_nulls_first("location"))
        .limit(n)
    )


def attach_group_size(df: DataFrame, key: str, name: str, counted: str | None = None) -> DataFrame:
    """Attach to every row the size of its ``key`` group (NULL keys form one group).

    The sizes are computed by a partial/final aggregation and joined back with a
    null-safe key. The aggregate has one row per distinct key, so adaptive
    execution broadcasts it when it is small and shuffles it otherwise; a hot key
    never lands in a single window task. ``counted`` counts only non-NULL values
    of that column, like ``count(col)``.
    """
    value = F.lit(1) if counted is None else F.col(counted)
    sizes = df.groupBy(F.col(key).alias("_k")).agg(F.count(value).alias(name))
    return df.join(sizes, F.col(key).eqNullSafe(F.col("_k")), "inner").drop("_k")


def location_group_size(raw: DataFrame) -> DataFrame:
    """Every raw row with the number of rows sharing its raw location."""
    return attach_group_size(raw.select("url", "name", "location"), "location", "location_rows")


def location_listing_votes(raw: DataFrame, location: str) -> DataFrame:
    """Name, address and integer vote count of listings filed exactly under
    ``location``."""
    return raw.where(F.col("location") == F.lit(location)).select(
        "name", "address", parse_int32("votes").alias("votes")
    )


def cuisine_location_substring_filter(raw: DataFrame, cuisine_part: str, location_part: str) -> DataFrame:
    """Listings whose raw cuisine contains ``cuisine_part`` and raw location
    contains ``location_part`` (case-sensitive substrings), each with the
    number of kept rows with a non-NULL name sharing its location, sorted by
    that count descending."""
    kept = raw.where(
        F.col("cuisine").contains(cuisine_part) & F.col("location").contains(location_part)
    ).select("name", "location")
    # Name and location split the rows of one large locality over sort tasks.
    return attach_group_size(kept, "location", "location_count", counted="name").orderBy(
        F.desc("location_count"), "location", "name"
    )


def preview_rows(df: DataFrame, n: int = 20) -> DataFrame:
    """Any ``n`` rows for a quick look."""
    return df.limit(n)


def top_k(df: DataFrame, order, n: int) -> DataFrame:
    """First ``n`` rows in ``order`` (a list of sort columns)."""
    return df.orderBy(*order).limit(n)


def top_rated(clean: DataFrame, n: int = 1000) -> DataFrame:
    """The ``n`` best-rated clean listings, rating descending; the remaining
    columns break ties so the cut is deterministic."""
    tiebreak = [F.asc_nulls_first(c) for c in clean.columns if c != "rating"]
    return top_k(clean, [F.desc("rating"), *tiebreak], n)


def distinct_pairs(df: DataFrame, cols, name: str = "rows") -> DataFrame:
    """Distinct combinations of ``cols`` with how many rows carry each; NULLs
    compare equal. Aggregation deduplicates map-side before the shuffle."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(name))


def location_price_rating_stats(clean: DataFrame) -> DataFrame:
    """Per trimmed locality: listings, mean, min and max price, mean rating."""
    return clean.groupBy("location").agg(
        F.count(F.lit(1)).alias("listings"),
        F.avg("price").alias("avg_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg("rating").alias("avg_rating"),
    )


def approx_quantiles_by(df: DataFrame, key: str, value: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of ``value`` per ``key``.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, built on
    every task and merged after the shuffle, so a huge group costs a bounded
    sketch rather than its rows. The rank error is at most n / ``accuracy``.
    """
    q = F.percentile_approx(value, [0.25, 0.5, 0.75], accuracy)
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            key,
            "n",
            F.col("_q")[0].alias("p25"),
            F.col("_q")[1].alias("p50"),
            F.col("_q")[2].alias("p75"),
        )
    )


def summary_stats(df: DataFrame, fields=("price", "rating"), accuracy: int = 10000) -> DataFrame:
    """Typed summary per numeric field: n, mean, sample stddev (NULL below two
    rows), min, approximate quartiles and max. One scan computes every field."""
    aggs = []
    for f in fields:
        aggs += [
            F.count(f).alias(f"{f}__n"),
            F.avg(f).alias(f"{f}__mean"),
            F.stddev_samp(f).alias(f"{f}__stddev"),
            F.min(f).alias(f"{f}__min"),
            F.percentile_approx(f, [0.25, 0.5, 0.75], accuracy).alias(f"{f}__q"),
            F.max(f).alias(f"{f}__max"),
        ]
    wide = df.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(f).alias("field"),
                    F.col(f"{f}__n").alias("n"),
                    F.col(f"{f}__mean").alias("mean"),
                    F.col(f"{f}__stddev").alias("stddev"),
                    F.col(f"{f}__min").alias("min"),
                    F.col(f"{f}__q")[0].alias("q25"),
                    F.col(f"{f}__q")[1].alias("q50"),
                    F.col(f"{f}__q")[2].alias("q75"),
                    F.col(f"{f}__max").alias("max"),
                )
                for f in fields
            ]
        )
    )
    return wide.select(rows.alias("r")).select("r.*")


def text_summary(df: DataFrame, fields) -> DataFrame:
    """Per text field: values, distinct values, first and last in code point order."""
    sums = df.agg(
        *[
            F.struct(
                F.lit(c).alias("field"),
                F.count(c).alias("n"),
                F.count_distinct(F.col(c)).alias("distinct_values"),
                F.min(c).alias("min"),
                F.max(c).alias("max"),
            ).alias(c)
            for c in fields
        ]
    )
    return sums.select(F.explode(F.array(*fields)).alias("s")).select("s.*")


def chain_footprint(raw: DataFrame) -> DataFrame:
    """Per name that at least two current listings hold: its urls and localities.
    Missing localities (NULL, empty, ``Invalid``) do not count."""
    location = trim_spaces("location")
    current = current_listings(raw).select(
        trim_spaces("name").alias("name"), F.when(~location.isin("", "Invalid"), location).alias("location")
    )
    return (
        current.where("name <> ''")
        .groupBy("name")
        .agg(F.count(F.lit(1)).alias("urls"), F.count_distinct("location").alias("localities"))
        .where("urls >= 2")
    )


def crosstab_long(df: DataFrame, a: str, b: str) -> DataFrame:
    """Pair frequencies of two numeric columns as a long table over the full
    grid of labels: one row per (a label, b label) seen, 0 where no row has
    the pair, ordered by the numeric values.

    The grid is built without a cartesian join: the distinct ``b`` values get a
    dense position, each distinct ``a`` value explodes the position range, and
    an equi-join on the position attaches the ``b`` value. Pair counts come
    from a distributed aggregation joined on both values. Labels are formatted
    once per distinct value.
    """
    pair_counts = store.write_table(
        df.groupBy(a, b).agg(F.count(F.lit(1)).alias("count")), df.sparkSession, f"pair_counts_{a}_{b}"
    )
    a_values = pair_counts.select(a).distinct()
    b_values = pair_counts.select(b).distinct()
    b_ranked = global_rank(b_values, [F.asc(b)], "_pos")
    n_b = b_values.agg(F.count(F.lit(1))).scalar()
    grid = (
        a_values.select(a, F.explode(F.sequence(F.lit(0), n_b - 1)).alias("_pos"))
        .join(b_ranked, "_pos")
        .drop("_pos")
    )
    a_labels = a_values.select(a, number_label(a).alias(f"{a}_label"))
    b_labels = b_values.select(b, number_label(b).alias(f"{b}_label"))
    return (
        grid.join(pair_counts, [a, b], "left")
        .join(a_labels, a)
        .join(b_labels, b)
        .select(
            f"{a}_label",
            f"{b}_label",
            F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
            a,
            b,
        )
        .orderBy(a, b)
        .drop(a, b)
    )


def crosstab_wide(df: DataFrame, a: str, b: str) -> DataFrame:
    """Contingency table with one row per ``a`` value, named ``<a>_<b>``, and a map from
    each ``b`` value seen with it to the number of rows. A map has no limit on how many
    different values dirty data may bring, as columns would."""
    labelled = df.select(F.col(a).cast("string").alias(f"{a}_{b}"), F.coalesce(F.col(b).cast("string"), F.lit("null")).alias(b))
    cells = labelled.groupBy(f"{a}_{b}", b).agg(F.count(F.lit(1)).alias("n"))
    return cells.groupBy(f"{a}_{b}").agg(F.map_from_entries(F.sort_array(F.collect_list(F.struct(b, "n")))).alias("counts"))


def duplicate_rows(df: DataFrame, name: str = "copies") -> DataFrame:
    """Distinct rows that occur at least twice, with their number of copies.
    Grouping by all columns treats NULLs as equal."""
    return (
        df.groupBy(*df.columns)
        .agg(F.count(F.lit(1)).alias(name))
        .where(F.col(name) > 1)
    )
