"""Merging re-scrapes into one current record per listing.

A listing url is scraped again and again, and whole rows can arrive twice.
The current record of a url is the one with the latest ``scraped_at``, ties
broken by the latest ``landed_at``. The maximum of a struct led by those two is an
ordinary aggregate, so each task keeps only its own latest row per url before
the shuffle (map-side combine), and merging is associative, commutative and
idempotent: batches can be applied in any order, or twice, with the same
result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from menuscope.functions.numbers import parse_double
from menuscope.functions.text import trim_spaces
from menuscope.sources.tables import RAW_LISTING_COLUMNS


SKETCH_BITS = 14  # 2^14 registers: a standard error under 1%


def monday(time: str) -> Column:
    """The Monday, in UTC, of the week of a time."""
    day = F.floor(F.unix_micros(time) / 86_400_000_000).cast("int")
    return F.date_from_unix_date(day - F.pmod(day + 3, F.lit(7)))  # day 0 was a Thursday


def latest_per_key(df: DataFrame, key: str, order=("scraped_at", "landed_at")) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` tuple. The
    remaining columns extend the ordering, so even rows tied on ``order`` merge
    to the same winner whatever the batch order (NULL ranks lowest)."""
    rest = [c for c in df.columns if c not in order and c != key]
    latest = F.max(F.struct(*order, *rest)).alias("_r")
    return df.groupBy(key).agg(latest).select(key, "_r.*").select(*df.columns)


def current_listings(raw: DataFrame) -> DataFrame:
    """One current record per url, newest scrape winning; columns unchanged."""
    return latest_per_key(raw.select(*RAW_LISTING_COLUMNS), "url")


def merge_batches(batches) -> DataFrame:
    """Upsert a sequence of batches (or a current table followed by batches)
    into one current table. Order and repetition of batches do not matter."""
    unioned = reduce(lambda x, y: x.unionByName(y), batches)
    return current_listings(unioned)


VERSIONED = ["name", "address", "location", "cuisine", "top_dishes", "price", "rating", "votes"]


def scrapes(raw: DataFrame) -> DataFrame:
    """One row per (url, scraped_at): the last landed, then the greatest by its fields. It
    can be applied to its own result and more rows, in any order, as often as wanted."""
    last = F.max(F.struct("landed_at", *VERSIONED)).alias("s")
    return raw.groupBy("url", "scraped_at").agg(last).select("url", "scraped_at", "s.*")


def versions(scraped: DataFrame) -> DataFrame:
    """The versions of each listing, from its scrapes: a new one begins when any field
    differs from the scrape before. The last one is still valid (``valid_to`` NULL)."""
    by_time = Window.partitionBy("url").orderBy("scraped_at")
    trimmed = scraped.select("url", "scraped_at", F.struct(*[trim_spaces(c).alias(c) for c in VERSIONED]).alias("fields"))
    before = F.lag("fields").over(by_time)
    opened = trimmed.withColumn("opens", F.when(before.isNull() | ~before.eqNullSafe(F.col("fields")), 1).otherwise(0))
    numbered = opened.withColumn("version", F.sum("opens").over(by_time).cast("int"))
    grouped = numbered.groupBy("url", "version").agg(
        F.min("scraped_at").alias("valid_from"), F.count(F.lit(1)).alias("scrapes"), F.first("fields").alias("fields")
    )
    valid_to = F.lead("valid_from").over(Window.partitionBy("url").orderBy("version"))
    return grouped.select("url", "version", "valid_from", valid_to.alias("valid_to"), "scrapes", "fields.*")


def name_sketches(raw: DataFrame) -> DataFrame:
    """A sketch of the distinct names of each week, by the Monday of the scrape."""
    named = raw.select(monday("scraped_at").alias("week"), trim_spaces("name").alias("name")).where("name <> ''")
    return named.groupBy("week").agg(F.hll_sketch_agg("name", F.lit(SKETCH_BITS)).alias("names"))


def merged_sketches(sketches: DataFrame) -> DataFrame:
    """One sketch per week from several; repeated ones change nothing."""
    return sketches.groupBy("week").agg(F.hll_union_agg("names").alias("names"))


def names_by_span(sketches: DataFrame) -> DataFrame:
    """Distinct names in every span of weeks, from one sketch per week. For each first week
    the sketches after it are joined one by one, each step giving one span."""
    weeks = F.lit([r.week for r in sketches.select("week").orderBy("week").collect()]).cast("array<date>")
    starts = sketches.select("week", "names", F.explode(F.filter(weeks, lambda w: w <= F.col("week"))).alias("from_week"))
    so_far = Window.partitionBy("from_week").orderBy("week").rowsBetween(Window.unboundedPreceding, 0)
    union = F.hll_union_agg("names").over(so_far)
    return starts.withColumn("u", union).select("from_week", F.col("week").alias("to_week"), F.hll_sketch_estimate("u").alias("names"))


def rating_trend(raw: DataFrame) -> DataFrame:
    """Ratings per trimmed locality and week of the scrape (its Monday, in UTC).

    Rows of one url and scrape time are one scrape, the last landed. ``rescrapes`` counts
    scrapes of a url that had a rating before; ``avg_before`` and ``avg_after`` are their
    mean ratings then and now. Scrapes without a numeric rating are left out.
    """
    fields = ["landed_at", "name", "address", "location", "cuisine", "top_dishes", "price", "rating"]
    scrapes = raw.groupBy("url", "scraped_at").agg(F.max(F.struct(*fields)).alias("s"))
    rated = scrapes.select("url", "scraped_at", trim_spaces("s.location").alias("location"), parse_double("s.rating").alias("rating"))
    rated = rated.where("rating is not null and not isnan(rating)")
    before = F.lag("rating").over(Window.partitionBy("url").orderBy("scraped_at"))
    return (
        rated.select("location", monday("scraped_at").alias("week"), "rating", before.alias("before"))
        .groupBy("location", "week")
        .agg(
            F.count(F.lit(1)).alias("scrapes"),
            F.avg("rating").alias("avg_rating"),
            F.count("before").alias("rescrapes"),
            F.avg("before").alias("avg_before"),
            F.avg(F.when(F.col("before").isNotNull(), F.col("rating"))).alias("avg_after"),
        )
    )
