"""Cleaning of raw listing records.

Raw records carry every field as scraped text. Cleaning parses price and
rating to doubles, keeps only rows where both are real numbers, and trims
the text fields of outer spaces. Rows it drops are kept apart, with the
reason, so data quality can be tracked. All work is column expressions in one
projection and one filter, so it runs inside whole-stage code generation and
needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from menuscope.functions.numbers import (
    fits_int32,
    is_decimal,
    parse_double,
    parse_int32,
    strip_white_space,
)
from menuscope.functions.text import trim_spaces
from menuscope.sources.tables import RAW_LISTING_COLUMNS

SENTINEL = "Invalid"
CLEAN_COLUMNS = ["name", "address", "location", "price", "rating"]


def _usable(c: Column) -> Column:
    """Parsed number present and not NaN."""
    return c.isNotNull() & ~F.isnan(c)


def clean_listings(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed, trimmed listings with numeric price and rating.

    Keeps every row whose price and rating both parse to a double that is
    neither NULL nor NaN (repeats and re-scrapes all stay). ``name``,
    ``address`` and ``location`` are trimmed of outer U+0020 spaces; NULL and
    ``Invalid`` locations are kept as they are. ``keep`` names extra raw
    columns to carry along (such as the scrape times).
    """
    parsed = raw.select(
        trim_spaces("name").alias("name"),
        trim_spaces("address").alias("address"),
        trim_spaces("location").alias("location"),
        parse_double("price").alias("price"),
        parse_double("rating").alias("rating"),
        *[F.col(k) for k in keep],
    )
    # Only NaN is above infinity. One comparison, as each one parses the text again.
    greatest = F.lit(float("inf"))
    return parsed.where((F.col("price") <= greatest) & (F.col("rating") <= greatest))


def listing_rejects(raw: DataFrame) -> DataFrame:
    """The raw rows that ``clean_listings`` drops, unchanged, plus ``reason``:
    ``'price'`` when the price does not give a usable number, else ``'rating'``.
    Clean rows plus rejects account for every input row exactly once."""
    price = parse_double("price")
    rating = parse_double("rating")
    reason = F.when(~_usable(price), F.lit("price")).when(~_usable(rating), F.lit("rating"))
    return raw.withColumn("reason", reason).where(F.col("reason").isNotNull())


def price_rating_as_double(raw: DataFrame) -> DataFrame:
    """Raw price and rating texts beside their parsed doubles."""
    return raw.select(
        "url",
        F.col("price").alias("price_raw"),
        parse_double("price").alias("price"),
        F.col("rating").alias("rating_raw"),
        parse_double("rating").alias("rating"),
    )


def votes_as_integer(raw: DataFrame) -> DataFrame:
    """Raw vote text beside the 32-bit vote count (fraction truncated, NULL for
    malformed or overflowing text)."""
    return raw.select("url", F.col("votes").alias("votes_raw"), parse_int32("votes").alias("votes"))


def numeric_field_audit(raw: DataFrame, fields=("price", "rating", "votes")) -> DataFrame:
    """Counts of missing, sentinel, NaN, unparsable and valid values per field.

    Each field's category is computed once per row in a projection (one
    pattern strip per value); a single global aggregate then counts all
    categories of all fields (partial aggregation on every task, one tiny
    merge), and the result is unpivoted to one row per field.
    """
    categories = []
    for f in fields:
        t = strip_white_space(f)
        if f == "votes":
            valid = is_decimal(t, exponent=False) & fits_int32(t)
        else:
            valid = is_decimal(t)
        categories.append(
            F.when(F.col(f).isNull(), "nulls")
            .when(t == F.lit(SENTINEL), "sentinel")
            .when(t == F.lit("NaN"), "nan")
            .when(valid, "valid")
            .otherwise("unparsable")
            .alias(f)
        )
    per_row = raw.select(*categories)
    aggs = []
    for f in fields:
        aggs.append(F.count(F.lit(1)).alias(f"{f}__rows"))
        for cat in ("nulls", "sentinel", "nan", "unparsable", "valid"):
            aggs.append(F.count(F.when(F.col(f) == cat, 1)).alias(f"{f}__{cat}"))
    wide = per_row.agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(f).alias("field"),
                    *[
                        F.col(f"{f}__{c}").alias(c)
                        for c in ("rows", "nulls", "sentinel", "nan", "unparsable", "valid")
                    ],
                )
                for f in fields
            ]
        )
    )
    return wide.select(stacked.alias("r")).select("r.*")


HIGHEST_RATING = 5


def repaired_listings(raw: DataFrame) -> DataFrame:
    """Every raw row, with shifted records put right, and whether it was ``repaired``.

    A comma inside an address can split it, which moves all later values one column to the
    right and loses the votes. Such a row has a rating above the scale, in truth its price,
    and no numeric price. The address is joined again and the other values move back.
    """
    shifted = F.coalesce((parse_double("rating") > HIGHEST_RATING) & ~F.isnan(parse_double("rating")), F.lit(False))
    shifted = shifted & parse_double("price").isNull()
    address = F.coalesce(F.concat("address", F.lit(", "), "location"), "address", "location")
    moved = {"location": "cuisine", "cuisine": "top_dishes", "top_dishes": "price", "price": "rating", "rating": "votes"}
    back = {"address": address, **{c: F.col(source) for c, source in moved.items()}, "votes": F.lit(None).cast("string")}
    flagged = raw.select(*RAW_LISTING_COLUMNS, shifted.alias("repaired"))
    return flagged.select(
        *[F.when(F.col("repaired"), back[c]).otherwise(F.col(c)).alias(c) if c in back else c for c in RAW_LISTING_COLUMNS],
        "repaired",
    )
