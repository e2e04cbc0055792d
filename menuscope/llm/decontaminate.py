"""Benchmark decontamination: documents that contain a test item's text.

A document contains an item when it holds at least ``CONTAINED`` of the item's distinct
five-word shingles. Items are short and documents long, so their similarity as sets
is near zero, and containment is searched instead. Every item keeps the smallest
hashes of its shingles as a MinHash sketch, and the sketch's length follows the
item's size: one more than the shingles that may be missing. A document that contains
the item therefore holds at least one hash of the sketch, whatever its own length, and
no containment is lost. Documents that meet a sketch are then verified by counting the
item's shingles in them, as text.

Defined cases: case and punctuation do not matter; a NULL text, and one of fewer than
five words, has no shingles and matches nothing; repeated rows count once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from menuscope.llm.common import let, row_key, written
from menuscope.sources.tables import read_table

SHINGLE_WORDS = 5
CONTAINED = 0.8


def _shingles(text: Column, make: Callable[..., Column]) -> Column:
    """Distinct runs of five words, each made into one value."""

    def runs(w: Column) -> Column:
        starts = F.slice(w, F.lit(1), F.greatest(F.size(w) - (SHINGLE_WORDS - 1), F.lit(0)))
        return F.array_distinct(F.transform(starts, lambda x, i: make(x, *[F.get(w, i + k) for k in range(1, SHINGLE_WORDS)])))

    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    return let(words, runs)


def _joined(*words: Column) -> Column:
    return F.concat_ws(" ", *words)


def contained_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``_key, doc_id, item_id, n_shingles, n_shared`` for every document and item it contains."""
    texts = items.select("item_id", _shingles(F.col("text"), _joined).alias("s")).distinct()
    texts = texts.where(F.size("s") > 0).select(
        "item_id", "s", F.size("s").alias("n"), F.ceil(F.size("s") * CONTAINED).cast("int").alias("needed")
    )
    hashes = F.sort_array(F.transform("s", lambda s: F.xxhash64(s)))
    sketches = written(
        texts.select(F.explode(F.slice(hashes, F.lit(1), F.col("n") - F.col("needed") + 1)).alias("h")).distinct(), "sketches"
    )
    hashed = docs.select(
        row_key(docs).alias("_key"),
        F.explode(_shingles(docs["text"], lambda *w: F.xxhash64(_joined(*w)))).alias("h"),
    )
    candidates = written(hashed.join(sketches, "h").select("_key").distinct(), "candidates")
    shingles = written(
        texts.select("item_id", F.xxhash64("s").alias("version"), "n", "needed", F.explode("s").alias("shingle")), "item-shingles"
    )
    return (
        docs.select("doc_id", "text", row_key(docs).alias("_key"))
        .join(candidates, "_key", "left_semi")
        .select("_key", "doc_id", F.explode(_shingles(F.col("text"), _joined)).alias("shingle"))
        .join(shingles, "shingle")
        .groupBy("_key", "doc_id", "item_id", "version", "n", "needed")
        .agg(F.count_distinct("shingle").alias("n_shared"))
        .where("n_shared >= needed")
        .select("_key", "doc_id", "item_id", F.col("n").alias("n_shingles"), "n_shared")
    )


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that contain no item."""
    found = contained_items(docs, items).select(F.col("_key").alias("_contaminated")).distinct()
    return docs.join(found, row_key(docs) == F.col("_contaminated"), "left_anti")


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and the share found."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = contained_items(docs, read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "item_id", "n_shingles", "n_shared", (F.col("n_shared") / F.col("n_shingles")).alias("containment"))
