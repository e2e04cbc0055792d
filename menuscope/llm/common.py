"""Helpers shared by the corpus operations."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from menuscope.sources import store

# ASCII white space: words are what stands between it.
WORD_GAP = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is computed once per row even where
    ``body`` uses it inside a lambda."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """The words of a text, in order; none for NULL."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), WORD_GAP), lambda w: w != "")


def row_key(docs: DataFrame) -> Column:
    """A key that only rows with the same id and text share; never NULL."""
    text = F.coalesce(docs["text"], F.lit(""))
    return F.concat_ws(" ", F.coalesce(docs["doc_id"].cast("string"), F.lit("none")), F.length(text), F.xxhash64(text))


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a Parquet table in a new folder of the shared store. Later steps
    start from its files, so a lost executor costs no recomputation of the plan."""
    spark = df.sparkSession
    path = f"{store.shared_root(spark)}/llm/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
