"""The corpus pipeline: raw documents to packed training sequences.

Each stage takes the documents its predecessor kept, as a stored table, and decides on
all of them: quality rules drop poor text, near copies are reduced to one document,
documents with benchmark items go, secrets are masked, and the rest is packed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from menuscope.llm import decontaminate, packing, quality_rules, secret_links, simhash
from menuscope.llm.common import written
from menuscope.llm.token_counts import default_vocabulary
from menuscope.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return quality_rules.keep_good(docs, read_table(spark, tables_dir, "labels"))


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return simhash.keep_one(docs)


def unleaked_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return decontaminate.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def masked_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return secret_links.mask_secrets(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return packing.pack(docs, default_vocabulary())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark decontamination", unleaked_documents),
    ("secret masking", masked_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is stored and read again."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
