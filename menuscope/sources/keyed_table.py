"""Stored tables that take batches of changes by key.

Rows are dealt to buckets by a hash of their key, each bucket in a folder of its own. A
merge reads and rewrites only the buckets that its batch touches, then publishes a list of
the current folders: a reader sees the table before the merge or after it, never between,
and a merge that fails changes nothing. One job merges into a table at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from menuscope.sources import store

BUCKET_BYTES = 64 << 20
MOST_BUCKETS = 1 << 16


def buckets_for(spark: SparkSession, path: str) -> int:
    """Buckets for a table about as large as the files at ``path``, so that one fits a task."""
    return max(8, min(MOST_BUCKETS, -(-store.size_of(spark, path) // BUCKET_BYTES)))


@contextmanager
def shuffled_in(spark: SparkSession, parts: int) -> Iterator[None]:
    """Shuffle in at least so many partitions for a while, so that those of a large table are
    not larger than those of a small one."""
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, max(parts, int(before)))
    try:
        yield
    finally:
        spark.conf.set(name, before)


class KeyedTable:
    """A table named ``name`` in the shared store, split by ``key`` when first written."""

    def __init__(self, spark: SparkSession, name: str, key: str, buckets: int = 8):
        self._spark, self._name, self._key, self._buckets = spark, name, key, buckets

    def _folders(self) -> dict[int, str]:
        """The current folder of each bucket, and under -1 the number of buckets."""
        try:
            listed = store.read_stored_table(self._spark, self._name)
        except FileNotFoundError:
            return {}
        return {r.bucket: r.folder for r in listed.collect()}

    def _rows(self, folders: list[str], like: DataFrame) -> DataFrame:
        return self._spark.read.schema(like.schema).parquet(*folders) if folders else like.limit(0)

    def read(self) -> DataFrame:
        """The whole table as of the last merge."""
        folders = [f for b, f in self._folders().items() if b >= 0]
        if not folders:
            raise FileNotFoundError(f"nothing has been merged into {self._name}")
        return self._spark.read.parquet(*folders)

    def merge(self, batch: DataFrame, combine: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply a batch and return the whole table. ``combine`` turns stored and new rows,
        in one table, into the rows to store; it must keep the columns and join rows of
        equal keys only."""
        folders = self._folders()
        n = int(folders.pop(-1, self._buckets))
        bucket = F.pmod(F.xxhash64(self._key), F.lit(n)).cast("int")
        touched = sorted(r.b for r in batch.select(bucket.alias("b")).distinct().collect())
        stored = self._rows([folders[b] for b in touched if b in folders], batch)
        if touched:
            merged = combine(stored.unionByName(batch)).withColumn("_bucket", bucket)
            data = store.table_location(self._spark, f"{self._name}_rows")
            # Few buckets hashed to few tasks would leave some with several whole buckets;
            # rebalancing splits a large bucket over tasks and files instead.
            with shuffled_in(merged.sparkSession, self._buckets):
                merged.hint("rebalance", "_bucket").write.partitionBy("_bucket").parquet(data)
            folders |= {b: f"{data}/_bucket={b}" for b in touched}
            listed = [(-1, str(n)), *folders.items()]
            table = self._spark.createDataFrame(listed, "bucket int, folder string").coalesce(1)
            store.write_table(table, self._spark, self._name)
        return self._rows(list(folders.values()), batch)
