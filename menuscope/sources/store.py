"""Where jobs write their tables, models and stream state.

Jobs persist their outputs (clean listings, labelled tables, fitted models,
stream checkpoints) under one shared root. On a cluster that root is the
folder named by ``spark.checkpoint.dir``, which every executor can reach; it
is read from the session and never overridden. Only a local-mode session
without that setting gets a fresh private folder, so tests and single-machine
runs work out of the box.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

_ROOT_SUBDIR = "menuscope"
_COMPLETE = "_COMPLETE"  # readers of tables skip names that start with an underscore


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written tables: ``spark.checkpoint.dir``/menuscope."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
        base = tempfile.mkdtemp(prefix="menuscope-")
        spark.sparkContext.setCheckpointDir(base)
        spark.conf.set("spark.checkpoint.dir", base)
    return base.rstrip("/") + "/" + _ROOT_SUBDIR


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder to write to."""
    root = shared_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root + "/_rdd_checkpoints")
    return root


def _file_system(spark: SparkSession, path: str):
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location, location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, in whatever store Spark reads it from."""
    location, files = _file_system(spark, path)
    return files.exists(location) and files.getFileStatus(location).isDirectory()


def children(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder; none if it does not exist."""
    location, files = _file_system(spark, path)
    return [f.getPath().getName() for f in files.listStatus(location)] if files.exists(location) else []


def size_of(spark: SparkSession, path: str) -> int:
    """Bytes of a file, or of all files in a folder."""
    location, files = _file_system(spark, path)
    return files.getContentSummary(location).getLength()


def source_digest(spark: SparkSession, path: str, by_content: bool = False) -> str:
    """A short name for a table's source: its full path and, if asked for, the names, sizes
    and times of its files, so that a source that has changed gets another name."""
    location, files = _file_system(spark, path)
    facts = [files.makeQualified(location).toString()]
    if by_content:
        listing = files.listStatus(location)
        facts += sorted(f"{f.getPath().getName()} {f.getLen()} {f.getModificationTime()}" for f in listing)
    return hashlib.sha1("\n".join(facts).encode("utf-8")).hexdigest()[:12]


def _new_version(spark: SparkSession, kind: str, name: str) -> str:
    return f"{shared_root(spark)}/{kind}/{name}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def table_location(spark: SparkSession, name: str) -> str:
    """A new folder for a table. No run writes where another may be reading."""
    return _new_version(spark, "tables", name)


def model_location(spark: SparkSession, name: str) -> str:
    """A new folder for a fitted model."""
    return _new_version(spark, "models", name)


def publish(spark: SparkSession, path: str) -> str:
    """Mark a version as complete, which makes it the current one."""
    location, files = _file_system(spark, f"{path}/{_COMPLETE}")
    files.create(location, True).close()
    return path


def current_version(spark: SparkSession, kind: str, name: str) -> str:
    """The newest complete version of a table (``tables``) or model (``models``)."""
    folder = f"{shared_root(spark)}/{kind}/{name}"
    for version in sorted(children(spark, folder), reverse=True):
        if _COMPLETE in children(spark, f"{folder}/{version}"):
            return f"{folder}/{version}"
    raise FileNotFoundError(f"no complete version of {name} in {folder}")


def has_version(spark: SparkSession, kind: str, name: str) -> bool:
    """Whether a table or model has been stored under this name."""
    try:
        return bool(current_version(spark, kind, name))
    except FileNotFoundError:
        return False


def stream_location(spark: SparkSession, name: str, folder: str, pattern: str) -> str:
    """State folder of one stream job over one source; a new source gets a new
    folder, so a checkpoint is never resumed against different input. The source is
    named in full, so the folder a job is started from does not matter."""
    location, files = _file_system(spark, folder)
    source = f"{files.makeQualified(location).toString()}/{pattern}"
    digest = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return f"{shared_root(spark)}/streams/{name}/{digest}"


def write_table(df: DataFrame, spark: SparkSession, name: str, partition_by=None) -> DataFrame:
    """Write ``df`` as the new version of table ``name`` and return it as written.
    Reading it back cuts the lineage, so later steps start from stored files. Earlier
    versions stay, so results read from them remain valid, and a failed run changes
    nothing."""
    path = table_location(spark, name)
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(publish(spark, path))


def read_stored_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.read.parquet(current_version(spark, "tables", name))
