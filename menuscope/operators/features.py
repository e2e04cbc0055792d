"""Feature building: label dictionaries, one-hot positions, scaling.

A label dictionary maps each label to its frequency rank: the most frequent
label gets 0, ties go to the smaller label in code point order. This is the
order ``StringIndexer(stringOrderType="frequencyDesc")`` uses, but the
dictionary is built as a distributed table instead of an array on the
driver, so a column with millions of distinct names (restaurant names grow
with the catalogue) never passes through one machine. Lookups are equi-joins
that adaptive execution broadcasts when the dictionary is small.
"""

from __future__ import annotations

from pyspark.ml.feature import MinMaxScaler, Normalizer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from menuscope.sources import store

_POS_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def global_rank(df: DataFrame, order: list[Column], index_col: str) -> DataFrame:
    """Attach a dense 0-based position in ``order`` to every row (a distributed
    ``zipWithIndex``).

    The rows are range-partitioned and sorted by ``order``, each row gets its
    position inside its partition, and a table of per-partition row counts
    (one row per partition, so its broadcast is bounded by the partition count)
    turns that into a global position. The sorted rows are checkpointed so the
    two passes see the same partitioning. ``order`` must be a total order.
    """
    spark = df.sparkSession
    store.ensure_checkpoint_dir(spark)
    ordered = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint()
    with_pid = ordered.withColumn("_pid", F.shiftright("_mid", _POS_BITS))
    sizes = with_pid.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_off"),
    )
    pos = F.col("_mid") - F.shiftleft(F.col("_pid"), _POS_BITS)
    return (
        with_pid.join(F.broadcast(offsets), "_pid")
        .withColumn(index_col, (F.col("_off") + pos).cast("int"))
        .drop("_mid", "_pid", "_off")
    )


def label_dictionary(df: DataFrame, col: str, label: str | None = None) -> DataFrame:
    """Dictionary of the non-NULL values of ``col``: (label, index, frequency).

    ``index`` is the frequency rank (0 = most frequent, ties by label
    ascending); ``frequency`` is the number of rows carrying the label.
    """
    label = label or col
    counts = (
        df.where(F.col(col).isNotNull())
        .groupBy(F.col(col).alias(label))
        .agg(F.count(F.lit(1)).alias("frequency"))
    )
    ranked = global_rank(counts, [F.desc("frequency"), F.asc(label)], "index")
    return ranked.select(label, "index", "frequency")


def apply_dictionary(
    df: DataFrame,
    dictionary: DataFrame,
    col: str,
    index_col: str,
    unseen: str = "keep",
    label: str | None = None,
    n_labels=None,
) -> DataFrame:
    """Append ``index_col`` looked up from ``dictionary`` (exact label match).

    ``unseen`` decides what an unseen or NULL label gets: ``"keep"`` - one
    extra index equal to the label count; ``"last"`` - the last label's index
    (label count - 1), whose dropped one-hot vector is all zeros, so the value
    adds nothing to the features; ``"null"`` - NULL; ``"error"`` - the job
    fails, as ``StringIndexer`` does by default. ``n_labels`` is the
    dictionary size when already known (required for streaming input);
    otherwise it is a scalar subquery.
    """
    label = label or col
    lookup = dictionary.select(F.col(label).alias("_label"), F.col("index").alias("_index"))
    if n_labels is None:
        n_labels = dictionary.agg(F.count(F.lit(1))).scalar()
    elif isinstance(n_labels, int):
        n_labels = F.lit(n_labels)
    joined = df.join(lookup, F.col(col) == F.col("_label"), "left")
    idx = F.col("_index")
    if unseen == "keep":
        value = F.coalesce(idx, n_labels.cast("int"))
    elif unseen == "last":
        value = F.coalesce(idx, (n_labels - 1).cast("int"))
    elif unseen == "null":
        value = idx
    elif unseen == "error":
        value = F.when(idx.isNotNull(), idx).otherwise(
            F.raise_error(F.concat(F.lit(f"unseen label in {col}: "), F.coalesce(F.col(col), F.lit("NULL"))))
        )
    else:
        raise ValueError(f"unknown unseen policy {unseen!r}")
    return joined.withColumn(index_col, value.cast("int")).drop("_label", "_index")


def with_category_count(c: str, n_values: int) -> Column:
    """Mark an index column as nominal with ``n_values`` categories, so
    ``OneHotEncoder`` takes the width from metadata instead of scanning data."""
    return F.col(c).cast("double").alias(
        c, metadata={"ml_attr": {"type": "nominal", "num_vals": int(n_values), "name": c}}
    )


def one_hot_position(index: Column, n_labels: Column) -> tuple[Column, Column]:
    """Width and active position of a one-hot vector with the last label
    dropped: width L - 1; the 1 sits at the index, except for the last label,
    whose vector is all zeros (position NULL)."""
    width = (n_labels - 1).cast("int")
    active = F.when(index < n_labels - 1, index).cast("int")
    return width, active


def vector_columns(df: DataFrame, vector_col: str, names: list[str]) -> DataFrame:
    """Expand a short dense vector into one double column per element."""
    arr = vector_to_array(vector_col)
    return df.select("*", *[arr[i].alias(n) for i, n in enumerate(names)])


def numeric_assembler(inputs=("location_index", "price", "rating"), out="features") -> VectorAssembler:
    return VectorAssembler(inputCols=list(inputs), outputCol=out)


def standard_scaler(inp="features", out="scaled") -> StandardScaler:
    """Divide each feature by its sample standard deviation, without centring
    (a zero deviation gives 0.0)."""
    return StandardScaler(inputCol=inp, outputCol=out, withStd=True, withMean=False)


def l1_normalizer(inp="features", out="normalized") -> Normalizer:
    """Divide each vector by the sum of its absolute values."""
    return Normalizer(inputCol=inp, outputCol=out, p=1.0)


def min_max_scaler(inp="scaled", out="min_max") -> MinMaxScaler:
    """Rescale each feature to [0, 1]; a constant feature becomes 0.5."""
    return MinMaxScaler(inputCol=inp, outputCol=out)
