"""Helpers for tables of embedding vectors."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HIGHEST = 1 << 27  # larger whole components are cut to this, so that their squares fit


def is_finite(vector: Column) -> Column:
    """Whether a vector is there, has components, and all of them are finite numbers."""
    infinite = F.lit(float("inf"))
    fine = F.forall(vector, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < infinite), F.lit(False)))
    return F.coalesce((F.size(vector) > 0) & fine, F.lit(False))


def of_one_length(rows: DataFrame, vector: str, key: str) -> tuple[DataFrame, int]:
    """The rows whose vector is finite and as long as that of the lowest key, and that length."""
    finite = rows.where(is_finite(F.col(vector)))
    first = finite.agg(F.min(F.struct(F.col(key).isNull(), F.col(key), F.size(vector).alias("n"))).alias("m")).first().m
    n = first.n if first else 0
    return finite.where(F.size(vector) == n), n


def whole_numbers(vectors: pd.Series, scale: int) -> np.ndarray:
    """Rows of integers: each component times ``scale``, rounded down."""
    return np.clip(np.floor(np.stack(vectors.to_numpy()).astype(np.float64) * scale), -HIGHEST, HIGHEST).astype(np.int64)


def summed(rows: DataFrame, column: str, measure: Callable[[pd.Series], np.ndarray], kind: str) -> np.ndarray:
    """The sum of an array that ``measure`` makes of each batch. Every task adds up its own
    batches, Spark adds up the tasks, and only one array reaches the driver."""

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            if len(batch):
                part = measure(batch[column]).ravel()
                total = part if total is None else total + part
        if total is not None:
            yield pd.DataFrame({"cell": np.arange(len(total)), "total": total})

    cells = rows.select(column).mapInPandas(partial, f"cell int, total {kind}").groupBy("cell").agg(F.sum("total").alias("total"))
    return cells.toPandas().sort_values("cell")["total"].to_numpy()
