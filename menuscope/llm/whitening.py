"""Whitening of embeddings: their leading principal components, each scaled to variance one.

Vectors become whole numbers, and every distinct one counts once, so copies don't bend the
axes. Spark adds up the sums and then the centred products; the covariance that reaches the
driver is as wide as a vector, whatever the number of rows.

Its leading eigenvalues are found by slicing the spectrum. The signs of the pivots of
``LDL' = V - s I`` tell how many eigenvalues lie above ``s``, so bisection closes in on the
k-th one until no other is near. Rayleigh quotient iteration then converges cubically, and
two last counts, just below and just above the result, certify that it is the k-th.

Defined cases: rows whose vector is NULL, empty or holds NULL or non-finite components are
left out, as are those whose length differs from that of the lowest id. A component
without variance is left out, so few or equal vectors give fewer components or none.
``deviation`` is NULL where it does not fit a long. Repeated rows are each returned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from menuscope.llm.common import written
from menuscope.llm.vectors import HIGHEST, of_one_length, summed, whole_numbers
from menuscope.sources.tables import read_table

SCALE = 256
COMPONENTS = 4
_NOTHING = 1e-12  # share of the variance below which a component has none


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix lie above ``shift``: as many as the
    pivots of its elimination that are positive."""
    left = matrix - shift * np.eye(len(matrix))
    least = np.finfo(float).eps * max(1e-300, np.abs(matrix).max())
    above = 0
    for _ in range(len(matrix)):
        pivot = left[0, 0] if abs(left[0, 0]) > least else -least
        above += pivot > 0
        left = left[1:, 1:] - np.outer(left[1:, 0], left[0, 1:] / pivot)
    return above


def _refined(matrix: np.ndarray, shift: float, found: np.ndarray) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from the eigenvalue nearest ``shift``, at right angles to
    the vectors already ``found``."""
    size = np.abs(matrix).max()
    vector = np.random.default_rng(len(found)).normal(size=len(matrix))
    for step in range(30):
        vector = vector - found.T @ (found @ vector)
        vector /= np.linalg.norm(vector)
        value = float(vector @ matrix @ vector)
        if np.linalg.norm(matrix @ vector - value * vector) <= 1e-14 * size * len(matrix):
            break
        near = shift if step < 3 else value
        try:
            vector = np.linalg.solve(matrix - near * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            vector = np.linalg.solve(matrix - (near + 1e-15 * size) * np.eye(len(matrix)), vector)
    return value, vector


def leading_components(matrix: np.ndarray, count: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """The highest eigenvalues of a covariance, falling, and their unit vectors as rows."""
    values, vectors = [], np.zeros((0, len(matrix)))
    top = float(np.abs(matrix).sum(axis=1).max()) if len(matrix) else 0.0
    slack = 1e-12 * top
    for k in range(1, min(count, len(matrix)) + 1):
        low, high = -slack, top + slack  # the k-th eigenvalue lies between
        if count_above(matrix, _NOTHING * np.trace(matrix)) < k:
            break
        while True:
            middle = (low + high) / 2
            if count_above(matrix, middle) >= k:
                low = middle
            else:
                high = middle
            alone = count_above(matrix, low) == k and count_above(matrix, high) == k - 1
            if high - low > slack and not (alone and high - low < 1e-3 * high):
                continue
            value, vector = _refined(matrix, (low + high) / 2, vectors)
            certain = count_above(matrix, value - slack) >= k > count_above(matrix, value + slack)
            if certain or high - low <= slack:
                break
        vector = vector * np.sign(vector[np.argmax(np.abs(vector))])
        values, vectors = [*values, value], np.vstack([vectors, vector])
    return np.array(values), vectors


class Whitening:
    """What was learnt from ``n`` distinct vectors: their sums, axes and variances."""

    def __init__(self, n: int, sums: np.ndarray, values: np.ndarray, axes: np.ndarray, total: float):
        self.n, self.sums, self.values, self.axes, self.total = n, sums, values, axes, total
        self.identity_error = 0.0

    def whiten(self, whole: np.ndarray) -> np.ndarray:
        return (whole - self.sums / self.n) @ self.axes.T / np.sqrt(self.values)

    def deviation(self, whole: np.ndarray) -> list[int | None]:
        """Exact sum of ``(n x - sum)^2`` for every row."""
        apart = self.n * int(np.abs(whole).max(initial=0)) + int(np.abs(self.sums).max(initial=0))
        if apart * apart * whole.shape[1] < 1 << 63:
            return ((self.n * whole - self.sums) ** 2).sum(axis=1).tolist()
        exact = ((self.n * whole.astype(object) - self.sums.astype(object)) ** 2).sum(axis=1)
        return [d if d < 1 << 63 else None for d in exact]


def fit_whitening(rows: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Learn from the distinct whole-number vectors of ``embedding``; None without rows."""
    whole = F.transform("embedding", lambda c: F.greatest(F.least(F.floor(c.cast("double") * SCALE), F.lit(HIGHEST)), F.lit(-HIGHEST)).cast("int"))
    distinct = written(rows.select(whole.alias("x")).distinct(), "distinct-vectors")

    def counted(x: pd.Series) -> np.ndarray:
        return np.r_[len(x), whole_numbers(x, 1).sum(axis=0)]

    total = summed(distinct, "x", counted, "long")
    if not len(total):
        return None
    n, sums = int(total[0]), total[1:]

    def products(x: pd.Series) -> np.ndarray:
        centred = whole_numbers(x, 1) - sums / n
        return centred.T @ centred

    matrix = summed(distinct, "x", products, "double").reshape(len(sums), -1) / n
    matrix = (matrix + matrix.T) / 2
    values, axes = leading_components(matrix, components)
    learnt = Whitening(n, sums, values, axes, float(np.trace(matrix)))

    def whitened(x: pd.Series) -> np.ndarray:
        white = learnt.whiten(whole_numbers(x, 1))
        return np.vstack([white.sum(axis=0), white.T @ white])

    if len(values):
        moments = summed(distinct, "x", whitened, "double").reshape(-1, len(values)) / n
        covariance = moments[1:] - np.outer(moments[0], moments[0])
        learnt.identity_error = float(np.abs(covariance - np.eye(len(values))).max())
    return learnt


def whiten(rows: DataFrame, learnt: Whitening) -> DataFrame:
    """``vec_id, component, deviation, whitened`` for every row and component."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        k = len(learnt.values)
        for batch in batches:
            if len(batch) and k:
                whole = whole_numbers(batch["embedding"], SCALE)
                yield pd.DataFrame(
                    {
                        "vec_id": batch["vec_id"].repeat(k),
                        "component": np.tile(np.arange(1, k + 1), len(batch)),
                        "deviation": pd.array(learnt.deviation(whole), dtype="Int64").repeat(k),
                        "whitened": learnt.whiten(whole).ravel(),
                    }
                )

    kind = rows.schema["vec_id"].dataType.simpleString()
    return rows.select("vec_id", "embedding").mapInPandas(run, f"vec_id {kind}, component int, deviation long, whitened double")


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The leading whitened components of every usable embedding, with what they explain."""
    rows, _ = of_one_length(read_table(spark, tables_dir, "embeddings"), "embedding", "vec_id")
    learnt = fit_whitening(rows)
    if learnt is None:
        learnt = Whitening(0, np.zeros(0), np.zeros(0), np.zeros((0, 0)), 1.0)
    shares = F.lit((learnt.values / learnt.total).tolist()).cast("array<double>")
    return whiten(rows, learnt).select(
        "vec_id",
        "component",
        F.lit(learnt.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("component") - 1).alias("explained"),
        F.lit(learnt.identity_error).alias("identity_error"),
    )
