"""Quality scores from a factorisation machine.

A text is described by its hashed words, by statistics of its structure and by its
recorded length. A factorisation machine weighs every feature and every pair of
features, a pair by the product of two short vectors, so pairs never seen together
still get a weight. The identity ``sum of pairs = (square of sum - sum of squares) / 2``
scores a text in time linear in its features.

The model learns on the driver from at most ``MAX_EXAMPLES`` labelled documents, taken
in the order of a hash of their id, whose features are made by the executors. It then
scores every document where it is read.

Defined cases: a NULL or empty text has no words and zero statistics, and gets the
score of such a text; several labels of one document count as their mean; with no
labels every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from menuscope.sources.tables import read_table

BUCKETS = 1 << 15
FACTORS = 8
MAX_EXAMPLES = 8_000
EPOCHS = 8
RATE = 0.1
THRESHOLD = 0.7
HELD_OUT = 2  # remainder of crc32(doc_id) by 4 that is kept from training
_CHUNK = 1_000
_LETTERS = bytes(range(65, 91)) + bytes(range(97, 123)) + bytes(range(128, 256))


def _structure(text: bytes, words: list[bytes], n_chars: float) -> list[float]:
    """Shares and sizes, each between 0 and about 1, of how a text is built."""
    if not words:
        return [0.0] * 8
    lines = [line for line in text.split(b"\n") if line.strip()]
    n, letters = len(text), len(text) - len(text.translate(None, _LETTERS))
    return [
        letters / n,
        (n - len(text.translate(None, bytes(range(65, 91))))) / n,
        (n - len(text.translate(None, b"0123456789"))) / n,
        (n - len(text.translate(None, b"!#$%&()*+-/:;<=>?@[]^_{|}~"))) / n,
        len(set(words)) / len(words),
        len(set(lines)) / len(lines),
        min(1.0, n / len(words) / 20),
        np.log1p(max(0.0, n_chars)) / 12,
    ]


STRUCTURE = 8
WIDTH = BUCKETS + STRUCTURE


def features(texts: pd.Series, n_chars: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row number, feature and value of every non-zero entry, in row order. The word
    counts of a text are damped and scaled to length one."""
    hashed, structure = [], np.zeros((len(texts), STRUCTURE))
    for i, (text, size) in enumerate(zip(texts, n_chars.fillna(0))):
        raw = (text or "").encode("utf-8", "replace")
        words = raw.lower().split()
        structure[i] = _structure(raw, words, size)
        hashed.append(np.fromiter(map(crc32, words), np.int64, len(words)) % BUCKETS + i * WIDTH)
    cells, counts = np.unique(np.concatenate(hashed), return_counts=True)
    row, damped = cells // WIDTH, np.sqrt(counts)
    norm = np.sqrt(np.bincount(row, damped**2, len(texts)))
    own = np.arange(len(texts)).repeat(STRUCTURE), np.tile(np.arange(BUCKETS, WIDTH), len(texts))
    rows, columns = np.r_[row, own[0]], np.r_[cells % WIDTH, own[1]]
    order = np.argsort(rows, kind="stable")
    return rows[order], columns[order], np.r_[damped / norm[row], structure.ravel()][order]


class FactorisationMachine:
    def __init__(self, seed: int = 0):
        self.bias, self.weight = 0.0, np.zeros(WIDTH)
        self.factor = np.random.default_rng(seed).normal(0, 0.05, (WIDTH, FACTORS))

    def score(self, row: np.ndarray, column: np.ndarray, value: np.ndarray, n: int) -> np.ndarray:
        """Probability for each of ``n`` rows; every row has entries, in row order."""
        return self._forward(np.searchsorted(row, np.arange(n)), column, value)[0]

    def _forward(self, starts, column, value):
        scaled = self.factor[column] * value[:, None]
        total = np.add.reduceat(scaled, starts)
        pairs = (total**2 - np.add.reduceat(scaled**2, starts)).sum(axis=1) / 2
        margin = self.bias + np.add.reduceat(self.weight[column] * value, starts) + pairs
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30))), total, scaled

    def fit(self, rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int = EPOCHS, seed: int = 0) -> None:
        """Logistic loss by mini-batches, each weight with its own falling step size."""
        order, seen = np.random.default_rng(seed), [1e-8, np.full(WIDTH, 1e-8), np.full((WIDTH, FACTORS), 1e-8)]
        for _ in range(epochs):
            for batch in np.array_split(order.permutation(len(rows)), max(1, len(rows) // 64)):
                sizes = np.array([len(rows[i][0]) for i in batch])
                column, value = (np.concatenate([rows[i][k] for i in batch]) for k in (0, 1))
                row = np.arange(len(batch)).repeat(sizes)
                score, total, scaled = self._forward(np.r_[0, np.cumsum(sizes)[:-1]], column, value)
                error = (score - labels[batch]) / len(batch)
                slope = error[row] * value
                used, at = np.unique(column, return_inverse=True)
                by_weight = np.bincount(at, slope) + 1e-6 * self.weight[used]
                pull = slope[:, None] * (total[row] - scaled)
                by_factor = np.stack([np.bincount(at, pull[:, k]) for k in range(FACTORS)], axis=1) + 1e-6 * self.factor[used]
                seen[0] += error.sum() ** 2
                seen[1][used] += by_weight**2
                seen[2][used] += by_factor**2
                self.bias -= RATE * error.sum() / np.sqrt(seen[0])
                self.weight[used] -= RATE * by_weight / np.sqrt(seen[1][used])
                self.factor[used] -= RATE / 4 * by_factor / np.sqrt(seen[2][used])


def held_out() -> Column:
    """Whether a document is kept from training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == HELD_OUT, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> FactorisationMachine:
    """A model of ``quality``, learnt from labelled documents that are not held out."""
    examples = (
        labels.where("doc_id is not null and quality is not null")
        .where(~held_out())
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), _CHUNK):
                part = batch.iloc[i : i + _CHUNK]
                row, column, value = features(part["text"], part["n_chars"])
                cuts = np.searchsorted(row, np.arange(1, len(part)))
                yield pd.DataFrame(
                    {
                        "doc_id": part["doc_id"].to_numpy(),
                        "label": part["label"].to_numpy(),
                        "column": np.split(column.astype(np.int32), cuts),
                        "value": np.split(value.astype(np.float32), cuts),
                    }
                )

    rows = (
        docs.select("doc_id", "text", "n_chars")
        .join(F.broadcast(examples), "doc_id")
        .mapInPandas(describe, "doc_id long, label double, column array<int>, value array<float>")
        .toPandas()
        .sort_values("doc_id", kind="stable")
    )
    model = FactorisationMachine()
    if len(rows):
        pairs = [(np.asarray(c), np.asarray(v, dtype=float)) for c, v in zip(rows["column"], rows["value"])]
        model.fit(pairs, rows["label"].to_numpy())
    else:
        model.factor[:] = 0
    return model


def score(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """``doc_id, score`` for every document."""

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), _CHUNK):
                part = batch.iloc[i : i + _CHUNK]
                found = model.score(*features(part["text"], part["n_chars"]), len(part))
                yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy(), "score": found})

    return docs.select("doc_id", "text", "n_chars").mapInPandas(scored, "doc_id long, score double")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score and predicted label of every document."""
    docs = read_table(spark, tables_dir, "documents")
    scores = score(docs, train(docs, read_table(spark, tables_dir, "labels")))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
