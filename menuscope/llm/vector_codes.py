"""Short codes for embedding vectors: each part of a vector is replaced by the number of
its nearest entry in a small codebook.

Vectors become whole numbers and are cut into equal parts. Each part has a codebook of at
most 64 entries, learnt by a fixed number of rounds: every vector's part goes to its
nearest entry, then entries move to the mean of what they got. Tasks add up their own
vectors, so a round brings only the sums for each entry to the driver.

The nearest entry is found by slicing and intersecting. In every dimension the entries are
sorted by their coordinate, and each place in that order carries a 64-bit mask of the entries
before it. The distance to a first guess is a radius: a nearer entry lies within it in every
dimension. Two look-ups give the mask of a dimension's range, and the masks of all
dimensions, ANDed, leave only the entries worth measuring. The result is exact.

Defined cases: rows whose vector is NULL, empty or holds NULL or non-finite components are
left out, as are those whose length differs from that of the lowest id. If a length cannot
be divided, zeros fill the last part. With fewer rows than entries, the codebooks are
smaller. Repeated rows count as often as they occur. Without rows the result is empty.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from menuscope.llm.common import written
from menuscope.llm.vectors import of_one_length, summed, whole_numbers
from menuscope.sources.tables import read_table

SCALE = 4096
PARTS = 8
ENTRIES = 16
ROUNDS = 6
_SALTS = 32


class Codebook:
    """The entries of one part, with their coordinates sorted in every dimension."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        order = np.argsort(entries, axis=0, kind="stable")
        self.sorted = np.take_along_axis(entries, order, axis=0)
        bits = np.left_shift(np.uint64(1), order.astype(np.uint64))
        # masks[i, d]: the i entries lowest in dimension d
        self.masks = np.concatenate([np.zeros((1, entries.shape[1]), np.uint64), np.bitwise_or.accumulate(bits, axis=0)])
        self.widest = int(np.argmax(self.sorted[-1] - self.sorted[0]))
        self.by_widest = order[:, self.widest]

    def candidates(self, points: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """A mask for each point: the entries within its radius in every dimension."""
        mask = np.full(len(points), ~np.uint64(0))
        for d in range(points.shape[1]):
            low = np.searchsorted(self.sorted[:, d], points[:, d] - radius, side="left")
            high = np.searchsorted(self.sorted[:, d], points[:, d] + radius, side="right")
            mask &= self.masks[high, d] & ~self.masks[low, d]
        return mask

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of every point's nearest entry, the lower if tied."""
        place = np.searchsorted(self.sorted[:, self.widest], points[:, self.widest])
        guess = self.by_widest[np.minimum(place, len(self.entries) - 1)]
        best = ((points - self.entries[guess]) ** 2).sum(axis=1)
        # Rounded up, so no entry as near as the guess is cut off.
        mask = self.candidates(points, np.ceil(np.sqrt(best.astype(np.float64))).astype(np.int64) + 1)
        number = guess.copy()
        for e in range(len(self.entries)):
            held = np.flatnonzero(mask >> np.uint64(e) & np.uint64(1))
            away = ((points[held] - self.entries[e]) ** 2).sum(axis=1)
            closer = (away < best[held]) | ((away == best[held]) & (e < number[held]))
            best[held[closer]], number[held[closer]] = away[closer], e
        return number, best


def _cut(vectors: pd.Series, parts: int) -> np.ndarray:
    """Whole-number vectors as (row, part, position)."""
    whole = whole_numbers(vectors, SCALE)
    width = -(-whole.shape[1] // parts)
    return np.pad(whole, ((0, 0), (0, width * parts - whole.shape[1]))).reshape(len(whole), parts, width)


def fit_codebooks(rows: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (part, entry, position) of ``vec_id, embedding``; they start as the
    parts of the vectors with the lowest ids."""
    if not 1 <= entries <= 64:
        raise ValueError("a codebook has 1 to 64 entries")
    order = [F.col("vec_id").isNull(), F.col("vec_id"), F.col("embedding")]
    first = rows.select("vec_id", "embedding").orderBy(*order).limit(entries).toPandas()
    if not len(first):
        return np.zeros((parts, 0, 0), dtype=np.int64)
    books = _cut(first["embedding"], parts).transpose(1, 0, 2)
    for _ in range(rounds):
        searched = [Codebook(b) for b in books]

        def gathered(vectors: pd.Series) -> np.ndarray:
            pieces = _cut(vectors, parts)
            out = np.zeros((*books.shape[:2], books.shape[2] + 1), dtype=np.int64)  # sums, then the count
            for p, book in enumerate(searched):
                number, _ = book.nearest(pieces[:, p])
                np.add.at(out[p], number, np.c_[pieces[:, p], np.ones(len(pieces), np.int64)])
            return out

        total = summed(rows, "embedding", gathered, "long").reshape(*books.shape[:2], -1)
        count = total[:, :, -1:]
        books = np.where(count > 0, total[:, :, :-1] // np.maximum(count, 1), books)
    return books


def encode(rows: DataFrame, books: np.ndarray) -> DataFrame:
    """``vec_id, label, code, error``: two hexadecimal digits for each part, and the squared
    distance between the vector and what its code stands for."""

    def coded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        searched = [Codebook(b) for b in books if len(b)]
        for batch in batches:
            if len(batch):
                pieces = _cut(batch["embedding"], len(books))
                found = [book.nearest(pieces[:, p]) for p, book in enumerate(searched)]
                digits = np.stack([number for number, _ in found], axis=1).astype(np.uint8)
                yield batch[["vec_id", "label"]].assign(code=[d.tobytes().hex() for d in digits], error=sum(e for _, e in found))

    kinds = ", ".join(f"{c} {rows.schema[c].dataType.simpleString()}" for c in ("vec_id", "label"))
    return rows.select("vec_id", "label", "embedding").mapInPandas(coded, f"{kinds}, code string, error long")


def with_label_error(coded: DataFrame) -> DataFrame:
    """``coded`` with the sum of ``error`` over all rows of the same label, NULL being one
    label. A label may hold most rows, so its rows are spread over several keys."""
    salt = F.pmod(F.xxhash64("vec_id", "code"), F.lit(_SALTS)).cast("int")
    totals = (
        coded.groupBy(F.col("label").alias("_label"))
        .agg(F.sum("error").alias("label_error"))
        .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))))
    )
    same = F.col("label").eqNullSafe(F.col("_label")) & (salt == F.col("_salt"))
    return coded.join(totals, same).drop("_label", "_salt")


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code and error of every usable embedding, and a digest of the codebooks."""
    rows, _ = of_one_length(read_table(spark, tables_dir, "embeddings"), "embedding", "vec_id")
    books = fit_codebooks(rows)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    coded = written(encode(rows, books), "vector-codes")
    return with_label_error(coded).select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
