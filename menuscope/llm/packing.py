"""Packing documents into training sequences of several permitted lengths.

Each document is encoded, closed with an end token and placed by best fit: longest
first, into the open sequence with the least sufficient room. If none has room, a new
sequence is opened in the permitted length that costs least, where a length's price
is lowered by what its free room will be worth to later documents. At the end each
sequence shrinks to the shortest permitted length that holds its contents. Documents
longer than the longest length are cut into full sequences and a rest.

Documents are packed where they are read, about ``PACKED_TOGETHER`` tokens at a time,
so nothing is shuffled and memory stays bounded; the last sequences of each part
shrink to fit.

Defined cases: a NULL or empty text contributes its end token alone, so every row
appears; repeated rows are packed one by one; equal lengths keep their order.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from menuscope.llm.token_counts import END_TOKEN, default_vocabulary, vocabulary
from menuscope.sources.tables import read_table

LENGTHS = (512, 1024, 2048, 4096)
FILLED = 0.95
PACKED_TOGETHER = 1_000_000  # tokens


def training_cost(length: int) -> float:
    """Relative cost of one sequence: a fixed part, one per token, and attention."""
    return 32 + length + length * length / 32768


def best_fit(
    sizes: list[int], lengths: tuple[int, ...] = LENGTHS, cost: Callable[[int], float] = training_cost
) -> list[tuple[int, list[int]]]:
    """Bins ``(length, items)`` for items of the given sizes, none above the longest length."""
    lengths = tuple(sorted(lengths))
    worth = FILLED * min(cost(n) / n for n in lengths)
    bins: list[tuple[int, list[int]]] = []
    room: list[tuple[int, int]] = []  # free tokens and bin, sorted
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        size = sizes[item]
        if (at := bisect_left(room, (size, -1))) < len(room):
            free, chosen = room.pop(at)
        else:
            free = min((n for n in lengths if n >= size), key=lambda n: cost(n) - worth * (n - size))
            chosen = len(bins)
            bins.append((free, []))
        bins[chosen][1].append(item)
        if free > size:
            insort(room, (free - size, chosen))
    used = [sum(sizes[i] for i in items) for _, items in bins]
    return [(next(n for n in lengths if n >= total), items) for total, (_, items) in zip(used, bins)]


def pack(docs: DataFrame, path: str, lengths: tuple[int, ...] = LENGTHS) -> DataFrame:
    """One row per sequence: its permitted length, the tokens, and for each piece the
    document, where the piece starts in the sequence and where in the document."""

    def sequences(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, longest = vocabulary(path), max(lengths)
        pieces, held = [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"]):
                tokens = np.append(words.encode(text or ""), np.int32(END_TOKEN))
                pieces += [(None if pd.isna(doc_id) else int(doc_id), i, tokens[i : i + longest]) for i in range(0, len(tokens), longest)]
                held += len(tokens)
                if held >= PACKED_TOGETHER:
                    yield packed(pieces)
                    pieces, held = [], 0
        yield packed(pieces)

    def packed(pieces: list[tuple[int | None, int, np.ndarray]]) -> pd.DataFrame:
        rows = []
        for length, items in best_fit([len(p[2]) for p in pieces], lengths):
            parts = [pieces[i] for i in items]
            ends = np.cumsum([len(p[2]) for p in parts])
            starts = [0, *ends[:-1].tolist()]
            tokens = np.concatenate([p[2] for p in parts])
            rows.append((length, int(ends[-1]), [p[0] for p in parts], starts, [p[1] for p in parts], tokens))
        return pd.DataFrame(rows, columns=["length", "n_tokens", "doc_ids", "starts", "doc_offsets", "tokens"])

    return docs.select("doc_id", "text").mapInPandas(
        sequences,
        "length int, n_tokens int, doc_ids array<long>, starts array<int>, doc_offsets array<int>, tokens array<int>",
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as packed training sequences."""
    return pack(read_table(spark, tables_dir, "documents"), default_vocabulary())
