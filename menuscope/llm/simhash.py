"""Near-duplicates by SimHash: documents whose 64-bit fingerprints differ in few bits.

A fingerprint holds, for each bit, what most of the document's four-word shingles
have there. Documents link when their fingerprints differ in at most ``max_bits``
bits, and components of links are groups of near copies.

Distinct fingerprints are first dealt to shards. The 64 bits form ``max_bits + 2``
blocks, so two fingerprints in reach agree in two whole blocks; each fingerprint
goes to the shard of every pair of its blocks, and these overlapping shards lose no
pair. Inside a shard a vantage-point tree splits fingerprints by their Hamming
distance from a chosen one, and the triangle bound tells which branches a search may
skip. A shard returns one link per fingerprint that has a partner, enough to join its
groups, never all pairs.

Defined cases: a text without words (NULL, empty, white space) has fingerprint zero
and links like any other; a row without id takes part and gets the smallest id of its
group, or NULL if no row there has one; repeated rows share one group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from menuscope.llm.common import written
from menuscope.llm.components import connected_components
from menuscope.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
LEAF = 256
_CHUNK = 1 << 16
_NO_ID = 1 << 62  # nodes from here on stand for fingerprints without an id


def text_fingerprint(text: str | None, size: int = SHINGLE_WORDS) -> int:
    """Majority of the shingle hashes' bits; only A-Z are lower-cased."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size)))) if len(words) >= size else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), dtype=np.uint64)
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), _CHUNK):
        bits = np.unpackbits(hashes[i : i + _CHUNK].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


@F.pandas_udf(T.LongType())
def fingerprint(text: pd.Series) -> pd.Series:
    return pd.Series(np.array([text_fingerprint(t) for t in text], dtype=np.uint64).view(np.int64))


def _has_partner(points: np.ndarray, among: np.ndarray, reach: int) -> np.ndarray:
    """Which of ``points`` have another fingerprint of ``among`` in reach: a search of
    the vantage-point tree over ``among`` by all points at once."""
    if len(points) == 0 or len(among) == 0:
        return np.zeros(len(points), dtype=bool)
    if len(among) <= LEAF:
        found = np.zeros(len(points), dtype=bool)
        for i in range(0, len(points), 4096):
            apart = np.bitwise_count(points[i : i + 4096, None] ^ among[None, :])
            found[i : i + 4096] = ((apart <= reach) & (apart > 0)).any(axis=1)
        return found
    vantage = among[0]
    inside, away = np.bitwise_count(among ^ vantage), np.bitwise_count(points ^ vantage).astype(int)
    radius = int(np.median(inside))
    near, far = among[inside <= radius], among[inside > radius]
    if len(far) == 0:  # all equally far: split by count, and search both
        near, far, radius = among[: len(among) // 2], among[len(among) // 2 :], None
    found = np.zeros(len(points), dtype=bool)
    for branch, open_ in (
        (near, slice(None) if radius is None else away <= radius + reach),
        (far, slice(None) if radius is None else away > radius - reach),
    ):
        found[open_] |= _has_partner(points[open_], branch, reach)
    return found


def shard_links(points: np.ndarray, reach: int) -> list[tuple[np.ndarray, np.uint64]]:
    """Groups of a shard's distinct fingerprints: each group's members and its first."""
    left = points[_has_partner(points, points, reach)]
    groups = []
    while len(left):
        first, edge, left, members = left[0], left[:1], left[1:], []
        while len(edge) and len(left):
            hit = np.zeros(len(left), dtype=bool)
            for p in edge:
                hit |= np.bitwise_count(left ^ p) <= reach
            edge, left = left[hit], left[~hit]
            members.append(edge)
        groups.append((np.concatenate(members) if members else left[:0], first))
    return groups


def _shard_keys(print_: Column, max_bits: int) -> Column:
    """One key for each pair of blocks: the pair's number and the bits of both."""
    n = max_bits + 2
    edges = [64 * i // n for i in range(n + 1)]
    blocks = [F.shiftrightunsigned(print_, a).bitwiseAND((1 << (b - a)) - 1) for a, b in zip(edges, edges[1:])]
    return F.array(*[F.struct(F.lit(i).alias("pair"), a.alias("x"), b.alias("y")) for i, (a, b) in enumerate(combinations(blocks, 2))])


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a, b`` between nodes that join all distinct fingerprints in reach. ``prints``
    has each fingerprint (``fp``) once, with the ``node`` that stands for it."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held_key, held = None, []
        for batch in batches:
            key, fp, node = batch["key"].to_numpy(), batch["fp"].to_numpy().view(np.uint64), batch["node"].to_numpy()
            starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]]) if len(key) else []
            out = []
            for a, b in zip(starts, [*starts[1:], len(key)]):
                if key[a] != held_key:
                    out += linked(held)
                    held_key, held = key[a], []
                held.append((fp[a:b], node[a:b]))
            yield links(out)
        yield links(linked(held))

    def linked(shard: list[tuple[np.ndarray, np.ndarray]]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Pairs of node arrays for the groups of one shard."""
        if sum(len(fp) for fp, _ in shard) < 2:
            return []
        fp, node = (np.concatenate(x) for x in zip(*shard))
        order = np.argsort(fp)
        fp, node = fp[order], node[order]
        groups = shard_links(fp, max_bits)
        return [(node[np.searchsorted(fp, m)], np.full(len(m), node[np.searchsorted(fp, first)])) for m, first in groups]

    def links(pairs: list[tuple[np.ndarray, np.ndarray]]) -> pd.DataFrame:
        none = np.empty(0, np.int64)
        return pd.DataFrame({"a": np.concatenate([none, *(a for a, _ in pairs)]), "b": np.concatenate([none, *(b for _, b in pairs)])})

    shards = prints.select("fp", "node", F.explode(_shard_keys(F.col("fp"), max_bits)).alias("k")).select(
        "fp", "node", F.xxhash64("k.pair", "k.x", "k.y").alias("key")
    )
    return shards.repartition("key").sortWithinPartitions("key").mapInPandas(search, "a long, b long")


def near_duplicates(docs: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, digest, fp, root, component_id`` for every row of ``docs``.

    A fingerprint is stood for by the smallest id that has it, so the smallest node of a
    component is its smallest id, and no join has to bring a large component together. One
    that only rows without id have gets a node above all ids, made from its own bits.
    """
    rows = written(
        docs.select("doc_id", F.xxhash64("text").alias("digest"), fingerprint("text").alias("fp")), "fingerprints"
    )
    spare = F.shiftrightunsigned("fp", 2).bitwiseOR(F.lit(_NO_ID))
    prints = rows.groupBy("fp").agg(F.min("doc_id").cast("long").alias("id")).select("fp", F.coalesce("id", spare).alias("node"))
    prints = written(prints, "distinct-fingerprints")
    member = prints.join(connected_components(near_links(prints, max_bits)), "node", "left")
    member = member.select("fp", F.coalesce("root", "node").alias("root"))
    return rows.join(member, "fp").withColumn("component_id", F.when(F.col("root") < _NO_ID, F.col("root")))


def keep_one(docs: DataFrame) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id."""
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "digest")
    kept = near_duplicates(docs).groupBy("root").agg(F.min(row).alias("k"))
    kept = kept.select(F.col("k.doc_id").alias("_kept_id"), F.col("k.digest").alias("_kept_digest"))
    same = docs["doc_id"].eqNullSafe(F.col("_kept_id")) & (F.xxhash64(docs["text"]) == F.col("_kept_digest"))
    return docs.join(kept, same).dropDuplicates(["_kept_id", "_kept_digest"]).select(*[f"`{c}`" for c in docs.columns])


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and group of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return near_duplicates(docs).select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
