"""SimHash fingerprints and groups against a comparison of all pairs."""

import numpy as np
import xxhash

from menuscope.llm import simhash
from menuscope.llm.components import connected_components
from tests.llm.conftest import prose


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(points, reach):
    """The smallest index reachable from each point."""
    root = list(range(len(points)))
    for i, p in enumerate(points):
        for j in range(i):
            if (p ^ points[j]).bit_count() <= reach and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return root


def test_report_matches_all_pairs(spark, odd_docs, store_tables):
    near = [(100 + i, prose(3, 400) + f" end{i}") for i in range(20)]
    docs = odd_docs.select("doc_id", "text").where("doc_id is not null").unionByName(spark.createDataFrame(near, "doc_id long, text string"))
    rows = sorted(((r.doc_id, r.text) for r in docs.collect()), key=lambda r: r[0])
    prints = [plain_fingerprint(text) for _, text in rows]
    want = sorted((i, f"{p:016x}", rows[g][0]) for (i, _), p, g in zip(rows, prints, groups(prints, 4)))
    got = simhash.near_duplicate_report(spark, store_tables(documents=docs)).collect()
    assert sorted(map(tuple, got)) == want
    assert any(i != first for i, _, first in want if i >= 100)


def test_one_of_each_group_stays(odd_docs):
    kept = simhash.keep_one(odd_docs)
    ids = sorted(r.doc_id for r in kept.collect())
    assert kept.columns == odd_docs.columns
    assert ids == [*range(12), 21, 24, 25]
    assert simhash.keep_one(odd_docs.limit(0)).count() == 0


def test_large_shards_lose_no_link():
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 1 << 63, 60, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (60, 30), dtype=np.uint64)
    points = np.unique(np.r_[(centres[:, None] ^ flips).ravel(), centres, rng.integers(0, 1 << 63, 500, dtype=np.uint64)])
    want = groups(points.tolist(), 4)
    found = {int(p): int(first) for members, first in simhash.shard_links(points, 4) for p in members}
    got = [found.get(int(p), int(p)) for p in points]
    assert len({*zip(want, got)}) == len(set(want)) == len(set(got))


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(5, 5), (200, 201), (201, 200)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 41)}, **{100 + i: 100 for i in range(1, 30)}, 201: 200}
