"""Menu recommendations against a loop over all restaurants."""

import pytest

from menuscope.operators import similarity
from menuscope.plans import segments
from menuscope.sources.tables import listings_raw, similarity_probes
from tests.conftest import as_bag


def plain_recommendations(rows, probes, most=10):
    menus = {}
    for r in rows:
        name = (r.name or "").strip(" ")
        if name:
            menu = menus.setdefault(name, set())
            for kind, packed in (("c", r.cuisine), ("d", r.top_dishes)):
                menu |= {(kind, t.strip(" ")) for t in (packed or "").split(",") if t.strip(" ") not in ("", "Invalid")}
    out = []
    for p in probes:
        name, cuisine = (p.name or "").strip(" "), ("c", (p.cuisine or "").strip(" "))
        own = menus.get(name, set())
        if p.cuisine is None or cuisine not in own:
            continue
        scored = [(-len(own & m) / len(own | m), n) for n, m in menus.items() if n != name and cuisine in m]
        out += [(p.probe_id, i + 1, n, -s) for i, (s, n) in enumerate(sorted(scored)[:most])]
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_recommendations_equal_a_full_search(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    want = plain_recommendations(listings_raw(spark, tables).collect(), similarity_probes(spark, tables).collect())
    assert as_bag(segments.recommend_restaurants(spark, tables).collect()) == as_bag(want) and want


def test_one_cuisine_for_all(spark):
    """Every restaurant shares one cuisine; ties go by name."""
    raw = spark.createDataFrame([(f"R{i:03}", "Thai,", f"d{i % 5}") for i in range(200)] * 2, "name string, cuisine string, top_dishes string")
    probes = spark.createDataFrame([(1, " R000", "Thai"), (2, "R000", "Thai "), (3, "R000", "Cafe"), (4, None, "Thai")], "probe_id long, name string, cuisine string")
    got = similarity.recommendations(raw, probes).collect()
    assert as_bag(got) == as_bag([(p, k, f"R{5 * k:03}", 1.0) for p in (1, 2) for k in range(1, 11)])
    assert similarity.recommendations(raw, probes.limit(0)).count() == 0


def test_groups_of_restaurants_and_probes_meet_once(spark, small_dir, monkeypatch):
    """Many small groups give what one search over all restaurants gives."""
    raw = listings_raw(spark, small_dir)
    probes = raw.selectExpr("xxhash64(url, scraped_at) as probe_id", "name", "split(cuisine, ',')[0] as cuisine").distinct().limit(60)
    probes = spark.createDataFrame(probes.collect(), probes.schema)
    monkeypatch.setattr(similarity, "GROUP_NAMES", 40)
    monkeypatch.setattr(similarity, "GROUP_PROBES", 15)
    want = plain_recommendations(raw.collect(), probes.collect())
    assert as_bag(similarity.recommendations(raw, probes).collect()) == as_bag(want) and want
