"""Dish combinations and matching names against plain searches."""

import random
from itertools import combinations

import pytest

from menuscope.operators import matching
from menuscope.operators.combinations import dish_combinations
from menuscope.plans import listings
from menuscope.sources import store
from menuscope.sources.tables import listings_raw
from tests.conftest import as_bag


def plain_combinations(menus):
    """Grow combinations dish by dish, count each on all menus, keep the closed ones."""
    needed = max(10, -(-len(menus) // 500))
    held = {}
    for i, m in enumerate(menus):
        for d in m:
            held.setdefault(frozenset([d]), set()).add(i)
    level = {s: on for s, on in held.items() if len(on) >= needed}
    single, frequent = dict(level), dict(level)
    while level:
        larger = {}
        for s, on in level.items():
            for d, more in single.items():
                if not d <= s and (s | d) not in larger and len(on & more) >= needed:
                    larger[s | d] = on & more
        frequent |= larger
        level = larger
    out = []
    for s, on in frequent.items():
        if len(s) > 1 and not any(not d <= s and len(on & more) == len(on) for d, more in single.items()):
            for dish in s:
                confidence = len(on) / len(frequent[s - {dish}])
                share = len(single[frozenset([dish])]) / len(menus)
                out.append((", ".join(sorted(s - {dish})), dish, len(on), confidence, confidence / share))
    return out


def test_combinations_of_the_listings(spark, small_dir):
    menus = {}
    for r in listings_raw(spark, small_dir).collect():
        menus.setdefault(r.url, set()).update(t.strip(" ") for t in (r.top_dishes or "").split(",") if t.strip(" ") not in ("", "Invalid"))
    want = plain_combinations([m for m in menus.values() if m])
    assert as_bag(listings.dish_combinations(spark, small_dir).collect()) == as_bag(want)


def test_large_combinations_replace_their_parts(spark):
    rnd = random.Random(4)
    sets = [["a", "b", "c"]] * 12 + [["a", "b"]] * 5 + [["d", "e", "f", "g"]] * 11 + [rnd.sample("abcdefgh", 3) for _ in range(40)]
    rows = [(f"u{i}", ", ".join(m)) for i, m in enumerate(sets)]
    raw = spark.createDataFrame([*rows, *rows[:20], ("x", None), ("y", "Invalid, ,")], "url string, top_dishes string")
    want = plain_combinations([set(m) for m in sets])
    assert as_bag(dish_combinations(raw).collect()) == as_bag(want) and want
    assert dish_combinations(raw.limit(0)).count() == 0


def test_equal_menus_are_counted_once(spark):
    """Menus that differ only in rare dishes are equal; combinations grow from one of them."""
    rows = [(f"u{i}", f"b,a, c,rare {i}") for i in range(300)]
    raw = spark.createDataFrame(rows, "url string, top_dishes string")
    folder = f"{store.shared_root(spark)}/tables/dish_sets_held"
    before = set(store.children(spark, folder))
    assert as_bag(dish_combinations(raw).collect()) == as_bag(plain_combinations([{"a", "b", "c"}] * 300))
    first = min(set(store.children(spark, folder)) - before)
    assert [(list(r.rest), r.n) for r in spark.read.parquet(f"{folder}/{first}").collect()] == [(["a", "b", "c"], 300)]


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def plain_matches(names):
    pairs = combinations(sorted(names), 2)
    return [(a, b, e) for a, b in pairs if abs(len(a) - len(b)) <= 2 and (e := edits(a, b)) <= 2]


@pytest.mark.parametrize("short", [0, 5, 40])
@pytest.mark.parametrize("alphabet", ["ab", "aé日"])
def test_names_of_few_letters(spark, alphabet, short, monkeypatch):
    monkeypatch.setattr(matching, "SHORT", short)
    rnd = random.Random(9)
    names = {"".join(rnd.choice(alphabet) for _ in range(rnd.randint(1, 9))) for _ in range(250)}
    raw = spark.createDataFrame([(n,) for n in names] + [(f" {n} ",) for n in names] + [(None,), ("  ",)], "name string")
    assert as_bag(matching.matching_names(raw).collect()) == as_bag(plain_matches(names))


def test_names_of_the_listings(spark, small_dir):
    names = {r.name.strip(" ") for r in listings_raw(spark, small_dir).collect() if r.name and r.name.strip(" ")}
    assert as_bag(listings.matching_names(spark, small_dir).collect()) == as_bag(plain_matches(names))
