"""Neighbours against the distances of all pairs, on positions made up for the test."""

import math
import random

import pytest

from panelkit.operators.geo import EARTH_KM, within_distance
from panelkit.operators import spelling
from panelkit.operators.spelling import closest_names


def kilometres(a, b):
    (p, q), (r, s) = (map(math.radians, x) for x in (a, b))
    return 2 * EARTH_KM * math.asin(math.sqrt(math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2))


@pytest.mark.parametrize("km", [0, 100, 900, 30000])
def test_pairs_equal_brute_force(spark, km):
    r = random.Random(2)
    places = {i: (r.uniform(-90, 90), r.uniform(-180, 180)) for i in range(60)}
    places |= {100 + i: (r.uniform(50, 53), r.choice((-1, 1)) * r.uniform(178, 180)) for i in range(40)}  # around the 180th meridian
    places |= {200 + i: (r.uniform(89, 90), r.uniform(-180, 180)) for i in range(9)} | {300: (10.0, 10.0), 301: (10.0, 10.0)}
    df = spark.createDataFrame([(i, *p) for i, p in places.items()], "uid long, latitude double, longitude double")
    got = [tuple(x) for x in within_distance(df, km).collect()]
    want = {(i, j) for i, a in places.items() for j, b in places.items() if kilometres(a, b) <= km}
    assert len(got) == len(set(got)) and set(got) == want


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_suggestions_equal_comparing_all_names(spark):
    r = random.Random(8)
    name = lambda n: "".join(r.choice("abcdé 𝒳") for _ in range(n))
    known = sorted({name(r.randrange(1, 15)) for _ in range(80)})
    names = {k[:3] + k[4 + r.randrange(3) :] for k in known} | {name(r.randrange(0, 20)) for _ in range(30)} | {"zzzzzzzzzz", ""}
    rows = lambda xs, c: spark.createDataFrame([(x,) for x in [*xs, None, *list(xs)[:3]]], f"{c} string")
    got = {x["name"]: (x["edits"], x["suggestion"]) for x in closest_names(rows(names, "name"), rows(known, "known")).collect()}
    assert got == {n: min((edits(n, k), k) for k in known) for n in names}
    assert closest_names(rows(names, "name"), rows([], "known")).count() == 0


def test_few_short_names_are_compared(spark):
    """Names made up of few syllables share many pieces, but are rarely equal after losing three characters."""
    r = random.Random(5)
    names = sorted({"".join(r.choice(("ka", "lo", "mi", "ren", "tus", "ova", "bel", "dor")) for _ in range(4)) for _ in range(250)})
    rows = lambda c: spark.createDataFrame([(x,) for x in names], f"{c} string")
    pairs = {(x["name"], x["known"]) for x in spelling._sharing_a_rest(rows("name"), rows("known"), 3).distinct().collect()}
    assert pairs >= {(a, b) for a in names for b in names if edits(a, b) <= 3}
    assert 4 * len(pairs) < spelling._sharing_a_piece(rows("name"), rows("known"), 3).distinct().count()
