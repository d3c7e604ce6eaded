"""Near copies by sketches against comparing all pairs, on texts made up for the test."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from panelkit.llm import minhash

SCHEMA = "doc_id long, text string, set string, value long"


def edited_texts(count, length):
    """Edited copies of a few texts, most of them near the limit, and texts that share only a common passage."""
    r = random.Random(count)
    bases = [[f"w{r.randrange(3000)}" for _ in range(length + 7 * b)] for b in range(4)]
    shared = [f"s{i}" for i in range(60)]
    out = []
    for i in range(count):
        text = list(bases[i % 4])
        for _ in range(r.randrange(length // 7)):
            text[r.randrange(len(text))] = r.choice(("new", "other", f"own{i}"))
        out.append(" ".join(text) if i % 5 else " ".join(shared + [f"u{r.randrange(9999)}" for _ in range(40)]))
    return [*out, out[1], out[1].upper(), "a b", "A  b", "a", "a", "b", "", None, "a b c d e f", "a b c d e f g"]


def classes(texts, size, percent):
    sets = []
    for t in texts:
        words = (t or "").lower().split()
        sets.append({tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))} if words else set())
    root = list(range(len(sets)))
    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if x and y and root[i] != root[j] and 100 * len(x & y) >= percent * len(x | y):
                low, high = sorted((root[i], root[j]))
                root = [low if k == high else k for k in root]
    return {i: (len(s), k, i == k) for i, (s, k) in enumerate(zip(sets, root))}


@pytest.mark.parametrize("length", [40, 110, 400])
def test_classes_equal_all_pairs(spark, length):
    texts = edited_texts(160, length)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA).repartition(5)
    got = {r["doc_id"]: tuple(r)[1:] for r in minhash.near_copies(docs, size=2).collect()}
    assert got == classes(texts, 2, 80)
    assert 8 < len({k for _, k, _ in got.values()}) < len(texts) - 20


def test_long_lists_compare_all_sets_that_are_apart(spark, monkeypatch):
    monkeypatch.setattr(minhash, "LONG_LIST", 2)
    texts = edited_texts(200, 60)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA).repartition(5)
    assert {r["doc_id"]: tuple(r)[1:] for r in minhash.near_copies(docs, size=2).collect()} == classes(texts, 2, 80)


def test_common_shingles_bring_few_texts_together():
    """Every text holds the same 60 shingles and 140 of its own; only copies need to be compared."""
    r = np.random.default_rng(1)
    common = r.integers(2**64, size=60, dtype=np.uint64)
    rows = [np.concatenate([common, r.integers(2**64, size=140, dtype=np.uint64)]) for _ in range(600)]
    factors = minhash.permutations(80)
    sizes = Counter(x for own in rows for x in minhash.lists_of(own, factors).tolist())
    assert sum(n * (n - 1) // 2 for n in sizes.values()) < 600 * 600 / 2 / 20
    near = np.concatenate([rows[0][:190], rows[1][190:]])
    assert set(minhash.lists_of(rows[0], factors).tolist()) & set(minhash.lists_of(near, factors).tolist())


def test_sets_of_many_lists_are_handed_on_once(spark):
    """Sixty sets that are apart meet in fifty lists around the same copies."""
    r = random.Random(3)
    copies, others = range(100), range(100, 160)
    lists = {v: [*copies, *r.sample(others, 40)] for v in range(1000, 1050)}
    lists |= {v: [v, v + 1] for v in range(2000, 2100, 2)}  # and pairs on their own
    groups = groups_of(spark, lists, {s: 0 for s in copies})
    assert sum(map(len, groups.values())) == 160 + 100
    assert met(lists.values()) <= met(groups.values())


def test_lists_stay_apart_where_one_group_takes_more_comparisons(spark):
    """Each list holds some of the copies and other sets of its own."""
    lists = {v: [*range(v, v + 40), *range(10 * v, 10 * v + 30)] for v in range(1000, 2000, 40)}
    groups = groups_of(spark, lists, {s: 1000 for s in range(1000, 2000)})
    assert {k: sorted(v) for k, v in groups.items()} == lists


def groups_of(spark, lists, roots):
    members = spark.createDataFrame([(v, s) for v, sets in lists.items() for s in sets], "value long, set long")
    groups = defaultdict(list)
    for row in minhash._apart(members, spark.createDataFrame([*roots.items()], "node long, root long")).collect():
        groups[row["group"]].append(row["set"])
    return groups


def met(groups):
    return {pair for sets in groups for pair in combinations(sorted(sets), 2)}


def test_odd_rows(spark):
    rows = [(1, "x y z", "", 0), (1, "x y z", "", 0), (None, "x y z", "", 0), (None, "p q", "", 0), (4, None, "", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = sorted((tuple(r) for r in minhash.near_copies(docs).collect()), key=str)
    assert got == sorted([(1, 1, 1, True), (1, 1, 1, True), (None, 1, 1, False), (None, 1, None, True), (4, 0, 4, True)], key=str)
    assert minhash.near_copies(docs.limit(0)).count() == 0
