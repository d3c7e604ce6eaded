"""Hard negatives against scoring all rows, on vectors made up for the test."""

import math
import random

from panelkit.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank int"


def brute_force(rows):
    good = [(i, [math.floor(256 * x) for x in v], c) for i, v, c, _ in rows if c is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for a, u, c in good:
        if a % 5:
            continue
        scored = sorted((-sum(x * y for x, y in zip(u, v)), i, label) for i, v, label in good)
        for p, i in [(-s, i) for s, i, label in scored if label == c and i != a][:5]:
            fits = [(-s, j) for s, j, label in scored if label != c and 50 * p <= -100 * s <= 95 * p][:3]
            out |= {(a, i, k, j, p, s) for k, (s, j) in enumerate(fits, 1)}
    return out


def test_equal_to_scoring_all_rows(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHORS", 20)
    monkeypatch.setattr(hard_negatives, "ROWS", 90)
    r = random.Random(5)
    centres = [[r.choice((0, 0.25, 0.5)) for _ in range(8)] for _ in range(6)]
    exact = lambda x: round(x * 4096) / 4096  # the same as float and as double
    rows = [(i, [exact(x + r.gauss(0, 0.08)) for x in r.choice(centres)], r.randrange(3), 0) for i in range(300)]
    rows += [(i, [0.5] * 8, i % 3, 0) for i in range(300, 360)]  # many equal vectors
    rows += [(400, None, 1, 0), (405, [0.5, None], 1, 0), (410, [float("nan")] * 8, 1, 0), (415, [float("inf")] * 8, 1, 0), (420, [0.5] * 8, None, 0),
             (425, [], 1, 0), (430, [0.5] * 3, 2, 0), (435, [3e7] * 8, 7, 0), (436, [2e7] * 8, 7, 0), (437, [-2.0**40] * 2, 2, 0)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = [tuple(x) for x in hard_negatives.mine(df, "vec_id % 5 = 0").collect()]
    assert len(got) == len(set(got)) > 500
    assert set(got) == brute_force([(i, v and [x if x is None else float(x) for x in v], c, k) for i, v, c, k in rows])
    assert hard_negatives.mine(df.limit(0), "vec_id % 5 = 0").count() == 0
