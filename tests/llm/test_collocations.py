"""Phrases against counting them all in Python, on texts made up for the test."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from panelkit.llm import collocations

SCHEMA = "doc_id long, text string, lang string, n long"


def brute_force(rows, least, top, most):
    out = set()
    for lang in {r[2] or "und" for r in rows}:
        f = Counter()
        for _, text, own, _ in rows:
            if (own or "und") == lang:
                lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
                for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
                    w = re.findall(r"[^\x20\x09]+", piece)
                    f.update(tuple(w[i : i + k]) for k in range(1, most + 1) for i in range(len(w) - k + 1))
        n = sum(c for p, c in f.items() if len(p) == 1)
        good = {p: c for p, c in f.items() if len(p) > 1 and c >= least}
        gone = {p[i : i + k] for p, c in good.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if 2 * c >= good[p[i : i + k]]}
        found = []
        for p, a in good.items():
            if p not in gone:
                score, _, l, r = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), l, r))
        out |= {(lang, i, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1)}
    return out


@pytest.mark.parametrize("most", [3, 4])
def test_equal_to_counting_every_phrase(spark, most):
    r = random.Random(most)
    common = ["New York City", "of the", "Ünder É", "a\tb", "x  y  z w"]
    word = lambda: r.choice(common) if r.random() < 0.3 else f"w{int(r.paretovariate(0.6)) % 60}"
    rows = [(i, "".join(word() + r.choice((" ", " ", " ", " ", ", ", ".\n", "!")) for _ in range(r.randrange(90))), r.choice(("en", "de", None, "und")), 1) for i in range(150)]
    rows += [(500, None, "en", 1), (501, "", None, 1), (502, "only here", "fr", 1), rows[0], rows[0]]
    got = {tuple(x) for x in collocations.collocations(spark.createDataFrame(rows, SCHEMA).repartition(3), most_words=most, top=60).collect()}
    want = brute_force(rows, 10, 60, most)
    assert got == want and len(want) > 60


def test_words_named_like_a_language(spark):
    """Made-up texts: the word "de" in English is not the word "en" in German."""
    rows = [(i, text, lang, 1) for i in range(12) for lang, text in (("en", "anno de facto"), ("de", "peu en fait en"))]
    got = [tuple(x) for x in collocations.collocations(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert len(got) == len(set(got)) and set(got) == brute_force(rows, 10, 2000, 3)


@pytest.mark.parametrize("dense", [1, 40, 9999])
def test_tiles_count_every_pair(monkeypatch, dense):
    for name, value in {"DENSE": dense, "TILE": 4, "HEAD": 8}.items():
        monkeypatch.setattr(collocations, name, value)
    r = np.random.default_rng(1)
    left, right = (r.geometric(0.2, 3000).astype(np.uint64) * np.uint64(7919) for _ in range(2))
    tiles = collocations.Tiles(np.arange(1, 9, dtype=np.uint64)[::-1] * np.uint64(7919), np.arange(2, 8, dtype=np.uint64) * np.uint64(7919))
    got = Counter()
    for part in [tiles.add(left[i : i + 500], right[i : i + 500]) for i in range(0, 3000, 500)] + list(tiles.rest()):
        for x, y, n in zip(*(column.tolist() for column in part)):
            got[x, y] += n
    assert got == Counter(zip(left.tolist(), right.tolist())) and bool(tiles.dense) == (dense < 9999)


def test_empty_table(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
