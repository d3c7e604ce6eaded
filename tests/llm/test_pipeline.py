"""Pipeline stages on documents made up for the test, with columns that operators use for themselves."""

import random

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from panelkit.llm import language_id

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, `set` string, row long, kept boolean, `a.b` int"


def prose(seed, n):
    r = random.Random(seed)
    vocabulary = ["".join(r.choice(("ka", "lo", "mi", "ren", "tus", "ová")) for _ in range(r.randrange(1, 4))) for _ in range(400)]
    return " ".join(r.choice(vocabulary) for _ in range(n))


def test_stages_keep_clashing_columns_and_whole_letters(spark, scratch):
    passage = "ü" + prose(2, 70) + "ü�"
    texts = [prose(10, 120), prose(10, 120) + " end", prose(11, 90) + "� ö" + passage[1:], prose(12, 80) + " ä" + passage[1:-2] + "é", prose(13, 100), None, ""]
    rows = [(i, t, "en", "web", 0, "s", 5, False, 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, SCHEMA)
    spark.createDataFrame([(1, prose(13, 100)[50:400])], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    stages = dict(corpus_pipeline.STAGES)

    near = stages["near copies"](spark, docs, scratch)
    assert near.columns == docs.columns and {r["doc_id"] for r in near.collect()} in ({0, 2, 3, 4, 5, 6}, {1, 2, 3, 4, 5, 6})
    cut = stages["repeated passages"](spark, near, scratch)
    own = {r["doc_id"]: r for r in cut.collect()}
    assert cut.columns == docs.columns and set(own) >= {2, 3, 4} and not {5, 6} & set(own)
    assert own[2]["text"].count("�") == 2 and "�" not in own[3]["text"] and len(own[3]["text"]) < len(texts[3]) - 150
    assert own[3]["n_chars"] == len(own[3]["text"]) and own[3]["set"] == "s" and own[3]["a.b"] == 1 and own[3]["kept"] is False
    clean = stages["benchmark items"](spark, cut, scratch)
    assert {r["doc_id"] for r in clean.collect()} == set(own) - {4}
    judged = stages["quality rules"](spark, docs, scratch)
    assert judged.columns == docs.columns and all(r["kept"] is False for r in judged.collect())
    ids = stages["token ids"](spark, docs, scratch)
    assert ids.where("exact").count() == len(texts) and ids.where("n_tokens > 0").count() == 5


def test_a_language_score_does_not_depend_on_other_texts(spark):
    docs = spark.createDataFrame([(i, prose(i % 2, 30) if i % 2 else prose(0, 30).upper(), "ab"[i % 2]) for i in range(20)], "doc_id long, text string, lang string")
    model = language_id.train(docs)
    texts = [t.encode() for t in ("ka", "tus lo", "ová", "x", "", "miren kalo tus")]
    together = model.score(texts * 3)
    alone = [model.score([t]) for t in texts * 3]
    assert together[0].tolist() == [int(b[0]) for b, _ in alone] and together[1].tolist() == [float(p[0]) for _, p in alone]
    # By definition: smoothed shares of all letter groups inside the texts, word borders included.
    counts = np.zeros((2, len(language_id.ORDERS), language_id.BUCKETS))
    bucket = lambda g: int(language_id.ngrams([g.encode()], (len(g),))[0][0][1])
    groups = lambda t, k: [bucket(f" {t.lower()} "[i : i + k]) for i in range(len(t) + 3 - k)]
    for row in docs.collect():
        for k, order in enumerate(language_id.ORDERS):
            np.add.at(counts["ab".index(row["lang"]), k], groups(row["text"], order), 1)
    share = np.log((counts + 0.5) / (counts + 0.5).sum(2, keepdims=True))
    for text, best, p in zip(texts, *together):
        total = np.log(0.5) + np.array([sum(share[l, k, g] for k, o in enumerate(language_id.ORDERS) for g in groups(text.decode(), o)) for l in (0, 1)])
        assert total.argmax() == best or abs(total[0] - total[1]) < 1e-4
        assert abs(1 / np.exp(total - total.max()).sum() - p) < 1e-4
