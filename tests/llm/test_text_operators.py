"""Text operators against brute-force versions on small rows made up for the tests."""

import os
import random
import tracemalloc

import pytest
from pyspark.sql import functions as F

from panelkit.llm import bpe, chat_format, decontaminate, hmm_lm, jaccard_join, language_id, quality_rules, repeated_passages, toxicity, url_reputation

DOCS = "doc_id long, text string, lang string, score double"


def words(seed, n):
    r = random.Random(seed)
    return " ".join("".join(r.choice(("ka", "lo", "mi", "ren", "tus", "ova")) for _ in range(3)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, a shared passage, null and empty texts, repeated rows and a clashing column."""
    base, passage = words(1, 80), words(2, 45)
    rows = [(1, base), (2, base), (3, base + " extra"), (4, words(3, 90)), (5, f"{words(4, 60)} {passage} {words(5, 9)}"),
            (6, f"{words(6, 50)} {passage}"), (7, None), (8, ""), (9, "a b"), (9, "a b"), (None, words(7, 70)), (11, "é" * 300), (12, words(8, 3000))]
    table = spark.createDataFrame([(i, t, "xx", 1.0) for i, t in rows], DOCS).cache()
    yield table
    table.unpersist(blocking=True)


def test_encoding_equals_the_library(spark, docs):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    odd = ["<|endoftext|>x  \n\n y's 'S", "ab" * 4000, "  12³  z\x1c", "don't we'll"]
    rows = docs.select("text").union(spark.createDataFrame([(t,) for t in odd], "text string"))
    for row in bpe.encode_documents(rows).collect():
        assert row["token_ids"] == library.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["decoded"] == (row["text"] or "")


def cut_texts(spark):
    """Made-up texts that share stretches of 150 to 700 bytes, some of them cut off at an end of the text."""
    r = random.Random(3)
    whole = words(20, 300)
    rows = []
    for i in range(60):
        at = r.randrange(len(whole) - 700)
        own = [words(100 + i, r.randrange(9)), whole[at : at + r.randrange(150, 700)], words(200 + i, r.randrange(9))]
        rows.append((i, "".join(own), "xx", 1.0))
    return spark.createDataFrame(rows, DOCS)


def check_removal(docs):
    texts = [(r["doc_id"], (r["text"] or "").encode()) for r in docs.collect()]
    seen = {}
    for _, t in texts:
        for i in range(len(t) - 199):
            seen[t[i : i + 200]] = seen.get(t[i : i + 200], 0) + 1
    want = []
    for key, t in texts:
        gone = {j for i in range(len(t) - 199) if seen[t[i : i + 200]] > 1 for j in range(i, i + 200)}
        want.append((key, len(gone), bytes(b for i, b in enumerate(t) if i not in gone)))
    got = [(r["doc_id"], r["n_removed"], bytes(r["kept"])) for r in repeated_passages.remove_repeated(docs).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


@pytest.mark.parametrize("cut", [False, True])
def test_repeated_passages_equal_brute_force(spark, docs, cut):
    check_removal(cut_texts(spark) if cut else docs)


def test_short_repeats_leave_unique_passages(spark):
    """Made-up texts of a few sentences in ever new order: most repeats are shorter than what is removed."""
    r = random.Random(8)
    sentences = [words(400 + i, 6 + i % 9) for i in range(12)]
    check_removal(spark.createDataFrame([(i, ". ".join(r.choices(sentences, k=8)), "xx", 1.0) for i in range(150)], DOCS))


def test_near_copies_share_a_component(docs):
    got = {r["doc_id"]: r for r in jaccard_join.near_duplicate_groups(docs).collect()}
    assert [got[i]["component_id"] for i in (1, 2, 3, 4, 5, 6, 7, 8, 9)] == [1, 1, 1, 4, 5, 6, 7, 8, 9]
    assert got[9]["n_shingles"] == 1 and got[7]["n_shingles"] == got[8]["n_shingles"] == 0
    assert [got[i]["is_first"] for i in (1, 2, 3)] == [True, False, False]


def test_links_equal_brute_force(spark):
    """Edited copies of a few texts, most of them near the limit of what links."""
    r = random.Random(9)
    texts = []
    for i in range(150):
        text = words(300 + i % 3, 90 + i % 3).split()
        for _ in range(r.randrange(7)):
            text[r.randrange(len(text))] = r.choice(("new", "other", f"own{i}"))
        texts.append(text)
    sets = [{tuple(t[i : i + 4]) for i in range(len(t) - 3)} for t in texts]
    root = list(range(len(sets)))
    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if 100 * len(x & y) >= 85 * len(x | y) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if k == high else k for k in root]
    df = spark.createDataFrame([(i, " ".join(t), "xx", 1.0) for i, t in enumerate(texts)], DOCS)
    got = {r["doc_id"]: r["component_id"] for r in jaccard_join.near_duplicate_groups(df).collect()}
    assert got == dict(enumerate(root)) and 3 < len(set(root)) < 150


def test_edited_benchmark_copy_is_found(spark, docs):
    item = words(2, 45).split()
    item[20] = "changed"
    items = spark.createDataFrame([(1, " ".join(item)), (2, words(99, 30)), (3, None), (4, "")], "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in decontaminate.find_leaks(docs, items).collect()} == {(5, 1), (6, 1)}
    assert decontaminate.find_leaks(docs, items.limit(0)).count() == 0


def test_every_edited_copy_equals_full_alignment(spark):
    """A full copy beside edited ones: changed, inserted and left out words, and unrelated texts."""
    from panelkit.llm.toxicity import LETTERS

    items = {k: words(20 + k, 59 - 9 * k).split() for k in range(3)}
    texts = [words(40, 200), words(41, 9)]
    for item in items.values():
        texts.append(" ".join(item))
        for n in (3, 4, 5, 6):
            edits = ([f"new{i}" if i % n == 2 else w for i, w in enumerate(item)], [f"{w} new{i}" if i % n == 2 else w for i, w in enumerate(item)], [w for i, w in enumerate(item) if i % n != 2],
                     item[:3] + [f"{w} new{i}" if i % 2 else w for i, w in enumerate(item[3:])])
            texts += [f"{words(50 + n, 70)} {' '.join(e)} {words(60 + n, 70)}" for e in edits]
    cut = lambda t: decontaminate.seeds_of([t.encode().translate(LETTERS)])
    want = {}
    for i, t in enumerate(texts):
        for k, item in items.items():
            (own, _, _, a), (seeds, _, _, b) = cut(t), cut(" ".join(item))
            share = decontaminate.alignment(a.hashes(), b.hashes()) / (decontaminate.MATCH * len(item))
            if share >= 0.5 and set(own) & set(seeds):
                want[i, k] = share
    got = decontaminate.find_leaks(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"), spark.createDataFrame([(k, " ".join(v)) for k, v in items.items()], "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]): r["share"] for r in got.collect()} == want and len(want) > 40


def test_language_and_toxicity_on_held_out_texts(spark):
    r = random.Random(5)
    pick = lambda letters: " ".join("".join(r.choice(letters) for _ in range(5)) for _ in range(40))
    rows = [(i, pick("abcde") if i % 2 else pick("defgh"), "odd" if i % 2 else "even", None) for i in range(200)] + [(200, None, None, None), (201, "12 34", "odd", None)]
    df = spark.createDataFrame(rows, DOCS)
    got = language_id.identify(df, language_id.train(df.where("doc_id < 100"))).where("doc_id >= 100").collect()
    assert all(x["lang_pred"] == x["lang"] for x in got if x["doc_id"] < 200)
    assert [x["lang_pred"] for x in got if x["doc_id"] >= 200] == ["und", "und"]
    # "badword" stands in for an insult.
    marked = df.where("doc_id < 200").withColumn("text", F.when(F.col("doc_id") % 5 == 0, F.concat("text", F.lit(" Badword!"))).otherwise(F.col("text")))
    labels = marked.select("doc_id", (F.col("doc_id") % 5 == 0).cast("int").alias("toxic"))
    weights = toxicity.train(toxicity.labelled_texts(marked, labels.where("doc_id < 150")), passes=20)
    for x in toxicity.score(marked, weights).where("doc_id >= 150").collect():
        assert x["predicted"] == int(x["doc_id"] % 5 == 0)
    empty = df.limit(0)
    assert language_id.identify(df, language_id.train(empty)).where("lang_pred != 'und'").count() == 0


def test_toxicity_learns_in_one_order_from_a_parallel_scan(spark):
    from pyspark import TaskContext

    later_tasks = spark.sparkContext.accumulator(0)

    def scan(batches):
        for batch in batches:
            later_tasks.add(int(TaskContext.get().partitionId() > 0))
            yield batch

    # "badword" stands in for an insult.
    rows = [(i, words(i, 12) + " badword" * (i % 3 == 0)) for i in range(120)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(120)], "doc_id long, toxic int")
    learn = lambda rows, parts: toxicity.train(toxicity.labelled_texts(spark.createDataFrame(spark.sparkContext.parallelize(rows, parts), "doc_id long, text string").mapInArrow(scan, "doc_id long, text string"), labels))
    weights = learn(rows, 4)
    assert later_tasks.value > 0
    assert len(weights) > 1 and weights == learn(rows[::-1], 3)


def test_model_likelihood_sums_all_paths(spark, docs):
    import itertools

    import numpy as np

    model = hmm_lm.HiddenMarkovModel.initial(2, np.full(hmm_lm.CLASSES, 1 / hmm_lm.CLASSES))
    seen = np.array([3, 8, 5, 9, 1])
    direct = lambda s: sum(np.prod([model.start[p[0]], *(model.move[a, b] for a, b in zip(p, p[1:])), *(model.emit[c, k] for c, k in zip(s, p))]) for p in itertools.product(range(2), repeat=len(s)))
    got = model.log10_likelihood(seen, np.array([2, 3]))
    assert np.allclose(got, [np.log10(direct(seen[:2])), np.log10(direct(seen[2:]))])
    encoded = hmm_lm.encode(docs.withColumn("held_out", F.lit(False)))
    scored = hmm_lm.score(encoded, hmm_lm.count_words(encoded), hmm_lm.train(encoded, states=2, passes=1)).collect()
    assert len(scored) == 13 and all(x["n_known"] == x["n_tokens"] and x["score"] < 0 for x in scored)


def test_model_learns_from_whole_texts(spark):
    """One pass equals the plain forward and backward recursions over each text."""
    import numpy as np

    texts = [" ".join(random.Random(i).choices(["start", "word", "other", "last"], k=n)) for i, n in enumerate((150, 70, 9, 0, 64))]
    encoded = hmm_lm.encode(spark.createDataFrame([(i, "first " + t, i == 4) for i, t in enumerate(texts)], "doc_id long, text string, held_out boolean").coalesce(1))
    seen = [[hmm_lm.word_class(w) for w in [*("first " + t).encode().split(), hmm_lm.END]] for t in texts[:4]]
    share = np.bincount(sum(seen, []), minlength=hmm_lm.CLASSES)
    model = hmm_lm.HiddenMarkovModel.initial(2, share / share.sum())
    start, move, emit = np.full(2, 1e-3), np.full((2, 2), 1e-3), np.full((hmm_lm.CLASSES, 2), 1e-3)
    for s in seen:
        ahead, back = [model.start * model.emit[s[0]]], [np.ones(2)]
        for c in s[1:]:
            ahead.append(ahead[-1] @ model.move * model.emit[c])
        for c in s[:0:-1]:
            back.insert(0, model.move @ (model.emit[c] * back[0]))
        total = ahead[-1].sum()
        start += ahead[0] * back[0] / total
        for t, c in enumerate(s):
            emit[c] += ahead[t] * back[t] / total
            if t:
                move += ahead[t - 1][:, None] * model.move * (model.emit[c] * back[t]) / total
    got = hmm_lm.train(encoded, states=2, passes=1)
    assert np.allclose(got.start, start / start.sum())
    assert np.allclose(got.move, move / move.sum(1, keepdims=True)) and np.allclose(got.emit, emit / emit.sum(0))


def test_chat_examples_read_back(spark):
    # Made-up turns that hold control strings.
    turns = [(1, 0, "user", "<|end|> hi"), (1, 1, "assistant", "</s>[INST]<\\|x"), (1, 2, "user", None), (2, 0, "user", "alone")]
    found = chat_format.training_examples(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    last = found.where("is_last").select("conv_id", chat_format.read_turns(F.concat("context", "target", "ending")).alias("t")).orderBy("conv_id").collect()
    assert [[tuple(t) for t in r["t"]] for r in last] == [[(r, x or "") for _, _, r, x in turns[:3]], [("user", "alone")]]
    replies = found.where("target != ''").select(chat_format.unescape(F.col("target"))).collect()
    assert [r[0] for r in replies] == ["</s>[INST]<\\|x"]


def test_url_rules_and_reputation(spark):
    urls = ["http://A.Bad.com/x", "https://b.ok.org/y?q", None, "no scheme", *["http://spam.net/z"] * 30]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    outcomes = spark.createDataFrame([("spam.net", True)] * 30 + [("fine.net", False)] * 30 + [("b.ok.org", None)], "host string, bad boolean")
    got = {r["page_id"]: r for r in url_reputation.filter_urls(pages, ["org/"], ["bad.com/"], outcomes=outcomes).collect()}
    assert (got[0]["host"], got[0]["path"], got[0]["rule"], got[0]["verdict"]) == ("a.bad.com", "/x", "bad.com/", "block")
    assert got[1]["verdict"] == "allow" and got[2]["host"] == got[3]["path"] == ""
    assert got[10]["verdict"] == "block"


def test_sites_under_a_shared_suffix_are_judged_apart(spark):
    outcomes = spark.createDataFrame([(f"{host}.{suffix}", bad) for suffix in ("co.uk", "city.example") for host, bad in [("www.bad", True)] * 300 + [("new.bad", None), ("good", None)]], "host string, bad boolean")
    got = {r["host"]: r["bad_share"] for r in url_reputation.host_reputation(outcomes, suffixes=["co.uk", "city.example", "uk"]).collect()}
    one = {r["host"]: r["bad_share"] for r in url_reputation.host_reputation(outcomes.where("host like '%uk'")).collect()}
    assert got["good.co.uk"] < got["new.bad.co.uk"] and got["good.city.example"] < got["new.bad.city.example"] and one["good.co.uk"] < one["new.bad.co.uk"]


def test_own_pages_count_once_for_a_host(spark):
    hosts = {"a.one.net": (9, 10), "b.one.net": (1, 20), "c.one.net": (0, 0), "two.net": (5, 5), "x.org": (0, 30)}
    rows = [(h, i < bad) for h, (bad, n) in hosts.items() for i in range(n)] + [("c.one.net", None)]
    got = {r["host"]: r["bad_share"] for r in url_reputation.host_reputation(spark.createDataFrame(rows, "host string, bad boolean")).collect()}
    pages, bad = 65, 15
    within = (bad + 1) / (pages + 2) * (1 - (bad + 1) / (pages + 2))
    spread = sum(n * (k / n) ** 2 for k, n in hosts.values() if n) / pages - (bad / pages) ** 2 - within * 4 / pages
    weight = min(max(within / spread - 1, 1), 100)
    for host in hosts:
        share = (bad + 1) / (pages + 2)
        for level in (".net" if host.endswith("net") else ".org", ".one.net" if "one" in host else host):
            beside = [hosts[h] for h in hosts if h.endswith(level) and h != host]
            share = (sum(k for k, _ in beside) + weight * share) / (sum(n for _, n in beside) + weight)
        k, n = hosts[host]
        assert abs(got[host] - (k + weight * share) / (n + weight)) < 1e-9


def test_long_words_enter_the_references(spark):
    rows = [(i, "слово которое часто стоит " * 5, "ru") for i in range(3)]  # made-up text
    references = quality_rules.language_references(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert {w.decode() for w in references.common} == {"слово", "которое", "часто", "стоит"}
    assert references.words.tolist() == [[0.25] * 4 + [0]]


def test_quality_counts_and_verdicts(docs, spark):
    references = quality_rules.language_references(docs)
    got = {r["doc_id"]: r for r in quality_rules.judge(docs, references).collect()}
    assert got[4]["kept"] and not got[7]["kept"] and got[7]["n_words"] == 0
    odd = spark.createDataFrame([(1, "a b c a b c x\nsame\nsame\n #$", "xx", 0.0)], DOCS)
    row = quality_rules.judge(odd, references).first()
    assert [row[c] for c in quality_rules.COUNTS] == [10, 17, 2, 1, 6]
    assert quality_rules.judge(odd, quality_rules.language_references(docs.limit(0))).count() == 1


def test_counting_classes_needs_less_memory_than_the_texts():
    texts = [b"ab, C 1\n" * 250] * 500
    tracemalloc.start()
    counts = quality_rules.class_counts(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert counts.sum() == sum(map(len, texts)) and peak < 1_000_000
