"""Benchmark decontamination: shared n-grams as seeds, then local alignment.

A text that shares a seed with a benchmark item gives a passage around it, and the
Smith-Waterman score of passage and item tells a copy, edited or not, from a chance hit.
Every n-gram of an item is a seed, because an edited copy may keep any of them.  Pairs whose
words already rule out the wanted share are not aligned, which changes no result.

Texts are first held against a bit table of fixed size that marks all n-grams of the
benchmark; only passages around a marked place leave the scan, and the exact join by n-gram is
a Spark join, so neither the benchmark nor the corpus has to fit anywhere.

Words are compared in lower case without punctuation.  Results for odd input: null and empty
texts match nothing, nor do items with fewer than ``SEED`` words or copies that keep no ``SEED``
words in a row; repeated rows give one result for each pair of document and item ids; an empty
benchmark gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.texts import as_bytes, blocks, windows, words_of
from panelkit.session import stored
from panelkit.llm.toxicity import LETTERS

SEED = 3
MARKS = 1 << 24
MATCH, CHANGE, GAP = 2, -1, -1


def seeds_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all n-grams, their text and place in it, and the words' hashes with text ends."""
    words = words_of(texts)
    hashes, of = words.hashes(), words.text_of
    grams = windows(hashes, SEED)
    whole = np.flatnonzero(of[: len(grams)] == of[SEED - 1 :]) if len(grams) else np.zeros(0, np.int64)
    return grams[whole].view(np.int64), of[whole], whole, words


def item_seeds(items: DataFrame, key: str = "item_id", text: str = "text") -> DataFrame:
    """All n-grams of each item: ``item_id``, ``words`` (hashes of the item's words), ``seed``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.translate(LETTERS) for t in as_bytes(batch.column(1))]
            if not texts:
                continue
            seeds, of, _, words = seeds_of(texts)
            split = lambda values, ends: pa.ListArray.from_arrays(np.concatenate([[0], ends]).astype(np.int32), values)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), split(words.hashes().view(np.int64), words.ends), split(seeds, np.cumsum(np.bincount(of, minlength=len(texts))))], ["item_id", "words", "seeds"])

    kind = items.schema[key].dataType.simpleString()
    return items.select(key, text).mapInArrow(cut, f"item_id {kind}, words array<long>, seeds array<long>")


def span(words: int, min_share: float) -> int:
    """The most words of a text that an alignment with an item of ``words`` words can cover.

    With at least ``min_share`` of the full score, matches leave room for only so many gaps.
    """
    return words + int(np.ceil(MATCH * words * (1 - min_share) / -GAP))


def may_reach(passage: np.ndarray, item: np.ndarray, min_share: float) -> bool:
    """False only if no stretch of the passage has enough of the item's words for ``min_share``."""
    known = np.concatenate([[0], np.cumsum(np.isin(passage, item))])
    size = min(span(len(item), min_share), len(passage))
    return (known[size:] - known[: len(known) - size]).max() >= min_share * len(item) - 1e-6


def alignment(passage: np.ndarray, item: np.ndarray) -> int:
    """The best Smith-Waterman score of two word sequences."""
    best, above = 0, np.zeros(len(passage) + 1, np.int64)
    steps = -GAP * np.arange(len(passage) + 1)
    for word in item:
        row = np.maximum(above + GAP, 0)
        row[1:] = np.maximum(row[1:], above[:-1] + np.where(passage == word, MATCH, CHANGE))
        above = np.maximum.accumulate(row + steps) - steps  # gaps within the passage
        best = max(best, int(above.max()))
    return best


def passages(docs: DataFrame, marked: np.ndarray, reach: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Stretches of ``reach`` words around places whose n-gram is marked: ``doc_id``, ``words``, ``seeds``."""
    shared = docs.sparkSession.sparkContext.broadcast(marked)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in batches:
            done, keys = 0, batch.column(0)
            for block in blocks(t.translate(LETTERS) for t in as_bytes(batch.column(1))):
                seeds, of, place, words = seeds_of(block)
                slot = seeds & (MARKS - 1)
                hit = np.flatnonzero(table[slot >> 3] >> (slot & 7).astype(np.uint8) & 1)
                if len(hit):
                    hashes, first = words.hashes().view(np.int64), words.ends - words.counts
                    new = np.ones(len(hit), bool)  # hits further apart than the reach start a new passage
                    new[1:] = (of[hit[1:]] != of[hit[:-1]]) | (np.diff(place[hit]) > reach)
                    begins = np.flatnonzero(new)
                    ends = np.append(begins[1:], len(hit))
                    texts = of[hit[begins]]
                    low = np.maximum(place[hit[begins]] - reach, first[texts])
                    high = np.minimum(place[hit[ends - 1]] + SEED + reach, words.ends[texts])
                    yield pa.RecordBatch.from_arrays([
                        keys.take(pa.array(done + texts)), pa.array([hashes[a:b] for a, b in zip(low, high)], pa.list_(pa.int64())),
                        pa.array([np.unique(seeds[hit[a:b]]) for a, b in zip(begins, ends)], pa.list_(pa.int64()))], ["doc_id", "words", "seeds"])
                done += len(block)

    kind = docs.schema[key].dataType.simpleString()
    return docs.where(F.col(text).isNotNull()).select(key, text).mapInArrow(find, f"doc_id {kind}, words array<long>, seeds array<long>")


def find_leaks(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", min_share: float = 0.5) -> DataFrame:
    """Pairs of documents and benchmark items: ``doc_id``, ``item_id``, ``share``.

    ``share`` is the best alignment's score relative to a full copy of the item;
    only pairs with at least ``min_share`` are returned, one row each.
    """
    known = stored(item_seeds(items))
    slots = known.select(F.explode("seeds").alias("seed")).select(F.col("seed").bitwiseAND(MARKS - 1).alias("slot")).distinct()
    marked = np.zeros(MARKS // 8, np.uint8)
    for batch in slots.toArrow().to_batches():  # at most one row for each of the table's bits
        slot = batch.column(0).to_numpy()
        np.bitwise_or.at(marked, slot >> 3, (1 << (slot & 7)).astype(np.uint8))
    reach = span(known.agg(F.max(F.size("words"))).first()[0] or 0, min_share)

    found = stored(passages(docs, marked, reach, key, text).withColumn("passage", F.expr("uuid()")))
    seeds = known.select("item_id", F.explode(F.array_distinct("seeds")).alias("seed"))
    pairs = found.select("passage", F.explode("seeds").alias("seed")).join(seeds, "seed").select("passage", "item_id").distinct()

    @F.arrow_udf("double")
    def share(passage: pa.Array, item: pa.Array) -> pa.Array:
        both = ((p.values.to_numpy(), i.values.to_numpy()) for p, i in zip(passage, item))
        return pa.array([alignment(p, i) / (MATCH * len(i)) if may_reach(p, i, min_share) else None for p, i in both], pa.float64())

    aligned = pairs.join(found.select("passage", F.col("doc_id").alias(key), "words"), "passage").join(known.select("item_id", F.col("words").alias("item")), "item_id")
    scored = aligned.select(key, "item_id", share("words", "item").alias("share")).where(F.col("share") >= min_share)
    return scored.groupBy(key, "item_id").agg(F.max("share").alias("share"))
