"""Phrases whose words occur together far more often than apart, counted in tiles.

Every language's words get ids.  The ``HEAD`` most frequent ones also get ranks, and the table of all pairs
of ranks is cut into tiles: a tile with many pairs is counted by direct address in a dense array, any
other pair in sorted coordinates.  Pairs that are frequent enough are then ranked themselves, and
pairs of (phrase, next word) are counted in the same way, which gives phrases one word longer, and so on.

A phrase can only be frequent if its first and last words without one are.  A bitmap of fixed
size holds the frequent phrases of the turn before and rules out nearly all others inside the tasks; it
lets some rare ones through, which drop out once they are counted.

Texts are cut into pieces at ``.,;:!?`` and line breaks, pieces into words at spaces and tabs; A-Z in
lower case.  Results for odd input: a null text is empty, a null language is ``und``.
Repeated rows count each time.  An empty table gives an empty result, and other columns are ignored.
Words are told apart by 64-bit hashes; phrases by those of their words.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.llm.texts import as_bytes, blocks, mixed
from panelkit.session import stored

TILE = 1024
HEAD = 2 * TILE
DENSE = TILE  # pairs that make a tile worth a dense array
BITS = 1 << 26
BLOCK = 4_000_000
BREAKS = b".,;:!?\x0a\x0b\x0c\x0d"
CLEAN = bytes(10 if b in BREAKS else b + 32 if 65 <= b <= 90 else b for b in range(256))


def combined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The id of a phrase from those of its beginning and its last word."""
    return mixed(mixed(left) + right)


def words_in_pieces(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Codes of all words, the distinct words, and each word's piece and text."""
    data = b"\n".join([b"", *texts, b""]).translate(CLEAN)
    chars = np.frombuffer(data, np.uint8)
    blank = (chars == 32) | (chars == 9) | (chars == 10)
    at = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    if not len(at):
        return np.zeros(0, np.int32), np.zeros(0, object), np.zeros(0, np.int64), np.zeros(0, np.int64)
    runs = pa.Array.from_buffers(pa.binary(), len(at) - 1, [None, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(data)])
    found = runs.take(pa.array(np.arange(0, len(at) - 1, 2))).dictionary_encode()
    ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
    return found.indices.to_numpy(), found.dictionary.to_numpy(zero_copy_only=False), np.cumsum(chars == 10)[at[::2]], np.searchsorted(ends, at[::2], "right")


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
    """For blocks of a batch: codes, distinct words, pieces, and each word's language as a code and by name."""
    langs = batch.column(1).dictionary_encode()
    names, codes, done = langs.dictionary.to_pylist(), langs.indices.to_numpy(), 0
    for block in blocks(as_bytes(batch.column(0)), BLOCK):
        words, distinct, pieces, text = words_in_pieces(block)
        yield words, distinct, pieces, codes[done : done + len(block)][text], names
        done += len(block)


def ids_of(distinct: np.ndarray, words: np.ndarray, langs: np.ndarray, names: list[str]) -> np.ndarray:
    """An id for each word occurrence; equal words of two languages differ."""
    own = np.fromiter(map(xxhash.xxh3_64_intdigest, distinct.tolist()), np.uint64, len(distinct))
    seeds = np.array([xxhash.xxh3_64_intdigest(name.encode()) for name in names], np.uint64)
    return combined(seeds[langs], own[words])  # not a plain sum, or "de" in English would equal "en" in German


def _words(texts: DataFrame) -> DataFrame:
    """All words with their counts: ``lang``, ``phrase``, ``id``, ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, distinct, _, langs, names in _blocks(batch):
                if len(words):
                    keys, n = np.unique(langs.astype(np.int64) * len(distinct) + words, return_counts=True)
                    lang, word = keys // len(distinct), keys % len(distinct)
                    ids = ids_of(distinct, word, lang, names).view(np.int64)
                    yield pa.RecordBatch.from_arrays([
                        pa.array(names).take(pa.array(lang)), pa.array(distinct[word], pa.binary()).cast(pa.string()), pa.array(ids), pa.array(n)], ["lang", "phrase", "id", "n"])

    found = texts.mapInArrow(count, "lang string, phrase string, id long, n long")
    return stored(found.groupBy("lang", "phrase", "id").agg(F.sum("n").alias("n")))


class Tiles:
    """Counts of pairs (left, right): dense for the pairs of frequent ids in full tiles, else sorted coordinates."""

    def __init__(self, lefts: np.ndarray, rights: np.ndarray):
        self.ids = lefts, rights
        self.order = [np.argsort(head) for head in self.ids]
        self.sorted = [head[order] for head, order in zip(self.ids, self.order)]
        self.dense: dict[int, np.ndarray] = {}

    def rank(self, side: int, ids: np.ndarray) -> np.ndarray:
        """The rank of each id by frequency, -1 behind the first ``HEAD``."""
        head = self.sorted[side]
        at = np.minimum(np.searchsorted(head, ids), len(head) - 1)
        return np.where(head[at] == ids, self.order[side][at], -1)

    def add(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Count pairs; returns those outside dense tiles with their counts."""
        if all(map(len, self.ids)):
            x, y = self.rank(0, left), self.rank(1, right)
            tile = np.where((x >= 0) & (y >= 0), x // TILE * (HEAD // TILE) + y // TILE, -1)
            for t, n in zip(*np.unique(tile, return_counts=True)):
                if t >= 0 and (n >= DENSE or t in self.dense):
                    own = tile == t
                    counts = np.bincount(x[own] % TILE * TILE + y[own] % TILE, minlength=TILE * TILE)
                    self.dense[t] = self.dense.get(t, 0) + counts
            rest = ~np.isin(tile, list(self.dense)) if self.dense else slice(None)
            left, right = left[rest], right[rest]
        order = np.argsort(combined(left, right))
        left, right = left[order], right[order]
        new = np.flatnonzero(np.r_[True, (left[1:] != left[:-1]) | (right[1:] != right[:-1])][: len(left)])
        return left[new], right[new], np.diff(np.append(new, len(left)))

    def rest(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """The counts of the dense tiles."""
        lefts, rights = self.ids
        for t, counts in self.dense.items():
            at = np.flatnonzero(counts)
            yield lefts[t // (HEAD // TILE) * TILE + at // TILE], rights[t % (HEAD // TILE) * TILE + at % TILE], counts[at]


def _head(phrases: DataFrame) -> np.ndarray:
    """The ids of the ``HEAD`` most frequent phrases."""
    return np.array([r["id"] for r in phrases.orderBy(F.desc("n"), "id").limit(HEAD).select("id").collect()], np.int64).view(np.uint64)


def _bitmap(phrases: DataFrame) -> np.ndarray:
    """``BITS`` bits, set where a phrase's id falls."""
    slot = F.col("id").bitwiseAND(F.lit(BITS - 1)) + 1
    found = phrases.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect()
    out = np.zeros((BITS >> 15, 1 << 12), np.uint8)
    for part, bits in found:
        out[part - 1] = np.frombuffer(bits, np.uint8)
    return out.ravel()


def _longer(texts: DataFrame, words: DataFrame, shorter: DataFrame, size: int, least: int) -> DataFrame:
    """Phrases of ``size`` words that occur ``least`` times, from the frequent ones with a word less."""
    shared = texts.sparkSession.sparkContext.broadcast((_bitmap(shorter), _head(shorter), _head(words)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, *heads = shared.value
        tiles = Tiles(*heads)
        out = lambda left, right, n: pa.RecordBatch.from_arrays([pa.array(left.view(np.int64)), pa.array(right.view(np.int64)), pa.array(n.astype(np.int64))], ["prefix", "last", "n"])
        for batch in batches:
            for codes, distinct, pieces, langs, names in _blocks(batch):
                ids = ids_of(distinct, codes, langs, names)
                parts = functools.reduce(lambda p, i: combined(p[:-1], ids[i:]), range(1, size - 1), ids)
                slot = parts & np.uint64(BITS - 1)
                known = (bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
                if len(parts) > 1:
                    at = np.flatnonzero(known[:-1] & known[1:] & (pieces[: len(parts) - 1] == pieces[size - 1 :]))
                    yield out(*tiles.add(parts[at], ids[at + size - 1]))
        for counted in tiles.rest():
            yield out(*counted)

    counted = texts.mapInArrow(count, "prefix long, last long, n long").groupBy("prefix", "last").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    counted = counted.join(shorter.select(F.col("id").alias("prefix"), "lang", F.col("phrase").alias("begin"), "parts"), "prefix")
    counted = counted.join(words.select(F.col("id").alias("last"), F.col("phrase").alias("word")), "last")
    named = counted.select("lang", F.concat_ws(" ", "begin", "word").alias("phrase"), F.concat("parts", F.array("last")).alias("parts"), "n")
    return stored(named.withColumn("spans", _spans(size)("parts")).withColumn("id", F.element_at("spans", -1)))


def span_places(size: int) -> list[tuple[int, int]]:
    """All stretches of a phrase, short ones first, as (first word, end)."""
    return [(i, i + n) for n in range(1, size + 1) for i in range(size - n + 1)]


def _spans(size: int):
    """The ids of all stretches of a phrase from those of its words."""

    @F.arrow_udf("array<long>")
    def spans(parts: pa.Array) -> pa.Array:
        words = parts.flatten().to_numpy().view(np.uint64).reshape(-1, size)
        found = [functools.reduce(combined, (words[:, k] for k in range(i, end))) for i, end in span_places(size)]
        flat = np.stack(found, 1).ravel().view(np.int64)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(words) + 1) * len(found), pa.int32()), pa.array(flat))

    return spans


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", most_words: int = 3, least: int = 10, covered: int = 50, top: int = 2000) -> DataFrame:
    """Each language's ``top`` phrases of 2 to ``most_words`` words that occur at least ``least`` times.

    Returns ``lang``, ``rank``, ``phrase``, ``a`` (its count), ``l`` and ``r`` (the counts of both sides of its weakest cut),
    ``n`` (all words of the language) and ``score``, the whole part of 1,000,000 a² / (l r).  A phrase is
    left out if a longer one that holds it has at least ``covered`` percent of its occurrences.
    """
    texts = docs.select(text, F.coalesce(lang, F.lit("und")).alias("lang"))
    every = _words(texts)
    words = stored(every.where(F.col("n") >= least).withColumn("parts", F.array("id")))
    levels = [words]
    for size in range(2, most_words + 1):
        levels.append(_longer(texts, words, levels[-1], size, least))

    known = functools.reduce(DataFrame.union, (level.select("id", "n") for level in levels))
    cuts, inner = [], []
    for size, level in enumerate(levels[1:], 2):
        place = {span: F.get("spans", F.lit(i)) for i, span in enumerate(span_places(size))}
        ways = [F.struct(F.lit(k).alias("k"), place[0, k].alias("first"), place[k, size].alias("rest")) for k in range(1, size)]
        cuts.append(level.select("id", F.col("n").alias("a"), F.inline(F.array(*ways))))
        if size > 2:
            inner.append(level.select("n", F.explode(F.array(*(p for (i, end), p in place.items() if 1 < end - i < size))).alias("id")))

    of = lambda side, name: known.select(F.col("id").alias(side), F.col("n").alias(name))
    weighed = functools.reduce(DataFrame.union, cuts).join(of("first", "l"), "first").join(of("rest", "r"), "rest")
    exact = "(1000000BD * cast(a as decimal(15,0)) * cast(a as decimal(15,0))) div (cast(l as decimal(15,0)) * cast(r as decimal(15,0)))"
    weakest = weighed.withColumn("score", F.expr(exact)).groupBy("id").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    phrases = functools.reduce(DataFrame.union, (level.select("id", "lang", "phrase", F.col("n").alias("a")) for level in levels[1:])).join(weakest, "id")
    if inner:
        longer = functools.reduce(DataFrame.union, inner).groupBy("id").agg(F.max("n").alias("longer"))
        phrases = phrases.join(longer, "id", "left").where(F.coalesce(100 * F.col("longer") < covered * F.col("a"), F.lit(True)))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = phrases.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = every.groupBy("lang").agg(F.sum("n").alias("n"))
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
