"""Hard negatives for contrastive training: rows of another label that score almost as high as a positive.

Vectors are scaled and rounded down to whole numbers, so that scores, their inner products, are exact.  Each anchor's positives are its best
other rows of the same label; the negatives of a positive are the best rows of other labels whose score
lies between two percentages of the positive's.

Anchors are dealt into blocks, and each block is tied together by a spanning tree of short
edges.  A row x scores with an anchor c within ``|c - p| * |x|`` of what it scores with the
anchor's parent p.  So going down the tree, bounds are known before any score is: rows whose
bounds can't reach the best ones, or miss the window, are never scored with that anchor.

Rows are dealt into chunks, and every chunk meets every block of anchors once: first for the positives,
then, with their scores known, for the negatives.  Each meeting returns a few rows for each anchor,
which Spark merges.  Many equal rows spread over all chunks.

Results for odd input: rows with a null label or vector, or with a null or non-finite
component, take no part; missing components at a vector's end count as 0.  Equal scores are ordered
by id; repeated rows compete like others, except that rows with the anchor's id are never its positives.  An empty
table gives an empty result, and other columns are ignored.  Scores beyond 64 bits count as the last 64-bit number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.session import stored

ANCHORS = 1024
ROWS = 4096
EXACT = 2.0**53
NONE = np.zeros(0, np.int64)


def spanning_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A shortest spanning tree: the order in which points join it, each one's parent (-1: the root) and edge length."""
    n = len(points)
    parent, length = np.full(n, -1), np.full(n, np.inf)
    order, open_, now = np.zeros(n, np.int64), np.ones(n, bool), 0
    for i in range(n):
        order[i], open_[now] = now, False
        far = np.sqrt(((points - points[now]) ** 2).sum(1))
        closer = open_ & (far < length)
        parent[closer], length[closer] = now, far[closer]
        now = int(np.argmin(np.where(open_, length, np.inf)))
    return order, parent, np.where(parent < 0, 0.0, length)


class Chunk:
    """Rows to be scored: ids, labels and whole-number vectors."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.norms = np.sqrt((vectors**2).sum(1))

    def scores(self, anchor: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Exact scores of the rows ``at``."""
        if self.norms.max(initial=0) * np.sqrt((anchor**2).sum()) < EXACT:
            return (self.vectors[at] @ anchor).astype(np.int64)
        whole = [int(x) for x in anchor]
        exact = (sum(int(a) * b for a, b in zip(self.vectors[i], whole)) for i in at.tolist())
        return np.array([min(max(x, -(2**63)), 2**63 - 1) for x in exact], np.int64)

    def best(self, at: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
        """Places in ``at`` of the ``k`` highest scores, ties by id."""
        if len(at) > 4 * k:
            fine = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
            return fine[np.lexsort((self.ids[at[fine]], -scores[fine]))[:k]]
        return np.lexsort((self.ids[at], -scores))[:k]


def walk(anchors: np.ndarray, chunk: Chunk) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Go down the anchors' tree; yields each anchor with bounds (low, high) of all rows' scores.

    The caller writes the scores that it works out into both bounds, which makes the children's tighter.
    """
    order, parent, length = spanning_tree(anchors)
    children = np.bincount(parent[parent >= 0], minlength=len(anchors))
    low, high = {}, {}
    for i in order.tolist():
        p = int(parent[i])
        if p < 0:
            low[i] = chunk.vectors @ anchors[i]
            slack = np.abs(low[i]) * 1e-12 + chunk.norms * np.sqrt((anchors[i] ** 2).sum()) * 1e-12
            low[i], high[i] = low[i] - slack, low[i] + slack
        else:
            reach = chunk.norms * length[i] * (1 + 1e-9) + 1e-6
            low[i], high[i] = low[p] - reach, high[p] + reach
            children[p] -= 1
            if not children[p]:
                del low[p], high[p]
        yield i, low[i], high[i]
        if not children[i]:
            del low[i], high[i]


def _at_least(low: np.ndarray, k: int) -> float:
    """A score that ``k`` rows reach for certain."""
    return np.partition(low, -k)[-k] if len(low) >= k else -np.inf


def positives_in(anchors: Chunk, chunk: Chunk, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each anchor the places of its best rows of the same label, and their scores."""
    for i, low, high in walk(anchors.vectors, chunk):
        own = np.flatnonzero((chunk.labels == anchors.labels[i]) & (chunk.ids != anchors.ids[i]))
        own = own[high[own] >= _at_least(low[own], k)]
        scores = chunk.scores(anchors.vectors[i], own)
        low[own] = high[own] = scores
        best = chunk.best(own, scores, k)
        yield i, own[best], scores[best]


def negatives_in(anchors: Chunk, positives: list[np.ndarray], chunk: Chunk, k: int, window: tuple[int, int]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For each anchor and positive score the places of the best rows of other labels in its window, and their scores."""
    for i, low, high in walk(anchors.vectors, chunk):
        other, known = chunk.labels != anchors.labels[i], np.zeros(len(chunk.ids), bool)
        for positive in np.unique(positives[i]).tolist():
            bottom, top = -(-window[0] * positive // 100), window[1] * positive // 100
            near = np.flatnonzero(other & (high >= bottom) & (low <= top))
            near = near[high[near] >= _at_least(low[near][(low[near] >= bottom) & (high[near] <= top)], k)]
            new = near[~known[near]]
            low[new] = high[new] = chunk.scores(anchors.vectors[i], new)
            known[new] = True
            scores = low[near].astype(np.int64) if np.abs(low[near]).max(initial=0) < EXACT else chunk.scores(anchors.vectors[i], near)
            fits = (scores >= bottom) & (scores <= top)
            near, scores = near[fits], scores[fits]
            best = chunk.best(near, scores, k)
            yield i, positive, near[best], scores[best]


def _chunk(rows: pa.Table, scale: float) -> Chunk:
    vectors = rows["vector"].combine_chunks()
    size = np.diff(vectors.offsets.to_numpy())
    table = np.zeros((len(size), size.max(initial=0)))
    table[np.arange(table.shape[1]) < size[:, None]] = np.floor(vectors.flatten().to_numpy() * scale)
    return Chunk(rows["id"].to_numpy(), rows["label"].to_numpy(), table)


def _same_width(a: Chunk, b: Chunk) -> None:
    width = max(a.vectors.shape[1], b.vectors.shape[1])
    for c in (a, b):
        c.vectors = np.pad(c.vectors, ((0, 0), (0, width - c.vectors.shape[1])))


def mine(rows: DataFrame, is_anchor: str, id: str = "vec_id", label: str = "label", vector: str = "embedding",
         positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95), scale: float = 256) -> DataFrame:
    """The best ``negatives`` for each anchor and positive.

    ``is_anchor`` is a condition in SQL; components are multiplied by ``scale`` before rounding.  Returns ``anchor_id``,
    ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and ``negative_score``.
    """
    usable = F.col(label).isNotNull() & F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
    rows = rows.where(usable).select(
        F.col(id).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).cast("array<double>").alias("vector"), F.coalesce(F.expr(is_anchor), F.lit(False)).alias("is_anchor"))
    rows = stored(rows)
    anchors = rows.where("is_anchor").drop("is_anchor")
    chunks, parts = rows.count() // ROWS + 1, anchors.count() // ANCHORS + 1
    every = lambda name, n: F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)
    renamed = [F.col(c).alias(c) for c in ("id", "label", "vector")]  # new columns, as both sides of a cogroup need
    dealt = rows.select(*renamed, F.pmod(F.xxhash64("id"), F.lit(chunks)).alias("chunk"), every("part", parts))
    part = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(parts)).cast("int").alias("part")

    def first(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return pa.table([NONE] * 3, ["anchor", "other", "score"])
        own, chunk = _chunk(left, scale), _chunk(right, scale)
        _same_width(own, chunk)
        found = list(positives_in(own, chunk, positives))
        n = [len(at) for _, at, _ in found]
        return pa.table([np.repeat(own.ids[[i for i, *_ in found]], n), chunk.ids[np.concatenate([at for _, at, _ in found])], np.concatenate([s for *_, s in found])], ["anchor", "other", "score"])

    def met(asked: DataFrame, work, schema: str) -> DataFrame:
        asked = asked.select("*", part, every("chunk", chunks)).withColumn("chunk", F.col("chunk").cast("long"))
        return asked.groupBy("part", "chunk").cogroup(dealt.groupBy("part", "chunk")).applyInArrow(work, schema)

    def top(found: DataFrame, keys: list[str], k: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), "other")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    best = top(met(anchors, first, "anchor long, other long, score long"), ["anchor"], positives)
    best = stored(best.select("anchor", F.col("other").alias("positive"), F.col("score").alias("positive_score")))
    scores = best.groupBy(F.col("anchor").alias("id")).agg(F.collect_set("positive_score").alias("positives"))

    def second(left: pa.Table, right: pa.Table) -> pa.Table:
        names = ["anchor", "positive_score", "other", "score"]
        if not left.num_rows or not right.num_rows:
            return pa.table([NONE] * 4, names)
        own, chunk = _chunk(left, scale), _chunk(right, scale)
        _same_width(own, chunk)
        asked = [x.values.to_numpy() for x in left["positives"].combine_chunks()]
        found = list(negatives_in(own, asked, chunk, negatives, window))
        n = [len(at) for *_, at, _ in found]
        return pa.table([
            np.repeat(own.ids[[i for i, *_ in found]], n), np.repeat(np.array([p for _, p, *_ in found], np.int64), n),
            chunk.ids[np.concatenate([at for *_, at, _ in found])], np.concatenate([s for *_, s in found])], names)

    near = met(anchors.join(scores, "id"), second, "anchor long, positive_score long, other long, score long")
    near = top(near, ["anchor", "positive_score"], negatives)
    return best.join(near, ["anchor", "positive_score"]).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", F.col("other").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
