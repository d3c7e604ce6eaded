"""Toxicity score: FTRL-proximal logistic regression over hashed word features.

Features are single words, neighbouring pairs and pairs with one word between them,
each present or absent.  The online learner has its own rate for every coordinate and an
L1 penalty that keeps most weights at zero, so the model is a short list of buckets and
weights that can be broadcast.

An online learner reads its rows in turn, so it runs in one task over at most
``max_rows`` labelled texts, picked by the hash of their key; scoring covers every row.
Only the picked texts go to that task, in an order fixed by their keys.

Results for odd input: null and empty texts get the score of a text without features.
Rows whose label is null are not learnt from; without any labelled text every score is 0.5.
Columns named like an output are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.texts import Words, as_bytes, blocks, mixed, words_of

BUCKETS = 1 << 20
# Letters in lower case; digits and bytes of other letters stay; all else separates words.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or 48 <= b <= 57 or b >= 128 else 32 for b in range(256))


def features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all features in the texts, and the text of each."""
    words: Words = words_of([t.translate(LETTERS) for t in texts])
    h, of = words.hashes(), words.text_of
    found, owners = [h], [of]
    for gap in (1, 2):
        same = of[gap:] == of[:-gap]
        found.append(mixed(h[:-gap] * np.uint64(2 * gap + 1) + h[gap:])[same])
        owners.append(of[gap:][same])
    return (np.concatenate(found) & np.uint64(BUCKETS - 1)).astype(np.int64), np.concatenate(owners)


class FollowTheLeader:
    """FTRL-proximal updates: one learning rate per coordinate, L1 and L2 penalties."""

    def __init__(self, alpha: float = 2.0, beta: float = 1.0, l1: float = 6.0, l2: float = 0.0):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z, self.n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)  # the last one is the intercept

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        return np.where(np.abs(z) <= self.l1, 0.0, (np.sign(z) * self.l1 - z) / ((self.beta + np.sqrt(n)) / self.alpha + self.l2))

    def learn(self, at: np.ndarray, label: int) -> None:
        w = self.weights(at)
        error = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
        n = self.n[at]
        self.z[at] += error - (np.sqrt(n + error * error) - np.sqrt(n)) / self.alpha * w
        self.n[at] = n + error * error


def labelled_texts(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic", max_rows: int = 30_000) -> DataFrame:
    """Texts with their labels, for about ``max_rows`` labels picked by the hash of their key.

    The picked labels are few, so they travel to the documents and only picked texts are shuffled.
    ``place`` is the hash of the key, for an order of learning that no partitioning changes.
    """
    labels = labels.where(F.col(key).isNotNull() & F.col(label).isNotNull()).select(key, F.col(label).cast("int").alias("label"))
    share = min(1.0, max_rows / max(labels.count(), 1))
    picked = labels.where(F.pmod(F.xxhash64(key), F.lit(1 << 20)) < int(share * (1 << 20)))
    return docs.select(key, F.col(text).alias("text")).join(F.broadcast(picked), key).select("text", "label", F.xxhash64(key).alias("place"))


def train(labelled: DataFrame, passes: int = 4) -> dict[int, float]:
    """Learn from ``labelled_texts``: weights other than zero by bucket; the intercept is at ``BUCKETS``."""

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple[np.ndarray, int]] = []
        for batch in batches:
            labels = iter(batch.column(1).to_pylist())
            for block in blocks(as_bytes(batch.column(0))):
                at, of = features(block)
                ends = np.cumsum(np.bincount(of, minlength=len(block)))
                own = np.split(at[np.argsort(of, kind="stable")], ends[:-1])
                rows += [(np.append(np.unique(x), BUCKETS).astype(np.int32), y) for x, y in zip(own, labels)]
        learner = FollowTheLeader()
        for _ in range(passes):
            for at, y in rows:
                learner.learn(at, y)
        w = learner.weights()
        keep = np.flatnonzero(w)
        yield pa.RecordBatch.from_arrays([pa.array(keep), pa.array(w[keep])], ["bucket", "weight"])

    rows = labelled.where(F.col("text").isNotNull() & F.col("label").isNotNull()).repartition(1)
    rows = rows.sortWithinPartitions("place", F.xxhash64("text"), "label").select("text", "label")
    found = rows.mapInArrow(fit, "bucket long, weight double").toArrow()
    return dict(zip(found["bucket"].to_pylist(), found["weight"].to_pylist()))


def score(docs: DataFrame, weights: dict[int, float], text: str = "text") -> DataFrame:
    """Add ``score``, the probability of the label, and ``predicted`` (1 from 0.5 on)."""
    shared = docs.sparkSession.sparkContext.broadcast((np.array([*weights], np.int64), np.array([*weights.values()])))

    @F.arrow_udf("double")
    def probability(batch: pa.Array) -> pa.Array:
        table = np.zeros(BUCKETS + 1)
        table[shared.value[0]] = shared.value[1]
        out = [np.zeros(0)]
        for block in blocks(as_bytes(batch)):
            at, of = features(block)
            keep = np.flatnonzero(table[at])
            once = np.unique(of[keep] * BUCKETS + at[keep])  # a feature counts once in a text
            sums = np.bincount(once // BUCKETS, table[once % BUCKETS], len(block)) + table[BUCKETS]
            out.append(1 / (1 + np.exp(-np.clip(sums, -35, 35))))
        return pa.array(np.concatenate(out))

    return docs.withColumn("score", probability(text)).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
