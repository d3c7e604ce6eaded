"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts n-grams per language in every partition, adds them up in Spark and
collects one count per language and bucket, a size set by ``BUCKETS`` and the number of
languages, not by the corpus.  The matrix of log-probabilities is broadcast, and texts
are scored in numpy blocks by looking up only the n-grams that occur.

Results for odd input: a null text or one without a letter gets ``und`` with score 0; so does
every text when there is no labelled text to learn from.  Rows with a null language are not
learnt from.  Columns named like an output are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.texts import as_bytes, blocks

BUCKETS = 1 << 16
ORDERS = (2, 3)
UNKNOWN = "und"


def ngrams(texts: list[bytes], orders: tuple[int, ...] = ORDERS) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
    """Buckets of the n-grams that start at each place, those places whose n-gram ends in the next text, and where each text starts.

    The first two hold one array per order.
    """
    padded = [f" {t.decode('utf-8', 'replace').lower()} " for t in texts]
    chars = np.frombuffer("".join([*padded, "  "]).encode("utf-32-le"), np.uint32)
    ends = np.cumsum([0, *map(len, padded)])
    n, found, over = len(chars) - 2, [], []
    for order in orders:
        h = np.full(n, order, np.uint32)
        for i in range(order):
            h = (h ^ chars[i : i + n]) * np.uint32(0x9E3779B1)
            h ^= h >> np.uint32(15)
        found.append(h % np.uint32(BUCKETS))
        over.append((ends[1:, None] - np.arange(1, order)).ravel())
    return found, over, ends[:-1]


@dataclass
class LanguageModel:
    languages: list[str]
    log_probs: np.ndarray  # languages x (orders * buckets)
    log_priors: np.ndarray

    def score(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The index of the likeliest language of each text and its posterior probability."""
        found, over, starts = ngrams(texts)
        total = np.repeat(self.log_priors[:, None], len(texts), 1)
        for k, grams in enumerate(found):
            for i, row in enumerate(self.log_probs[:, k * BUCKETS : (k + 1) * BUCKETS]):
                values = row[grams]
                values[over[k]] = 0
                total[i] += np.add.reduceat(values, starts, dtype=np.float64)
        best = total.argmax(0)
        return best, 1 / np.exp(total - total.max(0)).sum(0)


def train(docs: DataFrame, text: str = "text", lang: str = "lang", smoothing: float = 0.5) -> LanguageModel:
    """Learn from all rows with a text and a language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        seen: dict[str, int] = {}
        for batch in batches:
            langs = np.array(batch.column(1).to_pylist(), object)
            texts = np.array([*as_bytes(batch.column(0)), None], object)[:-1]
            for name in set(langs):
                own = texts[langs == name].tolist()
                seen[name] = seen.get(name, 0) + len(own)
                total = sums.setdefault(name, np.zeros(len(ORDERS) * BUCKETS, np.int64))
                for block in blocks(own):
                    for k, (grams, over) in enumerate(zip(*ngrams(block)[:2])):
                        total[k * BUCKETS : (k + 1) * BUCKETS] += np.bincount(np.delete(grams, over), minlength=BUCKETS)
        for name, total in sums.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * (len(at) + 1)), pa.array([-1, *at.tolist()], pa.int32()), pa.array([seen[name], *total[at].tolist()], pa.int64())], ["lang", "bucket", "n"])

    rows = docs.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(text, lang)
    found = rows.mapInArrow(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    names = sorted(set(found["lang"].to_pylist()))
    of = found["lang"].combine_chunks().dictionary_encode()
    row = np.array([names.index(x) for x in of.dictionary.to_pylist()], np.int64)[of.indices.to_numpy()] if names else np.zeros(0, np.int64)
    counts = np.zeros((len(names), len(ORDERS) * BUCKETS + 1))
    counts[row, found["bucket"].to_numpy()] = found["n"].to_numpy()
    docs_of, counts = counts[:, -1], counts[:, :-1].reshape(len(names), len(ORDERS), BUCKETS) + smoothing
    probs = np.log(counts / counts.sum(2, keepdims=True)).reshape(len(names), len(ORDERS) * BUCKETS)
    return LanguageModel(names, probs.astype(np.float32), np.log(docs_of / max(docs_of.sum(), 1)))


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (the posterior probability, 0 to 1)."""
    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang:string, score:double>")
    def guess(batch: pa.Array) -> pa.Array:
        own = shared.value
        parts = [own.score(block) for block in blocks(as_bytes(batch))]
        best, score = (np.concatenate(x) for x in zip(*parts)) if parts else (np.zeros(0, np.int64), np.zeros(0))
        names = pa.array(own.languages).take(pa.array(best))
        return pa.StructArray.from_arrays([names, pa.array(score)], ["lang", "score"])

    known = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    out = docs.withColumn("lang_pred", guess(text))
    return out.withColumns({
        "score": F.when(known, F.col("lang_pred.score")).otherwise(0.0), "lang_pred": F.when(known, F.col("lang_pred.lang")).otherwise(UNKNOWN)})
