"""Quality rules by distribution divergence.

Two histograms of a text are compared with those of each language in the corpus: the
classes of its characters and the share of each language's common words.  The measure is
the Jensen-Shannon distance (0: equal, 1: nothing in common) to the closest language.  Short
texts have ragged histograms, so each rule applies only from a minimum length on.  Simple
counts (words, symbols, repeated lines and words) come with it and make the base rules.

Results for odd input: null and empty texts have no words and fail the base rules.
Rows without a language don't enter the references; if no row has one, only the base rules
apply.  Columns named like an output are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.llm.texts import Words, as_bytes, blocks, few_at_a_time, words_of

SYMBOLS = b"#*$%&|<>"
CLASSES = np.array([
    0 if 97 <= b <= 122 else 1 if 65 <= b <= 90 else 2 if 48 <= b <= 57 else 3 if b == 32 or 9 <= b <= 13
    else 4 if b in SYMBOLS else 5 if b >= 128 else 6 if b in b".,;:!?'\"()-" else 7 for b in range(256)], np.int64)
N_CLASSES = 8
HELD_WORDS = 50_000
HELD_ROWS = 2_000
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def class_counts(texts: list[bytes]) -> np.ndarray:
    """Characters of each class (bytes, for letters outside ASCII) in each text."""
    each = [np.bincount(CLASSES[np.frombuffer(t, np.uint8)], minlength=N_CLASSES) for t in texts]
    return np.array(each, np.int64).reshape(-1, N_CLASSES)


def repeated_words(words: Words, size: int = 3) -> np.ndarray:
    """Words of each text that lie in a run of ``size`` words found twice or more in that text."""
    n, codes, of = len(words.distinct) + 1, words.codes.astype(np.int64), words.text_of
    keys = codes
    for i in range(1, size):
        if n > 2**62 // (len(words.distinct) + 1):  # too many different words to pack: number the runs anew
            keys = np.unique(keys, return_inverse=True)[1]
            n = len(keys) + 1
        keys = keys[:-1] * (len(words.distinct) + 1) + codes[i:]
        n *= len(words.distinct) + 1
    whole = np.flatnonzero(of[: len(keys)] == of[size - 1 :])
    order = whole[np.argsort(keys[whole], kind="stable")]  # equal runs stand in text order
    same = (keys[order[1:]] == keys[order[:-1]]) & (of[order[1:]] == of[order[:-1]])
    covered = np.zeros(len(codes), bool)
    for i in range(size):
        covered[order[1:][same] + i] = covered[order[:-1][same] + i] = True
    return np.bincount(of[covered], minlength=len(words.ends))


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def text_counts(texts: list[bytes], words: Words) -> list[np.ndarray]:
    """The columns ``COUNTS`` of each text."""
    each = lambda f: np.fromiter(map(f, texts), np.int64, len(texts))
    blank = each(lambda t: sum(t.count(c) for c in (b" ", b"\n", b"\t", b"\r", b"\x0b", b"\x0c")))
    chars = each(lambda t: len(t) if t.isascii() else len(t.decode("utf-8", "replace")))
    return [words.counts, chars - blank, class_counts(texts)[:, 4], each(repeated_lines), repeated_words(words)]


@dataclass
class References:
    """Histograms of each language: classes of characters, and common words with all others last."""

    classes: np.ndarray
    common: list[bytes]
    words: np.ndarray


def divergence(counts: np.ndarray, references: np.ndarray) -> np.ndarray:
    """The Jensen-Shannon distance of each row's histogram to the closest reference."""
    def entropy(x: np.ndarray) -> np.ndarray:
        return -(x * np.log2(np.where(x > 0, x, 1))).sum(-1)

    p = counts / np.maximum(counts.sum(1, keepdims=True), 1)
    each = [entropy((p + q) / 2) - (entropy(p) + entropy(q)) / 2 for q in references]
    return np.sqrt(np.clip(np.min(each, axis=0), 0, 1))


def language_references(docs: DataFrame, text: str = "text", lang: str = "lang", top: int = 50) -> References:
    """Histograms per language over all documents, with each language's ``top`` most frequent words."""

    def counted(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), (pa.string(), pa.binary(), pa.int32(), pa.int64()))], ["lang", "word", "class", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes: dict[str, np.ndarray] = {}
        seen: dict[tuple[str, bytes], int] = {}
        for batch in (b.slice(start, HELD_ROWS) for b in batches for start in range(0, b.num_rows, HELD_ROWS)):
            langs, texts = np.array(batch.column(1).to_pylist(), object), np.array([*as_bytes(batch.column(0)), None], object)[:-1]
            for name in set(langs):
                for block in blocks(texts[langs == name].tolist()):
                    classes[name] = classes.get(name, 0) + class_counts(block).sum(0)
                    words = words_of(block)
                    n = np.bincount(words.codes, minlength=len(words.distinct)).tolist()
                    seen[name, b""] = seen.get((name, b""), 0) + len(words.codes)  # the empty word stands for all
                    for word, k in zip(words.distinct.tolist(), n):
                        seen[name, word] = seen.get((name, word), 0) + k
                    if len(seen) > HELD_WORDS:
                        yield counted([(name, word, None, n) for (name, word), n in seen.items()])
                        seen.clear()
        rows = [(name, None, i, n) for name, own in classes.items() for i, n in enumerate(own.tolist())]
        rows += [(name, word, None, n) for (name, word), n in seen.items()]
        if rows:
            yield counted(rows)

    rows = docs.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(text, lang)
    sums = rows.mapInArrow(count, "lang string, word binary, class int, n long").groupBy("lang", "word", "class").agg(F.sum("n").alias("n"))
    # Per language: all classes, the number of all words and the most frequent words.
    first = Window.partitionBy("lang", F.col("class").isNull()).orderBy(F.desc("n"), "word", "class")
    found = sums.withColumn("place", F.row_number().over(first)).where(F.col("place") <= max(top + 1, N_CLASSES)).collect()
    names = sorted({r["lang"] for r in found})
    common = sorted({bytes(r["word"]) for r in found if r["word"]})
    classes, words, total = np.zeros((len(names), N_CLASSES)), np.zeros((len(names), len(common) + 1)), np.zeros(len(names))
    for r in found:
        i = names.index(r["lang"])
        if r["class"] is not None:
            classes[i, r["class"]] = r["n"]
        elif r["word"]:
            words[i, common.index(bytes(r["word"]))] = r["n"]
        else:
            total[i] = r["n"]
    words[:, -1] = total - words.sum(1)
    return References(classes / np.maximum(classes.sum(1, keepdims=True), 1), common, words / np.maximum(total[:, None], 1))


def judge(
    docs: DataFrame, references: References, text: str = "text", min_words: int = 50, max_repeated: int = 50,
    min_chars: int = 200, max_class_distance: float = 0.3, min_words_for_common: int = 50, max_word_distance: float = 0.46,
) -> DataFrame:
    """Add the ``COUNTS``, ``class_distance``, ``word_distance``, ``base_failed`` and ``kept``.

    A text fails the base rules with fewer than ``min_words`` words or more than
    ``max_repeated`` percent repeated words, and is rejected when a distance that applies
    at its length is over its limit.
    """
    shared = docs.sparkSession.sparkContext.broadcast(references)
    fields = [pa.field(c, pa.int64()) for c in COUNTS] + [pa.field(c, pa.float64()) for c in ("class_distance", "word_distance")]

    @F.arrow_udf(", ".join(f"{f.name} {'long' if i < len(COUNTS) else 'double'}" for i, f in enumerate(fields)))
    def measure(batch: pa.Array) -> pa.Array:
        own = shared.value
        place = {w: i for i, w in enumerate(own.common)}
        parts = []
        for block in blocks(few_at_a_time(batch)):
            words = words_of(block)
            parts.append(text_counts(block, words))
            width = len(own.common) + 1
            if len(own.classes):
                which = np.fromiter((place.get(w, width - 1) for w in words.distinct.tolist()), np.int64, len(words.distinct))
                common = np.bincount(words.text_of * width + which[words.codes], minlength=len(block) * width).reshape(-1, width)
                parts[-1] += [divergence(class_counts(block), own.classes), divergence(common, own.words)]
            else:
                parts[-1] += [np.zeros(len(block))] * 2
        columns = [np.concatenate(x) for x in zip(*parts)] if parts else [np.zeros(0)] * len(fields)
        return pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, fields)], fields=fields)

    out = docs.withColumn("kept", measure(text))
    out = out.withColumns({f.name: F.col(f"kept.{f.name}") for f in fields})
    failed: Column = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    odd = ((F.length(text) >= min_chars) & (F.col("class_distance") > max_class_distance)) | (
        (F.col("n_words") >= min_words_for_common) & (F.col("word_distance") > max_word_distance))
    return out.withColumns({"base_failed": failed, "kept": ~failed & ~F.coalesce(odd, F.lit(False))})
