"""Language-model scores from a hidden Markov model.

Latent states emit word classes (a hash of the word's last letters), and a class emits a
word by its corpus count.  So the number of states and classes bounds the trained tables,
while the word counts grow with the corpus and never leave Spark.

1. ``encode`` turns the texts into blocks: one row holds many texts as numbers into the
   block's own word list.
2. ``count_words`` adds up each word's count over all blocks and sends it back to the
   blocks that hold the word, in one shuffle by word.
3. ``train`` runs Baum-Welch: every partition adds up expected transitions and emissions
   for its texts, Spark sums them, and the new tables go out to the next pass.
4. ``score`` runs the scaled forward recursion over every whole text, which gives its exact
   likelihood, next to the score of a unigram model with one added to each count.

Results for odd input: a null or empty text is its end token alone.  Repeated rows count each
time.  Without training texts every count is zero and the states keep their start values.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.llm.texts import as_bytes, blocks, words_of
from panelkit.session import stored

END = b"\n"  # cannot be a word
CLASSES = 2048
BLOCK = 8_000_000
GROUP = 200_000


def word_class(word: bytes) -> int:
    """Words with the same ending share a class; the end token has the last one for itself."""
    return CLASSES - 1 if word == END else zlib.crc32(word[-4:]) % (CLASSES - 1)


def encode(docs: DataFrame, key: str = "doc_id", text: str = "text", held_out: str = "held_out") -> DataFrame:
    """Texts as blocks of word numbers; each text ends with the end token."""
    kind = docs.schema[key].dataType.simpleString()
    schema = f"block string, keys array<{kind}>, held array<boolean>, lengths array<int>, codes binary, words array<binary>, classes array<int>, counts array<int>"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import uuid

        def rows():
            for batch in batches:
                yield from zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), as_bytes(batch.column(1)))

        waiting: list = []

        def lowered():
            for k, held, t in rows():
                waiting.append((k, held))
                yield t.lower()

        for block in blocks(lowered(), BLOCK):
            own = waiting[: len(block)]
            del waiting[: len(block)]
            words = words_of(block)
            end = len(words.distinct)
            codes = np.insert(words.codes, words.ends, end).astype(np.int32)
            lengths = words.counts + 1
            held = np.array([h for _, h in own], bool)
            counts = np.bincount(codes[np.repeat(~held, lengths)], minlength=end + 1)
            distinct = [*words.distinct.tolist(), END]
            fields = [[uuid.uuid4().hex], [[k for k, _ in own]], [held], [lengths], [codes.tobytes()], [distinct], [list(map(word_class, distinct))], [counts]]
            types = [pa.string(), pa.list_(batch_key), pa.list_(pa.bool_()), pa.list_(pa.int32()), pa.binary(), pa.list_(pa.binary()), pa.list_(pa.int32()), pa.list_(pa.int32())]
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(fields, types)], [f.split()[0] for f in schema.split(", ")])

    from pyspark.sql.pandas.types import to_arrow_type

    batch_key = to_arrow_type(docs.schema[key].dataType)
    return stored(docs.select(key, text, held_out).mapInArrow(pack, schema))


def count_words(encoded: DataFrame) -> DataFrame:
    """For each word of each block (``block``, ``place``, ``class``) its training count ``c`` in the whole corpus.

    ``first`` marks one row per word, for sums over distinct words.
    """
    rows = encoded.select("block", F.posexplode(F.arrays_zip("words", "classes", "counts")).alias("place", "w"))
    rows = rows.select("block", "place", F.col("w.words").alias("word"), F.col("w.classes").alias("class"), F.col("w.counts").alias("n"))
    word = Window.partitionBy("word")
    found = rows.select("block", "place", "class", F.sum("n").over(word).alias("c"), (F.col("block") == F.min("block").over(word)).alias("first"))
    return stored(found)


@dataclass
class HiddenMarkovModel:
    start: np.ndarray  # states
    move: np.ndarray  # states x states
    emit: np.ndarray  # classes x states

    @classmethod
    def initial(cls, states: int, class_share: np.ndarray) -> HiddenMarkovModel:
        """States that stay likely and differ a little at random around the corpus average."""
        noise = np.random.default_rng(7)
        emit = (class_share[:, None] + 1e-7) * noise.uniform(0.5, 1.5, (len(class_share), states))
        move = np.full((states, states), 0.1 / max(states - 1, 1))
        np.fill_diagonal(move, 0.9 if states > 1 else 1.0)
        return cls(np.full(states, 1 / states), move, emit / emit.sum(0))

    def expected(self, seen: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Expected starts, transitions and emissions of whole sequences, longest first, as one vector.

        All sequences advance together, so the tables hold the first place of each, then the second, and so on.
        """
        states = len(self.start)
        active = np.searchsorted(-sizes, -np.arange(sizes[0]), side="left")
        ends = np.cumsum(active)
        row = np.arange(ends[-1]) - np.repeat(ends - active, active)
        classes = seen[starts[row] + np.repeat(np.arange(len(active)), active)]
        emit = self.emit[classes]
        forward, later, scale = np.empty_like(emit), np.ones_like(emit), np.empty((len(emit), 1))
        steps = list(zip((ends - active).tolist(), ends.tolist(), active.tolist()))
        now = np.broadcast_to(self.start, (len(sizes), states))
        for a, b, n in steps:
            now = (now[:n] @ self.move if a else now) * emit[a:b]
            scale[a:b] = total = np.add.reduce(now, 1, keepdims=True)
            forward[a:b] = now = now / total
        emit /= scale
        back = self.move.T.copy()
        for (before, _, _), (a, b, n) in zip(steps[-2::-1], steps[:0:-1]):
            later[before : before + n] = (emit[a:b] * later[a:b]) @ back
        emit *= later
        previous = np.arange(len(sizes), len(emit)) - np.repeat(active[:-1], active[1:])
        moves = forward[previous].T @ emit[len(sizes) :]
        forward *= later
        shares = [np.bincount(classes, forward[:, s], CLASSES) for s in range(states)]
        return np.concatenate([forward[: len(sizes)].sum(0), (moves * self.move).ravel(), np.stack(shares, 1).ravel()])

    def log10_likelihood(self, seen: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The exact log10 probability of each class sequence; all sequences advance together."""
        order = np.argsort(-lengths, kind="stable")
        starts, sizes = (np.cumsum(lengths) - lengths)[order], lengths[order]
        active = np.searchsorted(-sizes, -np.arange(sizes[0] if len(sizes) else 0), side="left")
        now, total = np.broadcast_to(self.start, (len(lengths), len(self.start))), np.zeros(len(lengths))
        for t, n in enumerate(active.tolist()):
            now = (now[:n] @ self.move if t else now) * self.emit[seen[starts[:n] + t]]
            scale = now.sum(1)
            total[:n] += np.log10(scale)
            now = now / scale[:, None]
        out = np.empty(len(lengths))
        out[order] = total
        return out


def train(encoded: DataFrame, states: int = 8, passes: int = 4) -> HiddenMarkovModel:
    """Baum-Welch over all training texts, each from its start to its end token."""
    sums = encoded.select(F.explode(F.arrays_zip("classes", "counts")).alias("w")).groupBy("w.classes").agg(F.sum("w.counts").alias("n")).collect()
    share = np.zeros(CLASSES)
    for k, n in sums:
        share[k] = n
    model = HiddenMarkovModel.initial(states, share / max(share.sum(), 1))
    size = states + states * states + CLASSES * states
    for _ in range(passes):
        shared = encoded.sparkSession.sparkContext.broadcast(model)

        def expect(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            total = np.zeros(size)
            for batch in batches:
                for codes, classes, held, lengths in zip(*(batch.column(i) for i in range(4))):
                    seen = classes.values.to_numpy()[np.frombuffer(codes.as_py(), np.int32)]
                    sizes = lengths.values.to_numpy().astype(np.int64)
                    starts = np.cumsum(sizes) - sizes
                    texts = np.flatnonzero(~np.array(held.as_py(), bool))
                    texts = texts[np.argsort(-sizes[texts], kind="stable")]
                    groups = np.cumsum(sizes[texts]) // GROUP  # texts of like length, in tables of bounded size
                    for group in np.split(texts, np.flatnonzero(np.diff(groups)) + 1):
                        if len(group):
                            total += shared.value.expected(seen, starts[group], sizes[group])
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["at", "value"])

        found = encoded.select("codes", "classes", "held", "lengths").mapInArrow(expect, "at long, value double").groupBy("at").agg(F.sum("value").alias("value")).toArrow()
        total = np.full(size, 1e-3)
        total[found["at"].to_numpy()] += found["value"].to_numpy()
        start, move, emit = np.split(total, [states, states + states * states])
        move, emit = move.reshape(states, states), emit.reshape(CLASSES, states)
        model = HiddenMarkovModel(start / start.sum(), move / move.sum(1, keepdims=True), emit / emit.sum(0))
    return model


def score(encoded: DataFrame, counts: DataFrame, model: HiddenMarkovModel, key: str = "doc_id") -> DataFrame:
    """Per text: ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` (log10)."""
    per_class = np.zeros((CLASSES, 2))
    for k, n, v in counts.where("first and c > 0").groupBy("class").agg(F.sum("c"), F.count("c")).collect():
        per_class[k] = n, v
    tokens, distinct = per_class.sum(0)
    shared = encoded.sparkSession.sparkContext.broadcast((model, np.log10(per_class.sum(1) + 1)))
    kind = encoded.schema["keys"].dataType.elementType.simpleString()
    schema = f"{key} {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"

    def judge(block: pa.Table, found: pa.Table) -> pa.Table:
        model, class_logs = shared.value
        row = block.to_pylist()[0]
        lengths = np.array(row["lengths"], np.int64)
        c = np.zeros(len(row["classes"]), np.int64)
        c[found["place"].to_numpy()] = found["c"].to_numpy()
        codes, classes = np.frombuffer(row["codes"], np.int32), np.array(row["classes"])
        starts = np.cumsum(lengths) - lengths
        per_text = lambda values: np.add.reduceat(values[codes], starts)
        own = np.log10(c + 1)
        hidden = model.log10_likelihood(classes[codes], lengths)
        columns = [row["keys"], row["held"], lengths, per_text((c > 0).astype(np.int64)), np.full(len(lengths), int(tokens)),
                   per_text(own - np.log10(tokens + distinct + 1)), hidden + per_text(own - class_logs[classes])]
        return pa.table([pa.array(x, f.type) for x, f in zip(columns, out_schema)], schema=out_schema)

    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    out_schema = to_arrow_schema(StructType.fromDDL(schema))
    left = encoded.select("block", "keys", "held", "lengths", "codes", "classes").groupBy("block")
    return left.cogroup(counts.select("block", "place", "c").groupBy("block")).applyInArrow(judge, schema)
