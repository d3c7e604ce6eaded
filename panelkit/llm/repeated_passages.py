"""Removal of passages that occur more than once, by distributed prefix doubling.

A suffix array built by prefix doubling ranks all positions by their first h bytes, then by the
pair of ranks at the position and h bytes later, and so on; positions whose rank is unique
drop out.  Here the rank of a string is a hash of its bytes, equal in every partition, and Spark
sorts the ranks to tell the unique ones from the repeated ones.

Ranking every byte of a corpus would move many times its size.  So each turn ranks runs of
neighbouring strings: by the bytes that all strings of a run share (``core``) and by all bytes
that any of them covers (``hull``).  Where the core is unique, no string of the run is repeated; where
the hull is repeated, all are.  Only the runs in between go on to the next turn, cut into shorter
ones, whose cores are longer, together with one copy of each settled run that they may match.

In the first turn the strings of a run have the same 50 bytes with the smallest hash, which are
the same ones wherever a string occurs.  The last turn ranks single strings.

Texts are UTF-8 bytes, and matches never cross texts.  Results for odd input: null and
empty texts, and those shorter than ``length``, keep everything.  Repeated rows repeat each
other's text.  Strings are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.llm.texts import as_bytes, blocks, mixed
from panelkit.session import stored

SEED = 50
BAND = 16
BASE = 0x9E3779B97F4A7C15 | 1
LETTERS = mixed(np.arange(1, 257, dtype=np.uint64))


class Ranks:
    """Ranks (hashes) of any stretch of a byte string, in constant time each."""

    def __init__(self, data: bytes):
        n = len(data)
        power = np.full(n + 1, BASE, np.uint64)
        power[0] = 1
        np.multiply.accumulate(power, out=power)
        self.back = np.full(n + 1, pow(BASE, -1, 1 << 64), np.uint64)
        self.back[0] = 1
        np.multiply.accumulate(self.back, out=self.back)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(LETTERS[np.frombuffer(data, np.uint8)] * power[:-1], out=self.sums[1:])

    def of(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.back[start])


def least_in_windows(values: np.ndarray, size: int) -> np.ndarray:
    """The minimum of every ``size`` neighbouring values."""
    width = 1
    while 2 * width <= size:
        values, width = np.minimum(values[:-width], values[width:]), 2 * width
    return np.minimum(values[: len(values) - (size - width)], values[size - width :])


def representatives(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """For runs of strings with one core: text, first and last start in it, place and rank of the core, rank of the hull.

    The last rank is 0 where the hull reaches over an end of the text.
    """
    data = b"".join(texts)
    if len(data) < length:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int32, np.int32, np.int32, np.int64, np.int64))
    ranks, sizes = Ranks(data), np.fromiter(map(len, texts), np.int64, len(texts))
    high = ranks.of(slice(0, len(data) - SEED + 1), slice(SEED, None)) >> np.uint64(32) << np.uint64(32)
    at = (least_in_windows(high | np.arange(len(high), dtype=np.uint64), length - SEED + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    ends = np.cumsum(sizes)
    inside = np.zeros(len(data) + 1, np.int64)  # starts whose string ends in the same text
    long = sizes >= length
    np.add.at(inside, (ends - sizes)[long], 1)
    np.add.at(inside, (ends - length + 1)[long], -1)
    starts = np.flatnonzero(np.cumsum(inside)[: len(at)])
    if not len(starts):
        return representatives([], length)
    at = at[starts]
    new = np.flatnonzero(np.diff(at, prepend=-1) | (np.diff(starts, prepend=-2) != 1))
    first, last, at = starts[new], starts[np.append(new[1:], len(starts)) - 1], at[new]
    of = np.searchsorted(ends, first, side="right")
    begin, low, up = (ends - sizes)[of], at - (length - SEED), at + length
    whole = (low >= begin) & (up <= ends[of])
    wide = np.where(whole, ranks.of(np.where(whole, low, 0), np.where(whole, up, 0)), np.uint64(0))
    return of, (first - begin).astype(np.int32), (last - begin).astype(np.int32), (at - begin).astype(np.int32), ranks.of(at, at + SEED).view(np.int64), wide.view(np.int64)


RUN = "row long, first int, last int, at int, core long, hull long"
NAMES = [column.split()[0] for column in RUN.split(", ")]


def _ranked(texts: DataFrame, length: int) -> DataFrame:
    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for block in blocks(as_bytes(batch.column(1))):
                of, *columns = representatives(block, length)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(done + of)), *map(pa.array, columns)], NAMES)
                done += len(block)

    return texts.mapInArrow(rank, RUN)


def shorter_runs(text: bytes, first: np.ndarray, last: np.ndarray, at: np.ndarray, length: int, band: int) -> tuple[np.ndarray, ...]:
    """Cut runs into runs of up to ``band`` strings, at fixed distances from ``at``, and rank these."""
    low = (at - last) // band
    n = (at - first) // band - low + 1
    top = np.repeat(at, n) - band * (np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum()))
    bottom = top - band + 1
    whole = (bottom >= 0) & (top + length <= len(text))
    ranks = Ranks(text)
    starts = np.maximum(np.repeat(first, n), bottom), np.minimum(np.repeat(last, n), top), np.repeat(at, n)
    # Two runs can meet inside one stretch of a text.  Their distances from ``at`` tell them apart, so that it isn't taken for a repeat.
    distance = (starts[2] - top).astype(np.uint64)
    core = mixed(ranks.of(top, bottom + length) + distance)
    hull = np.where(whole, mixed(ranks.of(np.where(whole, bottom, 0), np.where(whole, top + length, 0)) + distance), np.uint64(0))
    return *(s.astype(np.int32) for s in starts), core.view(np.int64), hull.view(np.int64)


def _cut_shorter(docs: DataFrame, text: str, runs: DataFrame, length: int, band: int) -> DataFrame:
    """Runs of up to ``band`` strings in place of the ``open`` ones.

    All columns of ``docs`` go along, so that Spark can use one shuffle of it for this and for later joins.
    """

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, own, runs in zip(batch.column("row"), as_bytes(batch.column(text)), batch.column("runs")):
                columns = (runs.values.field(i).to_numpy().astype(np.int64) for i in range(3))
                first, *others = shorter_runs(own, *columns, length, band)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(first), row.as_py())), *map(pa.array, (first, *others))], NAMES)

    runs = runs.where("open").groupBy("row").agg(F.collect_set(F.struct("first", "last", "at")).alias("runs"))
    # Repeated rows emit their runs once each, and so repeat each other.
    return docs.join(runs, "row").mapInArrow(rank, RUN)


def _compared(runs: DataFrame) -> DataFrame:
    """Drop runs with a unique core; mark those with a repeated hull ``settled`` and those to cut further ``open``."""
    core, same = Window.partitionBy("core"), Window.partitionBy("core", "hull")
    runs = runs.withColumn("n", F.count("row").over(core)).where("n > 1")
    runs = runs.withColumn("settled", (F.col("hull") != 0) & (F.count("row").over(same) > 1))
    # One of several equal hulls stays in, so that others can still match it.
    runs = runs.withColumn("one", ~F.col("settled") | (F.struct("row", "first") == F.min(F.struct("row", "first")).over(same)))
    runs = runs.withColumn("open", F.col("one") & (F.min("settled").over(core) == F.lit(False)))
    return stored(runs.where("settled or open").select("row", "first", "last", "at", "settled", "open"))


def repeated_strings(docs: DataFrame, text: str = "text", length: int = 200) -> DataFrame:
    """Where strings of ``length`` bytes start that also start elsewhere: ``row``, ``first``, ``last`` (inclusive).

    Takes ``row`` and the text; rows with one number must have one text.
    """
    long = _compared(_ranked(docs.select("row", text), length))
    short = _compared(_cut_shorter(docs, text, long, length, BAND))
    single = _cut_shorter(docs, text, short, length, 1).withColumn("n", F.count("row").over(Window.partitionBy("core"))).where("n > 1")
    starts = "row", "first", "last"
    return long.where("settled").select(*starts).union(short.where("settled").select(*starts)).union(single.select(*starts))


def remove_repeated(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 200) -> DataFrame:
    """Add ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans`` to each document.

    Every byte is removed that a string of ``length`` bytes covers which also starts anywhere else.
    Columns named ``row``, ``runs``, ``firsts`` or ``lasts`` are dropped.
    """
    docs = docs.drop("row", "runs", "firsts", "lasts").withColumn("row", F.xxhash64(F.col(key), F.col(text)))
    found = repeated_strings(docs, text, length)
    found = found.groupBy("row").agg(F.collect_list("first").alias("firsts"), F.collect_list("last").alias("lasts"))

    @F.arrow_udf("struct<kept:binary, n_removed:long, n_spans:long>")
    def cut(batch: pa.Array, firsts: pa.Array, lasts: pa.Array) -> pa.Array:
        kept, removed, spans = [], [], []
        for t, low, high in zip(as_bytes(batch), firsts, lasts):
            if not low.is_valid:
                kept.append(t), removed.append(0), spans.append(0)
                continue
            edges = np.zeros(len(t) + 1, np.int32)
            np.add.at(edges, low.values.to_numpy(), 1)
            np.add.at(edges, high.values.to_numpy() + length, -1)
            covered = np.cumsum(edges)[:-1] > 0
            kept.append(np.frombuffer(t, np.uint8)[~covered].tobytes())
            removed.append(int(covered.sum()))
            spans.append(int(np.count_nonzero(np.diff(covered.astype(np.int8), prepend=0) == 1)))
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())], ["kept", "n_removed", "n_spans"])

    size: Column = F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
    out = docs.join(found, "row", "left").withColumn("kept", cut(text, "firsts", "lasts")).drop("row", "firsts", "lasts")
    return out.withColumns({"n_bytes": size, "n_removed": F.col("kept.n_removed"), "n_spans": F.col("kept.n_spans"), "kept": F.col("kept.kept")})
