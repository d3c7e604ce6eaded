"""Shared helpers: texts in blocks of bounded size, fast word splitting, held-out rows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_BYTES = 1_000_000
BLANK = np.zeros(256, bool)
BLANK[[0x20, *range(0x09, 0x0E)]] = True


def held_out(key: Column | str, parts: int, part: int) -> Column:
    """Whether crc32 of the key's text leaves the remainder ``part``; false for a null key."""
    key = F.col(key) if isinstance(key, str) else key
    return F.coalesce(F.crc32(key.cast("string")) % parts == part, F.lit(False))


def as_bytes(batch: pa.Array) -> list[bytes]:
    """The texts of an Arrow string array as UTF-8; null becomes empty."""
    return [t or b"" for t in batch.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()]


def few_at_a_time(batch: pa.Array, rows: int = 500) -> Iterator[bytes]:
    """The texts of ``as_bytes`` one by one, so that a large batch is never held a second time."""
    for start in range(0, len(batch), rows):
        yield from as_bytes(batch.slice(start, rows))


def blocks(texts: Iterable[bytes], limit: int = BLOCK_BYTES) -> Iterator[list[bytes]]:
    """Consecutive texts in lists of about ``limit`` bytes; a longer text stands alone."""
    block, size = [], 0
    for t in texts:
        if block and size + len(t) > limit:
            yield block
            block, size = [], 0
        block.append(t)
        size += len(t)
    if block:
        yield block


@dataclass
class Words:
    """The words of several texts: ``distinct[codes]`` are all words, text i ends at word ``ends[i]``."""

    codes: np.ndarray
    distinct: np.ndarray
    ends: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.ends, prepend=0)

    @property
    def text_of(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(len(self.ends)), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, the same in every process."""
        own = np.fromiter(map(xxhash.xxh3_64_intdigest, self.distinct.tolist()), np.uint64, len(self.distinct))
        return own[self.codes]


def words_of(texts: list[bytes]) -> Words:
    """Split texts at ASCII white space."""
    data = b"\n".join([b"", *texts, b""])
    blank = BLANK[np.frombuffer(data, np.uint8)]
    at = np.flatnonzero(blank[1:] != blank[:-1]) + 1  # word starts and word ends in turn
    if not len(at):
        return Words(np.zeros(0, np.int32), np.zeros(0, object), np.zeros(len(texts), np.int64))
    runs = pa.Array.from_buffers(pa.binary(), len(at) - 1, [None, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(data)])
    found = runs.take(pa.array(np.arange(0, len(at) - 1, 2))).dictionary_encode()
    text_ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
    return Words(found.indices.to_numpy(), found.dictionary.to_numpy(zero_copy_only=False), np.searchsorted(at[::2], text_ends))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """An order-dependent 64-bit hash of every ``size`` neighbouring values (at their first place)."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out = mixed(out + hashes[i : i + n])
    return out


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    x = x + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))
