"""Byte-pair encoding and decoding of texts with a published vocabulary.

Encoding speculates and verifies.  Every distinct word is first cut greedily into
the longest vocabulary entries.  A cut is the true byte-pair encoding exactly when
no merge could ever have happened across any border between two neighbouring
tokens, so one vectorised check over all neighbouring pairs decides which cuts
stand.  Only words with a failing pair are merged step by step in rank order.

Vocabularies are ``tokenizers`` JSON files with a byte-level BPE model and no
normaliser.  The vocabulary is read once where the plan is built and sent to the
tasks; its size does not depend on the data.

Results for odd input: a null text encodes like an empty one, to an empty list; a
null list decodes to an empty text.  Rows are independent, so repeated rows and
extra columns pass through; an existing column with the output's name is replaced.
"""

from __future__ import annotations

import bisect
import functools
import heapq
import itertools
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Endings that byte-level vocabularies split off when an apostrophe starts a word.
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")
OTHER, LETTER, NUMBER, SPACE, EDGE = range(5)
MAX_CACHED_WORDS = 250_000  # about 50 MB in each task
BLOCK_CHARS = 1_000_000
BLOCK_TOKENS = 250_000
SHORT_WORD = 32
NEVER = np.int32(2**31 - 1)


def default_vocabulary() -> str:
    """``byte_bpe_50k.json`` in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_letters() -> dict[str, int]:
    """The printable letter by which vocabulary files write each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@functools.cache
def _classes() -> np.ndarray:
    """Letter, number, white space or other for each code point."""
    table = np.zeros(0x110000, np.uint8)
    every = "".join(chr(i) if not 0xD800 <= i < 0xE000 else "\0" for i in range(len(table)))
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
        for m in regex.finditer(pattern, every):
            table[m.start() : m.end()] = kind
    return table


def split_words(pieces: list[str]) -> tuple[pa.Array, np.ndarray]:
    """All words of the pieces as UTF-8 bytes, and the number of words in each piece.

    A word is a run of letters, of numbers or of other characters with one space
    before it, an ending after an apostrophe, or white space up to the next word.
    """
    joined = "\0".join([*pieces, ""])
    chars = np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)
    edges = np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)) + 1) - 1
    kind = _classes()[chars]
    kind[edges] = EDGE
    n = len(kind)
    start = np.ones(n + 1, bool)
    start[1:n] = kind[1:] != kind[:-1]
    space = kind == SPACE
    before_word = np.flatnonzero(space[:-1] & ~space[1:] & (kind[1:] != EDGE))
    start[before_word] = True
    start[before_word[chars[before_word] == 32] + 1] = False
    marks = np.flatnonzero((chars == 39) & start[:n])
    for ending in ENDINGS:
        own = marks[marks + len(ending) < n]
        for i, c in enumerate(ending, 1):
            own = own[chars[own + i] == ord(c)]
        start[own + 1] = False
        start[own + 1 + len(ending)] = True
    at = np.flatnonzero(start)
    if len(joined) == (size := len(data := joined.encode("utf-8", "replace"))):
        byte_at = at
    else:
        wide = np.cumsum(1 + (chars >= 0x80) + (chars >= 0x800) + (chars >= 0x10000), dtype=np.int64)
        byte_at = np.concatenate([[0], wide])[at]
    words = pa.Array.from_buffers(pa.binary(), len(at) - 1, [None, pa.py_buffer(byte_at.astype(np.int32)), pa.py_buffer(data)]) if size else pa.array([], pa.binary())
    real = kind[at[:-1]] != EDGE
    per_piece = np.diff(np.searchsorted(at[:-1][real], np.concatenate([[0], edges])))
    return words.filter(pa.array(real)), per_piece


class BytePairCodec:
    """Encoder and decoder for one vocabulary; keeps a bounded cache of encoded words."""

    def __init__(self, spec: bytes):
        spec = json.loads(spec)
        model, split = spec["model"], spec.get("pre_tokenizer") or {}
        if model["type"] != "BPE" or split.get("type") != "ByteLevel" or spec.get("normalizer") or split.get("add_prefix_space"):
            raise ValueError("only byte-level BPE vocabularies without a normaliser or added spaces are supported")
        letters = _byte_letters()
        as_bytes = lambda token: bytes(map(letters.__getitem__, token))
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.ids = {as_bytes(t): i for t, i in model["vocab"].items() if t not in self.special}
        size = max([*self.ids.values(), *self.special.values()]) + 1
        self.bytes_of = [b""] * size
        for token, i in self.ids.items():
            self.bytes_of[i] = token
        for token, i in self.special.items():
            self.bytes_of[i] = token.encode()
        self.at_special = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None

        self.size = size
        self.left, self.right = np.full(size, -1, np.int32), np.full(size, -1, np.int32)
        self.made = np.full(size, -1, np.int32)  # the rank of the merge that makes a token; -1: a single byte
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            a, b = (as_bytes(t) for t in (pair if isinstance(pair, list) else pair.split(" ")))
            i, j, k = self.ids[a], self.ids[b], self.ids[a + b]
            self.merges.setdefault((i, j), (rank, k))
            if self.made[k] < 0:
                self.left[k], self.right[k], self.made[k] = i, j, rank
        keys = np.array([i * size + j for i, j in self.merges], np.int64)
        order = np.argsort(keys)
        self.pair_keys = keys[order]
        self.pair_ranks = np.array([r for r, _ in self.merges.values()], np.int32)[order]

        tokens = np.flatnonzero(self.made >= 0)
        whole = np.ones(size, bool)  # tokens that their own bytes encode to
        whole[tokens] = self.apart(self.left[tokens], self.right[tokens], self.made[tokens])
        self.whole = whole
        self.longest: dict[bytes, int] = {}  # the longest entry by its first two bytes
        for token in self.ids:
            self.longest[token[:2]] = max(self.longest.get(token[:2], 1), len(token))
        self.merged = np.zeros(len(model["merges"]), np.int32)  # the token that the merge of a rank makes
        for rank, token in self.merges.values():
            self.merged[rank] = token
        self.byte_ids = np.array([self.ids[bytes([b])] for b in range(256)], np.int32)
        self.cache: dict[bytes, bytes] = {}

    def apart(self, a: np.ndarray, b: np.ndarray, before: np.ndarray | None = None) -> np.ndarray:
        """For each pair of neighbouring tokens: would no merge cross the border (``before`` a rank)?

        Walks back in time: the part made last is undone first, and at each state the
        two parts at the border must not have a merge that comes before that undoing.
        At equal ranks the left merge happens first.
        """
        a, b = a.astype(np.int32), b.astype(np.int32)
        limit = np.full(len(a), NEVER) if before is None else before.astype(np.int32)
        fine, open_ = np.ones(len(a), bool), np.arange(len(a))
        while len(open_):
            keys = a[open_].astype(np.int64) * self.size + b[open_]
            at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
            crossing = (self.pair_keys[at] == keys) & (self.pair_ranks[at] < limit[open_])
            fine[open_[crossing]] = False
            made_a, made_b = self.made[a[open_]], self.made[b[open_]]
            open_, made_a, made_b = (x[~crossing & ((made_a >= 0) | (made_b >= 0))] for x in (open_, made_a, made_b))
            undo_a = made_a > made_b
            x, y = open_[undo_a], open_[~undo_a]
            limit[x], a[x] = made_a[undo_a], self.right[a[x]]
            limit[y], b[y] = made_b[~undo_a] + 1, self.left[b[y]]
        return fine

    def propose(self, word: bytes) -> list[int]:
        """Cut a word greedily into the longest entries."""
        out, at, end, ids, longest = [], 0, len(word), self.ids, self.longest
        while at < end:
            stop = min(end, at + longest.get(word[at : at + 2], 1))
            while (token := ids.get(word[at:stop])) is None:
                stop -= 1
            out.append(token)
            at = stop
        return out

    def merge_long(self, word: bytes) -> list[int]:
        """The encoding by definition: apply the merge of lowest rank, leftmost first, until none is left."""
        ids, merges = [self.ids[bytes([b])] for b in word], self.merges
        after, before = [*range(1, len(ids)), -1], list(range(-1, len(ids) - 1))
        heap = [(merges[p][0], i, *p) for i, p in enumerate(zip(ids, ids[1:])) if p in merges]
        heapq.heapify(heap)
        while heap:
            _, i, a, b = heapq.heappop(heap)
            j = after[i]
            if ids[i] != a or j < 0 or ids[j] != b:
                continue
            ids[i], ids[j] = merges[a, b][1], -1
            after[i] = after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for x, y in ((before[i], i), (i, after[i])):
                if x >= 0 and y >= 0 and (p := (ids[x], ids[y])) in merges:
                    heapq.heappush(heap, (merges[p][0], x, *p))
        return [i for i in ids if i >= 0]

    def ranks_of(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The rank of each pair's merge, ``NEVER`` where there is none."""
        keys = a.astype(np.int64) * self.size + b
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where((self.pair_keys[at] == keys) & (a >= 0) & (b >= 0), self.pair_ranks[at], NEVER)

    def merge_short(self, words: list[bytes]) -> list[bytes]:
        """``merge_long`` for many words of up to ``SHORT_WORD`` bytes at once, one merge of each word a step."""
        width = max(map(len, words)) + 1
        ids = np.full((len(words), width), -1, np.int32)
        for i, word in enumerate(words):
            ids[i, : len(word)] = self.byte_ids[np.frombuffer(word, np.uint8)]
        ranks = np.full(ids.shape, NEVER)
        ranks[:, :-1] = self.ranks_of(ids[:, :-1], ids[:, 1:])
        open_, columns = np.arange(len(words)), np.arange(width - 1)
        while len(open_):
            at = ranks[open_].argmin(1)
            least = ranks[open_, at]
            open_, at, least = (x[least < NEVER] for x in (open_, at, least))
            if not len(open_):
                break
            keep = columns + (columns > at[:, None])
            for table, blank in ((ids, -1), (ranks, NEVER)):
                table[open_, :-1] = np.take_along_axis(table[open_], keep, 1)
                table[open_, -1] = blank
            ids[open_, at] = self.merged[least]
            ranks[open_, at] = self.ranks_of(ids[open_, at], ids[open_, at + 1])
            inner = at > 0
            x, y = open_[inner], at[inner]
            ranks[x, y - 1] = self.ranks_of(ids[x, y - 1], ids[x, y])
        data, lengths = ids[ids >= 0].tobytes(), (4 * (ids >= 0).sum(1)).tolist()
        ends = itertools.accumulate(lengths)
        return [data[end - n : end] for end, n in zip(ends, lengths)]

    def learn(self, words: list[bytes]) -> None:
        """Encode new words and keep them in the cache."""
        cuts = list(map(self.propose, words))
        flat = np.fromiter(itertools.chain.from_iterable(cuts), np.int32)
        ends = np.cumsum(np.fromiter(map(len, cuts), np.int64, len(cuts)))
        bad = ~self.whole[flat]
        inner = np.ones(len(flat), bool)
        inner[ends - 1] = False  # borders between words don't count
        first = np.flatnonzero(inner)
        pairs, which = np.unique(flat[first].astype(np.int64) * self.size + flat[first + 1], return_inverse=True)
        bad[first] |= ~self.apart(pairs // self.size, pairs % self.size)[which]
        fails = np.logical_or.reduceat(bad, np.concatenate([[0], ends[:-1]])).tolist()
        data, start = flat.tobytes(), 0
        for word, end in zip(words, (ends * 4).tolist()):
            self.cache[word] = data[start:end]
            start = end
        failed = sorted((w for w, f in zip(words, fails) if f), key=len)
        short = bisect.bisect_right(failed, SHORT_WORD, key=len)
        for i in range(0, short, 20_000):
            part = failed[i : min(short, i + 20_000)]
            self.cache.update(zip(part, self.merge_short(part)))
        for word in failed[short:]:
            self.cache[word] = np.array(self.merge_long(word), np.int32).tobytes()

    def encode_pieces(self, pieces: list[str]) -> list[np.ndarray]:
        """Token ids of each piece of text without special tokens."""
        words, per_piece = split_words(pieces)
        found = words.dictionary_encode()
        distinct = found.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.cache) + len(distinct) > MAX_CACHED_WORDS:
            self.cache.clear()
        if new := [w for w in distinct if w not in self.cache]:
            self.learn(new)
        packed = list(map(self.cache.__getitem__, distinct))
        tokens = np.frombuffer(b"".join(packed), np.int32)
        n = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        which = found.indices.to_numpy()
        lengths = n[which]
        ends = np.cumsum(lengths)
        flat = tokens[np.repeat((np.cumsum(n) - n)[which] - ends + lengths, lengths) + np.arange(lengths.sum())]
        at = np.concatenate([[0], ends])[np.cumsum(per_piece)]
        return np.split(flat, at[:-1])

    def encode_block(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text; the strings of special tokens become those tokens."""
        if not any(s in t for s in self.special for t in texts):
            return self.encode_pieces(texts)
        parts = [self.at_special.split(t) for t in texts]
        plain = iter(self.encode_pieces([p for own in parts for p in own[::2]]))
        return [np.concatenate([np.array([self.special[p]], np.int32) if i % 2 else next(plain) for i, p in enumerate(own)]) for own in parts]

    def encode(self, texts: Iterator[str | None]) -> Iterator[np.ndarray]:
        """Token ids of each text, worked out in blocks of bounded size."""
        block, chars = [], 0
        for text in texts:
            block.append(text or "")
            chars += len(text or "")
            if chars >= BLOCK_CHARS:
                yield from self.encode_block(block)
                block, chars = [], 0
        if block:
            yield from self.encode_block(block)

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids, special tokens included."""
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode("utf-8", "replace")


@functools.lru_cache(maxsize=2)
def codec(spec: bytes) -> BytePairCodec:
    return BytePairCodec(spec)


def _read(vocabulary: str | None) -> bytes:
    with open(vocabulary or default_vocabulary(), "rb") as f:
        return f.read()


def encode(text: Column | str, vocabulary: str | None = None) -> Column:
    """The token ids of a text column as ``array<int>``; never null."""
    spec = _read(vocabulary)

    @F.arrow_udf("array<int>")
    def token_ids(batch: pa.Array) -> pa.Array:
        found = list(codec(spec).encode(t.as_py() for t in batch))
        ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
        return pa.ListArray.from_arrays(ends, np.concatenate(found) if found else np.zeros(0, np.int32))

    return token_ids(text)


def decode(ids: Column | str, vocabulary: str | None = None) -> Column:
    """The text of an ``array<int>`` column of token ids; never null."""
    spec = _read(vocabulary)

    @F.arrow_udf("string")
    def text_of(batch: pa.Array) -> pa.Array:
        own = codec(spec)
        return pa.array([own.decode(x.values.to_numpy(zero_copy_only=False)) if x.is_valid else "" for x in batch], pa.string())

    return text_of(ids)


def encode_documents(docs: DataFrame, text: str = "text", vocabulary: str | None = None) -> DataFrame:
    """The documents with two more columns: ``token_ids`` and ``decoded``, the text read back from them."""
    spec = _read(vocabulary)

    def packed(found: list[np.ndarray], decoded: list[str]) -> pa.Array:
        tokens = pa.ListArray.from_arrays(np.cumsum([0, *map(len, found)], dtype=np.int32), np.concatenate(found))
        return pa.StructArray.from_arrays([tokens, pa.array(decoded, pa.string())], ["ids", "decoded"])

    @F.arrow_udf("struct<ids:array<int>, decoded:string>")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = codec(spec)
        for batch in batches:
            found, decoded, size = [], [], 0
            for ids in own.encode(t.as_py() for t in batch):
                found.append(ids)
                decoded.append(own.decode(ids))
                size += len(ids)
                if size >= BLOCK_TOKENS:  # results leave in parts, however long the texts of a batch are
                    yield packed(found, decoded)
                    found, decoded, size = [], [], 0
            if found:
                yield packed(found, decoded)

    coded = docs.withColumn("token_ids", both(text))
    return coded.withColumns({"decoded": F.col("token_ids.decoded"), "token_ids": F.col("token_ids.ids")})
