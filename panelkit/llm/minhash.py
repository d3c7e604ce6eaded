"""Near copies by bottom-k sketches: one hash function, inverted lists, estimates, then exact checks.

A text is the set of its word shingles.  Its sketch holds the ``SKETCH`` smallest hashes of the
set; a smaller set is its own sketch.  The work has these steps:

1. Inverted lists.  The hashes of a set are permuted many times, and the smallest values of
   ``BAND`` permutations together name a list.  Sets that link meet in one of these lists, while
   sets that only have some common shingles hardly ever do, however many texts there are.
2. Overlaps.  Each set is first compared with one leader of its lists, and links found there
   join whole groups of copies at once.  Sets of a list that are then still apart are compared with
   each other.  Lists with the same copies in them are taken together, so that a set is handed on once
   and not for each of its lists, and no row is made for a pair.
3. Estimates.  The smallest values of two sketches together are a fair sample of the union.  Where the
   sketches share fewer values than a link needs in such a sample, the pair is dropped.
4. Exact checks on full sets decide the rest.

A link at the very limit is overlooked with a probability of about 1e-9, a closer one with less.

Words are split at ASCII white space, A-Z in lower case.  Results for odd input: a text with
fewer words than a shingle is one shingle of all its words; null and empty texts have an
empty set and link with nothing.  Repeated rows belong to the class of their text.  A row with a null
key gets the class of its text, or null where no key is known.  An empty table gives an empty
result.  Only the key is returned, so other columns can't clash.  Sets are told apart by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.operators.components import connected_components
from panelkit.llm.jaccard_join import shingle_sets
from panelkit.llm.texts import as_bytes, blocks, mixed
from panelkit.session import stored

SKETCH = 128
BAND = 5
SALTS = 8
LONG_LIST = 30
BLOCK = 400


def least_shared(percent: int) -> int:
    """How many of ``SKETCH`` values two sets at the limit share, but for one pair in a billion."""
    p, term, total = percent / 100, (1 - percent / 100) ** SKETCH, 0.0
    if p >= 1:
        return SKETCH
    for n in range(SKETCH):
        total += term
        if total > 1e-9:
            return n
        term *= (SKETCH - n) / (n + 1) * p / (1 - p)
    return SKETCH


def permutations(percent: int) -> np.ndarray:
    """Odd factors that permute 64-bit hashes: ``BAND`` for each list that a set is in."""
    p = min(percent / 100, 1 - 1e-9) ** BAND
    lists = math.ceil(math.log(1e-9) / math.log(1 - p))
    return mixed(np.arange(lists * BAND, dtype=np.uint64)) | np.uint64(1)


def lists_of(own: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The lists that a set is in."""
    parts = [np.multiply.outer(factors, own[i : i + 1000]).min(axis=1) for i in range(0, len(own), 1000)]
    least = np.minimum.reduce(parts)
    least = mixed(least + factors).reshape(-1, BAND)
    return mixed(least.sum(axis=1, dtype=np.uint64))


def name_of(own: np.ndarray) -> int:
    """One number for a set."""
    return int(mixed(own ^ np.uint64(len(own))).sum(dtype=np.uint64).view(np.int64))


def _listed(docs: DataFrame, key: str, text: str, size: int, percent: int) -> DataFrame:
    """Per row its key, ``n_shingles`` and ``set``; once per set and partition also ``listed``."""
    factors = permutations(percent)
    schema = f"key {docs.schema[key].dataType.simpleString()}, n_shingles long, set long, listed array<long>"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            n, names, listed = [], [], []
            for block in blocks(as_bytes(batch.column(1))):
                for own in shingle_sets(block, size):
                    n.append(len(own))
                    names.append(name_of(own))
                    new = len(own) > 0 and names[-1] not in seen
                    seen.add(names[-1])
                    listed.append(lists_of(own, factors).view(np.int64) if new else None)
            columns = [pa.array(n, pa.int64()), pa.array(names, pa.int64()), pa.array(listed, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["key", "n_shingles", "set", "listed"])

    return docs.select(F.col(key).alias("key"), text).mapInArrow(cut, schema)


def shared_values(own: np.ndarray, values: np.ndarray, owners: np.ndarray, n: int) -> np.ndarray:
    """How many values a set shares with each of ``n`` others, given as sorted values with their owners."""
    low, high = np.searchsorted(values, own, "left"), np.searchsorted(values, own, "right")
    many = high - low
    at = np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())
    return np.bincount(owners[at], minlength=n)


def in_order(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All values of several sets, sorted, and the place of the set that each comes from."""
    flat = np.concatenate(sets)
    order = np.argsort(flat)
    return flat[order], np.repeat(np.arange(len(sets)), [len(s) for s in sets])[order]


def _linked(asks: DataFrame, members: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """Compare sets with whole groups: links (``a``, ``b``) that connect each ask (``a``, ``group``) with members ``b``.

    ``root`` on both sides tells which sets are known to be connected, and ``full`` holds the sets.  Links between sets
    that others connect already are left out.  Both sides of a large group are cut into blocks, and small groups
    share tasks.  No row is made for a pair.
    """
    need, n = least_shared(percent), F.lit(full.count() // BLOCK + 1)
    blocks_of = lambda df, name: df.groupBy("group").agg(F.ceil(F.count("*") / BLOCK).cast("long").alias(name))
    cut = blocks_of(asks, "rows").join(blocks_of(members, "columns"), "group")
    every = lambda size, name: F.explode(F.sequence(F.lit(0), F.col(size) - 1)).alias(name)
    spread = lambda name, size: F.pmod(F.xxhash64(name), size)
    left = asks.join(cut, "group").select(F.pmod("group", n).alias("task"), spread("a", "rows").alias("row"), every("columns", "column"), "group", F.col("a").alias("set"), "root")
    right = members.join(cut, "group").select(F.pmod("group", n).alias("task"), every("rows", "row"), spread("b", "columns").alias("column"), "group", F.col("b").alias("set"), "root")
    # New columns on one side, as a cogroup needs.
    right = right.join(full, "set").select(*(F.col(c).alias(f"{c}_") for c in ("task", "row", "column", "group", "set", "root", "value")))

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        held = {}
        for group, *member in zip(*(right[c].to_pylist() for c in ("group_", "set_", "root_", "value_"))):
            held.setdefault(group, []).append(member)
        out, last = [], None
        for group, name, root, value in sorted(zip(*(left[c].to_pylist() for c in ("group", "set", "root", "value")))):
            if group not in held:
                continue
            if group != last:
                names, roots, sets = zip(*held[group])
                sets = [np.frombuffer(x, np.uint64) for x in sets]
                sizes, sketches, whole, last = np.array([len(x) for x in sets]), in_order([x[:SKETCH] for x in sets]), in_order(sets), group
                roots, now = np.array(roots), {}  # now: where roots went that were joined to others
            while root in now:
                root = now[root]
            own = np.frombuffer(value, np.uint64)
            possible = (shared_values(own[:SKETCH], *sketches, len(sets)) >= need) | (np.maximum(len(own), sizes) < SKETCH)
            if not (possible & (roots != root)).any():
                continue
            both = shared_values(own, *whole, len(sets))
            found = possible & (100 * both >= percent * (len(own) + sizes - both))
            for other, at in zip(*np.unique(np.where(found, roots, root), return_index=True)):
                if other != root:
                    out.append((name, names[at]))
                    roots[roots == other] = root
                    now[int(other)] = root
        return pa.table([pa.array(c, pa.int64()) for c in (zip(*out) if out else [()] * 2)], ["a", "b"])

    left = left.join(full, "set")
    keys = ["task", "row", "column"]
    return left.groupBy(*keys).cogroup(right.groupBy(*(f"{k}_" for k in keys))).applyInArrow(compare, "a long, b long")


def _apart(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Groups (``group``, ``set``, ``root``, ``top``) in which all sets meet that share a list and are not connected yet.

    ``top`` is the largest connected part of a list.  Lists with the same one have most of their sets in common, so
    they become one group, unless the group is large and takes far more comparisons than its lists.
    """
    rooted = members.join(roots.withColumnRenamed("node", "set"), "set", "left").select("value", "set", F.coalesce("root", "set").alias("root"))
    sizes = rooted.groupBy("value", "root").agg(F.count("*").alias("n"))
    lists = sizes.groupBy("value").agg(F.sum("n").alias("n"), F.max(F.struct("n", "root")).alias("most")).where("n > most.n")
    lists = stored(lists.select("value", F.col("most.root").alias("top"), (F.col("n") * (F.col("n") - F.col("most.n"))).alias("work")))
    apart = stored(rooted.join(lists.select("value", "top"), "value"))
    merged = apart.select("top", "set", "root").distinct().groupBy("top").agg(F.count("*").alias("n"), F.count_if(F.col("root") != F.col("top")).alias("asks"))
    merged = merged.join(lists.groupBy("top").agg(F.sum("work").alias("work")), "top")
    merged = merged.select("top", ((F.col("n") <= LONG_LIST) | (F.col("n") * F.col("asks") <= 2 * F.col("work"))).alias("merged"))
    # Few rows meet here, as a list is one row.
    groups = lists.join(merged, "top").select("value", F.when(F.col("merged"), F.col("top")).otherwise(F.col("value")).alias("group"))
    return stored(apart.join(groups, "value").select("group", "set", "root", "top").distinct())


def near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """Each row's key with ``n_shingles``, ``component_id`` and ``is_first``.

    Two texts link when they share at least ``percent`` percent of their shingles of ``size`` words.
    ``component_id`` is the smallest key that can be reached over links, and ``is_first`` marks its row.
    """
    found = stored(_listed(docs, key, text, size, percent))
    # Dealt once, for finding the lists of several sets and for reading them.
    listed = found.where("listed is not null").select(F.explode("listed").alias("value"), "set", "n_shingles").repartition("value")
    lists = listed.groupBy("value").agg(F.min(F.struct("set", "n_shingles")).alias("leader"), F.max("set").alias("last")).where("leader.set < last")
    members = stored(listed.join(lists.select("value", "leader"), "value").distinct())

    # The texts of these sets are read again, once.
    shared = stored(members.select("set").distinct())
    wanted = found.join(shared, "set", "left_semi").groupBy("set").agg(F.min("key").alias("wanted"))
    texts = docs.select(key, text).join(wanted, F.col(key).eqNullSafe(F.col("wanted")), "left_semi").select(text)
    full = texts.mapInArrow(lambda batches: _full_sets(batches, size), "set long, value binary")
    full = stored(full.join(shared, "set", "left_semi").dropDuplicates(["set"]))

    close = (100 * F.col("leader.n_shingles") >= percent * F.col("n_shingles")) & (100 * F.col("n_shingles") >= percent * F.col("leader.n_shingles"))
    led = stored(members.where((F.col("set") != F.col("leader.set")) & close).groupBy("set").agg(F.min("leader.set").alias("group")))
    asks = led.select(F.col("set").alias("a"), "group", F.col("set").alias("root"))
    leaders = led.select("group", F.col("group").alias("b"), F.col("group").alias("root")).distinct()
    links = stored(_linked(asks, leaders, full, percent))
    roots = connected_components(links)

    # Of two sets that are apart, one at least is outside the largest connected part.
    apart = _apart(members.select("value", "set"), roots)
    asks = apart.where("root != top").select(F.col("set").alias("a"), "group", "root")
    more = stored(_linked(asks, apart.select("group", F.col("set").alias("b"), "root"), full, percent))
    if not more.isEmpty():
        roots = connected_components(links.union(more))

    # Classes of several rows; every other row is its own class.
    sets = found.where("n_shingles > 0").groupBy("set").agg(F.min("key").alias("key"), F.count("*").alias("rows"))
    sets = sets.join(roots.withColumnRenamed("node", "set"), "set", "left").withColumn("root", F.coalesce("root", "set"))
    first = sets.groupBy("root").agg(F.min("key").alias("first"), F.sum("rows").alias("rows")).where("rows > 1")
    classes = sets.select("set", "root").join(first.select("root", "first"), "root")
    # A text with very many copies is met by several tasks.
    classes = classes.select("set", "first", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    rows = found.select("key", "n_shingles", "set", F.pmod(F.xxhash64("key"), F.lit(SALTS)).cast("int").alias("salt"))
    out = rows.join(classes, ["set", "salt"], "left").select(F.col("key").alias(key), "n_shingles", F.coalesce("first", "key").alias("component_id"))
    return out.withColumn("is_first", F.col(key).eqNullSafe(F.col("component_id")))


def _full_sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(as_bytes(batch.column(0))):
            sets = shingle_sets(block, size)
            yield pa.RecordBatch.from_arrays([pa.array(map(name_of, sets), pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())], ["set", "value"])
