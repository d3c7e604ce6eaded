"""Exact join of texts whose word shingles have a high Jaccard similarity, in the metric space of sets.

One minus the Jaccard similarity is a metric, so pivots cut the space into regions, and the
triangle inequality tells which sets near a border must also be seen by another region.

First level: the pivots are single shingles.  A set is only close to the shingles it holds, and
its region is that of its rarest one.  A partner within the radius keeps most of the
set, so it must hold one of the set's first few shingles in rarity order; the set is
replicated to those regions and no others.

Second level, inside every region: the pivot is the set with the most copies.  All members
are compared with it, and those within the radius form one component at once.  Members of
different components are then compared only if their distances to the pivot differ by no
more than the radius.  No possible link is left out, and copies of a text never meet in pairs.

Words are split at ASCII white space, A-Z in lower case.  Results for odd input: a text
with fewer words than a shingle is one shingle of all its words; null and empty texts
have an empty set and link with nothing.  Repeated rows belong to the component of their text.
Sets are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.operators.components import connected_components
from panelkit.llm.texts import blocks, few_at_a_time, mixed, windows, words_of
from panelkit.session import stored

SLOTS = 1 << 20
CELLS = 256


def shingle_sets(texts: list[bytes], size: int) -> list[np.ndarray]:
    """The sorted distinct shingles of each text, as 64-bit hashes."""
    words = words_of([t.lower() for t in texts])
    hashes, out, start = words.hashes(), [], 0
    grams = windows(hashes, size)
    for end in words.ends.tolist():
        if end - start >= size:
            out.append(np.unique(grams[start : end - size + 1]))
        else:
            out.append(windows(hashes[start:end], end - start) if end > start else grams[:0])
        start = end
    return out


def common_slots(docs: DataFrame, text: str, size: int) -> np.ndarray:
    """How common shingles are, as a power of two for each of ``SLOTS`` hash slots.

    Only orders the shingles; results don't depend on it.  Slots with few hits in a partition stay out.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for block in blocks(few_at_a_time(batch.column(0))):
                for own in shingle_sets(block, size):
                    total[own & np.uint64(SLOTS - 1)] += 1
        at = np.flatnonzero(total > 3 * total.mean() + 3)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["slot", "n"])

    found = docs.select(text).mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(SLOTS, np.uint8)
    table[found["slot"].to_numpy()] = np.log2(found["n"].to_numpy() + 1).astype(np.uint8)
    return table


def profile(own: np.ndarray) -> bytes:
    """How many shingles fall into each of ``CELLS`` hash cells; empty if a cell overflows a byte."""
    cells = np.bincount((own >> np.uint64(56)).astype(np.int64), minlength=CELLS)
    return cells.astype(np.uint8).tobytes() if cells.max() < 256 else b""


def _regions(docs: DataFrame, text: str, size: int, percent: int) -> DataFrame:
    """Per row: ``row``, ``n_shingles``, ``set`` (its hash) ``near``, the regions it belongs to, and ``profile``.

    The last two are filled for one copy of a set per partition.
    """
    shared = docs.sparkSession.sparkContext.broadcast(common_slots(docs, text, size))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, seen = shared.value, set()
        for batch in batches:
            n, sets, near, profiles = [], [], [], []
            for block in blocks(few_at_a_time(batch.column(1))):
                for own in shingle_sets(block, size):
                    name = int(mixed(own ^ np.uint64(len(own))).sum(dtype=np.uint64).view(np.int64))
                    n.append(len(own))
                    sets.append(name)
                    if name in seen or not len(own):
                        near.append(own[:0].view(np.int64))
                        profiles.append(None)
                        continue
                    seen.add(name)
                    reach = len(own) - -(-percent * len(own) // 100) + 1
                    order = np.lexsort((own, table[own & np.uint64(SLOTS - 1)]))
                    near.append(own[order[:reach]].view(np.int64))
                    profiles.append(profile(own))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int64()), pa.array(sets, pa.int64()), pa.array(near, pa.list_(pa.int64())), pa.array(profiles, pa.binary())], ["row", "n_shingles", "set", "near", "profile"])

    return docs.select("row", text).mapInArrow(cut, "row long, n_shingles long, set long, near array<long>, profile binary")


def _bounded(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add ``least``, a lower bound of the distance, to pairs (``a``, ``b``) of sets.

    Two sets share at most the smaller count in each cell of their profiles.
    """

    @F.arrow_udf("double")
    def least(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(left.to_numpy(zero_copy_only=False), right.to_numpy(zero_copy_only=False)):
            if x and y:
                x, y = np.frombuffer(x, np.uint8), np.frombuffer(y, np.uint8)
                both = int(np.minimum(x, y).sum(dtype=np.int64))
                out.append(1 - both / (int(x.sum(dtype=np.int64)) + int(y.sum(dtype=np.int64)) - both))
            else:
                out.append(0.0)
        return pa.array(out, pa.float64())

    known = pairs.join(profiles.withColumnsRenamed({"set": "a", "profile": "x"}), "a").join(profiles.withColumnsRenamed({"set": "b", "profile": "y"}), "b")
    return known.select("a", "b", least("x", "y").alias("least"))


def _measured(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Add ``linked`` and the distance ``d`` to pairs (``a``, ``b``) of sets."""

    @F.arrow_udf("struct<linked:boolean, d:double>")
    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        linked, d = [], []
        for x, y in zip(left, right):
            x, y = np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64)
            both = len(x) + len(y) - len(np.union1d(x, y))
            every = len(x) + len(y) - both
            linked.append(100 * both >= percent * every)
            d.append(1 - both / every)
        return pa.StructArray.from_arrays([pa.array(linked, pa.bool_()), pa.array(d, pa.float64())], ["linked", "d"])

    joined = pairs.join(sets.select(F.col("set").alias("a"), F.col("shingles").alias("x")), "a").join(sets.select(F.col("set").alias("b"), F.col("shingles").alias("y")), "b")
    return joined.select("a", "b", compare("x", "y").alias("m")).select("a", "b", "m.linked", "m.d")


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 4, percent: int = 85) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the smallest key reachable over links) and ``is_first``.

    Two texts link when their sets share at least ``percent`` percent of their union.
    ``is_first`` marks one text of each component, and every text with an empty set.
    """
    docs = docs.drop("row", "n_shingles", "set", "component_id", "is_first").withColumn("row", F.xxhash64(F.col(key), F.col(text)))
    found = stored(_regions(docs, text, size, percent))

    # Regions with more than one set; the member with the most copies is the pivot.
    members = found.select(F.posexplode("near").alias("rarer", "region"), "set", "n_shingles")
    region = Window.partitionBy("region")
    shared = members.select("*", F.min("set").over(region).alias("lo"), F.max("set").over(region).alias("hi")).where("lo < hi")
    copies = found.groupBy("set").agg(F.count("row").alias("copies"), F.min("row").alias("row"))
    shared = shared.select("region", "set", "n_shingles", "rarer").distinct().join(copies.select("set", "copies"), "set")
    shared = stored(shared.select("region", "set", "n_shingles", "rarer", F.max(F.struct("copies", "set")).over(region)["set"].alias("pivot")))
    profiles = stored(found.where("profile is not null").groupBy("set").agg(F.max("profile").alias("profile")))

    radius = 1 - percent / 100 + 1e-9

    def measure(bounded: DataFrame) -> DataFrame:
        """Distances of the pairs that may link; only their texts are read again."""
        pairs = bounded.where(F.col("least") <= radius).select("a", "b")
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct()
        wanted = copies.join(wanted, "set").select("row")
        texts = docs.select("row", text).join(wanted, "row", "left_semi").select(text)
        sets = stored(texts.mapInArrow(lambda batches: _packed(batches, size), "set long, shingles binary").dropDuplicates(["set"]))
        return stored(_measured(pairs, sets, percent))

    bounds = stored(_bounded(shared.where("set != pivot").select(F.col("set").alias("a"), F.col("pivot").alias("b")).distinct(), profiles))
    to_pivot = measure(bounds)
    links = to_pivot.where("linked").select("a", "b")
    roots = connected_components(links)

    # What is left: members of one region in different components, by the triangle inequality.
    # A distance that was not measured lies between its bound and 1.
    span = bounds.join(to_pivot.select("a", "b", "d"), ["a", "b"], "left").select(
        F.col("a").alias("set"), F.col("b").alias("pivot"), F.coalesce("d", "least").alias("low"), F.coalesce("d", F.lit(1.0)).alias("high"))
    known = shared.join(span, ["set", "pivot"], "left").fillna(0.0, ["low", "high"])
    known = known.join(roots.withColumnRenamed("node", "set"), "set", "left").withColumn("root", F.coalesce("root", "set"))
    open_ = known.select("*", F.min("root").over(region).alias("lo"), F.max("root").over(region).alias("hi")).where("lo < hi").drop("lo", "hi")
    x, y = open_.alias("x"), open_.alias("y")
    apart = F.greatest(F.col("x.low") - F.col("y.high"), F.col("y.low") - F.col("x.high"))
    close = (F.col("x.region") == F.col("y.region")) & (F.col("x.set") < F.col("y.set")) & (F.col("x.root") != F.col("y.root")) & (apart <= radius)
    left = [F.col(f"{side}.n_shingles") - F.col(f"{side}.rarer") for side in "xy"]
    room = 100 * F.least(*left) >= percent * (F.col("x.rarer") + F.col("y.rarer") + F.greatest(*left))
    rest = x.join(y, close & room).select(F.col("x.set").alias("a"), F.col("y.set").alias("b")).distinct()
    more = measure(stored(_bounded(rest, profiles))).where("linked").select("a", "b")
    if not more.isEmpty():
        roots = connected_components(links.union(more))

    of = found.select("row", "n_shingles", "set").distinct().join(roots.withColumnRenamed("node", "set"), "set", "left")
    of = of.select("row", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("root", "set")).alias("root"))
    out = stored(docs.select(key, "row").join(of, "row"))
    first = F.min(F.when(F.col(key).isNotNull(), F.struct(key, "row"))).alias("first"), F.min("row").alias("any")
    smallest = out.where("root is not null").groupBy("root").agg(*first)
    of = out.join(smallest, "root", "left").select(
        "row", "n_shingles", F.coalesce(F.col(f"first.{key}"), key).alias("component_id"),
        (F.coalesce("first.row", "any", "row") == F.col("row")).alias("is_first"))
    return docs.join(of.distinct(), "row").drop("row")


def _packed(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The hash of each text's set, and the set itself as bytes."""
    for batch in batches:
        for block in blocks(few_at_a_time(batch.column(0))):
            sets = shingle_sets(block, size)
            names = [int(mixed(s ^ np.uint64(len(s))).sum(dtype=np.uint64).view(np.int64)) for s in sets]
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())], ["set", "shingles"])
