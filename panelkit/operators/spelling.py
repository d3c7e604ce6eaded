"""The closest known spelling of a name, without comparing every pair of names."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.session import stored

PIECE = 5  # characters that make a piece rare enough to look names up by it
MOST_DROPPED = 3


def _pieces(name: Column, n: Column) -> Column:
    """A name cut into ``n`` pieces of nearly equal length, as (place, piece)."""
    at = lambda i: F.floor(i * F.length(name) / n).cast("int")
    return F.transform(F.sequence(F.lit(0), n - 1), lambda i: F.struct(at(i).alias("place"), F.substr(name, at(i) + 1, at(i + 1) - at(i)).alias("piece")))


def _shortened(df: DataFrame, name: str, edits: int) -> DataFrame:
    """Each name with all that is left of it (``rest``) when it loses up to ``edits`` characters."""

    @F.udf("array<string>", useArrow=True)
    def rests(text: str) -> list[str]:
        return list({"".join(kept) for n in range(min(edits, len(text)) + 1) for kept in combinations(text, len(text) - n)})

    spread = df.repartition(df.sparkSession.sparkContext.defaultParallelism)  # the names are few bytes, their rests many
    return spread.select(name, F.explode(rests(name)).alias("rest"))


def _sharing_a_rest(names: DataFrame, known: DataFrame, edits: int) -> DataFrame:
    """Pairs of names that are equal once each has lost up to ``edits`` characters."""
    return _shortened(names, "name", edits).join(_shortened(known, "known", edits), "rest").select("name", "known")


def _sharing_a_piece(names: DataFrame, known: DataFrame, edits: int) -> DataFrame:
    """Pairs of names that share one of ``edits`` + 1 pieces of the first, moved by up to ``edits`` characters."""
    k = F.lit(edits)
    asked = names.select("name", F.inline(_pieces(F.col("name"), k + 1)))
    asked = asked.select("name", "piece", F.length("piece").alias("size"), F.explode(F.sequence(F.col("place") - k, F.col("place") + k)).alias("place")).where("place >= 0")
    sizes = [r["size"] for r in asked.select("size").distinct().collect()]  # no more than the longest name has characters
    places = F.explode(F.sequence(F.lit(0), F.greatest(F.length("known") - F.col("size"), F.lit(0))))
    held = known.select("known", F.explode(F.array(*map(F.lit, sizes)).cast("array<int>")).alias("size")).where(F.length("known") >= F.col("size")).select("known", "size", places.alias("place"))
    held = held.withColumn("piece", F.substr("known", F.col("place") + 1, F.col("size")))
    return asked.join(held, ["size", "place", "piece"]).select("name", "known")


def closest_names(names: DataFrame, known: DataFrame) -> DataFrame:
    """For each distinct ``name`` the ``known`` one with the fewest inserted, deleted or replaced characters.

    Returns ``name``, ``suggestion`` (ties: the first in code point order) and ``edits``.  NULL names are left out.

    Names that find a partner within k = 1, 2, 3, 4, 8 and so on edits are done.  Two names within k edits
    are equal once each has lost up to k characters, which few other short names are.  They also share one of k + 1
    pieces of the one, moved by up to k characters; this serves long names, whose pieces are rare, and those
    that have no partner within ``MOST_DROPPED`` edits.  A name of up to k characters has empty pieces, which every
    known name shares; but then it is shorter than its distance to nearly all of them.
    """
    known = stored(known.where("known IS NOT NULL").select("known").distinct())
    open_ = stored(names.where("name IS NOT NULL").select("name").distinct())
    longest = max((df.agg(F.max(F.length(c))).first()[0] or 0 for df, c in ((known, "known"), (open_, "name"))))
    done, edits = None, 1
    while not open_.isEmpty() and not known.isEmpty():
        short = PIECE * (edits + 1) if edits <= MOST_DROPPED else 0
        fits = lambda n: F.length("known").between(n[0] - edits, n[1] + edits)
        near = None
        for part, pairs in ((F.length("name") < short, _sharing_a_rest), (F.length("name") >= short, _sharing_a_piece)):
            own = open_.where(part)
            lengths = own.agg(F.min(F.length("name")), F.max(F.length("name"))).first()
            if lengths[0] is not None:
                found = pairs(own, known.where(fits(lengths)), edits)
                near = found if near is None else near.union(found)
        near = near.where(F.abs(F.length("name") - F.length("known")) <= edits).distinct()
        near = near.withColumn("edits", F.levenshtein("name", "known")).where(F.col("edits") <= edits)
        best = stored(near.groupBy("name").agg(F.min(F.struct("edits", F.col("known").alias("suggestion"))).alias("best")).select("name", "best.suggestion", "best.edits"))
        done = best if done is None else done.union(best)
        if edits >= longest:
            break
        open_, edits = stored(open_.join(best, "name", "left_anti")), min(edits + 1 if edits <= MOST_DROPPED else 2 * edits, longest)
    return done if done is not None else open_.select("name", F.lit(None).cast("string").alias("suggestion"), F.lit(None).cast("int").alias("edits")).limit(0)
