"""Releases of the county panel merged into a stored long table, with a log of every changed cell.

The table keeps, for each release that changed anything, the cells that it added, revised or
took away, together with what they held before.  Its latest entries are the current cells; entries whose
value changed are the log.  Each release is written as a whole to a folder of its own and counts
only once Spark has marked that folder as complete, so a load that stops part way is simply done
again.  A release that brings nothing new leaves the table as it is.

``compact`` stores the current cells as a whole beside the releases.  From then on, reading and loading
start there and take in only later releases; the log keeps every release.

A county that moves to another state is taken away from the one and added to the other.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit import presets
from panelkit.functions.dates import date_columns
from panelkit.operators.reshape import cells_array, dates_array, q, unpivot_panel
from panelkit.plans.common import STATE
from panelkit.session import claim_output, exists

CELL = ["uid", STATE, "obs_date"]
CELLS_SCHEMA = f"uid long, {STATE} string, obs_date date, value long, listed boolean, old_value long, was_listed boolean"
CELLS_A_TASK = 500_000


def last_release(spark: SparkSession, store: str) -> int:
    """The number of the newest complete release in ``store``; 0 if there is none."""
    number = 0
    while exists(spark, f"{store}/release={number + 1}/_SUCCESS"):
        number += 1
    return number


def _entries(spark: SparkSession, store: str, first: int, last: int) -> DataFrame:
    """What releases ``first`` to ``last`` changed."""
    paths = [f"{store}/release={n}" for n in range(first, last + 1)]
    if not paths:
        return spark.createDataFrame([], f"{CELLS_SCHEMA}, release int")
    return spark.read.schema(f"{CELLS_SCHEMA}, release int").option("basePath", store).parquet(*paths)


def last_compacted(spark: SparkSession, store: str, last: int) -> int:
    """The newest release up to ``last`` whose cells are stored as a whole; 0 if there is none."""
    return next((n for n in range(last, 0, -1) if exists(spark, f"{store}/compacted={n}/_SUCCESS")), 0)


def _versions(spark: SparkSession, store: str, last: int) -> DataFrame:
    """Versions of all cells up to release ``last``; those before the last compaction are left out."""
    start = last_compacted(spark, store, last)
    later = _entries(spark, store, start + 1, last).select(*CELL, "value", "listed", "release")
    if not start:
        return later
    whole = spark.read.schema(f"uid long, {STATE} string, obs_date date, value long").parquet(f"{store}/compacted={start}")
    return whole.withColumns({"listed": F.lit(True), "release": F.lit(start)}).union(later)


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbouring cells of one county and release as one row with lists of days and values."""
    for batch in batches:
        if batch.num_rows:
            keys, cells = batch.columns[:4], batch.columns[4:]
            ends = np.unique(np.concatenate([pc.run_end_encode(c).run_ends.to_numpy() for c in keys]))
            bounds = np.concatenate([[0], ends]).astype(np.int32)
            rows = [c.take(pa.array(bounds[:-1])) for c in keys] + [pa.ListArray.from_arrays(bounds, c) for c in cells]
            yield pa.RecordBatch.from_arrays(rows, batch.schema.names)


def _by_county(versions: DataFrame, panel: DataFrame | None = None) -> DataFrame:
    """Stored versions and the cells of a new panel (without a ``release``), dealt out by county.

    A county's cells travel in one row, and there are so many tasks that each can hold its cells in memory.
    """
    count = versions.count()
    packed = versions.select("uid", STATE, "listed", "release", "obs_date", "value").mapInArrow(
        _packed, f"uid long, {STATE} string, listed boolean, release int, obs_date array<date>, value array<long>")
    if panel is not None:
        days, columns = zip(*date_columns(panel))
        count += panel.count() * len(days)
        packed = packed.union(panel.selectExpr(
            "uid", STATE, "true", "CAST(NULL AS INT)", dates_array(days), cells_array(columns)))
    dealt = packed.repartition(count // CELLS_A_TASK + 1, "uid", STATE)
    return dealt.selectExpr("uid", STATE, "listed", "release", "inline(arrays_zip(obs_date, value))")


def current_cells(spark: SparkSession, store: str) -> DataFrame:
    """The long table: ``uid``, ``province_state``, ``obs_date`` and ``value`` of every cell of the newest release."""
    last = last_release(spark, store)
    start = last_compacted(spark, store, last)
    versions = _versions(spark, store, last)
    if last == max(start, 1):  # one folder holds everything, each cell once
        return versions.where("listed").select(*CELL, "value")
    now = _by_county(versions).groupBy(*CELL).agg(F.max_by("value", "release").alias("value"), F.max_by("listed", "release").alias("listed"))
    return now.where("listed").drop("listed")


def compact(spark: SparkSession, store: str) -> int:
    """Store the current cells as a whole, so that reading them no longer takes every release; returns the release.

    Removes nothing: if it stops part way, the releases still hold everything and it can be run again.
    """
    last = last_release(spark, store)
    if last_compacted(spark, store, last) < last:
        claim_output(spark, store)
        current_cells(spark, store).write.mode("overwrite").parquet(f"{store}/compacted={last}")
    return last


def load_release(panel: DataFrame, store: str) -> int:
    """Merge a release of the wide county panel into ``store``; returns the number of the newest release.

    Cells are shuffled by county: those of one county then follow each other and compress well.  A first release
    has nothing to meet and is shuffled as wide rows, in case a county has several.
    """
    spark = panel.sparkSession
    claim_output(spark, store)
    last = last_release(spark, store)
    path = f"{store}/release={last + 1}"
    if not last:
        days = (F.expr(f"max(CAST({q(c)} AS BIGINT))").alias(c) for _, c in date_columns(panel))
        cells = unpivot_panel(panel.groupBy("uid", STATE).agg(*days), ["uid", STATE])
        first = cells.select(*CELL, "value", F.lit(True).alias("listed"), F.lit(None).cast("long").alias("old_value"), F.lit(False).alias("was_listed"))
        first.write.mode("overwrite").parquet(path)
        return 1
    old = _versions(spark, store, last)
    is_new = F.col("release").isNull()
    both = _by_county(old, panel).groupBy(*CELL).agg(
        F.max(F.when(is_new, F.col("value"))).alias("value"), F.count(F.when(is_new, 1)).alias("n"),
        F.max_by("value", "release").alias("old_value"), F.max_by("listed", "release").alias("was_listed"))
    both = both.select(*CELL, "value", (F.col("n") > 0).alias("listed"), "old_value", F.coalesce("was_listed", F.lit(False)).alias("was_listed"))
    changed = both.where(~F.col("value").eqNullSafe(F.col("old_value")) | (F.col("listed") != F.col("was_listed")))
    changed.write.mode("overwrite").parquet(f"{path}-loading")
    found = spark.read.schema(CELLS_SCHEMA).parquet(f"{path}-loading")
    if found.isEmpty():
        return last
    found.write.mode("overwrite").parquet(path)
    return last + 1


def cell_changes(spark: SparkSession, store: str, after: int = 0) -> DataFrame:
    """The log: every cell whose value a release later than ``after`` changed.

    ``change`` is ``added`` if the release before lacked that row or day, else ``revised``.
    """
    entries = _entries(spark, store, after + 1, last_release(spark, store)).where(~F.col("value").eqNullSafe(F.col("old_value")))
    change = F.when(F.col("was_listed"), "revised").otherwise("added")
    return entries.select("uid", "obs_date", "old_value", F.col("value").alias("new_value"), change.alias("change"), STATE, "release")


def refresh_state_totals(spark: SparkSession, store: str, totals_dir: str, dates: Sequence[dt.date] | None = None) -> DataFrame:
    """Bring the stored totals per state and month end up to the newest release, from changed cells alone.

    Returns the totals of all releases: ``province_state``, ``month_end``, ``total`` (NULL without a filled
    cell), ``filled`` (cells), ``changes`` (cells that this release changed) and ``release``.
    """
    claim_output(spark, totals_dir)
    dates = list(dates or presets.month_ends())
    schema = f"{STATE} string, month_end date, total long, filled long, changes long"
    read = lambda n: spark.read.schema(schema).parquet(f"{totals_dir}/release={n}")
    last = last_release(spark, store)
    for n in range(last_release(spark, totals_dir) + 1, last + 1):
        cells = _entries(spark, store, n, n).where(F.col("obs_date").isin(dates))
        filled = F.col("value").isNotNull().cast("long") - F.col("old_value").isNotNull().cast("long")
        moved = cells.select(
            STATE, F.col("obs_date").alias("month_end"), (F.coalesce("value", F.lit(0)) - F.coalesce("old_value", F.lit(0))).alias("total"), filled.alias("filled"),
            (~F.col("value").eqNullSafe(F.col("old_value"))).cast("long").alias("changes"))
        if n > 1:
            moved = moved.union(read(n - 1).select(STATE, "month_end", F.coalesce("total", F.lit(0)), "filled", F.lit(0)))
        sums = moved.groupBy(STATE, "month_end").agg(*(F.sum(c).alias(c) for c in ("total", "filled", "changes")))
        sums = sums.withColumn("total", F.when(F.col("filled") > 0, F.col("total")))
        sums.coalesce(1).write.mode("overwrite").parquet(f"{totals_dir}/release={n}")
    return spark.read.schema(f"{schema}, release int").option("basePath", totals_dir).parquet(*(f"{totals_dir}/release={n}" for n in range(1, last + 1)))
