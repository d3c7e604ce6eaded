"""Data-quality reports over the panels, and the long form of the world panels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit import presets
from panelkit.functions.dates import date_columns
from panelkit.operators.quality import consecutive_pairs, repeated_rows
from panelkit.operators.reshape import cells_array, dates_array, q, stack_columns, stack_panels
from panelkit.plans.common import COUNTRY, STATE, world_panels
from panelkit.session import claim_output, default_output
from panelkit.sources.tables import read_log, read_table


def world_panel_unpivot(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The three world panels as one long table, written as Parquet partitioned by measure.

    One row per panel row and day column, NULL cells kept.  The folder is
    replaced on every run; the written rows are returned.
    """
    path = output_dir or default_output(spark, "world_panel_long", tables_dir)
    long = stack_panels(world_panels(spark, tables_dir), [STATE, COUNTRY])
    claim_output(spark, path)
    long.write.mode("overwrite").partitionBy("measure").parquet(path)
    return spark.read.parquet(path).select("measure", STATE, COUNTRY, "obs_date", "value")


def _drops(panel: DataFrame, keep: list[str]) -> DataFrame:
    """(keep..., obs_date, previous, value) for every day whose cell fell below the previous day's.

    The comparison runs over arrays of each row's cells, so only the drops
    become rows.
    """
    pairs = consecutive_pairs(panel)
    if not pairs:
        return panel.selectExpr(*map(q, keep), "CAST(NULL AS DATE) AS obs_date",
                                "CAST(NULL AS BIGINT) AS previous", "CAST(NULL AS BIGINT) AS value").limit(0)
    days = dates_array([d for d, _, _ in pairs])
    prev = cells_array([p for _, p, _ in pairs])
    cur = cells_array([c for _, _, c in pairs])
    found = f"filter(arrays_zip({days}, {prev}, {cur}), t -> t['2'] < t['1'])"
    return panel.selectExpr(*map(q, keep), f"inline({found})").toDF(*keep, "obs_date", "previous", "value")


def world_downward_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (panel row, day) whose cumulative cell fell below the previous day's cell."""
    frames = []
    for m, p in world_panels(spark, tables_dir).items():
        d = _drops(p, [STATE, COUNTRY])
        frames.append(d.select(F.lit(m).alias("measure"), STATE, COUNTRY, "obs_date", "previous", "value"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def county_downward_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (county, day) whose cumulative confirmed or death cell fell below the previous day's."""
    frames = []
    for m, name in presets.US_PANELS.items():
        d = _drops(read_table(spark, tables_dir, name), ["uid"])
        frames.append(d.select(F.lit(m).alias("measure"), "uid", "obs_date", "previous", "value",
                               (F.col("previous") - F.col("value")).alias("drop")))
    return frames[0].unionByName(frames[1])


PANEL_KEYS = {
    "confirmed_global": COUNTRY, "deaths_global": COUNTRY, "recovered_global": COUNTRY,
    "confirmed_us": STATE, "deaths_us": STATE,
}


def _panel_summary(spark: SparkSession, tables_dir: str, name: str, key: str) -> DataFrame:
    panel = read_table(spark, tables_dir, name)
    cols = date_columns(panel)
    first = cols[0][0]
    prev = {d: p for d, p, _ in consecutive_pairs(panel)}
    long = stack_columns(panel, [key], [(d, (c, prev.get(d))) for d, c in cols], ("value", "previous"))
    v, first_day = F.col("value"), F.col("obs_date") == F.lit(first)
    stats = long.agg(
        F.count(F.when(first_day, F.lit(1))).alias("rows"),
        F.count(F.when(v.isNull(), F.lit(1))).alias("null_cells"),
        F.count(F.when(v < 0, F.lit(1))).alias("negative_cells"),
        F.count(F.when(v < F.col("previous"), F.lit(1))).alias("decreases"),
        F.count(F.when(first_day & F.col(key).isNull(), F.lit(1))).alias("null_keys"),
    )
    dups = repeated_rows(panel).agg(F.sum(F.col("copies") - 1).alias("repeated_rows"))
    joined = stats.withColumn("panel", F.lit(name)).join(dups.withColumn("panel", F.lit(name)), "panel")
    return joined.select(
        "panel", "rows",
        F.coalesce("repeated_rows", F.lit(0)).cast("bigint").alias("repeated_rows"),
        F.coalesce("null_cells", F.lit(0)).cast("bigint").alias("null_cells"),
        F.coalesce("negative_cells", F.lit(0)).cast("bigint").alias("negative_cells"),
        F.coalesce("decreases", F.lit(0)).cast("bigint").alias("decreases"),
        "null_keys",
    )


def panel_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One data-quality row per panel: rows, repeated rows, NULL, negative and decreasing cells, NULL names.

    Each panel's statistics are single-row aggregates joined on the panel
    name.
    """
    frames = [_panel_summary(spark, tables_dir, n, k) for n, k in PANEL_KEYS.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def repeated_panel_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """World panel rows that occur more than once (all columns equal), with their copies."""
    frames = []
    for m, p in world_panels(spark, tables_dir).items():
        frames.append(repeated_rows(p).select(F.lit(m).alias("measure"), STATE, COUNTRY, "copies"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def country_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country names that differ only in case or surrounding white space.

    Names come from the three world panels and the observation log; each
    stored name of a variant group is listed with how many rows carry it.
    """
    sources = [read_table(spark, tables_dir, t) for t in presets.WORLD_PANELS.values()]
    sources.append(read_log(spark, tables_dir))
    names = sources[0].select(COUNTRY)
    for s in sources[1:]:
        names = names.unionByName(s.select(COUNTRY))
    counts = names.where(F.col(COUNTRY).isNotNull()).groupBy(COUNTRY).agg(F.count(F.lit(1)).alias("rows"))
    canonical = F.lower(F.regexp_replace(F.col(COUNTRY), r"^\s+|\s+$", ""))
    w = Window.partitionBy("canonical")
    return (
        counts.withColumn("canonical", canonical)
        .withColumn("variants", F.count(F.lit(1)).over(w))
        .where(F.col("variants") >= 2)
        .select("canonical", F.col(COUNTRY).alias("name"), "rows")
    )
