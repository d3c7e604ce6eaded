"""The three standard analyses, end to end, in one run.

1. Which countries have the most and the fewest active cases?
2. Are recoveries keeping up, by month and region?
3. What is each US state's monthly death rate?

Each panel is scanned once.  The world panels are rolled up in a single
aggregation holding the as-of day and the month ends, which is cached and
shared by the rankings, the world table and the regional slices; the US
panels are rolled up once inside the death-rate report.  Every output
folder is replaced on a rerun, so a run stopped part way is simply run
again and leaves the same outputs.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from panelkit import presets
from panelkit.operators.rollup import wide_totals
from panelkit.operators.selection import in_region, tag_regions
from panelkit.plans import us, world
from panelkit.plans.common import COUNTRY, world_panels
from panelkit.plans.log_panels import panels_from_log
from panelkit.session import claim_output, default_output, ensure_checkpoint_dir
from panelkit.sources.csv import export_csv, read_log_csv
from panelkit.sources.tables import read_log, table_path


def analysis_run(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                 as_of: dt.date = presets.AS_OF) -> DataFrame:
    """Write most_active, least_active, recovery_world, recovery_by_region and state_death_rates.

    Outputs are CSV folders with a header under ``output_dir``; the region
    slices are one folder partitioned by region.  Returns one row per
    output with the number of rows written.
    """
    out = (output_dir or default_output(spark, "analysis_run", tables_dir)).rstrip("/")
    claim_output(spark, out)
    months = presets.month_ends()
    wide, _ = wide_totals(world_panels(spark, tables_dir), [COUNTRY], sorted(set(months) | {as_of}))
    wide = wide.persist()
    try:
        active = world.active_from_totals(wide, as_of)
        balance = world.balance_from_totals(wide, months)
        outputs = {
            "most_active": world.rank_most(active),
            "least_active": world.rank_least(active),
            "recovery_world": balance.orderBy(COUNTRY),
            "recovery_by_region": tag_regions(balance, COUNTRY),
            "state_death_rates": us.state_death_rates(spark, tables_dir),
        }
        written = {}
        for name, df in outputs.items():
            parts = ["region"] if name == "recovery_by_region" else None
            written[name] = Observation()
            df = df.observe(written[name], F.count(F.lit(1)).alias("rows"))
            export_csv(df, f"{out}/{name}", mode="overwrite", partition_by=parts)
    finally:
        wide.unpersist()
    return spark.createDataFrame([(name, seen.get["rows"]) for name, seen in written.items()], "output string, rows long")


def _cells(name: str, report: DataFrame) -> DataFrame:
    """A report as (report, entity, item, value); its first text column is the entity."""
    entity = next(c for c, kind in report.dtypes if kind == "string")
    items = [F.struct(F.lit(c).alias("item"), F.col(c).cast("double").alias("value")) for c in report.columns if c != entity]
    return report.select(F.lit(name).alias("report"), F.col(entity).alias("entity"), F.inline(F.array(*items)))


def _world_reports(spark: SparkSession, tables_dir: str, regions: Mapping[str, Sequence[str]], as_of: dt.date) -> dict[str, DataFrame]:
    """Active cases, both rankings, and the recovery balance of the world and of each region, from one roll-up."""
    ensure_checkpoint_dir(spark)
    months = presets.month_ends()
    wide, _ = wide_totals(world_panels(spark, tables_dir), [COUNTRY], sorted(set(months) | {as_of}))
    wide = wide.checkpoint()  # one row per country
    active, balance = world.active_from_totals(wide, as_of), world.balance_from_totals(wide, months)
    reports = {"active_cases": active, "most_active": world.rank_most(active), "least_active": world.rank_least(active), "recovery_world": balance}
    for region in regions:
        reports[f"recovery_{region.lower().replace(' ', '_')}"] = balance.where(in_region(F.col(COUNTRY), region, regions))
    return reports


def log_reports(spark: SparkSession, tables_dir: str, output_dir: str | None = None, as_of: dt.date = presets.AS_OF) -> DataFrame:
    """Every world report from the observation log alone, as (report, entity, item, value) rows.

    The log is first turned into the three world panels, which are written to ``output_dir``.
    """
    path = output_dir or default_output(spark, "panels_from_log", tables_dir)
    claim_output(spark, path)
    for measure, panel in panels_from_log(read_log(spark, tables_dir)).items():
        panel.write.mode("overwrite").parquet(table_path(path, presets.WORLD_PANELS[measure]))
    reports = _world_reports(spark, path, presets.REGIONS, as_of)
    return reduce(DataFrame.unionByName, [_cells(name, report) for name, report in reports.items()])


def csv_reports(spark: SparkSession, csv_dir: str, own_regions: Mapping[str, Sequence[str]] | None = None,
                as_of: dt.date = presets.AS_OF) -> DataFrame:
    """Every standard report from a folder of CSV tables, as (report, entity, item, value) rows.

    ``own_regions`` lists the countries of further regions; each adds a slice
    of the recovery balance beside the preset ones.  ``log_lines`` counts the
    observation log's lines per date.
    """
    reports = _world_reports(spark, csv_dir, {**presets.REGIONS, **(own_regions or {})}, as_of)
    reports["state_death_rates"] = us.state_death_rates(spark, csv_dir)
    log = read_log_csv(spark, f"{csv_dir.rstrip('/')}/daily_reports.csv", dates=True).where("observation_date is not null")
    reports["log_lines"] = log.groupBy(F.col("observation_date").cast("string").alias("date")).agg(F.count(F.lit(1)).alias("lines"))
    return reduce(DataFrame.unionByName, [_cells(name, report) for name, report in reports.items()])
