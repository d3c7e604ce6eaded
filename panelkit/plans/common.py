"""Shared helpers of the reports."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit import presets
from panelkit.session import claim_output, ensure_checkpoint_dir
from panelkit.sources.csv import export_csv, read_panel

COUNTRY = "country_region"
STATE = "province_state"


def world_panels(spark: SparkSession, tables_dir: str,
                 measures: Sequence[str] = ("confirmed", "deaths", "recovered")) -> dict[str, DataFrame]:
    return {m: read_panel(spark, tables_dir, presets.WORLD_PANELS[m]) for m in measures}


def us_panels(spark: SparkSession, tables_dir: str,
              measures: Sequence[str] = ("confirmed", "deaths")) -> dict[str, DataFrame]:
    return {m: read_panel(spark, tables_dir, presets.US_PANELS[m]) for m in measures}


def write_report_csv(df: DataFrame, path: str, partition_by: Sequence[str] | None = None) -> DataFrame:
    """Write a report as a CSV folder (replacing its own earlier output) and return the same rows.

    The rows (one per country) are checkpointed first, so the input is scanned once
    for the write and the result, and a later call reads the tables afresh.
    """
    claim_output(df.sparkSession, path)
    ensure_checkpoint_dir(df.sparkSession)
    df = df.checkpoint()
    export_csv(df, path, mode="overwrite", header=True, partition_by=list(partition_by or []))
    return df


def calendar_grid(spark: SparkSession, name: str, values: Sequence[str],
                  dates: Sequence[dt.date], date_name: str) -> DataFrame:
    """Every (value, date) pair; both lists come from parameters, not from data."""
    return (
        spark.range(1)
        .select(F.explode(F.array(*[F.lit(v) for v in values])).alias(name))
        .select(name, F.explode(F.array(*[F.lit(d) for d in dates])).alias(date_name))
    )

