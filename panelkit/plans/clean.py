"""One clean daily table per country from the world panels."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.functions.dates import column_date, date_columns
from panelkit.plans.common import COUNTRY, world_panels
from panelkit.session import claim_output, default_output


def clean_name(column: str) -> Column:
    """A name in lower case without outer white space; empty names become NULL."""
    return F.nullif(F.lower(F.regexp_replace(column, r"^\s+|\s+$", "")), F.lit(""))


def clean_country_panel(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Daily confirmed, deaths and recovered per country: repeated rows once, names joined, empty cells filled.

    An empty cell takes its row's latest earlier filled cell, or 0.  Rows without a country name go to the folder
    ``quarantine`` of ``output_dir``, and the table to ``countries``.
    """
    path = output_dir or default_output(spark, "clean_country_panel", tables_dir)
    claim_output(spark, path)
    panels = world_panels(spark, tables_dir)
    dates = sorted({d for p in panels.values() for d, _ in date_columns(p)})
    rows = []
    for measure, panel in panels.items():
        days = dict(date_columns(panel))
        cells = "array(" + ", ".join(f"CAST(`{days[d]}` AS BIGINT)" if d in days else "CAST(NULL AS BIGINT)" for d in dates) + ")"
        place = F.to_json(F.struct(*(c for c in panel.columns if c != COUNTRY and column_date(c) is None)), {"ignoreNullFields": "false"})
        rows.append(panel.select(F.lit(measure).alias("measure"), F.col(COUNTRY), clean_name(COUNTRY).alias("country"), place.alias("place"), F.expr(cells).alias("cells")))
    rows = reduce(DataFrame.union, rows)
    rows.where("country IS NULL").write.mode("overwrite").parquet(f"{path}/quarantine")

    once = rows.where("country IS NOT NULL").select("measure", "country", "place", "cells").distinct()
    known = once.select("measure", "country", F.expr("filter(transform(cells, (v, i) -> struct(i AS day, v AS v)), c -> c.v IS NOT NULL)").alias("known"))
    # Each filled cell as the step from the filled cell before it: the steps up to a day add up to the
    # row's latest filled cell, so rows can be summed first and empty cells never need filling.
    steps = known.select("measure", "country", F.inline(F.expr("transform(known, (c, i) -> struct(c.day AS day, c.v - IF(i > 0, known[i - 1].v, 0) AS step))")))
    grid = once.select("measure", "country").distinct().select("*", F.explode(F.sequence(F.lit(0), F.lit(len(dates) - 1))).alias("day"), F.lit(0).cast("bigint").alias("step"))
    measures = [F.sum(F.when(F.col("measure") == m, F.col("step"))).alias(m) for m in panels]
    summed = steps.where("step != 0").union(grid).groupBy("country", "day").agg(*measures)
    so_far = Window.partitionBy("country").orderBy("day")
    day = F.element_at(F.array(*map(F.lit, dates)), F.col("day") + 1)
    clean = summed.select("country", day.alias("obs_date"), *(F.sum(m).over(so_far).alias(m) for m in panels))
    clean.write.mode("overwrite").parquet(f"{path}/countries")
    return spark.read.schema(clean.schema).parquet(f"{path}/countries")
