"""US counties together with their neighbours, whatever state these are in."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit import presets
from panelkit.functions.dates import date_column
from panelkit.operators.components import connected_components
from panelkit.operators.geo import within_distance
from panelkit.plans.common import us_panels


def placed_counties(spark: SparkSession, tables_dir: str, as_of: dt.date = presets.AS_OF, days: int = 14) -> DataFrame:
    """Counties with residents, a position and known counts: their new cases of the ``days`` days up to ``as_of``."""
    panels = us_panels(spark, tables_dir)
    now, before = (F.col(date_column(d)).cast("bigint") for d in (as_of, as_of - dt.timedelta(days)))
    cases = panels["confirmed"].select("uid", "latitude", "longitude", (now - before).alias("new"))
    cases = cases.where("new IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND NOT (latitude = 0 AND longitude = 0)")
    return cases.join(panels["deaths"].select("uid", "population").where("population > 0"), "uid")


def _per_100k() -> Column:
    return (F.col("new14") * 100000 / F.col("population")).alias("per100k")


def county_neighbourhood_incidence(spark: SparkSession, tables_dir: str, km: float = 100) -> DataFrame:
    """New cases per 100,000 residents of all counties up to ``km`` away from each county, itself included."""
    near = within_distance(placed_counties(spark, tables_dir), km, keep=("new", "population"))
    sums = near.groupBy("uid").agg(F.count("*").alias("counties"), F.sum("new").alias("new14"), F.sum("population").alias("population"))
    return sums.select("*", _per_100k())


def county_outbreak_areas(spark: SparkSession, tables_dir: str, per_100k: int = 200, km: float = 50) -> DataFrame:
    """Counties with many new cases, joined into areas by chains of neighbours at most ``km`` apart."""
    hot = placed_counties(spark, tables_dir).where(F.col("new") * 100000 >= F.col("population") * per_100k)
    links = within_distance(hot, km).where("uid < other").select(F.col("uid").alias("a"), F.col("other").alias("b"))
    areas = connected_components(links).select(F.col("node").alias("uid"), F.col("root").alias("area"))
    placed = hot.join(areas, "uid", "left").select("uid", F.coalesce("area", "uid").alias("area"), "new", "population")
    sums = placed.groupBy("area").agg(F.count("*").alias("counties"), F.sum("new").alias("new14"), F.sum("population").alias("population"))
    return placed.select("uid", "area").join(sums, "area").select("uid", "area", "counties", "new14", "population", _per_100k())
