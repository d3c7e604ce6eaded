"""Filters, region tagging and ranking."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit import presets


def in_region(name: Column, region: str,
              regions: Mapping[str, Sequence[str]] = presets.REGIONS,
              prefixes: Mapping[str, Sequence[str]] = presets.REGION_PREFIXES) -> Column:
    """Whole-string, case-sensitive membership test of one region.

    Written as ``isin`` / ``startswith`` so that Spark can push it into the
    Parquet scan.
    """
    cond = name.isin(list(dict.fromkeys(regions[region])))
    for p in prefixes.get(region, []):
        cond = cond | name.startswith(p)
    return cond


def in_any_region(name: Column,
                  regions: Mapping[str, Sequence[str]] = presets.REGIONS,
                  prefixes: Mapping[str, Sequence[str]] = presets.REGION_PREFIXES) -> Column:
    cond = None
    for r in regions:
        c = in_region(name, r, regions, prefixes)
        cond = c if cond is None else cond | c
    return cond


def region_tags(name: Column,
                regions: Mapping[str, Sequence[str]] = presets.REGIONS,
                prefixes: Mapping[str, Sequence[str]] = presets.REGION_PREFIXES) -> Column:
    """Array of the regions a name belongs to (empty when none)."""
    return F.array_compact(F.array(*[
        F.when(in_region(name, r, regions, prefixes), F.lit(r)) for r in regions
    ]))


def tag_regions(df: DataFrame, name_col: str, out_col: str = "region",
                regions: Mapping[str, Sequence[str]] = presets.REGIONS,
                prefixes: Mapping[str, Sequence[str]] = presets.REGION_PREFIXES) -> DataFrame:
    """One row per (row, region it matches); rows matching no region are dropped.

    The mapping is an expression, not a lookup table, so there is no join
    and a name listed twice still yields one row.
    """
    return df.select(F.explode(region_tags(F.col(name_col), regions, prefixes)).alias(out_col), "*")


def exclude(df: DataFrame, name_col: str, names: Sequence[str]) -> DataFrame:
    return df.where(~F.col(name_col).isin(list(names)))


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """First ``k`` rows in ``order``; planned as a top-k, not a full sort."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """First ``k`` rows of every group in ``order``, numbered 1..k.

    ``row_number() <= k`` lets Spark insert a partial group limit before the
    shuffle, so a huge group sends at most ``k`` rows per map task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
