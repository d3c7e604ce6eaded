"""Roll-ups of wide panels by place name.

A total sums a day's cells over every row of a key: repeated rows count each
time, NULL cells are skipped, and the total is NULL only when every cell is
NULL.  That is exactly SQL ``sum``.  Spark aggregates partially on the map
side, so a country that holds a third of all rows still shuffles only one
partial row per map task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.operators.reshape import stack_panels, tag_panels


def rows_col(measure: str) -> str:
    return f"{measure}_rows"


def total_col(measure: str, d: dt.date) -> str:
    return f"{measure}__d_{d:%Y_%m_%d}"


def wide_totals(
    panels: Mapping[str, DataFrame],
    keys: Sequence[str],
    dates: Iterable[dt.date],
    drop_null_keys: bool = True,
) -> tuple[DataFrame, list[dt.date]]:
    """Per-key totals of several panels on a few days, in one aggregation.

    Output: keys, ``<measure>_rows`` (rows of that panel for the key, 0 when
    the key is absent from it) and ``<measure>__d_yyyy_mm_dd`` totals.  Meant
    for a handful of days (as-of dates, month ends): the panels are unioned
    with only those columns and grouped once, so every report built on it
    costs a single shuffle of partial aggregates.
    """
    tagged, cols = tag_panels(panels, keys, dates)
    if drop_null_keys:
        for k in keys:
            tagged = tagged.where(F.col(k).isNotNull())
    aggs = []
    for name in panels:
        aggs.append(F.expr(f"count(CASE WHEN measure = '{name}' THEN 1 END) AS {rows_col(name)}"))
        for d, c in cols:
            aggs.append(F.expr(f"sum(CASE WHEN measure = '{name}' THEN {c} END) AS {total_col(name, d)}"))
    return tagged.groupBy(*keys).agg(*aggs), [d for d, _ in cols]


def grouped_sums(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """``groupBy(keys)`` with ``sum`` of each column, keeping the column names."""
    return df.groupBy(*keys).agg(*[F.expr(f"sum({c}) AS {c}") for c in columns])


def daily_totals(
    panels: Mapping[str, DataFrame],
    keys: Sequence[str],
    dates: Iterable[dt.date] | None = None,
    drop_null_keys: bool = True,
) -> DataFrame:
    """Per-key totals of several panels for every day, as long rows.

    Output: keys, ``obs_date``, one total column per panel and one
    ``<measure>_rows`` count per panel (0 when the key is absent from it).
    The panels are stacked and grouped once.
    """
    long = stack_panels(panels, keys, dates)
    if drop_null_keys:
        for k in keys:
            long = long.where(F.col(k).isNotNull())
    m = F.col("measure")
    aggs = []
    for name in panels:
        aggs.append(F.sum(F.when(m == name, F.col("value"))).alias(name))
        aggs.append(F.count(F.when(m == name, F.lit(1))).alias(rows_col(name)))
    return long.groupBy(*keys, "obs_date").agg(*aggs)


def present_in(measures: Sequence[str]):
    """Condition: the key has rows in every one of ``measures``."""
    cond = None
    for name in measures:
        c = F.col(rows_col(name)) > 0
        cond = c if cond is None else cond & c
    return cond
