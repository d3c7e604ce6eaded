"""Running totals to increments.

An increment is a period's cumulative value minus the previous period's.
The first period keeps its cumulative value, negative increments stay, and
a NULL value makes its own period and the next one NULL.

Two forms are offered.  ``increment_exprs`` works across the columns of a
wide row and needs no shuffle at all; it is used whenever the periods are
columns.  ``increments`` works on long rows with ``lag`` over a window
partitioned by the key; a row whose previous row is not the expected
previous period (a gap in a long series) gets NULL rather than silently
spanning the gap.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def increment_exprs(values: Sequence[str], first_keeps: bool = True) -> list[str]:
    """SQL text of [v0, v1 - v0, v2 - v1, ...] for cumulative values in period order.

    Wide rows have one column per day; building hundreds of expressions as
    SQL text and passing them to ``selectExpr`` in one call keeps plan
    construction fast.
    """
    out = [f"({values[0]})" if first_keeps else "CAST(NULL AS BIGINT)"]
    out += [f"(({cur}) - ({prev}))" for prev, cur in zip(values, values[1:])]
    return out


def previous_period(period: Column, step: str) -> Column:
    """The period before ``period`` on a calendar of days, weeks or month ends."""
    if step == "day":
        return F.date_sub(period, 1)
    if step == "week":
        return F.date_sub(period, 7)
    if step == "month":
        return F.last_day(F.add_months(period, -1))
    raise ValueError(f"unknown step {step!r}")


def increments(
    df: DataFrame,
    keys: Sequence[str],
    period_col: str,
    value_col: str,
    step: str,
    first_period: dt.date,
    out_col: str = "increment",
) -> DataFrame:
    """Add ``out_col`` = value minus the previous period's value, per key.

    ``first_period`` keeps its value.  Each key's rows are at most one per
    period, so a window partition is bounded by the calendar, never by the
    data volume.
    """
    w = Window.partitionBy(*keys).orderBy(period_col)
    p = F.col(period_col)
    prev_p = F.lag(p).over(w)
    prev_v = F.lag(F.col(value_col)).over(w)
    inc = (
        F.when(p == F.lit(first_period), F.col(value_col))
        .when(prev_p == previous_period(p, step), F.col(value_col) - prev_v)
    )
    return df.withColumn(out_col, inc)
