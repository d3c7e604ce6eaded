"""Wide panels to long rows and back.

A wide panel has one column per day.  Reports that need a handful of days
(an as-of date, the month ends) select just those columns, so the Parquet
scan reads nothing else; reports over every day turn the columns into rows
with ``stack``, which runs inside the scan's code-generated stage.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions.dates import date_columns


def q(name: str) -> str:
    """A column name quoted for SQL text."""
    return "`" + name.replace("`", "``") + "`"


_q = q


def stack_columns(
    df: DataFrame,
    keep: Sequence[str],
    cells: Sequence[tuple[dt.date, str | Sequence[str | None]]],
    value_names: Sequence[str] = ("value",),
    date_name: str = "obs_date",
    value_type: str = "bigint",
) -> DataFrame:
    """One output row per input row and listed day.

    ``cells`` pairs each day with the column (or columns, one per value
    name) holding its values, None standing for NULL; the day becomes
    ``date_name``.
    """
    if not cells:
        raise ValueError("nothing to stack")
    parts = []
    for d, cols in cells:
        cols = (cols,) if isinstance(cols, str) else tuple(cols)
        if len(cols) != len(value_names):
            raise ValueError("each day needs one column per value name")
        parts.append(f"DATE'{d.isoformat()}'")
        parts.extend(f"CAST({_q(c) if c is not None else 'NULL'} AS {value_type})" for c in cols)
    gen = f"stack({len(cells)}, {', '.join(parts)}) AS ({_q(date_name)}, {', '.join(map(_q, value_names))})"
    return df.selectExpr(*[_q(k) for k in keep], gen)


def unpivot_panel(
    panel: DataFrame,
    keep: Sequence[str],
    dates: Iterable[dt.date] | None = None,
    value_name: str = "value",
    date_name: str = "obs_date",
) -> DataFrame:
    """Long form ``(keep..., obs_date, value)`` of a wide panel; NULL cells are kept."""
    return stack_columns(panel, keep, date_columns(panel, dates), (value_name,), date_name)


def tag_panels(
    panels: Mapping[str, DataFrame],
    keys: Sequence[str],
    dates: Iterable[dt.date] | None = None,
    measure_col: str = "measure",
) -> tuple[DataFrame, list[tuple[dt.date, str]]]:
    """Union of several wide panels restricted to ``keys`` and the chosen days.

    Each row carries the name of its panel in ``measure_col``; day columns
    are cast to bigint.  Only days present in every panel are kept when
    ``dates`` is None.  Returns the union and its (date, column) pairs.
    """
    per_panel = {m: dict(date_columns(p, dates)) for m, p in panels.items()}
    common = sorted(set.intersection(*[set(c) for c in per_panel.values()]))
    frames = []
    for m, p in panels.items():
        cols = [f"'{m}' AS {q(measure_col)}", *[q(k) for k in keys]]
        cols += [f"CAST({q(per_panel[m][d])} AS BIGINT) AS d_{d:%Y_%m_%d}" for d in common]
        frames.append(p.selectExpr(*cols))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out, [(d, f"d_{d:%Y_%m_%d}") for d in common]


def stack_panels(
    panels: Mapping[str, DataFrame],
    keys: Sequence[str],
    dates: Iterable[dt.date] | None = None,
    measure_col: str = "measure",
    date_name: str = "obs_date",
) -> DataFrame:
    """Long union ``(measure, keys..., obs_date, value)`` of several wide panels.

    Each panel is stacked over its own day columns, so panels with
    different calendars can be combined.
    """
    frames = []
    for m, p in panels.items():
        long = unpivot_panel(p, keys, dates, date_name=date_name)
        frames.append(long.select(F.lit(m).alias(measure_col), *long.columns))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def wide_layout(
    long: DataFrame,
    keys: Sequence[str],
    period_col: str,
    value_col: str,
    labels: Mapping[dt.date, str],
) -> DataFrame:
    """One column per period, labelled; periods are given so no discovery job runs."""
    aggs = [F.max(F.when(F.col(period_col) == F.lit(d), F.col(value_col))).alias(lbl)
            for d, lbl in labels.items()]
    return long.groupBy(*keys).agg(*aggs)


def cells_array(columns: Sequence[str], value_type: str = "bigint") -> str:
    """SQL text of an array holding a row's cells in the given column order."""
    return "array(" + ", ".join(f"CAST({q(c)} AS {value_type})" for c in columns) + ")"


def dates_array(dates: Sequence[dt.date]) -> str:
    """SQL text of an array of date literals."""
    return "array(" + ", ".join(f"DATE'{d.isoformat()}'" for d in dates) + ")"


def shifted_array(array_sql: str, length: int, fill: str = "CAST(NULL AS BIGINT)") -> str:
    """SQL text of the array moved one place right: element i holds element i - 1, the first ``fill``."""
    if length <= 1:
        return f"array({fill})"
    return f"concat(array({fill}), slice({array_sql}, 1, {length - 1}))"
