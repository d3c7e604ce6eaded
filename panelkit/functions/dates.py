"""Dates in column names and in the observation log's text fields."""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit import presets

# Wide panels name a day's column d_yyyy_mm_dd.
_DATE_COLUMN = re.compile(r"^d_(\d{4})_(\d{2})_(\d{2})$")


def column_date(name: str) -> dt.date | None:
    """The date a column name stands for, or None if it is not a date column."""
    m = _DATE_COLUMN.match(name)
    if not m:
        return None
    try:
        return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None


def date_column(d: dt.date) -> str:
    """Column name of a day in a wide panel."""
    return f"d_{d:%Y_%m_%d}"


def date_columns(df: DataFrame, only: Iterable[dt.date] | None = None) -> list[tuple[dt.date, str]]:
    """(date, column) pairs of a wide panel, in date order.

    With ``only``, exactly those dates are returned and a date without a
    column raises ``ValueError``: a missing day is an error, not an empty
    result.
    """
    found = {}
    for name in df.columns:
        d = column_date(name)
        if d is not None:
            found[d] = name
    if only is None:
        return sorted(found.items())
    wanted = sorted(set(only))
    missing = [d for d in wanted if d not in found]
    if missing:
        raise ValueError(f"panel has no column for {', '.join(map(str, missing))}")
    return [(d, found[d]) for d in wanted]


_REPORT_DATE_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def parse_report_date(text: Column | str) -> Column:
    """Observation date read as month/day/four-digit year.

    Surrounding spaces are ignored, month and day may have one or two
    digits, and the result is NULL unless the text names a real day.
    """
    t = F.trim(F.col(text) if isinstance(text, str) else text)
    return F.when(t.rlike(_REPORT_DATE_SHAPE), F.try_to_date(t, "M/d/yyyy"))


def report_date_outcome(text: Column | str) -> Column:
    """Validation outcome of an observation date: valid, missing_date or invalid_date."""
    c = F.col(text) if isinstance(text, str) else text
    return (
        F.when(c.isNull() | (F.trim(c) == ""), F.lit("missing_date"))
        .when(parse_report_date(c).isNull(), F.lit("invalid_date"))
        .otherwise(F.lit("valid"))
    )


def parse_update_time(text: Column | str) -> Column:
    """last_update text as a time without zone; NULL when it has none of the known shapes.

    The text's own clock is kept whatever the session's zone, so no hour is
    skipped or repeated where that zone changes its clock.
    """
    c = F.col(text) if isinstance(text, str) else text
    iso = F.when(c.rlike(presets.UPDATE_TIME_ISO), c).when(
        c.rlike(presets.UPDATE_TIME_MONTH_FIRST),
        F.regexp_replace(c, presets.UPDATE_TIME_MONTH_FIRST, "$3-$1-$2 $4:00"),
    )
    return iso.try_cast("timestamp_ntz")
