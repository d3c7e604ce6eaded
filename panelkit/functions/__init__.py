"""Column expressions: date handling, ratios, rounding and means."""

from panelkit.functions.dates import (
    column_date,
    date_column,
    date_columns,
    parse_report_date,
    parse_update_time,
    report_date_outcome,
)
from panelkit.functions.measures import rate_decimal, row_mean, safe_ratio

__all__ = [
    "column_date",
    "date_column",
    "date_columns",
    "parse_report_date",
    "parse_update_time",
    "rate_decimal",
    "report_date_outcome",
    "row_mean",
    "safe_ratio",
]
