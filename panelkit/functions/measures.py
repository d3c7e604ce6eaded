"""Arithmetic on counts that keeps the reports' NULL rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double; NULL for a NULL operand or a zero divisor.

    ``try_divide`` keeps this NULL instead of raising under ANSI mode.
    """
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def rate_decimal(x: Column, precision: int = 4, scale: int = 3) -> Column:
    """Round half away from zero to ``scale`` places; NULL when it does not fit."""
    return x.try_cast(f"decimal({precision},{scale})")


def row_mean(values: list[Column], default: float = 0.0) -> Column:
    """Unweighted mean of the non-NULL values of a row, summed left to right.

    Gives ``default`` when every value is NULL.
    """
    arr = F.filter(F.array(*[v.cast("double") for v in values]), lambda v: v.isNotNull())
    total = F.aggregate(arr, F.lit(0.0), lambda acc, v: acc + v)
    return F.coalesce(F.try_divide(total, F.size(arr).cast("double")), F.lit(default))
