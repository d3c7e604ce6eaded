"""Data-quality checks on wide panels."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions.dates import date_columns
from panelkit.operators.reshape import q


def consecutive_pairs(df: DataFrame) -> list[tuple[dt.date, str, str]]:
    """(day, previous day's column, day's column) for every day whose previous calendar day has a column."""
    cols = dict(date_columns(df))
    return [(d, cols[d - dt.timedelta(days=1)], c) for d, c in sorted(cols.items())
            if d - dt.timedelta(days=1) in cols]


def repeated_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct rows occurring two or more times, with ``copies``.

    Rows are first counted by a 64-bit hash of all their columns, a shuffle
    of one long per row; only rows whose hash repeats are then grouped on
    their full contents, so unique rows are never shuffled in full.  The
    final grouping is exact: a hash collision only adds a candidate.
    """
    cols = list(columns or df.columns)
    hashed = df.selectExpr(f"xxhash64({', '.join(map(q, cols))}) AS _h", *map(q, cols))
    repeated_hashes = hashed.groupBy("_h").count().where(F.col("count") > 1).select("_h")
    candidates = hashed.join(repeated_hashes, "_h", "left_semi").drop("_h")
    return candidates.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
