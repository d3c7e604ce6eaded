"""CSV input and output.

Wide CSV panels name their day columns ``M/d/yy`` (``1/31/20``); they are
renamed to the ``d_yyyy_mm_dd`` form used everywhere else, and their cells
are cast to bigint, so that a day column that happens to be empty (inferred
as string) cannot break the reshaping.

By default quoted fields may hold line breaks, and one task then reads each
file whole.  Where no field holds one, pass ``multi_line=False``: a large
file is then split between tasks.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions.dates import date_column, parse_report_date
from panelkit.sources.tables import LOG_SCHEMA, read_table

_HEADER_DATE = re.compile(r"^(\d{1,2})/(\d{1,2})/(\d{2})$")

# CSV options that keep text exactly: no trimming.
_TEXT_EXACT = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# An empty field is NULL.  Quoted fields double their quotes.
_READ = {"header": "true", "nullValue": "", "escape": '"', **_TEXT_EXACT}


def _header_date(name: str) -> dt.date | None:
    m = _HEADER_DATE.match(name)
    if not m:
        return None
    try:
        return dt.date(2000 + int(m.group(3)), int(m.group(1)), int(m.group(2)))
    except ValueError:
        return None


def _snake(name: str) -> str:
    return re.sub(r"[^0-9a-zA-Z]+", "_", name).strip("_").lower()


def read_panel_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """A headed wide CSV panel with inferred types, renamed to panel conventions.

    ``Province/State`` becomes ``province_state``, ``1/31/20`` becomes
    ``d_2020_01_31`` and every day column is cast to bigint.
    """
    raw = spark.read.options(inferSchema="true", multiLine=multi_line, **_READ).csv(path)
    cols = []
    for name in raw.columns:
        d = _header_date(name)
        if d is not None:
            cols.append(F.col(f"`{name}`").try_cast("bigint").alias(date_column(d)))
        else:
            cols.append(F.col(f"`{name}`").alias(_snake(name)))
    return raw.select(*cols)


def read_panel(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A panel stored as ``<name>.parquet`` or, where there is none, as ``<name>.csv``."""
    try:
        return read_table(spark, tables_dir, name)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return read_panel_csv(spark, f"{tables_dir.rstrip('/')}/{name}.csv")


def read_log_csv(spark: SparkSession, path: str, dates: bool = False, multi_line: bool = True) -> DataFrame:
    """The observation log from CSV with the declared schema, bound by position.

    With ``dates``, ``observation_date`` is a date, NULL where the text names
    no real day.  By default it stays text, as ``plans.log.ingest_frame``
    expects, which keeps the text of malformed dates.
    """
    log = spark.read.schema(LOG_SCHEMA).options(mode="PERMISSIVE", multiLine=multi_line, **_READ).csv(path)
    return log.withColumn("observation_date", parse_report_date("observation_date")) if dates else log


def export_csv(df: DataFrame, path: str, *, mode: str = "errorifexists", header: bool = True,
               partition_by: list[str] | None = None, escape: str = "\\") -> None:
    """Write a CSV folder with an explicit save mode, keeping text exactly.

    The default refuses to touch an existing folder; reports pass
    ``overwrite`` only for folders they have claimed (``session.claim_output``).
    ``escape`` precedes a quote inside a quoted field; the readers above expect ``"``.
    """
    w = df.write.mode(mode).options(header=str(header).lower(), escape=escape, **_TEXT_EXACT)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.csv(path)
