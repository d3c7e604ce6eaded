"""Operators over the observation log (one line per place report).

A report is identified by (country_region, province_state, observation
date), NULL equal to NULL.  Later lines may revise a report; the current
version is the one with the latest readable ``last_update`` (unreadable or
NULL ranks below every time), ties going to the larger ``sno``.  Picking it
is a ``max_by`` over one number per line, which Spark aggregates by hash and
partially on the map side, so a report or country holding a large share of
the lines never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.functions.dates import parse_report_date, parse_update_time

LOG_COLUMNS = [
    "sno", "observation_date", "province_state", "country_region",
    "last_update", "confirmed", "deaths", "recovered",
]
REPORT_KEY = ["country_region", "province_state", "obs_date"]
PLACE = ["country_region", "province_state"]


def version_rank(update_time: Column, sno: Column) -> Column:
    """A number that orders versions: by time, then by sno; lines without a time come first.

    The time counts in seconds, as finely as the log states it.
    """
    day = F.unix_date(update_time.cast("date")).cast("bigint")
    seconds = day * 86400 + F.hour(update_time) * 3600 + F.minute(update_time) * 60 + F.second(update_time)
    before_all_times = F.lit(-(10**12))
    return F.coalesce(seconds, before_all_times).cast("decimal(13,0)") * F.lit("20000000000000000000").cast("decimal(20,0)") + F.coalesce(sno, F.lit(0))


def report_lines(log: DataFrame) -> DataFrame:
    """Valid lines keyed by report, with ``last_update`` read as a time."""
    d = parse_report_date(F.col("observation_date"))
    return log.where(d.isNotNull()).select(
        "country_region", "province_state", d.alias("obs_date"),
        parse_update_time(F.col("last_update")).alias("last_update"),
        "sno", "confirmed", "deaths", "recovered",
    )


def latest_versions(reports: DataFrame) -> DataFrame:
    """One row per report: its current version.

    Input and output columns: country_region, province_state, obs_date,
    last_update (time), sno, confirmed, deaths, recovered.  Applying it to
    its own output, or to any union of inputs, gives the same result, so it
    doubles as the merge rule of the current-report table.
    """
    rank = version_rank(F.col("last_update"), F.col("sno"))
    values = "last_update", "sno", "confirmed", "deaths", "recovered"
    return reports.groupBy(*REPORT_KEY).agg(*[F.max_by(v, rank).alias(v) for v in values])
