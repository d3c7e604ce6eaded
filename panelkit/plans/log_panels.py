"""Wide world panels built from the observation log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.functions.dates import date_column
from panelkit.operators.log import PLACE, latest_versions, report_lines
from panelkit.plans.common import COUNTRY, STATE
from panelkit.session import stored

MEASURES = ["confirmed", "deaths", "recovered"]
FIRST_DAY, LAST_DAY = dt.date(2020, 1, 22), dt.date(2021, 5, 29)
LINES_A_TASK = 200_000


def usual_country(name: str = COUNTRY) -> Column:
    """The country as later lines of the log call it: without outer white space, and China under one name."""
    bare = F.regexp_replace(name, r"^\s+|\s+$", "")
    return F.when(bare == "Mainland China", "China").otherwise(bare)


def filled_days(known: str, first: dt.date, last: dt.date) -> Column:
    """A place's count on each day, from its known counts (``obs_date``, ``value``) in order of their days.

    A count holds until the next one; without a place name it holds for its own day only.
    """
    zeros = lambda days: F.array_repeat(F.lit(0.0), days.cast("int"))
    start = lambda day: F.greatest(F.coalesce(day, F.date_add(F.lit(last), 1)), F.lit(first))

    def held(report: Column, i: Column) -> Column:
        days = F.datediff(start(F.get(known, i + 1)["obs_date"]), start(report["obs_date"]))
        own = F.when(F.col(STATE).isNotNull(), days).otherwise(F.least(days, (report["obs_date"] >= F.lit(first)).cast("int")))
        return F.concat(F.array_repeat(report["value"], own), zeros(days - own))

    return F.concat(zeros(F.datediff(start(F.get(known, F.lit(0))["obs_date"]), F.lit(first))), F.flatten(F.transform(known, held)))


def panels_from_log(log: DataFrame, first: dt.date = FIRST_DAY, last: dt.date = LAST_DAY) -> dict[str, DataFrame]:
    """The confirmed, deaths and recovered panels: a row per place and a column per day.

    A missing count is the place's latest earlier one, or 0; lines without a place name within
    the country are not carried on, as later lines may split them up.

    Days are filled within each place's row, so no rows are made for days without a report.
    """
    # Files may pack very many lines into one task; dealt out, each task picks versions among a bounded number.
    lines = log.repartition(log.count() // LINES_A_TASK + 1, "sno").withColumn(COUNTRY, usual_country())
    reports = latest_versions(report_lines(lines)).select(*PLACE, "obs_date", *MEASURES)
    places = stored(reports.groupBy(*PLACE).agg(F.sort_array(F.collect_list(F.struct("obs_date", *MEASURES))).alias("reports")))
    names = [date_column(first + dt.timedelta(n)) for n in range((last - first).days + 1)]

    def panel(measure: str) -> DataFrame:
        counted = F.filter("reports", lambda r: r[measure].isNotNull() & (r["obs_date"] <= F.lit(last)))
        known = F.transform(counted, lambda r: F.struct(r["obs_date"].alias("obs_date"), r[measure].alias("value")))
        cells = places.select(*PLACE, known.alias("known")).select(*PLACE, filled_days("known", first, last).alias("cells"))
        return cells.selectExpr(STATE, COUNTRY, *(f"CAST(cells[{i}] AS BIGINT) AS {name}" for i, name in enumerate(names)))

    return {m: panel(m) for m in MEASURES}
