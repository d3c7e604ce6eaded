"""Reports over the two US county panels (confirmed and deaths by county).

County rows carry a unique ``uid``.  Per-county series are computed across
the columns of each wide row (no shuffle); state reports aggregate both
panels in a single ``groupBy`` on the state name.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit import presets
from panelkit.functions.dates import date_columns
from panelkit.functions.measures import rate_decimal, row_mean, safe_ratio
from panelkit.operators.isotonic import nondecreasing_fit
from panelkit.operators.reshape import cells_array, dates_array, q, shifted_array, stack_columns, tag_panels
from panelkit.operators.rollup import daily_totals, grouped_sums, present_in, total_col, wide_totals
from panelkit.operators.selection import exclude, top_k, top_k_per_group
from panelkit.operators.series import increment_exprs
from panelkit.plans.common import STATE, us_panels
from panelkit.session import claim_output, default_output
from panelkit.sources.tables import read_table

MEASURES = ("confirmed", "deaths")


def _months(months):
    return sorted(months) if months else presets.month_ends()


# ------------------------------------------------------------ death rates

def death_ratios(panels: dict[str, DataFrame], key: str,
                 months: Sequence[dt.date]) -> tuple[DataFrame, list[dt.date]]:
    """Wide (key, r_yyyymmdd...) of monthly new deaths / new confirmed.

    ``panels`` holds a confirmed and a deaths panel; keys must be present in
    both.  A ratio is NULL when either increment is NULL or new confirmed
    is 0.
    """
    wide, dates = wide_totals(panels, [key], months)
    c_inc = increment_exprs([total_col("confirmed", d) for d in dates])
    d_inc = increment_exprs([total_col("deaths", d) for d in dates])
    ratios = [f"try_divide(CAST({di} AS DOUBLE), CAST({ci} AS DOUBLE)) AS r_{d:%Y%m%d}"
              for d, ci, di in zip(dates, c_inc, d_inc)]
    return wide.where(present_in(MEASURES)).selectExpr(q(key), *ratios), dates


def ranked_rates(ratios: DataFrame, key: str, label: str, shown: Sequence[dt.date],
                 averaged: Sequence[dt.date]) -> DataFrame:
    """Rates of ``shown`` months rounded to decimal(4,3) with their mean, ranked by the mean."""
    r = {d: F.col(f"r_{d:%Y%m%d}") for d in set(shown) | set(averaged)}
    avg = rate_decimal(row_mean([r[d] for d in averaged])).alias("AVG")
    cols = [rate_decimal(r[d]).alias(d.strftime("%b%y").upper()) for d in shown]
    return (
        ratios.select(F.col(key).alias(label), avg, *cols)
        .orderBy(F.desc_nulls_last("AVG"), F.asc(label))
    )


def monthly_death_ratios(spark: SparkSession, tables_dir: str,
                         months: Sequence[dt.date] | None = None,
                         excluded: Sequence[str] = ()) -> tuple[DataFrame, list[dt.date]]:
    """Wide (province_state, r_yyyymmdd...) of new deaths / new confirmed per month and state."""
    panels = us_panels(spark, tables_dir)
    if excluded:
        panels = {m: exclude(p, STATE, excluded) for m, p in panels.items()}
    return death_ratios(panels, STATE, _months(months))


def state_death_rates(spark: SparkSession, tables_dir: str,
                      shown: Sequence[dt.date] = presets.RATE_SHOWN_MONTHS,
                      averaged: Sequence[dt.date] = presets.RATE_MEAN_MONTHS,
                      excluded: Sequence[str] = presets.EXCLUDED_STATES) -> DataFrame:
    """Monthly state death rate (new deaths / new confirmed), ranked by its mean.

    Increments start in January 2020 so that the first shown month has its
    previous total.  Shown rates and the mean are rounded half away from
    zero to three places (NULL beyond +-9.999); the mean is taken over the
    unrounded rates of ``averaged`` and is 0 when none is known.
    """
    months = presets.month_ends(presets.FIRST_MONTH, max(shown))
    ratios, _ = monthly_death_ratios(spark, tables_dir, months, excluded)
    return ranked_rates(ratios, STATE, "STATE", shown, averaged)


def state_monthly_death_ratio(spark: SparkSession, tables_dir: str,
                              months: Sequence[dt.date] | None = None) -> DataFrame:
    """Unrounded monthly death ratio per state (no state excluded), long form."""
    ratios, dates = monthly_death_ratios(spark, tables_dir, months)
    return stack_columns(ratios, [STATE], [(d, f"r_{d:%Y%m%d}") for d in dates],
                         ("ratio",), "month_end", value_type="double")


# --------------------------------------------------------- state roll-ups

def state_month_end_totals(spark: SparkSession, tables_dir: str,
                           months: Sequence[dt.date] | None = None) -> DataFrame:
    """Total of each US panel per state at each month end."""
    tagged, cols = tag_panels(us_panels(spark, tables_dir), [STATE], _months(months))
    wide = grouped_sums(tagged, ["measure", STATE], [c for _, c in cols])
    return stack_columns(wide, ["measure", STATE], cols, ("total",), "month_end")


def _state_increments_wide(spark, tables_dir, measures, months):
    panels = us_panels(spark, tables_dir, measures)
    tagged, cols = tag_panels(panels, [STATE], _months(months))
    wide = grouped_sums(tagged, ["measure", STATE], [c for _, c in cols])
    incs = increment_exprs([c for _, c in cols])
    return wide.selectExpr("measure", q(STATE), *[f"{i} AS {c}" for i, (_, c) in zip(incs, cols)]), cols


def state_monthly_increments(spark: SparkSession, tables_dir: str,
                             months: Sequence[dt.date] | None = None) -> DataFrame:
    """Monthly new confirmed cases and deaths per state."""
    wide, cols = _state_increments_wide(spark, tables_dir, MEASURES, months)
    return stack_columns(wide, ["measure", STATE], cols, ("increment",), "month_end")


def state_rank_by_month(spark: SparkSession, tables_dir: str,
                        months: Sequence[dt.date] | None = None) -> DataFrame:
    """Rank of every state by monthly new deaths; ties share a rank."""
    wide, cols = _state_increments_wide(spark, tables_dir, ("deaths",), months)
    long = stack_columns(wide, [STATE], cols, ("new_deaths",), "month_end")
    long = long.where(F.col("new_deaths").isNotNull())
    w = Window.partitionBy("month_end").orderBy(F.desc("new_deaths"))
    return long.select("month_end", STATE, "new_deaths", F.rank().over(w).cast("int").alias("rank"))


def state_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confirmed and deaths per state for every day; NULL for a panel without the state."""
    return daily_totals(us_panels(spark, tables_dir), [STATE]).select(
        STATE, "obs_date", "confirmed", "deaths"
    )


def state_case_fatality(spark: SparkSession, tables_dir: str, as_of: dt.date = presets.AS_OF) -> DataFrame:
    """Cumulative deaths / confirmed per state on ``as_of``."""
    wide, _ = wide_totals(us_panels(spark, tables_dir), [STATE], [as_of])
    c, d = (F.col(total_col(m, as_of)) for m in MEASURES)
    return wide.where(present_in(MEASURES)).select(
        STATE, c.alias("confirmed"), d.alias("deaths"),
        F.when(c != 0, safe_ratio(d, c)).alias("fatality"),
    )


def state_deaths_per_100k(spark: SparkSession, tables_dir: str, as_of: dt.date = presets.AS_OF) -> DataFrame:
    """Deaths per 100,000 residents per state on ``as_of``.

    Only counties whose as-of cell and population are both known count.
    """
    deaths = read_table(spark, tables_dir, presets.US_PANELS["deaths"])
    cell = F.col(date_columns(deaths, [as_of])[0][1]).cast("bigint")
    pop = F.col("population")
    ok = cell.isNotNull() & pop.isNotNull()
    agg = deaths.groupBy(STATE).agg(
        F.sum(F.when(ok, cell)).alias("deaths"), F.sum(F.when(ok, pop)).alias("population")
    )
    return agg.select(
        STATE, "deaths", "population",
        F.when(F.col("population") != 0, safe_ratio(F.col("deaths") * 100000, F.col("population"))).alias("rate"),
    )


# ---------------------------------------------------------------- counties

def county_deaths_per_100k(spark: SparkSession, tables_dir: str, as_of: dt.date = presets.AS_OF) -> DataFrame:
    """Deaths per 100,000 residents per county on ``as_of`` (known population above 0)."""
    deaths = read_table(spark, tables_dir, presets.US_PANELS["deaths"])
    cell = F.col(date_columns(deaths, [as_of])[0][1]).cast("bigint")
    return (
        deaths.where((F.col("population") > 0) & cell.isNotNull())
        .select("uid", STATE, "admin2", cell.alias("deaths"), "population")
        .withColumn("rate", safe_ratio(F.col("deaths") * 100000, F.col("population")))
    )


def hotspot_counties(spark: SparkSession, tables_dir: str, as_of: dt.date = presets.AS_OF,
                     days: int = 14, k: int = 20) -> DataFrame:
    """The ``k`` counties with the most new cases per 100,000 residents over ``days`` days."""
    start = as_of - dt.timedelta(days=days)
    conf = read_table(spark, tables_dir, presets.US_PANELS["confirmed"])
    deaths = read_table(spark, tables_dir, presets.US_PANELS["deaths"])
    (_, c0), (_, c1) = date_columns(conf, [start, as_of])
    cases = conf.where(F.col(c0).isNotNull() & F.col(c1).isNotNull()).select(
        "uid", STATE, "admin2", (F.col(c1).cast("bigint") - F.col(c0)).alias("new14")
    )
    pop = deaths.where(F.col("population") > 0).select("uid", "population")
    scored = cases.join(pop, "uid").withColumn(
        "per100k", safe_ratio(F.col("new14") * 100000, F.col("population"))
    )
    order = [F.desc("per100k"), F.asc("uid")]
    best = top_k(scored, order, k)
    # The window sees only the k rows kept above.
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "uid", STATE, "admin2", "new14", "per100k",
    )


def county_top_k_per_state(spark: SparkSession, tables_dir: str, as_of: dt.date = presets.AS_OF,
                           k: int = 5) -> DataFrame:
    """The ``k`` counties with the highest cumulative confirmed count in each state."""
    conf = read_table(spark, tables_dir, presets.US_PANELS["confirmed"])
    cell = F.col(date_columns(conf, [as_of])[0][1]).cast("bigint")
    counties = conf.where(cell.isNotNull()).select(STATE, "uid", "admin2", cell.alias("confirmed"))
    ranked = top_k_per_group(counties, [STATE], [F.desc("confirmed"), F.asc("uid")], k)
    return ranked.select(STATE, F.col("rank").cast("int"), "uid", "admin2", "confirmed")


def _county_arrays(spark, tables_dir, extra_confirmed=(), extra_deaths=(), increments=False):
    """confirmed_us joined to deaths_us by uid, each panel's days as one array column.

    Returns the joined rows (uid, extra columns, ``c`` and ``x`` arrays in day
    order) and the days present in both panels.  Carrying two arrays instead
    of hundreds of columns keeps the plan small; with ``increments`` the
    arrays hold day-to-day differences (the first day keeps its cell).
    """
    conf = read_table(spark, tables_dir, presets.US_PANELS["confirmed"])
    deaths = read_table(spark, tables_dir, presets.US_PANELS["deaths"])
    dc = dict(date_columns(conf))
    dd = dict(date_columns(deaths))
    days = sorted(set(dc) & set(dd))

    def side(df, cols, extra, name):
        arr = df.selectExpr("uid", *map(q, extra), f"{cells_array(cols)} AS {name}")
        if increments:
            zero = "CAST(0 AS BIGINT)"
            diff = f"zip_with({name}, {shifted_array(name, len(cols), zero)}, (v, p) -> v - p)"
            arr = arr.selectExpr("uid", *map(q, extra), f"{diff} AS {name}")
        return arr

    left = side(conf, [dc[d] for d in days], extra_confirmed, "c")
    right = side(deaths, [dd[d] for d in days], extra_deaths, "x")
    # Spark counts an array as one value, so its size estimate must not decide on a broadcast.
    return left.join(right.hint("merge"), "uid"), days


def county_daily_new_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily new confirmed cases and deaths for every county and day (first day keeps its cell)."""
    joined, days = _county_arrays(spark, tables_dir, increments=True)
    return joined.selectExpr("uid", f"inline(arrays_zip({dates_array(days)}, c, x))").toDF(
        "uid", "obs_date", "new_confirmed", "new_deaths"
    )


def us_panel_unpivot(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Both US panels as one long table (uid, day, confirmed, deaths), written by month.

    The Parquet folder is partitioned by ``month`` (yyyy-MM) and replaced on
    every run.  Returns the written rows read back.
    """
    path = output_dir or default_output(spark, "us_panel_unpivot", tables_dir)
    joined, days = _county_arrays(spark, tables_dir, (STATE, "admin2"), ("population",))
    long = joined.selectExpr(
        "uid", q(STATE), "admin2", "population", f"inline(arrays_zip({dates_array(days)}, c, x))"
    ).toDF("uid", STATE, "admin2", "population", "obs_date", "confirmed", "deaths")
    cols = ["uid", STATE, "admin2", "obs_date", "confirmed", "deaths", "population"]
    long = long.select(*cols, F.date_format("obs_date", "yyyy-MM").alias("month"))
    claim_output(spark, path)
    long.write.mode("overwrite").partitionBy("month").parquet(path)
    return spark.read.parquet(path).select(*cols)


def stale_counties(spark: SparkSession, tables_dir: str, days: int = 14) -> DataFrame:
    """Counties whose cumulative confirmed count did not change over the panel's last ``days`` days."""
    conf = read_table(spark, tables_dir, presets.US_PANELS["confirmed"])
    window = [F.col(c) for _, c in date_columns(conf)[-(days + 1):]]
    known = F.size(F.array_compact(F.array(*window))) == len(window)
    return conf.where(known & (F.least(*window) == F.greatest(*window))).select(
        "uid", STATE, "admin2", window[-1].cast("bigint").alias("confirmed")
    )


# ------------------------------------------------------------ series repair

FIT_SCHEMA = T.StructType([
    T.StructField("uid", T.LongType()),
    T.StructField("obs_date", T.DateType()),
    T.StructField("value", T.LongType()),
    T.StructField("fitted", T.DoubleType()),
])


def _repair_batches(days: list[dt.date], counties: int = 100):
    """Fits for Arrow batches of wide rows; ``counties`` of them at a time become long rows, which take far more memory."""
    day_index = pd.Index(days)

    def run(batches):
        for pdf in (batch[at : at + counties] for batch in batches for at in range(0, len(batch), counties)):
            uids = pdf["uid"].to_numpy()
            values = pdf["cells"]
            out_uid, out_day, out_val, out_fit = [], [], [], []
            for uid, row in zip(uids, values):
                y = np.asarray(row, dtype=float)
                mask = ~np.isnan(y)
                if not mask.any():
                    continue
                fit = nondecreasing_fit(y[mask])
                n = int(mask.sum())
                out_uid.append(np.full(n, uid, dtype=np.int64))
                out_day.append(day_index[mask])
                out_val.append(y[mask].astype(np.int64))
                out_fit.append(fit)
            if out_uid:
                yield pd.DataFrame({
                    "uid": np.concatenate(out_uid),
                    "obs_date": np.concatenate([np.asarray(d) for d in out_day]),
                    "value": np.concatenate(out_val),
                    "fitted": np.concatenate(out_fit),
                })
    return run


def monotone_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closest nondecreasing version of each county's cumulative confirmed series.

    One output row per county and day with a known cell.  The fit runs per
    wide row inside Arrow batches, so counties are never shuffled.
    """
    conf = read_table(spark, tables_dir, presets.US_PANELS["confirmed"])
    cols = date_columns(conf)
    cells = ", ".join(f"CAST({q(c)} AS BIGINT)" for _, c in cols)
    series = conf.selectExpr("uid", f"array({cells}) AS cells")
    return series.mapInPandas(_repair_batches([d for d, _ in cols]), FIT_SCHEMA)


def state_reopening_comparison(spark: SparkSession, tables_dir: str, days: int = 14) -> DataFrame:
    """New cases of each state in the ``days`` days before and from every date on which it reopened something.

    A figure is NULL where the panel lacks one of its two totals.
    """
    orders = read_table(spark, tables_dir, "state_policies").where("action = 'reopen' AND province_state IS NOT NULL AND start_date IS NOT NULL")
    orders = orders.groupBy(STATE, "start_date").agg(F.count(F.lit(1)).alias("orders"))
    eve = F.date_sub("start_date", 1)
    looked_up = {"early": F.date_sub(eve, days), "eve": eve, "late": F.date_add(eve, days)}
    points = F.inline(F.array(*[F.struct(F.lit(name).alias("point"), day.alias("obs_date")) for name, day in looked_up.items()]))
    totals = daily_totals(us_panels(spark, tables_dir, ("confirmed",)), [STATE]).select(STATE, "obs_date", "confirmed")
    found = orders.select("*", points).join(totals, [STATE, "obs_date"], "left").groupBy(STATE, "start_date", "orders").agg(
        *[F.max(F.when(F.col("point") == name, F.col("confirmed"))).alias(name) for name in looked_up])
    found = found.select(STATE, "start_date", "orders", (F.col("eve") - F.col("early")).alias("new_before"), (F.col("late") - F.col("eve")).alias("new_after"))
    return found.withColumn("change", F.when(F.col("new_before") > 0, F.col("new_after") / F.col("new_before") - 1))


def state_closure_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each state kept a sector closed, and its new confirmed cases meanwhile.

    On one day reopenings apply before closures.  A closure belongs to the period that ends with the next
    reopening; a period without one stays open, and its length and cases are NULL.
    """
    orders = read_table(spark, tables_dir, "state_policies").where(
        "action IN ('close', 'reopen') AND province_state IS NOT NULL AND sector IS NOT NULL AND start_date IS NOT NULL")
    # At most one row per day, so that a window holds no more than a calendar.
    days = orders.groupBy(STATE, "sector", "start_date").agg(F.bool_or(F.col("action") == "close").alias("closes"), F.bool_or(F.col("action") == "reopen").alias("reopens"))
    later = Window.partitionBy(STATE, "sector").orderBy("start_date").rowsBetween(1, Window.unboundedFollowing)
    reopened = F.min(F.when(F.col("reopens"), F.col("start_date"))).over(later)
    periods = days.withColumn("reopened_on", reopened).where("closes").groupBy(STATE, "sector", "reopened_on").agg(
        F.min("start_date").alias("closed_on"), F.max("start_date").alias("last_closure"))

    totals = daily_totals(us_panels(spark, tables_dir, ("confirmed",)), [STATE]).select(STATE, F.date_add("obs_date", 1).alias("day"), "confirmed")
    on = lambda column, name: totals.select(STATE, F.col("day").alias(column), F.col("confirmed").alias(name))
    found = periods.join(on("closed_on", "before"), [STATE, "closed_on"], "left").join(on("reopened_on", "after"), [STATE, "reopened_on"], "left")
    return found.select(
        STATE, "sector", "closed_on", "last_closure", "reopened_on",
        F.datediff("reopened_on", "closed_on").alias("days"), (F.col("after") - F.col("before")).alias("new_confirmed"))
