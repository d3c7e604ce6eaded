"""Day-by-day reports over the world panels.

Country totals for every day come from one ``stack`` + ``groupBy`` over
the panels; everything after that works on at most one row per country and
day, so windows partitioned by country are bounded by the calendar.
Windows that look back a number of days use a range frame on the day
number, so they follow the calendar rather than row order.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit import presets
from panelkit.functions.dates import date_columns
from panelkit.operators.reshape import q, stack_columns, stack_panels, tag_panels
from panelkit.operators.rollup import daily_totals, grouped_sums, present_in, rows_col
from panelkit.operators.selection import in_any_region, tag_regions
from panelkit.operators.series import increment_exprs, increments
from panelkit.plans.common import COUNTRY, calendar_grid, world_panels
from panelkit.sources.tables import read_table

MEASURES = ("confirmed", "deaths", "recovered")


def day_number(c: Column | str = "obs_date") -> Column:
    """Days since 1970-01-01, the ordering of calendar range frames."""
    return F.unix_date(F.col(c) if isinstance(c, str) else c)


def _first_day(panels) -> dt.date:
    return min(date_columns(p)[0][0] for p in panels.values())


def country_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confirmed, deaths and recovered per country and day.

    Countries are the non-NULL names of the confirmed panel; deaths or
    recovered is NULL where the country has no row in that panel.
    """
    totals = daily_totals(world_panels(spark, tables_dir), [COUNTRY])
    return totals.where(F.col(rows_col("confirmed")) > 0).select(COUNTRY, "obs_date", *MEASURES)


def global_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """World totals per day over every row of each panel, NULL names included."""
    long = stack_panels(world_panels(spark, tables_dir), [])
    m = F.col("measure")
    return long.groupBy("obs_date").agg(
        *[F.sum(F.when(m == name, F.col("value"))).alias(name) for name in MEASURES]
    )


def daily_new(spark: SparkSession, tables_dir: str,
              measures: Sequence[str] = ("confirmed",), dates: Sequence[dt.date] | None = None) -> DataFrame:
    """Per country and day: totals and new values ``new_<measure>``.

    Countries are the non-NULL names of the first measure's panel.  The
    panel's first day keeps its total; a NULL total voids its day and the next.
    With ``dates`` only those days are read, as far as the panels have them; a new value needs
    the day before it too.
    """
    panels = world_panels(spark, tables_dir, measures)
    first = _first_day(panels)
    if dates is not None:
        dates = sorted(set(dates).intersection(*[{d for d, _ in date_columns(p)} for p in panels.values()])) or [first]
    df = daily_totals(panels, [COUNTRY], dates).where(F.col(rows_col(measures[0])) > 0)
    for m in measures:
        df = increments(df, [COUNTRY], "obs_date", m, "day", first, f"new_{m}")
    return df


def country_daily_new_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily new confirmed cases and deaths per country."""
    return daily_new(spark, tables_dir, ("confirmed", "deaths")).select(
        COUNTRY, "obs_date", "new_confirmed", "new_deaths"
    )


def rolling_new_cases(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """Trailing ``days``-day mean of daily new confirmed cases per country.

    NULL unless all ``days`` calendar days are known; rows start on the
    panel's ``days``-th day.
    """
    df = daily_new(spark, tables_dir)
    w = Window.partitionBy(COUNTRY).orderBy(day_number()).rangeBetween(-(days - 1), 0)
    known = F.count("new_confirmed").over(w)
    avg = F.when(known == days, F.avg("new_confirmed").over(w))
    panel = read_table(spark, tables_dir, presets.WORLD_PANELS["confirmed"])
    start = date_columns(panel)[0][0] + dt.timedelta(days=days - 1)
    return df.select(COUNTRY, "obs_date", avg.alias("avg_new_confirmed")).where(
        F.col("obs_date") >= F.lit(start)
    )


def country_new_cases_per_capita(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily new confirmed cases per 100,000 residents of each country."""
    residents = read_table(spark, tables_dir, "place_populations").groupBy(COUNTRY).agg(F.sum("population").alias("population"))
    new = daily_new(spark, tables_dir).select(COUNTRY, "obs_date", "new_confirmed")
    rate = F.try_divide(F.col("new_confirmed") * F.lit(100000.0), F.col("population"))
    return new.join(residents, COUNTRY, "left").select(COUNTRY, "obs_date", "new_confirmed", "population", rate.alias("per100k"))


def rolling_7day_new_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-day trailing mean of daily new confirmed cases per country."""
    return rolling_new_cases(spark, tables_dir, 7)


def weekly_new_cases(spark: SparkSession, tables_dir: str, week_end_day: int = 6) -> DataFrame:
    """New confirmed cases per country per week ending on ``week_end_day`` (Monday=0, Sunday=6).

    Only the week-end columns are read; the first week keeps its total.
    """
    panels = world_panels(spark, tables_dir, ("confirmed",))
    ends = [d for d, _ in date_columns(panels["confirmed"]) if d.weekday() == week_end_day]
    tagged, cols = tag_panels(panels, [COUNTRY], ends)
    wide = grouped_sums(tagged.where(F.col(COUNTRY).isNotNull()), [COUNTRY], [c for _, c in cols])
    incs = increment_exprs([c for _, c in cols])
    wide = wide.selectExpr(q(COUNTRY), *[f"{i} AS {c}" for i, (_, c) in zip(incs, cols)])
    return stack_columns(wide, [COUNTRY], cols, ("new_confirmed",), "week_end")


def first_case_date_by_country(spark: SparkSession, tables_dir: str,
                               as_of: dt.date = presets.AS_OF) -> DataFrame:
    """First day each country's confirmed total is above 0, and the days from it to ``as_of``."""
    totals = daily_totals(world_panels(spark, tables_dir, ("confirmed",)), [COUNTRY])
    first = totals.groupBy(COUNTRY).agg(
        F.min(F.when(F.col("confirmed") > 0, F.col("obs_date"))).alias("first_case_date")
    )
    return first.withColumn("days_to_asof", F.datediff(F.lit(as_of), "first_case_date"))


def days_to_double(spark: SparkSession, tables_dir: str, as_of: dt.date = presets.AS_OF) -> DataFrame:
    """Latest day on or before ``as_of`` whose total was at most half the ``as_of`` total."""
    totals = daily_totals(world_panels(spark, tables_dir, ("confirmed",)), [COUNTRY])
    w = Window.partitionBy(COUNTRY)
    latest = F.max(F.when(F.col("obs_date") == F.lit(as_of), F.col("confirmed"))).over(w)
    t = totals.withColumn("latest", latest)
    half = F.when(
        (F.col("latest") > 0) & (F.col("obs_date") <= F.lit(as_of))
        & (2 * F.col("confirmed") <= F.col("latest")),
        F.col("obs_date"),
    )
    out = t.groupBy(COUNTRY).agg(F.max(half).alias("half_date"))
    return out.withColumn("days", F.datediff(F.lit(as_of), "half_date"))


def active_cases_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """confirmed - deaths - recovered per country (present in all three panels) and day."""
    totals = daily_totals(world_panels(spark, tables_dir), [COUNTRY])
    return totals.where(present_in(MEASURES)).select(
        COUNTRY, "obs_date", (F.col("confirmed") - F.col("deaths") - F.col("recovered")).alias("active")
    )


def region_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative confirmed per region and day, summed over member countries.

    Every region has a row for every day; ``countries`` counts the member
    names present in the panel.
    """
    panel = read_table(spark, tables_dir, presets.WORLD_PANELS["confirmed"])
    members = panel.where(in_any_region(F.col(COUNTRY)))
    totals = daily_totals({"confirmed": members}, [COUNTRY])
    tagged = tag_regions(totals, COUNTRY)
    agg = tagged.groupBy("region", "obs_date").agg(
        F.sum("confirmed").alias("confirmed"), F.count(F.lit(1)).alias("countries")
    )
    grid = calendar_grid(spark, "region", list(presets.REGIONS),
                         [d for d, _ in date_columns(panel)], "obs_date")
    return grid.join(agg, ["region", "obs_date"], "left").select(
        "region", "obs_date", "confirmed",
        F.coalesce("countries", F.lit(0)).cast("bigint").alias("countries"),
    )


# ------------------------------------------------------------- modelling

def growth_rate_fit(spark: SparkSession, tables_dir: str, as_of: dt.date = presets.AS_OF,
                    days: int = 28) -> DataFrame:
    """Exponential growth rate of daily new cases over the ``days`` days to ``as_of``.

    Least-squares slope of ln(1 + new) on the day index over days with a
    known, non-negative new value; doubling time is ln 2 / slope when the
    slope is positive.
    """
    start = as_of - dt.timedelta(days=days - 1)
    read = [start + dt.timedelta(days=i) for i in range(-1, days)]
    df = daily_new(spark, tables_dir, dates=read).where(F.col("obs_date").between(F.lit(start), F.lit(as_of)))
    new = F.col("new_confirmed")
    usable = new.isNotNull() & (new >= 0)
    x = F.when(usable, F.datediff("obs_date", F.lit(start)).cast("double"))
    y = F.when(usable, F.log1p(new.cast("double")))
    fit = df.groupBy(COUNTRY).agg(
        F.count(x).cast("int").alias("n"),
        (F.covar_pop(x, y) / F.var_pop(x)).alias("slope_raw"),
    )
    out = fit.select(COUNTRY, "n", F.when(F.col("n") >= 2, F.col("slope_raw")).alias("slope"))
    return out.withColumn(
        "doubling_days", F.when(F.col("slope") > 0, F.lit(math.log(2)) / F.col("slope"))
    )


def anomaly_days(spark: SparkSession, tables_dir: str, baseline_days: int = 28,
                 threshold_sd: float = 3.0) -> DataFrame:
    """Days whose new cases exceed the mean of the previous ``baseline_days`` days by ``threshold_sd`` SDs.

    The baseline must have a known new value on every one of its days.
    """
    df = daily_new(spark, tables_dir)
    w = Window.partitionBy(COUNTRY).orderBy(day_number()).rangeBetween(-baseline_days, -1)
    new = F.col("new_confirmed")
    exact = new.cast("decimal(38,0)")
    stats = df.select(
        COUNTRY, "obs_date", "new_confirmed",
        F.count(new).over(w).alias("known"),
        F.sum(exact).over(w).alias("s1"),
        F.sum(exact * exact).over(w).alias("s2"),
        F.avg(new.cast("double")).over(w).alias("baseline_mean"),
        F.stddev_pop(new.cast("double")).over(w).alias("baseline_sd"),
    )
    # new > mean + k * sd, decided exactly on integer sums:
    # n*new - S > 0 and (n*new - S)^2 > k^2 * (n*Q - S^2).
    n = F.lit(baseline_days).cast("decimal(38,0)")
    gap = n * exact - F.col("s1")
    spread = n * F.col("s2") - F.col("s1") * F.col("s1")
    k2 = F.lit(str(threshold_sd * threshold_sd)).cast("decimal(20,6)")
    above = (gap > 0) & (gap * gap > k2 * spread)
    return stats.where(
        new.isNotNull() & (F.col("known") == baseline_days) & above
    ).select(COUNTRY, "obs_date", "new_confirmed", "baseline_mean", "baseline_sd")


def wave_peaks(spark: SparkSession, tables_dir: str, radius_days: int = 30) -> DataFrame:
    """Days whose 7-day mean is above 0 and strictly above every other mean within ``radius_days``."""
    df = rolling_7day_new_cases(spark, tables_dir)
    order = Window.partitionBy(COUNTRY).orderBy(day_number())
    a = F.col("avg_new_confirmed")
    before = F.max(a).over(order.rangeBetween(-radius_days, -1))
    after = F.max(a).over(order.rangeBetween(1, radius_days))
    marked = df.select(COUNTRY, "obs_date", "avg_new_confirmed",
                       before.alias("before"), after.alias("after"))
    return marked.where(
        a.isNotNull() & (a > 0)
        & (F.col("before").isNull() | (a > F.col("before")))
        & (F.col("after").isNull() | (a > F.col("after")))
    ).select(COUNTRY, "obs_date", "avg_new_confirmed")


def deaths_from_lagged_cases(spark: SparkSession, tables_dir: str, lag_days: int = 14) -> DataFrame:
    """Per-country least-squares line of new deaths on new cases ``lag_days`` days earlier."""
    df = daily_new(spark, tables_dir, ("confirmed", "deaths")).where(F.col(rows_col("deaths")) > 0)
    w = Window.partitionBy(COUNTRY).orderBy("obs_date")
    earlier = F.lag("obs_date", lag_days).over(w)
    x_raw = F.when(earlier == F.date_sub("obs_date", lag_days), F.lag("new_confirmed", lag_days).over(w))
    pairs = df.select(COUNTRY, x_raw.cast("double").alias("x"), F.col("new_deaths").cast("double").alias("y"))
    pair = F.col("x").isNotNull() & F.col("y").isNotNull()
    x, y = F.when(pair, F.col("x")), F.when(pair, F.col("y"))
    fit = pairs.groupBy(COUNTRY).agg(
        F.count(x).alias("n"), F.var_pop(x).alias("vx"), F.var_pop(y).alias("vy"),
        F.covar_pop(x, y).alias("cxy"), F.avg(x).alias("mx"), F.avg(y).alias("my"),
    )
    ok = (F.col("n") >= 2) & (F.col("vx") > 0)
    slope = F.when(ok, F.col("cxy") / F.col("vx"))
    return fit.select(
        COUNTRY, "n", slope.alias("slope"),
        F.when(ok, F.col("my") - slope * F.col("mx")).alias("intercept"),
        F.when(ok & (F.col("vy") > 0), F.col("cxy") * F.col("cxy") / (F.col("vx") * F.col("vy"))).alias("r2"),
    )


def approx_new_case_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of daily new cases per country.

    ``percentile_approx`` keeps a bounded sketch per country (rank error
    about 1 / ``accuracy``), merged across partitions.
    """
    df = daily_new(spark, tables_dir)
    q = F.percentile_approx("new_confirmed", [0.5, 0.9], accuracy)
    return (
        df.groupBy(COUNTRY).agg(F.count("new_confirmed").alias("n"), q.alias("q"))
        .where(F.col("n") > 0)
        .select(COUNTRY, "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def us_world_reconciliation(spark: SparkSession, tables_dir: str, country: str = "US") -> DataFrame:
    """US total per day from county rows against the world panel's ``country`` rows."""
    counties = read_table(spark, tables_dir, presets.US_PANELS["confirmed"])
    world = read_table(spark, tables_dir, presets.WORLD_PANELS["confirmed"]).where(F.col(COUNTRY) == country)
    common = sorted(set(d for d, _ in date_columns(counties)) & set(d for d, _ in date_columns(world)))
    long = stack_panels({"county": counties, "world": world}, [], common)
    m = F.col("measure")
    agg = long.groupBy("obs_date").agg(
        F.sum(F.when(m == "county", F.col("value"))).alias("county_total"),
        F.sum(F.when(m == "world", F.col("value"))).alias("world_total"),
    )
    return agg.withColumn("diff", F.col("county_total") - F.col("world_total"))
