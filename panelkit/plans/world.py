"""Reports over the three world panels (confirmed, deaths, recovered by country).

The snapshot and monthly reports read only the day columns they use and
aggregate all panels in a single ``groupBy``; increments and differences are
then computed across the columns of each aggregated row, so a report costs
one shuffle of partial aggregates however many panels it combines.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit import presets
from panelkit.functions.measures import safe_ratio
from panelkit.operators.reshape import q, stack_columns, tag_panels
from panelkit.operators.rollup import grouped_sums, present_in, total_col, wide_totals
from panelkit.operators.selection import in_region, tag_regions, top_k, top_k_per_group
from panelkit.operators.series import increment_exprs
from panelkit.plans.common import COUNTRY, calendar_grid, world_panels, write_report_csv
from panelkit.plans.us import death_ratios, ranked_rates
from panelkit.session import default_output
from panelkit.sources.tables import read_table

MEASURES = ("confirmed", "deaths", "recovered")


# ---------------------------------------------------------------- snapshots

def country_totals(spark: SparkSession, tables_dir: str, as_of: dt.date = presets.AS_OF) -> DataFrame:
    """Total of each world panel per country on one day.

    One row per panel and distinct country name (NULL names form one
    group).  A day without a column raises ``ValueError``.
    """
    tagged, cols = tag_panels(world_panels(spark, tables_dir), [COUNTRY], [as_of])
    c = cols[0][1]
    return (
        tagged.groupBy("measure", COUNTRY)
        .agg(F.sum(c).alias("Total"))
        .select("measure", F.col(COUNTRY).alias("Country"), "Total")
    )


def active_from_totals(wide: DataFrame, as_of: dt.date) -> DataFrame:
    """(Country, Infected) from ``wide_totals`` of the three world panels."""
    c, d, r = (F.col(total_col(m, as_of)) for m in MEASURES)
    return wide.where(present_in(MEASURES)).select(
        F.col(COUNTRY).alias("Country"), (c - d - r).alias("Infected")
    )


def active_frame(spark: SparkSession, tables_dir: str, as_of: dt.date = presets.AS_OF) -> DataFrame:
    """(Country, Infected): confirmed - deaths - recovered for countries in all three panels."""
    wide, _ = wide_totals(world_panels(spark, tables_dir), [COUNTRY], [as_of])
    return active_from_totals(wide, as_of)


def rank_most(active: DataFrame, k: int = 10) -> DataFrame:
    return top_k(active, [F.desc_nulls_last("Infected"), F.asc("Country")], k)


def rank_least(active: DataFrame, k: int = 10, above: int = 1) -> DataFrame:
    return top_k(active.where(F.col("Infected") > above), [F.asc("Infected"), F.asc("Country")], k)


def active_cases(spark: SparkSession, tables_dir: str, as_of: dt.date = presets.AS_OF) -> DataFrame:
    """Active cases per country on ``as_of``, most first, ties by name."""
    return active_frame(spark, tables_dir, as_of).orderBy(
        F.desc_nulls_last("Infected"), F.asc("Country")
    )


def most_active(spark: SparkSession, tables_dir: str, as_of: dt.date = presets.AS_OF,
                k: int = 10) -> DataFrame:
    """The ``k`` countries with the most active cases."""
    return rank_most(active_frame(spark, tables_dir, as_of), k)


def least_active(spark: SparkSession, tables_dir: str, as_of: dt.date = presets.AS_OF,
                 k: int = 10, above: int = 1) -> DataFrame:
    """The ``k`` countries with the fewest active cases above ``above``."""
    return rank_least(active_frame(spark, tables_dir, as_of), k, above)


def outcome_ratios_by_country(spark: SparkSession, tables_dir: str,
                              as_of: dt.date = presets.AS_OF) -> DataFrame:
    """Deaths / confirmed and recovered / confirmed per country on ``as_of``."""
    wide, _ = wide_totals(world_panels(spark, tables_dir), [COUNTRY], [as_of])
    c, d, r = (F.col(total_col(m, as_of)) for m in MEASURES)
    return wide.where(present_in(MEASURES)).select(
        COUNTRY,
        F.when(c != 0, safe_ratio(d, c)).alias("fatality"),
        F.when(c != 0, safe_ratio(r, c)).alias("recovery"),
    )


# ----------------------------------------------------------- month ends

def _months(months: Sequence[dt.date] | None) -> list[dt.date]:
    return sorted(months) if months else presets.month_ends()


def country_month_end_totals(spark: SparkSession, tables_dir: str,
                             months: Sequence[dt.date] | None = None) -> DataFrame:
    """Total of each world panel per country at each month end (NULL names form one group)."""
    tagged, cols = tag_panels(world_panels(spark, tables_dir), [COUNTRY], _months(months))
    wide = grouped_sums(tagged, ["measure", COUNTRY], [c for _, c in cols])
    return stack_columns(wide, ["measure", COUNTRY], cols, ("total",), "month_end")


def country_monthly_increments(spark: SparkSession, tables_dir: str,
                               months: Sequence[dt.date] | None = None) -> DataFrame:
    """Monthly new counts per country for each world panel."""
    tagged, cols = tag_panels(world_panels(spark, tables_dir), [COUNTRY], _months(months))
    tagged = tagged.where(F.col(COUNTRY).isNotNull())
    wide = grouped_sums(tagged, ["measure", COUNTRY], [c for _, c in cols])
    incs = increment_exprs([c for _, c in cols])
    wide = wide.selectExpr("measure", q(COUNTRY), *[f"{i} AS {c}" for i, (_, c) in zip(incs, cols)])
    return stack_columns(wide, ["measure", COUNTRY], cols, ("increment",), "month_end")


def active_cases_month_end(spark: SparkSession, tables_dir: str,
                           months: Sequence[dt.date] | None = None) -> DataFrame:
    """confirmed - deaths - recovered per country at each month end."""
    wide, dates = wide_totals(world_panels(spark, tables_dir), [COUNTRY], _months(months))
    cols = []
    for d in dates:
        c, de, r = (total_col(m, d) for m in MEASURES)
        cols.append(f"{c} - {de} - {r} AS a_{d:%Y%m%d}")
    wide = wide.where(present_in(MEASURES)).selectExpr(q(COUNTRY), *cols)
    return stack_columns(wide, [COUNTRY], [(d, f"a_{d:%Y%m%d}") for d in dates], ("active",), "month_end")


def monthly_balance(spark: SparkSession, tables_dir: str,
                    months: Sequence[dt.date] | None = None) -> DataFrame:
    """Monthly new confirmed minus new recovered per country, wide, with the total.

    Columns: country_region, one ``Mmmyy_rc`` per month, and
    ``Progress_by_<last month>`` (NULL if any month is NULL).  Countries
    must be present in both panels.  Unordered.
    """
    wide, dates = wide_totals(world_panels(spark, tables_dir, ("confirmed", "recovered")),
                              [COUNTRY], _months(months))
    return balance_from_totals(wide, dates)


def balance_from_totals(wide: DataFrame, dates: Sequence[dt.date]) -> DataFrame:
    """``monthly_balance`` from ``wide_totals`` holding confirmed and recovered on ``dates``."""
    c_inc = increment_exprs([total_col("confirmed", d) for d in dates])
    r_inc = increment_exprs([total_col("recovered", d) for d in dates])
    labels = [f"{presets.month_label(d)}_rc" for d in dates]
    nets = [f"{ci} - {ri} AS {lbl}" for lbl, ci, ri in zip(labels, c_inc, r_inc)]
    out = wide.where(present_in(("confirmed", "recovered"))).selectExpr(q(COUNTRY), *nets)
    return out.selectExpr("*", f"{' + '.join(labels)} AS Progress_by_{dates[-1]:%B}")


def monthly_balance_long(spark: SparkSession, tables_dir: str,
                         months: Sequence[dt.date] | None = None) -> DataFrame:
    """(country_region, month_end, net) rows of ``monthly_balance``."""
    ms = _months(months)
    wide = monthly_balance(spark, tables_dir, ms)
    return stack_columns(wide, [COUNTRY], [(d, f"{presets.month_label(d)}_rc") for d in ms],
                         ("net",), "month_end")


def recovery_world(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                   months: Sequence[dt.date] | None = None) -> DataFrame:
    """Monthly recovery balance of every country, written as a CSV folder.

    The folder is replaced on every run.  Returns the written rows, sorted
    by country.
    """
    path = output_dir or default_output(spark, "recovery_world", tables_dir)
    df = monthly_balance(spark, tables_dir, months)
    return write_report_csv(df, path).orderBy(COUNTRY)


def recovery_region(spark: SparkSession, tables_dir: str, region: str,
                    output_dir: str | None = None,
                    months: Sequence[dt.date] | None = None,
                    regions: Mapping[str, Sequence[str]] = presets.REGIONS) -> DataFrame:
    """One region's slice of the recovery balance, written as a CSV folder.

    ``regions`` lists the countries of each region.
    """
    path = output_dir or default_output(spark, "recovery_" + region.lower().replace(" ", "_"), tables_dir)
    df = monthly_balance(spark, tables_dir, months).where(in_region(F.col(COUNTRY), region, regions))
    return write_report_csv(df, path).orderBy(COUNTRY)


def recovery_asia(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    return recovery_region(spark, tables_dir, "Asia", output_dir)


def recovery_middle_east(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    return recovery_region(spark, tables_dir, "Middle East", output_dir)


def recovery_europe(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    return recovery_region(spark, tables_dir, "Europe", output_dir)


def recovery_africa(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    return recovery_region(spark, tables_dir, "Africa", output_dir)


def recovery_north_america(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    return recovery_region(spark, tables_dir, "North America", output_dir)


def recovery_south_america(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    return recovery_region(spark, tables_dir, "South America", output_dir)


def recovery_by_region(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                       months: Sequence[dt.date] | None = None,
                       regions: Mapping[str, Sequence[str]] = presets.REGIONS) -> DataFrame:
    """All regional slices in one CSV folder partitioned by region, written in one pass.

    The folder is replaced on every run.  Returns the written rows.
    """
    path = output_dir or default_output(spark, "recovery_by_region", tables_dir)
    df = tag_regions(monthly_balance(spark, tables_dir, months), COUNTRY, regions=regions)
    return write_report_csv(df, path, partition_by=["region"]).orderBy("region", COUNTRY)


def region_membership(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(country_region, region) for every distinct country name that matches a region."""
    names = (
        read_table(spark, tables_dir, presets.WORLD_PANELS["confirmed"])
        .select(COUNTRY).where(F.col(COUNTRY).isNotNull()).distinct()
    )
    return tag_regions(names, COUNTRY).select(COUNTRY, "region")


def region_monthly_net_totals(spark: SparkSession, tables_dir: str,
                              months: Sequence[dt.date] | None = None) -> DataFrame:
    """Recovery balance summed over each region's countries, per month.

    Every region and month has a row; a region without members present has
    NULL net and 0 countries.
    """
    ms = _months(months)
    tagged = tag_regions(monthly_balance_long(spark, tables_dir, ms), COUNTRY)
    agg = tagged.groupBy("region", "month_end").agg(
        F.sum("net").alias("net"), F.count(F.lit(1)).alias("countries")
    )
    grid = calendar_grid(spark, "region", list(presets.REGIONS), ms, "month_end")
    return grid.join(agg, ["region", "month_end"], "left").select(
        "region", "month_end", "net", F.coalesce("countries", F.lit(0)).cast("bigint").alias("countries")
    )


def excess_recovery_months(spark: SparkSession, tables_dir: str,
                           months: Sequence[dt.date] | None = None) -> DataFrame:
    """Country-months whose new recoveries exceeded new confirmed cases (negative net)."""
    return monthly_balance_long(spark, tables_dir, months).where(F.col("net") < 0)


# ------------------------------------------------- monthly confirmed trends

def confirmed_increments_wide(spark: SparkSession, tables_dir: str,
                              months: Sequence[dt.date] | None = None):
    """(country_region, i_yyyymmdd...) monthly new confirmed per country; returns it, its days and columns."""
    wide, dates = wide_totals(world_panels(spark, tables_dir, ("confirmed",)), [COUNTRY], _months(months))
    labels = [f"i_{d:%Y%m%d}" for d in dates]
    incs = increment_exprs([total_col("confirmed", d) for d in dates])
    wide = wide.selectExpr(q(COUNTRY), *[f"{i} AS {lbl}" for i, lbl in zip(incs, labels)])
    return wide, dates, labels


def top_countries_each_month(spark: SparkSession, tables_dir: str, k: int = 10,
                             months: Sequence[dt.date] | None = None) -> DataFrame:
    """For each month, the ``k`` countries with the most new confirmed cases."""
    wide, dates, labels = confirmed_increments_wide(spark, tables_dir, months)
    long = stack_columns(wide, [COUNTRY], list(zip(dates, labels)), ("increment",), "month_end")
    long = long.where(F.col("increment").isNotNull())
    ranked = top_k_per_group(long, ["month_end"], [F.desc("increment"), F.asc(COUNTRY)], k)
    return ranked.select("month_end", F.col("rank").cast("int"), COUNTRY, "increment")


def peak_month_by_country(spark: SparkSession, tables_dir: str,
                          months: Sequence[dt.date] | None = None) -> DataFrame:
    """Month with the most new confirmed cases per country, earliest on ties."""
    wide, dates, labels = confirmed_increments_wide(spark, tables_dir, months)
    peak = f"greatest({', '.join(labels)}) AS peak_new"
    when_peak = ", ".join(f"CASE WHEN {c} = peak_new THEN DATE'{d}' END" for d, c in zip(dates, labels))
    return (
        wide.selectExpr("*", peak)
        .selectExpr(q(COUNTRY), f"coalesce({when_peak}) AS peak_month_end", "peak_new")
    )


def month_over_month_growth(spark: SparkSession, tables_dir: str,
                            months: Sequence[dt.date] | None = None) -> DataFrame:
    """(increment - previous increment) / previous increment per country and month."""
    wide, dates, labels = confirmed_increments_wide(spark, tables_dir, months)
    growth = [
        f"CASE WHEN {p} <> 0 THEN try_divide(CAST({c} - {p} AS DOUBLE), CAST({p} AS DOUBLE)) END AS g_{d:%Y%m%d}"
        for p, c, d in zip(labels, labels[1:], dates[1:])
    ]
    wide = wide.selectExpr(q(COUNTRY), *growth)
    return stack_columns(wide, [COUNTRY], [(d, f"g_{d:%Y%m%d}") for d in dates[1:]],
                         ("growth",), "month_end", value_type="double")


def country_death_rates(spark: SparkSession, tables_dir: str,
                        shown: Sequence[dt.date] = presets.RATE_SHOWN_MONTHS,
                        averaged: Sequence[dt.date] = presets.RATE_MEAN_MONTHS) -> DataFrame:
    """Monthly death rate per country (new deaths / new confirmed), ranked by its mean.

    The state death-rate report applied to the world panels: rates of
    March 2020 .. April 2021 rounded half away from zero to three places
    (NULL beyond +-9.999), the mean of the unrounded rates of ``averaged``
    (0 when none is known), countries present in both panels.
    """
    months = presets.month_ends(presets.FIRST_MONTH, max(shown))
    ratios, _ = death_ratios(world_panels(spark, tables_dir, ("confirmed", "deaths")), COUNTRY, months)
    return ranked_rates(ratios, COUNTRY, "COUNTRY", shown, averaged)


def region_active_cases(spark: SparkSession, tables_dir: str, as_of: dt.date = presets.AS_OF) -> DataFrame:
    """Active cases on ``as_of`` summed over each region's member countries.

    Countries are those of ``active_cases`` (present in all three panels);
    ``Infected`` is NULL-skipping and NULL when no member has a value, and
    ``countries`` counts the members present.  Every region has a row.
    """
    tagged = tag_regions(active_frame(spark, tables_dir, as_of), "Country")
    agg = tagged.groupBy("region").agg(
        F.sum("Infected").alias("Infected"), F.count(F.lit(1)).alias("countries")
    )
    regions = spark.range(1).select(F.explode(F.array(*[F.lit(r) for r in presets.REGIONS])).alias("region"))
    return regions.join(agg, "region", "left").select(
        "region", "Infected", F.coalesce("countries", F.lit(0)).cast("bigint").alias("countries")
    ).orderBy(F.desc_nulls_last("Infected"), "region")
