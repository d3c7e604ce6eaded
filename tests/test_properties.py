"""Laws the reports must obey, checked on the small tables and on made-up rows."""

import datetime as dt
import itertools

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelkit import presets
from panelkit.operators.isotonic import nondecreasing_fit
from panelkit.operators.series import increments
from panelkit.plans import us, world


def brute_isotonic(y):
    """Exact nondecreasing least-squares fit by the max-min formula (cubic time)."""
    n = len(y)
    out = []
    for i in range(n):
        out.append(max(min(np.mean(y[j:k + 1]) for k in range(i, n)) for j in range(i + 1)))
    return np.array(out)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(-50, 50), min_size=1, max_size=12))
def test_isotonic_equals_brute_force(values):
    y = np.array(values, dtype=float)
    fit = nondecreasing_fit(y)
    assert np.allclose(fit, brute_isotonic(y))
    assert np.all(np.diff(fit) >= -1e-9)
    assert np.isclose(fit.sum(), y.sum())


def test_monotone_repair_laws(spark, data_root):
    df = us.monotone_repair(spark, f"{data_root}/odd").toPandas()
    for _, g in df.sort_values(["uid", "obs_date"]).groupby("uid"):
        assert np.all(np.diff(g["fitted"].to_numpy()) >= -1e-6)
        assert np.isclose(g["fitted"].sum(), g["value"].sum())
        if np.all(np.diff(g["value"].to_numpy()) >= 0):
            assert np.allclose(g["fitted"], g["value"])


def test_increments_add_up_to_last_total(spark, data_root):
    tables = f"{data_root}/sf0.001"
    inc = world.country_monthly_increments(spark, tables)
    sums = inc.groupBy("measure", "country_region").agg(
        F.sum("increment").alias("s"), F.count("increment").alias("n")
    ).where(F.col("n") == 16)
    totals = world.country_month_end_totals(spark, tables).where(
        F.col("month_end") == F.lit(presets.month_ends()[-1])
    )
    joined = sums.join(totals, ["measure", "country_region"]).collect()
    assert joined
    assert all(r.s == r.total for r in joined)


def test_long_and_wide_increments_agree(spark):
    # Made-up cumulative series for two places, one with a NULL month.
    months = presets.month_ends()[:5]
    rows = [("A", m, v) for m, v in zip(months, [1, 4, 4, 9, 7])]
    rows += [("B", m, v) for m, v in zip(months, [2, None, 5, 6, 10])]
    long = spark.createDataFrame(rows, "place string, month_end date, total bigint")
    got = increments(long, ["place"], "month_end", "total", "month", months[0]).orderBy("place", "month_end")
    assert [r.increment for r in got.collect()] == [1, 3, 0, 5, -2, 2, None, None, 1, 4]


def test_gap_in_long_series_voids_increment(spark):
    months = presets.month_ends()[:4]
    long = spark.createDataFrame([("A", months[0], 1), ("A", months[2], 5), ("A", months[3], 6)],
                                 "place string, month_end date, total bigint")
    got = increments(long, ["place"], "month_end", "total", "month", months[0]).orderBy("month_end")
    assert [r.increment for r in got.collect()] == [1, None, 1]


def test_splitting_rows_keeps_country_totals(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    panel = spark.read.parquet(f"{tables}/confirmed_global.parquet")
    day = "d_2021_05_02"
    half = panel.withColumn(day, (F.col(day) / 2).cast("int"))
    rest = panel.withColumn(day, F.col(day) - (F.col(day) / 2).cast("int"))
    split = f"{scratch}/split"
    half.unionByName(rest).write.parquet(f"{split}/confirmed_global.parquet")
    for name in ("deaths_global", "recovered_global"):
        spark.read.parquet(f"{tables}/{name}.parquet").write.parquet(f"{split}/{name}.parquet")
    a = sorted(map(tuple, world.country_totals(spark, tables).collect()), key=str)
    b = sorted(map(tuple, world.country_totals(spark, split).collect()), key=str)
    assert a == b


def test_region_slices_union_is_by_region(spark, data_root, scratch):
    tables = f"{data_root}/sf0.01"
    parts = []
    for region, fn in [("Asia", world.recovery_asia), ("Middle East", world.recovery_middle_east),
                       ("Europe", world.recovery_europe), ("Africa", world.recovery_africa),
                       ("North America", world.recovery_north_america),
                       ("South America", world.recovery_south_america)]:
        rows = fn(spark, tables, f"{scratch}/{region}").collect()
        assert len({r.country_region for r in rows}) == len(rows)
        parts += [(region, *r) for r in rows]
    whole = [tuple(r) for r in world.recovery_by_region(spark, tables, f"{scratch}/all").collect()]
    assert sorted(parts, key=str) == sorted(whole, key=str)


def test_rerun_replaces_outputs(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    first = world.recovery_by_region(spark, tables, f"{scratch}/r").count()
    second = world.recovery_by_region(spark, tables, f"{scratch}/r").count()
    assert first == second


@pytest.mark.parametrize("k", [1, 3, 10])
def test_top_k_per_state_matches_sorting(spark, data_root, k):
    tables = f"{data_root}/odd"
    got = us.county_top_k_per_state(spark, tables, k=k).collect()
    pdf = spark.read.parquet(f"{tables}/confirmed_us.parquet").select(
        "province_state", "uid", "d_2021_05_02").toPandas().dropna(subset=["d_2021_05_02"])
    want = []
    for state, g in pdf.groupby("province_state"):
        g = g.sort_values(["d_2021_05_02", "uid"], ascending=[False, True]).head(k)
        want += [(state, i + 1, int(u)) for i, u in enumerate(g["uid"])]
    assert sorted((r.province_state, r.rank, r.uid) for r in got) == sorted(want)


def test_rank_ties_share_a_rank(spark, data_root):
    rows = us.state_rank_by_month(spark, f"{data_root}/sf0.01").collect()
    by_month = {}
    for r in rows:
        by_month.setdefault(r.month_end, []).append(r)
    for month_rows in by_month.values():
        for a, b in itertools.combinations(month_rows, 2):
            if a.new_deaths == b.new_deaths:
                assert a.rank == b.rank
            elif a.new_deaths > b.new_deaths:
                assert a.rank < b.rank


def test_as_of_is_a_parameter(spark, data_root):
    tables = f"{data_root}/sf0.001"
    other = world.active_cases(spark, tables, as_of=dt.date(2020, 12, 31)).collect()
    assert other


def test_wide_layout_turns_long_balance_back_into_columns(spark, data_root):
    from panelkit.operators.reshape import wide_layout
    from panelkit.plans.world import monthly_balance, monthly_balance_long

    tables = f"{data_root}/odd"
    months = presets.month_ends()
    labels = {m: f"{presets.month_label(m)}_rc" for m in months}
    rebuilt = wide_layout(monthly_balance_long(spark, tables), ["country_region"], "month_end", "net", labels)
    original = monthly_balance(spark, tables).drop("Progress_by_April")
    a = sorted(map(tuple, rebuilt.select(*original.columns).collect()), key=str)
    b = sorted(map(tuple, original.collect()), key=str)
    assert a == b


def test_long_table_rolls_up_like_the_wide_panels(spark, data_root, scratch):
    from panelkit.plans.quality import world_panel_unpivot

    tables = f"{data_root}/odd"
    long = world_panel_unpivot(spark, tables, f"{scratch}/long")
    months = presets.month_ends()
    from_long = (
        long.where(F.col("obs_date").isin(months))
        .groupBy("measure", "country_region", F.col("obs_date").alias("month_end"))
        .agg(F.sum("value").alias("total"))
    )
    wide = world.country_month_end_totals(spark, tables)
    a = sorted(map(tuple, from_long.select(*wide.columns).collect()), key=str)
    b = sorted(map(tuple, wide.collect()), key=str)
    assert a == b


def test_monotone_repair_hands_on_few_counties_at_a_time():
    days = [dt.date(2020, 1, 22), dt.date(2020, 1, 23)]
    panel = pd.DataFrame({"uid": range(1050), "cells": [[3, 1]] * 1050})
    parts = list(us._repair_batches(days)(iter([panel])))
    assert max(map(len, parts)) <= 200
    whole = pd.concat(parts)
    assert list(whole["uid"]) == [uid for uid in range(1050) for _ in days] and (whole["fitted"] == 2).all()
