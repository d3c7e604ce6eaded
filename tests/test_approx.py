"""Approximate reports stay within their stated error of the exact answer."""

import math

import pandas as pd

from panelkit.plans import daily, log


def test_quantiles_within_rank_error(spark, data_root):
    tables = f"{data_root}/odd"
    got = {r.country_region: r for r in daily.approx_new_case_quantiles(spark, tables).collect()}
    exact = daily.daily_new(spark, tables).select("country_region", "new_confirmed").toPandas()
    exact = exact.dropna(subset=["new_confirmed"])
    assert set(got) == set(exact["country_region"].unique())
    for name, g in exact.groupby("country_region"):
        values = sorted(g["new_confirmed"].astype("int64"))
        n = len(values)
        r = got[name]
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            lo = max(1, math.floor((q - 0.01) * n))
            hi = min(n, math.ceil((q + 0.01) * n))
            assert v in values[lo - 1:hi], (name, q, v)


def test_distinct_places_within_error(spark, data_root):
    tables = f"{data_root}/odd"
    got = {r.country_region: r.places for r in log.approx_distinct_places(spark, tables).collect()}
    pdf = pd.read_parquet(f"{tables}/daily_reports.parquet")
    pdf = pdf[pdf["country_region"].notna()]
    exact = pdf.groupby("country_region")["province_state"].nunique()
    assert set(got) == set(exact.index)
    for name, n in exact.items():
        assert abs(got[name] - n) <= (2 if n < 40 else 0.05 * n)


def test_heavy_countries_threshold(spark, data_root):
    tables = f"{data_root}/odd"
    got = {r.country_region: r.lines for r in log.approx_heavy_countries(spark, tables).collect()}
    pdf = pd.read_parquet(f"{tables}/daily_reports.parquet")
    total = len(pdf)
    counts = pdf.groupby("country_region").size()
    for name, n in counts.items():
        if n >= 0.05 * total:
            assert name in got
        if n < 0.04 * total:
            assert name not in got
    for name, lines in got.items():
        assert abs(lines - counts[name]) <= 0.01 * total
