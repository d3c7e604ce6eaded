"""Clean panel, backtest, closures and late reports against plain Python over the same tables."""

import datetime as dt
import json
import math

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from panelkit.plans import clean, late_reports, us


def days_of(row):
    return sorted(c for c in row if c.startswith("d_2"))


def test_clean_panel(spark, data_root, scratch):
    want, unnamed = {}, 0
    for m, measure in enumerate(("confirmed", "deaths", "recovered")):
        seen = set()
        for row in pq.read_table(f"{data_root}/odd/{measure}_global.parquet").to_pylist():
            country = (row.pop("country_region") or "").strip().lower()
            copy = country, json.dumps(row, default=str)
            unnamed += not country
            if not country or copy in seen:
                continue
            seen.add(copy)
            now = 0
            for c in days_of(row):
                now = now if row[c] is None else row[c]
                cell = want.setdefault((country, dt.date.fromisoformat(c[2:].replace("_", "-"))), [None] * 3)
                cell[m] = (cell[m] or 0) + now
    got = clean.clean_country_panel(spark, f"{data_root}/odd", f"{scratch}/clean").collect()
    assert {(r["country"], r["obs_date"]): list(r)[2:] for r in got} == want and len(got) == len(want)
    assert spark.read.parquet(f"{scratch}/clean/quarantine").count() == unnamed


def test_closure_periods(spark, data_root):
    orders = pd.read_parquet(f"{data_root}/odd/state_policies.parquet").dropna(subset=["province_state", "sector", "start_date"])
    panel = pd.read_parquet(f"{data_root}/odd/confirmed_us.parquet")
    totals = panel.groupby("province_state")[[c for c in panel if c.startswith("d_2")]].sum(min_count=1)

    def total(state, day):
        column = f"d_{day:%Y_%m_%d}"
        value = totals[column].get(state) if column in totals else None
        return None if value is None or pd.isna(value) else int(value)

    want = set()
    for (state, sector), own in orders.groupby(["province_state", "sector"]):
        first = last = None
        for day, action in sorted(((d, a) for d, a in zip(own.start_date, own.action)), key=lambda x: (x[0], x[1] == "close")) + [(None, "end")]:
            if action == "close":
                first, last = first or day, day
            elif first:
                new = None
                if day:
                    a, b = (total(state, d - dt.timedelta(1)) for d in (first, day))
                    new = None if a is None or b is None else b - a
                want.add((state, sector, first, last, day, (day - first).days if day else None, new))
                first = None
    got = [tuple(r) for r in us.state_closure_periods(spark, f"{data_root}/odd").collect()]
    assert set(got) == want and len(got) == len(want) > 5


def test_late_reports(spark, data_root, scratch):
    got = late_reports.late_report_estimate(spark, f"{data_root}/sf0.01", f"{scratch}/delays").toPandas()
    known = got.dropna()
    assert ((known.estimate - known.latest) ** 2).sum() < 0.9 * ((known.reported - known.latest) ** 2).sum()
    assert (got.estimate.isna() == got.reported.isna()).all()
    # Without the lines updated from some midnight on, earlier estimates stay the same.
    log = spark.read.parquet(f"{data_root}/sf0.01/daily_reports.parquet")
    from panelkit.functions.dates import parse_update_time
    log.where(parse_update_time("last_update") < F.lit("2020-10-01").cast("timestamp_ntz")).write.parquet(f"{scratch}/then/daily_reports.parquet")
    then = late_reports.late_report_estimate(spark, f"{scratch}/then", f"{scratch}/delays-then").toPandas()
    keys = ["country_region", "obs_date"]
    both = got.merge(then[then.obs_date < dt.date(2020, 10, 1)], on=keys)
    assert len(both) > 1000 and all(a == b or math.isclose(a, b) or (a != a and b != b) for a, b in zip(both.estimate_x, both.estimate_y))
