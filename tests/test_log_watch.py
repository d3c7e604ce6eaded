"""Silent places and panels built from the log against plain Python over the same lines."""

import datetime as dt
import os
import random
import re
import shutil
from collections import defaultdict

import numpy as np
import pandas as pd

from panelkit.operators.log import latest_versions, report_lines
from panelkit.plans import run, world
from panelkit.plans.log_panels import panels_from_log
from panelkit.sources.tables import LOG_SCHEMA, read_log
from panelkit.streaming import silence


def test_alerts_do_not_depend_on_batches(spark, data_root, scratch):
    log = pd.read_parquet(f"{data_root}/odd/daily_reports.parquet")
    live, parts = f"{scratch}/tables/daily_reports.parquet", np.array_split(log.sample(frac=1.0, random_state=1), 3)
    os.makedirs(live)
    for i, part in enumerate(parts):  # a new start of the stream for the last part
        part.to_parquet(f"{live}/part-{i}.parquet", index=False)
        if i:
            got = silence.silent_place_alerts(spark, f"{scratch}/tables", f"{scratch}/out", max_files_per_trigger=1).collect()
    days = defaultdict(set)
    dates = pd.to_datetime(log.observation_date.str.strip().where(log.observation_date.str.strip().str.fullmatch(r"\d{1,2}/\d{1,2}/\d{4}", na=False)), format="%m/%d/%Y", errors="coerce")
    for country, place, day in zip(log.country_region, log.province_state, dates):
        if country is not None and place is not None and not pd.isna(day):
            days[country.strip().replace("Mainland China", "China"), place].add(day.date())
    end, want = max(map(max, days.values())), set()
    for place, own in days.items():
        own = sorted(own)
        for day, back in zip(own, [*own[1:], None]):
            if ((back or end + dt.timedelta(1)) - day).days > 3:
                want.add((*place, day, day + dt.timedelta(3), back))
    assert len(got) == len(want) > 10 and {tuple(r) for r in got} == want
    raised = [tuple(r)[:5] for r in spark.read.parquet(f"{scratch}/out/raised").collect()]
    assert want <= set(raised) and len(raised) == len(set(raised))


def test_reports_from_the_log(spark, data_root, scratch):
    got = run.log_reports(spark, f"{data_root}/odd", f"{scratch}/panels").collect()
    log = read_log(spark, f"{data_root}/odd").toPandas()
    log["country_region"] = log.country_region.str.strip().replace("Mainland China", "China")
    current = latest_versions(report_lines(spark.createDataFrame(log, read_log(spark, f"{data_root}/odd").schema))).toPandas()
    totals = defaultdict(lambda: [0, 0, 0])
    on = dt.date(2021, 5, 2)
    current = current[current.country_region.notna() & (current.obs_date <= on)]
    for (country, place), own in current.groupby(["country_region", "province_state"], dropna=False):
        for m, measure in enumerate(("confirmed", "deaths", "recovered")):
            known = own[own[measure].notna()].sort_values("obs_date")
            if pd.isna(place):
                known = known[known.obs_date == on]
            totals[country][m] += known[measure].iloc[-1] if len(known) else 0
    active = {r["entity"]: r["value"] for r in got if r["report"] == "active_cases" and r["item"] == "Infected"}
    assert active == {c: t[0] - t[1] - t[2] for c, t in totals.items() if c in active} and len(active) > 20
    assert {r["report"] for r in got} >= {"most_active", "least_active", "recovery_world", "recovery_asia"}
    assert world.most_active(spark, f"{scratch}/panels").count() == 10


def test_panels_fill_days_without_making_rows_for_them(spark):
    # Made-up log lines: counts before, within and after the panel's days, some of them missing.
    days = [dt.date(2020, 3, n) for n in range(1, 10)]
    first, last = days[2], days[6]
    r = random.Random(5)
    lines = [(place, day, r.choice((None, 0.0, 4.0, 7.0))) for place in (None, *"abcdefgh") for day in days if r.random() < 0.5]
    lines += [("late", days[8], 3.0), ("early", days[0], 5.0)]
    log = spark.createDataFrame([(i, f"{d:%m/%d/%Y}", p, "X", None, v, v, None) for i, (p, d, v) in enumerate(lines)], LOG_SCHEMA)
    panels = panels_from_log(log, first, last)
    assert not {"Generate", "Window", "Exchange"} & set(re.findall(r"\w+", panels["deaths"]._jdf.queryExecution().executedPlan().toString()))
    want = {}
    for place in {p for p, _, _ in lines}:
        known = {d: v for p, d, v in lines if p == place and v is not None}
        at = lambda day: known.get(day, 0) if place is None else next((known[d] for d in reversed(days) if d <= day and d in known), 0)
        want[place] = [at(day) for day in days[2:7]]
    for measure in ("confirmed", "deaths"):
        assert {x[0]: list(x[2:]) for x in panels[measure].collect()} == want
    assert {x[0]: list(x[2:]) for x in panels["recovered"].collect()} == dict.fromkeys(want, [0] * 5)
