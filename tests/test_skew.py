"""Results stay exact when one key or one group of copies holds a third of the rows."""

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from panelkit.operators.log import latest_versions, report_lines
from panelkit.operators.quality import repeated_rows
from panelkit.operators.selection import top_k_per_group
from panelkit.sources.tables import LOG_SCHEMA


def test_latest_versions_with_a_hot_report(spark):
    # Made-up log lines: one report is sent 3000 times (a third of all lines).
    rows = []
    for i in range(3000):
        rows.append((i, "03/01/2020", "Hot", "US", f"03/0{1 + i % 9}/2020 10:{i % 60:02d}", float(i), 0.0, 0.0))
    for i in range(6000):
        rows.append((10000 + i, f"03/{1 + i % 28:02d}/2020", f"P{i % 200}", "Other", None, 1.0, 0.0, 0.0))
    log = spark.createDataFrame(rows, LOG_SCHEMA).repartition(16)
    got = {(r.province_state, r.obs_date): r.sno for r in latest_versions(report_lines(log)).collect()}
    pdf = pd.DataFrame(rows, columns=[f.name for f in LOG_SCHEMA.fields])
    hot = pdf[pdf.province_state == "Hot"].copy()
    hot["t"] = pd.to_datetime(hot.last_update, format="%m/%d/%Y %H:%M")
    want = hot.sort_values(["t", "sno"]).iloc[-1].sno
    assert got[("Hot", dt.date(2020, 3, 1))] == want
    assert len(got) == 1 + len({(f"P{i % 200}", 1 + i % 28) for i in range(6000)})


def test_repeated_rows_with_a_huge_copy_group(spark):
    # Made-up panel rows: one row has 5000 copies among 15000 rows.
    rows = [("X", 1, 2)] * 5000 + [(f"N{i}", i, i) for i in range(10000)] + [("Y", 7, 7)] * 3
    df = spark.createDataFrame(rows, "name string, a int, b int").repartition(16)
    got = sorted(map(tuple, repeated_rows(df).collect()))
    assert got == [("X", 1, 2, 5000), ("Y", 7, 7, 3)]


def test_top_k_with_a_hot_group(spark):
    # Made-up counties: one state holds a third of them.
    rows = [("Big", i, i % 97) for i in range(6000)] + [(f"S{i % 50}", 10000 + i, i) for i in range(12000)]
    df = spark.createDataFrame(rows, "state string, uid long, v long").repartition(16)
    got = top_k_per_group(df, ["state"], [F.desc("v"), F.asc("uid")], 5).where(F.col("state") == "Big")
    ranked = sorted(((-(i % 97), i) for i in range(6000)))[:5]
    assert [(r.rank, r.uid) for r in got.orderBy("rank").collect()] == [(k + 1, u) for k, (_, u) in enumerate(ranked)]
