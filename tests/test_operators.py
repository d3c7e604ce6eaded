"""Small operator checks on made-up rows."""

import datetime as dt

from pyspark.sql import functions as F

from panelkit import presets
from panelkit.functions.dates import column_date, parse_report_date, parse_update_time
from panelkit.functions.measures import rate_decimal, row_mean, safe_ratio
from panelkit.operators.selection import region_tags
from panelkit.operators.series import increments


def test_month_ends_rule():
    ends = presets.month_ends()
    assert len(ends) == 16 and ends[0] == dt.date(2020, 1, 31) and ends[-1] == dt.date(2021, 4, 30)
    assert dt.date(2020, 2, 29) in ends and dt.date(2021, 2, 28) in ends
    assert presets.RATE_SHOWN_MONTHS[0] == dt.date(2020, 3, 31) and len(presets.RATE_MEAN_MONTHS) == 13


def test_column_names_to_dates():
    assert column_date("d_2021_05_02") == dt.date(2021, 5, 2)
    assert column_date("d_2021_02_30") is None and column_date("latitude") is None


def test_weekly_increments_follow_the_calendar(spark):
    sundays = [dt.date(2020, 1, 26) + dt.timedelta(days=7 * i) for i in range(4)]
    rows = [("A", sundays[0], 1), ("A", sundays[1], 5), ("A", sundays[3], 9)]
    df = spark.createDataFrame(rows, "k string, week_end date, total bigint")
    got = increments(df, ["k"], "week_end", "total", "week", sundays[0]).orderBy("week_end")
    assert [r.increment for r in got.collect()] == [1, 4, None]


def test_region_tags_are_exact(spark):
    # Made-up names around the edges of the lists.
    names = ["Saint Lucia", "Saint", "Emirates", "Emirates North", "United Arab Emirates",
             "Colombia", "Columbia", "China ", "china", "Congo", "Niger", None]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = {r.name: r.tags for r in df.select("name", region_tags(F.col("name")).alias("tags")).collect()}
    assert got["Saint"] == ["North America"] and got["Saint Lucia"] == []
    assert got["Emirates"] == ["Middle East"] and got["Emirates North"] == ["Middle East"]
    assert got["United Arab Emirates"] == [] and got["Colombia"] == []
    assert got["Columbia"] == ["South America"]
    assert got["China "] == [] and got["china"] == []
    assert got["Congo"] == ["Africa"] and got["Niger"] == ["Africa"]
    assert got[None] == []


def test_log_text_parsing(spark):
    # Made-up observation dates and update times in the formats the log uses, plus broken ones.
    rows = [("4/5/2020", "04/05/2020 10:30"), (" 12/31/2020 ", "2020-12-31T23:59:59"),
            ("02/30/2020", "2020-12-31 08:00:00"), ("2020-05-01", "junk"), ("N/A", None), (None, "")]
    df = spark.createDataFrame(rows, "d string, u string")
    got = df.select(parse_report_date("d").alias("d"), parse_update_time("u").alias("u")).collect()
    assert [r.d for r in got] == [dt.date(2020, 4, 5), dt.date(2020, 12, 31), None, None, None, None]
    assert [r.u for r in got][:3] == [dt.datetime(2020, 4, 5, 10, 30), dt.datetime(2020, 12, 31, 23, 59, 59),
                                     dt.datetime(2020, 12, 31, 8, 0)]
    assert [r.u for r in got][3:] == [None, None, None]


def test_ratio_rounding_and_mean(spark):
    df = spark.createDataFrame([(1, 16), (201, 400), (12, 1), (3, 0), (None, 5)], "d long, c long")
    got = df.select(rate_decimal(safe_ratio(F.col("d"), F.col("c"))).alias("r")).collect()
    assert [None if r.r is None else str(r.r) for r in got] == ["0.063", "0.503", None, None, None]
    m = spark.range(1).select(
        row_mean([F.lit(None).cast("double"), F.lit(0.5), F.lit(1.5)]).alias("a"),
        row_mean([F.lit(None).cast("double")]).alias("b"),
    ).first()
    assert m.a == 1.0 and m.b == 0.0
