"""CSV panels and logs in, CSV folders out."""

import datetime as dt

from pyspark.sql import functions as F

from panelkit.plans import world
from panelkit.sources.csv import export_csv, read_log_csv, read_panel, read_panel_csv
from panelkit.sources.tables import LOG_SCHEMA


def test_wide_csv_panel_is_renamed_and_typed(spark, scratch):
    path = f"{scratch}/panel.csv"
    with open(path, "w") as f:
        f.write("Province/State,Country/Region,Lat,Long,1/31/20,2/29/20,3/31/20\n")
        f.write(',"Korea, South",36.0,128.0,1,,5\n')
        f.write("a,Chad ,,,2,,3\n")
    df = read_panel_csv(spark, path)
    assert df.columns == ["province_state", "country_region", "lat", "long",
                          "d_2020_01_31", "d_2020_02_29", "d_2020_03_31"]
    assert dict(df.dtypes)["d_2020_02_29"] == "bigint"
    rows = sorted(map(tuple, df.select("country_region", "d_2020_01_31", "d_2020_02_29").collect()))
    assert rows == [("Chad ", 2, None), ("Korea, South", 1, None)]


def test_log_csv_reads_declared_schema(spark, scratch):
    path = f"{scratch}/log.csv"
    with open(path, "w") as f:
        f.write("SNo,ObservationDate,Province/State,Country/Region,Last Update,Confirmed,Deaths,Recovered\n")
        f.write("1,4/5/2020,,Chad,2020-04-05 10:00:00,3.0,0.0,\n")
        f.write("2,02/30/2020,x,Peru,,1.0,0.0,0.0\n")
        f.write("3,4/6/2020,,Chad,,abc,0.0,0.0\n")
    df = read_log_csv(spark, path)
    assert [c for c, _ in df.dtypes] == ["sno", "observation_date", "province_state", "country_region",
                                         "last_update", "confirmed", "deaths", "recovered"]
    rows = df.orderBy("sno").collect()
    assert rows[0].observation_date == "4/5/2020" and rows[0].recovered is None
    assert len(rows) == 3 and rows[2].confirmed is None


def test_export_round_trip_keeps_text(spark, scratch):
    # CSV has one empty field for NULL, so names here are non-empty.
    df = spark.createDataFrame([(" Chad ", 1), ("Korea, South", None), ('say "hi"', 3)], "name string, n bigint")
    export_csv(df, f"{scratch}/out")
    export_csv(df, f"{scratch}/out", mode="overwrite")
    back = spark.read.schema(df.schema).options(
        header="true", ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false"
    ).csv(f"{scratch}/out")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_reports_run_on_csv_panels(spark, data_root, scratch):
    src = f"{data_root}/sf0.001"
    tables = f"{scratch}/tables"
    for name in ("confirmed_global", "deaths_global", "recovered_global"):
        panel = spark.read.parquet(f"{src}/{name}.parquet")
        renamed = panel.select(*[
            F.col(c).alias(dt.date(int(c[2:6]), int(c[7:9]), int(c[10:12])).strftime("%-m/%-d/%y"))
            if c.startswith("d_") else F.col(c) for c in panel.columns
        ])
        export_csv(renamed, f"{scratch}/{name}.csv")
        read_panel_csv(spark, f"{scratch}/{name}.csv").write.parquet(f"{tables}/{name}.parquet")
    a = [tuple(r) for r in world.active_cases(spark, src).collect()]
    b = [tuple(r) for r in world.active_cases(spark, tables).collect()]
    assert a == b


def test_csv_panel_needs_no_parquet_copy(spark, scratch):
    df = spark.createDataFrame([("a \"b\",\nc ", "Chad", 3, 5)], "`Province/State` string, `Country/Region` string, `1/31/20` int, `5/2/21` int")
    for name in ("confirmed_global", "deaths_global", "recovered_global"):
        export_csv(df, f"{scratch}/{name}.csv", escape='"')
    assert read_panel(spark, scratch, "deaths_global").first() == ("a \"b\",\nc ", "Chad", 3, 5)
    assert [tuple(r) for r in world.active_cases(spark, scratch).collect()] == [("Chad", -5)]


def test_log_csv_can_hold_dates(spark, scratch):
    rows = [(1, "4/5/2020", "x\ny", "Chad", None, 1.0, 0.0, 0.0), (2, "02/30/2020", None, "Chad", None, 1.0, 0.0, 0.0)]
    export_csv(spark.createDataFrame(rows, LOG_SCHEMA), f"{scratch}/log", escape='"')
    got = {r.sno: r for r in read_log_csv(spark, f"{scratch}/log", dates=True).collect()}
    assert got[1].observation_date == dt.date(2020, 4, 5) and got[1].province_state == "x\ny"
    assert got[2].observation_date is None


def test_large_csv_files_are_split(spark, scratch):
    rows = spark.range(20000).selectExpr("id AS `Province/State`", "'Korea, \"South\"' AS `Country/Region`", "id * 2 AS `1/31/20`")
    export_csv(rows.coalesce(1), f"{scratch}/panel", escape='"')
    export_csv(spark.range(20000).selectExpr("id", "'4/5/2020'", "'a'", "'b'", "''", "1.0", "0.0", "0.0").coalesce(1), f"{scratch}/log")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    try:
        for read, path in ((read_panel_csv, f"{scratch}/panel"), (read_log_csv, f"{scratch}/log")):
            whole, split = read(spark, path), read(spark, path, multi_line=False)
            parts = lambda df: df.select(F.spark_partition_id()).distinct().count()
            assert parts(whole) == 1 and parts(split) > 3
            assert split.count() == 20000 and split.exceptAll(whole).isEmpty()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_own_regions(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    two = [r.country_region for r in world.monthly_balance(spark, tables).orderBy("country_region").limit(2).collect()]
    got = world.recovery_region(spark, tables, "Mine", f"{scratch}/own", regions={"Mine": two})
    assert [r.country_region for r in got.collect()] == two


def test_recovery_csv_folder_reads_back(spark, data_root, scratch):
    tables = f"{data_root}/odd"
    df = world.recovery_world(spark, tables, f"{scratch}/world")
    back = spark.read.schema(df.schema).options(
        header="true", ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false"
    ).csv(f"{scratch}/world")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    parts = world.recovery_by_region(spark, tables, f"{scratch}/regions")
    back = spark.read.options(header="true").csv(f"{scratch}/regions")
    assert back.count() == parts.count()
    assert {r.region for r in back.select("region").distinct().collect()} == {
        r.region for r in parts.select("region").distinct().collect()}
