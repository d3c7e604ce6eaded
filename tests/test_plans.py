"""Physical plans: pruned scans, no Python rows in the core reports, shuffle-free county series."""

import contextlib
import io

from panelkit.plans import daily, us, world


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_snapshot_reads_one_day_column(spark, data_root):
    text = plan_text(world.most_active(spark, f"{data_root}/sf0.001"))
    schemas = [line for line in text.splitlines() if "ReadSchema" in line]
    assert schemas
    for line in schemas:
        assert "d_2021_05_02" in line and "d_2021_05_01" not in line
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_growth_fit_reads_its_own_days(spark, data_root):
    text = plan_text(daily.growth_rate_fit(spark, f"{data_root}/sf0.001", days=3))
    schemas = [line for line in text.splitlines() if "ReadSchema" in line]
    assert schemas and all(line.count("d_20") == 4 and "d_2021_04_29" in line for line in schemas)


def test_recovery_reads_month_ends_only(spark, data_root, scratch):
    from panelkit.plans.world import monthly_balance

    text = plan_text(monthly_balance(spark, f"{data_root}/sf0.001"))
    for line in (line for line in text.splitlines() if "ReadSchema" in line):
        assert "d_2020_01_31" in line and "d_2020_01_30" not in line


def test_region_filter_reaches_the_scan(spark, data_root):
    from pyspark.sql import functions as F

    from panelkit.operators.selection import in_region
    from panelkit.plans.world import monthly_balance

    df = monthly_balance(spark, f"{data_root}/sf0.001").where(in_region(F.col("country_region"), "Asia"))
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(country_region), In(country_region" in text


def test_county_series_need_no_window(spark, data_root):
    text = plan_text(us.county_daily_new_cases(spark, f"{data_root}/sf0.001"))
    assert "Window" not in text


def test_country_windows_are_partitioned(spark, data_root):
    text = plan_text(daily.rolling_7day_new_cases(spark, f"{data_root}/sf0.001"))
    assert "Window" in text
    assert "SinglePartition" not in text


def test_state_rates_have_no_python(spark, data_root):
    text = plan_text(us.state_death_rates(spark, f"{data_root}/sf0.001"))
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text
