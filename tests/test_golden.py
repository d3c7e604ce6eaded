"""The standard reports on the hand-sized fixture, row order included."""

import decimal

import pytest

from fixture_panels import write_fixture
from panelkit.plans import us, world


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    folder = tmp_path_factory.mktemp("fixture")
    write_fixture(str(folder))
    return str(folder)


def test_active_cases_order_and_values(spark, tables):
    rows = [tuple(r) for r in world.active_cases(spark, tables).collect()]
    assert rows == [("US", 90), ("China", 12), ("Chad", 2), ("Peru", 1), ("Cuba", -2), ("Iran", None)]


def test_most_and_least_active(spark, tables):
    most = [r.Country for r in world.most_active(spark, tables).collect()]
    assert most == ["US", "China", "Chad", "Peru", "Cuba", "Iran"]
    least = [tuple(r) for r in world.least_active(spark, tables).collect()]
    assert least == [("Chad", 2), ("China", 12), ("US", 90)]


def test_recovery_world(spark, tables, scratch):
    df = world.recovery_world(spark, tables, output_dir=f"{scratch}/world")
    rows = {r.country_region: r for r in df.collect()}
    assert list(rows) == ["Chad", "China", "Cuba", "Iran", "Peru", "US"]
    expect = {"US": (100, 0, 0, 100), "China": (15, 16, -21, 10), "Chad": (3, 0, 0, 3),
              "Peru": (2, 0, 0, 2), "Cuba": (-1, 0, 0, -1), "Iran": (5, None, None, None)}
    for name, (jan, feb, mar, total) in expect.items():
        r = rows[name]
        assert (r.Jan20_rc, r.Feb20_rc, r.Mar20_rc, r.Progress_by_April) == (jan, feb, mar, total)
        assert all(r[c] == 0 for c in df.columns[4:17])


def test_recovery_slices_are_exact_name_matches(spark, tables, scratch):
    asia = [r.country_region for r in world.recovery_asia(spark, tables, f"{scratch}/asia").collect()]
    assert asia == ["China"]
    mid = [r.country_region for r in world.recovery_middle_east(spark, tables, f"{scratch}/me").collect()]
    assert mid == ["Iran"]
    by_region = world.recovery_by_region(spark, tables, f"{scratch}/regions")
    assert sorted((r.region, r.country_region) for r in by_region.collect()) == [
        ("Africa", "Chad"), ("Asia", "China"), ("Middle East", "Iran"),
        ("North America", "Cuba"), ("South America", "Peru"),
    ]


def test_state_death_rates(spark, tables):
    d = decimal.Decimal
    rows = [(r.STATE, r.AVG, r.MAR20, r.APR20, r.JUL20) for r in us.state_death_rates(spark, tables).collect()]
    assert rows == [
        ("Beta", d("6.000"), None, d("0.000"), None),
        ("Alpha", d("0.041"), d("0.063"), d("0.020"), d("0.500")),
        ("Gamma", d("0.000"), None, None, None),
        ("Delta", d("-0.100"), d("0.100"), d("-0.300"), None),
        ("Epsilon", None, None, None, None),
    ]


def test_missing_day_column_is_an_error(spark, tables):
    import datetime as dt

    with pytest.raises(ValueError):
        world.country_totals(spark, tables, as_of=dt.date(2021, 5, 3))


def test_same_results_with_ansi_on_and_off(spark, data_root):
    tables = f"{data_root}/odd"
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        results = {}
        for mode in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", mode)
            results[mode] = (
                [tuple(r) for r in us.state_death_rates(spark, tables).collect()],
                [tuple(r) for r in world.active_cases(spark, tables).collect()],
            )
        assert results["true"] == results["false"]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
