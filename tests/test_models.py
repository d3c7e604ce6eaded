"""Curve models against brute-force recomputations and made-up series."""

import datetime as dt

import numpy as np
import pandas as pd

from panelkit.operators.curves import discretized_gamma, logistic_fit


def test_logistic_fit_recovers_a_made_up_curve():
    # A made-up logistic series with known parameters.
    t = np.arange(200, dtype=float)
    k, r, t0 = 5000.0, 0.08, 90.0
    c = np.round(k / (1 + np.exp(-r * (t - t0))))
    fk, fr, ft0, rmse = logistic_fit(t, c)
    assert abs(fk - k) / k < 0.05 and abs(fr - r) / r < 0.1 and abs(ft0 - t0) < 3
    assert rmse < 0.02 * k


def test_serial_interval_weights():
    w = discretized_gamma(4.7, 2.9, 20)
    assert len(w) == 20 and abs(sum(w) - 1) < 1e-12 and all(x >= 0 for x in w)
    mean = sum((i + 1) * x for i, x in enumerate(w))
    assert abs(mean - 4.7) < 0.3


def _panel(rows, days):
    """A world panel of running totals, made up for the test; a None stays NULL."""
    names = [f"d_{dt.date(2020, 1, 22) + dt.timedelta(days=i):%Y_%m_%d}" for i in range(days)]
    return [(None, name, None, None, *totals) for name, totals in rows], (
        "province_state string, country_region string, latitude double, longitude double, " + ", ".join(f"{n} int" for n in names))


def _write(spark, scratch, rows, days):
    for name in ("confirmed_global", "deaths_global", "recovered_global"):
        spark.createDataFrame(*_panel(rows, days)).write.mode("overwrite").parquet(f"{scratch}/{name}.parquet")


def test_report_follows_a_replaced_input(spark, scratch):
    from panelkit.plans import world

    for factor in (1, 5):
        _write(spark, scratch, [("Steady", [factor * (i + 1) for i in range(494)])], 494)
        spark.catalog.refreshByPath(scratch)
        found = world.recovery_world(spark, scratch, output_dir=f"{scratch}/out").first()
        assert found["country_region"] == "Steady"
    assert not spark.sparkContext._jsc.getPersistentRDDs()
