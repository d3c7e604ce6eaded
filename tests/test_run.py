"""The end-to-end run writes exactly what the individual reports return, and reruns cleanly."""

from panelkit.plans import run, us, world


def _read(spark, path, schema):
    return spark.read.schema(schema).options(
        header="true", ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false"
    ).csv(path)


def test_run_outputs_equal_reports(spark, data_root, scratch):
    tables = f"{data_root}/odd"
    out = f"{scratch}/run"
    first = {r.output: r.rows for r in run.analysis_run(spark, tables, out).collect()}
    second = {r.output: r.rows for r in run.analysis_run(spark, tables, out).collect()}
    assert first == second
    reports = {
        "most_active": world.most_active(spark, tables),
        "least_active": world.least_active(spark, tables),
        "recovery_world": world.monthly_balance(spark, tables),
        "state_death_rates": us.state_death_rates(spark, tables),
    }
    for name, df in reports.items():
        written = _read(spark, f"{out}/{name}", df.schema)
        assert first[name] == df.count()
        assert sorted(map(tuple, written.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    regions = world.recovery_by_region(spark, tables, f"{scratch}/regions")
    assert first["recovery_by_region"] == regions.count()
