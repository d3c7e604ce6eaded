"""Releases of a county panel against comparing all cells in Python, on small panels made up for the test."""

import datetime as dt
import random

from panelkit.plans import releases

DAYS = [dt.date(2020, 1, 30), dt.date(2020, 1, 31), dt.date(2020, 2, 1), dt.date(2020, 2, 29)]
ENDS = [dt.date(2020, 1, 31), dt.date(2020, 2, 29)]


def panel(spark, counties, days):
    schema = "uid long, province_state string, " + ", ".join(f"d_{d:%Y_%m_%d} int" for d in days)
    return spark.createDataFrame([(uid, state, *(cells.get(d) for d in days)) for uid, (state, cells) in counties.items()], schema)


def cells_of(counties, days):
    return {(uid, d): cells.get(d) for uid, (_, cells) in counties.items() for d in days}


def test_every_release_is_logged_and_totals_follow(spark, scratch):
    r = random.Random(4)
    store, totals = f"{scratch}/cells", f"{scratch}/totals"
    states = {uid: f"s{uid % 3}" for uid in range(12)}
    value = lambda: r.choice((None, 0, r.randrange(9)))
    before = {}
    for n, days in enumerate((DAYS[:2], DAYS[:3], DAYS, DAYS), 1):
        counties = {uid: (state, {d: value() for d in days}) for uid, state in states.items() if r.random() < 0.8}
        assert releases.load_release(panel(spark, counties, days), store) == n
        assert releases.load_release(panel(spark, counties, days), store) == n  # once more: nothing new
        now = cells_of(counties, days)
        got = {(x["uid"], x["obs_date"]): (x["old_value"], x["new_value"], x["change"]) for x in releases.cell_changes(spark, store, after=n - 1).collect()}
        every = {k: (before.get(k), now.get(k), "revised" if k in before else "added") for k in before | now}
        assert got == {k: v for k, v in every.items() if v[0] != v[1]}
        assert {(x["uid"], x["obs_date"]): x["value"] for x in releases.current_cells(spark, store).collect()} == now
        found = releases.refresh_state_totals(spark, store, totals, ENDS).where(f"release = {n}").collect()
        for x in found:
            own = [v for (uid, d), v in now.items() if states[uid] == x["province_state"] and d == x["month_end"] and v is not None]
            assert x["total"] == (sum(own) if own else None)
        assert sum(x["changes"] for x in found) == sum(k[1] in ENDS for k in got)
        before = now


def test_a_stopped_load_is_done_again(spark, scratch):
    store = f"{scratch}/cells"
    first, second = ({1: ("a", {DAYS[0]: n})} for n in (1, 2))
    releases.load_release(panel(spark, first, DAYS[:1]), store)
    # What a stop in the middle of writing leaves behind: a folder that Spark has not marked as complete.
    spark.range(3).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{store}/release=2")
    assert releases.last_release(spark, store) == 1
    assert releases.load_release(panel(spark, second, DAYS[:1]), store) == 2
    assert [tuple(x)[2:5] for x in releases.cell_changes(spark, store, after=1).collect()] == [(1, 2, "revised")]


def test_compaction_changes_no_result(spark, scratch):
    r = random.Random(7)
    plain, compacted = f"{scratch}/plain", f"{scratch}/compacted"
    rows = lambda df: sorted(map(tuple, df.collect()), key=str)
    for n in range(1, 6):
        counties = {uid: (f"s{r.randrange(2)}", {d: r.choice((None, 1, 2)) for d in DAYS}) for uid in range(9) if r.random() < 0.7}
        for store in (plain, compacted):
            assert releases.load_release(panel(spark, counties, DAYS), store) == n
        if n in (2, 4):
            assert releases.compact(spark, compacted) == n
            assert all(f"compacted={n}/" in f for f in releases.current_cells(spark, compacted).inputFiles())
        assert rows(releases.current_cells(spark, compacted)) == rows(releases.current_cells(spark, plain))
        assert rows(releases.cell_changes(spark, compacted)) == rows(releases.cell_changes(spark, plain))


def test_a_stopped_compaction_is_ignored(spark, scratch):
    store = f"{scratch}/cells"
    assert releases.compact(spark, store) == 0
    releases.load_release(panel(spark, {1: ("a", {DAYS[0]: 5})}, DAYS[:1]), store)
    # What a stop in the middle of writing leaves behind.
    spark.range(3).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{store}/compacted=1")
    assert releases.current_cells(spark, store).first()["value"] == 5
    assert releases.compact(spark, store) == 1
    assert [tuple(x) for x in releases.current_cells(spark, store).collect()] == [(1, "a", DAYS[0], 5)]


def test_a_table_in_one_piece_is_read_without_a_shuffle(spark, scratch):
    store = f"{scratch}/cells"
    for n in (1, 2):
        releases.load_release(panel(spark, {1: ("a", {DAYS[0]: n})}, DAYS[:1]), store)
        releases.compact(spark, store)
        now = releases.current_cells(spark, store)
        assert "Exchange" not in now._jdf.queryExecution().executedPlan().toString()
        assert [tuple(x) for x in now.collect()] == [(1, "a", DAYS[0], n)]


def test_more_cells_are_merged_by_more_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(releases, "CELLS_A_TASK", 20)
    store = f"{scratch}/cells"
    for n in (1, 2):
        releases.load_release(panel(spark, {uid: ("a", dict.fromkeys(DAYS, n)) for uid in range(40)}, DAYS), store)
    merged = spark.read.parquet(f"{store}/release=2-loading")
    assert merged.count() == 160 and len(merged.inputFiles()) > 8
    now = releases.current_cells(spark, store)
    assert now.rdd.getNumPartitions() == 17 and {x["value"] for x in now.collect()} == {2}
