"""Merging and streaming the observation log: batches, order and restarts do not matter."""

import os
import shutil

import numpy as np
import pandas as pd
import pytest

from compare import assert_same_rows
from panelkit.operators.log import latest_versions, report_lines
from panelkit.plans import log
from panelkit.plans.log import country_totals_of_reports, merge_reports
from panelkit.session import claim_output
from panelkit.sources.tables import read_log
from panelkit.streaming import log_stream


def _split_log(source: str, folder: str, parts: int, seed: int = 0) -> list[str]:
    """Write the log's lines, shuffled, as ``parts`` files of a folder table; returns the file paths."""
    pdf = pd.read_parquet(source).sample(frac=1.0, random_state=seed)
    os.makedirs(folder, exist_ok=True)
    paths = []
    for i, chunk in enumerate(np.array_split(pdf, parts)):
        p = f"{folder}/part-{i:05d}.parquet"
        chunk.to_parquet(p, index=False)
        paths.append(p)
    return paths


def test_merge_in_any_batches_equals_one_shot(spark, data_root, scratch):
    src = f"{data_root}/odd"
    parts = _split_log(f"{src}/daily_reports.parquet", f"{scratch}/parts", 4, seed=1)
    table = f"{scratch}/current"
    for p in reversed(parts):
        merge_reports(spark, read_log(spark, f"{scratch}/parts", name=os.path.basename(p)[:-8]), table)
    merge_reports(spark, read_log(spark, src), table)
    want = latest_versions(report_lines(read_log(spark, src))).collect()
    assert_same_rows(log.current_reports(spark, table).collect(), want)


def test_compacted_table_goes_on_as_the_old_one(spark, data_root, scratch):
    src = f"{data_root}/odd"
    parts = [os.path.basename(p)[:-8] for p in _split_log(f"{src}/daily_reports.parquet", f"{scratch}/parts", 3, seed=3)]
    old, new = f"{scratch}/old", f"{scratch}/new"
    for p in parts[:2]:
        merge_reports(spark, read_log(spark, f"{scratch}/parts", name=p), old)
    before = log.current_reports(spark, old).collect()
    log.compact_reports(spark, old, new)
    assert_same_rows(log.current_reports(spark, new).collect(), before)
    assert spark.read.parquet(new).count() == len(before) < spark.read.parquet(old).count()
    for p in parts:
        merge_reports(spark, read_log(spark, f"{scratch}/parts", name=p), new)
    assert_same_rows(log.current_reports(spark, new).collect(), latest_versions(report_lines(read_log(spark, src))).collect())
    with pytest.raises(FileExistsError):
        log.compact_reports(spark, old, new)


def test_upsert_rerun_is_idempotent(spark, data_root, scratch):
    src = f"{data_root}/sf0.001"
    first = log.daily_report_upsert(spark, src, f"{scratch}/t").collect()
    second = log.daily_report_upsert(spark, src, f"{scratch}/t").collect()
    assert_same_rows(first, second)


def test_stream_in_batches_with_restart(spark, data_root, scratch):
    src = f"{data_root}/odd"
    tables = f"{scratch}/tables"
    staged = _split_log(f"{src}/daily_reports.parquet", f"{scratch}/staged", 5, seed=2)
    live = f"{tables}/daily_reports.parquet"
    os.makedirs(live)
    for p in staged[:3]:
        shutil.copy(p, live)
    out = f"{scratch}/stream"
    log_stream.streaming_country_daily_totals(spark, tables, out, max_files_per_trigger=1)
    for p in staged[3:]:
        shutil.copy(p, live)
    got = log_stream.streaming_country_daily_totals(spark, tables, out, max_files_per_trigger=1).collect()
    again = log_stream.streaming_country_daily_totals(spark, tables, out, max_files_per_trigger=1).collect()
    want = country_totals_of_reports(latest_versions(report_lines(read_log(spark, src)))).collect()
    assert_same_rows(got, want)
    assert_same_rows(again, want)


def test_stream_ingest_equals_batch_ingest(spark, data_root, scratch):
    src = f"{data_root}/odd"
    tables = f"{scratch}/tables"
    _split_log(f"{src}/daily_reports.parquet", f"{tables}/daily_reports.parquet", 3, seed=3)
    out = f"{scratch}/ingest"
    got = log_stream.streaming_log_ingest(spark, tables, out, max_files_per_trigger=1).collect()
    rerun = log_stream.streaming_log_ingest(spark, tables, out, max_files_per_trigger=1).collect()
    want = log.observation_log_ingest(spark, src, f"{scratch}/batch").collect()
    assert_same_rows(got, want)
    assert_same_rows(rerun, want)
    typed_and_quarantined = spark.read.parquet(f"{out}/table").count()
    assert typed_and_quarantined == read_log(spark, src).count()


def test_stream_update_volume(spark, data_root, scratch):
    src = f"{data_root}/odd"
    tables = f"{scratch}/tables"
    _split_log(f"{src}/daily_reports.parquet", f"{tables}/daily_reports.parquet", 3, seed=4)
    got = log_stream.streaming_update_volume(spark, tables, f"{scratch}/vol", max_files_per_trigger=1)
    total = got.agg({"lines": "sum"}).first()[0]
    from panelkit.functions.dates import parse_update_time
    want = read_log(spark, src).where(parse_update_time("last_update").isNotNull()).count()
    assert total == want
    hours = sorted(map(tuple, got.collect()))
    again = log_stream.streaming_update_volume(spark, tables, f"{scratch}/vol", max_files_per_trigger=1)
    assert sorted(map(tuple, again.collect())) == hours


def test_ingest_keeps_every_line(spark, data_root, scratch):
    src = f"{data_root}/odd"
    out = f"{scratch}/ingest"
    typed = log.observation_log_ingest(spark, src, out).count()
    quarantined = log.quarantine_table(spark, out).count()
    assert typed + quarantined == read_log(spark, src).count()
    assert quarantined > 0


def test_default_tables_are_kept_apart_per_source(spark, data_root):
    from compare import duck

    small, dirty = f"{data_root}/sf0.001", f"{data_root}/odd"
    log.daily_report_upsert(spark, small)
    got = log.daily_report_upsert(spark, dirty).collect()
    sql = open(f"{os.path.dirname(log.__file__)}/daily_report_upsert.sql").read()
    assert_same_rows(got, duck(dirty).execute(sql).fetchall())


def test_stopped_stream_loses_nothing(spark, data_root, scratch):
    """A stop after a batch was stored but before its progress was: the batch comes again."""
    src = f"{data_root}/odd"
    tables = f"{scratch}/tables"
    _split_log(f"{src}/daily_reports.parquet", f"{tables}/daily_reports.parquet", 3, seed=5)
    # One file's reports are stored already, though the stream does not know it.
    claim_output(spark, f"{scratch}/out")
    merge_reports(spark, read_log(spark, f"{tables}/daily_reports.parquet", name="part-00001"), f"{scratch}/out/reports")
    stored = spark.read.parquet(f"{scratch}/out/reports").inputFiles()
    got = log_stream.streaming_country_daily_totals(spark, tables, f"{scratch}/out", max_files_per_trigger=1).collect()
    replayed = log_stream.streaming_country_daily_totals(spark, tables, f"{scratch}/out", f"{scratch}/new_progress").collect()
    want = country_totals_of_reports(latest_versions(report_lines(read_log(spark, src)))).collect()
    assert_same_rows(got, want)
    assert_same_rows(replayed, want)
    assert set(stored) <= set(spark.read.parquet(f"{scratch}/out/reports").inputFiles())


def test_log_without_valid_lines_gives_an_empty_table(spark, data_root, scratch):
    log_lines = read_log(spark, f"{data_root}/odd").where("observation_date is null")
    merge_reports(spark, log_lines, f"{scratch}/empty")
    assert log.current_reports(spark, f"{scratch}/empty").collect() == []


def test_current_versions_use_hash_aggregation(spark, data_root):
    plan = latest_versions(report_lines(read_log(spark, f"{data_root}/odd")))._jdf.queryExecution().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan
