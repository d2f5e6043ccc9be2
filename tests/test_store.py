"""Stored tables: the report and run log of a match, re-runs, purges, retention and directory reloads."""

from __future__ import annotations

import glob
import os
from collections import Counter

from pyspark.sql import functions as F
from rollcall.plans import directory as directory_jobs
from rollcall.plans import reconcile as reconcile_jobs
from rollcall.plans import staging as staging_jobs
from rollcall.schemas import IDENTITIES, REPORT
from rollcall.sinks import store
from rollcall.sources.tables import read_table


def _bag(df, cols=None):
    return Counter(tuple(r) for r in (df.select(*cols) if cols else df).collect())


def test_report_written_by_run_and_logged(spark, odd_dir, scratch):
    report_dir, log_dir = os.path.join(scratch, "report"), os.path.join(scratch, "run_log")
    stored = reconcile_jobs.reconcile_staged(spark, odd_dir, report_dir=report_dir, run_log_dir=log_dir)
    computed = reconcile_jobs.reconcile_staged(spark, odd_dir)
    assert _bag(stored, computed.columns) == _bag(computed)

    log = spark.read.parquet(log_dir)
    runs = read_table(spark, odd_dir, "roster_entries").select("run_id").distinct().count()
    assert log.count() == runs == log.select("run_id").distinct().count()
    assert {r["stage"] for r in log.collect()} == {"Cruce"}
    levels = {(r["level"], r["message"]) for r in log.collect()}
    assert levels <= {("INFO", store.MATCH_DONE), ("ERROR", store.MATCH_EMPTY)}


def test_rerun_replaces_only_its_runs(spark, odd_dir, scratch):
    report_dir = os.path.join(scratch, "report")
    full = reconcile_jobs.reconcile_staged(spark, odd_dir, report_dir=report_dir)
    before = _bag(full)
    runs = sorted(r["run_id"] for r in full.select("run_id").distinct().collect())
    target = runs[0]
    # Re-run one run with only its enabled rows: its partition is replaced, the others stay.
    store.write_report(full.where((F.col("run_id") == target) & (F.col("status") == "Habilitado")), report_dir)
    after = spark.read.parquet(report_dir).select(*full.columns)
    kept_others = Counter({k: v for k, v in before.items() if k[0] != target})
    assert _bag(after.where(F.col("run_id") != target)) == kept_others
    assert _bag(after.where(F.col("run_id") == target)) == Counter(
        {k: v for k, v in before.items() if k[0] == target and k[7] == "Habilitado"})


def test_purge_removes_runs_and_keeps_the_rest(spark, odd_dir, scratch):
    entries = read_table(spark, odd_dir, "roster_entries")
    runs = sorted(r["run_id"] for r in entries.select("run_id").distinct().collect())
    wanted = [runs[0], runs[-1], "no-such-run"]
    staged_dest, report_dest = os.path.join(scratch, "staged"), os.path.join(scratch, "report")
    counts = {r["run_id"]: (r["staged_removed"], r["report_removed"]) for r in reconcile_jobs.purge_runs(
        spark, odd_dir, runs=wanted, staged_dest=staged_dest, report_dest=report_dest).collect()}
    assert counts["no-such-run"] == (0, 0)
    survivors = spark.read.parquet(staged_dest)
    assert survivors.where(F.col("run_id").isin(wanted)).count() == 0
    assert _bag(survivors, entries.columns) == _bag(entries.where(~F.col("run_id").isin(wanted)))
    assert counts[runs[0]][0] == entries.where(F.col("run_id") == runs[0]).count()
    report = reconcile_jobs.reconcile_staged(spark, odd_dir)
    assert spark.read.parquet(report_dest).count() == report.where(~F.col("run_id").isin(wanted)).count()


def test_load_snapshot_overwrites_directory_with_its_schema(spark, odd_dir, scratch):
    dest = os.path.join(scratch, "directory")
    spark.range(3).write.parquet(dest)
    loaded = directory_jobs.load_snapshot(spark, odd_dir, directory_dest=dest)
    assert loaded.schema.names == IDENTITIES.names
    assert [f.dataType for f in spark.read.parquet(dest).schema.fields] == [f.dataType for f in IDENTITIES.fields]
    assert loaded.count() == read_table(spark, odd_dir, "legacy_identities").count()


def test_runs_breaking_staging_limits_are_refused_whole(spark, odd_dir):
    violations = staging_jobs.check_constraints(spark, odd_dir)
    refused = {r["run_id"] for r in violations.select("run_id").distinct().collect()}
    accepted = staging_jobs.accepted_entries(spark, odd_dir)
    entries = read_table(spark, odd_dir, "roster_entries")
    assert refused
    assert accepted.where(F.col("run_id").isin(list(refused))).count() == 0
    assert accepted.count() == entries.where(~F.col("run_id").isin(list(refused))).count()


def test_an_empty_report_reads_back_empty(spark, scratch):
    report_dir = os.path.join(scratch, "empty-report")
    store.write_report(spark.createDataFrame([], store.REPORT), report_dir)
    assert store.read_report(spark, report_dir).count() == 0


def test_cleared_runs_are_written_by_several_tasks(spark, scratch):
    store.clear_runs(spark.createDataFrame([(f"r{n}",) for n in range(12)], "run_id string"), f"{scratch}/report", REPORT)
    files = glob.glob(f"{scratch}/report/run_id=*/part-*.parquet")
    assert len(files) == 12
    assert len({os.path.basename(file)[:10] for file in files}) > 1
    assert store.read_report(spark, f"{scratch}/report").isEmpty()
