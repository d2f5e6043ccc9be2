"""Plan shapes: no nested loops, no Python in the cell readers, pruned scans and pushed filters."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from rollcall.operators import readers
from rollcall.operators.clean import clean_staged
from rollcall.operators.match import match_any_key
from rollcall.operators.report import case_only_misses
from rollcall.plans import people as people_jobs
from rollcall.plans import reconcile as reconcile_jobs
from rollcall.sources.tables import read_table

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsIn", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cell_readers_stay_in_the_jvm(spark, sf001):
    cells = read_table(spark, sf001, "roster_cells")
    plan = _plan(readers.extract_roster(cells))
    assert not [n for n in PYTHON_NODES if n in plan], plan


def test_match_plan_is_equi_joins_over_pruned_scans(spark, sf001):
    entries = read_table(spark, sf001, "roster_entries")
    identities = read_table(spark, sf001, "identities")
    plan = _plan(match_any_key(clean_staged(entries), identities))
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    assert "content_hash" not in plan
    assert "national_id" not in plan and "job_title" not in plan


def test_run_filter_reaches_the_scan(spark, sf001):
    entries = read_table(spark, sf001, "roster_entries")
    df = clean_staged(entries.where(F.col("run_id") == F.lit("X")))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(run_id), EqualTo(run_id,X)]" in plan, plan


def test_match_reads_the_roster_once(spark, scratch):
    spark.createDataFrame([("r", "a", "a@x.test")], "run_id string, username string, email string").write.parquet(f"{scratch}/roster")
    directory = spark.createDataFrame([(1, "a@x.test", "a", None, None)], "id bigint, email string, login string, upn string, terminated_at timestamp_ntz")
    plan = _plan(match_any_key(spark.read.parquet(f"{scratch}/roster"), directory))
    assert plan.count("FileScan parquet") == 1, plan


def test_misses_ignoring_case_are_found_from_stored_rows(spark, scratch):
    columns = "run_id string, username string, email string, directory_id bigint"
    spark.createDataFrame([("r", "Ana", "x@x.test", None), ("r", "bo", "b@x.test", 1)], columns).write.parquet(f"{scratch}/report")
    directory = spark.createDataFrame([(7, None, "aNA")], "id bigint, email string, login string")
    found = case_only_misses(spark.read.parquet(f"{scratch}/report"), directory)
    assert f"{scratch}/report" not in _plan(found)
    assert [tuple(r) for r in found.collect()] == [("r", "Ana", 7, "login")]


@pytest.mark.parametrize("job", [people_jobs.suggest_people, reconcile_jobs.account_history, reconcile_jobs.mixed_status_accounts])
def test_jobs_move_only_the_fields_of_people_that_they_need(spark, odd_dir, job):
    assert "matched_terminated_at" not in _plan(job(spark, odd_dir))


def test_the_report_is_matched_without_storing_the_cleaned_roster(spark, odd_dir):
    root = spark.sparkContext.getCheckpointDir().replace("file:", "")
    before = set(os.listdir(root))
    reconcile_jobs.mixed_status_accounts(spark, odd_dir)
    assert not [name for name in set(os.listdir(root)) - before if name.startswith("clean-roster")]
