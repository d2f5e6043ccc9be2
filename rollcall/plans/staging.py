"""Jobs over the staged roster and the run log: checks, counters and maintenance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollcall.operators import staging as stg
from rollcall.plans.reconcile import DEFAULT_AS_OF, clean_roster
from rollcall.sinks import store
from rollcall.sources.tables import read_table


def _entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "roster_entries")


def extraction_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per staged run and file: rows processed, valid, invalid, heading rows, distinct usernames."""
    return stg.extraction_counters(_entries(spark, data_dir))


def roster_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per staged run: rows, rows with a username and rows with an email."""
    return stg.roster_completeness(_entries(spark, data_dir))


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows breaking the staging limits, one row per broken rule."""
    return stg.check_constraints(_entries(spark, data_dir))


def accepted_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staged rows of runs without any violation; runs with one are refused whole."""
    entries = _entries(spark, data_dir)
    return stg.refuse_runs(entries, stg.check_constraints(entries))


def earliest_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten earliest staged rows."""
    return stg.earliest_staged(_entries(spark, data_dir))


def staged_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """File positions staged more than once."""
    return stg.staged_duplicates(_entries(spark, data_dir))


def staged_rows_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows and runs per day of loading."""
    return stg.staged_rows_by_day(_entries(spark, data_dir))


def approx_distinct_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, an estimate of distinct staged usernames within about 1% relative error."""
    return stg.approx_distinct_accounts(_entries(spark, data_dir))


def approx_top_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, the ten most frequent email domains of staged rows."""
    return stg.top_domains(_entries(spark, data_dir))


def roster_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usernames added or removed against the previous run of the same file name."""
    return stg.roster_changes(clean_roster(_entries(spark, data_dir)))


def apply_retention(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, days: int = stg.RETENTION_DAYS,
                    dest_dir: str | None = None, report_dir: str | None = None) -> DataFrame:
    """Rows kept and removed per table by the retention window.

    With ``dest_dir`` the staged roster and the run log are rewritten there without the removed
    rows (as ``roster_entries`` and ``run_log``); with ``report_dir`` the stored report found
    there gets the same rule by generated_at, written to ``dest_dir``/report.
    """
    entries = _entries(spark, data_dir)
    log = read_table(spark, data_dir, "run_log")
    if dest_dir is not None:
        base = dest_dir.rstrip("/")
        store.write_version(stg.retention_split(entries, "loaded_at", as_of, days)[0], f"{base}/roster_entries")
        store.write_version(stg.retention_split(log, "logged_at", as_of, days)[0], f"{base}/run_log")
        if report_dir is not None:
            report = store.read_report(spark, report_dir)
            store.write_version(stg.retention_split(report, "generated_at", as_of, days)[0], f"{base}/report",
                                partition_by="run_id")
    return stg.retention_counts({"roster_entries": (entries, "loaded_at"), "run_log": (log, "logged_at")}, as_of, days)

