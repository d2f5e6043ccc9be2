"""Jobs over progress notifications and the run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollcall.operators import progress as prg
from rollcall.plans.reconcile import DEFAULT_AS_OF
from rollcall.sources.tables import read_table


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "progress_events")


def latest_progress_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest event per run, read as a table (the streaming job's batch form)."""
    return prg.latest_progress(_events(spark, data_dir))


def stalled_runs(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, minutes: int = prg.STALL_MINUTES) -> DataFrame:
    """Runs whose latest event is unfinished, not an error, and older than ``minutes``."""
    return prg.stalled_runs(prg.latest_progress(_events(spark, data_dir)), as_of, minutes)


def run_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: distinct events, first and last emission and the span in seconds."""
    return prg.run_durations(_events(spark, data_dir))


def out_of_order_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, events that first arrived after a higher sequence number."""
    return prg.out_of_order_progress(_events(spark, data_dir))


def run_error_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and stage of the run log: error and info counts and the latest error."""
    return prg.run_error_digest(read_table(spark, data_dir, "run_log"))
