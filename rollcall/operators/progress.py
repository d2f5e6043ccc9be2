"""Operators over progress notifications and the run log.

Progress events arrive out of sequence order and sometimes twice. The latest event of a run is
the one with the highest ``seq`` (then the latest ``received_at``, then ``emitted_at``), never
the highest percent: a failure event sets the run back to 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.operators.match import as_timestamp

# Stages of the events that report a failed and a completed run.
ERROR_STAGE = "Error"
DONE_STAGE = "Completado"
# Default age after which an unfinished run counts as stalled, in minutes.
STALL_MINUTES = 10


def clamp_percent(c):
    return F.least(F.greatest(c, F.lit(0)), F.lit(100)).cast("int")


def latest_event_struct() -> F.Column:
    """The event as a struct ordered the way 'latest' is defined; ``max`` of it picks the latest."""
    return F.struct("seq", "received_at", "emitted_at", "percent", "stage", "message")


def latest_progress(events: DataFrame) -> DataFrame:
    """One row per run: its latest event, percent clamped to 0..100."""
    latest = events.groupBy("run_id").agg(F.max(latest_event_struct()).alias("e"))
    return latest.select("run_id", "e.seq", clamp_percent(F.col("e.percent")).alias("percent"),
                         "e.stage", "e.message", "e.emitted_at")


def completed_runs(events: DataFrame) -> DataFrame:
    """Runs (run_id) whose latest event reports their completion."""
    return latest_progress(events).where(F.col("stage") == DONE_STAGE).select("run_id")


def stalled_runs(latest: DataFrame, as_of, minutes: int = STALL_MINUTES) -> DataFrame:
    """Runs whose latest event is below 100 percent, not an error, and older than ``minutes``."""
    cutoff = as_timestamp(as_of) - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(minutes))
    return (latest.where((F.col("percent") < 100) & (F.col("stage") != ERROR_STAGE)
                         & (F.col("emitted_at") < cutoff))
            .select("run_id", "seq", "percent", "stage", "emitted_at"))


def run_durations(events: DataFrame) -> DataFrame:
    """Per run: distinct events, first and last emission time and the span in seconds."""
    spans = events.groupBy("run_id").agg(
        F.count_distinct("seq").alias("events"),
        F.min("emitted_at").alias("started_at"),
        F.max("emitted_at").alias("ended_at"),
    )
    micros = F.timestamp_diff("MICROSECOND", F.col("started_at"), F.col("ended_at"))
    return spans.withColumn("seconds", (micros / F.lit(1_000_000.0)).cast("double"))


def out_of_order_progress(events: DataFrame) -> DataFrame:
    """Per run, sequence numbers that first arrived after a higher one had arrived.

    First arrival is min(received_at) per (run, seq). A seq is late when the earliest first
    arrival among higher seqs of the run is earlier than its own.
    """
    arrivals = events.groupBy("run_id", "seq").agg(F.min("received_at").alias("first_arrival"))
    higher = Window.partitionBy("run_id").orderBy(F.col("seq").desc()).rowsBetween(Window.unboundedPreceding, -1)
    flagged = arrivals.withColumn("late", F.coalesce(F.min("first_arrival").over(higher) < F.col("first_arrival"),
                                                     F.lit(False)))
    return (flagged.groupBy("run_id")
            .agg(F.count(F.lit(1)).alias("events"), F.count_if("late").alias("late_events"))
            .where(F.col("late_events") > 0))


def run_error_digest(log: DataFrame) -> DataFrame:
    """Per (run, stage): errors, informational entries, first and last error and its message."""
    err = F.col("level") == "ERROR"
    return log.groupBy("run_id", "stage").agg(
        F.count_if(err).alias("errors"),
        F.count_if(F.col("level") == "INFO").alias("infos"),
        F.min(F.when(err, F.col("logged_at"))).alias("first_error_at"),
        F.max(F.when(err, F.col("logged_at"))).alias("last_error_at"),
        F.max(F.when(err, F.struct("logged_at", "log_id", "message"))).getField("message").alias("last_error"),
    )
