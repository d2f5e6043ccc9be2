"""Latest progress per run as a Structured Streaming job.

The stream is aggregated per run with ``max(struct(seq, received_at, emitted_at, ...))``, so the
state is one row per run, kept without expiry, and an event that arrives late but carries a
higher ``seq`` still wins. Each micro-batch writes the complete state to the result table with
``foreachBatch``; a batch replayed after a failure rewrites the same rows, and a restart from the
checkpoint resumes from the stored state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.operators.progress import clamp_percent, latest_event_struct
from rollcall.session import scratch_path
from rollcall.sources.tables import stream_table, table_path


def progress_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read progress events as a stream with their declared schema from a file or a folder."""
    return stream_table(spark, path, "progress_events", max_files_per_trigger)


def latest_state(stream: DataFrame) -> DataFrame:
    return stream.groupBy("run_id").agg(F.max(latest_event_struct()).alias("e"))


def run_latest_progress(spark: SparkSession, source: str, result_path: str, checkpoint: str) -> None:
    """Run the stream until the source is drained (``availableNow``), keeping the result table."""

    def write(batch: DataFrame, _epoch: int) -> None:
        (batch.select("run_id", "e.seq", clamp_percent(F.col("e.percent")).alias("percent"),
                      "e.stage", "e.message", "e.emitted_at")
         .write.mode("overwrite").parquet(result_path))

    query = (latest_state(progress_stream(spark, source))
             .writeStream.outputMode("complete")
             .option("checkpointLocation", checkpoint)
             .foreachBatch(write)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def latest_progress(spark: SparkSession, data_dir: str, result_path: str | None = None,
                    checkpoint: str | None = None) -> DataFrame:
    """Latest progress event per run, computed by the streaming job over the progress table."""
    result_path = result_path or scratch_path(spark, "latest-progress")
    checkpoint = checkpoint or scratch_path(spark, "latest-progress-checkpoint")
    run_latest_progress(spark, table_path(spark, data_dir, "progress_events"), result_path, checkpoint)
    return spark.read.parquet(result_path)
