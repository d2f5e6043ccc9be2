"""Reconcile uploads as they arrive, as a Structured Streaming job.

Uploads arrive either as new Parquet files of the ``uploads`` table or as raw files dropped in a
watched folder (``binaryFile``). Each micro-batch runs the whole upload pipeline (admit, route,
decode, layouts, read, match, label) on its files against the directory as it is when the batch
runs: the directory is re-read per batch, so a reload between batches is picked up.

Sinks, all written so that a batch replayed after a failure rewrites what it wrote before
(``foreachBatch`` is at-least-once):

- ``outcomes``: one row per file, partitioned by ``batch_id`` with dynamic partition overwrite;
- ``staged`` and ``report``: partitioned by ``run_id`` with dynamic partition overwrite, so a
  later upload of a run replaces the run's earlier rows and every other run stays;
- ``shared_accounts`` and ``shared_people``: the report rows by keys that very many people share, such as the
  blank email, as two tables to be joined. ``read_report`` gives them together with those in ``report``;
- ``progress``: events that tell how far each run of a batch got, appended meanwhile. ``latest_progress`` follows them; a replayed
  batch repeats them under the same sequence numbers;
- ``versions``: which upload each run holds, partitioned by ``batch_id``. An older upload that arrives late
  gets its outcome, but does not replace the rows of a newer one.

The stream itself is stateless (no aggregation across batches); the checkpoint only records
which files were consumed, so a restart resumes with the files not yet processed. The
intermediate tables a batch stores are removed when the batch ends, so the checkpoint folder
does not grow with the number of batches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.operators.match import as_timestamp, label_pairs, shared_pairs
from rollcall.plans.reconcile import DEFAULT_AS_OF
from rollcall.plans.uploads import reconcile_upload_frames
from rollcall.session import materialize, scratch_path, scratch_scope
from rollcall.sinks import store
from rollcall.sinks.progress import LOADED, READ, STEPS, RunProgress
from rollcall.sources.tables import read_table, stream_table, table_path
from rollcall.sources.uploads import MAX_UPLOAD_BYTES


def run_id_from_file(path: str, content: str) -> Column:
    """An upper-case UUID-shaped id hashed from a file's path and bytes.

    The same file dropped again gets the same run, so a retried upload replaces its own rows
    instead of adding a second run.
    """
    digest = F.upper(F.sha2(F.concat(F.encode(F.col(path), "UTF-8"), F.col(content)), 256))
    parts = [F.substring(digest, start, length) for start, length in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat_ws("-", *parts)


# The columns of a file as the binaryFile source reads it.
BINARY_FILE = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()), T.StructField("content", T.BinaryType()),
])


def folder_uploads(spark: SparkSession, folder: str, max_bytes: int = MAX_UPLOAD_BYTES,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of upload rows from raw files dropped in ``folder``.

    File names are taken from the path (percent-decoded). A file above ``max_bytes`` is not read; its
    row has no content, so that it is refused by size as an oversize upload is.
    """
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def rows(raw: DataFrame, content: Column) -> DataFrame:
        return raw.withColumn("_bytes", content).select(
            F.xxhash64("path", "modificationTime").alias("file_id"),
            run_id_from_file("path", "_bytes").alias("run_id"),
            F.url_decode(F.regexp_extract("path", r"([^/]*)$", 1)).alias("source_file"),
            F.col("length"),
            F.when(F.col("length") <= max_bytes, F.col("_bytes")).alias("content"),
            F.col("modificationTime").cast("timestamp_ntz").alias("uploaded_at"),
        )

    # The source skips files by length and leaves out an unused content column, so an oversize file is never opened.
    fitting = rows(reader.load(folder).where(F.col("length") <= max_bytes), F.col("content"))
    oversize = rows(reader.load(folder).where(F.col("length") > max_bytes), F.col("length").cast("string").cast("binary"))
    return fitting.unionByName(oversize)


# One outcome per file, with the micro-batch that produced it.
OUTCOMES = T.StructType([
    T.StructField("file_id", T.LongType()), T.StructField("run_id", T.StringType()),
    T.StructField("source_file", T.StringType()), T.StructField("total", T.LongType()),
    T.StructField("enabled", T.LongType()), T.StructField("inactive", T.LongType()),
    T.StructField("succeeded", T.BooleanType()), T.StructField("message", T.StringType()),
    T.StructField("batch_id", T.LongType()),
])


# The upload whose rows a run holds, with the time stamped on them and the micro-batch that wrote them.
VERSIONS = T.StructType([
    T.StructField("run_id", T.StringType()), T.StructField("uploaded_at", T.TimestampNTZType()),
    T.StructField("loaded_at", T.TimestampNTZType()), T.StructField("batch_id", T.LongType()),
])


# Roster rows whose key very many people share. The key also names the micro-batch, as the people are those of its directory.
SHARED_ACCOUNTS = T.StructType([
    T.StructField("run_id", T.StringType(), False), T.StructField("username", T.StringType()), T.StructField("email", T.StringType()),
    T.StructField("kind", T.StringType(), False), T.StructField("key", T.StringType()), T.StructField("generated_at", T.TimestampNTZType()),
])
SHARED_PEOPLE = T.StructType([
    T.StructField("shared_key", T.StringType()), T.StructField("directory_id", T.LongType()), T.StructField("matched_email", T.StringType()),
    T.StructField("matched_upn", T.StringType()), T.StructField("matched_terminated_at", T.TimestampNTZType()), T.StructField("batch_id", T.LongType()),
])


# Sequence numbers that one micro-batch may use.
EVENTS_PER_BATCH = 100
MSG_UNREADABLE = "No se pudo leer o cargar el archivo"


def _write_batch(df: DataFrame, batch_id: int, path: str) -> None:
    (df.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def _write_report(frames: dict[str, DataFrame], kept: DataFrame, clock, batch_id: int, out_dir: str) -> None:
    """Store the report rows of the runs in ``kept``, those of widely shared keys as accounts and people."""
    of_batch = F.lit(f"{batch_id}:")
    pairs, accounts = (frames[part].join(kept, "run_id", "left_semi") for part in ("pairs", "accounts"))
    asked = accounts.select(F.col("key").alias("shared_key")).distinct()
    people = frames["people"].join(asked, "shared_key", "left_semi").withColumn("shared_key", F.concat(of_batch, "shared_key"))
    _write_batch(people, batch_id, f"{out_dir}/shared_people")
    accounts = accounts.withColumns({"key": F.concat(of_batch, "key"), "generated_at": as_timestamp(clock)})
    store.replace_runs(accounts, f"{out_dir}/shared_accounts", SHARED_ACCOUNTS, kept)
    store.write_report(pairs, f"{out_dir}/report", kept)


def read_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """The whole report of the runs that have arrived, one row per pair."""
    accounts = store.read_runs(spark, f"{out_dir}/shared_accounts", SHARED_ACCOUNTS)
    people = spark.read.schema(SHARED_PEOPLE).parquet(f"{out_dir}/shared_people").drop("batch_id")
    shared = shared_pairs(accounts, people)
    return store.read_report(spark, f"{out_dir}/report").unionByName(label_pairs(shared, F.col("generated_at")))


def reconcile_batch(directory_path: str, out_dir: str, as_of=None):
    """The ``foreachBatch`` function: reconcile one batch of uploads and write its sinks under ``out_dir``.

    Rows are stamped with ``as_of``, or else with the time at which the batch first ran.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # The batch's intermediate tables are removed once its sinks are written.
        with scratch_scope(spark):
            identities = read_table(spark, directory_path, "identities")
            # An empty table first, so that it can be read in the first batch.
            spark.createDataFrame([], VERSIONS).write.mode("append").partitionBy("batch_id").parquet(f"{out_dir}/versions")
            versions = spark.read.schema(VERSIONS).parquet(f"{out_dir}/versions")
            before = versions.where(F.col("batch_id") == batch_id).select("loaded_at").first()
            clock = as_of or (before[0] if before else dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
            log = RunProgress(f"{out_dir}/progress", before=batch_id * EVENTS_PER_BATCH)
            runs = materialize(batch.select("run_id").distinct(), "runs")
            log.reach(runs, READ - 1)
            frames = reconcile_upload_frames(batch, identities, clock)
            held = versions.where(F.col("batch_id") < batch_id).groupBy("run_id").agg(F.max("uploaded_at").alias("held"))
            winners = frames["winners"].join(held, "run_id", "left")
            winners = materialize(winners.withColumn("late", F.coalesce(F.col("held") > F.col("uploaded_at"), F.lit(False))), "winners")
            late = winners.where("late").select("run_id")
            log.reach(runs, READ)
            log.fail(runs.join(winners, "run_id", "left_anti"), MSG_UNREADABLE)
            _write_batch(winners.where("not late").select("run_id", "uploaded_at", as_timestamp(clock).alias("loaded_at")),
                         batch_id, f"{out_dir}/versions")
            _write_batch(frames["outcomes"], batch_id, f"{out_dir}/outcomes")
            store.write_runs(store.by_run(frames["staged"].join(late, "run_id", "left_anti")), f"{out_dir}/staged")
            log.reach(winners.select("run_id"), LOADED)
            _write_report(frames, winners.where("not late").select("run_id"), clock, batch_id, out_dir)
            log.reach(winners.select("run_id"), len(STEPS))

    return run


def start_reconcile_stream(uploads: DataFrame, directory_path: str, out_dir: str, checkpoint: str,
                           as_of=None, available_now: bool = True, interval: str = "10 seconds"):
    """Start the stream; returns the running query.

    ``out_dir`` receives ``outcomes``, ``staged``, ``report`` and ``versions``; ``read_report`` reads the whole report. With ``available_now`` the
    query processes what is there and stops; otherwise it polls every ``interval``.
    """
    base = out_dir.rstrip("/")
    spark = uploads.sparkSession
    # An empty outcomes table first, so that it can be read before any file has arrived.
    spark.createDataFrame([], OUTCOMES).write.mode("append").partitionBy("batch_id").parquet(f"{base}/outcomes")
    writer = (uploads.writeStream
              .option("checkpointLocation", checkpoint)
              .foreachBatch(reconcile_batch(directory_path, base, as_of)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def reconcile_on_arrival(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         checkpoint: str | None = None, as_of=DEFAULT_AS_OF,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Reconcile the uploads table as a stream against the directory; returns the outcomes.

    Runs until every upload file present is processed, then reads back one outcome per file
    with the micro-batch that produced it.
    """
    out_dir = out_dir or scratch_path(spark, "arrival")
    checkpoint = checkpoint or scratch_path(spark, "arrival-checkpoint")
    uploads = stream_table(spark, table_path(spark, data_dir, "uploads"), "uploads", max_files_per_trigger)
    start_reconcile_stream(uploads, data_dir, out_dir, checkpoint, as_of).awaitTermination()
    return spark.read.schema(OUTCOMES).parquet(f"{out_dir.rstrip('/')}/outcomes")
