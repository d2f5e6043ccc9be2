"""Writers for the stored tables: the report, the run log, and rewritten table versions.

Tables are Parquet folders. The report is partitioned by run_id and written with dynamic
partition overwrite, so re-running some runs replaces exactly those runs' partitions and leaves
every other run untouched. Maintenance jobs (purge, retention) never delete in place: they write
the surviving rows as a new version of the table to a destination folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollcall.operators.match import as_timestamp
from rollcall.schemas import REPORT, RUN_LOG
from rollcall.session import materialize

# Stage name and messages of the matching step in the run log.
MATCH_STAGE = "Cruce"
MATCH_DONE = "Cruce completado exitosamente"
MATCH_EMPTY = "Error al ejecutar cruce de usuarios"


def by_run(df: DataFrame, one_row: bool = False) -> DataFrame:
    """Rows grouped by run before a partitioned write: few files per run, a large run split.

    Without it every task writes one file for each run it holds. The rebalance hint lets adaptive
    execution merge small runs into few tasks and split a run that holds a large share of the
    rows over several. With ``one_row`` each run has a single row. Making its file then takes
    longer than writing it, so runs are dealt over many tasks instead of merged by size.
    """
    if one_row:
        return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return df.hint("rebalance", "run_id")


def write_runs(df: DataFrame, path: str) -> None:
    """Replace the partitions of the runs present in ``df``, grouped with ``by_run``, under ``path``; other runs stay."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_id").parquet(path))


def replace_runs(rows: DataFrame, path: str, schema: StructType, runs: DataFrame | None = None, one_row: bool = False) -> None:
    """Replace the rows of ``runs``, or else of the runs present in ``rows``, in a table of ``schema``; other runs stay.

    A run of ``runs`` without rows is stored as one row that holds nothing but its run_id, which ``read_runs`` skips. So its earlier
    rows go, as they would not if nothing were written for it. ``one_row`` says that no run has more than one row.
    """
    rows = rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    if runs is not None:
        rows = materialize(rows, "runs")
        empty = runs.select("run_id").distinct().join(rows.select("run_id").distinct(), "run_id", "left_anti")
        empty = by_run(empty, one_row=True).select(*[F.col("run_id") if f.name == "run_id" else F.lit(None).cast(f.dataType).alias(f.name)
                                                      for f in schema.fields])
        write_runs(by_run(rows, one_row).unionByName(empty), path)
    else:
        write_runs(by_run(rows, one_row), path)


def clear_runs(runs: DataFrame, path: str, schema: StructType) -> None:
    """Remove all rows of ``runs`` from a table of ``schema``; the files of other runs are not touched."""
    replace_runs(runs.sparkSession.createDataFrame([], schema), path, schema, runs)


def read_runs(spark, path: str, schema: StructType) -> DataFrame:
    """A table written by ``replace_runs``, with its declared schema (an empty table has no data files to infer from).

    An empty run id is stored in the partition for missing values and comes back as it was, since no run id is null.
    """
    filled = next(f.name for f in schema.fields if not f.nullable and f.name != "run_id")
    stored = spark.read.schema(schema).parquet(path).where(F.col(filled).isNotNull())
    return stored.select(*[F.coalesce("run_id", F.lit("")).alias("run_id") if c == "run_id" else c for c in schema.names])


def write_report(report: DataFrame, path: str, runs: DataFrame | None = None) -> None:
    """Replace the report rows of ``runs``, or else of the runs present in ``report``; other runs stay."""
    replace_runs(report, path, REPORT, runs)


def read_report(spark, path: str) -> DataFrame:
    """The stored report."""
    return read_runs(spark, path, REPORT)


def match_log_rows(runs: DataFrame, report: DataFrame, as_of) -> DataFrame:
    """One run-log row per run: INFO when the match wrote rows, else ERROR with the reason.

    Every call gives new log ids, so that a re-run with the same ``as_of`` does not repeat those of the run before.
    """
    counts = report.groupBy("run_id").agg(F.count(F.lit(1)).alias("n"))
    logged = runs.select("run_id").distinct().join(counts, "run_id", "left")
    ok = F.coalesce(F.col("n"), F.lit(0)) > 0
    return logged.select(
        F.xxhash64("run_id", F.lit(MATCH_STAGE), F.lit(uuid.uuid4().hex)).alias("log_id"),
        "run_id",
        F.lit(MATCH_STAGE).alias("stage"),
        F.when(ok, F.lit(MATCH_DONE)).otherwise(F.lit(MATCH_EMPTY)).alias("message"),
        F.when(ok, F.lit("INFO")).otherwise(F.lit("ERROR")).alias("level"),
        as_timestamp(as_of).alias("logged_at"),
    )


def append_run_log(rows: DataFrame, path: str) -> None:
    """Append run-log rows; the log is never rewritten."""
    rows.select(*[F.col(f.name).cast(f.dataType) for f in RUN_LOG.fields]).write.mode("append").parquet(path)


def write_version(df: DataFrame, dest: str, partition_by: str | None = None) -> None:
    """Write ``df`` as a complete new table at ``dest`` (which must not be ``df``'s source)."""
    if partition_by:
        df = df.hint("rebalance", partition_by)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(dest)
