"""Scan the stored tables: Parquet files or folders, streams of their files, and live tables over JDBC."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.schemas import TABLES
from rollcall.session import path_exists


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Path of table ``name`` in ``data_dir``, on any file system: ``<name>.parquet`` if present, else ``<name>``."""
    base = data_dir.rstrip("/")
    candidate = f"{base}/{name}.parquet"
    return candidate if path_exists(spark, candidate) else f"{base}/{name}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, so that filters and projections reach the scan."""
    reader = spark.read
    schema = TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(spark, data_dir, name))


def stream_table(spark: SparkSession, path: str, name: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a Parquet table as a stream of its files, with the declared schema of ``name``.

    A folder is watched as it is; new files in it are new rows. A table stored as one file is
    watched through a name filter on its folder.
    """
    reader = spark.readStream
    schema = TABLES.get(name) if name else None
    if schema is not None:
        reader = reader.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isfile(path):
        folder, base = os.path.split(path)
        return reader.option("pathGlobFilter", base).parquet(folder)
    return reader.parquet(path)


def read_jdbc_table(spark: SparkSession, url: str, table: str, name: str | None = None,
                    partition_column: str = "id", num_partitions: int | None = None,
                    properties: dict | None = None) -> DataFrame:
    """Read a live database table over JDBC in parallel ranges of ``partition_column``.

    The column's bounds come from one small query; Spark then issues ``num_partitions`` range
    queries (default: the session's default parallelism), so no single connection reads the
    whole table. Columns are cast to the declared schema of ``name`` when it is one of the
    stored tables, so a live directory reads exactly as its Parquet snapshot does.
    """
    props = dict(properties or {})
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}) bounds",
        properties=props).first()
    if bounds is None or bounds["lo"] is None:
        df = spark.read.jdbc(url, table, properties=props)
    else:
        parts = num_partitions or spark.sparkContext.defaultParallelism
        df = spark.read.jdbc(url, table, column=partition_column, lowerBound=int(bounds["lo"]),
                             upperBound=int(bounds["hi"]) + 1, numPartitions=parts, properties=props)
    schema = TABLES.get(name) if name else None
    if schema is None:
        return df
    present = {c.lower(): c for c in df.columns}
    return df.select(*[(F.col(present[f.name.lower()]) if f.name.lower() in present else F.lit(None))
                       .cast(f.dataType).alias(f.name) for f in schema.fields])
