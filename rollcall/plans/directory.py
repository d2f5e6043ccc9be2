"""Jobs over the identity directory and its older export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollcall.operators import directory as dirops
from rollcall.schemas import IDENTITIES
from rollcall.sources.tables import read_table


def _identities(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "identities")


def active_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """People counted as active accounts by both status codes and an object id."""
    return dirops.active_directory(_identities(spark, data_dir))


def directory_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, active and terminated people."""
    return dirops.directory_census(_identities(spark, data_dir))


def sample_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five people, lowest ids first."""
    return dirops.sample_directory(_identities(spark, data_dir))


def directory_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emails and logins held by more than one person."""
    return dirops.key_collisions(_identities(spark, data_dir))


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current and the older directory snapshot in one schema, marked by source."""
    return dirops.conform_snapshots(_identities(spark, data_dir), read_table(spark, data_dir, "legacy_identities"))


def load_snapshot(spark: SparkSession, data_dir: str, directory_dest: str | None = None) -> DataFrame:
    """The older export conformed to the directory's schema.

    With ``directory_dest`` the directory table there is overwritten as a whole with it.
    """
    conformed = dirops.conform_legacy(read_table(spark, data_dir, "legacy_identities"))
    if directory_dest is None:
        return conformed
    conformed.write.mode("overwrite").parquet(directory_dest)
    return spark.read.schema(IDENTITIES).parquet(directory_dest)


def directory_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """People added, removed or changed between the older export and the current directory."""
    return dirops.snapshot_diff(read_table(spark, data_dir, "legacy_identities"), _identities(spark, data_dir))


def manager_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manager steps from each person to the top of the organisation."""
    return dirops.manager_chain(spark, _identities(spark, data_dir))

