"""History of the directory over its reloads: what it held at any time.

The history is a table of changes, with one partition per load. A load compares the new snapshot with the directory as it was before
and stores only people who appeared, changed or disappeared. Earlier partitions are never written again, and a load that stopped
half-way can be repeated: it replaces its own partition. Versions with an end are derived when the history is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.operators.match import as_timestamp
from rollcall.schemas import IDENTITIES
from rollcall.session import materialize, path_exists

PERSON = IDENTITIES.names
# A change holds the person from then on, or just the id of one who is ``gone``. Each load also has a row without an id.
CHANGES = T.StructType([*[T.StructField(f.name, f.dataType) for f in IDENTITIES.fields], T.StructField("gone", T.BooleanType()),
                        T.StructField("valid_from", T.TimestampNTZType())])


def read_changes(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CHANGES).parquet(path)


def as_versions(changes: DataFrame) -> DataFrame:
    """One row per version of a person, with valid_from and valid_to; the latter is excluded, and null while the version holds."""
    end = F.lead("valid_from").over(Window.partitionBy("id").orderBy("valid_from"))
    return changes.where("id is not null").withColumn("valid_to", end).where("not gone").select(*PERSON, "valid_from", "valid_to")


def directory_history(spark: SparkSession, path: str) -> DataFrame:
    """All versions of all people in the history at ``path``."""
    return as_versions(read_changes(spark, path))


def directory_at(spark: SparkSession, path: str, at) -> DataFrame:
    """The directory as it was at a time: the snapshot loaded last by then, empty before the first load."""
    return as_versions(read_changes(spark, path).where(F.col("valid_from") <= as_timestamp(at))).where("valid_to is null").select(*PERSON)


def record_snapshot(snapshot: DataFrame, path: str, at) -> None:
    """Load a full snapshot of the directory, with one row per id, into the history at ``path`` as of ``at``.

    Values are compared exactly, and nulls are equal. An unchanged snapshot adds and ends no version. The latest load can be repeated,
    with the same or another snapshot; a time before it is refused, since later loads were compared with what was known then.
    """
    spark, moment = snapshot.sparkSession, as_timestamp(at)
    changes = read_changes(spark, path) if path_exists(spark, path) else spark.createDataFrame([], CHANGES)
    if not changes.where(F.col("valid_from") > moment).isEmpty():
        raise ValueError(f"the history has loads after {at}")
    held = as_versions(changes.where(F.col("valid_from") < moment)).where("valid_to is null")
    old = held.select("id", F.struct(*PERSON).alias("old"))
    new = snapshot.select(*[F.col(f.name).cast(f.dataType) for f in IDENTITIES.fields]).select("id", F.struct(*PERSON).alias("new"))
    differs = old.join(new, "id", "full_outer").where(~F.col("old").eqNullSafe(F.col("new")))
    changed = differs.select("id", *[F.col(f"new.{c}").alias(c) for c in PERSON if c != "id"], F.col("new").isNull().alias("gone"))
    load = spark.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in CHANGES.fields if f.name != "valid_from"])
    rows = materialize(changed.unionByName(load), "directory-changes").withColumn("valid_from", moment)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("valid_from").parquet(path)
