"""Operators over the identity directory and its older export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.schemas import IDENTITIES
from rollcall.session import materialize


def active_directory(directory: DataFrame) -> DataFrame:
    """People active by both status codes and holding a cloud object id; termination is ignored."""
    return (directory.where((F.col("cloud_status") == 1) & (F.col("status_code") == 1)
                            & F.col("cloud_object_id").isNotNull())
            .select("id", "email", "login", "upn", "terminated_at"))


def directory_census(directory: DataFrame) -> DataFrame:
    """Total people, active (no termination date) and terminated (any date)."""
    return directory.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("terminated_at").isNull()).alias("active"),
        F.count_if(F.col("terminated_at").isNotNull()).alias("terminated"),
    )


def sample_directory(directory: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` people with the lowest ids (a bounded top-k)."""
    return directory.orderBy("id").limit(n).select("id", "email", "login", "job_title", "terminated_at")


def key_collisions(directory: DataFrame) -> DataFrame:
    """Emails and logins (exact, '' included, nulls skipped) held by two or more people."""
    keys = directory.select(
        "id", F.explode(F.array(F.struct(F.lit("email").alias("key_type"), F.col("email").alias("key_value")),
                                F.struct(F.lit("login").alias("key_type"), F.col("login").alias("key_value")))).alias("k"))
    return (keys.select("id", "k.key_type", "k.key_value").where(F.col("key_value").isNotNull())
            .groupBy("key_type", "key_value")
            .agg(F.count(F.lit(1)).alias("holders"), F.sort_array(F.collect_list("id")).alias("ids"))
            .where(F.col("holders") >= 2))


def _flag(c: str):
    return F.when(F.col(c).isNull(), F.lit(None).cast("boolean")).otherwise(F.col(c) != 0)


def conform_legacy(legacy: DataFrame) -> DataFrame:
    """The older directory export in the directory's schema; omitted columns are null.

    Dates become midnight timestamps, decimal codes become bigint, decimal flags become booleans
    (non-zero is true).
    """
    mapped = {
        "hired_at": F.col("hired_on").cast("timestamp_ntz"),
        "terminated_at": F.col("terminated_on").cast("timestamp_ntz"),
        "legacy_user_code": F.col("legacy_user_code").cast("bigint"),
        "legacy_manager_code": F.col("legacy_manager_code").cast("bigint"),
        "status_code": F.col("status_code").cast("bigint"),
        "is_admin": _flag("is_admin"),
        "is_unit": _flag("is_unit"),
        "must_log_time": _flag("must_log_time"),
    }
    present = set(legacy.columns)
    cols = []
    for f in IDENTITIES.fields:
        if f.name in mapped:
            expr = mapped[f.name]
        elif f.name in present:
            expr = F.col(f.name)
        else:
            expr = F.lit(None)
        cols.append(expr.cast(f.dataType).alias(f.name))
    return legacy.select(*cols)


def conform_snapshots(current: DataFrame, legacy: DataFrame) -> DataFrame:
    """Both directory snapshots in one schema with a ``source`` column; nothing merged or dropped."""
    names = [f.name for f in IDENTITIES.fields]
    return (current.select(F.lit("current").alias("source"), *names)
            .unionByName(conform_legacy(legacy).select(F.lit("legacy").alias("source"), *names)))


def snapshot_diff(legacy: DataFrame, current: DataFrame) -> DataFrame:
    """People added, removed or changed (email, login, termination date) from old to new, by id."""
    old = legacy.select("id", F.col("email").alias("o_email"), F.col("login").alias("o_login"),
                        F.col("terminated_on").alias("o_term"))
    new = current.select("id", F.col("email").alias("n_email"), F.col("login").alias("n_login"),
                         F.to_date("terminated_at").alias("n_term"))
    joined = old.withColumn("_o", F.lit(True)).join(new.withColumn("_n", F.lit(True)), "id", "full_outer")
    diffs = F.filter(F.array(
        F.when(~F.col("o_email").eqNullSafe(F.col("n_email")), F.lit("email")),
        F.when(~F.col("o_login").eqNullSafe(F.col("n_login")), F.lit("login")),
        F.when(~F.col("o_term").eqNullSafe(F.col("n_term")), F.lit("terminated")),
    ), lambda x: x.isNotNull())
    empty = F.array().cast("array<string>")
    change = (F.when(F.col("_o").isNull(), F.lit("added"))
              .when(F.col("_n").isNull(), F.lit("removed"))
              .when(F.size(diffs) > 0, F.lit("changed")))
    return (joined.select("id", change.alias("change"),
                          F.when(F.col("_o").isNotNull() & F.col("_n").isNotNull(), diffs).otherwise(empty)
                          .alias("changed_fields"))
            .where(F.col("change").isNotNull()))


def manager_links(directory: DataFrame) -> DataFrame:
    """Each person (id, position_code) with the ``holder`` of its manager code, and whether it is at the ``top``.

    The holder of a position is its lowest id. A person is top when the manager code is null, 0, held by nobody or its own position.
    """
    people = directory.select("id", "position_code", "manager_code")
    holders = people.where(F.col("position_code").isNotNull()).groupBy("position_code").agg(
        F.min("id").alias("holder"))
    linked = people.join(holders.withColumnRenamed("position_code", "manager_code"), "manager_code", "left")
    is_top = (F.col("manager_code").isNull() | (F.col("manager_code") == 0) | F.col("holder").isNull()
              | (F.col("manager_code") == people["position_code"]))
    return linked.select("id", people["position_code"], "holder", is_top.alias("top"))


def manager_chain(spark: SparkSession, directory: DataFrame) -> DataFrame:
    """Steps from each person to the top of the organisation by manager codes, by pointer doubling.

    Everybody but top people points to the holder of their manager code (``manager_links``). Each
    round doubles the jump length, so a chain of depth d resolves in about log2(d) rounds. Only people
    without a result go into the next round. When a round resolves nobody, the rest lead into loops
    and get null.
    """
    linked = materialize(manager_links(directory), "manager-chain")
    resolved = linked.where("top").select("id", F.lit(0).alias("depth"), F.col("position_code").alias("top_position"))
    left = linked.where("not coalesce(top, false)").select("id", F.col("holder").alias("target"), F.lit(1).alias("dist"))
    while True:
        ends = resolved.select(F.col("id").alias("target"), "depth", "top_position")
        jumps = left.select(F.col("id").alias("target"), F.col("target").alias("next"), F.col("dist").alias("more"))
        stepped = materialize(left.join(ends, "target", "left").join(jumps, "target", "left"), "manager-chain")
        done = stepped.where(F.col("depth").isNotNull()).select("id", (F.col("dist") + F.col("depth")).alias("depth"), "top_position")
        left = stepped.where(F.col("depth").isNull()).select("id", F.col("next").alias("target"), (F.col("dist") + F.col("more")).alias("dist"))
        if done.isEmpty():
            break
        resolved = resolved.unionByName(done)
    loops = left.select("id", F.lit(None).cast("int").alias("depth"), F.lit(None).cast("int").alias("top_position"))
    return resolved.unionByName(loops).select("id", F.col("depth").cast("int"), F.col("top_position").cast("int"))
