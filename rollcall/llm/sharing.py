"""Even sharing of large groups among tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def share_group_pairs(rows: DataFrame, group: str, member: str, weight: str, limit: int) -> DataFrame:
    """Deal the comparisons inside each group to tasks of bounded size.

    A group whose ``weight`` sums to more than ``limit`` is cut into blocks by a hash of ``member``, and each pair of
    blocks becomes one unit of work (``low``, ``high``); a small group is the single unit (0, 0). A unit with
    ``low`` = ``high`` compares all its rows, any other only rows of ``low`` with rows of ``high`` (column
    ``block``). So every pair of a group meets in exactly one unit. A null ``group`` is dropped.
    """
    sizes = rows.groupBy(group).agg(F.ceil(F.sum(weight) / F.lit(limit)).cast("int").alias("n_blocks"))
    dealt = rows.join(sizes, group).withColumn("n_blocks", F.greatest("n_blocks", F.lit(1)))
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64(member), F.col("n_blocks")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
    return dealt.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("other", "n_blocks")
