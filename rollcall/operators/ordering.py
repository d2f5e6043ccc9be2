"""Number rows within groups in a total order without sending a whole group to one task.

A ``row_number()`` window partitioned by run puts every row of a run into one task, and one run
may hold a large share of the report. Instead the rows are range-partitioned on
(group, order...), sorted within partitions, and numbered from per-partition offsets: a small
table of (partition, group) counts whose prefix sums give each partition's first number.

The sorted partitions are checkpointed to the shared checkpoint folder first: partition ids and
row positions are then fixed, whereas adaptive execution may split or merge the partitions of a
shuffle read differently each time it is read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.session import checkpoint_root


def number_in_order(df: DataFrame, group: Sequence[str], order: Sequence[Column | str],
                    name: str = "position", start: int = 1,
                    num_partitions: int | None = None) -> DataFrame:
    """Add ``name`` = start, start+1, ... within each ``group`` following ``order``.

    ``group`` + ``order`` must be a total order (a key of ``df``), which makes the numbering
    deterministic, so a recomputed partition after a lost executor gets the same numbers.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    sort_cols = [F.col(g) for g in group] + order_cols
    parts = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_root(df.sparkSession)
    ranged = (df.repartitionByRange(parts, *sort_cols)
              .sortWithinPartitions(*sort_cols)
              .checkpoint(eager=True)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id()))
    counts = ranged.groupBy("_pid", *group).agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_m0"))
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    numbered = ranged.join(offsets.select("_pid", *group, "_off", "_m0"), ["_pid", *group])
    return (numbered
            .withColumn(name, F.lit(start) + F.col("_off") + F.col("_mid") - F.col("_m0"))
            .drop("_pid", "_mid", "_off", "_m0"))
