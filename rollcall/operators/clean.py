"""Cleaning and first-row deduplication of roster rows.

Dedup keeps the first row per key in file order. It is written as ``min(struct(order..., rest...))``
per key rather than as a window: the aggregate combines map-side, so a key that holds a large
share of the rows (all email-only rows of a run share the username '') is reduced before the
shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.text import clean_value, is_header_like


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  carry: Sequence[str] = ()) -> DataFrame:
    """One row per ``keys``: the row that is least by ``order`` (ties broken by ``carry``)."""
    fields = [c for c in list(order) + list(carry) if c not in keys]
    first = F.min(F.struct(*[F.col(c) for c in fields])).alias("_first")
    return df.groupBy(*keys).agg(first).select(*keys, *[F.col(f"_first.{c}").alias(c) for c in fields])


def clean_staged(entries: DataFrame, carry: Sequence[str] = ("source_file",)) -> DataFrame:
    """Clean staged roster rows the way the workbook reader does, then keep the first per username.

    Steps, in order: trim Unicode white space (null reads as ''), drop heading rows staged as
    data, fill an empty email with the username, drop rows with neither value, lower-case the
    email only, and keep the first row per (run_id, username), case-sensitive, by
    (table_no, row_no, loaded_at, email).

    Output: run_id, username, email, the columns of ``carry``, table_no, row_no, loaded_at.
    """
    u = clean_value("username")
    e = clean_value("email")
    rows = (entries
            .select("run_id", *carry, "table_no", "row_no", "loaded_at",
                    u.alias("username"), e.alias("raw_email"))
            .where(~is_header_like(F.col("username"), F.col("raw_email")))
            .withColumn("email", F.lower(F.when(F.col("raw_email") == "", F.col("username"))
                                          .otherwise(F.col("raw_email"))))
            .where(F.col("email") != ""))
    kept = first_per_key(rows, ["run_id", "username"], ["table_no", "row_no", "loaded_at", "email"],
                         carry)
    return kept.select("run_id", "username", "email", *carry, "table_no", "row_no", "loaded_at")
