"""Removal of lines that many sites share, such as licences, notices and menus.

A line's spread is the number of distinct sites that have it. It is estimated for every line by HyperLogLog sketches, which
merge by aggregation whatever the number of copies. Lines whose estimate is near the threshold are counted exactly.
Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.session import materialize
from rollcall.sources.tables import read_table

LEAST_SITES = 8
SKETCH_BITS = 12  # the estimate's standard error is about 1.6 %
NEAR = 0.1  # estimates within this share of the threshold are replaced by exact counts


def line_key(line: Column) -> Column:
    """Hash of a line without white space around it; null for a blank one."""
    plain = F.trim(F.translate(line, "\t\r", "  "))
    return F.when(plain != "", F.xxhash64(plain))


def remove_shared_lines(docs: DataFrame, site: str = "source", least_sites: int = LEAST_SITES) -> DataFrame:
    """Remove lines that ``least_sites`` or more distinct sites hold.

    ``docs`` has doc_id, text and the column that ``site`` names; other columns are ignored. Lines end at line feeds and are
    compared without white space around them. Blank lines stay. Returns per input row: doc_id, n_lines, n_removed and text, the
    kept lines as they were. A null text has no lines and stays null. A null site counts as no site, and a line of a null
    doc_id counts and can be removed like any other. Repeated rows are treated alike; an empty table gives an empty result.
    """
    keys = F.transform(F.split("text", "\n"), line_key)
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.col(site).cast("string").alias("site"), keys.alias("lines"))
    rows = materialize(rows.where("lines is not null"), "line-keys")
    lines = rows.select("site", F.explode("lines").alias("line")).where("line is not null and site is not null")

    # A line on so many sites occurs at least as often; all rarer lines need no sketch.
    frequent = lines.groupBy("line").count().where(F.col("count") >= least_sites).select("line")
    spread = lines.join(frequent, "line").groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"))
    near = F.abs(F.col("sites") - least_sites) <= F.greatest(F.lit(1.0), F.lit(NEAR * least_sites))
    spread = materialize(spread.withColumn("near", near), "line-spread")
    exact = lines.join(spread.where("near"), "line").groupBy("line").agg(F.countDistinct("site").alias("n")).where(F.col("n") >= least_sites)
    shared = spread.where(~F.col("near") & (F.col("sites") >= least_sites)).select("line").union(exact.select("line"))

    marked = rows.select("doc_id", "text_key", F.explode(F.array_distinct("lines")).alias("line")).join(shared, "line")
    marked = marked.groupBy("doc_id", "text_key").agg(F.collect_set("line").alias("shared"))
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    same = texts["doc_id"].eqNullSafe(marked["doc_id"]) & (texts["text_key"] == marked["text_key"])
    out = texts.join(marked, same, "left").select(texts["doc_id"], "text", "shared")
    kept = F.filter(F.split("text", "\n"), lambda line: ~F.coalesce(F.array_contains("shared", line_key(line)), F.lit(False)))
    out = out.withColumn("kept", F.when(F.col("shared").isNull(), F.split("text", "\n")).otherwise(kept))
    n_lines, n_kept = (F.when(F.col("text").isNull(), 0).otherwise(F.size(x)).cast("long") for x in (F.split("text", "\n"), F.col("kept")))
    return out.select("doc_id", n_lines.alias("n_lines"), (n_lines - n_kept).alias("n_removed"), F.array_join("kept", "\n").alias("text"))


def documents_without_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` without the lines that eight or more sources share."""
    return remove_shared_lines(read_table(spark, data_dir, "documents"))
