"""A training corpus from raw documents: harmless, unique, free of benchmark items, mixed by source, and tokenized.

Each stage takes (spark, docs, data_dir) and works on all documents that the stage before it kept. ``data_dir`` holds the tables
that a stage needs besides them. All stages but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.benchmark_leaks import benchmark_leaks
from rollcall.llm.near_duplicates import near_duplicates
from rollcall.llm.source_mixing import mix_sources
from rollcall.llm.token_files import tokenize_documents
from rollcall.llm.toxicity import TOXIC_FROM, is_held_out, score_toxicity, train_on_labels
from rollcall.session import materialize
from rollcall.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the classifier doesn't reject; it learns from the labels that are not held out."""
    labels = read_table(spark, data_dir, "labels").where(~is_held_out(F.col("doc_id")))
    scored = score_toxicity(docs, train_on_labels(docs, labels))
    return scored.where(F.col("toxicity") < TOXIC_FROM).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, that of the smallest doc_id, of each group that shares 80 % of its five-word shingles."""
    copies = near_duplicates(docs, width=5, percent=80).where("not kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = benchmark_leaks(docs, read_table(spark, data_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document at least once, and those of small sources up to twice."""
    return mix_sources(docs).select(*docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token files of all documents, read back."""
    return tokenize_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_by_source),
    ("token files", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored before the next stage reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
