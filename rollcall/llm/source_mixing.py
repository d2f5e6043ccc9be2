"""Mixing of sources to target weights by temperature.

Each source's weight is its share of all tokens raised to an exponent between 0 (all sources equal) and 1 (as they are). The
exponent is found by bisection, to meet an entropy of the weights or a limit on how often a source is repeated. The weights
become whole documents: every document of a source is used as often as its budget fills it wholly, and the rest of the budget
takes documents in the order of a random permutation, block by block, until it is spent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.session import materialize
from rollcall.sources.tables import read_table

MOST_REPEATS = 2.0
BLOCKS = 4_096  # blocks of each source's permutation
STEPS = 16  # exponents tried at once; four rounds narrow the exponent to 1/65,536


def token_count(text: Column) -> Column:
    """Tokens of a text, taken as one for every four bytes and one at least."""
    return F.greatest(F.ceil(F.coalesce(F.octet_length(text), F.lit(0)) / 4), F.lit(1)).cast("long")


def find_exponent(sources: DataFrame, entropy: float | None, most_repeats: float) -> float:
    """Largest exponent whose weights reach ``entropy`` (in nats), but at least the smallest that keeps to ``most_repeats``.

    ``sources`` has tokens per source. Both measures change in one direction with the exponent.
    """
    def narrow(meets, low: float, high: float) -> tuple[float, float]:
        """Bounds between which ``meets`` turns from false to true."""
        for _ in range(4):
            tried = [low + (high - low) * k / STEPS for k in range(1, STEPS)]
            row = sources.agg(*[meets(x).alias(str(k)) for k, x in enumerate(tried)]).first()
            low = max([low, *(x for x, ok in zip(tried, row, strict=True) if not ok)])
            high = min([high, *(x for x, ok in zip(tried, row, strict=True) if ok)])
        return low, high

    def few_repeats(x: float) -> Column:
        return F.pow(F.max("tokens") / F.min("tokens"), F.lit(1 - x)) <= most_repeats

    def too_even(x: float) -> Column:
        power = F.pow(F.col("tokens").cast("double"), F.lit(x))
        return F.log(F.sum(power)) - F.sum(power * F.log(power)) / F.sum(power) < entropy

    least = narrow(few_repeats, 0.0, 1.0)[1]
    return least if entropy is None else max(least, narrow(too_even, 0.0, 1.0)[0])


def plan_mix(docs: DataFrame, entropy: float | None, most_repeats: float, budget: float | None) -> DataFrame:
    """Per source: weight, whole (times that every document is used) and limit (share of the permutation used once more)."""
    rows = docs.select("source", token_count(F.col("text")).alias("tokens"), place(docs).alias("place"))
    blocks = rows.groupBy("source", F.floor(F.col("place") * BLOCKS).alias("block")).agg(F.sum("tokens").alias("tokens"))
    blocks = materialize(blocks, "mix-blocks")
    sources = blocks.groupBy("source").agg(F.sum("tokens").alias("tokens"))
    if sources.isEmpty():
        return sources.selectExpr("source", "0D weight", "0L whole", "0D limit")
    exponent = find_exponent(sources, entropy, most_repeats)
    power = F.pow(F.col("tokens").cast("double"), F.lit(exponent))
    total, scarce = sources.agg(F.sum(power), F.min(power / F.col("tokens"))).first()
    # Without a budget, the least repeated source is used once, so that no document is lost.
    budget = budget or total / scarce
    copies = F.lit(budget / total) * power / F.col("tokens")
    whole = F.floor(copies + 1e-9)
    sources = sources.select("source", (power / total).alias("weight"), whole.alias("whole"),
                             (F.greatest(copies - whole, F.lit(0.0)) * F.col("tokens")).alias("rest"))

    spent = F.sum("tokens").over(Window.partitionBy("source").orderBy("block"))  # at most BLOCKS rows per source
    last = blocks.withColumn("spent", spent).join(sources.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
    last = last.where("spent > rest and spent - tokens <= rest").select("source", "block", (F.col("rest") - F.col("spent") + F.col("tokens")).alias("left"))
    inside = rows.withColumn("block", F.floor(F.col("place") * BLOCKS)).alias("r").join(
        last.alias("l"), F.col("r.source").eqNullSafe(F.col("l.source")) & (F.col("r.block") == F.col("l.block")))
    inside = inside.select("r.source", "r.block", "place", "tokens", "left")
    inside = inside.withColumn("spent", F.sum("tokens").over(Window.partitionBy("source", "block").orderBy("place")))
    limits = inside.groupBy("source", "block").agg(F.min(F.when(F.col("spent") > F.col("left"), F.col("place"))).alias("limit"))
    limits = limits.select(F.col("source").alias("of"), F.coalesce("limit", (F.col("block") + 1) / BLOCKS).alias("limit"))
    planned = sources.join(limits, F.col("source").eqNullSafe(F.col("of")), "left").drop("of", "rest")
    return materialize(planned.withColumn("limit", F.coalesce("limit", F.lit(0.0))), "mix-plan")


def place(docs: DataFrame) -> Column:
    """A document's place in the random permutation of its source, from 0 to 1."""
    return F.pmod(F.xxhash64(docs["doc_id"], docs["text"], F.lit("mix")), F.lit(2**52)) / F.lit(float(2**52))


def mix_sources(docs: DataFrame, entropy: float | None = None, most_repeats: float = MOST_REPEATS, budget: float | None = None) -> DataFrame:
    """Repeat or leave out documents so that their sources reach the mixed weights.

    ``docs`` has doc_id, text and source. Returns all its columns, with one row per use of a document, and mix_copy (number of
    the use, from 1) and mix_weight (weight of its source); input columns of these names are replaced. ``entropy`` is the least
    entropy of the weights in nats, ``most_repeats`` the most times that a source may be used compared with the least used one;
    where they conflict, the latter holds. ``budget`` is the number of tokens wanted; without one, every document is used at
    least once. A null source is a source of its own; null texts count as one token; repeated rows are separate documents.
    """
    docs = docs.drop("mix_copy", "mix_weight")
    plan = plan_mix(docs, entropy, most_repeats, budget)
    plan = plan.select(*[F.col(c).alias(f"__mix_{c}") for c in plan.columns])
    copies = F.col("__mix_whole") + (place(docs) < F.col("__mix_limit")).cast("long")
    used = docs.join(plan, docs["source"].eqNullSafe(plan["__mix_source"])).withColumn("__mix_copies", copies).where("__mix_copies > 0")
    used = used.withColumn("mix_copy", F.explode(F.sequence(F.lit(1), F.col("__mix_copies").cast("int"))))
    return used.withColumn("mix_weight", F.col("__mix_weight")).select(*docs.columns, "mix_copy", "mix_weight")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` mixed by source, each source repeated twice at most, in the order in which a training run reads them."""
    mixed = mix_sources(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "source", "mix_copy", "mix_weight", F.xxhash64("doc_id", "mix_copy").alias("read_order"))
