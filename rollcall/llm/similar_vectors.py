"""Near-duplicate embeddings by spherical-cap filters with structured random product codes.

A filter is a random unit direction; a vector passes the filters whose cosine with it exceeds a threshold. Close
vectors pass many common filters, so only vectors that share a filter are compared. The directions form a product code:
each is a codeword for the first half of the coordinates joined to one for the second half. A vector's filters are
then listed by scoring two short lists of codewords, although the code has their product as directions.

The code grows with the table, so that a filter holds about ``FILTER_ROWS`` vectors that are not close to each other.
Groups of close vectors fill their filters beyond that; such filters are compared block by block in several tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.sharing import share_group_pairs
from rollcall.llm.near_duplicates import spanning_links
from rollcall.llm.words import runs_of_key
from rollcall.operators.components import connected_components
from rollcall.session import materialize, ship_package
from rollcall.sources.tables import read_table

FILTERS_PER_VECTOR = 40  # mean number of filters that a vector passes
LEAST_FILTERS = 24  # a vector that passes fewer gets a lower threshold, as its close neighbours then do
FILTER_ROWS = 48  # mean number of vectors that pass a filter
BLOCK_VECTORS = 2_000  # vectors of one block of a crowded filter
SEED = 20_240_607


def codewords(dimensions: int, n: int, half: int) -> np.ndarray:
    """``n`` random codewords of length sqrt(1/2) for one half of the coordinates, the same in every task."""
    words = np.random.default_rng([SEED, half, dimensions]).standard_normal((n, dimensions))
    return words / np.linalg.norm(words, axis=1, keepdims=True) / math.sqrt(2)


def passed_filters(vectors: np.ndarray, n_words: int) -> list[np.ndarray]:
    """Filters that each unit vector passes, as sorted numbers below ``n_words`` squared."""
    d = vectors.shape[1]
    left, right = codewords(d - d // 2, n_words, 0), codewords(max(d // 2, 1), n_words, 1)
    first = vectors[:, : d - d // 2] @ left.T
    second = vectors[:, d - d // 2 :] @ right.T if d > 1 else np.zeros((len(vectors), n_words))
    # The cosine with a random direction is close to normal with variance 1 / d.
    least = NormalDist().inv_cdf(1 - min(0.4, FILTERS_PER_VECTOR / n_words**2)) / math.sqrt(d)
    out = []
    for a, b in zip(first, second, strict=True):
        order = np.argsort(-b)
        own_least = least
        while (count := np.searchsorted(-b[order], a - own_least, side="right")).sum() < LEAST_FILTERS:
            own_least -= 0.02
        row = np.repeat(np.arange(n_words), count)
        within = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        out.append(np.sort(row * n_words + order[within]))
    return out


def unit_length(vectors: np.ndarray) -> np.ndarray:
    """Vectors of one length as rows of length 1, in double precision."""
    rows = np.stack(vectors).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # else very large or small numbers overflow when squared
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def code_size(n_vectors: int) -> int:
    return max(24, math.ceil(math.sqrt(n_vectors * FILTERS_PER_VECTOR / FILTER_ROWS)))


def compare_filter(unit: pa.Table, cosine: float) -> pa.RecordBatch | None:
    """Of the vectors in one filter: the copies linked to each, and links that connect them.

    A pair that shares several filters is counted in the lowest of them alone.
    """
    vectors = unit_length(unit.column("embedding").to_numpy(zero_copy_only=False))
    ids, copies = unit.column("vec_id").to_numpy(), unit.column("copies").to_numpy()
    linked = vectors @ vectors.T >= cosine
    np.fill_diagonal(linked, False)
    if unit.column("low")[0].as_py() != unit.column("high")[0].as_py():
        block = unit.column("block").to_numpy()
        linked &= block[:, None] != block[None]
    some = np.flatnonzero(linked.any(axis=1))
    if not len(some):
        return None
    linked, ids, copies = linked[np.ix_(some, some)], ids[some], copies[some]
    here = unit.column("filter")[0].as_py() % 2**32
    earlier = [f[f < here] for f in unit.column("filters").take(some).to_numpy(zero_copy_only=False)]
    _, column = np.unique(np.concatenate(earlier), return_inverse=True)
    passes = np.zeros((len(ids), int(column.max(initial=-1)) + 1), np.float32)
    passes[np.repeat(np.arange(len(ids)), [len(f) for f in earlier]), column] = 1
    first_here = linked & (passes @ passes.T == 0)
    root = dict(spanning_links(linked, ids))
    return pa.RecordBatch.from_pydict({"vec_id": ids, "n_links": first_here @ copies, "low_id": [root.get(int(i), int(i)) for i in ids]})


def similar_vectors(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """Group vectors by cosine similarity, whatever their other columns hold.

    ``vectors`` has vec_id and embedding (array of numbers). Returns per input row: vec_id, n_links (other vectors with
    cosine >= ``cosine``), component_id (smallest vec_id reachable over links, itself included) and kept (vec_id is
    that smallest one). Vectors that are null, empty, zero or hold null or non-finite numbers are linked with nothing, and
    neither are vectors of different lengths. Equal vectors are merged before the search and counted in n_links. A
    null vec_id is linked with nothing, has no component and is kept; rows that repeat a vec_id with another vector
    share the links of all rows of this id.
    """
    ship_package(vectors.sparkSession)
    numbers = "float" if dict(vectors.dtypes)["embedding"] == "array<float>" else "double"
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast(f"array<{numbers}>"))
    usable = F.size("embedding") > 0
    usable &= F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable &= F.exists("embedding", lambda x: x != 0)
    rows = rows.withColumn("vector_key", F.when(usable & F.col("vec_id").isNotNull(), F.sha2(F.to_json("embedding"), 256)))
    equal = rows.where("vector_key is not null").groupBy("vector_key").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding"))
    equal = materialize(equal, "vectors")
    n_words = code_size(equal.count())

    def list_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arrays = batch.column("embedding").to_numpy(zero_copy_only=False)
            lengths = np.array([len(a) for a in arrays])
            for length in np.unique(lengths):
                at = np.flatnonzero(lengths == length)
                for some in np.array_split(at, math.ceil(len(at) / 1_000)):
                    passed = [f.astype(np.int32) for f in passed_filters(unit_length(arrays[some]), n_words)]
                    chosen = batch.take(pa.array(some))
                    yield pa.RecordBatch.from_arrays([*chosen.columns, pa.array(passed, pa.list_(pa.int32()))], names=[*chosen.schema.names, "filters"])

    listed = equal.select(F.col("first_id").alias("vec_id"), "copies", "embedding").mapInArrow(
        list_filters, f"vec_id long, copies long, embedding array<{numbers}>, filters array<int>")
    listed = listed.select("*", F.explode("filters").alias("passed"), F.lit(1).alias("one"))
    # Vectors of different lengths have filters of their own.
    listed = listed.withColumn("filter", F.size("embedding") * F.lit(2**32) + F.col("passed")).drop("passed")
    keys = ["filter", "low", "high"]
    units = share_group_pairs(listed, "filter", "vec_id", "one", BLOCK_VECTORS)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unit in runs_of_key(batches, keys):
            if unit.num_rows > 1 and (found := compare_filter(unit, cosine)) is not None:
                yield found

    found = units.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, "vec_id long, n_links long, low_id long")
    found = materialize(found, "vector-links")
    groups = connected_components(found.select(F.col("vec_id").alias("a"), F.col("low_id").alias("b")))
    near = found.groupBy(F.col("vec_id").alias("first_id")).agg(F.sum("n_links").alias("near_links"))
    out = rows.drop("embedding").join(equal.drop("embedding"), "vector_key", "left").join(near, "first_id", "left")
    out = out.join(groups.withColumnRenamed("id", "first_id"), "first_id", "left")
    out = out.withColumn("component_id", F.coalesce("component", "first_id", "vec_id"))
    links = F.coalesce("near_links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))
    return out.select("vec_id", links.cast("long").alias("n_links"), "component_id",
                      F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)).alias("kept"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of all ``embeddings`` with cosine of 0.95 or more."""
    return similar_vectors(read_table(spark, data_dir, "embeddings"))
