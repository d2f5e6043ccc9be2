"""Near-duplicate documents by SuperMinHash signatures, banding, exact verification and union-find grouping.

Two documents are linked when the Jaccard similarity of their word-shingle sets reaches a threshold. Groups are the
connected components of these links.

1. Every document gets its shingle set and a SuperMinHash signature. Documents with equal sets are merged at once.
2. Signature rows are cut into bands. Documents that share a band form a candidate group; only the group is kept, as
   links to its smallest id, so a crowded band costs one row per document.
3. Each candidate group's documents are compared on their full sets. Groups beyond a size are compared block by
   block in several tasks. Each task returns a spanning forest of the links it found, never the pairs.
4. The forests are joined into components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.sharing import share_group_pairs
from rollcall.llm.words import WordIds, mix, portions, runs_of_key
from rollcall.operators.components import connected_components
from rollcall.session import materialize, ship_package
from rollcall.sources.tables import read_table

SIGNATURE_SIZE = 144
MISS_CHANCE = 1e-4  # accepted chance that a pair exactly at the threshold shares no band
TASK_SHINGLES = 600_000  # shingles of one block of a candidate group
LEAST_WEIGHT = 400  # shingles that a document counts as at least, which bounds the documents of a block to 1,500
EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def shingle_set(words: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct identifiers of the runs of ``width`` words; fewer words count as one run."""
    if not len(words):
        return words
    width = min(width, len(words))
    out = np.zeros(len(words) - width + 1, np.uint64)
    for k in range(width):
        out = mix(out + words[k : len(words) - width + 1 + k] + np.uint64(k + 1))
    return np.unique(out)


def signatures(items: np.ndarray, owner: np.ndarray, n_owners: int, size: int = SIGNATURE_SIZE) -> np.ndarray:
    """SuperMinHash signatures of many sets at once, one row of ``size`` values per set.

    Each item draws a random permutation of the slots. At level ``k`` it offers the value ``k`` plus a random
    fraction to the ``k``-th slot of its permutation, and each slot keeps its smallest offer. Offers of a later level
    are larger than all earlier ones, so a set whose slots are all filled needs no further level: sets of many items
    stop after one or two. The permutations are drawn by Fisher-Yates swaps, of which only those made are kept.
    """
    out = np.full(n_owners * size, EMPTY)
    swaps: list[np.ndarray] = []
    for level in range(size):
        if not len(items):
            break
        draw = mix(items + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64))
        chosen = (((draw >> np.uint64(32)) * np.uint64(size - level)) >> np.uint64(32)).astype(np.int64) + level
        slot = chosen
        for earlier in range(level - 1, -1, -1):
            slot = np.where(swaps[earlier] == slot, earlier, slot)
        swaps.append(chosen)
        np.minimum.at(out, owner * size + slot, (np.uint64(level) << np.uint64(32)) | (draw & np.uint64(0xFFFFFFFF)))
        open_sets = (out.reshape(n_owners, size) == EMPTY).any(axis=1)[owner]
        items, owner, swaps = items[open_sets], owner[open_sets], [s[open_sets] for s in swaps]
    return out.reshape(n_owners, size)


def band_rows(percent: float) -> int:
    """Most signature rows per band for which a pair at the threshold is missed with at most ``MISS_CHANCE``."""
    fits = [r for r in range(1, 13) if (1 - (percent / 100) ** r) ** (SIGNATURE_SIZE // r) <= MISS_CHANCE]
    return max(fits, default=1)


def sketch_documents(docs: DataFrame, width: int, percent: float) -> DataFrame:
    """(doc_id, n_shingles, set_key, bands) of every document; set_key and bands are null for an empty set."""
    rows = band_rows(percent)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = WordIds()
        for batch in portions(batches, "text"):
            sets = [shingle_set(ids.of((t or "").encode().lower().split()), width) for t in batch.column("text").to_pylist()]
            sizes = np.array([len(s) for s in sets])
            values = signatures(np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes), len(sets))
            bands = np.full((len(sets), SIGNATURE_SIZE // rows), np.uint64(0))
            bands += np.arange(1, bands.shape[1] + 1, dtype=np.uint64)
            for r in range(rows):
                bands = mix(bands + values[:, r::rows][:, : bands.shape[1]])
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"),
                "n_shingles": pa.array(sizes, pa.int64()),
                "set_key": pa.array([xxhash.xxh3_128_hexdigest(s.tobytes()) if len(s) else None for s in sets], pa.string()),
                "bands": pa.array([b if n else None for b, n in zip(bands.view(np.int64), sizes, strict=True)], pa.list_(pa.int64())),
            })

    plain = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return plain.mapInArrow(sketch, "doc_id long, n_shingles long, set_key string, bands array<long>")


def forest(sets: list[np.ndarray], ids: np.ndarray, sides: np.ndarray | None, percent: float) -> list[tuple[int, int]]:
    """Links (larger id, smaller id) that connect the sets as all links of the threshold do.

    With ``sides`` only sets of different sides are compared.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets], np.float64)
    owner = np.repeat(np.arange(n), sizes.astype(np.int64))
    _, item, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times > 1
    column = np.cumsum(shared) - 1
    keep = shared[item]
    owner, item = owner[keep], column[item[keep]]
    order = np.argsort(item, kind="stable")
    owner, item = owner[order], item[order]
    common = np.zeros((n, n), np.float32)
    step = max(1, 16_000_000 // n)
    for low in range(0, int(shared.sum()), step):  # a slice of the shared shingles at a time bounds the memory
        a, b = np.searchsorted(item, (low, low + step))
        if b > a:
            present = np.zeros((n, int(item[b - 1]) - low + 1), np.float32)
            present[owner[a:b], item[a:b] - low] = 1
            common += present @ present.T
    linked = np.empty((n, n), bool)
    for row in range(n):
        linked[row] = 100.0 * common[row] >= percent * (sizes[row] + sizes - common[row])
        if sides is not None:
            linked[row] &= sides != sides[row]
    return spanning_links(linked, ids)


def spanning_links(linked: np.ndarray, ids: np.ndarray) -> list[tuple[int, int]]:
    """A star of links around the smallest id of each connected group of a symmetric 0/1 matrix."""
    left = np.ones(len(ids), bool)
    out = []
    for root in np.argsort(ids, kind="stable"):
        if not left[root]:
            continue
        left[root] = False
        front = np.array([root])
        while len(front):
            front = np.flatnonzero(linked[front].any(axis=0) & left)
            left[front] = False
            out += [(int(i), int(ids[root])) for i in ids[front]]
    return out


def near_duplicates(docs: DataFrame, width: int = 3, percent: float = 85) -> DataFrame:
    """Group near-duplicate documents.

    ``docs`` has doc_id and text; other columns are ignored. Words are cut at ASCII white space and A-Z lower-cased.
    Documents with 100 * |intersection| >= ``percent`` * |union| of their sets of ``width``-word shingles are linked; a
    shorter document has its whole word sequence as its one shingle. Returns per input row: doc_id, n_shingles,
    component_id (smallest doc_id reachable over links, itself included) and kept (doc_id is that smallest one).
    Null and blank texts have no shingles and are linked with nothing. Rows with the same doc_id count as one
    document in the links. A null doc_id is linked with nothing, has no component and is kept.
    """
    spark = docs.sparkSession
    ship_package(spark)
    sketches = materialize(sketch_documents(docs, width, percent), "sketches")
    known = sketches.where("set_key is not null and doc_id is not null")
    sets = materialize(known.groupBy("set_key").agg(F.min("doc_id").alias("first_id"), F.first("bands").alias("bands"),
                                                    F.first("n_shingles").alias("n_shingles")), "sets")

    banded = sets.select("first_id", F.explode("bands").alias("band"))
    crowded = banded.groupBy("band").agg(F.min("first_id").alias("low"), F.max("first_id").alias("high")).where("low < high")
    candidates = connected_components(banded.join(crowded, "band").select(F.col("first_id").alias("a"), F.col("low").alias("b")))
    members = candidates.union(candidates.select("component", "component")).distinct()

    links = verified_links(docs, sets, members, width, percent)
    found = connected_components(links)
    equal = sketches.join(sets.select("set_key", "first_id"), "set_key", "left")
    out = equal.join(found.withColumnRenamed("id", "first_id"), "first_id", "left")
    out = out.withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "first_id", "doc_id")))
    return out.select("doc_id", "n_shingles", "component_id",
                      F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))


def verified_links(docs: DataFrame, sets: DataFrame, members: DataFrame, width: int, percent: float) -> DataFrame:
    """Links (a, b) that connect each candidate group as its exact similarities do."""
    sized = members.join(sets.groupBy(F.col("first_id").alias("id")).agg(F.max("n_shingles").alias("n_shingles")), "id")
    sized = sized.withColumn("n_shingles", F.greatest("n_shingles", F.lit(LEAST_WEIGHT)))
    dealt = share_group_pairs(sized, "component", "id", "n_shingles", TASK_SHINGLES)
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string"))
    units = texts.join(dealt, "id").select("component", "low", "high", "block", "id", "text")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = WordIds()
        for unit in runs_of_key(batches, ["component", "low", "high"]):
            sets = [shingle_set(ids.of((t or "").encode().lower().split()), width) for t in unit.column("text").to_pylist()]
            crossed = unit.column("low")[0].as_py() != unit.column("high")[0].as_py()
            sides = unit.column("block").to_numpy() if crossed else None
            found = forest(sets, unit.column("id").to_numpy(), sides, percent)
            if found:
                yield pa.RecordBatch.from_pydict({"a": [a for a, _ in found], "b": [b for _, b in found]})

    keys = ["component", "low", "high"]
    return units.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, "a long, b long")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all ``documents``: three-word shingles, similarity of 85 percent."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
