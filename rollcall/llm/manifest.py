"""Merkle manifest of a dataset: one root hash for all rows, and for each row the proof that ties it to the root.

Rows of a group are leaves in order of their key, and every 16 neighbours get a parent, up to one subroot per group; the subroots
get parents in the same way, up to the root. Each node is labelled with the interval of leaf ranks that it covers, so containment of
intervals is ancestry. A node meets its parent in a join on the bucket of ranks that belongs to the parent's level. The parent's
interval without the node's own is then that of its siblings, whose hashes are the node's part of the proof.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.operators.ordering import number_in_order
from rollcall.session import materialize

FAN = 16  # children of a node
DOCUMENT_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
NODE = ["branch", "size", "lo", "hi", "digest"]


def row_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 of a row's values, each as ``-`` if null and else as its length in bytes, a colon and the value."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def label_leaves(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Leaves (``branch``, ``digest`` and others) with the interval [lo, hi) of their own rank, and the size of their branch."""
    sizes = rows.groupBy("branch").agg(F.count("*").alias("size"))
    ranked = number_in_order(rows, ["branch"], [*order, "digest"], name="hi")
    return materialize(ranked.join(sizes, "branch").withColumn("lo", F.col("hi") - 1), "manifest-leaves")


def is_top() -> Column:
    return F.col("hi") - F.col("lo") == F.col("size")


def grow_levels(leaves: DataFrame) -> list[DataFrame]:
    """The levels of all branches from the leaves up; a node also holds its children. Each level is a stored table, a 16th of the last."""
    levels, width = [leaves], FAN
    while True:
        below = levels[-1].where(~is_top())
        children = F.sort_array(F.collect_list(F.struct("lo", "hi", "digest"))).alias("children")
        nodes = below.groupBy("branch", "size", F.floor(F.col("lo") / width).alias("bucket")).agg(children)
        nodes = nodes.select("branch", "size", F.col("children")[0]["lo"].alias("lo"), F.element_at("children", -1)["hi"].alias("hi"),
                             F.sha2(F.array_join("children.digest", ""), 256).alias("digest"), "children")
        nodes = materialize(nodes, "manifest-nodes")
        if nodes.isEmpty():
            return levels
        levels.append(nodes)
        width *= FAN


def tops(levels: list[DataFrame]) -> DataFrame:
    """The node of each branch that covers all its leaves: (branch, digest)."""
    out = levels[0].where(is_top()).select("branch", "digest")
    for level in levels[1:]:
        out = out.union(level.where(is_top()).select("branch", "digest"))
    return out


def attach_ancestors(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """Leaves with ``path``, the hashes left and right of each ancestor-or-self from the leaf up, and the other columns of ``above``.

    ``above`` holds, per branch, what its top node has from the trees over it, its own path included.
    """
    given = [c for c in above.columns if c != "branch"]
    parents = None
    for k in reversed(range(len(levels))):
        level = levels[k]
        placed = level.where(is_top()).join(above, "branch").select(*level.columns, *given)
        if parents is not None:
            outer = parents.select("branch", F.floor(F.col("lo") / FAN ** (k + 1)).alias("bucket"), F.col("lo").alias("from"), F.col("hi").alias("to"),
                                   F.col("children").alias("family"), *given)
            inner = level.where(~is_top()).withColumn("bucket", F.floor(F.col("lo") / FAN ** (k + 1)))
            joined = inner.join(outer, ["branch", "bucket"]).where("from <= lo and hi <= to")
            beside = F.expr("struct(array_join(transform(filter(family, c -> c.hi <= lo), c -> c.digest), '') as left, "
                            "array_join(transform(filter(family, c -> c.lo >= hi), c -> c.digest), '') as right)")
            path = F.concat(F.array(beside), F.col("path")).alias("path")
            placed = placed.union(joined.select(*level.columns, *[path if c == "path" else F.col(c) for c in given]))
        parents = placed
    return parents


def prove_rows(docs: DataFrame, columns: Sequence[str] = DOCUMENT_COLUMNS, key: str = "doc_id", group: str = "source",
               others: Sequence[Column] = ()) -> DataFrame:
    """Manifest of ``docs`` over ``columns``: per row its ``key``, leaf, subroot, root and path, and the values of ``others``.

    ``path`` lists the hashes left and right of the row's place at each level; ``fold`` turns a leaf and its path into a root again.
    Other columns are ignored. Rows of a group are ordered by key, nulls first, and groups by their bytes, null first. Repeated rows
    are leaves of their own; those that share a key are ordered by hash. A null or empty text has its own hash. An empty table
    gives an empty result.
    """
    branch = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-"))  # "-" sorts before "="
    hashed = docs.select(F.col(key), branch.alias("branch"), row_digest([F.col(c) for c in columns]).alias("digest"), *others)
    levels = grow_levels(label_leaves(materialize(hashed, "manifest-rows"), [key]))
    subroots = tops(levels).select(F.lit("").alias("branch"), F.col("branch").alias("name"), "digest")
    trunk = grow_levels(label_leaves(subroots, ["name"]))
    no_path = F.array().cast("array<struct<left:string,right:string>>").alias("path")
    placed = attach_ancestors(trunk, tops(trunk).select("branch", F.col("digest").alias("root"), no_path))
    above = materialize(placed.select(F.col("name").alias("branch"), F.col("digest").alias("subroot"), "root", "path"), "manifest-subroots")
    return attach_ancestors(levels, above).drop(*[c for c in NODE if c != "digest"]).withColumnRenamed("digest", "leaf")


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its path lead to."""
    return F.aggregate(path, leaf, lambda digest, beside: F.sha2(F.concat(beside["left"], digest, beside["right"]), 256))


def verify_rows(docs: DataFrame, columns: Sequence[str] = DOCUMENT_COLUMNS, key: str = "doc_id", group: str = "source") -> DataFrame:
    """Check the copy that somebody received of each row against the root of the dataset's manifest.

    ``docs`` is as for ``prove_rows``, with a struct ``received`` of ``columns``, null where the row arrived as it is. Returns per row:
    its key, leaf, subroot and root, proof_sha256 (of the path's hashes one after another), folded_root (to which the copy and the
    path lead) and verified (whether that is the root).
    """
    copy = F.when(F.col("received").isNotNull(), row_digest([F.col("received")[c] for c in columns])).alias("copy")
    siblings = F.array_join(F.transform("path", lambda beside: F.concat(beside["left"], beside["right"])), "")
    folded = prove_rows(docs, columns, key, group, [copy]).select(
        key, "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), fold(F.coalesce("copy", "leaf"), F.col("path")).alias("folded_root"))
    return folded.withColumn("verified", F.col("folded_root") == F.col("root"))
