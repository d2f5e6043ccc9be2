"""The Merkle manifest against a plain construction of the same trees."""

from __future__ import annotations

import hashlib
import random

from rollcall.llm.manifest import FAN, verify_rows

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf(row: dict) -> str:
    return digest(*("-" if row[c] is None else f"{len(str(row[c]).encode())}:{row[c]}" for c in COLUMNS))


def climb(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top of a tree, and each leaf's neighbours from the leaf up."""
    paths, above = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, place in enumerate(above):
            run = place // FAN * FAN
            paths[k].append(("".join(nodes[run:place]), "".join(nodes[place + 1 : run + FAN])))
        nodes = [digest(*nodes[k : k + FAN]) for k in range(0, len(nodes), FAN)]
        above = [place // FAN for place in above]
    return nodes[0], paths


def plain_manifest(rows: list[dict]) -> list[tuple]:
    sources = sorted({r["source"] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    groups = [sorted((r for r in rows if r["source"] == s), key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, leaf(r))) for s in sources]
    trees = [climb([leaf(r) for r in group]) for group in groups]
    root, upper = climb([top for top, _ in trees])
    out = []
    for group, (top, paths), rest in zip(groups, trees, upper, strict=True):
        for r, path in zip(group, paths, strict=True):
            folded = leaf(received(r) or r)
            for left, right in path + rest:
                folded = digest(left, folded, right)
            out.append((r["doc_id"], leaf(r), top, root, digest(*(a + b for a, b in path + rest)), folded, folded == root))
    return sorted(out, key=repr)


def documents(sizes: dict[str | None, int]) -> list[dict]:
    rng = random.Random(5)
    texts = [None, "", "plain", "With Capitals", "É Ñ ß", "long Text " * 20_000]
    rows = [{"doc_id": rng.randrange(10**6), "source": s, "lang": rng.choice(["en", None]), "n_chars": rng.choice([None, 7]), "text": rng.choice(texts)}
            for s, n in sizes.items() for _ in range(n)]
    return rows


def received(row: dict) -> dict | None:
    """Some rows arrive with another text, and some as a copy without changes."""
    return {**row, "text": (row["text"] or "").lower()} if row["doc_id"] and row["doc_id"] % 3 == 0 else None


def compare(spark, rows: list[dict]) -> None:
    columns = "doc_id long, source string, lang string, n_chars long, text string"
    frame = spark.createDataFrame([(*[r[c] for c in COLUMNS], "x", 1, copy and tuple(copy[c] for c in COLUMNS)) for r in rows for copy in [received(r)]],
                                  f"{columns}, branch string, lo long, received struct<{columns.replace(' ', ':').replace(',:', ',')}>")
    found = verify_rows(frame)
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert sorted(map(tuple, found.collect()), key=repr) == plain_manifest(rows)


def test_trees_of_all_shapes(spark):
    rows = documents({None: 3, "": 1, "a": 1, "B": 16, "b": 17, "é": 2, "-": 5, "full": 256, "over": 257, "hot": 700, **{f"s{k}": 1 for k in range(12)}})
    rows += [rows[0], rows[5], rows[5]]  # repeated rows
    rows.append({**rows[30], "text": "same key, other text"})
    rows.append({**rows[40], "doc_id": None})
    compare(spark, rows)


def test_one_document(spark):
    compare(spark, documents({"a": 1}))


def test_an_empty_table_gives_no_rows(spark):
    columns = "doc_id long, source string, lang string, n_chars long, text string"
    assert verify_rows(spark.createDataFrame([], f"{columns}, received struct<doc_id:long,source:string,lang:string,n_chars:long,text:string>")).count() == 0
