"""Removal of passages that an earlier document already holds, found with an FM-index per shard.

A window of ``LENGTH`` consecutive words is repeated if the same words also start in a document with a smaller id. The
work is dealt by content, so that every occurrence of a window meets the others in one shard:

1. The anchor of a window is the one of its runs of ``ANCHOR`` words with the smallest hash. Neighbouring windows mostly
   have the same anchor; together they are a segment, and equal windows always have equal anchors.
2. Segments whose anchor occurs in one document alone cannot repeat anything and are left out. Of equal segments only the
   one of the smallest id goes on; the others are repeated as a whole.
3. Each shard holds the remaining segments of its anchors in an FM-index over a wavelet matrix. The segments are streamed
   against it: backward search finds how far each window matches text of smaller ids.
4. An anchor with very many different contexts would crowd one shard. Its windows are instead dealt one by one, by
   their own hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.fm_index import FmIndex, repeated_windows
from rollcall.llm.words import WordIds, mix, portions
from rollcall.session import materialize, ship_package
from rollcall.sources.tables import read_table

LENGTH = 50
ANCHOR = 20
SHARD_WORDS = 600_000  # words of one shard's index
CROWDED = 5_000  # different segments of one anchor beyond which its windows are dealt one by one

SEGMENT = "struct<start:int,windows:int,anchor:bigint,content:bigint>"
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
INVERSE = pow(BASE, -1, 2**64)


def run_hashes(words: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
    """Hashes of runs of words, equal for equal runs wherever they stand."""
    powers = np.cumprod(np.full(len(words), BASE, np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(words) * powers)])
    back = np.cumprod(np.full(len(words) + 1, INVERSE, np.uint64))
    return mix((sums[starts + lengths] - sums[starts]) * back[starts] + np.asarray(lengths).astype(np.uint64))


def cut_segments(words: np.ndarray, length: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Segments of a document: first window, number of windows, hash of the anchor and hash of all words."""
    n_windows = len(words) - length + 1
    runs = run_hashes(words, np.arange(len(words) - anchor + 1), anchor)
    place = np.arange(n_windows)
    lowest = place.copy()
    for k in range(1, length - anchor + 1):
        lowest = np.where(runs[place + k] < runs[lowest], place + k, lowest)
    start = np.concatenate([[0], np.flatnonzero(np.diff(lowest)) + 1])
    windows = np.diff(np.append(start, n_windows))
    return start, windows, runs[lowest[start]], run_hashes(words, start, windows + length - 1)


def word_ids(texts: list[str | None], ids: WordIds) -> Iterator[np.ndarray]:
    for text in texts:
        yield ids.of((text or "").encode().split())


def keyed(docs: DataFrame) -> DataFrame:
    """doc_id, text and a key of the text, since a doc_id may be repeated with another text."""
    plain = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return plain.withColumn("text_key", F.xxhash64("text"))


def repeated_ranges(docs: DataFrame, length: int = LENGTH, anchor: int = ANCHOR) -> DataFrame:
    """Ranges of words (doc_id, text_key, start, words) of ``keyed`` documents that windows of smaller ids cover."""

    def segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = WordIds()
        for batch in portions(batches, "text"):
            own = [cut_segments(w, length, anchor) if len(w) >= length else None for w in word_ids(batch.column("text").to_pylist(), ids)]
            rows = np.repeat(np.arange(len(own)), [len(s[0]) if s else 0 for s in own])
            if not len(rows):
                continue
            start, windows, anchors, content = (np.concatenate(c) for c in zip(*filter(None, own), strict=True))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id").take(pa.array(rows)), "text_key": batch.column("text_key").take(pa.array(rows)),
                "start": start.astype(np.int32), "windows": windows.astype(np.int32), "anchor": anchors.view(np.int64), "content": content.view(np.int64)})

    segments = docs.where("doc_id is not null").select("doc_id", "text_key", "text").mapInArrow(
        segment, "doc_id long, text_key long, start int, windows int, anchor long, content long")
    segments = materialize(segments, "segments")

    distinct = segments.groupBy("anchor", "content", "windows").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    anchors = distinct.groupBy("anchor").agg(F.min("first_id").alias("low"), F.max("last_id").alias("high"), F.count("*").alias("contexts"))
    distinct = distinct.join(anchors.where("low < high").select("anchor", "contexts"), "anchor").drop("last_id")
    found = materialize(segments.join(distinct, ["anchor", "content", "windows"]), "shared-segments")

    whole = found.where("doc_id > first_id").select("doc_id", "text_key", "start", (F.col("windows") + length - 1).alias("words"))
    first = found.where("doc_id = first_id")
    crowded = F.col("contexts") > CROWDED
    own_words = segment_words(docs, first, length, crowded)
    stored = materialize(own_words, "segment-words")
    return whole.unionByName(search_shards(stored.where("window_key is null"), length)) \
        .unionByName(match_windows(stored.where("window_key is not null"), length))


def segment_words(docs: DataFrame, segments: DataFrame, length: int, crowded: Column) -> DataFrame:
    """The words of segments; a crowded anchor's segment instead gives a row with the hash of each window."""
    wanted = segments.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("start", "windows", "anchor", crowded.alias("crowded"))).alias("segments"))
    # A document that is repeated with its whole text needs no second search.
    texts = docs.join(wanted, ["doc_id", "text_key"]).select("doc_id", "text_key", "text", "segments")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = WordIds()
        for batch in portions(batches, "text"):
            out: dict[str, list] = {k: [] for k in ("doc_id", "text_key", "start", "anchor", "window_key", "words")}
            for doc_id, text_key, words, own in zip(batch.column("doc_id").to_pylist(), batch.column("text_key").to_pylist(),
                                                    word_ids(batch.column("text").to_pylist(), ids), batch.column("segments").to_pylist(), strict=True):
                for s in own:
                    starts = np.arange(s["start"], s["start"] + s["windows"])
                    keys = run_hashes(words, starts, length).view(np.int64).tolist() if s["crowded"] else [None]
                    for start, key in zip(starts.tolist(), keys, strict=False):
                        values = None if s["crowded"] else words[start : start + s["windows"] + length - 1].tobytes()
                        for name, value in zip(out, (doc_id, text_key, start, s["anchor"], key, values), strict=True):
                            out[name].append(value)
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(
                out.values(), (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()), strict=True)], names=list(out))

    return texts.mapInArrow(cut, "doc_id long, text_key long, start int, anchor long, window_key long, words binary")


def search_shards(segments: DataFrame, length: int) -> DataFrame:
    """Stream each shard's segments against the shard's own index."""
    total = segments.agg(F.sum(F.length("words"))).first()[0] or 0

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [b for b in batches if b.num_rows]
        if not rows:
            return
        shard = pa.Table.from_batches(rows)
        texts = [np.frombuffer(w, np.uint64) for w in shard.column("words").to_pylist()]
        row, offset, words = repeated_windows(FmIndex(texts, shard.column("doc_id").to_numpy()), length)
        out = shard.select(["doc_id", "text_key", "start"]).take(pa.array(row))
        starts = out.column("start").to_numpy() + offset
        yield from out.set_column(2, "start", pa.array(starts.astype(np.int32))).append_column("words", pa.array(words.astype(np.int32))).combine_chunks().to_batches()

    shards = max(1, round(total / 8 / SHARD_WORDS))
    return segments.repartition(shards, "anchor").mapInArrow(search, "doc_id long, text_key long, start int, words int")


def match_windows(windows: DataFrame, length: int) -> DataFrame:
    """Repeated windows of crowded anchors, each compared with the smallest id that has the same window."""
    first = windows.groupBy("anchor", "window_key").agg(F.min("doc_id").alias("low"))
    found = windows.join(first, ["anchor", "window_key"]).where("doc_id > low")
    return found.select("doc_id", "text_key", "start", F.lit(length).alias("words"))


def remove_repeated_passages(docs: DataFrame, length: int = LENGTH, anchor: int = ANCHOR) -> DataFrame:
    """Remove words covered by a window of ``length`` words that also starts in a document with a smaller doc_id.

    ``docs`` has doc_id and text; other columns are ignored. Words are cut at ASCII white space and compared unchanged.
    Windows are judged on the input, not on what is left. Returns per input row: doc_id, n_words, n_removed, and text,
    the kept words joined by one space. A null or blank text has no words. A passage that is repeated within one document
    only, or among rows of one doc_id, stays; so does the text of a null doc_id, which is compared with nothing.
    """
    ship_package(docs.sparkSession)
    rows = keyed(docs)
    ranges = repeated_ranges(rows, length, anchor).groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("start", "words")).alias("ranges"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, "text"):
            texts, counts, removed = [], [], []
            for text, own in zip(batch.column("text").to_pylist(), batch.column("ranges").to_pylist(), strict=True):
                words = (text or "").encode().split()
                counts.append(len(words))
                if own:
                    edges = np.zeros(len(words) + 1, np.int64)
                    np.add.at(edges, [r["start"] for r in own], 1)
                    np.add.at(edges, [r["start"] + r["words"] for r in own], -1)
                    words = [words[k] for k in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
                removed.append(counts[-1] - len(words))
                texts.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "n_words": pa.array(counts, pa.int64()),
                                              "n_removed": pa.array(removed, pa.int64()), "text": pa.array(texts, pa.string())})

    joined = rows.join(ranges, ["doc_id", "text_key"], "left").select("doc_id", "text", "ranges")
    return joined.mapInArrow(remove, "doc_id long, n_words long, n_removed long, text string")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts and a digest of the kept text of all ``documents``, without passages of 50 words that repeat."""
    kept = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
