"""Token ids in binary files with constant-time access by document key.

A folder holds numbered shards, in ascending order of doc_id. Each shard has two files:

- ``shard-N.ids``: the ids of its documents, one after another, as little-endian unsigned integers, of 16 bits if the
  tokenizer's vocabulary fits them and else of 32;
- ``shard-N.index``: a header and the arrays that it names. A minimal perfect hash maps a key to a slot. The slot holds a
  fingerprint of the key, which tells missing keys apart, and the document's row, whose start and end the index lists.

``TokenShard`` reads both. Files are written and read through Arrow's file systems, so that the folder can be a shared
folder or a store that Arrow reaches.
"""

from __future__ import annotations

import json
import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.llm.perfect_hash import PerfectHash
from rollcall.llm.words import mix, portions
from rollcall.session import materialize, scratch_path, ship_package
from rollcall.sources.tables import read_table

END_ID = 1
MAGIC = b"TOKENIDX"
TOKENIZER_FILE = "word_bpe_49k.json"


def open_folder(path: str) -> fs.SubTreeFileSystem:
    """A folder by path or URI, made if missing; ``file:/x``, as Hadoop writes it, is ``file:///x``."""
    if path.startswith("file:/") and not path.startswith("file://"):
        path = "file://" + path.removeprefix("file:")
    system, inner = fs.FileSystem.from_uri(path)
    system.create_dir(inner, recursive=True)
    return fs.SubTreeFileSystem(inner, system)


def key_hashes(doc_ids: np.ndarray, nulls: np.ndarray, times: np.ndarray) -> np.ndarray:
    """Hashes of (doc_id, how many rows of this doc_id stand before)."""
    return mix(mix(doc_ids.astype(np.int64).view(np.uint64) + nulls.astype(np.uint64)) + times.astype(np.uint64) * np.uint64(2) + nulls.astype(np.uint64))


def repeats_before(doc_ids: np.ndarray, nulls: np.ndarray) -> np.ndarray:
    """For rows in order of doc_id, with nulls first, how many rows of the same doc_id stand before."""
    place = np.arange(len(doc_ids))
    fresh = np.concatenate([np.ones(min(1, len(doc_ids)), bool), (np.diff(doc_ids) != 0) | (nulls[1:] != nulls[:-1])])
    return place - np.maximum.accumulate(np.where(fresh, place, 0))


def encode_index(doc_ids: np.ndarray, nulls: np.ndarray, ends: np.ndarray, width: int) -> bytes:
    keys = key_hashes(doc_ids, nulls, repeats_before(doc_ids, nulls))
    perfect = PerfectHash.build(keys)
    slot = perfect.number(keys)
    rows, prints = np.empty(len(keys), "<u4"), np.empty(len(keys), "<u4")
    rows[slot], prints[slot] = np.arange(len(keys)), (mix(keys) >> np.uint64(32)).astype("<u4")
    arrays = {"doc_ids": doc_ids.astype("<i8"), "nulls": nulls.astype("u1"), "ends": ends.astype("<u8"), "fingerprints": prints, "rows": rows,
              "width": np.array([width], "u1"),
              **{f"level{k}": bits.astype("<u8") for k, bits in enumerate(perfect.levels)}}
    header = json.dumps([[name, a.dtype.str, len(a)] for name, a in arrays.items()]).encode()
    return b"".join([MAGIC, len(header).to_bytes(8, "little"), header, *(a.tobytes() for a in arrays.values())])


class TokenShard:
    """One shard: ``ids(doc_id)`` reads a document's ids with one index lookup and one ranged read."""

    def __init__(self, folder: fs.FileSystem, number: int) -> None:
        data = folder.open_input_file(f"shard-{number:05d}.index").readall()
        if data[:8] != MAGIC:
            raise ValueError(f"shard {number} has no token index")
        at = 16 + int.from_bytes(data[8:16], "little")
        self.arrays: dict[str, np.ndarray] = {}
        for name, kind, n in json.loads(data[16:at]):
            self.arrays[name] = np.frombuffer(data, kind, n, at)
            at += self.arrays[name].nbytes
        self.perfect = PerfectHash([a for name, a in self.arrays.items() if name.startswith("level")])
        self.starts = np.concatenate([np.zeros(1, np.uint64), self.arrays["ends"][:-1]]).astype(np.int64)
        self.width = int(self.arrays["width"][0])  # bytes of an id
        self.payload = folder.open_input_file(f"shard-{number:05d}.ids")

    def rows(self, keys: np.ndarray) -> np.ndarray:
        """Row of each key hash, or -1 if the shard does not hold it."""
        slot = self.perfect.number(keys)
        held = (slot >= 0) & (self.arrays["fingerprints"][slot] == (mix(keys) >> np.uint64(32)).astype(np.uint32)) if len(self.starts) else slot >= 0
        return np.where(held, self.arrays["rows"][slot].astype(np.int64), -1)

    def read_row(self, row: int) -> np.ndarray:
        start, end = int(self.starts[row]), int(self.arrays["ends"][row])
        data = self.payload.read_at(self.width * (end - start), self.width * start)
        return np.frombuffer(data, f"<u{self.width}").astype("<u4")

    def ids(self, doc_id: int | None, repeat: int = 0) -> np.ndarray | None:
        """Ids of a document, or None; ``repeat`` chooses among rows that share a doc_id."""
        row = int(self.rows(key_hashes(np.array([doc_id or 0]), np.array([doc_id is None]), np.array([repeat])))[0])
        return None if row < 0 else self.read_row(row)


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Encode every whole text and write the shards; returns one row per shard: shard, n_docs, n_ids.

    ``docs`` has doc_id and text; other columns are ignored. ``tokenizer_file`` defaults to ``word_bpe_49k.json`` in the folder
    that TOKENIZER_DIR names. Each document's ids end with ``END_ID``. A null text counts as empty. Rows are ordered by
    doc_id, nulls first; rows that share a doc_id are ordered by text and all kept. A task that runs again writes the same files.
    """
    spark = docs.sparkSession
    ship_package(spark)
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    with open(path, encoding="utf-8") as file:
        model = spark.sparkContext.broadcast(file.read())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from rollcall.llm.encoding import TextEncoder

        target, number = open_folder(folder), TaskContext.get().partitionId()
        name, attempt = f"shard-{number:05d}", uuid.uuid4().hex
        doc_ids, nulls, sizes, payload = [], [], [], None
        for batch in portions(batches, "text", 1_000_000):
            if payload is None:
                encoder = TextEncoder(model.value)
                payload = target.open_output_stream(f"{name}.ids.{attempt}")
            column = batch.column("doc_id")
            doc_ids.append(column.fill_null(0).to_numpy())
            nulls.append(column.is_null().to_numpy(zero_copy_only=False))
            ids, size = encoder.encode(batch.column("text"))
            payload.write(np.insert(ids, np.cumsum(size), END_ID))
            sizes.append(size + 1)
        if payload is None:
            return  # an empty partition has no shard
        payload.close()
        ends = np.cumsum(np.concatenate(sizes))
        with target.open_output_stream(f"{name}.index.{attempt}") as index:
            index.write(encode_index(np.concatenate(doc_ids), np.concatenate(nulls), ends, encoder.width))
        for kind in ("ids", "index"):
            target.move(f"{name}.{kind}.{attempt}", f"{name}.{kind}")
        yield pa.RecordBatch.from_pydict({"shard": pa.array([number], pa.int32()), "n_docs": [len(ends)], "n_ids": [int(ends[-1])]})

    plain = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ordered = plain.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return materialize(ordered.mapInArrow(write, "shard int, n_docs long, n_ids long"), "token-shards")


def read_token_files(shards: DataFrame, folder: str) -> DataFrame:
    """Read every document of the ``shards`` that ``write_token_files`` returned, through the index of its shard.

    Returns doc_id, start (ids of all documents before it), n_tokens and ids_crc32 (of the ids as written).
    """
    before = F.sum("n_ids").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    placed = shards.select("shard", F.coalesce(before, F.lit(0)).alias("base"))  # one row per shard

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source = open_folder(folder)
        for batch in batches:
            for number, base in zip(batch.column("shard").to_pylist(), batch.column("base").to_pylist(), strict=True):
                shard = TokenShard(source, number)
                doc_ids, nulls = shard.arrays["doc_ids"], shard.arrays["nulls"].astype(bool)
                rows = shard.rows(key_hashes(doc_ids, nulls, repeats_before(doc_ids, nulls)))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(doc_ids, pa.int64(), mask=nulls), "start": pa.array(shard.starts[rows] + base, pa.int64()),
                    "n_tokens": pa.array(shard.arrays["ends"].astype(np.int64)[rows] - shard.starts[rows], pa.int64()),
                    "ids_crc32": pa.array([zlib.crc32(shard.read_row(row).tobytes()) for row in rows], pa.int64())})

    spread = placed.repartitionByRange(max(1, shards.count()), "shard")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenize_documents(docs: DataFrame, folder: str | None = None, tokenizer_file: str | None = None) -> DataFrame:
    """Write token files, to a new folder under the checkpoint folder unless one is named, and read them back."""
    folder = folder or scratch_path(docs.sparkSession, "token-files")
    return read_token_files(write_token_files(docs, folder, tokenizer_file), folder)


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token files of all ``documents``, read back."""
    return tokenize_documents(read_table(spark, data_dir, "documents"))
