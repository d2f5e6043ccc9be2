"""The streaming jobs equal their batch forms, over several micro-batches and across a restart."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from rollcall.operators import progress as prg
from rollcall.sources.tables import read_table
from rollcall.streaming import arrival
from rollcall.streaming import progress as progress_stream


def _split_by_time(df, time_col: str, folder: str, parts: int) -> list[str]:
    """Write ``df`` as ``parts`` Parquet folders in time order; returns their paths."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(time_col, df.columns[0])))
    paths = []
    for p in range(1, parts + 1):
        path = os.path.join(folder, f"part{p}")
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _move_files(src: str, dest: str, tag: str) -> None:
    """Copy the data files of one written folder into the watched folder."""
    for name in os.listdir(src):
        if name.endswith(".parquet"):
            with open(os.path.join(src, name), "rb") as fh, open(os.path.join(dest, f"{tag}-{name}"), "wb") as out:
                out.write(fh.read())


def test_replayed_batch_rewrites_the_same_rows(spark, odd_dir, scratch):
    uploads = read_table(spark, odd_dir, "uploads")
    base = os.path.join(scratch, "replay")
    write = arrival.reconcile_batch(odd_dir, base)
    write(uploads, 7)
    first = spark.read.parquet(f"{base}/outcomes").count()
    write(uploads, 7)
    assert spark.read.parquet(f"{base}/outcomes").count() == first == uploads.count()


def test_a_late_older_upload_does_not_replace_a_newer_one(spark, odd_dir, scratch):
    # Made-up roster files of one run; the newer one arrives first.
    run = "0" * 8 + "-0000-0000-0000-" + "0" * 12
    base = os.path.join(scratch, "late")
    write = arrival.reconcile_batch(odd_dir, base)
    for batch, (name, day) in enumerate([("newer", 2), ("older", 1)]):
        content = f"usuario;correo\n{name};{name}@x.test\n".encode()
        row = (batch, run, "lista.xls", len(content), bytearray(content), dt.datetime(2025, 1, day))
        write(spark.createDataFrame([row], "file_id long, run_id string, source_file string, length long, content binary, "
                                           "uploaded_at timestamp_ntz"), batch)
    staged = spark.read.parquet(f"{base}/staged").collect()
    assert [r.username for r in staged] == ["newer"]
    assert staged[0].loaded_at.year > 2025 or staged[0].loaded_at > dt.datetime(2025, 4, 7)
    assert spark.read.parquet(f"{base}/outcomes").where("succeeded").count() == 2


def test_folder_uploads_hash_run_ids(spark, scratch):
    folder = os.path.join(scratch, "incoming")
    os.makedirs(folder)
    # Made-up roster files for the test.
    with open(os.path.join(folder, "lista usuarios.xlsx"), "wb") as fh:
        fh.write("Usuario;Correo\nana;ana@x.test\n".encode())
    with open(os.path.join(folder, "notas.txt"), "wb") as fh:
        fh.write(b"nothing")
    out = os.path.join(scratch, "out")
    query = (arrival.folder_uploads(spark, folder).writeStream
             .option("checkpointLocation", os.path.join(scratch, "cp"))
             .foreachBatch(lambda b, _i: b.write.mode("append").parquet(out))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    rows = {r["source_file"]: r for r in spark.read.parquet(out).collect()}
    assert set(rows) == {"lista usuarios.xlsx", "notas.txt"}
    rid = rows["lista usuarios.xlsx"]["run_id"]
    assert rid == rid.upper() and [len(p) for p in rid.split("-")] == [8, 4, 4, 4, 12]
    assert rows["notas.txt"]["length"] == 7


def test_latest_progress_stream_equals_batch_across_restart(spark, odd_dir, scratch):
    events = read_table(spark, odd_dir, "progress_events")
    parts = _split_by_time(events, "received_at", os.path.join(scratch, "events"), 3)
    watched = os.path.join(scratch, "watched-events")
    os.makedirs(watched)
    result, checkpoint = os.path.join(scratch, "latest"), os.path.join(scratch, "latest-cp")
    _move_files(parts[0], watched, "a")
    progress_stream.run_latest_progress(spark, watched, result, checkpoint)
    _move_files(parts[1], watched, "b")
    _move_files(parts[2], watched, "c")
    progress_stream.run_latest_progress(spark, watched, result, checkpoint)
    got = sorted(tuple(r) for r in spark.read.parquet(result).collect())
    want = sorted(tuple(r) for r in prg.latest_progress(events).collect())
    assert got == want


def test_batches_leave_no_intermediate_tables(spark, odd_dir, scratch):
    root = spark.sparkContext.getCheckpointDir().replace("file:", "")
    before = set(os.listdir(root))
    base = os.path.join(scratch, "clean-batches")
    arrival.reconcile_batch(odd_dir, base)(
        read_table(spark, odd_dir, "uploads"), 3)
    assert set(os.listdir(root)) == before
    assert spark.read.parquet(f"{base}/outcomes").count() == read_table(spark, odd_dir, "uploads").count()


def test_watched_folder_is_reconciled_end_to_end(spark, odd_dir, scratch):
    folder = os.path.join(scratch, "dropped")
    os.makedirs(folder)
    login = read_table(spark, odd_dir, "identities").where(F.col("login").isNotNull()).orderBy("id").first()["login"]
    # Made-up roster files for the test: one known login, one unknown account, and a file of the wrong type.
    with open(os.path.join(folder, "lista.xls"), "wb") as fh:
        fh.write(f"usuario;correo\n{login};nadie@x.test\nzz-unknown;zz@x.test\n".encode())
    with open(os.path.join(folder, "notas.txt"), "wb") as fh:
        fh.write(b"usuario;correo\n")
    out_dir = os.path.join(scratch, "folder-out")
    arrival.start_reconcile_stream(arrival.folder_uploads(spark, folder), odd_dir, out_dir,
                                   os.path.join(scratch, "folder-cp")).awaitTermination()
    outcomes = {r["source_file"]: r for r in spark.read.parquet(os.path.join(out_dir, "outcomes")).collect()}
    assert set(outcomes) == {"lista.xls", "notas.txt"}
    assert outcomes["lista.xls"]["succeeded"] and outcomes["lista.xls"]["total"] >= 2
    assert outcomes["lista.xls"]["inactive"] >= 1
    assert not outcomes["notas.txt"]["succeeded"]
    staged = spark.read.parquet(os.path.join(out_dir, "staged"))
    assert {r["username"] for r in staged.collect()} == {login, "zz-unknown"}
