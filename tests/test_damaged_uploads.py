"""Uploads that cannot be read, built by the tests, beside ones that can."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

from rollcall.functions.text import is_uuid
from rollcall.operators.directory import manager_chain
from rollcall.sinks import store
from rollcall.sources.uploads import html_grids, route_format, sniff_delimiter

SCHEMA = "file_id long, run_id string, source_file string, length long, content binary"


def files(spark, contents, name="lista.xlsx"):
    return spark.createDataFrame([(k, "r", name, len(c), bytearray(c)) for k, c in enumerate(contents)], SCHEMA)


def damaged(package: bytes) -> bytes:
    """The same package with the compressed data of its sheet overwritten."""
    info = zipfile.ZipFile(io.BytesIO(package)).getinfo("xl/worksheets/sheet1.xml")
    start = info.header_offset + 30 + len(info.filename)
    return package[:start] + b"\xff" * info.compress_size + package[start + info.compress_size:]


def changed(package: bytes, *replace: bytes, method: int = zipfile.ZIP_DEFLATED) -> bytes:
    """The same package with other texts in its parts: each odd argument is replaced by the next one."""
    out = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(package)) as old, zipfile.ZipFile(out, "w", method) as new:
        for part in old.namelist():
            text = old.read(part)
            for a, b in zip(replace[::2], replace[1::2], strict=True):
                text = text.replace(a, b)
            new.writestr(part, text)
    return out.getvalue()


def encrypted(package: bytes) -> bytes:
    """The same package with every part marked as encrypted."""
    out = bytearray(package)
    for magic, flag in ((b"PK\x03\x04", 6), (b"PK\x01\x02", 8)):
        at = out.find(magic)
        while at >= 0:
            out[at + flag] |= 1
            at = out.find(magic, at + 4)
    return bytes(out)


def test_html_names_end_at_a_boundary_and_end_tags_may_be_missing(spark):
    page = b"<table border=1><thead><tr><th>Usuario<th>Correo</thead><track><tr><td>a<td>b<tr/><td>c</td> x </table><table><tr></table>"
    grids = html_grids(route_format(files(spark, [page])))
    assert sorted((r.table_no, r.row_no, [c.strip() for c in r.cells]) for r in grids.collect()) == [
        (1, 1, ["Usuario", "Correo</thead><track>"]), (1, 2, ["a", "b"]), (1, 3, ["c"]), (2, 1, [])]


def test_run_id_with_a_line_feed_is_malformed(spark):
    good = "0" * 8 + "-0000-0000-0000-" + "0" * 12
    rows = spark.createDataFrame([(good,), (good + "\n",)], "run_id string")
    assert [r[0] for r in rows.select(is_uuid("run_id")).collect()] == [True, False]


def test_a_run_without_rows_replaces_its_earlier_report(spark, scratch):
    fields = {f.name: None for f in store.REPORT.fields} | {"status": "Inactivo", "username": "a", "email": "a", "generated_at": dt.datetime(2025, 1, 1)}
    report = spark.createDataFrame([tuple((fields | {"run_id": run}).values()) for run in "ab"], store.REPORT)
    store.write_report(report, f"{scratch}/report")
    store.write_report(report.where("run_id = 'c'"), f"{scratch}/report", report.select("run_id").where("run_id = 'a'"))
    assert [r.run_id for r in store.read_report(spark, f"{scratch}/report").collect()] == ["b"]


def test_managers_in_a_loop_have_no_top(spark):
    people = [(1, 10, 0), (2, 20, 10), (3, 30, 20), (4, 40, 50), (5, 50, 40), (6, 60, 40), (7, None, 30)]
    rows = manager_chain(spark, spark.createDataFrame(people, "id long, position_code int, manager_code int")).collect()
    assert {r.id: (r.depth, r.top_position) for r in rows} == {
        1: (0, 10), 2: (1, 10), 3: (2, 10), 7: (3, 10), 4: (None, None), 5: (None, None), 6: (None, None)}
