"""Upload admission, routing and round trips: render rosters as files, ingest them, compare."""

from __future__ import annotations

import datetime as dt
from rollcall.sources import uploads as up

UPLOADS_SCHEMA = ("file_id bigint, run_id string, source_file string, length bigint, content binary, "
                  "uploaded_at timestamp_ntz")
RUN = "6F9619FF-8B86-D011-B42D-00C04FC964FF"
WHEN = dt.datetime(2025, 2, 1, 9, 30)


def uploads(spark, files):
    rows = [(i + 1, run, name, len(data) if size is None else size, bytearray(data) if data is not None else None, WHEN)
            for i, (run, name, data, size) in enumerate(files)]
    return spark.createDataFrame(rows, UPLOADS_SCHEMA)


def test_admission_sizes_names_and_extensions(spark):
    files = [(RUN, "a.xlsx", b"", 0), (RUN, "a.xlsx", b"x", 1), (RUN, "a.xlsx", None, 52_428_800),
             (RUN, "a.xlsx", None, 52_428_801), (RUN, "a.XLSX", b"x", None), (RUN, "a.xls", b"x", None),
             (RUN, "a.csv", b"x", None), (RUN, " \t", b"x", None), (RUN, None, b"x", None), (RUN, "noext", b"x", None)]
    got = {r["file_id"]: r["reason"] for r in up.admit_files(uploads(spark, files)).collect()}
    assert got == {1: "size", 2: None, 3: None, 4: "size", 5: None, 6: None, 7: "extension", 8: "name",
                   9: "name", 10: "extension"}


def test_delimiter_priority(spark):
    files = [(RUN, "a.xls", b"a;b,c\td", None), (RUN, "b.xls", b"a;b,c", None), (RUN, "c.xls", b"a;b", None),
             (RUN, "d.xls", b"ab\r\nc,d", None)]
    routed = up.route_format(uploads(spark, files))
    got = {r["file_id"]: r["delimiter"] for r in up.sniff_delimiter(routed).collect()}
    assert got == {1: "\t", 2: ",", 3: ";", 4: None}


ROSTER = [("ana", "ana@x.test"), ("Bo", "BO@X.TEST"), ("cy", "cy@x.test"), ("ana", "other@x.test")]
EXPECTED = {("ana", "ana@x.test"), ("Bo", "bo@x.test"), ("cy", "cy@x.test")}
