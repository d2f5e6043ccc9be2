"""Behaviours kept on purpose, each on rows built here, plus argument checks."""

from __future__ import annotations

import pytest

from rollcall.operators import layout as lay
from rollcall.operators import report as rpt
from rollcall.operators.match import label_pairs, match_any_key
from test_uploads import RUN

CELLS_SCHEMA = "run_id string, source_file string, format string, table_no int, row_no bigint, cells array<string>"
REPORT_SCHEMA = ("run_id string, username string, email string, directory_id bigint, matched_email string, "
                 "matched_upn string, terminated_text string, status string, generated_at timestamp_ntz")


def test_page_and_size_below_one_are_refused(spark):
    report = spark.createDataFrame([], REPORT_SCHEMA)
    for page, size in ((0, 20), (1, 0), (-1, 5)):
        with pytest.raises(ValueError):
            rpt.results_page(report, RUN, page, size)
        with pytest.raises(ValueError):
            rpt.page_metadata(report, report.select("run_id"), page, size)


def test_headerless_text_with_user_in_a_value_is_taken_for_a_header(spark):
    # Made-up roster lines: 'juan.user' contains 'user', so line 1 reads as a header with only one role.
    rows = [("r", "lista.xls", "delimited", 1, 1, ["juan.user", "juan@x.test"]),
            ("r", "lista.xls", "delimited", 1, 2, ["bo", "bo@x.test"])]
    layout = lay.find_delimited_header(spark.createDataFrame(rows, CELLS_SCHEMA)).first()
    assert layout["user_col"] == 1 and layout["email_col"] is None
    assert layout["error"] == "unresolved column"


def test_terminated_person_stays_enabled(spark):
    roster = spark.createDataFrame([("r", "ana", "ana@x.test")], "run_id string, username string, email string")
    directory = spark.createDataFrame(
        [(1, "ana@x.test", "ana", "ana@corp.test", "2020-01-01 00:00:00")],
        "id bigint, email string, login string, upn string, terminated_at string") \
        .selectExpr("id", "email", "login", "upn", "cast(terminated_at as timestamp_ntz) as terminated_at")
    row = label_pairs(match_any_key(roster, directory), "2025-01-01 00:00:00").first()
    assert row["status"] == "Habilitado" and row["terminated_text"] == "2020-01-01 00:00:00"
