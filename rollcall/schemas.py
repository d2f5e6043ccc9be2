"""Declared schemas of the stored tables. Inputs are read with these, never inferred."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, B, TS, D, BIN = (T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType(),
                          T.TimestampNTZType(), T.DateType(), T.BinaryType())


def _struct(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, nullable) for name, dtype, nullable in fields])


UPLOADS = _struct(
    ("file_id", L, False), ("run_id", S, False), ("source_file", S, True), ("length", L, False),
    ("content", BIN, True), ("uploaded_at", TS, False),
)

ROSTER_CELLS = _struct(
    ("run_id", S, False), ("source_file", S, False), ("format", S, False), ("table_no", I, False),
    ("row_no", L, False), ("cells", T.ArrayType(S, True), False),
)

ROSTER_ENTRIES = _struct(
    ("run_id", S, False), ("source_file", S, False), ("table_no", I, False), ("row_no", L, False),
    ("username", S, True), ("email", S, True), ("content_hash", BIN, True), ("loaded_at", TS, False),
)

IDENTITIES = _struct(
    ("id", L, False), ("email", S, True), ("login", S, True), ("upn", S, True), ("full_name", S, True),
    ("first_name", S, True), ("last_name", S, True), ("national_id", S, True), ("job_title", S, True),
    ("hired_at", TS, True), ("terminated_at", TS, True), ("position_code", I, True), ("unit_code", I, True),
    ("manager_code", I, True), ("legacy_user_code", L, True), ("legacy_manager_code", L, True),
    ("status_code", L, True), ("cloud_status", I, True), ("is_admin", B, True), ("is_unit", B, True),
    ("must_log_time", B, True), ("cloud_object_id", S, True),
)

DEC = T.DecimalType(18, 0)
LEGACY_IDENTITIES = _struct(
    ("id", L, False), ("email", S, True), ("full_name", S, True), ("first_name", S, True),
    ("last_name", S, True), ("login", S, True), ("hired_on", D, True), ("position_code", I, True),
    ("unit_code", I, True), ("national_id", S, True), ("manager_code", I, True),
    ("legacy_user_code", DEC, True), ("legacy_manager_code", DEC, True), ("status_code", DEC, True),
    ("is_admin", DEC, True), ("is_unit", DEC, True), ("must_log_time", DEC, True),
    ("cloud_status", I, False), ("cloud_object_id", S, True), ("terminated_on", D, True),
    ("upn", S, True), ("job_title", S, True),
)

RUN_LOG = _struct(
    ("log_id", L, False), ("run_id", S, False), ("stage", S, False), ("message", S, True),
    ("level", S, False), ("logged_at", TS, False),
)

PROGRESS_EVENTS = _struct(
    ("run_id", S, False), ("seq", L, False), ("percent", I, False), ("stage", S, False),
    ("message", S, True), ("emitted_at", TS, False), ("received_at", TS, False),
)

REPORT = _struct(
    ("run_id", S, False), ("username", S, True), ("email", S, True), ("directory_id", L, True),
    ("matched_email", S, True), ("matched_upn", S, True), ("terminated_text", S, True),
    ("status", S, False), ("generated_at", TS, False),
)

RUN_OUTCOMES = _struct(
    ("run_id", S, False), ("total", L, False), ("enabled", L, False), ("inactive", L, False), ("succeeded", B, False), ("message", S, True),
)

TABLES = {
    "uploads": UPLOADS,
    "roster_cells": ROSTER_CELLS,
    "roster_entries": ROSTER_ENTRIES,
    "identities": IDENTITIES,
    "legacy_identities": LEGACY_IDENTITIES,
    "run_log": RUN_LOG,
    "progress_events": PROGRESS_EVENTS,
    "report": REPORT,
}
