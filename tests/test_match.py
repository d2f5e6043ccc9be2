"""Matching on email OR login: edge cases, a brute-force property check and the plan shape."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from rollcall.operators.clean import clean_staged
from rollcall.operators.match import label_pairs, match_any_key
from rollcall.operators.report import is_enabled

DIRECTORY = [
    (1, "ana@x.test", "ana", None), (2, "bo@x.test", "bo", None),
    (3, "cy@x.test", "cy", "2024-12-01 00:00:00"), (4, None, "di", None), (5, "", "ed", None),
    (6, "FAY@X.TEST", "fay", None), (7, "gus@x.test", "gus1", None), (8, "gus@x.test", "gus2", None),
]
DIRECTORY_SCHEMA = "id bigint, email string, login string, upn string, terminated_at timestamp_ntz"

# (case, username, email, expected (directory_id, status, flag) pairs)
CASES = [
    ("both keys, same person", "ana", "ana@x.test", [(1, "Habilitado", True)]),
    ("email only", "zz", "bo@x.test", [(2, "Habilitado", True)]),
    ("login only", "bo", "no@x.test", [(2, "Habilitado", True)]),
    ("neither", "zz", "no@x.test", [(None, "Inactivo", False)]),
    ("terminated stays enabled", "cy", "cy@x.test", [(3, "Habilitado", True)]),
    ("keys hit two people", "ana", "bo@x.test", [(1, "Habilitado", True), (2, "Habilitado", True)]),
    ("shared email", "zz", "gus@x.test", [(7, "Habilitado", True), (8, "Habilitado", True)]),
    ("null directory email", "di", "di@x.test", [(4, "Inactivo", False)]),
    ("mixed result", "di", "ana@x.test", [(1, "Habilitado", True), (4, "Inactivo", False)]),
    ("empty directory email", "ed", "ed@x.test", [(5, "Habilitado", False)]),
    ("case differs", "FAY", "fay@x.test", [(None, "Inactivo", False)]),
    ("empty matches empty", "zz", "", [(5, "Habilitado", False)]),
    ("nulls never match", None, None, [(None, "Inactivo", False)]),
]


def _directory(spark, rows=None):
    rows = DIRECTORY if rows is None else rows
    return spark.createDataFrame([(i, e, lg, f"{lg}@corp.test", t) for i, e, lg, t in rows],
                                 "id bigint, email string, login string, upn string, terminated_at string") \
        .selectExpr("id", "email", "login", "upn", "cast(terminated_at as timestamp_ntz) as terminated_at")


def test_edge_cases(spark):
    roster = spark.createDataFrame([(name, u, e) for name, u, e, _ in CASES],
                                   "run_id string, username string, email string")
    report = label_pairs(match_any_key(roster, _directory(spark)), "2025-01-01 00:00:00")
    got = {}
    for r in report.select("run_id", "directory_id", "status", is_enabled().alias("flag")).collect():
        got.setdefault(r["run_id"], []).append((r["directory_id"], r["status"], r["flag"]))
    for name, _, _, expected in CASES:
        assert sorted(got[name], key=str) == sorted(expected, key=str), name


def test_termination_date_is_carried_as_text(spark):
    roster = spark.createDataFrame([("r", "cy", "cy@x.test")], "run_id string, username string, email string")
    row = label_pairs(match_any_key(roster, _directory(spark)), "2025-01-01 00:00:00").first()
    assert row["terminated_text"] == "2024-12-01 00:00:00"


def _literal_or_join(roster, directory):
    out = []
    for (run, u, e) in roster:
        hits = [d for d in directory
                if (e is not None and d[1] is not None and e == d[1]) or (u is not None and d[2] is not None and u == d[2])]
        out.extend((run, u, e, d[0]) for d in hits) if hits else out.append((run, u, e, None))
    return Counter(out)


KEYS = st.sampled_from([None, "", "a", "b", "A"])


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(roster=st.lists(st.tuples(KEYS, KEYS), min_size=1, max_size=6),
       directory=st.lists(st.tuples(KEYS, KEYS), min_size=0, max_size=6))
def test_rewrite_equals_literal_or_join(spark, roster, directory):
    r_rows = [(f"r{i}", u, e) for i, (u, e) in enumerate(roster)]
    d_rows = [(i + 1, e, lg, None) for i, (e, lg) in enumerate(directory)]
    r_df = spark.createDataFrame(r_rows, "run_id string, username string, email string")
    d_df = _directory(spark, d_rows) if d_rows else spark.createDataFrame([], DIRECTORY_SCHEMA)
    want = _literal_or_join(r_rows, [(i, e, lg) for i, e, lg, _ in d_rows])
    # Salting every key held more than once exercises the split path on these tiny inputs.
    for hot_key_rows, salts in ((100_000, 32), (1, 3)):
        got = Counter((r["run_id"], r["username"], r["email"], r["directory_id"])
                      for r in match_any_key(r_df, d_df, hot_key_rows=hot_key_rows, salts=salts).collect())
        assert got == want


def test_plan_has_no_nested_loop_or_cartesian(spark):
    roster = spark.createDataFrame([("r", "a", "a@x")], "run_id string, username string, email string")
    plan = match_any_key(roster, _directory(spark))._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


ENTRIES_SCHEMA = ("run_id string, source_file string, table_no int, row_no bigint, username string, "
                  "email string, content_hash binary, loaded_at timestamp_ntz")


def _entries(spark, rows):
    return spark.createDataFrame(
        [(run, "f.xlsx", 1, n, u, e, None) for run, n, u, e in rows],
        "run_id string, source_file string, table_no int, row_no bigint, username string, email string, "
        "content_hash binary").selectExpr("*", "timestamp_ntz'2025-01-10 00:00:00' as loaded_at")


def test_cleaning_rules(spark):
    rows = [
        ("r", 1, "Usuario", "Correo"),           # heading row staged as data
        ("r", 2, "\u00a0Bo\u2003", None),             # padded with NBSP: trimmed, email filled from username
        ("r", 3, "Bo", "b@x.test"),              # later row of the same username: dropped
        ("r", 4, "bo", "C@X.TEST"),              # usernames are case-sensitive; email lower-cased
        ("r", 5, None, None),                    # neither value: dropped
        ("r", 6, "\t", "a@x.test"),              # email only: username ''
        ("r", 7, "", "z@x.test"),                # another email-only row: '' already kept
        ("r", 8, "user", "x@x.test"),            # English heading word: dropped
    ]
    got = {(r["username"], r["email"]) for r in clean_staged(_entries(spark, rows)).collect()}
    assert got == {("Bo", "bo"), ("bo", "c@x.test"), ("", "a@x.test")}


def test_dedup_ignores_partitioning(spark):
    rows = [("r", n, f"u{n % 7}", f"e{n}@x") for n in range(200)]
    a = {tuple(r) for r in clean_staged(_entries(spark, rows)).collect()}
    b = {tuple(r) for r in clean_staged(_entries(spark, rows).repartition(13)).collect()}
    assert a == b and len(a) == 7
    assert all(r[5] < 7 for r in a)


def test_session_settings_choose_the_hot_key_split(spark):
    # Made-up keys: one login held by many directory rows.
    directory = _directory(spark, [(i, None, "shared", None) for i in range(1, 41)])
    roster = spark.createDataFrame([("r", "shared", "s@x.test"), ("r", "other", "o@x.test")],
                                   "run_id string, username string, email string")
    want = Counter([("r", "shared", i) for i in range(1, 41)] + [("r", "other", None)])
    spark.conf.set("rollcall.match.hotKeyRows", "5")
    spark.conf.set("rollcall.match.salts", "4")
    try:
        pairs = match_any_key(roster, directory)
        got = Counter((r["run_id"], r["username"], r["directory_id"]) for r in pairs.collect())
        assert "_salt" not in "".join(pairs.columns)
    finally:
        spark.conf.unset("rollcall.match.hotKeyRows")
        spark.conf.unset("rollcall.match.salts")
    assert got == want


def test_pairs_of_a_blank_email_come_from_several_tasks(spark):
    # Made-up keys: many people and many accounts without an email.
    directory = _directory(spark, [(i, "", f"d{i}", None) for i in range(1, 1202)])
    roster = spark.createDataFrame([("r", f"u{n}", "") for n in range(40)], "run_id string, username string, email string").coalesce(1)
    tasks = match_any_key(roster, directory).groupBy(F.spark_partition_id().alias("task")).count().collect()
    assert sum(t["count"] for t in tasks) == 40 * 1201
    assert len(tasks) > 1
