"""Jobs without reference SQL, checked against brute-force Python over the same tables, and report invariants."""

from __future__ import annotations

import io
import zipfile
from collections import Counter

from pyspark.sql import functions as F

from rollcall.functions.text import utrim
from rollcall.operators import report as rpt
from rollcall.plans import reconcile as reconcile_jobs
from rollcall.plans import staging as staging_jobs
from rollcall.sources.tables import read_table

FIXED_NAMES = ("HM_Listado_de_Usuarios", "Listado_Usuarios")


def _text(content: bytes) -> str:
    if content[:2] == b"\xff\xfe":
        return content[2:].decode("utf-16-le", errors="replace")
    if content[:2] == b"\xfe\xff":
        return content[2:].decode("utf-16-be", errors="replace")
    text = content.decode("utf-8", errors="replace")
    return text[1:] if text.startswith("﻿") else text


def _is_workbook(content: bytes) -> bool:
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as z:
            z.getinfo("xl/workbook.xml")
        return True
    except (zipfile.BadZipFile, KeyError, OSError, ValueError, EOFError, NotImplementedError, RuntimeError):
        return False


def _expected_format(name: str | None, content: bytes) -> str:
    if name is not None and any(n in name for n in FIXED_NAMES):
        return "fixed"
    if _is_workbook(content):
        return "workbook"
    text = _text(content)
    return "html" if any(m in text for m in ("<html", "<table", "<?xml")) else "delimited"


def _expected_delimiter(content: bytes) -> str | None:
    line = _text(content)
    for i, ch in enumerate(line):
        if ch in "\r\n":
            line = line[:i]
            break
    for d in ("\t", ",", ";"):
        if d in line:
            return d
    return None


def test_approx_distinct_accounts_within_five_percent(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        entries = read_table(spark, folder, "roster_entries")
        u = utrim("username")
        exact = {r["run_id"]: r["n"] for r in entries.groupBy("run_id").agg(
            F.count_distinct(F.when(u != "", u)).alias("n")).collect()}
        got = {r["run_id"]: r["estimate"] for r in staging_jobs.approx_distinct_accounts(spark, folder).collect()}
        assert set(got) == set(exact)
        for run, n in exact.items():
            assert abs(got[run] - n) <= 0.05 * n, (run, got[run], n)


def test_pages_concatenate_to_the_sorted_report(spark, odd_dir):
    entries = read_table(spark, odd_dir, "roster_entries")
    identities = read_table(spark, odd_dir, "identities")
    report = reconcile_jobs.staged_report(entries, identities)
    run = reconcile_jobs.busiest_run(entries).first()["run_id"]
    rows = [r for r in report.where(F.col("run_id") == run).collect()]
    rows.sort(key=lambda r: (r["username"] is not None, r["username"] or "",
                             r["directory_id"] is not None, r["directory_id"] or 0))
    size, page, seen = 37, 1, []
    while True:
        got = rpt.results_page(report, run, page, size).orderBy("position").collect()
        if not got:
            break
        seen.extend(got)
        page += 1
    assert [r["position"] for r in seen] == list(range(1, len(rows) + 1))
    assert [(r["username"], r["status"]) for r in seen] == [(r["username"] or "", r["status"]) for r in rows]


def test_summary_invariants(spark, odd_dir):
    summary = reconcile_jobs.run_summary(spark, odd_dir).collect()
    stats = {r["run_id"]: r for r in reconcile_jobs.run_statistics(spark, odd_dir).collect()}
    for r in summary:
        assert r["enabled"] + r["inactive"] == r["total"]
        assert r["succeeded"] == (r["total"] > 0)
        if r["total"]:
            s = stats[r["run_id"]]
            assert s["total"] == r["total"] and s["enabled"] + s["inactive"] == s["total"]
            # Enabled by status counts '' matched emails that the flag does not.
            assert s["enabled"] >= r["enabled"]
    pct = reconcile_jobs.status_percentages(spark, odd_dir).collect()
    assert all(abs(p["enabled_pct"] + p["inactive_pct"] - (100.0 if p["total"] else 0.0)) <= 0.1 for p in pct)
    counts = Counter(r["run_id"] for r in summary)
    assert max(counts.values()) == 1
