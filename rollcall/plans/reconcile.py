"""Jobs over the staged roster and the directory: the match report and what is read from it.

Each job takes a session and the folder holding the tables and returns a DataFrame. Parameters
default to the values the results screen and the maintenance procedures use; ``report_dir`` names a
report stored by ``reconcile_staged``, which is then read instead of matching again; ``as_of`` stands
for the wall clock and is an argument so that re-runs are reproducible.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.text import is_uuid
from rollcall.operators import directory as dirops
from rollcall.operators import report as rpt
from rollcall.operators.clean import clean_staged
from rollcall.operators.match import DIRECTORY_FIELDS, label_pairs, match_any_key
from rollcall.session import materialize, scratch_path
from rollcall.sinks import store, workbook
from rollcall.sources.tables import read_table

# The fixed clock of the reproducible jobs: the end of the stored 90-day span.
DEFAULT_AS_OF = "2025-04-06 00:00:00"
# An id that names no run, included in the default purge request to show the zero case.
UNKNOWN_RUN = "00000000-0000-0000-0000-000000000000"


def clean_roster(entries: DataFrame) -> DataFrame:
    """The cleaned, first-per-username roster, written once to the checkpoint folder.

    The matching job reads it in two joins and a union branch; storing it means the whole
    staged roster is scanned, cleaned and shuffled for deduplication once, not once per branch.
    """
    return materialize(clean_staged(entries), "clean-roster")


def staged_pairs(entries: DataFrame, identities: DataFrame, fields: Sequence[str] = DIRECTORY_FIELDS) -> DataFrame:
    """Clean staged rows paired with the directory, with ``fields`` of the pair's person.

    The match reads these rows once, and again only for keys that very many people hold, where Spark reuses the shuffle of the cleaning.
    So they are not stored in between.
    """
    return match_any_key(clean_staged(entries, carry=()).select("run_id", "username", "email"), identities, fields=fields)


def staged_report(entries: DataFrame, identities: DataFrame, as_of=DEFAULT_AS_OF, fields: Sequence[str] = DIRECTORY_FIELDS) -> DataFrame:
    """The match report of every staged run, with ``fields`` of the matched people."""
    return label_pairs(staged_pairs(entries, identities, fields), as_of)


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "roster_entries"), read_table(spark, data_dir, "identities")


def _runs(entries: DataFrame) -> DataFrame:
    return entries.select("run_id").distinct()


def _report(spark: SparkSession, entries: DataFrame, identities: DataFrame, as_of, report_dir: str | None,
            fields: Sequence[str] = DIRECTORY_FIELDS) -> DataFrame:
    """The stored report if ``report_dir`` names one, else the report matched anew with ``fields`` of the matched people."""
    return staged_report(entries, identities, as_of, fields) if report_dir is None else store.read_report(spark, report_dir)


def match_report(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, report_dir: str | None = None,
                 fields: Sequence[str] = DIRECTORY_FIELDS) -> DataFrame:
    """The report of all staged runs: the one stored in ``report_dir``, or else matched anew."""
    return _report(spark, *_inputs(spark, data_dir), as_of, report_dir, fields)


def reconcile_staged(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                     report_dir: str | None = None, run_log_dir: str | None = None) -> DataFrame:
    """Match every staged run against the directory on email or login and label each pair.

    With ``report_dir`` the report is written partitioned by run_id (a re-run replaces only its
    own runs, also one that now has no rows) and these runs are read back; with ``run_log_dir`` one log row per run is appended.
    """
    entries, identities = _inputs(spark, data_dir)
    report = staged_report(entries, identities, as_of)
    if report_dir is None:
        return report
    store.write_report(report, report_dir, _runs(entries))
    stored = store.read_report(spark, report_dir).join(_runs(entries), "run_id", "left_semi")
    if run_log_dir is not None:
        store.append_run_log(store.match_log_rows(_runs(entries), stored, as_of), run_log_dir)
    return stored.select(*[c for c in report.columns])


def reconcile_active_directory(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Match every staged run against the active part of the directory only.

    The other database variant matches against a directory view that keeps people active by
    both status codes and holding a cloud object id; the termination date still plays no part.
    """
    entries, identities = _inputs(spark, data_dir)
    active = dirops.active_directory(identities)
    return label_pairs(match_any_key(clean_roster(entries), active), as_of)


def run_summary(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, report_dir: str | None = None) -> DataFrame:
    """Per staged run: report rows, enabled by flag, inactive and success."""
    entries, identities = _inputs(spark, data_dir)
    return rpt.run_summary(_report(spark, entries, identities, as_of, report_dir), _runs(entries))


def run_statistics(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, report_dir: str | None = None) -> DataFrame:
    """Per run in the report: rows, enabled and inactive by status, first and last time."""
    entries, identities = _inputs(spark, data_dir)
    return rpt.run_statistics(_report(spark, entries, identities, as_of, report_dir))


def status_percentages(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, report_dir: str | None = None) -> DataFrame:
    """Per staged run: enabled and inactive shares of report rows, in percent."""
    entries, identities = _inputs(spark, data_dir)
    return rpt.status_percentages(rpt.run_summary(_report(spark, entries, identities, as_of, report_dir), _runs(entries)))


def busiest_run(entries: DataFrame) -> DataFrame:
    """The run with the most staged rows (ties to the least id), as a one-row frame."""
    return (entries.groupBy("run_id").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.col("n").desc(), F.col("run_id")).limit(1).select("run_id"))


def results_page(spark: SparkSession, data_dir: str, run: str | None = None, page: int = rpt.DEFAULT_PAGE,
                 size: int = rpt.DEFAULT_PAGE_SIZE, as_of=DEFAULT_AS_OF, report_dir: str | None = None) -> DataFrame:
    """One page of one run's results as the results screen shows it.

    Without ``run`` the page of the run with the most staged rows is shown. Cleaning and
    matching work run by run, so only the requested run's staged rows are read and matched.
    """
    entries, identities = _inputs(spark, data_dir)
    if run is None:
        wanted = busiest_run(entries)
        run_rows = entries.join(wanted, "run_id", "left_semi")
    else:
        wanted = run
        run_rows = entries.where(F.col("run_id") == F.lit(run))
    report = _report(spark, run_rows, identities, as_of, report_dir)
    if run is not None:
        report = report.where(F.col("run_id") == F.lit(run))  # reads the run's partition alone
    return rpt.results_page(report, wanted, page, size)


def page_metadata(spark: SparkSession, data_dir: str, page: int = rpt.DEFAULT_PAGE,
                  size: int = rpt.DEFAULT_PAGE_SIZE, as_of=DEFAULT_AS_OF, report_dir: str | None = None) -> DataFrame:
    """Per staged run: page count, shown row range and neighbouring pages for one page."""
    entries, identities = _inputs(spark, data_dir)
    return rpt.page_metadata(_report(spark, entries, identities, as_of, report_dir), _runs(entries), page, size)


def _export(spark: SparkSession, data_dir: str, inactive_only: bool, as_of, out_dir: str | None,
            report_dir: str | None) -> DataFrame:
    entries, identities = _inputs(spark, data_dir)
    rows = rpt.export_rows(_report(spark, entries, identities, as_of, report_dir), inactive_only=inactive_only)
    if out_dir is not None:
        rows = materialize(rows, "export-rows")
        sheet = workbook.INACTIVE_SHEET if inactive_only else workbook.RESULTS_SHEET
        workbook.write_workbooks(rows.withColumn("sheet", F.lit(sheet)), _runs(entries), [sheet], as_of, out_dir)
    return rows


def export_files(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, out_dir: str | None = None, report_dir: str | None = None) -> DataFrame:
    """Write both downloads of every run to ``out_dir``, or else under the checkpoint folder, and read all their lines back.

    A header line is row 1 of its file; data starts at row 2 and goes on in the next part where a sheet is full.
    """
    entries, identities = _inputs(spark, data_dir)
    out_dir = out_dir or scratch_path(spark, "exports")
    report = materialize(_report(spark, entries, identities, as_of, report_dir), "export-report")
    sheets = {workbook.RESULTS_SHEET: False, workbook.INACTIVE_SHEET: True}
    parts = [rpt.export_rows(report, inactive_only).withColumn("sheet", F.lit(sheet)) for sheet, inactive_only in sheets.items()]
    files = workbook.write_workbooks(materialize(parts[0].unionByName(parts[1]), "export-rows"), _runs(entries), list(sheets), as_of, out_dir)
    return workbook.read_workbooks(spark, files, out_dir)


def export_report(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, out_dir: str | None = None,
                  report_dir: str | None = None) -> DataFrame:
    """Sheet rows of every run's results download.

    With ``out_dir`` one workbook per run (sheet ``Resultados``, split into sheet-sized parts) is
    also written there; a run without report rows gets a header-only workbook.
    """
    return _export(spark, data_dir, False, as_of, out_dir, report_dir)


def export_inactive(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, out_dir: str | None = None,
                    report_dir: str | None = None) -> DataFrame:
    """Sheet rows of every run's inactive-users download; with ``out_dir`` also the workbooks."""
    return _export(spark, data_dir, True, as_of, out_dir, report_dir)


def fanout_accounts(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Roster accounts that matched more than one directory person in a run."""
    entries, identities = _inputs(spark, data_dir)
    return rpt.fanout_accounts(staged_report(entries, identities, as_of))


def mixed_status_accounts(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Roster accounts both enabled and inactive within one run."""
    entries, identities = _inputs(spark, data_dir)
    return rpt.mixed_status_accounts(staged_report(entries, identities, as_of, ["matched_email"]))


def inactive_by_domain(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per run and email domain: report rows and inactive rows."""
    entries, identities = _inputs(spark, data_dir)
    return rpt.inactive_by_domain(staged_report(entries, identities, as_of))


def terminated_enabled_audit(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Enabled pairs whose directory person left at or before ``as_of``."""
    entries, identities = _inputs(spark, data_dir)
    return rpt.terminated_enabled_audit(staged_pairs(entries, identities), as_of)


def unlisted_directory_people(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Directory people no run paired with."""
    entries, identities = _inputs(spark, data_dir)
    return rpt.unlisted_directory_people(clean_roster(entries), identities)


def account_history(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per roster username across runs: runs, first and last load, latest status."""
    entries, identities = _inputs(spark, data_dir)
    clean = materialize(clean_staged(entries, carry=()).select("run_id", "username", "email", "loaded_at"), "clean-roster")
    return rpt.account_history(clean, label_pairs(match_any_key(clean.select("run_id", "username", "email"), identities, fields=["matched_email"]), as_of))


def case_only_misses(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Unmatched roster accounts and the directory people they match ignoring case."""
    entries, identities = _inputs(spark, data_dir)
    return rpt.case_only_misses(staged_report(entries, identities, as_of), identities)


def malformed_runs(entries: DataFrame) -> DataFrame:
    """Staged run ids that are not UUID-shaped: the runs the staging step refuses."""
    return entries.select("run_id").where(~is_uuid("run_id")).distinct()


def purge_runs(spark: SparkSession, data_dir: str, runs: list[str] | None = None, as_of=DEFAULT_AS_OF,
               staged_dest: str | None = None, report_dest: str | None = None, report_dir: str | None = None) -> DataFrame:
    """Remove runs from the staged roster and the report, counting the rows removed.

    Without ``runs`` the malformed run ids are purged, plus one unknown id. With destinations,
    the surviving rows are written there as new versions of the two tables. With ``report_dir`` the stored
    report is purged: its surviving rows are copied as they are. Otherwise the report is matched anew, run by run.
    """
    entries, identities = _inputs(spark, data_dir)
    if runs is None:
        wanted = malformed_runs(entries).unionByName(spark.createDataFrame([(UNKNOWN_RUN,)], "run_id string"))
    else:
        wanted = spark.createDataFrame([(r,) for r in runs], "run_id string")
    if staged_dest is not None:
        store.write_version(entries.join(wanted, "run_id", "left_anti"), staged_dest)
    def part(how: str) -> DataFrame:
        if report_dir is not None:
            return store.read_report(spark, report_dir).join(wanted, "run_id", how)
        return staged_report(entries.join(wanted, "run_id", how), identities, as_of)

    if report_dest is not None:
        store.write_version(part("left_anti"), report_dest, partition_by="run_id")
    purged = part("left_semi")
    return rpt.removed_counts(entries, purged, wanted)
