"""Summaries, pages, exports and audits over the match report.

Report rows: run_id, username, email, directory_id, matched_email, matched_upn, terminated_text,
status, generated_at. Every report row counts, so one roster account that matched several
directory people counts several times, possibly as both enabled and inactive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.text import ENABLED, INACTIVE, email_domain, percent_one_decimal
from rollcall.operators.match import as_timestamp, match_setting, salted_inner_join
from rollcall.operators.ordering import number_in_order
from rollcall.session import materialize

# Defaults of the results screen.
DEFAULT_PAGE = 1
DEFAULT_PAGE_SIZE = 20
# Sheet rows per exported workbook part: a worksheet holds 1,048,576 rows including the header.
SHEET_DATA_ROWS = 1_048_575


def is_enabled() -> Column:
    """The results flag: the pair carries a directory email that is neither null nor ''."""
    return F.col("matched_email").isNotNull() & (F.col("matched_email") != "")


def run_summary(report: DataFrame, runs: DataFrame) -> DataFrame:
    """Per requested run: total report rows, enabled by flag, inactive = total - enabled, success.

    ``runs`` holds one column run_id; runs without report rows give 0, 0, 0, false.
    """
    counts = report.groupBy("run_id").agg(F.count(F.lit(1)).alias("total"),
                                          F.count_if(is_enabled()).alias("enabled"))
    total = F.coalesce(F.col("total"), F.lit(0)).cast("bigint")
    enabled = F.coalesce(F.col("enabled"), F.lit(0)).cast("bigint")
    return (runs.select("run_id").distinct().join(counts, "run_id", "left")
            .select("run_id", total.alias("total"), enabled.alias("enabled"),
                    (total - enabled).alias("inactive"), (total > 0).alias("succeeded")))


def run_statistics(report: DataFrame) -> DataFrame:
    """Per run present in the report: rows, enabled and inactive by status, first and last time."""
    return report.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("status") == ENABLED).alias("enabled"),
        F.count_if(F.col("status") == INACTIVE).alias("inactive"),
        F.min("generated_at").alias("first_at"),
        F.max("generated_at").alias("last_at"),
    )


def status_percentages(summary: DataFrame) -> DataFrame:
    """Enabled and inactive shares of each run's report rows, in percent to one decimal."""
    return summary.select(
        "run_id", "total", "enabled", "inactive",
        percent_one_decimal(F.col("enabled"), F.col("total")).alias("enabled_pct"),
        percent_one_decimal(F.col("inactive"), F.col("total")).alias("inactive_pct"),
    )


def _check_page(page: int, size: int) -> None:
    if page < 1 or size < 1:
        raise ValueError(f"page and size must be at least 1, got page={page}, size={size}")


def results_page(report: DataFrame, run: str | DataFrame, page: int = DEFAULT_PAGE,
                 size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """One page of one run's results, ordered by username then directory_id (null first).

    ``run`` is a run id (exact match) or a one-row frame of run_id. The sort plus offset and
    limit plans as a bounded top-k, so only page * size rows per task are kept. An unknown run
    id gives no rows.
    """
    _check_page(page, size)
    first = (page - 1) * size
    if isinstance(run, DataFrame):
        rows = report.join(run.select("run_id"), "run_id", "left_semi")
    else:
        rows = report.where(F.col("run_id") == F.lit(run))
    rows = (rows.orderBy(F.col("username").asc_nulls_first(), F.col("directory_id").asc_nulls_first())
            .offset(first).limit(size))
    numbered = rows.withColumn(
        "position",
        F.lit(first).cast("bigint") + F.row_number().over(
            Window.orderBy(F.col("username").asc_nulls_first(), F.col("directory_id").asc_nulls_first())))
    return numbered.select(
        "run_id", "position",
        F.coalesce("username", F.lit("")).alias("username"),
        F.coalesce("username", F.lit("")).alias("display_name"),
        F.coalesce("email", F.lit("")).alias("email"),
        "status",
        is_enabled().alias("is_enabled"),
        F.col("generated_at").alias("checked_at"),
    )


def page_metadata(report: DataFrame, runs: DataFrame, page: int = DEFAULT_PAGE,
                  size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """Per run: total rows, page count, the shown row range and the neighbouring page numbers."""
    _check_page(page, size)
    counts = report.groupBy("run_id").agg(F.count(F.lit(1)).alias("n"))
    total = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    meta = runs.select("run_id").distinct().join(counts, "run_id", "left").select("run_id", total.alias("total"))
    pages = F.ceil(F.col("total") / F.lit(size)).cast("bigint")
    lo = F.greatest(F.lit(1), F.lit(page - 2)).cast("bigint")
    hi = F.least(F.col("pages"), F.lit(page + 2)).cast("bigint")
    empty = F.array().cast("array<bigint>")
    return (meta.withColumn("pages", pages)
            .select(
                "run_id", "total", "pages",
                F.when(F.col("total") == 0, F.lit(0)).otherwise(F.lit((page - 1) * size + 1)).cast("bigint").alias("first_row"),
                F.when(F.col("total") == 0, F.lit(0)).otherwise(F.least(F.lit(page * size), F.col("total"))).cast("bigint").alias("last_row"),
                F.when((F.col("pages") > 0) & (lo <= hi), F.sequence(lo, hi)).otherwise(empty).alias("nearby"),
            ))


def export_rows(report: DataFrame, inactive_only: bool = False) -> DataFrame:
    """Rows of the results download, numbered from sheet row 2 per run in username order.

    With ``inactive_only`` only rows without a non-empty matched email are kept and all are
    labelled ``Inactivo``. The numbering is distributed (see ``number_in_order``).
    """
    rows = report
    status = F.col("status")
    if inactive_only:
        rows = rows.where(~is_enabled())
        status = F.lit(INACTIVE)
    rows = rows.select(
        "run_id", "username", "directory_id",
        F.coalesce("username", F.lit("")).alias("u"),
        F.coalesce("email", F.lit("")).alias("e"),
        status.alias("status"),
        F.date_format("generated_at", "dd/MM/yyyy").alias("process_date"),
    )
    numbered = number_in_order(rows, ["run_id"], [F.col("username").asc_nulls_first(),
                                                   F.col("directory_id").asc_nulls_first()],
                               name="sheet_row", start=2)
    return numbered.select("run_id", "sheet_row", F.col("u").alias("username"), F.col("u").alias("full_name"),
                           F.col("e").alias("email"), "status", "process_date")


def fanout_accounts(report: DataFrame) -> DataFrame:
    """Roster accounts of a run paired with two or more directory people."""
    return (report.groupBy("run_id", "username")
            .agg(F.count(F.lit(1)).alias("pairs"),
                 F.count_if(F.col("status") == ENABLED).alias("enabled_pairs"),
                 F.sort_array(F.collect_list("directory_id")).alias("directory_ids"))
            .where(F.col("pairs") >= 2))


def mixed_status_accounts(report: DataFrame) -> DataFrame:
    """Roster accounts of a run with both an enabled and an inactive pair."""
    return (report.groupBy("run_id", "username")
            .agg(F.count_if(F.col("status") == ENABLED).alias("enabled_rows"),
                 F.count_if(F.col("status") == INACTIVE).alias("inactive_rows"))
            .where((F.col("enabled_rows") > 0) & (F.col("inactive_rows") > 0)))


def inactive_by_domain(report: DataFrame) -> DataFrame:
    """Per run and email domain ('' without '@'): report rows and inactive rows."""
    domain = F.coalesce(email_domain("email"), F.lit(""))
    return (report.withColumn("domain", domain)
            .groupBy("run_id", "domain")
            .agg(F.count(F.lit(1)).alias("report_rows"),
                 F.count_if(F.col("status") == INACTIVE).alias("inactive")))


def terminated_enabled_audit(pairs: DataFrame, as_of) -> DataFrame:
    """Enabled pairs whose directory person has a termination date at or before ``as_of``."""
    return (pairs.where(F.col("matched_email").isNotNull()
                        & F.col("matched_terminated_at").isNotNull()
                        & (F.col("matched_terminated_at") <= as_timestamp(as_of)))
            .select("run_id", "username", "email", "directory_id",
                    F.col("matched_terminated_at").alias("terminated_at")))


def unlisted_directory_people(clean: DataFrame, directory: DataFrame) -> DataFrame:
    """Directory people whose email and login no cleaned roster row holds. No pairs are built for this."""
    emails, usernames = (clean.select(F.col(c).alias(f"listed_{c}")).distinct() for c in ("email", "username"))
    unlisted = directory.join(emails, F.col("email") == F.col("listed_email"), "left_anti")
    unlisted = unlisted.join(usernames, F.col("login") == F.col("listed_username"), "left_anti")
    return unlisted.select("id", "email", "login", "terminated_at")


def account_history(clean: DataFrame, report: DataFrame) -> DataFrame:
    """Per non-empty username over all runs: runs listing it, first and last load, latest status.

    The latest run is the one with the greatest loaded_at (ties to the greatest run_id); the
    account was enabled there when any of its report rows in that run is ``Habilitado``. ``clean`` has one
    row per run and username, so runs are counted without telling them apart.
    """
    history = (clean.where(F.col("username") != "")
               .groupBy("username")
               .agg(F.count("run_id").alias("runs"),
                    F.min("loaded_at").alias("first_loaded_at"),
                    F.max("loaded_at").alias("last_loaded_at"),
                    F.max(F.struct("loaded_at", "run_id")).getField("run_id").alias("latest_run")))
    enabled = (report.groupBy("run_id", "username")
               .agg(F.max((F.col("status") == ENABLED).cast("int")).alias("any_enabled")))
    joined = history.join(enabled, (history["latest_run"] == enabled["run_id"])
                          & (history["username"] == enabled["username"]), "left")
    return joined.select(history["username"], "runs", "first_loaded_at", "last_loaded_at",
                         F.coalesce(F.col("any_enabled") == 1, F.lit(False)).alias("last_enabled"))


def case_only_misses(report: DataFrame, directory: DataFrame) -> DataFrame:
    """Unmatched report rows and the directory people they would match ignoring letter case.

    The OR of the two case-folded keys is split into disjoint equi-joins, with hot keys salted as
    in the match. Both read the unmatched rows, which are stored so that the match runs once.
    """
    miss = materialize(report.where(F.col("directory_id").isNull())
                       .select("run_id", "username", F.lower("email").alias("le"), F.lower("username").alias("lu")), "unmatched-rows")
    d = directory.select(F.col("id").alias("candidate_id"), F.lower("email").alias("de"), F.lower("login").alias("dl"))
    both = F.coalesce(F.col("lu") == F.col("dl"), F.lit(False))
    hot_key_rows, salts = match_setting(report)
    by_email = (salted_inner_join(miss, d.where(F.col("de").isNotNull()), "le", "de", None, hot_key_rows, salts, "candidate_id")
                .select("run_id", "username", "candidate_id",
                        F.when(both, F.lit("both")).otherwise(F.lit("email")).alias("via")))
    not_email = ~F.coalesce(F.col("le") == F.col("de"), F.lit(False))
    by_login = (salted_inner_join(miss, d.where(F.col("dl").isNotNull()), "lu", "dl", not_email, hot_key_rows, salts, "candidate_id")
                .select("run_id", "username", "candidate_id", F.lit("login").alias("via")))
    return by_email.unionByName(by_login)


def removed_counts(entries: DataFrame, report: DataFrame, runs: DataFrame) -> DataFrame:
    """Rows a purge of ``runs`` removes: staged rows (copies each count) and report rows."""
    wanted = runs.select("run_id").distinct()
    staged = entries.join(wanted, "run_id", "left_semi").groupBy("run_id").agg(F.count(F.lit(1)).alias("s"))
    reported = report.join(wanted, "run_id", "left_semi").groupBy("run_id").agg(F.count(F.lit(1)).alias("r"))
    return (wanted.join(staged, "run_id", "left").join(reported, "run_id", "left")
            .select("run_id", F.coalesce("s", F.lit(0)).cast("bigint").alias("staged_removed"),
                    F.coalesce("r", F.lit(0)).cast("bigint").alias("report_removed")))
