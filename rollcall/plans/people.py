"""Jobs about people: records of one person, candidates for unmatched accounts, and access reviews of enabled ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollcall.operators import people
from rollcall.operators.match import match_any_key
from rollcall.plans.reconcile import DEFAULT_AS_OF, clean_roster, match_report
from rollcall.sources.tables import read_table


def unify_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """The person behind each record of the current directory and its older export, re-hires included."""
    return people.unify_people(read_table(spark, data_dir, "identities"), read_table(spark, data_dir, "legacy_identities"))


def suggest_people(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, report_dir: str | None = None) -> DataFrame:
    """Directory people whom accounts without a match name by full name, principal name or mailbox."""
    return people.suggest_people(match_report(spark, data_dir, as_of, report_dir, ["directory_id", "matched_email"]), read_table(spark, data_dir, "identities"))


def assign_account_reviewers(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, report_dir: str | None = None) -> DataFrame:
    """Per enabled account, the nearest manager of its holder who is still employed, for an access review."""
    return people.assign_reviewers(match_report(spark, data_dir, as_of, report_dir), read_table(spark, data_dir, "identities"), as_of)


def access_by_manager(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, report_dir: str | None = None) -> DataFrame:
    """People and enabled accounts in each manager's whole organisation, and how many belong to people who left."""
    return people.access_by_manager(match_report(spark, data_dir, as_of, report_dir), read_table(spark, data_dir, "identities"), as_of)


def track_leaver_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts that rosters went on listing after all their holders had left, and when they were closed."""
    entries = read_table(spark, data_dir, "roster_entries")
    clean = clean_roster(entries)
    return people.leaver_accounts(entries, clean, match_any_key(clean, read_table(spark, data_dir, "identities")))
