"""People behind directory records and roster accounts: which records are one person, whom an unmatched account names, who reviews it,
what a manager's organisation may access, and which accounts outlive their holders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.text import ENABLED, utrim
from rollcall.operators.components import connected_components
from rollcall.operators.directory import manager_links
from rollcall.operators.match import as_timestamp, match_setting, salted_inner_join
from rollcall.operators.ordering import number_in_order
from rollcall.session import materialize

# What an unmatched account may name of a person, in the order in which it is reported.
NAME_FORMS = ["full_name", "upn", "mailbox"]
# Columns of a directory record that tell who it is about.
PERSONAL_COLUMNS = ["email", "login", "upn", "full_name"]


def unify_people(current: DataFrame, legacy: DataFrame) -> DataFrame:
    """The person behind each record of two directory snapshots: source, id, person_id and how many records the person has.

    Records belong together when they share an id, a login, or an email and a full name, directly or through other records. Texts
    are compared in lower case without outer white space, and blank ones equal nothing. A shared email alone links nobody, since
    teams share mailboxes. Every record of a shared value is linked to the lowest id that holds it, so a value held very often
    gives one link per record.
    """
    columns = ["id", "login", "email", "full_name"]
    records = materialize(current.select(F.lit("current").alias("source"), *columns)
                          .unionByName(legacy.select(F.lit("legacy").alias("source"), *columns)), "people-records")
    login, email, name = (F.lower(utrim(c)) for c in columns[1:])
    shared = F.array_compact(F.array(
        F.when(login != "", F.struct(login.alias("value"), F.lit(None).cast("string").alias("name"))),
        F.when((email != "") & (name != ""), F.struct(email.alias("value"), name.alias("name")))))
    held = records.select("id", F.explode(shared).alias("key"))
    lowest = held.groupBy("key").agg(F.min("id").alias("low"))
    links = held.join(lowest, held["key"].eqNullSafe(lowest["key"])).where("id > low").select(F.col("id").alias("a"), F.col("low").alias("b"))
    people = records.join(connected_components(links), "id", "left").select("source", "id", F.coalesce("component", "id").alias("person_id"))
    people = materialize(people, "people")
    return people.join(people.groupBy("person_id").agg(F.count("*").alias("records")), "person_id").select("source", "id", "person_id", "records")


def ids_of_people(current: DataFrame, legacy: DataFrame, wanted: DataFrame) -> DataFrame:
    """All record ids (id) of the people who have a record with an id of ``wanted``. Records that share an id are one person."""
    people = unify_people(current, legacy)
    persons = people.join(wanted.select("id"), "id", "left_semi").select("person_id").distinct()
    return people.join(persons, "person_id", "left_semi").select("id").distinct()


def values_of_nobody_else(current: DataFrame, legacy: DataFrame, ids: DataFrame) -> DataFrame:
    """Personal values (value) that only records with an id of ``ids`` hold, in lower case without outer white space.

    A value that anybody else holds in any of the personal columns, such as a team mailbox or a common name, is left out.
    """
    records = current.select("id", *PERSONAL_COLUMNS).unionByName(legacy.select("id", *PERSONAL_COLUMNS))
    own = records.join(ids.withColumn("own", F.lit(True)), "id", "left")
    held = own.select("own", F.explode(F.array(*[F.lower(utrim(c)) for c in PERSONAL_COLUMNS])).alias("value")).where("value != ''")
    return held.groupBy("value").agg(F.bool_and(F.coalesce("own", F.lit(False))).alias("own")).where("own").select("value")


def name_index(directory: DataFrame) -> DataFrame:
    """What people are called: one row per person (candidate_id) and lower-case name, with a flag for each form that it has."""
    mailbox = F.when(F.col("email").contains("@"), F.substring_index("email", "@", 1))
    names = [F.struct(F.lower(c).alias("name"), F.lit(form).alias("form")) for form, c in zip(NAME_FORMS, [F.col("full_name"), F.col("upn"), mailbox], strict=True)]
    rows = directory.select(F.col("id").alias("candidate_id"), F.explode(F.array(*names)).alias("n")).select("candidate_id", "n.*").where("name != ''")
    return rows.groupBy("candidate_id", "name").agg(*[F.bool_or(F.col("form") == form).alias(form) for form in NAME_FORMS])


def suggest_people(report: DataFrame, directory: DataFrame) -> DataFrame:
    """Directory people whom unmatched accounts name: run_id, username, candidate_id and ``via``, the forms that fit.

    A username may be a full name, a principal name or the mailbox part of an email; an email may be one of the latter two. Letter
    case is ignored, blank values name nobody, and every candidate is kept. Names that very many people bear are joined in slices.
    """
    missed = report.where(F.col("directory_id").isNull())
    texts = F.array(F.struct(F.lower("username").alias("called"), F.lit(True).alias("by_username")),
                    F.struct(F.lower("email").alias("called"), F.lit(False).alias("by_username")))
    called = missed.select("run_id", "username", F.explode(texts).alias("t")).select("run_id", "username", "t.*").where("called != ''")
    hot_key_rows, salts = match_setting(report)
    pairs = salted_inner_join(called, name_index(directory), "called", "name", F.col("by_username") | F.col("upn") | F.col("mailbox"),
                              hot_key_rows, salts, spread="candidate_id")
    fits = {"full_name": F.col("full_name") & F.col("by_username"), "upn": F.col("upn"), "mailbox": F.col("mailbox")}
    found = pairs.groupBy("run_id", "username", "candidate_id").agg(*[F.bool_or(fit).alias(form) for form, fit in fits.items()])
    via = F.array_compact(F.array(*[F.when(F.col(form), F.lit(form)) for form in NAME_FORMS]))
    return found.select("run_id", "username", "candidate_id", via.alias("via"))


def employed_managers(directory: DataFrame, as_of) -> DataFrame:
    """The nearest manager of each person who is still employed at ``as_of``: (id, reviewer_id), without people who have none.

    Each person without a result points to somebody further up, with nobody employed on the way. A round looks up that person's own
    result or else jumps to where they point, which doubles the distance. When a round finds nothing new, the rest go round in loops.
    """
    links = manager_links(directory)
    gone = F.coalesce(F.col("terminated_at") <= as_timestamp(as_of), F.lit(False))
    known = links.where("not coalesce(top, false)").join(directory.select(F.col("id").alias("holder"), gone.alias("gone")), "holder")
    known = materialize(known.select("id", "holder", "gone"), "managers")
    found = links.where("top").select("id", F.lit(None).cast("long").alias("reviewer_id")).unionByName(
        known.where("not gone").select("id", F.col("holder").alias("reviewer_id")))
    left = known.where("gone").select("id", F.col("holder").alias("target"))
    while True:
        ends = found.select(F.col("id").alias("target"), "reviewer_id", F.lit(True).alias("ended"))
        jumps = left.select(F.col("id").alias("target"), F.col("target").alias("next"))
        stepped = materialize(left.join(ends, "target", "left").join(jumps, "target", "left"), "managers")
        new = stepped.where("ended").select("id", "reviewer_id")
        left = stepped.where("ended is null").select("id", F.col("next").alias("target"))
        if new.isEmpty():
            return found.where("reviewer_id != id")  # who is reached only by a loop back to themselves has none
        found = found.unionByName(new)


def assign_reviewers(report: DataFrame, directory: DataFrame, as_of) -> DataFrame:
    """Per enabled account (username, directory_id): the runs that have it and its holder's nearest employed manager, or nulls."""
    accounts = report.where(F.col("status") == ENABLED).groupBy("username", "directory_id").agg(F.count_distinct("run_id").alias("runs"))
    reviewers = employed_managers(directory, as_of).withColumnRenamed("id", "directory_id")
    emails = directory.select(F.col("id").alias("reviewer_id"), F.col("email").alias("reviewer_email"))
    return (accounts.join(reviewers.join(emails, "reviewer_id"), "directory_id", "left")
            .select("username", "directory_id", "runs", "reviewer_id", "reviewer_email"))


def rows_in_loops(links: DataFrame) -> DataFrame:
    """The ids of ``links`` (id, holder) that lead back to themselves.

    Whoever can be reached by ever longer walks is in a loop. Each round doubles the length of all walks; once a round reaches as many
    people as the one before, only loops are left.
    """
    walks = links.where("holder is not null").select("id", F.col("holder").alias("target"))
    reached = None
    while reached != (now := walks.select("target").distinct().count()) and now:
        reached = now
        walks = materialize(walks.join(walks.select(F.col("id").alias("target"), F.col("target").alias("next")), "target")
                            .select("id", F.col("next").alias("target")), "manager-walks")
    return walks.select(F.col("target").alias("id")).distinct()


def totals_below(directory: DataFrame, own: DataFrame) -> DataFrame:
    """Sum the columns of ``own`` (id and counts, one row per person) over everybody below each person, at any distance.

    Everybody in a loop is below all others in it, and nobody is below themselves. People without anybody below get zeros.

    Each person starts with their own counts and their manager. In each round everybody hands what they hold to the person they point
    at and then points where that person points, so the distance covered doubles. No pairs of people are listed, and what a manager
    of very many people receives is summed before the shuffle. Loops are cut first; their members share one total in the end.
    """
    counts = [c for c in own.columns if c != "id"]
    links = manager_links(directory).select("id", F.when(~F.coalesce("top", F.lit(False)), F.col("holder")).alias("holder"))
    links = materialize(links, "managers")
    looped = materialize(rows_in_loops(links), "manager-loops")
    ring = connected_components(links.join(looped, "id", "left_semi").select(F.col("id").alias("a"), F.col("holder").alias("b")))
    ring = materialize(looped.join(ring, "id", "left").select("id", F.coalesce("component", "id").alias("loop")), "manager-loops")

    up = links.join(ring, "id", "left").select("id", F.when(F.col("loop").isNull(), F.col("holder")).alias("target"))
    held = materialize(own.join(up, "id"), "totals")
    while not (open_rows := held.where("target is not null")).isEmpty():
        handed = open_rows.groupBy(F.col("target").alias("id")).agg(*[F.sum(c).alias(f"more_{c}") for c in counts])
        jumps = open_rows.select(F.col("id").alias("target"), F.col("target").alias("next"))
        held = held.join(handed, "id", "left").join(jumps, "target", "left").select(
            "id", *[(F.col(c) + F.coalesce(f"more_{c}", F.lit(0))).alias(c) for c in counts], F.col("next").alias("target"))
        held = materialize(held, "totals")

    held = held.drop("target").join(ring, "id", "left")
    shared = held.where("loop is not null").groupBy("loop").agg(*[F.sum(c).alias(f"all_{c}") for c in counts])
    mine = own.select("id", *[F.col(c).alias(f"own_{c}") for c in counts])
    return held.join(shared, "loop", "left").join(mine, "id").select(
        "id", *[(F.coalesce(f"all_{c}", c) - F.col(f"own_{c}")).alias(c) for c in counts])


def access_by_manager(report: DataFrame, directory: DataFrame, as_of) -> DataFrame:
    """Per manager: people, leavers, accounts and leaver_accounts in the whole organisation below.

    Accounts are the distinct pairs of username and person that are enabled in any run. Leavers left at or before ``as_of``.
    """
    accounts = report.where(F.col("status") == ENABLED).select("username", "directory_id").distinct()
    accounts = accounts.groupBy(F.col("directory_id").alias("id")).agg(F.count("*").alias("accounts"))
    gone = F.coalesce(F.col("terminated_at") <= as_timestamp(as_of), F.lit(False)).cast("long")
    held = F.coalesce("accounts", F.lit(0))
    own = directory.select("id", "terminated_at").join(accounts, "id", "left").select(
        "id", F.lit(1).cast("long").alias("people"), gone.alias("leavers"), held.alias("accounts"), (held * gone).alias("leaver_accounts"))
    return totals_below(directory, materialize(own, "access")).where("people > 0")


def leaver_accounts(entries: DataFrame, clean: DataFrame, pairs: DataFrame) -> DataFrame:
    """Accounts (source_file, username) that a roster file still listed when all their holders had left.

    ``entries`` is the staged roster, ``clean`` its cleaned rows, and ``pairs`` those with the directory people they match. The runs of
    a file are in order of their first load. Returns left_at (when the last holder left), runs_after (runs from then on that list the
    account), last_listed_at, and closed_at: the time of the file's next run after the last listing, null while there is none.
    """
    account = ["source_file", "username"]
    holders = pairs.where("directory_id is not null").groupBy(*account).agg(
        F.max("matched_terminated_at").alias("left_at"), F.bool_or(F.col("matched_terminated_at").isNull()).alias("employed"))
    times = entries.groupBy("source_file", "run_id").agg(F.min("loaded_at").alias("time"))
    runs = materialize(number_in_order(times, ["source_file"], ["time", "run_id"], name="number"), "file-runs")
    listed = clean.select("run_id", *account).join(holders.where("not employed"), account).join(runs, ["source_file", "run_id"])
    late = listed.where("time >= left_at").groupBy(*account, "left_at").agg(
        F.count("*").alias("runs_after"), F.max(F.struct("number", "time")).alias("last"))
    following = runs.select("source_file", (F.col("number") - 1).alias("number"), F.col("time").alias("closed_at"))
    return late.withColumn("number", F.col("last.number")).join(following, ["source_file", "number"], "left").select(
        *account, "left_at", "runs_after", F.col("last.time").alias("last_listed_at"), "closed_at")
