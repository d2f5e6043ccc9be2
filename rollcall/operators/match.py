"""Match roster rows to the directory on email OR login, and label each pair.

A literal ``ON email = d.email OR username = d.login`` can only be planned as a nested-loop join
(roster x directory). It is rebuilt here from equi-joins that Spark can hash-partition (or
broadcast, when statistics show the directory side is small):

1. the directory is grouped by email and by login, so that each key stands once with its people;
2. every roster row looks up both keys, one after the other, and takes the people of its email and
   those of its login whose email is *not* equal (a null directory email still pairs by login);
3. a row that found nobody is kept once, padded with nulls.

So the roster is shuffled twice at most, whatever becomes of its rows. No row id and no
``distinct`` of pairs is needed, so real duplicate directory rows stay duplicates.

Skew. One key may be held by a large share of the directory (a shared team mailbox, or the empty
login). Keys held more than ``hot_key_rows`` times are not grouped. Their pairs come from inner
joins of their own: the directory rows are spread over ``salts`` slices, and the roster rows with
that key are copied to every slice, so the key's pairs are produced by many tasks instead of one.
The hot-key list is broadcast; it holds at most (directory rows / ``hot_key_rows``) keys.

The pairs of a hot key are as many as its roster rows times its people. ``match_in_parts`` leaves
them as these two lists, which grow with their inputs, can be counted and stored as they are, and
give every pair when ``shared_pairs`` joins them.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.text import ENABLED, INACTIVE, timestamp_text
from rollcall.session import materialize

DIRECTORY_FIELDS = ["directory_id", "matched_email", "matched_upn", "matched_terminated_at"]
# A directory key held by more rows than this is split over several tasks, and the number of
# slices it is split into. Sessions may override both with the settings named beside them.
# The people of any other key travel with each roster row that holds it, so they must be few.
HOT_KEY_ROWS = 1_000
HOT_KEY_ROWS_SETTING = "rollcall.match.hotKeyRows"
SALTS = 32
SALTS_SETTING = "rollcall.match.salts"


# The list of hot keys is broadcast from this threshold on; under a lower one it could hold a large share of all keys.
BROADCAST_FROM = 1_000


def match_setting(df: DataFrame) -> tuple[int, int]:
    """The session's hot-key threshold and number of slices."""
    conf = df.sparkSession.conf
    hot_key_rows, salts = int(conf.get(HOT_KEY_ROWS_SETTING, str(HOT_KEY_ROWS))), int(conf.get(SALTS_SETTING, str(SALTS)))
    if hot_key_rows < 1 or salts < 1:
        raise ValueError(f"{HOT_KEY_ROWS_SETTING} and {SALTS_SETTING} must be at least 1")
    return hot_key_rows, salts


def _directory_side(directory: DataFrame) -> DataFrame:
    return directory.select(
        F.col("id").alias("directory_id"),
        F.col("email").alias("matched_email"),
        F.col("login").alias("d_login"),
        F.col("upn").alias("matched_upn"),
        F.col("terminated_at").alias("matched_terminated_at"),
    )


def directory_keys(directory: DataFrame) -> DataFrame:
    """Every non-null email and login of the directory with the number of rows holding it: kind ('email' or 'login'), key, holders."""
    kinds = F.explode(F.array(
        F.struct(F.lit("email").alias("kind"), F.col("email").alias("key")),
        F.struct(F.lit("login").alias("kind"), F.col("login").alias("key"))))
    return (directory.select(kinds.alias("k")).select("k.kind", "k.key").where(F.col("key").isNotNull())
            .groupBy("kind", "key").agg(F.count(F.lit(1)).alias("holders")))


def hot_keys(keys: DataFrame, kind: str, hot_key_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Keys of one kind held by more than ``hot_key_rows`` rows: at most rows / ``hot_key_rows`` keys."""
    return keys.where((F.col("kind") == kind) & (F.col("holders") > hot_key_rows)).select(F.col("key").alias("_hot_key"))


def salted_inner_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                      condition: Column | None = None, hot_key_rows: int = HOT_KEY_ROWS,
                      salts: int = SALTS, spread: str = "directory_id", hot: DataFrame | None = None, deal: bool = False) -> DataFrame:
    """Inner join on ``left_key = right_key`` (plus ``condition``), with hot right keys salted.

    Right rows of a key held more than ``hot_key_rows`` times get a slice number from a hash of
    ``spread``; left rows with that key are copied once per slice. Every pair is still produced
    exactly once. The broadcast hot-key list (``hot``, column ``_hot_key``, computed from
    ``right`` when not given) has at most (right rows / ``hot_key_rows``) keys. With ``deal`` the
    slices keep tasks of their own: a few rows may stand for very many pairs, but adaptive
    execution would merge them by their size.
    """
    if hot is None:
        hot = (right.groupBy(F.col(right_key).alias("_hot_key")).agg(F.count(F.lit(1)).alias("_n"))
               .where(F.col("_n") > hot_key_rows).select("_hot_key"))
    if hot_key_rows >= BROADCAST_FROM:
        hot = F.broadcast(hot)
    hot_right = right.join(hot, F.col(right_key) == F.col("_hot_key"), "left")
    salted_right = hot_right.select(
        *right.columns,
        F.when(F.col("_hot_key").isNotNull(), F.pmod(F.xxhash64(spread), F.lit(salts)))
        .otherwise(F.lit(0)).cast("int").alias("_salt_r"))
    hot_left = left.join(hot, F.col(left_key) == F.col("_hot_key"), "left")
    copies = F.when(F.col("_hot_key").isNotNull(), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    salted_left = hot_left.select(*left.columns, F.explode(copies).alias("_salt_l"))
    if deal:
        salted_left = salted_left.repartition(2 * salts, left_key, "_salt_l")
        salted_right = salted_right.repartition(2 * salts, right_key, "_salt_r")
    on = (F.col(left_key) == F.col(right_key)) & (F.col("_salt_l") == F.col("_salt_r"))
    if condition is not None:
        on = on & condition
    return salted_left.join(salted_right, on, "inner").drop("_salt_l", "_salt_r")


class HotKeys(NamedTuple):
    """Roster rows and people that hold hot keys of one kind ('email' or 'login'), with the list of these keys."""

    kind: str
    asking: DataFrame
    held: DataFrame
    keys: DataFrame


def _other_email(email: str) -> Column:
    return ~F.coalesce(F.col(email) == F.col("matched_email"), F.lit(False))


def _look_up(roster: DataFrame, directory: DataFrame, email: str, username: str, hot_key_rows: int, fields: Sequence[str] = DIRECTORY_FIELDS) -> tuple[DataFrame, list[HotKeys]]:
    """Pairs by keys that few people hold, with a null-padded row for each roster row without any pair, and what holds hot keys."""
    people = _directory_side(directory)
    hot = materialize(directory_keys(directory).where(F.col("holders") > hot_key_rows), "hot-keys")
    hot_kinds = {row["kind"] for row in hot.select("kind").distinct().collect()}

    rows, shared, has_hot_key = roster, [], F.lit(False)
    for kind, column, key in (("email", email, "matched_email"), ("login", username, "d_login")):
        holders = people.where(F.col(key).isNotNull())
        if kind in hot_kinds:
            hot_of_kind = hot_keys(hot, kind, hot_key_rows)
            if hot_key_rows >= BROADCAST_FROM:
                hot_of_kind = F.broadcast(hot_of_kind)
            asking = roster.join(hot_of_kind, F.col(column) == F.col("_hot_key"), "left_semi")
            held = holders.join(hot_of_kind, F.col(key) == F.col("_hot_key"), "left_semi")
            shared.append(HotKeys(kind, asking, held, hot_of_kind))
            holders = holders.join(hot_of_kind, F.col(key) == F.col("_hot_key"), "left_anti")
            rows = rows.join(hot_of_kind.withColumnRenamed("_hot_key", f"_hot_{kind}"), F.col(column) == F.col(f"_hot_{kind}"), "left")
            has_hot_key = has_hot_key | F.col(f"_hot_{kind}").isNotNull()
        grouped = holders.groupBy(F.col(key).alias(f"_{kind}")).agg(F.collect_list(F.struct(*fields)).alias(f"_by_{kind}"))
        rows = rows.join(grouped, F.col(column) == F.col(f"_{kind}"), "left").drop(f"_{kind}")

    by_login = F.filter("_by_login", lambda person: ~F.coalesce(person["matched_email"] == F.col(email), F.lit(False)))
    found = F.concat(F.coalesce("_by_email", F.array()), F.coalesce(by_login, F.array()))
    if hot_kinds:
        rows = rows.where(~has_hot_key | (F.size(found) > 0))
    return rows.select(*roster.columns, F.explode_outer(found).alias("_person")).select(*roster.columns, "_person.*"), shared


def match_any_key(roster: DataFrame, directory: DataFrame, email: str = "email", username: str = "username",
                  hot_key_rows: int | None = None, salts: int | None = None, fields: Sequence[str] = DIRECTORY_FIELDS) -> DataFrame:
    """Left outer join of ``roster`` to ``directory`` on email = d.email OR username = d.login.

    Exact and case-sensitive; nulls never match. One row per matching pair (a pair equal on both
    keys counts once) and one null-padded row per roster row without any pair. Adds
    directory_id, matched_email, matched_upn and matched_terminated_at to the roster columns.
    ``hot_key_rows`` and ``salts`` default to the session settings ``rollcall.match.hotKeyRows`` and
    ``rollcall.match.salts``, else 1,000 and 32. People travel with the roster rows from one lookup to the next, so callers that
    need few of the added columns should name them in ``fields``, matched_email always among them.
    """
    set_rows, set_salts = match_setting(roster)
    hot_key_rows = set_rows if hot_key_rows is None else hot_key_rows
    salts = set_salts if salts is None else salts
    pairs, shared = _look_up(roster, directory, email, username, hot_key_rows, fields)
    for kind, asking, held, keys in shared:
        column, key, condition = (email, "matched_email", None) if kind == "email" else (username, "d_login", _other_email(email))
        more = salted_inner_join(asking, held, column, key, condition, hot_key_rows, salts, hot=keys, deal=True)
        pairs = pairs.unionByName(more.select(*pairs.columns))
    return pairs


class Matches(NamedTuple):
    """The pairs of ``match_any_key`` in three tables that grow with the roster and the directory, not with their product.

    ``pairs`` has its columns and holds the pairs by keys that few people share, and the rows without any pair. ``accounts`` are roster
    rows with the kind and the key that very many people share, and ``people`` the fields of these people, once per kind and ``shared_key``.
    """

    pairs: DataFrame
    accounts: DataFrame
    people: DataFrame


def match_in_parts(roster: DataFrame, directory: DataFrame) -> Matches:
    """Match ``roster`` (with columns email and username) as ``match_any_key`` does, without writing out the pairs of hot keys."""
    pairs, shared = _look_up(roster, directory, "email", "username", match_setting(roster)[0])
    key = F.concat_ws(":", "kind", "key")
    accounts = roster.select("*", F.lit("").alias("kind"), F.lit("").alias("key")).where("false")
    people = _directory_side(directory).select(*DIRECTORY_FIELDS, F.lit("").alias("kind"), F.lit("").alias("key")).where("false")
    for kind, asking, held, _ in shared:
        column, held_key = ("email", "matched_email") if kind == "email" else ("username", "d_login")
        accounts = accounts.unionByName(asking.select("*", F.lit(kind).alias("kind"), F.col(column).alias("key")))
        people = people.unionByName(held.select(*DIRECTORY_FIELDS, F.lit(kind).alias("kind"), F.col(held_key).alias("key")))
    return Matches(pairs, accounts.withColumn("key", key), people.select(key.alias("shared_key"), *DIRECTORY_FIELDS))


def shared_pairs(accounts: DataFrame, people: DataFrame) -> DataFrame:
    """Every pair that two tables of ``match_in_parts`` stand for, with the columns of its ``pairs``. A key's pairs are made by many tasks."""
    hot_key_rows, salts = match_setting(accounts)
    pairs = salted_inner_join(accounts, people, "key", "shared_key", (F.col("kind") == "email") | _other_email("email"), hot_key_rows, salts, deal=True)
    return pairs.drop("kind", "key", "shared_key")


def count_shared_pairs(accounts: DataFrame, people: DataFrame, by: str) -> DataFrame:
    """Per value of ``by``, a column of ``accounts``: how many pairs ``shared_pairs`` would give (total) and how many with a non-empty email (enabled).

    People are counted per key and email first, so no pair is made. An account found by its login leaves out people with its own email.
    """
    asked = accounts.groupBy(by, "kind", "key", "email").agg(F.count("*").alias("accounts"))
    held = people.groupBy("shared_key", "matched_email").agg(F.count("*").alias("n"))
    filled = F.coalesce(F.col("matched_email") != "", F.lit(False))
    sizes = held.groupBy(F.col("shared_key").alias("key")).agg(F.sum("n").alias("all"), F.sum(F.when(filled, F.col("n")).otherwise(0)).alias("all_enabled"))
    own = held.select(F.lit("login").alias("kind"), F.col("shared_key").alias("key"), F.col("matched_email").alias("email"), F.col("n").alias("own"))
    counted = asked.join(sizes, "key").join(own, ["kind", "key", "email"], "left")
    left_out = F.coalesce("own", F.lit(0))
    return counted.groupBy(by).agg(
        F.sum(F.col("accounts") * (F.col("all") - left_out)).alias("total"),
        F.sum(F.col("accounts") * (F.col("all_enabled") - F.when(F.col("email") != "", left_out).otherwise(0))).alias("enabled"))


def as_timestamp(value) -> Column:
    """A timestamp_ntz from a datetime, an ISO text or a column."""
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    text = value.isoformat(sep=" ") if hasattr(value, "isoformat") else str(value)
    return F.lit(text).cast("timestamp_ntz")


def label_pairs(pairs: DataFrame, as_of) -> DataFrame:
    """Report rows: ``Habilitado`` when the pair carries a directory email (even ''), else ``Inactivo``.

    The termination date does not change the status; it is only carried as text. Fields that the pairs were matched without are left out.
    """
    matched = {c: F.col(c) for c in DIRECTORY_FIELDS[:3]} | {"matched_terminated_at": timestamp_text("matched_terminated_at").alias("terminated_text")}
    return pairs.select(
        "run_id", "username", "email", *[matched[c] for c in DIRECTORY_FIELDS if c in pairs.columns],
        F.when(F.col("matched_email").isNotNull(), F.lit(ENABLED)).otherwise(F.lit(INACTIVE)).alias("status"),
        as_timestamp(as_of).alias("generated_at"),
    )


def recheck_accounts(report: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Accounts of a report that are enabled in exactly one of two directories: run_id, username, email and change.

    ``report`` was matched against the directory ``before``. An account is enabled when any of its rows is. Directory rows whose email
    and login are the same in both directories enable the same accounts, so only accounts that hold an email or login of another row
    are matched with ``after``. ``change`` is ``gained`` when only ``after`` enables the account, and else ``lost``.
    """
    accounts = report.groupBy("run_id", "username").agg(F.min("email").alias("email"), F.bool_or(F.col("status") == ENABLED).alias("was"))
    old, new = (d.select("email", "login") for d in (before, after))
    changed = materialize(old.subtract(new).union(new.subtract(old)), "changed-people")
    emails = changed.where("email is not null").select("email").distinct().withColumn("by_email", F.lit(True))
    logins = changed.where("login is not null").select(F.col("login").alias("username")).distinct().withColumn("by_login", F.lit(True))
    touched = accounts.join(emails, "email", "left").join(logins, "username", "left").where("by_email or by_login")
    pairs = match_any_key(touched.select(*accounts.columns), after, fields=["matched_email"])
    now = pairs.groupBy("run_id", "username", "email", "was").agg(F.bool_or(F.col("matched_email").isNotNull()).alias("now"))
    return now.where("was != now").select("run_id", "username", "email", F.when(F.col("now"), "gained").otherwise("lost").alias("change"))
