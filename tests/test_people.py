"""Records of one person, reviewers and rechecked accounts against plain walks over made-up directories."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from rollcall.operators.components import connected_components
from rollcall.operators.match import label_pairs, match_any_key, match_setting, recheck_accounts
from rollcall.operators.people import employed_managers, leaver_accounts, suggest_people, totals_below, unify_people

RECORDS = "id long, login string, email string, full_name string"


def smallest_reachable(ids, links):
    out = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(out[a], out[b])
            changed |= out[a] != low or out[b] != low
            out[a] = out[b] = low
    return out


def test_components_of_random_links(spark):
    rng = random.Random(1)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)] + [(k, k + 1) for k in range(400, 440)]
    found = connected_components(spark.createDataFrame([*links, (None, 1), (5, 5)], "a long, b long")).collect()
    want = smallest_reachable({i for link in links for i in link}, links)
    assert {r.id: r.component for r in found} == {i: c for i, c in want.items() if i != c}


def test_people_are_linked_over_chains_and_hot_values(spark):
    rng = random.Random(2)
    current = [(k, f"chain{k // 2}", "team@x", f"n{k}") for k in range(40)]
    current += [(k, None, f"mail{(k + 1) // 2}", "Ana Ruiz") for k in range(40, 80)]  # every second link by email and name
    current += [(k, rng.choice([None, "", "  ", "hot", "HOT "]), rng.choice(["a@x", " A@X", "b@x", None]), rng.choice(["É", "é", "", None])) for k in range(100, 300)]
    legacy = [(k, f" CHAIN{(k + 1) // 2}\t", None, None) for k in range(0, 40)] + [(500, None, None, None)]
    found = unify_people(spark.createDataFrame(current, RECORDS), spark.createDataFrame(legacy, RECORDS)).collect()

    def clean(text):
        return (text or "").strip().lower()

    holders, links = {}, []
    for i, login, email, name in current + legacy:
        keys = [("login", clean(login))] * bool(clean(login)) + [(clean(email), clean(name))] * bool(clean(email) and clean(name))
        links += [(i, holders.setdefault(key, i)) for key in keys]
    want = smallest_reachable({r[0] for r in current + legacy}, links)
    sizes = [want[i] for i, *_ in current + legacy]
    assert {(r.source, r.id): (r.person_id, r.records) for r in found} == {
        (source, i): (want[i], sizes.count(want[i])) for source, rows in (("current", current), ("legacy", legacy)) for i, *_ in rows}
    assert want[39] == 0


def test_reviewers_equal_a_plain_walk(spark):
    rng = random.Random(3)
    day, as_of = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)
    people = [(k, k, k - 1, day) for k in range(1, 60)]  # a long line of people who left, under an employed top
    people += [(k, k, 70 + (k - 69) % 4, rng.choice([day, day, None])) for k in range(70, 74)]  # a loop
    people += [(k, rng.choice([None, k, k - 5]), rng.choice([None, 0, k, *range(100, 400)]), rng.choice([None, day, day, as_of, dt.datetime(2026, 1, 1)])) for k in range(100, 400)]
    people += [(0, 0, None, None), (401, 401, 402, None), (402, 402, 401, day), (403, 403, 402, day)]
    directory = spark.createDataFrame(people, "id long, position_code int, manager_code int, terminated_at timestamp_ntz")
    holder, by_id = {}, {p[0]: p for p in people}
    for i, position, *_ in sorted(people):
        holder.setdefault(position, i)

    def reviewer(start):
        at, seen = start, {start}
        while True:
            _, position, manager, _ = by_id[at]
            if not manager or manager == position or manager not in holder:
                return None
            at = holder[manager]
            if at in seen:
                return None
            if by_id[at][3] is None or by_id[at][3] > as_of:
                return at
            seen.add(at)

    found = {r.id: r.reviewer_id for r in employed_managers(directory, as_of).collect()}
    assert found == {i: reviewer(i) for i in by_id if reviewer(i) is not None}
    assert reviewer(401) is None and reviewer(402) == reviewer(403) == 401


@pytest.mark.parametrize("seed", [0, 1, 2])
def test_totals_of_organisations_equal_plain_walks(spark, seed):
    rng = random.Random(seed)
    managers = {k: k - 1 for k in range(1, 70)} | {k: 100 + (k - 99) % 5 for k in range(100, 105)}  # a long line, and a loop
    managers |= {k: rng.choice([None, 0, 3, 102, 104, 999, *range(200, 300)]) for k in range(200, 300)}
    managers |= {300: 301, 301: 300, 1: None}
    people = [(k, k, m) for k, m in managers.items()]
    own = {k: (1, rng.randrange(5)) for k in managers}
    want = dict.fromkeys(managers, (0, 0))
    for start in managers:
        seen, at = {start}, managers[start]
        while at in managers and at not in seen:
            want[at] = tuple(a + b for a, b in zip(want[at], own[start], strict=True))
            seen.add(at)
            at = managers[at] if managers[at] != at else None
    found = totals_below(spark.createDataFrame(people, "id long, position_code int, manager_code int"),
                         spark.createDataFrame([(k, *v) for k, v in own.items()], "id long, people long, accounts long"))
    assert {r.id: (r.people, r.accounts) for r in found.collect()} == want
    assert want[300][0] >= 1 and want[100][0] >= 4


def test_accounts_of_leavers_close_with_the_next_run_of_their_file(spark):
    def day(n):
        return dt.datetime(2025, 1, n)

    runs = {"r1": 1, "r2": 3, "r3": 5, "r4": 5, "r5": 9}
    listed = {"closed": ["r1", "r2", "r4"], "open": ["r1", "r5"], "gap": ["r2", "r5"], "gone before": ["r1"], "": ["r3"], "employed": ["r5"], "unknown": ["r5"]}
    entries = spark.createDataFrame([("f", r, day(n + extra)) for r, n in runs.items() for extra in (0, 2)] + [("g", "r9", day(20))],
                                    "source_file string, run_id string, loaded_at timestamp_ntz")
    clean = spark.createDataFrame([("f", r, u) for u, own in listed.items() for r in own], "source_file string, run_id string, username string")
    holders = [(u, 1, day(3)) for u in ("closed", "open", "gap", "gone before", "", "employed")] + [("employed", 2, None), ("closed", 3, day(2)), ("unknown", None, None)]
    pairs = clean.join(spark.createDataFrame(holders, "username string, directory_id long, matched_terminated_at timestamp_ntz"), "username")
    found = {r.username: (r.runs_after, r.last_listed_at, r.closed_at) for r in leaver_accounts(entries, clean, pairs).collect()}
    assert found == {"closed": (2, day(5), day(9)), "open": (1, day(9), None), "gap": (2, day(9), None), "": (1, day(5), day(5))}


def directory(spark, rng, n):
    rows = [(k, rng.choice([None, "", *"abcde"]), rng.choice([None, "", *"vwxyz"]), None, None) for k in range(n)]
    return spark.createDataFrame(rows, "id long, email string, login string, upn string, terminated_at timestamp_ntz")


@pytest.mark.parametrize("seed", [1, 2])
def test_rechecked_accounts_equal_a_full_comparison(spark, seed):
    rng = random.Random(seed)
    old, new = directory(spark, rng, 6), directory(spark, rng, 6)
    roster = spark.createDataFrame([(run, u, e) for run in ("1", "") for u in ["", *"vwxyz"] for e in "abcde"[: 1 + (u > "w")]], "run_id string, username string, email string")
    roster = roster.dropDuplicates(["run_id", "username"])
    reports = [label_pairs(match_any_key(roster, d), "2025-01-01") for d in (old, new)]

    def enabled(report):
        return {(r.run_id, r.username, r.email) for r in report.where(F.col("status") == "Habilitado").collect()}

    before, after = map(enabled, reports)
    want = {(*a, "gained") for a in after - before} | {(*a, "lost") for a in before - after}
    assert {tuple(r) for r in recheck_accounts(reports[0], old, new).collect()} == want
    swapped = {(*r[:3], {"gained": "lost", "lost": "gained"}[r[3]]) for r in map(tuple, recheck_accounts(reports[1], new, old).collect())}
    assert swapped == want


def test_names_that_many_people_bear_keep_every_candidate(spark):
    spark.conf.set("rollcall.match.hotKeyRows", "1000")
    try:
        people = [(k, "Ana Ruiz" if k else "Zoë", None, f"ANA RUIZ@x{k}") for k in range(1500)]
        report = [("r", "ana ruiz", "ana ruiz", None), ("r", "matched", "x", 3), ("r", "", "zoë", None)]
        found = suggest_people(spark.createDataFrame(report, "run_id string, username string, email string, directory_id long"),
                               spark.createDataFrame(people, "id long, full_name string, upn string, email string")).collect()
    finally:
        spark.conf.unset("rollcall.match.hotKeyRows")
    assert {r.candidate_id: r.via for r in found} == {k: ["full_name", "mailbox"] if k else ["mailbox"] for k in range(1500)}
    assert len(found) == 1500  # an email names nobody by full name


def test_hot_key_settings_are_checked(spark):
    spark.conf.set("rollcall.match.hotKeyRows", "0")
    try:
        with pytest.raises(ValueError):
            match_setting(spark.range(1))
    finally:
        spark.conf.unset("rollcall.match.hotKeyRows")
