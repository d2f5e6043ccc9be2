"""Conversation repair against a plain search for the cheapest edits. All turns here are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

import pytest

from rollcall.llm import conversations as repair

SCHEMA = "conv_id long, turn long, role string, text string, place string, letters int"
SOUND = re.compile(r"(s?(ua)+)?")


def faults(turns: list[tuple]) -> list[str]:
    seen, out = set(), []
    for _, role, text in turns:
        body = text.strip(" \t\n\x0b\x0c\r")
        out.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else "")
        seen.add((role, text))
    return out


def cheapest(turns: list[tuple], marks: list[str]) -> tuple[int, str, list[str]]:
    """Cost, edits and repaired turns, by extending the best repair of each beginning, one for each last role."""
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}

    def with_inserts(best):
        for _ in range(3):
            for last, (cost, edits, out) in list(best.items()):
                for role in follows[last].strip("s"):
                    way = (cost + 5, edits + "I", [*out, {"u": "user:", "a": "assistant:"}[role]])
                    best[role] = min(best.get(role, way), way)
        return best

    best = {"": (0, "", [])}
    for (_, role, text), mark in zip(turns, marks, strict=True):
        ways = {last: (cost + 2, edits + "D", out) for last, (cost, edits, out) in best.items()}
        if mark not in ("blank", "duplicate"):
            for last, (cost, edits, out) in with_inserts(dict(best)).items():
                cost += 5 * (mark == "truncated")
                for new in follows[last]:
                    options = [(cost, edits + "K", [*out, f"{role}:{text}"])] if role[:1] == new else []
                    options += [(cost + 1, edits + "R", [*out, {"u": "user:", "a": "assistant:"}[new] + text])] if new != "s" else []
                    ways[new] = min([*options, *([ways[new]] if new in ways else [])], default=None) or ways.get(new)
        best = {last: way for last, way in ways.items() if way}
    return min(way for last, way in with_inserts(best).items() if last in ("", "a"))


def plain_report(turns: list[tuple]) -> tuple:
    turns = sorted(((turn, role or "", text or "") for turn, role, text in turns), key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
    marks = faults(turns)
    cost, edits, out = cheapest(turns, marks)
    numbers = {t[0] for t in turns if t[0] is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    pairs = zip(turns, turns[1:], strict=False)
    illegal = sum((a[1][:1] + b[1][:1]) not in ("su", "ua", "au") for a, b in pairs)
    return gaps, *(marks.count(m) for m in ("blank", "duplicate", "truncated")), illegal, edits, cost, hashlib.sha256("\n".join(out).encode()).hexdigest()


def repaired(spark, conversations: dict) -> dict:
    rows = [(i, turn, role, text, "x", 1) for i, turns in conversations.items() for turn, role, text in turns]
    random.Random(1).shuffle(rows)
    result = repair.repair_conversations(spark.createDataFrame(rows, SCHEMA))
    hashes = {r.conv_id: r.sha256 for r in repair.hash_conversations(result.turns).collect()}
    nothing = hashlib.sha256().hexdigest()
    return {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.audit, r.cost, hashes.get(r.conv_id, nothing)) for r in result.reports.collect()}


@pytest.mark.parametrize("part_turns", [repair.PART_TURNS, 3])
def test_repairs_equal_a_plain_search(spark, monkeypatch, part_turns):
    monkeypatch.setattr(repair, "PART_TURNS", part_turns)
    rng = random.Random(6)
    roles = ["user", "user", "assistant", "assistant", "system", "tool", "", None]
    texts = ["Yes.", "No!", "Why?", "and then", "", " \t", None, "So. \n", "一", "x" * 50_000 + ".", *[f"Line {k}." for k in range(30)]]
    made = {k: [(rng.choice([None, *range(12)]), rng.choice(roles), rng.choice(texts)) for _ in range(rng.randrange(1, 14))] for k in range(150)}
    made |= {500: [(k, "user", f"Again {k}.") for k in range(40)], 501: [(k, "user", "Same.") for k in range(40)],
             502: [(k, ["user", "assistant"][k % 2], f"open {k}") for k in range(41)]}
    assert repaired(spark, made) == {k: plain_report(turns) for k, turns in made.items()}


def test_edits_equal_all_possible_ones():
    """Every way to edit two turns, with up to two inserted turns in each gap."""
    gaps = ["", "u", "a", "ua", "au"]
    for letters in map("".join, product("suaoSU1", repeat=2)):
        ways = []
        for inserts in product(gaps, repeat=3):
            for edits in product("DKua", repeat=2):
                if any(letter == "1" and e != "D" for letter, e in zip(letters, edits, strict=True)):
                    continue
                kept = [{"D": "", "K": letter.lower()}.get(e, e) for letter, e in zip(letters, edits, strict=True)]
                if not SOUND.fullmatch(inserts[0] + kept[0] + inserts[1] + kept[1] + inserts[2]):
                    continue
                audit = "I" * len(inserts[0]) + edits[0] + "I" * len(inserts[1]) + edits[1] + "I" * len(inserts[2])
                audit = re.sub("[ua]", "R", audit)
                late = sum(5 for letter, e in zip(letters, edits, strict=True) if letter in "SU" and e != "D")
                ways.append((sum(repair.COSTS[e] for e in audit) + late, audit))
        (state,), edits, _, cost = repair.trace(letters, list(repair.END), [0])
        tail = "I" * len(repair.TAILS[state])
        assert (cost + 5 * len(tail), edits + tail) == min(ways), letters


def test_empty_tables_and_missing_ids(spark):
    for rows in ([], [(None, 1, "user", "Lost.", "x", 1)]):
        result = repair.repair_conversations(spark.createDataFrame(rows, SCHEMA))
        assert result.reports.count() == result.turns.count() == repair.hash_conversations(result.turns).count() == 0
