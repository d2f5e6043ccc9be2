"""Repair of conversation structure: the cheapest edits that make roles alternate, found over parts of conversations in parallel.

A sound conversation is empty, or holds an optional system turn and then pairs of a user and an assistant turn. From the end
backwards, each turn maps the costs of finishing from each of four states to the costs one turn earlier. Conversations are cut into
parts, which all start from a guess of the costs behind them. A part runs again whenever the part behind it delivers other costs than
it assumed, constants aside. Few do, since costs behind a few sound turns hardly depend on what follows. With all costs in place, the
least edits are traced from the front in the same way.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.operators.ordering import number_in_order
from rollcall.session import materialize, ship_package

#: Turns of a conversation that one part holds.
PART_TURNS = 50_000
WHITE_SPACE = " \t\n\x0b\x0c\r"

#: Costs of edits: delete, insert, keep and change the role; a turn that ends in mid-sentence costs more unless it is deleted.
COSTS = {"D": 2, "I": 5, "K": 0, "R": 1}
UNFINISHED = 5
#: States: nothing kept so far, or the last kept turn is of the system, the user or the assistant. Each has one role to go on with.
NEXT_ROLE = "uuau"
AFTER = {"s": 1, "u": 2, "a": 3}
ROLES = {"u": "user", "a": "assistant"}
#: Costs of ending the conversation in each state: a user turn lacks its answer, a system turn a whole pair.
END = (0, 10, 5, 0)
#: What is inserted behind the last turn in each state.
TAILS = ("", "UA", "A", "")

#: One letter a turn: the role's initial (o: another one), in capitals if the turn is unfinished, or a digit if it has to be deleted.
SOUND, UNENDED, DOOMED = "suao", "SUAO", "1234"


@functools.cache
def step_back(letter: str, behind: tuple[int, ...]) -> tuple[tuple[int, ...], tuple[tuple[str, str, int], ...]]:
    """Costs before a turn, less their minimum, from those behind it; and per state the best edits, turns to write and next state.

    Of equally cheap edits, the first in alphabetical order count. The turns to write are ``k`` (as it is), ``u`` or ``a`` (with that
    role) or a capital for an inserted one.
    """
    best = []
    for state in range(4):
        ways = [(COSTS["D"] + behind[state], "D", "", state)]
        if letter not in DOOMED:
            now, inserted, spent = state, "", UNFINISHED if letter in UNENDED else 0
            for _ in range(3):  # more than two inserted turns in a row never help
                role, edits = NEXT_ROLE[now], "I" * len(inserted)
                own = letter.lower()
                if own == role or (own == "s" and now == 0):
                    ways.append((spent + COSTS["K"] + behind[AFTER[own]], edits + "K", inserted + "k", AFTER[own]))
                ways.append((spent + COSTS["R"] + behind[AFTER[role]], edits + "R", inserted + role, AFTER[role]))
                now, inserted, spent = AFTER[role], inserted + role.upper(), spent + COSTS["I"]
        best.append(min(ways))
    least = min(way[0] for way in best)
    return tuple(way[0] - least for way in best), tuple(way[1:] for way in best)


def costs_before(letters: str, behind: list[int]) -> tuple[list[int]]:
    """Costs before the first of some turns, from those behind the last."""
    costs = tuple(behind)
    for letter in reversed(letters):
        costs, _ = step_back(letter, costs)
    return (list(costs),)


def trace(letters: str, behind: list[int], state: list[int]) -> tuple[list[int], str, list[str], int]:
    """Follow the best edits from a state: the state behind the last turn, all edits, what is written for each turn, and the cost."""
    costs, moves = tuple(behind), []
    for letter in reversed(letters):
        costs, best = step_back(letter, costs)
        moves.append(best)
    now, edits, written = state[0], [], []
    for best in reversed(moves):
        edit, turns, now = best[now]
        edits.append(edit)
        written.append(turns)
    unended = sum(letter in UNENDED and edit != "D" for letter, edit in zip(letters, edits, strict=True))
    return [now], "".join(edits), written, sum(COSTS[e] for edit in edits for e in edit) + UNFINISHED * unended


def settle(parts: DataFrame, work: Callable, inputs: list[str], outputs: dict[str, str], given: str, first: tuple[int, ...], neighbour: Callable) -> DataFrame:
    """Run ``work`` on every part until each was given what its neighbour delivers in the end.

    ``given`` is the last input, at first a guess, and the first output is what the next part needs. Only parts with an outdated
    input run again. Each pass is a stored table.
    """
    delivered = next(iter(outputs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*[batch.column(c).to_pylist() for c in inputs], strict=True)
            results = list(zip(*[work(*row) for row in rows], strict=True)) or [[] for _ in outputs]
            made = {name: pa.array(list(values), schema.field(name).type) for name, values in zip(outputs, results, strict=True)}
            yield pa.RecordBatch.from_pydict({c: batch.column(c) for c in kept} | made)

    kept = [*parts.columns, given]
    types = {"array<int>": pa.list_(pa.int32()), "string": pa.string(), "array<string>": pa.list_(pa.string()), "long": pa.int64()}
    schema = pa.schema([(name, types[kind]) for name, kind in outputs.items()])
    guess = F.array(*map(F.lit, first))
    held = parts.withColumn(given, guess)
    returned = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in held.schema] + [f"{name} {kind}" for name, kind in outputs.items()])
    done = materialize(held.mapInArrow(run, returned), "conversation-parts")
    while True:
        wanted = F.coalesce(neighbour(delivered).over(Window.partitionBy("conv_id").orderBy("part")), guess)
        checked = done.withColumn("wanted", wanted)
        stale = checked.where(F.col("wanted") != F.col(given))
        if stale.isEmpty():
            return done
        again = stale.drop(*outputs, given).withColumnRenamed("wanted", given).select(*kept).mapInArrow(run, returned)
        done = materialize(checked.where(F.col("wanted") == F.col(given)).drop("wanted").unionByName(again), "conversation-parts")


class Repair(NamedTuple):
    """``reports`` has a row per conversation, ``turns`` the turns of the repaired ones."""

    reports: DataFrame
    turns: DataFrame


def occurrences(text: Column, wanted: str) -> Column:
    return ((F.length(text) - F.length(F.replace(text, F.lit(wanted), F.lit("")))) / len(wanted)).cast("long")


def repair_conversations(turns: DataFrame) -> Repair:
    """Find faults in conversations and the cheapest edits that mend them.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Turns are read in order of turn (nulls first), role and
    text. Null roles and texts count as empty. A turn without conv_id belongs to no conversation and is left out; an empty table
    gives empty results. A role tells by its first letter whether it is system (s), user (u) or assistant (a).

    ``reports``: conv_id; gaps (turn numbers missing between the lowest and the highest); blank, duplicate (role and text as in an
    earlier turn) and truncated (not ending in ``.``, ``!`` or ``?``) turns, each turn counting for the first of these; illegal
    (neighbours that may not follow each other); audit, the initials of all edits in order (keep, rerole, delete, insert), of equally
    cheap ones the first in alphabetical order; and cost. ``turns``: conv_id, place and step (which order them), role and text.
    """
    ship_package(turns.sparkSession)
    rows = turns.where("conv_id is not null").select("conv_id", "turn", F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
                                                     F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    said = F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256)
    ended = F.rtrim("text", F.lit(WHITE_SPACE))
    rows = materialize(number_in_order(rows, ["conv_id"], ["turn", "role", "text"], name="place", start=0).withColumns(
        {"said": said, "blank": ended == "", "truncated": ~F.right(ended, F.lit(1)).isin(".", "!", "?")}), "conversation-turns")

    firsts = rows.where("not blank").groupBy("conv_id", "said").agg(F.min("place").alias("place")).select("conv_id", "place", F.lit(True).alias("is_first"))
    light = rows.select("conv_id", "turn", "place", "role", "blank", "truncated").join(firsts, ["conv_id", "place"], "left")
    repeated = F.col("is_first").isNull() & ~F.col("blank")
    unended = F.col("is_first").isNotNull() & F.col("truncated")
    number = F.when(F.col("role").startswith("s"), 1).when(F.col("role").startswith("u"), 2).when(F.col("role").startswith("a"), 3).otherwise(4)
    letter = F.substring(F.when(F.col("is_first").isNull(), DOOMED).when(unended, UNENDED).otherwise(SOUND), number, F.lit(1))
    light = materialize(light.select("conv_id", "turn", "place", "blank", repeated.alias("duplicate"), unended.alias("truncated"), letter.alias("letter")),
                        "conversation-letters")
    faults = light.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(c).alias(c) for c in ("blank", "duplicate", "truncated")])

    part = F.floor(F.col("place") / PART_TURNS).alias("part")
    letters = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("place", "letter"))), lambda t: t["letter"]), "").alias("letters")
    parts = materialize(light.groupBy("conv_id", part).agg(letters), "conversation-parts")
    roles = F.translate("letters", UNENDED + DOOMED, SOUND + SOUND)
    before = F.lag(F.right(roles, F.lit(1)), 1, "").over(Window.partitionBy("conv_id").orderBy("part"))
    follow = parts.select("conv_id", F.concat(before, roles).alias("roles"))
    legal = sum((occurrences(F.col("roles"), pair) for pair in ("su", "ua", "au")), F.lit(0))
    illegal = follow.groupBy("conv_id").agg(F.sum(F.length("roles") - 1 - legal).alias("illegal"))

    open_parts = parts.where(F.translate("letters", DOOMED, "") != "")  # the others are deleted whole, whatever surrounds them
    known = settle(open_parts, costs_before, ["letters", "behind"], {"ahead": "array<int>"}, "behind", END, F.lead).drop("ahead")
    results = {"left": "array<int>", "edits": "string", "written": "array<string>", "cost": "long"}
    traced = settle(known, trace, ["letters", "behind", "state"], results, "state", (0,), F.lag)

    steps = parts.join(traced.select("conv_id", "part", "edits", "cost", F.col("left")[0].alias("left")), ["conv_id", "part"], "left")
    steps = steps.withColumns({"edits": F.coalesce("edits", F.expr("repeat('D', length(letters))")),
                               "cost": F.coalesce("cost", F.length("letters") * COSTS["D"])})
    audits = steps.groupBy("conv_id").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("part", "edits"))), lambda s: s["edits"]), "").alias("edits"),
        F.sum("cost").alias("cost"), F.max_by("left", F.when(F.col("left").isNotNull(), F.col("part"))).alias("left"))
    tail = F.element_at(F.array(*map(F.lit, TAILS)), F.coalesce("left", F.lit(0)) + 1)
    audits = materialize(audits.select("conv_id", tail.alias("tail"), F.concat("edits", F.expr("repeat('I', length(tail))")).alias("audit"),
                                       (F.col("cost") + F.length("tail") * COSTS["I"]).alias("cost")), "conversation-audits")
    reports = faults.join(illegal, "conv_id").join(audits.drop("tail"), "conv_id")

    written = traced.select("conv_id", "part", F.posexplode("written").alias("at", "write")).where("write != ''")
    written = written.select("conv_id", (F.col("part") * PART_TURNS + F.col("at")).alias("place"), "write")
    texts = rows.select("conv_id", "place", "role", "text").join(written, ["conv_id", "place"])
    ends = audits.where("tail != ''").select("conv_id", F.lit(2**62).alias("place"), F.lit("").alias("role"), F.lit("").alias("text"), F.col("tail").alias("write"))
    single = texts.union(ends).select("conv_id", "place", "role", "text", F.posexplode(F.split("write", "")).alias("step", "write"))
    role = F.when(F.col("write") == "k", F.col("role"))
    for initial, name in ROLES.items():
        role = role.when(F.lower("write") == initial, F.lit(name))
    text = F.when(F.col("write").isin("U", "A"), "").otherwise(F.col("text"))
    return Repair(reports, single.select("conv_id", "place", "step", role.alias("role"), text.alias("text")))


def hash_conversations(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's turns as ``role:text``, joined by line ends: (conv_id, sha256).

    ``turns`` are those of ``Repair``. A hash reads its input in one sequence, so a conversation passes through one task, turn by turn.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            ids, hashes = [], []
            for conv_id, role, text in zip(*[batch.column(c).to_pylist() for c in ("conv_id", "role", "text")], strict=True):
                if state is not None and conv_id == current:
                    state.update(b"\n")
                else:
                    if state is not None:
                        ids.append(current)
                        hashes.append(state.hexdigest())
                    current, state = conv_id, hashlib.sha256()
                state.update(f"{role}:{text}".encode())
            yield pa.RecordBatch.from_pydict({"conv_id": pa.array(ids, pa.int64()), "sha256": pa.array(hashes, pa.string())})
        if state is not None:
            yield pa.RecordBatch.from_pydict({"conv_id": pa.array([current], pa.int64()), "sha256": [state.hexdigest()]})

    ordered = turns.withColumn("conv_id", F.col("conv_id").cast("long")).repartition("conv_id").sortWithinPartitions("conv_id", "place", "step")
    return ordered.select("conv_id", "role", "text").mapInArrow(run, "conv_id long, sha256 string")
