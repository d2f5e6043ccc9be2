"""Licences that texts name: notice phrases, identifier tags and the expressions behind them.

One Aho-Corasick pass over a text's words finds notice phrases ("released under the mit license"), another over the text itself
finds tags ("SPDX-License-Identifier:", "license = "). What follows a tag is read as an expression of licence identifiers joined
by ``and``, ``or`` and ``with``. A shunting-yard parser evaluates it to the strictness that binds a reader who takes the freest choice.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rollcall.llm.words import portions
from rollcall.session import ship_package
from rollcall.sources.tables import read_table

#: How much a licence asks of those who use a text, from nothing (0) to permission for any use (1).
STRICTNESS = {
    "public-domain": 0.1,
    "apache": 0.25, "bsd": 0.25, "cc-by": 0.25, "isc": 0.25, "mit": 0.25, "zlib": 0.25,
    "epl": 0.5, "lgpl": 0.5, "mpl": 0.5,
    "cc-by-sa": 0.75, "gpl": 0.75,
    "agpl": 0.8,
    "cc-by-nd": 0.9, "cc-by-nc": 0.9,
    "other": 1.0, "reserved": 1.0,
}
#: What a copyleft licence comes down to where an exception is granted with it.
WITH_EXCEPTION = 0.5

#: Phrases whose places are counted, and their labels.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Further phrases that tell a licence, as lower-case words.
MORE_PHRASES = {
    "affero general public license": "agpl", "all rights reserved": "reserved", "bsd license": "bsd", "cc by": "cc-by", "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd", "cc by sa": "cc-by-sa", "creative commons attribution": "cc-by",
    "creative commons attribution noncommercial": "cc-by-nc", "creative commons attribution non commercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa", "creative commons attribution share alike": "cc-by-sa",
    "dedicated to the public domain": "public-domain", "eclipse public license": "epl", "isc license": "isc",
    "lesser general public license": "lgpl", "mozilla public license": "mpl",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms": "bsd", "zlib license": "zlib",
}

#: Texts that stand before a licence expression.
TAGS = ("spdx-license-identifier:", "license:", "license :", "license=", "license =", 'license":', 'license" :', "license':")
#: How identifiers begin in expressions; the longest beginning that fits tells the licence.
IDENTIFIERS = {
    "0bsd": "public-domain", "agpl": "agpl", "apache": "apache", "bsd": "bsd", "cc0": "public-domain", "cc-by": "cc-by", "cc-by-nc": "cc-by-nc",
    "cc-by-nd": "cc-by-nd", "cc-by-sa": "cc-by-sa", "epl": "epl", "gpl": "gpl", "isc": "isc", "lgpl": "lgpl", "mit": "mit", "mpl": "mpl",
    "unlicense": "public-domain", "zlib": "zlib",
}
TOKEN = re.compile(r"[ \t\"']*([()]|[a-z0-9][a-z0-9.+:-]*)")
BINDS = {"or": 1, "and": 2, "with": 3}

#: Letters and digits of ASCII in lower case and all bytes of other characters stay; anything else becomes a space.
WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


class Terms(NamedTuple):
    """Licences that an expression names, and how strict it is."""

    labels: frozenset[str]
    strictness: float


def identify(token: str) -> Terms | None:
    """Terms of one identifier. An unknown one, with a hyphen or digit, may ask for anything; a plain word is none."""
    fits = [start for start in IDENTIFIERS if token == start or token.startswith((start + "-", start + "+"))]
    if not fits and token.isalpha():
        return None
    label = IDENTIFIERS[max(fits, key=len)] if fits else "other"
    return Terms(frozenset([label]), STRICTNESS[label])


def combine(operator: str, left: Terms, right: Terms) -> Terms:
    """``or`` leaves the choice of the freer side, ``and`` binds to both, and ``with`` adds an exception to the left side."""
    if operator == "with":
        return Terms(left.labels, min(left.strictness, WITH_EXCEPTION) if left.labels != {"other"} else left.strictness)
    choose = min if operator == "or" else max
    return Terms(left.labels | right.labels, choose(left.strictness, right.strictness))


def read_expression(text: str, start: int = 0) -> tuple[Terms | None, int]:
    """Evaluate the licence expression at ``start`` of a lower-case text; returns its terms and where it ends.

    It ends before the first token that cannot continue it and takes in no operator without a right side. An open parenthesis
    counts as closed at the end. Without any identifier the terms are None.
    """
    values: list[Terms] = []
    operators: list[str] = []
    end, at, opened = start, start, 0

    def apply_down_to(strength: int) -> None:
        while operators and operators[-1] != "(" and BINDS[operators[-1]] >= strength:
            right, left = values.pop(), values.pop()
            values.append(combine(operators.pop(), left, right))

    wants_operand = True
    while found := TOKEN.match(text, at):
        token, at = found[1], found.end()
        if wants_operand:
            if token == "(":
                operators.append(token)
                opened += 1
                continue
            terms = None if token == ")" or token in BINDS else identify(token.rstrip(".:"))
            if terms is None:
                break
            values.append(terms)
            wants_operand, end = False, at
        elif token == ")" and opened:
            apply_down_to(0)
            operators.pop()
            opened, end = opened - 1, at
        elif token in BINDS:
            apply_down_to(BINDS[token])
            operators.append(token)
            wants_operand = True
        else:
            break
    if wants_operand:  # operators and parentheses that nothing follows
        while operators and len(values) < 1 + sum(o != "(" for o in operators):
            operators.pop()
    while operators:
        apply_down_to(0)
        if operators:
            operators.pop()
    return (values[0] if values else None), end


def phrase_automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase, label in (BASE_PHRASES | MORE_PHRASES).items():
        found.add_word(f" {phrase} ", (len(phrase), label, phrase in BASE_PHRASES))
    found.make_automaton()
    return found


def tag_automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for tag in TAGS:
        found.add_word(tag, tag)
    found.make_automaton()
    return found


class Finding(NamedTuple):
    """Licences of one text; ``places`` are the first words of the base phrases, counted from 0."""

    n_words: int
    places: list[int]
    base_labels: set[str]
    labels: set[str]
    strictness: float
    expressions: list[str]


def find_licenses(text: bytes, phrases: ahocorasick.Automaton, tags: ahocorasick.Automaton) -> Finding:
    """Licences in a UTF-8 text. Bytes are read as one character each, since all patterns are ASCII."""
    words = text.translate(WORD_BYTES).split()
    line = b" ".join([b"", *words, b""]).decode("latin-1")
    places, base, labels, expressions = [], set(), set(), []
    notices: list[tuple[int, int, str]] = []
    counted = n_before = 0
    for last, (size, label, is_base) in phrases.iter(line):
        start = last - size  # of the phrase's first letter
        if is_base:
            n_before += line.count(" ", counted, start)
            counted = start
            places.append(n_before - 1)
            base.add(label)
        while notices and notices[-1][0] >= start:  # a shorter phrase inside this one
            notices.pop()
        if not notices or notices[-1][1] < last:
            notices.append((start, last, label))
    strictness = max((STRICTNESS[label] for *_, label in notices), default=0.0)
    labels.update(base, (label for *_, label in notices))
    if b"license" in (lower := text.lower()):
        plain, behind = lower.decode("latin-1"), 0
        for last, _ in tags.iter(plain):
            if last < behind:
                continue
            terms, behind = read_expression(plain, last + 1)
            if terms is not None and terms.labels != {"other"}:
                labels |= terms.labels
                strictness = max(strictness, terms.strictness)
                expressions.append(plain[last + 1 : behind].strip(" \t\"'"))
    return Finding(len(words), places, base, labels, strictness, expressions)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licences that each whole text names.

    ``docs`` has doc_id and text; other columns are ignored. Returns per input row, repeated rows included: doc_id, n_words, n_base
    (places of base phrases), first_word and last_word (the first and last of those places), base_labels and labels (distinct, sorted,
    joined by commas), score (the strictest terms found, 0 without any) and expressions (those behind tags, in order). A null or
    empty text has no words, no labels and score 0; a null doc_id is kept. An empty table gives an empty result.
    """
    ship_package(docs.sparkSession)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases, tags = phrase_automaton(), tag_automaton()
        for batch in portions(batches, "text"):
            found = [find_licenses(t or b"", phrases, tags) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"),
                "n_words": pa.array([f.n_words for f in found], pa.int64()),
                "n_base": pa.array([len(f.places) for f in found], pa.int64()),
                "first_word": pa.array([min(f.places, default=None) for f in found], pa.int64()),
                "last_word": pa.array([max(f.places, default=None) for f in found], pa.int64()),
                "base_labels": pa.array([",".join(sorted(f.base_labels)) for f in found], pa.string()),
                "labels": pa.array([",".join(sorted(f.labels)) for f in found], pa.string()),
                "score": pa.array([f.strictness for f in found], pa.float64()),
                "expressions": pa.array([f.expressions for f in found], pa.list_(pa.string())),
            })

    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(cast(text as string) as binary) text").mapInArrow(
        scan, "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, "
              "expressions array<string>")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences of all ``documents``."""
    return scan_licenses(read_table(spark, data_dir, "documents"))
