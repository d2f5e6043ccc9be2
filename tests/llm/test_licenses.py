"""Licence scans against a plain search for phrases, and licence expressions against their meaning."""

from __future__ import annotations

import random
import re

import pytest

from rollcall.llm.licenses import BASE_PHRASES, WITH_EXCEPTION, find_licenses, phrase_automaton, read_expression, scan_licenses, tag_automaton


def plain_search(text: str) -> tuple:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    places, labels = [], set()
    for phrase, label in BASE_PHRASES.items():
        wanted = phrase.split()
        hits = [k for k in range(len(words)) if words[k : k + len(wanted)] == wanted]
        places += hits
        labels |= {label} if hits else set()
    return len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(labels))


def test_phrases_equal_a_plain_search(spark):
    rng = random.Random(4)
    pieces = ["MIT", "License", "license", "Apache", "general", "PUBLIC", "affero", "lesser", "é", "x1", "İ", "ſ"]
    joins = [" ", "-", "\n", ", ", "\x00", "_", ""]
    texts = [None, "", " ", "MIT License", "mit license mit license", "the ümit license", "MIT License", "Apache  License. " * 30_000]
    texts += ["".join(rng.choice(pieces) + rng.choice(joins) for _ in range(rng.randrange(60))) for _ in range(300)]
    rows = [(k, t, "x", 1.0) for k, t in enumerate(texts)] + [(None, "GNU General Public License", "x", 1.0), (3, "MIT License", "x", 1.0)]
    found = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string, labels string, score double")).collect()
    got = sorted(((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in found), key=repr)
    assert got == sorted(((i, *plain_search(t or "")) for i, t, *_ in rows), key=repr)
    assert all(0 <= r.score <= 1 and set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) for r in found)


def test_an_empty_table_gives_no_rows(spark):
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("text, labels, strictness", [
    ("mit", {"mit"}, 0.25),
    ("mit or gpl-2.0-only", {"mit", "gpl"}, 0.25),
    ("mit and gpl-2.0-only", {"mit", "gpl"}, 0.75),
    ("gpl-3.0+ or mit and agpl-3.0", {"gpl", "mit", "agpl"}, 0.75),  # "and" binds first
    ("(gpl-3.0+ or mit) and cc-by-4.0", {"gpl", "mit", "cc-by"}, 0.25),
    ("gpl-2.0-or-later with classpath-exception-2.0", {"gpl"}, WITH_EXCEPTION),
    ("gpl-2.0 with classpath-exception-2.0 and licenseref-house-rules", {"gpl", "other"}, 1.0),
    ("((mit", {"mit"}, 0.25),
    ("mit or", {"mit"}, 0.25),
    ("mit and (", {"mit"}, 0.25),
    ("mit) and gpl-2.0", {"mit"}, 0.25),
    ("mit\nand gpl-2.0", {"mit"}, 0.25),
])
def test_expressions(text, labels, strictness):
    terms, _ = read_expression(text)
    assert (terms.labels, terms.strictness) == (labels, strictness)


@pytest.mark.parametrize("text", ["", "or mit", ")", "(", "whatever you like", "\n"])
def test_no_expression(text):
    assert read_expression(text) == (None, 0)


def test_tags_and_notices():
    def find(text):
        return find_licenses(text.encode(), phrase_automaton(), tag_automaton())

    source = find("# SPDX-License-Identifier: (MIT OR Apache-2.0) AND BSD-3-Clause\nimport os")
    assert source.labels == {"mit", "apache", "bsd"} and source.strictness == 0.25 and not source.base_labels
    assert source.expressions == ["(mit or apache-2.0) and bsd-3-clause"]
    assert find('{"license": "ISC"}').labels == {"isc"}
    assert find("My driving license: lost. All rights reserved.").labels == {"reserved"}
    lesser = find("under the GNU Lesser General Public License")
    assert lesser.labels == {"gpl", "lgpl"} and lesser.strictness == 0.5  # the longer phrase decides
    assert find("Licensed under CC BY-NC 4.0.").labels == {"cc-by-nc"}
