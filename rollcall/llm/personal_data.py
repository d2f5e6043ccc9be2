"""Personal data in texts, found by anchor expansion.

One Aho-Corasick pass per text lists its anchors: at-signs, plus signs, digits, URL schemes and words that introduce an
identifier ("iban", "password", "token", ...). A small parser per kind expands each anchor to the boundaries of the item
and validates it. Text without anchors is never looked at again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rollcall.llm.words import portions
from rollcall.session import ship_package
from rollcall.sources.tables import read_table

#: Kinds that follow fixed patterns, in the order in which they are reported.
BASE_KINDS = ("email", "ip", "card", "phone")
#: Kinds that the anchors add.
MORE_KINDS = ("address", "account", "secret")

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGITS = re.compile(r"[0-9]+")

#: Words that introduce an account number, and words that introduce a secret.
ACCOUNT_CUES = ("iban", "account", "konto", "compte", "cuenta")
SECRET_CUES = ("password", "passwd", "secret", "token", "api_key", "apikey", "api-key", "access_key")
SCHEMES = ("http://", "https://", "ftp://")
USER_IN_URL = re.compile(r"[^\s/@:]+:[^\s/@]+@[A-Za-z0-9.-]+")
IBAN = re.compile(r"[\s:=#\"']{0,5}([A-Za-z]{2}[0-9]{2}(?: ?[A-Za-z0-9]{4}){2,7}(?: ?[A-Za-z0-9]{1,3})?)")
ACCOUNT = re.compile(r"(?:\s*(?:number|no\.?|nr\.?|id))?\s{0,3}[:=#]\s{0,3}([0-9][0-9-]{4,32}[0-9])(?![0-9])", re.IGNORECASE)
SECRET = re.compile(r"[\"']?\s{0,3}[:=]\s{0,3}[\"']?([A-Za-z0-9_+/=.-]{8,})")


def passes_luhn(digits: str) -> bool:
    total = 0
    for k, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + k % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def is_iban(text: str) -> bool:
    """Whether the check digits of an international account number hold."""
    plain = text.replace(" ", "").upper()
    return 15 <= len(plain) <= 34 and int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def iban_end(item: re.Match) -> int:
    """Where the longest valid account number at the start of a match ends, since words may follow it; 0 without one."""
    ends = [item.end(1), *(item.start(1) + gap.start() for gap in reversed(list(re.finditer(" ", item[1]))))]
    return next((end for end in ends if not item.string[end : end + 1].isalnum() and is_iban(item.string[item.start(1) : end])), 0)


def spellings(cue: str) -> set[str]:
    """A cue in lower and upper case, with a capital, and with its parts written together."""
    first, *others = re.split("[_-]", cue)
    joined = first + "".join(map(str.capitalize, others))
    return {cue, cue.upper(), cue.capitalize(), joined, joined[0].upper() + joined[1:]}


def anchor_automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for kind, texts in {"@": "@", "+": "+", "0": "0123456789", "url": SCHEMES, "account": ACCOUNT_CUES, "secret": SECRET_CUES}.items():
        for text in texts:
            for form in spellings(text):
                found.add_word(form, (kind, len(form)))
    found.make_automaton()
    return found


def find_items(text: str, anchors: ahocorasick.Automaton) -> list[tuple[str, int, int]]:
    """(kind, start, end) of each item, in code points, by kind as listed and then by place.

    Items of one kind do not overlap: each search goes on behind the last match, also behind one that fails validation.
    """
    out: dict[str, list[tuple[str, int, int]]] = {kind: [] for kind in BASE_KINDS + MORE_KINDS}
    behind = dict.fromkeys(out, 0)

    def add(kind: str, start: int, end: int, valid: bool) -> None:
        behind[kind] = end
        if valid:
            out[kind].append((kind, start, end))

    for last, (anchor, size) in anchors.iter(text):
        at = last + 1 - size
        if anchor == "0":
            if at >= behind["ip"]:
                if item := IP.match(text, at):
                    add("ip", at, item.end(), all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in item[0].split(".")))
                else:  # no later digit of this run can begin an address either
                    behind["ip"] = DIGITS.match(text, at).end()
            if at >= behind["card"] and (item := CARD.match(text, at)):
                digits = item[0].replace(" ", "").replace("-", "")
                add("card", at, item.end(), 16 <= len(digits) <= 19 and passes_luhn(digits))
        elif anchor == "+":
            if at >= behind["phone"] and (item := PHONE.match(text, at)):
                add("phone", at, item.end(), 8 <= sum(c.isdigit() for c in item[0]) <= 15)
        elif anchor == "@":
            before = text[behind["email"] : at]
            start = behind["email"] + len(before.rstrip(LOCAL_PART))
            behind["email"] = at + 1  # no address holds two at-signs, so the next one begins behind this one
            if start < at and (item := DOMAIN.match(text, at + 1)):
                add("email", start, item.end(), True)
        elif anchor == "url":
            if at >= behind["address"] and (item := USER_IN_URL.match(text, last + 1)):
                add("address", at, item.end(), True)
        elif anchor == "account":
            if at < behind["account"]:
                continue
            if (item := IBAN.match(text, last + 1)) and (end := iban_end(item)):
                add("account", item.start(1), end, True)
            elif item := ACCOUNT.match(text, last + 1):
                add("account", item.start(1), item.end(1), True)
        elif at >= behind["secret"] and (item := SECRET.match(text, last + 1)):
            add("secret", item.start(1), item.end(1), any(c.isdigit() for c in item[1]))
    return [item for items in out.values() for item in items]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in each whole text.

    ``docs`` has doc_id and text; other columns are ignored. Returns per input row: doc_id, items (kind, start and end in
    code points, end exclusive; by kind, then start), the number of items of each base kind, all items as one string of
    ``kind:start:end`` joined by commas, and a SHA-256 of that string for the base kinds alone. Null texts count as empty
    and have no items; the text of a null doc_id is searched like any other.

    Base kinds: email addresses; ip (four numbers of at most 255); card (16 to 19 digits that pass the Luhn check) and phone
    (a plus sign and 8 to 15 digits). Added kinds: address (a URL that holds a user name and password), account (behind a cue,
    an account number or a valid IBAN) and secret (behind a cue, a token or password).
    """
    ship_package(docs.sparkSession)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = anchor_automaton()
        for batch in portions(batches, "text"):
            rows = [find_items(t or "", anchors) for t in batch.column("text").to_pylist()]
            spans = [[f"{kind}:{start}:{end}" for kind, start, end in row] for row in rows]
            base = [[s for s in row if s.partition(":")[0] in BASE_KINDS] for row in spans]
            item = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
            columns = {"doc_id": batch.column("doc_id"),
                       "items": pa.array([[dict(zip(("kind", "start", "end"), i, strict=True)) for i in row] for row in rows], pa.list_(item))}
            for kind in BASE_KINDS:
                columns[f"n_{kind}"] = pa.array([sum(i[0] == kind for i in row) for row in rows], pa.int64())
            columns["base_sha256"] = [hashlib.sha256(",".join(b).encode()).hexdigest() for b in base]
            columns["spans"] = [",".join(s) for s in spans]
            yield pa.RecordBatch.from_pydict(columns)

    counts = ", ".join(f"n_{kind} long" for kind in BASE_KINDS)
    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(
        find, f"doc_id long, items array<struct<kind:string,start:int,end:int>>, {counts}, base_sha256 string, spans string")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of all ``documents``."""
    return find_personal_data(read_table(spark, data_dir, "documents")).drop("items")
