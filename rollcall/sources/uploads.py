"""Admission, routing and text decoding of uploaded roster files.

``uploads`` rows carry one file each: file_id, run_id, source_file, length, content, uploaded_at.
Admission and routing are column expressions. HTML tables and delimited text are split into
grids by regular expressions inside the JVM (no Python); only two small per-file helpers run in
Python: decoding UTF-16 text and checking that a ZIP package is a readable workbook.
"""

from __future__ import annotations

import io
import zipfile

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.functions.text import utrim
from rollcall.session import ship_package

# Largest admitted upload, in bytes (50 MiB), and the admitted extensions (any case).
MAX_UPLOAD_BYTES = 52_428_800
EXTENSIONS = ("xls", "xlsx")
# File names read with the fixed layout, whatever their bytes (case-sensitive).
FIXED_NAMES = ("HM_Listado_de_Usuarios", "Listado_Usuarios")
# Markers that make decoded text an HTML or XML export (case-sensitive).
MARKUP_MARKERS = ("<html", "<table", "<?xml")
# Cell separators of delimited text, by priority.
DELIMITERS = ("\t", ",", ";")
# The byte order mark, dropped from the start of decoded text.
BOM = "\ufeff"


def admit_files(uploads: DataFrame, max_bytes: int = MAX_UPLOAD_BYTES,
                extensions: tuple[str, ...] = EXTENSIONS) -> DataFrame:
    """Per file: admitted, or the first failing check of 'name', 'size', 'extension'."""
    reason = refusal(max_bytes, extensions)
    return uploads.select("file_id", "run_id", reason.isNull().alias("admitted"), reason.alias("reason"))


def refusal(max_bytes: int = MAX_UPLOAD_BYTES, extensions: tuple[str, ...] = EXTENSIONS) -> Column:
    """The first failing check of an upload row, or null for an admitted file."""
    name = F.col("source_file")
    ext = F.when(name.contains("."), F.lower(F.substring_index(name, ".", -1)))
    return (F.when(name.isNull() | (utrim(name) == ""), F.lit("name"))
            .when(~F.col("length").between(1, max_bytes), F.lit("size"))
            .when(ext.isNull() | ~ext.isin(list(extensions)), F.lit("extension")))


@F.pandas_udf(T.StringType())
def decode_utf16(content: pd.Series) -> pd.Series:
    """Text of UTF-16 content with a byte order mark; invalid units become U+FFFD."""
    def one(b):
        if b is None:
            return None
        b = bytes(b)
        if b[:2] == b"\xff\xfe":
            return b[2:].decode("utf-16-le", errors="replace")
        if b[:2] == b"\xfe\xff":
            return b[2:].decode("utf-16-be", errors="replace")
        return None
    return content.map(one)


def is_utf16(content: Column) -> Column:
    head = F.substring(content, 1, 2)
    return (head == F.unhex(F.lit("FFFE"))) | (head == F.unhex(F.lit("FEFF")))


def decoded_text(content: Column) -> Column:
    """Content as text: UTF-16 with its mark, else UTF-8 with invalid bytes replaced; no leading mark."""
    utf8 = F.make_valid_utf8(content.cast("string"))
    text = F.when(is_utf16(content), decode_utf16(F.when(is_utf16(content), content))).otherwise(utf8)
    return F.regexp_replace(text, "^" + BOM, "")


@F.pandas_udf(T.BooleanType())
def workbook_package(content: pd.Series) -> pd.Series:
    """True for a readable ZIP archive holding xl/workbook.xml."""
    def one(b):
        if b is None or bytes(b[:2]) != b"PK":
            return False
        try:
            with zipfile.ZipFile(io.BytesIO(bytes(b))) as z:
                z.getinfo("xl/workbook.xml")
                return True
        except (zipfile.BadZipFile, KeyError, OSError, ValueError, EOFError, NotImplementedError, RuntimeError):
            return False
    return content.map(one)


def is_package(content: Column) -> Column:
    """ZIP check on executors, only for content that starts with the ZIP magic."""
    magic = F.substring(content, 1, 2) == F.lit(b"PK")
    return F.coalesce(magic & workbook_package(F.when(magic, content)), F.lit(False))


def _contains_any(c: Column, tokens) -> Column:
    out = F.lit(False)
    for t in tokens:
        out = out | c.contains(t)
    return out


def route_format(uploads: DataFrame) -> DataFrame:
    """Reader per file with content: fixed (by name), workbook (package), html or delimited (text).

    Adds ``format`` and ``text`` (decoded text for the text formats, else null).
    """
    ship_package(uploads.sparkSession)
    rows = uploads.where(F.col("content").isNotNull())
    fixed = F.coalesce(_contains_any(F.col("source_file"), FIXED_NAMES), F.lit(False))
    routed = rows.withColumn("_pkg", F.when(~fixed, is_package(F.col("content"))))
    text = decoded_text(F.col("content"))
    routed = routed.withColumn("text", F.when(~fixed & ~F.col("_pkg"), text))
    fmt = (F.when(fixed, F.lit("fixed"))
           .when(F.col("_pkg"), F.lit("workbook"))
           .when(_contains_any(F.col("text"), MARKUP_MARKERS), F.lit("html"))
           .otherwise(F.lit("delimited")))
    return routed.withColumn("format", fmt).drop("_pkg")


def first_line(text: Column) -> Column:
    return F.regexp_extract(text, r"^([^\r\n]*)", 1)


def sniff_delimiter(routed: DataFrame) -> DataFrame:
    """The cell separator of each delimited file: the first of tab, comma, semicolon in line 1."""
    line = first_line(F.col("text"))
    delim = F.lit(None).cast("string")
    for d in reversed(DELIMITERS):
        delim = F.when(line.contains(d), F.lit(d)).otherwise(delim)
    return routed.where(F.col("format") == "delimited").withColumn("delimiter", delim)


GRID_COLUMNS = ["file_id", "run_id", "source_file", "format", "table_no", "row_no", "cells"]


def delimited_grids(sniffed: DataFrame) -> DataFrame:
    """Rows of delimited files: one grid per file, lines split on the file's separator.

    Lines break at CR LF, CR or LF; a final line break does not start an empty line; quotes are
    not interpreted. An empty file has no lines.
    """
    body = F.regexp_replace(F.col("text"), r"(\r\n|\r|\n)$", "")
    lines = F.when(F.col("text") == "", F.array().cast("array<string>")).otherwise(F.split(body, r"\r\n|\r|\n", -1))
    exploded = sniffed.select("file_id", "run_id", "source_file", "format", "delimiter",
                              F.posexplode(lines).alias("pos", "line"))
    cells = F.when(F.col("delimiter").isNull(), F.array("line")).otherwise(
        F.split(F.col("line"), F.concat(F.lit(r"\Q"), F.col("delimiter"), F.lit(r"\E")), -1))
    return exploded.select("file_id", "run_id", "source_file", "format", F.lit(1).alias("table_no"),
                           (F.col("pos") + 1).cast("bigint").alias("row_no"), cells.alias("cells"))


def elements(markup: Column, names: str) -> Column:
    """Contents of the elements with one of ``names`` (joined by ``|``), in document order.

    A start tag's name ends at white space, ``/`` or ``>``, so ``<thead>`` is no cell. End tags may be left out: an element
    also ends where the next one starts.
    """
    pieces = F.split(markup, rf"(?i)<(?:{names})(?=[\s/>])[^>]*>")
    content = F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0)))
    return F.transform(content, lambda piece: F.get(F.split(piece, rf"(?i)</(?:{names})\s*>", 2), F.lit(0)))


def html_grids(routed: DataFrame) -> DataFrame:
    """Rows of HTML files: every <table> is a grid in document order, every <tr> a row.

    Cell text keeps its inner markup and entities; readers remove tags later.
    """
    html = routed.where(F.col("format") == "html")
    tables = html.select("file_id", "run_id", "source_file", "format",
                         F.posexplode(elements(F.col("text"), "table")).alias("t", "table"))
    rows = tables.select("file_id", "run_id", "source_file", "format", (F.col("t") + 1).alias("table_no"),
                         F.posexplode(elements(F.col("table"), "tr")).alias("r", "row"))
    return rows.select("file_id", "run_id", "source_file", "format", F.col("table_no").cast("int"),
                       (F.col("r") + 1).cast("bigint").alias("row_no"),
                       elements(F.col("row"), "td|th").alias("cells"))
