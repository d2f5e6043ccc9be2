"""Column expressions shared by the readers and the matching job. All run inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space, the characters a roster cell is trimmed of: the ASCII controls TAB to CR,
# SPACE, NEXT LINE, NO-BREAK SPACE, OGHAM SPACE MARK, EN QUAD to HAIR SPACE, LINE SEPARATOR,
# PARAGRAPH SEPARATOR, NARROW NO-BREAK SPACE, MEDIUM MATHEMATICAL SPACE and IDEOGRAPHIC SPACE.
WHITE_SPACE = ("\t\n\u000b\u000c\r \u0085  "
               + "".join(chr(c) for c in range(0x2000, 0x200B))
               + "    　")

# The same set as a regular-expression character class (Java and RE2 syntax).
WHITE_SPACE_CLASS = (r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
                     r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")

# Username values that mark a heading row staged as data.
HEADER_USERNAMES = ["usuario", "user", "usuarios"]
# Email values that mark a heading row staged as data.
HEADER_EMAILS = ["correo", "correo electronico", "correo electrónico", "email", "mail"]

# Status labels of the report.
ENABLED = "Habilitado"
INACTIVE = "Inactivo"

# Run ids are upper- or lower-case UUIDs: 8-4-4-4-12 hexadecimal digits.
UUID_PATTERN = r"^[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}\z"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utrim(c: Column | str) -> Column:
    """Trim Unicode white space from both ends (plain ``trim`` only removes spaces)."""
    return F.btrim(col_(c), F.lit(WHITE_SPACE))


def clean_value(c: Column | str) -> Column:
    """Trimmed text with null read as ''."""
    return F.coalesce(utrim(c), F.lit(""))


def is_header_like(username: Column, email: Column) -> Column:
    """True for a row whose username or email is a column heading, ignoring case."""
    return F.lower(username).isin(HEADER_USERNAMES) | F.lower(email).isin(HEADER_EMAILS)


def strip_tags(c: Column | str) -> Column:
    """Remove whole markup tags ``<...>``; entities stay literal."""
    return F.regexp_replace(col_(c), r"<[^>]*>", "")


def email_domain(c: Column | str) -> Column:
    """Text after the last '@', or null when the value holds no '@'."""
    c = col_(c)
    return F.when(c.contains("@"), F.substring_index(c, "@", -1))


def is_address(c: Column | str) -> Column:
    """An unquoted ``local@host`` with one '@', no white space, and no capital letters."""
    c = col_(c)
    body = rf"^[^@]+@[^@]+$"
    return c.rlike(body) & ~c.rlike(WHITE_SPACE_CLASS) & (c == F.lower(c))


def is_uuid(c: Column | str) -> Column:
    return col_(c).rlike(UUID_PATTERN)


def timestamp_text(c: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` plus a non-zero fraction without trailing zeros."""
    return col_(c).cast("string")


def percent_one_decimal(part: Column, total: Column) -> Column:
    """part / total * 100 rounded to one decimal, halves away from zero; 0.0 when total is 0.

    Computed in integer tenths, so the rounding is exact rather than subject to binary doubles.
    """
    tenths = F.floor((part * 2000 + total) / (total * 2))
    return F.when(total > 0, tenths / F.lit(10.0)).otherwise(F.lit(0.0))
