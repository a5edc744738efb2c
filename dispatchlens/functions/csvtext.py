"""Quoted-CSV rules as column expressions.

A field that starts with a double quote is quoted: it may hold commas and
line breaks and writes a quote as two.  Any other field runs to the next
comma, and quotes inside it are ordinary characters.  The patterns below are
the state machine of those rules written as Java regular expressions with
possessive quantifiers, so matching never backtracks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inside quotes: runs of non-quote characters or doubled quotes.
_IN_QUOTES = r'(?:[^"]++|"")*+'
# One complete field followed by nothing but its text up to the next comma.
_CLOSED_FIELD = r'(?:"' + _IN_QUOTES + r'"[^,]*|[^,"][^,]*|)'
# Starting outside quotes, the line ends inside an open quoted field.
ENDS_OPEN_FROM_OUTSIDE = r"^(?:" + _CLOSED_FIELD + r",)*+\"" + _IN_QUOTES + r"$"
# Starting inside quotes, the line never closes them.
STAYS_OPEN = r"^" + _IN_QUOTES + r"$"
# Starting inside quotes, the line closes them and later opens a new field
# that it leaves open.
REOPENS = r"^" + _IN_QUOTES + r"\"[^,]*,(?:" + _CLOSED_FIELD + r",)*+\"" + _IN_QUOTES + r"$"
# Each field with the comma before it; applied to ',' || record.
FIELD_WITH_COMMA = r"(?s),(\"" + _IN_QUOTES + r"(?:\"[^,]*)?|[^,\"][^,]*|)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_cr(line) -> Column:
    """Drop one carriage return before the (already removed) line break."""
    return F.regexp_replace(_col(line), r"\r\z", "")


def ends_open_from_outside(line) -> Column:
    return _col(line).rlike(ENDS_OPEN_FROM_OUTSIDE)


def ends_open_from_inside(line) -> Column:
    c = _col(line)
    return c.rlike(STAYS_OPEN) | c.rlike(REOPENS)


def raw_fields(record) -> Column:
    """The record's fields as written (quotes still on quoted fields)."""
    return F.regexp_extract_all(F.concat(F.lit(","), _col(record)), F.lit(FIELD_WITH_COMMA), F.lit(1))


def field_value(f: Column) -> Column:
    """A written field's value: quotes removed and doubled quotes undone;
    an empty field, quoted or not, is NULL.  Text after a closing quote is
    kept as written.  A quoted field with no quote inside (the usual case)
    is unwrapped without a regular expression."""
    middle = f.substr(F.lit(2), F.length(f) - F.lit(2))
    plain_quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= F.lit(2)) & ~middle.contains('"')
    inner = F.regexp_extract(f, r'(?s)^"(' + _IN_QUOTES + r")", 1)
    rest = F.regexp_extract(f, r'(?s)^"' + _IN_QUOTES + r'"(.*)$', 1)
    quoted = F.concat(F.replace(inner, F.lit('""'), F.lit('"')), rest)
    value = F.when(plain_quoted, middle).when(f.startswith('"'), quoted).otherwise(f)
    return F.nullif(value, F.lit(""))


def parse_fields(record) -> Column:
    """array<string> of field values of one quoted-CSV record."""
    return F.transform(raw_fields(record), field_value)


def normalize_header(line) -> Column:
    """Header names: drop a leading U+FEFF, split on commas, strip outer
    white space, then delete every double quote."""
    no_bom = F.regexp_replace(_col(line), "^\ufeff", "")
    parts = F.split(no_bom, ",", -1)
    return F.transform(
        parts,
        lambda p: F.replace(F.regexp_replace(p, r"^\s+|\s+$", ""), F.lit('"'), F.lit("")),
    )
