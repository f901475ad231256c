"""Scalar column expressions.

Everything here builds a ``Column`` from built-in Spark functions, so it runs
inside whole-stage generated code on the executors; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: ColumnOrName) -> Column:
    """A double column with NaN turned into null, so sums and maxima skip it."""
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def sum_where(value: ColumnOrName, predicate: Column) -> Column:
    """Sum of ``value`` over rows where ``predicate`` holds, skipping null and NaN; 0 if none."""
    return F.coalesce(F.sum(F.when(predicate, nan_to_null(value))), F.lit(0.0))


def split_delimited(line: ColumnOrName, sep: str = ",", strip_newline: bool = True) -> Column:
    """Split a line at every separator with no quote handling, keeping empty fields.

    This is the plain ``line.strip('\\n').split(',')`` parse: an empty line is
    one empty field, and a trailing separator gives a trailing empty field.
    """
    line = _col(line)
    if strip_newline:
        line = F.regexp_replace(line, r"^\n+|\n+$", "")
    return F.split(line, _regex_literal(sep), -1)


def _regex_literal(sep: str) -> str:
    return "".join("\\" + ch if ch in r".^$|?*+()[]{}\\" else ch for ch in sep)


# One CSV field after its separator: either wholly enclosed in double quotes
# (and then followed by a comma or the end of the line), or any run of
# non-comma characters.  The line is prefixed with a comma so every field
# match consumes its separator and no match is empty; an empty first match
# would make the regex engine step over the next comma.
_QUOTED_FIELD = r',("[^"]*"(?=,|$)|[^,]*)'


def split_csv_quoted(line: ColumnOrName) -> Column:
    """Split a CSV line at commas, except inside a field wholly enclosed in quotes.

    Enclosing quotes are removed; everything else, white space included, is
    kept exactly.  An empty line is one empty field.
    """
    fields = F.regexp_extract_all(F.concat(F.lit(","), _col(line)), F.lit(_QUOTED_FIELD), 1)
    return F.transform(fields, lambda f: F.regexp_replace(f, r'^"([^"]*)"$', "$1"))


def empty_to_null(c: ColumnOrName) -> Column:
    c = _col(c)
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


_INT_TEXT = r"^[+-]?[0-9]+$"
_NUMBER_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def is_int_text(c: ColumnOrName, bits: int = 32) -> Column:
    """True when the text is an optionally signed integer, no spaces, within range."""
    c = _col(c)
    target = "int" if bits == 32 else "bigint"
    return c.rlike(_INT_TEXT) & c.try_cast(target).isNotNull()


def is_number_text(c: ColumnOrName) -> Column:
    """True when the text is a finite number in decimal or exponent notation."""
    c = _col(c)
    d = c.try_cast("double")
    return c.rlike(_NUMBER_TEXT) & d.isNotNull() & ~F.isnan(d) & (F.abs(d) != F.lit(float("inf")))


def format_delimited(cols: list[ColumnOrName], sep: str = ",") -> Column:
    """Join columns into one delimited line; null becomes an empty field.

    ``concat_ws`` alone skips nulls and would shift later fields, so every
    value is turned into text first.  Doubles are written in their shortest
    round-trip form (NaN as ``NaN``).
    """
    parts = [F.coalesce(_col(c).cast("string"), F.lit("")) for c in cols]
    return F.concat_ws(sep, *parts)


def pairwise_add(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Sum of two values, the reducer that merges partial sums."""
    return _col(a) + _col(b)


def pairwise_max(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Larger of two values, ignoring a null on either side."""
    return F.greatest(_col(a), _col(b))


def rating_bit(rating: ColumnOrName, max_rating: int = 30) -> Column:
    """The bit ``2^(r-1)`` for a rating r in 1..max_rating, else null."""
    r = _col(rating)
    return F.when((r >= 1) & (r <= max_rating), F.pow(F.lit(2), r - 1).cast("bigint"))


def strip_bom(c: ColumnOrName) -> Column:
    """Text with a leading byte-order mark removed."""
    return F.regexp_replace(_col(c), "^\ufeff", "")


# Unicode white space at either end of a text (Java's (?U) makes \s match the
# Unicode White_Space property).
_EDGE_WS = r"(?U)^\s+|\s+$"


def trim_ws(c: ColumnOrName) -> Column:
    """Text with leading and trailing Unicode white space removed."""
    return F.regexp_replace(_col(c), _EDGE_WS, "")


def is_blank(c: ColumnOrName) -> Column:
    """True for text that is empty or only Unicode white space."""
    return _col(c).rlike(r"(?U)^\s*$")


def ts_literal(text: str, like) -> Column:
    """A timestamp literal of the same type as a column (zoned or zone-less).

    Comparing a zone-less column with a zoned literal would convert through
    the session time zone; matching the type keeps the comparison exact.
    ``like`` is the column's data type.
    """
    return F.lit(text).cast(like)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Microseconds from ``start`` to ``end``, exact for zone-less timestamps in any session time zone."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end))
