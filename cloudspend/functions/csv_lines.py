"""Strict, line-at-a-time CSV parsing as Column expressions.

Each physical line is parsed on its own. A line is well formed when every
comma-separated field is either unquoted text without quote or comma, or wholly
quoted with inner quotes doubled. Anything else (stray quotes, a quoted field broken
across two lines, text after a closing quote) is malformed and is set aside rather
than guessed at. An unquoted empty field reads as NULL, a quoted empty one as ''.

Everything here is a JVM-side regular expression, so parsing runs inside
whole-stage code generation with no Python on the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field: a quoted field with doubled inner quotes, or unquoted text without quote
# or comma. Possessive quantifiers keep matching linear on lines of many kilobytes.
FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'

# A whole line made of fields separated by single commas.
WELL_FORMED_LINE = r"\A" + FIELD + r"(?:," + FIELD + r")*+\z"

# Each field of a well-formed line, found after the line start or after a comma.
_FIELD_AT_BOUNDARY = r'(?<=^|,)("[^"]*+(?:""[^"]*+)*+"|[^",]*+)'


def is_well_formed(line: Column) -> Column:
    """True when the line follows the strict field grammar (an empty line does)."""
    return line.rlike(WELL_FORMED_LINE)


def raw_fields(line: Column) -> Column:
    """The fields of a well-formed line as written, quotes still in place.

    An empty line is one empty field.
    """
    return F.regexp_extract_all(line, F.lit(_FIELD_AT_BOUNDARY), 1)


def unquote_fields(fields: Column) -> Column:
    """Remove enclosing quotes and undouble inner quotes; unquoted empty becomes NULL."""
    return F.transform(fields, _unquote)


def parsed_fields(line: Column) -> Column:
    """Unquoted values of every field of a well-formed line, in order."""
    return unquote_fields(raw_fields(line))


def _unquote(f: Column) -> Column:
    return (
        F.when(f.startswith('"'), F.replace(F.substring(f, 2, F.length(f) - 2), F.lit('""'), F.lit('"')))
        .when(f == "", F.lit(None).cast("string"))
        .otherwise(f)
    )


def leading_field(line: Column, position: int) -> Column:
    """Value of one early field of a well-formed line, read without splitting the rest.

    The pattern is anchored at the line start and stops after the wanted field, so
    filters on a leading field (record type, owner) stay cheap on long lines.
    NULL when the line has fewer fields.
    """
    pattern = r"\A(?:" + FIELD + r",){" + str(position) + r"}(" + FIELD + r")(?:,|\z)"
    return _unquote(F.regexp_extract(line, pattern, 1))


def field(fields: Column, position: int) -> Column:
    """Field at a zero-based position; NULL when the line is shorter."""
    return F.get(fields, position)


def fixed_width(fields: Column, width: int) -> Column:
    """Exactly `width` fields: missing ones are NULL, extra ones are dropped."""
    return F.array(*[F.get(fields, i) for i in range(width)])
