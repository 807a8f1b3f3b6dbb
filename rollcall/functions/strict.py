"""Strict JSON typing and strict integer parsing as column expressions.

The feed and the lookup service encode every id as a JSON string holding an
optional sign and ASCII digits. Plain ``cast``/``from_json`` are too lenient
(they trim blanks, accept bare numbers, accept a trailing newline), so these
helpers check the JSON kind of each member and the exact digit pattern before
casting. Everything stays in Catalyst expressions: no Python UDFs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign then ASCII digits, anchored at the very start and end
# (``\z`` so a trailing newline does not match).
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
# JSON insignificant whitespace before an object's opening brace.
OBJECT_START = r"\A[ \t\n\r]*\{"


def parse(text: Column) -> Column:
    """Parse JSON text to a variant; null when invalid or a key repeats."""
    return F.try_parse_json(text)


def member(v: Column, path: str) -> Column:
    """The variant at ``path`` (``$.a.b``); null when absent or ``v`` is not an object."""
    return F.try_variant_get(v, path, "variant")


def is_absent(m: Column) -> Column:
    """A missing member or an explicit JSON null."""
    return m.isNull() | F.is_variant_null(m)


def kind(m: Column) -> Column:
    """JSON kind of a variant: 'STRING', 'BIGINT', 'OBJECT<...>', 'ARRAY<...>', 'VOID'..."""
    return F.schema_of_variant(m)


def is_object(m: Column) -> Column:
    return kind(m).startswith("OBJECT")


def is_array(m: Column) -> Column:
    return kind(m).startswith("ARRAY")


def is_string(m: Column) -> Column:
    return kind(m) == F.lit("STRING")


def is_number(m: Column) -> Column:
    k = kind(m)
    return (k.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
            | k.startswith("DECIMAL"))


def text(m: Column) -> Column:
    """The string held by a JSON string member."""
    return F.try_variant_get(m, "$", "string")


def wrong_type(m: Column, check) -> Column:
    """Present, not null, and not of the expected kind."""
    return ~is_absent(m) & ~check(m)


def starts_object(raw: Column) -> Column:
    """Whether JSON text (already known to parse) is an object."""
    return raw.rlike(OBJECT_START)


def strict_long(s: Column) -> Column:
    """Signed 64-bit integer from an exact digit string, else null."""
    return F.when(s.rlike(INTEGER_PATTERN), s.try_cast("bigint"))


def strict_int(s: Column) -> Column:
    """Signed 32-bit integer from an exact digit string, else null."""
    return F.when(s.rlike(INTEGER_PATTERN), s.try_cast("int"))
