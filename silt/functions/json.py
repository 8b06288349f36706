"""Resolving fields whose JSON type varies from record to record.

Values that may be a number, a number in text, or an object with a typed member are
read as text and resolved per row.  Type checks go through Spark's VARIANT parser,
which keeps the JSON type of each member (a quoted "40" stays a string).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Whole-text decimal numbers: optional sign, digits with an optional fraction, optional
#: exponent.  Words such as NaN or Infinity are not numbers here.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

_NUMERIC_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")
_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def variant_type(v: Column, path: str) -> Column:
    """The JSON type name of a member of a parsed variant (STRING, BIGINT, DECIMAL(p,s), ...)."""
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def is_numeric_type(t: Column) -> Column:
    return t.isin(*_NUMERIC_TYPES) | t.startswith("DECIMAL")


def is_integer_type(t: Column) -> Column:
    return t.isin(*_INTEGER_TYPES)


def numeric_text(c) -> Column:
    """The whole text as a double when it is a decimal number, else null."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast("double"))


def json_member_number(c, member: str) -> Column:
    """The named member of JSON object text when that member is a JSON number, else null."""
    v = F.try_parse_json(_col(c))
    path = f"$.{member}"
    return F.when(is_numeric_type(variant_type(v, path)), F.try_variant_get(v, path, "double"))


def resolve_choice(c, member: str = "double") -> Column:
    """A number given as text, or as the named member of JSON object text; else null."""
    return F.coalesce(numeric_text(c), json_member_number(c, member))


def member_or_text(c, member: str) -> Column:
    """The named member of JSON object text (as text), else the text itself."""
    c = _col(c)
    return F.coalesce(F.get_json_object(c, f"$.{member}"), c)
