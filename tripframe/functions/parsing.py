"""Strict text-to-value parsing for raw trip fields.

Spark's casts are lenient (they trim blanks and accept forms such as
``'1.5d'``), so each parser first checks the text against the exact form the
feed uses and only then casts.  Anything else is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted text forms of field values.
INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int(text) -> Column:
    """32-bit integer, or NULL if the text is not one (out of range included)."""
    t = _col(text)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("int"))


def parse_long(text) -> Column:
    t = _col(text)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("bigint"))


def parse_double(text) -> Column:
    t = _col(text)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def parse_timestamp(text) -> Column:
    """Zone-less ``yyyy-MM-dd HH:mm:ss``; impossible dates give NULL."""
    t = _col(text)
    return F.when(t.rlike(TIMESTAMP_TEXT), t.try_cast("timestamp_ntz"))


PARSERS = {
    "int": parse_int,
    "bigint": parse_long,
    "double": parse_double,
    "timestamp_ntz": parse_timestamp,
    "string": lambda t: _col(t),
}


def parse_as(text, type_name: str) -> Column:
    return PARSERS[type_name](text)


def lookup_id(text="LocationID") -> Column:
    """A zone id stored as text: the integer it reads as once blanks are trimmed."""
    return parse_int(F.trim(_col(text)))
