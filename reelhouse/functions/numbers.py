"""Column functions that read numbers out of the dumps' text columns.

Casting alone is not enough: Spark's ANSI cast raises on junk, ``try_cast`` to
double accepts ``NaN``, ``Infinity`` and a ``d`` suffix, and integer casts differ
between engines. So each parse first matches a strict pattern and only then casts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole number: optional white space, an optional sign, decimal digits.
INTEGER_PATTERN = r"^\s*([+-]?\d+)\s*$"

# A decimal number: optional white space, an optional sign, digits with an
# optional point and digits (or a point and digits), an optional exponent.
NUMBER_PATTERN = r"^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int(c: str | Column, kind: str = "int") -> Column:
    """The value as an integer (32-bit unless ``kind`` says otherwise), or NULL when it is not one (or overflows)."""
    col = _col(c)
    digits = F.regexp_extract(col, INTEGER_PATTERN, 1)
    return F.when(col.rlike(INTEGER_PATTERN), digits.try_cast(kind))


def parse_number(c: str | Column) -> Column:
    """The value as a double, or NULL for anything that is not a plain decimal number."""
    col = _col(c)
    text = F.regexp_extract(col, NUMBER_PATTERN, 1)
    return F.when(col.rlike(NUMBER_PATTERN), text.try_cast("double"))


def is_integer_text(c: str | Column) -> Column:
    """True when the text parses with ``parse_int``."""
    return parse_int(c).isNotNull()
