"""Strict integer parsing.

Spark's casts trim whitespace and, outside ANSI mode, accept decimals, so a raw text
field is first checked against an exact pattern and only then converted with
``try_cast``, which yields NULL when the value is outside the target type's range.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign (+ or -) then ASCII digits, anchored at the very end of the text.
SIGNED_DIGITS = r"^[+-]?[0-9]+\z"
# Optional minus sign then ASCII digits.
MINUS_DIGITS = r"^-?[0-9]+\z"


def parse_integer(c: Column | str, dtype: str = "bigint", allow_plus: bool = True) -> Column:
    """``c`` as an integer of ``dtype`` when it is an exact integer literal in range, else NULL."""
    c = F.col(c) if isinstance(c, str) else c
    pattern = SIGNED_DIGITS if allow_plus else MINUS_DIGITS
    return F.when(c.rlike(pattern), c.try_cast(dtype))


def strict_integer(c: Column | str, dtype: str = "bigint", allow_plus: bool = True) -> Column:
    """Like :func:`parse_integer` but fails the query on the first value that does not convert."""
    c = F.col(c) if isinstance(c, str) else c
    parsed = parse_integer(c, dtype, allow_plus)
    return F.when(
        parsed.isNull(),
        F.raise_error(F.concat(F.lit("not an integer: "), F.coalesce(c, F.lit("NULL")))),
    ).otherwise(parsed)
