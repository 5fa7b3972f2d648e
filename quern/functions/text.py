"""Text column expressions: tokenising, field access, trimming and lengths.

Tokenising follows the classic ``String.split(" ")`` behaviour that line-oriented
word counts are written against: split at every single space, so leading and doubled
spaces give empty tokens, trailing empty tokens are dropped, an empty line yields one
empty token and a line of only spaces yields none.  Tabs, punctuation, case and
Unicode form are left alone.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000..U+0020, which a classic String.trim() strips from both ends.
CONTROL_OR_SPACE_EDGES = r"^[\x00-\x20]+|[\x00-\x20]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_keep_leading(c: Column | str, sep: str) -> Column:
    """Split at every ``sep`` (a regular expression), dropping trailing empty fields.

    An empty string gives one empty field; a string made only of separators gives none.
    """
    c = _col(c)
    trimmed = F.regexp_replace(c, f"(?:{sep})+\\z", "")
    return F.when((trimmed == "") & (c != ""), F.array().cast("array<string>")).otherwise(
        F.split(trimmed, sep)
    )


def space_tokens(c: Column | str, drop_empty: bool = False) -> Column:
    """Tokens of a line split at single spaces (see module docstring); NULL stays NULL.

    With ``drop_empty`` the empty tokens that leading or doubled spaces (or an empty
    line) produce are removed."""
    c = _col(c)
    # rtrim removes only U+0020, which is exactly the set of trailing separators.
    trimmed = F.rtrim(c)
    tokens = F.when((trimmed == "") & (c != ""), F.array().cast("array<string>")).otherwise(F.split(trimmed, " "))
    return F.filter(tokens, lambda t: t != "") if drop_empty else tokens


def field(fields: Column, i: int) -> Column:
    """Zero-based field ``i`` of an array, or NULL when the array is shorter."""
    return F.get(fields, i)


def nonempty(c: Column) -> Column:
    """True when ``c`` is present and not the empty string."""
    return c.isNotNull() & (c != "")


def strip_control(c: Column | str) -> Column:
    """Strip characters U+0000..U+0020 from both ends (Spark's trim removes only spaces)."""
    return F.regexp_replace(_col(c), CONTROL_OR_SPACE_EDGES, "")


def char_length(c: Column | str) -> Column:
    """Length in Unicode code points."""
    return F.char_length(_col(c))


def utf16_length(c: Column | str) -> Column:
    """Length in UTF-16 code units: characters outside the Basic Multilingual Plane count 2."""
    return (F.octet_length(F.encode(_col(c), "UTF-16BE")) / 2).cast("int")


def utf8_length(c: Column | str) -> Column:
    """Length in UTF-8 bytes."""
    return F.octet_length(_col(c))


def _fold(s: pd.Series) -> pd.Series:
    return s.str.normalize("NFC").str.lower()


_FOLD_UDF = []


def fold_text(c: Column | str) -> Column:
    """Unicode NFC normalisation followed by lower-casing.  Spark has no built-in
    normalisation, so this is an Arrow-batched pandas UDF: apply it to distinct values
    (after an aggregation), not to every row."""
    if not _FOLD_UDF:
        _FOLD_UDF.append(F.pandas_udf(_fold, "string"))
    return _FOLD_UDF[0](_col(c))
