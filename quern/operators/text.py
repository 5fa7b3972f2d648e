"""Text statistics over a DataFrame of lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quern.functions.text import char_length, space_tokens, utf8_length, utf16_length


def tokenize(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = (), drop_empty: bool = False) -> DataFrame:
    """One row per token occurrence: ``keep`` columns, ``pos`` (0-based) and ``token``."""
    return lines.select(*keep, F.posexplode(space_tokens(F.col(line_col), drop_empty)).alias("pos", "token"))


def word_count(lines: DataFrame, line_col: str = "line", drop_empty: bool = False) -> DataFrame:
    """``word, count`` for every distinct token.

    Planned as a partial hash aggregate before the shuffle, so a very frequent word
    costs one row per map task, not one row per occurrence.
    """
    words = lines.select(F.explode(space_tokens(F.col(line_col), drop_empty)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def line_frequency(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``line, count``: how often each distinct line value occurs (compared exactly)."""
    return lines.groupBy(F.col(line_col).alias("line")).agg(F.count(F.lit(1)).alias("count"))


def line_lengths(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Per line: ``chars`` (code points), ``utf16`` (UTF-16 units) and ``bytes`` (UTF-8)."""
    c = F.col(line_col)
    return lines.select(
        *keep,
        char_length(c).alias("chars"),
        utf16_length(c).alias("utf16"),
        utf8_length(c).alias("bytes"),
    )


def total_characters(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One row: ``total_chars``, ``total_utf16`` and ``line_count`` over all lines."""
    c = F.col(line_col)
    return lines.agg(
        F.coalesce(F.sum(char_length(c).cast("bigint")), F.lit(0)).cast("bigint").alias("total_chars"),
        F.coalesce(F.sum(utf16_length(c).cast("bigint")), F.lit(0)).cast("bigint").alias("total_utf16"),
        F.count(F.lit(1)).alias("line_count"),
    )
