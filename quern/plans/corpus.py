"""Text statistics over the corpus: lines of text files, with their path and line number."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quern.functions.text import space_tokens
from quern.operators.ranking import number_rows, top_n_per_group
from quern.operators.text import line_frequency as _line_frequency
from quern.operators.text import line_lengths, tokenize, total_characters as _total_characters
from quern.operators.text import word_count as _word_count
from quern.sources.tables import read_table

# DuckDB expression for the tokens of `line`, split at single spaces like the Spark side.
TOKENS_SQL = (
    "CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] "
    "ELSE string_split(rtrim(line, ' '), ' ') END"
)

WORD_COUNTS_SQL = f"""
SELECT word, count(*) AS count
FROM (SELECT unnest({TOKENS_SQL}) AS word FROM corpus_lines)
GROUP BY word
"""

SORTED_WORD_COUNTS_SQL = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, word) AS pos, word, count(*) AS count
FROM (SELECT unnest({TOKENS_SQL}) AS word FROM corpus_lines)
GROUP BY word
ORDER BY pos
"""

LINE_FREQUENCY_SQL = "SELECT line, count(*) AS count FROM corpus_lines GROUP BY line"

TOTAL_CHARACTERS_SQL = """
SELECT CAST(coalesce(sum(length(line)), 0) AS BIGINT) AS total_chars,
       CAST(coalesce(sum(length(line) + length(regexp_replace(line, '[^\\x{10000}-\\x{10FFFF}]', '', 'g'))), 0) AS BIGINT) AS total_utf16,
       count(*) AS line_count
FROM corpus_lines
"""

LINE_LENGTHS_SQL = """
SELECT path, line_no,
       CAST(length(line) AS INTEGER) AS chars,
       CAST(length(line) + length(regexp_replace(line, '[^\\x{10000}-\\x{10FFFF}]', '', 'g')) AS INTEGER) AS utf16,
       CAST(octet_length(encode(line)) AS INTEGER) AS bytes
FROM corpus_lines
"""

TOKENS_WITH_SOURCE_SQL = f"""
SELECT path, line_no, CAST(i - 1 AS INTEGER) AS pos, toks[i] AS token
FROM (SELECT path, line_no, {TOKENS_SQL} AS toks FROM corpus_lines) t,
     range(1, len(toks) + 1) r(i)
"""

CACHED_LINE_COUNT_SQL = "SELECT count(*) AS first_count, count(*) AS second_count FROM corpus_lines"


def corpus_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "corpus_lines")


def sorted_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts, most frequent first: ``pos, word, count`` in ``pos`` order.

    Ties on count are broken by the word in code-point order.  Numbering uses the
    distributed :func:`number_rows`, so no single task sees the whole vocabulary.
    """
    counts = _word_count(corpus_lines(spark, base_dir).select("line"))
    numbered = number_rows(counts, [F.col("count").desc(), F.col("word").asc()], name="pos")
    return numbered.select("pos", "word", "count").orderBy("pos")


def word_count_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """``word, count`` over every corpus line, read from the table."""
    return _word_count(corpus_lines(spark, base_dir).select("line"))


def word_count_files(spark: SparkSession, text_dir: str) -> DataFrame:
    """``word, count`` over text files read line by line from ``text_dir``."""
    return _word_count(spark.read.text(text_dir, lineSep="\n"), line_col="value")


def line_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """``line, count`` for each distinct line value across all files."""
    return _line_frequency(corpus_lines(spark, base_dir).select("line"))


def total_characters(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row with total code points, total UTF-16 units and the number of lines."""
    return _total_characters(corpus_lines(spark, base_dir).select("line"))


def line_char_lengths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per line: ``path, line_no, chars, utf16, bytes``."""
    return line_lengths(corpus_lines(spark, base_dir), keep=("path", "line_no"))


def tokenize_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per token occurrence: ``path, line_no, pos, token``."""
    toks = tokenize(corpus_lines(spark, base_dir), keep=("path", "line_no"))
    return toks.select("path", "line_no", F.col("pos").cast("int").alias("pos"), "token")


def cached_line_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count the lines twice: once while reading them into the cache, once from the cache.

    The cached copy is released before returning; the result is a one-row DataFrame
    built from the two counts.
    """
    lines = corpus_lines(spark, base_dir).select("line").cache()
    try:
        first = lines.count()
        second = lines.count()
    finally:
        lines.unpersist()
    return spark.createDataFrame([(first, second)], "first_count bigint, second_count bigint")


KEYWORDS_SQL = """
WITH w AS (SELECT path, unnest(string_split(line, ' ')) AS word FROM corpus_lines),
c AS (SELECT path, word, count(*) AS n FROM w WHERE word <> '' GROUP BY ALL),
f AS (SELECT word, count(*) AS files FROM c GROUP BY word),
s AS (SELECT path, word, n, files, round(n * ln((SELECT count(*) FROM (SELECT DISTINCT path FROM corpus_lines)) / files), 6) AS score
      FROM c JOIN f USING (word))
SELECT path, rank, word, n, files, score FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY path ORDER BY score DESC, word) AS INTEGER) AS rank FROM s) WHERE rank <= 5
"""


def file_keywords(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """Per file, the ``n`` words that set it apart: frequent there and found in few other files
    (occurrences times the logarithm of all files over files with the word)."""
    lines = read_table(spark, base_dir, "corpus_lines")
    total = lines.select("path").distinct().count()
    words = lines.select("path", F.explode(space_tokens("line", drop_empty=True)).alias("word"))
    counts = words.groupBy("path", "word").agg(F.count("*").alias("n"))
    spread = counts.groupBy("word").agg(F.count("*").alias("files"))
    score = F.round(F.col("n") * F.ln(F.lit(total) / F.col("files")), 6)
    scored = counts.join(spread, "word").withColumn("score", score)
    top = top_n_per_group(scored, ["path"], [F.col("score").desc(), F.col("word").asc()], n)
    return top.select("path", "rank", "word", "n", "files", "score")
