from pyspark.sql import functions as F

from quern.functions.text import space_tokens, utf16_length
from quern.plans import corpus
from tests.conftest import assert_same_rows


def test_space_tokens_edge_cases(spark):
    df = spark.createDataFrame([("a  b ",), (" a",), ("",), ("  ",), ("x\ty",), (None,)], "line string")
    got = [r[0] for r in df.select(space_tokens(F.col("line"))).collect()]
    assert got == [["a", "", "b"], ["", "a"], [""], [], ["x\ty"], None]


def test_utf16_length_counts_surrogate_pairs(spark):
    df = spark.createDataFrame([("a\U0001F600",), ("",), ("é",)], "s string")
    got = [tuple(r) for r in df.select(F.char_length("s"), utf16_length(F.col("s"))).collect()]
    assert got == [(2, 3), (0, 0), (2, 2)]


def test_sorted_word_count_matches_sql(spark, sf001):
    df = corpus.sorted_word_count(spark, sf001)
    assert_same_rows(df, corpus.SORTED_WORD_COUNTS_SQL, sf001, ordered=True)


def test_word_count_matches_sql(spark, sf001):
    assert_same_rows(corpus.word_count_table(spark, sf001), corpus.WORD_COUNTS_SQL, sf001)


def test_line_frequency_matches_sql(spark, odd_dir):
    assert_same_rows(corpus.line_frequency(spark, odd_dir), corpus.LINE_FREQUENCY_SQL, odd_dir)


def test_total_characters_matches_sql(spark, odd_dir):
    assert_same_rows(corpus.total_characters(spark, odd_dir), corpus.TOTAL_CHARACTERS_SQL, odd_dir)


def test_line_char_lengths_matches_sql(spark, odd_dir):
    assert_same_rows(corpus.line_char_lengths(spark, odd_dir), corpus.LINE_LENGTHS_SQL, odd_dir)


def test_tokenize_lines_matches_sql(spark, odd_dir):
    assert_same_rows(corpus.tokenize_lines(spark, odd_dir), corpus.TOKENS_WITH_SOURCE_SQL, odd_dir)


def test_cached_line_count(spark, odd_dir):
    row = corpus.cached_line_count(spark, odd_dir).collect()[0]
    n = spark.read.parquet(f"{odd_dir}/corpus_lines.parquet").count()
    assert tuple(row) == (n, n)
