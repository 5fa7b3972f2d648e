"""Keyed aggregation and ranking over ``class score`` lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quern.functions.records import class_score_records
from quern.operators.ranking import number_rows, top_n_list
from quern.sources.tables import read_table

# DuckDB: valid (class_name, score) pairs.
VALID_CLASS_SCORES_SQL = """
SELECT line_no, toks[1] AS class_name, TRY_CAST(toks[2] AS INTEGER) AS score
FROM (SELECT line_no, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                      ELSE string_split(rtrim(line, ' '), ' ') END AS toks FROM class_score_lines)
WHERE len(toks) = 2 AND regexp_full_match(toks[2], '-?[0-9]+') AND TRY_CAST(toks[2] AS INTEGER) IS NOT NULL
"""
CLASS_TOTALS_SQL = f"SELECT class_name, CAST(sum(score) AS BIGINT) AS total, count(*) AS n FROM ({VALID_CLASS_SCORES_SQL}) GROUP BY class_name"
CLASS_LISTS_SQL = f"SELECT class_name, list(score ORDER BY score) AS scores FROM ({VALID_CLASS_SCORES_SQL}) GROUP BY class_name"
SCORES_BY_POSITION_SQL = f"""
SELECT row_number() OVER (ORDER BY score DESC, class_name, line_no) AS pos, line_no, class_name, score
FROM ({VALID_CLASS_SCORES_SQL})
"""
CLASS_TOP3_SQL = f"""
SELECT class_name, [l[1], l[2], l[3]] AS top_scores
FROM (SELECT class_name, list(score ORDER BY score DESC) AS l FROM ({VALID_CLASS_SCORES_SQL}) GROUP BY class_name)
"""
CLASS_MAX_SQL = f"SELECT class_name, max(score) AS result FROM ({VALID_CLASS_SCORES_SQL}) GROUP BY class_name"


def class_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return class_score_records(read_table(spark, base_dir, "class_score_lines"))


def class_score_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per class: exact total and number of valid scores (partial aggregation before the shuffle)."""
    return class_scores(spark, base_dir).groupBy("class_name").agg(
        F.sum("score").cast("bigint").alias("total"), F.count(F.lit(1)).alias("n")
    )


def gather_sorted(df: DataFrame, key: str, value: str, out: str) -> DataFrame:
    """Per ``key``: every ``value`` (repeats included) as an ascending list.

    Values are first counted per (key, value), so the shuffle carries one row per
    distinct pair instead of one per occurrence; the list is expanded only at the end.
    """
    counted = df.groupBy(key, value).agg(F.count(F.lit(1)).cast("int").alias("_n"))
    runs = counted.groupBy(key).agg(F.sort_array(F.collect_list(F.struct(value, "_n"))).alias("_runs"))
    expanded = F.flatten(F.transform("_runs", lambda r: F.array_repeat(r[value], r["_n"])))
    return runs.select(key, expanded.alias(out))


def class_score_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per class: all its scores, repeats included, sorted ascending."""
    return gather_sorted(class_scores(spark, base_dir), "class_name", "score", "scores")


def scores_sorted_desc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every valid pair with ``pos``: its place by score descending, class name, line number."""
    numbered = number_rows(
        class_scores(spark, base_dir),
        [F.col("score").desc(), F.col("class_name").asc(), F.col("line_no").asc()],
        name="pos",
    )
    return numbered.select("pos", "line_no", "class_name", "score")


def class_top3_scores(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """Per class: its ``n`` highest scores, descending, padded with NULL to ``n`` slots."""
    return top_n_list(class_scores(spark, base_dir), "class_name", "score", n, "top_scores")
