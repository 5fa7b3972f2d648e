"""Jobs that run callers' own Python functions over the raw tables: a per-row function
and predicate, a one-to-many row function, a custom reduction and a per-partition
side effect.  The functions below are examples of such caller logic."""

from __future__ import annotations

import json
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quern.functions.records import class_score_records, valid_numbers
from quern.operators.extensions import filter_rows, flat_map_rows, for_each_partition, map_rows, reduce_values
from quern.plans.class_scores import VALID_CLASS_SCORES_SQL
from quern.plans.corpus import TOKENS_SQL
from quern.plans.numbers import VALID_NUMBERS_SQL
from quern.session import run_dir
from quern.sources.tables import read_table

DIGIT_SUMS_SQL = f"""
SELECT line_no, value, CAST(list_sum(list_transform(string_split(replace(CAST(value AS VARCHAR), '-', ''), ''), lambda x: CAST(x AS INTEGER))) AS INTEGER) AS digit_sum
FROM ({VALID_NUMBERS_SQL})
WHERE list_sum(list_transform(string_split(replace(CAST(value AS VARCHAR), '-', ''), ''), lambda x: CAST(x AS INTEGER))) % 2 = 0
"""
GCD_PER_CLASS_SQL = f"""
SELECT class_name, CAST(list_reduce(list(score), lambda a, b: gcd(a, b)) AS INTEGER) AS result
FROM ({VALID_CLASS_SCORES_SQL}) GROUP BY class_name
"""
BIGRAMS_SQL = f"""
SELECT path, line_no, CAST(i - 1 AS INTEGER) AS pos, toks[i] AS first, toks[i + 1] AS second
FROM (SELECT path, line_no, {TOKENS_SQL} AS toks FROM corpus_lines) t, range(1, len(toks)) r(i)
"""


def digit_sum(v: int) -> int:
    """Sum of the decimal digits of ``|v|``."""
    return sum(int(c) for c in str(abs(v)))


def is_even(v: int) -> bool:
    return v % 2 == 0


def udf_scalar_apply(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digit sums of the valid integers (a per-row function), kept where even (a predicate)."""
    v = valid_numbers(read_table(spark, base_dir, "number_lines"))
    mapped = map_rows(v, digit_sum, T.IntegerType(), ["value"], "digit_sum")
    return filter_rows(mapped, is_even, ["digit_sum"])


def space_split(s: str) -> list[str]:
    """Tokens of a line split at single spaces, trailing empty tokens dropped."""
    if s == "":
        return [""]
    return s.rstrip(" ").split(" ") if s.rstrip(" ") else []


BIGRAM_SCHEMA = "path string, line_no int, pos int, first string, second string"


def bigrams(row: dict):
    """Every pair of adjacent tokens of a line, with the position of the first."""
    toks = space_split(row["line"])
    for i in range(len(toks) - 1):
        yield (row["path"], int(row["line_no"]), i, toks[i], toks[i + 1])


def udtf_flat_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Adjacent word pairs of every corpus line: one input row gives zero or more rows."""
    lines = read_table(spark, base_dir, "corpus_lines").select("path", "line_no", "line")
    return flat_map_rows(lines, bigrams, BIGRAM_SCHEMA)


def udaf_reduce(spark: SparkSession, base_dir: str) -> DataFrame:
    """Greatest common divisor of each class's scores, reduced with ``math.gcd``."""
    scores = class_score_records(read_table(spark, base_dir, "class_score_lines"))
    return reduce_values(scores, "score", math.gcd, "int", key="class_name", out="result")


def _local_path(uri: str) -> str:
    return "file://" + uri[len("file:"):] if uri.startswith("file:") and not uri.startswith("file://") else uri


def partition_summary_writer(folder: str):
    """A side effect for each partition: write its row count and exact total to
    ``folder/part-<partition>.json``.  A retried task rewrites the same file."""
    target = _local_path(folder)

    def write(rows) -> None:
        import pyarrow.fs as pafs
        from pyspark import TaskContext

        n, total = 0, 0
        for r in rows:
            n += 1
            total += r["value"]
        part = TaskContext.get().partitionId()
        fs, root = pafs.FileSystem.from_uri(target)
        fs.create_dir(root, recursive=True)
        with fs.open_output_stream(f"{root}/part-{part:05d}.json") as f:
            f.write(json.dumps({"partition": part, "rows": n, "total": str(total)}).encode() + b"\n")

    return write


def foreach_side_effect(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run a per-partition side effect over the valid integers, then read its output:
    ``partition, rows, total``."""
    folder = run_dir(spark, "partition_summaries")
    for_each_partition(valid_numbers(read_table(spark, base_dir, "number_lines")), partition_summary_writer(folder))
    back = spark.read.schema("partition int, rows bigint, total string").json(folder)
    return back.select("partition", "rows", F.col("total").cast("decimal(38,0)").alias("total"))
