"""Secondary sort of lines holding two integers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quern.functions.records import int_pair_records
from quern.operators.ranking import number_rows
from quern.sources.tables import read_table

SECONDARY_SORT_SQL = """
SELECT row_number() OVER (ORDER BY f, s, line_no) AS pos, line_no, line, f AS first, s AS second
FROM (SELECT line_no, line, TRY_CAST(split_part(line, ' ', 1) AS INTEGER) AS f,
             TRY_CAST(split_part(line, ' ', 2) AS INTEGER) AS s
      FROM pair_lines WHERE regexp_full_match(line, '-?[0-9]+ -?[0-9]+'))
WHERE f IS NOT NULL AND s IS NOT NULL
"""


def secondary_sort(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid pair lines with ``pos``: place by first, then second (numeric), then line number."""
    pairs = int_pair_records(read_table(spark, base_dir, "pair_lines"))
    numbered = number_rows(pairs, [F.col("first").asc(), F.col("second").asc(), F.col("line_no").asc()], name="pos")
    return numbered.select("pos", "line_no", "line", "first", "second")
