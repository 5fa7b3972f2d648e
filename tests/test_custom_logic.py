import math
from functools import reduce

import pytest

from quern.operators.extensions import flat_map_rows, reduce_values
from quern.plans import custom_logic
from tests.conftest import assert_same_rows, duck


@pytest.mark.parametrize(
    "job,sql",
    [
        (custom_logic.udf_scalar_apply, custom_logic.DIGIT_SUMS_SQL),
        (custom_logic.udtf_flat_map, custom_logic.BIGRAMS_SQL),
    ],
)
def test_custom_jobs_match_sql(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), sql, odd_dir)


def test_gcd_per_class_matches_brute_force(spark, odd_dir):
    from quern.plans.class_scores import VALID_CLASS_SCORES_SQL

    got = {r["class_name"]: r["result"] for r in custom_logic.udaf_reduce(spark, odd_dir).collect()}
    by_class = {}
    for _, c, s in duck(odd_dir).execute(VALID_CLASS_SCORES_SQL).fetchall():
        by_class.setdefault(c, []).append(s)
    assert got == {c: reduce(math.gcd, v) for c, v in by_class.items()}


def test_global_reduce_over_small_batches(spark):
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        df = spark.range(1, 101, numPartitions=5).selectExpr("id AS v").union(spark.sql("SELECT CAST(NULL AS BIGINT)"))
        assert [r[0] for r in reduce_values(df, "v", lambda a, b: a + b, "bigint").collect()] == [5050]
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)


def test_large_integers_beside_nulls_stay_exact(spark):
    big = 9007199254740993  # not a double
    df = spark.createDataFrame([(1, big), (1, None), (None, big), (None, big), (2, None)], "k bigint, v bigint").coalesce(1)
    assert {tuple(r) for r in reduce_values(df, "v", math.gcd, "bigint", key="k").collect()} == {(1, big), (None, big)}
    rows = flat_map_rows(df, lambda r: [(r["v"],)], "v bigint").collect()
    assert sorted(r["v"] or 0 for r in rows) == [0, 0, big, big, big]


def test_space_split_matches_column_tokens():
    assert custom_logic.space_split("a  b ") == ["a", "", "b"]
    assert custom_logic.space_split(" a") == ["", "a"]
    assert custom_logic.space_split("") == [""]
    assert custom_logic.space_split("  ") == []
