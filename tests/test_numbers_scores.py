import pytest
from pyspark.sql import functions as F

from quern.functions.numbers import parse_integer
from quern.plans import class_scores, pairs, revenue
from tests.conftest import assert_same_rows


def test_parse_integer_is_exact(spark):
    vals = ["17", " 17", "+8", "-0", "1.5", "9,000", "abc", "", "9223372036854775807", "9223372036854775808", "17\n"]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    got = [r[0] for r in df.select(parse_integer("s")).collect()]
    assert got == [17, None, 8, 0, None, None, None, None, 9223372036854775807, None, None]


@pytest.mark.parametrize(
    "job,sql",
    [
        (class_scores.class_score_totals, class_scores.CLASS_TOTALS_SQL),
        (class_scores.class_score_lists, class_scores.CLASS_LISTS_SQL),
        (class_scores.scores_sorted_desc, class_scores.SCORES_BY_POSITION_SQL),
        (class_scores.class_top3_scores, class_scores.CLASS_TOP3_SQL),
        (pairs.secondary_sort, pairs.SECONDARY_SORT_SQL),
        (revenue.revenue_rank_in_category, revenue.REVENUE_RANK_SQL),
    ],
)
def test_keyed_jobs_match_sql(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), sql, odd_dir)


def test_top3_list_pads_and_keeps_ties(spark):
    from quern.operators.ranking import top_n_list

    df = spark.createDataFrame([("a", 9), ("a", 8), ("b", 5), ("b", 5), ("b", 5), ("b", 5), ("b", 1)], "k string, v int")
    got = {r["k"]: r["top"] for r in top_n_list(df, "k", "v", 3, "top").collect()}
    assert got == {"a": [9, 8, None], "b": [5, 5, 5]}


def test_secondary_sort_is_numeric(spark):
    from quern.functions.records import int_pair_records
    from quern.operators.ranking import number_rows

    lines = ["10 1", "2 10", "2 9", "-2147483648 0"]
    df = spark.createDataFrame([(i + 1, s) for i, s in enumerate(lines)], "line_no long, line string")
    out = number_rows(int_pair_records(df), [F.col("first"), F.col("second"), F.col("line_no")])
    assert [r["line"] for r in out.orderBy("pos").collect()] == ["-2147483648 0", "2 9", "2 10", "10 1"]


def test_number_rows_spreads_a_hot_group(spark):
    """One group holding most rows is numbered 1..n without gaps, across many partitions."""
    from quern.operators.ranking import number_rows

    df = spark.range(0, 5000).select(
        F.when(F.col("id") % 10 == 0, F.lit("cold")).otherwise(F.lit("hot")).alias("g"), F.col("id")
    ).repartition(16)
    out = number_rows(df, [F.col("id").desc()], by=["g"], name="rn")
    rows = out.collect()
    for g in ("hot", "cold"):
        got = sorted((r["rn"], r["id"]) for r in rows if r["g"] == g)
        ids = sorted((r["id"] for r in rows if r["g"] == g), reverse=True)
        assert [rn for rn, _ in got] == list(range(1, len(ids) + 1))
        assert [i for _, i in sorted(got)] == ids


def test_text_after_a_json_object_makes_the_line_invalid(spark, tmp_path):
    from quern.functions.records import score_records
    from quern.plans.scores import convert_json_to_parquet

    good = '{"name":"a","score":90}'
    lines = [good, good + " junk", good + "}", good + ",0", good + "," + good, "[1]", "", good + "  ", good + "]"]
    df = spark.createDataFrame(list(enumerate(lines)), "line_no bigint, json string")
    assert sorted(r["line_no"] for r in score_records(df).filter("is_object").collect()) == [0, 7]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "scores.json").write_text("\n".join(lines))
    assert convert_json_to_parquet(spark, str(tmp_path / "in"), str(tmp_path / "out")).count() == 2
