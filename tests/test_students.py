import pytest

from quern.functions.records import student_records
from quern.plans import profiles, scores
from tests.conftest import assert_same_rows


def test_student_parsing_edge_cases(spark):
    lines = ["id,name,age", "", "1,Ann,18", " 2 , Bob Ray ,\t17\t", "3,Cy,", "4,Di", '5,"Ed, Jr.",16',
             "6,Fe,x", "7,Gu,-1", "8,Hy,2147483648", "9,Iv,1e2", "10, O'Neil ,20", "  "]
    df = spark.createDataFrame([(i + 1, s) for i, s in enumerate(lines)], "line_no long, line string")
    got = {r["line_no"]: (r["id"], r["name"], r["age"], r["accepted"]) for r in student_records(df).collect()}
    assert 1 not in got and 2 not in got
    assert got[3] == (1, "Ann", 18, True)
    assert got[4] == (2, "Bob Ray", 17, True)
    assert not any(got[k][3] for k in (5, 6, 7, 8, 10, 11, 13))
    assert got[9] == (7, "Gu", -1, True)
    assert got[12] == (10, "O'Neil", 20, True)


@pytest.mark.parametrize(
    "job,sql",
    [
        (scores.parse_json_strings, scores.PARSED_SCORES_SQL),
        (scores.append_save_mode, scores.APPENDED_TWICE_SQL),
        (profiles.user_name_labels, profiles.USER_LABELS_SQL),
        (profiles.save_name_color_parquet, profiles.NAME_COLOR_SQL),
        (profiles.partitioned_profiles_discovery, profiles.PROFILES_SQL),
    ],
)
def test_student_jobs_match_sql(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), sql, odd_dir)


def test_leaf_read_keeps_partition_columns(spark, odd_dir, tmp_path):
    from quern.sources.files import read_partitioned

    root = str(tmp_path / "by_gender")
    src = profiles.profiles(spark, odd_dir)
    profiles.write_partitioned_profiles(src, root)
    leaf = next(p for p in (tmp_path / "by_gender").glob("gender=*/country=*"))
    df = read_partitioned(spark, root, schema=profiles.partitioned_schema(src), leaf=str(leaf))
    assert {"gender", "country"} <= set(df.columns) and df.count() > 0
    assert df.select("country").distinct().count() == 1


def test_score_schema_is_inferred(spark, odd_dir):
    row = scores.score_json_schema(spark, odd_dir).collect()[0]
    assert row["schema"].startswith("OBJECT<") and "name" in row["schema"] and row["lines"] >= row["objects"] > 0
