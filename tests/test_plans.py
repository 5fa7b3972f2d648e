"""Physical-plan checks: the jobs should plan the way their docstrings promise."""

import contextlib
import io

import pytest

from quern.plans import class_scores, corpus, logs, profiles

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_word_count_combines_before_the_shuffle(spark, odd_dir):
    plan = plan_of(corpus.word_count_table(spark, odd_dir))
    assert "partial_count" in plan and "Exchange" in plan


@pytest.mark.parametrize(
    "job",
    [class_scores.class_top3_scores, logs.daily_top3_products],
)
def test_per_group_top_n_limits_before_the_shuffle(spark, odd_dir, job):
    plan = plan_of(job(spark, odd_dir))
    assert plan.count("WindowGroupLimit") >= 2


def test_scan_prunes_columns(spark, odd_dir):
    plan = plan_of(profiles.user_name_labels(spark, odd_dir))
    assert "ReadSchema: struct<user_id:bigint,name:string>" in plan


@pytest.mark.parametrize(
    "job",
    [
        corpus.sorted_word_count, corpus.line_frequency, corpus.tokenize_lines,
        class_scores.class_score_lists, logs.billable_ad_clicks_per_user,
        logs.approx_distinct_searchers_per_day, logs.late_arrivals_per_day, logs.ad_clicks_by_reported_day,
        class_scores.class_top3_scores, logs.daily_top3_products,
    ],
)
def test_builtin_jobs_run_no_python(spark, odd_dir, job):
    plan = plan_of(job(spark, odd_dir))
    assert not any(node in plan for node in PYTHON_NODES)


def test_row_numbering_runs_no_window_over_the_rows(spark, odd_dir):
    """Positions come from partition offsets joined to the sorted rows; the only window
    runs earlier, over the small per-partition size table."""
    from quern.plans import revenue

    tree = plan_of(revenue.revenue_rank_in_category(spark, odd_dir)).split("\n\n")[0]
    assert "Window" not in tree and "BroadcastHashJoin" in tree


def test_term_folding_runs_after_counting(spark, odd_dir):
    """The Python folding sees one row per (day, raw term), not one per message."""
    tree = plan_of(logs.search_terms_per_day(spark, odd_dir)).split("\n\n")[0]
    python_at = tree.index("ArrowEvalPython")
    below = tree[python_at:]
    assert "HashAggregate" in below and "Scan parquet" in below
    assert below.index("HashAggregate") < below.index("Scan parquet")


def test_replays_are_removed_on_the_message_key_first(spark, odd_dir):
    """The first shuffle of the click log is keyed by msg_id, so a user holding a large
    share of the clicks is spread evenly until its clicks are counted per task."""
    plan = plan_of(logs.billable_ad_clicks_per_user(spark, odd_dir))
    details = plan.split("\n\n", 1)[1]
    exchanges = [line for line in details.splitlines() if "hashpartitioning(" in line]
    by_msg = [i for i, line in enumerate(exchanges) if "hashpartitioning(msg_id" in line]
    by_day_user = [i for i, line in enumerate(exchanges) if "hashpartitioning(day" in line]
    assert by_msg and by_day_user and by_msg[0] < by_day_user[0]
    assert any("partial_count" in line for line in details.splitlines())
