"""Jobs over time-ordered activity, against SQL and against plain Python.  All messages are made up."""

import bisect
import datetime as dt
import random

import pytest
from quern.operators.scans import last_seen, running_total
from quern.plans import activity, profiles
from tests.conftest import assert_same_rows

REPORTS = [
    (profiles.profile_at_click, profiles.PROFILE_AT_CLICK_SQL),
    (activity.peak_concurrent_sessions, activity.PEAK_SESSIONS_SQL),
    (activity.search_click_paths, activity.PATHS_SQL),
]


@pytest.mark.parametrize("job,sql", REPORTS)
def test_reports_match_sql(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), sql, odd_dir)


def test_last_seen_crosses_ranges(spark):
    """One key holds most rows, and its few values are far apart."""
    rng = random.Random(1)
    rows = [(rng.choice(["hot"] * 8 + ["a", None]), i, rng.choice([None] * 60 + [i])) for i in range(4000)]
    table = spark.createDataFrame(rows, "k string, at int, v int")
    for itself in (True, False):
        held, want = {}, {}
        for k, at, v in rows:
            if not itself:
                want[at] = held.get(k)
            held[k] = v if v is not None else held.get(k)
            want[at] = held[k] if itself else want[at]
        got = last_seen(table, ["k"], ["at"], "v", "seen", itself)
        assert {r["at"]: r["seen"] for r in got.collect()} == want


def test_running_total_crosses_ranges(spark):
    values = random.Random(2).choices(range(-9, 10), k=3000)
    got = running_total(spark.createDataFrame(list(enumerate(values)), "at int, v int"), "at", "v", "total").collect()
    assert {r["at"]: r["total"] for r in got} == {i: sum(values[: i + 1]) for i in range(3000)}


def test_sessions_that_touch_are_not_open_together(spark, tmp_path):
    at = lambda h, m: dt.datetime(2026, 3, 4, h, m)
    rows = [(1, at(10, 0), "ann tea"), (2, at(10, 30), "bob tea"), (3, at(10, 30), "ann pen"), (4, at(23, 50), "eve cup"), (5, at(10, 59), "bob ink")]
    spark.createDataFrame(rows, "msg_id long, event_ts timestamp, line string").write.parquet(f"{tmp_path}/search_log.parquet")
    got = sorted(tuple(r) for r in activity.peak_concurrent_sessions(spark, str(tmp_path)).collect())
    assert got == [(dt.date(2026, 3, 4), 2, at(10, 30)), (dt.date(2026, 3, 5), 1, dt.datetime(2026, 3, 5))]


def test_no_searches_give_no_days(spark, tmp_path):
    spark.createDataFrame([], "msg_id long, event_ts timestamp, line string").write.parquet(f"{tmp_path}/search_log.parquet")
    assert activity.peak_concurrent_sessions(spark, str(tmp_path)).collect() == []


def test_paths_need_their_order_and_hour(spark, tmp_path):
    at = lambda h, m: dt.datetime(2026, 3, 4, h, m)
    rows = {
        "search_log": [(1, at(9, 0), "ann tea"), (2, at(9, 0), "bob tea"), (3, at(9, 30), "eve tea"), (4, at(9, 59), "kim tea"), (5, at(12, 0), "ann pen")],
        "product_click_log": [(1, at(9, 20), "ann a x"), (2, at(10, 0), "bob a x"), (3, at(10, 31), "eve a x"), (4, at(9, 59), "kim a x")],
        "ad_click_log": [(1, at(9, 10), "d ann"), (2, at(10, 1), "d ann"), (3, at(10, 0), "d bob"), (4, at(10, 59), "d kim"), (5, at(11, 0), "d kim")],
    }
    for name, log in rows.items():
        spark.createDataFrame(log, "msg_id long, event_ts timestamp, line string").write.parquet(f"{tmp_path}/{name}.parquet")
    got = [tuple(r) for r in activity.search_click_paths(spark, str(tmp_path)).collect()]
    assert got == [(dt.date(2026, 3, 4), 1, 1, 2)]  # eve's click came too late, ann's second ad click as well
