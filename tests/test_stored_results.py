"""Results that are kept in folders and brought up to date by deliveries.  All rows are made up."""

import datetime as dt
import random
from collections import defaultdict
from pathlib import Path

from quern.plans import profiles, revenue
from quern.sources.tables import read_table
from tests.conftest import assert_same_rows


def test_quantiles_of_merged_summaries_keep_their_error(spark, tmp_path):
    rng = random.Random(7)
    groups = {"phone": lambda: int(rng.paretovariate(1) * 100), "pen": lambda: rng.choice([5, 5, 5, 9]), None: lambda: -rng.randrange(10**9)}
    values = defaultdict(list)
    for part in range(4):
        lines = []
        for _ in range(15_000):
            category = rng.choice(["phone"] * 8 + ["pen", None])
            values[category].append(groups[category]())
            lines.append((f"p\x01{category or chr(92) + 'N'}\x01{values[category][-1]}",))
        lines += [("p\x01pen\x01\\N",), ("p\x01pen",), ("p\x01pen\x011.5",), ("",)]
        revenue.add_revenue_summaries(spark.createDataFrame(lines, "line string").selectExpr("0L AS line_no", "line"), str(tmp_path / "s"))
    got = revenue.read_revenue_quantiles(spark, str(tmp_path / "s")).collect()
    everything = [v for group in values.values() for v in group]
    assert len(got) == 20
    for r in got:
        known = everything if r["level"] == "total" else values[r["category"]]
        assert r["n"] == len(known)
        assert sum(v < r["revenue"] for v in known) / len(known) <= r["q"] + 0.01
        assert sum(v <= r["revenue"] for v in known) / len(known) >= r["q"] - 0.01


def test_quantiles_of_no_lines(spark, tmp_path):
    spark.createDataFrame([], "line_no long, line string").write.parquet(f"{tmp_path}/revenue_file.parquet")
    assert revenue.revenue_quantiles(spark, str(tmp_path)).collect() == []


def test_history_from_deliveries_in_any_order(spark, odd_dir, tmp_path):
    rows = read_table(spark, odd_dir, "user_profiles")
    folder = str(tmp_path / "history")
    for part in ("hash(updated_at) % 3 = 0", "false", "hash(updated_at) % 3 > 0", "hash(updated_at) % 3 < 0", "hash(updated_at) % 3 = 0"):
        profiles.update_profile_history(rows.filter(part), folder, buckets=4)
    assert_same_rows(profiles.read_profile_history(spark, folder), profiles.PROFILE_HISTORY_SQL, odd_dir)


def test_history_rewrites_touched_buckets_only(spark, tmp_path):
    day = lambda d: dt.datetime(2026, 3, d)
    profile = lambda user, d, color: (user, f"u{user}", color, [1], None, "Xonia ", day(d))
    frame = lambda *rows: spark.createDataFrame(rows, "user_id long, name string, favorite_color string, favorite_numbers array<int>, gender string, country string, updated_at timestamp")
    files = lambda: {b.name: {p.name for p in b.glob("part-*")} for b in Path(tmp_path / "h" / "history").glob("bucket=*")}
    profiles.update_profile_history(frame(*[profile(u, 5, "red") for u in range(20)]), str(tmp_path / "h"), buckets=8)
    before = files()
    profiles.update_profile_history(frame(profile(3, 2, "blue"), profile(3, 9, None)), str(tmp_path / "h"), buckets=8)
    after = files()
    assert len(before) > 3 and sum(before[b] != after[b] for b in before) == 1
    got = profiles.read_profile_history(spark, str(tmp_path / "h")).filter("user_id = 3").orderBy("valid_from").collect()
    assert [(r["valid_from"], r["valid_to"], r["favorite_color"]) for r in got] == [(day(2), day(5), "blue"), (day(5), day(9), "red"), (day(9), None, None)]


def test_empty_and_missing_folder_values_stay_apart(spark, tmp_path):
    values = ["", None, "F", "\x01", "a/b=c", " "]
    rows = [(i, g, c) for i, (g, c) in enumerate((g, c) for g in values for c in values)]
    made = spark.createDataFrame(rows, "user_id long, gender string, country string").selectExpr("*", "'u' AS name", "'red' AS favorite_color", "array(1) AS favorite_numbers", "timestamp'2026-03-04' AS updated_at")
    made.write.parquet(f"{tmp_path}/user_profiles.parquet")
    got = profiles.partitioned_profiles_discovery(spark, str(tmp_path)).select("user_id", "gender", "country").collect()
    assert sorted(map(tuple, got)) == rows
