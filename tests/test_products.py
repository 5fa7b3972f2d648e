"""The product network against plain Python.  All clicks are made up."""

import random
from collections import Counter, defaultdict
from itertools import combinations

from quern.plans import products
from tests.conftest import assert_same_rows


def test_walk_settles_on_the_exact_shares(spark):
    """Two groups of users that hardly touch, so the walk mixes slowly."""
    rng = random.Random(1)
    clicks = [(f"u{i}", rng.choice("abcde" if i % 2 else "vwxyz")) for i in [rng.randrange(30) for _ in range(300)]]
    clicks += [("u1", "v"), ("one", "a"), ("one", "rare")] + [("u2", "z")] * 40
    fans, n = defaultdict(set), defaultdict(Counter)
    for user, item in clicks:
        fans[item].add(user)
        n[user][item] += 1
    share = dict.fromkeys(fans, 1 / len(fans))
    for _ in range(500):
        new = dict.fromkeys(fans, 0.15 / len(fans))
        for item, users in fans.items():
            for user in users:
                for other, k in n[user].items():
                    new[other] += 0.85 * share[item] / len(users) * k / sum(n[user].values())
        share = new
    got = {r["item"]: r["share"] for r in products.walk_shares(spark.createDataFrame(clicks, "user string, item string")).collect()}
    assert set(got) == set(share) and abs(sum(got.values()) - 1) < 1e-9
    assert all(abs(got[i] - s) <= 1e-3 * s for i, s in share.items())


def test_importance_of_the_click_log(spark, odd_dir):
    got = products.product_importance(spark, odd_dir).orderBy("rank").collect()
    assert [r["rank"] for r in got] == list(range(1, len(got) + 1))
    order = [(-r["importance"], r["category"], r["product"]) for r in got]
    assert order == sorted(order) and abs(sum(r["importance"] for r in got) - 1) < 1e-9


def test_no_frequent_set_is_missing(spark):
    rng = random.Random(2)
    baskets = {f"u{i}": set(rng.sample("abcdefghé\U0001f600", rng.randint(1, 7))) for i in range(139)} | {"crawler": set("abcdefghijklmnopqrstuvwxyz")}
    count = Counter(s for items in baskets.values() for k in range(1, 5) for s in combinations(sorted(items), k))
    want = {(s, len(s), n, n / 140) for s, n in count.items() if n / 140 >= 0.05}
    rows = spark.createDataFrame([(u, i) for u, items in baskets.items() for i in items], "user string, item string")
    got = {(tuple(r["items"]), r["size"], r["users"], r["share"]) for r in products.frequent_sets(rows, 0.05, 4).collect()}
    assert got == want and {s[1] for s in got} == {1, 2, 3, 4}


def test_sets_match_sql(spark, odd_dir):
    assert_same_rows(products.frequent_product_sets(spark, odd_dir), products.FREQUENT_SETS_SQL, odd_dir)


def test_no_clicks(spark, tmp_path):
    spark.createDataFrame([], "msg_id long, event_ts timestamp, line string").write.parquet(f"{tmp_path}/product_click_log.parquet")
    assert products.product_importance(spark, str(tmp_path)).collect() == products.frequent_product_sets(spark, str(tmp_path)).collect() == []
