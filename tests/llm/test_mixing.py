import re

import numpy as np
import pytest

from quern.llm import mixing
from quern.llm.mixing import mix, mixed_documents, quotas, targets
from tests.llm.rows import documents, frame, prose


def test_targets_share_all_words_and_respect_the_ceiling():
    sizes = {"b": 100, "a": 10, "c": 500, None: 40, "d": 0}
    got = targets(sizes)
    assert got["a"] == 30 and got["d"] == 0
    assert sum(got.values()) == pytest.approx(650)
    assert all(got[s] <= 3 * n for s, n in sizes.items())
    # a: 5, b: 2, c: 1, d: none, None: 2 (fifth name); b, a and None would pass their ceilings
    assert got["b"] == 300 and got[None] == 120 and got["c"] == pytest.approx(200)
    assert targets({}) == {}


def test_quotas_are_exact_and_even():
    rng = np.random.default_rng(1)
    counts = [500, 0, 33, 7]
    split = np.array(quotas(counts, 13, rng))
    assert split.sum(axis=0).tolist() == counts
    assert split.sum(axis=1).max() - split.sum(axis=1).min() <= 1


def test_taken_words_come_near_the_targets(spark):
    import random

    rng = random.Random(8)
    rows = documents() + [(1000 + i, prose(rng, rng.randint(1, 80)), "en", rng.choice("vwxyz"), 1) for i in range(900)]
    got = mix(frame(spark, rows), shards=6).collect()
    assert len(got) == len(rows)
    taken, target, copies = {}, {}, {}
    for r in got:
        m = r["_mix"]
        assert m["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", r["text"] or "")) and len(m["copies"]) <= 3
        assert all(0 <= s < 6 for s in m["copies"])
        taken[r["source"]] = taken.get(r["source"], 0) + m["size"] * len(m["copies"])
        target[r["source"]] = m["target"]
    for source in "vwxyz":
        assert taken[source] == pytest.approx(target[source], rel=0.02)
    assert mixed_documents(frame(spark, rows), shuffled=False, shards=6).count() == sum(len(r["_mix"]["copies"]) for r in got)
    again = mix(frame(spark, rows).repartition(3), shards=6).collect()
    assert sorted(map(repr, got)) == sorted(map(repr, again))
    out = mixed_documents(frame(spark, rows), shards=6)
    assert out.columns == frame(spark, []).columns and out.count() == sum(len(r["_mix"]["copies"]) for r in got)


def test_empty_table(spark):
    assert mix(frame(spark, [])).count() == 0


def test_quotas_decide_the_blocks_of_each_shard(spark, monkeypatch):
    """With a block for each document, a shard gets as many documents of a source as its quota says."""
    rows = [(i, "one two", "en", "ab"[i % 2], 7) for i in range(200)]
    settled = []
    split = lambda counts, shards, rng: settled.append(quotas(counts, shards, rng)) or settled[-1]
    monkeypatch.setattr(mixing, "quotas", lambda counts, shards, rng: split(counts, shards, rng) if shards == 5 else quotas(counts, shards, rng))
    got = mix(frame(spark, rows), shards=5, blocks=1 << 30).collect()
    found = [[sum(r["_mix"]["copies"].count(s) for r in got if r["source"] == source) for source in "ab"] for s in range(5)]
    assert found == settled[0]
