import numpy as np
import pytest
from pyspark.sql import functions as F

from quern.llm.sharding import permuted, shard_rows
from tests.llm.rows import documents, frame


@pytest.mark.parametrize("n", [1, 2, 3, 17, 64, 1000])
def test_every_number_is_hit_once(n):
    places = permuted(np.arange(n), n, seed=5)
    assert sorted(places.tolist()) == list(range(n))
    assert n < 17 or (places != np.arange(n)).any()


def test_shards_are_even_gapless_and_repeatable(spark):
    docs = frame(spark, documents()).withColumn("slot", F.lit("old"))
    first = shard_rows(docs, 7, seed=3).collect()
    slots = {}
    for r in first:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert len(first) == docs.count() and set(slots) == set(range(7))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    again = shard_rows(docs.repartition(5), 7, seed=3).collect()
    assert sorted(map(repr, first)) == sorted(map(repr, again))


def test_empty_table(spark):
    assert shard_rows(frame(spark, []), 4).count() == 0
