import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from quern.llm import simhash
from quern.llm.components import connected_components
from tests.llm.rows import documents, frame, prose


def plain_fingerprint(text: str | None) -> int:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\v\f\r":
        lower = lower.replace(c, " ")
    words = [w for w in lower.split(" ") if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(nodes, linked):
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in nodes:
        for b in nodes:
            if a < b and linked(a, b):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {n: find(n) for n in nodes}


@pytest.mark.parametrize("text", [None, "", "One", "a b", "a b c", "A\xa0b c\x0bd é É", "x y z " * 40])
def test_fingerprint_matches_plain_definition(text):
    assert simhash.fingerprint(text and text.encode()) == plain_fingerprint(text)


@pytest.mark.parametrize("distance", [1, 3])
def test_links_connect_what_all_close_pairs_connect(spark, distance):
    rng = np.random.default_rng(4)
    prints = {int(x) for x in rng.integers(-(2**63), 2**63 - 1, 40)} | {0, -1}
    for p in list(prints):  # chains whose ends lie further apart than one link
        for _ in range(12):
            for bit in rng.choice(64, int(rng.integers(1, 4)), replace=False):
                p = _flip(p, int(bit))
            prints.add(p)
    want = components(sorted(prints), lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count() <= distance)
    links = simhash.near_fingerprints(spark.createDataFrame([(p,) for p in prints], "fingerprint bigint"), distance)
    got = {p: p for p in prints} | {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert got == want


def _flip(value: int, bit: int) -> int:
    flipped = (value & (2**64 - 1)) ^ (1 << bit)
    return flipped - 2**64 if flipped >> 63 else flipped


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(200)] + [(1000, i) for i in range(1001, 1100)] + [(5, 5)]
    rows = connected_components(spark.createDataFrame(chain, "a bigint, b bigint")).collect()
    assert {r["node"]: r["component"] for r in rows} == {i: 0 for i in range(201)} | {i: 1000 for i in range(1000, 1100)}


def test_groups_match_brute_force(spark):
    rows = documents()
    prints = {r[:2]: plain_fingerprint(r[1]) for r in rows}
    parts = components(sorted(set(prints.values())), lambda a, b: (a ^ b).bit_count() <= 3)
    least = {}
    for (doc, _), p in prints.items():
        if doc is not None:
            least[parts[p]] = min(doc, least.get(parts[p], doc))
    got = simhash.near_duplicates(frame(spark, rows)).select("doc_id", "fingerprint", "component_id").collect()
    want = [(r[0], prints[r[:2]], least[parts[prints[r[:2]]]]) for r in rows]
    assert sorted(((r[0], r[1] & (2**64 - 1), r[2]) for r in got), key=repr) == sorted(want, key=repr)


def test_one_document_of_each_group_stays(spark):
    docs = frame(spark, documents()).withColumn("fingerprint", F.lit("mine"))
    kept = simhash.without_near_duplicates(docs)
    ids = [r["doc_id"] for r in kept.collect()]
    groups = {r["component_id"] for r in simhash.near_duplicates(docs).collect()}
    assert kept.columns == docs.columns and sorted(ids) == sorted(groups)
    assert simhash.without_near_duplicates(frame(spark, [])).count() == 0


def test_groups_without_an_id_or_with_a_shared_one_all_stay(spark):
    rng = random.Random(8)
    texts = [prose(rng, 60) for _ in range(6)]
    rows = [(None, t) for t in texts[:4]] + [(None, texts[0]), (1, texts[4]), (1, texts[5]), (2, texts[4]), (3, texts[5])]
    kept = simhash.without_near_duplicates(frame(spark, rows, "doc_id bigint, text string")).collect()
    want = [(None, t) for t in texts[:4]] + [(1, texts[4]), (1, texts[5])]
    assert sorted(map(tuple, kept), key=repr) == sorted(want, key=repr)
