import random

import numpy as np
import pytest

from quern.llm.repeats import LENGTH, merged, without_repeats
from tests.llm.rows import documents, frame, prose


def plain_cut(rows):
    first = {}
    for doc, text, *_ in rows:
        body = (text or "").encode()
        for i in range(len(body) - LENGTH + 1 if doc is not None else 0):
            s = body[i : i + LENGTH]
            first[s] = min(doc, first.get(s, doc))
    out = []
    for doc, text, *_ in rows:
        body = (text or "").encode()
        gone = bytearray(len(body))
        for i in range(len(body) - LENGTH + 1 if doc is not None else 0):
            if first[body[i : i + LENGTH]] < doc:
                gone[i : i + LENGTH] = b"\1" * LENGTH
        spans = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        out.append((doc, len(body), sum(gone), spans, bytes(b for b, g in zip(body, gone) if not g)))
    return out


@pytest.mark.parametrize("crowds", [1, 1000, 10**9])
def test_cuts_match_brute_force(spark, crowds):
    rng = random.Random(9)
    passages = [prose(rng, n) for n in (8, 9, 12, 30, 80)] + ["é😀" * 30, "ab" * 60, "\x00" * 70, "x" * 49, "y" * 50]
    rows = documents()
    for i in range(150):
        parts = [p[rng.randint(0, 9) : len(p) - rng.randint(0, 9)] for p in rng.choices(passages, k=rng.randint(1, 4))]
        rows.append((rng.randint(0, 400), " ".join(f"{prose(rng, rng.randint(0, 9))} {p}" for p in parts), "en", "s", 1))
    got = [(r["doc_id"], r["n_bytes"], sum(s["end"] - s["start"] for s in r["spans"]), len(r["spans"]), bytes(r["kept"])) for r in without_repeats(frame(spark, rows), crowds=crowds).collect()]
    want = plain_cut(rows)
    assert sum(w[2] for w in want) > 10_000
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_empty_and_short_tables(spark):
    assert without_repeats(frame(spark, [])).count() == 0
    assert [tuple(r)[:3] for r in without_repeats(frame(spark, [(1, "short", None, None, None)])).collect()] == [(1, 5, [])]


def test_merged_ranges_cover_the_same_places():
    rng = np.random.default_rng(3)
    for n in (0, 1, 2, 40):
        owner, start = rng.integers(0, 4, n), rng.integers(0, 90, n)
        end = start + rng.integers(1, 12, n)
        places = {(o, i) for o, a, b in zip(owner, start, end) for i in range(a, b)}
        got = list(zip(*merged(owner, start, end)))
        assert [(o, i) for o, a, b in got for i in range(a, b)] == sorted(places)
        assert all(o != p or b < c for (o, _, b), (p, c, _) in zip(got, got[1:]))
