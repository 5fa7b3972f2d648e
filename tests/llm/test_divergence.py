import random
import re
from collections import Counter, defaultdict

import numpy as np

from quern.llm import divergence, jobs
from tests.llm.rows import documents, frame


def plain_divergence(rows, least, top):
    """The same figures from dictionaries of counts."""
    counts, docs, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in [[x or "" for x in r] for r in rows]:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text)
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        counts[lang, source].update(terms)
        docs[lang].update(set(terms))
        groups[lang].add(source)
    out = []
    for lang, sources in groups.items():
        kept = [t for t, n in docs[lang].items() if n >= least]
        n = {s: {t: counts[lang, s][t] for t in kept} for s in sources}
        n[None] = {t: sum(n[s][t] for s in sources) for t in kept}
        share = {s: {t: 1 + 10**9 * (c + 5) // (sum(of.values()) + 5 * len(kept)) for t, c in of.items()} for s, of in n.items()}
        for s in sources:
            apart = [(-sum(abs(share[s][t] - share[o][t]) for t in kept), o.encode(), o) for o in sources - {s}]
            marked = [(share[None][t] - share[s][t], t.encode(), t) for t in kept if n[s][t] and share[s][t] > share[None][t]]
            for part, found in (("pair", sorted(apart)), ("term", sorted(marked)[:top])):
                out += [(lang, s, part, item, -v, i + 1) for i, (v, _, item) in enumerate(found)]
    return out


def test_equals_plain_counting(spark, monkeypatch):
    monkeypatch.setattr(divergence, "HELD_TERMS", 100)
    rng = random.Random(2)
    rows = [(r[1], r[2], r[3]) for r in documents(150)]
    rows += [(" ".join(rng.choices(["Éa", "éa", "x1y", "ß-ß", "漢字", "the", "The", "\U0001f600", " "], k=9)), rng.choice(["de", None, ""]), rng.choice(["s1", "é", "\U0001f600", "￮", None])) for _ in range(90)]
    rows += [("alone", "xx", "a"), ("other", "xx", "b"), ("only source", "yy", "a")]
    rows += [("a b " * (i % 7) + "c", "many", f"s{i}") for i in range(divergence.PAIRED + 9)]
    table = spark.createDataFrame(rows, "text string, lang string, source string").selectExpr("*", "1 AS term", "map(1, 2) AS n")
    got = divergence.ranked_divergence(table, least_docs=5, top=7).collect()
    assert sorted(map(tuple, got)) == sorted(plain_divergence(rows, 5, 7))


def test_blocks_of_terms_add_up(spark):
    """More terms than a tree holds."""
    rng = random.Random(4)
    rows = [(" ".join("".join(rng.choices("abc", k=rng.randint(1, 8))) for _ in range(2500)), "en", f"s{i % 12}") for i in range(60)]
    got = divergence.ranked_divergence(spark.createDataFrame(rows, "text string, lang string, source string"), 2, 50).collect()
    want = plain_divergence(rows, 2, 50)
    assert len({t for r in rows for t in r[0].split()}) > divergence.BLOCK
    assert sorted(map(tuple, got)) == sorted(want)


def test_equal_subtrees_are_one_node():
    counts = np.array([[0, 0, 0, 0, 1, 2, 1, 2], [1, 2, 1, 2, 0, 0, 0, 0]])
    roots, levels, leaves = divergence.shared_trees(counts)
    assert leaves.tolist() == [0, 1, 2] and [len(left) for left, _ in levels] == [2, 2, 2] and roots[0] != roots[1]


def test_empty_table(spark, tmp_path):
    frame(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert jobs.source_divergence(spark, str(tmp_path)).collect() == []
