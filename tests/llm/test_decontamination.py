import random
import re

from quern.llm.decontamination import benchmark_overlap, without_benchmark_passages
from tests.llm.rows import documents, frame, prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_overlap(text, items):
    doc, hit, found = words(text), set(), set()
    for item, body in items:
        w = words(body)
        size = min(10, len(w))
        windows = {tuple(w[i : i + size]) for i in range(len(w) - size + 1)} if size else set()
        for i in range(len(doc) - size + 1 if size else 0):
            if tuple(doc[i : i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(str(item))
    return len(doc), len(hit), sorted(found - {"None"})


def cases():
    rng = random.Random(2)
    items = [(i, prose(rng, rng.randint(12, 60))) for i in range(30)]
    items += [(100, "only four words here"), (101, "Lo"), (102, ""), (103, None), (104, items[0][1]), (None, prose(rng, 14))]
    rows = documents()
    for i, (_, text) in enumerate(items):
        part = " ".join((text or "").split()[2:13])
        rows.append((500 + i, f"{prose(rng, 30)} {part.upper()}, {prose(rng, 5)} {part}", "en", "s1", 1))
    rows.append((900, f"say: Only-four;words\there. {items[3][1]} {items[3][1]}", "en", "s1", 1))
    return rows, items


def test_overlap_matches_brute_force(spark):
    rows, items = cases()
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    for most_bytes in (1 << 20, 900):  # in one search, and in several
        got = benchmark_overlap(frame(spark, rows), benchmark, ["doc_id"], most_bytes=most_bytes).collect()
        want = [(r[0], *plain_overlap(r[1], items)) for r in rows]
        found = [(r[0], r[1]["n_words"], sum(x["e"] - x["s"] for x in r[1]["spans"]), r[1]["items"]) for r in got]
        assert sorted(found, key=repr) == sorted(want, key=repr)


def test_rows_with_passages_go(spark):
    rows, items = cases()
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    kept = without_benchmark_passages(frame(spark, rows), benchmark).collect()
    assert sorted(map(repr, kept)) == sorted(repr(r) for r in frame(spark, [r for r in rows if not plain_overlap(r[1], items)[1]]).collect())


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id bigint, text string")
    assert without_benchmark_passages(frame(spark, []), none).count() == 0
    assert without_benchmark_passages(frame(spark, documents()), none).count() == len(documents())
