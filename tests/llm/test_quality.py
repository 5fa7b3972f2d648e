import random
import re

from quern.llm import quality
from tests.llm.rows import documents, frame, prose


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    again = {w for w in windows if windows.count(w) > 1} if len(words) < 5000 else {w for w, n in _tally(windows).items() if n > 1}
    covered = {j for i, w in enumerate(windows) if w in again for j in (i, i + 1, i + 2)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def _tally(values):
    out = {}
    for v in values:
        out[v] = out.get(v, 0) + 1
    return out


def labelled(n=400):
    """Clean prose, and the same with marks after every word (made-up junk), with labels."""
    rng = random.Random(3)
    rows, labels = [], []
    for i in range(n):
        bad, text = i % 5 == 0, prose(rng, rng.randint(60, 90))
        rows.append((i, re.sub(r"(?= |$)", "$$$", text) if bad else text, "en", "s", 1))
        labels.append((i, 0 if bad else 1, 0))
    return rows, labels + [(None, 0, 0), (3, None, 1), (10_000, 0, 0)]


def test_statistics_match_plain_definitions(spark):
    odd = ["a b c a b c a b c", "a b c x a b c b c x", "x\n\nx\n x\nx", "a a a a", "*" * 9 + " <p> 5% &", "é ü é ü é ü k", "😀 😀 😀 😀"]
    rows = documents() + [(700 + i, t, None, None, None) for i, t in enumerate(odd)]
    got = quality.with_statistics(frame(spark, rows)).select("doc_id", "_stats.counts.*").collect()
    assert sorted(map(tuple, got), key=repr) == sorted([(r[0], *plain_counts(r[1])) for r in rows], key=repr)


def test_learned_rules_separate_held_out_rows(spark):
    rows, labels = labelled()
    docs, marks = frame(spark, rows), spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")
    kept = {r["doc_id"] for r in quality.good_documents(docs, marks.filter("doc_id < 300 or doc_id is null")).collect()}
    assert kept == {i for i in range(400) if i % 5}


def test_without_labels_only_the_base_rules_count(spark):
    none = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    got = quality.judged(frame(spark, documents()), none).collect()
    assert len(got) == len(documents())
    for r in got:
        n, _, _, _, repeats = plain_counts(r["text"])
        assert r["_quality"]["kept"] == (n >= 50 and 100 * repeats <= 50 * n)
    assert quality.good_documents(frame(spark, []), none).count() == 0
