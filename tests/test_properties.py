"""Property tests: column expressions agree with plain-Python definitions of the rules
on generated inputs, including odd whitespace, signs, non-ASCII and huge numbers."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quern.functions.numbers import parse_integer
from quern.functions.records import student_records
from quern.functions.text import space_tokens
from quern.streaming.sources import broker_options, socket_options


def py_tokens(s):
    if s == "":
        return [""]
    t = s.rstrip(" ")
    return t.split(" ") if t else []


def py_integer(s, lo=-(2**63), hi=2**63 - 1):
    if not re.fullmatch(r"[+-]?[0-9]+", s):
        return None
    v = int(s)
    return v if lo <= v <= hi else None


def py_student(line):
    """The student-line rule: split at commas (trailing empties dropped), three fields,
    fields stripped of U+0000..U+0020, INT id and age."""
    parts = line.split(",")
    while parts and parts[-1] == "":
        parts.pop()
    if line == "":
        parts = [""]
    if len(parts) != 3:
        return None
    strip = lambda f: re.sub(r"^[\x00-\x20]+|[\x00-\x20]+$", "", f)
    i, n, a = (strip(p) for p in parts)
    iv, av = py_integer(i, -(2**31), 2**31 - 1), py_integer(a, -(2**31), 2**31 - 1)
    return None if iv is None or av is None else (iv, n, av)


pieces = st.sampled_from([" ", "  ", "\t", "a", "Ü", "ok", "-", "+", "7", "42", "99999999999999999999", ",", ",,", "\U0001F600", "é"])
texts = st.lists(pieces, max_size=8).map("".join)


@settings(max_examples=25, deadline=None)
@given(st.lists(texts, min_size=1, max_size=40))
def test_tokens_match_python(spark, lines):
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    got = [r[0] for r in df.select(space_tokens(F.col("line"))).collect()]
    assert got == [py_tokens(s) for s in lines]


@settings(max_examples=25, deadline=None)
@given(st.lists(texts, min_size=1, max_size=40))
def test_integers_match_python(spark, values):
    df = spark.createDataFrame([(s,) for s in values], "s string")
    got = [r[0] for r in df.select(parse_integer("s")).collect()]
    assert got == [py_integer(s) for s in values]


@settings(max_examples=25, deadline=None)
@given(st.lists(texts, min_size=1, max_size=40))
def test_student_lines_match_python(spark, lines):
    lines = [ln for ln in lines if ln not in ("", "id,name,age")]
    if not lines:
        return
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "line_no long, line string")
    got = {r["line_no"]: ((r["id"], r["name"], r["age"]) if r["accepted"] else None) for r in student_records(df).collect()}
    assert got == {i: py_student(s) for i, s in enumerate(lines)}


def test_broker_and_socket_options():
    opts = broker_options("b1:9092,b2:9092", ["words", "more"], group="word-count", min_partitions=16)
    assert opts == {
        "kafka.bootstrap.servers": "b1:9092,b2:9092", "subscribe": "words,more",
        "startingOffsets": "earliest", "groupIdPrefix": "word-count", "minPartitions": "16",
    }
    assert socket_options("localhost", 9999) == {"host": "localhost", "port": "9999", "includeTimestamp": "true"}


def py_reported_day(s):
    """The reported-date rule in plain Python: ISO date-time, yyyy/MM/dd or epoch seconds."""
    import datetime as dt

    if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}", s):
        try:
            return dt.datetime.strptime(s, "%Y-%m-%dT%H:%M:%S").date()
        except ValueError:
            return None
    if re.fullmatch(r"[0-9]{4}/[0-9]{2}/[0-9]{2}", s):
        try:
            return dt.datetime.strptime(s, "%Y/%m/%d").date()
        except ValueError:
            return None
    if re.fullmatch(r"[0-9]+", s) and int(s) < 253_402_300_800:  # the year 10000
        return dt.date(1970, 1, 1) + dt.timedelta(days=int(s) // 86400)
    return None


date_pieces = st.sampled_from(["2026", "03", "04", "13", "00", "31", "02-30", "-", "/", "T", ":", "10", "15", "59", "60", "1772618102", "9", " "])
date_texts = st.lists(date_pieces, max_size=7).map("".join)


@settings(max_examples=25, deadline=None)
@given(st.lists(date_texts, min_size=1, max_size=30))
def test_reported_day_matches_python(spark, values):
    from quern.plans.logs import reported_day

    values = values + ["2026-03-04T10:15:02", "2026/03/04", "1772618102", "2026-02-29T00:00:00", "2024/02/29", "253402300799", "253402300800", "311772618102"]
    df = spark.createDataFrame([(v,) for v in values], "d string")
    got = [r[0] for r in df.select(reported_day(F.col("d"))).collect()]
    assert got == [py_reported_day(v) for v in values]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(-3, 3)), min_size=1, max_size=60))
def test_number_rows_matches_python(spark, pairs):
    from quern.operators.ranking import number_rows

    rows = [(g, v, i) for i, (g, v) in enumerate(pairs)]
    df = spark.createDataFrame(rows, "g string, v int, id int").repartition(5)
    got = {r["id"]: r["rn"] for r in number_rows(df, [F.col("v").desc(), F.col("id").asc()], by=["g"], name="rn").collect()}
    want = {}
    for g in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[1], r[2]))
        want.update({r[2]: i + 1 for i, r in enumerate(members)})
    assert got == want


@settings(max_examples=10, deadline=None)
@given(
    st.lists(st.tuples(st.sampled_from(["s", "t"]), st.integers(0, 50)), min_size=1, max_size=60, unique_by=lambda p: p),
    st.integers(1, 7),
)
def test_prior_max_matches_python(spark, keys, bucket):
    from quern.operators.scans import prior_max

    rows = [(k, o, (o * 37) % 11) for k, o in keys]
    df = spark.createDataFrame(rows, "k string, o long, v long").repartition(3)
    got = {(r["k"], r["o"]): r["p"] for r in prior_max(df, "o", "v", "p", by=["k"], bucket_size=bucket).collect()}
    want = {}
    for k, o, _ in rows:
        earlier = [v for k2, o2, v in rows if k2 == k and o2 < o]
        want[(k, o)] = max(earlier) if earlier else None
    assert got == want
