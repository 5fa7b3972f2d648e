"""Edge cases on small rows built here (names and messages are made up for the tests)."""

import datetime as dt
import os

from pyspark.sql import functions as F

from quern.functions.text import field, nonempty, space_tokens
from quern.operators.ranking import top_n_per_group
from quern.sources.catalog import hive_text_rows
from quern.streaming import windows, words
from quern.streaming.sinks import read_batches
from quern.streaming.sources import LOG_SCHEMA, landed_text_stream, log_stream


def _land_text(folder, batch_micros, lines):
    d = os.path.join(folder, f"batch={batch_micros}")
    os.makedirs(d, exist_ok=True)
    with open(os.path.join(d, "part-0.txt"), "w") as f:
        f.write("".join(line + "\n" for line in lines))


def test_per_batch_and_running_counts_across_a_restart(spark, tmp_path):
    landing, ck1, ck2 = str(tmp_path / "in"), str(tmp_path / "ck1"), str(tmp_path / "ck2")
    out1, out2 = str(tmp_path / "per_batch"), str(tmp_path / "running")
    for batch, lines in [(1_000_000, ["a b a"]), (2_000_000, ["b c"])]:
        _land_text(landing, batch, lines)
        words.start_batch_word_count(landed_text_stream(spark, landing), out1, ck1).awaitTermination()
        words.start_running_word_count(landed_text_stream(spark, landing), out2, ck2).awaitTermination()
    per_batch = {(r["batch_ts"], r["word"]): r["count"] for r in words.read_batch_word_counts(spark, out1).collect()}
    second = dt.datetime(1970, 1, 1, 0, 0, 2)
    assert {k[1]: v for k, v in per_batch.items() if k[0] == second} == {"b": 1, "c": 1}
    running = {r["word"]: r["count"] for r in words.read_running_word_count(spark, out2).collect()}
    assert running == {"a": 2, "b": 2, "c": 1}


def test_one_event_falls_in_six_sliding_windows(spark, tmp_path):
    landing, out, ck = str(tmp_path / "logs"), str(tmp_path / "out"), str(tmp_path / "ck")
    t = dt.datetime(2026, 3, 1, 0, 1, 0)
    rows = [(1, t, "kim kettle kitchen"), (1, t, "kim kettle kitchen"), (2, t + dt.timedelta(days=1), None)]
    spark.createDataFrame(rows, LOG_SCHEMA).write.parquet(landing)
    stream = log_stream(spark, landing)
    parts = space_tokens(F.col("line"))
    product, category = field(parts, 1), field(parts, 2)
    counts = windows.windowed_counts(stream, {"category": category, "product": product}, nonempty(product) & nonempty(category))
    windows.start_window_counts(counts, ["category", "product"], out, ck).awaitTermination()
    schema = "window_start timestamp, window_end timestamp, category string, product string, n bigint"
    from pyspark.sql.types import _parse_datatype_string

    got = sorted(tuple(r)[:5] for r in read_batches(spark, out, _parse_datatype_string(schema)).collect())
    starts = [dt.datetime(2026, 3, 1, 0, 0, 10) + dt.timedelta(seconds=10 * i) for i in range(6)]
    assert got == [(s, s + dt.timedelta(seconds=60), "kitchen", "kettle", 1) for s in starts]


def test_ties_keep_first_products_by_name(spark):
    df = spark.createDataFrame([("d", "c", 5), ("b", "c", 5), ("a", "c", 5), ("c", "c", 5)], "product string, category string, revenue long")
    top = top_n_per_group(df, ["category"], [F.col("revenue").desc(), F.col("product").asc()], 3)
    assert [r["product"] for r in top.orderBy("rank").collect()] == ["a", "b", "c"]


def test_hive_text_rows(spark, tmp_path):
    p = tmp_path / "t.txt"
    p.write_text("kim\x0118\nbad\x01x\nshort\nnull\x01\\N\nextra\x017\x01more\n")
    from pyspark.sql.types import _parse_datatype_string

    rows = [tuple(r) for r in hive_text_rows(spark, str(p), _parse_datatype_string("name string, age int")).collect()]
    assert rows == [("kim", 18), ("bad", None), ("short", None), ("null", None), ("extra", 7)]


def test_running_counts_emitting_only_changed_words(spark, tmp_path):
    landing, ck, out = str(tmp_path / "in"), str(tmp_path / "ck"), str(tmp_path / "out")
    for batch, lines in [(1_000_000, ["a b a"]), (2_000_000, ["b c"])]:
        _land_text(landing, batch, lines)
        words.start_running_word_count(landed_text_stream(spark, landing), out, ck, emit="changed").awaitTermination()
    running = {r["word"]: r["count"] for r in words.read_running_word_count(spark, out, emit="changed").collect()}
    assert running == {"a": 2, "b": 2, "c": 1}
    written = read_batches(spark, out, words.WORD_COUNTS_SCHEMA).filter("batch_id = 1").count()
    assert written == 2


def test_drop_empty_tokens(spark):
    from quern.operators.text import word_count

    df = spark.createDataFrame([("a  b ",), (" a",), ("",), ("  ",)], "line string")
    kept = {r["word"]: r["count"] for r in word_count(df).collect()}
    dropped = {r["word"]: r["count"] for r in word_count(df, drop_empty=True).collect()}
    assert kept == {"a": 2, "b": 1, "": 3}
    assert dropped == {"a": 2, "b": 1}


def test_strict_class_scores_fail_on_malformed_lines(spark):
    import pytest

    from quern.functions.records import class_score_records

    good = spark.createDataFrame([(1, "c1 90"), (2, "c1 80 ")], "line_no long, line string")
    assert class_score_records(good, strict=True).count() == 2
    bad = spark.createDataFrame([(1, "c1 90"), (2, "c1 x"), (3, "c1")], "line_no long, line string")
    assert [r["score"] for r in class_score_records(bad).collect()] == [90]
    with pytest.raises(Exception, match="malformed class score line"):
        class_score_records(bad, strict=True).collect()


def test_running_totals_per_batch_for_a_database_sink(spark, tmp_path):
    """The rows a database sink receives: each word of a batch with its total so far."""
    from quern.streaming.sinks import batch_folder_writer

    landing, ck, out = str(tmp_path / "in"), str(tmp_path / "ck"), str(tmp_path / "out")
    for batch, lines in [(1_000_000, ["a b a"]), (2_000_000, ["b c"])]:
        _land_text(landing, batch, lines)
        words.start_running_totals_to_sink(landed_text_stream(spark, landing), batch_folder_writer(out), ck).awaitTermination()
    rows = read_batches(spark, out, words.BATCH_COUNTS_SCHEMA).collect()
    got = sorted((r["batch_ts"].second, r["word"], r["count"]) for r in rows)
    assert got == [(1, "a", 2), (1, "b", 1), (2, "b", 2), (2, "c", 1)]


def test_preview_sink_prints_each_batch(spark, tmp_path):
    from quern.streaming.sinks import start_preview

    landing = str(tmp_path / "logs")
    rows = [(i, dt.datetime(2026, 3, 1, 0, 0, i), f"user{i} term{i}") for i in range(15)]
    spark.createDataFrame(rows, LOG_SCHEMA).write.parquet(landing)
    q = start_preview(log_stream(spark, landing), rows=10)
    q.awaitTermination()
    assert q.lastProgress["numInputRows"] == 15
