def test_json_schema_inference(spark, tmp_path):
    from quern.sources.files import infer_json_schema

    p = tmp_path / "s.json"
    p.write_text('{"boat": "Moth"}\n{"berth": 12, "boat": "Kestrel"}\n')
    schema = infer_json_schema(spark, str(p))
    assert [(f.name, f.dataType.simpleString()) for f in schema.fields] == [("berth", "bigint"), ("boat", "string")]


def test_tasks_fold_ahead_of_the_shuffle(spark, tmp_path):
    """One user's made-up searches in several files and two batches give one state."""
    from quern.streaming.sources import log_stream
    from quern.streaming.state import read_first_search, start_first_search

    landing, out, state = (str(tmp_path / x) for x in ("landing", "out", "state"))
    for ids in (range(50, 90), range(10, 50)):
        rows = spark.createDataFrame([(i, f"ann t{i}") for i in ids] + [(i + 100, "bob x") for i in ids[:3]], "msg_id long, line string")
        rows.selectExpr("msg_id", "timestamp'2026-03-04' AS event_ts", "line").repartition(4).write.mode("append").parquet(landing)
        start_first_search(log_stream(spark, landing), out, state).awaitTermination()
    assert sorted(map(tuple, read_first_search(spark, out).collect())) == [("ann", "t10", 80), ("bob", "x", 6)]
