"""Golden tests: small made-up inputs with results worked out by hand."""

from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T
from quern.operators.text import tokenize, word_count
from quern.plans.class_scores import gather_sorted
from quern.sources.files import json_to_columns, read_merged_parquet


def readings(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "value bigint")


def test_total_gathered_while_writing(spark, tmp_path):
    litres = Observation("litres")
    readings(spark, 120, 455, 33).observe(litres, F.sum("value").alias("sum")).write.parquet(str(tmp_path / "tanks"))
    assert litres.get["sum"] == 608


def test_words_of_a_shopping_note(spark):
    note = spark.createDataFrame([("flour  eggs",), ("salt",), ("eggs salt eggs ",), ("",)], "line string")
    assert sorted(r["token"] for r in tokenize(note).collect()) == ["", "", "eggs", "eggs", "eggs", "flour", "salt", "salt"]
    assert {r["word"]: r["count"] for r in word_count(note).collect()} == {"": 2, "eggs": 3, "flour": 1, "salt": 2}


def test_wind_speeds_gathered_per_station(spark):
    rows = [("harbour", 14), ("summit", 61), ("harbour", 9), ("harbour", 14), ("pier", 22)]
    lists = gather_sorted(spark.createDataFrame(rows, "station string, knots int"), "station", "knots", "speeds").collect()
    assert {r["station"]: r["speeds"] for r in lists} == {"harbour": [9, 14, 14], "summit": [61], "pier": [22]}


def test_json_of_boats_becomes_columns(spark):
    texts = ['{"berth": 12, "boat": "Kestrel", "sails": 2}', '{"boat": "Moth"}', '{"boat": 5, "berth": "3"}', "oar"]
    schema = T.StructType([T.StructField("boat", T.StringType()), T.StructField("berth", T.LongType())])
    table = spark.createDataFrame([(t,) for t in texts], "json string")
    got = [tuple(r) for r in table.select(*json_to_columns(F.col("json"), schema)).collect()]
    assert got == [("Kestrel", 12), ("Moth", None), (None, None), (None, None)]


def test_folder_with_two_schemas(spark, tmp_path):
    folder = str(tmp_path / "parcels")
    spark.createDataFrame([("p1", 250), ("p2", 90)], "parcel string, grams int").write.parquet(folder)
    spark.createDataFrame([("p3", "Oslo")], "parcel string, city string").write.mode("append").parquet(folder)
    rows = read_merged_parquet(spark, folder).select("parcel", "grams", "city").collect()
    assert sorted(map(tuple, rows)) == [("p1", 250, None), ("p2", 90, None), ("p3", None, "Oslo")]
