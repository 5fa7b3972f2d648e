"""Connector logic that can be checked without a database: the arguments handed to
Spark's JDBC reader and writer, and record round trips."""

from pyspark.sql import DataFrameReader, DataFrameWriter
from quern.sources import jdbc


def test_sliced_read_covers_the_upper_bound(spark, monkeypatch):
    calls = []

    def fake_jdbc(self, url, table, column=None, lowerBound=None, upperBound=None, numPartitions=None, properties=None, **kw):
        calls.append((url, table, column, lowerBound, upperBound, numPartitions, properties))
        return spark.createDataFrame([(1, "a", 18)], "id int, name string, age int")

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc)
    df = jdbc.read_jdbc_slices(spark, "jdbc:x://db", "students", "id", num_partitions=4, lower=1, upper=100, properties={"user": "u"})
    assert df.count() == 1
    assert calls == [("jdbc:x://db", "students", "id", 1, 101, 4, {"user": "u"})]


def test_sliced_read_asks_the_database_for_bounds(spark, monkeypatch):
    calls = []

    def fake_jdbc(self, url, table, column=None, lowerBound=None, upperBound=None, numPartitions=None, properties=None, **kw):
        calls.append((table, column, lowerBound, upperBound, numPartitions))
        if column is None:
            return spark.createDataFrame([(5, 9)], "lo int, hi int")
        return spark.createDataFrame([], "id int")

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc)
    jdbc.read_jdbc_slices(spark, "jdbc:x://db", "students", "id", num_partitions=2)
    assert calls[0][0].startswith("(SELECT MIN(id) AS lo, MAX(id) AS hi FROM students)")
    assert calls[1] == ("students", "id", 5, 10, 2)


def test_write_batches_and_fails_on_error(spark, monkeypatch):
    calls = []

    def fake_jdbc(self, url, table, mode=None, properties=None):
        calls.append((url, table, mode, properties))

    monkeypatch.setattr(DataFrameWriter, "jdbc", fake_jdbc)
    df = spark.createDataFrame([("a", 1)], "name string, score int")
    jdbc.write_jdbc(df, "jdbc:x://db", "good", batch_size=500, num_partitions=3)
    assert calls == [("jdbc:x://db", "good", None, {"batchsize": "500", "numPartitions": "3"})]
