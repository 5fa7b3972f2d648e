"""Database tables over JDBC: parallel reads in slices of a numeric column and
batched, failing-on-error writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def column_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict | None = None) -> tuple:
    """Smallest and largest value of ``column``, computed by the database."""
    q = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    return tuple(spark.read.jdbc(url, q, properties=dict(properties or {})).first())


def read_jdbc_slices(
    spark: SparkSession, url: str, table: str, column: str, num_partitions: int = 8,
    lower: int | None = None, upper: int | None = None, properties: dict | None = None,
) -> DataFrame:
    """Read a whole table in ``num_partitions`` parallel slices split on ``column``.

    The bounds only set the slice width: the first slice also takes values below
    ``lower`` and NULLs, the last values above ``upper``, so every row is read exactly
    once, including rows with repeated values of ``column``."""
    props = dict(properties or {})
    if lower is None or upper is None:
        lo, hi = column_bounds(spark, url, table, column, props)
        lower = lo if lower is None else lower
        upper = hi if upper is None else upper
    if lower is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column, int(lower), int(upper) + 1, num_partitions, properties=props)


def write_jdbc(
    df: DataFrame, url: str, table: str, mode: str = "append", batch_size: int = 1000,
    num_partitions: int | None = None, properties: dict | None = None,
) -> None:
    """Insert every row, ``batch_size`` rows per round trip, from at most
    ``num_partitions`` parallel connections.  Any failed insert fails the job."""
    props = {**(properties or {}), "batchsize": str(batch_size)}
    if num_partitions:
        props["numPartitions"] = str(num_partitions)
    df.write.mode(mode).jdbc(url, table, properties=props)


def good_students_jdbc(
    spark: SparkSession, url: str, properties: dict | None = None, threshold: int = 80,
    infos: str = "student_infos", scores: str = "student_scores", target: str = "good_student_infos",
) -> DataFrame:
    """Join the student and score tables of a database on name, keep scores above
    ``threshold`` (exclusive) and insert ``name, age, score`` into ``target``; returns
    the target table as read back from the database."""
    props = dict(properties or {})
    s = spark.read.jdbc(url, infos, properties=props).select("name", "age")
    c = spark.read.jdbc(url, scores, properties=props).select("name", "score")
    good = s.join(c.filter(F.col("score") > threshold), "name").select("name", "age", "score")
    write_jdbc(good, url, target, properties=props)
    return spark.read.jdbc(url, target, properties=props)
