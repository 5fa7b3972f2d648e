"""Intermediate tables and binary files in folders that all executors share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quern.session import run_dir

#: Session option: remove a query's shuffle files when it ends, not when the driver collects garbage.
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, job: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and read it back.

    Later steps then read files that every executor can reach, so a lost executor costs
    its running tasks only, and an expensive input is not computed twice.  The shuffle files
    behind ``df`` are of no further use then and are removed.
    """
    spark, folder = df.sparkSession, run_dir(df.sparkSession, job)
    before = spark.conf.get(CLEAN_UP, "false")
    spark.conf.set(CLEAN_UP, "true")
    try:
        df.write.option("compression", compression).parquet(folder)
    finally:
        spark.conf.set(CLEAN_UP, before)
    return spark.read.schema(df.schema).parquet(folder)


def write_bytes(df: DataFrame, column: str, folder: str, separator: str = "\n") -> None:
    """Write binary ``column`` as it is, one file per partition, ``separator`` after each row.

    Spark's text writer copies a string's bytes unchanged.  Going through it (rather than
    opening files in the tasks) reaches every file system that Spark knows and leaves
    only the files of tasks that succeeded."""
    df.select(F.col(column).cast("string")).write.option("lineSep", separator).text(folder)


def read_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """``path, content`` of the files that :func:`write_bytes` made; :func:`part_number` tells their order."""
    return spark.read.format("binaryFile").load(f"{folder}/part-*").select("path", "content")


def part_number(path: str) -> Column:
    """The partition that a file was written from.  Names have five digits or more, so they do not sort by it."""
    return F.regexp_extract(path, r"part-([0-9]+)[^/]*$", 1).cast("bigint")


def sampled(df: DataFrame, most: int, *by: str) -> DataFrame:
    """``most`` rows of ``df`` at most, the same ones each time, picked by a hash of columns ``by``.

    Rows are thinned out in place first, so that hardly more than ``most`` of them travel."""
    turn, n = F.xxhash64(F.lit(7), *by), df.count()
    if n > 2 * most:
        df = df.filter(turn < int(-(2**63) + 2**64 * 1.5 * most / n))
    return df.orderBy(turn, *by).limit(most)
