"""Catalog tables without a Hive metastore: typed Parquet tables, loading Hive
default-format text files into them, and saving results as named tables.

Tables are created with an explicit location so that re-running a job never collides
with files left behind by an earlier session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quern.functions.numbers import parse_integer
from quern.functions.records import HIVE_SEP, hive_field


def recreate_table(
    spark: SparkSession, name: str, ddl_columns: str, location: str,
) -> None:
    """Drop ``name`` if it exists and create it empty with the given typed columns."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({ddl_columns}) USING parquet LOCATION '{location}'")


def create_table_if_absent(spark: SparkSession, name: str, ddl_columns: str, location: str) -> None:
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl_columns}) USING parquet LOCATION '{location}'")


def _typed(field_text, dtype: T.DataType):
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        return parse_integer(field_text, dtype.simpleString(), allow_plus=False)
    if isinstance(dtype, T.StringType):
        return field_text
    return field_text.try_cast(dtype)


def hive_text_rows(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows of a Hive default-format text file: fields split at U+0001, ``\\N`` and missing
    fields are NULL, extra fields are ignored, and numbers that do not convert are NULL."""
    parts = F.split(F.col("value"), HIVE_SEP)
    return spark.read.text(path, lineSep="\n").select(
        *[_typed(hive_field(parts, i), f.dataType).alias(f.name) for i, f in enumerate(schema.fields)]
    )


def load_hive_text(spark: SparkSession, table: str, path: str) -> None:
    """Append a Hive default-format text file to ``table`` (the text-file LOAD DATA)."""
    schema = spark.table(table).schema
    hive_text_rows(spark, path, schema).write.insertInto(table)


def save_as_table(df: DataFrame, name: str, location: str) -> None:
    """Save ``df`` as table ``name``, replacing any old table of that name."""
    df.sparkSession.sql(f"DROP TABLE IF EXISTS {name}")
    df.write.mode("overwrite").option("path", location).saveAsTable(name)


def write_hive_text(df: DataFrame, path: str) -> None:
    """Write rows in Hive default text format (U+0001 separators, ``\\N`` for NULL)."""
    fields = [F.coalesce(F.col(c).cast("string"), F.lit("\\N")) for c in df.columns]
    df.select(F.concat_ws("\u0001", *fields).alias("value")).write.text(path)
