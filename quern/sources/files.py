"""File sources and sinks: text, JSON Lines, Parquet and partitioned folders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quern.functions.binding import bind_columns
from quern.functions.records import with_json


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line (column ``value``); only a line feed ends a line."""
    return spark.read.text(path, lineSep="\n")


def write_text(df: DataFrame, path: str, mode: str | None = None) -> None:
    """Write a single string column as text lines into a folder of part files."""
    w = df.write if mode is None else df.write.mode(mode)
    w.text(path)


def read_json_variant(spark: SparkSession, path: str, col: str = "v") -> DataFrame:
    """Read JSON Lines keeping each record whole as one VARIANT column, so JSON types
    (string vs number vs fraction) can still be told apart.  Invalid lines give NULL."""
    return with_json(spark.read.text(path, lineSep="\n"), [], "value", col)


def write_json(df: DataFrame, path: str, mode: str | None = None) -> None:
    """Write JSON Lines.  With no mode an existing target is an error."""
    w = df.write if mode is None else df.write.mode(mode)
    w.format("json").save(path)


def write_parquet(df: DataFrame, path: str, mode: str | None = None, partition_by: list[str] | None = None) -> None:
    w = df.write if mode is None else df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.format("parquet").save(path)


def read_merged_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet files with different columns as one table; missing columns are NULL."""
    return spark.read.option("mergeSchema", "true").parquet(path)


def read_partitioned(
    spark: SparkSession, root: str, schema: T.StructType | None = None, leaf: str | None = None
) -> DataFrame:
    """Read a ``key=value`` folder tree with the keys as columns.

    Give ``schema`` (including the partition columns) to fix their types; give ``leaf``
    to read a single sub-folder while still taking the keys from the path below ``root``.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    if leaf is None:
        return reader.parquet(root)
    return reader.option("basePath", root).parquet(leaf)


# JSON types reported by schema_of_variant that fit each Spark type family.
_JSON_TYPES = {
    "string": ["STRING"],
    "integral": ["BIGINT"],
    "fractional": ["BIGINT", "DOUBLE", "FLOAT"],
    "boolean": ["BOOLEAN"],
}


def _family(dtype: T.DataType) -> str | None:
    if isinstance(dtype, T.StringType):
        return "string"
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return "integral"
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return "fractional"
    if isinstance(dtype, T.BooleanType):
        return "boolean"
    return None


def parse_json_columns(df: DataFrame, keep: list[str], json_col: str, schema: T.StructType) -> DataFrame:
    """``keep`` columns plus the typed fields of ``json_col`` (see :func:`json_to_columns`),
    parsing each row's JSON once."""
    bound = with_json(df, keep, json_col, "_json_v")
    return bind_columns(bound, keep, **{f.name: c for f, c in zip(schema.fields, json_to_columns(F.col("_json_v"), schema, parsed=True))})


def json_to_columns(json: Column, schema: T.StructType, parsed: bool = False) -> list[Column]:
    """Typed top-level fields of a JSON object held as text.

    A field is kept only when its JSON type fits the declared type (a quoted number is
    not an integer, ``80.0`` is not an integer, a number is not a string) and its value is
    in range; otherwise, and for text that is not a JSON object, it is NULL.
    """
    v = json if parsed else F.try_parse_json(json)
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT<"), F.lit(False))
    cols = []
    for f in schema.fields:
        path = f"$.{f.name}"
        value = F.try_variant_get(v, path, f.dataType.simpleString())
        fam = _family(f.dataType)
        if fam is not None:
            jtype = F.schema_of_variant(F.variant_get(v, path, "variant"))
            value = F.when(jtype.isin(*_JSON_TYPES[fam]) | jtype.startswith("DECIMAL(") & F.lit(fam == "fractional"), value)
        cols.append(F.when(is_object, value).alias(f.name))
    return cols


def infer_json_schema(spark: SparkSession, path: str, sampling_ratio: float = 1.0) -> T.StructType:
    """The schema Spark's JSON reader infers for the JSON Lines under ``path``: fields
    sorted by name, integers as BIGINT, conflicting types widened (to STRING at worst).
    Inference runs as a distributed aggregation over the files."""
    return spark.read.option("samplingRatio", sampling_ratio).json(path).schema
