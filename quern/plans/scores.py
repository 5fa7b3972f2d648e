"""Jobs over the JSON Lines score file: typed parsing, schema inference and save modes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quern.functions.records import with_json
from quern.session import run_dir
from quern.sources.files import parse_json_columns, read_json_variant, write_json, write_parquet
from quern.sources.tables import read_table

# DuckDB: every score line parsed with schema (name STRING, score BIGINT).
PARSED_SCORES_SQL = """
SELECT line_no,
       CASE WHEN ok AND json_type(json, '$.name') = 'VARCHAR' THEN json_extract_string(json, '$.name') END AS name,
       CASE WHEN ok AND json_type(json, '$.score') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(json, '$.score') AS BIGINT) END AS score
FROM (SELECT line_no, j AS json, coalesce(json_type(j) = 'OBJECT', false) AS ok
      FROM (SELECT line_no, CASE WHEN json_valid(json) THEN json END AS j FROM score_json))
"""
OBJECT_SCORES_SQL = f"""
SELECT p.line_no, p.name, p.score FROM ({PARSED_SCORES_SQL}) p JOIN score_json s USING (line_no)
WHERE json_type(CASE WHEN json_valid(s.json) THEN s.json END) = 'OBJECT'
"""
NAME_SCORE_SQL = f"SELECT name, score FROM ({OBJECT_SCORES_SQL})"
APPENDED_TWICE_SQL = f"SELECT line_no, name, score, CAST(2 AS BIGINT) AS copies FROM ({OBJECT_SCORES_SQL})"

NAME_SCORE_SCHEMA = T.StructType([T.StructField("name", T.StringType()), T.StructField("score", T.LongType())])


def score_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "score_json")


def parse_json_strings(spark: SparkSession, base_dir: str, schema: T.StructType = NAME_SCORE_SCHEMA) -> DataFrame:
    """Every line with its JSON text turned into typed columns of ``schema``; values of
    the wrong JSON type, and lines that are not JSON objects, give NULL."""
    return parse_json_columns(score_lines(spark, base_dir), ["line_no"], "json", schema)


def object_scores(lines: DataFrame) -> DataFrame:
    """``line_no, name, score`` for lines that are JSON objects; others are dropped."""
    from quern.functions.records import score_records

    return score_records(lines).filter("is_object").select("line_no", "name", "score")


def score_json_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """Infer the schema of the JSON score lines as one mergeable aggregate over all
    lines: ``schema`` (type conflicts merge to VARIANT), ``lines`` read and
    ``objects``, the lines that are JSON objects."""
    v = F.col("v")
    return with_json(score_lines(spark, base_dir), [], "json", "v").agg(
        F.schema_of_variant_agg(v).alias("schema"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.schema_of_variant(v).startswith("OBJECT<"), 1)).alias("objects"),
    )


def typed_scores_from_variant(raw: DataFrame, col: str = "v", score_type: str = "bigint") -> DataFrame:
    """``name, score`` from JSON records read as one VARIANT column; records that are
    not objects are dropped, values of the wrong JSON type (or out of ``score_type``'s
    range) become NULL."""
    v = F.col(col)
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT<"), F.lit(False))
    name = F.when(F.schema_of_variant(F.variant_get(v, "$.name", "variant")) == "STRING", F.variant_get(v, "$.name", "string"))
    score = F.when(F.schema_of_variant(F.variant_get(v, "$.score", "variant")) == "BIGINT", F.try_variant_get(v, "$.score", score_type))
    return raw.filter(is_object).select(name.alias("name"), score.alias("score"))


def convert_json_to_parquet(spark: SparkSession, json_path: str, out_dir: str, dst_format: str = "parquet") -> DataFrame:
    """Load JSON Lines, keep ``name, score`` and save by format name."""
    typed_scores_from_variant(read_json_variant(spark, json_path)).write.format(dst_format).save(out_dir)
    return spark.read.format(dst_format).load(out_dir).select("name", "score")


def overwrite_json(df: DataFrame, out_dir: str) -> None:
    """Replace whatever ``out_dir`` holds with ``df`` as JSON Lines."""
    write_json(df, out_dir, mode="overwrite")


def read_name_scores_json(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(NAME_SCORE_SCHEMA).json(out_dir).select("name", "score")


def append_parquet(df: DataFrame, out_dir: str) -> None:
    """Add ``df`` to ``out_dir`` as new files, leaving earlier files untouched."""
    write_parquet(df, out_dir, mode="append")


def append_save_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append the parsed scores to an empty folder twice and report, per line, how many
    copies the folder then holds (two, since append never replaces)."""
    out = run_dir(spark, "scores_appended")
    parsed = object_scores(score_lines(spark, base_dir))
    append_parquet(parsed, out)
    append_parquet(parsed, out)
    back = spark.read.parquet(out)
    return back.groupBy("line_no", "name", "score").agg(F.count(F.lit(1)).alias("copies"))
