"""Parsers that turn raw delimited or JSON lines into typed records.

Each parser keeps the row's ``line_no`` (or ``msg_id``) so that rejected rows can be
set aside and accepted rows traced back to their input.  All parsing is done with
built-in expressions; nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quern.functions.binding import bind_columns
from quern.functions.numbers import parse_integer
from quern.functions.text import field, nonempty, space_tokens, split_keep_leading, strip_control

STUDENT_HEADER = "id,name,age"


# --------------------------------------------------------------------------- students
def student_records(lines: DataFrame, line_col: str = "line", trim_name: bool = True) -> DataFrame:
    """Parse ``id,name,age`` lines.

    Empty lines and the header are skipped.  A line is split at every comma with
    trailing empty fields dropped and must then have exactly three fields; each field is
    stripped of characters up to U+0020 at both ends (the name only when ``trim_name``);
    id and age must be integers in INT range.  Returns every non-skipped row with
    columns ``line_no, line, id, name, age, accepted``.
    """
    line = F.col(line_col)
    kept = lines.filter((line != "") & (line != STUDENT_HEADER))
    bound = bind_columns(kept, ["line_no", F.col(line_col).alias("line")], _parts=split_keep_leading(line, ","))
    parts = F.col("_parts")
    id_text, name_text, age_text = (field(parts, i) for i in range(3))
    typed = bind_columns(
        bound,
        ["line_no", "line", "_parts"],
        _id=parse_integer(strip_control(id_text), "int"),
        _age=parse_integer(strip_control(age_text), "int"),
        _name=strip_control(name_text) if trim_name else name_text,
    )
    ok = (F.size("_parts") == 3) & F.col("_id").isNotNull() & F.col("_age").isNotNull()
    return typed.select(
        "line_no",
        "line",
        F.when(ok, F.col("_id")).alias("id"),
        F.when(ok, F.col("_name")).alias("name"),
        F.when(ok, F.col("_age")).alias("age"),
        F.coalesce(ok, F.lit(False)).alias("accepted"),
    )


def accepted_students(lines: DataFrame, trim_name: bool = True) -> DataFrame:
    """Accepted student rows: ``line_no, id, name, age``."""
    return (
        student_records(lines, trim_name=trim_name)
        .filter("accepted")
        .select("line_no", "id", "name", "age")
    )


# --------------------------------------------------------------------------- JSON scores
def _json_type(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.variant_get(v, path, "variant"))


def with_json(df: DataFrame, keep: list[str], json_col: str, name: str) -> DataFrame:
    """``keep`` plus ``name``, the VARIANT value of JSON text; NULL where it is not one JSON value.

    The parser ignores what follows a complete value.  Inside an array with a closing 0,
    trailing text breaks the array or shifts the 0, and both are noticed."""
    listed = bind_columns(df, [*keep], _list=F.try_parse_json(F.concat(F.lit("["), F.col(json_col), F.lit(",0]"))))
    item = lambda i: F.variant_get("_list", f"$[{i}]", "variant")
    alone = (F.schema_of_variant(item(1)) == "BIGINT") & item(2).isNull()
    return bind_columns(listed, [*keep], **{name: F.when(alone, item(0))})


def score_records(json_lines: DataFrame, json_col: str = "json", score_type: str = "bigint") -> DataFrame:
    """Parse ``{"name": ..., "score": ...}`` lines.

    ``name`` is kept only when it is a JSON string and ``score`` only when it is a JSON
    integer (no fraction, no quotes) that fits ``score_type``; otherwise they are NULL.
    Extra keys are ignored.  ``is_object`` is false for lines that are not valid JSON
    objects.  Returns ``line_no, name, score, is_object``.
    """
    bound = with_json(json_lines, ["line_no"], json_col, "_v")
    v = F.col("_v")
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT<"), F.lit(False))
    name = F.when(_json_type(v, "$.name") == "STRING", F.variant_get(v, "$.name", "string"))
    score = F.when(_json_type(v, "$.score") == "BIGINT", F.try_variant_get(v, "$.score", score_type))
    typed = bind_columns(bound, ["line_no"], is_object=is_object, _name=name, _score=score)
    return typed.select(
        "line_no",
        F.when(F.col("is_object"), F.col("_name")).alias("name"),
        F.when(F.col("is_object"), F.col("_score")).alias("score"),
        "is_object",
    )


def valid_scores(json_lines: DataFrame) -> DataFrame:
    """Scores usable for joining: a JSON object with a string name and an INT score."""
    return (
        score_records(json_lines, score_type="int")
        .filter(F.col("is_object") & F.col("name").isNotNull() & F.col("score").isNotNull())
        .select("line_no", "name", "score")
    )


# --------------------------------------------------------------------------- Hive text rows
HIVE_NULL = "\\N"
HIVE_SEP = "\\x01"  # regular expression for the U+0001 field separator


def hive_field(parts: Column, i: int) -> Column:
    """Field ``i`` of a Hive default-format row: missing or ``\\N`` is NULL."""
    v = field(parts, i)
    return F.when(v != HIVE_NULL, v)


def revenue_records(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse ``product\\x01category\\x01revenue`` rows: ``line_no, product, category, revenue``.

    Missing fields and ``\\N`` are NULL, extra fields are ignored, and revenue is BIGINT
    only when it is an optional minus sign and ASCII digits in range.
    """
    parts = F.split(F.col(line_col), HIVE_SEP)
    return lines.select(
        "line_no",
        hive_field(parts, 0).alias("product"),
        hive_field(parts, 1).alias("category"),
        parse_integer(hive_field(parts, 2), "bigint", allow_plus=False).alias("revenue"),
    )


# --------------------------------------------------------------------------- space-separated pairs
def class_score_records(lines: DataFrame, line_col: str = "line", strict: bool = False) -> DataFrame:
    """Valid ``class score`` lines: exactly two space-separated fields, score an INT.

    Returns ``line_no, class_name, score``; other lines are skipped, or with ``strict``
    the query fails on the first of them.
    """
    bound = bind_columns(lines, ["line_no"], _parts=space_tokens(F.col(line_col)))
    parts = F.col("_parts")
    typed = bind_columns(
        bound, ["line_no", "_parts"], _score=parse_integer(field(parts, 1), "int", allow_plus=False)
    )
    valid = (F.size("_parts") == 2) & F.col("_score").isNotNull()
    if strict:
        bad = F.concat(F.lit("malformed class score line "), F.col("line_no").cast("string"))
        typed = typed.withColumn("_score", F.when(valid, F.col("_score")).otherwise(F.raise_error(bad)))
    return typed.filter(valid).select(
        "line_no", field(F.col("_parts"), 0).alias("class_name"), F.col("_score").alias("score")
    )


# Two integers separated by exactly one space.
INT_PAIR = r"^-?[0-9]+ -?[0-9]+\z"


def int_pair_records(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Valid ``first second`` lines with both numbers in INT range: ``line_no, line, first, second``."""
    line = F.col(line_col)
    parts = F.split(line, " ")
    first = field(parts, 0).try_cast("int")
    second = field(parts, 1).try_cast("int")
    return (
        lines.filter(line.rlike(INT_PAIR))
        .select("line_no", line.alias("line"), first.alias("first"), second.alias("second"))
        .filter(F.col("first").isNotNull() & F.col("second").isNotNull())
    )


def number_records(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Every line with its BIGINT value, NULL where the line is not an exact integer."""
    return lines.select("line_no", parse_integer(F.col(line_col), "bigint").alias("value"))


def valid_numbers(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Lines that convert to BIGINT: ``line_no, value``."""
    return number_records(lines, line_col).filter(F.col("value").isNotNull())


# --------------------------------------------------------------------------- log messages
def log_fields(logs: DataFrame, names: list[str], line_col: str = "line") -> DataFrame:
    """Split each log message into named space-separated fields (missing fields are NULL).

    Keeps ``msg_id`` and ``event_ts`` and adds one column per name.
    """
    bound = bind_columns(logs, ["msg_id", "event_ts"], _parts=space_tokens(F.col(line_col)))
    return bound.select("msg_id", "event_ts", *[field(F.col("_parts"), i).alias(n) for i, n in enumerate(names)])


def product_clicks(logs: DataFrame) -> DataFrame:
    """``user product category`` messages with all three fields present: msg_id, event_ts, user, product, category."""
    parsed = log_fields(logs, ["user", "product", "category"])
    return parsed.filter(nonempty(F.col("user")) & nonempty(F.col("product")) & nonempty(F.col("category")))


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
