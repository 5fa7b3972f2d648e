"""Running callers' own Python logic on Spark, on the fast paths available for it.

* :func:`map_rows` / :func:`filter_rows` run a per-row function as an Arrow-batched
  Python UDF (rows move in columnar batches, not one pickle per row).
* :func:`flat_map_rows` turns each row into any number of rows in Arrow batches.
* :func:`reduce_values` reduces with an associative, commutative function: each task
  first folds its own rows per key, so the shuffle moves at most one value per key per
  task and no key's values are ever gathered in one place.
* :func:`for_each_partition` runs a side effect once per partition on the executors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: Partial results that a task of :func:`reduce_values` holds at most.
HELD_KEYS = 100_000


def map_rows(df: DataFrame, fn: Callable, return_type: T.DataType | str, cols: Sequence[str], out: str) -> DataFrame:
    """Add column ``out`` = ``fn(*row[cols])`` for every row."""
    udf = F.udf(fn, return_type, useArrow=True)
    return df.withColumn(out, udf(*[F.col(c) for c in cols]))


def filter_rows(df: DataFrame, predicate: Callable[..., bool], cols: Sequence[str]) -> DataFrame:
    """Keep rows for which ``predicate(*row[cols])`` is true."""
    udf = F.udf(lambda *a: bool(predicate(*a)), T.BooleanType(), useArrow=True)
    return df.filter(udf(*[F.col(c) for c in cols]))


def flat_map_rows(
    df: DataFrame, fn: Callable[[dict], Iterable[tuple]], schema: T.StructType | str
) -> DataFrame:
    """Replace every row by the rows ``fn(row_as_dict)`` yields (zero or more)."""
    out_schema = schema if isinstance(schema, T.StructType) else T._parse_datatype_string(schema)
    names, kinds = out_schema.names, to_arrow_schema(out_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            produced = [dict(zip(names, r)) for rec in batch.to_pylist() for r in fn(rec)]
            yield pa.RecordBatch.from_pylist(produced, schema=kinds)

    return df.mapInArrow(run, out_schema)


def reduce_values(
    df: DataFrame, value: str, fn: Callable, value_type: T.DataType | str, key: str | None = None, out: str = "result"
) -> DataFrame:
    """Reduce ``value`` with ``fn`` (associative and commutative), per ``key`` or globally.

    Each task folds its rows per key and passes partial results on whenever it holds
    ``HELD_KEYS`` of them; those are shuffled on the key and folded again.  Without a key
    one value per task meets in a last task.  NULL values are skipped; a key whose values
    are all NULL is not reported; a NULL key is a key like any other.
    """
    vtype = value_type if isinstance(value_type, str) else value_type.simpleString()
    key_type = df.schema[key].dataType.simpleString() if key else "int"
    schema = T._parse_datatype_string(f"_key {key_type}, _value {vtype}")
    kinds = to_arrow_schema(schema)

    def folded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict = {}
        for batch in batches:
            for k, v in zip(batch["_key"].to_pylist(), batch["_value"].to_pylist()):
                if v is not None:
                    held[k] = fn(held[k], v) if k in held else v
            if len(held) >= HELD_KEYS:
                yield as_batch(held)
                held = {}
        yield as_batch(held)

    def as_batch(held: dict) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(x), t) for x, t in zip((held.keys(), held.values()), kinds.types)], schema=kinds)

    def merged(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches(list(folded(group.to_batches())), kinds)

    keys = F.col(key) if key else F.lit(0)
    partials = df.select(keys.alias("_key"), F.col(value).cast(vtype).alias("_value")).mapInArrow(folded, schema)
    if key:
        return partials.groupBy("_key").applyInArrow(merged, schema).select(F.col("_key").alias(key), F.col("_value").alias(out))
    return partials.repartition(1).mapInArrow(folded, schema).select(F.col("_value").alias(out))


def for_each_partition(df: DataFrame, fn: Callable[[Iterator], None]) -> None:
    """Run ``fn(rows)`` once per partition on the executors (a side effect; returns nothing)."""
    df.foreachPartition(fn)


def for_each_row(df: DataFrame, fn: Callable) -> None:
    """Run ``fn(row)`` for every row on the executors."""
    df.foreach(fn)
