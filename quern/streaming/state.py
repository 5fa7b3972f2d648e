"""User-defined keyed state across micro-batches.

:func:`fold_by_key` applies a caller's fold to each key's new rows and the key's stored
state, keeping the state in the query checkpoint.  A key's rows of one micro-batch
reach the fold as an iterator of Arrow-sized pandas chunks, so memory stays bounded
even for a very active key.  With a function that merges two states, every task folds its own
rows first and only states are shuffled, so a very active key is not the work of one task.
Use built-in aggregates instead when the fold is a sum, count, min/max or max_by.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from quern.streaming.sinks import batch_folder_writer, read_batches, start_foreach_batch

Fold = Callable[[tuple, tuple | None, pd.DataFrame], tuple]
HELD_KEYS = 100_000


def fold_by_key(
    stream: DataFrame,
    key: str,
    fold: Fold,
    state_schema: T.StructType,
    output_schema: T.StructType,
    to_output: Callable[[tuple, tuple], tuple],
    merge: Callable[[tuple, tuple], tuple] | None = None,
) -> DataFrame:
    """Streaming DataFrame of ``output_schema``: for every key with new rows in a batch,
    ``to_output(key, state)`` after folding the rows into the state.

    ``fold(key, state_or_None, chunk) -> new_state`` is called once per chunk of the
    key's new rows; states are tuples matching ``state_schema``.  ``merge(state, state)``, if given,
    must give the state of both states' rows together.
    """

    def fold_ahead(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict = {}
        states = lambda: pd.DataFrame([(k, *s) for k, s in held.items()], columns=[key, *state_schema.names])
        for chunk in chunks:
            for k, rows in chunk.groupby(key, sort=False):
                held[k] = fold((k,), held.get(k), rows)
            if len(held) > HELD_KEYS:
                yield states()
                held.clear()
        yield states()

    def merge_chunk(k: tuple, current: tuple | None, chunk: pd.DataFrame) -> tuple:
        for state in chunk[state_schema.names].itertuples(index=False, name=None):
            current = state if current is None else merge(current, state)
        return current

    def step(k: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterable[pd.DataFrame]:
        current = state.get if state.exists else None
        for chunk in chunks:
            current = (merge_chunk if merge else fold)(k, current, chunk)
        if current is not None:
            state.update(current)
            yield pd.DataFrame([to_output(k, current)], columns=output_schema.names)

    if merge:
        keyed = T.StructType([stream.schema[key], *state_schema.fields])
        stream = stream.filter(F.col(key).isNotNull()).mapInPandas(fold_ahead, keyed)
    return stream.groupBy(key).applyInPandasWithState(
        step, output_schema, state_schema, "update", GroupStateTimeout.NoTimeout
    )


# ----------------------------------------------------------------------------- example fold
FIRST_SEARCH_STATE = T.StructType(
    [T.StructField("first_msg_id", T.LongType()), T.StructField("first_term", T.StringType()), T.StructField("messages", T.LongType())]
)
FIRST_SEARCH_OUTPUT = T.StructType(
    [T.StructField("user", T.StringType()), T.StructField("first_term", T.StringType()), T.StructField("messages", T.LongType())]
)


def first_search_fold(key: tuple, state: tuple | None, chunk: pd.DataFrame) -> tuple:
    """State (first msg_id, its term, messages seen): the earliest delivered search of a
    user and how many search messages were delivered for them."""
    row = chunk.loc[chunk["msg_id"].idxmin()]
    first_id, first_term, n = state if state is not None else (None, None, 0)
    if first_id is None or int(row["msg_id"]) < first_id:
        first_id, first_term = int(row["msg_id"]), row["term"]
    return (first_id, first_term, n + len(chunk))


def first_search_of(a: tuple, b: tuple) -> tuple:
    """The state after the messages of both states."""
    return (*min(a, b)[:2], a[2] + b[2])


def start_first_search(searches: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None, partitions: int | None = None) -> StreamingQuery:
    from quern.functions.binding import bind_columns
    from quern.functions.text import field, nonempty, space_tokens

    bound = bind_columns(searches, ["msg_id"], _parts=space_tokens(F.col("line")))
    valid = bound.select("msg_id", field(F.col("_parts"), 0).alias("user"), field(F.col("_parts"), 1).alias("term")).filter(
        nonempty(F.col("user")) & nonempty(F.col("term"))
    )
    folded = fold_by_key(valid, "user", first_search_fold, FIRST_SEARCH_STATE, FIRST_SEARCH_OUTPUT, lambda k, s: (k[0], s[1], s[2]), merge=first_search_of)
    return start_foreach_batch(folded, batch_folder_writer(out_dir), checkpoint, output_mode="update", trigger=trigger, partitions=partitions)


def read_first_search(spark: SparkSession, out_dir: str) -> DataFrame:
    rows = read_batches(spark, out_dir, FIRST_SEARCH_OUTPUT)
    newest = F.max_by(F.struct("first_term", "messages"), "batch_id")
    return rows.groupBy("user").agg(newest.alias("_s")).select("user", "_s.first_term", "_s.messages")
