"""Streaming word counts: per arrival batch, running totals, and broker messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from quern.functions.text import space_tokens
from quern.streaming.sinks import batch_folder_writer, read_batches, start_foreach_batch

BATCH_COUNTS_SCHEMA = T.StructType(
    [T.StructField("batch_ts", T.TimestampType()), T.StructField("word", T.StringType()), T.StructField("count", T.LongType())]
)
WORD_COUNTS_SCHEMA = T.StructType([T.StructField("word", T.StringType()), T.StructField("count", T.LongType())])


def words_of(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    return lines.select(*keep, F.explode(space_tokens(F.col(line_col))).alias("word"))


# ----------------------------------------------------------------------------- per-batch counts
def batch_word_counts(batch: DataFrame) -> DataFrame:
    """Counts per arrival batch and word within one micro-batch (no state across batches)."""
    return words_of(batch, keep=("batch_ts",)).groupBy("batch_ts", "word").agg(F.count(F.lit(1)).alias("count"))


def start_batch_word_count(lines: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None, partitions: int | None = None) -> StreamingQuery:
    """Count words of each arriving batch of files; counts start again with every batch."""
    return start_foreach_batch(lines, batch_folder_writer(out_dir, lambda b, _: batch_word_counts(b)), checkpoint, trigger=trigger, partitions=partitions)


def read_batch_word_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """``batch_ts, word, count`` over everything written (an arrival batch split across
    micro-batches is summed back together)."""
    rows = read_batches(spark, out_dir, BATCH_COUNTS_SCHEMA)
    return rows.groupBy("batch_ts", "word").agg(F.sum("count").cast("bigint").alias("count"))


# ----------------------------------------------------------------------------- running totals
def running_word_counts(lines: DataFrame) -> DataFrame:
    """Streaming aggregate: total occurrences of every word seen so far."""
    return words_of(lines).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def start_running_word_count(
    lines: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None, partitions: int | None = None, emit: str = "all"
) -> StreamingQuery:
    """Keep per-word totals in the checkpoint and write them after every batch.

    ``emit="all"`` writes the totals of every word seen so far (complete output) as the
    batch's snapshot.  ``emit="changed"`` writes only the words whose totals changed
    (update output), which keeps each batch's output proportional to its input when
    the vocabulary is very large.  Give :func:`read_running_word_count` the same ``emit``.
    """
    mode = {"all": "complete", "changed": "update"}[emit]
    return start_foreach_batch(running_word_counts(lines), batch_folder_writer(out_dir), checkpoint, output_mode=mode, trigger=trigger, partitions=partitions)


def read_running_word_count(spark: SparkSession, out_dir: str, emit: str = "all") -> DataFrame:
    """Current totals ``word, count`` of a stream started with the same ``emit``: the newest
    snapshot alone, or each word's value from the newest batch that changed it."""
    rows = read_batches(spark, out_dir, WORD_COUNTS_SCHEMA)
    if emit == "changed":
        return rows.groupBy("word").agg(F.max_by("count", "batch_id").alias("count"))
    newest = rows.agg(F.max("batch_id")).first()[0]
    return rows.filter(F.col("batch_id") == F.lit(newest)).select("word", "count")


def running_totals_per_batch(lines: DataFrame) -> DataFrame:
    """For each word of an arrival batch, its running total through that batch (update
    output: only words present in the batch are emitted)."""
    return words_of(lines, keep=("batch_ts",)).groupBy("word").agg(
        F.max("batch_ts").alias("batch_ts"), F.count(F.lit(1)).alias("count")
    ).select("batch_ts", "word", "count")


def start_running_totals_to_sink(lines: DataFrame, write_batch, checkpoint: str, trigger: dict | None = None, partitions: int | None = None) -> StreamingQuery:
    """Write running totals of the words of every batch with ``write_batch`` (for instance
    :func:`quern.streaming.sinks.jdbc_replace_batch_writer`, which makes retries replace
    their own rows).  Deliver one arrival batch per trigger (e.g. ``maxFilesPerTrigger``)
    for one row per arrival batch and word."""
    return start_foreach_batch(running_totals_per_batch(lines), write_batch, checkpoint, output_mode="update", trigger=trigger, partitions=partitions)


# ----------------------------------------------------------------------------- broker messages
def broker_lines(records: DataFrame) -> DataFrame:
    """Message values decoded as UTF-8 text (keys are ignored)."""
    return records.select(F.col("value").cast("string").alias("line"))


def start_broker_word_count(
    records: DataFrame, out_dir: str, checkpoint_root: str, group: str, trigger: dict | None = None, partitions: int | None = None
) -> StreamingQuery:
    """Count words in message values per micro-batch, as consumer ``group``: the group's
    checkpoint holds its read positions, so a restart resumes after the last batch."""

    def counts(batch: DataFrame, _: int) -> DataFrame:
        return words_of(broker_lines(batch)).groupBy("word").agg(F.count(F.lit(1)).alias("count"))

    return start_foreach_batch(records, batch_folder_writer(out_dir, counts), f"{checkpoint_root}/{group}", trigger=trigger, partitions=partitions)


def read_broker_word_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per word, the sum of its per-batch counts over all batches written."""
    rows = read_batches(spark, out_dir, WORD_COUNTS_SCHEMA)
    return rows.groupBy("word").agg(F.sum("count").cast("bigint").alias("count"))


def socket_lines(lines: DataFrame) -> DataFrame:
    """A socket stream (``value``, ``timestamp``) as ``line, batch_ts`` for the word
    counts above; each line's arrival time stands for its batch."""
    return lines.select(F.col("value").alias("line"), F.col("timestamp").alias("batch_ts"))


def word_count_to_database(
    lines: DataFrame, url: str, table: str, checkpoint: str, properties: dict | None = None, trigger: dict | None = None, partitions: int | None = None
) -> StreamingQuery:
    """Running word totals written to a database table after every batch; a batch that
    is re-run replaces its earlier rows (see ``jdbc_replace_batch_writer``)."""
    from quern.streaming.sinks import jdbc_replace_batch_writer

    return start_running_totals_to_sink(lines, jdbc_replace_batch_writer(url, table, properties), checkpoint, trigger=trigger, partitions=partitions)


def broker_word_count(
    spark: SparkSession, bootstrap_servers: str, topics: list[str], out_dir: str, checkpoint_root: str,
    group: str = "word-count", trigger: dict | None = None, partitions: int | None = None,
) -> StreamingQuery:
    """Word counts per micro-batch over message values read directly from broker topics
    (keys ignored), as consumer ``group``; restarting with the same ``checkpoint_root``
    and group resumes after the last processed offsets."""
    from quern.streaming.sources import broker_stream

    records = broker_stream(spark, bootstrap_servers, topics, group=group)
    return start_broker_word_count(records, out_dir, checkpoint_root, group, trigger=trigger, partitions=partitions)


def socket_word_count(
    spark: SparkSession, host: str, port: int, out_dir: str, checkpoint: str, trigger: dict | None = None, partitions: int | None = None
) -> StreamingQuery:
    """Word counts of each micro-batch of lines received from a TCP peer; counts start
    again in every batch.  (A socket source cannot replay data after a failure.)"""
    from quern.streaming.sources import socket_stream

    def counts(batch: DataFrame, _: int) -> DataFrame:
        return words_of(batch.select(F.col("value").alias("line"))).groupBy("word").agg(F.count(F.lit(1)).alias("count"))

    return start_foreach_batch(socket_stream(spark, host, port), batch_folder_writer(out_dir, counts), checkpoint, trigger=trigger, partitions=partitions)
