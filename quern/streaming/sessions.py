"""Activity sessions: a user's events belong to one session while each follows the
previous one by less than ``gap``; a session spans [first event, last event + gap).

Built on ``session_window`` with a watermark: a session is emitted once the watermark
passes its end, and its state is then dropped.  Sessions of one user merge partially
within each task before the shuffle, so a very active user does not pile up in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quern.streaming.sinks import batch_folder_writer, start_foreach_batch

#: Session option: merge a task's sessions of one user before the shuffle.
MERGE_FIRST = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"


def sessions(
    stream: DataFrame,
    user: Column,
    counted: Column,
    ts: str = "event_ts",
    gap: str = "30 minutes",
    delay: str = "6 hours",
    dedup_key: str = "msg_id",
) -> DataFrame:
    """Streaming sessions per user: ``session`` (start, end), ``user``, ``events``.

    Rows where ``counted`` is false are dropped after they have advanced event time; rows repeating ``dedup_key`` at the same event time count once.
    """
    marked = stream.withWatermark(ts, delay).dropDuplicates([dedup_key, ts])
    keyed = marked.filter(counted).select(ts, user.alias("user"))
    return keyed.groupBy(F.session_window(ts, gap).alias("session"), "user").agg(F.count(F.lit(1)).alias("events"))


def closed_sessions(batch: DataFrame) -> DataFrame:
    return batch.filter(F.col("user").isNotNull()).select(
        "user", F.col("session.start").alias("session_start"), F.col("session.end").alias("session_end"), "events"
    )


def start_sessions(counts: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None, partitions: int | None = None) -> StreamingQuery:
    """Write every session once it is closed.  Each task merges its own sessions first."""
    spark = counts.sparkSession
    before = spark.conf.get(MERGE_FIRST)
    spark.conf.set(MERGE_FIRST, "true")
    try:
        return start_foreach_batch(counts, batch_folder_writer(out_dir, lambda b, _: closed_sessions(b)), checkpoint, trigger=trigger, partitions=partitions)
    finally:
        spark.conf.set(MERGE_FIRST, before)
