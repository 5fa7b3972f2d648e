"""Sliding-window counts and per-window rankings on event time.

Windows are half-open, aligned to the Unix epoch, and a row falls into every window
that contains it (length/slide of them).  A watermark bounds the state: windows are
emitted once the watermark passes their end, and rows later than the watermark are
dropped.  Broker replays (same ``msg_id``) are removed with a watermark-bounded
de-duplication before counting.

Overlapping windows are put together from slices that do not overlap: a message is counted
once, in its slice, and only the counts of closed slices are repeated for each window.  While
late messages are awaited, the state holds slices, not every window over them.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quern.operators.ranking import top_n_per_group
from quern.streaming.sinks import batch_folder_writer, start_foreach_batch


def windowed_counts(
    stream: DataFrame,
    keys: dict[str, Column],
    counted: Column,
    ts: str = "event_ts",
    length: str = "60 seconds",
    slide: str = "10 seconds",
    delay: str = "6 hours",
    dedup_key: str = "msg_id",
    count_col: str = "n",
) -> DataFrame:
    """Streaming counts per window and key.

    ``keys`` maps output names to expressions over the stream; rows where ``counted`` is
    false get NULL keys, are aggregated into NULL groups and never reported, but still
    advance event time.  Rows repeating ``dedup_key`` at the same event time count once.
    """
    whole, step = (pd.Timedelta(text) // pd.Timedelta(microseconds=1) for text in (length, slide))
    part = math.gcd(whole, step)  # the longest slice that all windows begin and end on
    marked = stream.withWatermark(ts, delay).dropDuplicates([dedup_key, ts])
    keyed = marked.select(
        F.window(ts, f"{part} microseconds").alias("window"),
        *[F.when(counted, expr).alias(name) for name, expr in keys.items()],
    )
    slices = keyed.groupBy("window", *keys).agg(F.count(F.lit(1)).alias(count_col))
    if part == whole:
        return slices
    return slices.groupBy(F.window("window", length, slide).alias("window"), *keys).agg(F.sum(count_col).alias(count_col))


def closed_windows(batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Flatten the window bounds and drop the NULL (not counted) groups."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return batch.filter(cond).select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), *batch.columns[1:]
    )


def start_window_counts(counts: DataFrame, keys: Sequence[str], out_dir: str, checkpoint: str, trigger: dict | None = None, partitions: int | None = None) -> StreamingQuery:
    """Write every window's counts once the window is complete."""
    return start_foreach_batch(counts, batch_folder_writer(out_dir, lambda b, _: closed_windows(b, keys)), checkpoint, trigger=trigger, partitions=partitions)


def start_window_top_n(
    counts: DataFrame,
    keys: Sequence[str],
    group_keys: Sequence[str],
    rank_key: str,
    n: int,
    out_dir: str,
    checkpoint: str,
    count_col: str = "n",
    trigger: dict | None = None, partitions: int | None = None,
) -> StreamingQuery:
    """Rank ``rank_key`` values by count within each window (and ``group_keys``), keeping
    ranks 1..n, once the window is complete.

    In append mode a window's rows all arrive in the one micro-batch in which it closes,
    so ranking inside ``foreachBatch`` sees each window whole.
    """

    def rank(batch: DataFrame, _: int) -> DataFrame:
        flat = closed_windows(batch, keys)
        order = [F.col(count_col).desc(), F.col(rank_key).asc()]
        return top_n_per_group(flat, ["window_start", "window_end", *group_keys], order, n, rank_col="rank")

    return start_foreach_batch(counts, batch_folder_writer(out_dir, rank), checkpoint, trigger=trigger, partitions=partitions)
