"""Prefix computations over an ordered table without a single-task window.

:func:`prior_max` gives each row the maximum of a value over all rows before it in a
numeric order (e.g. the latest event time delivered before a message).  Rows are cut
into buckets of at most ``bucket_size`` consecutive order values; a window inside each
bucket gives the running maximum there, and a small table of bucket maxima (one row
per bucket) gives each bucket the maximum of all earlier buckets.  No task ever holds
more than one bucket, however the data is skewed.

:func:`last_seen` and :func:`running_total` cut the sorted rows at range boundaries instead, which
suits any sort order.  A range holds its part of a group; one row per range tells the next
ranges what came before.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quern.session import run_dir

RANGE = "_q_range"


def prior_max(
    df: DataFrame,
    order: str,
    value: str,
    out: str,
    by: Sequence[str] = (),
    bucket_size: int = 1 << 20,
    maxima_from: DataFrame | None = None,
) -> DataFrame:
    """Add ``out``: the max of ``value`` over rows with a smaller ``order`` (within ``by``);
    NULL for the first row.  ``order`` must be a unique integer within each ``by`` group.

    ``maxima_from`` may supply the bucket maxima's input instead of ``df``: any table with
    the same (``by``, ``order``, ``value``) rows up to exact copies, such as ``df`` before
    its duplicates were removed.  A maximum ignores copies, so that branch then needs no
    de-duplication of its own and combines partially in every task.
    """
    bucket = F.floor(F.col(order) / F.lit(bucket_size)).alias("_q_bucket")
    keyed = df.select("*", bucket)
    inside = Window.partitionBy(*by, "_q_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    running = keyed.withColumn("_q_in", F.max(value).over(inside))
    source = keyed if maxima_from is None else maxima_from.select(*by, order, value, bucket)
    bucket_max = source.groupBy(*by, "_q_bucket").agg(F.max(value).alias("_q_bmax"))
    earlier = Window.partitionBy(*by).orderBy("_q_bucket").rowsBetween(Window.unboundedPreceding, -1)
    prefix = bucket_max.select(*by, "_q_bucket", F.max("_q_bmax").over(earlier).alias("_q_pre"))
    same = running["_q_bucket"] == prefix["_q_bucket"]
    for b in by:  # NULL is a group like any other
        same &= running[b].eqNullSafe(prefix[b])
    joined = running.join(prefix, same)
    return joined.select(*[running[c] for c in df.columns], F.greatest("_q_in", "_q_pre").alias(out))


def in_ranges(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """``df`` sorted by ``order`` (ascending) into ranges of similar size, numbered in column ``_q_range``.

    The rows are stored, so that later steps see the same ranges even if executors are lost.
    Rows equal in all of ``order`` share a range."""
    folder = run_dir(df.sparkSession, "ranges")
    ranged = df.orderBy(*order).withColumn(RANGE, F.spark_partition_id())
    ranged.write.parquet(folder)
    return df.sparkSession.read.schema(ranged.schema).parquet(folder)


def last_seen(df: DataFrame, by: Sequence[str], order: Sequence[str], value: str, out: str, itself: bool = True) -> DataFrame:
    """Add ``out``: the last ``value`` that is not NULL, within the ``by`` group and in ``order``, up to
    the row itself (or, without ``itself``, before it), however far back; NULL if there is none.

    Rows equal in ``by`` and ``order`` may take either's value.  A group of any size is spread over
    many tasks: only a group that began in an earlier range needs a value from there, so what is
    handed on is one row per range at most.
    """
    ranged = in_ranges(df, [*by, *order])
    inside = Window.partitionBy(*by, RANGE).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0 if itself else -1)
    filled = ranged.withColumn("_q_in", F.last(value, ignorenulls=True).over(inside))

    place = F.when(F.col(value).isNotNull(), F.struct(*order))
    ends = ranged.groupBy(*by, RANGE).agg(F.max_by(value, place).alias("_q_end"))
    earlier = Window.partitionBy(*by).orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    handed = ends.withColumn("_q_before", F.last("_q_end", ignorenulls=True).over(earlier)).filter("_q_before IS NOT NULL")
    handed = handed.select(F.col(RANGE).alias("_r_range"), *[F.col(b).alias(f"_r_{b}") for b in by], "_q_before")
    same = filled[RANGE] == handed["_r_range"]
    for b in by:  # NULL is a group like any other
        same &= filled[b].eqNullSafe(handed[f"_r_{b}"])
    joined = filled.join(F.broadcast(handed), same, "left")
    return joined.select(*[filled[c] for c in df.columns], F.coalesce("_q_in", "_q_before").alias(out))


def running_total(df: DataFrame, order: str, value: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over all rows up to this one by ``order``, which must be unique."""
    ranged = in_ranges(df, [order])
    inside = Window.partitionBy(RANGE).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    sums = ranged.groupBy(RANGE).agg(F.sum(value).alias("_q_sum"))  # one row per range
    before = sums.select(RANGE, F.coalesce(F.sum("_q_sum").over(earlier), F.lit(0)).alias("_q_before"))
    joined = ranged.withColumn("_q_in", F.sum(value).over(inside)).join(F.broadcast(before), RANGE)
    return joined.select(*df.columns, (F.col("_q_in") + F.col("_q_before")).alias(out))
