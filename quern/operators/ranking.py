"""Sorting, numbering and top-N operators.

* :func:`number_rows` gives every row its 1-based position in a total order, globally
  or within groups, without moving a whole group (or the whole table) into one task.
* :func:`top_n_per_group` keeps the first N rows of each group; Spark plans the
  ``row_number() <= n`` filter as a ``WindowGroupLimit`` on both sides of the shuffle,
  so a huge group ships at most N rows per map task.
* :func:`top_n_list` and :func:`top_n` build on those.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quern.session import run_dir


def _cols(cs: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cs]


def number_rows(
    df: DataFrame,
    order: Sequence[Column],
    by: Sequence[str] = (),
    name: str = "pos",
    dtype: str = "bigint",
) -> DataFrame:
    """Add column ``name``: each row's 1-based position in ``order`` within its ``by`` group.

    ``order`` must be a total order (end it with a unique column) for the result to be
    repeatable.  NULL group values form one group.

    How it scales: a range-partitioned sort spreads even a single hot group over many
    tasks; each row gets its partition and in-partition index; a small table of
    per-(partition, group) sizes gives every partition the number of rows of the same
    group that sort before it.  That table has at most (#partitions + #groups) rows and
    is broadcast without groups (one row per partition); with them, Spark picks the join by its size.  The sorted, indexed rows
    are written once as Parquet under the shared checkpoint folder (and the small offset
    table checkpointed there), so both uses read identical indexes even if executors are
    lost and tasks re-run.
    """
    spark = df.sparkSession
    folder = run_dir(spark, "row_numbers")
    part, idx, first, before = "_q_part", "_q_idx", "_q_first", "_q_before"
    by_cols = [F.col(b).asc_nulls_first() for b in by]
    df.orderBy(*by_cols, *order).select(
        "*", F.spark_partition_id().alias(part), F.monotonically_increasing_id().alias(idx)
    ).write.parquet(f"{folder}/rows")
    tagged = spark.read.parquet(f"{folder}/rows")
    sizes = tagged.groupBy(part, *by).agg(F.min(idx).alias(first), F.count(F.lit(1)).alias("_q_n"))
    earlier = Window.partitionBy(*by).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        part, *by, first, F.coalesce(F.sum("_q_n").over(earlier), F.lit(0)).alias(before)
    ).checkpoint(eager=True)
    right = offsets.select(
        F.col(part).alias("_r_part"), *[F.col(b).alias(f"_r_{b}") for b in by], first, before
    )
    cond = reduce(
        lambda a, b: a & b,
        [tagged[part] == right["_r_part"]] + [tagged[b].eqNullSafe(right[f"_r_{b}"]) for b in by],
    )
    joined = tagged.join(right if by else F.broadcast(right), cond, "inner")
    pos = (F.col(idx) - F.col(first) + F.col(before) + F.lit(1)).cast(dtype)
    return joined.select(*[tagged[c] for c in df.columns], pos.alias(name))


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[Column], n: int, rank_col: str | None = "rank"
) -> DataFrame:
    """The first ``n`` rows of each ``by`` group in ``order``; adds ``rank_col`` (INT) if given."""
    w = Window.partitionBy(*by).orderBy(*order)
    ranked = df.withColumn("_q_rn", F.row_number().over(w)).filter(F.col("_q_rn") <= n)
    if rank_col:
        return ranked.withColumn(rank_col, F.col("_q_rn").cast("int")).drop("_q_rn")
    return ranked.drop("_q_rn")


def top_n_list(df: DataFrame, key: str, value: str, n: int, out: str, pad: bool = True) -> DataFrame:
    """Per ``key``: its ``n`` largest ``value``s as a descending array, NULL-padded to ``n``.

    Repeated values each take a slot.  Only the ``n`` kept rows per group are gathered.
    """
    kept = top_n_per_group(df.select(key, value), [key], [F.col(value).desc()], n, rank_col=None)
    gathered = kept.groupBy(key).agg(F.sort_array(F.collect_list(value), asc=False).alias("_q_vals"))
    arr = F.col("_q_vals")
    if pad:
        arr = F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda i: F.get(F.col("_q_vals"), i))
    return gathered.select(key, arr.alias(out))


def top_n(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """The first ``n`` rows in ``order`` (planned as ``TakeOrderedAndProject``: a per-task
    top-N followed by a merge of at most n rows per task)."""
    return df.orderBy(*order).limit(n)
