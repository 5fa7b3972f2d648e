"""Shuffling a table into shards with a keyed permutation of its row numbers.

Every row gets a global row number in a fixed order.  A Feistel network permutes the
numbers 0 .. n-1 (values that land outside are permuted again until they fall inside,
"cycle walking"), and the permuted number gives the row's shard and its slot there by
division.  Nothing is drawn at random while the job runs: the same rows and seed always
give the same shards, and :func:`permuted` alone tells where row i of n went.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quern.operators.ranking import number_rows

ROUNDS = 6


def _mixed(x: np.ndarray, key: int) -> np.ndarray:
    """Scramble 64-bit values with ``key`` (multiply and xor-shift steps)."""
    x = (x + np.uint64(key)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def permuted(numbers: np.ndarray, n: int, seed: int) -> np.ndarray:
    """Where the permutation of 0 .. n-1 keyed by ``seed`` sends ``numbers``."""
    half = max(1, (max(n - 1, 1).bit_length() + 1) // 2)
    bits, mask = np.uint64(half), np.uint64((1 << half) - 1)
    out = np.asarray(numbers, dtype=np.uint64).copy()
    outside = np.arange(len(out))
    while len(outside):
        left, right = out[outside] >> bits, out[outside] & mask
        for k in range(ROUNDS):
            left, right = right, left ^ (_mixed(right, seed * ROUNDS + k + 1) & mask)
        out[outside] = (left << bits) | right
        outside = outside[out[outside] >= np.uint64(n)]
    return out.astype(np.int64)


def shard_rows(docs: DataFrame, shards: int, seed: int = 0, order: Sequence[Column] | None = None) -> DataFrame:
    """Add ``shard`` (0 .. shards-1) and ``slot`` (0, 1, ... without gaps) to every row.

    Shard sizes differ by one row at most.  Rows are numbered in ``order`` (default:
    ``doc_id``, NULLs first), ties by a hash of the whole row, so only rows that are
    equal in every column can swap places between runs.  An empty table stays empty.
    Existing columns named ``shard`` or ``slot`` are replaced.
    """
    docs = docs.drop("shard", "slot")
    order = order or [F.col("doc_id").asc_nulls_first()]
    numbered = number_rows(docs, [*order, F.xxhash64(*docs.columns)], name="_q_row")
    n = numbered.count()

    @F.pandas_udf("bigint")
    def place(rows: pd.Series) -> pd.Series:
        return pd.Series(permuted(rows.to_numpy() - 1, n, seed))

    placed = numbered.withColumn("_q_place", place("_q_row"))
    return placed.select(
        *docs.columns,
        (F.col("_q_place") % shards).cast("int").alias("shard"),
        F.floor(F.col("_q_place") / shards).cast("bigint").alias("slot"),
    )
