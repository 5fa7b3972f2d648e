"""K-means over integer vectors, exact, with bounds that save most distance computations.

Every vector keeps the distance to its second nearest centroid and the round in which that was
measured.  The centroids of all rounds are retained, so a later round knows how far each has
moved *in a straight line* since then.  That distance, not the longer sum of the moves of each
round, is taken off the stored bound ("ns-bounds").  While a vector's own centroid is nearer than
what remains, no other can have become its nearest; all other vectors are compared with every
centroid again.

A round is one job: it writes every vector with its new state, and beside them the sums of
each task's vectors per cluster.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quern.llm.storage import stored

#: Distances computed at once.
CELLS = 1 << 21
STATE = "cluster int, distance bigint, bound double, since int"


def distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances of all ``vectors`` to all ``centroids``, exact."""
    most = int(max(np.abs(vectors).max(initial=0), np.abs(centroids).max(initial=0)))
    kind = float if 4 * vectors.shape[1] * most**2 < 1 << 53 else object  # no sum is rounded
    vectors, centroids = vectors.astype(kind), centroids.astype(kind)
    square = lambda x: (x * x).sum(axis=1)
    return (square(vectors)[:, None] + square(centroids)[None, :] - 2 * (vectors @ centroids.T)).astype(np.int64)


def drifts(history: np.ndarray) -> np.ndarray:
    """``[since, cluster]``: how far any *other* centroid is now from where it was in round ``since``."""
    moved = np.sqrt(((history[-1] - history).astype(float) ** 2).sum(axis=2))
    if moved.shape[1] == 1:
        return np.zeros_like(moved)
    second, most = np.sort(moved, axis=1)[:, -2:].T
    return np.where(np.arange(moved.shape[1]) == moved.argmax(axis=1)[:, None], second[:, None], most[:, None])


def assign(vectors: np.ndarray, state: tuple[np.ndarray, ...] | None, now: np.ndarray, drift: np.ndarray) -> tuple[np.ndarray, ...]:
    """Nearest centroid (the first among equals) of each vector, its squared distance, the distance
    to the second nearest or a bound below it, and the round in which that was measured.

    ``now`` are the centroids, ``drift`` is what :func:`drifts` gives, ``state`` what the last round gave."""
    n = len(vectors)
    if state is None:
        cluster, own, bound, since = np.zeros(n, np.int32), np.zeros(n, np.int64), np.full(n, -1.0), np.zeros(n, np.int32)
        doubtful = np.arange(n)
    else:
        cluster, _, bound, since = (x.copy() for x in state)
        own = np.zeros(n, np.int64)
        for c in np.unique(cluster):
            of_c = np.flatnonzero(cluster == c)
            own[of_c] = distances(vectors[of_c], now[c : c + 1])[:, 0]
        left = bound - drift[since, cluster]
        doubtful = np.flatnonzero(~(np.sqrt(own) < left - 1e-9 * (1 + bound)))  # never trust the last digits
    if len(doubtful):
        all_of_them = distances(vectors[doubtful], now)
        nearest = all_of_them.argmin(axis=1)
        rows = np.arange(len(doubtful))
        cluster[doubtful], own[doubtful] = nearest, all_of_them[rows, nearest]
        all_of_them[rows, nearest] = np.iinfo(np.int64).max
        bound[doubtful], since[doubtful] = np.sqrt(all_of_them.min(axis=1)), len(drift) - 1
    return cluster, own, bound, since


def _round(work: DataFrame, history: np.ndarray) -> DataFrame:
    """``work`` with each vector's new state.  The last row of each task has no vector but
    ``sums``: for each cluster its number of vectors, then their sum."""
    shared = work.sparkSession.sparkContext.broadcast(history)  # rounds x clusters x components
    first = len(history) == 1
    schema = pa.schema([("id", pa.int64()), ("vector", pa.list_(pa.int64())), ("cluster", pa.int32()), ("distance", pa.int64()), ("bound", pa.float64()), ("since", pa.int32()), ("sums", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        history = shared.value
        _, k, size = history.shape
        sums, drift, step = np.zeros((k, size + 1), np.int64), drifts(history), max(1, CELLS // k)
        for batch in (b.slice(at, step) for b in batches for at in range(0, b.num_rows, step)):
            vectors = batch["vector"].flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
            state = None if first else tuple(batch[c].to_numpy() for c in ("cluster", "distance", "bound", "since"))
            state = assign(vectors, state, history[-1], drift)
            for c in np.unique(state[0]):
                mine = vectors[state[0] == c]
                sums[c] += [len(mine), *mine.sum(axis=0)]
            columns = [batch["id"], batch["vector"], *map(pa.array, state), pa.nulls(len(vectors), schema.field("sums").type)]
            yield pa.record_batch(columns, schema=schema)
        if sums[:, 0].any():
            yield pa.record_batch([pa.nulls(1, f.type) for f in list(schema)[:-1]] + [pa.array([sums.ravel()], schema.field("sums").type)], schema=schema)

    return work.mapInArrow(run, f"id bigint, vector array<bigint>, {STATE}, sums array<bigint>")


def k_means(vectors: DataFrame, start: list[list[int]], rounds: int) -> tuple[DataFrame, list[list[int]]]:
    """Cluster ``vectors`` (``id bigint, vector array<bigint>``, no NULL vectors, all as long as those of ``start``).

    ``rounds`` times, every vector goes to the nearest centroid (equal distances: the first) and
    every centroid that has vectors moves to their mean, rounded down by component; then
    vectors are assigned once more.  Returns ``id, cluster, distance`` (squared) for every row,
    repeated and NULL ids included, and the final centroids.  Squared distances must fit 64
    bits.  Without vectors, or with no ``start``, the table is empty.
    """
    if not start:
        return vectors.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("bigint").alias("distance")).limit(0), []
    history = np.array([start], dtype=np.int64)
    work = vectors.select("id", "vector")
    for left in range(rounds, -1, -1):
        work = stored(_round(work, history), "clusters")
        if left:
            totals = work.filter("sums IS NOT NULL").select(F.posexplode("sums")).groupBy("pos").agg(F.sum(F.col("col").cast("decimal(38,0)")))
            sums = {r[0]: int(r[1]) for r in totals.collect()}  # one number for each component of each centroid
            size = history.shape[2]
            moved = history[-1].copy()
            for c in range(len(moved)):
                if n := sums.get(c * (size + 1), 0):
                    moved[c] = [sums[c * (size + 1) + i + 1] // n for i in range(size)]
            history = np.concatenate([history, moved[None]])
        work = work.filter("vector IS NOT NULL")
    return work.select("id", "cluster", "distance"), history[-1].tolist()


def whole_vectors(embeddings: DataFrame, size: int, scale: int, embedding: str = "embedding") -> DataFrame:
    """Add ``vector``: each component of ``embedding`` times ``scale``, rounded down.

    Only rows with exactly ``size`` components stay, none of them NULL or not finite."""
    numbers = F.col(embedding).cast("array<double>")
    finite = F.forall(numbers, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))  # NaN sorts above infinity
    return embeddings.filter((F.size(numbers) == size) & finite).withColumn("vector", F.transform(numbers, lambda x: F.floor(x * scale)))


def first_by_hash(vectors: DataFrame, k: int, seed: int, id_column: str) -> list[list[int]]:
    """The ``vector`` of the ``k`` rows whose ids have the smallest SHA-256 with ``seed``, in that
    order (equal ids: by vector, NULL ids last)."""
    turn: Column = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(id_column).cast("string")).cast("binary"), 256)
    return [list(r["vector"]) for r in vectors.orderBy(turn.asc_nulls_last(), "vector").limit(k).select("vector").collect()]
