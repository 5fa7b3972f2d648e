import hashlib
import math

import numpy as np
import pytest

from quern.llm import clusters, jobs


def plain_k_means(vectors, centroids, rounds):
    """Every distance in every round, with Python's whole numbers."""
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids))[::-1]
    for _ in range(rounds):
        groups = {}
        for v in vectors:
            groups.setdefault(nearest(v)[0], []).append(v)
        centroids = [[sum(x) // len(groups[i]) for x in zip(*groups[i])] if i in groups else c for i, c in enumerate(centroids)]
    return [nearest(v) for v in vectors], centroids


@pytest.mark.parametrize("scale", [3, 300, 1 << 26])
def test_bounds_change_nothing(spark, scale):
    rng = np.random.default_rng(scale)
    middles = rng.integers(-scale, scale, (6, 5))
    vectors = (middles[rng.integers(0, 6, 400)] + rng.integers(-scale // 3, scale // 3 + 1, (400, 5))).tolist()
    vectors += vectors[:40] + [vectors[0]] * 50
    start = vectors[:7] + [vectors[3], [9 * scale] * 5]  # an equal one, and one that gets no vector
    table = spark.createDataFrame([(i if i % 9 else None, v) for i, v in enumerate(vectors)], "id bigint, vector array<bigint>")
    found, centroids = clusters.k_means(table, start, 5)
    want, final = plain_k_means(vectors, start, 5)
    assert centroids == final
    assert sorted((r["cluster"], r["distance"]) for r in found.collect()) == sorted(want)
    assert {r["id"]: (r["cluster"], r["distance"]) for r in found.filter("id IS NOT NULL").collect()} == {i: w for i, w in enumerate(want) if i % 9}


def test_bounds_save_comparisons():
    """Of well separated vectors, none is compared with all centroids again once these rest."""
    rng = np.random.default_rng(1)
    vectors = np.repeat(np.eye(4, dtype=np.int64) * 1000, 50, axis=0) + rng.integers(-20, 20, (200, 4))
    history = np.array([vectors[::50], vectors.reshape(4, 50, 4).mean(axis=1).astype(int)])
    first = clusters.assign(vectors, None, history[0], clusters.drifts(history[:1]))
    second = clusters.assign(vectors, first, history[1], clusters.drifts(history))
    assert (second[3] == 0).all() and (second[0] == np.repeat(range(4), 50)).all()


def test_drift_is_measured_in_a_straight_line():
    there_and_back = np.array([[[0, 0], [0, 0]], [[0, 0], [30, 40]], [[0, 0], [3, 4]]])
    assert clusters.drifts(there_and_back).tolist() == [[5, 0], [45, 0], [0, 0]]


def test_job_reports_every_usable_vector(spark, tmp_path):
    rng = np.random.default_rng(5)
    rows = [(i, [float(x) for x in rng.normal(0, 0.2, 4)]) for i in range(90)]
    rows += [(90, rows[0][1]), (90, rows[1][1]), (100, None), (101, []), (102, [0.1] * 5), (103, [0.1, None, 0.1, 0.1]), (104, [math.nan] * 4), (105, [math.inf] * 4)]
    spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = jobs.vector_clusters(spark, str(tmp_path), k=6, rounds=5, size=4).collect()
    vectors = [(i, [math.floor(256 * float(np.float32(x))) for x in v]) for i, v in rows[:92]]
    start = sorted((hashlib.sha256(f"2:{i}".encode()).hexdigest(), v) for i, v in vectors)[:6]
    want, final = plain_k_means([v for _, v in vectors], [v for _, v in start], 5)
    inertia = [sum(d for c, d in want if c == k) for k in range(6)]
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in final]
    assert sorted(map(tuple, got)) == sorted((i, c, d, inertia[c], sum(inertia), digest[c]) for (i, _), (c, d) in zip(vectors, want))


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "vec_id bigint, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    assert jobs.vector_clusters(spark, str(tmp_path)).collect() == []
