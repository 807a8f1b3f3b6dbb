"""Clusters against plain k-means over Python integers, on vectors made up for the test."""

import hashlib
import random

from rollcall.llm import clustering, queries


def plain(points, centroids, rounds):
    def near(p):
        return min((sum((a - b) ** 2 for a, b in zip(p, c)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        members = [[] for _ in centroids]
        for p in points:
            members[near(p)[1]].append(p)
        centroids = [[sum(x) // len(m) for x in zip(*m)] if m else c for c, m in zip(centroids, members)]
    return [near(p) for p in points], centroids


def test_equals_plain_k_means_with_ties_and_equal_centroids(spark):
    r = random.Random(5)
    points = [[r.randint(-4, 4) for _ in range(3)] for _ in range(700)]
    for k, rounds in ((1, 2), (2, 3), (9, 0), (20, 4)):
        start = points[:k - 1] + [points[0]] if k > 1 else points[:1]  # the last one repeats the first
        rows = [(i, p) for i, p in enumerate(points)]
        got, centroids = clustering.clustered(spark.createDataFrame(rows, "vec_id long, point array<int>"), start, rounds)
        want, want_centroids = plain(points, [list(c) for c in start], rounds)
        assert centroids == want_centroids
        assert {r.vec_id: (r.distance, r.cluster) for r in got.collect()} == dict(enumerate(want))


def test_report_leaves_out_odd_vectors(spark, scratch):
    r = random.Random(6)
    good = [[r.uniform(-1, 1) for _ in range(64)] for _ in range(90)] + [[1e30] * 64, [-1e30] * 64]
    odd = [None, [], [0.5] * 63, [None] + [0.5] * 63, [float("nan")] + [0.5] * 63, [float("inf")] * 64]
    rows = [(i, v, 1) for i, v in enumerate(good + odd)] + [(None, good[0], 1), (3, good[3], 1)]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>, distance int").write.parquet(
        f"{scratch}/embeddings.parquet")
    got = queries.embedding_clusters(spark, scratch).collect()
    assert len(got) == len(good) + 2 and all(0 <= x.cluster < 16 and x.distance >= 0 for x in got)
    whole = [(i, [int(x * 64 // 1) for x in v]) for i, v, _ in rows[:90]]
    spark.createDataFrame([(i, good[i], 1) for i, _ in whole], "vec_id long, embedding array<double>, label int").write.parquet(
        f"{scratch}/clean/embeddings.parquet")
    start = sorted(whole, key=lambda x: hashlib.sha256(f"1:{x[0]}".encode()).hexdigest())[:16]
    want, centroids = plain([p for _, p in whole], [p for _, p in start], 3)
    total = sum(d for d, _ in want)
    for row in queries.embedding_clusters(spark, f"{scratch}/clean").collect():
        distance, cluster = want[row.vec_id]
        assert (row.cluster, row.distance, row.inertia) == (cluster, distance, total)
        assert row.cluster_inertia == sum(d for d, c in want if c == cluster)
        assert row.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[cluster])).encode()).hexdigest()


def test_empty_table(spark, scratch):
    spark.createDataFrame([], "vec_id long, embedding array<float>").write.parquet(f"{scratch}/embeddings.parquet")
    assert queries.embedding_clusters(spark, scratch).collect() == []
