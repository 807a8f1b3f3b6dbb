"""Exact k-means over whole-number vectors, pruned by bounds that each vector remembers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.session import new_run_dir
from rollcall.sources.state_store import remove

SLACK = 1e-9  # bounds are widened by this share, so that rounding never prunes a nearer centroid


def grid_points(vectors: DataFrame, dims: int = 64, scale: int = 64) -> DataFrame:
    """``vectors`` (vec_id, embedding) as (vec_id, point): components times ``scale``, rounded down.

    Vectors with another length, or with null or non-finite components, are
    left out. Components are held within a limit that keeps every squared
    distance inside a 64-bit integer: 2**27 for 64 components.
    """
    limit = float(1 << (62 - (dims - 1).bit_length()) // 2 - 1)
    whole = F.col("embedding").isNotNull() & (F.size("embedding") == dims) & F.forall(
        "embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(
        F.greatest(F.least(x.cast("double") * scale, F.lit(limit)), F.lit(-limit))).cast("int"))
    return vectors.where(F.coalesce(whole, F.lit(False))).select("vec_id", scaled.alias("point"))


class Centroids:
    """Centres with what the search needs of them: neighbours by distance, and how far each one moved."""

    def __init__(self, centres: list[list[int]], before: Centroids | None = None):
        self.at = np.array(centres, np.int64)
        k = len(centres)
        apart = np.sqrt(((self.at[:, None] - self.at[None]) ** 2).sum(2).astype(float))
        apart[np.arange(k), np.arange(k)] = -1  # each centre heads its own list
        self.neighbours = np.argsort(apart, axis=1, kind="stable")
        self.apart = np.take_along_axis(apart, self.neighbours, 1)
        self.half_gap = self.apart[:, 1] / 2 if k > 1 else np.full(k, np.inf)
        moved = np.zeros(k) if before is None else np.sqrt(((self.at - before.at) ** 2).sum(1).astype(float))
        self.moved = moved
        self.others_moved = np.array([np.delete(moved, i).max(initial=0) for i in range(k)])

    def squared(self, points: np.ndarray, number: np.ndarray) -> np.ndarray:
        return ((points - self.at[number]) ** 2).sum(1)

    def assign(self, points: np.ndarray, near: np.ndarray, second: np.ndarray, upper: np.ndarray,
               lower: np.ndarray) -> None:
        """Update each point's nearest and second-nearest centre and the bounds on their distances, in place.

        ``upper`` bounds the distance to the nearest centre, ``lower`` that to
        all others. Points whose bounds still prove their centre are skipped.
        Ties go to the smaller number.
        """
        upper += self.moved[near] * (1 + SLACK)
        lower -= self.others_moved[near] * (1 + SLACK)
        todo = np.flatnonzero(upper >= np.maximum(lower, self.half_gap[near] * (1 - SLACK)))
        if len(self.at) == 1 or not len(todo):
            return
        points, a, b = points[todo], near[todo], second[todo]
        da, db = self.squared(points, a), self.squared(points, b)
        swap = (db < da) | ((db == da) & (b < a))
        a, b, da, db = np.where(swap, b, a), np.where(swap, a, b), np.where(swap, db, da), np.where(swap, da, db)
        middle, other, reach = a.copy(), b.copy(), np.sqrt(da.astype(float))
        live = np.arange(len(todo))
        for rank in range(1, len(self.at)):
            # a centre outside the ball around the middle is farther than the second-nearest so far
            ball = (reach[live] + np.sqrt(db[live].astype(float))) * (1 + SLACK)
            live = live[self.apart[middle[live], rank] <= ball]
            if not len(live):
                break
            c = self.neighbours[middle[live], rank]
            at, c = live[c != other[live]], c[c != other[live]]
            d = self.squared(points[at], c)
            first = (d < da[at]) | ((d == da[at]) & (c < a[at]))
            b[at] = np.where(first, a[at], np.where(d < db[at], c, b[at]))
            db[at] = np.where(first, da[at], np.minimum(d, db[at]))
            a[at], da[at] = np.where(first, c, a[at]), np.where(first, d, da[at])
        near[todo], second[todo] = a, b
        upper[todo] = np.sqrt(da.astype(float)) * (1 + SLACK)
        lower[todo] = np.sqrt(db.astype(float)) * (1 - SLACK)


def _assigned(points: DataFrame, centroids: Centroids, first: bool) -> DataFrame:
    """Points with their centre, the remembered second one, both bounds and the squared distance."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            flat = batch.column("point").flatten()
            vectors = flat.to_numpy(zero_copy_only=False).astype(np.int64).reshape(n, -1)
            if first:
                near, second = np.zeros(n, np.int32), np.full(n, min(1, len(centroids.at) - 1), np.int32)
                upper, lower = np.full(n, np.inf), np.zeros(n)
            else:
                near, second, upper, lower = (batch.column(c).to_numpy(zero_copy_only=False).copy()
                                              for c in ("cluster", "second", "upper", "lower"))
            if n:
                centroids.assign(vectors, near, second, upper, lower)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("point"), pa.array(near), pa.array(second), pa.array(upper),
                 pa.array(lower), pa.array(centroids.squared(vectors, near) if n else np.zeros(0, np.int64))],
                ["vec_id", "point", "cluster", "second", "upper", "lower", "distance"])

    id_type = points.schema["vec_id"].dataType.simpleString()
    return points.mapInArrow(run, f"vec_id {id_type}, point array<int>, cluster int, second int, upper double, "
                                  "lower double, distance long")


def clustered(points: DataFrame, start: list[list[int]], rounds: int = 3) -> tuple[DataFrame, list[list[int]]]:
    """Assign ``points`` (vec_id, point) to centroids after ``rounds`` updates; returns them and the centroids.

    Each round assigns every point to its nearest centroid (squared Euclidean
    distance, ties to the smaller number) and moves each centroid to the mean of
    its points, rounded down; one without points stays. The result has vec_id,
    cluster and distance (squared).

    Every point keeps its nearest and second-nearest centroid and a bound on
    each distance. The bounds are widened by how far centroids moved; where they
    no longer prove the assignment, the search starts from the closer of the
    two, visits that one's neighbours in order of distance and shrinks its
    radius with each better second-nearest. Distances compare as integers.

    Points and their state are written to a new table each round, which replaces
    the one before. Only sums by centroid and component reach the driver.
    Repeated rows and null ids count like any other; an empty table stays empty.
    """
    spark = points.sparkSession
    out = new_run_dir(spark, "clusters")
    if not start:
        return points.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), []
    centroids = Centroids(start)
    table = points
    for number in range(rounds + 1):
        _assigned(table, centroids, first=number == 0).write.parquet(f"{out}/{number}")
        table = spark.read.parquet(f"{out}/{number}")
        if number:
            remove(spark, f"{out}/{number - 1}")
        if number < rounds:
            sums = (table.select("cluster", F.posexplode("point").alias("place", "x")).groupBy("cluster", "place")
                    .agg(F.sum("x").alias("total"), F.count("x").alias("n")).collect())
            moved = centroids.at.tolist()
            for row in sums:
                moved[row.cluster][row.place] = row.total // row.n
            centroids = Centroids(moved, centroids)
    return table.select("vec_id", "cluster", "distance"), centroids.at.tolist()
