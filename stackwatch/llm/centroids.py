"""Cluster vectors around centroids, in whole numbers, so that every run gives the same clusters."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Components become whole steps of 1/SCALE.
SCALE = 64
#: Largest number of steps that a component may have; squared distances then fit 64 bits for up to 64 components.
MAX_STEPS = 1 << 27
#: Vectors compared with the centroids at once.
BLOCK = 8192


def usable_vectors(vectors: DataFrame, size: int, embedding: str = "embedding", scale: int = SCALE) -> Column:
    """True for vectors with ``size`` components, none of them null, not finite or beyond `MAX_STEPS`."""
    inside = F.forall(embedding, lambda x: F.coalesce(F.abs(x.cast("double")) < float(MAX_STEPS) / scale, F.lit(False)))
    return F.coalesce((F.size(embedding) == size) & inside, F.lit(False))


def _steps(column: pa.Array, size: int, scale: int) -> np.ndarray:
    """The vectors of a column as rows of whole steps, rounded down."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(values * scale).astype(np.int64).reshape(len(column), size)


class CentroidIndex:
    """Centroids, each with a list of all centroids from the nearest to the farthest."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        between = ((centroids[:, None] - centroids[None]) ** 2).sum(axis=2)
        self.neighbours = np.argsort(between, axis=1, kind="stable")
        self.gaps = np.take_along_axis(between, self.neighbours, axis=1)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of each point's nearest centroid; of several, the smallest number.

        Each point starts at one centroid and goes along its list. At a closer
        centroid it goes on with that one's list, from the start, without
        measuring a centroid twice. It is done at a centroid more than twice as
        far from the present one as the point is, since neither that centroid nor
        any after it can then be as close. All points take their steps together.
        """
        n, k = len(points), len(self.centroids)
        best, at = np.zeros(n, np.int64), np.zeros(n, np.int64)
        distance = ((points - self.centroids[0]) ** 2).sum(axis=1)
        visited = np.zeros((n, k), bool)
        visited[:, 0] = True
        active = np.arange(n)
        while len(active):
            active = active[at[active] < k]
            # Squared: the gap is beyond twice the distance.
            active = active[self.gaps[best[active], at[active]] <= 4 * distance[active]]
            other = self.neighbours[best[active], at[active]]
            at[active] += 1
            fresh = ~visited[active, other]
            rows, other = active[fresh], other[fresh]
            visited[rows, other] = True
            found = ((points[rows] - self.centroids[other]) ** 2).sum(axis=1)
            closer = (found < distance[rows]) | ((found == distance[rows]) & (other < best[rows]))
            rows = rows[closer]
            best[rows], distance[rows], at[rows] = other[closer], found[closer], 0
        return best, distance


def first_centroids(vectors: DataFrame, k: int, size: int, seed: int = 1, vec_id: str = "vec_id", embedding: str = "embedding", scale: int = SCALE) -> np.ndarray:
    """The ``k`` usable vectors whose id, put after the seed, has the smallest SHA-256; fewer if there are fewer.

    Only these few rows reach the driver.
    """
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(vec_id).cast("string"), F.lit(""))), 256)
    rows = vectors.where(usable_vectors(vectors, size, embedding, scale)).select(order.alias("order"), F.col(embedding).cast("array<double>").alias("embedding"))
    chosen = rows.orderBy("order", "embedding").limit(k).collect()
    return np.floor(np.array([r.embedding for r in chosen], np.float64).reshape(len(chosen), size) * scale).astype(np.int64)


def moved_centroids(vectors: DataFrame, centroids: np.ndarray, embedding: str = "embedding", scale: int = SCALE) -> np.ndarray:
    """Each centroid replaced by the mean of the vectors nearest to it, rounded down; one without vectors stays.

    A task adds up its own vectors, so one number for each centroid and
    component leaves it. Their totals are exact at any size.
    """
    k, size = centroids.shape
    shared = vectors.sparkSession.sparkContext.broadcast(centroids)

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, sums, counts = CentroidIndex(shared.value), np.zeros((k, size), np.int64), np.zeros(k, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                points = _steps(batch.column(0).slice(at, BLOCK), size, scale)
                cluster, _ = index.nearest(points)
                np.add.at(sums, cluster, points)
                counts += np.bincount(cluster, minlength=k)
        filled = np.flatnonzero(counts)
        places = np.tile(np.arange(size), len(filled))
        columns = [np.repeat(filled, size), places, sums[filled].ravel(), np.repeat(counts[filled], size)]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["cluster", "place", "total", "n"])

    rows = vectors.where(usable_vectors(vectors, size, embedding, scale)).select(F.col(embedding))
    parts = rows.mapInArrow(add, "cluster long, place long, total long, n long").groupBy("cluster", "place")
    out = centroids.copy()
    for r in parts.agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n")).collect():
        out[r.cluster, r.place] = int(r.total) // r.n
    shared.destroy()
    return out


def assign_vectors(vectors: DataFrame, centroids: np.ndarray, embedding: str = "embedding", scale: int = SCALE) -> DataFrame:
    """Add ``cluster``, the number of the nearest centroid, and ``distance``, the squared distance in steps, to all usable vectors.

    Columns of these names are replaced. Vectors that can't be compared are left out.
    """
    vectors, size = vectors.drop("cluster", "distance"), centroids.shape[1]
    place = vectors.columns.index(embedding)
    kept = vectors.where(usable_vectors(vectors, size, embedding, scale))
    shared = vectors.sparkSession.sparkContext.broadcast(centroids)
    schema = vectors.select("*", F.lit(0).cast("long").alias("cluster"), F.lit(0).cast("long").alias("distance")).schema

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = CentroidIndex(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                found = index.nearest(_steps(part.column(place), size, scale))
                yield pa.RecordBatch.from_arrays([*part.columns, *map(pa.array, found)], names=schema.names)

    return kept.mapInArrow(assign, schema)


def cluster_vectors(
    vectors: DataFrame, k: int, size: int, rounds: int = 3, seed: int = 1, vec_id: str = "vec_id", embedding: str = "embedding", scale: int = SCALE
) -> tuple[DataFrame, np.ndarray]:
    """Put vectors into ``k`` clusters, improving the centroids ``rounds`` times.

    Returns the vectors as `assign_vectors` does and the final centroids. Equal
    vectors share a cluster. Without usable vectors both are empty.
    """
    centroids = first_centroids(vectors, k, size, seed, vec_id, embedding, scale)
    if not len(centroids):
        return assign_vectors(vectors.limit(0), np.zeros((1, size), np.int64), embedding, scale), centroids
    for _ in range(rounds):
        centroids = moved_centroids(vectors, centroids, embedding, scale)
    return assign_vectors(vectors, centroids, embedding, scale), centroids


def centroid_digest(centroid: np.ndarray) -> str:
    """SHA-256 of a centroid's components as decimal numbers with commas between them."""
    return hashlib.sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest()
