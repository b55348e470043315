"""k-means in whole numbers, with zone maps that tell which centroids can be nearest to a block of vectors.

Vectors are laid out along a Hilbert curve and cut into blocks, each with the smallest and largest value of
every component.  A centroid that lies further from that box than another one's furthest corner is nearest to no
vector inside, so each block is compared only with the centroids that remain.  All numbers are integers, so the
result depends neither on the layout nor on the order in which Spark adds things up.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.llm.frames import quoted, stored
from sentiflow.llm.neighbours import curve_keys

#: Vectors in a block.
BLOCK_ROWS = 256

PLACED = "id long, numbers binary, key long"
BLOCKS = "ids array<long>, numbers binary, low binary, high binary"
SUMS = "cluster int, dimension int, total string"
CLUSTERED = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
LARGEST_LONG = (1 << 63) - 1


def largest_number(size: int) -> int:
    """Largest component for which squared distances of vectors of that size fit 64 bits."""
    return min((1 << 31) - 1, math.isqrt((1 << 62) // size) // 2)


def whole_numbers(vectors: np.ndarray, scale: int) -> np.ndarray:
    limit = largest_number(vectors.shape[1])
    return np.clip(np.floor(vectors * scale), -limit, limit).astype(np.int32)


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Numbers of the centroids that can be nearest to a vector in the box from ``low`` to ``high``."""
    gap = np.maximum(np.maximum(low - centroids, centroids - high), 0)
    corner = np.maximum(np.abs(centroids - low), np.abs(centroids - high))
    return np.flatnonzero((gap * gap).sum(axis=1) <= (corner * corner).sum(axis=1).min())


def assign(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid, the first of equally near ones, and the squared distance to it."""
    largest = max(int(np.abs(vectors).max()), int(np.abs(centroids).max()))
    if 4 * vectors.shape[1] * largest * largest < 1 << 52:  # floating-point numbers are exact here
        v, c = vectors.astype(np.float64), centroids.astype(np.float64)
        distances = ((v * v).sum(axis=1)[:, None] - 2 * v @ c.T + (c * c).sum(axis=1)).astype(np.int64)
    else:
        distances = np.stack([((vectors - c) ** 2).sum(axis=1) for c in centroids], axis=1)
    nearest = distances.argmin(axis=1)
    return nearest, distances[np.arange(len(vectors)), nearest]


def matrix(numbers: list[bytes], size: int) -> np.ndarray:
    return np.frombuffer(b"".join(numbers), np.int32).astype(np.int64).reshape(-1, size)


def _place(size: int, scale: int, length: float):
    """Whole numbers of each vector, and its place on a curve through vectors of about that length."""

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                vectors = batch.column("vector").flatten().to_numpy().astype(np.float64).reshape(-1, size)
                numbers = whole_numbers(vectors, scale)
                columns = [batch.column("id"), pa.array([row.tobytes() for row in numbers], pa.binary()), pa.array(curve_keys(numbers / length, 0))]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "numbers", "key"])

    return run


def _cut_blocks(size: int):
    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                vectors = np.frombuffer(b"".join(part.column("numbers").to_pylist()), np.int32).reshape(-1, size)
                ids = pa.ListArray.from_arrays([0, len(vectors)], part.column("id"))
                sides = [pa.array([v.tobytes()], pa.binary()) for v in (vectors, vectors.min(axis=0), vectors.max(axis=0))]
                yield pa.RecordBatch.from_arrays([ids, *sides], names=["ids", "numbers", "low", "high"])

    return run


def _nearest_in_blocks(batches, size: int, centroids: np.ndarray):
    """Of each block: ids, vectors, and the nearest centroid of each with its distance."""
    for batch in batches:
        for ids, *sides in zip(batch.column("ids"), *(batch.column(c).to_pylist() for c in ("numbers", "low", "high"))):
            vectors, low, high = (matrix([side], size) for side in sides)
            near = candidates(low, high, centroids)
            nearest, distances = assign(vectors, centroids[near])
            yield ids.values, vectors, near[nearest], distances


def totals(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """By centroid: the sum of each component over its vectors, then their number, then the sum of their distances.

    Each task adds up its own blocks first, so Spark shuffles a few numbers for each task and centroid.
    """
    count, size = centroids.shape

    def run(batches):
        sums = np.zeros((count, size + 2), object)
        for _, vectors, nearest, distances in _nearest_in_blocks(batches, size, centroids):
            for cluster in np.unique(nearest).tolist():
                own = nearest == cluster
                sums[cluster, :size] += vectors[own].sum(axis=0)
                sums[cluster, size] += int(own.sum())
                sums[cluster, size + 1] += sum(distances[own].tolist())
        clusters, dimensions = np.nonzero(sums)
        text = [str(n) for n in sums[clusters, dimensions]]
        yield pa.RecordBatch.from_arrays([pa.array(clusters, pa.int32()), pa.array(dimensions, pa.int32()), pa.array(text, pa.string())], names=["cluster", "dimension", "total"])

    out = np.zeros((count, size + 2), object)
    parts = blocks.mapInArrow(run, SUMS).groupBy("cluster", "dimension").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    for row in parts.collect():  # as many numbers as the centroids have
        out[row.cluster, row.dimension] = int(row.total)
    return out


def cluster(
    vectors: DataFrame, clusters: int, rounds: int, size: int, scale: int = 256, seed: int = 0,
    vec_id: str = "vec_id", vector: str = "embedding",
) -> DataFrame:
    """Cluster all vectors of ``size`` finite components around ``clusters`` centroids.

    A component x counts as floor(``scale`` * x), within the range in which distances fit 64 bits.  The first
    centroids are the vectors whose ids, after the seed, have the smallest SHA-256; rows without an id come last,
    and rows with one id are ordered by their numbers.  With fewer vectors than clusters, there are as many centroids
    as vectors.  In each round every vector goes to its nearest centroid, ties to the smaller number, and each
    centroid moves to the floor of its vectors' mean; one without vectors stays.  Other rows take no part.

    Returns vec_id, cluster, distance (squared), cluster_inertia and inertia (sums of distances, at most the largest
    long) and centroid_sha256 (of the centroid's numbers joined by commas), a row for each vector.
    """
    rows = vectors.select(quoted(vec_id).cast("long").alias("id"), quoted(vector).cast("array<double>").alias("vector"))
    rows = rows.filter((F.size("vector") == size) & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    length = rows.agg(F.percentile_approx(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x), 0.5)).first()[0] or 1.0
    placed = stored(rows.mapInArrow(_place(size, scale, scale * math.sqrt(length)), PLACED), "placed-vectors")
    along = ["key", "id", "row"]  # equal keys and ids are spread over partitions as well
    ordered = placed.withColumn("row", F.monotonically_increasing_id()).repartitionByRange(*along).sortWithinPartitions(*along)
    blocks = stored(ordered.select("id", "numbers").mapInArrow(_cut_blocks(size), BLOCKS), "vector-blocks")

    ticket = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")).cast("binary"), 256)
    firsts = placed.orderBy(ticket.asc_nulls_last(), "numbers").limit(clusters).select("numbers").collect()
    centroids = matrix([bytes(r.numbers) for r in firsts], size)
    if not len(centroids):
        return vectors.sparkSession.createDataFrame([], CLUSTERED)
    for _ in range(rounds):
        found = totals(blocks, centroids)
        moved = found[:, size] > 0
        centroids[moved] = (found[moved, :size] // found[moved, size : size + 1]).astype(np.int64)
    found = totals(blocks, centroids)[:, size + 1]
    inertia = np.array([min(n, LARGEST_LONG) for n in [*found, sum(found)]], np.int64)
    digests = np.array([hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()])

    def run(batches):
        for ids, _, nearest, distances in _nearest_in_blocks(batches, size, centroids):
            columns = [ids, pa.array(nearest, pa.int32()), pa.array(distances), pa.array(inertia[nearest]), pa.array(np.full(len(ids), inertia[-1])), pa.array(digests[nearest])]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"])

    return blocks.mapInArrow(run, CLUSTERED)


def clustered_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all embeddings of 64 components around 40 centroids in five rounds."""
    return cluster(spark.read.parquet(f"{data_dir}/embeddings.parquet"), clusters=40, rounds=5, size=64, seed=2)
