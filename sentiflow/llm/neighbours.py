"""Approximate nearest neighbours by cosine, from several shifted Hilbert curves.

Each curve orders all vectors by the Hilbert index of a random projection.  Vectors that are near one
another are near on some of the curves, so a query is compared with the rows around its place on each,
and the best of all curves are ranked by their exact cosine.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentiflow.llm.frames import quoted, stored

#: Curves, projected dimensions, bits of each, and rows in a block.
CURVES, DIMENSIONS, BITS, BLOCK_ROWS = 12, 12, 5, 4000
#: Share of each curve that a query meets at least, half on either side.  With a fixed number of rows, recall falls as a table grows.
WINDOW = 0.1


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of each row's grid cell on the Hilbert curve, by turning axes back into the curve's own, bit by bit."""
    axes = cells.astype(np.int64).T.copy()
    for level in (1 << b for b in range(bits - 1, 0, -1)):
        for axis in axes:
            high = (axis & level) > 0
            swapped = np.where(high, 0, (axes[0] ^ axis) & (level - 1))
            axes[0] ^= np.where(high, level - 1, swapped)
            axis ^= swapped
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    flips = np.zeros_like(axes[0])
    for level in (1 << b for b in range(bits - 1, 0, -1)):
        flips ^= np.where(axes[-1] & level, level - 1, 0)
    axes ^= flips
    index = np.zeros_like(flips)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            index = (index << 1) | ((axis >> bit) & 1)
    return index


def curve_keys(vectors: np.ndarray, curve: int) -> np.ndarray:
    """Hilbert indexes of unit vectors on one curve: its own random projection and shift."""
    rng = np.random.default_rng([17, curve])
    size = vectors.shape[1]
    directions = np.linalg.qr(rng.normal(size=(size, size)))[0][:, :DIMENSIONS]
    # Projections of unit vectors have a deviation of 1/sqrt(size); the grid spans three of them, and a shift.
    scaled = vectors @ directions * np.sqrt(size) / 6 + 0.5 + rng.uniform(-0.1, 0.1, directions.shape[1])
    return hilbert_index(np.clip(scaled * (1 << BITS), 0, (1 << BITS) - 1), BITS)


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)


def _place_on_curves(curves: int):
    def run(batches):
        for batch in batches:
            vectors = _matrix(batch.column("vector"))
            vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
            for curve in range(curves if batch.num_rows else 0):
                keys = [pa.array(np.full(batch.num_rows, curve, np.int32)), pa.array(curve_keys(vectors, curve))]
                yield pa.RecordBatch.from_arrays([*keys, *batch.columns], names=["curve", "key", *batch.schema.names])

    return run


def _nearest(k: int):
    """Within a block: each query's best rows by exact cosine, with all that tie with the last."""

    def run(table: pa.Table) -> pa.Table:
        rows, queries = (table.filter(pa.array(table.column("asks").to_numpy() == asks)) for asks in (False, True))
        out = []
        if rows.num_rows and queries.num_rows:
            found, asked = (_matrix(t.column("vector").combine_chunks()) for t in (rows, queries))
            lengths = np.sqrt(np.einsum("ij,ij->i", found, found))
            nodes = rows.column("node").to_numpy()
            for node, vector in zip(queries.column("node").to_numpy(), asked):
                near = found @ vector / lengths
                last = np.partition(near, max(0, len(near) - k))[max(0, len(near) - k)]
                best = np.flatnonzero(near >= last - 1e-12)
                scores = (found[best] * vector).sum(axis=1) / (lengths[best] * np.sqrt((vector * vector).sum()))
                out.append((np.full(len(best), node), nodes[best], scores))
        names, columns = ["query", "node", "score"], [np.concatenate(c) for c in zip(*out)] if out else [np.empty(0, t) for t in (int, int, float)]
        return pa.table(columns, names=names)

    return run


def reach(rows: int, block_rows: int) -> int:
    """Blocks that a query meets on either side of its own, on each curve of so many rows."""
    return max(1, math.ceil(WINDOW / 2 * rows / block_rows))


def usable(vectors: DataFrame) -> DataFrame:
    """Rows with an id and a vector of the usual length, finite and not zero."""
    plain = vectors.filter(
        F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0)
    )
    usual = plain.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return plain.filter(F.size("vector") == (usual["size"] if usual else 0))


def nearest(
    vectors: DataFrame, asks, k: int = 5, vec_id: str = "vec_id", vector: str = "embedding",
    curves: int = CURVES, block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """The ``k`` nearest other rows by cosine of every row for which the condition ``asks`` holds.

    Returns query_id, rank from 1, vec_id and score, the cosine in double precision.  Ties go to the smaller id.
    Equal vectors are searched once and stand for the smallest ids among them, which is all that can rank.
    Vectors that are null, zero, of an unusual length, or hold null or non-finite numbers take no part; nor
    do rows without an id.  Repeated rows count once; an id with several vectors is asked and found by the nearest of them.
    """
    rows = vectors.select(quoted(vec_id).cast("long").alias("id"), quoted(vector).cast("array<double>").alias("vector"), asks.alias("asks"))
    rows = stored(usable(rows), "vectors")
    order = Window.partitionBy("vector").orderBy("id")
    copies = rows.select("vector", "id").withColumn("place", F.dense_rank().over(order)).filter(F.col("place") <= k + 1)
    groups = copies.groupBy("vector").agg(F.min("id").alias("node"), F.sort_array(F.collect_set("id")).alias("ids"))
    asked = rows.filter("asks").select("vector", "id").distinct()
    groups = stored(groups.join(asked.select("vector").distinct().withColumn("asks", F.lit(True)), "vector", "left").fillna(False, ["asks"]), "distinct-vectors")

    placed = groups.select("node", "asks", "vector").mapInArrow(
        _place_on_curves(curves), "curve int, key long, node long, asks boolean, vector array<double>"
    )
    # After the sort a row's number within its partition gives its place on the curve.
    ordered = placed.repartitionByRange("curve", "key", "node").sortWithinPartitions("curve", "key", "node")
    ordered = stored(ordered.withColumn("row", F.monotonically_increasing_id()).withColumn("part", F.shiftright("row", 33)), "curves")
    # One row for each partition and curve in it.
    parts = ordered.groupBy("curve", "part").agg(F.count("*").alias("n"), F.min("row").alias("first"))
    ahead = F.coalesce(F.sum("n").over(Window.partitionBy("curve").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("curve", "part", (ahead - F.col("first")).alias("shift"))
    block = F.floor((F.col("row") + F.col("shift")) / block_rows)
    blocks = ordered.join(F.broadcast(parts), ["curve", "part"]).select("curve", block.alias("block"), "node", "asks", "vector")
    around = reach(groups.count(), block_rows)
    meets = F.explode(F.sequence(F.col("block") - around, F.col("block") + around))
    both = blocks.withColumn("asks", F.lit(False)).union(blocks.filter("asks").withColumn("block", meets))
    found = both.groupBy("curve", "block").applyInArrow(_nearest(k + 1), "query long, node long, score double")

    best = Window.partitionBy("query").orderBy(F.desc("score"), "node")
    found = found.groupBy("query", "node").agg(F.max("score").alias("score")).withColumn("place", F.row_number().over(best)).filter(F.col("place") <= k + 1)
    named = found.join(groups.select("node", "ids"), "node").select("query", "score", F.explode("ids").alias("vec_id"))
    nodes = asked.join(groups.select("vector", F.col("node").alias("query")), "vector").select("query", F.col("id").alias("query_id"))
    ranks = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    others = nodes.join(named, "query").filter("vec_id <> query_id").groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    others = others.withColumn("rank", F.row_number().over(ranks))
    return others.filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest neighbours of every 50th embedding among all embeddings."""
    return nearest(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
