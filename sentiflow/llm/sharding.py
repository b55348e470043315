"""Uniformly shuffled shards of exact sizes, planned by a hypergeometric communication matrix.

How many rows each input partition sends to each block of each shard is drawn first, as a uniform
shuffle would deal them.  Every task draws its own row of that matrix by halving the range of
partitions, with seeds that all tasks share, so the matrix exists nowhere as a whole.  Rows are then
permuted within their partition, exchanged, and permuted again within their block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentiflow.llm.frames import documents, stored, with_result

#: Rows that are permuted together after the exchange, about; largest population that numpy draws from.
BLOCK_ROWS, NUMPY_POPULATION = 250_000, 10**9
#: Bits of Spark's increasing row ids that count the rows of a partition.
ROW_BITS = 33


def even_sizes(total: int, parts: int) -> np.ndarray:
    """``total`` in ``parts`` numbers at most one apart, larger ones first."""
    return np.full(parts, total // parts, np.int64) + (np.arange(parts) < total % parts)


def _hypergeometric(rng: np.random.Generator, good: int, bad: int, drawn: int) -> int:
    """Good ones among ``drawn`` of a large population: the inverse of the distribution around its mode."""
    total = good + bad
    spread = int(12 * np.sqrt(drawn * (good / total) * (bad / total))) + 20
    mode = (drawn + 1) * (good + 1) // (total + 2)
    low, high = max(0, drawn - bad, mode - spread), min(good, drawn, mode + spread)
    k = np.arange(low, high, dtype=np.float64)
    steps = np.log(good - k) + np.log(drawn - k) - np.log(k + 1) - np.log(bad - drawn + k + 1)
    weights = np.concatenate(([0.0], np.cumsum(steps)))
    sums = np.cumsum(np.exp(weights - weights.max()))
    return low + int(np.searchsorted(sums, rng.random() * sums[-1]))


def deal(rng: np.random.Generator, sizes: np.ndarray, drawn: int) -> np.ndarray:
    """How many of ``drawn`` items, taken at random from groups of these sizes, come from each group."""
    if sizes.sum() < NUMPY_POPULATION:
        return rng.multivariate_hypergeometric(sizes, drawn, method="marginals")
    out, left = np.zeros_like(sizes), int(sizes.sum())
    for i, size in enumerate(sizes.tolist()):
        left -= size
        out[i] = _hypergeometric(rng, size, left, drawn) if left else drawn
        drawn -= int(out[i])
    return out


def matrix_row(before: np.ndarray, sizes: np.ndarray, partition: int, seed: int) -> np.ndarray:
    """Rows that ``partition`` sends to each block; ``before`` counts the rows ahead of each partition, then all."""
    low, high = 0, len(before) - 1
    while high - low > 1:
        middle = (low + high) // 2
        left = deal(np.random.default_rng([seed, low, high]), sizes, int(before[middle] - before[low]))
        low, high, sizes = (low, middle, left) if partition < middle else (middle, high, sizes - left)
    return sizes


def scattered(numbers: np.ndarray, seed: int) -> np.ndarray:
    """A number for each that looks random and is the same in every run, by mixing its bits."""
    out = (numbers.astype(np.uint64) + np.uint64(seed + 1)) * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)):
        out = (out ^ (out >> np.uint64(shift))) * np.uint64(factor)
    return (out >> np.uint64(1)).astype(np.int64)


def shuffle_into_shards(df: DataFrame, shards: int, seed: int = 0, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Put every row into one of ``shards`` shards, sizes at most one apart, in uniformly random order.

    Adds ``shard`` and ``slot``, the row's place in its shard from 0 on; columns of these names are
    replaced.  Equal rows are dealt one by one.  The input is written once, so that a task that runs
    again sees the same rows in the same order.
    """
    # A row is known by the partition that wrote it and its place there, however later tasks cut the written files.
    rows = stored(df.drop("shard", "slot").withColumn("source row", F.monotonically_increasing_id()), "shard-input")
    source = F.shiftright("source row", ROW_BITS)
    counts = {r.source: r.n for r in rows.groupBy(source.alias("source")).agg(F.count("*").alias("n")).collect()}
    before = np.concatenate(([0], np.cumsum([counts.get(i, 0) for i in range(max(counts, default=-1) + 1)]))).astype(np.int64)
    blocks = max(1, -(-int(before[-1]) // shards // block_rows))
    shard_sizes = even_sizes(int(before[-1]), shards)
    sizes = np.concatenate([even_sizes(int(n), blocks) for n in shard_sizes])
    firsts = np.concatenate([np.cumsum(part) - part for part in np.split(sizes, shards)])
    kind = T.StructType([T.StructField(n, T.LongType()) for n in ("block", "first", "order")])
    plans: dict[int, np.ndarray] = {}

    def place(batch: pa.RecordBatch) -> pa.Array:
        place = batch.column("source row").to_numpy()
        partition, row = place >> ROW_BITS, place & ((1 << ROW_BITS) - 1)
        block = np.empty(len(row), np.int64)
        for number in np.unique(partition).tolist():
            if number not in plans:
                plans.clear()
                dealt = np.repeat(np.arange(len(sizes)), matrix_row(before, sizes, number, seed))
                plans[number] = np.random.default_rng([seed, number]).permutation(dealt)
            own = partition == number
            block[own] = plans[number][row[own]]
        return pa.StructArray.from_arrays([pa.array(c) for c in (block, firsts[block], scattered(place, seed))], names=kind.names)

    placed = with_result(rows, "place in shards", kind, place)
    within = Window.partitionBy("place in shards.block").orderBy("place in shards.order", "source row")
    slot = F.col("place in shards.first") + F.row_number().over(within) - 1
    shard = F.floor(F.col("place in shards.block") / blocks).cast("int")
    return placed.withColumns({"shard": shard, "slot": slot}).drop("place in shards", "source row")


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle all documents into 40 shards whose row counts are at most one apart.

    Returns doc_id, size (bytes of the text plus 16), text_crc32, law, shard, slot and grown_shard, which
    is null: a uniform shuffle deals all rows anew when the number of shards changes.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    return shuffle_into_shards(documents(spark, data_dir), 40).select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )
