"""SimHash near-duplicates: exact comparison of all fingerprints in tiles.

Fingerprints that differ in few bits also have similar numbers of set bits, in the whole and in each
16-bit quarter.  Fingerprints are packed into tiles with equal quarter counts, and only tiles whose
counts differ by no more than the radius are compared, with one exclusive-or and bit count per pair.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentiflow.llm.components import components
from sentiflow.llm.frames import arrow_batches_of, documents, quoted, stored, utf8, with_result

SHINGLE_WORDS, RADIUS = 3, 3
#: Fingerprints in a tile at most, about, and shingles whose bits are summed at once.
TILE_SIZE, SUMMED_SHINGLES = 4096, 65_536
QUARTERS = 4


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64 bits, each set if it is set in over half of the hashes of the text's word shingles.

    Words are separated by ASCII white space and compared in ASCII lower case.  Fewer words than a
    shingle make one shingle; no words give 0.  The number is signed, as Spark's longs are.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), np.uint64, len(words) - size + 1)
    counts = sum(
        np.unpackbits(hashes[i : i + SUMMED_SHINGLES].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0)
        for i in range(0, len(hashes), SUMMED_SHINGLES)
    )
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.int64)[0])


def with_fingerprints(
    docs: DataFrame, text: str = "text", name: str = "fingerprint", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add column ``name``: the SimHash of each whole text as a long.  A column of that name is replaced."""
    return with_result(
        docs, name, T.LongType(), lambda batch: [fingerprint(t, shingle_words) for t in utf8(batch.column(text))]
    )


def forest(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As few links as connect the same ids: each linked id with the smallest one of its group."""
    ids, places = np.unique(np.concatenate((left, right)), return_inverse=True)
    a, b = places[: len(left)], places[len(left) :]
    group = np.arange(len(ids))
    while (group[a] != group[b]).any():
        low = np.minimum(group[a], group[b])
        np.minimum.at(group, group[a], low)
        np.minimum.at(group, group[b], low)
        while (group[group] != group).any():
            group = group[group]
    linked = group != np.arange(len(ids))
    return ids[linked], ids[group[linked]]


def _compare(radius: int):
    def run(batches):
        for batch in batches:
            tiles = []
            for column in ("prints", "nodes", "other_prints", "other_nodes"):
                lists = batch.column(column)
                ends = np.concatenate(([0], np.cumsum(lists.value_lengths().to_numpy())))
                tiles.append((lists.flatten().to_numpy(), ends))
            left, right = [], []
            for row in range(batch.num_rows):
                prints, nodes, others, other_nodes = (flat[ends[row] : ends[row + 1]] for flat, ends in tiles)
                for i in range(0, len(prints), 256):
                    near = np.bitwise_count(prints[i : i + 256, None] ^ others[None, :]) <= radius
                    a, b = np.nonzero(near)
                    if len(a):
                        a, b = forest(nodes[i + a], other_nodes[b])
                        left.append(a)
                        right.append(b)
            if left:
                a, b = forest(np.concatenate(left), np.concatenate(right))
                yield pa.RecordBatch.from_pydict({"a": a, "b": b})

    return run


def near_links(prints: DataFrame, radius: int = RADIUS, tile_size: int = TILE_SIZE) -> DataFrame:
    """Links (a, b) that connect all ``node`` ids whose distinct ``fingerprint`` values differ in at most ``radius`` bits.

    Within a pair of tiles, only as many links are returned as connect the same groups.
    """
    spark = prints.sparkSession
    quarter = lambda i: F.bit_count(F.shiftrightunsigned("fingerprint", 16 * i).bitwiseAND(F.lit(0xFFFF)))
    cell = lambda counts: sum((c * 32 ** i for i, c in enumerate(counts)), F.lit(0))
    placed = prints.select("fingerprint", "node", cell([quarter(i) for i in range(QUARTERS)]).cast("int").alias("cell"))
    # At most 17^4 cells exist, whatever the input.
    sizes = placed.groupBy("cell").agg(F.ceil(F.count("*") / tile_size).alias("parts"))
    tiles = (
        placed.join(F.broadcast(sizes), "cell").withColumn("part", F.pmod(F.xxhash64("fingerprint"), "parts"))
        .groupBy("cell", "part").agg(F.collect_list(F.struct("fingerprint", "node")).alias("tile"))
        .select("cell", "part", F.col("tile.fingerprint").alias("prints"), F.col("tile.node").alias("nodes"))
    )
    tiles = stored(tiles, "fingerprint-tiles")
    steps = [s for s in product(range(-radius, radius + 1), repeat=QUARTERS) if sum(map(abs, s)) <= radius]
    offsets = [o for o in (sum(n * 32 ** i for i, n in enumerate(s)) for s in steps) if o >= 0]
    near = tiles.withColumn("offset", F.explode(F.array(*map(F.lit, offsets)))).withColumn("cell", F.col("cell") + F.col("offset"))
    other = tiles.toDF("cell", "other_part", "other_prints", "other_nodes")
    pairs = near.join(other, "cell").filter("offset > 0 or part <= other_part").drop("cell", "part", "other_part", "offset")
    with arrow_batches_of(spark, 64):
        return stored(pairs.mapInArrow(_compare(radius), "a long, b long"), "fingerprint-links")


def near_duplicates(
    docs: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Group documents whose fingerprints link, directly or through others, at ``radius`` or fewer differing bits.

    Returns doc_id, fingerprint (16 hexadecimal digits) and component_id, the smallest doc_id of the
    group, which is the document's own where it has no near-duplicate.  Equal fingerprints form one
    group before any comparison.  Rows without an id are grouped with others but never name a group.
    """
    narrow = docs.select(quoted(doc_id).alias("doc_id"), quoted(text).alias("text"))
    rows = stored(with_fingerprints(narrow, shingle_words=shingle_words).drop("text"), "fingerprints")
    prints = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    groups = components(near_links(prints.filter("node is not null"), radius))
    named = prints.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return rows.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents by SimHash: three-word shingles, at most three differing bits."""
    return near_duplicates(documents(spark, data_dir))
