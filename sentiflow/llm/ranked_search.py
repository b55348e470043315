"""Ranked full-text search: the best documents for each query, from lists ordered by impact.

Every task of the indexing pass turns its documents into blocks, each with its documents' lengths and, for
every term, the documents that hold it.  A query is answered in each block by the Best Position Algorithm: lists
are read from their highest impacts down, each document met is looked up in all other lists at once, and every place
seen that way is remembered.  No unseen document can score more than the impacts at the first unseen places
together, so reading ends when that sum is below the k-th best score.  The best of all blocks are then ranked.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentiflow.llm.frames import documents, quoted, stored, utf8

#: Terms and documents at which a block of the index is full; queries answered together in each block.
BLOCK_TERMS, BLOCK_DOCS, QUERIES_TOGETHER = 4_000_000, 50_000, 500
#: Most pairs of query and term that are sent to every task; more are joined by term.
SENT_PAIRS = 200_000
#: Share of a document's length in its scores, in percent, and the weight of a term's count in thousandths.
LENGTH_SHARE, STEEPNESS = 75, 8
#: Places that a query first reads of each list; each step reads twice as many.
FIRST_PLACES = 64

LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
LISTS = "block long, term binary, size long, total long, docs binary, numbers binary"
FOUND = "query long, doc_id long, score long"
NO_ID = (1 << 63) - 1


def terms(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of anything beyond ASCII, with A to Z in lower case."""
    return (text or b"").translate(LETTERS).split()


class Numbers(dict):
    """Distinct terms, numbered in the order in which they are met."""

    def __missing__(self, term: bytes) -> int:
        self[term] = number = len(self)
        return number


def _block(number: int, ids: list, found: list[np.ndarray], numbers: Numbers) -> pa.RecordBatch:
    """One block: a row without a term for its documents, then a row for each term."""
    lengths = np.fromiter(map(len, found), np.int64, len(found))
    pairs = np.sort(np.concatenate(found) * len(ids) + np.repeat(np.arange(len(ids)), lengths))
    firsts = np.flatnonzero(np.diff(pairs, prepend=-1))
    counts = np.diff(firsts, append=len(pairs)).astype(np.int32)
    term, doc = np.divmod(pairs[firsts], len(ids))
    cuts = np.searchsorted(term, np.arange(len(numbers) + 1))
    doc, ends = doc.astype(np.int32).tobytes(), (4 * cuts).tolist()
    counts = counts.tobytes()
    slices = lambda data: [data[a:b] for a, b in zip(ends, ends[1:])]
    keys = np.array([NO_ID if i is None else i for i in ids], np.int64)
    columns = [
        pa.array(np.full(len(numbers) + 1, number)), pa.array([None, *numbers], pa.binary()),
        pa.array(np.concatenate(([np.count_nonzero(lengths)], np.diff(cuts)))), pa.array([int(lengths.sum()), *[None] * len(numbers)], pa.int64()),
        pa.array([keys.tobytes(), *slices(doc)], pa.binary()), pa.array([lengths.tobytes(), *slices(counts)], pa.binary()),
    ]
    return pa.RecordBatch.from_arrays(columns, names=["block", "term", "size", "total", "docs", "numbers"])


def build_index(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Index every document in one pass over the texts; the result is a written table that many searches can use.

    A row with a term names the block's documents that hold it and how often; the row without one has their ids
    and lengths.  Null texts have no terms.
    """

    def run(batches):
        ids, found, numbers, size, blocks = [], [], Numbers(), 0, 0
        for batch in batches:
            for part, key, value in zip(batch.column("part").to_pylist(), batch.column("id").to_pylist(), utf8(batch.column("text"))):
                words = terms(value)
                ids.append(key)
                found.append(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
                size += len(words)
                if size >= BLOCK_TERMS or len(ids) >= BLOCK_DOCS:
                    yield _block(part << 32 | blocks, ids, found, numbers)
                    ids, found, numbers, size, blocks = [], [], Numbers(), 0, blocks + 1
        if ids:
            yield _block(part << 32 | blocks, ids, found, numbers)

    rows = docs.select(F.spark_partition_id().cast("long").alias("part"), quoted(doc_id).cast("long").alias("id"), quoted(text).alias("text"))
    return stored(rows.mapInArrow(run, LISTS), "search-index")


class ImpactList:
    """What a term adds to the score of each document that holds it, from the highest on."""

    def __init__(self, docs: np.ndarray, impacts: np.ndarray):
        order = np.argsort(-impacts, kind="stable")
        self.docs, self.by_doc = docs, impacts
        self.ranked, self.impacts = docs[order], np.append(impacts[order], 0)
        self.place = np.empty(len(order), np.int64)
        self.place[order] = np.arange(len(order))


def best_positions(lists: list[tuple[ImpactList, int]], size: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents, of ``size`` in all, among which are the ``k`` best and all that tie with the last, with their scores.

    Each list comes with the number of times that the query repeats its term.
    """
    scores, met = np.zeros(size, np.int64), np.zeros(size, bool)
    seen = [np.zeros(len(one.docs) + 1, bool) for one, _ in lists]  # the place after the last is never seen
    best, step = [0] * len(lists), FIRST_PLACES
    while True:
        read = np.concatenate([one.ranked[at : at + step] for (one, _), at in zip(lists, best)])
        fresh = np.unique(read[~met[read]])
        met[fresh] = True
        for i, (one, repeats) in enumerate(lists):
            at = np.minimum(np.searchsorted(one.docs, fresh), len(one.docs) - 1)
            held = one.docs[at] == fresh
            scores[fresh[held]] += repeats * one.by_doc[at[held]]
            seen[i][one.place[at[held]]] = True
            best[i] += int(np.argmin(seen[i][best[i] :]))
        most = sum(repeats * int(one.impacts[at]) for (one, repeats), at in zip(lists, best))
        found = np.flatnonzero(met)
        if most == 0 or (len(found) >= k and np.partition(scores[found], len(found) - k)[len(found) - k] > most):
            return found, scores[found]
        step *= 2


def _search(k: int, documents_with_terms: int, all_terms: int):
    """The best documents of one block for each of its queries."""

    def run(table: pa.Table) -> pa.Table:
        ids, lengths, lists, queries = None, None, [], {}
        for term, docs, numbers, weight, uses in zip(*(table.column(c).to_pylist() for c in ("term", "docs", "numbers", "weight", "uses"))):
            if term is None:
                ids, lengths = np.frombuffer(docs, np.int64), np.frombuffer(numbers, np.int64)
            else:
                lists.append((np.frombuffer(docs, np.int32), np.frombuffer(numbers, np.int32).astype(np.int64), weight, uses))
        dampers = 100 - LENGTH_SHARE + LENGTH_SHARE * lengths * documents_with_terms // max(all_terms, 1)
        for docs, counts, weight, uses in lists:
            one = ImpactList(docs, weight * (1_000_000_000 * counts // (1000 * counts + STEEPNESS * dampers[docs])))
            for use in uses:
                queries.setdefault(use["query"], []).append((one, use["repeats"]))
        out = [(np.empty(0, np.int64),) * 3]
        for query, own in queries.items():
            found, scores = best_positions(own, len(ids), k)
            order = np.lexsort((ids[found], -scores))[:k]
            order = order[scores[order] > 0]
            out.append((np.full(len(order), query), ids[found][order], scores[order]))
        query, keys, scores = map(np.concatenate, zip(*out))
        return pa.table([pa.array(query), pa.array(keys, mask=keys == NO_ID), pa.array(scores)], names=["query", "doc_id", "score"])

    return run


def query_terms(queries: DataFrame) -> DataFrame:
    """The distinct terms of each query, with how often it repeats them."""

    def run(batches):
        for batch in batches:
            for query, text in zip(batch.column("query").to_pylist(), utf8(batch.column("text"))):
                held = Counter(terms(text))
                columns = [pa.array([query] * len(held), pa.int64()), pa.array(list(held), pa.binary()), pa.array(list(held.values()), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=["query", "term", "repeats"])

    return queries.mapInArrow(run, "query long, term binary, repeats long")


def search(index: DataFrame, queries: DataFrame, k: int = 10, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """The ``k`` documents of an index that score highest for each query, and above 0.

    Returns item_id, rank from 1, doc_id and score.  Equal scores are ranked by ascending document id, missing
    ids last.  Queries that repeat one another in id and text are answered once; one id with several texts has a
    list for each.  Queries without terms find nothing.
    """
    asked = queries.select(quoted(item_id).alias("item_id"), quoted(text).alias("text")).distinct()
    asked = stored(asked.withColumn("query", F.xxhash64("item_id", "text")), "queries")
    pairs = stored(query_terms(asked.select("query", "text")), "query-terms")
    whole = index.filter("term is null")
    n, length = whole.agg(F.coalesce(F.sum("size"), F.lit(0)), F.coalesce(F.sum("total"), F.lit(0))).first()
    chunks = max(1, -(-asked.count() // QUERIES_TOGETHER))
    sent = F.broadcast if pairs.count() <= SENT_PAIRS else lambda df: df

    # Every term goes with its queries to the blocks that hold it, so no query is paired with a block in vain.
    lists = index.filter("term is not null").join(sent(pairs.select("term").distinct()), "term", "left_semi")
    weight = F.floor(1000 * F.log(F.lit(2.0 * n + 2) / (2 * F.sum("size") + 1))).alias("weight")
    chunk = F.pmod("query", F.lit(chunks)).alias("chunk")
    uses = pairs.groupBy("term", chunk).agg(F.collect_list(F.struct("query", "repeats")).alias("uses"))
    known = stored(lists.groupBy("term").agg(weight).filter("weight > 0").join(uses, "term"), "known-terms")
    columns = ["block", "chunk", "term", "docs", "numbers", "weight", "uses"]
    needed = index.filter("term is not null").join(sent(known), "term").select(columns)
    no_term = {"weight": F.lit(None).cast("long"), "uses": F.lit(None).cast(known.schema["uses"].dataType)}
    lengths = whole.withColumns({"chunk": F.explode(F.array(*(F.lit(i).cast("long") for i in range(chunks)))), **no_term})
    found = needed.union(lengths.select(columns)).groupBy("block", "chunk").applyInArrow(_search(k, n, length), FOUND)

    best = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return ranked.join(asked.select("query", "item_id"), "query").select("item_id", "rank", "doc_id", "score")


def documents_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(build_index(documents(spark, data_dir)), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
