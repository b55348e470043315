"""Removal of repeated passages: every byte inside a 50-byte string that an earlier document also holds.

Equal 50-byte strings have equal smallest 16-byte hashes, so each string is compared only with strings
of the same smallest hash, its anchor.  Anchors that occur in one document settle at once.  The texts
around the others are deduplicated and sorted in suffix arrays, built in two stages: suffixes smaller
than their successors are sorted directly, the rest are induced by bucket scans.  Neighbours in that
order with 50 common bytes are the same string.  Around the most frequent anchors, such as those of a line
that many documents hold, nearly every text differs; their strings are compared one by one, by hash, so that
no task has to hold all texts of an anchor.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentiflow.llm.frames import documents, quoted, released, stored, utf8, with_result

#: Length of the strings compared, of the pieces hashed in them, and the multipliers of that hash.
STRING_BYTES, PIECE_BYTES = 50, 16
MULTIPLIERS = tuple(map(np.uint64, (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)))
KEY = ["doc_id", "text_key"]

#: Parts of the anchors that are compared one after the other, so that the shuffles of one at a time are on disk.
PASSES = 4
#: Most pieces of one anchor that are sorted together.
SORTED_PIECES = 20_000
#: Bytes of pieces sorted at once, which takes about 65 times that in memory; an anchor's pieces stay together.
SORTED_BYTES = 1 << 20
#: Bytes of text to a bucket of anchors at most, on average, and documents cut into pieces at once.
BUCKET_BYTES, CUT_ROWS = 32 << 20, 500


def _words(data: np.ndarray, order: str = "<u8") -> np.ndarray:
    """The eight bytes from each position on as one number."""
    return np.lib.stride_tricks.sliding_window_view(data, 8).copy().view(order)[:, 0]


def anchors(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Runs of neighbouring 50-byte strings with the same anchor: where each run starts, with the end last, and its anchor."""
    strings = len(text) - STRING_BYTES + 1
    if strings < 1:
        return np.zeros(1, np.int64), np.empty(0, np.int64)
    eights = _words(np.frombuffer(text, np.uint8))
    low = (eights[:-8] * MULTIPLIERS[0]) ^ ((eights[8:] ^ (eights[8:] >> np.uint64(29))) * MULTIPLIERS[1])
    low = (low ^ (low >> np.uint64(32))) * MULTIPLIERS[2]
    width, pieces = 1, STRING_BYTES - PIECE_BYTES + 1
    while width < pieces:
        step = min(width, pieces - width)
        low = np.minimum(low[:-step], low[step:])
        width += step
    starts = np.concatenate(([0], np.flatnonzero(low[1:] != low[:-1]) + 1, [strings]))
    return starts, low[starts[:-1]].view(np.int64)


def suffix_order(text: np.ndarray) -> np.ndarray:
    """All positions of a text of bytes, ordered by their first 50 bytes at least, in two stages."""
    size = len(text)
    padded = np.concatenate((text, np.zeros(64, np.uint8)))
    # A suffix is smaller than its successor if the next change of byte goes up.
    change = np.flatnonzero(np.diff(padded[: size + 1].astype(np.int16), append=-1))
    nearest = change[np.searchsorted(change, np.arange(size))]
    smaller = (padded[nearest] < padded[nearest + 1]) & (nearest < size - 1)

    eights = _words(padded, ">u8").astype(np.uint64)
    direct = np.flatnonzero(smaller)
    direct = direct[np.argsort(eights[direct], kind="stable")]
    fresh = np.ones(len(direct), bool)
    fresh[1:] = eights[direct[1:]] != eights[direct[:-1]]
    for depth in range(8, STRING_BYTES, 8):
        tied = ~fresh | np.append(~fresh[1:], False)
        places = np.flatnonzero(tied)
        if not len(places):
            break
        group, values = np.cumsum(fresh)[places], eights[np.minimum(direct[places] + depth, size + 56)]
        order = np.lexsort((values, group))
        direct[places] = direct[places][order]
        values = values[order]
        fresh[places[1:]] |= (values[1:] != values[:-1])

    firsts = np.searchsorted(text[direct], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    if size:
        induced[text[-1]].append(np.array([size - 1]))  # its successor is the empty suffix
    out = []
    for byte in range(256):
        fronts, at = induced[byte], 0
        while at < len(fronts):  # runs of this byte induce one another
            before = fronts[at] - 1
            before = before[before >= 0]
            before = before[(text[before] == byte) & ~smaller[before]]
            if len(before):
                fronts.append(before)
            at += 1
        bucket = np.concatenate([*fronts, direct[firsts[byte] : firsts[byte + 1]]])
        if not len(bucket):
            continue
        out.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[text[before] > byte]
        letters = text[before]
        order = np.argsort(letters, kind="stable")
        cuts = np.flatnonzero(np.diff(letters[order])) + 1
        for part in np.split(before[order], cuts) if len(before) else ():
            induced[text[part[0]]].append(part)
    return np.concatenate(out) if out else np.empty(0, np.int64)


def joined_strings(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The pieces as one text, the number of 50-byte strings in each, and where these start in the text."""
    lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
    counts = lengths - STRING_BYTES + 1
    starts = np.arange(counts.sum()) + np.repeat(np.cumsum(lengths) - lengths - (np.cumsum(counts) - counts), counts)
    return np.frombuffer(b"".join(pieces), np.uint8), counts, starts


def first_holders(pieces: list[bytes], holders: np.ndarray) -> list[np.ndarray]:
    """For each 50-byte string of each piece, the smallest holder of any piece with the same string."""
    text, counts, starts = joined_strings(pieces)
    ends = np.cumsum(counts)
    number = np.full(len(text), -1, np.int64)
    number[starts] = np.arange(len(starts))
    order = suffix_order(text)
    order = order[number[order] >= 0]
    eights = _words(np.concatenate((text, np.zeros(8, np.uint8))))
    common = np.ones(len(order) - 1, bool)
    for at in (*range(0, STRING_BYTES - 8, 8), STRING_BYTES - 8):
        common &= eights[order[1:] + at] == eights[order[:-1] + at]
    groups = np.concatenate(([0], np.flatnonzero(~common) + 1))
    least = np.minimum.reduceat(np.repeat(holders, counts)[number[order]], groups)
    first = np.empty(len(order), np.int64)
    first[number[order]] = np.repeat(least, np.diff(np.append(groups, len(order))))
    return np.split(first, ends[:-1])


def short_anchors(values: np.ndarray, buckets: int) -> np.ndarray:
    """Anchors as bucket and 32 bits of hash.  Unequal ones seldom meet, and then only cost a comparison of texts."""
    values = values.view(np.uint64)
    return ((values >> np.uint64(32)) % np.uint64(buckets) << np.uint64(32) | values & np.uint64(0xFFFFFFFF)).view(np.int64)


def _send_anchors(buckets: int):
    """From texts to packed short anchors by bucket: each document's distinct ones, with how many it sends."""

    def run(batches):
        for number, batch in enumerate(batches):
            keys, rows = np.unique(batch.column("row_key").to_numpy(), return_index=True)  # repeated rows send once
            found = [np.unique(short_anchors(anchors(text)[1], buckets)) for text in utf8(batch.column("text").take(pa.array(rows)))]
            owner = np.repeat(np.arange(len(found)), [len(f) for f in found])
            values = np.concatenate(found) if found else np.empty(0, np.int64)
            order = np.argsort(values >> 32, kind="stable")
            values, owner, bucket = values[order], owner[order], values[order] >> 32
            out = []
            for part in np.split(np.arange(len(values)), np.flatnonzero(np.diff(bucket)) + 1) if len(values) else ():
                owners, sent = np.unique(owner[part], return_counts=True)
                sender = batch.column("part")[0].as_py() << 32 | number
                out.append((sender, int(bucket[part[0]]), values[part].astype(np.uint32).tobytes(), keys[owners].tobytes(), sent.astype(np.int32).tobytes()))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names=["sender", "bucket", "anchors", "keys", "sent"])

    return lambda batches: released(run(batches))


def _numbers(table: pa.Table, name: str, kind) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(name).to_pylist()), kind)


def _shared_anchors(table: pa.Table) -> pa.Table:
    """Of one bucket: a bit for each anchor that was sent, set if another document sent it too.  Each row gets one answer."""
    values = _numbers(table, "anchors", np.uint32)
    order = np.argsort(values, kind="stable")
    same = values[order[1:]] == values[order[:-1]]
    shared = np.zeros(len(values), bool)
    shared[order[1:][same]] = shared[order[:-1][same]] = True
    ends = np.cumsum([len(sent) // 4 for sent in table.column("anchors").to_pylist()])
    bits = pa.array([np.packbits(part).tobytes() for part in np.split(shared, ends[:-1])], pa.binary())
    return table.select(["sender", "bucket", "keys", "sent"]).append_column("shared", bits)


def _answers_by_document(table: pa.Table) -> pa.Table:
    """Of one batch of documents: for each with a shared anchor, a bit for every distinct anchor in ascending order."""
    table = table.sort_by("bucket")
    keys, sent = _numbers(table, "keys", np.int64), _numbers(table, "sent", np.int32).astype(np.int64)
    counts = [int(np.frombuffer(row, np.int32).sum()) for row in table.column("sent").to_pylist()]
    bits = np.concatenate([np.unpackbits(np.frombuffer(row, np.uint8), count=n) for row, n in zip(table.column("shared").to_pylist(), counts)])
    order = np.argsort(keys, kind="stable")
    own = sent[order]
    bits = bits[np.repeat((np.cumsum(sent) - sent)[order] - np.cumsum(own) + own, own) + np.arange(len(bits))]
    firsts = np.flatnonzero(np.diff(keys[order], prepend=keys[order[0]] - 1))
    parts = np.split(bits, np.cumsum(np.add.reduceat(own, firsts))[:-1])
    rows = [(key, np.packbits(part).tobytes()) for key, part in zip(keys[order][firsts].tolist(), parts) if part.any()]
    return pa.table([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.binary())], names=["row_key", "shared"])


def _cut_pieces(buckets: int):
    """The stretches of text whose strings have a shared anchor."""

    def run(batches):
        for batch in (b.slice(i, CUT_ROWS) for b in batches for i in range(0, b.num_rows, CUT_ROWS)):
            rows = []
            for row, (text, answers) in enumerate(zip(utf8(batch.column("text")), batch.column("shared").to_pylist())):
                starts, own = anchors(text)
                distinct, which = np.unique(short_anchors(own, buckets), return_inverse=True)
                shared = np.zeros(len(distinct), np.uint8)
                for bits in answers:  # several if keys of different documents are equal by chance
                    if len(bits) == -(-len(distinct) // 8):
                        shared |= np.unpackbits(np.frombuffer(bits, np.uint8), count=len(distinct))
                for i in np.flatnonzero(shared[which]).tolist():
                    start, end = int(starts[i]), int(starts[i + 1]) + STRING_BYTES - 1
                    rows.append((row, start, int(own[i]), text[start:end]))
            if rows:
                row, start, anchor, piece = map(pa.array, zip(*rows))
                key = [batch.column(name).take(row) for name in KEY]
                yield pa.RecordBatch.from_arrays([*key, start, anchor, piece], names=[*KEY, "start", "anchor", "piece"])

    return lambda batches: released(run(batches))


def _sorted_together(anchor: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
    """Places of pieces in ascending order of anchor, in parts of about SORTED_BYTES that divide no anchor."""
    firsts = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
    part = (np.cumsum(sizes) - sizes)[firsts] // SORTED_BYTES
    return np.split(np.arange(len(anchor)), firsts[1:][part[1:] != part[:-1]])


def _compare_pieces(table: pa.Table) -> pa.Table:
    """Every distinct piece with its first holder, and where its strings also occur in a document before that one."""
    table = table.sort_by("anchor")
    anchor, holders = table.column("anchor").to_numpy(), table.column("holder").to_numpy()
    rival = np.append(anchor[1:] == anchor[:-1], False)
    rival[1:] |= rival[:-1]
    places = np.flatnonzero(rival)
    earlier: list[list[dict] | None] = [None] * len(anchor)
    sizes = pc.binary_length(table.column("piece")).to_numpy()[places].astype(np.int64)
    for part in _sorted_together(anchor[places], sizes) if len(places) else ():
        together = places[part]
        pieces = table.column("piece").take(pa.array(together)).to_pylist()
        for place, first in zip(together.tolist(), first_holders(pieces, holders[together])):
            edges = np.flatnonzero(np.diff(first < holders[place], prepend=False, append=False)).tolist()
            earlier[place] = [{"from": a, "to": b + STRING_BYTES - 1} for a, b in zip(edges[::2], edges[1::2])]
    spans = pa.array(earlier, pa.list_(pa.struct([("from", pa.int64()), ("to", pa.int64())])))
    return table.select(["anchor", "piece_key", "holder"]).append_column("earlier", spans)


def _hash_strings(batches):
    """Every 50-byte string of each piece: where it starts there, and its hash."""
    for batch in batches:
        if not batch.num_rows:
            continue
        text, counts, starts = joined_strings(batch.column("piece").to_pylist())
        eights, hashes = _words(text), np.zeros(len(starts), np.uint64)
        for at in (*range(0, STRING_BYTES - 8, 8), STRING_BYTES - 8):
            hashes = (hashes ^ eights[starts + at]) * MULTIPLIERS[0]
            hashes ^= hashes >> np.uint64(32)
        row = pa.array(np.repeat(np.arange(batch.num_rows), counts))
        at = np.arange(len(starts)) - np.repeat(np.cumsum(counts) - counts, counts)
        names = ["anchor", "piece_key", "holder"]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(n).take(row) for n in names), pa.array(at), pa.array(hashes.view(np.int64))], names=[*names, "at", "string"]
        )


def _compare_strings(distinct: DataFrame) -> DataFrame:
    """What ``_compare_pieces`` returns, for anchors with any number of pieces."""
    strings = distinct.mapInArrow(_hash_strings, "anchor long, piece_key long, holder long, at long, string long")
    firsts = strings.groupBy("anchor", "string").agg(F.min("holder").alias("first"))
    span = F.struct(F.col("at").alias("from"), (F.col("at") + STRING_BYTES).alias("to"))
    earlier = F.collect_list(F.when(F.col("first") < F.col("holder"), span)).alias("earlier")
    return strings.join(firsts, ["anchor", "string"]).groupBy("anchor", "piece_key", "holder").agg(earlier)


def repeated_spans(texts: DataFrame) -> DataFrame:
    """Byte spans (``from``, ``to``) of each text, by doc_id and text_key, that earlier documents also hold."""
    spark = texts.sparkSession
    texts = texts.filter((F.octet_length("text") >= STRING_BYTES) & F.col("doc_id").isNotNull())
    texts = texts.withColumn("row_key", F.xxhash64(*KEY))
    whole = stored(texts.select(*KEY, "row_key", F.crc32(F.col("text").cast("binary")).alias("sum"), F.octet_length("text").alias("size")), "text-keys")
    # More text makes more buckets, not larger ones, as a task holds a bucket at a time.
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), (whole.agg(F.sum("size")).first()[0] or 0) // BUCKET_BYTES + 1)
    firsts = whole.groupBy("text_key", "sum", "size").agg(F.min("doc_id").alias("first"))
    copies = stored(whole.join(firsts, ["text_key", "sum", "size"]).filter("doc_id > first").select(*KEY, "row_key", "size").distinct(), "text-copies")

    # Copies go as a whole, so their pieces needn't be compared.  Rows are told apart by a hash here, and so by id as well.
    sent = texts.select(F.spark_partition_id().cast("long").alias("part"), "row_key", "text").mapInArrow(
        _send_anchors(buckets), "sender long, bucket long, anchors binary, keys binary, sent binary"
    )
    answers = sent.groupBy("bucket").applyInArrow(_shared_anchors, "sender long, bucket long, keys binary, sent binary, shared binary")
    wanted = answers.groupBy("sender").applyInArrow(_answers_by_document, "row_key long, shared binary")
    wanted = wanted.groupBy("row_key").agg(F.collect_set("shared").alias("shared"))
    wanted = stored(wanted.join(copies.groupBy("row_key").agg(F.collect_set("doc_id").alias("copied")), "row_key", "left"), "shared-anchors")
    pieces = (
        texts.join(wanted.hint("shuffle_hash"), "row_key")
        .filter(F.col("copied").isNull() | ~F.array_contains("copied", F.col("doc_id")))
        .select(*KEY, "text", "shared")
        .mapInArrow(_cut_pieces(buckets), "doc_id long, text_key long, start long, anchor long, piece binary")
    )
    part = F.pmod(F.xxhash64("anchor", F.lit("part")), F.lit(PASSES)).cast("int")
    pieces = stored(pieces.withColumns({"piece_key": F.xxhash64("piece"), "part": part}), "shared-pieces", "part")
    frequent = stored(pieces.groupBy("anchor").count().filter(F.col("count") > SORTED_PIECES).select("anchor"), "frequent-anchors")
    spans = copies.select(*KEY, F.lit(0).cast("long").alias("from"), F.col("size").cast("long").alias("to"))
    for i in range(PASSES):
        spans = spans.union(stored(_earlier_spans(pieces.filter(F.col("part") == i), frequent, buckets), "repeated-spans"))
    return spans


def _earlier_spans(pieces: DataFrame, frequent: DataFrame, buckets: int) -> DataFrame:
    """Spans of these pieces, by text, whose strings an earlier document holds."""
    distinct = lambda some: some.groupBy("anchor", "piece_key").agg(F.min("doc_id").alias("holder"), F.first("piece").alias("piece"))
    many = not frequent.isEmpty()
    few = pieces.join(F.broadcast(frequent), "anchor", "left_anti") if many else pieces
    known = distinct(few).groupBy(F.pmod(F.xxhash64("anchor"), F.lit(buckets)).alias("bucket")).applyInArrow(
        _compare_pieces, "anchor long, piece_key long, holder long, earlier array<struct<from: long, to: long>>"
    )
    if many:
        known = known.union(_compare_strings(distinct(pieces.join(F.broadcast(frequent), "anchor", "left_semi"))))
    spot = pieces.select(*KEY, "start", F.octet_length("piece").cast("long").alias("size"), "anchor", "piece_key")
    all_of_it = F.array(F.struct(F.lit(0).cast("long").alias("from"), F.col("size").alias("to")))
    return (
        spot.join(known, ["anchor", "piece_key"])
        .select(*KEY, "start", F.explode(F.when(F.col("doc_id") > F.col("holder"), all_of_it).otherwise(F.col("earlier"))).alias("s"))
        .select(*KEY, (F.col("start") + F.col("s.from")).alias("from"), (F.col("start") + F.col("s.to")).alias("to"))
    )


def cut(text: bytes | None, spans: list[dict] | None) -> dict:
    """What is left of a text without these spans, and the spans merged where they touch."""
    merged: list[list[int]] = []
    for a, b in sorted((s["from"], s["to"]) for s in spans or ()):
        if merged and a <= merged[-1][1]:
            merged[-1][1] = max(b, merged[-1][1])
        else:
            merged.append([a, b])
    text, edges = text or b"", [0, *(e for span in merged for e in span)]
    kept = b"".join(text[a:b] for a, b in zip(edges[::2], [*edges[1::2], len(text)]))
    return {
        "kept": kept,
        "text": kept.decode("utf-8", "ignore") if merged else None,
        "removed": [{"from": a, "to": b} for a, b in merged],
    }


SPANS = T.ArrayType(T.StructType([T.StructField("from", T.LongType()), T.StructField("to", T.LongType())]))
CUT = T.StructType(
    [T.StructField("kept", T.BinaryType()), T.StructField("text", T.StringType()), T.StructField("removed", SPANS)]
)


def remove_repeats(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", name: str = "repeats") -> DataFrame:
    """Add column ``name``: ``kept``, the text's bytes without repeats, and ``removed``, the byte spans cut out.

    Where something was cut, ``text`` has the kept bytes as text, without characters cut in two.
    A byte goes if any 50-byte string over it also starts in a document with a smaller id; strings are
    judged on the input.  Of equal ids none is smaller.  Null texts are empty; texts without an id stay
    whole and count for nothing.  Other columns are kept; one called ``name`` is replaced.
    """
    texts = docs.select(quoted(doc_id).cast("long").alias("doc_id"), quoted(text).alias("text"), F.xxhash64(quoted(text)).alias("text_key"))
    spans = repeated_spans(texts).groupBy(*KEY).agg(F.collect_list(F.struct("from", "to")).alias("spans"))
    spans = stored(spans, "repeated-spans")
    spans = spans.toDF("repeats of id", "repeats of text", name)
    on = (quoted(doc_id).cast("long") == quoted("repeats of id")) & (F.xxhash64(quoted(text)) == quoted("repeats of text"))
    found = docs.drop(name).join(spans.hint("shuffle_hash"), on, "left").drop("repeats of id", "repeats of text")
    return with_result(
        found, name, CUT, lambda batch: list(map(cut, utf8(batch.column(text)), batch.column(name).to_pylist()))
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut repeated passages out of every document.

    Returns doc_id, n_bytes, n_removed, n_spans (runs cut out) and kept_sha256 of what remains.
    """
    found = remove_repeats(documents(spark, data_dir).select("doc_id", "text"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return found.select(
        "doc_id", size.alias("n_bytes"), (size - F.octet_length("repeats.kept")).alias("n_removed"),
        F.size("repeats.removed").cast("long").alias("n_spans"), F.sha2("repeats.kept", 256).alias("kept_sha256"),
    )
