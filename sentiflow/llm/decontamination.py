"""Benchmark decontamination: find the passages of test items that occur in documents.

Texts are compared as words: ASCII lower-cased, with everything but ASCII letters, digits and
non-ASCII characters as separators.  All runs of 13 words of the items go into one Aho-Corasick
automaton, which reads each document once; matches are mapped back to the original text.
"""

from __future__ import annotations

from collections import defaultdict
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentiflow.llm.frames import documents, quoted, utf8, with_result

WINDOW_WORDS = 13
#: Most bytes of test items in one automaton; larger benchmarks take several passes.
AUTOMATON_BYTES = 16_000_000
#: What each byte becomes: letters lower case, digits and non-ASCII bytes themselves, others a blank.
NORMAL_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
WORDS = regex.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

FOUND = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("n_hit", T.LongType()),
    T.StructField("items", T.ArrayType(T.StringType())),
    T.StructField("words", T.ArrayType(T.IntegerType())),
    T.StructField("passages", T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))),
])


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(NORMAL_BYTES).split()


@lru_cache(maxsize=1)
def automaton(items: tuple[tuple[str | None, bytes], ...]) -> ahocorasick.Automaton:
    """Each item's windows of consecutive words; an item of fewer words is one window."""
    owners = defaultdict(set)
    for item_id, text in items:
        words = words_of(text)
        for i in range(max(min(len(words), 1), len(words) - WINDOW_WORDS + 1)):
            window = words[i : i + WINDOW_WORDS]
            owners[b" %b " % b" ".join(window), len(window)].add(item_id)
    machine = ahocorasick.Automaton()
    for (window, length), ids in owners.items():
        machine.add_word(window.decode("utf-8", "replace"), (length, ids))
    if owners:
        machine.make_automaton()
    return machine


def scan(text: bytes | None, machine: ahocorasick.Automaton) -> tuple[int, np.ndarray, set]:
    """The number of words, the numbers of those inside any window that occurs, and the items with such windows."""
    words = words_of(text)
    found = []
    if len(machine) and words:
        found = list(machine.iter((b" %b " % b" ".join(words)).decode("utf-8", "replace")))
    if not found:
        return len(words), np.empty(0, np.int64), set()
    lengths = [len(w.decode("utf-8", "replace")) + 1 for w in words]
    ends = np.cumsum(lengths)  # of the blank after each word
    last = np.searchsorted(ends, [end for end, _ in found])
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, last + 1, -1)
    np.add.at(edges, last + 1 - np.array([length for _, (length, _) in found]), 1)
    return len(words), np.flatnonzero(np.cumsum(edges[:-1])), set().union(*(ids for _, (_, ids) in found))


def passages(text: bytes, hit: np.ndarray) -> list[dict]:
    """The stretches of the original text that cover runs of hit words, as character offsets."""
    if not len(hit):
        return []
    spans = [m.span() for m in WORDS.finditer(text.decode("utf-8", "replace"))]
    cuts = np.flatnonzero(np.diff(hit) > 1)
    runs = zip(hit[np.concatenate(([0], cuts + 1))].tolist(), hit[np.concatenate((cuts, [len(hit) - 1]))].tolist())
    return [{"start": spans[a][0], "end": spans[b][1]} for a, b in runs]


def find_passages(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text",
    name: str = "contamination", automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Add column ``name``: the document's word count, its words inside benchmark windows, and their items.

    ``passages`` gives the matched stretches as character offsets of the original text.  Null texts have
    no words; items without text match nothing; an item without id counts for hits but isn't listed.
    A benchmark of over ``automaton_bytes`` is dealt to several automata, each in a pass of its own.
    Other columns are kept; one called ``name`` is replaced.
    """
    items = benchmark.select(quoted(item_id).cast("string").alias("id"), quoted(item_text).alias("text")).filter("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // automaton_bytes) or 1
    result = docs.withColumn(name, F.lit(None).cast(FOUND))
    for block in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block)
        result = _pass(result, text, name, tuple((r.id, r.text.encode()) for r in part.collect()))
    return result


def _pass(docs: DataFrame, text: str, name: str, items: tuple) -> DataFrame:
    """Scan with one automaton and add to what earlier passes found."""

    def compute(batch: pa.RecordBatch) -> list[dict]:
        machine, out = automaton(items), []
        for value, before in zip(utf8(batch.column(text)), batch.column(name).to_pylist()):
            n_words, hit, ids = scan(value, machine)
            if before:
                hit = np.union1d(hit, before["words"]).astype(np.int64)
                ids |= set(before["items"])
            listed = sorted(i for i in ids if i is not None)
            out.append({"n_words": n_words, "n_hit": len(hit), "items": listed, "words": hit, "passages": passages(value, hit)})
        return out

    return with_result(docs, name, FOUND, compute)


def contaminated(name: str = "contamination"):
    """Whether at least a twentieth of a document's words lie inside benchmark windows."""
    found = quoted(name)
    return (found["n_hit"] > 0) & (20 * found["n_hit"] >= found["n_words"])


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, for every document, how much of it repeats benchmark items.

    Returns doc_id, n_words, n_hit, n_items, items_sha256 (of the sorted item ids) and contaminated.
    """
    docs = documents(spark, data_dir).select("doc_id", "text")
    found = find_passages(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select(
        "doc_id", "contamination.n_words", "contamination.n_hit",
        F.size("contamination.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("contamination.items", ",").cast("binary"), 256).alias("items_sha256"),
        contaminated().alias("contaminated"),
    )
