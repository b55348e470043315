"""Language identification with one bit-sliced Bloom filter over character n-grams.

Every slot of the filter holds one bit per language, so a single look-up tells which of all learned
languages use an n-gram.  A text's score for a language is the share of its n-grams found there,
less the share that the filter would report by chance.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentiflow.llm.frames import documents, quoted, utf8, with_result

UNDETERMINED = "und"
#: Slots of the filter as a power of two, and the multipliers that pick an n-gram's slots.
SLOT_BITS, SLOT_MULTIPLIERS = 18, (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
MOST_LANGUAGES = 4096
BLANK = 32


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def trigrams(text: bytes | None) -> np.ndarray:
    """The character trigrams of a text's lower-cased words, one per letter; a blank marks a word's edge.

    A trigram is its three code points in one number.  Characters other than letters count as blanks.
    """
    lowered = (text or b"").decode("utf-8", "replace").lower()
    points = np.frombuffer(f" {lowered} ".encode("utf-32-le"), np.uint32)
    points = np.where(letters()[points], points, BLANK).astype(np.int64)
    middle = np.flatnonzero(points[1:-1] != BLANK) + 1
    return (points[middle - 1] << 42) | (points[middle] << 21) | points[middle + 1]


@dataclass(frozen=True)
class LanguageFilter:
    """slots: one row of language bits (packed in bytes) per slot; chance: each language's false-positive rate."""

    languages: list[str]
    slots: np.ndarray
    chance: np.ndarray

    @staticmethod
    def of(grams_by_language: dict[str, np.ndarray]) -> LanguageFilter:
        languages = list(grams_by_language)
        bits = np.zeros((1 << SLOT_BITS, 8 * -(-max(1, len(languages)) // 8)), bool)
        for i, grams in enumerate(grams_by_language.values()):
            for slots in _slots(grams):
                bits[slots, i] = True
        chance = bits.mean(axis=0)[: len(languages)] ** len(SLOT_MULTIPLIERS)
        return LanguageFilter(languages, np.packbits(bits, axis=1), chance)

    def shares(self, grams: np.ndarray) -> np.ndarray:
        """Per language, the share of these n-grams that it uses, corrected for chance hits."""
        found = np.bitwise_and.reduce([self.slots[slots] for slots in _slots(grams)])
        sets, counts = np.unique(found, axis=0, return_counts=True) if found.shape[1] > 1 else _byte_counts(found)
        hits = counts @ np.unpackbits(sets, axis=1)[:, : len(self.languages)].astype(np.int64)
        return np.clip((hits / len(grams) - self.chance) / (1 - self.chance), 0, 1)


def _slots(grams: np.ndarray) -> list[np.ndarray]:
    unsigned = grams.astype(np.uint64)
    return [(unsigned * np.uint64(m)) >> np.uint64(64 - SLOT_BITS) for m in SLOT_MULTIPLIERS]


def _byte_counts(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.arange(256, dtype=np.uint8)[:, None], np.bincount(found[:, 0], minlength=256)


def fit(
    labelled: DataFrame, text: str = "text", lang: str = "lang", doc_id: str = "doc_id",
    docs_per_language: int = 2000, grams_per_language: int = 600,
) -> LanguageFilter:
    """Learn each language's most frequent trigrams from at most ``docs_per_language`` whole texts of it.

    The sample is the documents with the smallest hashed ids, so it doesn't depend on partitions.
    Rows without text or language teach nothing.  The languages come in order of their names.
    """
    named = labelled.select(quoted(doc_id).alias("id"), quoted(text).alias("text"), quoted(lang).alias("lang"))
    named = named.filter("text is not null and lang is not null")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    # Hashes are even, so a bound on them leaves few more documents to rank than are wanted, however large a language is.
    sizes = named.groupBy("lang").agg(F.count("*").alias("rows"))
    low = F.xxhash64("id") / F.lit(2.0**64) + 0.5 <= (2 * docs_per_language + 100) / F.col("rows")
    sample = (
        named.select("id", "lang").join(sizes, "lang").filter(low).select("id", "lang").withColumn("place", F.row_number().over(order))
        .filter(F.col("place") <= docs_per_language).select("id", "lang")
    )
    languages = sample.select("lang").distinct().limit(MOST_LANGUAGES + 1).count()
    if languages > MOST_LANGUAGES:
        raise ValueError(f"more than {MOST_LANGUAGES} languages")
    # The sample has at most languages x docs_per_language rows of an id and a name.
    texts = named.join(F.broadcast(sample.distinct()), ["id", "lang"], "left_semi").select("lang", "text")

    def count(batches):
        for batch in batches:
            by_language: dict[str, list[np.ndarray]] = {}
            for name, value in zip(batch.column(0).to_pylist(), utf8(batch.column(1))):
                by_language.setdefault(name, []).append(trigrams(value))
            for name, grams in by_language.items():
                gram, n = np.unique(np.concatenate(grams), return_counts=True)
                yield pa.RecordBatch.from_pydict({"lang": [name] * len(gram), "gram": gram, "n": n})

    counts = texts.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    frequent = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = (
        counts.withColumn("place", F.row_number().over(frequent)).filter(F.col("place") <= grams_per_language)
        .groupBy("lang").agg(F.collect_list("gram").alias("grams")).orderBy("lang")
    )
    return LanguageFilter.of({row.lang: np.array(row.grams, np.int64) for row in top.collect()})


def identify(docs: DataFrame, model: LanguageFilter, text: str = "text", name: str = "language") -> DataFrame:
    """Add column ``name``: a struct of the language found (``lang``) and its ``score`` from 0 to 1.

    Null texts and texts without letters get ``und`` and 0, as does every text where no language was
    learned.  Ties go to the first language by name.  Other columns are kept; one called ``name`` is replaced.
    """

    def one(value: bytes | None) -> dict:
        grams = trigrams(value)
        if not len(grams) or not model.languages:
            return {"lang": UNDETERMINED, "score": 0.0}
        shares = model.shares(grams)
        best = int(shares.argmax())
        return {"lang": model.languages[best], "score": float(shares[best])}

    kind = T.StructType([T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType())])
    return with_result(docs, name, kind, lambda batch: list(map(one, utf8(batch.column(text)))))


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from learning: a third of all, by checksum of the id."""
    return F.coalesce(F.crc32(quoted(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn from two thirds of the labelled documents and predict the language of all.

    Returns doc_id, held_out (whether the document was kept from learning), lang_pred and score.
    """
    docs = documents(spark, data_dir)
    model = fit(docs.filter(~held_out()))
    found = identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out().alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score")
