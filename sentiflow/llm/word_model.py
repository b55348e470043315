"""Scoring of texts by a hierarchical Pitman-Yor word model.

Every vocabulary word is a context with a restaurant of its own, which serves the words seen after it.
All restaurants share a parent restaurant that decides which word a new table gets.  Words outside the
vocabulary share one context and one dish; a further restaurant, whose counts cover all of them, tells
them apart.  Seating is sampled by Gibbs sweeps over all pairs of neighbouring words, and predictive
probabilities are averaged over the sweeps.

The pairs are counted, seated and looked up as tables, which grow with the corpus.  Only values per
vocabulary word, and those of the most frequent pairs, are held by every task; parameters bound both.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentiflow.llm.frames import documents, quoted, stored, with_result

#: Most words in the vocabulary, and most pairs whose values every task holds; other pairs are joined.
VOCABULARY, HELD_PAIRS = 200_000, 1_000_000
#: Parts in which the other pairs are joined, one after another, to need less disk.
PASSES = 4
#: With this discount the seating's exact distribution has a closed form.
DISCOUNT, STRENGTH = 0.5, 1.0
SWEEPS, AVERAGED_SWEEPS = 4, 3
#: Bytes of text whose words are hashed at once, if no single text is longer.
PIECE = 1 << 18


def _byte_values() -> np.ndarray:
    """A random odd number for each byte: the same for both cases of an ASCII letter, and 0 for ASCII white space."""
    values = np.random.default_rng(0).integers(0, 1 << 64, 256, np.uint64) | np.uint64(1)
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    values[list(b" \t\n\v\f\r")] = 0
    return values


BYTE_VALUES = _byte_values()
#: A word's hash is a polynomial of its bytes' values at this number, modulo 2^64.
BASE = 0x9E3779B97F4A7C15
END = 0


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base``, modulo 2^64."""
    found = np.full(n, base, np.uint64)
    found[:1] = 1
    return np.multiply.accumulate(found)


def tokens(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The hash of each word, in ASCII lower case and parted by ASCII white space, and after each text an end.

    Comes in pieces of whole texts, each with the places where its texts start.  Null texts are empty.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + PIECE, "right")) - 1)
        edges = offsets[first:last + 1] - offsets[first]
        values = BYTE_VALUES[data[offsets[first]:offsets[last]]]
        inside = values != 0
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        heads = edges[:-1][edges[:-1] < edges[1:]]
        begins[heads] = inside[heads]
        begins = np.flatnonzero(begins)
        # White space adds nothing, so a sum may run up to the next word.
        sums = np.add.reduceat(values * powers(BASE, len(values)), begins) if len(begins) else np.empty(0, np.uint64)
        words = (sums * powers(pow(BASE, -1, 1 << 64), len(values))[begins]).view(np.int64)
        stops = np.searchsorted(begins, edges[1:])
        yield np.insert(words, stops, END), np.append(0, stops[:-1] + np.arange(1, len(stops)))
        first = last


def count_words(texts: DataFrame) -> DataFrame:
    """(word, n) over all texts, summed within each batch first."""

    def run(batches):
        for batch in batches:
            word, n = np.unique(np.concatenate([np.empty(0, np.int64), *(found for found, _ in tokens(batch.column("text")))]), return_counts=True)
            yield pa.RecordBatch.from_pydict({"word": word, "n": n})

    return texts.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def most_frequent(counts: DataFrame, limit: int) -> pd.DataFrame:
    """The rows whose ``n`` is above a threshold, chosen from a histogram so that they are at most ``limit``."""
    size = F.floor(F.log2("n") * 8)
    threshold, rows = None, 0
    for bar in sorted(counts.groupBy(size.alias("size")).count().collect(), reverse=True):
        rows += bar["count"]
        if rows > limit:
            break
        threshold = bar["size"]
    return counts.filter(F.lit(False) if threshold is None else size >= threshold).toArrow().to_pandas()


@dataclass(frozen=True)
class Places:
    """Finds distinct numbers by their hash, which takes a third of the time of a binary search among a million."""

    numbers: np.ndarray

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.numbers)

    def of(self, wanted: np.ndarray) -> np.ndarray:
        """The place of each number; -1 for those not here."""
        return self._index.get_indexer(wanted)


@dataclass(frozen=True)
class Vocabulary:
    """The most frequent words, most frequent first, with their counts; totals over all words."""

    words: Places
    counts: np.ndarray
    total: int
    distinct: int

    @property
    def kinds(self) -> int:
        """Contexts, and dishes: each word, and one that stands for all others."""
        return len(self.counts) + 1

    def ranks(self, found: np.ndarray) -> np.ndarray:
        """Rank of each token; the number of words held here for others."""
        at = self.words.of(found)
        return np.where(at < 0, len(self.counts), at)

    def pairs(self, ranks: np.ndarray) -> np.ndarray:
        """Each token's pair, context times ``kinds`` plus dish.  A text starts after an end."""
        return np.concatenate((ranks[-1:], ranks[:-1])) * self.kinds + ranks


@dataclass(frozen=True)
class Restaurants:
    """Per averaged sweep (row), each context's chance of a new table and the parent's chance of each dish."""

    opens: np.ndarray
    parent: np.ndarray

    def shared(self, pairs: np.ndarray) -> np.ndarray:
        """The part of each pair's probability that comes from the parent."""
        context, dish = np.divmod(pairs, self.parent.shape[1])
        return sum(o[context] * p[dish] for o, p in zip(self.opens, self.parent)) / len(self.parent)


@dataclass(frozen=True)
class Model:
    """Word counts, and for each pair that was seen the log10 of its probability over the parent's part.

    After the gains of the held pairs comes a 0, for all others.
    """

    counts: DataFrame
    vocabulary: Vocabulary
    restaurants: Restaurants
    gains: DataFrame
    held_pairs: Places
    held_gains: np.ndarray


def log_factorials(n: np.ndarray) -> np.ndarray:
    """ln(n!) by Stirling's series, right to ten digits; small numbers are first raised by eight."""
    n = np.asarray(n, float)
    x = n + 9
    series = (x - 0.5) * np.log(x) - x + 0.5 * np.log(2 * np.pi) + 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5)
    return series - np.log(np.multiply.reduce([n + i for i in range(1, 9)]))


def seat(rng: np.random.Generator, customers: np.ndarray, new: np.ndarray) -> np.ndarray:
    """Draw the number of tables that this many customers of one dish sit at, one restaurant and dish per element.

    This is a Gibbs step for all customers of the dish at once, given everyone else.  ``new`` is the weight of a table.
    Seatings of n customers at t tables weigh new^t times the generalised Stirling number of n and t, which for a
    discount of 1/2 is (2n-t-1)! / ((n-t)! (t-1)!) times 4^t, up to a factor without t.  That is a Poisson
    distribution of t-1 times a factor with one peak, so Poisson draws are accepted with that factor over its peak.
    """
    tables = (customers > 0).astype(np.int64)
    waiting = np.flatnonzero(customers > 1)
    n, rate = customers[waiting], 2 * new[waiting]
    # The most likely number of further tables, where one more is as likely as one less.
    b = 2 * n - 1 + 2 * rate
    mean = 4 * rate * n / (b + np.sqrt(b * b - 8 * rate * n))
    tilt = np.log(2 * rate / mean)
    height = lambda k, n, tilt: k * tilt + log_factorials(2 * n - 2 - k) - log_factorials(n - 1 - k)
    # The factor peaks there too, where its growth per table, 2 rate / mean * (n-1-k) / (2n-2-k), falls to one.
    growth = np.maximum(2 * rate / mean, 2)
    top = np.clip(np.ceil((n - 1) * (growth - 2) / (growth - 1)), 0, n - 1)
    limit = height(top, n, tilt)
    while len(waiting):
        k = rng.poisson(mean)
        fits = k < n
        fits[fits] = np.log(rng.random(fits.sum())) < height(k[fits], n[fits], tilt[fits]) - limit[fits]
        tables[waiting[fits]] += k[fits]
        waiting, n, mean, tilt, limit = (x[~fits] for x in (waiting, n, mean, tilt, limit))
    return tables


def parent_chances(rng: np.random.Generator, customers: np.ndarray, opened: int) -> tuple[np.ndarray, int]:
    """Seat the parent's customers, which are the tables of all contexts: the chance of each dish, and the tables."""
    # A dish that no restaurant serves yet is as likely a word outside the vocabulary as any in it.
    base = np.append(np.full(len(customers) - 1, 0.5 / max(1, len(customers) - 1)), 0.5)
    base /= base.sum()
    tables = seat(rng, customers, (STRENGTH + DISCOUNT * opened) * base)
    return (customers - DISCOUNT * tables + (STRENGTH + DISCOUNT * tables.sum()) * base) / (STRENGTH + customers.sum()), int(tables.sum())


def per_side(pairs: DataFrame, kinds: int, *columns: str) -> np.ndarray:
    """Sums of each column or expression, per context and per dish."""
    sums = np.zeros((len(columns), 2, kinds), np.int64)
    for side, key in enumerate((F.expr(f"pair div {kinds}"), F.col("pair") % kinds)):
        found = pairs.groupBy(key.alias("key")).agg(*(F.sum(F.expr(c)).alias(f"sum{i}") for i, c in enumerate(columns))).toArrow()
        for i in range(len(columns)):
            sums[i, side, found["key"].to_numpy()] = found[f"sum{i}"].to_numpy()
    return sums


def sample(pairs: DataFrame, customers: np.ndarray, seed: int = 0) -> tuple[DataFrame, Restaurants]:
    """Seat the customers of (pair, n), of which each context has so many, by Gibbs sweeps.

    Returns (pair, n, opened), where ``opened`` sums the tables over the averaged sweeps, and the restaurants.
    A dish ordered once has one table in every sweep, so only the other pairs are drawn.
    """
    rng, kinds = np.random.default_rng(seed), len(customers)
    once, seating = pairs.filter("n = 1"), pairs.filter("n > 1").selectExpr("pair", "n", "1L tables", "0L opened")
    fixed, (tables, dishes) = per_side(pairs, kinds, "if(n = 1, 1L, 0L)", "1L")
    kept = []
    parent, opened = parent_chances(rng, dishes, np.count_nonzero(dishes))
    for sweep in range(SWEEPS):
        averaged = sweep >= SWEEPS - AVERAGED_SWEEPS

        def run(batches, sweep=sweep, averaged=averaged, weight=STRENGTH + DISCOUNT * tables, parent=parent):
            own = np.random.default_rng((seed, sweep, TaskContext.get().partitionId()))
            for batch in batches:
                pair, n, _, before = (c.to_numpy() for c in batch.columns)
                context, dish = np.divmod(pair, kinds)
                drawn = seat(own, n, weight[context] * parent[dish])
                yield pa.RecordBatch.from_pydict({"pair": pair, "n": n, "tables": drawn, "opened": before + drawn * averaged})

        seating = stored(seating.mapInArrow(run, "pair long, n long, tables long, opened long"), "seating")
        tables, dishes = fixed + per_side(seating, kinds, "tables")[0]
        parent, opened = parent_chances(rng, dishes, opened)
        if averaged:
            kept.append(((STRENGTH + DISCOUNT * tables) / (STRENGTH + customers), parent))
    seated = seating.select("pair", "n", "opened").union(once.select("pair", "n", F.lit(AVERAGED_SWEEPS).cast("long")))
    return seated, Restaurants(*map(np.array, zip(*kept)))


def fit(texts: DataFrame) -> Model:
    """Count the words and neighbouring pairs of all texts and sample the seating."""
    counts = stored(count_words(texts), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = most_frequent(counts, VOCABULARY).sort_values(["n", "word"], ascending=[False, True])
    vocabulary = Vocabulary(Places(top["word"].to_numpy(np.int64)), top["n"].to_numpy(np.int64), total, distinct)

    def count(batches):
        for batch in batches:
            pairs = (vocabulary.pairs(vocabulary.ranks(found)) for found, _ in tokens(batch.column("text")))
            pair, n = np.unique(np.concatenate([np.empty(0, np.int64), *pairs]), return_counts=True)
            yield pa.RecordBatch.from_pydict({"pair": pair, "n": n})

    pairs = stored(texts.select("text").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")), "word-pairs")
    customers = np.append(vocabulary.counts, total - int(vocabulary.counts.sum()))
    seated, restaurants = sample(pairs, customers)

    def gain(batches):
        for batch in batches:
            pair, n, opened = (c.to_numpy() for c in batch.columns)
            own = (n - DISCOUNT * opened / AVERAGED_SWEEPS) / (STRENGTH + customers[pair // vocabulary.kinds])
            yield pa.RecordBatch.from_pydict({"pair": pair, "n": n, "gain": np.log10(1 + own / restaurants.shared(pair)).astype(np.float32)})

    gains = stored(seated.mapInArrow(gain, "pair long, n long, gain float"), "word-pair-gains")
    held = most_frequent(gains, HELD_PAIRS)
    return Model(counts, vocabulary, restaurants, gains, Places(held["pair"].to_numpy(np.int64)), np.append(held["gain"].to_numpy(float), 0))


def score(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Add ``n_tokens``, ``n_known``, ``base_score`` and ``score``, log10 probabilities of each whole text.

    ``base_score`` is that of single words with one added to every count.  Words outside the vocabulary
    and pairs that tasks don't hold are looked up by joins.  Null texts are empty: an end alone.  Other
    columns are kept; ones of these names are replaced.
    """
    vocabulary, restaurants, held_pairs, held_gains = model.vocabulary, model.restaurants, model.held_pairs, model.held_gains
    # Tokens and words outside the vocabulary; a new table among them has the weight of an unseen word.
    rare_total, rare_words = vocabulary.total - int(vocabulary.counts.sum()), vocabulary.distinct - len(vocabulary.counts)
    unseen = (STRENGTH + DISCOUNT * rare_words) / (vocabulary.distinct + 1)
    every = vocabulary.total + vocabulary.distinct + 1
    longs = T.ArrayType(T.LongType())
    kind = T.StructType([
        T.StructField("n_tokens", T.LongType()), T.StructField("n_known", T.LongType()), T.StructField("base", T.DoubleType()),
        T.StructField("model", T.DoubleType()), T.StructField("others", longs), T.StructField("pairs", longs),
    ])

    # Per rank; other words add nothing here.
    base = np.append(np.log10((vocabulary.counts + 1) / every), 0)

    def lists(values: np.ndarray, chosen: np.ndarray, starts: np.ndarray) -> pa.Array:
        """The chosen ones of each text's values."""
        ends = np.append(0, np.cumsum(np.add.reduceat(chosen, starts, dtype=np.int64)))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values[chosen], pa.int64()))

    def piece(found: np.ndarray, starts: np.ndarray) -> pa.Array:
        ranks = vocabulary.ranks(found)
        known, pairs = ranks < len(vocabulary.counts), vocabulary.pairs(ranks)
        held = held_pairs.of(pairs)
        return pa.StructArray.from_arrays([
            np.diff(starts, append=len(found)), np.add.reduceat(known, starts, dtype=np.int64), np.add.reduceat(base[ranks], starts),
            np.add.reduceat(np.log10(restaurants.shared(pairs)) + held_gains[held], starts),
            lists(found, ~known, starts), lists(pairs, held < 0, starts),
        ], kind.names)

    def scores(batch: pa.RecordBatch) -> pa.Array | list:
        pieces = [piece(*some) for some in tokens(batch.column(text))]
        return pa.concat_arrays(pieces) if pieces else []

    names = ["n_tokens", "n_known", "base_score", "score"]
    scored = with_result(docs.drop(*names), "word scores", kind, scores)
    scored = stored(scored.drop(text).withColumn("score row", F.monotonically_increasing_id()), "word-scores")
    others = scored.select("score row", F.explode("word scores.others").alias("word")).join(model.counts, "word", "left")
    n = F.coalesce("n", F.lit(0))
    rest = others.groupBy("score row").agg(
        F.count("n").alias("known"), F.sum(F.log10((n + 1) / F.lit(float(every)))).alias("base"),
        F.sum(F.log10((F.greatest(n - DISCOUNT, F.lit(0.0)) + unseen) / F.lit(STRENGTH + rare_total))).alias("rare"),
    )
    pairs = scored.select("score row", F.explode("word scores.pairs").alias("pair"))
    sums = []
    for i in range(PASSES):
        part = F.col("pair") % PASSES == i
        gains = model.gains.filter(part).select("pair", "gain").hint("shuffle_hash")
        sums.append(stored(pairs.filter(part).join(gains, "pair").groupBy("score row").agg(F.sum("gain").alias("gain")), "text-gains"))
    gained = reduce(DataFrame.union, sums).groupBy("score row").agg(F.sum("gain").alias("gain"))
    plus = lambda field, *more: sum((F.coalesce(m, F.lit(0)) for m in more), F.col(f"word scores.{field}"))
    return scored.join(rest, "score row", "left").join(gained, "score row", "left").select(
        *(quoted(c) for c in scored.columns if c not in ("word scores", "score row")), F.col("word scores.n_tokens").alias("n_tokens"),
        plus("n_known", "known").alias("n_known"), plus("base", "base").alias("base_score"), plus("model", "rare", "gain").alias("score"),
    )


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn from six sevenths of the documents and score all.

    Returns doc_id, held_out (whether the document was kept from learning), n_tokens, n_known, train_tokens,
    base_score and score.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    docs = documents(spark, data_dir).select("doc_id", "text", held_out.alias("held_out"))
    model = fit(docs.filter(~F.col("held_out")))
    scored = score(docs, model).withColumn("train_tokens", F.lit(model.vocabulary.total).cast("long"))
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
