"""Byte-level BPE: encode whole texts to token ids by replaying merges over the words at hand, and decode ids.

A text is first cut into pieces (words with their leading space, numbers, punctuation, white
space).  The distinct pieces of a block of texts then form one corpus: an inverted index leads
from each possible merge to the positions of its pair, merges are applied in rank order wherever
their pair stands, and only the neighbours of a merged pair get new index entries.  This costs
time in proportion to the distinct pieces, not to the text, and stays near-linear for pieces of
any length.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentiflow.llm.frames import documents, utf8, with_result

OTHER, LETTER, NUMBER, SPACE = range(4)
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
#: Pieces merged in one replay, which bounds its arrays, and pieces whose ids a
#: Python worker remembers before it starts anew.
REPLAYED_PIECES, REMEMBERED_PIECES = 400_000, 300_000


def read_ranks(path: str) -> dict[bytes, int]:
    """The ranks of a ``.tiktoken`` file: a token in base64 and its id on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """Letter, number, white space or other, by code point, in the tokenizer library's own Unicode version."""
    classes = np.zeros(0x110000, np.uint8)
    characters = "".join(map(chr, chain(range(0xD800), range(0xE000, 0x110000))))
    for pattern, kind in ((r"\p{L}", LETTER), (r"\p{N}", NUMBER), (r"\s", SPACE)):
        matcher = tiktoken.Encoding(
            "classes", pat_str=pattern, mergeable_ranks={bytes([b]): b for b in range(256)}, special_tokens={}
        )
        classes[_code_points(matcher.decode(matcher.encode_ordinary(characters)))] = kind
    return classes


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def split_pieces(text: str) -> list[str]:
    """Cut a text where the vocabulary's split pattern would.

    Runs of one character class are pieces; a single blank before a word, number or punctuation
    run belongs to it; the last character of other white space stands alone before a run; and
    English contractions such as ``'s`` are pieces of their own.
    """
    if not text:
        return []
    points = _code_points(text)
    classes = character_classes()[points]
    starts = np.ones(len(points), bool)
    np.not_equal(classes[1:], classes[:-1], out=starts[1:])
    space = classes == SPACE
    last_spaces = np.flatnonzero(space[:-1] & ~space[1:])
    starts[last_spaces] = True
    starts[last_spaces[points[last_spaces] == 32] + 1] = False
    for at in np.flatnonzero((points == 39) & starts).tolist():
        for ending in CONTRACTIONS:
            if text.startswith(ending, at + 1):
                starts[at + 1] = False
                starts[at + 1 + len(ending) : at + 2 + len(ending)] = True
                break
    cuts = np.flatnonzero(starts).tolist()
    return [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)])]


class Merges:
    """The merges of a vocabulary: for each pair of adjacent tokens that join into a third, that token's rank.

    Ranks are in the order in which the merges were learned, as in every trained vocabulary: then a
    merge never makes a pair of a lower rank, and one pass over the ranks applies them all.
    """

    def __init__(self, ranks: dict[bytes, int]):
        pairs = {
            (ranks[token[:i]] << 32) | ranks[token[i:]]: rank
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        }
        self.keys = np.array(sorted(pairs) or [-2], np.int64)
        self.ranks = np.array([pairs.get(k, -1) for k in self.keys.tolist()], np.int64)
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.int64)

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair's merge, -1 where there is none."""
        keys = (left << 32) | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], -1)


def replay_merges(words: list[bytes], merges: Merges) -> tuple[np.ndarray, np.ndarray]:
    """Apply every merge to all words in rank order, leftmost first.

    Returns the token ids of all words one after another, and how many belong to each word.
    """
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    firsts = np.cumsum(lengths + 1) - lengths  # one place stays empty before each word
    size = int(lengths.sum()) + len(words) + 2
    symbols = np.full(size, -1, np.int64)
    letters = np.frombuffer(b"".join(words), np.uint8)
    symbols[np.arange(len(letters)) + np.repeat(np.arange(1, len(words) + 1), lengths)] = merges.of_byte[letters]
    following, preceding = np.arange(1, size + 1, dtype=np.int32), np.arange(-1, size - 1, dtype=np.int32)
    places: dict[int, list[np.ndarray]] = {}
    waiting: list[int] = []

    def add(starts: np.ndarray) -> None:
        """Index the pairs that begin at these places by the rank of their merge."""
        found = merges.of(symbols[starts], symbols[following[starts]])
        starts, found = starts[found >= 0], found[found >= 0]
        order = np.argsort(found, kind="stable")
        starts, found = starts[order], found[order]
        cuts = np.flatnonzero(found[1:] != found[:-1]) + 1
        for rank, part in zip(found[np.concatenate(([0], cuts))].tolist(), np.split(starts, cuts)) if len(found) else ():
            if rank not in places:
                places[rank] = []
                heapq.heappush(waiting, rank)
            places[rank].append(part)

    add(np.arange(size - 1, dtype=np.int32))
    while waiting:
        rank = heapq.heappop(waiting)
        parts = places.pop(rank)
        at = np.sort(np.concatenate(parts)) if len(parts) > 1 else parts[0]
        at = at[merges.of(symbols[at], symbols[following[at]]) == rank]  # earlier merges took some
        if (following[at[:-1]] == at[1:]).any():  # a run such as aaa: leftmost pairs first
            kept, taken = [], -1
            for place, second in zip(at.tolist(), following[at].tolist()):
                if place != taken:
                    kept.append(place)
                    taken = second
            at = np.array(kept)
        gone = following[at]
        after = following[gone]
        symbols[at], symbols[gone] = rank, -1
        following[at], preceding[after] = after, at
        before = preceding[at]
        before[1:][before[1:] == at[:-1]] = 0  # that pair already begins at a merged place
        add(np.concatenate((before, at)))
    alive = symbols >= 0
    ends = np.cumsum(alive)[firsts + lengths - 1] if len(words) else np.empty(0, np.int64)
    return symbols[alive].astype(np.int32), np.diff(ends, prepend=0)


class Pieces(dict):
    """Distinct pieces met so far, numbered in order, with the token ids of each."""

    def __init__(self):
        self.ids, self.lengths = np.empty(0, np.int32), np.empty(0, np.int64)

    def __missing__(self, piece: str) -> int:
        self[piece] = number = len(self)
        return number

    def merge_new(self, merges: Merges) -> None:
        new = list(islice(self, len(self.lengths), None))
        for start in range(0, len(new), REPLAYED_PIECES):
            ids, lengths = replay_merges([p.encode() for p in new[start : start + REPLAYED_PIECES]], merges)
            self.ids, self.lengths = np.concatenate((self.ids, ids)), np.concatenate((self.lengths, lengths))


#: By vocabulary, the pieces that this Python worker has met.
_REMEMBERED: dict[str, Pieces] = {}


def encode_texts(texts: list[bytes | None], merges: Merges, known: Pieces | None = None) -> list[np.ndarray]:
    """Token ids of each text; none for a null or empty one.  ``known`` keeps the ids of pieces for later calls."""
    known = Pieces() if known is None else known
    if len(known) > REMEMBERED_PIECES:
        known.clear()
        known.__init__()
    numbers = []
    for text in texts:
        pieces = split_pieces((text or b"").decode("utf-8", "replace"))
        numbers.append(np.fromiter(map(known.__getitem__, pieces), np.int32, len(pieces)))
    known.merge_new(merges)
    starts, out = np.cumsum(known.lengths) - known.lengths, []
    for row in numbers:
        lengths = known.lengths[row]
        ends = np.cumsum(lengths)
        places = np.repeat(starts[row] - ends + lengths, lengths)
        out.append(known.ids[places + np.arange(len(places))])
    return out


def encode(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add column ``ids``: the token ids of each whole text, without special tokens.

    Null and empty texts get an empty list.  Every other column is kept; one called ``ids`` is replaced.
    """
    vocabulary, merges = hashlib.sha256(repr(sorted(ranks.items())).encode()).hexdigest(), Merges(ranks)

    def compute(batch: pa.RecordBatch) -> list[np.ndarray]:
        return encode_texts(utf8(batch.column(text)), merges, _REMEMBERED.setdefault(vocabulary, Pieces()))

    return with_result(docs, ids, T.ArrayType(T.IntegerType()), compute)


def decode(tokens: DataFrame, ranks: dict[bytes, int], ids: str = "token_ids", data: str = "decoded") -> DataFrame:
    """Add column ``data``: the bytes that each list of token ids stands for; a null list gives no bytes."""
    words = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        words[rank] = token

    def compute(batch: pa.RecordBatch) -> list[bytes]:
        lists = batch.column(ids)
        flat = lists.flatten().to_numpy()
        ends = np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)).tolist()
        return [b"".join(map(words.__getitem__, flat[a:b].tolist())) for a, b in zip([0, *ends], ends)]

    return with_result(tokens, data, T.BinaryType(), compute)


def encode_documents(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Encode every document, decode the ids again, and report both as digests.

    Returns doc_id, n_tokens, ids_sha256 (of the decimal ids joined by commas) and decoded_sha256
    (of the decoded bytes, which equal the text's own).
    """
    ranks = read_ranks(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    tokens = encode(documents(spark, data_dir).select("doc_id", "text"), ranks).drop("text")
    return digests(decode(tokens, ranks))


def digests(decoded: DataFrame) -> DataFrame:
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
