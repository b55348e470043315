"""Token ids in files of fixed-width numbers, which can be read from any place.

All documents follow one another in ascending order of their ids, as one long row of token ids cut into
files.  Every id takes as many bits as the largest id of the vocabulary needs.  A file holds:

* blocks of equally many ids, the last one shorter, every block from a whole byte on;
* the documents' ids and lengths, and the offset of each block, as 64-bit integers;
* a tail of five 64-bit integers: documents, token ids, bits of an id, ids in a block, and ``MARK``.

A block is unpacked at once with numpy, and its offset leads to any token id without reading what is before it.
"""

from __future__ import annotations

import os
import uuid
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from sentiflow.llm.frames import documents, quoted, stored, utf8, with_result
from sentiflow.session import fresh_dir

#: Token ids in a block, and about as many as a reader or writer holds at once.  A multiple of eight, so that blocks end on a byte.
BLOCK_IDS, HELD_IDS = 1 << 16, 1 << 22
#: Last number of each file, the size of its tail, and what stands for a missing document id.
MARK, TAIL_BYTES, NO_ID = 0x31534449, 40, -(1 << 63)
#: Numbers of whole bytes, by their bits; these need no packing.
WHOLE = {8: "<u1", 16: "<u2", 32: "<u4"}
#: The end of a word and the punctuation that closes it.
CLOSING = r"([A-Za-z])([.,;:!?]+)$"
#: Bytes of distinct words after which a worker forgets their token ids.
REMEMBERED_BYTES = 32 << 20

FILES = "part int, file string, documents long, ids long"
TOKENS = "doc_id long, start long, ids binary"


def bits_for(vocabulary: int) -> int:
    """Bits that the largest id of a vocabulary of that size needs."""
    return max(1, (vocabulary - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """The ids in ``bits`` bits each, lowest first; at most 32 bits."""
    if bits in WHOLE:
        return ids.astype(WHOLE[bits]).tobytes()
    groups = np.zeros((-(-len(ids) // 8), 8), np.uint64)
    groups.reshape(-1)[: len(ids)] = ids
    out = np.zeros((len(groups), bits), np.uint8)
    for lane in range(8):
        byte, shift = divmod(lane * bits, 8)
        values = groups[:, lane] << np.uint64(shift)
        for k in range(-(-(shift + bits) // 8)):
            out[:, byte + k] |= (values >> np.uint64(8 * k)).astype(np.uint8)
    return out.tobytes()[: -(-len(ids) * bits // 8)]


def unpack(data: bytes, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids of packed bytes."""
    if bits in WHOLE:
        return np.frombuffer(data, WHOLE[bits], count).astype(np.uint32)
    groups = -(-count // 8)
    packed = np.zeros(groups * bits, np.uint8)
    held = np.frombuffer(data, np.uint8)[: len(packed)]
    packed[: len(held)] = held
    packed = packed.reshape(groups, bits)
    out = np.empty((groups, 8), np.uint32)
    for lane in range(8):
        byte, shift = divmod(lane * bits, 8)
        values = np.zeros(groups, np.uint64)
        for k in range(-(-(shift + bits) // 8)):
            values |= packed[:, byte + k].astype(np.uint64) << np.uint64(8 * k)
        out[:, lane] = (values >> np.uint64(shift)) & np.uint64((1 << bits) - 1)
    return out.reshape(-1)[:count]


class Parts(dict):
    """Words and closing punctuation met so far, numbered in order, with the token ids of each."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer, self.bytes, self.new = tokenizer, 0, []
        self.ids, self.lengths = np.empty(0, np.uint32), np.empty(0, np.int64)

    def __missing__(self, part: bytes) -> int:
        self[part] = number = len(self)
        self.new.append(part.decode("utf-8", "replace"))
        self.bytes += len(part)
        return number

    def encode_new(self) -> None:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(self.new, add_special_tokens=False)]
        self.ids = np.concatenate((self.ids, np.fromiter(chain.from_iterable(found), np.uint32)))
        self.lengths = np.concatenate((self.lengths, np.fromiter(map(len, found), np.int64, len(found))))
        self.new = []


def joined(ids: np.ndarray, lengths: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Of lists of these lengths, which follow one another in ``ids``, the chosen ones one after the other."""
    own = lengths[chosen]
    places = np.repeat((np.cumsum(lengths) - lengths)[chosen] - np.cumsum(own) + own, own)
    return ids[places + np.arange(len(places))]


def sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of runs of so many values."""
    return np.diff(np.concatenate(([0], np.cumsum(values)))[np.cumsum(counts)], prepend=0)


def encode_texts(texts: pa.Array, known: Parts, end_id: int | None) -> list[np.ndarray]:
    """Token ids of each text, and the end id."""
    if known.bytes > REMEMBERED_BYTES:
        known.clear()
        known.__init__(known.tokenizer)
    split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words = split.flatten().dictionary_encode()
    halves = pc.split_pattern(pc.replace_substring_regex(words.dictionary, CLOSING, r"\1 \2"), " ")
    parts = halves.flatten().dictionary_encode()
    numbers = np.fromiter(map(known.__getitem__, utf8(parts.dictionary)), np.int64, len(parts.dictionary))[parts.indices.to_numpy()]
    known.encode_new()
    ids, lengths = joined(known.ids, known.lengths, numbers), sums(known.lengths[numbers], pc.list_value_length(halves).to_numpy())
    chosen = words.indices.to_numpy()
    ends = np.cumsum(sums(lengths[chosen], pc.list_value_length(split).to_numpy()))
    last = np.array([] if end_id is None else [end_id], np.uint32)
    return [np.concatenate((own, last)) for own in np.split(joined(ids, lengths, chosen), ends[:-1])]


def check_splits_words(tokenizer: Tokenizer) -> None:
    """Fail for a tokenizer whose ids for a word, or for punctuation, depend on what is next to it."""
    ids = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    if ids("One two, three?! \n") != ids("One") + ids("two") + ids(",") + ids("three") + ids("?!"):
        raise ValueError("token files need a tokenizer that drops white space and splits words from punctuation")


#: The tokenizer and words of this Python worker, by the tokenizer's definition.
_REMEMBERED: dict[str, Parts] = {}


def encode(docs: DataFrame, tokenizer: str, end_id: int | None = None, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add column ``ids``: ``length`` and ``packed`` token ids of each whole text.

    ``tokenizer`` is the definition (JSON) of one that drops white space and splits words from punctuation, so that
    each distinct word is encoded once.  Strings of special tokens are ordinary text.  A null text is empty.  ``end_id`` follows each text.  A column called ``ids`` is replaced.
    """
    check_splits_words(Tokenizer.from_str(tokenizer))
    bits = bits_for(Tokenizer.from_str(tokenizer).get_vocab_size())

    def compute(batch: pa.RecordBatch) -> list[dict]:
        if tokenizer not in _REMEMBERED:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            own = Tokenizer.from_str(tokenizer)
            own.encode_special_tokens = True
            _REMEMBERED[tokenizer] = Parts(own)
        found = encode_texts(batch.column(text), _REMEMBERED[tokenizer], end_id)
        return [{"length": len(f), "packed": pack(f, bits)} for f in found]

    packed = T.StructType([T.StructField("length", T.LongType()), T.StructField("packed", T.BinaryType())])
    return with_result(docs, ids, packed, compute)


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder that all executors share, such as file:, hdfs: or s3: ones."""
    return fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


class TokenFile:
    """One file, of which any stretch of token ids can be read."""

    def __init__(self, system: fs.FileSystem, path: str):
        self.file = system.open_input_file(path)
        size = self.file.size()
        numbers = lambda count, end: np.frombuffer(self.file.read_at(8 * count, end - 8 * count), np.int64)
        documents, self.length, self.bits, self.block, mark = numbers(5, size).tolist()
        if mark != MARK:
            raise ValueError(f"{path} holds no token ids, or was cut off")
        blocks = -(-self.length // self.block)
        tables = numbers(2 * documents + blocks + 1, size - TAIL_BYTES)
        self.doc_ids, self.lengths, self.offsets = np.split(tables, [documents, 2 * documents])

    def ids(self, first: int, count: int) -> np.ndarray:
        """Token ids from place ``first`` on, at most ``count``."""
        count = min(count, self.length - first)
        if count <= 0:
            return np.empty(0, np.uint32)
        block, end = first // self.block, -(-(first + count) // self.block)
        start = int(self.offsets[block])
        data = self.file.read_at(int(self.offsets[end]) - start, start)
        skipped = first - block * self.block
        return unpack(data, self.bits, skipped + count)[skipped:]


class Writer:
    """Writes one file, a block as soon as it is full."""

    def __init__(self, system: fs.FileSystem, path: str, bits: int, block: int):
        self.out, self.bits, self.block = system.open_output_stream(path, compression=None), bits, block
        self.held, self.count = [], 0
        self.doc_ids, self.lengths, self.offsets = [], [], [0]

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        self.doc_ids.append(doc_id)
        self.lengths.append(len(ids))
        self.held.append(ids)
        self.count += len(ids)
        if self.count >= self.block:
            self._write(self.count // self.block * self.block)

    def _write(self, count: int) -> None:
        ids = np.concatenate(self.held)
        for start in range(0, count, self.block):
            data = pack(ids[start : min(start + self.block, count)], self.bits)
            self.out.write(data)
            self.offsets.append(self.offsets[-1] + len(data))
        self.held, self.count = [ids[count:]], len(ids) - count

    def close(self) -> tuple[int, int]:
        """Write what is left and the tables; the number of documents and of token ids."""
        if self.count:
            self._write(self.count)
        documents, length = len(self.doc_ids), sum(self.lengths)
        self.out.write(np.array([*self.doc_ids, *self.lengths, *self.offsets, documents, length, self.bits, self.block, MARK], np.int64).tobytes())
        self.out.close()
        return documents, length


def write_token_files(encoded: DataFrame, folder: str, bits: int, doc_id: str = "doc_id", ids: str = "ids", block_ids: int = BLOCK_IDS) -> DataFrame:
    """Write the ids that ``encode`` made into files under ``folder`` and return a table of the files.

    Documents follow one another in ascending order of their ids, those without an id first.  Equal ids are
    ordered by their token ids.  Each file has a row: its place in the order, name, documents and token ids.
    A task that runs again writes a file of another name; the table names only the one that counts.
    """
    rows = encoded.select(
        quoted(doc_id).cast("long").alias("doc_id"), F.col(f"`{ids}`.length").alias("length"), F.col(f"`{ids}`.packed").alias("packed"),
        F.xxhash64(F.col(f"`{ids}`.packed")).alias("hash"), F.monotonically_increasing_id().alias("row"),
    )
    rows = stored(rows, "encoded-documents")  # so that finding the ranges doesn't encode all texts once more
    order = ["doc_id", "hash", "row"]
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order).select(F.spark_partition_id().alias("part"), "doc_id", "length", "packed")

    def write(batches):
        system, root = open_folder(folder)
        system.create_dir(root)
        writer, name, part = None, f"{uuid.uuid4().hex}.ids", None
        for batch in batches:
            for part, key, length, packed in zip(*(c.to_pylist() for c in batch.columns)):
                writer = writer or Writer(system, f"{root}/{name}", bits, block_ids)
                writer.add(NO_ID if key is None else key, unpack(packed, bits, length))
        if writer:
            documents, length = writer.close()
            yield pa.RecordBatch.from_pylist([{"part": part, "file": name, "documents": documents, "ids": length}], arrow_files)

    arrow_files = pa.schema([("part", pa.int32()), ("file", pa.string()), ("documents", pa.int64()), ("ids", pa.int64())])
    return stored(ordered.mapInArrow(write, FILES), "token-files")


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Every document of the files: its id, the number of token ids ahead of it, and its own as 32-bit integers."""
    ahead = F.coalesce(F.sum("ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = files.withColumn("start", ahead)

    def read(batches):
        system, root = open_folder(folder)
        for batch in batches:
            for name, start in zip(batch.column("file").to_pylist(), batch.column("start").to_pylist()):
                file = TokenFile(system, f"{root}/{name}")
                firsts = np.concatenate(([0], np.cumsum(file.lengths)))
                low = 0
                while low < len(file.lengths):
                    high = max(low + 1, int(np.searchsorted(firsts, firsts[low] + HELD_IDS, "right")) - 1)
                    data = file.ids(int(firsts[low]), int(firsts[high] - firsts[low])).astype("<u4").tobytes()
                    cuts = (4 * (firsts[low : high + 1] - firsts[low])).tolist()
                    keys = file.doc_ids[low:high]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys, mask=keys == NO_ID), pa.array(start + firsts[low:high]), pa.array([data[a:b] for a, b in zip(cuts, cuts[1:])], pa.binary())],
                        names=["doc_id", "start", "ids"],
                    )
                    low = high

    # The table is tiny next to what it names, so each file gets a task of its own.
    return placed.select("part", "file", "start").repartitionByRange(max(1, files.count()), "part").mapInArrow(read, TOKENS)


def documents_in_token_files(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write the token ids of all documents, each with an end id of 1, to files, and report them as read back.

    Returns doc_id, start (token ids of all documents before it), n_tokens and ids_crc32.
    """
    tokenizer = Path(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).read_text()
    folder = fresh_dir(spark, "token-files")
    encoded = encode(documents(spark, data_dir).select("doc_id", "text"), tokenizer, end_id=1)
    files = write_token_files(encoded, folder, bits_for(Tokenizer.from_str(tokenizer).get_vocab_size()))
    found = read_token_files(files, folder)
    return found.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
