"""Byte-level BPE against the tokenizer library, and exact round trips."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
import tiktoken

from sentiflow.llm import byte_bpe

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Made-up texts with odd spacing, contractions, numbers, long runs and rare characters.
ODD_TEXTS = [
    None, "", " ", "  ", "\n", " \n ", "a", "'s", "it's we'll 'tis 'S o'ts''d's  'm", "x  ' re 'rex\t's\n'd",
    "a" * 5000, " " * 3000 + "b", "12ab34 ½ Ⅷ", "é   　x\u0085y", "😀😀 ñandú", "\x1c\x1d a\x1e",
    "<|endoftext|>", "�​", "ababababab abab aab",
]


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_the_librarys_on_odd_and_random_texts(ranks, library):
    rng = random.Random(5)
    alphabet = "aabetrs '''  \n\t\r.,!1२é漢😀_  SD"
    texts = ODD_TEXTS + ["".join(rng.choices(alphabet, k=rng.randint(1, 60))) for _ in range(3000)]
    found = byte_bpe.encode_texts([t if t is None else t.encode() for t in texts], byte_bpe.Merges(ranks))
    for text, ids in zip(texts, found):
        assert ids.tolist() == library.encode_ordinary(text or ""), repr(text)


def test_every_token_encodes_to_itself(ranks):
    ids, lengths = byte_bpe.replay_merges(list(ranks), byte_bpe.Merges(ranks))
    assert ids.tolist() == list(ranks.values()) and (lengths == 1).all()


def test_documents_round_trip(spark, sf001, ranks, library):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    found = {r.doc_id: r for r in byte_bpe.encode_documents(spark, sf001).collect()}
    assert len(found) == len(docs)
    for doc in docs:
        ids = library.encode_ordinary(doc.text or "")
        row = found[doc.doc_id]
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256((doc.text or "").encode()).hexdigest()


def test_odd_rows_and_clashing_columns(spark, ranks):
    rows = [(i, t, "kept", [7]) for i, t in enumerate(ODD_TEXTS)] + [(None, "twice", None, None)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, decoded string, token_ids array<int>")
    out = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).collect()
    assert [bytes(r.decoded) for r in out] == [(r[1] or "").encode() for r in rows]
    assert byte_bpe.digests(byte_bpe.decode(byte_bpe.encode(docs.limit(0), ranks), ranks)).count() == 0
