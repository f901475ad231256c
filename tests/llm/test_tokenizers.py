"""The tokenizer operators against the public tokenizer libraries."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from ledgerspark.llm import byte_pairs, token_counts
from ledgerspark.llm.merges import SPLIT_PATTERN

# Made-up text pieces that touch every branch of the split pattern.
PIECES = ["a", "the", "ing", "'s", "'ll", " ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "é", "日本", "😀", "½", "٣", "_", "́",
          "aaaa", "ththth", "<|endoftext|>", "\x00", "-", "12345"]


@pytest.fixture(scope="module")
def texts() -> list[str]:
    pick = random.Random(5)
    return ["", " ", "word " * 3000, "a" * 5000] + ["".join(pick.choices(PIECES, k=pick.randint(1, 14))) for _ in range(3000)]


def test_encoding_equals_the_library_and_decodes_to_the_same_bytes(texts):
    path = byte_pairs.vocabulary_file("byte_bpe_multi_50k.tiktoken")
    ranks = byte_pairs.read_ranks(path)
    library = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    codec = byte_pairs.codec(path)
    for text in texts:
        ids = codec.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text), text[:80]
        assert codec.decode(ids) == text.encode()


def test_counts_equal_the_library_however_a_text_is_cut(texts):
    path = byte_pairs.vocabulary_file("byte_bpe_50k.json")
    library, counter = Tokenizer.from_file(path), token_counts.counter(path)
    pick = random.Random(6)
    for text in texts:
        expected = len(library.encode(text, add_special_tokens=False).ids)
        assert counter.count(text) == expected, text[:80]
        if "<|" not in text:  # a special token must lie within one chunk
            size = pick.randint(3, 900)
            chunks = [text[i:i + size] for i in range(0, len(text), size)] or [""]
            assert counter.total(token_counts._scan(counter, list(map(counter.chunk_map, chunks)))) == expected


def test_tables_with_nulls_repeats_and_long_texts(spark):
    rows = [(1, None), (1, ""), (2, "Hello there,  world"), (2, "Hello there,  world"), (None, "x y " * 400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumnRenamed("doc_id", "doc_id")
    counted = token_counts.count_tokens(docs, byte_pairs.vocabulary_file("byte_bpe_50k.json"), limit=3, chunk_chars=100).collect()
    library = Tokenizer.from_file(byte_pairs.vocabulary_file("byte_bpe_50k.json"))
    expected = sorted((str(i), len((t or "").encode()), n := len(library.encode(t or "").ids), n > 3) for i, t in rows)
    assert sorted((str(r.doc_id), r.n_bytes, r.n_tokens, r.over_limit) for r in counted) == expected

    ranks = byte_pairs.vocabulary_file("byte_bpe_multi_50k.tiktoken")
    digests = byte_pairs.round_trip_digests(docs, ranks).collect()
    assert sorted(r.decoded_sha256 for r in digests) == sorted(hashlib.sha256((t or "").encode()).hexdigest() for _, t in rows)
    clash = docs.selectExpr("doc_id", "text", "'old' as token_ids", "1 as extra")
    encoded = byte_pairs.encode_texts(clash, ranks)
    assert encoded.columns == ["doc_id", "text", "extra", "token_ids"] and encoded.count() == len(rows)
    assert byte_pairs.encode_texts(docs.limit(0), ranks).count() == 0


def test_vocabulary_folder_comes_from_the_caller_or_the_environment():
    assert byte_pairs.vocabulary_file("x", "/some/folder") == "/some/folder/x"
    assert byte_pairs.vocabulary_file("x") == os.path.join(os.environ["TOKENIZER_DIR"], "x")
