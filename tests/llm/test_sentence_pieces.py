"""SentencePiece encoding against the public library."""

from __future__ import annotations

import hashlib
import random

import pytest

from ledgerspark.llm import byte_pairs, sentence_pieces


@pytest.fixture(scope="module")
def codec():
    return sentence_pieces.codec(byte_pairs.vocabulary_file("piece_bpe_32k.model"))


def made_up_texts(codec) -> list[str]:
    """Random runs of pieces, spaces and characters that the model has no piece for."""
    pick, pieces = random.Random(9), list(codec.ids)
    odd = [" ", "  ", " " * 19, "\n", "\t", "\x00", "▁", "é", "日本", "😀", "<s>", "<0x0A>", "</s>", "\xa0", "ing"]
    texts = ["", " ", "▁", "a" * 9000, " " * 9000, "日本語" * 3000]
    for _ in range(8000):
        parts = [pick.choice(odd) if pick.random() < 0.4 else pick.choice(pieces).replace("▁", " ") for _ in range(pick.randint(1, 12))]
        texts.append("".join(parts) if pick.random() < 0.6 else "".join(parts).replace(" ", ""))
    return texts


def test_encoding_equals_the_library(codec):
    for text in made_up_texts(codec):
        ids = codec.encode(text)
        assert ids == codec.library.encode(text), text[:80]
        assert codec.library.decode(ids) == codec.decode(ids)


def test_a_whole_text_encodes_like_its_words(codec):
    for text in made_up_texts(codec)[:500]:
        assert list(codec.encode_word(codec.library.normalize(text))) == codec.encode(text), text[:80]


def test_tables_with_nulls_repeats_and_clashing_columns(spark, codec):
    path = byte_pairs.vocabulary_file("piece_bpe_32k.model")
    rows = [(1, None), (1, ""), (2, "Hello there,  world"), (2, "Hello there,  world"), (None, "x y " * 4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'old' as piece_ids", "7 as n_tokens")
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    ids = [codec.library.encode(text or "") for _, text in rows]
    assert sorted(map(repr, (tuple(r) for r in sentence_pieces.round_trip_digests(docs, path).collect()))) == sorted(
        repr((i, len(found), digest(",".join(map(str, found))), digest(text or ""))) for (i, text), found in zip(rows, ids))
    encoded = sentence_pieces.encode_texts(docs, path)
    assert encoded.columns == ["doc_id", "text", "n_tokens", "piece_ids"]
    assert sorted(r.piece_ids for r in encoded.collect()) == sorted(ids)
    decoded = sentence_pieces.decode_texts(encoded, path)
    assert sorted(r.text for r in decoded.collect()) == sorted(text or "" for _, text in rows)
    assert sentence_pieces.round_trip_digests(docs.limit(0), path).count() == 0
