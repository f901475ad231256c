"""Byte-level BPE encoding and decoding of whole texts.

A piece of text is encoded in one pass over its bytes.  An Aho-Corasick
automaton, fed with the bytes as Latin-1 characters, lists the vocabulary
entries at every position; the encoder takes the longest that can follow the
token before it and steps back when none can.  Whether two tokens can be
neighbours is worked out once per pair and remembered.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import os
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.merges import ADJACENT_SPACES, SPLIT, Compatibility, Remembered


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: one base64 token and its id per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class BytePairCodec:
    """Encodes text to token ids and back for one vocabulary of byte ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.fits = Compatibility(lambda a, b: ranks.get(a + b))
        self.automaton = ahocorasick.Automaton()
        for token in ranks:
            self.automaton.add_word(token.decode("latin-1"), token)
        self.automaton.make_automaton()
        self.pieces = Remembered(lambda piece: np.array(self.encode_piece(piece.encode()), "<u4").tobytes())
        self.words = Remembered(lambda word: self._split_and_encode(" " + word))  # a word after a space

    def encode_piece(self, piece: bytes) -> list[int]:
        """The ids of one piece, as lowest-rank-first merging would give them."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        at: list[list[bytes]] = [[] for _ in piece]  # vocabulary entries by start, shortest first
        for end, token in self.automaton.iter(piece.decode("latin-1")):
            at[end + 1 - len(token)].append(token)
        fits, size, chosen, position = self.fits, len(piece), [], 0
        while position < size:
            before = chosen[-1] if chosen else None
            options = at[position]
            while options:
                if fits[before, options[-1]]:
                    break
                options.pop()
            if options:
                chosen.append(options[-1])
                position += len(options[-1])
                continue
            # Nothing fits here after ``before``, and no other path can reach this
            # position with another last token: drop ``before`` and try its next shorter option.
            chosen.pop()
            position -= len(before)
            at[position].pop()
        return [self.ranks[token] for token in chosen]

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        if ADJACENT_SPACES.search(text):
            return self._split_and_encode(text)
        first, *rest = text.split(" ")
        return self._split_and_encode(first) + b"".join(map(self.words.__getitem__, rest))

    def _split_and_encode(self, text: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, SPLIT.findall(text)))

    def decode(self, ids: bytes) -> bytes:
        """The bytes that a list of ids stands for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@functools.lru_cache(maxsize=2)
def codec(path: str) -> BytePairCodec:
    """The codec of a rank file, built once per Python process."""
    return BytePairCodec(read_ranks(path))


def encode_texts(docs: DataFrame, ranks_path: str, text: str = "text") -> DataFrame:
    """``docs`` with ``token_ids``: the ids as little-endian unsigned 32-bit integers in one binary.

    A null text counts as an empty one and has no ids.  A column of the same
    name is replaced; all others are kept.  Every task reads the rank file, so
    it must lie where all executors can open it.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = codec(ranks_path).encode
        for batch in batches:
            ids = pa.array([encode(t.as_py() or "") for t in batch.column(text)], pa.binary())
            columns = [c for n, c in zip(batch.schema.names, batch.columns) if n != "token_ids"]
            yield pa.RecordBatch.from_arrays([*columns, ids], [n for n in batch.schema.names if n != "token_ids"] + ["token_ids"])

    kept = docs.drop("token_ids")
    return kept.mapInArrow(run, kept.withColumn("token_ids", F.lit(b"")).schema)


def round_trip_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode every text, decode the ids again, and return both digests per document.

    Columns: ``doc_id``, ``n_tokens``, ``ids_sha256``, ``decoded_sha256``; one
    row per row of ``docs``, a null text being an empty one.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = codec(ranks_path)
        for batch in batches:
            counts, ids_digests, decoded_digests = [], [], []
            for value in batch.column("text"):
                ids = tool.encode(value.as_py() or "")
                counts.append(len(ids) // 4)
                ids_digests.append(hashlib.sha256(ids).hexdigest())
                decoded_digests.append(hashlib.sha256(tool.decode(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(ids_digests), pa.array(decoded_digests)],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
