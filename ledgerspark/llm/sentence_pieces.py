"""SentencePiece encoding and decoding for merge-type models with byte fallback.

An Aho-Corasick automaton lists the pieces that start at every character.  The
encoder takes the longest one that can stand next to the piece before it, which
holds if merging the text of both gives back exactly these two.  When no piece
fits, the position is marked as failed in a bit field and the encoder steps
back; since only one encoding leads to any position, none is tried twice.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ledgerspark.llm.merges import Remembered

SPACE = "▁"  # stands for a space in pieces
WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


class PieceCodec:
    """Encodes texts to piece ids and back for one model file."""

    def __init__(self, path: str):
        self.library = model = SentencePieceProcessor(model_file=path)
        everything = range(model.get_piece_size())
        self.byte_ids = [model.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
        if not all(map(model.is_byte, self.byte_ids)):
            raise ValueError(f"{path} has no pieces for single bytes")
        self.decimals = [str(i) for i in everything]
        self.ids = {model.id_to_piece(i): i for i in everything
                    if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}
        self.scores = {piece: model.get_score(i) for piece, i in self.ids.items()}
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece, len(piece))
        self.automaton.make_automaton()
        # If spaces stand only at the start of pieces, no piece reaches from one word into the next.
        self.by_word = not any(SPACE in piece.lstrip(SPACE) for piece in self.ids)
        self.fits = Remembered(lambda pair: self.merge("".join(pair)) == [piece for piece in pair if piece])
        self.words = Remembered(self.encode_word)

    def merge(self, text: str) -> list[str]:
        """The characters of ``text`` merged step by step, best score first and leftmost among equals."""
        parts, scores = list(text), self.scores
        while True:
            found = [(-scores[both], i) for i in range(len(parts) - 1) if (both := parts[i] + parts[i + 1]) in scores]
            if not found:
                return parts
            _, i = min(found)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]

    def split(self, text: str) -> list[str]:
        """The pieces of a normalised text, as merging all of it would give them; found in linear time."""
        lengths = [[1] for _ in text]  # pieces by start, shortest first; a character always is one
        for end, length in self.automaton.iter(text):
            if length > 1:
                lengths[end + 1 - length].append(length)
        failed = bytearray(len(text) // 8 + 1)
        chosen, position = [""], 0
        while position < len(text):
            for length in reversed(lengths[position]):
                end = position + length
                if not failed[end >> 3] >> (end & 7) & 1 and self.fits[chosen[-1], text[position:end]]:
                    chosen.append(text[position:end])
                    position = end
                    break
            else:
                failed[position >> 3] |= 1 << (position & 7)
                position -= len(chosen.pop())
        return chosen[1:]

    def encode_word(self, text: str) -> tuple[int, ...]:
        """The ids of a normalised text; characters without a piece are spelled in bytes."""
        if text in self.ids and self.fits["", text]:
            return (self.ids[text],)
        ids = []
        for piece in self.split(text):
            if piece in self.ids:
                ids.append(self.ids[piece])
            else:
                ids.extend(self.byte_ids[value] for value in piece.encode())
        return tuple(ids)

    def encode(self, text: str) -> list[int]:
        """The ids of ``text``, without begin or end marks."""
        text = self.library.normalize(text)
        if not self.by_word:
            return list(self.encode_word(text))
        return list(itertools.chain.from_iterable(map(self.words.__getitem__, WORDS.findall(text))))

    def decode(self, ids: list[int]) -> str:
        """The text that a list of ids stands for."""
        return self.library.decode(ids)


@functools.lru_cache(maxsize=2)
def codec(path: str) -> PieceCodec:
    """The codec of a model file, built once per Python process."""
    return PieceCodec(path)


def encode_texts(docs: DataFrame, model_path: str, text: str = "text") -> DataFrame:
    """``docs`` with ``piece_ids``, an array of integers.

    A null or empty text has no ids.  A column of the same name is replaced;
    all others, and all rows, are kept.  Every task reads the model file, so it
    must lie where all executors can open it.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = codec(model_path).encode
        for batch in batches:
            ids = pa.array([encode(value.as_py() or "") for value in batch.column(text)], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns, ids], [*batch.schema.names, "piece_ids"])

    kept = docs.drop("piece_ids")
    return kept.mapInArrow(run, kept.withColumn("piece_ids", F.array().cast("array<int>")).schema)


def decode_texts(encoded: DataFrame, model_path: str, text: str = "text") -> DataFrame:
    """``encoded`` with the text of its ``piece_ids``, which go; no ids, or null, give the empty text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = codec(model_path).decode
        for batch in batches:
            texts = pa.array([decode(value.as_py() or []) for value in batch.column("piece_ids")], pa.string())
            kept = [name for name in batch.schema.names if name != "piece_ids"]
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), texts], [*kept, text])

    kept = encoded.drop(text)
    return kept.mapInArrow(run, kept.drop("piece_ids").withColumn(text, F.lit("")).schema)


def round_trip_digests(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode every text, decode the ids again, and return both digests per document.

    Columns: ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined
    by commas), ``decoded_sha256`` (of the text in UTF-8).  One row per row of
    ``docs``, none for an empty table; a null text is an empty one; other
    columns are left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = codec(model_path)
        for batch in batches:
            counts, ids_digests, decoded_digests = [], [], []
            for value in batch.column("text"):
                ids = tool.encode(value.as_py() or "")
                counts.append(len(ids))
                ids_digests.append(hashlib.sha256(",".join(map(tool.decimals.__getitem__, ids)).encode()).hexdigest())
                decoded_digests.append(hashlib.sha256(tool.decode(ids).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(ids_digests, pa.string()), pa.array(decoded_digests, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, ids_sha256 string, decoded_sha256 string")
