"""Token counts by a byte-level BPE compiled into a deterministic transducer.

The transducer reads a piece byte by byte.  A transition carries how many
tokens the encoding gains or loses with that byte, so a piece's count is the
sum along its path.  States are made when first reached and shared by all
pieces whose recent bytes were tokenised alike.

A text is counted in chunks.  A chunk is reduced to a small map: the tokens
between its first and last certain piece borders, and the open ends on either
side.  Maps of neighbouring chunks compose, in any grouping, so a very long
text is counted by many tasks and its maps are combined afterwards.
"""

from __future__ import annotations

import functools
import itertools
import json
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.merges import ADJACENT_SPACES, SPLIT, Compatibility, Remembered

# Texts of more characters are cut into chunks of this size and spread over tasks.
CHUNK_CHARS = 1 << 20
# White space right after something else always starts a new piece.
BORDER = regex.compile(r"(?<=\P{White_Space})(?=\p{White_Space})")
LAST_BORDER = regex.compile(r"(?r)(?<=\P{White_Space})(?=\p{White_Space})")


class State:
    """A point in a piece: its recent bytes and how the text up to each of them was tokenised.

    ``recent`` is the longest run of last bytes that some token starts with.
    ``history[k]`` is the last token of the encoding that ends ``k`` bytes
    back, and that encoding's token count relative to the present one.
    """

    __slots__ = ("recent", "history", "next")

    def __init__(self, recent: bytes, history: tuple):
        self.recent, self.history, self.next = recent, history, {}


class CountingTransducer:
    """Counts the tokens of pieces of text; transitions are compiled as texts need them."""

    def __init__(self, tokens: set[bytes], rank_of, limit: int = 300_000):
        self.tokens, self.fits, self.limit = tokens, Compatibility(rank_of), limit
        self.beginnings = {token[:i] for token in tokens for i in range(len(token) + 1)}
        self.start = State(b"", ((None, 0),))
        self.states: dict[tuple, State] = {}

    def count(self, piece: bytes) -> int:
        state, total = self.start, 0
        for byte in piece:
            step = state.next.get(byte)
            if step is None:
                step = state.next[byte] = self._compile(state, byte)
            state = step[0]
            total += step[1]
        return total

    def _compile(self, state: State, byte: int) -> tuple[State, int]:
        recent = state.recent + bytes([byte])
        for size in range(len(recent), 0, -1):
            token = recent[-size:]
            before, behind = state.history[size - 1]
            if token in self.tokens and self.fits[before, token]:
                break
        else:
            raise ValueError(f"no token for byte {byte}")
        gained = behind + 1
        while recent not in self.beginnings:
            recent = recent[1:]
        history = ((token, 0), *((t, n - gained) for t, n in state.history))[:len(recent) + 1]
        key = recent, history
        if key not in self.states:
            if len(self.states) >= self.limit:  # start over; states still in use stay valid
                self.states.clear()
                self.start.next.clear()
            self.states[key] = State(recent, history)
        return self.states[key], gained


class ChunkMap(NamedTuple):
    """A chunk of text as its neighbours see it.

    ``tokens`` counts what lies between the first and the last certain border;
    ``head`` and ``tail`` are the texts outside them.  Without any border
    ``tokens`` is None and ``head`` holds the whole chunk.
    """

    head: str
    tokens: int | None
    tail: str


class TokenCounter:
    """Token counts of texts for one byte-level BPE vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves
        others = (b for b in range(256) if b not in plain)
        byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
        as_bytes = lambda text: bytes(byte_of[c] for c in text)
        pairs = (merge.split(" ") if isinstance(merge, str) else merge for merge in spec["model"]["merges"])
        ranks = {(as_bytes(a), as_bytes(b)): rank for rank, (a, b) in enumerate(pairs)}
        self.special = [token["content"] for token in spec["added_tokens"]]
        self.any_special = regex.compile("|".join(map(regex.escape, self.special)) or "(?!)")
        tokens = {as_bytes(token) for token in spec["model"]["vocab"] if token not in self.special}
        self.transducer = CountingTransducer(tokens, lambda a, b: ranks.get((a, b)))
        self.words = Remembered(lambda word: self._count_pieces(" " + word), limit=1_000_000)  # a word after a space

    def count(self, text: str) -> int:
        """Tokens of a whole text; a special token's string counts as that one token."""
        if any(token in text for token in self.special):
            parts = self.any_special.split(text)
            return len(parts) - 1 + sum(map(self._count_plain, parts))
        return self._count_plain(text)

    def _count_plain(self, text: str) -> int:
        if ADJACENT_SPACES.search(text):
            return self._count_pieces(text)
        first, *rest = text.split(" ")
        return self._count_pieces(first) + sum(map(self.words.__getitem__, rest))

    def _count_pieces(self, text: str) -> int:
        return sum(self.transducer.count(piece.encode()) for piece in SPLIT.findall(text))

    def chunk_map(self, chunk: str) -> ChunkMap:
        first = BORDER.search(chunk)
        if not first:
            return ChunkMap(chunk, None, "")
        last = LAST_BORDER.search(chunk).start()
        return ChunkMap(chunk[:first.start()], self.count(chunk[first.start():last]), chunk[last:])

    def compose(self, left: ChunkMap, right: ChunkMap) -> ChunkMap:
        """The map of two neighbouring chunks together; associative."""
        if left.tokens is None and right.tokens is None:
            return ChunkMap(left.head + right.head, None, "")
        if left.tokens is None:
            return ChunkMap(left.head + right.head, right.tokens, right.tail)
        if right.tokens is None:
            return ChunkMap(left.head, left.tokens, left.tail + right.head)
        return ChunkMap(left.head, left.tokens + self.count(left.tail + right.head) + right.tokens, right.tail)

    def total(self, whole: ChunkMap) -> int:
        """The count of a text from the map of all its chunks."""
        return self.count(whole.head) + (whole.tokens or 0) + self.count(whole.tail)


@functools.lru_cache(maxsize=2)
def counter(path: str) -> TokenCounter:
    """The counter of a vocabulary file, built once per Python process."""
    return TokenCounter(path)


def count_tokens(docs: DataFrame, vocabulary_path: str, limit: int = 1024, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """Bytes and tokens of every text: ``doc_id``, ``n_bytes``, ``n_tokens``, ``over_limit``.

    One row per row of ``docs``.  A null text counts as an empty one: no bytes,
    no tokens.  ``over_limit`` says whether there are more than ``limit``
    tokens.  The vocabulary is a JSON file that every executor can open.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("n_bytes", F.octet_length("text").cast("long"))
    is_long = F.length("text") > chunk_chars

    def count_whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(vocabulary_path).count
        for batch in batches:
            counts = pa.array([count(text.as_py()) for text in batch.column("text")], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), counts],
                                             ["doc_id", "n_bytes", "n_tokens"])

    def map_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = counter(vocabulary_path)
        for batch in batches:
            maps = [tool.chunk_map(chunk.as_py()) for chunk in batch.column("chunk")]
            columns = [pa.array(column, kind) for column, kind in zip(zip(*maps), (pa.string(), pa.int64(), pa.string()))]
            if maps:
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(name) for name in ("row", "doc_id", "n_bytes", "at")), *columns],
                    ["row", "doc_id", "n_bytes", "at", "head", "tokens", "tail"])

    def total_maps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = counter(vocabulary_path)
        for batch in batches:
            totals = [tool.total(_scan(tool, [ChunkMap(m["head"], m["tokens"], m["tail"]) for m in maps.as_py()]))
                      for maps in batch.column("maps")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), pa.array(totals, pa.int64())],
                                             ["doc_id", "n_bytes", "n_tokens"])

    result = "doc_id long, n_bytes long, n_tokens long"
    starts = F.sequence(F.lit(0), F.expr(f"(length(text) - 1) div {chunk_chars}"))
    chunks = (docs.where(is_long).withColumn("row", F.monotonically_increasing_id())
              .select("row", "doc_id", "n_bytes",
                      F.posexplode(F.transform(starts, lambda i: F.col("text").substr(
                          (i * chunk_chars + 1).cast("int"), F.lit(chunk_chars)))).alias("at", "chunk"))
              .repartition("row", "at"))
    maps = chunks.mapInArrow(map_chunks, "row long, doc_id long, n_bytes long, at int, head string, tokens long, tail string")
    long_texts = (maps.groupBy("row", "doc_id", "n_bytes")
                  .agg(F.sort_array(F.collect_list(F.struct("at", "head", "tokens", "tail"))).alias("maps"))
                  .mapInArrow(total_maps, result))
    counted = docs.where(~is_long).mapInArrow(count_whole, result).unionByName(long_texts)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def _scan(tool: TokenCounter, maps: list[ChunkMap]) -> ChunkMap:
    """Compose the maps of a text's chunks pairwise, level by level."""
    while len(maps) > 1:
        pairs = itertools.zip_longest(maps[::2], maps[1::2])
        maps = [left if right is None else tool.compose(left, right) for left, right in pairs]
    return maps[0]
