"""Byte-pair merging shared by the tokenizer operators."""

from __future__ import annotations

import math
from collections.abc import Callable

import regex

# How the byte-level vocabularies cut a text before merging: contractions,
# letter, digit and symbol runs with an optional leading space, white space.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                 r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")

SPLIT = regex.compile(SPLIT_PATTERN)
# Two white-space characters in a row.  Without them every space starts a new
# piece, so a text can be cut at its spaces and each word handled on its own.
ADJACENT_SPACES = regex.compile(r"\s\s")


class Remembered(dict):
    """Results of a function of one argument, forgotten all at once when there are ``limit`` of them."""

    def __init__(self, work_out: Callable, limit: int = 500_000):
        super().__init__()
        self.work_out, self.limit = work_out, limit

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.work_out(key)
        return value


class Edges(dict):
    """How the first and the last part of a token grow while its bytes merge.

    Maps a token to two lists of (part, rank of the merge that swallows it),
    for its first and for its last part; the token itself comes last, with an
    infinite rank.  A token that its own bytes never merge into maps to None.
    """

    def __init__(self, rank_of: Callable[[bytes, bytes], int | None]):
        super().__init__()
        self.rank_of = rank_of

    def __missing__(self, token: bytes) -> tuple[list, list] | None:
        first, last, reached = [], [], -1.0
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 1:
            ranks = [(rank, i) for i in range(len(parts) - 1) if (rank := self.rank_of(parts[i], parts[i + 1])) is not None]
            if not ranks:
                self[token] = None
                return None
            rank, i = min(ranks)
            reached = max(reached, rank)
            if i == 0:
                first.append((parts[0], reached))
            if i == len(parts) - 2:
                last.append((parts[-1], reached))
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        self[token] = [*first, (token, math.inf)], [*last, (token, math.inf)]
        return self[token]


class Compatibility(Remembered):
    """Whether two tokens can stand side by side in an encoding, remembered per pair.

    They can if merging their joined bytes gives back exactly these two, that
    is, if no merge across the border ever comes before the merges on both
    sides of it.  A token list whose neighbours all can is the encoding of its
    bytes, which is what lets an encoder look at neighbours only.  ``None`` as
    the left token stands for the start of a piece.
    """

    def __init__(self, rank_of: Callable[[bytes, bytes], int | None], limit: int = 1_000_000):
        super().__init__(self._fits, limit)
        self.rank_of, self.edges = rank_of, Edges(rank_of)

    def _fits(self, pair: tuple[bytes | None, bytes]) -> bool:
        left, right = pair
        right_edges = self.edges[right]
        if left is None or right_edges is None:
            return right_edges is not None
        ends, starts = self.edges[left][1], right_edges[0]
        i = j = 0
        while True:
            (end, end_merges), (start, start_merges) = ends[i], starts[j]
            across = self.rank_of(end, start)
            if across is not None and across < end_merges and across <= start_merges:
                return False
            if end_merges == start_merges == math.inf:
                return True
            if end_merges <= start_merges:
                i += 1
            else:
                j += 1
