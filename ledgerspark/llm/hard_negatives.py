"""Hard negatives for contrastive training: wrong answers that score almost like a right one.

Vectors are cut into segments, and each segment's mean and deviation are stored.
The product of two means, plus or minus the product of the deviations, bounds
what the segment adds to the inner product.  Pairs that the bounds of a few long
segments cannot rule out are looked at in shorter ones, and only those left are
scored exactly, so no result is missed.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.session import stored

BLOCK_ANCHORS = 5_000  # anchors that the rows are compared with in one pass
PIECE_PAIRS = 2_000_000  # pairs that a task looks at together
LEVELS = (4, 16)  # segments per vector, coarse to fine
SLACK = 1e-6  # widens the bounds by more than rounding can move them


def _usable(vectors: DataFrame, scale: int) -> DataFrame:
    """``id``, ``label`` and ``vector`` (whole numbers, as doubles) of the rows that take part."""
    whole = F.transform("embedding", lambda x: F.floor(F.lit(float(scale)) * x.cast("double")).cast("double"))
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & finite).select(
        F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), whole.alias("vector"))


def _matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """The vectors as rows of ``width`` numbers; shorter ones end in zeros, and what lies beyond is left out."""
    sizes, values = column.value_lengths().to_numpy(), column.flatten().to_numpy()
    if len(values) == len(sizes) * width and (sizes == width).all():
        return values.reshape(-1, width)
    row = np.repeat(np.arange(len(sizes)), sizes)
    at = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    matrix = np.zeros((len(sizes), width))
    matrix[row[at < width], at[at < width]] = values[at < width]
    return matrix


def _pieces(batches: Iterator[pa.RecordBatch], anchors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, labels and vectors of the rows, as many at a time as may meet all anchors together."""
    size = max(1, PIECE_PAIRS // len(anchors))
    for batch in batches:
        for start in range(0, len(batch), size):
            rows = batch.slice(start, size)
            yield rows["id"].to_numpy(), rows["label"].to_numpy(), _matrix(rows["vector"], anchors.shape[1])


class Summaries:
    """Means and deviations of the segments of many vectors, by level."""

    def __init__(self, vectors: np.ndarray):
        self.vectors, self.levels = vectors, []
        for segments in LEVELS:
            edges = np.unique(np.linspace(0, vectors.shape[1], segments + 1).astype(int))[:-1]
            sizes = np.diff([*edges, vectors.shape[1]])
            if len(edges) == 0:
                continue
            means = np.add.reduceat(vectors, edges, axis=1) / sizes
            spread = np.add.reduceat(vectors ** 2, edges, axis=1) / sizes - means ** 2
            # Each carries the root of the segment's length, so products need no further factor.
            self.levels.append((means * np.sqrt(sizes), np.sqrt(np.maximum(spread, 0) * sizes)))

    def take(self, rows: np.ndarray) -> Summaries:
        """The same for some of the vectors."""
        part = Summaries.__new__(Summaries)
        part.vectors, part.levels = self.vectors[rows], [(means[rows], spread[rows]) for means, spread in self.levels]
        return part

    def bounds(self, other: Summaries, level: int) -> tuple[np.ndarray, np.ndarray]:
        """The least and the most that each vector's product with each of ``other`` can be."""
        (means, spread), (other_means, other_spread) = self.levels[level], other.levels[level]
        middle, radius = means @ other_means.T, spread @ other_spread.T
        radius += SLACK * (1 + radius + np.abs(middle))
        return middle - radius, middle + radius


def _scored(rows: Summaries, anchors: Summaries, wanted: np.ndarray, least: np.ndarray, most: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All wanted pairs whose product lies within an anchor's ``least`` and ``most``: rows, anchors and products."""
    at = np.arange(len(wanted))
    for level in range(len(rows.levels)):
        lower, upper = rows.bounds(anchors, level)
        wanted = wanted & (upper >= least) & (lower <= most)
        left = wanted.any(axis=1)
        rows, wanted, at = rows.take(left), wanted[left], at[left]
    row, anchor = np.nonzero(wanted)
    products = (rows.vectors @ anchors.vectors.T)[row, anchor]
    inside = (products >= least[anchor]) & (products <= most[anchor])
    return at[row[inside]], anchor[inside], products[inside]


class Best:
    """The ``k`` highest scores found so far for each of many groups, smaller ids first among equals."""

    def __init__(self, groups: int, k: int):
        self.k, self.least = k, np.full(groups, -np.inf)
        self.group, self.score, self.id = np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64)

    def add(self, group: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        if not len(group):
            return
        group, score, ids = np.concatenate([self.group, group]), np.concatenate([self.score, score]), np.concatenate([self.id, ids])
        order = np.lexsort((ids, -score, group))
        group, score, ids = group[order], score[order], ids[order]
        place = np.arange(len(group)) - np.searchsorted(group, group)
        kept = place < self.k
        self.group, self.score, self.id = group[kept], score[kept], ids[kept]
        full = place == self.k - 1
        self.least[group[full]] = score[full]

    def rows(self) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(self.group), pa.array(self.id), pa.array(self.score.astype(np.int64))], ["group", "id", "score"])


def _numbered_best(found: DataFrame, k: int) -> DataFrame:
    """The best ``k`` per group over all tasks, with their ``rank``."""
    best_first = Window.partitionBy("group").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)


def _positives(rows: DataFrame, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, k: int) -> DataFrame:
    """The ``k`` highest rows with each anchor's own label; ``group`` is the anchor's place in the block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, everything = Best(len(ids), k), Summaries(vectors)
        mine = {label: np.flatnonzero(labels == label) for label in set(labels.tolist())}
        anchors_of = {label: everything.take(group) for label, group in mine.items()}
        for row_ids, row_labels, matrix in _pieces(batches, vectors):
            for label in set(row_labels.tolist()) & set(mine):
                chosen, group = np.flatnonzero(row_labels == label), mine[label]
                others = row_ids[chosen][:, None] != ids[group]
                no_limit = np.full(len(group), np.inf)
                row, anchor, score = _scored(Summaries(matrix[chosen]), anchors_of[label], others, best.least[group], no_limit)
                best.add(group[anchor], score, row_ids[chosen][row])
        yield best.rows()

    return _numbered_best(rows.mapInArrow(run, "group long, id long, score long"), k)


def _negatives(rows: DataFrame, labels: np.ndarray, vectors: np.ndarray, anchor_of: np.ndarray, ceiling: np.ndarray,
               percent: int, k: int) -> DataFrame:
    """The ``k`` highest rows of another label with ``percent`` to 100 % of a positive's score; ``group`` is the positive's place."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, anchors = Best(len(anchor_of), k), Summaries(vectors)
        floor, top = percent * ceiling / 100, np.full(len(labels), -np.inf)
        np.maximum.at(top, anchor_of, ceiling)
        by_anchor = np.argsort(anchor_of, kind="stable")
        first, count = np.searchsorted(anchor_of[by_anchor], np.arange(len(labels))), np.bincount(anchor_of, minlength=len(labels))
        for row_ids, row_labels, matrix in _pieces(batches, vectors):
            least = np.full(len(labels), np.inf)
            np.minimum.at(least, anchor_of, np.maximum(floor, best.least))
            row, anchor, score = _scored(Summaries(matrix), anchors, row_labels[:, None] != labels, least, top)
            # Every pair meets each of its anchor's positives.
            pair = np.repeat(np.arange(len(row)), count[anchor])
            place = np.arange(len(pair)) - np.repeat(np.cumsum(count[anchor]) - count[anchor], count[anchor])
            positive, score = by_anchor[first[anchor[pair]] + place], score[pair]
            fits = (percent * ceiling[positive] <= 100 * score) & (score <= ceiling[positive]) & (score >= best.least[positive])
            best.add(positive[fits], score[fits], row_ids[row[pair[fits]]])
        yield best.rows()

    return _numbered_best(rows.mapInArrow(run, "group long, id long, score long"), k)


def _anchor_blocks(rows: DataFrame, every: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, labels and vectors of the anchors, in blocks of bounded size."""
    anchors = rows.where(F.col("id") % every == 0)
    blocks = anchors.count() // (BLOCK_ANCHORS // 2) + 1  # half full on average, so chance never fills one far beyond the bound
    for block in range(blocks):
        found = anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        if found.num_rows:
            found = found.to_batches()[0]
            width = max(found["vector"].value_lengths().to_pylist())
            yield found["id"].to_numpy(), found["label"].to_numpy(), _matrix(found["vector"], width)


def mine_hard_negatives(vectors: DataFrame, every: int = 100, positives: int = 5, negatives: int = 5,
                        percent: int = 80, scale: int = 256) -> DataFrame:
    """Hard negatives for the rows whose id is divisible by ``every``, the anchors.

    ``vectors`` needs ``vec_id``, ``label`` and ``embedding``; other columns are
    left out.  Components become whole numbers, ``floor(scale * x)``, and a score
    is the inner product with the anchor.  An anchor's positives are the highest
    other rows with its label.  For each, the highest rows of another label that
    reach ``percent`` % of the positive's score but do not exceed it are returned:
    ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score``, ``negative_score``.  Equal scores go by the smaller id.

    Rows with a null id, label or component, without a vector, or with a component
    that is not finite, take no part.  A shorter vector counts as ending in zeros.
    Rows that share an id count each, but never as each other's positive.  An empty
    table gives no rows.
    """
    spark, results = vectors.sparkSession, []
    rows = stored(_usable(vectors, scale), "usable_vectors")
    for ids, labels, anchors in _anchor_blocks(rows, every):
        found = _positives(rows, ids, labels, anchors, positives).orderBy("group", "rank").toArrow()
        anchor_of, positive_ids, scores = (found[name].to_numpy() for name in ("group", "id", "score"))
        pairs = spark.createDataFrame(pa.table({
            "group": np.arange(len(anchor_of)), "anchor_id": ids[anchor_of], "positive_id": positive_ids, "positive_score": scores}))
        mined = _negatives(rows, labels, anchors, anchor_of, scores, percent, negatives)
        results.append(mined.join(pairs, "group").select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
    if not results:
        return spark.createDataFrame(
            [], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    return functools.reduce(DataFrame.unionByName, results)
