"""Near-duplicate vectors by p-stable hashing for Euclidean distance.

Normalised vectors are projected on random directions, and each projection is
cut into intervals of one width; vectors that share a whole row of intervals
meet in a bucket.  Several tables of such buckets make it unlikely that a close
pair never meets.  Pairs that meet are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.components import connected_components
from ledgerspark.session import stored

BLOCK_ROWS = 1024


def bucket_keys(vectors: np.ndarray, tables: int, projections: int, width: float, seed: int = 7) -> np.ndarray:
    """One 64-bit bucket key per vector and table."""
    random = np.random.default_rng(seed)
    directions = random.standard_normal((vectors.shape[1], tables * projections))
    offsets = random.uniform(0, width, tables * projections)
    cells = np.floor((vectors @ directions + offsets) / width).astype(np.int64).reshape(len(vectors), tables, projections)
    keys = np.zeros((len(vectors), tables), np.uint64)
    for i in range(projections):  # mix the cells into one number per table
        keys = (keys ^ cells[:, :, i].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(29)
    return keys.view(np.int64)


def near_vectors(vectors: DataFrame, threshold: float = 0.95, tables: int = 16, projections: int = 8,
                 width: float = 1.25) -> DataFrame:
    """Link vectors whose cosine is at least ``threshold``.

    ``vectors`` has ``vec_id`` and ``embedding``.  Returns one row per row of
    it: ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest id reachable) and ``kept`` (that id is its own).
    A vector that is null, empty, zero or holds a null, NaN or infinity links
    with nothing; vectors of different lengths never link.

    Equal vectors are compared once and counted as often as they occur.  A full
    bucket is cut into blocks and each pair of blocks is compared in a task of
    its own; a pair of vectors counts only in the first table where it meets.
    """
    vectors = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("v"))
    whole = F.coalesce(F.size("v") > 0, F.lit(False)) & F.forall(
        "v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists("v", lambda x: x != 0)
    distinct = stored(vectors.where(whole).groupBy("v").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies")), "vectors")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("v")
            sizes = np.diff(rows.offsets.to_numpy())
            for size in np.unique(sizes):
                picked = batch.filter(pa.array(sizes == size))
                unit = _unit(_matrix(picked.column("v")))
                keys = bucket_keys(unit, tables, projections, width)
                keys[:, :] ^= int(size)
                yield pa.RecordBatch.from_arrays([*(picked.column(c) for c in ("id", "copies", "v")), pa.array(list(keys))],
                                                 ["id", "copies", "v", "keys"])

    keyed = stored(distinct.mapInArrow(hashed, "id long, copies long, v array<double>, keys array<long>"), "hashed_vectors")
    met = keyed.select("id", F.posexplode("keys").alias("table", "key"))
    crowds = met.groupBy("table", "key").agg(F.count("*").alias("n")).where("n > 1")
    crowds = crowds.select("table", "key", F.ceil(F.col("n") / BLOCK_ROWS).cast("int").alias("blocks"))
    # A row of block b goes to every pair of blocks that b is part of.
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
        F.least("block", other).alias("first"), F.greatest("block", other).alias("second")))
    placed = (met.join(crowds, ["table", "key"]).withColumn("block", block)
              .select("id", "table", "key", "block", F.explode(pairs).alias("pair")))
    placed = placed.join(keyed, "id").withColumn("bucket", F.xxhash64("table", "key", "pair"))
    together = placed.repartition("bucket").sortWithinPartitions("bucket")
    found = stored(together.mapInArrow(lambda batches: _compare_buckets(batches, threshold),
                                       "id long, links long, least long"), "vector_links")
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.where("id != least").select("id", "least"))
    copies = distinct.join(counts, "id", "left").join(groups, "id", "left").select(
        "v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component_id", "id").alias("component"))
    result = vectors.withColumn("v", F.when(whole, F.col("v"))).join(copies, "v", "left")
    component = F.coalesce("component", "vec_id")
    return result.select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                         component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))


def _compare_buckets(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    """Compare the rows of each bucket; the rows come sorted by bucket."""
    waiting = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch]) if waiting is None else pa.concat_tables([waiting, pa.Table.from_batches([batch])])
        buckets = rows.column("bucket").to_numpy()
        complete = int(np.argmax(buckets == buckets[-1]))  # the last bucket may go on in the next batch
        if complete:
            yield _links(rows.slice(0, complete), threshold)
        waiting = rows.slice(complete)
    if waiting is not None:
        yield _links(waiting, threshold)


def _links(rows: pa.Table, threshold: float) -> pa.RecordBatch:
    """Per row: how many vectors it links to that it first meets in this bucket, and the smallest id they connect it with.

    That id is the smallest of all rows that these links reach, not only of the
    row's own partners, so one pair per row keeps every connection.
    """
    column = lambda name: rows.column(name).to_numpy()
    ids, copies, table, block, buckets = map(column, ("id", "copies", "table", "block", "bucket"))
    pair = rows.column("pair").combine_chunks()
    first, second = pair.field("first").to_numpy(), pair.field("second").to_numpy()
    vectors, keys = rows.column("v").combine_chunks(), rows.column("keys").combine_chunks()
    links, least = np.zeros(len(ids), np.int64), ids.copy()
    edges = np.flatnonzero(np.diff(buckets, prepend=buckets[0] ^ 1, append=buckets[-1] ^ 1))
    for start, end in zip(edges[:-1], edges[1:]):
        unit, cells = _unit(_matrix(vectors[start:end])), _matrix(keys[start:end])
        left = start + np.flatnonzero(block[start:end] == first[start])
        right = start + np.flatnonzero(block[start:end] == second[start])
        close = unit[left - start] @ unit[right - start].T >= threshold
        close &= ids[left][:, None] != ids[right]
        for earlier in range(table[start]):  # pairs that met before are counted there
            close &= cells[left - start, earlier][:, None] != cells[right - start, earlier]
        if not close.any():
            continue
        links[left] += close @ copies[right]
        least[left], least_right = _group_firsts(close, ids[left], ids[right])
        if first[start] != second[start]:
            links[right] += copies[left] @ close
            least[right] = least_right
    linked = links > 0
    return pa.RecordBatch.from_arrays([pa.array(x[linked]) for x in (ids, links, least)], ["id", "links", "least"])


def _group_firsts(close: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id connected with each row and each column of ``close``; each is looked at once."""
    joined = close | (left[:, None] == right)  # a vector on both sides is one node
    of_left, of_right = left.copy(), right.copy()
    waiting = close.any(axis=1)
    for start in np.flatnonzero(waiting):
        if not waiting[start]:
            continue
        rows, columns = np.zeros(len(left), bool), np.zeros(len(right), bool)
        fresh = np.array([start])
        while len(fresh):
            rows[fresh] = True
            reached = np.flatnonzero(joined[fresh].any(axis=0) & ~columns)
            columns[reached] = True
            fresh = np.flatnonzero(joined[:, reached].any(axis=1) & ~rows)
        of_left[rows] = of_right[columns] = min(left[rows].min(), right[columns].min())
        waiting &= ~rows
    return of_left, of_right


def _matrix(rows: pa.ListArray) -> np.ndarray:
    return rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # keeps very large components finite
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
