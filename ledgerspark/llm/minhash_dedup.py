"""Near-duplicate documents by an LSH forest of MinHash signatures.

A document's set of five-word shingles is summed up by MinHash values.  Every
tree of the forest sorts all documents by its own run of those values, so that
documents with a long common prefix stand next to each other.  A document is
compared with its neighbours as long as they share a shortest prefix; where
many documents crowd under one prefix, its neighbours are those with the
longest ones, so the depth that counts adapts to each region.  Candidates are
confirmed on the full shingle sets.  What neighbours leave apart in a crowd is
then compared in full, each document with all those of other groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from ledgerspark.llm.components import connected_components
from ledgerspark.operators.joins import bounded_broadcast, skew_aware_lookup_join
from ledgerspark.session import stored

SHINGLE_WORDS = 5
TREES, DEPTH = 12, 8  # sort orders, and MinHash values in each one's key
SHORTEST_PREFIX = 3
NEIGHBOURS = 16
BLOCK_SHINGLES = 4_000_000  # of a crowd that a task holds, twice
# How far an estimate of similarity may lie under the wanted one before a pair is passed over;
# four standard deviations of an estimate from TREES * DEPTH values.
ESTIMATE_MARGIN = 0.16

_random = np.random.default_rng(11)
WORD_FACTORS = _random.integers(1, 2 ** 63, SHINGLE_WORDS, np.uint64) * np.uint64(2) + np.uint64(1)
MASKS = _random.integers(0, 2 ** 32, TREES * DEPTH, np.uint32)
FACTORS = _random.integers(0, 2 ** 31, TREES * DEPTH, np.uint32) * np.uint32(2) + np.uint32(1)


def shingle_hashes(text: str | None) -> np.ndarray:
    """The distinct five-word shingles of a text as sorted 64-bit hashes.

    Words are separated by ASCII white space, and A-Z equals a-z.  A text of
    one to four words is one shingle; one without words has none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(SHINGLE_WORDS, len(words))
    shingles = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        shingles = (shingles ^ (shingles >> np.uint64(31))) * WORD_FACTORS[i] + hashes[i:len(words) - size + 1 + i]
    return np.unique(shingles ^ (shingles >> np.uint64(32)))


def signature(shingles: np.ndarray) -> np.ndarray:
    """16-bit MinHash values of a shingle set, one per tree and level."""
    short = (shingles >> np.uint64(16)).astype(np.uint32)
    least = np.fromiter((((short ^ mask) * factor).min() for mask, factor in zip(MASKS, FACTORS)), np.uint32, len(MASKS))
    return (least * np.uint32(0x9E3779B1) >> np.uint32(16)).astype(">u2")


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, sets, signatures = [], [], []
        for text in batch.column("text"):
            shingles = shingle_hashes(text.as_py())
            counts.append(len(shingles))
            sets.append(xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
            signatures.append(signature(shingles).tobytes() if len(shingles) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(sets, pa.binary()), pa.array(signatures, pa.binary())],
            ["doc_id", "n_shingles", "set", "signature"])


def _neighbours(batches: Iterator[pa.RecordBatch], least_estimate: float) -> Iterator[pa.RecordBatch]:
    """Candidate pairs among rows sorted by tree and key.

    Each row meets the NEIGHBOURS rows before it, and the first row of its
    region, that is, of the rows that share the shortest prefix with it.
    """
    carried, first = None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch])
        kept = 0 if carried is None else carried.num_rows
        if kept:
            rows = pa.concat_tables([carried, rows])
        rows = rows.combine_chunks()
        values = np.frombuffer(b"".join(rows.column("signature").to_pylist()), ">u2").reshape(rows.num_rows, -1).astype(np.uint16)
        tree = rows.column("tree").to_numpy()
        levels = tree[:, None] * DEPTH + np.arange(SHORTEST_PREFIX)
        prefix = np.column_stack([tree, np.take_along_axis(values, levels, 1)])
        starts = np.concatenate([[True], (prefix[1:] != prefix[:-1]).any(1)])
        region_first = np.maximum.accumulate(np.where(starts, np.arange(len(tree)), 0))
        later, earlier = [], []
        new = np.arange(kept, len(tree))
        for back in range(1, NEIGHBOURS + 1):
            row = new[(new - back >= region_first[new])]
            later.append(row)
            earlier.append(row - back)
        row = new[new - NEIGHBOURS > region_first[new]]
        later.append(row)
        earlier.append(region_first[row])
        a, b = np.concatenate(later), np.concatenate(earlier)
        estimate = np.concatenate([(values[a[i:i + 4096]] == values[b[i:i + 4096]]).mean(1) for i in range(0, len(a), 4096)] or [np.empty(0)])
        near = estimate >= least_estimate
        sets = rows.column("set")
        yield pa.RecordBatch.from_arrays(
            [sets.take(pa.array(x[near])).combine_chunks() for x in (a, b)] + [pa.array(estimate[near], pa.float64())], ["a", "b", "estimate"])
        # The last rows, and the first of a region that goes on, stay in sight.
        keep = np.unique(np.append(np.arange(max(0, len(tree) - NEIGHBOURS), len(tree)), region_first[-1]))
        carried = rows.take(pa.array(keep))


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shingles = [shingle_hashes(text.as_py()) for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([pa.array([xxh3_128_digest(s.tobytes()) for s in shingles], pa.binary()),
                                          pa.array([s.view(np.int64) for s in shingles], pa.list_(pa.int64()))], ["set", "shingles"])


def _crowds(distinct: DataFrame) -> DataFrame:
    """The sets of regions with more rows than a row has neighbours: ``region``, ``blocks`` (parts to compare it in) and ``set``."""
    tree = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree")
    prefix = F.expr(f"substring(signature, tree * {2 * DEPTH} + 1, {2 * SHORTEST_PREFIX})")
    rows = distinct.select("set", "signature", "n_shingles", tree).select("set", "n_shingles", F.xxhash64("tree", prefix).alias("region"))
    crowded = rows.groupBy("region").agg(F.count("*").alias("n"), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    crowded = stored(crowded.where(F.col("n") > NEIGHBOURS + 1).select("region", "blocks"), "crowded_regions")
    return stored(rows.join(bounded_broadcast(crowded, 500_000), "region").select("region", "blocks", "set"), "crowds")


def _links_in_crowds(crowds: DataFrame, groups: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that connect sets of one crowd which ``groups`` leaves apart, found by comparing all such sets."""
    grouped = crowds.join(groups.withColumnRenamed("id", "set"), "set", "left").withColumn("group", F.coalesce("component_id", "set"))
    apart = grouped.groupBy("region").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high").select("region")
    # A set meets its own block and one other at a time.
    block = F.pmod(F.xxhash64("set"), F.col("blocks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: (other != F.col("block")) | (F.col("blocks") == 1))
    placed = grouped.join(apart, "region", "left_semi").withColumn("block", block).select("region", "set", "group", "block", F.explode(others).alias("other"))
    placed = placed.select("region", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"), "set", "group")
    return placed.join(full, "set").groupBy("region", "first", "second").applyInArrow(
        lambda rows: _compare_groups(rows, percent), "a binary, b binary")


def _compare_groups(rows: pa.Table, percent: int) -> pa.Table:
    """Compare every set with all sets of other groups; one link to each group that it belongs to is returned."""
    _, group, members = np.unique(np.array(rows.column("group").to_pylist(), object), return_inverse=True, return_counts=True)
    order = np.lexsort((group, members[group]))  # the largest group comes last, so its rows are not compared with each other
    rows, group = rows.take(pa.array(order)).combine_chunks(), group[order]
    shingles = rows.column("shingles").combine_chunks()
    sizes = np.diff(shingles.offsets.to_numpy())
    starts = np.append(0, np.cumsum(sizes))
    different, numbers = np.unique(shingles.flatten().to_numpy(), return_inverse=True)
    chosen = np.zeros(len(different), np.uint8)
    ends = np.append(np.flatnonzero(np.diff(group)) + 1, len(group))
    a, b = [], []
    for row in range(len(group)):
        after = ends[np.searchsorted(ends, row, "right")]
        if after == len(group):
            break
        own = numbers[starts[row]:starts[row + 1]]
        chosen[own] = 1
        common = np.add.reduceat(chosen[numbers[starts[after]:]], starts[after:-1] - starts[after], dtype=np.int64)
        chosen[own] = 0
        near = after + np.flatnonzero(100 * common >= percent * (sizes[row] + sizes[after:] - common))
        near = near[np.unique(group[near], return_index=True)[1]]
        a += [row] * len(near)
        b += near.tolist()
    sets = rows.column("set")
    return pa.table({"a": sets.take(pa.array(a, pa.int64())), "b": sets.take(pa.array(b, pa.int64()))})


def near_documents(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets overlap by ``percent`` of their union or more.

    ``docs`` has ``doc_id`` and ``text``.  Returns one row per row of it:
    ``doc_id``, ``n_shingles`` (size of its set), ``component_id`` (smallest id
    reachable through links) and ``kept`` (that id is its own).  Texts with
    equal sets are one node of the link graph, however many there are.  A null
    text, or one without words, links with nothing.
    """
    docs = docs.select("doc_id", "text")
    signed = stored(docs.mapInArrow(_sign, "doc_id long, n_shingles long, set binary, signature binary"), "signatures")
    distinct = signed.where("set is not null").groupBy("set").agg(
        F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature"), F.first("n_shingles").alias("n_shingles"))
    distinct = stored(distinct, "distinct_sets")
    sorted_rows = (distinct
                   .select("set", "signature", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"))
                   .withColumn("key", F.expr(f"substring(signature, tree * {2 * DEPTH} + 1, {2 * DEPTH})")))
    order = ["tree", "key", "set"]
    least_estimate = percent / 100 - ESTIMATE_MARGIN
    found = (sorted_rows.repartitionByRange(*order).sortWithinPartitions(*order).select("tree", "set", "signature")
             .mapInArrow(lambda batches: _neighbours(batches, least_estimate), "a binary, b binary, estimate double"))
    pairs = stored(found.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                   .agg(F.max("estimate").alias("estimate")), "candidates")

    # Only documents with a candidate or in a crowd are read again for their full sets, one per distinct set.
    crowds = _crowds(distinct)
    involved = pairs.select(F.col("a").alias("set")).union(pairs.select("b")).union(crowds.select("set")).distinct()
    chosen = distinct.join(involved, "set", "left_semi").select("doc_id").distinct()
    texts = docs.join(chosen, "doc_id", "left_semi").select("text").where("text is not null")
    full = texts.mapInArrow(_sets, "set binary, shingles array<long>").dropDuplicates(["set"])
    full = stored(full, "shingle_sets")

    # First every set against its likeliest partner; then the pairs that this leaves in different groups.
    likeliest = pairs.groupBy("b").agg(F.max_by("a", "estimate").alias("a")).select("a", "b")
    links = stored(_confirmed(likeliest, full, percent), "links")
    groups = connected_components(links)
    group_of = lambda side: groups.select(F.col("id").alias(side), F.col("component_id").alias(f"group_{side}"))
    apart = (pairs.join(group_of("a"), "a", "left").join(group_of("b"), "b", "left")
             .where(~F.coalesce(F.col("group_a") == F.col("group_b"), F.lit(False)))
             .select("a", "b").join(likeliest, ["a", "b"], "left_anti"))
    more = stored(_confirmed(apart, full, percent).union(_links_in_crowds(crowds, groups, full, percent)), "links")
    if not more.isEmpty():
        groups = connected_components(links.union(more))

    # One set may belong to a large part of all documents, so neither join may gather a set's documents in one task.
    members = skew_aware_lookup_join(signed, groups.withColumnRenamed("id", "set"), "set", how="left", broadcast_rows=500_000).select(
        "doc_id", "n_shingles", F.coalesce("component_id", "set").alias("group"))
    least = members.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("least"), F.count("*").alias("n")).where("n > 1")
    least = stored(least.select("group", "least"), "group_firsts")
    component = F.coalesce("least", "doc_id")
    return skew_aware_lookup_join(members, least, "group", how="left", broadcast_rows=500_000).select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))


def _confirmed(pairs: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets overlap enough."""
    for side in ("a", "b"):
        pairs = pairs.join(full.select(F.col("set").alias(side), F.col("shingles").alias(f"of_{side}")), side)
    common = F.size(F.array_intersect("of_a", "of_b"))
    return (pairs.select("a", "b", common.alias("common"), (F.size("of_a") + F.size("of_b")).alias("sizes"))
            .where(100 * F.col("common") >= percent * (F.col("sizes") - F.col("common"))).select("a", "b"))
