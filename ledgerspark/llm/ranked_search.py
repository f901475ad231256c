"""Ranked word search over all documents, by the "no random access" method.

Every word of a query has a list of the documents that hold it, sorted by how
much the word adds to their scores.  The lists are read from the top in steps.
What has been read of a document is the lower end of its score; the upper end
adds what each unread list could still hold for it.  Reading goes on until no
other document can enter the best ones and their scores are fully known.

Documents are spread over the tasks, each of which ranks its own; only the best
of every task are compared across tasks.  Queries are taken in blocks of bounded
size, so a task's memory depends neither on the documents nor on the queries.
"""

from __future__ import annotations

import functools
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.session import stored

BLOCK_WORDS = 1_000_000  # words of queries looked up at once
SHARD_POSTINGS = 2_000_000  # list entries that a task holds at once
FIRST_STEP = 0.02  # share of the lists that is read first; each further step doubles it
NO_ID = np.iinfo(np.int64).min  # a null id inside numpy; it sorts first, as nulls do in Spark

# Bytes of words: ASCII letters, in lower case, digits, and all of every other script.  The rest turns into spaces.
WORD_BYTES = bytes(code if code > 127 or chr(code).isalnum() else 32 for code in range(256)).lower()


def words_of(text: bytes | None) -> list[bytes]:
    """The words of a text in UTF-8, with only A-Z in lower case; none for a null."""
    return text.translate(WORD_BYTES).split() if text else []


def _query_blocks(queries: DataFrame) -> Iterator[dict]:
    """The queries in blocks: item id to the set of its words.  Rows that share an id form one query."""
    queries = queries.select("item_id", F.col("text").cast("binary").alias("text"))
    size = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // (2 * BLOCK_WORDS) + 1  # a word and the space after it take two bytes or more
    for block in range(blocks):
        items: dict = {}
        for row in queries.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect():
            items.setdefault(row.item_id, set()).update(words_of(row.text and bytes(row.text)))
        yield items


def _held_words(docs: DataFrame, number_of: dict[bytes, int]) -> DataFrame:
    """Per document: ``doc_id``, ``n`` (its words), ``words`` (the queries' words it holds, by number) and ``times``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ends, words, times = [], [0], [], []
            for value in batch.column("text"):
                found = words_of(value.as_py())
                held = Counter(map(number_of.get, found))
                held.pop(None, None)
                sizes.append(len(found))
                words.extend(held)
                times.extend(held.values())
                ends.append(len(words))
            lists = (pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, pa.int32())) for values in (words, times))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), *lists], ["doc_id", "n", "words", "times"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(run, "doc_id long, n long, words array<int>, times array<int>")


class ImpactLists:
    """The words' lists over some documents, each sorted by what the word adds to a score, highest first."""

    def __init__(self, ids: np.ndarray, docs: np.ndarray, words: np.ndarray, impacts: np.ndarray, n_words: int):
        order = np.lexsort((-impacts, words))
        self.ids, self.docs, self.impacts = ids, docs[order].astype(np.int64), impacts[order]
        self.starts = np.searchsorted(words[order], np.arange(n_words + 1))

    def best(self, query: np.ndarray, k: int, known: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of all documents that may be among the best ``k``, given that ``k`` others reach ``known``."""
        starts, ends = self.starts[query], self.starts[query + 1]
        starts, ends = starts[ends > starts], ends[ends > starts]
        lower, share = np.zeros(len(self.ids)), FIRST_STEP  # whole numbers, far below 2**53
        read = starts.copy()
        while len(starts):
            upto = np.minimum(ends, read + np.ceil((ends - starts) * share).astype(np.int64))
            for start, end in zip(read, upto):  # a list holds a document once
                lower[self.docs[start:end]] += self.impacts[start:end]
            read, share = upto, share * 2
            # What an unread list can still add to a document: no more than its last entry read.
            ahead = np.where(read < ends, self.impacts[read - 1], 0)
            if not ahead.any():
                break
            least = max(known, np.partition(lower, -k)[-k] if len(lower) >= k else 0, 1)
            if ahead.sum() >= least:
                continue  # a document not seen yet may still enter
            room = np.full(len(lower), float(ahead.sum()))
            for start, end, most in zip(starts, read, ahead):
                if most:
                    room[self.docs[start:end]] -= most
            if not room[lower + room >= least].any():
                break  # every document that can enter has been read in all lists that hold it or could
        least = max(known, np.partition(lower, -k)[-k] if len(lower) >= k else 0, 1)
        found = np.flatnonzero(lower >= least)
        return self.ids[found], lower[found].astype(np.int64)


def _rank(held: DataFrame, queries: list[np.ndarray], weights: np.ndarray, n_docs: int, all_words: int, k: int) -> DataFrame:
    """The best ``k`` documents of every task for each query: ``query`` (its number), ``doc_id``, ``score``."""
    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[ImpactLists]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch) + len(batch["words"].flatten())
            if size >= SHARD_POSTINGS:
                yield shard(held)
                held, size = [], 0
        if size:
            yield shard(held)

    def shard(held: list[pa.RecordBatch]) -> ImpactLists:
        rows = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
        ids = rows["doc_id"].fill_null(NO_ID).to_numpy()
        words, times = (rows[name].flatten().to_numpy().astype(np.int64) for name in ("words", "times"))
        counts = rows["words"].value_lengths().to_numpy()
        length = 50 + 50 * rows["n"].to_numpy() * n_docs // max(all_words, 1)
        docs = np.repeat(np.arange(len(ids)), counts)
        impacts = weights[words] * (1_000_000_000 * times // (1000 * times + 20 * length[docs]))
        return ImpactLists(ids, docs, words, impacts, len(weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(queries)
        for lists in shards(batches):
            for number, query in enumerate(queries):
                ids, scores = best[number]
                new_ids, new_scores = lists.best(query, k, int(scores[-1]) if len(scores) == k else 0)
                ids, scores = np.concatenate([ids, new_ids]), np.concatenate([scores, new_scores])
                first = np.lexsort((ids, -scores))[:k]
                best[number] = ids[first], scores[first]
        for number, (ids, scores) in enumerate(best):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(ids), number), pa.int32()), pa.array(ids, mask=ids == NO_ID), pa.array(scores)], ["query", "doc_id", "score"])

    return held.mapInArrow(run, "query int, doc_id long, score long")


def search(docs: DataFrame, queries: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` best documents for every query: ``item_id``, ``rank`` (from 1), ``doc_id``, ``score``.

    ``docs`` needs a whole-number ``doc_id`` and ``text``, ``queries`` an
    ``item_id`` and ``text``; other columns are left out.  A score adds up, over
    the query's distinct words, the word's weight (the rarer, the higher) times
    a share that grows with its occurrences and falls with the document's
    length; all in whole numbers, so results do not depend on the order of
    work.  Equal scores are ranked by ``doc_id``.  Documents without any of the
    words are not returned, so a null or empty text on either side, or an empty
    table, gives no rows.  Rows that share an ``item_id`` form one query; rows
    that share a ``doc_id`` are ranked each on its own.
    """
    spark, results = docs.sparkSession, []
    for items in _query_blocks(queries):
        vocabulary = {word: number for number, word in enumerate(sorted(set().union(*items.values())))}
        held = stored(_held_words(docs, vocabulary), "held_words")
        n_docs, all_words = held.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
        weights = np.zeros(len(vocabulary), np.int64)
        for word, count in held.select(F.explode("words").alias("word")).groupBy("word").count().collect():
            weights[word] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * count + 1)))
        numbers = [np.array(sorted(map(vocabulary.get, words)), np.int64) for words in items.values()]
        names = spark.createDataFrame(list(enumerate(items)), f"query int, item_id {queries.schema['item_id'].dataType.simpleString()}")
        ranked = _rank(held, numbers, weights, n_docs, all_words, k).withColumn(
            "rank", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))).where(F.col("rank") <= k)
        results.append(ranked.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
    return functools.reduce(DataFrame.unionByName, results)
