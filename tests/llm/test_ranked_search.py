"""Ranked word search against scores worked out one by one."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from ledgerspark.llm import ranked_search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def expected(docs: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    words = lambda text: WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    held = [(doc_id, Counter(words(text))) for doc_id, text in docs]
    n_docs, length = sum(bool(c) for _, c in held), sum(sum(c.values()) for _, c in held)
    wanted: dict = {}
    for item_id, text in queries:
        wanted.setdefault(item_id, set()).update(words(text))
    rows = []
    for item_id, terms in wanted.items():
        scores = []
        for doc_id, counts in held:
            norm = 50 + 50 * sum(counts.values()) * n_docs // max(length, 1)
            score = 0
            for term in terms & set(counts):
                df = sum(term in c for _, c in held)
                score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) * (10**9 * counts[term] // (1000 * counts[term] + 20 * norm))
            if score > 0:
                scores.append((-score, doc_id))
        rows += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return rows


def found(spark, docs, queries, k) -> list[tuple]:
    documents = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'x' as rank", "1 as score")
    items = spark.createDataFrame(queries, "item_id long, text string").selectExpr("*", "2 as doc_id")
    return [tuple(row) for row in ranked_search.search(documents.repartition(3), items, k).collect()]


@pytest.mark.parametrize("shard", [40, 2_000_000])
def test_equals_scoring_every_document(spark, monkeypatch, shard):
    monkeypatch.setattr(ranked_search, "SHARD_POSTINGS", shard)
    pick = random.Random(3)
    vocabulary = [f"w{i}" for i in range(40)] + ["Été", "été", "日本", "É", "a1"]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    # Made-up texts; many are equal, so that scores tie.
    texts = [" ".join(pick.choices(vocabulary, weights, k=pick.choice([1, 3, 30]))) for _ in range(60)] + [None, "", "--", "w0 " * 5000]
    docs = [(i, pick.choice(texts)) for i in range(400)]
    queries = [(i, pick.choice(texts)) for i in range(12)] + [(3, "w1, W2\xa0w3"), (20, None), (21, "unheard")]
    assert sorted(found(spark, docs, queries, 7)) == sorted(expected(docs, queries, 7))


def test_queries_in_several_blocks_give_the_same(spark, monkeypatch):
    docs = [(i, f"common word{i % 5}") for i in range(30)]
    queries = [(i, f"word{i} common") for i in range(6)]
    monkeypatch.setattr(ranked_search, "BLOCK_WORDS", 10)
    assert sorted(found(spark, docs, queries, 4)) == sorted(expected(docs, queries, 4))


def test_empty_tables_give_no_rows(spark):
    assert found(spark, [], [(1, "a")], 5) == []
    assert found(spark, [(1, "a")], [], 5) == []
    assert found(spark, [(1, None)], [(1, None)], 5) == []
