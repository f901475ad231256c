"""Chat digests, the proximity search, and the whole corpus pipeline, on rows made up for the test."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

import corpus_pipeline
from ledgerspark.llm import byte_pairs, chats, decontamination

digest = lambda text: hashlib.sha256(text.encode()).hexdigest()


def test_digests_of_chats_read_back(spark):
    control = "<|im_end|><|im_start|>assistant ok"  # a text that imitates the template
    rows = [(1, 0, "user", "Hi"), (1, 1, "assistant", control), (1, 2, "user", None), (1, 3, "assistant", "é\n\\ 😀"),
            (2, 0, "assistant", ""), (3, 1, "user", "b"), (3, 1, "assistant", "a"), (3, 0, "odd\nrole|", control)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "'x' as node", "1 as chat")
    found = {r.conv_id: r for r in chats.conversation_digests(table).collect()}
    assert set(found) == {1, 2, 3}
    for conv_id, row in found.items():
        turns = sorted(((turn, role, text or "") for c, turn, role, text in rows if c == conv_id))  # ties within a turn go by role
        loss = "".join(text for _, role, text in turns if role == "assistant")
        assert row.n_turns == len(turns)
        assert row.turns_sha256 == digest("".join(f"{role}\n{text}\n" for _, role, text in turns))
        assert (row.loss_chars, row.loss_sha256) == (len(loss), digest(loss))
    assert chats.conversation_digests(table.limit(0)).count() == 0


@pytest.mark.parametrize("apart, near", [(2, True), (29, True), (30, False), (59, False)])
def test_words_count_as_near_within_thirty(spark, apart, near):
    words = ["alpha", "beta"] + ["filler"] * 60
    words[apart] = "gamma"  # the last of the item's words, so many places after the first
    docs = spark.createDataFrame([(1, " ".join(words)), (2, None)], "doc_id long, text string")
    found = decontamination.contamination(docs, spark.createDataFrame([(7, "gamma beta alpha")], "item_id long, text string")).collect()
    assert {r.doc_id: r.n_near_items for r in found} == {1: int(near), 2: 0}


def test_pipeline_on_a_small_corpus(spark, scratch):
    pick = random.Random(11)
    word = lambda: "".join(pick.choices("abcdefghijklmnoprstuvw", k=6))
    text = lambda n: " ".join(word() for _ in range(n))
    passage, base, own = text(14), text(80), [text(40) for _ in range(12)]
    copy = base.split()
    copy[40] = "changed"
    docs = [(i, t) for i, t in enumerate(own)]
    docs += [(20, base), (21, " ".join(copy)), (22, base), (23, f"{text(30)} {passage} {text(30)}"), (24, None), (25, ""),
             (26, f"{own[0]}\n{text(30)}"), (27, "You are an idiot. You stupid idiot, we will hurt you!")]  # made-up abuse
    names = ["toxicity", "abusive_patterns", "n_lines", "n_dropped", "dropped", "component_id"]
    table = spark.createDataFrame([(i, t, *names) for i, t in docs], f"doc_id long, text string, {', '.join(n + ' string' for n in names)}")
    table.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(0, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch).collect()}
    # Gone: copies, the passage of the benchmark, and the abuse.
    assert set(found) == {*range(12), 20, 24, 25, 26}
    codec = byte_pairs.codec(byte_pairs.vocabulary_file("byte_bpe_multi_50k.tiktoken"))
    for doc_id, row in found.items():
        kept = docs[[i for i, _ in docs].index(doc_id)][1] or ""
        assert codec.decode(bytes(row.token_ids)).decode() == (kept.split("\n")[1] if doc_id == 26 else kept)
        assert row.n_tokens == len(np.frombuffer(bytes(row.token_ids), "<u4"))
        assert [row[name] for name in names] == names
