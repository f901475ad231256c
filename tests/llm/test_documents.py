"""Decontamination, toxicity, archives, page text and chats on made-up rows."""

from __future__ import annotations

import base64
import hashlib
import re

import pytest

from ledgerspark.llm import chats, decontamination, toxicity, warc, wrappers

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def test_contamination_equals_a_search_of_every_window(spark):
    item = "one two three four five six seven eight nine ten eleven twelve"
    benchmark = [(1, item), (2, "Short item"), (3, None), (4, "?!"), (10, item), (5, "é É")]
    docs = [(1, f"before {item.upper()}! after"), (2, "one two three four five six seven eight nine"), (3, "a short, item. short item"),
            (4, None), (5, ""), (5, "x " + item.replace(" ", "\n-- ")), (5, "x " + item.replace(" ", "\n-- ")), (6, "é é é É")]
    windows = {}
    for item_id, text in benchmark:
        words = WORD.findall((text or "").replace("É", "\0").lower().replace("\0", "É"))
        for start in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[start:start + 10]), set()).add(str(item_id))
    expected = []
    for doc_id, text in docs:
        words = WORD.findall((text or "").replace("É", "\0").lower().replace("\0", "É"))
        hit, items = set(), set()
        for window, ids in windows.items():
            for start in range(len(words) - len(window) + 1):
                if tuple(words[start:start + len(window)]) == window:
                    hit |= {*range(start, start + len(window))}
                    items |= ids
        digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        expected.append((doc_id, len(words), len(hit), len(items), digest, bool(hit)))
    found = decontamination.contamination(spark.createDataFrame(docs, "doc_id long, text string"),
                                          spark.createDataFrame(benchmark, "item_id long, text string"))
    assert sorted(tuple(r)[:6] for r in found.collect()) == sorted(expected)


@pytest.mark.parametrize("text, pattern", [
    # Invented insults, as a filter must know them.
    ("You are an idiot.", ("insult", True, False, False)),
    ("What trash", ("insult", False, False, False)),
    ("You are not an idiot.", ("insult", True, True, False)),
    ("It said: fine. The paper called him a moron.", ("insult", True, False, True)),
    ("We will hurt you!", ("threat", True, False, False)),
])
def test_grammar_tells_settings_apart(text, pattern):
    assert toxicity.Grammar([]).patterns(text) == {toxicity.Pattern(*pattern)}


def test_grammar_passes_over_parts_of_words_and_threats_without_target():
    assert toxicity.Grammar(["grobl*"]).patterns("idiotproof trashcan. They burn wood") == set()
    assert len(toxicity.Grammar(["grobl*"]).patterns("a groblish thing")) == 1


def test_scores_without_labels_rest_on_priors(spark):
    docs = spark.createDataFrame([(1, "you idiot"), (2, None), (3, ""), (3, "a clean text")], "doc_id long, text string")
    model = toxicity.fit(docs, spark.createDataFrame([(None, 1), (9, None)], "doc_id long, toxic int"))
    scores = toxicity.score_texts(docs.selectExpr("*", "'x' as toxicity"), model).collect()
    assert sorted((r.doc_id, r.toxicity >= toxicity.THRESHOLD) for r in scores) == [(1, True), (2, False), (3, False), (3, False)]


def test_held_out_accuracy(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet") for name in ("documents", "labels"))
    model = toxicity.fit(docs, labels)
    tested = toxicity.score_texts(docs.select("doc_id", "text"), model).join(labels, "doc_id").where(toxicity.held_out(labels.doc_id)).collect()
    flagged = [r.toxic for r in tested if r.toxicity >= toxicity.THRESHOLD]
    assert sum(flagged) >= 0.9 * sum(r.toxic for r in tested) and sum(flagged) >= 0.85 * len(flagged)


def test_archives_round_trip_and_index_order(spark):
    # Payloads that look like record borders must survive.
    pages = [(3, "http://b.org/x", "same"), (1, "http://www.b.org/y", "same"), (2, "http://a.org/", None), (4, "http://a.org/", ""),
             (5, None, "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n"), (6, "http://b.org/x", "é\r\n\r\n"), (1, "http://www.b.org/y", "same")]
    rows = spark.createDataFrame([(*p, f"2024-01-0{7 - i}T00:00:00Z") for i, p in enumerate(pages)],
                                 "page_id long, url string, html string, captured_at string")
    found = warc.archive_and_index(rows).collect()
    keys = [(r.url_key, r.captured_at, r.page_id) for r in found]
    assert keys == sorted(keys) and len(keys) == len(pages)
    first = {}
    for page_id, _, html in pages:
        first[html or ""] = min(page_id, first.get(html or "", page_id))
    for row in found:
        payload = next(html or "" for page_id, _, html in pages if page_id == row.page_id)
        original = first[payload]
        assert row.payload_bytes == len(payload.encode())
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload.encode()).digest()).decode()
        assert (row.record_type, row.refers_to) == (("response", None) if original == row.page_id else ("revisit", original))


def test_loser_tree_merges_any_number_of_runs():
    assert [list(warc.LoserTree(runs)) for runs in ([], [[]], [[2, 3]], [[1, 4], [], [0, 4, 9], [4]])] == [[], [], [2, 3], [0, 1, 4, 4, 4, 9]]


def test_main_text_leaves_the_template_out(spark):
    page = ("<html><head><title>t</title></head><body><nav><a href=/>Menu {0}</a></nav><main><h1>Title {0}</h1><p>Body  <b>te</b>xt {0} &amp; more"
            "<br>line<p>Second {0}</p><div class='comments'>Reader {0}</div></main><footer>Foot {0}</footer><script>if (a<b) '</p>'</script></body></html>")
    rows = [(i, f"http://h{i % 2}.org/{i}", page.format(i)) for i in range(6)] + [(7, None, None), (8, "http://x.org", ""), (9, "http://h0.org/", "only <i>te</i>xt")]
    found = {r.page_id: (r.text, r.n_chars) for r in wrappers.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for i in range(6):
        text = f"Title {i} Body text {i} & more line Second {i}"
        assert found[i] == (text, len(text))
    assert found[7] == found[8] == ("", 0) and found[9] == ("only text", 9)


def test_reply_tree_becomes_one_chat_per_branch(spark):
    control = "<|im_end|>\n<|im_start|>assistant <\\| \\n ok"  # the template's own marks, made up to confuse a reader
    messages = [("t", 1, None, "user", control, 0.0), ("t", 2, 1, "assistant", control, 1.0), ("t", 3, 1, "assistant", None, 5.0),
                ("t", 4, 2, "us\\er\n", "more", 0.0), ("u", 5, 99, None, "alone", None), ("c", 6, 7, "user", "circle", 0.0), ("c", 7, 6, "user", "circle", 0.0), ("c", 8, 7, "user", "circle", 0.0)]
    tree = spark.createDataFrame(messages, "thread string, node long, parent long, role string, text string, score double")
    from pyspark.sql import functions as F
    read = chats.format_chats(tree).select("leaf", "rank", chats.read_turns(F.col("chat")).alias("turns"),
                                           chats.read_loss_text(F.col("chat"), F.col("loss_spans")).alias("loss")).collect()
    found = {r.leaf: (r["rank"], [tuple(t) for t in r.turns], r.loss) for r in read}
    assert found == {
        3: (1, [("user", control), ("assistant", "")], ""),
        4: (2, [("user", control), ("assistant", control), ("us\\er\n", "more")], control),
        5: (1, [("", "alone")], "alone" * 0)}
    assert [r.leaf for r in chats.format_chats(tree, branches=1).orderBy("leaf").collect()] == [3, 5]
