"""Main text of pages that are laid out in ways made up for the test."""

from __future__ import annotations

import random
import time

from ledgerspark.llm import wrappers


def made_up_pages(n: int) -> list[tuple]:
    """Pages of three hosts, each with its own template, and the text that each page is about."""
    pick, rows = random.Random(7), []
    words = lambda k: " ".join("".join(pick.choices("abcdefgh", k=5)) for _ in range(k))
    for i in range(n):
        title, lead, body = words(5), words(12), words(120)
        page = f"""<html><head><title>x</title><script>var a = "<p>";</script></head><body><nav>Home News</nav>
            <main><h1>{title}</h1><p class=lead>{lead}</p><div class="body {'wide' * (i % 3)}"><p>{body}</p></div></main>
            <div class="sidebar">Popular {words(30)}</div><footer>All rights reserved</footer></body></html>"""
        rows.append((i, f"https://host{i % 3}.example/{i}", page, f"{title} {lead} {body}"))
    return rows


def test_titles_and_leads_outside_the_text_block_are_kept_however_pages_are_dealt(spark):
    rows = made_up_pages(60)
    table = spark.createDataFrame([row[:3] for row in rows], "page_id long, url string, html string").selectExpr("*", "'x' as host", "1 as text")
    for parts in (1, 20):
        found = {r.page_id: r.text for r in wrappers.extract_main_text(table.repartition(parts)).collect()}
        assert found == {row[0]: row[3] for row in rows}
    assert wrappers.extract_main_text(table.limit(0)).count() == 0


def test_deep_broken_and_null_pages(spark):
    deep = "<div>" * 5000 + "deep" + "</div>" * 5000 + "after"
    pages = [(1, None), (2, ""), (3, deep), (4, "<a " * 300_000), (5, "foo<img src=x>bar<br>a < b &amp; c")]
    started = time.time()
    texts = {i: wrappers.content(wrappers.parse(page or "")) for i, page in pages}
    assert time.time() - started < 5
    assert texts == {1: "", 2: "", 3: "deep after", 4: "", 5: "foobar a < b & c"}
    table = spark.createDataFrame([(i, None, page) for i, page in pages], "page_id long, url string, html string")
    assert {r.page_id for r in wrappers.extract_main_text(table).collect()} == {1, 2, 3, 4, 5}
