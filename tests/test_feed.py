"""Delivered files kept as raw lines: selection, validation, loads and audits.

All files here are made up for the test; some are deliberately malformed.
"""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerspark.plans import feeds
from ledgerspark.sources import feed

T0 = dt.datetime(2024, 3, 5, 10, 0, 0)
T1 = dt.datetime(2024, 3, 6, 10, 0, 0)
INV_HEADER = "invoice_id,legal_entity,counter_party,rating,status,value"


def _file(name, when, lines, ends):
    return [(name, i + 1, text, end, when) for i, (text, end) in enumerate(zip(lines, ends))]


@pytest.fixture()
def lines(spark):
    rows = []
    # A good invoice file with a byte-order mark, CR endings, a blank line, quotes and no final terminator.
    rows += _file("a/invoices_1.csv", T0,
                  ["\ufeff" + INV_HEADER, 'I1,LE01,CP1,5,ARAP,"10.5"', "", 'I2,"LE,02",CP2,,ACCR,1e3', "I3,,CP3,-2,,"],
                  ["\r", "\r", "\r", "\r\n", ""])
    # A later, different delivery of the same name: ignored by loads.
    rows += _file("a/invoices_1.csv", T1, [INV_HEADER, "I9,LE09,CP9,1,ARAP,1"], ["\n", "\n"])
    # A broken invoice file: space-padded rating, then an extra field, then NA.
    rows += _file("a/invoices_2.csv", T0,
                  [INV_HEADER, "I4,LE01,CP1, 5,ARAP,1", "I5,LE01,CP1,5,ARAP,1,extra", "I6,LE01,CP1,5,ARAP,NA"],
                  ["\n", "\n", "\n", "\n"])
    # A good tier file delivered twice, identically.
    for when in (T0, T1):
        rows += _file("a/tiers_1.csv", when, ["counter_party,tier", "CP1,1", "CP1, 3", "CP2,"], ["\r\n"] * 4)
    # A file with an unknown header.
    rows += _file("a/other.csv", T0, ["x,y", "1,2", ""], ["\n", "\n", ""])
    return spark.createDataFrame(rows, "file_name string, line_no int, text string, line_end string, "
                                       "delivered_at timestamp")


def test_verdicts(lines):
    v = {r.file_name: r for r in feed.file_verdicts(lines).collect()}
    good = v["a/invoices_1.csv"]
    assert good.file_kind == "invoices" and good.valid and good.records == 3 and good.blank_lines == 1
    assert good.line_ends == ["CR", "CRLF"] and good.delivered_at == T0
    bad = v["a/invoices_2.csv"]
    assert (bad.valid, bad.first_bad_line, bad.reason) == (False, 2, "bad_integer")
    assert v["a/tiers_1.csv"].valid and v["a/tiers_1.csv"].file_kind == "tiers"
    other = v["a/other.csv"]
    assert (other.file_kind, other.valid, other.first_bad_line, other.reason) == ("unknown", False, 1, "header")


def test_invoice_load_types_and_nulls(lines):
    rows = sorted(feed.load_invoices(lines).collect(), key=lambda r: r.line_no)
    assert [(r.invoice_id, r.legal_entity, r.rating, r.status, r.value) for r in rows] == [
        ("I1", "LE01", 5, "ARAP", 10.5), ("I2", "LE,02", None, "ACCR", 1000.0), ("I3", None, -2, None, None)]
    assert [r.line_no for r in rows] == [2, 4, 5]


def test_tier_load_keeps_text(lines):
    rows = sorted(feed.load_tiers(lines).collect(), key=lambda r: r.line_no)
    assert [(r.counter_party, r.tier) for r in rows] == [("CP1", "1"), ("CP1", " 3"), ("CP2", None)]


def test_quarantine_reasons(lines):
    got = sorted((r.file_name, r.line_no, r.reason) for r in feed.quarantined_records(lines).collect())
    assert got == [("a/invoices_2.csv", 2, "bad_integer"), ("a/invoices_2.csv", 3, "field_count"),
                   ("a/invoices_2.csv", 4, "bad_number"), ("a/other.csv", 2, "header")]


def test_duplicate_deliveries(spark, lines, monkeypatch):
    monkeypatch.setattr(feeds.tables, "feed_lines", lambda s, d: lines)
    got = {r.file_name: r for r in feeds.feed_duplicate_deliveries(spark, "unused").collect()}
    assert set(got) == {"a/invoices_1.csv", "a/tiers_1.csv"}
    assert got["a/tiers_1.csv"].identical and not got["a/invoices_1.csv"].identical
    assert got["a/tiers_1.csv"].deliveries == 2


def test_inferred_types(spark, lines, monkeypatch):
    monkeypatch.setattr(feeds.tables, "feed_lines", lambda s, d: lines)
    got = {(r.file_kind, r.position): (r.column_name, r.inferred_type)
           for r in feeds.feed_inferred_types(spark, "unused").collect()}
    assert got[("invoices", 1)] == ("invoice_id", "STRING")
    assert got[("invoices", 4)] == ("rating", "STRING")     # ' 5' is not an integer
    assert got[("invoices", 6)] == ("value", "STRING")      # 'NA' is text
    assert got[("tiers", 2)] == ("tier", "STRING")


def test_record_counts_match_csv_reader(spark, lines, scratch):
    """Writing a file's bytes and reading them as headed CSV gives exactly its records."""
    v = {r.file_name: r for r in feed.file_verdicts(lines).collect()}
    rows = sorted((r.line_no, r.text + r.line_end) for r in
                  lines.where("file_name = 'a/invoices_1.csv' AND delivered_at = '2024-03-05 10:00:00'").collect())
    path = f"{scratch}/inv.csv"
    with open(path, "w", newline="", encoding="utf-8") as fh:
        fh.write("".join(text for _, text in rows))
    read = spark.read.options(header="true").csv(path)
    assert read.count() == v["a/invoices_1.csv"].records
