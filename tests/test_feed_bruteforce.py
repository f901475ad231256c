"""Feed jobs against a plain-Python reading of the same rules, over real line tables."""

from __future__ import annotations

import math
import re

import pyarrow.parquet as pq
import pytest

from ledgerspark.plans import feeds
from ledgerspark.sources import feed

INVOICE_HEADER = "invoice_id,legal_entity,counter_party,rating,status,value"
TIER_HEADER = "counter_party,tier"
NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def split_quoted(text):
    """Split at commas; a field wholly enclosed in double quotes may hold commas and loses its quotes."""
    fields, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            end = text.find('"', i + 1)
            if end != -1 and (end + 1 == n or text[end + 1] == ","):
                fields.append(text[i + 1:end])
                i = end + 2
                if end + 1 == n:
                    return fields
                continue
        comma = text.find(",", i)
        if comma == -1:
            fields.append(text[i:])
            return fields
        fields.append(text[i:comma])
        i = comma + 1


def is_int(v, bits=32):
    if not re.fullmatch(r"[+-]?[0-9]+", v):
        return False
    return -(2 ** (bits - 1)) <= int(v) < 2 ** (bits - 1)


def is_number(v):
    return bool(NUMBER.fullmatch(v)) and math.isfinite(float(v))


def files_of(data_dir):
    rows = pq.read_table(f"{data_dir}/feed_lines.parquet").to_pylist()
    first = {}
    for r in rows:
        first[r["file_name"]] = min(first.get(r["file_name"], r["delivered_at"]), r["delivered_at"])
    files = {}
    for r in rows:
        if r["delivered_at"] == first[r["file_name"]]:
            files.setdefault(r["file_name"], []).append(r)
    return {k: sorted(v, key=lambda r: r["line_no"]) for k, v in files.items()}


def verdict(lines):
    header = lines[0]["text"].removeprefix("\ufeff") if lines and lines[0]["line_no"] == 1 else None
    kind = "invoices" if header == INVOICE_HEADER else "tiers" if header == TIER_HEADER else "unknown"
    records = [r for r in lines if r["line_no"] > 1 and r["text"] != ""]
    if kind == "unknown":
        return kind, 1, "header", len(records)
    for r in records:
        f = split_quoted(r["text"])
        if kind == "tiers":
            reason = "field_count" if len(f) != 2 else None
        elif len(f) != 6:
            reason = "field_count"
        elif f[3] != "" and not is_int(f[3]):
            reason = "bad_integer"
        elif f[5] != "" and not is_number(f[5]):
            reason = "bad_number"
        else:
            reason = None
        if reason:
            return kind, r["line_no"], reason, len(records)
    return kind, None, None, len(records)


@pytest.fixture(params=["sf0.01", "sf0.1", "odd"])
def lines_dir(request, data_root):
    return f"{data_root}/{request.param}"


def test_validation_matches_python_rules(spark, lines_dir):
    want = {name: verdict(lines) for name, lines in files_of(lines_dir).items()}
    got = {r.file_name: (r.file_kind, r.first_bad_line, r.reason, r.records)
           for r in feeds.feed_strict_validation(spark, lines_dir).collect()}
    assert got == want


def test_invoice_load_matches_python_rules(spark, lines_dir):
    want = []
    for name, lines in files_of(lines_dir).items():
        kind, bad, _, _ = verdict(lines)
        if kind != "invoices" or bad is not None:
            continue
        for r in lines:
            if r["line_no"] > 1 and r["text"] != "":
                f = [None if x == "" else x for x in split_quoted(r["text"])]
                want.append((name, r["line_no"], f[0], f[1], f[2], None if f[3] is None else int(f[3]), f[4],
                             None if f[5] is None else float(f[5])))
    lines_df = spark.read.parquet(f"{lines_dir}/feed_lines.parquet")
    got = [tuple(r) for r in feed.load_invoices(lines_df).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_inferred_types_match_python_rules(spark, lines_dir):
    columns = {"invoices": INVOICE_HEADER.split(","), "tiers": TIER_HEADER.split(",")}
    values = {}
    kinds = set()
    for lines in files_of(lines_dir).values():
        kind = verdict(lines)[0]
        if kind == "unknown":
            continue
        kinds.add(kind)
        for r in lines:
            if r["line_no"] > 1 and r["text"] != "":
                f = split_quoted(r["text"])
                if len(f) == len(columns[kind]):
                    for pos, v in enumerate(f):
                        if v != "":
                            values.setdefault((kind, pos), []).append(v)
    want = {}
    for kind in kinds:
        for pos, name in enumerate(columns[kind]):
            vs = values.get((kind, pos), [])
            if not vs:
                t = "STRING"
            elif all(is_int(v) for v in vs):
                t = "INT"
            elif all(is_int(v, 64) for v in vs):
                t = "BIGINT"
            elif all(is_number(v) for v in vs):
                t = "DOUBLE"
            else:
                t = "STRING"
            want[(kind, pos + 1)] = (name, t)
    got = {(r.file_kind, r.position): (r.column_name, r.inferred_type)
           for r in feeds.feed_inferred_types(spark, lines_dir).collect()}
    assert got == want


def test_rejected_files_match_python_rules(spark, lines_dir):
    want = {name: (v[0], v[1], v[2]) for name, v in
            ((name, verdict(lines)) for name, lines in files_of(lines_dir).items()) if v[1] is not None}
    got = {r.file_name: (r.file_kind, r.first_bad_line, r.reason)
           for r in feeds.feed_rejected_files(spark, lines_dir).collect()}
    assert got == want
