"""One CSV file read by many tasks, wherever it is cut."""

from __future__ import annotations

import os
import random

import pytest

from ledgerspark.plans import exports
from ledgerspark.sources import csv, large_csv, tables

SCHEMA = "id string, memo string, amount double, at timestamp_ntz"


@pytest.fixture()
def piece_size(spark):
    """Sets how many bytes of a file one task reads."""
    names = ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes", "spark.sql.files.minPartitionNum"]
    before = {name: spark.conf.get(name, None) for name in names}

    def cut(size: int) -> None:
        for name, value in zip(names, (size, 0, 1)):
            spark.conf.set(name, value)
    yield cut
    for name, value in before.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_records_do_not_depend_on_where_the_file_is_cut(spark, scratch, piece_size):
    pick = random.Random(4)
    # Made-up memos of everything that CSV has to quote; the long one spans several pieces.
    parts = ["\n", "\r\n", "\r", '"', '""', ",", " ", "a", "日本", "\n\n", "\\", '\\"', "x" * 50]
    memos = [None, "", " ", '"', "\n", "line\n" * 700] + ["".join(pick.choices(parts, k=pick.randint(1, 9))) for _ in range(300)]
    rows = [(f"{i:04d}", memo, float(i) / 7, None) for i, memo in enumerate(memos)] + [("0003", '"', 3 / 7, None)]
    df = spark.createDataFrame(rows, SCHEMA)
    path = large_csv.write_csv_file(df, f"{scratch}/file", ["id"])
    text = open(path, encoding="utf-8", newline="").read()
    expected = sorted(map(repr, rows))
    for size in (1 << 27, 3000, 701, 97):
        piece_size(size)
        found = large_csv.read_csv_file(spark, path, df.schema).collect()
        assert sorted(repr(tuple(r)[1:]) for r in found) == expected
        lines = text.split("\n")
        assert all(lines[r.first_line - 1].startswith(r.id + ",") for r in found)
        assert len({r.first_line for r in found}) == len(rows)


def test_a_file_without_rows(spark, scratch):
    df = spark.createDataFrame([], SCHEMA)
    path = large_csv.write_csv_file(df, f"{scratch}/file", ["id"])
    assert open(path).read() == "id,memo,amount,at\n"
    assert large_csv.read_csv_file(spark, path, df.schema).collect() == []


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_all_invoices_survive(spark, request, folder, piece_size):
    data_dir = request.getfixturevalue(folder)
    piece_size(60_000)
    found = exports.multiline_csv_import(spark, data_dir).collect()
    assert sorted(repr(tuple(r)[1:]) for r in found) == sorted(repr(tuple(r)) for r in tables.invoices(spark, data_dir).collect())
    ordered = sorted(found, key=lambda r: r.first_line)
    assert ordered[0].first_line == 2
    assert [(r.invoice_id, r.loaded_at) for r in ordered] == sorted((r.invoice_id, r.loaded_at) for r in found)


def test_the_exported_report_is_read_back_by_several_tasks(spark, small_dir, piece_size):
    piece_size(20_000)
    merge = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merge, "false")
    try:
        found = exports.report_single_csv_export(spark, small_dir)
        assert found.rdd.getNumPartitions() > 1
    finally:
        spark.conf.unset(merge)


def test_a_single_file_is_written_in_order_and_alone(spark, scratch):
    rows = spark.range(0, 1000, 1, 8).selectExpr("id", "if(id % 3 = 0, null, 'a,\n') as text")
    for _ in range(2):
        path = csv.write_csv_single(rows, f"{scratch}/out")
    seen = sorted(name for name in os.listdir(f"{scratch}/out") if not name.startswith("."))
    assert seen == ["_SUCCESS", os.path.basename(path)]
    text = "".join(f"{i},\n" if i % 3 == 0 else f'{i},"a,\n"\n' for i in range(1000))
    assert open(path.removeprefix("file:"), newline="").read() == "id,text\n" + text
