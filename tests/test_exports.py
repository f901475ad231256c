"""Written outputs: single and sharded CSV files, atomic snapshot tables, idempotent merges."""

from __future__ import annotations

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from ledgerspark.plans import exports, quality, report
from ledgerspark.sources import csv, tables
from ledgerspark.sources.snapshot import SnapshotTable

from .helpers import assert_same_rows


def test_single_csv_has_one_file_and_header_first(spark, small_dir, scratch):
    out = f"{scratch}/report"
    got = exports.report_single_csv_export(spark, small_dir, out_dir=out)
    parts = glob.glob(f"{out}/part-*")
    assert len(parts) == 1
    with open(parts[0], encoding="utf-8") as fh:
        lines = fh.read().splitlines()
    assert lines[0] == ",".join(report.REPORT_COLUMNS)
    assert sum(1 for line in lines if line == lines[0]) == 1
    want = report.invoice_subtotal_report(spark, small_dir)
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])


def test_sharded_csv_round_trip_with_odd_text(spark, scratch):
    # Made-up rows with text that CSV writers often mangle.
    rows = [("a,b", '"q"', " lead", "trail ", "multi\nline", "", None, float("nan"), 1.0000000000000002,
             dt.datetime(2024, 1, 1, 0, 0, 0, 123456)),
            ("ü", "日本", "x", "y", "\r\n", "z", "w", -0.0, 2.5e9, None)]
    schema = ("a string, b string, c string, d string, e string, f string, g string, v double, w double, "
              "t timestamp_ntz")
    df = spark.createDataFrame(rows, schema).repartition(2)
    out = f"{scratch}/shards"
    csv.write_csv_sharded(df, out)
    for part in glob.glob(f"{out}/part-*.csv"):
        with open(part, encoding="utf-8") as fh:
            assert fh.readline().rstrip("\n") == "a,b,c,d,e,f,g,v,w,t"
    back = csv.read_csv_exact(spark, out, df.schema)
    assert_same_rows([tuple(r) for r in back.collect()], rows)
    assert {r.f for r in back.collect()} == {"", "z"} and {r.g for r in back.collect()} == {None, "w"}


def test_snapshot_table_replaces_and_survives_failed_write(spark, scratch):
    path = f"{scratch}/published"
    table = SnapshotTable(spark, path)
    first = spark.createDataFrame([("LE01", 1), ("LE02", 2)], "legal_entity string, n int")
    table.write(first, partition_by=["legal_entity"])
    table.write(first, partition_by=["legal_entity"])
    assert sorted(tuple(r) for r in table.read().collect()) == [(1, "LE01"), (2, "LE02")]
    second = spark.createDataFrame([("LE01", 5)], "legal_entity string, n int")
    table.write(second, partition_by=["legal_entity"])
    assert [tuple(r) for r in table.read().collect()] == [(5, "LE01")]
    # A write that died before committing leaves a folder without its _SUCCESS marker.
    os.makedirs(f"{path}/v3/legal_entity=LE09")
    assert [tuple(r) for r in table.read().collect()] == [(5, "LE01")]


def test_publish_job_reads_back_the_report(spark, small_dir, scratch):
    got = exports.report_table_publish(spark, small_dir, table_path=f"{scratch}/t")
    again = exports.report_table_publish(spark, small_dir, table_path=f"{scratch}/t")
    want = report.invoice_subtotal_report_df(tables.invoices(spark, small_dir), tables.tiers(spark, small_dir),
                                             short_names=True)
    assert_same_rows([tuple(r) for r in again.collect()], [tuple(r) for r in want.collect()])
    assert got.count() == again.count()


def test_current_table_merges_are_idempotent_and_order_free(spark, small_dir, scratch):
    inv = tables.invoices(spark, small_dir)
    day = F.to_date("loaded_at")
    days = sorted(r[0] for r in inv.select(day).distinct().collect())
    cut1, cut2 = days[len(days) // 3], days[2 * len(days) // 3]
    batches = [inv.where(day < cut1), inv.where((day >= cut1) & (day < cut2)), inv.where(day >= cut2)]
    table = quality.CurrentInvoiceTable(spark, f"{scratch}/current", inv.schema)
    for batch in batches:
        table.merge(batch)
    table.merge(batches[1])
    want = quality.latest_versions(inv)
    got = table.read()
    assert got.count() == got.select("invoice_id").distinct().count()
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])
