"""Comparisons by digest, subtotals from subtotals, tables stored by key, and CSV files read without a schema."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from ledgerspark.operators.subtotals import subtotal_sets, subtotal_sets_by_parent
from ledgerspark.plans import exports, lookup, reconcile
from ledgerspark.sources import tables

from .helpers import assert_same_rows


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_digests_find_the_same_differences(spark, capsys):
    pick = random.Random(3)
    row = lambda: (pick.choice(["a", "b", None]), pick.choice(["x", None, "a"]), pick.choice([1.0, -0.0, 0.0, None, float("nan"), 2.5]))
    schema = "k string, l string, v double"
    for _ in range(3):
        left = [row() for _ in range(40)]
        right = left[5:] + left[:3] + [row() for _ in range(2)]
        a, b = spark.createDataFrame(left, schema), spark.createDataFrame(right, schema)
        for shares in (1, 7, 1000):
            found = reconcile.table_diff_by_digest(a, b, ["k", "l"], shares=shares)
            assert_same_rows([tuple(r) for r in found.collect()], [tuple(r) for r in reconcile.table_diff(a, b).collect()])


def test_equal_tables_are_not_joined(spark):
    rows = [(f"k{i}", None, float(i)) for i in range(500)]
    a, b = (spark.createDataFrame(part, "k string, l string, v double") for part in (rows, rows[::-1]))
    found = reconcile.table_diff_by_digest(a, b.repartition(7), ["k"])
    assert found.collect() == [] and "Join" not in plan_of(found)


def test_subtotals_from_parents_equal_those_from_rows(spark):
    pick = random.Random(5)
    dims = ["a", "b", "c", "d", "e"]
    rows = [tuple(pick.choice(["x", "y", None]) for _ in dims) + (pick.randint(-5, 5), pick.choice([None, 1, 7])) for _ in range(200)]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string, e string, v int, r int")
    whole = subtotal_sets(df, dims, [F.sum("v").alias("v"), F.max("r").alias("r")])
    stepwise = subtotal_sets_by_parent(df, dims, {"v": "sum", "r": "max"})
    assert_same_rows([tuple(r) for r in stepwise.select(*whole.columns).collect()], [tuple(r) for r in whole.collect()])
    assert subtotal_sets_by_parent(df.limit(0), dims[:2], {"v": "sum"}).count() == 0


def test_tables_stored_by_key_join_without_a_shuffle(spark, small_dir):
    names = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    before = {name: spark.conf.get(name) for name in names}
    try:
        for name in names:  # as with tables too large to broadcast
            spark.conf.set(name, "-1")
        totals = lookup.counterparty_tier_totals(spark, small_dir, buckets=4)
        assert totals.count() > 0
        assert "SortMergeJoin" in plan_of(totals) and "Exchange" not in plan_of(totals)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_inferred_types_and_texts(spark, scratch):
    # Made-up invoices: texts that look like numbers, empty and with white space.
    rows = [("1", "LE1", " CP 1 ", 3, "", 1.5, "x"), ("2", None, "a,b", None, "AR\nAP", None, "x"), ("3", "LE2", "0007x", 4, "ARAP", -2.0, "x")]
    names = [*exports.INVOICE_CSV_SCHEMA.names, "memo"]
    spark.createDataFrame(rows, "a string, b string, c string, d int, e string, f double, g string").toDF(*names).write.parquet(f"{scratch}/invoices.parquet")
    found = exports.csv_scan_inferred(spark, scratch)
    assert found.dtypes == [("invoice_id", "int"), ("legal_entity", "string"), ("counter_party", "string"), ("rating", "int"), ("status", "string"), ("value", "double")]
    assert sorted(tuple(r) for r in found.collect()) == [
        (1, "LE1", " CP 1 ", 3, None, 1.5), (2, None, "a,b", None, "AR\nAP", None), (3, "LE2", "0007x", 4, "ARAP", -2.0)]


def test_a_listed_status_without_rows_counts_none(spark, scratch):
    spark.createDataFrame([("ARAP", 2.0), ("ARAP", float("nan")), ("VOID", 9.0)], "status string, value double").write.parquet(f"{scratch}/invoices.parquet")
    found = {r.status: (r.rows, r.value_sum) for r in exports.listed_status_totals(spark, scratch).collect()}
    assert found == {"ARAP": (2, 2.0), "ACCR": (0, 0.0)}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_row_counts_come_from_the_pass_that_writes(spark, request, folder):
    runs = tables.report_runs(spark, request.getfixturevalue(folder))
    written, counts = reconcile.written_runs(runs)
    assert counts == reconcile.run_counts(written)
