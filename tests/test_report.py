"""The invoice subtotal report: worked examples, edge rules, SQL check and plan shape."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerspark.plans import report
from ledgerspark.sources.tables import INVOICE_SCHEMA, TIER_SCHEMA

from .helpers import assert_same_rows, duck

# The eighteen sample invoices of the original report:
# (invoice_id, legal_entity, counter_party, rating, status, value).
SAMPLE_INVOICES = [
    ("1", "L1", "C1", 1, "ARAP", 10.0), ("2", "L2", "C2", 2, "ARAP", 20.0), ("3", "L3", "C3", 4, "ACCR", 30.0),
    ("4", "L1", "C4", 6, "ARAP", 40.0), ("5", "L2", "C5", 4, "ACCR", 50.0), ("6", "L3", "C6", 6, "ACCR", 60.0),
    ("7", "L1", "C1", 2, "ARAP", 10.0), ("8", "L2", "C2", 3, "ACCR", 40.0), ("9", "L3", "C3", 3, "ACCR", 80.0),
    ("10", "L1", "C4", 5, "ACCR", 100.0), ("11", "L2", "C5", 6, "ARAP", 1000.0), ("12", "L3", "C6", 4, "ARAP", 80.0),
    ("13", "L1", "C1", 3, "ARAP", 20.0), ("14", "L2", "C3", 2, "ACCR", 52.0), ("15", "L3", "C3", 4, "ACCR", 35.0),
    ("16", "L1", "C3", 6, "ARAP", 5.0), ("17", "L2", "C5", 3, "ACCR", 65.0), ("18", "L3", "C6", 5, "ARAP", 65.0),
]
SAMPLE_TIERS = [(f"C{i}", str(i)) for i in range(1, 7)]

# The expected 45-row report for the sample, as CSV text.
SAMPLE_REPORT = """
L1,C1,1,3,40,0
L1,C3,3,6,5,0
L1,C4,4,6,40,100
L2,C2,2,3,20,40
L2,C3,3,2,0,52
L2,C5,5,6,1000,115
L3,C3,3,4,0,145
L3,C6,6,6,145,60
L1,C1,Total,3,40,0
L1,C3,Total,6,5,0
L1,C4,Total,6,40,100
L2,C2,Total,3,20,40
L2,C3,Total,2,0,52
L2,C5,Total,6,1000,115
L3,C3,Total,4,0,145
L3,C6,Total,6,145,60
L1,Total,1,3,40,0
L1,Total,3,6,5,0
L1,Total,4,6,40,100
L2,Total,2,3,20,40
L2,Total,3,2,0,52
L2,Total,5,6,1000,115
L3,Total,3,4,0,145
L3,Total,6,6,145,60
Total,C1,1,3,40,0
Total,C2,2,3,20,40
Total,C3,3,6,5,197
Total,C4,4,6,40,100
Total,C5,5,6,1000,115
Total,C6,6,6,145,60
L1,Total,Total,6,85,100
L2,Total,Total,6,1020,207
L3,Total,Total,6,145,205
Total,C1,Total,3,40,0
Total,C2,Total,3,20,40
Total,C3,Total,6,5,197
Total,C4,Total,6,40,100
Total,C5,Total,6,1000,115
Total,C6,Total,6,145,60
Total,Total,1,3,40,0
Total,Total,2,3,20,40
Total,Total,3,6,5,197
Total,Total,4,6,40,100
Total,Total,5,6,1000,115
Total,Total,6,6,145,60
"""


def _parse(text):
    rows = []
    for line in text.strip().splitlines():
        le, cp, tier, rating, arap, accr = line.split(",")
        rows.append((le, cp, tier, int(rating), float(arap), float(accr)))
    return rows


def _invoices(spark, rows):
    six = [r + (None, None, None) for r in rows]
    return spark.createDataFrame(
        [(r[0], r[1], r[2], r[3], r[4], r[5], None, None, None) for r in six], INVOICE_SCHEMA)


def test_sample_report_matches_worked_result(spark):
    inv = _invoices(spark, SAMPLE_INVOICES)
    trs = spark.createDataFrame(SAMPLE_TIERS, TIER_SCHEMA)
    out = report.invoice_subtotal_report_df(inv, trs)
    assert out.columns == report.REPORT_COLUMNS
    rows = [tuple(r) for r in out.collect()]
    assert_same_rows(rows, _parse(SAMPLE_REPORT))
    assert not any(r[0] == r[1] == r[2] == "Total" for r in rows)


def test_edge_rules(spark):
    """Other statuses, missing tiers, null dimensions, double tiers and case-sensitive status."""
    rows = [
        ("e1", "L1", "C1", 1, "ARAP", 10.0),
        ("e2", "L1", "C1", 9, "VOID", 99.0),   # rating counts, value does not
        ("e3", "L2", "C1", 10, "VOID", 7.0),   # group dropped: no ARAP/ACCR row
        ("e4", "L1", "C9", 2, "ARAP", 5.0),    # no tier row
        ("e5", None, "C1", 3, "ACCR", 8.0),    # null dimension
        ("e6", "L1", "C2", 4, "ACCR", None),   # kept with zero sums
        ("e7", "L1", "C3", 2, "ARAP", 6.0),    # two tiers: counts twice
        ("e8", "L1", "C1", 1, "arap", 50.0),   # status match is case-sensitive
    ]
    tiers = [("C1", "1"), ("C2", "2"), ("C3", "3"), ("C3", "4"), ("C7", "7")]
    out = report.invoice_subtotal_report_df(_invoices(spark, rows), spark.createDataFrame(tiers, TIER_SCHEMA),
                                            short_names=True)
    got = {tuple(r[:3]): tuple(r[3:]) for r in out.collect()}
    assert out.count() == 23
    assert got[("L1", "C1", "1")] == (9, 10.0, 0.0)
    assert got[("L1", "C2", "2")] == (4, 0.0, 0.0)
    assert got[("L1", "C3", "3")] == (2, 6.0, 0.0)
    assert got[("L1", "C3", "4")] == (2, 6.0, 0.0)
    assert got[("L1", "Total", "Total")] == (9, 22.0, 0.0)
    assert not any(k[0] == "L2" for k in got)


def test_nan_value_counts_as_missing(spark):
    rows = [("a", "L1", "C1", 1, "ARAP", float("nan")), ("b", "L1", "C1", 2, "ARAP", 4.0)]
    out = report.invoice_subtotal_report_df(_invoices(spark, rows), spark.createDataFrame([("C1", "1")], TIER_SCHEMA),
                                            short_names=True)
    base = out.where((F.col("legal_entity") == "L1") & (F.col("tier") == "1") & (F.col("counter_party") == "C1"))
    assert base.collect()[0]["sum_arap"] == 4.0


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_report_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = [tuple(r) for r in report.invoice_subtotal_report(spark, data_dir).collect()]
    want = duck(data_dir).execute(report.INVOICE_SUBTOTAL_REPORT_SQL).fetchall()
    assert_same_rows(got, want)


def test_grouping_id_separates_real_total_values(spark):
    rows = [("a", "Total", "C1", 1, "ARAP", 1.0), ("b", "L1", "C1", 2, "ACCR", 2.0)]
    trs = spark.createDataFrame([("C1", "1")], TIER_SCHEMA)
    kept = report.kept_base_groups(_invoices(spark, rows), trs)
    out = report.subtotal_report(kept, report.DIMENSIONS, grouping_id="grouping_id")
    keys = [(r.legal_entity, r.counter_party, r.tier, r.grouping_id) for r in out.collect()]
    assert len(keys) == len(set(keys))
    assert ("Total", "C1", "1", 0) in keys and ("Total", "C1", "1", 4) in keys
    assert max(k[3] for k in keys) == 6


def test_plan_preaggregates_before_join(spark, small_dir):
    """The invoice side is aggregated below the join and the rollup is one Expand."""
    df = report.invoice_subtotal_report(spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Expand") == 1
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    join_at = optimized.index("Join Inner")
    assert "Aggregate" in optimized[join_at:]


def test_report_scan_reads_only_needed_columns(spark, small_dir):
    df = report.invoice_subtotal_report(spark, small_dir)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<legal_entity:string,counter_party:string,rating:int,status:string,value:double>" in plan
    assert "memo" not in plan and "issued_at" not in plan


def test_status_filter_reaches_the_scan(spark, small_dir):
    from ledgerspark.plans import invoice_views
    df = invoice_views.arap_invoices(spark, small_dir)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,ARAP)]" in plan
