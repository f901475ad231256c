"""Data-quality jobs against plain-Python counts over the odd tables."""

from __future__ import annotations

import math

import pyarrow.parquet as pq
import pytest

from ledgerspark.plans import quality


def _is_nan(v):
    return isinstance(v, float) and math.isnan(v)


def test_column_profile_matches_python_counts(spark, odd_dir):
    table = pq.read_table(f"{odd_dir}/invoices.parquet").to_pylist()
    got = {r.column_name: r for r in quality.invoice_quality_profile(spark, odd_dir).collect()}
    assert list(got) == list(table[0].keys()) or set(got) == set(table[0].keys())
    for col in table[0]:
        values = [row[col] for row in table]
        present = [v for v in values if v is not None]
        text = [v for v in present if isinstance(v, str)]
        distinct = {("NaN" if _is_nan(v) else (0.0 if v == 0 and isinstance(v, float) else v)) for v in present}
        r = got[col]
        assert r.nulls == len(values) - len(present), col
        assert r.nans == sum(1 for v in present if _is_nan(v)), col
        assert r.blanks == sum(1 for v in text if v.strip() == "" or all(ch.isspace() for ch in v)), col
        assert r.trimmed_differs == sum(1 for v in text if v != v.strip()), col
        assert r.distinct_values == len(distinct), col


def test_conflicting_versions_flags(spark, odd_dir):
    rows = {r.invoice_id: r for r in quality.conflicting_invoice_versions(spark, odd_dir).collect()}
    table = pq.read_table(f"{odd_dir}/invoices.parquet").to_pylist()
    versions = {}
    for row in table:
        versions.setdefault(row["invoice_id"], {})[row["loaded_at"]] = row
    multi = {k: v for k, v in versions.items() if len(v) >= 2}
    assert set(rows) == set(multi)
    for k, vs in multi.items():
        first, last = vs[min(vs)], vs[max(vs)]

        def differs(a, b):
            if _is_nan(a) and _is_nan(b):
                return False
            return a != b
        assert rows[k].versions == len(vs)
        assert rows[k].value_changed == differs(first["value"], last["value"])
        assert rows[k].status_changed == differs(first["status"], last["status"])
        assert rows[k].rating_changed == differs(first["rating"], last["rating"])


def test_time_arithmetic_ignores_session_time_zone(spark, odd_dir):
    """Zone-less timestamps give the same answers whatever the session time zone is."""
    from ledgerspark.plans import invoice_views

    jobs = [quality.late_invoice_audit, quality.report_as_of_load_cutoff, invoice_views.partial_aggregate_merge]
    utc = [sorted(tuple(r) for r in job(spark, odd_dir).collect()) for job in jobs]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        shifted = [sorted(tuple(r) for r in job(spark, odd_dir).collect()) for job in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert shifted == utc


def test_totals_check_fails_the_job_when_sets_disagree(spark):
    import pytest
    from pyspark.errors import PySparkException
    from py4j.protocol import Py4JJavaError

    # Made-up report rows whose per-entity subtotal does not add up to the base rows.
    rows = [("L1", "C1", "1", 0, 3, 10.0, 0.0), ("L1", "C1", "Total", 1, 3, 10.0, 0.0),
            ("L1", "Total", "1", 2, 3, 10.0, 0.0), ("L1", "Total", "Total", 3, 3, 99.0, 0.0),
            ("Total", "C1", "1", 4, 3, 10.0, 0.0), ("Total", "C1", "Total", 5, 3, 10.0, 0.0),
            ("Total", "Total", "1", 6, 3, 10.0, 0.0)]
    df = spark.createDataFrame(rows, "legal_entity string, counter_party string, tier string, grouping_id int, "
                                     "max_rating int, sum_arap double, sum_accr double")
    with pytest.raises((PySparkException, Py4JJavaError)):
        quality.report_set_totals(df, ["legal_entity", "counter_party", "tier"]).collect()
    fine = df.withColumn("sum_arap", df.sum_arap * 0 + 10.0)
    assert all(r.consistent for r in quality.report_set_totals(fine, ["legal_entity", "counter_party", "tier"])
               .collect())


def test_report_lines_parse_back(spark, odd_dir):
    from ledgerspark.plans import reconcile

    runs = pq.read_table(f"{odd_dir}/report_runs.parquet").to_pylist()
    lines = [(r.run_id, r.line) for r in reconcile.report_csv_lines(spark, odd_dir).collect()]
    assert len(lines) == len(runs)

    def parsed(line):
        f = line.split(",")
        assert len(f) == 6
        num = [None if x == "" else float(x) for x in f[4:]]
        return (f[0], f[1], f[2], None if f[3] == "" else int(f[3]), *num)

    def key(row):
        return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in row)

    want = sorted((key((r["run_id"], r["legal_entity"], r["counter_party"], r["tier"], r["max_rating"],
                        r["sum_arap"], r["sum_accr"])) for r in runs), key=repr)
    got = sorted((key((run,) + parsed(line)) for run, line in lines), key=repr)
    assert got == want


def test_sorted_export_key_sequence_matches_sql(spark, odd_dir):
    from ledgerspark.plans import reconcile

    from .helpers import duck

    got = sorted((r.position, r.legal_entity, r.counter_party, r.tier)
                 for r in reconcile.report_sorted_export(spark, odd_dir).collect())
    want = duck(odd_dir).execute("""
        SELECT row_number() OVER (ORDER BY legal_entity NULLS LAST, counter_party NULLS LAST, tier NULLS LAST),
               legal_entity, counter_party, tier
        FROM report_runs WHERE run_id = 'primary'""").fetchall()
    assert [g[1:] for g in got] == [tuple(w[1:]) for w in sorted(want)]
    assert [g[0] for g in got] == list(range(1, len(want) + 1))


def test_totals_check_fails_however_it_is_read(spark, small_dir, monkeypatch):
    from pyspark.sql import functions as F

    from ledgerspark.plans import quality

    assert quality.report_set_totals_check(spark, small_dir).count() == 7
    right = quality.subtotal_report
    monkeypatch.setattr(quality, "subtotal_report", lambda *a, **k: right(*a, **k).withColumn(
        "sum_arap", F.when(F.col("tier") == "Total", F.col("sum_arap") + 1).otherwise(F.col("sum_arap"))))
    with pytest.raises(Exception, match="grouping sets disagree"):
        quality.report_set_totals_check(spark, small_dir).count()
