"""Clean invoices, version history, double billings and report files."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerspark.plans import clean_invoices, files
from ledgerspark.sources import tables

from .helpers import assert_same_rows, duck


def test_jobs_match_sql(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        for job, sql in ((clean_invoices.possible_double_billings, clean_invoices.POSSIBLE_DOUBLE_BILLINGS_SQL),
                         (clean_invoices.invoice_version_history, clean_invoices.INVOICE_VERSION_HISTORY_SQL)):
            assert_same_rows([tuple(r) for r in job(spark, folder).collect()], duck(folder).execute(sql).fetchall())


def test_every_invoice_is_clean_or_in_quarantine(spark, odd_dir, scratch):
    clean = clean_invoices.invoice_table_cleanup(spark, odd_dir, out_dir=f"{scratch}/clean")
    quarantine = spark.read.parquet(f"{scratch}/clean/table=quarantine")
    assert clean.columns == tables.invoices(spark, odd_dir).columns
    assert quarantine.where(F.size("missing_columns") == 0).count() == 0
    ids = [r[0] for r in clean.select("invoice_id").union(quarantine.select("invoice_id")).collect()]
    wanted = {r[0] for r in tables.invoices(spark, odd_dir).select("invoice_id").distinct().collect()}
    assert len(ids) == len(wanted) and set(ids) == wanted


def test_report_from_files_with_mixed_line_endings(spark, scratch):
    # Made-up deliveries: one file mixes all three line endings.
    with open(f"{scratch}/invoices.csv", "w", newline="") as out:
        out.write("invoice_id,legal_entity,counter_party,rating,status,value\r\n1,L1,C1,2,ARAP,10\n2,L1,C1,3,ACCR,5\r3,L1,C1,1,ARAP,1\n")
    with open(f"{scratch}/tiers.csv", "w", newline="") as out:
        out.write("counter_party,tier\rC1,1\r")
    rows = files.report_from_csv(spark, f"{scratch}/invoices.csv", f"{scratch}/tiers.csv").collect()
    assert len(rows) == 7 and {tuple(r)[3:] for r in rows} == {(3, 11.0, 5.0)}


def test_report_files_compare_by_value(spark, scratch):
    # Made-up report files: equal but for one row, the number format, the order and the header's place.
    with open(f"{scratch}/a.csv", "w") as out:
        out.write("legal_entity,counter_party,tier,max_rating,sum_arap,sum_accr\nL1,C1,1,3,40.0,0.0\nL2,C1,1,,1.5,0.0\n")
    with open(f"{scratch}/b.csv", "w") as out:
        out.write("L2,C1,1,,1.5,0\nlegal_entity,counter_party,tier,max_rating,sum_arap,sum_accr\nL1,C1,1,3,40,0\nL3,C1,1,3,4,0\n")
    rows = files.compare_report_files(spark, f"{scratch}/a.csv", f"{scratch}/b.csv").collect()
    assert [tuple(r) for r in rows] == [("shadow_only", "L3", "C1", "1", 3, 4.0, 0.0)]
