"""CSV sources: original line endings, typed reads that reject malformed records."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from ledgerspark.plans import report
from ledgerspark.sources import csv
from ledgerspark.sources.tables import TIER_SCHEMA

from .helpers import assert_same_rows
from .test_report import SAMPLE_INVOICES, SAMPLE_REPORT, _parse

INVOICE_HEADER = "invoice_id,legal_entity,counter_party,rating,status,value"
INVOICE_CSV_SCHEMA = "invoice_id string, legal_entity string, counter_party string, rating int, status string, " \
                     "value double"


def _sample_files(folder):
    # The sample invoices as a CRLF file; the tiers with bare-CR record separators and a final CRLF.
    lines = [INVOICE_HEADER] + [f"{i},{le},{cp},{r},{st},{int(v)}" for i, le, cp, r, st, v in SAMPLE_INVOICES]
    with open(f"{folder}/invoices.csv", "wb") as fh:
        fh.write(("\r\n".join(lines) + "\r\n").encode())
    tiers = "counter_party,tier\r" + "\r".join(f"C{i},{i}" for i in range(1, 7)) + "\r\n"
    with open(f"{folder}/tiers.csv", "wb") as fh:
        fh.write(tiers.encode())


def test_report_from_files_with_original_line_endings(spark, scratch):
    _sample_files(scratch)
    inv = csv.read_csv_typed(spark, f"{scratch}/invoices.csv", spark.createDataFrame([], INVOICE_CSV_SCHEMA).schema)
    trs = csv.read_csv_typed(spark, f"{scratch}/tiers.csv", TIER_SCHEMA)
    assert inv.count() == 18 and trs.count() == 6
    out = report.invoice_subtotal_report_df(inv, trs)
    assert_same_rows([tuple(r) for r in out.collect()], _parse(SAMPLE_REPORT))
    inferred = csv.read_csv_inferred(spark, f"{scratch}/invoices.csv")
    assert dict(inferred.dtypes)["rating"] == "int" and inferred.count() == 18


def test_mixed_line_endings_read_completely(spark, scratch):
    with open(f"{scratch}/mixed.csv", "wb") as fh:
        fh.write(b"counter_party,tier\r\nA,1\nB,2\rC,3\r\n\nD,4")
    rows = csv.read_csv_typed(spark, f"{scratch}/mixed.csv", TIER_SCHEMA).collect()
    assert sorted(tuple(r) for r in rows) == [("A", "1"), ("B", "2"), ("C", "3"), ("D", "4")]


@pytest.mark.parametrize("bad_line", ["9,L1,C1,x,ARAP,1", "9,L1,C1,1,ARAP", "9,L1,C1,1,ARAP,1,extra"])
def test_typed_read_rejects_malformed_records(spark, scratch, bad_line):
    # Made-up malformed record for the test.
    with open(f"{scratch}/bad.csv", "w", newline="") as fh:
        fh.write(f"{INVOICE_HEADER}\n1,L1,C1,1,ARAP,1\n{bad_line}\n")
    df = csv.read_csv_typed(spark, f"{scratch}/bad.csv", spark.createDataFrame([], INVOICE_CSV_SCHEMA).schema)
    with pytest.raises((PySparkException, Py4JJavaError)):
        df.collect()
