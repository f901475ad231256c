"""Reports straight from CSV files, and the comparison of two report files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.plans.exports import INVOICE_CSV_SCHEMA, REPORT_READ_SCHEMA
from ledgerspark.plans.reconcile import table_diff
from ledgerspark.plans.report import REPORT_COLUMNS, invoice_subtotal_report_df
from ledgerspark.sources import csv
from ledgerspark.sources.tables import TIER_SCHEMA


def report_from_csv(spark: SparkSession, invoices_file: str, tiers_file: str) -> DataFrame:
    """The subtotal report of a headed invoice file and a headed tier file, whatever their line endings."""
    return invoice_subtotal_report_df(csv.read_csv_typed(spark, invoices_file, INVOICE_CSV_SCHEMA),
                                      csv.read_csv_typed(spark, tiers_file, TIER_SCHEMA))


def read_report_file(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a report file; its header may stand on any line, under the long or the short column names.

    Numbers are read by value, so 40 equals 40.0, and an empty field is null.
    A field that is no number where one belongs fails the job.
    """
    names = REPORT_READ_SCHEMA.names
    text_schema = ", ".join(f"{name} string" for name in names)
    rows = csv.read_csv_exact(spark, path, spark.createDataFrame([], text_schema).schema, header="false")
    is_header = [reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(F.lit(title)) for c, title in zip(names, titles)))
                 for titles in (names, REPORT_COLUMNS)]
    return rows.where(~(is_header[0] | is_header[1])).select(
        *(F.col(f.name).cast(f.dataType).alias(f.name) for f in REPORT_READ_SCHEMA.fields))


def compare_report_files(spark: SparkSession, first: str, second: str) -> DataFrame:
    """Rows of each report file that never occur in the other; both row counts are printed."""
    reports = [read_report_file(spark, path) for path in (first, second)]
    print(f"report files: first {reports[0].count()} rows, second {reports[1].count()} rows")
    return table_diff(*reports)
