"""Writing results out and reading files in.

Each job writes under its own fresh folder in the shared checkpoint location
(or a caller-given path) and returns what it wrote, read back, so the result
shows exactly what a consumer of the files or table would see.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerspark.plans.report import REPORT_COLUMNS, invoice_subtotal_report_df
from ledgerspark.session import work_dir
from ledgerspark.sources import csv, large_csv, tables
from ledgerspark.sources.snapshot import SnapshotTable

REPORT_READ_SCHEMA = T.StructType([
    T.StructField("legal_entity", T.StringType()),
    T.StructField("counter_party", T.StringType()),
    T.StructField("tier", T.StringType()),
    T.StructField("max_rating", T.IntegerType()),
    T.StructField("sum_arap", T.DoubleType()),
    T.StructField("sum_accr", T.DoubleType()),
])

# The six-column CSV layout of a delivered invoice file.
INVOICE_CSV_SCHEMA = T.StructType([
    T.StructField("invoice_id", T.StringType()),
    T.StructField("legal_entity", T.StringType()),
    T.StructField("counter_party", T.StringType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("value", T.DoubleType()),
])


def report_single_csv_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The subtotal report written as exactly one headed CSV file, read back."""
    out = out_dir or work_dir(spark, "report_csv")
    report = invoice_subtotal_report_df(tables.invoices(spark, data_dir), tables.tiers(spark, data_dir))
    part = csv.write_csv_single(report.select(*REPORT_COLUMNS), out)
    return large_csv.read_csv_file(spark, part, REPORT_READ_SCHEMA).drop("first_line")


def invoice_csv_export_sharded(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The invoice table written as a folder of headed CSV part files, read back."""
    out = out_dir or work_dir(spark, "invoices_csv")
    inv = tables.invoices(spark, data_dir)
    csv.write_csv_sharded(inv, out)
    return csv.read_csv_exact(spark, out, inv.schema)


def publish_report(spark: SparkSession, report: DataFrame, table_path: str) -> DataFrame:
    """Publish a report as a snapshot table partitioned by legal entity; return the table.

    The new snapshot replaces earlier runs as a whole: partitions of entities
    absent from the new result disappear, a re-run never duplicates rows, and
    a failed run leaves the previous snapshot current.
    """
    table = SnapshotTable(spark, table_path)
    table.write(report, partition_by=["legal_entity"])
    published = table.read()
    return published.select(*REPORT_READ_SCHEMA.names)


def report_table_publish(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """The subtotal report published as a table partitioned by legal entity."""
    path = table_path or work_dir(spark, "report_table")
    report = invoice_subtotal_report_df(tables.invoices(spark, data_dir), tables.tiers(spark, data_dir),
                                        short_names=True)
    return publish_report(spark, report, path)


def _invoice_csv_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.invoices(spark, data_dir).select(*INVOICE_CSV_SCHEMA.names)


def csv_scan_inferred(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Invoices in the six-column CSV layout, written out and read back with inferred types."""
    out = out_dir or work_dir(spark, "invoices_csv_inferred")
    csv.write_csv_sharded(_invoice_csv_rows(spark, data_dir), out)
    return csv.read_csv_inferred(spark, out, multiLine="true")


def csv_scan_typed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Invoices in the six-column CSV layout, read back against the fixed schema in FAILFAST mode."""
    out = out_dir or work_dir(spark, "invoices_csv_typed")
    csv.write_csv_sharded(_invoice_csv_rows(spark, data_dir), out)
    return csv.read_csv_exact(spark, out, INVOICE_CSV_SCHEMA)


def csv_scan_any_newline(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Tier rows written with bare-CR line endings and read back with the separator unset."""
    out = out_dir or work_dir(spark, "tiers_csv_cr")
    trs = tables.tiers(spark, data_dir)
    csv.write_csv_sharded(trs, out, lineSep="\r")
    return csv.read_csv_exact(spark, out, trs.schema)


def multiline_csv_import(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All invoices from one CSV file whose memos run over several lines, with the line each record starts on.

    The file is written first, ordered by invoice and load time; both ways are
    shared by many tasks.
    """
    invoices = tables.invoices(spark, data_dir)
    path = large_csv.write_csv_file(invoices, out_dir or work_dir(spark, "invoice_file"), ["invoice_id", "loaded_at"])
    return large_csv.read_csv_file(spark, path, invoices.schema)


# The statuses the report sums, with the report column each one feeds.
LISTED_STATUS_ROWS = [("ARAP", "sum(value where status=ARAP)"), ("ACCR", "sum(value where status=ACCR)")]


def listed_status_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and value per report-listed status, from an inline table of the listed statuses.

    The inline table is tiny and fixed, so it is broadcast; the invoices are
    aggregated per status before the join.
    """
    listed = spark.createDataFrame(LISTED_STATUS_ROWS, "status string, report_column string")
    per_status = (tables.invoices(spark, data_dir).groupBy("status")
                  .agg(F.count(F.lit(1)).alias("rows"),
                       F.coalesce(F.sum(F.when(~F.isnan("value"), F.col("value"))), F.lit(0.0)).alias("value_sum")))
    return F.broadcast(listed).join(per_status, "status", "left").select(
        "status", "report_column", F.coalesce("rows", F.lit(0)).alias("rows"),
        F.coalesce("value_sum", F.lit(0.0)).alias("value_sum"))


# SQL stating what each round trip must give back: its input, unchanged.
INVOICE_CSV_EXPORT_SHARDED_SQL = "SELECT * FROM invoices"
CSV_SCAN_TYPED_SQL = "SELECT invoice_id, legal_entity, counter_party, rating, status, value FROM invoices"
CSV_SCAN_ANY_NEWLINE_SQL = "SELECT counter_party, tier FROM tiers"
