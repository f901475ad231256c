"""Delivered CSV files, kept as a table of raw lines.

``feed_lines`` holds one row per line of every delivered file: the file name,
its delivery time, the 1-based line number, the text without its terminator
and the terminator itself.  Concatenating ``text || line_end`` in line order
gives a file's exact bytes, so line endings never matter to the parse.

A file is taken once per name, from its earliest delivery.  Line 1 (after a
byte-order mark is removed) names the file's kind by its header.  Later
non-empty lines are records, split at commas except inside a field wholly
enclosed in double quotes.  A file with any invalid record is rejected whole.

All per-file facts come from one aggregation over the lines (partial
aggregation runs in each task), so a very large file never has to sit in one
task's memory; records are then matched to their file's verdict by a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.columns import empty_to_null, is_int_text, is_number_text, split_csv_quoted, strip_bom

# The fixed headers of the two file kinds.
INVOICE_HEADER = "invoice_id,legal_entity,counter_party,rating,status,value"
TIER_HEADER = "counter_party,tier"

INVOICE_FIELDS = INVOICE_HEADER.split(",")
TIER_FIELDS = TIER_HEADER.split(",")

# Failure reasons, in the order they are tested.
FIELD_COUNT, BAD_INTEGER, BAD_NUMBER, HEADER = "field_count", "bad_integer", "bad_number", "header"


def earliest_deliveries(lines: DataFrame) -> DataFrame:
    """Lines of each file name's earliest delivery only."""
    first = lines.groupBy("file_name").agg(F.min("delivered_at").alias("delivered_at"))
    return lines.join(first, ["file_name", "delivered_at"], "left_semi")


def file_kind(header: Column) -> Column:
    """'invoices', 'tiers' or 'unknown' from a file's first line."""
    h = strip_bom(header)
    return F.when(h == INVOICE_HEADER, "invoices").when(h == TIER_HEADER, "tiers").otherwise("unknown")


def is_record(lines: DataFrame | None = None) -> Column:
    """A line after the header whose text is not empty."""
    return (F.col("line_no") > 1) & (F.col("text") != "")


def invoice_failure(fields: Column) -> Column:
    """The first failure of an invoice record, or null when it is valid."""
    rating, value = fields[3], fields[5]
    return (F.when(F.size(fields) != len(INVOICE_FIELDS), F.lit(FIELD_COUNT))
            .when((rating != "") & ~is_int_text(rating), F.lit(BAD_INTEGER))
            .when((value != "") & ~is_number_text(value), F.lit(BAD_NUMBER)))


def tier_failure(fields: Column) -> Column:
    """The first failure of a tier record, or null when it is valid."""
    return F.when(F.size(fields) != len(TIER_FIELDS), F.lit(FIELD_COUNT))


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Lines with their fields and the failure each would have under either kind."""
    fields = split_csv_quoted("text")
    return (lines.withColumn("fields", fields)
            .withColumn("invoice_failure", invoice_failure(F.col("fields")))
            .withColumn("tier_failure", tier_failure(F.col("fields"))))


def delivery_verdicts(lines: DataFrame) -> DataFrame:
    """One row per delivery (file_name, delivered_at): kind, records and first failure.

    Columns: file_name, delivered_at, header, file_kind, records, blank_lines,
    line_ends (sorted distinct terminators as 'CR', 'CRLF', 'LF'),
    first_bad_line, reason, valid.
    """
    parsed = parsed_lines(lines)
    record = is_record()
    terminator = (F.when(F.col("line_end") == "\r\n", "CRLF").when(F.col("line_end") == "\n", "LF")
                  .when(F.col("line_end") == "\r", "CR"))
    per_delivery = parsed.groupBy("file_name", "delivered_at").agg(
        F.max(F.when(F.col("line_no") == 1, strip_bom("text"))).alias("header"),
        F.count(F.when(record, 1)).alias("records"),
        F.count(F.when((F.col("line_no") > 1) & (F.col("text") == ""), 1)).alias("blank_lines"),
        F.array_sort(F.collect_set(terminator)).alias("line_ends"),
        F.min(F.when(record & F.col("invoice_failure").isNotNull(),
                     F.struct("line_no", F.col("invoice_failure").alias("failure")))).alias("invoice_bad"),
        F.min(F.when(record & F.col("tier_failure").isNotNull(),
                     F.struct("line_no", F.col("tier_failure").alias("failure")))).alias("tier_bad"))
    kind = file_kind(F.col("header"))
    bad = F.when(kind == "invoices", F.col("invoice_bad")).when(kind == "tiers", F.col("tier_bad"))
    return (per_delivery
            .withColumn("file_kind", kind)
            .withColumn("first_bad_line", F.when(kind == "unknown", F.lit(1)).otherwise(bad["line_no"]))
            .withColumn("reason", F.when(kind == "unknown", F.lit(HEADER)).otherwise(bad["failure"]))
            .withColumn("valid", F.col("first_bad_line").isNull())
            .drop("invoice_bad", "tier_bad"))


def file_verdicts(lines: DataFrame) -> DataFrame:
    """Delivery verdicts for each file name's earliest delivery only."""
    verdicts = delivery_verdicts(lines)
    earliest = verdicts.groupBy("file_name").agg(F.min("delivered_at").alias("delivered_at"))
    return verdicts.join(earliest, ["file_name", "delivered_at"], "left_semi")


def accepted_records(lines: DataFrame, kind: str, verdicts: DataFrame | None = None) -> DataFrame:
    """Parsed records of accepted files of one kind, earliest delivery per name.

    ``verdicts`` may pass in already computed :func:`file_verdicts`.
    """
    verdicts = (verdicts if verdicts is not None else file_verdicts(lines)).where(
        (F.col("file_kind") == kind) & F.col("valid"))
    chosen = verdicts.select("file_name", "delivered_at")
    records = lines.where(is_record()).join(chosen, ["file_name", "delivered_at"], "left_semi")
    return records.withColumn("fields", split_csv_quoted("text"))


def load_invoices(lines: DataFrame, verdicts: DataFrame | None = None) -> DataFrame:
    """Typed invoice rows from every accepted invoice file."""
    recs = accepted_records(lines, "invoices", verdicts)
    f = F.col("fields")
    return recs.select(
        "file_name", "line_no",
        empty_to_null(f[0]).alias("invoice_id"), empty_to_null(f[1]).alias("legal_entity"),
        empty_to_null(f[2]).alias("counter_party"), empty_to_null(f[3]).cast("int").alias("rating"),
        empty_to_null(f[4]).alias("status"), empty_to_null(f[5]).cast("double").alias("value"))


def load_tiers(lines: DataFrame, verdicts: DataFrame | None = None) -> DataFrame:
    """Typed tier rows from every accepted tier file; repeated counterparties stay."""
    recs = accepted_records(lines, "tiers", verdicts)
    f = F.col("fields")
    return recs.select("file_name", "line_no", empty_to_null(f[0]).alias("counter_party"),
                       empty_to_null(f[1]).alias("tier"))


def rejected_files(lines: DataFrame) -> DataFrame:
    """Files that do not load, with their kind, first invalid line and reason."""
    return (file_verdicts(lines).where(~F.col("valid"))
            .select("file_name", "file_kind", "first_bad_line", "reason"))


def quarantined_records(lines: DataFrame) -> DataFrame:
    """Every invalid record of the earliest deliveries, with its first failure.

    Records of a file whose header matches neither kind are all listed with
    reason 'header'.
    """
    chosen = file_verdicts(lines).select("file_name", "delivered_at", "file_kind")
    parsed = parsed_lines(lines.where(is_record())).join(chosen, ["file_name", "delivered_at"])
    kind = F.col("file_kind")
    reason = (F.when(kind == "unknown", F.lit(HEADER))
              .when(kind == "invoices", F.col("invoice_failure"))
              .otherwise(F.col("tier_failure")))
    return (parsed.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("file_name", "line_no", "text", "reason"))
