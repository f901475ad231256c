"""Jobs over the delivered CSV files kept as raw lines.

Loads write their accepted rows and their rejects as Parquet tables in the
job's folder under the shared checkpoint location and return the table read
back, so a consumer sees exactly what was committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.functions.columns import is_int_text, is_number_text, split_delimited
from ledgerspark.plans.invoice_views import tagged_invoices
from ledgerspark.session import work_dir
from ledgerspark.sources import feed, tables

INVOICE_UNION_COLUMNS = ["source", "invoice_id", "legal_entity", "counter_party", "rating", "status", "value",
                         "issued_at", "loaded_at", "memo", "file_name", "line_no"]


def feed_field_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every data line split at each comma with no quote handling, as a plain parser does."""
    lines = tables.feed_lines(spark, data_dir).where(F.col("line_no") > 1)
    fields = split_delimited("text", strip_newline=False)
    return lines.select("file_name", "delivered_at", "line_no", fields.alias("fields"),
                        F.size(fields).cast("int").alias("n_fields"))


def feed_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file (earliest delivery): header, records, blank lines and line endings used."""
    verdicts = feed.file_verdicts(tables.feed_lines(spark, data_dir))
    return verdicts.select("file_name", "header", "records", "blank_lines", "line_ends")


def feed_strict_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: kind, whether it loads, and where and why it first fails."""
    verdicts = feed.file_verdicts(tables.feed_lines(spark, data_dir))
    return verdicts.select("file_name", "file_kind", "valid", F.col("first_bad_line").cast("int"),
                           "reason", "records")


def _write_and_read(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def load_feed(spark: SparkSession, lines: DataFrame, kind: str, out_dir: str) -> DataFrame:
    """Load accepted files of one kind into ``out_dir/accepted`` and list rejects in ``out_dir/rejected``.

    The per-file verdicts are computed once and written to ``out_dir/files``;
    both the reject list and the load read that small table, so the lines are
    parsed for validation only once.
    """
    verdicts = _write_and_read(spark, feed.file_verdicts(lines), f"{out_dir}/files")
    rejected = (verdicts.where(~F.col("valid") & (F.col("file_kind") == kind))
                .select("file_name", "file_kind", "first_bad_line", "reason"))
    rejected.write.mode("overwrite").parquet(f"{out_dir}/rejected")
    loaded = feed.load_invoices(lines, verdicts) if kind == "invoices" else feed.load_tiers(lines, verdicts)
    return _write_and_read(spark, loaded, f"{out_dir}/accepted")


def feed_invoice_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed invoice rows from every accepted invoice file."""
    out = out_dir or work_dir(spark, "feed_invoice_load")
    return load_feed(spark, tables.feed_lines(spark, data_dir), "invoices", out)


def feed_tier_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed tier rows from every accepted tier file."""
    out = out_dir or work_dir(spark, "feed_tier_load")
    return load_feed(spark, tables.feed_lines(spark, data_dir), "tiers", out)


def feed_rejected_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered files that do not load (earliest delivery per name), with where and why they first fail."""
    return feed.rejected_files(tables.feed_lines(spark, data_dir)).select(
        "file_name", "file_kind", F.col("first_bad_line").cast("int"), "reason")


def feed_line_quarantine(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Every malformed record with its reason, written to a quarantine table."""
    out = out_path or work_dir(spark, "feed_quarantine")
    return _write_and_read(spark, feed.quarantined_records(tables.feed_lines(spark, data_dir)), out)


def feed_duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files delivered more than once under one name, and whether the copies are identical.

    Copies are identical when every (line_no, text, line_end) of the file
    occurs in every delivery; that is checked by counting, per distinct line,
    the deliveries holding it.
    """
    lines = tables.feed_lines(spark, data_dir)
    per_file = (lines.groupBy("file_name")
                .agg(F.count_distinct("delivered_at").alias("deliveries"),
                     F.min("delivered_at").alias("first_delivered_at"),
                     F.max("delivered_at").alias("last_delivered_at"))
                .where(F.col("deliveries") >= 2))
    per_line = (lines.join(per_file.select("file_name"), "file_name", "left_semi")
                .groupBy("file_name", "line_no", "text", "line_end")
                .agg(F.count(F.lit(1)).alias("holders")))
    agree = (per_line.join(per_file.select("file_name", "deliveries"), "file_name")
             .groupBy("file_name").agg(F.min(F.col("holders") == F.col("deliveries")).alias("identical")))
    return per_file.join(agree, "file_name").select(
        "file_name", "deliveries", "first_delivered_at", "last_delivered_at", "identical")


def _inferred_type(n: str) -> F.Column:
    total, ints, bigs, nums = (F.col(f"{n}_{k}") for k in ("values", "ints", "bigints", "numbers"))
    return (F.when(total == 0, "STRING").when(ints == total, "INT").when(bigs == total, "BIGINT")
            .when(nums == total, "DOUBLE").otherwise("STRING"))


def feed_inferred_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file kind and header position, the type a typed CSV read would infer.

    Positions are numbered from 1.  Only records with exactly as many fields
    as the header count; empty values are ignored, and a column with no value
    is STRING.
    """
    lines = tables.feed_lines(spark, data_dir)
    verdicts = feed.file_verdicts(lines).where(F.col("file_kind") != "unknown")
    chosen = verdicts.select("file_name", "delivered_at", "file_kind")
    records = (lines.where(feed.is_record()).join(chosen, ["file_name", "delivered_at"])
               .withColumn("fields", feed.split_csv_quoted("text")))
    width = F.when(F.col("file_kind") == "invoices", len(feed.INVOICE_FIELDS)).otherwise(len(feed.TIER_FIELDS))
    values = (records.where(F.size("fields") == width)
              .select("file_kind", F.posexplode("fields").alias("pos", "value"))
              .where(F.col("value") != ""))
    v = F.col("value")
    stats = values.groupBy("file_kind", "pos").agg(
        F.count(F.lit(1)).alias("t_values"), F.count(F.when(is_int_text(v), 1)).alias("t_ints"),
        F.count(F.when(is_int_text(v, bits=64), 1)).alias("t_bigints"),
        F.count(F.when(is_number_text(v), 1)).alias("t_numbers"))
    headers = (verdicts.select("file_kind").distinct()
               .withColumn("names", F.when(F.col("file_kind") == "invoices",
                                           F.split(F.lit(feed.INVOICE_HEADER), ","))
                           .otherwise(F.split(F.lit(feed.TIER_HEADER), ",")))
               .select("file_kind", F.posexplode("names").alias("pos", "column_name")))
    joined = headers.join(stats, ["file_kind", "pos"], "left").fillna(0, ["t_values", "t_ints", "t_bigints",
                                                                          "t_numbers"])
    return joined.select("file_kind", (F.col("pos") + 1).cast("int").alias("position"), "column_name",
                         _inferred_type("t").alias("inferred_type"))


def invoice_source_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices from the table and from the delivered files, stacked by column name."""
    table_rows = tagged_invoices(spark, data_dir)
    feed_rows = feed.load_invoices(tables.feed_lines(spark, data_dir)).withColumn("source", F.lit("feed"))
    stacked = table_rows.unionByName(feed_rows, allowMissingColumns=True)
    return stacked.select(*INVOICE_UNION_COLUMNS)


# SQL over a view of the line table, for checking the plain split against an
# independent engine.
FEED_FIELD_SPLIT_SQL = """
SELECT file_name, delivered_at, line_no, string_split(text, ',') AS fields,
       CAST(len(string_split(text, ',')) AS INTEGER) AS n_fields
FROM feed_lines WHERE line_no > 1
"""
