"""Data-quality audits and versioned views of the invoice table.

Invoices arrive repeated (the same row twice) and corrected (a later version
with a changed value, status or rating).  The invoice id and load time
together fix a whole row, so versions and repeats are found by grouping on
those two small columns instead of on all nine, which keeps the multi-kilobyte
memo out of the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerspark.functions.columns import is_blank, micros_between, nan_to_null, trim_ws, ts_literal
from ledgerspark.plans.report import DIMENSIONS, invoice_subtotal_report_df, kept_base_groups, subtotal_report
from ledgerspark.session import stored, work_dir
from ledgerspark.sources import tables

YEAR_END_CUTOFF = "2025-01-06 00:00:00"


def duplicate_invoice_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice rows delivered more than once, identical in every column."""
    inv = tables.invoices(spark, data_dir)
    return (inv.groupBy("invoice_id", "loaded_at").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def conflicting_invoice_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices with two or more distinct versions, and what changed first to latest.

    Null and NaN each compare equal only to themselves (Spark's null-safe
    equality treats NaN as equal to NaN).
    """
    inv = tables.invoices(spark, data_dir)
    version = F.struct("loaded_at", "value", "status", "rating")
    agg = (inv.groupBy("invoice_id")
           .agg(F.count_distinct("loaded_at").alias("versions"),
                F.min(version).alias("first"), F.max(version).alias("last"))
           .where(F.col("versions") >= 2))
    return agg.select(
        "invoice_id", "versions",
        F.col("first.loaded_at").alias("first_loaded_at"), F.col("last.loaded_at").alias("last_loaded_at"),
        (~F.col("first.value").eqNullSafe(F.col("last.value"))).alias("value_changed"),
        (~F.col("first.status").eqNullSafe(F.col("last.status"))).alias("status_changed"),
        (~F.col("first.rating").eqNullSafe(F.col("last.rating"))).alias("rating_changed"))


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: nulls, blank text, NaN, distinct non-null values, untrimmed text.

    Two aggregations over the table: one with every per-row test of every
    column, and one with only the exact distinct counts.  Kept apart, the
    per-row tests run once per row in a plain hash aggregate, and only the
    distinct counts go through Spark's expand-and-regroup plan.  Each result
    is turned into one row per column and the two are joined on the column
    name (one row per column on each side).
    """
    tests, distincts, names = [], [], []
    for field in df.schema.fields:
        c = F.col(field.name)
        is_text = isinstance(field.dataType, T.StringType)
        is_float = isinstance(field.dataType, (T.DoubleType, T.FloatType))
        zero = F.lit(0).cast("bigint")
        tests += [
            F.count(F.when(c.isNull(), 1)).alias(f"{field.name}__nulls"),
            (F.count(F.when(is_blank(c), 1)) if is_text else zero).alias(f"{field.name}__blanks"),
            (F.count(F.when(F.isnan(c), 1)) if is_float else zero).alias(f"{field.name}__nans"),
            (F.count(F.when(c != trim_ws(c), 1)) if is_text else zero).alias(f"{field.name}__trimmed"),
        ]
        distincts.append(F.count_distinct(c).alias(f"{field.name}__distinct"))
        names.append(field.name)

    def per_column(wide: DataFrame, measures: list[str]) -> DataFrame:
        rows = [F.struct(F.lit(n).alias("column_name"), *[F.col(f"{n}__{m}").alias(m) for m in measures])
                for n in names]
        return wide.select(F.explode(F.array(*rows)).alias("p")).select("p.*")

    checks = per_column(df.agg(*tests), ["nulls", "blanks", "nans", "trimmed"])
    counts = per_column(df.agg(*distincts), ["distinct"])
    return checks.join(counts, "column_name").select(
        "column_name", "nulls", "blanks", "nans", F.col("distinct").alias("distinct_values"),
        F.col("trimmed").alias("trimmed_differs"))


def invoice_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-quality profile of every invoice column."""
    return column_profile(tables.invoices(spark, data_dir))


def status_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status spellings the report ignores although they normalise to ARAP or ACCR."""
    inv = tables.invoices(spark, data_dir).where(F.col("status").isNotNull())
    per_status = (inv.groupBy("status")
                  .agg(F.count(F.lit(1)).alias("rows"),
                       F.coalesce(F.sum(nan_to_null("value")), F.lit(0.0)).alias("value_sum")))
    normalized = F.upper(trim_ws("status"))
    return (per_status.withColumn("normalized", normalized)
            .where(F.col("normalized").isin("ARAP", "ACCR") & (F.col("status") != F.col("normalized")))
            .select("status", "normalized", "rows", "value_sum"))


def late_invoice_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per issue month: rows, rows late by over 3 days, rows loaded after month close."""
    inv = tables.invoices(spark, data_dir)
    loaded, issued = F.col("loaded_at"), F.col("issued_at")
    delay = micros_between(issued, loaded)
    day = 86_400_000_000
    close = F.timestamp_add("DAY", F.lit(5),
                            F.add_months(F.trunc(issued, "month"), 1).cast(inv.schema["issued_at"].dataType))
    return (inv.groupBy(F.date_format("issued_at", "yyyy-MM").alias("month"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(delay > 3 * day, 1)).alias("late_rows"),
                 F.count(F.when(loaded >= close, 1)).alias("after_month_close"),
                 F.floor(F.max(delay) / F.lit(day)).cast("bigint").alias("max_delay_days")))


def latest_versions(inv: DataFrame) -> DataFrame:
    """One row per invoice_id: its version with the greatest loaded_at.

    Rows are shuffled by invoice first: an aggregate that carries text sorts its
    input, and this way it does so once and not on both sides of the shuffle.
    """
    cols = [c for c in inv.columns if c not in ("invoice_id", "loaded_at")]
    latest = inv.repartition("invoice_id").groupBy("invoice_id").agg(F.max(F.struct("loaded_at", *cols)).alias("v"))
    return latest.select("invoice_id", *[F.col(f"v.{c}").alias(c) for c in inv.columns if c != "invoice_id"]) \
        .select(*inv.columns)


class CurrentInvoiceTable:
    """A table with the current version of each invoice, merged one load day at a time.

    A batch holds all rows of one or more load days (UTC).  Merging writes, per
    day, each invoice's latest version to that day's folder and touches no other
    day, so a merge costs its batch, not the whole table; reading picks, per
    invoice, the stored version with the greatest loaded_at.  Merging a day
    again replaces its folder with the same rows.
    """

    DAY = "load_day"

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, files_per_day: int = 8):
        self.spark, self.path, self.schema, self.files_per_day = spark, path, schema, files_per_day
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(folder)

    def read(self) -> DataFrame:
        return latest_versions(self.spark.read.schema(self.schema).parquet(self.path).select(*self.schema.names))

    def merge(self, batch: DataFrame) -> None:
        # One shuffle by day and share of the invoices serves both the aggregate and the files.
        share = F.pmod(F.xxhash64("invoice_id"), F.lit(self.files_per_day))
        days = batch.select(*self.schema.names, F.to_date("loaded_at").alias(self.DAY), share.alias("share"))
        kept = [c for c in self.schema.names if c not in ("invoice_id", "loaded_at")]
        latest = (days.repartition(self.DAY, "share").groupBy(self.DAY, "share", "invoice_id")
                  .agg(F.max(F.struct("loaded_at", *kept)).alias("v")))
        columns = [F.col("invoice_id") if c == "invoice_id" else F.col(f"v.{c}").alias(c) for c in self.schema.names]
        (latest.select(*columns, self.DAY).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(self.DAY).parquet(self.path))


def invoice_current_upsert(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Current-invoice table after merging the batch of every load day; the latest version wins.

    One write merges all days, each into its own folder.
    """
    inv = tables.invoices(spark, data_dir)
    table = CurrentInvoiceTable(spark, table_path or work_dir(spark, "current_invoices"), inv.schema)
    table.merge(inv)
    return table.read()


def report_from_latest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The subtotal report over the latest version of each invoice only.

    (invoice_id, loaded_at) fixes a whole row, so the latest version is picked
    on the report's columns alone and the free-text memo never enters the
    per-invoice aggregation.
    """
    needed = ["invoice_id", "loaded_at", "legal_entity", "counter_party", "rating", "status", "value"]
    inv = latest_versions(tables.invoices(spark, data_dir).select(*needed))
    return invoice_subtotal_report_df(inv, tables.tiers(spark, data_dir), short_names=True)


def report_as_of(invoices: DataFrame, tiers: DataFrame, cutoff: str) -> DataFrame:
    """The report from rows loaded strictly before ``cutoff`` (UTC)."""
    early = invoices.where(F.col("loaded_at") < ts_literal(cutoff, invoices.schema["loaded_at"].dataType))
    return invoice_subtotal_report_df(early, tiers, short_names=True)


def report_as_of_load_cutoff(spark: SparkSession, data_dir: str, cutoff: str = YEAR_END_CUTOFF) -> DataFrame:
    """The report as it stood at year-end close."""
    return report_as_of(tables.invoices(spark, data_dir), tables.tiers(spark, data_dir), cutoff)


def report_restatement_delta(spark: SparkSession, data_dir: str, cutoff: str = YEAR_END_CUTOFF,
                             tolerance: float = 1e-9) -> DataFrame:
    """Report rows that are new, gone or changed between the cutoff and today."""
    inv, trs = tables.invoices(spark, data_dir), tables.tiers(spark, data_dir)
    before = report_as_of(inv, trs, cutoff).alias("b")
    after = invoice_subtotal_report_df(inv, trs, short_names=True).alias("a")
    joined = before.join(after, DIMENSIONS, "full")

    def differs(x, y):
        return F.abs(x - y) > F.lit(tolerance) * F.greatest(F.abs(x), F.abs(y))

    b_present, a_present = F.col("b.sum_arap").isNotNull(), F.col("a.sum_arap").isNotNull()
    change = (F.when(~b_present, "new").when(~a_present, "gone")
              .when(~F.col("b.max_rating").eqNullSafe(F.col("a.max_rating"))
                    | differs(F.col("b.sum_arap"), F.col("a.sum_arap"))
                    | differs(F.col("b.sum_accr"), F.col("a.sum_accr")), "changed"))
    return (joined.select(*DIMENSIONS, change.alias("change"),
                          F.col("b.max_rating").alias("rating_before"), F.col("a.max_rating").alias("rating_after"),
                          F.col("b.sum_arap").alias("arap_before"), F.col("a.sum_arap").alias("arap_after"),
                          F.col("b.sum_accr").alias("accr_before"), F.col("a.sum_accr").alias("accr_after"))
            .where(F.col("change").isNotNull()))


def report_set_totals(report_with_gid: DataFrame, dims: list[str], tolerance: float = 1e-9) -> DataFrame:
    """Per grouping set: row count, ARAP/ACCR totals, max rating and a consistency flag.

    Every grouping set partitions the same kept base groups, so the totals
    must agree.  The job fails (``raise_error``) when they do not.
    """
    n = len(dims)
    gid = F.col("grouping_id")
    names = [F.when((gid.bitwiseAND(F.lit(1 << (n - 1 - i)))) == 0, F.lit(d)) for i, d in enumerate(dims)]
    per_set = (report_with_gid.groupBy("grouping_id")
               .agg(F.count(F.lit(1)).alias("rows"), F.sum("sum_arap").alias("total_arap"),
                    F.sum("sum_accr").alias("total_accr"), F.max("max_rating").alias("max_rating"))
               .withColumn("grouped_by", F.concat_ws(",", *names)))
    # Seven rows at most: comparing them across sets is a bounded, single-partition step.
    every_set = Window.partitionBy()

    def close(col, tolerance=tolerance):
        hi, lo = F.max(col).over(every_set), F.min(col).over(every_set)
        return (hi - lo) <= F.lit(tolerance) * F.greatest(F.abs(hi), F.abs(lo))

    rating_hi = F.max("max_rating").over(every_set)
    rating_lo = F.min("max_rating").over(every_set)
    checked = per_set.withColumn(
        "consistent", close(F.col("total_arap")) & close(F.col("total_accr")) & rating_hi.eqNullSafe(rating_lo))
    guarded = checked.withColumn(
        "consistent", F.when(F.col("consistent"), F.lit(True))
        .otherwise(F.raise_error(F.lit("subtotal report grouping sets disagree")).cast("boolean")))
    return guarded.select("grouped_by", "rows", "total_arap", "total_accr", "max_rating", "consistent")


def report_set_totals_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate that every grouping set of the report carries the same totals.

    The seven rows are written first, which evaluates the check, so the job
    fails on unequal totals however its result is read afterwards.
    """
    kept = kept_base_groups(tables.invoices(spark, data_dir), tables.tiers(spark, data_dir))
    return stored(report_set_totals(subtotal_report(kept, DIMENSIONS, grouping_id="grouping_id"), DIMENSIONS), "set_totals")


# SQL over views of the input tables, for checking these jobs against an
# independent engine.
DUPLICATE_INVOICE_ROWS_SQL = """
SELECT invoice_id, loaded_at, count(*) AS copies FROM invoices
GROUP BY invoice_id, legal_entity, counter_party, rating, status, value, issued_at, loaded_at, memo
HAVING count(*) > 1
"""

STATUS_SPELLING_VARIANTS_SQL = """
SELECT status, upper(trim(status)) AS normalized, count(*) AS rows,
       coalesce(sum(CASE WHEN isnan(value) THEN NULL ELSE value END), 0) AS value_sum
FROM invoices
WHERE status IS NOT NULL AND upper(trim(status)) IN ('ARAP', 'ACCR') AND status <> upper(trim(status))
GROUP BY status
"""

LATE_INVOICE_AUDIT_SQL = """
SELECT strftime(issued_at, '%Y-%m') AS month, count(*) AS rows,
       count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(issued_at) > 3 * 86400000000) AS late_rows,
       count(*) FILTER (WHERE loaded_at >= date_trunc('month', issued_at) + INTERVAL 1 MONTH + INTERVAL 5 DAY)
         AS after_month_close,
       CAST(floor(max(epoch_us(loaded_at) - epoch_us(issued_at)) / 86400000000) AS BIGINT) AS max_delay_days
FROM invoices GROUP BY 1
"""

REPORT_AS_OF_LOAD_CUTOFF_SQL = """
WITH inv AS (SELECT * FROM invoices WHERE loaded_at < TIMESTAMP '2025-01-06 00:00:00'),
base AS (
  SELECT i.legal_entity, i.counter_party, t.tier, max(i.rating) AS rating,
         coalesce(sum(CASE WHEN isnan(i.value) THEN NULL ELSE i.value END) FILTER (WHERE i.status = 'ARAP'), 0) AS arap,
         coalesce(sum(CASE WHEN isnan(i.value) THEN NULL ELSE i.value END) FILTER (WHERE i.status = 'ACCR'), 0) AS accr
  FROM inv i JOIN tiers t ON i.counter_party = t.counter_party
  WHERE i.legal_entity IS NOT NULL AND t.tier IS NOT NULL
  GROUP BY 1, 2, 3
  HAVING count(*) FILTER (WHERE i.status IN ('ARAP', 'ACCR')) > 0)
SELECT CASE WHEN grouping(legal_entity) = 1 THEN 'Total' ELSE legal_entity END AS legal_entity,
       CASE WHEN grouping(counter_party) = 1 THEN 'Total' ELSE counter_party END AS counter_party,
       CASE WHEN grouping(tier) = 1 THEN 'Total' ELSE tier END AS tier,
       max(rating) AS max_rating, CAST(sum(arap) AS DOUBLE) AS sum_arap, CAST(sum(accr) AS DOUBLE) AS sum_accr
FROM base GROUP BY CUBE (legal_entity, counter_party, tier)
HAVING grouping(legal_entity, counter_party, tier) < 7
"""

REPORT_FROM_LATEST_VERSIONS_SQL = REPORT_AS_OF_LOAD_CUTOFF_SQL.replace(
    "inv AS (SELECT * FROM invoices WHERE loaded_at < TIMESTAMP '2025-01-06 00:00:00')",
    "inv AS (SELECT * FROM invoices QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY loaded_at DESC) = 1)")

CONFLICTING_INVOICE_VERSIONS_SQL = """
WITH v AS (SELECT DISTINCT ON (invoice_id, loaded_at) invoice_id, loaded_at, value, status, rating FROM invoices),
r AS (SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY loaded_at) AS f,
                row_number() OVER (PARTITION BY invoice_id ORDER BY loaded_at DESC) AS l,
                count(*) OVER (PARTITION BY invoice_id) AS versions FROM v)
SELECT a.invoice_id, a.versions, a.loaded_at AS first_loaded_at, b.loaded_at AS last_loaded_at,
       a.value IS DISTINCT FROM b.value AS value_changed, a.status IS DISTINCT FROM b.status AS status_changed,
       a.rating IS DISTINCT FROM b.rating AS rating_changed
FROM r a JOIN r b ON a.invoice_id = b.invoice_id AND a.f = 1 AND b.l = 1
WHERE a.versions >= 2
"""

REPORT_RESTATEMENT_DELTA_SQL = """
WITH before AS (""" + REPORT_AS_OF_LOAD_CUTOFF_SQL + """),
after AS (""" + REPORT_AS_OF_LOAD_CUTOFF_SQL.replace(
    "inv AS (SELECT * FROM invoices WHERE loaded_at < TIMESTAMP '2025-01-06 00:00:00')",
    "inv AS (SELECT * FROM invoices)") + """),
j AS (SELECT coalesce(b.legal_entity, a.legal_entity) AS legal_entity,
             coalesce(b.counter_party, a.counter_party) AS counter_party, coalesce(b.tier, a.tier) AS tier,
             b.max_rating AS rating_before, a.max_rating AS rating_after, b.sum_arap AS arap_before,
             a.sum_arap AS arap_after, b.sum_accr AS accr_before, a.sum_accr AS accr_after,
             b.sum_arap IS NOT NULL AS in_b, a.sum_arap IS NOT NULL AS in_a
      FROM before b FULL OUTER JOIN after a ON b.legal_entity = a.legal_entity
        AND b.counter_party = a.counter_party AND b.tier = a.tier),
c AS (SELECT *, CASE WHEN NOT in_b THEN 'new' WHEN NOT in_a THEN 'gone'
                     WHEN rating_before IS DISTINCT FROM rating_after
                       OR abs(arap_before - arap_after) > 1e-9 * greatest(abs(arap_before), abs(arap_after))
                       OR abs(accr_before - accr_after) > 1e-9 * greatest(abs(accr_before), abs(accr_after))
                     THEN 'changed' END AS change FROM j)
SELECT legal_entity, counter_party, tier, change, rating_before, rating_after, arap_before, arap_after,
       accr_before, accr_after
FROM c WHERE change IS NOT NULL
"""
