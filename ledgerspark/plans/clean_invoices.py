"""A clean invoice table, its version history, and invoices that were probably billed twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerspark.functions.columns import is_blank, micros_between, trim_ws
from ledgerspark.plans.quality import latest_versions
from ledgerspark.session import work_dir
from ledgerspark.sources import tables

NEEDED = ["legal_entity", "counter_party", "status", "value"]
WEEK_US = 7 * 86_400_000_000


def judged_invoices(invoices: DataFrame) -> DataFrame:
    """The latest version of each invoice, tidied, with the needed columns it lacks in ``missing_columns``.

    Outer white space and letter case of legal_entity and status are levelled.
    Null and empty text, and a null or NaN value, count as missing.
    """
    tidy = latest_versions(invoices).withColumns({c: F.upper(trim_ws(c)) for c in ("legal_entity", "status")})
    lacks = {c: F.col(c).isNull() | (F.col(c) == "") for c in NEEDED[:3]}
    lacks["value"] = F.col("value").isNull() | F.isnan("value")
    return tidy.withColumn("missing_columns", F.array_compact(F.array(*(F.when(lacks[c], F.lit(c)) for c in NEEDED))))


def invoice_table_cleanup(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One usable row per invoice; unusable invoices go to a quarantine table beside it.

    A single write fills both: ``table=invoices`` and ``table=quarantine`` under ``out_dir``.
    """
    out = out_dir or work_dir(spark, "clean_invoices")
    judged = judged_invoices(tables.invoices(spark, data_dir))
    target = F.when(F.size("missing_columns") == 0, "invoices").otherwise("quarantine")
    judged.withColumn("table", target).write.mode("overwrite").partitionBy("table").parquet(out)
    written = spark.read.schema(judged.withColumn("table", target).schema).parquet(out)
    return written.where(F.col("table") == "invoices").drop("table", "missing_columns")


def possible_double_billings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open invoices that repeat entity, counterparty and amount of another one issued up to a week before.

    Versions and repeated deliveries of one invoice count once, so an invoice never repeats itself.
    """
    needed = ["invoice_id", "loaded_at", "issued_at", *NEEDED]
    judged = judged_invoices(tables.invoices(spark, data_dir).select(*needed))
    billed = judged.where((F.size("missing_columns") == 0) & (F.col("status") == "ARAP") & (F.col("value") > 0))
    same = Window.partitionBy("legal_entity", "counter_party", "value").orderBy("issued_at", "invoice_id")
    return (billed.select("invoice_id", F.lag("invoice_id").over(same).alias("earlier_invoice_id"),
                          "legal_entity", "counter_party", "value", "issued_at",
                          F.lag("issued_at").over(same).alias("earlier_issued_at"))
            .where(micros_between("earlier_issued_at", "issued_at") <= WEEK_US))


def invoice_version_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every version of each invoice with the period in which it was current, written as a table.

    Rows with equal invoice_id and loaded_at are copies and count once.
    """
    out = out_dir or work_dir(spark, "invoice_history")
    versions = tables.invoices(spark, data_dir).repartition("invoice_id").dropDuplicates(["invoice_id", "loaded_at"])
    order = Window.partitionBy("invoice_id").orderBy("loaded_at")
    history = versions.select(
        "invoice_id", F.row_number().over(order).alias("version"), F.col("loaded_at").alias("valid_from"),
        F.lead("loaded_at").over(order).alias("valid_to"), F.lead("loaded_at").over(order).isNull().alias("is_current"),
        "legal_entity", "counter_party", "rating", "status", "value", "issued_at", "memo")
    history.write.mode("overwrite").parquet(out)
    return spark.read.schema(history.schema).parquet(out)


POSSIBLE_DOUBLE_BILLINGS_SQL = r"""
WITH latest AS (SELECT * FROM invoices QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY loaded_at DESC) = 1),
billed AS (SELECT invoice_id, upper(regexp_replace(legal_entity, '^\s+|\s+$', '', 'g')) AS legal_entity, counter_party,
                  value, issued_at
           FROM latest
           WHERE upper(regexp_replace(status, '^\s+|\s+$', '', 'g')) = 'ARAP' AND value > 0 AND NOT isnan(value)
             AND counter_party <> ''),
paired AS (SELECT *, lag(invoice_id) OVER w AS earlier_invoice_id, lag(issued_at) OVER w AS earlier_issued_at
           FROM billed WHERE legal_entity <> ''
           WINDOW w AS (PARTITION BY legal_entity, counter_party, value ORDER BY issued_at, invoice_id))
SELECT invoice_id, earlier_invoice_id, legal_entity, counter_party, value, issued_at, earlier_issued_at
FROM paired WHERE issued_at - earlier_issued_at <= INTERVAL 168 HOUR
"""

INVOICE_VERSION_HISTORY_SQL = """
WITH v AS (SELECT DISTINCT ON (invoice_id, loaded_at) * FROM invoices)
SELECT invoice_id, CAST(row_number() OVER w AS INT) AS version, loaded_at AS valid_from,
       lead(loaded_at) OVER w AS valid_to, lead(loaded_at) OVER w IS NULL AS is_current,
       legal_entity, counter_party, rating, status, value, issued_at, memo
FROM v WINDOW w AS (PARTITION BY invoice_id ORDER BY loaded_at)
"""
