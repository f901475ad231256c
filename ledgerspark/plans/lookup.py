"""Jobs around the counterparty-to-tier lookup.

The lookup is dirty: some counterparties have two tiers, some rows repeat,
some invoiced counterparties have no row.  These jobs enrich invoices with
tiers, audit what the enrichment drops or double counts, and build a clean
one-row-per-counterparty lookup.

Invoice-side work is aggregated per counterparty before it meets the lookup,
so the counterparty that holds a large share of all invoices is combined
inside each task and never forms a hot join partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.functions.columns import nan_to_null, trim_ws
from ledgerspark.operators.joins import outer_merge_lookup, skew_aware_lookup_join
from ledgerspark.plans.report import invoice_subtotal_report_df
from ledgerspark.session import work_dir
from ledgerspark.sources import tables
from ledgerspark.sources.buckets import write_bucketed


def invoices_with_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices enriched with their counterparty's tier by an inner lookup join.

    Equality is exact and null matches null; a counterparty with several tier
    rows yields one row per tier row.  A lookup too large to broadcast is
    joined by shuffle, with the counterparties that hold at least 1% of the
    invoices salted across buckets so none of them lands in a single task.
    """
    return skew_aware_lookup_join(tables.invoices(spark, data_dir), tables.tiers(spark, data_dir),
                                  "counter_party", null_safe=True)


def invoice_tier_outer_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer merge of invoices and tiers on counterparty, unmatched rows padded."""
    inv = tables.invoices(spark, data_dir)
    merged = outer_merge_lookup(inv, tables.tiers(spark, data_dir), "counter_party")
    return merged.select(*tables.INVOICE_COLUMNS, "tier")


def enriched_working_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices joined to tiers, projected to the report's working columns."""
    joined = invoices_with_tier(spark, data_dir)
    return joined.select("legal_entity", "counter_party", "tier", "invoice_id", "rating", "value", "status")


def counterparty_tier_totals(spark: SparkSession, data_dir: str, out_dir: str | None = None, buckets: int = 64) -> DataFrame:
    """Value and rows per counterparty and tier, from tables stored by counterparty.

    Invoices are stored as one row per counterparty, entity and status, so that
    none holds many; any later join or sum by counterparty needs no shuffle.
    """
    out = out_dir or work_dir(spark, "by_counterparty")
    value = F.coalesce(F.sum(nan_to_null("value")), F.lit(0.0)).alias("value")
    invoices = tables.invoices(spark, data_dir).where("counter_party is not null").groupBy("counter_party", "legal_entity", "status").agg(
        value, F.count("*").alias("rows"))
    stored_invoices = write_bucketed(invoices, f"{out}/invoices", "counter_party", buckets)
    stored_tiers = write_bucketed(tables.tiers(spark, data_dir), f"{out}/tiers", "counter_party", buckets)
    return stored_invoices.join(stored_tiers, "counter_party").groupBy("counter_party", "tier").agg(
        F.sum("value").alias("value"), F.sum("rows").alias("rows"))


COUNTERPARTY_TIER_TOTALS_SQL = """
SELECT counter_party, tier, coalesce(sum(CASE WHEN isnan(value) THEN NULL ELSE value END), 0) AS value, count(*) AS rows
FROM invoices JOIN tiers USING (counter_party) GROUP BY counter_party, tier
"""


def multi_tier_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counterparties with two or more lookup rows, with their distinct tiers."""
    trs = tables.tiers(spark, data_dir)
    return (trs.groupBy("counter_party")
            .agg(F.count(F.lit(1)).alias("tier_rows"),
                 F.array_sort(F.collect_set("tier")).alias("tiers"),
                 F.max(F.col("tier").isNull()).alias("has_null_tier"))
            .where(F.col("tier_rows") >= 2))


def _invoice_totals_by_counterparty(inv: DataFrame) -> DataFrame:
    """Per counterparty: rows, value sum and ARAP/ACCR sums (null and NaN skipped)."""
    status = F.col("status")
    return (inv.groupBy("counter_party")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sum(nan_to_null("value")).alias("value_sum"),
                 F.sum(F.when(status == "ARAP", nan_to_null("value"))).alias("arap"),
                 F.sum(F.when(status == "ACCR", nan_to_null("value"))).alias("accr")))


def unmatched_counterparty_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices dropped by the report because their counterparty has no tier row."""
    inv = tables.invoices(spark, data_dir).where(F.col("counter_party").isNotNull())
    per_cp = _invoice_totals_by_counterparty(inv)
    known = tables.tiers(spark, data_dir).select("counter_party").distinct()
    return (per_cp.join(known, "counter_party", "left_anti")
            .select("counter_party", F.col("rows").alias("invoice_rows"),
                    F.coalesce("value_sum", F.lit(0.0)).alias("value_sum")))


def null_dimension_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice rows the report cannot place, counted by the first missing dimension."""
    inv = tables.invoices(spark, data_dir)
    per_key = (inv.groupBy(F.col("legal_entity").isNull().alias("le_null"), "counter_party")
               .agg(F.count(F.lit(1)).alias("rows"), F.sum(nan_to_null("value")).alias("value_sum")))
    tier_facts = (tables.tiers(spark, data_dir).groupBy("counter_party")
                  .agg(F.max(F.col("tier").isNotNull()).alias("has_tier")))
    joined = per_key.join(tier_facts, "counter_party", "left")
    reason = (F.when(F.col("le_null"), "legal_entity_null")
              .when(F.col("counter_party").isNull(), "counter_party_null")
              .when(F.col("has_tier").isNull(), "no_tier_row")
              .when(~F.col("has_tier"), "tier_null"))
    return (joined.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .groupBy("reason")
            .agg(F.sum("rows").alias("rows"), F.coalesce(F.sum("value_sum"), F.lit(0.0)).alias("value_sum")))


def clean_tier_lookup(trs: DataFrame) -> DataFrame:
    """One row per counterparty: its tier when unambiguous, else null and flagged."""
    trimmed = trs.select("counter_party", trim_ws("tier").alias("tier"))
    kept = trimmed.where(F.col("tier").isNotNull() & (F.col("tier") != ""))
    return (kept.groupBy("counter_party")
            .agg(F.array_sort(F.collect_set("tier")).alias("candidates"))
            .select("counter_party",
                    F.when(F.size("candidates") == 1, F.col("candidates")[0]).alias("tier"),
                    (F.size("candidates") > 1).alias("ambiguous"),
                    "candidates"))


def tier_lookup_cleanup(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Build the clean lookup, write it as a Parquet table and return the table."""
    path = out_path or work_dir(spark, "tier_lookup_clean")
    clean_tier_lookup(tables.tiers(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def report_with_clean_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The subtotal report against the cleaned lookup: trimmed tiers, one per counterparty.

    Counterparties whose tier is ambiguous are left out instead of counting
    once per tier row, and a tier written ' 3' joins tier '3'.
    """
    clean = clean_tier_lookup(tables.tiers(spark, data_dir)).where(~F.col("ambiguous")).select("counter_party", "tier")
    return invoice_subtotal_report_df(tables.invoices(spark, data_dir), clean, short_names=True)


def _tier_multiplicity_all(trs: DataFrame) -> DataFrame:
    """(counter_party, tier, m) with null tiers kept as their own value."""
    return trs.groupBy("counter_party", "tier").agg(F.count(F.lit(1)).alias("m"))


def tier_exposure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tier: counterparties, joined invoice rows and ARAP/ACCR value."""
    inv = tables.invoices(spark, data_dir).where(F.col("counter_party").isNotNull())
    per_cp = _invoice_totals_by_counterparty(inv)
    mult = _tier_multiplicity_all(tables.tiers(spark, data_dir).where(F.col("tier").isNotNull()))
    m = F.col("m")
    return (per_cp.join(mult, "counter_party")
            .groupBy("tier")
            .agg(F.count(F.lit(1)).alias("counterparties"),
                 F.sum(F.col("rows") * m).alias("rows"),
                 F.coalesce(F.sum(F.col("arap") * m), F.lit(0.0)).alias("arap"),
                 F.coalesce(F.sum(F.col("accr") * m), F.lit(0.0)).alias("accr")))


def entity_tier_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """ARAP value per legal entity pivoted into one column per tier '1'..'6' plus the rest."""
    inv = tables.invoices(spark, data_dir)
    arap = (inv.where(F.col("legal_entity").isNotNull() & (F.col("status") == "ARAP"))
            .groupBy("legal_entity", "counter_party")
            .agg(F.sum(nan_to_null("value")).alias("arap")))
    mult = _tier_multiplicity_all(tables.tiers(spark, data_dir))
    joined = arap.join(mult, "counter_party")
    amount = F.col("arap") * F.col("m")
    labels = [str(i) for i in range(1, 7)]

    def pivot_sum(cond: Column, name: str) -> Column:
        return F.coalesce(F.sum(F.when(cond, amount)), F.lit(0.0)).alias(name)

    tier = F.col("tier")
    cols = [pivot_sum(tier == t, f"tier_{t}") for t in labels]
    cols.append(pivot_sum(tier.isNull() | ~tier.isin(labels), "other_tiers"))
    return joined.groupBy("legal_entity").agg(*cols)


# SQL over views of the input tables, for checking these jobs against an
# independent engine.
INVOICES_WITH_TIER_SQL = """
SELECT i.*, t.tier FROM invoices i JOIN tiers t ON i.counter_party IS NOT DISTINCT FROM t.counter_party
"""

INVOICE_TIER_OUTER_MERGE_SQL = """
SELECT i.invoice_id, i.legal_entity, coalesce(i.counter_party, t.counter_party) AS counter_party,
       i.rating, i.status, i.value, i.issued_at, i.loaded_at, i.memo, t.tier
FROM invoices i FULL OUTER JOIN tiers t ON i.counter_party IS NOT DISTINCT FROM t.counter_party
"""

MULTI_TIER_COUNTERPARTIES_SQL = """
SELECT counter_party, count(*) AS tier_rows,
       list_sort(list_distinct(list(tier))) AS tiers,
       bool_or(tier IS NULL) AS has_null_tier
FROM tiers GROUP BY counter_party HAVING count(*) >= 2
"""

UNMATCHED_COUNTERPARTY_INVOICES_SQL = """
SELECT counter_party, count(*) AS invoice_rows,
       coalesce(sum(CASE WHEN isnan(value) THEN NULL ELSE value END), 0) AS value_sum
FROM invoices i
WHERE counter_party IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM tiers t WHERE t.counter_party = i.counter_party)
GROUP BY counter_party
"""

NULL_DIMENSION_INVOICES_SQL = """
WITH tf AS (SELECT counter_party, bool_or(tier IS NOT NULL) AS has_tier FROM tiers GROUP BY 1),
c AS (
  SELECT CASE WHEN i.legal_entity IS NULL THEN 'legal_entity_null'
              WHEN i.counter_party IS NULL THEN 'counter_party_null'
              WHEN tf.has_tier IS NULL THEN 'no_tier_row'
              WHEN NOT tf.has_tier THEN 'tier_null' END AS reason,
         CASE WHEN isnan(i.value) THEN NULL ELSE i.value END AS value
  FROM invoices i LEFT JOIN tf ON i.counter_party = tf.counter_party)
SELECT reason, count(*) AS rows, coalesce(sum(value), 0) AS value_sum
FROM c WHERE reason IS NOT NULL GROUP BY reason
"""

TIER_EXPOSURE_SUMMARY_SQL = """
SELECT t.tier, count(DISTINCT i.counter_party) AS counterparties, count(*) AS rows,
       coalesce(sum(CASE WHEN isnan(i.value) THEN NULL ELSE i.value END) FILTER (WHERE i.status = 'ARAP'), 0) AS arap,
       coalesce(sum(CASE WHEN isnan(i.value) THEN NULL ELSE i.value END) FILTER (WHERE i.status = 'ACCR'), 0) AS accr
FROM invoices i JOIN tiers t ON i.counter_party = t.counter_party
WHERE t.tier IS NOT NULL GROUP BY t.tier
"""

ENTITY_TIER_PIVOT_SQL = """
WITH j AS (
  SELECT i.legal_entity, t.tier, CASE WHEN isnan(i.value) THEN NULL ELSE i.value END AS v
  FROM invoices i JOIN tiers t ON i.counter_party = t.counter_party
  WHERE i.legal_entity IS NOT NULL AND i.status = 'ARAP')
SELECT legal_entity,
       coalesce(sum(v) FILTER (WHERE tier = '1'), 0) AS tier_1,
       coalesce(sum(v) FILTER (WHERE tier = '2'), 0) AS tier_2,
       coalesce(sum(v) FILTER (WHERE tier = '3'), 0) AS tier_3,
       coalesce(sum(v) FILTER (WHERE tier = '4'), 0) AS tier_4,
       coalesce(sum(v) FILTER (WHERE tier = '5'), 0) AS tier_5,
       coalesce(sum(v) FILTER (WHERE tier = '6'), 0) AS tier_6,
       coalesce(sum(v) FILTER (WHERE tier IS NULL OR tier NOT IN ('1','2','3','4','5','6')), 0) AS other_tiers
FROM j GROUP BY legal_entity
"""

TIER_LOOKUP_CLEANUP_SQL = """
WITH t AS (SELECT counter_party, regexp_replace(tier, '^\\s+|\\s+$', '', 'g') AS tier FROM tiers),
c AS (SELECT counter_party, list_sort(list_distinct(list(tier))) AS candidates
      FROM t WHERE tier IS NOT NULL AND tier <> '' GROUP BY counter_party)
SELECT counter_party, CASE WHEN len(candidates) = 1 THEN candidates[1] END AS tier,
       len(candidates) > 1 AS ambiguous, candidates
FROM c
"""

REPORT_WITH_CLEAN_TIERS_SQL = """
WITH t AS (SELECT counter_party, regexp_replace(tier, '^\\s+|\\s+$', '', 'g') AS tier FROM tiers),
c AS (SELECT counter_party, min(tier) AS tier FROM t WHERE tier IS NOT NULL AND tier <> ''
      GROUP BY counter_party HAVING count(DISTINCT tier) = 1),
base AS (
  SELECT i.legal_entity, i.counter_party, c.tier, max(i.rating) AS rating,
         coalesce(sum(CASE WHEN isnan(i.value) THEN NULL ELSE i.value END) FILTER (WHERE i.status = 'ARAP'), 0) AS arap,
         coalesce(sum(CASE WHEN isnan(i.value) THEN NULL ELSE i.value END) FILTER (WHERE i.status = 'ACCR'), 0) AS accr
  FROM invoices i JOIN c ON i.counter_party = c.counter_party
  WHERE i.legal_entity IS NOT NULL
  GROUP BY 1, 2, 3
  HAVING count(*) FILTER (WHERE i.status IN ('ARAP', 'ACCR')) > 0)
SELECT CASE WHEN grouping(legal_entity) = 1 THEN 'Total' ELSE legal_entity END AS legal_entity,
       CASE WHEN grouping(counter_party) = 1 THEN 'Total' ELSE counter_party END AS counter_party,
       CASE WHEN grouping(tier) = 1 THEN 'Total' ELSE tier END AS tier,
       max(rating) AS max_rating, CAST(sum(arap) AS DOUBLE) AS sum_arap, CAST(sum(accr) AS DOUBLE) AS sum_accr
FROM base GROUP BY CUBE (legal_entity, counter_party, tier)
HAVING grouping(legal_entity, counter_party, tier) < 7
"""
