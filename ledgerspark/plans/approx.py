"""Approximate and sampled summaries for dashboards over very large loads.

Sketches (HyperLogLog++ for distinct counts, Greenwald-Khanna summaries for
quantiles) are mergeable partial aggregates: each task builds a small sketch
of its rows and only the sketches are shuffled, whatever the skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.functions.columns import nan_to_null
from ledgerspark.operators.joins import skew_aware_lookup_join
from ledgerspark.sources import tables

SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 20240101


def approx_distinct_counterparties(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct counterparties per legal entity (HyperLogLog++)."""
    inv = tables.invoices(spark, data_dir).where(F.col("legal_entity").isNotNull())
    return inv.groupBy("legal_entity").agg(
        F.approx_count_distinct("counter_party", rsd=rsd).cast("bigint").alias("est_counterparties"))


def approx_value_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of invoice value per tier.

    Invoices are joined to every tier row of their counterparty; each reported
    value is one of the input values, with rank error at most 1/accuracy.
    """
    inv = (tables.invoices(spark, data_dir).select("counter_party", nan_to_null("value").alias("value"))
           .where(F.col("value").isNotNull()))
    trs = tables.tiers(spark, data_dir).where(F.col("tier").isNotNull())
    joined = skew_aware_lookup_join(inv, trs, "counter_party")
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    return (joined.groupBy("tier").agg(F.count(F.lit(1)).alias("values"), q.alias("q"))
            .select("tier", "values", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def approx_heavy_counterparties(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Counterparties holding at least ``share`` of all invoice rows, with their row counts.

    Row counts per counterparty are combined map-side, so even the heaviest
    counterparty costs one row per task in the shuffle; the counts are exact,
    which is within any estimate's tolerance.
    """
    inv = tables.invoices(spark, data_dir)
    total = inv.count()
    per_cp = inv.where(F.col("counter_party").isNotNull()).groupBy("counter_party").agg(
        F.count(F.lit(1)).alias("est_rows"))
    return per_cp.where(F.col("est_rows") >= F.lit(share * total))


def sampled_status_counts(spark: SparkSession, data_dir: str, fraction: float = SAMPLE_FRACTION,
                          seed: int = SAMPLE_SEED) -> DataFrame:
    """Row counts per (legal_entity, status) estimated from a Bernoulli sample of rows."""
    sample = tables.invoices(spark, data_dir).sample(withReplacement=False, fraction=fraction, seed=seed)
    return (sample.groupBy("legal_entity", "status").agg(F.count(F.lit(1)).alias("n"))
            .select("legal_entity", "status", (F.col("n") / F.lit(fraction)).alias("est_rows")))
