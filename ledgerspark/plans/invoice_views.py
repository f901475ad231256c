"""Row-level views and simple grouped measures over the invoice table.

These jobs are the building blocks of the report, exposed on their own: exact
status filters, fills, column conforming, per-key sums and maxima, the paired
ARAP/ACCR sums and their joins, custom reductions, and top-k per entity.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerspark.functions.columns import pairwise_add, pairwise_max, rating_bit, sum_where, ts_literal
from ledgerspark.operators.aggregate import aggregate_by_key, group_max, group_sum, reduce_by_key
from ledgerspark.operators.joins import join_inner_multikey, join_outer_suffixed
from ledgerspark.operators.projection import (add_constant, conform_columns, fill_falsy, fill_null,
                                              filter_equals)
from ledgerspark.sources import tables

# The report's working column list, in order.
WORKING_COLUMNS = ["legal_entity", "counter_party", "tier", "invoice_id", "rating", "value", "status"]
WORKING_TYPES = {"legal_entity": T.StringType(), "counter_party": T.StringType(), "tier": T.StringType(),
                 "invoice_id": T.StringType(), "rating": T.IntegerType(), "value": T.DoubleType(),
                 "status": T.StringType()}


def arap_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices whose status is exactly 'ARAP' (case and white space count)."""
    return filter_equals(tables.invoices(spark, data_dir), "status", "ARAP")


def invoice_value_null_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices with a missing amount (null or NaN) replaced by 0.0."""
    return fill_null(tables.invoices(spark, data_dir), 0.0, ["value"])


def invoice_status_falsy_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truthiness-based fill: empty status becomes 'UNKNOWN', a zero or null value -1.0."""
    inv = tables.invoices(spark, data_dir)
    return fill_falsy(fill_falsy(inv, "status", "UNKNOWN"), "value", -1.0)


def invoice_conformed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices conformed to the report's working columns; the absent tier is a typed null."""
    return conform_columns(tables.invoices(spark, data_dir), WORKING_COLUMNS, WORKING_TYPES)


def tagged_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices with a constant ``source`` column naming where the rows came from."""
    return add_constant(tables.invoices(spark, data_dir), "source", "table")


def value_sum_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total value per (legal_entity, counter_party), null keys kept, 0 when nothing to add."""
    inv = tables.invoices(spark, data_dir)
    return group_sum(inv, ["legal_entity", "counter_party"], "value")


def max_rating_by_counterparty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest rating per counterparty over rows of any status; null is its own group."""
    return group_max(tables.invoices(spark, data_dir), ["counter_party"], "rating")


def measures_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of value and max rating per legal entity, keyed with a repeated key name."""
    inv = tables.invoices(spark, data_dir)
    return aggregate_by_key(inv, ["legal_entity", "legal_entity"], {"value": "sum", "rating": "max"})


def _status_sum(inv: DataFrame, status: str) -> DataFrame:
    """Per non-null (legal_entity, counter_party): sum of value over rows of one exact status."""
    keys = ["legal_entity", "counter_party"]
    rows = inv.where(F.col("legal_entity").isNotNull() & F.col("counter_party").isNotNull()
                     & (F.col("status") == status))
    return group_sum(rows.select(*keys, "value"), keys, "value")


def status_sums_outer_suffixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """ARAP sums paired with ACCR sums by full outer join; value columns suffixed _x and _y."""
    inv = tables.invoices(spark, data_dir)
    return join_outer_suffixed(_status_sum(inv, "ARAP"), _status_sum(inv, "ACCR"),
                               ["legal_entity", "counter_party"], null_safe=False)


def groups_with_both_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """(legal_entity, counter_party) pairs carrying both ARAP and ACCR rows, with both sums."""
    inv = tables.invoices(spark, data_dir)
    arap = _status_sum(inv, "ARAP").withColumnRenamed("value", "arap")
    accr = _status_sum(inv, "ACCR").withColumnRenamed("value", "accr")
    return join_inner_multikey(arap, accr, ["legal_entity", "counter_party"], null_safe=False)


def _partial_measures(inv: DataFrame) -> DataFrame:
    keys = ["legal_entity", "counter_party"]
    status = F.col("status")
    return (inv.where(F.col("legal_entity").isNotNull() & F.col("counter_party").isNotNull())
            .groupBy(*keys)
            .agg(sum_where("value", status == "ARAP").alias("arap"),
                 sum_where("value", status == "ACCR").alias("accr"),
                 F.max("rating").alias("max_rating")))


def merge_two_partials(a: DataFrame, b: DataFrame) -> DataFrame:
    """Merge two partial (arap, accr, max_rating) tables key by key.

    Sums add and the larger maximum wins; a key present in one table only
    keeps its values.  Each table has one row per key, so a full outer join on
    the key pairs the partials without a second aggregation.
    """
    keys = ["legal_entity", "counter_party"]
    joined = a.alias("a").join(b.alias("b"), keys, "full")

    def added(c: str):
        return F.coalesce(pairwise_add(f"a.{c}", f"b.{c}"), F.col(f"a.{c}"), F.col(f"b.{c}")).alias(c)

    return joined.select(*keys, added("arap"), added("accr"),
                         pairwise_max("a.max_rating", "b.max_rating").alias("max_rating"))


def merge_partials(*parts: DataFrame) -> DataFrame:
    """Merge any number of partial tables, two at a time."""
    return reduce(merge_two_partials, parts)


def partial_aggregate_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures computed separately on two halves of the year, then merged exactly."""
    inv = tables.invoices(spark, data_dir)
    cut = ts_literal("2024-07-01 00:00:00", inv.schema["issued_at"].dataType)
    first = _partial_measures(inv.where(F.col("issued_at") < cut))
    second = _partial_measures(inv.where(F.col("issued_at") >= cut))
    return merge_partials(first, second)


def rating_set_by_counterparty(spark: SparkSession, data_dir: str) -> DataFrame:
    """The set of ratings each counterparty has received, as a bit mask folded by OR."""
    inv = tables.invoices(spark, data_dir).where(F.col("counter_party").isNotNull())
    bits = inv.select("counter_party", rating_bit("rating").cast("int").alias("rating_mask"))
    folded = reduce_by_key(bits, ["counter_party"], {"rating_mask": np.bitwise_or})
    return folded.select("counter_party", F.col("rating_mask").cast("int").alias("rating_mask"),
                         F.bit_count("rating_mask").cast("int").alias("n_ratings"))


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of each input table, repeated rows included."""
    parts = [tables.read_table(spark, data_dir, name).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias("table_name"), "rows")
             for name in ("invoices", "tiers", "feed_lines", "report_runs")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def top_counterparties_by_entity(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k largest counterparties per legal entity by ARAP value.

    The filter on the rank lets Spark insert a partial per-group limit before
    the shuffle, so each task sends at most k rows per entity however many
    counterparties an entity has.
    """
    inv = tables.invoices(spark, data_dir)
    keys = ["legal_entity", "counter_party"]
    arap = (inv.where(F.col("legal_entity").isNotNull() & F.col("counter_party").isNotNull())
            .groupBy(*keys).agg(sum_where("value", F.col("status") == "ARAP").alias("arap")))
    w = Window.partitionBy("legal_entity").orderBy(F.col("arap").desc(), F.col("counter_party").asc())
    return (arap.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("legal_entity", F.col("rank").cast("int").alias("rank"), "counter_party", "arap"))


# SQL over views of the input tables, for checking these jobs against an
# independent engine.
VALUE_SUM_BY_GROUP_SQL = """
SELECT legal_entity, counter_party,
       coalesce(sum(CASE WHEN isnan(value) THEN NULL ELSE value END), 0) AS value
FROM invoices GROUP BY legal_entity, counter_party
"""

MAX_RATING_BY_COUNTERPARTY_SQL = """
SELECT counter_party, max(rating) AS rating FROM invoices GROUP BY counter_party
"""

MEASURES_BY_KEY_SQL = """
SELECT legal_entity, sum(CASE WHEN isnan(value) THEN NULL ELSE value END) AS value,
       max(rating) AS rating
FROM invoices GROUP BY legal_entity
"""

ARAP_INVOICES_SQL = "SELECT * FROM invoices WHERE status = 'ARAP'"

STATUS_SUMS_OUTER_SUFFIXED_SQL = """
WITH a AS (SELECT legal_entity, counter_party,
                  coalesce(sum(CASE WHEN isnan(value) THEN NULL ELSE value END), 0) AS v
           FROM invoices WHERE status = 'ARAP' AND legal_entity IS NOT NULL AND counter_party IS NOT NULL
           GROUP BY 1, 2),
     c AS (SELECT legal_entity, counter_party,
                  coalesce(sum(CASE WHEN isnan(value) THEN NULL ELSE value END), 0) AS v
           FROM invoices WHERE status = 'ACCR' AND legal_entity IS NOT NULL AND counter_party IS NOT NULL
           GROUP BY 1, 2)
SELECT coalesce(a.legal_entity, c.legal_entity) AS legal_entity,
       coalesce(a.counter_party, c.counter_party) AS counter_party,
       a.v AS value_x, c.v AS value_y
FROM a FULL OUTER JOIN c ON a.legal_entity = c.legal_entity AND a.counter_party = c.counter_party
"""

GROUPS_WITH_BOTH_STATUSES_SQL = """
WITH a AS (SELECT legal_entity, counter_party,
                  coalesce(sum(CASE WHEN isnan(value) THEN NULL ELSE value END), 0) AS v
           FROM invoices WHERE status = 'ARAP' AND legal_entity IS NOT NULL AND counter_party IS NOT NULL
           GROUP BY 1, 2),
     c AS (SELECT legal_entity, counter_party,
                  coalesce(sum(CASE WHEN isnan(value) THEN NULL ELSE value END), 0) AS v
           FROM invoices WHERE status = 'ACCR' AND legal_entity IS NOT NULL AND counter_party IS NOT NULL
           GROUP BY 1, 2)
SELECT a.legal_entity, a.counter_party, a.v AS arap, c.v AS accr
FROM a JOIN c ON a.legal_entity = c.legal_entity AND a.counter_party = c.counter_party
"""

PARTIAL_AGGREGATE_MERGE_SQL = """
SELECT legal_entity, counter_party,
       coalesce(sum(CASE WHEN isnan(value) THEN NULL ELSE value END) FILTER (WHERE status = 'ARAP'), 0) AS arap,
       coalesce(sum(CASE WHEN isnan(value) THEN NULL ELSE value END) FILTER (WHERE status = 'ACCR'), 0) AS accr,
       max(rating) AS max_rating
FROM invoices WHERE legal_entity IS NOT NULL AND counter_party IS NOT NULL
GROUP BY 1, 2
"""

RATING_SET_BY_COUNTERPARTY_SQL = """
SELECT counter_party,
       CAST(bit_or(CASE WHEN rating BETWEEN 1 AND 30 THEN (1 << (rating - 1)) END) AS INTEGER) AS rating_mask,
       CAST(bit_count(bit_or(CASE WHEN rating BETWEEN 1 AND 30 THEN (1 << (rating - 1)) END)) AS INTEGER)
         AS n_ratings
FROM invoices WHERE counter_party IS NOT NULL GROUP BY counter_party
"""

TABLE_ROW_COUNTS_SQL = """
SELECT 'invoices' AS table_name, count(*) AS rows FROM invoices
UNION ALL SELECT 'tiers', count(*) FROM tiers
UNION ALL SELECT 'feed_lines', count(*) FROM feed_lines
UNION ALL SELECT 'report_runs', count(*) FROM report_runs
"""

TOP_COUNTERPARTIES_BY_ENTITY_SQL = """
WITH s AS (
  SELECT legal_entity, counter_party,
         coalesce(sum(CASE WHEN isnan(value) THEN NULL ELSE value END) FILTER (WHERE status = 'ARAP'), 0) AS arap
  FROM invoices WHERE legal_entity IS NOT NULL AND counter_party IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY legal_entity ORDER BY arap DESC, counter_party ASC) AS rank FROM s)
SELECT legal_entity, CAST(rank AS INTEGER) AS rank, counter_party, arap FROM r WHERE rank <= 10
"""

INVOICE_VALUE_NULL_FILL_SQL = """
SELECT invoice_id, legal_entity, counter_party, rating, status,
       CASE WHEN value IS NULL OR isnan(value) THEN 0.0 ELSE value END AS value,
       issued_at, loaded_at, memo
FROM invoices
"""

INVOICE_STATUS_FALSY_FILL_SQL = """
SELECT invoice_id, legal_entity, counter_party, rating,
       CASE WHEN status IS NULL OR status = '' THEN 'UNKNOWN' ELSE status END AS status,
       CASE WHEN value IS NULL OR value = 0 THEN -1.0 ELSE value END AS value,
       issued_at, loaded_at, memo
FROM invoices
"""

INVOICE_CONFORMED_COLUMNS_SQL = """
SELECT legal_entity, counter_party, CAST(NULL AS VARCHAR) AS tier, invoice_id, rating, value, status
FROM invoices
"""
