"""Reconciling two runs of the subtotal report.

``report_runs`` holds a ``primary`` and a ``shadow`` run that should agree.
The jobs list rows of one run missing from the other (a membership test,
like comparing two files row by row), count copies (a strict multiset
difference), reconcile key by key with a tolerance, and format or sort a run
for export.  Every comparison is a distributed join or aggregation; nothing
is brought to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerspark.functions.columns import format_delimited, nan_to_null
from ledgerspark.operators.sort import sort_with_position
from ledgerspark.session import stored
from ledgerspark.sources import tables
from ledgerspark.sources.tables import REPORT_RUN_COLUMNS

KEYS = ["legal_entity", "counter_party", "tier"]


def _run(runs: DataFrame, run_id: str) -> DataFrame:
    return runs.where(F.col("run_id") == run_id).select(*REPORT_RUN_COLUMNS)


def _has_nan(df: DataFrame) -> Column:
    flags = [F.isnan(F.col(f.name)) for f in df.schema.fields
             if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    return reduce(lambda a, b: a | b, flags, F.lit(False))


def rows_missing_from(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows of ``a`` whose values never occur as a row of ``b`` (aligned by position).

    Equality is exact per column with null equal to null; NaN equals nothing,
    so a row holding NaN is always listed.  Repeated unmatched rows are listed
    as often as they occur.  Rows of ``b`` holding NaN can match nothing and
    are left out of the anti join's build side.
    """
    b = b.toDF(*a.columns)
    b_clean = b.where(~F.coalesce(_has_nan(b), F.lit(False)))
    cond = reduce(lambda x, y: x & y, [a[c].eqNullSafe(b_clean[c]) for c in a.columns])
    return a.join(b_clean, cond, "left_anti")


def table_diff(a: DataFrame, b: DataFrame, names: tuple[str, str] = ("primary_only", "shadow_only")) -> DataFrame:
    """Rows of each table that never occur in the other, tagged with a ``side`` column."""
    left = rows_missing_from(a, b).select(F.lit(names[0]).alias("side"), *a.columns)
    right = rows_missing_from(b.toDF(*a.columns), a).select(F.lit(names[1]).alias("side"), *a.columns)
    return left.unionByName(right)


SHARES = 65_536  # parts that two tables are compared in first


def _share(df: DataFrame, keys: list[str], shares: int) -> Column:
    # The null flags tell ("a", null) from (null, "a"): the hash passes nulls over.
    return F.pmod(F.xxhash64(*keys, *(F.col(k).isNull() for k in keys)), F.lit(shares))


def share_digests(df: DataFrame, keys: list[str], shares: int = SHARES) -> DataFrame:
    """Per share of the keys: ``rows``, ``nans`` (rows holding NaN) and two digests that do not depend on the rows' order.

    Tables with the same rows have the same digests.  Each task adds its own rows
    up first, so the shuffle carries at most one row per task and share.
    """
    flags = [F.col(c).isNull() for c in df.columns]
    digest = lambda seed: F.xxhash64(F.lit(seed), *df.columns, *flags)
    # Halves of the hashes are added up, as whole ones would overflow.
    halves = [half for seed in (1, 2) for half in (F.shiftrightunsigned(digest(seed), 32), digest(seed).bitwiseAND(0xFFFFFFFF))]
    return df.groupBy(_share(df, keys, shares).alias("share")).agg(
        F.count("*").alias("rows"), F.count(F.when(_has_nan(df), 1)).alias("nans"), F.array(*map(F.sum, halves)).alias("digest"))


def table_diff_by_digest(a: DataFrame, b: DataFrame, keys: list[str], names: tuple[str, str] = ("primary_only", "shadow_only"),
                         shares: int = SHARES) -> DataFrame:
    """The result of :func:`table_diff` for very large tables that hardly differ.

    Both tables are first reduced to a digest per share of their keys.  Only rows
    of shares whose digests differ are joined; equal tables need no join of rows
    at all.
    """
    b = b.toDF(*a.columns)
    x, y = share_digests(a, keys, shares).alias("x"), share_digests(b, keys, shares).alias("y")
    # A row with NaN equals nothing, so its share always counts as different.
    same = F.col("x.digest").eqNullSafe(F.col("y.digest")) & F.col("x.rows").eqNullSafe(F.col("y.rows")) & (F.col("x.nans") == 0)
    different = x.join(y, "share", "full").where(~F.coalesce(same, F.lit(False))).select("share")
    found = [row.share for row in different.collect()]  # at most one number per share
    if not found:
        return a.limit(0).select(F.lit(names[0]).alias("side"), *a.columns)
    shares_left = F.broadcast(a.sparkSession.createDataFrame([(share,) for share in found], "share long"))

    def left_over(df: DataFrame) -> DataFrame:
        return df.withColumn("__share", _share(df, keys, shares)).join(shares_left, F.col("__share") == F.col("share"), "left_semi").drop("__share")

    return table_diff(left_over(a), left_over(b), names)


def run_counts(runs: DataFrame) -> dict[str, int]:
    """Row count of each run, repeated rows included (one small aggregate)."""
    return {r["run_id"]: r["rows"] for r in runs.groupBy("run_id").agg(F.count(F.lit(1)).alias("rows")).collect()}


def written_runs(runs: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """Both report runs written to the work area, and their row counts, which Spark takes while it writes."""
    seen = Observation("report runs")
    counts = [F.count(F.when(F.col("run_id") == run, 1)).alias(run) for run in ("primary", "shadow")]
    written = stored(runs.where(F.col("run_id").isin("primary", "shadow")).observe(seen, *counts), "report_runs")
    return written, seen.get


def report_reconciliation(spark: SparkSession, data_dir: str, show_counts: bool = True) -> DataFrame:
    """Rows of the primary and shadow runs that never occur in the other run.

    Both runs' row counts are printed alongside (see :func:`reconciliation_summary`
    for them as a table).
    """
    runs = tables.report_runs(spark, data_dir)
    if show_counts:
        counts = run_counts(runs.where(F.col("run_id").isin("primary", "shadow")))
        print(f"report runs: primary {counts.get('primary', 0)} rows, shadow {counts.get('shadow', 0)} rows")
    return table_diff(_run(runs, "primary"), _run(runs, "shadow"))


def run_row_counts(runs: DataFrame) -> DataFrame:
    """Rows per run, repeats included, and distinct rows (null = null, NaN = NaN)."""
    per_row = runs.groupBy("run_id", *REPORT_RUN_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return per_row.groupBy("run_id").agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))


def report_runs_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of each report run, with and without repeated rows."""
    return run_row_counts(tables.report_runs(spark, data_dir))


def reconciliation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: both runs' row counts and how many rows each run has that the other lacks.

    The counts are taken while the runs are written, not in a scan of their own,
    and only parts of the runs that differ are compared row by row.
    """
    runs, counts = written_runs(tables.report_runs(spark, data_dir))
    diff = table_diff_by_digest(_run(runs, "primary"), _run(runs, "shadow"), KEYS)
    return diff.agg(
        F.lit(counts["primary"]).cast("long").alias("primary_rows"), F.lit(counts["shadow"]).cast("long").alias("shadow_rows"),
        F.count(F.when(F.col("side") == "primary_only", 1)).alias("primary_only"),
        F.count(F.when(F.col("side") == "shadow_only", 1)).alias("shadow_only"))


def report_runs_strict_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct row, how many more copies one run holds than the other."""
    runs = tables.report_runs(spark, data_dir).where(F.col("run_id").isin("primary", "shadow"))
    counts = (runs.groupBy(*REPORT_RUN_COLUMNS)
              .agg(F.count(F.when(F.col("run_id") == "primary", 1)).alias("p"),
                   F.count(F.when(F.col("run_id") == "shadow", 1)).alias("s")))
    return (counts.where(F.col("p") != F.col("s"))
            .select(F.when(F.col("p") > F.col("s"), "primary_only").otherwise("shadow_only").alias("side"),
                    *REPORT_RUN_COLUMNS, F.abs(F.col("p") - F.col("s")).alias("surplus")))


def report_keyed_reconciliation(spark: SparkSession, data_dir: str, tolerance: float = 1e-6) -> DataFrame:
    """Classify each report key as match, differs, primary_only, shadow_only or ambiguous."""
    runs = tables.report_runs(spark, data_dir).where(F.col("run_id").isin("primary", "shadow"))
    distinct_rows = runs.select("run_id", *REPORT_RUN_COLUMNS).distinct()
    # The measures are only read where a key has one distinct row, so a plain
    # maximum per column (hash-aggregable, unlike a struct) returns that row.
    per_key = distinct_rows.groupBy("run_id", *KEYS).agg(
        F.count(F.lit(1)).alias("n"),
        F.struct(F.max("max_rating").alias("max_rating"), F.max("sum_arap").alias("sum_arap"),
                 F.max("sum_accr").alias("sum_accr")).alias("m"))
    p = per_key.where(F.col("run_id") == "primary").drop("run_id").alias("p")
    s = per_key.where(F.col("run_id") == "shadow").drop("run_id").alias("s")
    joined = p.join(s, KEYS, "full")

    def sum_differs(a: Column, b: Column) -> Column:
        nan_mismatch = F.isnan(a) != F.isnan(b)
        gap = F.abs(a - b) > F.lit(tolerance) * F.greatest(F.abs(a), F.abs(b))
        return nan_mismatch | (~F.isnan(a) & ~F.isnan(b) & gap)

    pn, sn = F.col("p.n"), F.col("s.n")
    status = (F.when((pn > 1) | (sn > 1), "ambiguous")
              .when(sn.isNull(), "primary_only")
              .when(pn.isNull(), "shadow_only")
              .when(~F.col("p.m.max_rating").eqNullSafe(F.col("s.m.max_rating"))
                    | sum_differs(F.col("p.m.sum_arap"), F.col("s.m.sum_arap"))
                    | sum_differs(F.col("p.m.sum_accr"), F.col("s.m.sum_accr")), "differs")
              .otherwise("match"))
    both_single = (pn == 1) & (sn == 1)
    return joined.select(
        *KEYS, status.alias("status"),
        F.when(both_single, F.col("s.m.sum_arap") - F.col("p.m.sum_arap")).alias("arap_delta"),
        F.when(both_single, F.col("s.m.sum_accr") - F.col("p.m.sum_accr")).alias("accr_delta"))


def report_diff_by_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconciliation rows summarised per legal entity, with the ARAP gap."""
    diff = report_reconciliation(spark, data_dir, show_counts=False)
    side = F.col("side")
    arap = nan_to_null("sum_arap")
    return (diff.groupBy("legal_entity")
            .agg(F.count(F.when(side == "primary_only", 1)).alias("primary_only"),
                 F.count(F.when(side == "shadow_only", 1)).alias("shadow_only"),
                 (F.coalesce(F.sum(F.when(side == "primary_only", arap)), F.lit(0.0))
                  - F.coalesce(F.sum(F.when(side == "shadow_only", arap)), F.lit(0.0))).alias("arap_gap")))


def report_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each report row as one comma-separated line in the report's column order."""
    runs = tables.report_runs(spark, data_dir)
    return runs.select("run_id", format_delimited(REPORT_RUN_COLUMNS).alias("line"))


def report_sorted_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The primary run sorted by its three dimensions (nulls last), numbered by position."""
    primary = _run(tables.report_runs(spark, data_dir), "primary")
    ordered = sort_with_position(primary, [F.col(k).asc_nulls_last() for k in KEYS])
    return ordered.select("position", *REPORT_RUN_COLUMNS)


# SQL over views of the input tables, for checking these jobs against an
# independent engine.  DuckDB's IS NOT DISTINCT FROM treats NaN as equal to
# NaN, and its isnan() misses a NaN with the sign bit set, so NaN is tested
# through its text form and excluded from matching explicitly.
REPORT_RECONCILIATION_SQL = """
WITH p AS (SELECT legal_entity, counter_party, tier, max_rating, sum_arap, sum_accr FROM report_runs WHERE run_id = 'primary'),
     s AS (SELECT legal_entity, counter_party, tier, max_rating, sum_arap, sum_accr FROM report_runs WHERE run_id = 'shadow'),
     pc AS (SELECT * FROM p WHERE sum_arap::VARCHAR NOT ILIKE '%nan%' AND sum_accr::VARCHAR NOT ILIKE '%nan%'),
     sc AS (SELECT * FROM s WHERE sum_arap::VARCHAR NOT ILIKE '%nan%' AND sum_accr::VARCHAR NOT ILIKE '%nan%')
SELECT 'primary_only' AS side, * FROM p WHERE NOT EXISTS (
  SELECT 1 FROM sc WHERE p.legal_entity IS NOT DISTINCT FROM sc.legal_entity
   AND p.counter_party IS NOT DISTINCT FROM sc.counter_party AND p.tier IS NOT DISTINCT FROM sc.tier
   AND p.max_rating IS NOT DISTINCT FROM sc.max_rating AND p.sum_arap IS NOT DISTINCT FROM sc.sum_arap
   AND p.sum_accr IS NOT DISTINCT FROM sc.sum_accr AND p.sum_arap::VARCHAR NOT ILIKE '%nan%' AND p.sum_accr::VARCHAR NOT ILIKE '%nan%')
UNION ALL
SELECT 'shadow_only' AS side, * FROM s WHERE NOT EXISTS (
  SELECT 1 FROM pc WHERE s.legal_entity IS NOT DISTINCT FROM pc.legal_entity
   AND s.counter_party IS NOT DISTINCT FROM pc.counter_party AND s.tier IS NOT DISTINCT FROM pc.tier
   AND s.max_rating IS NOT DISTINCT FROM pc.max_rating AND s.sum_arap IS NOT DISTINCT FROM pc.sum_arap
   AND s.sum_accr IS NOT DISTINCT FROM pc.sum_accr AND s.sum_arap::VARCHAR NOT ILIKE '%nan%' AND s.sum_accr::VARCHAR NOT ILIKE '%nan%')
"""

REPORT_RUNS_ROW_COUNTS_SQL = """
SELECT run_id, count(*) AS rows,
       count(DISTINCT (legal_entity, counter_party, tier, max_rating, sum_arap, sum_accr)) AS distinct_rows
FROM report_runs GROUP BY run_id
"""

REPORT_RUNS_STRICT_DIFF_SQL = """
WITH c AS (
  SELECT legal_entity, counter_party, tier, max_rating, sum_arap, sum_accr,
         count(*) FILTER (WHERE run_id = 'primary') AS p, count(*) FILTER (WHERE run_id = 'shadow') AS s
  FROM report_runs WHERE run_id IN ('primary', 'shadow')
  GROUP BY legal_entity, counter_party, tier, max_rating, sum_arap, sum_accr)
SELECT CASE WHEN p > s THEN 'primary_only' ELSE 'shadow_only' END AS side,
       legal_entity, counter_party, tier, max_rating, sum_arap, sum_accr, abs(p - s) AS surplus
FROM c WHERE p <> s
"""

REPORT_KEYED_RECONCILIATION_SQL = """
WITH d AS (SELECT DISTINCT run_id, legal_entity, counter_party, tier, max_rating, sum_arap, sum_accr
           FROM report_runs WHERE run_id IN ('primary', 'shadow')),
k AS (SELECT run_id, legal_entity, counter_party, tier, count(*) AS n, max(max_rating) AS r,
             max(sum_arap) AS a, max(sum_accr) AS c
      FROM d GROUP BY 1, 2, 3, 4),
p AS (SELECT * FROM k WHERE run_id = 'primary'), s AS (SELECT * FROM k WHERE run_id = 'shadow'),
j AS (SELECT coalesce(p.legal_entity, s.legal_entity) AS legal_entity,
             coalesce(p.counter_party, s.counter_party) AS counter_party, coalesce(p.tier, s.tier) AS tier,
             p.n AS pn, s.n AS sn, p.r AS pr, s.r AS sr, p.a AS pa, s.a AS sa, p.c AS pc, s.c AS sc
      FROM p FULL OUTER JOIN s ON p.legal_entity = s.legal_entity AND p.counter_party = s.counter_party
                               AND p.tier = s.tier)
SELECT legal_entity, counter_party, tier,
       CASE WHEN pn > 1 OR sn > 1 THEN 'ambiguous'
            WHEN sn IS NULL THEN 'primary_only'
            WHEN pn IS NULL THEN 'shadow_only'
            WHEN pr IS DISTINCT FROM sr
              OR (isnan(pa) <> isnan(sa)) OR (NOT isnan(pa) AND NOT isnan(sa) AND abs(pa - sa) > 1e-6 * greatest(abs(pa), abs(sa)))
              OR (isnan(pc) <> isnan(sc)) OR (NOT isnan(pc) AND NOT isnan(sc) AND abs(pc - sc) > 1e-6 * greatest(abs(pc), abs(sc)))
            THEN 'differs' ELSE 'match' END AS status,
       CASE WHEN pn = 1 AND sn = 1 THEN sa - pa END AS arap_delta,
       CASE WHEN pn = 1 AND sn = 1 THEN sc - pc END AS accr_delta
FROM j
"""

REPORT_DIFF_BY_ENTITY_SQL = """
WITH d AS (""" + REPORT_RECONCILIATION_SQL + """),
v AS (SELECT side, legal_entity,
             CASE WHEN sum_arap::VARCHAR ILIKE '%nan%' THEN NULL ELSE sum_arap END AS arap FROM d)
SELECT legal_entity, count(*) FILTER (WHERE side = 'primary_only') AS primary_only,
       count(*) FILTER (WHERE side = 'shadow_only') AS shadow_only,
       coalesce(sum(arap) FILTER (WHERE side = 'primary_only'), 0)
         - coalesce(sum(arap) FILTER (WHERE side = 'shadow_only'), 0) AS arap_gap
FROM v GROUP BY legal_entity
"""

RECONCILIATION_SUMMARY_SQL = """
WITH d AS (""" + REPORT_RECONCILIATION_SQL + """)
SELECT (SELECT count(*) FROM report_runs WHERE run_id = 'primary') AS primary_rows,
       (SELECT count(*) FROM report_runs WHERE run_id = 'shadow') AS shadow_rows,
       (SELECT count(*) FROM d WHERE side = 'primary_only') AS primary_only,
       (SELECT count(*) FROM d WHERE side = 'shadow_only') AS shadow_only
"""
