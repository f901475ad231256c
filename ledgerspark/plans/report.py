"""The invoice subtotal report and its variants.

The report joins invoices to the counterparty-tier lookup and, per base group
(legal entity, counterparty, tier), sums the value of ARAP rows and of ACCR
rows and takes the maximum rating over rows of any status.  Base groups with
no ARAP or ACCR row are dropped, so their ratings reach no subtotal.  The kept
groups are then rolled up over every non-empty subset of the dimensions, with
``Total`` in each rolled-up dimension and no all-``Total`` row.

Cleaning rules: the join matches counter_party exactly and keeps every tiers
row (a counterparty with two tier rows counts once per row); rows with a null
legal entity, counterparty or tier are dropped; NaN values count as null.

Plan shape, designed for a skewed, very large invoice table:

1. Invoices are pre-aggregated to (invoice-side dimensions, counterparty)
   before the join.  The partial aggregate runs map-side, so a counterparty
   holding a third of all rows is reduced inside each task and never makes a
   hot join or shuffle partition.
2. The tier lookup is reduced to (counterparty, tier, multiplicity).  Joining
   the two aggregates multiplies sums and counts by the multiplicity, which is
   exactly what joining every invoice row to every tier row would give.
3. One ``groupingSets`` aggregate produces all subtotal sets.

Spark chooses the join strategy at run time: with adaptive execution the
lookup side is broadcast only once its measured size is below the threshold,
otherwise both aggregates are shuffled on counter_party.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.functions.columns import nan_to_null
from ledgerspark.operators.projection import rename_columns
from ledgerspark.operators.subtotals import subtotal_labels, subtotal_sets, subtotal_sets_by_parent
from ledgerspark.sources import tables

DIMENSIONS = ["legal_entity", "counter_party", "tier"]

# Output column names of the report file, in order.
REPORT_COLUMNS = ["legal_entity", "counter_party", "tier", "max(rating by counterparty)",
                  "sum(value where status=ARAP)", "sum(value where status=ACCR)"]
SHORT_MEASURES = ["max_rating", "sum_arap", "sum_accr"]


def _invoice_side(invoices: DataFrame, invoice_dims: dict[str, Column]) -> DataFrame:
    """Per (invoice-side dimensions, counterparty): partial measures of the report."""
    status = F.col("status")
    value = nan_to_null("value")
    keys = list(invoice_dims) + ["counter_party"]
    projected = invoices.select(
        *[expr.alias(name) for name, expr in invoice_dims.items()],
        "counter_party", "rating", status.alias("status"), value.alias("value"))
    not_null = F.col("counter_party").isNotNull()
    for name in invoice_dims:
        not_null = not_null & F.col(name).isNotNull()
    return (projected.where(not_null)
            .groupBy(*keys)
            .agg(F.sum(F.when(status == "ARAP", F.col("value"))).alias("arap"),
                 F.sum(F.when(status == "ACCR", F.col("value"))).alias("accr"),
                 F.max("rating").alias("max_rating"),
                 F.count(F.when(status.isin("ARAP", "ACCR"), F.lit(1))).alias("listed_rows"),
                 F.count(F.lit(1)).alias("rows")))


def tier_multiplicity(tiers: DataFrame) -> DataFrame:
    """(counter_party, tier, m): how many lookup rows map the counterparty to the tier."""
    return (tiers.where(F.col("counter_party").isNotNull() & F.col("tier").isNotNull())
            .groupBy("counter_party", "tier")
            .agg(F.count(F.lit(1)).alias("m")))


def entity_partials(invoices: DataFrame) -> DataFrame:
    """Per (legal_entity, counter_party): the partial measures the report is built from.

    Columns: legal_entity, counter_party, arap, accr (null when nothing to
    add), max_rating, listed_rows (ARAP or ACCR rows) and rows.  Partials of
    separate batches merge by adding sums and counts and taking the larger
    maximum, which is how a stream keeps the report current.
    """
    return _invoice_side(invoices, {"legal_entity": F.col("legal_entity")})


def join_partials_to_tiers(partial: DataFrame, tiers: DataFrame, dims: list[str],
                           invoice_dims: list[str]) -> DataFrame:
    """Base groups from invoice-side partials and the tier lookup (see :func:`base_measures`)."""
    joined = partial.join(tier_multiplicity(tiers), "counter_party")
    m = F.col("m")
    measures = [F.col("max_rating"), (F.col("arap") * m).alias("value_arap"),
                (F.col("accr") * m).alias("value_accr"), (F.col("listed_rows") * m).alias("listed_rows"),
                (F.col("rows") * m).alias("rows")]
    if "counter_party" in dims:
        # (invoice-side dims, counter_party, tier) is already unique after the join.
        return joined.select(*dims, *measures)
    scaled = joined.select(*[F.col(d) for d in list(invoice_dims) + ["counter_party", "tier"]], *measures)
    return (scaled.groupBy(*dims)
            .agg(F.max("max_rating").alias("max_rating"), F.sum("value_arap").alias("value_arap"),
                 F.sum("value_accr").alias("value_accr"), F.sum("listed_rows").alias("listed_rows"),
                 F.sum("rows").alias("rows")))


def base_measures(invoices: DataFrame, tiers: DataFrame, dims: list[str] | None = None,
                  derived: dict[str, Column] | None = None) -> DataFrame:
    """All base groups of the report with their measures, before the ARAP/ACCR filter.

    ``dims`` are the base-group dimensions (default legal entity, counterparty,
    tier); ``derived`` adds invoice-side dimensions computed from invoice
    columns (for example an issue month).  Columns: the dimensions,
    ``max_rating``, ``value_arap`` and ``value_accr`` (null-preserving),
    ``listed_rows`` (ARAP or ACCR rows) and ``rows`` (all joined rows).
    """
    dims = list(dims or DIMENSIONS)
    derived = dict(derived or {})
    invoice_dims = {d: F.col(d) for d in dims if d not in ("tier", "counter_party") and d not in derived}
    invoice_dims.update(derived)
    partial = _invoice_side(invoices, invoice_dims)
    return join_partials_to_tiers(partial, tiers, dims, list(invoice_dims))


def report_from_partials(partials: DataFrame, tiers: DataFrame, fixed: list[str] | None = None) -> DataFrame:
    """The report (short measure names) from (legal_entity, counter_party) partials, one for each value of ``fixed``."""
    dims = list(fixed or []) + DIMENSIONS
    base = join_partials_to_tiers(partials, tiers, dims, list(fixed or []) + ["legal_entity"])
    return subtotal_report(_keep_listed(base, dims), DIMENSIONS, fixed=fixed)


def _keep_listed(base: DataFrame, dims: list[str]) -> DataFrame:
    """Base groups with an ARAP or ACCR row, their sums zero-filled (one filter and one projection)."""
    return base.where(F.col("listed_rows") > 0).select(
        *dims, "max_rating", F.coalesce("value_arap", F.lit(0.0)).alias("value_arap"),
        F.coalesce("value_accr", F.lit(0.0)).alias("value_accr"), "listed_rows", "rows")


def kept_base_groups(invoices: DataFrame, tiers: DataFrame, dims: list[str] | None = None,
                     derived: dict[str, Column] | None = None) -> DataFrame:
    """Base groups with at least one ARAP or ACCR row, sums zero-filled."""
    return _keep_listed(base_measures(invoices, tiers, dims, derived), list(dims or DIMENSIONS))


def subtotal_report(kept: DataFrame, dims: list[str], fixed: list[str] | None = None,
                    grouping_id: str | None = None) -> DataFrame:
    """Roll kept base groups up over every non-empty subset of ``dims``.

    Output: ``fixed`` dims, ``dims`` (rolled-up ones read ``Total``), the
    optional grouping id, ``max_rating``, ``sum_arap``, ``sum_accr``.
    """
    fixed = list(fixed or [])
    rolled = subtotal_sets(
        kept, dims,
        [F.max("max_rating").alias("max_rating"), F.sum("value_arap").alias("sum_arap"),
         F.sum("value_accr").alias("sum_accr")],
        fixed=fixed)
    labelled = subtotal_labels(rolled, dims, keep_gid=grouping_id)
    cols = fixed + list(dims) + ([grouping_id] if grouping_id else []) + SHORT_MEASURES
    return labelled.select(*cols)


def invoice_subtotal_report_df(invoices: DataFrame, tiers: DataFrame, short_names: bool = False) -> DataFrame:
    """The report over the given invoices and tiers."""
    report = subtotal_report(kept_base_groups(invoices, tiers), DIMENSIONS)
    if short_names:
        return report
    return report.toDF(*REPORT_COLUMNS)


# --- jobs over a data folder -------------------------------------------------

def invoice_subtotal_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The subtotal report by legal entity, counterparty and tier (report column names)."""
    return invoice_subtotal_report_df(tables.invoices(spark, data_dir), tables.tiers(spark, data_dir))


def report_short_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report with its measure columns renamed to max_rating, sum_arap and sum_accr."""
    long_report = invoice_subtotal_report(spark, data_dir)
    return rename_columns(long_report, dict(zip(REPORT_COLUMNS[3:], SHORT_MEASURES)))


def base_group_status_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept base groups: max rating and zero-filled ARAP/ACCR sums, before subtotals."""
    kept = kept_base_groups(tables.invoices(spark, data_dir), tables.tiers(spark, data_dir))
    return kept.select(*DIMENSIONS, "max_rating", "value_arap", "value_accr")


def dropped_base_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base groups the report drops because none of their rows is ARAP or ACCR.

    ``statuses`` lists each group's distinct non-null statuses in code-point
    order.  It is gathered in the same per-(entity, counterparty) aggregate as
    the other measures; a status set holds at most the distinct spellings,
    never the group's rows, and is combined map-side like the counts.
    """
    inv = tables.invoices(spark, data_dir)
    status = F.col("status")
    partial = (inv.where(F.col("legal_entity").isNotNull() & F.col("counter_party").isNotNull())
               .groupBy("legal_entity", "counter_party")
               .agg(F.max("rating").alias("max_rating"),
                    F.count(F.when(status.isin("ARAP", "ACCR"), F.lit(1))).alias("listed_rows"),
                    F.count(F.lit(1)).alias("rows"),
                    F.collect_set("status").alias("statuses"))
               .where(F.col("listed_rows") == 0))
    return (partial.join(tier_multiplicity(tables.tiers(spark, data_dir)), "counter_party")
            .select(*DIMENSIONS, (F.col("rows") * F.col("m")).alias("rows"), "max_rating",
                    F.array_sort("statuses").alias("statuses")))


def entity_tier_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report with the dimension list reconfigured to legal entity and tier."""
    dims = ["legal_entity", "tier"]
    kept = kept_base_groups(tables.invoices(spark, data_dir), tables.tiers(spark, data_dir), dims)
    return subtotal_report(kept, dims)


def _quarter(ts: Column) -> Column:
    return F.concat(F.lit("Q"), F.quarter(ts).cast("string"))


def _month(ts: Column) -> Column:
    return F.date_format(ts, "yyyy-MM")


def four_dimension_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subtotals over entity, counterparty, tier and issue quarter: 15 grouping sets."""
    dims = DIMENSIONS + ["quarter"]
    kept = kept_base_groups(tables.invoices(spark, data_dir), tables.tiers(spark, data_dir), dims,
                            derived={"quarter": _quarter(F.col("issued_at"))})
    return subtotal_report(kept, dims)


def five_dimension_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subtotals over entity, counterparty, tier, issue quarter and load quarter: 31 sets, each from a smaller one."""
    dims = DIMENSIONS + ["quarter", "load_quarter"]
    kept = kept_base_groups(tables.invoices(spark, data_dir), tables.tiers(spark, data_dir), dims,
                            derived={"quarter": _quarter(F.col("issued_at")), "load_quarter": _quarter(F.col("loaded_at"))})
    rolled = subtotal_sets_by_parent(kept, dims, {"max_rating": "max", "value_arap": "sum", "value_accr": "sum"})
    return subtotal_labels(rolled, dims).toDF(*dims, *SHORT_MEASURES)


def monthly_subtotal_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report computed separately for each issue month; month is never rolled up."""
    dims = ["month"] + DIMENSIONS
    kept = kept_base_groups(tables.invoices(spark, data_dir), tables.tiers(spark, data_dir), dims,
                            derived={"month": _month(F.col("issued_at"))})
    return subtotal_report(kept, DIMENSIONS, fixed=["month"])


def report_with_grouping_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report plus a grouping id telling rolled-up cells from real 'Total' values."""
    kept = kept_base_groups(tables.invoices(spark, data_dir), tables.tiers(spark, data_dir))
    return subtotal_report(kept, DIMENSIONS, grouping_id="grouping_id")


def exact_amount(value: Column) -> Column:
    """A double amount as an exact two-decimal number, rounded half-up.

    The double's shortest decimal text (what it was written as) is parsed, so
    2.675 becomes 2.68 rather than the 2.67 its binary value would give.
    NaN becomes null.
    """
    return nan_to_null(value).cast("string").cast("decimal(20,2)")


def base_group_decimal_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept base groups with exact ARAP/ACCR money sums and joined row counts.

    Sums run in wide decimals (no rounding, no silent overflow; an overflow of
    the 18-digit result raises) and do not depend on summation order.
    """
    inv = tables.invoices(spark, data_dir)
    status = F.col("status")
    amount = exact_amount(F.col("value"))
    partial = (inv.where(F.col("legal_entity").isNotNull() & F.col("counter_party").isNotNull())
               .groupBy("legal_entity", "counter_party")
               .agg(F.sum(F.when(status == "ARAP", amount)).cast("decimal(38,2)").alias("arap"),
                    F.sum(F.when(status == "ACCR", amount)).cast("decimal(38,2)").alias("accr"),
                    F.count(F.when(status.isin("ARAP", "ACCR"), F.lit(1))).alias("listed_rows"),
                    F.count(F.lit(1)).alias("rows")))
    m = F.col("m")
    zero = F.lit(0).cast("decimal(38,2)")
    return (partial.join(tier_multiplicity(tables.tiers(spark, data_dir)), "counter_party")
            .where(F.col("listed_rows") > 0)
            .select(*DIMENSIONS, (F.col("rows") * m).alias("rows"),
                    (F.coalesce("arap", zero) * m).cast("decimal(18,2)").alias("arap"),
                    (F.coalesce("accr", zero) * m).cast("decimal(18,2)").alias("accr")))


# The report as SQL over views named invoices and tiers, for checking the
# DataFrame plan against an independent engine.
INVOICE_SUBTOTAL_REPORT_SQL = """
WITH base AS (
  SELECT i.legal_entity, i.counter_party, t.tier,
         max(i.rating) AS rating,
         coalesce(sum(CASE WHEN isnan(i.value) THEN NULL ELSE i.value END)
                  FILTER (WHERE i.status = 'ARAP'), 0) AS arap,
         coalesce(sum(CASE WHEN isnan(i.value) THEN NULL ELSE i.value END)
                  FILTER (WHERE i.status = 'ACCR'), 0) AS accr
  FROM invoices i JOIN tiers t ON i.counter_party = t.counter_party
  WHERE i.legal_entity IS NOT NULL AND t.tier IS NOT NULL
  GROUP BY i.legal_entity, i.counter_party, t.tier
  HAVING count(*) FILTER (WHERE i.status IN ('ARAP', 'ACCR')) > 0
)
SELECT CASE WHEN grouping(legal_entity) = 1 THEN 'Total' ELSE legal_entity END AS legal_entity,
       CASE WHEN grouping(counter_party) = 1 THEN 'Total' ELSE counter_party END AS counter_party,
       CASE WHEN grouping(tier) = 1 THEN 'Total' ELSE tier END AS tier,
       max(rating) AS "max(rating by counterparty)",
       CAST(sum(arap) AS DOUBLE) AS "sum(value where status=ARAP)",
       CAST(sum(accr) AS DOUBLE) AS "sum(value where status=ACCR)"
FROM base
GROUP BY CUBE (legal_entity, counter_party, tier)
HAVING grouping(legal_entity, counter_party, tier) < 7
"""

BASE_GROUP_STATUS_SUMS_SQL = """
SELECT i.legal_entity, i.counter_party, t.tier,
       max(i.rating) AS max_rating,
       coalesce(sum(CASE WHEN isnan(i.value) THEN NULL ELSE i.value END)
                FILTER (WHERE i.status = 'ARAP'), 0) AS value_arap,
       coalesce(sum(CASE WHEN isnan(i.value) THEN NULL ELSE i.value END)
                FILTER (WHERE i.status = 'ACCR'), 0) AS value_accr
FROM invoices i JOIN tiers t ON i.counter_party = t.counter_party
WHERE i.legal_entity IS NOT NULL AND t.tier IS NOT NULL
GROUP BY i.legal_entity, i.counter_party, t.tier
HAVING count(*) FILTER (WHERE i.status IN ('ARAP', 'ACCR')) > 0
"""

BASE_GROUP_DECIMAL_SUMS_SQL = """
SELECT i.legal_entity, i.counter_party, t.tier, count(*) AS rows,
       CAST(coalesce(sum(CAST(CAST(CASE WHEN isnan(i.value) THEN NULL ELSE i.value END AS VARCHAR)
                              AS DECIMAL(20,2))) FILTER (WHERE i.status = 'ARAP'), 0) AS DECIMAL(18,2)) AS arap,
       CAST(coalesce(sum(CAST(CAST(CASE WHEN isnan(i.value) THEN NULL ELSE i.value END AS VARCHAR)
                              AS DECIMAL(20,2))) FILTER (WHERE i.status = 'ACCR'), 0) AS DECIMAL(18,2)) AS accr
FROM invoices i JOIN tiers t ON i.counter_party = t.counter_party
WHERE i.legal_entity IS NOT NULL AND t.tier IS NOT NULL
GROUP BY i.legal_entity, i.counter_party, t.tier
HAVING count(*) FILTER (WHERE i.status IN ('ARAP', 'ACCR')) > 0
"""

DROPPED_BASE_GROUPS_SQL = """
SELECT i.legal_entity, i.counter_party, t.tier, count(*) AS rows, max(i.rating) AS max_rating,
       coalesce(list_sort(list_distinct(list(i.status) FILTER (WHERE i.status IS NOT NULL))), []::VARCHAR[])
         AS statuses
FROM invoices i JOIN tiers t ON i.counter_party = t.counter_party
WHERE i.legal_entity IS NOT NULL AND t.tier IS NOT NULL
GROUP BY i.legal_entity, i.counter_party, t.tier
HAVING count(*) FILTER (WHERE i.status IN ('ARAP', 'ACCR')) = 0
"""


def _report_sql(dims: list[str], derived: dict[str, str], fixed: list[str] = ()) -> str:
    """SQL for the report with the given base dimensions (DuckDB dialect), for checks."""
    inv_cols = ", ".join(f"{expr} AS {name}" for name, expr in derived.items())
    inv_select = "i.*" + (f", {inv_cols}" if inv_cols else "")
    base_dims = list(fixed) + list(dims)
    dim_sql = ", ".join(base_dims)
    not_null = " AND ".join(f"{d} IS NOT NULL" for d in base_dims)
    rolled = ", ".join(dims)
    labels = ", ".join(f"CASE WHEN grouping({d}) = 1 THEN 'Total' ELSE {d} END AS {d}" for d in dims)
    full = (1 << len(dims)) - 1
    fixed_sel = "".join(f"{d}, " for d in fixed)
    group_by = (f"GROUP BY {', '.join(fixed)}, CUBE ({rolled})" if fixed else f"GROUP BY CUBE ({rolled})")
    return f"""
WITH inv AS (SELECT {inv_select} FROM invoices i),
j AS (SELECT inv.*, t.tier FROM inv JOIN tiers t ON inv.counter_party = t.counter_party),
base AS (
  SELECT {dim_sql}, max(rating) AS rating,
         coalesce(sum(CASE WHEN isnan(value) THEN NULL ELSE value END) FILTER (WHERE status = 'ARAP'), 0) AS arap,
         coalesce(sum(CASE WHEN isnan(value) THEN NULL ELSE value END) FILTER (WHERE status = 'ACCR'), 0) AS accr
  FROM j WHERE {not_null} AND counter_party IS NOT NULL
  GROUP BY {dim_sql}
  HAVING count(*) FILTER (WHERE status IN ('ARAP', 'ACCR')) > 0)
SELECT {fixed_sel}{labels}, max(rating) AS max_rating, CAST(sum(arap) AS DOUBLE) AS sum_arap,
       CAST(sum(accr) AS DOUBLE) AS sum_accr
FROM base {group_by}
HAVING grouping({rolled}) < {full}
"""


ENTITY_TIER_SUBTOTALS_SQL = _report_sql(["legal_entity", "tier"], {})
FOUR_DIMENSION_SUBTOTALS_SQL = _report_sql(
    ["legal_entity", "counter_party", "tier", "quarter"], {"quarter": "'Q' || CAST(quarter(i.issued_at) AS VARCHAR)"})
FIVE_DIMENSION_SUBTOTALS_SQL = _report_sql(
    ["legal_entity", "counter_party", "tier", "quarter", "load_quarter"],
    {"quarter": "'Q' || CAST(quarter(i.issued_at) AS VARCHAR)", "load_quarter": "'Q' || CAST(quarter(i.loaded_at) AS VARCHAR)"})
MONTHLY_SUBTOTAL_REPORT_SQL = _report_sql(
    ["legal_entity", "counter_party", "tier"], {"month": "strftime(i.issued_at, '%Y-%m')"}, fixed=["month"])

REPORT_WITH_GROUPING_ID_SQL = """
WITH base AS (
  SELECT i.legal_entity, i.counter_party, t.tier, max(i.rating) AS rating,
         coalesce(sum(CASE WHEN isnan(i.value) THEN NULL ELSE i.value END) FILTER (WHERE i.status = 'ARAP'), 0) AS arap,
         coalesce(sum(CASE WHEN isnan(i.value) THEN NULL ELSE i.value END) FILTER (WHERE i.status = 'ACCR'), 0) AS accr
  FROM invoices i JOIN tiers t ON i.counter_party = t.counter_party
  WHERE i.legal_entity IS NOT NULL AND t.tier IS NOT NULL
  GROUP BY 1, 2, 3
  HAVING count(*) FILTER (WHERE i.status IN ('ARAP', 'ACCR')) > 0)
SELECT CASE WHEN grouping(legal_entity) = 1 THEN 'Total' ELSE legal_entity END AS legal_entity,
       CASE WHEN grouping(counter_party) = 1 THEN 'Total' ELSE counter_party END AS counter_party,
       CASE WHEN grouping(tier) = 1 THEN 'Total' ELSE tier END AS tier,
       CAST(grouping(legal_entity, counter_party, tier) AS INTEGER) AS grouping_id,
       max(rating) AS max_rating, CAST(sum(arap) AS DOUBLE) AS sum_arap, CAST(sum(accr) AS DOUBLE) AS sum_accr
FROM base GROUP BY CUBE (legal_entity, counter_party, tier)
HAVING grouping(legal_entity, counter_party, tier) < 7
"""
