"""The subtotal report under corrections, from signed changes instead of whole tables.

When a later version of an invoice replaces an earlier one, the earlier is taken
out of every figure and the later put in.  All figures are kept so that they can
be taken out again:

* amounts are added up as exact decimals, so that adding and subtracting one
  leaves no rest; the few that no decimal holds, such as infinite ones, are
  counted by value;
* the highest rating follows from the number of invoices with each rating.

The same totals serve a stream of corrections (``ledgerspark.streaming.corrections``)
and the report as it stood on many dates, which is their running sum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerspark.functions.columns import nan_to_null, ts_literal
from ledgerspark.plans.report import report_from_partials
from ledgerspark.sources import tables

VERSION_COLUMNS = ["legal_entity", "counter_party", "rating", "status", "value"]
TOTAL_KEYS = ["legal_entity", "counter_party", "rating", "beyond"]
TOTAL_MEASURES = ["rows", "arap_rows", "accr_rows", "arap", "accr"]
MONTH_CLOSES = [f"{2024 + month // 12}-{month % 12 + 1:02d}-06 00:00:00" for month in range(1, 13)]


def change_totals(changes: DataFrame, added: Column, period: list[str] | None = None) -> DataFrame:
    """Signed totals of invoice versions that came (``added`` is true) or went (false).

    One row per ``period`` columns, legal entity, counterparty, rating and
    ``beyond``, which holds amounts that a decimal cannot and is null for all
    others.  Versions without a legal entity or counterparty reach no report.
    """
    value = nan_to_null("value")
    amount = F.expr("try_cast(cast(value as string) as decimal(28,10))")
    exact = amount.cast("double") == value
    sign = F.when(added, 1).otherwise(-1)
    signed = lambda column: F.when(added, column).otherwise(-column)
    status = lambda code: F.col("status") == code
    placed = changes.where(F.col("legal_entity").isNotNull() & F.col("counter_party").isNotNull())
    return (placed.withColumns({"sign": sign, "amount": signed(F.when(exact, amount)), "beyond": F.when(~F.coalesce(exact, F.lit(False)), value)})
            .groupBy(*(period or []), *TOTAL_KEYS)
            .agg(F.sum("sign").alias("rows"),
                 *(F.coalesce(F.sum(F.when(status(code), F.col("sign"))), F.lit(0)).alias(f"{code.lower()}_rows") for code in ("ARAP", "ACCR")),
                 *(F.coalesce(F.sum(F.when(status(code), F.col("amount"))), F.lit(0)).cast("decimal(38,10)").alias(code.lower())
                   for code in ("ARAP", "ACCR"))))


def add_totals(totals: DataFrame) -> DataFrame:
    """Totals of several batches added up; what was taken out completely leaves no row."""
    summed = totals.groupBy(*TOTAL_KEYS).agg(*(F.sum(m).cast(totals.schema[m].dataType).alias(m) for m in TOTAL_MEASURES))
    return summed.where(F.col("rows") > 0)


def partials_from_totals(totals: DataFrame, period: list[str] | None = None) -> DataFrame:
    """What :func:`report_from_partials` needs, per ``period``, legal entity and counterparty."""
    def total(code: str) -> Column:
        beyond = F.when(F.col(f"{code}_rows") > 0, F.col("beyond") * F.col(f"{code}_rows"))
        return F.sum(code).cast("double") + F.coalesce(F.sum(beyond), F.lit(0.0))

    return (totals.where(F.col("rows") > 0).groupBy(*(period or []), "legal_entity", "counter_party")
            .agg(total("arap").alias("arap"), total("accr").alias("accr"), F.max("rating").alias("max_rating"),
                 F.sum(F.col("arap_rows") + F.col("accr_rows")).alias("listed_rows"), F.sum("rows").alias("rows")))


def invoice_periods(invoices: DataFrame, closes: list[str]) -> DataFrame:
    """Every version of each invoice that counted at some close, with the closes at which it did.

    A version counts from the first close after it was loaded up to the first
    close after the next version was.  ``first`` and ``after`` number those two
    (from 0); ``after`` is the number of closes for a version that still counts
    at the last one.  Copies of a version collapse.
    """
    loaded = invoices.schema["loaded_at"].dataType
    # How many closes lie at or before a moment is also the number of the first close after it.
    passed = F.size(F.filter(F.array(*(ts_literal(close, loaded) for close in closes)), lambda close: close <= F.col("loaded_at")))
    numbered = invoices.withColumn("first", passed).where(F.col("first") < len(closes))
    columns = [c for c in invoices.columns if c not in ("invoice_id", "loaded_at")]
    # Of the versions that came between two closes, only the last ever counts: the others end where they begin.
    by_invoice = Window.partitionBy("invoice_id").orderBy("loaded_at", *columns)
    ended = numbered.withColumn("after", F.coalesce(F.lead("first").over(by_invoice), F.lit(len(closes))))
    return ended.where(F.col("first") < F.col("after")).select("invoice_id", "first", "after", "loaded_at", *columns)


def report_history(invoices: DataFrame, tiers: DataFrame, closes: list[str], names: list[str]) -> DataFrame:
    """The subtotal report as it stood at each of the ``closes`` (UTC, ascending), named by ``names`` in ``month``.

    At a close, each invoice counts in its latest version loaded strictly
    before.  One pass finds when each version counted; the changes between
    closes are added up per group, and running sums give the totals at every
    close, so the cost does not grow with the number of closes but for the
    reports themselves.
    """
    versions = invoice_periods(invoices.select("invoice_id", "loaded_at", *VERSION_COLUMNS), closes)
    came_and_went = F.array(F.struct(F.col("first").alias("close"), F.lit(True).alias("added")),
                            F.struct(F.col("after").alias("close"), F.lit(False).alias("added")))
    changes = versions.select(*VERSION_COLUMNS, F.explode(came_and_went).alias("change")).select(*VERSION_COLUMNS, "change.*")
    changed = change_totals(changes.where(F.col("close") < len(closes)), F.col("added"), ["close"])
    group = Window.partitionBy(*TOTAL_KEYS).orderBy("close")
    to_date = group.rowsBetween(Window.unboundedPreceding, 0)
    stands = F.sequence("close", F.coalesce(F.lead("close").over(group), F.lit(len(closes))) - 1)
    totals = changed.select(*TOTAL_KEYS, *(F.sum(m).over(to_date).cast(changed.schema[m].dataType).alias(m) for m in TOTAL_MEASURES),
                            stands.alias("stands"))
    # Totals stand until the next change, so they are repeated for the closes in between.
    month = F.element_at(F.array(*map(F.lit, names)), F.col("close") + 1)
    at_closes = totals.where(F.col("rows") > 0).withColumn("close", F.explode("stands")).withColumn("month", month)
    return report_from_partials(partials_from_totals(at_closes, ["month"]), tiers, fixed=["month"])


def month_end_report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The subtotal report at each month-end close of 2024: the sixth of the following month, 00:00 UTC."""
    names = [f"2024-{month:02d}" for month in range(1, 13)]
    return report_history(tables.invoices(spark, data_dir), tables.tiers(spark, data_dir), MONTH_CLOSES, names)


def _month_end_sql(name: str, close: str) -> str:
    return f"""
SELECT '{name}' AS month, coalesce(legal_entity, 'Total') AS legal_entity, coalesce(counter_party, 'Total') AS counter_party,
       coalesce(tier, 'Total') AS tier, max(rating) AS max_rating, sum(arap) AS sum_arap, sum(accr) AS sum_accr
FROM (SELECT legal_entity, counter_party, tier, max(rating) AS rating,
             coalesce(sum(v) FILTER (WHERE status = 'ARAP'), 0) AS arap, coalesce(sum(v) FILTER (WHERE status = 'ACCR'), 0) AS accr
      FROM (SELECT *, CASE WHEN isnan(value) THEN NULL ELSE value END AS v FROM invoices
            WHERE loaded_at < TIMESTAMP '{close}'
            QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY loaded_at DESC) = 1) JOIN tiers USING (counter_party)
      WHERE legal_entity IS NOT NULL AND tier IS NOT NULL
      GROUP BY ALL HAVING count(*) FILTER (WHERE status IN ('ARAP', 'ACCR')) > 0)
GROUP BY GROUPING SETS ((legal_entity, counter_party, tier), (legal_entity, counter_party), (legal_entity, tier), (counter_party, tier),
                        (legal_entity), (counter_party), (tier))"""


# Twelve separate reports, each over the versions that were current at its close.
MONTH_END_REPORT_HISTORY_SQL = "\nUNION ALL".join(
    _month_end_sql(f"2024-{month:02d}", close) for month, close in enumerate(MONTH_CLOSES, 1))
