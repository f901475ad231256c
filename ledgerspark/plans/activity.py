"""Looking invoices up, and trailing activity, without reading all invoices each time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.functions.columns import nan_to_null, ts_literal
from ledgerspark.session import work_dir
from ledgerspark.sources import tables
from ledgerspark.sources.search_table import write_search_table

TRAILING_DAYS = 30
DISTINCT_BITS = 14  # about 0.8 % standard error
QUANTILE_SIZE = 1600  # about 0.3 % of the ranks


def invoice_search_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All invoices, stored for lookups by legal entity, counterparty or issue day (see :func:`find_invoices`)."""
    path = f"{out_dir or work_dir(spark, 'invoice_search')}/table"
    invoices = tables.invoices(spark, data_dir)
    write_search_table(invoices, path, {"legal_entity": F.col("legal_entity"), "counter_party": F.col("counter_party"),
                                        "issue_day": F.to_date("issued_at")})
    return spark.read.schema(invoices.schema).parquet(path)


def find_invoices(stored: DataFrame, legal_entity: str | None = None, counter_party: str | None = None,
                  issue_day: dt.date | None = None) -> DataFrame:
    """The stored invoices with exactly these values; each filter reaches the scan, which skips what cannot match."""
    if legal_entity is not None:
        stored = stored.where(F.col("legal_entity") == legal_entity)
    if counter_party is not None:
        stored = stored.where(F.col("counter_party") == counter_party)
    if issue_day is not None:
        moment = lambda day: ts_literal(f"{day} 00:00:00", stored.schema["issued_at"].dataType)
        stored = stored.where((F.col("issued_at") >= moment(issue_day)) & (F.col("issued_at") < moment(issue_day + dt.timedelta(days=1))))
    return stored


def daily_summaries(invoices: DataFrame) -> DataFrame:
    """One small row per legal entity and load day: ``rows``, and sketches of its counterparties and values."""
    return (invoices.where(F.col("legal_entity").isNotNull())
            .groupBy("legal_entity", F.to_date("loaded_at").alias("load_day"))
            .agg(F.count("*").alias("rows"), F.hll_sketch_agg("counter_party", DISTINCT_BITS).alias("counterparties"),
                 F.kll_sketch_agg_double(nan_to_null("value"), QUANTILE_SIZE).alias("amounts")))


def merged_summaries(summaries: DataFrame, keys: list[str]) -> DataFrame:
    """What the summaries say about any set of days together, per ``keys``: rows, estimated counterparties and median value."""
    merged = summaries.groupBy(*keys).agg(F.sum("rows").alias("rows"), F.hll_union_agg("counterparties").alias("counterparties"),
                                          F.kll_merge_agg_double("amounts").alias("amounts"))
    median = F.when(F.kll_sketch_get_n_double("amounts") > 0, F.kll_sketch_get_quantile_double("amounts", F.lit(0.5)))
    return merged.select(*keys, "rows", F.hll_sketch_estimate("counterparties").alias("est_counterparties"), median.alias("median_value"))


def trailing_entity_activity(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows, active counterparties and median value of the last 30 days, per legal entity and load day.

    Invoices are read once, to store the daily summaries; every period is then
    answered from those.
    """
    path = f"{out_dir or work_dir(spark, 'daily_summaries')}/table"
    daily_summaries(tables.invoices(spark, data_dir)).write.parquet(path)
    summaries = spark.read.parquet(path)
    # A day's summary counts on that day and on the 29 after it, as far as those have rows.
    counts_on = F.explode(F.sequence("load_day", F.date_add("load_day", TRAILING_DAYS - 1))).alias("load_day")
    keys = ["legal_entity", "load_day"]
    spread = summaries.select("legal_entity", counts_on, "rows", "counterparties", "amounts")
    return merged_summaries(spread.join(summaries.select(*keys), keys, "left_semi"), keys)
