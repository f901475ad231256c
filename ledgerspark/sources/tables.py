"""Reading the input tables of a data folder.

A data folder holds one Parquet table per name (``invoices.parquet``,
``tiers.parquet``, ...).  Reads are lazy: Catalyst prunes the columns a query
does not use and pushes its filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

INVOICE_COLUMNS = ["invoice_id", "legal_entity", "counter_party", "rating", "status",
                   "value", "issued_at", "loaded_at", "memo"]

INVOICE_SCHEMA = T.StructType([
    T.StructField("invoice_id", T.StringType()),
    T.StructField("legal_entity", T.StringType()),
    T.StructField("counter_party", T.StringType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("issued_at", T.TimestampType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("memo", T.StringType()),
])

TIER_SCHEMA = T.StructType([
    T.StructField("counter_party", T.StringType()),
    T.StructField("tier", T.StringType()),
])

REPORT_RUN_COLUMNS = ["legal_entity", "counter_party", "tier", "max_rating", "sum_arap", "sum_accr"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table of ``data_dir`` by name."""
    return spark.read.parquet(table_path(data_dir, name))


def invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "invoices")


def tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tiers")


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_lines")


def report_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "report_runs")
