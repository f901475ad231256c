"""The subtotal report kept current while invoices and their corrections stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerspark.plans.corrections import VERSION_COLUMNS, add_totals, change_totals, partials_from_totals
from ledgerspark.plans.report import report_from_partials
from ledgerspark.streaming.jobs import FILES_PER_BATCH, landed_stream
from ledgerspark.streaming.state import BatchLog, BatchVersionedTable, run_to_completion


def replaced_versions(held: DataFrame, arrived: DataFrame) -> DataFrame:
    """The invoices of which a later version arrived than any held: ``invoice_id``, ``loaded_at``, ``old``, ``new``.

    Both inputs have ``invoice_id``, ``loaded_at`` and ``new``, a version as a
    struct; ``old`` is null for a new invoice.  Copies and versions older than
    the one held change nothing.  All versions of an invoice meet in one sort.
    """
    rows = held.select("invoice_id", "loaded_at", "new", F.lit(False).alias("fresh")).union(
        arrived.select("invoice_id", "loaded_at", "new", F.lit(True).alias("fresh")))
    by_invoice = Window.partitionBy("invoice_id").orderBy("loaded_at", "fresh")
    before = F.last(F.when(~F.col("fresh"), F.struct("loaded_at", "new")), ignorenulls=True).over(
        by_invoice.rowsBetween(Window.unboundedPreceding, -1))
    ordered = rows.select("*", before.alias("before"), F.lead("fresh").over(by_invoice).isNull().alias("last"))
    later = F.col("before").isNull() | (F.col("loaded_at") > F.col("before.loaded_at"))
    return ordered.where(F.col("last") & F.col("fresh") & later).select("invoice_id", "loaded_at", F.col("before.new").alias("old"), "new")


def corrected_subtotal_report(spark: SparkSession, landing_dir: str, out_dir: str, tiers: DataFrame,
                              files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """The subtotal report over the latest version of each invoice, rewritten after every batch.

    A correction takes the version it replaces out of the sums, the highest
    ratings and the subtotals.  The versions that each batch replaced are logged,
    and the next batch is compared with them.  Totals and report are stored as one snapshot per
    batch, so a batch that is repeated after a failure changes nothing, and the
    next run goes on where this one stopped.
    """
    landed = landed_stream(spark, landing_dir, files_per_batch)
    arrived = landed.select("invoice_id", "loaded_at", F.struct(*VERSION_COLUMNS).alias("new"))
    version = arrived.schema["new"].dataType
    replaced = BatchLog(spark, f"{out_dir}/versions", T.StructType([*arrived.schema.fields, T.StructField("old", version)]))

    def signed_totals(batch_id: int) -> DataFrame:
        as_rows = F.array(*(F.struct(F.lit(side == "new").alias("added"), F.col(side).alias("version")) for side in ("old", "new")))
        changes = replaced.read_batch(batch_id).select(F.explode(as_rows).alias("change")).where("change.version is not null")
        return change_totals(changes.select("change.added", "change.version.*"), F.col("added"))

    no_changes = spark.createDataFrame([], T.StructType([T.StructField("added", T.BooleanType()), *version.fields]))
    totals = BatchVersionedTable(spark, f"{out_dir}/totals", add_totals(change_totals(no_changes, F.col("added"))).schema)
    report = BatchVersionedTable(spark, f"{out_dir}/table", report_from_partials(partials_from_totals(totals.latest()), tiers).schema)

    def merge(batch: DataFrame, batch_id: int) -> None:
        replaced.write(batch_id, replaced_versions(replaced.read(before=batch_id), batch))
        totals.commit(batch_id, add_totals(totals.before(batch_id).unionByName(signed_totals(batch_id))))
        report.commit(batch_id, report_from_partials(partials_from_totals(totals.before(batch_id + 1)), tiers))

    run_to_completion(arrived.writeStream.foreachBatch(merge), f"{out_dir}/checkpoint")
    return report.latest()
