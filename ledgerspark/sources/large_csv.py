"""One CSV file of any size, with line breaks inside quoted fields, written and read by many tasks.

A file can only be read in pieces if each piece knows whether it starts inside a
quoted field.  That follows from the number of quotes in all pieces before it:
if it is odd, a field is still open.  So a first pass counts lines and quotes per
piece, running sums over the pieces give the state at the start of each, and a
second pass puts the lines of every record together again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerspark.sources.csv import EMPTY_MARKER, EXACT_CSV_READ, EXACT_CSV_WRITE, join_files


def write_csv_file(df: DataFrame, folder: str, order: list[Column | str]) -> str:
    """Write ``df`` in the given order as one CSV file with a header; returns its path.

    The rows are sorted and written in parallel as parts, whose bytes are then
    joined to ``data.csv`` as a stream, so no worker holds or writes all rows.
    Lines end with a line feed; null is an empty field, the empty text a pair
    of quotes.
    """
    spark, options = df.sparkSession, {k: v for k, v in EXACT_CSV_WRITE.items() if k != "header"}
    rows = df.orderBy(*order).select(F.to_csv(F.struct(*df.columns), options).alias("value"))
    rows.write.option("lineSep", "\n").text(f"{folder}/parts")
    join_files(spark, f"{folder}/parts", f"{folder}/data.csv", (",".join(df.columns) + "\n").encode())
    return f"{folder}/data.csv"


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a file: ``piece`` (where the piece read by one task starts), ``at`` (ascending within it), ``text``, ``quotes``."""
    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.select(F.col("_metadata.file_block_start").alias("piece"), F.monotonically_increasing_id().alias("at"),
                        F.col("value").alias("text"), (F.length("value") - F.length(F.translate("value", '"', ""))).alias("quotes"))


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of one CSV file: ``first_line`` (from 1) and ``record``, the text of all of its lines.

    Every line feed ends a line, also inside quotes.  The result does not depend
    on where Spark cuts the file.
    """
    lines = _lines(spark, path)
    sizes = lines.groupBy("piece").agg(F.count("*").alias("lines"), F.sum("quotes").alias("quotes"))
    # One row per piece of the file, so one task can add them up.
    before = Window.orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("piece", F.coalesce(F.sum("lines").over(before), F.lit(0)).alias("lines_before"),
                          (F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2).alias("open_before"))

    in_piece = Window.partitionBy("piece").orderBy("at")
    so_far = in_piece.rowsBetween(Window.unboundedPreceding, 0)
    placed = lines.join(starts, "piece").select(
        "piece", "text", "quotes", (F.col("lines_before") + F.row_number().over(in_piece)).alias("line"),
        ((F.col("open_before") + F.sum("quotes").over(so_far) - F.col("quotes")) % 2 == 0).alias("starts"), "at")
    # Lines that go on with a record of an earlier piece have no start here.
    placed = placed.withColumn("first_line", F.max(F.when(F.col("starts"), F.col("line"))).over(so_far))

    def join_lines(rows: DataFrame, keys: list[str]) -> DataFrame:
        in_order = F.array_sort(F.collect_list(F.struct("line", "text")))
        return rows.groupBy(*keys).agg(F.array_join(F.transform(in_order, lambda row: row["text"]), "\n").alias("record"),
                                       F.sum("quotes").alias("quotes"), F.min("line").alias("line"))

    found = join_lines(placed, ["piece", "first_line"])
    whole = F.col("first_line").isNotNull() & (F.col("quotes") % 2 == 0)
    # Each piece has at most one record that began before it and one that goes on after it.
    cut = found.where(~whole).select("line", F.last("first_line", ignorenulls=True).over(
        Window.orderBy("line").rowsBetween(Window.unboundedPreceding, 0)).alias("first_line"), F.col("record").alias("text"), "quotes")
    return found.where(whole).select("first_line", "record").unionByName(join_lines(cut, ["first_line"]).select("first_line", "record"))


def read_csv_file(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of one CSV file with a header, read by many tasks: ``first_line`` and the columns of ``schema``.

    Reads what :func:`write_csv_file` wrote, text unchanged.  A record that does
    not fit the schema fails the job.
    """
    records = csv_records(spark, path).where(F.col("first_line") > 1)
    options = {k: v for k, v in EXACT_CSV_READ.items() if k != "header"}
    parsed = records.select("first_line", F.from_csv("record", schema.simpleString()[len("struct<"):-1].replace(":", " "), options).alias("row"))
    text = lambda name: F.when(F.col(f"row.{name}") == EMPTY_MARKER, "").otherwise(F.col(f"row.{name}"))
    return parsed.select("first_line", *(text(f.name).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f"row.{f.name}")
                                         for f in schema.fields))
