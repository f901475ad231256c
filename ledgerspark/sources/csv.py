"""CSV sources and sinks.

Readers never set ``lineSep``: left unset, Spark's line reader accepts LF,
CRLF and bare CR, even mixed in one file, whereas a fixed separator silently
merges every record of a file that uses another one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COPY_BUFFER = 4 * 1024 * 1024


def read_csv_inferred(spark: SparkSession, path: str, **options) -> DataFrame:
    """A headed CSV read with names from the header and types inferred from values.

    Type inference costs an extra pass over the data; prefer
    :func:`read_csv_typed` for production loads.
    """
    opts = {"header": "true", "inferSchema": "true", "escape": '"'}
    opts.update(options)
    return spark.read.options(**opts).csv(path)


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType,
                   mode: str = "FAILFAST", **options) -> DataFrame:
    """A headed CSV read against a fixed schema, bound by position.

    The header line is skipped, fields are cast to the schema's types, and in
    ``FAILFAST`` mode a record with too few or too many fields or a value that
    does not parse raises when the data is read.
    """
    opts = {"header": "true", "escape": '"', "mode": mode, "enforceSchema": "true"}
    opts.update(options)
    return spark.read.schema(schema).options(**opts).csv(path)


# Writer options that keep text exact: leading and trailing white space,
# embedded line breaks and quotes survive, null is written as an empty
# unquoted field and the empty string as a quoted empty field ``""``.
EXACT_CSV_WRITE = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Spark's reader maps both an unquoted empty field and a quoted ``""`` to its
# null value.  Reading quoted empties as a private marker first, then turning
# the marker back into the empty string, keeps the two apart.
EMPTY_MARKER = "\u0001empty\u0001"

EXACT_CSV_READ = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": EMPTY_MARKER,
    "nullValue": "",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "mode": "FAILFAST",
}


def write_csv_sharded(df: DataFrame, path: str, mode: str = "overwrite", **options) -> None:
    """Write a folder of CSV part files, one per partition, each with its header.

    Fields are quoted where needed, so that commas, quotes, line breaks and
    white space read back unchanged with :func:`read_csv_exact`.
    """
    opts = dict(EXACT_CSV_WRITE)
    opts.update(options)
    df.write.mode(mode).options(**opts).csv(path)


def read_csv_exact(spark: SparkSession, path: str, schema: T.StructType, **options) -> DataFrame:
    """Read back a folder written by :func:`write_csv_sharded` with its schema."""
    opts = dict(EXACT_CSV_READ)
    opts.update(options)
    df = spark.read.schema(schema).options(**opts).csv(path)
    fixed = {f.name: F.when(F.col(f.name) == EMPTY_MARKER, F.lit("")).otherwise(F.col(f.name))
             for f in schema.fields if isinstance(f.dataType, T.StringType)}
    return df.withColumns(fixed) if fixed else df


def join_files(spark: SparkSession, folder: str, target: str, header: bytes = b"") -> None:
    """Write ``header`` and then the part files of ``folder``, in order, to the new file ``target``.

    Only one writer can fill a file, so the bytes pass through here as a stream, never as a whole.
    """
    hadoop, io = spark._jvm.org.apache.hadoop.fs, spark._jvm.org.apache.hadoop.io.IOUtils
    parts = hadoop.Path(folder)
    files = parts.getFileSystem(spark._jsc.hadoopConfiguration())
    names = sorted(status.getPath().getName() for status in files.listStatus(parts) if status.getPath().getName().startswith("part-"))
    out = files.create(hadoop.Path(target), False)
    try:
        out.write(header)
        for name in names:
            part = files.open(hadoop.Path(parts, name))
            try:
                io.copyBytes(part, out, COPY_BUFFER, False)
            finally:
                part.close()
    finally:
        out.close()


def _only_part(fs, folder):
    """The path of the one part file in ``folder``."""
    found = [status.getPath() for status in fs.listStatus(folder) if status.getPath().getName().startswith("part-")]
    if len(found) != 1:
        raise RuntimeError(f"expected one CSV part file under {folder}, found {len(found)}")
    return found[0]


def write_csv_single(df: DataFrame, path: str, mode: str = "overwrite", **options) -> str:
    """Write exactly one CSV file with a header line first and no index column.

    The rows are written by many tasks, whose parts are then joined, so no task
    holds or writes all of them; the returned path is that single part file.
    Use it for hand-over files such as a finished report.
    """
    opts = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false"}
    opts.update(options)
    spark = df.sparkSession
    hadoop = spark._jvm.org.apache.hadoop.fs
    folder = hadoop.Path(path)
    fs = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if mode == "ignore" and fs.exists(folder):
        return _only_part(fs, folder).toString()
    # A table without rows gives the header line, in a folder that is new or emptied as ``mode`` says.
    df.limit(0).write.mode(mode).options(**opts).csv(path)
    single, rows, joined = _only_part(fs, folder), f"{path}/_rows", f"{path}/_joined"
    first = fs.open(single)
    try:
        header = bytes(first.readAllBytes())
    finally:
        first.close()
    # Until the file is complete, the folder shows none.
    fs.delete(single, False)
    df.write.options(**opts | {"header": "false"}).csv(rows)
    join_files(spark, rows, joined, header)
    fs.rename(hadoop.Path(joined), single)
    fs.delete(hadoop.Path(rows), True)
    return single.toString()
