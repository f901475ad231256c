"""WARC archives of captured pages and an ordered index of the captures.

Archives are plain WARC 1.1 files.  Spark writes and reads them itself, so they
can lie on any storage it knows, and large files are read in pieces.  A payload
that was captured before is written as a revisit record, without the payload.

The index lists captures by URL key, then time, across all archives.  Every
archive yields a sorted run; the runs are cut at common key borders, and each
key range is merged with a loser tree.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.operators.joins import bounded_broadcast
from ledgerspark.session import stored, work_dir

CRLF = "\r\n"
END = CRLF * 2  # ends a block of headers, and a record
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "urn:page:"
INDEX = ("url_key string, captured_at string, page_id long, payload_bytes long, payload_digest string, "
         "record_type string, refers_to long, archive string")


def sha1_base32(payload: Column) -> Column:
    """The SHA-1 of a string's UTF-8 bytes in upper-case base32, as WARC digests are written."""
    digits = F.sha1(payload.cast("binary"))
    eighths = [F.lpad(F.conv(F.substring(digits, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*eighths), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def url_key(url: Column) -> Column:
    """A URL's sort key: host names from the top domain down, then path and query; no scheme, port or fragment."""
    parts = r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)(?::[0-9]*)?([^#]*)"
    host = F.regexp_replace(F.lower(F.regexp_extract(url, parts, 1)), r"^www\d*\.", "")
    return F.coalesce(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), F.regexp_extract(url, parts, 2)), F.lit(")"))


def write_archives(pages: DataFrame, path: str, least_revisit_bytes: int = 0) -> str:
    """Write one record per row of ``pages`` under ``path`` and return the id of this set of archives.

    ``pages`` has ``page_id``, ``url``, ``html`` and ``captured_at`` (text such
    as 2024-01-31T00:00:00Z); a null page is an empty one, and other columns
    are left out.  Of records with equal payloads of at least
    ``least_revisit_bytes`` bytes the one with the smallest ``page_id`` holds
    the payload, as does every row that repeats that id; the others refer to it.
    """
    archive_id = str(uuid.uuid4())
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", "captured_at", payload.alias("payload"), sha1_base32(payload).alias("digest"))
    originals = (pages.where(F.octet_length("payload") >= least_revisit_bytes).groupBy("digest")
                 .agg(F.min("page_id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n"))
    pages = pages.join(bounded_broadcast(stored(originals, "repeated_payloads"), 500_000), "digest", "left")
    revisit = (F.col("original") != F.col("page_id")) & (F.octet_length("payload") >= least_revisit_bytes)
    revisit = F.coalesce(revisit, F.lit(False))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "),
                    F.octet_length("payload"), F.lit(END))
    block = F.concat(http, F.when(~revisit, F.col("payload")).otherwise(F.lit("")))
    one_line = F.regexp_replace(F.regexp_replace(F.coalesce("url", F.lit("")), "\r", "%0D"), "\n", "%0A")
    headers = {
        "WARC-Type": F.when(revisit, F.lit("revisit")).otherwise(F.lit("response")),
        "WARC-Record-ID": F.concat(F.lit(f"<{RECORD_ID}"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">")),
        "WARC-Target-URI": one_line,
        "WARC-Date": F.coalesce("captured_at", F.lit("1970-01-01T00:00:00Z")),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("digest")),
        "WARC-Profile": F.when(revisit, F.lit(REVISIT_PROFILE)),
        "WARC-Refers-To": F.when(revisit, F.concat(F.lit(f"<{RECORD_ID}"), F.col("original"), F.lit(">"))),
        "Content-Type": F.lit("application/http;msgtype=response"),
        "Content-Length": F.octet_length(block),
    }
    lines = [F.concat(F.lit(f"{name}: "), value, F.lit(CRLF)) for name, value in headers.items()]
    record = F.concat(F.lit(_record_start(archive_id)), F.concat_ws("", *lines), F.lit(CRLF), block)  # concat_ws skips nulls
    pages.select(record.alias("value")).write.option("lineSep", END).text(path)
    return archive_id


def _record_start(archive_id: str) -> str:
    """How every record of a set of archives begins.

    It holds the set's random id, so no payload contains it, not even a page
    that quotes a WARC file; a reader can split files at it.
    """
    return f"WARC/1.1{CRLF}WARC-Warcinfo-ID: <urn:uuid:{archive_id}>{CRLF}"


def read_captures(spark: SparkSession, path: str, archive_id: str) -> DataFrame:
    """The captures in archives of :func:`write_archives`, with sizes and digests of the full payloads.

    Those of a response come from the payload as read, those of a revisit from
    its headers.  Columns as in ``INDEX``.
    """
    records = spark.read.option("lineSep", _record_start(archive_id)).text(path)
    records = records.select("value", F.col("_metadata.file_name").alias("archive")).where("value != ''")

    def after(text: Column) -> Column:
        return F.substring(text, F.instr(text, END) + len(END), F.length(text))

    def fields(text: Column) -> Column:
        return F.str_to_map(F.substring_index(text, END, 1), F.lit(CRLF), F.lit(": "))

    block = after(F.col("value"))
    records = records.select("archive", fields(F.col("value")).alias("warc"), F.substring(block, 1, F.length(block) - len(END)).alias("block"))
    # Reading the block's own end needs the last header line's line break, so the two parts overlap in it.
    records = records.select("archive", "warc", fields(F.col("block")).alias("http"), after(F.col("block")).alias("payload"))
    is_revisit = F.col("warc")["WARC-Type"] == "revisit"
    page_id = lambda name: F.regexp_extract(F.col("warc")[name], f"<{RECORD_ID}(.*)>", 1)
    number = lambda text: F.when(text != "", text).cast("long")
    return records.select(
        url_key(F.col("warc")["WARC-Target-URI"]).alias("url_key"), F.col("warc")["WARC-Date"].alias("captured_at"),
        number(page_id("WARC-Record-ID")).alias("page_id"),
        F.when(is_revisit, F.col("http")["Content-Length"].cast("long")).otherwise(F.octet_length("payload")).cast("long").alias("payload_bytes"),
        F.when(is_revisit, F.substring_index(F.col("warc")["WARC-Payload-Digest"], ":", -1)).otherwise(sha1_base32(F.col("payload"))).alias("payload_digest"),
        F.col("warc")["WARC-Type"].alias("record_type"), number(page_id("WARC-Refers-To")).alias("refers_to"), "archive")


class LoserTree:
    """Merges sorted runs into one.

    Each inner node keeps the run that lost there, so replacing the winner
    takes one comparison per level.
    """

    def __init__(self, runs: Iterable[Iterable]):
        self.runs = [iter(run) for run in runs]
        self.heads = [self._next(run) for run in range(len(self.runs))]
        self.losers: list[int | None] = [None] * len(self.runs)
        for run in range(len(self.runs)):
            self._play(run)

    def _next(self, run: int) -> tuple:
        for item in self.runs[run]:
            return 0, item
        return (1,)  # after every item

    def _play(self, run: int) -> None:
        """Send a run up from its leaf; the first to reach an empty node waits there."""
        node = (run + len(self.runs)) // 2
        while node:
            waiting = self.losers[node]
            if waiting is None:
                self.losers[node] = run
                return
            if self.heads[waiting] < self.heads[run]:
                self.losers[node], run = run, waiting
            node //= 2
        self.winner = run

    def __iter__(self) -> Iterator:
        while self.runs and self.heads[self.winner][0] == 0:
            run = self.winner
            yield self.heads[run][1]
            self.heads[run] = self._next(run)
            self._play(run)


def merge_index(captures: DataFrame) -> DataFrame:
    """All captures ordered by URL key, then time, then page.

    Range partitioning cuts the sorted runs at the same borders everywhere; a
    key with very many captures is cut by time, so a task holds the index
    entries of one range only.
    """
    order = ["url_key", "captured_at", "page_id"]

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(list(batches), None) if (batches := [b for b in batches if b.num_rows]) else None
        if rows is None:
            return
        page_ids = pc.fill_null(rows.column("page_id"), -2 ** 63)
        keys = list(zip(rows.column("url_key").to_pylist(), rows.column("captured_at").to_pylist(), page_ids.to_pylist(), range(rows.num_rows)))
        runs: dict[str, list] = {}
        for archive, key in zip(rows.column("archive").to_pylist(), keys):
            runs.setdefault(archive, []).append(key)
        # A fetch may deliver a run in several sorted stretches; sorting joins those.
        merged = LoserTree(sorted(run) for run in runs.values())
        yield from rows.take(np.fromiter((key[-1] for key in merged), np.int64, rows.num_rows)).to_batches()

    runs = stored(captures.sortWithinPartitions("archive", *order), "capture_runs")
    return runs.repartitionByRange(*order).mapInArrow(merge, INDEX)


def archive_and_index(pages: DataFrame) -> DataFrame:
    """Write ``pages`` to archives in the shared work area, read them back and return the merged index."""
    spark = pages.sparkSession
    path = f"{work_dir(spark, 'archives')}/warc"
    archive_id = write_archives(pages, path)
    return merge_index(read_captures(spark, path, archive_id))
