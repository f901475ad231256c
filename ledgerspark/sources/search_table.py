"""A Parquet table laid out so that lookups by any one of several columns skip most of it.

Each column's values are numbered by their place in its distribution, and the
bits of these numbers are interleaved to one key.  Rows sorted by it lie close
together if they are close in every column, so each file covers a narrow range
of all of them, and Spark passes over the files and row groups whose statistics
rule a value out.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 6  # of each column's place that go into the key
SAMPLE_ROWS = 100_000  # rows that the distributions are estimated from; only the layout depends on them
ROWS_PER_FILE = 1_000_000
LEAST_FILES = 256  # for tables of a million rows and more; smaller ones get a file for each 4,096 rows


def _borders(df: DataFrame, columns: dict[str, Column], rows: int) -> dict[str, list]:
    """For each column, values that cut its rows into equal parts."""
    sample = df.select(*(value.alias(name) for name, value in columns.items())).sample(min(1.0, SAMPLE_ROWS / max(rows, 1)), seed=7)
    # The share is drawn by chance; the limit only guards the driver.
    found, parts = sample.limit(2 * SAMPLE_ROWS).toArrow(), 1 << BITS
    borders = {}
    for name in columns:
        values = sorted(found[name].drop_null().to_pylist())
        borders[name] = [values[len(values) * part // parts] for part in range(1, parts)] if values else []
    return borders


def interleaved_key(places: list[Column], bits: int = BITS) -> Column:
    """The bits of several numbers in turn, highest first."""
    single = [F.shiftright(place, bit).bitwiseAND(1) for bit in range(bits - 1, -1, -1) for place in places]
    return reduce(lambda key, bit: F.shiftleft(key, 1).bitwiseOR(bit), single)


def write_search_table(df: DataFrame, path: str, columns: dict[str, Column]) -> None:
    """Write all rows of ``df`` for fast lookups by each of ``columns`` (a name and what to look up by).

    Nulls are stored like all other rows.  Values that hold many rows are spread
    over several files, so none grows with a frequent value.
    """
    rows = df.count()
    borders = _borders(df, columns, rows)

    def place(name: str) -> Column:
        if not borders[name]:
            return F.lit(0)
        reached = F.filter(F.array(*map(F.lit, borders[name])), lambda border: border <= columns[name])
        return F.coalesce(F.size(reached), F.lit(0))

    files = max(rows // ROWS_PER_FILE, min(LEAST_FILES, rows // 4096)) + 1
    key, spread = interleaved_key([place(name) for name in columns]), F.xxhash64(*df.columns)
    keyed = df.withColumns({"__key": key, "__spread": spread})
    keyed.repartitionByRange(files, "__key", "__spread").sortWithinPartitions("__key").drop("__key", "__spread").write.parquet(path)
