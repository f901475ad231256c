"""Trailing activity from stored summaries, and lookups that skip most of a table."""

from __future__ import annotations

import datetime as dt
import glob
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerspark.plans import activity
from ledgerspark.sources import search_table, tables


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_trailing_activity_stays_within_its_errors(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    by_entity = defaultdict(list)
    for row in tables.invoices(spark, data_dir).where("legal_entity is not null").collect():
        by_entity[row.legal_entity].append((row.loaded_at.date(), row.counter_party, row.value))
    found = activity.trailing_entity_activity(spark, data_dir).collect()
    assert Counter((r.legal_entity, r.load_day) for r in found) == Counter({(e, day) for e, rows in by_entity.items() for day, _, _ in rows})
    for row in found:
        period = [r for r in by_entity[row.legal_entity] if row.load_day - dt.timedelta(days=30) < r[0] <= row.load_day]
        parties = len({party for _, party, _ in period if party is not None})
        values = [value for _, _, value in period if value is not None and value == value]
        assert row.rows == len(period)
        assert abs(row.est_counterparties - parties) <= (2 if parties < 40 else 0.05 * parties)
        if values:
            assert row.median_value in values
            assert sum(v < row.median_value for v in values) <= 0.51 * len(values)
            assert sum(v <= row.median_value for v in values) >= 0.49 * len(values)
        else:
            assert row.median_value is None


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_search_table_keeps_all_rows_and_lookups_find_theirs(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    invoices, stored = tables.invoices(spark, data_dir), activity.invoice_search_table(spark, data_dir)
    rows = lambda df: Counter(repr(tuple(r)) for r in df.collect())
    assert stored.columns == invoices.columns and rows(stored) == rows(invoices)
    one = invoices.where("legal_entity is not null and counter_party is not null").first()
    for name, value, same in [("legal_entity", one.legal_entity, F.col("legal_entity") == one.legal_entity),
                              ("counter_party", one.counter_party, F.col("counter_party") == one.counter_party),
                              ("issue_day", one.issued_at.date(), F.to_date("issued_at") == F.lit(one.issued_at.date()))]:
        assert rows(activity.find_invoices(stored, **{name: value})) == rows(invoices.where(same))


def test_lookups_skip_most_of_a_large_table(spark, scratch):
    # A million made-up rows; entity 0 has over half of them and one counterparty a tenth.
    rows = spark.range(1_000_000).select(
        F.floor(14 * F.pow(F.rand(1), 4)).cast("string").alias("entity"),
        F.when(F.rand(2) < 0.1, "hot").otherwise(F.floor(20_000 * F.pow(F.rand(3), 2)).cast("string")).alias("party"),
        F.floor(366 * F.rand(4)).cast("int").alias("day"))
    search_table.write_search_table(rows, f"{scratch}/table", {name: F.col(name) for name in rows.columns})
    groups = []
    for path in glob.glob(f"{scratch}/table/*.parquet"):
        meta = pq.ParquetFile(path).metadata
        for group in (meta.row_group(i) for i in range(meta.num_row_groups)):
            stats = [group.column(i).statistics for i in range(3)]
            groups.append((group.num_rows, [(s.min, s.max) for s in stats]))
    assert sum(n for n, _ in groups) == 1_000_000
    written = spark.read.parquet(f"{scratch}/table")
    for column, name in enumerate(rows.columns):
        for value, matches in written.groupBy(name).count().collect():
            if matches < 200_000:
                read = sum(n for n, ranges in groups if ranges[column][0] <= value <= ranges[column][1])
                assert read < 500_000, (name, value, read)
