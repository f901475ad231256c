"""The report under corrections: streamed batch by batch, and as it stood at several dates.

The invoices are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from ledgerspark.plans import corrections, quality
from ledgerspark.plans.report import invoice_subtotal_report_df
from ledgerspark.sources import tables
from ledgerspark.streaming.corrections import corrected_subtotal_report, replaced_versions

from .helpers import assert_same_rows, duck

SCHEMA = ("invoice_id string, legal_entity string, counter_party string, rating int, status string, "
          "value double, issued_at timestamp_ntz, loaded_at timestamp_ntz, memo string")
TIERS = [("CP1", "1"), ("CP2", "2"), ("CP2", "3"), ("CP3", None), ("CP4", "Total")]


def made_up_invoices(seed: int, n: int = 300) -> list[tuple]:
    """Few invoices with many versions, so that groups, ratings and amounts come and go."""
    pick, start, rows = random.Random(seed), dt.datetime(2024, 1, 1), []
    for minute in range(n):
        rows.append((f"I{pick.randrange(40)}", pick.choice(["LE1", "LE2", None]), pick.choice(["CP1", "CP2", "CP3", "CP4", "CP5", None]),
                     pick.choice([1, 2, 9, None]), pick.choice(["ARAP", "ACCR", "VOID", "arap", None]),
                     pick.choice([0.1, 0.2, -0.3, 1e-13, 2.5e9, 1e30, float("inf"), float("nan"), None]), start,
                     start + dt.timedelta(minutes=minute), None))
    return rows


def current_report(spark, rows, tiers):
    latest = quality.latest_versions(spark.createDataFrame(rows, SCHEMA))
    return [tuple(r) for r in invoice_subtotal_report_df(latest, tiers, short_names=True).collect()]


def test_a_correction_can_lower_the_maximum_and_remove_a_group(spark, scratch):
    tiers, start = spark.createDataFrame([("CP1", "1")], tables.TIER_SCHEMA), dt.datetime(2024, 1, 1)
    version = lambda invoice, rating, status, hour: (invoice, "LE1", "CP1", rating, status, 5.0, start, start + dt.timedelta(hours=hour), None)
    base_row = lambda: [(r.max_rating, r.sum_arap) for r in corrected_subtotal_report(
        spark, f"{scratch}/landing", f"{scratch}/out", tiers).where("legal_entity = 'LE1' and counter_party = 'CP1' and tier = '1'").collect()]
    steps = [([version("A", 9, "ARAP", 1), version("B", 2, "VOID", 1)], [(9, 5.0)]), ([version("A", 1, "ARAP", 2)], [(2, 5.0)]),
             ([version("A", 1, "VOID", 3)], []), ([version("B", 3, "ARAP", 4)], [(3, 5.0)])]
    for number, (rows, expected) in enumerate(steps):
        spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/landing/{number}")
        assert base_row() == expected


def test_report_history_equals_a_separate_run_for_each_close(spark):
    tiers, rows = spark.createDataFrame(TIERS, tables.TIER_SCHEMA), made_up_invoices(2)
    closes = [str(dt.datetime(2024, 1, 1) + dt.timedelta(minutes=m)) for m in (0, 1, 50, 51, 200, 299, 300, 900)]
    got = corrections.report_history(spark.createDataFrame(rows, SCHEMA), tiers, closes, list("abcdefgh")).collect()
    for name, close in zip("abcdefgh", closes):
        loaded = [row for row in rows if str(row[7]) < close]
        expected = current_report(spark, loaded, tiers) if loaded else []
        assert_same_rows([tuple(r)[1:] for r in got if r.month == name], expected)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_month_end_history_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = [tuple(r) for r in corrections.month_end_report_history(spark, data_dir).collect()]
    assert_same_rows(got, duck(data_dir).execute(corrections.MONTH_END_REPORT_HISTORY_SQL).fetchall())
    assert corrections.report_history(tables.invoices(spark, data_dir).where(F.lit(False)), tables.tiers(spark, data_dir),
                                      corrections.MONTH_CLOSES, list("abcdefghijkl")).count() == 0


def test_versions_of_an_invoice_meet_in_one_shuffle(spark):
    invoices = spark.createDataFrame(made_up_invoices(3), SCHEMA).select("invoice_id", "loaded_at", *corrections.VERSION_COLUMNS)
    periods = corrections.invoice_periods(invoices, ["2024-01-01 01:00:00", "2024-01-01 03:00:00"])
    plan = periods._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_only_later_versions_replace_those_held(spark):
    schema = "invoice_id string, loaded_at int, new struct<value: int>"
    held = spark.createDataFrame([("a", 1, (10,)), ("a", 3, (30,)), ("b", 5, (50,)), ("c", 2, (20,))], schema)
    arrived = spark.createDataFrame([("a", 2, (0,)), ("a", 4, (40,)), ("a", 6, (60,)), ("b", 4, (0,)), ("c", 2, (20,)), ("d", 1, (1,)), ("d", 1, (1,))], schema)
    found = {r.invoice_id: (r.loaded_at, r.old and r.old.value, r.new.value) for r in replaced_versions(held, arrived).collect()}
    assert found == {"a": (6, 30, 60), "d": (1, None, 1)}
