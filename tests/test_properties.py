"""Laws that hold for any input: generated invoice tables with nulls, NaN and repeated keys."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerspark.plans import quality, reconcile, report
from ledgerspark.sources.tables import INVOICE_SCHEMA, TIER_SCHEMA

from .helpers import assert_same_rows

invoice_rows = st.lists(
    st.tuples(st.sampled_from(["i1", "i2", "i3"]), st.sampled_from(["L1", "L2", None]),
              st.sampled_from(["C1", "C2", "C3", None]), st.one_of(st.none(), st.integers(1, 10)),
              st.sampled_from(["ARAP", "ACCR", "VOID", "arap", None]),
              st.one_of(st.none(), st.just(float("nan")), st.floats(-1e6, 1e6, allow_nan=False))),
    min_size=0, max_size=25)
tier_rows = st.lists(st.tuples(st.sampled_from(["C1", "C2", "C3", "C4"]), st.sampled_from(["1", "2", None])),
                     min_size=0, max_size=6)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _frames(spark, inv_rows, tier_rows_):
    inv = spark.createDataFrame([r + (None, None, None) for r in inv_rows], INVOICE_SCHEMA)
    return inv, spark.createDataFrame(tier_rows_, TIER_SCHEMA)


@SETTINGS
@given(invoice_rows, tier_rows)
def test_grouping_sets_agree_and_partitioning_does_not_matter(spark, inv_rows, tier_rows_):
    inv, trs = _frames(spark, inv_rows, tier_rows_)
    kept = report.kept_base_groups(inv, trs)
    with_gid = report.subtotal_report(kept, report.DIMENSIONS, grouping_id="grouping_id")
    checks = quality.report_set_totals(with_gid, report.DIMENSIONS).collect()
    assert all(r.consistent for r in checks)
    assert len(checks) in (0, 7)
    base = [tuple(r) for r in report.invoice_subtotal_report_df(inv, trs).collect()]
    spread = [tuple(r) for r in report.invoice_subtotal_report_df(inv.repartition(5), trs.repartition(3)).collect()]
    assert_same_rows(spread, base)


@SETTINGS
@given(invoice_rows)
def test_a_table_has_no_diff_against_itself_except_nan_rows(spark, inv_rows):
    inv = spark.createDataFrame([(r[1], r[2], r[4], r[5]) for r in inv_rows],
                                "legal_entity string, counter_party string, status string, value double")
    listed = reconcile.table_diff(inv, inv).collect()
    nan_rows = sum(1 for r in inv_rows if r[5] is not None and math.isnan(r[5]))
    assert len(listed) == 2 * nan_rows


@SETTINGS
@given(st.lists(st.text(alphabet=[",", '"', " ", "a", "b", "1", "é"], max_size=12), min_size=1, max_size=30))
def test_quoted_split_matches_plain_parser(spark, texts):
    from ledgerspark.functions.columns import split_csv_quoted, split_delimited

    from .test_feed_bruteforce import split_quoted

    df = spark.createDataFrame([(t,) for t in texts], "text string")
    rows = df.select("text", split_csv_quoted("text").alias("q"), split_delimited("text", strip_newline=False)
                     .alias("p")).collect()
    for r in rows:
        assert r.q == split_quoted(r.text), r.text
        assert r.p == r.text.split(","), r.text


@SETTINGS
@given(st.lists(st.text(alphabet=["0", "1", "9", "+", "-", ".", "e", "E", " ", "x"], min_size=1, max_size=10),
                min_size=1, max_size=40))
def test_number_checks_match_plain_rules(spark, texts):
    from ledgerspark.functions.columns import is_int_text, is_number_text

    from .test_feed_bruteforce import is_int, is_number

    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", is_int_text("t").alias("i"), is_int_text("t", 64).alias("b"), is_number_text("t").alias("n")).collect()
    for r in rows:
        assert (r.i, r.b, r.n) == (is_int(r.t), is_int(r.t, 64), is_number(r.t)), r.t
