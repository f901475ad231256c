"""Operators on small tables built here, including odd rows."""

from __future__ import annotations

import operator

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerspark.functions.columns import (format_delimited, is_int_text, is_number_text, split_csv_quoted,
                                           split_delimited, trim_ws)
from ledgerspark.operators.aggregate import aggregate_by_key, conditional_sums, reduce_by_key, row_count
from ledgerspark.operators.joins import (bounded_broadcast, heavy_keys, join_lookup, join_outer_merge,
                                         join_outer_suffixed, outer_merge_lookup, skew_aware_lookup_join)
from ledgerspark.operators.projection import (add_constant, conform_columns, fill_falsy, fill_null,
                                              rename_columns, select_columns)
from ledgerspark.operators.sort import sort_with_position
from ledgerspark.operators.subtotals import nonempty_subsets, subtotal_labels, subtotal_sets
from ledgerspark.plans.reconcile import rows_missing_from, table_diff

from .helpers import assert_same_rows


def test_aggregate_by_key_collapses_repeated_key(spark):
    df = spark.createDataFrame([(1, 1), (1, 2), (2, 3)], "a bigint, b bigint")
    out = aggregate_by_key(df, ["a", "a"], {"b": "sum"})
    assert out.columns == ["a", "b"]
    assert_same_rows([tuple(r) for r in out.collect()], [(1, 3), (2, 3)])


def test_outer_merge_matching_and_unmatched(spark):
    left = spark.createDataFrame([(1, 1)], "a bigint, b bigint")
    right = spark.createDataFrame([(1, 5)], "a bigint, c bigint")
    assert [tuple(r) for r in join_outer_merge(left, right, ["a"]).collect()] == [(1, 1, 5)]
    left = spark.createDataFrame([(2, 2), (3, 4)], "a bigint, b bigint")
    right = spark.createDataFrame([(1, 5), (1, 6), (3, 7)], "a bigint, c bigint")
    got = [tuple(r) for r in join_outer_merge(left, right, ["a"]).collect()]
    assert_same_rows(got, [(1, None, 5), (1, None, 6), (2, 2, None), (3, 4, 7)])


def test_outer_merge_right_wins_clash_even_when_null(spark):
    left = spark.createDataFrame([(1, "l"), (2, "l")], "a bigint, v string")
    right = spark.createDataFrame([(1, None)], "a bigint, v string")
    got = [tuple(r) for r in join_outer_merge(left, right, ["a"]).collect()]
    assert_same_rows(got, [(1, None), (2, "l")])


def test_null_keys_match_by_default(spark):
    facts = spark.createDataFrame([(None, 1), ("k", 2)], "k string, x int")
    lookup = spark.createDataFrame([(None, "n"), ("k", "t")], "k string, t string")
    assert_same_rows([tuple(r) for r in join_lookup(facts, lookup, "k").collect()], [(None, 1, "n"), ("k", 2, "t")])
    strict = join_lookup(facts, lookup, "k", null_safe=False)
    assert_same_rows([tuple(r) for r in strict.collect()], [("k", 2, "t")])


def test_outer_suffixed(spark):
    a = spark.createDataFrame([("x", 1.0), ("y", 2.0)], "k string, value double")
    b = spark.createDataFrame([("y", 3.0), ("z", 4.0)], "k string, value double")
    out = join_outer_suffixed(a, b, ["k"])
    assert out.columns == ["k", "value_x", "value_y"]
    assert_same_rows([tuple(r) for r in out.collect()], [("x", 1.0, None), ("y", 2.0, 3.0), ("z", None, 4.0)])


def test_outer_merge_lookup_equals_full_outer(spark):
    facts = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4)], "k string, x int")
    lookup = spark.createDataFrame([("a", "1"), ("a", "2"), ("c", "3")], "k string, t string")
    got = [tuple(r) for r in outer_merge_lookup(facts, lookup, "k").collect()]
    want = [tuple(r) for r in join_lookup(facts, lookup, "k", how="full").collect()]
    assert_same_rows(got, want)
    assert len(got) == 7


def test_bounded_broadcast_checks_size(spark):
    small = spark.range(5)
    plan = small.join(bounded_broadcast(spark.range(3), 10), "id")._jdf.queryExecution().optimizedPlan().toString()
    assert "broadcast" in plan.lower()
    assert bounded_broadcast(spark.range(100), 10) is not None


def test_rename_keeps_position_and_replaces_target(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    out = rename_columns(df, {"a": "c"})
    assert out.columns == ["c", "b"]
    assert out.collect()[0]["c"] == 1
    with pytest.raises(KeyError):
        rename_columns(df, {"missing": "x"})


def test_select_conform_and_constant(spark):
    df = spark.createDataFrame([(1, "x")], "a int, b string")
    assert select_columns(df, ["b", "a"]).columns == ["b", "a"]
    conformed = conform_columns(df, ["b", "z", "a"])
    assert conformed.columns == ["b", "z", "a"] and conformed.schema["z"].dataType.simpleString() == "string"
    assert add_constant(df, "a", 9).collect()[0]["a"] == 9


def test_fill_null_and_falsy(spark):
    df = spark.createDataFrame([("", 0.0), (None, None), (" ", float("nan")), ("x", -0.0)], "s string, v double")
    filled = [tuple(r) for r in fill_null(df, 0.0, ["v"]).collect()]
    assert [r[1] for r in filled] == [0.0, 0.0, 0.0, -0.0]
    falsy = fill_falsy(fill_falsy(df, "s", "U"), "v", -1.0).collect()
    assert [r.s for r in falsy] == ["U", "U", " ", "x"]
    assert [r.v for r in falsy][:2] == [-1.0, -1.0] and np.isnan(falsy[2].v) and falsy[3].v == -1.0
    with pytest.raises(TypeError):
        fill_null(df, "zero", ["v"])


def test_conditional_sums_keeps_groups_with_a_listed_row(spark):
    df = spark.createDataFrame([("g1", "ARAP", None), ("g2", "VOID", 5.0), ("g3", "ACCR", 2.0)],
                               "g string, status string, value double")
    out = conditional_sums(df, ["g"], "value", "status", {"ARAP": "arap", "ACCR": "accr"})
    assert_same_rows([tuple(r) for r in out.collect()], [("g1", 0.0, 0.0), ("g3", 0.0, 2.0)])


def test_reduce_by_key_python_path_matches_builtin(spark):
    rows = [("a", 1), ("a", 4), ("a", None), ("b", 2), ("c", None), ("a", 1)] * 50
    df = spark.createDataFrame(rows, "k string, v bigint").repartition(3)
    builtin = reduce_by_key(df, ["k"], {"v": np.bitwise_or})
    python = reduce_by_key(df, ["k"], {"v": operator.or_})
    want = [("a", 5), ("b", 2), ("c", None)]
    assert_same_rows([tuple(r) for r in builtin.collect()], want)
    assert_same_rows([tuple(r) for r in python.collect()], want)


def test_row_count_includes_repeats(spark):
    df = spark.createDataFrame([(1,), (1,), (None,)], "a int")
    assert row_count(df).collect()[0]["rows"] == 3


def test_subtotals_cover_every_nonempty_subset(spark):
    assert len(nonempty_subsets(["a", "b", "c", "d"])) == 15
    df = spark.createDataFrame([("x", "p", 1.0), ("y", "p", 2.0), ("x", "q", 4.0)], "a string, b string, v double")
    out = subtotal_labels(subtotal_sets(df, ["a", "b"], [F.sum("v").alias("v")]), ["a", "b"])
    got = [tuple(r) for r in out.collect()]
    assert_same_rows(got, [("x", "p", 1.0), ("y", "p", 2.0), ("x", "q", 4.0), ("x", "Total", 5.0),
                           ("y", "Total", 2.0), ("Total", "p", 3.0), ("Total", "q", 4.0)])


def test_explicit_grouping_sets(spark):
    df = spark.createDataFrame([("x", "p", 1.0), ("y", "p", 2.0)], "a string, b string, v double")
    out = subtotal_labels(subtotal_sets(df, ["a", "b"], [F.sum("v").alias("v")], sets=[["a"]]), ["a", "b"])
    assert_same_rows([tuple(r) for r in out.collect()], [("x", "Total", 1.0), ("y", "Total", 2.0)])
    with pytest.raises(ValueError):
        subtotal_sets(df, ["a", "b"], [F.sum("v")], sets=[["c"]])


def test_split_and_format(spark):
    # Made-up CSV lines exercising quotes, empty fields and trailing commas.
    lines = ['a,"b,c",d', "", "x,", '"q"r,s', ' "sp" ,t', '"",z']
    df = spark.createDataFrame([(s,) for s in lines], "text string")
    got = [r[0] for r in df.select(split_csv_quoted("text")).collect()]
    assert got == [["a", "b,c", "d"], [""], ["x", ""], ['"q"r', "s"], [' "sp" ', "t"], ["", "z"]]
    plain = [r[0] for r in df.select(split_delimited("text")).collect()]
    assert plain[0] == ["a", '"b', 'c"', "d"] and plain[1] == [""] and plain[2] == ["x", ""]
    rows = spark.createDataFrame([("a", None, 3, float("nan"), 1.5e10)], "s string, t string, i int, d double, e double")
    line = rows.select(format_delimited(["s", "t", "i", "d", "e"])).collect()[0][0]
    parts = line.split(",")
    assert parts[:3] == ["a", "", "3"] and parts[3] == "NaN" and float(parts[4]) == 1.5e10


def test_text_checks(spark):
    vals = ["12", "-3", "+4", " 5", "2147483648", "1e3", "1.5", ".5", "NA", "1,234.5", "inf", "1e999", ""]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = df.select(is_int_text("v").alias("i"), is_int_text("v", 64).alias("b"), is_number_text("v").alias("n"),
                    trim_ws("v").alias("t")).collect()
    assert [r.i for r in got] == [True, True, True, False, False, False, False, False, False, False, False, False,
                                  False]
    assert got[4].b is True
    assert [r.n for r in got] == [True, True, True, False, True, True, True, True, False, False, False, False, False]
    assert got[3].t == "5"


def test_sort_with_position(spark):
    rows = [(f"k{i % 7}", i) for i in range(200)] + [(None, -1)]
    df = spark.createDataFrame(rows, "k string, v int").repartition(5)
    out = sort_with_position(df, [F.col("k").asc_nulls_last(), F.col("v").asc()]).collect()
    ordered = sorted(out, key=lambda r: r.position)
    assert [r.position for r in ordered] == list(range(1, 202))
    assert ordered[-1].k is None
    keys = [(r.k, r.v) for r in ordered[:-1]]
    assert keys == sorted(keys)


def test_table_diff_membership_and_nan(spark):
    a = spark.createDataFrame([("x", 1.0), ("x", 1.0), ("y", float("nan")), (None, 2.0), ("z", 3.0)],
                              "k string, v double")
    b = spark.createDataFrame([("x", 1.0), ("y", float("nan")), (None, 2.0), ("w", 0.0)], "k string, v double")
    left = [tuple(r) for r in rows_missing_from(a, b).collect()]
    assert ("z", 3.0) in left and len(left) == 2 and any(r[0] == "y" for r in left)
    diff = table_diff(a, b)
    sides = sorted(r.side for r in diff.collect())
    assert sides == ["primary_only", "primary_only", "shadow_only", "shadow_only"]


def test_skew_aware_join_salts_heavy_keys(spark):
    facts = spark.createDataFrame([("hot", i) for i in range(300)] + [("cold", 1), (None, 2), ("x", 3)],
                                  "k string, v int")
    lookup = spark.createDataFrame([("hot", "a"), ("hot", "b"), ("cold", "c")], "k string, t string")
    broadcast_path = skew_aware_lookup_join(facts, lookup, "k")
    salted_path = skew_aware_lookup_join(facts, lookup, "k", broadcast_rows=1, hot_share=0.5, salt_buckets=7)
    want = [tuple(r) for r in facts.join(lookup, "k").select("k", "v", "t").collect()]
    assert len(want) == 601
    assert_same_rows([tuple(r) for r in broadcast_path.collect()], want)
    assert_same_rows([tuple(r) for r in salted_path.collect()], want)
    assert heavy_keys(facts, "k", 0.5) == ["hot"]
    nullsafe_lookup = lookup.unionByName(spark.createDataFrame([(None, "n")], "k string, t string"))
    for kwargs in ({}, {"broadcast_rows": 1, "hot_share": 0.5, "salt_buckets": 3}):
        got = skew_aware_lookup_join(facts, nullsafe_lookup, "k", null_safe=True, **kwargs)
        assert_same_rows([tuple(r) for r in got.collect()], want + [(None, 2, "n")])


def test_salted_path_on_skewed_invoices_matches_sql(spark, small_dir):
    from ledgerspark.plans.lookup import INVOICES_WITH_TIER_SQL
    from ledgerspark.sources import tables

    from .helpers import duck
    inv, trs = tables.invoices(spark, small_dir), tables.tiers(spark, small_dir)
    got = skew_aware_lookup_join(inv, trs, "counter_party", null_safe=True, broadcast_rows=1, hot_share=0.01,
                                 salt_buckets=16)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "__salt" in plan
    want = duck(small_dir).execute(INVOICES_WITH_TIER_SQL).fetchall()
    assert_same_rows([tuple(r) for r in got.collect()], want)


def test_skew_aware_left_join_keeps_unmatched_once(spark):
    facts = spark.createDataFrame([("hot", "a", i) for i in range(200)] + [("hot", "b", 1), ("cold", "a", 2),
                                  (None, "a", 3)], "k1 string, k2 string, v int")
    lookup = spark.createDataFrame([("hot", "a", "t1"), ("hot", "a", "t2"), ("cold", "z", "t3")],
                                   "k1 string, k2 string, t string")
    want = [tuple(r) for r in facts.join(lookup, ["k1", "k2"], "left").select("k1", "k2", "v", "t").collect()]
    for kwargs in ({}, {"broadcast_rows": 1, "hot_share": 0.3, "salt_buckets": 5}):
        got = skew_aware_lookup_join(facts, lookup, ["k1", "k2"], how="left", **kwargs)
        assert_same_rows([tuple(r) for r in got.collect()], want)


def test_aggregate_without_keys_on_empty_input_gives_one_null_row(spark):
    empty = spark.createDataFrame([], "a bigint, b bigint")
    rows = aggregate_by_key(empty, [], {"b": "sum"}).collect()
    assert [tuple(r) for r in rows] == [(None,)]
    assert reduce_by_key(spark.createDataFrame([("k", None)], "k string, v bigint"), ["k"],
                         {"v": operator.add}).collect()[0]["v"] is None


def test_custom_reducer_keeps_integers_null_keys_and_more_keys_than_it_holds(spark):
    rows = [(None, 2 ** 60), (None, 1), ("a", None), ("a", 2 ** 60 + 1), ("b", None)] + [(f"k{i % 40}", i) for i in range(200)]
    df = spark.createDataFrame(rows, "k string, v long").repartition(3)
    got = {r.k: r.v for r in reduce_by_key(df, ["k"], {"v": lambda a, b: a + b}, most_keys=4).collect()}
    assert got == {None: 2 ** 60 + 1, "a": 2 ** 60 + 1, "b": None} | {f"k{i}": sum(range(i, 200, 40)) for i in range(40)}
    numbers = spark.createDataFrame([(None, 1), (None, 2), (7, 3)], "k long, v long")
    assert sorted((r.k or 0, r.v) for r in reduce_by_key(numbers, ["k"], {"v": lambda a, b: a * b}).collect()) == [(0, 2), (7, 3)]
