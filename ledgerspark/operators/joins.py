"""Equi-joins.

Null keys match each other by default (``eqNullSafe``), so rows keyed by a
missing value pair up like any other key; pass ``null_safe=False`` for SQL
equality.  Duplicate keys multiply rows on both sides.

Join strategy is left to Spark with adaptive execution on: a side is
broadcast only when its measured size is under the adaptive threshold, hot
join partitions are split by the skew-join rule, and otherwise the join is a
sort-merge join that spills.  :func:`bounded_broadcast` adds an explicit,
broadcast for lookups whose rows and bytes have been counted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BROADCAST_BYTES = 256 * 1024 * 1024  # most data that a checked broadcast sends to every executor


def _bytes_per_row(schema: T.StructType) -> Column:
    """How much one row holds: 8 bytes per plain column, the length of text, binary and nested ones."""
    plain, size = 0, F.lit(0).cast("long")
    for field in schema.fields:
        plain += 8
        if isinstance(field.dataType, (T.StringType, T.BinaryType)):
            size += F.coalesce(F.octet_length(field.name), F.lit(0))
        elif isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
            size += F.coalesce(F.octet_length(F.to_json(F.struct(field.name))), F.lit(0))
    return size + F.lit(plain)


def bounded_broadcast(df: DataFrame, max_rows: int, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only if it has at most ``max_rows`` rows and ``max_bytes`` bytes.

    Each task counts its own rows and bytes and only the counts are combined,
    so the check costs one scan of the lookup and never gathers rows in one
    place.  Past either bound the join falls back to a shuffle.
    """
    rows, size = df.agg(F.count(F.lit(1)), F.sum(_bytes_per_row(df.schema))).first()
    return F.broadcast(df) if rows <= max_rows and (size or 0) <= max_bytes else df


def _key_condition(left: DataFrame, right: DataFrame, left_keys: list[str],
                   right_keys: list[str], null_safe: bool) -> Column:
    parts = []
    for lk, rk in zip(left_keys, right_keys):
        parts.append(left[lk].eqNullSafe(right[rk]) if null_safe else left[lk] == right[rk])
    return reduce(lambda a, b: a & b, parts)


def join_lookup(facts: DataFrame, lookup: DataFrame, key: str | list[str],
                null_safe: bool = True, how: str = "inner") -> DataFrame:
    """Join facts to a lookup table on shared key columns.

    The facts' columns come first, in their order, with each key column once;
    the lookup's other columns follow.
    """
    keys = [key] if isinstance(key, str) else list(key)
    left, right = facts.alias("l"), lookup.alias("r")
    cond = _key_condition(left, right, keys, keys, null_safe)
    joined = left.join(right, cond, how)

    def key_col(k):
        if how in ("full", "right"):
            return F.coalesce(F.col(f"l.{k}"), F.col(f"r.{k}")).alias(k)
        return F.col(f"l.{k}").alias(k)

    return joined.select(*[key_col(c) if c in keys else F.col(f"l.{c}") for c in facts.columns],
                         *[F.col(f"r.{c}") for c in lookup.columns if c not in keys])


def heavy_keys(df: DataFrame, key: str, share: float) -> list:
    """Key values holding at least ``share`` of all rows (at most ``1/share`` of them).

    A row count and a per-key count whose partial sums are combined map-side,
    so the cost does not depend on how skewed the keys are; the returned list
    is bounded by ``1/share``.
    """
    total = df.count()
    if total == 0:
        return []
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    return [r[0] for r in counts.where(F.col("__n") >= F.lit(share * total)).select(key).collect()]


def skew_aware_lookup_join(facts: DataFrame, lookup: DataFrame, key: str | list[str], null_safe: bool = False,
                           how: str = "inner", broadcast_rows: int = 2_000_000, hot_share: float = 0.01,
                           salt_buckets: int = 64) -> DataFrame:
    """Lookup join (inner or left) that stays balanced when a few keys hold much of the facts.

    * A lookup of at most ``broadcast_rows`` rows is broadcast: no shuffle of
      the facts at all.
    * Otherwise both sides are shuffled on the key, and every key holding at
      least ``hot_share`` of the fact rows is salted: its fact rows are spread
      over ``salt_buckets`` buckets by a hash of the whole row (so a retried
      task rebuilds the same buckets) and its lookup rows are copied into every
      bucket, so no task receives more than about ``hot_share / salt_buckets``
      of the facts for one key.  Each fact row sits in exactly one bucket, so a
      left join still keeps unmatched facts once.

    With ``null_safe`` a null key matches a null key.  Columns: the facts'
    columns, then the lookup's other columns.
    """
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in lookup.columns if c not in keys]
    lk = lookup.select(*[F.col(k).alias(f"__r_{k}") for k in keys], *others)
    small = bounded_broadcast(lk, broadcast_rows)

    def condition(left: DataFrame, right: DataFrame) -> Column:
        parts = [left[k].eqNullSafe(right[f"__r_{k}"]) if null_safe else left[k] == right[f"__r_{k}"] for k in keys]
        return reduce(lambda a, b: a & b, parts)

    if small is not lk:
        return facts.join(small, condition(facts, small), how).select(*facts.columns, *others)
    hash_key = F.xxhash64(*[F.col(k) for k in keys])
    hot = heavy_keys(facts.select(hash_key.alias("__h")), "__h", hot_share)
    is_hot = hash_key.isin(hot) if hot else F.lit(False)
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in facts.columns]), F.lit(salt_buckets)).cast("int")
    salted_facts = facts.withColumn("__salt", F.when(is_hot, salt).otherwise(F.lit(0)))
    lookup_hot = F.xxhash64(*[F.col(f"__r_{k}") for k in keys]).isin(hot) if hot else F.lit(False)
    buckets = F.when(lookup_hot, F.sequence(F.lit(0), F.lit(salt_buckets - 1))).otherwise(F.array(F.lit(0)))
    salted_lookup = lk.withColumn("__r_salt", F.explode(buckets))
    cond = condition(salted_facts, salted_lookup) & (salted_facts["__salt"] == salted_lookup["__r_salt"])
    return salted_facts.join(salted_lookup, cond, how).select(*facts.columns, *others)


def join_inner_multikey(a: DataFrame, b: DataFrame, keys: list[str], null_safe: bool = True) -> DataFrame:
    """Inner join on a composite key: keep keys present on both sides."""
    return join_lookup(a, b, keys, null_safe=null_safe, how="inner")


def join_outer_suffixed(a: DataFrame, b: DataFrame, keys: list[str],
                        suffixes: tuple[str, str] = ("_x", "_y"), null_safe: bool = True) -> DataFrame:
    """Full outer join on shared keys; non-key columns present on both sides get suffixes.

    Each key column appears once, holding whichever side's value is present.
    """
    clash = (set(a.columns) & set(b.columns)) - set(keys)
    a2 = a.select(*[F.col(c).alias(c + suffixes[0]) if c in clash else F.col(c) for c in a.columns])
    b2 = b.select(*[F.col(c).alias(c + suffixes[1]) if c in clash else F.col(c) for c in b.columns])
    return join_lookup(a2, b2, keys, null_safe=null_safe, how="full")


def outer_merge_lookup(facts: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Full outer merge of a large fact table with a lookup on one key, null matching null.

    Planned as a skew-aware left join (broadcast lookup, or heavy keys
    salted) plus the lookup rows whose key occurs in no fact row.  The second
    part anti-joins the lookup with the facts' distinct keys, which are
    aggregated map-side first; a plain full outer join would put every row of
    a hot key into one task.
    """
    matched = skew_aware_lookup_join(facts, lookup, key, null_safe=True, how="left")
    fact_keys = facts.select(key).distinct()
    orphans = lookup.alias("r").join(fact_keys.alias("k"), F.col(f"r.{key}").eqNullSafe(F.col(f"k.{key}")),
                                     "left_anti")
    return matched.unionByName(orphans, allowMissingColumns=True).select(*matched.columns)


def join_outer_merge(left: DataFrame, right: DataFrame, left_keys: list[str],
                     right_keys: list[str] | None = None, null_safe: bool = True) -> DataFrame:
    """Full outer join with a key list per side, merging rows into one record.

    Unmatched rows are padded with nulls from the other side's schema.  Keys
    with the same name on both sides become one column holding the present
    value; differently named keys are both kept.  On any other name clash the
    right side's value wins whenever a right row is present, even a null one.
    """
    right_keys = list(right_keys or left_keys)
    l_df = left.alias("l")
    r_df = right.withColumn("__right_present", F.lit(True)).alias("r")
    cond = _key_condition(l_df, r_df, left_keys, right_keys, null_safe)
    joined = l_df.join(r_df, cond, "full")
    present = F.col("r.__right_present").isNotNull()
    shared_keys = {lk for lk, rk in zip(left_keys, right_keys) if lk == rk}
    out, seen = [], set()
    for c in left.columns:
        if c in shared_keys:
            out.append(F.coalesce(F.col(f"l.{c}"), F.col(f"r.{c}")).alias(c))
        elif c in right.columns:
            out.append(F.when(present, F.col(f"r.{c}")).otherwise(F.col(f"l.{c}")).alias(c))
        else:
            out.append(F.col(f"l.{c}"))
        seen.add(c)
    for c in right.columns:
        if c not in seen:
            out.append(F.col(f"r.{c}"))
    return joined.select(*out)
