"""Subtotals over every non-empty combination of dimensions.

One ``groupingSets`` aggregate replaces a separate aggregation per
combination: Spark expands each input row once per grouping set and runs a
single partial/final aggregate, so the input is read and shuffled once.
There is no grand-total set.  Rolled-up dimensions read ``Total``; the label
is chosen from ``grouping_id()``, never from a null, so a real null or a real
value spelled ``Total`` is not confused with a rolled-up cell.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from ledgerspark.session import stored

TOTAL = "Total"


def nonempty_subsets(dims: list[str]) -> list[list[str]]:
    """All 2^n - 1 non-empty subsets of the dimensions, largest first."""
    out = []
    for size in range(len(dims), 0, -1):
        out.extend(list(c) for c in combinations(dims, size))
    return out


def subtotal_sets(df: DataFrame, dims: list[str], aggs: list[Column],
                  fixed: list[str] | None = None, gid_name: str = "__grouping_id",
                  sets: list[list[str]] | None = None) -> DataFrame:
    """Aggregate over every non-empty subset of ``dims``, or over the given ``sets``.

    Each input row is expanded once per set, so for many dimensions pass only
    the sets a report needs.  ``fixed`` dimensions are part of every set and
    are never rolled up (for example a reporting month).  The result carries
    the raw grouping id in ``gid_name``: bit ``2^(n-1-i)`` is set when
    ``dims[i]`` is rolled up.
    """
    fixed = list(fixed or [])
    chosen = nonempty_subsets(dims) if sets is None else [list(s) for s in sets]
    unknown = {d for s in chosen for d in s} - set(dims)
    if unknown:
        raise ValueError(f"grouping sets name unknown dimensions: {sorted(unknown)}")
    sets = [fixed + s for s in chosen]
    all_cols = fixed + list(dims)
    # grouping_id() must name every grouping column; fixed ones are never
    # rolled up, so their (higher) bits stay 0 and the id covers ``dims`` only.
    out = df.groupingSets(sets, *all_cols).agg(*aggs, F.grouping_id(*all_cols).alias(gid_name))
    return out


def subtotal_sets_by_parent(df: DataFrame, dims: list[str], measures: dict[str, str], gid_name: str = "__grouping_id") -> DataFrame:
    """The result of :func:`subtotal_sets` for many dimensions, without copying each row once per set.

    ``measures`` maps columns to ``sum``, ``max`` or ``min``, which can be taken
    of results already taken.  The full set is aggregated from the rows; every
    other set from the smallest finished set that has one dimension more.  Each
    is written before the next ones read it, so ``n`` dimensions cost one pass
    over the rows and ``2^n - 2`` over ever smaller results.
    """
    combine = {"sum": F.sum, "max": F.max, "min": F.min}
    finished: dict[frozenset, tuple[int, DataFrame]] = {}
    for dimensions in nonempty_subsets(dims):
        parents = [finished[frozenset(dimensions) | {d}] for d in dims if d not in dimensions]
        source = min(parents, key=lambda parent: parent[0])[1] if parents else df
        result = source.groupBy(*dimensions).agg(*(combine[how](column).alias(column) for column, how in measures.items()))
        rows = Observation()
        result = stored(result.observe(rows, F.count("*").alias("rows")), "subtotals")
        finished[frozenset(dimensions)] = rows.get["rows"], result
    types = dict(df.dtypes)
    return reduce(DataFrame.unionByName, (
        result.select(*(F.col(d) if d in chosen else F.lit(None).cast(types[d]).alias(d) for d in dims), *measures,
                      F.lit(sum(1 << (len(dims) - 1 - i) for i, d in enumerate(dims) if d not in chosen)).cast("long").alias(gid_name))
        for chosen, (_, result) in finished.items()))


def subtotal_labels(df: DataFrame, dims: list[str], gid_name: str = "__grouping_id",
                    label: str = TOTAL, keep_gid: str | None = None) -> DataFrame:
    """Write ``label`` in each rolled-up dimension; dimensions become strings.

    With ``keep_gid`` the grouping id is kept under that name.
    """
    n = len(dims)
    gid = F.col(gid_name)
    labelled = {}
    for i, d in enumerate(dims):
        bit = 1 << (n - 1 - i)
        labelled[d] = F.when((gid.bitwiseAND(F.lit(bit))) != 0, F.lit(label)).otherwise(F.col(d).cast("string"))
    cols = []
    for c in df.columns:
        if c in labelled:
            cols.append(labelled[c].alias(c))
        elif c == gid_name:
            if keep_gid:
                cols.append(gid.cast("int").alias(keep_gid))
        else:
            cols.append(F.col(c))
    return df.select(*cols)
