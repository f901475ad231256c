"""Grouped aggregation.

Built-in aggregates run as a partial (map-side) and a final hash aggregate,
so a hot key is combined inside each task before anything is shuffled: a
counterparty holding a third of all rows costs one row per task on the wire.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerspark.functions.columns import nan_to_null


def _unique(keys: list[str]) -> list[str]:
    """Key names with repeats removed, first occurrence kept."""
    return list(dict.fromkeys(keys))


def _measure_input(df: DataFrame, column: str) -> Column:
    dtype = df.schema[column].dataType
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return nan_to_null(column)
    return F.col(column)


_BUILTIN = {
    "sum": F.sum,
    "max": F.max,
    "min": F.min,
    "count": F.count,
    "avg": F.avg,
    "mean": F.avg,
    "bit_or": F.bit_or,
    "bit_and": F.bit_and,
    "bit_xor": F.bit_xor,
}


def group_sum(df: DataFrame, keys: list[str], column: str, zero_fill: bool = True) -> DataFrame:
    """Sum of a column per composite key, skipping null and NaN.

    With ``zero_fill`` a group with nothing left to add sums to 0.
    """
    total = F.sum(_measure_input(df, column))
    if zero_fill:
        total = F.coalesce(total, F.lit(0).cast(df.schema[column].dataType))
    return df.groupBy(*_unique(keys)).agg(total.alias(column))


def group_max(df: DataFrame, keys: list[str], column: str) -> DataFrame:
    """Maximum non-null value of a column per composite key (null when none)."""
    return df.groupBy(*_unique(keys)).agg(F.max(_measure_input(df, column)).alias(column))


def aggregate_by_key(df: DataFrame, keys: list[str],
                     measures: dict[str, str | Callable[[Column], Column]]) -> DataFrame:
    """Several measures in one grouping; each output column keeps its input name.

    A measure is the name of a built-in aggregate (``sum``, ``max``, ``min``,
    ``count``, ``avg``, ``bit_or``, ...) or a function from a Column to an
    aggregate Column.  Repeated key names count once.  Null keys form their own
    group; null and NaN values are skipped.
    """
    aggs = []
    for column, how in measures.items():
        fn = _BUILTIN[how] if isinstance(how, str) else how
        aggs.append(fn(_measure_input(df, column)).alias(column))
    return df.groupBy(*_unique(keys)).agg(*aggs)


def conditional_sums(df: DataFrame, keys: list[str], value: str, flag: str,
                     listed: dict[str, str], extra: list[Column] | None = None,
                     keep_unlisted: bool = False) -> DataFrame:
    """One zero-filled sum column per listed flag value, in one aggregation.

    ``listed`` maps each flag value (for example a status) to its output
    column.  Only groups with at least one row carrying a listed value are
    kept unless ``keep_unlisted``; the test is on the presence of a row, not on
    a non-zero sum.  ``extra`` adds more aggregate columns over all rows.
    """
    v = nan_to_null(value)
    flag_col = F.col(flag)
    sums = [F.coalesce(F.sum(F.when(flag_col == F.lit(code), v)), F.lit(0.0)).alias(out)
            for code, out in listed.items()]
    present = F.count(F.when(flag_col.isin(list(listed)), F.lit(1))).alias("__listed_rows")
    out = df.groupBy(*_unique(keys)).agg(*sums, *(extra or []), present)
    if not keep_unlisted:
        out = out.where(F.col("__listed_rows") > 0)
    return out.drop("__listed_rows")


def row_count(df: DataFrame, name: str = "rows") -> DataFrame:
    """Number of rows, repeated rows included, as a one-row table."""
    return df.agg(F.count(F.lit(1)).alias(name))


# Reducers that Spark has as built-in aggregates; they skip the Python path.
_UFUNC_BUILTIN = {
    np.add: F.sum,
    np.maximum: F.max,
    np.fmax: F.max,
    np.minimum: F.min,
    np.fmin: F.min,
    np.bitwise_or: F.bit_or,
    np.bitwise_and: F.bit_and,
    np.bitwise_xor: F.bit_xor,
}


MOST_KEYS = 200_000  # keys that a task folds at once
_NAN = float("nan")  # one object, so that NaN keys are equal in a dictionary as they are in Spark


def _fold_rows(n_keys: int, reducers: list[Callable], most_keys: int):
    """A mapInArrow function that folds each key's values, as the Python values they are.

    When a new key finds ``most_keys`` others, their results so far are passed
    on.  Before the shuffle those are partial results; after it the rows come
    sorted by key, so all earlier keys are complete.
    """
    def run(batches):
        folded: dict[tuple, list] = {}
        schema = None

        def results():
            columns = zip(*(key + tuple(values) for key, values in folded.items()))
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

        for batch in batches:
            schema = batch.schema
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                key = tuple(_NAN if value != value else value for value in row[:n_keys])
                if key not in folded:
                    if len(folded) >= most_keys:
                        yield results()
                        folded.clear()
                    folded[key] = list(row[n_keys:])
                    continue
                values = folded[key]
                for i, value in enumerate(row[n_keys:]):
                    if value is not None:
                        values[i] = value if values[i] is None else reducers[i](values[i], value)
        if folded:
            yield results()
    return run


def reduce_by_key(df: DataFrame, keys: list[str], reducers: dict[str, Callable], most_keys: int = MOST_KEYS) -> DataFrame:
    """Fold each group's values with a caller-supplied binary function.

    The function must be associative and commutative, since values arrive in
    no defined order; nulls are skipped and a group with no value left gets
    null.  There is no seed: a one-value group returns its value untouched.

    Reducers that are NumPy ufuncs with a Spark equivalent (``np.add``,
    ``np.maximum``, ``np.bitwise_or``, ...) become built-in aggregates.  Any
    other function is folded in two rounds of Arrow-batched Python: first
    within each input partition (a map-side combine, so a hot key sends one
    value per task), then, after a shuffle on the keys, across partitions.
    """
    keys = _unique(keys)
    if all(r in _UFUNC_BUILTIN for r in reducers.values()):
        return df.groupBy(*keys).agg(*[_UFUNC_BUILTIN[r](F.col(c)).alias(c) for c, r in reducers.items()])
    columns = list(reducers)
    narrow = df.select(*keys, *columns)
    fold = _fold_rows(len(keys), list(reducers.values()), most_keys)
    partial = narrow.mapInArrow(fold, narrow.schema)
    return partial.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(fold, narrow.schema)
