"""Projections, filters, renames and fills.

All of these are narrow transformations: they fuse into the stage that reads
the data, need no shuffle, and let Catalyst push filters into the scan and
prune unused columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def select_columns(df: DataFrame, names: list[str]) -> DataFrame:
    """Keep the named columns, in the order given."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise KeyError(f"columns not found: {missing}")
    return df.select(*names)


def conform_columns(df: DataFrame, names: list[str],
                    types: dict[str, T.DataType] | None = None) -> DataFrame:
    """Fix the column list and order; an absent column becomes a typed null.

    Columns not in ``names`` are dropped.  ``types`` gives the type of each
    absent column (string when not given).
    """
    types = types or {}
    cols = []
    for name in names:
        if name in df.columns:
            cols.append(F.col(name))
        else:
            cols.append(F.lit(None).cast(types.get(name, T.StringType())).alias(name))
    return df.select(*cols)


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose column equals the literal exactly (case and white space count)."""
    return df.where(F.col(column) == F.lit(value))


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns, keeping each renamed column at its position.

    A missing source column raises.  An existing column that already carries a
    target name is replaced rather than duplicated.
    """
    missing = [c for c in mapping if c not in df.columns]
    if missing:
        raise KeyError(f"columns not found: {missing}")
    targets = set(mapping.values())
    cols = []
    for name in df.columns:
        if name in mapping:
            cols.append(F.col(name).alias(mapping[name]))
        elif name in targets:
            continue
        else:
            cols.append(F.col(name))
    return df.select(*cols)


def add_constant(df: DataFrame, name: str, value, dtype: T.DataType | None = None) -> DataFrame:
    """Add a constant column, or overwrite it where it exists."""
    lit = F.lit(value)
    if dtype is not None:
        lit = lit.cast(dtype)
    return df.withColumn(name, lit)


def _check_fill_type(df: DataFrame, column: str, value) -> T.DataType:
    dtype = df.schema[column].dataType
    numeric = isinstance(dtype, T.NumericType)
    if numeric and not isinstance(value, (int, float)) or \
            isinstance(dtype, T.StringType) and not isinstance(value, str) or \
            isinstance(dtype, T.BooleanType) and not isinstance(value, bool):
        raise TypeError(f"cannot fill {column} of type {dtype.simpleString()} with {value!r}")
    return dtype


def fill_null(df: DataFrame, value, columns: list[str]) -> DataFrame:
    """Replace missing values, null or NaN, in the listed columns.

    Unlike ``DataFrame.fillna``, a value whose type does not fit the column
    raises instead of being silently ignored.
    """
    out = df
    for c in columns:
        dtype = _check_fill_type(df, c, value)
        col = F.col(c)
        missing = col.isNull()
        if isinstance(dtype, (T.DoubleType, T.FloatType)):
            missing = missing | F.isnan(col)
        out = out.withColumn(c, F.when(missing, F.lit(value).cast(dtype)).otherwise(col))
    return out


def _falsy(col: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return col.isNull() | (col == "")
    if isinstance(dtype, T.BooleanType):
        return col.isNull() | ~col
    if isinstance(dtype, T.NumericType):
        # 0 and -0.0 are falsy; NaN is truthy.
        return col.isNull() | (col == F.lit(0).cast(dtype))
    return col.isNull()


def fill_falsy(df: DataFrame, column: str, value) -> DataFrame:
    """Replace empty-like values: null, the empty string, zero or false.

    This is truthiness-based filling: NaN and white space count as present.
    An absent column is added holding ``value``.
    """
    if column not in df.columns:
        return df.withColumn(column, F.lit(value))
    dtype = _check_fill_type(df, column, value)
    col = F.col(column)
    return df.withColumn(column, F.when(_falsy(col, dtype), F.lit(value).cast(dtype)).otherwise(col))
