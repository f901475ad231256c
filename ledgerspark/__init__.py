"""ledgerspark: multi-dimensional subtotal reports and table reconciliation on Spark.

The library reads invoice and counterparty-tier tables (Parquet or raw CSV
lines), joins facts to lookups, computes conditional sums, maxima and custom
reductions, rolls them up over every combination of dimensions with labelled
``Total`` rows, writes the results, and lists the rows on which two tables
differ.  Every operator is a function from DataFrames to a DataFrame, so
Catalyst plans the whole job and Spark runs it at cluster scale.
"""

from ledgerspark.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
