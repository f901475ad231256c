"""Tables stored by the hash of a key, so that joins and sums by that key need no shuffle."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame


def write_bucketed(df: DataFrame, path: str, key: str, buckets: int) -> DataFrame:
    """Store ``df`` under ``path`` in ``buckets`` parts by ``key``, sorted within each; returns the stored table.

    Tables with the same number of buckets join part by part.  All rows of a key
    lie in one part, so a key that holds a large share of the rows makes one task
    long; use ``skew_aware_lookup_join`` for such data.  The table is listed in
    the session's catalog under a name of its own.
    """
    name = f"by_{key}_{uuid.uuid4().hex[:12]}"
    # One task writes each part whole, so there is one file a part.
    (df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key).option("path", path).saveAsTable(name))
    return df.sparkSession.table(name)
