"""Connected groups of a link table, by joins only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from every linked id: ``id``, ``component_id``.

    ``links`` has two columns of the same ordered type and may repeat a pair
    in either direction; rows with a null are passed over.  Each round gives
    an id the smallest label among its neighbours and then that label's own
    label, so the distance covered doubles from round to round.  Every round
    is written to shared storage, so a lost executor repeats one round at most.
    """
    a, b = links.columns
    edges = links.where(F.col(a).isNotNull() & F.col(b).isNotNull()).select(F.col(a).alias("id"), F.col(b).alias("other"))
    edges = stored(edges.unionByName(edges.select(F.col("other").alias("id"), F.col("id").alias("other"))).distinct(), "links")
    labels = stored(edges.groupBy("id").agg(F.least("id", F.min("other")).alias("label")), "labels")
    while True:
        near = (edges.join(labels.select(F.col("id").alias("other"), "label"), "other")
                .groupBy("id").agg(F.min("label").alias("near")))
        hooked = labels.join(near, "id").select("id", F.col("label").alias("before"), F.least("label", "near").alias("label"))
        # A label is itself an id; its own label is at most as large.
        ahead = labels.select(F.col("id").alias("label"), F.col("label").alias("ahead"))
        labels = stored(hooked.join(ahead, "label").select(
            "id", F.least("label", "ahead").alias("label"), (F.least("label", "ahead") != F.col("before")).alias("moved")), "labels")
        if labels.where("moved").isEmpty():
            return labels.select("id", F.col("label").alias("component_id"))
        labels = labels.drop("moved")
