"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, label) of every node in ``links`` (columns a, b): the smallest node reachable from it.

    Each round takes the smallest label among the neighbours, then the label's
    own label, so long chains need few rounds. Labels are written between
    rounds; nothing but the count of changes reaches the driver.
    """
    both = stored(links.select("a", "b").unionAll(links.select("b", "a")).distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("label")),
                    "labels")
    while True:
        near = (both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node"))
                .agg(F.min("label").alias("near")))
        closer = labels.join(near, "node").select("node", F.col("label").alias("old"), F.least("label", "near").alias("via"))
        found = stored(closer.join(labels.select(F.col("node").alias("via"), F.col("label").alias("next")), "via")
                       .select("node", "old", F.least("via", "next").alias("label")), "labels")
        labels = found.select("node", "label")
        if found.where("label < old").isEmpty():
            return labels
