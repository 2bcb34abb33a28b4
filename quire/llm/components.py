"""Connected components: within one array in numpy, and over a whole table in Spark."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.tables import stored


def merged_labels(labels: np.ndarray, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Smallest member of every component after joining ``one[i]`` with ``other[i]``.

    ``labels`` holds each member's component so far, as its smallest member.
    """
    while True:
        left, right = labels[one], labels[other]
        apart = left != right
        if not apart.any():
            return labels
        labels = labels.copy()
        np.minimum.at(labels, np.maximum(left, right)[apart], np.minimum(left, right)[apart])
        while not np.array_equal(higher := labels[labels], labels):
            labels = higher


def connected(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (one, other), two columns of ids.

    A component is named after its smallest node.  Large-star and small-star
    steps alternate until nothing changes: the first links a node's larger
    neighbours to its smallest one, the second its smaller neighbours.  Each
    round is stored in the shared checkpoint folder.  Nodes of any degree are
    met by aggregates that combine before the shuffle and by joins with one
    row per node.
    """
    links = edges.select(F.greatest("one", "other").alias("high"), F.least("one", "other").alias("low"))
    links = stored(links.where("high > low").distinct(), "links")
    state = None
    while (now := links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()) != state:
        state = now
        near = links.select(F.col("high").alias("node"), F.col("low").alias("near"))
        near = near.unionByName(links.select(F.col("low").alias("node"), F.col("high").alias("near")))
        least = near.groupBy("node").agg(F.min("near").alias("low"))
        large = near.join(least, "node").where("near > node")
        large = large.select(F.col("near").alias("high"), F.least("node", "low").alias("low")).distinct()
        lowest = large.groupBy("high").agg(F.min("low").alias("lowest"))
        small = large.join(lowest, "high").select(
            F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(F.col("low")).alias("high"), F.col("lowest").alias("low")
        )
        links = stored(small.distinct(), "links")
    centres = links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(centres)
