"""Groups of things that links connect, computed as joins over the links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmart.llm.session import checkpointed


def connected(links: DataFrame) -> DataFrame:
    """``node, component`` for each end of ``links`` (``a``, ``b``): the smallest node that its links reach.

    Each task first reduces its links to one for each node. Then in each round every group of nodes joins the
    smallest group that any of its members is linked to, and that group's own choice, so the number of groups falls by
    half at least. Nothing but the news of a change comes to the driver.
    """
    forest = links.select("a", "b").mapInArrow(_forest, "a long, b long").where("a != b")
    # A node of a large group comes out of many tasks with a link each: where these meet, about one is left.
    forest = forest.repartition("a").sortWithinPartitions("a").mapInArrow(_forest, "a long, b long").where("a != b")
    both = checkpointed(forest.union(forest.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("component"))
    while True:
        labels = checkpointed(labels)
        seen = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("_least"))
        least = labels.join(seen, F.col("node") == F.col("a")).select("component", F.least("component", "_least").alias("_to"))
        joins = checkpointed(least.groupBy("component").agg(F.min("_to").alias("_to")))
        if not joins.where("component != _to").take(1):
            return labels
        then = joins.select(F.col("component").alias("_next"), F.col("_to").alias("_then"))
        joins = joins.join(then, F.col("_to") == F.col("_next"), "left")
        joins = joins.select(F.col("component").alias("_old"), F.coalesce("_then", "_to").alias("_new"))
        labels = labels.join(joins, F.col("component") == F.col("_old")).select("node", F.col("_new").alias("component"))


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The links of an Arrow batch as one from each node to the smallest it reaches there."""
    for batch in batches:
        ends = np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()])
        ids, at = np.unique(ends, return_inverse=True)
        a, b = at.reshape(2, -1)
        yield pa.record_batch([ids, smallest_reached(ids, a, b)], names=["a", "b"])


def smallest_reached(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each place in ``ids`` the smallest id that links between the places ``a`` and ``b`` reach, in one task."""
    reached = ids.copy()
    while True:
        low, before = np.minimum(reached[a], reached[b]), reached.copy()
        np.minimum.at(reached, a, low)
        np.minimum.at(reached, b, low)
        if np.array_equal(reached, before):
            return reached
