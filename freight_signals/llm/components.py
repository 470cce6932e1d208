"""Connected components of a large link table.

Alternates two steps until every node points straight at the smallest node of
its component: the large-star step hangs a node's larger neighbours on its
smallest neighbour, the small-star step does the same for its smaller ones
(Kiveris et al., 2014).  A step is one grouped minimum, which is aggregated
before the shuffle, and one join.  The join is salted, so the links of a hub
are spread over many tasks.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freight_signals.llm.common import stored

HUB_SALTS = 32


def local_roots(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest node index reachable from each of ``n`` nodes over the links left-right."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[left], root[right])
        before = root.copy()
        np.minimum.at(root, before[left], low)
        np.minimum.at(root, before[right], low)
        root = root[root]
        if np.array_equal(root, before):
            return root


def _star(links: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Link the ``other`` ends in ``links`` and each node itself to the node's smallest neighbour."""
    least = neighbours.groupBy("node").agg(F.min("other").alias("least")).withColumn(
        "least", F.least("node", "least"))
    # Never broadcast: the planner doesn't see how many times the salts repeat these rows.
    salted = least.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(HUB_SALTS - 1)))).hint("merge")
    moved = links.withColumn("salt", F.pmod(F.hash("other"), F.lit(HUB_SALTS))).join(salted, ["node", "salt"])
    return moved.select(F.col("other").alias("node"), F.col("least").alias("other")).unionByName(
        least.select("node", F.col("least").alias("other"))).where("node > other").distinct()


def components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node of its component.

    ``links`` has the long columns ``node`` and ``other``, in either order and
    with repeats.  Returns (node, component_id) without the smallest nodes
    themselves; unlinked nodes don't occur.
    """
    edges = stored(links.where("node <> other").select(
        F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")).distinct())
    while True:
        # Done when each node has one smaller neighbour that has none itself.
        parents = edges.select(F.col("other").alias("node")).distinct()
        chained = edges.join(parents, "node", "left_semi")
        forked = edges.groupBy("node").count().where("count > 1")
        if chained.isEmpty() and forked.isEmpty():
            return edges.withColumnRenamed("other", "component_id")
        turned = edges.select(F.col("other").alias("node"), F.col("node").alias("other"))
        large = _star(turned, edges.unionByName(turned))
        edges = stored(_star(large, large))
