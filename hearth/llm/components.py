"""Groups of linked items: connected components of a links table, and spanning links of small blocks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.session import checkpoint_root


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node that has a link; the component is its smallest node.

    Links are rewired in turns until every node points straight at its group's smallest
    one: first each node hands its larger neighbours its smallest neighbour, then its smaller ones.
    The table never grows, and each turn is checkpointed to shared storage, so the plan
    stays short and lost executors cost one turn at most.  Null ends and links of a node to itself are ignored.
    """
    checkpoint_root(links.sparkSession)
    up = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct().checkpoint()
    before = None
    while True:
        state = up.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if tuple(state) == before or not state[0]:
            return up.select("node", F.col("to").alias("component")).union(
                up.select(F.col("to").alias("node"), F.col("to").alias("component"))).distinct()
        before = tuple(state)
        least = up.select("node", "to").union(up.select(F.col("to").alias("node"), F.col("node").alias("to"))).groupBy("node").agg(
            F.least("node", F.min("to")).alias("least"))
        larger = up.select(F.col("to").alias("node"), F.col("node").alias("other")).join(least, "node").select(
            F.col("other").alias("node"), F.col("least").alias("to"))
        star = larger.distinct()
        least = star.groupBy("node").agg(F.min("to").alias("least"))
        up = star.join(least, "node").select(F.col("to").alias("node"), F.col("least").alias("to")).where("node != to").union(
            least.select("node", F.col("least").alias("to"))).distinct().checkpoint()


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As few links as keep the same nodes connected: from each node to the smallest one of its group."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    u, v = at[:len(a)], at[len(a):]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[u], label[v])
        new = label.copy()
        np.minimum.at(new, u, low)
        np.minimum.at(new, v, low)
        np.minimum.at(new, label[u], low)
        np.minimum.at(new, label[v], low)
        new = new[new]
        if (new == label).all():
            break
        label = new
    other = label != np.arange(len(nodes))
    return nodes[other], nodes[label[other]]
