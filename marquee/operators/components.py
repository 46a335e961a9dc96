"""Distributed union-find over link tables.

Links between people, documents, lines or vectors are a DataFrame of node pairs that may be
far larger than any one machine, so components are found by contraction: tasks first
reduce their share of the links to a forest with a local union-find, then every node
merges with the neighbour of least rank, links are rewritten between the merged nodes,
and the loop goes on until no link is left.  Ranks are a hash that changes with every
third contraction, so even a long chain shrinks by a constant factor.  In between, ranks
are the nodes themselves, which joins a whole forest to its roots at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import discard, materialize

# Links that one task reduces to a forest, which bounds its memory.
LINKS_PER_TASK = 200_000


def forest(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Union-find over node pairs: each node that is not a root, with its root.

    Roots are the least node of each component.  ``left`` and ``right`` are
    integer arrays of equal length.
    """
    nodes, flat = np.unique(np.concatenate([left, right]), return_inverse=True)
    parent = np.arange(len(nodes))
    a, b = flat[:len(left)], flat[len(left):]
    while True:
        low, high = np.minimum(parent[a], parent[b]), np.maximum(parent[a], parent[b])
        open_links = low != high
        if not open_links.any():
            break
        a, b = a[open_links], b[open_links]
        np.minimum.at(parent, high[open_links], low[open_links])
        while True:
            above = parent[parent]
            if np.array_equal(above, parent):
                break
            parent = above
    child = np.flatnonzero(parent != np.arange(len(nodes)))
    return nodes[child], nodes[parent[child]]


def _forest_of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the links of a partition by a forest, folding in one batch after another."""
    a = b = np.empty(0, dtype=np.int64)
    for batch in batches:
        a, b = forest(np.concatenate([a, batch.column(0).to_numpy(zero_copy_only=False)]),
                      np.concatenate([b, batch.column(1).to_numpy(zero_copy_only=False)]))
    if len(a):
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links``, component being its least reachable node.

    ``links`` has two bigint columns naming the linked nodes; direction, repeats and
    links of a node with itself do not matter.  Nodes that appear in no link between
    two different nodes are not returned, so callers treat a missing node as its own
    component.  An empty link table gives an empty result.
    """
    spark = links.sparkSession
    one, two = links.columns
    links, path = materialize(
        links.select(F.col(one).alias("a"), F.col(two).alias("b")).where("a <> b")
             .mapInArrow(_forest_of_partition, "a bigint, b bigint"), "links")
    labels = labels_path = None
    salt = 0
    while count := links.count():
        salt += 1

        def rank(column: str):
            order = F.lit(0).cast("bigint") if salt % 3 else F.xxhash64(F.col(column), F.lit(salt))
            return F.struct(order.alias("rank"), F.col(column).alias("node"))

        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        merged, merged_path = materialize(
            both.groupBy("a").agg(F.min(rank("b")).alias("least"))
                .select(F.col("a").alias("node"), F.least("least", rank("a"))["node"].alias("label")),
            "labels")
        ends = {side: merged.select(F.col("node").alias(side), F.col("label").alias(f"{side}_label"))
                for side in ("a", "b")}
        links, next_path = materialize(
            links.join(ends["a"], "a").join(ends["b"], "b")
                 .select(F.col("a_label").alias("a"), F.col("b_label").alias("b"))
                 .where("a <> b").distinct().coalesce(-(-count // LINKS_PER_TASK))
                 .mapInArrow(_forest_of_partition, "a bigint, b bigint"), "links")
        discard(spark, path)
        path = next_path
        if labels is None:
            labels, labels_path = merged, merged_path
            continue
        moved = merged.select(F.col("node").alias("label"), F.col("label").alias("next"))
        labels, next_path = materialize(
            labels.join(moved, "label", "left")
                  .select("node", F.coalesce("next", "label").alias("label")), "labels")
        for old in (labels_path, merged_path):
            discard(spark, old)
        labels_path = next_path
    discard(spark, path)
    if labels is None:
        return spark.createDataFrame([], "node bigint, component bigint")
    least = labels.groupBy("label").agg(F.min("node").alias("component"))
    return labels.join(least, "label").select("node", "component")
