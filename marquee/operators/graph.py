"""Iterative graph algorithms on DataFrames.

Collaboration graphs are kept bipartite, as (title, person) credit edges: two
people are linked through a shared title, and walking person -> title -> person
reaches every collaborator without ever materialising the pairs of people on a
title (a title with a large crew, or a person on a third of all titles, would
otherwise blow up quadratically).

The edge list and every round's result are written as tables in the cluster's
checkpoint folder (:func:`marquee.session.cut_lineage`), so plans stay short and
a lost executor costs one round, not the whole chain.
"""

from __future__ import annotations

from itertools import count

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.components import connected_components as linked_nodes
from marquee.session import cut_lineage, discard, materialize


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def bfs_distances(edges: DataFrame, source: str) -> DataFrame:
    """Fewest person-title-person links from ``source`` to every reachable person.

    ``edges`` holds (tconst, nconst) credit edges.  With L(k) the people at
    distance k, a title with a person in L(k) has no person below distance k - 1,
    so the titles first reached from L(k) are titles(L(k)) minus titles(L(k-1)),
    and their people not in L(k) form L(k+1).  Each round therefore needs only
    the two latest levels; it writes one table (the new level) and the visited
    sets are never rewritten.  The edges are shuffled twice in all, by person and
    by title, and stay where they are; rounds move only what they reach.
    """
    spark = edges.sparkSession
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    edges, edges_path = materialize(edges.select("tconst", "nconst"))
    frontier = cut_lineage(edges.where(F.col("nconst") == F.lit(source)).select("nconst").distinct())
    if frontier.isEmpty():
        discard(spark, edges_path)
        return spark.createDataFrame([], "nconst string, distance int")
    # A lost block is read again from the written table.
    by_person, by_title = (edges.repartition(n_parts, side).persist(StorageLevel.MEMORY_AND_DISK)
                           for side in ("nconst", "tconst"))

    def titles_of(people: DataFrame) -> DataFrame:
        return by_person.join(people, "nconst", "left_semi").select("tconst").distinct()

    levels = [frontier.withColumn("distance", F.lit(0))]
    previous = None
    for distance in count(1):
        titles = titles_of(frontier)
        if previous is not None:
            titles = titles.join(titles_of(previous), "tconst", "left_anti")
        people = cut_lineage(by_title.join(titles, "tconst", "left_semi").select("nconst").distinct()
                                     .join(frontier, "nconst", "left_anti"))
        if people.isEmpty():
            break
        levels.append(people.withColumn("distance", F.lit(distance)))
        previous, frontier = frontier, people
    by_person.unpersist()
    by_title.unpersist()
    discard(spark, edges_path)
    return _union_all(levels).select("nconst", F.col("distance").cast("int"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(nconst, componentId) with componentId the least person id connected to each person.

    People are numbered, and each title links its people to one of them.  These links are
    contracted (:mod:`marquee.operators.components`): every round works only on the links that are
    left between merged people, so the first round costs more than all others together.
    """
    spark = edges.sparkSession
    edges, edges_path = materialize(edges.select("tconst", "nconst").where("tconst IS NOT NULL"))
    people, people_path = materialize(edges.select("nconst").distinct().withColumn("id", F.monotonically_increasing_id()))
    crews = edges.join(people, "nconst").groupBy("tconst").agg(F.collect_set("id").alias("ids")).where("size(ids) > 1")
    groups, groups_path = materialize(linked_nodes(
        crews.select(F.col("ids")[0].alias("first"), F.explode("ids").alias("id"))))
    linked, linked_path = materialize(people.join(groups, F.col("id") == F.col("node"), "left")
                                            .select("nconst", "component"))
    # One row for each group of two people or more; written, so that the join can split a large group.
    least, least_path = materialize(linked.where("component IS NOT NULL").groupBy("component")
                                          .agg(F.min("nconst").alias("least")))
    labels, _ = materialize(linked.join(least, "component", "left")
                                  .select("nconst", F.coalesce("least", "nconst").alias("componentId")))
    for path in (edges_path, people_path, groups_path, linked_path, least_path):
        discard(spark, path)
    return labels


def pagerank(weighted_edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-5,
             check_every: int = 5, partitions: int | None = None) -> DataFrame:
    """Weighted PageRank over a symmetric graph given as (a, b, weight) with a < b.

    Returns (node, score) with scores summing to 1.  Edges are stored once,
    hash-partitioned and sorted by source node, and the scores are partitioned the
    same way, so each round shuffles only the contributions (partially aggregated
    per destination).  Every ``check_every`` rounds the scores are checkpointed and
    the largest relative change of the last round is measured; the loop stops when it
    falls below ``tolerance`` (the remaining relative error is then a small multiple of it).

    Each round also looks back at the scores before the last ones (the Chebyshev
    semi-iteration, which a symmetric graph allows).  The error then shrinks to 0.56 of
    itself per round at a damping of 0.85, instead of to 0.85.

    The iteration starts from the teleport term plus the weighted degree share,
    the random walk's stationary distribution on an undirected graph, which is
    much closer to the answer than a uniform start.
    """
    spark = weighted_edges.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    both = (weighted_edges.select(F.col("a").alias("src"), F.col("b").alias("dst"), "weight")
            .unionByName(weighted_edges.select(F.col("b").alias("src"), F.col("a").alias("dst"),
                                               "weight")))
    totals = both.groupBy("src").agg(F.sum("weight").alias("total"))
    # A node's edge to itself has no weight: it only carries its scores to the next round.
    stored, edges_path = materialize(
        both.join(totals, "src").select("src", "dst", (F.col("weight") / F.col("total")).alias("p"))
            .unionByName(totals.select("src", F.col("src").alias("dst"), F.lit(None).cast("double").alias("p"))))
    # Kept hash-partitioned by source for the whole loop; a lost block is re-read
    # from the written table.
    edges = stored.repartition(n_parts, "src").sortWithinPartitions("src").persist(StorageLevel.MEMORY_AND_DISK)
    summary = totals.agg(F.count(F.lit(1)).alias("n"), F.sum("total").alias("w")).first()
    nodes = summary["n"]
    if nodes == 0:
        edges.unpersist()
        discard(spark, edges_path)
        return spark.createDataFrame([], "node string, score double")
    base = (1.0 - damping) / nodes
    start = F.lit(base) + F.lit(damping) * F.col("total") / F.lit(float(summary["w"]))
    scores, scores_path = materialize(totals.select(F.col("src").alias("node"), start.alias("score"),
                                                    F.lit(0.0).alias("before")))
    own, step = F.col("p").isNull(), 1.0
    for round_no in count(1):
        sums = (scores.join(edges, scores["node"] == edges["src"]).groupBy("dst")
                      .agg(F.sum(F.col("score") * F.col("p")).alias("s"), F.max(F.when(own, F.col("score"))).alias("last"),
                           F.max(F.when(own, F.col("before"))).alias("before")))
        plain = F.lit(base) + F.lit(damping) * F.col("s")
        scores = sums.select(F.col("dst").alias("node"),
                             (F.lit(step) * plain + F.lit(1.0 - step) * F.col("before")).alias("score"),
                             F.col("last").alias("before"))
        step = 1.0 / (1.0 - damping ** 2 * (2.0 if round_no == 1 else step) / 4.0)
        if round_no % check_every == 0:
            previous_path = scores_path
            scores, scores_path = materialize(scores)
            change = scores.agg(F.max(F.abs(F.col("score") - F.col("before")) / F.col("before"))).first()[0]
            discard(spark, previous_path)
            if change is not None and change < tolerance:
                break
    edges.unpersist()
    discard(spark, edges_path)
    return scores.select("node", "score")
