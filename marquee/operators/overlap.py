"""Exact top-k most overlapping sets, without forming the pairs of a popular element.

For every set A, the k other sets B with the highest Jaccard similarity among those
sharing at least one element, ties by B's key.

Sets are gathered by an element they share.  In a group of a few sets all pairs are
compared.  A group that is larger is divided further, by a second shared element, then a
third, and so on.  What it is left with are pairs that share nothing but the elements the
group was gathered by: among those, smaller sets are more similar, so the k + 1 smallest
sets of the group (one of which may be A itself) are enough for every member.

Elements are taken in order of their frequency, the rarest first, so most pairs meet in a
small group at once and every combination is reached in one order only.  An element that
all sets of a group hold divides nothing and is passed over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.ranking import first_n_per_group
from marquee.operators.similarity import jaccard
from marquee.session import materialize

# Sets in a group whose pairs are all compared.
GROUP_SETS = 50


def _pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """(a, b, jaccard) for the sets of ``left`` and ``right`` that are in the same group."""
    other = right.select("group", F.col("a").alias("b"), F.col("elements").alias("other"))
    return (left.join(other, "group").where("a <> b")
                .select("a", "b", jaccard(F.col("elements"), F.col("other")).alias("jaccard")))


def top_overlaps(members: DataFrame, key: str, element: str, k: int = 5,
                 group_sets: int = GROUP_SETS) -> DataFrame:
    """(key, position, otherKey, jaccard) for the ``k`` most similar sets of every set.

    ``members`` holds (key, element) rows; repeats count once.  ``group_sets`` changes the
    work, not the result.
    """
    rows = members.select(F.col(key).alias("a"), F.col(element).alias("e")).distinct()
    # Counts are written before they are joined, so that the join can split the rows of a very common element.
    frequency, _ = materialize(rows.groupBy("e").agg(F.count(F.lit(1)).alias("sets")), "element-counts")
    ordered = F.array_sort(F.collect_list(F.struct("sets", "e")))
    sets, _ = materialize(rows.join(frequency, "e").groupBy("a").agg(ordered["e"].alias("elements")), "sets")
    # ``rest`` are the elements that may divide a group further.
    groups = sets.withColumns({"group": F.array().cast("array<string>"), "rest": F.col("elements"),
                               "size": F.lit(None).cast("bigint")})
    candidates = []
    while True:
        place = F.col("place") + 2
        divided = (groups.select("group", "a", "elements", "rest", F.col("size").alias("whole"),
                                 F.posexplode("rest").alias("place", "e"))
                         .select(F.array_append("group", F.col("e")).alias("group"), "a", "elements", "whole",
                                 F.slice("rest", place, F.greatest(F.size("rest") - place + 1, F.lit(0))).alias("rest")))
        sizes, _ = materialize(
            divided.groupBy("group").agg(F.count(F.lit(1)).alias("size"), F.first("whole").alias("of"))
                   .where("size > 1 AND (of IS NULL OR size < of)").drop("of"), "group-sizes")
        groups, _ = materialize(divided.drop("whole").join(sizes, "group"), "set-groups")
        small = groups.where(F.col("size") <= group_sets)
        candidates.append(_pairs(small, small))
        groups = groups.where(F.col("size") > group_sets)
        if groups.isEmpty():
            break
        smallest, _ = materialize(
            first_n_per_group(groups, ["group"], [F.size("elements").asc(), F.col("a").asc()], k + 1), "smallest-sets")
        candidates.append(_pairs(groups, smallest))
    found = candidates[0]
    for more in candidates[1:]:
        found = found.unionByName(more)
    best = first_n_per_group(found.distinct(), ["a"], [F.col("jaccard").desc(), F.col("b").asc()], k)
    return best.select(F.col("a").alias(key), "position", F.col("b").alias("otherKey"), "jaccard")
