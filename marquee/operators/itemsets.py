"""Closed groups: sets of elements that several holders share, and that cannot grow.

Groups are found level by level.  A group of holders starts with one element they share
and is divided by further elements.  All elements that its holders share are its closure;
a closure that holds an earlier element was reached, or will be, by starting there, so
that branch ends.  Every closed group is thus found exactly once, and no others are formed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import materialize


def closed_groups(members: DataFrame, holder: str, element: str, min_elements: int,
                  min_holders: int = 2) -> DataFrame:
    """(elements, holders): every closed group of at least ``min_elements``, with its number of holders.

    ``members`` holds (holder, element) rows; repeats count once.  ``elements`` is sorted.
    A holder leaves a branch as soon as the elements left to it cannot make up a group of
    ``min_elements``.  Holders of a large enough group never leave on the way to it.
    """
    rows = members.select(F.col(holder).alias("holder"), F.col(element).alias("element")).distinct()
    # Counts are written before they are joined, so that the join can split the rows of a very common element.
    frequency, _ = materialize(rows.groupBy("element").agg(F.count(F.lit(1)).alias("rank"))
                                   .where(F.col("rank") >= min_holders), "item-counts")
    # Rare elements come first: few holders share them, so most branches end at once.
    item = F.struct("rank", "element").alias("item")
    lists, _ = materialize(rows.join(frequency, "element").select("holder", item)
                               .groupBy("holder").agg(F.array_sort(F.collect_list("item")).alias("items")), "item-lists")
    no_items = F.lit(None).cast(lists.schema["items"].dataType)
    branches = lists.select("holder", "items", F.array().cast("array<string>").alias("path"),
                            F.coalesce(no_items, F.array()).alias("closure"), F.lit(None).cast(
                                lists.schema["items"].dataType.elementType).alias("last"))
    found = []
    while True:
        divided = (branches.select("holder", "items", "path", "closure", "last", F.posexplode("items").alias("place", "item"))
                           .where("(last IS NULL OR item > last) AND NOT array_contains(closure, item)")
                           .where(F.size("items") - F.col("place") + F.expr("size(filter(closure, c -> c < item))")
                                  >= min_elements)
                           .withColumn("path", F.array_append("path", F.col("item.element"))).drop("last", "place"))
        sizes, _ = materialize(divided.groupBy("path").agg(F.count(F.lit(1)).alias("holders"))
                                      .where(F.col("holders") >= min_holders), "group-sizes")
        groups, _ = materialize(divided.join(sizes, "path"), "item-groups")
        if groups.isEmpty():
            break
        shared = (groups.select("path", "holders", "item", "closure", F.explode("items").alias("other"))
                        .groupBy("path", "holders", "item", "closure", "other").agg(F.count(F.lit(1)).alias("n"))
                        .where("n = holders").groupBy("path", "holders", "item", "closure")
                        .agg(F.array_sort(F.collect_list("other")).alias("shared"))
                        .where("NOT exists(shared, other -> other < item AND NOT array_contains(closure, other))"))
        closures, _ = materialize(shared.select("path", "holders", "shared"), "item-closures")
        found.append(closures.where(F.size("shared") >= min_elements)
                             .select(F.array_sort(F.col("shared.element")).alias("elements"), "holders"))
        branches = groups.select("holder", "items", "path", F.col("item").alias("last")).join(
            closures.select("path", F.col("shared").alias("closure")), "path")
    if not found:
        return lists.select(F.array(F.lit("")).alias("elements"), F.lit(0).cast("bigint").alias("holders")).limit(0)
    return reduce(DataFrame.unionByName, found)
