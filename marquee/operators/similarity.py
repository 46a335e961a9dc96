"""Exact set-similarity self-join with prefix filtering.

Two sets with Jaccard similarity at least ``t`` must share a token among the
first ``|A| - ceil(t * |A|) + 1`` tokens of each set, once every set is sorted by
one global token order.  Ordering tokens rarest first makes those prefixes
consist of rare tokens, so the self-join on prefix tokens produces few candidate
pairs; each candidate is then verified exactly.  No pair is enumerated merely
because two sets fall in the same block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def jaccard(a, b):
    """Jaccard similarity of two arrays of distinct elements, as double."""
    return (F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))).cast("double")


def similar_sets(df: DataFrame, key: str, tokens: str, block: Sequence[str],
                 threshold: float) -> DataFrame:
    """Pairs (keyA < keyB) in the same ``block`` whose token sets have Jaccard >= ``threshold``.

    ``tokens`` must hold arrays of distinct elements.  Token frequencies are
    counted per block, since pairs never cross blocks.
    """
    block = list(block)
    sets = df.select(key, *block, tokens).withColumn("_n", F.size(tokens))
    exploded = sets.select(key, *block, "_n", F.explode(tokens).alias("_tok"))
    freq = exploded.groupBy(*block, "_tok").agg(F.count(F.lit(1)).alias("_freq"))
    order = Window.partitionBy(key, *block).orderBy("_freq", "_tok")
    # Prefix length |A| - ceil(t|A|) + 1, with a small slack so rounding can only lengthen it.
    prefix_len = F.col("_n") - F.ceil(F.col("_n") * F.lit(threshold) - F.lit(1e-9)) + 1
    prefixes = (exploded.join(freq, [*block, "_tok"])
                        .withColumn("_pos", F.row_number().over(order))
                        .where(F.col("_pos") <= prefix_len)
                        .select(key, *block, "_n", "_tok"))
    a = prefixes.select(F.col(key).alias("_ka"), *block, F.col("_n").alias("_na"), "_tok")
    b = prefixes.select(F.col(key).alias("_kb"), *block, F.col("_n").alias("_nb"), "_tok")
    candidates = (a.join(b, [*block, "_tok"])
                   .where((F.col("_ka") < F.col("_kb")) &
                          (F.col("_nb") >= F.col("_na") * F.lit(threshold) - F.lit(1e-9)) &
                          (F.col("_na") >= F.col("_nb") * F.lit(threshold) - F.lit(1e-9)))
                   .select("_ka", "_kb", *block).distinct())
    left = sets.select(F.col(key).alias("_ka"), *block, F.col(tokens).alias("_ta"))
    right = sets.select(F.col(key).alias("_kb"), *block, F.col(tokens).alias("_tb"))
    scored = (candidates.join(left, ["_ka", *block]).join(right, ["_kb", *block])
                        .withColumn("jaccard", jaccard(F.col("_ta"), F.col("_tb"))))
    return (scored.where(F.col("jaccard") >= F.lit(threshold))
                  .select(F.col("_ka").alias(f"{key}A"), F.col("_kb").alias(f"{key}B"), "jaccard")
                  .distinct())
