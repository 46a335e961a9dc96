"""Mixing sources to target weights by Pareto order sampling.

A source's target is a number of words.  Where the target is a multiple of what the
source holds, every document is taken that many whole times for certain; the rest of the
target is a sample.  Documents are ranked by their random odds divided by their inclusion
odds (Pareto order sampling) and taken from the least on until the target is filled, so
the sample has a fixed size in words and every document its own chance: its inclusion odds
are in proportion to its words.

Ranking a source does not bring it together in one task: words are summed over bins of
the ranking, the bin in which the target is reached is found from those sums, and only
the documents of that bin are put in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.session import materialize
from marquee.llm.tables import WORD, corpus_table

WEIGHTS = (1, 2, 3)
MAX_COPIES = 3
RANK_BINS = 4096
# Tasks that the documents of one source are dealt to when they meet what is known of it.
SOURCE_PARTS = 32


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   max_copies: int = MAX_COPIES) -> DataFrame:
    """Words to take from each source: source, source_size, mean_size (of a document), target.

    ``sizes`` has source and size columns.  Sources in code point order (null last) weigh
    ``weights`` in turn and share the sum of all sizes.  No target exceeds ``max_copies``
    times its source; what that cuts off is shared by weight among the other sources.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.avg("size").alias("mean_size"))
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(w) for w in weights]),
                          ((F.row_number().over(in_order) - 1) % len(weights) + 1).cast("int"))
    limited = (totals.withColumn("weight", weight)
                     .withColumn("most", F.col("source_size") * max_copies)
                     .withColumn("most_per_weight", F.col("most") / F.col("weight")))
    # From the source that fills up first to the last: the words per weight left to a
    # source when all before it are full.  The first that they do not fill sets the level.
    filling = Window.orderBy("most_per_weight", F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onward = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everywhere = Window.partitionBy()
    left = F.sum("source_size").over(everywhere) - F.coalesce(F.sum("most").over(before), F.lit(0))
    levels = limited.withColumn("level", left / F.sum("weight").over(onward))
    open_level = F.when(F.col("level") < F.col("most_per_weight"), F.col("level"))
    return (levels.withColumn("share", F.max(open_level).over(everywhere))
                  .select("source", "source_size", "mean_size",
                          F.when(F.col("level") < F.col("most_per_weight"), F.col("weight") * F.col("share"))
                           .otherwise(F.col("most")).cast("double").alias("target")))


def _with_source(docs: DataFrame, known: DataFrame) -> DataFrame:
    """``docs`` with the columns that ``known`` (one row per source, named ``of``) has for their source.

    A source may hold most documents, so its row is repeated and each copy meets a part of them.
    """
    parts = known.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SOURCE_PARTS - 1))))
    dealt = docs.withColumn("dealt", F.pmod(F.xxhash64("doc_id"), F.lit(SOURCE_PARTS)))
    return dealt.join(parts, F.col("source").eqNullSafe(F.col("of")) & (F.col("dealt") == F.col("part")),
                      "left").drop("of", "part", "dealt")


def sample_copies(sizes: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """How often each document is taken: the columns of ``sizes``, source_size, target and copies.

    ``sizes`` has doc_id, source and size.  The draw depends only on ``seed`` and doc_id, so
    reruns agree on any partitioning; repeated doc_ids share their random number.
    """
    ratio = F.col("target") / F.greatest(F.col("source_size"), F.lit(1))
    plan = targets.select(F.col("source").alias("of"), "source_size", "mean_size", "target",
                          F.floor(ratio).cast("int").alias("whole"), (ratio - F.floor(ratio)).alias("chance"))
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + 0.5) / float(2 ** 53)
    # An empty document fills nothing, but has a chance like one of a single word.
    relative_size = F.greatest(F.col("size"), F.lit(1)) / F.greatest(F.col("mean_size"), F.lit(1.0))
    odds = (uniform / (1 - uniform)) / (relative_size * F.col("chance") / (1 - F.col("chance")))
    ranked = (_with_source(sizes, plan)
                   .withColumn("rank", F.when(F.col("chance") > 0, odds / (1 + odds)).otherwise(1.0))
                   .withColumn("bin", F.floor(F.col("rank") * RANK_BINS)))
    rest = F.first("target") - F.first("whole") * F.first("source_size")
    bins = ranked.groupBy("source", "bin").agg(F.sum("size").alias("words"), rest.alias("rest"))
    so_far = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    cuts = (bins.withColumn("before", F.coalesce(F.sum("words").over(so_far), F.lit(0)))
                .where("before < rest").groupBy("source")
                .agg(F.max(F.struct("bin", "before", "rest")).alias("cut"))
                .select(F.col("source").alias("of"), "cut"))
    ranked = _with_source(ranked, cuts)
    clear = ranked.where("cut IS NULL OR bin <> cut.bin").withColumn(
        "copies", F.col("whole") + F.coalesce(F.col("bin") < F.col("cut.bin"), F.lit(False)).cast("int"))
    earlier = (Window.partitionBy("source").orderBy("rank", "doc_id", "size")
                     .rowsBetween(Window.unboundedPreceding, -1))
    reached = F.col("cut.before") + F.coalesce(F.sum("size").over(earlier), F.lit(0)) + F.col("size") / 2
    border = ranked.where("bin = cut.bin").withColumn(
        "copies", F.col("whole") + (reached <= F.col("cut.rest")).cast("int"))
    return clear.unionByName(border).select(*sizes.columns, "source_size", "target", "copies")


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES,
                seed: int = 0) -> DataFrame:
    """How often to repeat each document so that sources reach their weights.

    Returns doc_id, source, size (words of the text), source_size, target and copies, from
    0 to ``max_copies``.  A null or empty text has size 0 and a null source is a source of
    its own.  Other columns are ignored; an empty table gives no rows.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")
    sizes, _ = materialize(docs.select("doc_id", "source", size.alias("size")), "sizes")
    targets, _ = materialize(source_targets(sizes, weights, max_copies), "targets")
    return sample_copies(sizes, targets, seed)


def repeat_documents(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """Each row of ``docs`` as often as ``mix`` takes its doc_id.

    If a doc_id is repeated, its rows are all taken as often as the one taken most.
    """
    copies = mix.where("copies > 0").groupBy("doc_id").agg(F.max("copies").alias("copies"))
    taken = copies.select("doc_id", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
    return docs.join(taken, docs["doc_id"].eqNullSafe(taken["doc_id"])).select(*[docs[c] for c in docs.columns])


def source_mix_job(spark: SparkSession, root: str) -> DataFrame:
    """Words that the mix takes of every document."""
    return (mix_sources(corpus_table(spark, root, "documents"))
            .withColumn("taken", F.col("copies") * F.col("size"))
            .select("doc_id", "size", "source_size", "target", "taken", "copies"))
