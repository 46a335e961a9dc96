"""People who may have been entered twice with a misspelt name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.text import normalize_text
from marquee.session import cut_lineage
from marquee.sources.catalog import load_catalog

# Hashes of a name and of every text that one or two deletions leave of it.  Two names that
# are at most two edits apart always have one of these texts in common.
DELETIONS = """array_distinct(concat(array(xxhash64(name)),
    if(length(name) < 1, array(), transform(sequence(1, length(name)), i -> xxhash64(overlay(name, '', i, 1)))),
    if(length(name) < 2, array(), flatten(transform(sequence(1, length(name) - 1), i ->
        transform(sequence(i, length(name) - 1), j -> xxhash64(overlay(overlay(name, '', i, 1), '', j, 1))))))))"""


def person_name_typos(names: DataFrame, max_distance: int = 2) -> DataFrame:
    """Pairs of people of one birth year whose normalised names are one or two edits apart.

    An edit inserts, deletes or replaces one character.  Each different name is compared
    once, however many people bear it.  The work per name grows with the square of its length.
    """
    people = cut_lineage(names.where(F.col("birthYear").isNotNull())
                              .select("nconst", "primaryName", "birthYear", normalize_text("primaryName").alias("name")))
    spelt = cut_lineage(people.select("birthYear", "name").distinct().withColumn("id", F.monotonically_increasing_id()))
    # Only numbers travel with the many texts, once; most texts are left of a single name and
    # go no further.  Names are looked up for the few pairs that share one.
    keys = spelt.select("id", "birthYear", F.explode(F.expr(DELETIONS)).alias("left_over")).select(
        "id", F.xxhash64("birthYear", "left_over").alias("key"))
    held = cut_lineage(keys.withColumn("names", F.count(F.lit(1)).over(Window.partitionBy("key")))
                           .where("names > 1").select("key", "id"))
    shared = held.join(held.withColumnRenamed("id", "other"), "key").where("id < other").select("id", "other").distinct()
    close = (shared.join(spelt.select("id", F.col("name").alias("one"), "birthYear"), "id")
                   .join(spelt.select(F.col("id").alias("other"), F.col("name").alias("two"),
                                      F.col("birthYear").alias("year")), "other").where("birthYear = year").drop("year")
                   .withColumn("distance", F.levenshtein("one", "two", max_distance)).where("distance >= 1"))
    sides = {side: people.select("birthYear", F.col("name").alias(name), F.struct("nconst", "primaryName").alias(side))
             for side, name in (("left", "one"), ("right", "two"))}
    pairs = close.join(sides["left"], ["birthYear", "one"]).join(sides["right"], ["birthYear", "two"])
    first, second = F.least("left", "right"), F.greatest("left", "right")
    return pairs.select(first["nconst"].alias("nconstA"), second["nconst"].alias("nconstB"),
                        first["primaryName"].alias("nameA"), second["primaryName"].alias("nameB"), "birthYear", "distance")


def person_name_typos_job(spark: SparkSession, root: str) -> DataFrame:
    return person_name_typos(load_catalog(spark, root).names)
