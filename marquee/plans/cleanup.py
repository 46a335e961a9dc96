"""Merging people who were entered twice, with every credit that names them.

A run writes people, crew and principals as one version folder, marked complete last, so a
reader sees the old tables or the new ones, never ids of both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.lists import split_list
from marquee.plans.integrity import duplicate_person_candidates
from marquee.schemas import NAMES
from marquee.session import cut_lineage, fresh_folder
from marquee.sources import tables
from marquee.sources.catalog import load_catalog, read_table


def retired_people(names: DataFrame) -> DataFrame:
    """(nconst, keptNconst) for everyone entered under more than one id, but the least id of each."""
    same = ["normalizedName", "birthYear"]
    people = cut_lineage(duplicate_person_candidates(names))
    kept = people.groupBy(*same).agg(F.min("nconst").alias("keptNconst"))
    return people.join(kept, same).where("nconst <> keptNconst").select("nconst", "keptNconst")


def merge_people(names: DataFrame, retired: DataFrame) -> DataFrame:
    """People without the retired ones, whose values fill what those who stay lack."""
    owners = names.join(retired, "nconst", "left").withColumn("keptNconst", F.coalesce("keptNconst", "nconst"))
    # The one who stays has the least id, so the least id with a value is their own if they have one.
    first_known = [F.expr(f"min_by({c}, nconst) FILTER (WHERE {c} IS NOT NULL)").alias(c)
                   for c in NAMES.names if c != "nconst"]
    return owners.groupBy("keptNconst").agg(*first_known).withColumnRenamed("keptNconst", "nconst")


def _replaced(column: str) -> Column:
    ids = F.transform(split_list(column), lambda person: F.coalesce(F.element_at("replacements", person), person))
    return F.when(F.col("replacements").isNull(), F.col(column)).otherwise(F.array_join(ids, ",")).alias(column)


def merge_duplicate_people(spark: SparkSession, store: str, names: DataFrame, crew: DataFrame,
                           principals: DataFrame) -> DataFrame:
    """Write the merged tables as a new version at ``store``; return what was replaced per retired person.

    Running it again on the tables it wrote retires nobody.
    """
    version = tables.new_version_path(store)
    retired_people(names).write.parquet(f"{version}/retired")
    retired = spark.read.parquet(f"{version}/retired")
    merge_people(names, retired).write.parquet(f"{version}/name_basics")
    credited = F.concat(*[F.coalesce(split_list(c), F.array().cast("array<string>")) for c in ("directors", "writers")])
    named = cut_lineage(crew.select("tconst", F.explode(credited).alias("nconst")).join(retired, "nconst"))
    # Only titles that name a retired person get replacements; the other rows pass unchanged.
    replacements = named.groupBy("tconst").agg(
        F.map_from_entries(F.collect_set(F.struct("nconst", "keptNconst"))).alias("replacements"))
    (crew.join(replacements, "tconst", "left").select("tconst", _replaced("directors"), _replaced("writers"))
         .write.parquet(f"{version}/title_crew"))
    (principals.join(retired, "nconst", "left").withColumn("nconst", F.coalesce("keptNconst", "nconst"))
               .select(*principals.columns).write.parquet(f"{version}/title_principals"))
    counts = {"crewCredits": named, "principalCredits": principals.join(retired.select("nconst"), "nconst")}
    report = retired
    for name, credits in counts.items():
        report = report.join(credits.groupBy("nconst").agg(F.count(F.lit(1)).alias(name)), "nconst", "left")
    report.na.fill(0, [*counts]).write.parquet(f"{version}/report")
    tables.complete_version(spark, version)
    return spark.read.parquet(f"{version}/report")


def duplicate_people_merge_job(spark: SparkSession, root: str) -> DataFrame:
    catalog = load_catalog(spark, root)
    return merge_duplicate_people(spark, fresh_folder(spark, "merged_people"), catalog.names, catalog.crew,
                                  read_table(spark, root, "title_principals"))
