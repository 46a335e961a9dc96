"""Exports that gather what the catalog knows about a title or a role in one row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.lists import split_list
from marquee.session import fresh_folder
from marquee.sources.catalog import load_catalog, read_table


def person_title_roles(principals: DataFrame, names: DataFrame, titles: DataFrame) -> DataFrame:
    """Every principal credit with the person's name and the title's name, type and year, where known."""
    return (principals.join(names.select("nconst", "primaryName"), "nconst", "left")
                      .join(titles.select("tconst", "primaryTitle", "titleType", "startYear"), "tconst", "left")
                      .select("nconst", "primaryName", "tconst", "ordering", "primaryTitle", "titleType",
                              "startYear", "category", "characters"))


def _credited(crew: DataFrame, column: str) -> DataFrame:
    return (crew.select("tconst", F.posexplode(split_list(column)).alias("ordering", "nconst"))
                .select("tconst", F.lit(column).alias("part"), F.col("ordering").cast("bigint"), "nconst",
                        F.lit(None).cast("string").alias("category"),
                        F.lit(None).cast("array<string>").alias("characters")))


def _people(part: str, *fields: str) -> Column:
    """The people of one part of a title's credits, in listed order."""
    chosen = F.filter("people", lambda person: person["part"] == part)
    people = F.transform(chosen, lambda person: F.struct(*[person[name].alias(name) for name in fields]))
    return F.coalesce(people, F.array()).alias(part)


def title_documents(titles: DataFrame, ratings: DataFrame, crew: DataFrame, principals: DataFrame,
                    names: DataFrame) -> DataFrame:
    """One nested document per title: rating, genres, directors, writers and principals by name.

    Lists keep their order, repeats and empty elements, and are empty where nothing is
    listed.  People without a name row stay, without a name.
    """
    credits = (_credited(crew, "directors").unionByName(_credited(crew, "writers"))
               .unionByName(principals.select("tconst", F.lit("principals").alias("part"), "ordering", "nconst",
                                              "category", "characters")))
    # All credits look up their names in one join and meet their title in one grouping.
    people = (credits.join(names.select("nconst", "primaryName"), "nconst", "left")
                     .groupBy("tconst")
                     .agg(F.array_sort(F.collect_list(F.struct("part", "ordering", "nconst", "primaryName",
                                                               "category", "characters"))).alias("people")))
    return (titles.select("tconst", "titleType", "primaryTitle", "startYear", "genres")
                  .join(ratings.select("tconst", "averageRating", "numVotes"), "tconst", "left")
                  .join(people, "tconst", "left")
                  .select("tconst", "titleType", "primaryTitle", "startYear", "averageRating", "numVotes",
                          F.coalesce(split_list("genres"), F.array().cast("array<string>")).alias("genres"),
                          _people("directors", "nconst", "primaryName"), _people("writers", "nconst", "primaryName"),
                          _people("principals", "ordering", "nconst", "primaryName", "category", "characters")))


def write_documents(documents: DataFrame, path: str) -> None:
    """Write documents as gzip files with one JSON object per line, NULL fields included."""
    documents.write.mode("errorifexists").option("ignoreNullFields", "false").json(path, compression="gzip")


# ---------------------------------------------------------------------------

def person_title_roles_job(spark: SparkSession, root: str) -> DataFrame:
    return person_title_roles(read_table(spark, root, "title_principals"), read_table(spark, root, "name_basics"),
                              read_table(spark, root, "title_basics"))


def title_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the documents as JSON lines and return what was written."""
    cat = load_catalog(spark, root)
    documents = title_documents(cat.titles, cat.ratings, cat.crew, read_table(spark, root, "title_principals"),
                                cat.names)
    path = fresh_folder(spark, "title_documents")
    write_documents(documents, path)
    return spark.read.schema(documents.schema).json(path)


# ---------------------------------------------------------------------------

PERSON_TITLE_ROLES_SQL = """
SELECT p.nconst, primaryName, p.tconst, ordering, primaryTitle, titleType, startYear, category, characters
FROM title_principals p
LEFT JOIN name_basics n ON n.nconst = p.nconst
LEFT JOIN title_basics t ON t.tconst = p.tconst
"""
