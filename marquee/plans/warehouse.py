"""The catalog as linked tables: one row per fact, no packed lists, no broken references.

A build writes nine tables and, under ``quarantine``, the rows that were set aside with the
reference they break.  They form one version folder that is marked complete last; readers
take the newest complete one, so a stopped build is never seen.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.lists import split_list
from marquee.session import fresh_folder
from marquee.sources import tables
from marquee.sources.catalog import Catalog, load_catalog, read_table

# The columns of each table that must name an existing title or person.
REFERENCES = {
    "titles": {}, "people": {}, "title_genres": {}, "professions": {},
    "ratings": {"tconst": "titles"},
    "episodes": {"tconst": "titles", "parentTconst": "titles"},
    "principals": {"tconst": "titles", "nconst": "people"},
    "known_for": {"tconst": "titles"},
    "credits": {"tconst": "titles", "nconst": "people"},
}


def _elements(df: DataFrame, keys: list, column: str, name: str) -> DataFrame:
    return df.select(*keys, F.explode(split_list(column)).alias(name)).distinct()


def linked_tables(catalog: Catalog, episodes: DataFrame, principals: DataFrame) -> dict[str, DataFrame]:
    """The nine tables before references are checked.  Equal rows from lists count once."""
    credits = [_elements(catalog.crew, ["tconst", F.lit(role).alias("role")], column, "nconst")
               for role, column in (("director", "directors"), ("writer", "writers"))]
    return {
        "titles": catalog.titles.drop("genres"),
        "people": catalog.names.drop("primaryProfession", "knownForTitles"),
        "ratings": catalog.ratings, "episodes": episodes, "principals": principals,
        "title_genres": _elements(catalog.titles, ["tconst"], "genres", "genre"),
        "professions": _elements(catalog.names, ["nconst"], "primaryProfession", "profession"),
        "known_for": _elements(catalog.names, ["nconst"], "knownForTitles", "tconst"),
        "credits": reduce(DataFrame.unionByName, credits),
    }


def with_broken_references(df: DataFrame, references: dict[str, str], ids: dict[str, DataFrame]) -> DataFrame:
    """``df`` with ``broken``: the columns whose id names nothing."""
    checks = []
    for column, target in references.items():
        known = ids[target].select(F.col("id").alias(column), F.lit(True).alias(f"{column}_known"))
        df = df.join(known, column, "left")
        checks.append(F.when(F.col(f"{column}_known").isNull(), F.lit(column)))
    return df.withColumn("broken", F.array_compact(F.array(*checks))).drop(*[f"{column}_known" for column in references])


def build_warehouse(spark: SparkSession, store: str, catalog: Catalog, episodes: DataFrame,
                    principals: DataFrame) -> DataFrame:
    """Write the linked tables as a new version at ``store``: tableName, rowCount, rejectedRows."""
    version = tables.new_version_path(store)
    ids = {"titles": catalog.titles.select(F.col("tconst").alias("id")).distinct(),
           "people": catalog.names.select(F.col("nconst").alias("id")).distinct()}
    counts = []
    for name, table in linked_tables(catalog, episodes, principals).items():
        rejected = F.lit(0).cast("bigint")
        if REFERENCES[name]:
            checked = with_broken_references(table, REFERENCES[name], ids).persist(StorageLevel.DISK_ONLY)
            checked.where("size(broken) = 0").select(*table.columns).write.parquet(f"{version}/{name}")
            checked.where("size(broken) > 0").select(*table.columns, "broken").write.parquet(f"{version}/quarantine/{name}")
            checked.unpersist()
            rejected = spark.read.parquet(f"{version}/quarantine/{name}").select(F.count(F.lit(1))).scalar()
        else:
            table.write.parquet(f"{version}/{name}")
        counts.append(spark.read.parquet(f"{version}/{name}").agg(F.count(F.lit(1)).alias("rowCount"))
                           .select(F.lit(name).alias("tableName"), "rowCount", rejected.alias("rejectedRows")))
    reduce(DataFrame.unionByName, counts).write.parquet(f"{version}/counts")
    tables.complete_version(spark, version)
    return spark.read.parquet(f"{version}/counts")


def catalog_warehouse_build_job(spark: SparkSession, root: str) -> DataFrame:
    return build_warehouse(spark, fresh_folder(spark, "warehouse"), load_catalog(spark, root),
                           read_table(spark, root, "title_episode"), read_table(spark, root, "title_principals"))


# ---------------------------------------------------------------------------

CATALOG_WAREHOUSE_BUILD_SQL = """
WITH known_for AS (SELECT DISTINCT nconst, unnest(string_split(knownForTitles, ',')) AS tconst FROM name_basics),
credits AS (SELECT DISTINCT tconst, 'director' AS role, unnest(string_split(directors, ',')) AS nconst FROM title_crew
            UNION ALL SELECT DISTINCT tconst, 'writer', unnest(string_split(writers, ',')) FROM title_crew),
checked AS (
  SELECT 'ratings' AS tableName, tconst IN (SELECT tconst FROM title_basics) AS ok FROM title_ratings
  UNION ALL SELECT 'episodes', tconst IN (SELECT tconst FROM title_basics)
                               AND parentTconst IN (SELECT tconst FROM title_basics) FROM title_episode
  UNION ALL SELECT 'principals', tconst IN (SELECT tconst FROM title_basics)
                                 AND nconst IN (SELECT nconst FROM name_basics) FROM title_principals
  UNION ALL SELECT 'known_for', tconst IN (SELECT tconst FROM title_basics) FROM known_for
  UNION ALL SELECT 'credits', tconst IN (SELECT tconst FROM title_basics)
                              AND nconst IN (SELECT nconst FROM name_basics) FROM credits
  UNION ALL SELECT 'titles', true FROM title_basics UNION ALL SELECT 'people', true FROM name_basics
  UNION ALL SELECT 'title_genres', true FROM (SELECT DISTINCT tconst, unnest(string_split(genres, ',')) FROM title_basics)
  UNION ALL SELECT 'professions', true
            FROM (SELECT DISTINCT nconst, unnest(string_split(primaryProfession, ',')) FROM name_basics))
SELECT tableName, count(*) FILTER (ok) AS rowCount, count(*) FILTER (NOT ok) AS rejectedRows FROM checked GROUP BY tableName
"""
