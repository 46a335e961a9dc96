"""People who keep working together: recurring teams and closed circles of directors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.itemsets import closed_groups
from marquee.plans.people import co_director_pairs
from marquee.session import cut_lineage
from marquee.sources.catalog import load_catalog, read_table


def frequent_crew_groups(principals: DataFrame, min_people: int = 3) -> DataFrame:
    """Groups of people listed together on two titles or more, with the number of those titles.

    Only groups that nobody can join without losing a title are returned.
    """
    groups = closed_groups(principals.select("tconst", "nconst"), "tconst", "nconst", min_people)
    return groups.select(F.col("elements").alias("people"), F.col("holders").alias("titlesCount"))


def director_triangles(crew: DataFrame) -> DataFrame:
    """Per director: partners, pairs of partners who are partners themselves, and their share.

    Each link points from the director with fewer partners to the one with more, so nobody
    has many links going out, and a triangle is found once, from the member with the fewest.
    """
    links = cut_lineage(co_director_pairs(crew).select(F.col("directorA").alias("a"), F.col("directorB").alias("b")))
    partners = cut_lineage(links.select(F.explode(F.array("a", "b")).alias("directorId"))
                                .groupBy("directorId").agg(F.count(F.lit(1)).alias("partnersCount")))
    rank = {side: partners.select(F.col("directorId").alias(side), F.col("partnersCount").alias(f"{side}_partners"))
            for side in ("a", "b")}
    low, high = (F.struct(F.col(f"{side}_partners").alias("partners"), F.col(side).alias("id")) for side in ("a", "b"))
    directed = cut_lineage(links.join(rank["a"], "a").join(rank["b"], "b").select(
        F.least(low, high)["id"].alias("source"), F.greatest(low, high)["id"].alias("target")))
    open_pairs = (directed.join(directed.withColumnRenamed("target", "other"), "source").where("target < other")
                          .select("source", F.col("target").alias("a"), F.col("other").alias("b")))
    closed = (open_pairs.join(links, ["a", "b"]).select(F.explode(F.array("source", "a", "b")).alias("directorId"))
                        .groupBy("directorId").agg(F.count(F.lit(1)).alias("trianglesCount")))
    triangles = F.coalesce("trianglesCount", F.lit(0))
    possible = F.col("partnersCount") * (F.col("partnersCount") - 1) / 2
    return partners.join(closed, "directorId", "left").select(
        "directorId", "partnersCount", triangles.alias("trianglesCount"),
        F.when(F.col("partnersCount") > 1, triangles / possible).alias("clustering"))


# ---------------------------------------------------------------------------

def frequent_crew_groups_job(spark: SparkSession, root: str) -> DataFrame:
    return frequent_crew_groups(read_table(spark, root, "title_principals"))


def director_triangles_job(spark: SparkSession, root: str) -> DataFrame:
    return director_triangles(load_catalog(spark, root).crew)


# ---------------------------------------------------------------------------

DIRECTOR_TRIANGLES_SQL = """
WITH d AS (SELECT DISTINCT tconst, rowid AS r, unnest(string_split(directors, ',')) AS id FROM
             (SELECT *, row_number() OVER () AS rowid FROM title_crew)),
e AS (SELECT DISTINCT x.id AS a, y.id AS b FROM d x JOIN d y ON x.r = y.r AND x.id <> y.id WHERE x.id <> '' AND y.id <> ''),
p AS (SELECT a, count(*) AS n FROM e GROUP BY a),
t AS (SELECT x.a, count(*) // 2 AS n FROM e x JOIN e y ON x.b = y.a JOIN e z ON y.b = z.a AND z.b = x.a GROUP BY x.a)
SELECT p.a AS directorId, p.n AS partnersCount, coalesce(t.n, 0) AS trianglesCount,
       CASE WHEN p.n > 1 THEN coalesce(t.n, 0) / (p.n * (p.n - 1) / 2) END AS clustering
FROM p LEFT JOIN t ON p.a = t.a
"""
