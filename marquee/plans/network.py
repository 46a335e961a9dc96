"""Collaboration network reports: degrees of separation, groups and influence.

People are linked when credited (as director or writer) on the same crew row;
the graph is kept as (title, person) credit edges, see :mod:`marquee.operators.graph`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.credits import crew_people
from marquee.operators.graph import bfs_distances, connected_components, pagerank
from marquee.operators.overlap import top_overlaps
from marquee.plans.people import co_director_pairs
from marquee.session import cut_lineage
from marquee.sources.catalog import load_catalog

DEFAULT_SOURCE = "nm0000001"


def collaboration_distance(crew: DataFrame, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Fewest shared-title links from ``source`` to every person with a path."""
    return bfs_distances(crew_people(crew), source)


def collaboration_components(crew: DataFrame) -> DataFrame:
    """Every credited person with the least person id of their group and the group's size."""
    labels = connected_components(crew_people(crew))
    # Written, so that the join can split the rows of a large group.
    sizes = cut_lineage(labels.groupBy("componentId").agg(F.count(F.lit(1)).alias("componentSize")))
    return labels.join(sizes, "componentId").select("nconst", "componentId", "componentSize")


def director_pagerank(crew: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of directors in the co-direction network, edges weighted by shared titles."""
    pairs = co_director_pairs(crew).select(
        F.col("directorA").alias("a"), F.col("directorB").alias("b"),
        F.col("sharedTitles").cast("double").alias("weight"))
    return pagerank(pairs, damping).select(F.col("node").alias("directorId"), "score")


def similar_titles_by_crew(crew: DataFrame, k: int = 5) -> DataFrame:
    """For each title, the ``k`` titles whose credited people overlap most with its own.

    Crew sets are the distinct non-empty director and writer ids of a title.
    """
    return (top_overlaps(crew_people(crew), "tconst", "nconst", k)
            .select("tconst", "position", F.col("otherKey").alias("otherTconst"), "jaccard"))


# ---------------------------------------------------------------------------

def collaboration_distance_job(spark: SparkSession, root: str) -> DataFrame:
    return collaboration_distance(load_catalog(spark, root).crew)


def collaboration_components_job(spark: SparkSession, root: str) -> DataFrame:
    return collaboration_components(load_catalog(spark, root).crew)


def director_pagerank_job(spark: SparkSession, root: str) -> DataFrame:
    return director_pagerank(load_catalog(spark, root).crew)


def similar_titles_by_crew_job(spark: SparkSession, root: str) -> DataFrame:
    return similar_titles_by_crew(load_catalog(spark, root).crew)


# ---------------------------------------------------------------------------

SIMILAR_TITLES_BY_CREW_SQL = """
WITH e AS (SELECT DISTINCT tconst, p FROM (
             SELECT tconst, unnest(list_concat(coalesce(string_split(directors, ','), []),
                                               coalesce(string_split(writers, ','), []))) AS p
             FROM title_crew) WHERE p <> ''),
n AS (SELECT tconst, count(*) AS n FROM e GROUP BY tconst),
s AS (SELECT a.tconst AS a, b.tconst AS b, count(*) AS inter
      FROM e a JOIN e b ON a.p = b.p AND a.tconst <> b.tconst GROUP BY 1, 2),
j AS (SELECT s.a, s.b, CAST(inter AS DOUBLE) / (na.n + nb.n - inter) AS jaccard
      FROM s JOIN n na ON s.a = na.tconst JOIN n nb ON s.b = nb.tconst),
r AS (SELECT a, b, jaccard, row_number() OVER (PARTITION BY a ORDER BY jaccard DESC, b) AS position FROM j)
SELECT a AS tconst, CAST(position AS INTEGER) AS position, b AS otherTconst, jaccard
FROM r WHERE position <= 5
"""
