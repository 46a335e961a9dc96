"""Series reports: episodes and ratings per season."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.numeric import is_number
from marquee.sources.catalog import read_table


def series_episode_counts(episodes: DataFrame, titles: DataFrame) -> DataFrame:
    """Episodes per series and season, with the first and last year they aired.

    Episodes without a season form a group of their own.  Episodes and series that the
    title table lacks count all the same, without years or a title.
    """
    seasons = (episodes.join(titles.select("tconst", "startYear"), "tconst", "left")
                       .groupBy("parentTconst", "seasonNumber")
                       .agg(F.count(F.lit(1)).alias("episodesCount"),
                            F.min("startYear").alias("firstYear"), F.max("startYear").alias("lastYear")))
    series = titles.select(F.col("tconst").alias("parentTconst"), F.col("primaryTitle").alias("seriesTitle"))
    return (seasons.join(series, "parentTconst", "left")
                   .select("parentTconst", "seasonNumber", "seriesTitle", "episodesCount", "firstYear", "lastYear"))


def series_season_ratings(episodes: DataFrame, ratings: DataFrame) -> DataFrame:
    """Mean rating of the rated episodes of each season, and its change from the rated season before."""
    rated = ratings.where(is_number("averageRating")).select("tconst", F.col("averageRating").cast("double"))
    seasons = (episodes.where(F.col("seasonNumber").isNotNull()).join(rated, "tconst")
                       .groupBy("parentTconst", "seasonNumber")
                       .agg(F.count(F.lit(1)).alias("ratedEpisodes"), F.avg("averageRating").alias("meanRating")))
    before = F.lag("meanRating").over(Window.partitionBy("parentTconst").orderBy("seasonNumber"))
    return seasons.withColumn("ratingChange", F.col("meanRating") - before)


def series_episode_gaps(episodes: DataFrame) -> DataFrame:
    """Runs of episode numbers that a season lacks, from 1 up to the greatest it has."""
    numbered = (episodes.where("seasonNumber IS NOT NULL AND episodeNumber >= 1")
                        .select("parentTconst", "seasonNumber", "episodeNumber").distinct())
    before = F.lag("episodeNumber", 1, 0).over(
        Window.partitionBy("parentTconst", "seasonNumber").orderBy("episodeNumber"))
    return (numbered.withColumn("before", before).where("episodeNumber > before + 1")
                    .select("parentTconst", "seasonNumber", (F.col("before") + 1).alias("firstMissing"),
                            (F.col("episodeNumber") - 1).alias("lastMissing"),
                            (F.col("episodeNumber") - F.col("before") - 1).cast("bigint").alias("missingCount")))


# ---------------------------------------------------------------------------

def series_episode_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return series_episode_counts(read_table(spark, root, "title_episode"), read_table(spark, root, "title_basics"))


def series_season_ratings_job(spark: SparkSession, root: str) -> DataFrame:
    return series_season_ratings(read_table(spark, root, "title_episode"), read_table(spark, root, "title_ratings"))


def series_episode_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    return series_episode_gaps(read_table(spark, root, "title_episode"))


# ---------------------------------------------------------------------------

SERIES_EPISODE_COUNTS_SQL = """
WITH seasons AS (
  SELECT e.parentTconst, e.seasonNumber, count(*) AS episodesCount,
         min(t.startYear) AS firstYear, max(t.startYear) AS lastYear
  FROM title_episode e LEFT JOIN title_basics t ON t.tconst = e.tconst
  GROUP BY ALL)
SELECT parentTconst, seasonNumber, primaryTitle AS seriesTitle, episodesCount, firstYear, lastYear
FROM seasons LEFT JOIN title_basics ON tconst = parentTconst
"""

SERIES_SEASON_RATINGS_SQL = """
WITH seasons AS (
  SELECT parentTconst, seasonNumber, count(*) AS ratedEpisodes, avg(CAST(averageRating AS DOUBLE)) AS meanRating
  FROM title_episode JOIN title_ratings USING (tconst)
  WHERE seasonNumber IS NOT NULL AND averageRating IS NOT NULL AND NOT isnan(averageRating)
  GROUP BY ALL)
SELECT *, meanRating - lag(meanRating) OVER (PARTITION BY parentTconst ORDER BY seasonNumber) AS ratingChange
FROM seasons
"""

SERIES_EPISODE_GAPS_SQL = """
WITH seasons AS (
  SELECT parentTconst, seasonNumber, max(episodeNumber) AS last, list(episodeNumber) AS present
  FROM title_episode WHERE seasonNumber IS NOT NULL AND episodeNumber IS NOT NULL GROUP BY ALL),
missing AS (
  SELECT parentTconst, seasonNumber, n, n - row_number() OVER (PARTITION BY parentTconst, seasonNumber ORDER BY n) AS run
  FROM (SELECT *, unnest(generate_series(1, last)) AS n FROM seasons) WHERE NOT list_contains(present, n))
SELECT parentTconst, seasonNumber, min(n) AS firstMissing, max(n) AS lastMissing, count(*) AS missingCount
FROM missing GROUP BY parentTconst, seasonNumber, run
"""
