"""Title reports: runtimes, series, adult share, rollups and the weighted chart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.numeric import is_number, lenient_int
from marquee.operators.ranking import top_n
from marquee.plans.reports import RUNTIME_VALUE_SQL
from marquee.sources.catalog import load_catalog


def runtime_minutes_parse(titles: DataFrame) -> DataFrame:
    """Every title with a runtime, its text unchanged and its lenient integer value."""
    return (titles.where(F.col("runtimeMinutes").isNotNull())
                  .select("tconst", "runtimeMinutes",
                          lenient_int("runtimeMinutes").alias("runtimeValue")))


def unrated_titles(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Title rows whose tconst has no rating row."""
    return (titles.join(ratings.select("tconst"), "tconst", "left_anti")
                  .select("tconst", "titleType", "primaryTitle", "startYear"))


def series_run_lengths(titles: DataFrame) -> DataFrame:
    """Series with a start year: ended, ongoing, or an impossible end year; run length when ended."""
    status = (F.when(F.col("endYear").isNull(), "ongoing")
                .when(F.col("endYear") < F.col("startYear"), "invalid")
                .otherwise("ended"))
    return (titles.where(F.col("titleType").isin("tvSeries", "tvMiniSeries") &
                         F.col("startYear").isNotNull())
                  .select("tconst", "titleType", "primaryTitle", "startYear", "endYear",
                          status.alias("status"))
                  .withColumn("runYears",
                              F.when(F.col("status") == "ended",
                                     F.col("endYear") - F.col("startYear") + 1).cast("int")))


def runtime_band_ratings(titles: DataFrame, ratings: DataFrame, band: int = 30) -> DataFrame:
    """Mean rating of rated titles per half-hour band of their runtime."""
    minutes = lenient_int("runtimeMinutes")
    return (titles.select("tconst", minutes.alias("minutes"))
                  .where(F.col("minutes") > 0)
                  .join(ratings.where(is_number("averageRating")).select("tconst", "averageRating"),
                        "tconst", "inner")
                  .select((F.floor(F.col("minutes") / band) * band).cast("int").alias("bandStart"),
                          "averageRating")
                  .groupBy("bandStart")
                  .agg(F.count(F.lit(1)).alias("titlesCount"),
                       F.avg(F.col("averageRating").cast("double")).alias("meanRating")))


def adult_share_by_year(titles: DataFrame) -> DataFrame:
    """Per start year: titles, adult titles and the adult share."""
    return (titles.where(F.col("startYear").isNotNull())
                  .groupBy("startYear")
                  .agg(F.count(F.lit(1)).alias("titlesCount"),
                       F.count_if(F.col("isAdult") == 1).alias("adultCount"))
                  .withColumn("adultShare",
                              (F.col("adultCount") / F.col("titlesCount")).cast("double")))


def title_type_year_rollup(titles: DataFrame) -> DataFrame:
    """Title counts by (type, year), subtotals per type and a grand total.

    ``groupingLevel`` is 0 for (type, year) groups, 1 for type subtotals and 2 for
    the grand total, so a subtotal is never confused with a NULL group value.
    """
    return (titles.rollup("titleType", "startYear")
                  .agg(F.count(F.lit(1)).alias("titlesCount"),
                       (F.grouping("titleType") + F.grouping("startYear")).cast("int")
                       .alias("groupingLevel"))
                  .select("titleType", "startYear", "groupingLevel", "titlesCount"))


def weighted_top_titles(titles: DataFrame, ratings: DataFrame, min_votes: int = 25000,
                        n: int = 250) -> DataFrame:
    """The ``n`` best movies by vote-weighted rating (few votes pull toward the mean).

    The mean over all rated movies is a scalar subquery, planned as its own small
    aggregate job and inlined as a literal; no join is needed to attach it.
    """
    movies = (titles.where(F.col("titleType") == "movie").select("tconst", "primaryTitle")
                    .join(ratings.where(is_number("averageRating") & F.col("numVotes").isNotNull()),
                          "tconst", "inner"))
    mean_rating = movies.select(F.avg(F.col("averageRating").cast("double"))).scalar()
    v = F.col("numVotes").cast("double")
    m = F.lit(float(min_votes))
    weighted = (v / (v + m)) * F.col("averageRating").cast("double") + (m / (v + m)) * mean_rating
    eligible = (movies.where(F.col("numVotes") >= F.lit(min_votes))
                      .withColumn("weightedRating", weighted))
    order = [F.col("weightedRating").desc(), F.col("numVotes").desc(), F.col("tconst").asc()]
    return (top_n(eligible, order, n, position="position")
            .select("position", "tconst", "primaryTitle", "averageRating", "numVotes",
                    "weightedRating"))


# ---------------------------------------------------------------------------

def runtime_minutes_parse_job(spark: SparkSession, root: str) -> DataFrame:
    return runtime_minutes_parse(load_catalog(spark, root).titles)


def unrated_titles_job(spark: SparkSession, root: str) -> DataFrame:
    c = load_catalog(spark, root)
    return unrated_titles(c.titles, c.ratings)


def series_run_lengths_job(spark: SparkSession, root: str) -> DataFrame:
    return series_run_lengths(load_catalog(spark, root).titles)


def runtime_band_ratings_job(spark: SparkSession, root: str) -> DataFrame:
    c = load_catalog(spark, root)
    return runtime_band_ratings(c.titles, c.ratings)


def adult_share_by_year_job(spark: SparkSession, root: str) -> DataFrame:
    return adult_share_by_year(load_catalog(spark, root).titles)


def title_type_year_rollup_job(spark: SparkSession, root: str) -> DataFrame:
    return title_type_year_rollup(load_catalog(spark, root).titles)


def weighted_top_titles_job(spark: SparkSession, root: str) -> DataFrame:
    c = load_catalog(spark, root)
    return weighted_top_titles(c.titles, c.ratings)


# ---------------------------------------------------------------------------

RUNTIME_MINUTES_PARSE_SQL = f"""
SELECT tconst, runtimeMinutes, {RUNTIME_VALUE_SQL.format(c='runtimeMinutes')} AS runtimeValue
FROM title_basics WHERE runtimeMinutes IS NOT NULL
"""

UNRATED_TITLES_SQL = """
SELECT tconst, titleType, primaryTitle, startYear FROM title_basics t
WHERE NOT EXISTS (SELECT 1 FROM title_ratings r WHERE r.tconst = t.tconst)
"""

SERIES_RUN_LENGTHS_SQL = """
SELECT tconst, titleType, primaryTitle, startYear, endYear,
       CASE WHEN endYear IS NULL THEN 'ongoing' WHEN endYear < startYear THEN 'invalid' ELSE 'ended' END
         AS status,
       CAST(CASE WHEN endYear >= startYear THEN endYear - startYear + 1 END AS INTEGER) AS runYears
FROM title_basics
WHERE titleType IN ('tvSeries', 'tvMiniSeries') AND startYear IS NOT NULL
"""

RUNTIME_BAND_RATINGS_SQL = f"""
SELECT CAST(floor(m / 30) * 30 AS INTEGER) AS bandStart, count(*) AS titlesCount,
       avg(CAST(averageRating AS DOUBLE)) AS meanRating
FROM (SELECT {RUNTIME_VALUE_SQL.format(c='t.runtimeMinutes')} AS m, r.averageRating
      FROM title_basics t JOIN title_ratings r ON t.tconst = r.tconst
      WHERE r.averageRating IS NOT NULL AND NOT isnan(r.averageRating))
WHERE m > 0
GROUP BY 1
"""

ADULT_SHARE_BY_YEAR_SQL = """
SELECT startYear, count(*) AS titlesCount, count(*) FILTER (WHERE isAdult = 1) AS adultCount,
       CAST(count(*) FILTER (WHERE isAdult = 1) AS DOUBLE) / count(*) AS adultShare
FROM title_basics WHERE startYear IS NOT NULL GROUP BY startYear
"""

TITLE_TYPE_YEAR_ROLLUP_SQL = """
SELECT titleType, startYear,
       CAST(grouping(titleType) + grouping(startYear) AS INTEGER) AS groupingLevel,
       count(*) AS titlesCount
FROM title_basics GROUP BY ROLLUP (titleType, startYear)
"""

WEIGHTED_TOP_TITLES_SQL = """
WITH mv AS (
  SELECT t.tconst, t.primaryTitle, r.averageRating, r.numVotes
  FROM title_basics t JOIN title_ratings r ON t.tconst = r.tconst
  WHERE t.titleType = 'movie' AND r.averageRating IS NOT NULL AND NOT isnan(r.averageRating)
    AND r.numVotes IS NOT NULL),
c AS (SELECT avg(CAST(averageRating AS DOUBLE)) AS c FROM mv),
w AS (
  SELECT mv.*, CAST(numVotes AS DOUBLE) / (numVotes + 25000.0) * CAST(averageRating AS DOUBLE)
               + 25000.0 / (numVotes + 25000.0) * c.c AS weightedRating
  FROM mv, c WHERE numVotes >= 25000)
SELECT CAST(row_number() OVER (ORDER BY weightedRating DESC, numVotes DESC, tconst) AS INTEGER)
         AS position, tconst, primaryTitle, averageRating, numVotes, weightedRating
FROM w ORDER BY position LIMIT 250
"""
