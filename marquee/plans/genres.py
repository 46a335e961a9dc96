"""Genre reports: counts over time, pivots, pairs, per-genre ratings and leaders.

Genres are the literal comma-split elements of ``title_basics.genres``; case,
spaces and empty elements are kept, and a genre listed twice counts twice unless a
report says otherwise.  Everything is an explode followed by a partially
aggregated ``groupBy``, so a popular genre never lands in one task unaggregated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.lists import distinct_elements, ordered_pairs, split_list
from marquee.functions.numeric import is_number
from marquee.operators.ranking import rating_order, top_k_per_group
from marquee.sources.catalog import load_catalog

DECADES = list(range(1890, 2040, 10))


def genre_year_counts(titles: DataFrame) -> DataFrame:
    """(genre, startYear) -> number of (title row, genre element) pairs."""
    return (titles.where(F.col("startYear").isNotNull() & F.col("genres").isNotNull())
                  .select(F.explode(split_list("genres")).alias("genre"), "startYear")
                  .groupBy("genre", "startYear")
                  .agg(F.count(F.lit(1)).alias("titlesCount")))


def genre_trend_yoy(titles: DataFrame) -> DataFrame:
    """Per genre and year: titles started and the change from the genre's previous year with titles.

    The window runs over the already aggregated (genre, year) rows, at most one per
    year per genre.
    """
    counts = genre_year_counts(titles)
    w = Window.partitionBy("genre").orderBy("startYear")
    prev_count = F.lag("titlesCount").over(w)
    return counts.select(
        "genre", "startYear", "titlesCount",
        F.lag("startYear").over(w).alias("previousYear"),
        (F.col("titlesCount") - prev_count).alias("change"),
        ((F.col("titlesCount") - prev_count) / prev_count).cast("double").alias("growth"))


def genre_decade_pivot(titles: DataFrame) -> DataFrame:
    """Genre by decade table of title counts, one column per decade 1890s..2030s (0 when none)."""
    pairs = (titles.where(F.col("genres").isNotNull() &
                          F.col("startYear").between(DECADES[0], DECADES[-1] + 9))
                   .select(F.explode(split_list("genres")).alias("genre"),
                           (F.col("startYear") - F.col("startYear") % 10).alias("decade")))
    pivoted = pairs.groupBy("genre").pivot("decade", DECADES).agg(F.count(F.lit(1)))
    return pivoted.select("genre", *[F.coalesce(F.col(str(d)), F.lit(0)).cast("bigint")
                                     .alias(f"titles_{d}") for d in DECADES])


def genre_pair_counts(titles: DataFrame) -> DataFrame:
    """How many title rows list each unordered pair of two different genres."""
    pairs = ordered_pairs(distinct_elements("genres"), "genreA", "genreB")
    return (titles.where(F.col("genres").isNotNull())
                  .select(F.inline(pairs))
                  .groupBy("genreA", "genreB")
                  .agg(F.count(F.lit(1)).alias("titlesCount")))


def genre_rating_stats(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per genre: rated pairs, mean rating of real ratings, total votes."""
    joined = (titles.where(F.col("genres").isNotNull()).select("tconst", "genres")
                    .join(ratings, "tconst", "inner")
                    .select(F.explode(split_list("genres")).alias("genre"), "averageRating",
                            "numVotes"))
    real = is_number("averageRating")
    return joined.groupBy("genre").agg(
        F.count(F.lit(1)).alias("titlesCount"),
        F.count_if(real).alias("ratedCount"),
        F.avg(F.when(real, F.col("averageRating").cast("double"))).alias("meanRating"),
        F.sum("numVotes").cast("bigint").alias("totalVotes"))


def top_titles_by_genre(titles: DataFrame, ratings: DataFrame, k: int = 10,
                        min_votes: int = 1000) -> DataFrame:
    """The ``k`` best rated titles of each genre among titles with at least ``min_votes`` votes."""
    popular = ratings.where((F.col("numVotes") >= F.lit(min_votes)) &
                            F.col("averageRating").isNotNull())
    pairs = (titles.where(F.col("genres").isNotNull())
                   .select("tconst", "primaryTitle", "genres")
                   .join(popular, "tconst", "inner")
                   .select(F.explode(F.array_distinct(split_list("genres"))).alias("genre"),
                           "tconst", "primaryTitle", "averageRating", "numVotes")
                   .distinct())
    return (top_k_per_group(pairs, ["genre"], rating_order(), k)
            .select("genre", "tconst", "primaryTitle", "averageRating", "numVotes", "rank"))


# ---------------------------------------------------------------------------

def genre_year_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return genre_year_counts(load_catalog(spark, root).titles)


def genre_trend_yoy_job(spark: SparkSession, root: str) -> DataFrame:
    return genre_trend_yoy(load_catalog(spark, root).titles)


def genre_decade_pivot_job(spark: SparkSession, root: str) -> DataFrame:
    return genre_decade_pivot(load_catalog(spark, root).titles)


def genre_pair_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return genre_pair_counts(load_catalog(spark, root).titles)


def genre_rating_stats_job(spark: SparkSession, root: str) -> DataFrame:
    c = load_catalog(spark, root)
    return genre_rating_stats(c.titles, c.ratings)


def top_titles_by_genre_job(spark: SparkSession, root: str) -> DataFrame:
    c = load_catalog(spark, root)
    return top_titles_by_genre(c.titles, c.ratings)


# ---------------------------------------------------------------------------

GENRE_YEAR_COUNTS_SQL = """
SELECT genre, startYear, count(*) AS titlesCount
FROM (SELECT unnest(string_split(genres, ',')) AS genre, startYear FROM title_basics
      WHERE startYear IS NOT NULL AND genres IS NOT NULL)
GROUP BY genre, startYear
"""

GENRE_TREND_YOY_SQL = f"""
SELECT genre, startYear, titlesCount,
       lag(startYear) OVER w AS previousYear,
       titlesCount - lag(titlesCount) OVER w AS change,
       CAST(titlesCount - lag(titlesCount) OVER w AS DOUBLE) / lag(titlesCount) OVER w AS growth
FROM ({GENRE_YEAR_COUNTS_SQL}) g
WINDOW w AS (PARTITION BY genre ORDER BY startYear)
"""

GENRE_DECADE_PIVOT_SQL = "SELECT genre, " + ", ".join(
    f"count(*) FILTER (WHERE decade = {d}) AS titles_{d}" for d in DECADES) + """
FROM (SELECT unnest(string_split(genres, ',')) AS genre, startYear - startYear % 10 AS decade
      FROM title_basics WHERE genres IS NOT NULL AND startYear BETWEEN 1890 AND 2039)
GROUP BY genre
"""

GENRE_PAIR_COUNTS_SQL = """
WITH g AS (SELECT row_number() OVER () AS rid, list_distinct(string_split(genres, ',')) AS gs
           FROM title_basics WHERE genres IS NOT NULL),
e AS (SELECT rid, unnest(gs) AS genre FROM g)
SELECT a.genre AS genreA, b.genre AS genreB, count(*) AS titlesCount
FROM e a JOIN e b ON a.rid = b.rid AND a.genre < b.genre
GROUP BY a.genre, b.genre
"""

GENRE_RATING_STATS_SQL = """
SELECT genre, count(*) AS titlesCount,
       count(*) FILTER (WHERE averageRating IS NOT NULL AND NOT isnan(averageRating)) AS ratedCount,
       avg(CAST(averageRating AS DOUBLE)) FILTER (WHERE NOT isnan(averageRating)) AS meanRating,
       CAST(sum(numVotes) AS BIGINT) AS totalVotes
FROM (SELECT unnest(string_split(t.genres, ',')) AS genre, r.averageRating, r.numVotes
      FROM title_basics t JOIN title_ratings r ON t.tconst = r.tconst WHERE t.genres IS NOT NULL)
GROUP BY genre
"""

TOP_TITLES_BY_GENRE_SQL = """
WITH p AS (
  SELECT DISTINCT unnest(list_distinct(string_split(t.genres, ','))) AS genre, t.tconst,
         t.primaryTitle, r.averageRating, r.numVotes
  FROM title_basics t JOIN title_ratings r ON t.tconst = r.tconst
  WHERE t.genres IS NOT NULL AND r.numVotes >= 1000 AND r.averageRating IS NOT NULL
)
SELECT genre, tconst, primaryTitle, averageRating, numVotes, rank FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY genre ORDER BY averageRating DESC NULLS LAST,
                                                     numVotes DESC NULLS LAST) AS INTEGER) AS rank
  FROM p) WHERE rank <= 10
"""
