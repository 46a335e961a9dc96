"""The six catalog reports and the director headcount.

Plans are written in the order that keeps shuffles small: filters before joins,
the crew-to-rating join before the list explode (one row per title crosses the
shuffle, not one per credit), and aggregation before the name lookup.  No join is
forced to broadcast; all four tables grow with the catalog and adaptive execution
picks the strategy from runtime sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.lists import split_list
from marquee.functions.numeric import above, flag_null, lenient_int, round_half_up
from marquee.operators.ranking import rating_order, top_k_per_group, top_n
from marquee.sources.catalog import load_catalog


def rated_titles(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Every (title, rating row) pair with equal tconst: the nine title columns, then rating and votes."""
    return titles.join(ratings, "tconst", "inner").select(
        *titles.columns, "averageRating", "numVotes")


def _credit_leaderboard(crew: DataFrame, ratings: DataFrame, names: DataFrame, role: str,
                        id_name: str, min_rating: float) -> DataFrame:
    good = ratings.where(above("averageRating", min_rating)).select(
        "tconst", "averageRating")
    per_person = (crew.where(F.col(role).isNotNull())
                      .select("tconst", role)
                      .join(good, "tconst", "inner")
                      .select(F.explode(split_list(role)).alias(id_name), "averageRating")
                      .groupBy(id_name)
                      .agg(F.count(F.lit(1)).alias("titlesCount"),
                           round_half_up(F.avg("averageRating"), 2).alias("averageRating")))
    people = names.select(F.col("nconst").alias(id_name), "primaryName", "deathYear")
    return (per_person.join(people, id_name, "inner")
                      .select(id_name, "primaryName", "titlesCount", "averageRating",
                              flag_null("deathYear").alias("isAlive"))
                      .orderBy(F.col("titlesCount").desc(), F.col("averageRating").desc(),
                               F.col(id_name).asc()))


def director_leaderboard(crew: DataFrame, ratings: DataFrame, names: DataFrame,
                         min_rating: float = 8.0) -> DataFrame:
    """Per director: titles rated above ``min_rating``, their rounded mean, name and alive flag.

    Co-directors each get full credit; a name listed twice on a title counts twice.
    Directors without a person row drop out; an unknown death year counts as alive.
    """
    return _credit_leaderboard(crew, ratings, names, "directors", "directorId", min_rating)


def writer_leaderboard(crew: DataFrame, ratings: DataFrame, names: DataFrame,
                       min_rating: float = 8.0) -> DataFrame:
    """The director leaderboard applied to writing credits."""
    return _credit_leaderboard(crew, ratings, names, "writers", "writerId", min_rating)


def director_headcount(leaderboard: DataFrame) -> DataFrame:
    """One row: how many directors the leaderboard holds and how many are alive."""
    return leaderboard.agg(F.count(F.lit(1)).alias("directorsCount"),
                           F.count_if(F.col("isAlive") == 1).alias("aliveCount"))


def recent_genre_counts(titles: DataFrame, after_year: int = 2020) -> DataFrame:
    """Titles per genre among titles that started after ``after_year`` (strict)."""
    return (titles.where((F.col("startYear") > F.lit(after_year)) & F.col("genres").isNotNull())
                  .select(F.explode(split_list("genres")).alias("genre"))
                  .groupBy("genre")
                  .agg(F.count(F.lit(1)).alias("titlesCount"))
                  .orderBy(F.col("titlesCount").desc(), F.col("genre").asc()))


def top_titles_by_type(titles: DataFrame, ratings: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` best rated titles of each title type (rating, then votes), ties kept."""
    return top_titles_by_type_of(rated_titles(titles, ratings), k)


def top_titles_by_type_of(rated: DataFrame, k: int = 3) -> DataFrame:
    """:func:`top_titles_by_type` over an already joined :func:`rated_titles` table."""
    typed = rated.where(F.col("titleType").isNotNull())
    return (top_k_per_group(typed, ["titleType"], rating_order(), k)
            .select("tconst", "titleType", "primaryTitle", "averageRating", "numVotes", "rank"))


def longest_acclaimed_titles(titles: DataFrame, ratings: DataFrame, min_rating: float = 9.0,
                             n: int = 20) -> DataFrame:
    """The ``n`` longest titles rated above ``min_rating``; runtime sorted as a number, returned as text."""
    return longest_acclaimed_titles_of(rated_titles(titles, ratings), min_rating, n)


def longest_acclaimed_titles_of(rated: DataFrame, min_rating: float = 9.0, n: int = 20) -> DataFrame:
    """:func:`longest_acclaimed_titles` over a :func:`rated_titles` table (the rating filter is
    pushed below the join by the optimizer)."""
    good = rated.where(F.col("runtimeMinutes").isNotNull() &
                       (above("averageRating", min_rating)))
    order = [lenient_int("runtimeMinutes").desc_nulls_last(), F.col("tconst").asc()]
    return top_n(good, order, n).select("tconst", "primaryTitle", "runtimeMinutes", "averageRating")


def runtime_leaders(titles: DataFrame, ratings: DataFrame, k: int = 5) -> DataFrame:
    """Per raw runtime value: the ``k`` best rated titles and the mean rating of all its rated titles.

    The mean is a grouped aggregate and the top k a per-group limit; the two small
    results are joined on the runtime.  That keeps partial aggregation and the
    pre-shuffle group limit, where a window mean would shuffle every row of a
    popular runtime to one task.
    """
    return runtime_leaders_of(rated_titles(titles, ratings), k)


def runtime_leaders_of(rated: DataFrame, k: int = 5) -> DataFrame:
    """:func:`runtime_leaders` over a :func:`rated_titles` table."""
    timed = rated.where(F.col("runtimeMinutes").isNotNull())
    means = timed.groupBy("runtimeMinutes").agg(
        round_half_up(F.avg("averageRating"), 2).alias("averageRatingOverLength"))
    leaders = top_k_per_group(timed, ["runtimeMinutes"], rating_order(), k)
    return (leaders.join(means, "runtimeMinutes", "inner")
                   .select("tconst", "runtimeMinutes", "primaryTitle", "averageRating",
                           "averageRatingOverLength", "rank")
                   .orderBy(F.col("averageRatingOverLength").desc(), F.col("runtimeMinutes").asc(),
                            F.col("rank").asc(), F.col("tconst").asc()))


def rating_distribution(ratings: DataFrame) -> DataFrame:
    """Rating rows and total votes per distinct rating (NaN first, NULL last)."""
    return (ratings.groupBy("averageRating")
                   .agg(F.count(F.lit(1)).alias("titlesCount"),
                        F.sum("numVotes").cast("bigint").alias("numVotes"))
                   .orderBy(F.col("averageRating").desc_nulls_last()))


# ---------------------------------------------------------------------------
# Entry points over tables stored under a root folder.

def rated_titles_job(spark: SparkSession, root: str) -> DataFrame:
    c = load_catalog(spark, root)
    return rated_titles(c.titles, c.ratings)


def director_leaderboard_job(spark: SparkSession, root: str) -> DataFrame:
    c = load_catalog(spark, root)
    return director_leaderboard(c.crew, c.ratings, c.names)


def writer_leaderboard_job(spark: SparkSession, root: str) -> DataFrame:
    c = load_catalog(spark, root)
    return writer_leaderboard(c.crew, c.ratings, c.names)


def director_headcount_job(spark: SparkSession, root: str) -> DataFrame:
    return director_headcount(director_leaderboard_job(spark, root))


def recent_genre_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return recent_genre_counts(load_catalog(spark, root).titles)


def top_titles_by_type_job(spark: SparkSession, root: str) -> DataFrame:
    c = load_catalog(spark, root)
    return top_titles_by_type(c.titles, c.ratings)


def longest_acclaimed_titles_job(spark: SparkSession, root: str) -> DataFrame:
    c = load_catalog(spark, root)
    return longest_acclaimed_titles(c.titles, c.ratings)


def runtime_leaders_job(spark: SparkSession, root: str) -> DataFrame:
    c = load_catalog(spark, root)
    return runtime_leaders(c.titles, c.ratings)


def rating_distribution_job(spark: SparkSession, root: str) -> DataFrame:
    return rating_distribution(load_catalog(spark, root).ratings)


# ---------------------------------------------------------------------------
# The same results in SQL (DuckDB dialect, tables registered under their names).

# Half-up rounding to two places that agrees with Spark's decimal rounding.
_ROUND2 = ("CASE WHEN isnan({x}) THEN {x} "
           "ELSE CAST(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,2)) AS DOUBLE) END")

RATED_TITLES_SQL = """
SELECT t.tconst, t.titleType, t.primaryTitle, t.originalTitle, t.isAdult, t.startYear,
       t.endYear, t.runtimeMinutes, t.genres, r.averageRating, r.numVotes
FROM title_basics t JOIN title_ratings r ON t.tconst = r.tconst
"""

_LEADERBOARD_SQL = """
WITH credit AS (
  SELECT unnest(string_split(c.{role}, ',')) AS pid, r.averageRating
  FROM title_crew c JOIN title_ratings r ON c.tconst = r.tconst
  WHERE c.{role} IS NOT NULL AND r.averageRating > CAST(8 AS FLOAT)
), agg AS (
  SELECT pid, count(*) AS titlesCount, {mean} AS averageRating
  FROM credit GROUP BY pid
)
SELECT a.pid AS {id_name}, n.primaryName, a.titlesCount, a.averageRating,
       CAST(CASE WHEN n.deathYear IS NULL THEN 1 ELSE 0 END AS INTEGER) AS isAlive
FROM agg a JOIN name_basics n ON a.pid = n.nconst
ORDER BY titlesCount DESC, averageRating DESC, {id_name}
"""

DIRECTOR_LEADERBOARD_SQL = _LEADERBOARD_SQL.format(
    role="directors", id_name="directorId", mean=_ROUND2.format(x="avg(CAST(averageRating AS DOUBLE))"))
WRITER_LEADERBOARD_SQL = _LEADERBOARD_SQL.format(
    role="writers", id_name="writerId", mean=_ROUND2.format(x="avg(CAST(averageRating AS DOUBLE))"))

DIRECTOR_HEADCOUNT_SQL = f"""
SELECT count(*) AS directorsCount, count(*) FILTER (WHERE isAlive = 1) AS aliveCount
FROM ({DIRECTOR_LEADERBOARD_SQL}) l
"""

RECENT_GENRE_COUNTS_SQL = """
SELECT genre, count(*) AS titlesCount
FROM (SELECT unnest(string_split(genres, ',')) AS genre FROM title_basics
      WHERE startYear > 2020 AND genres IS NOT NULL)
GROUP BY genre ORDER BY titlesCount DESC, genre
"""

TOP_TITLES_BY_TYPE_SQL = """
SELECT tconst, titleType, primaryTitle, averageRating, numVotes, rank FROM (
  SELECT t.tconst, t.titleType, t.primaryTitle, r.averageRating, r.numVotes,
         CAST(rank() OVER (PARTITION BY t.titleType
                           ORDER BY r.averageRating DESC NULLS LAST, r.numVotes DESC NULLS LAST)
              AS INTEGER) AS rank
  FROM title_basics t JOIN title_ratings r ON t.tconst = r.tconst
  WHERE t.titleType IS NOT NULL)
WHERE rank <= 3
"""

# The lenient integer read of a runtime, in DuckDB.
RUNTIME_VALUE_SQL = (r"TRY_CAST(CASE WHEN regexp_full_match({c}, "
                     r"'[\x00-\x20\x7F]*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]*)[\x00-\x20\x7F]*') THEN "
                     r"regexp_replace(regexp_extract({c}, '^[\x00-\x20\x7F]*([+-]?[0-9]*)', 1), '^([+-]?)', '\10') "
                     "END AS INTEGER)")

LONGEST_ACCLAIMED_TITLES_SQL = f"""
SELECT t.tconst, t.primaryTitle, t.runtimeMinutes, r.averageRating
FROM title_basics t JOIN title_ratings r ON t.tconst = r.tconst
WHERE t.runtimeMinutes IS NOT NULL AND r.averageRating > CAST(9 AS FLOAT)
ORDER BY {RUNTIME_VALUE_SQL.format(c='t.runtimeMinutes')} DESC NULLS LAST, t.tconst
LIMIT 20
"""

RUNTIME_LEADERS_SQL = f"""
WITH j AS (
  SELECT t.tconst, t.runtimeMinutes, t.primaryTitle, r.averageRating, r.numVotes
  FROM title_basics t JOIN title_ratings r ON t.tconst = r.tconst
  WHERE t.runtimeMinutes IS NOT NULL
), ranked AS (
  SELECT *, {_ROUND2.format(x='avg(CAST(averageRating AS DOUBLE)) OVER (PARTITION BY runtimeMinutes)')}
              AS averageRatingOverLength,
         CAST(rank() OVER (PARTITION BY runtimeMinutes
                           ORDER BY averageRating DESC NULLS LAST, numVotes DESC NULLS LAST)
              AS INTEGER) AS rank
  FROM j
)
SELECT tconst, runtimeMinutes, primaryTitle, averageRating, averageRatingOverLength, rank
FROM ranked WHERE rank <= 5
ORDER BY averageRatingOverLength DESC, runtimeMinutes, rank, tconst
"""

RATING_DISTRIBUTION_SQL = """
SELECT averageRating, count(*) AS titlesCount, CAST(sum(numVotes) AS BIGINT) AS numVotes
FROM title_ratings GROUP BY averageRating ORDER BY averageRating DESC NULLS LAST
"""
