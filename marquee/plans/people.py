"""People and credits: filmographies, careers, collaborations and professions.

Credits come from the literal comma split of ``title_crew.directors`` and
``writers``.  Aggregations by person are partially aggregated before the shuffle,
which matters because credits are skewed (a few people are credited on a large
share of all titles).  Joins to the title table are on ``tconst``, which is unique
per title, so the hot people never form a hot join key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.lists import distinct_elements, ordered_pairs, posexplode_list, split_list
from marquee.functions.numeric import is_number
from marquee.operators.ranking import top_k_per_group
from marquee.sources.catalog import load_catalog



def _empty() -> Column:
    return F.array().cast("array<string>")


def title_credit_pairs(crew: DataFrame) -> DataFrame:
    """One row per element of each crew list: (tconst, role, 1-based position, nconst verbatim)."""
    roles = F.array(
        F.struct(F.lit("director").alias("role"), split_list("directors").alias("ids")),
        F.struct(F.lit("writer").alias("role"), split_list("writers").alias("ids")))
    return (crew.select("tconst", F.inline(roles))
                .where(F.col("ids").isNotNull())
                .select("tconst", "role", F.posexplode("ids").alias("_pos", "nconst"))
                .select("tconst", "role", (F.col("_pos") + 1).cast("int").alias("position"),
                        "nconst"))


def director_genre_profile(crew: DataFrame, titles: DataFrame) -> DataFrame:
    """(directorId, genre) -> credit and genre element combinations."""
    return (crew.where(F.col("directors").isNotNull()).select("tconst", "directors")
                .join(titles.where(F.col("genres").isNotNull()).select("tconst", "genres"),
                      "tconst", "inner")
                .select(F.explode(split_list("directors")).alias("directorId"), "genres")
                .select("directorId", F.explode(split_list("genres")).alias("genre"))
                .groupBy("directorId", "genre")
                .agg(F.count(F.lit(1)).alias("titlesCount")))


def director_career_span(crew: DataFrame, titles: DataFrame) -> DataFrame:
    """Per director: credits on known titles, dated credits, first and last start year."""
    return (crew.where(F.col("directors").isNotNull()).select("tconst", "directors")
                .join(titles.select("tconst", "startYear"), "tconst", "inner")
                .select(F.explode(split_list("directors")).alias("directorId"), "startYear")
                .groupBy("directorId")
                .agg(F.count(F.lit(1)).alias("creditsCount"),
                     F.count("startYear").alias("datedCount"),
                     F.min("startYear").alias("firstYear"),
                     F.max("startYear").alias("lastYear")))


def people_credit_counts(crew: DataFrame, names: DataFrame) -> DataFrame:
    """Per credited id: crew rows directed, written and both, with the person's name.

    Each crew row is reduced to its distinct ids with role flags in the row itself,
    so a name listed twice counts once per row without any row identifier.
    """
    d = F.array_remove(F.coalesce(split_list("directors"), _empty()), "")
    w = F.array_remove(F.coalesce(split_list("writers"), _empty()), "")
    flagged = (crew.select(d.alias("d"), w.alias("w"))
                   .select("d", "w", F.explode(F.array_distinct(F.concat("d", "w"))).alias("nconst"))
                   .select("nconst", F.array_contains("d", F.col("nconst")).alias("isD"),
                           F.array_contains("w", F.col("nconst")).alias("isW")))
    counts = flagged.groupBy("nconst").agg(
        F.count_if("isD").alias("directedTitles"),
        F.count_if("isW").alias("writtenTitles"),
        F.count_if(F.col("isD") & F.col("isW")).alias("bothTitles"))
    return (counts.join(names.select("nconst", "primaryName"), "nconst", "left")
                  .select("nconst", "primaryName", "directedTitles", "writtenTitles", "bothTitles"))


def top_directors_by_decade(crew: DataFrame, titles: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most credited directors of each decade, ties kept."""
    per = (crew.where(F.col("directors").isNotNull()).select("tconst", "directors")
               .join(titles.where(F.col("startYear").isNotNull()).select("tconst", "startYear"),
                     "tconst", "inner")
               .select((F.col("startYear") - F.col("startYear") % 10).cast("int").alias("decade"),
                       F.explode(split_list("directors")).alias("directorId"))
               .where(F.col("directorId") != "")
               .groupBy("decade", "directorId")
               .agg(F.count(F.lit(1)).alias("titlesCount")))
    return (top_k_per_group(per, ["decade"], [F.col("titlesCount").desc()], k)
            .select("decade", "directorId", "titlesCount", "rank"))


def co_director_pairs(crew: DataFrame) -> DataFrame:
    """Pairs of different directors credited on the same crew row, with the rows they share."""
    pairs = ordered_pairs(distinct_elements("directors", drop_empty=True), "directorA", "directorB")
    return (crew.where(F.col("directors").isNotNull())
                .select(F.inline(pairs))
                .groupBy("directorA", "directorB")
                .agg(F.count(F.lit(1)).alias("sharedTitles")))


def director_writer_pairs(crew: DataFrame) -> DataFrame:
    """How many crew rows pair each director with each writer (a person with themself excluded).

    Pairs are formed inside one crew row, from its distinct non-empty director
    and writer ids, so their number is bounded by the two list sizes; counting
    is partially aggregated, which absorbs people credited on many titles.
    """
    d = F.array_remove(F.array_distinct(split_list("directors")), "")
    w = F.array_remove(F.array_distinct(split_list("writers")), "")
    pairs = F.flatten(F.transform(d, lambda x: F.transform(
        w, lambda y: F.struct(x.alias("directorId"), y.alias("writerId")))))
    return (crew.where(F.col("directors").isNotNull() & F.col("writers").isNotNull())
                .select(F.inline(pairs))
                .where(F.col("directorId") != F.col("writerId"))
                .groupBy("directorId", "writerId")
                .agg(F.count(F.lit(1)).alias("sharedTitles")))


def uncredited_people(names: DataFrame, crew: DataFrame) -> DataFrame:
    """People whose id is no element of any director or writer list.

    Credited ids are de-duplicated first (partially, before the shuffle), so a
    person credited on a large share of titles crosses the shuffle once per
    task, not once per credit.
    """
    credited = crew.select(F.explode(F.concat(F.coalesce(split_list("directors"), _empty()),
                                              F.coalesce(split_list("writers"), _empty())))
                           .alias("nconst")).distinct()
    return (names.join(credited, "nconst", "left_anti")
                 .select("nconst", "primaryName", "primaryProfession"))


def director_rating_spread(crew: DataFrame, ratings: DataFrame, min_titles: int = 5) -> DataFrame:
    """Directors with at least ``min_titles`` rated credits: mean, deviation and range of ratings."""
    real = ratings.where(is_number("averageRating")).select("tconst", "averageRating")
    return (crew.where(F.col("directors").isNotNull()).select("tconst", "directors")
                .join(real, "tconst", "inner")
                .select(F.explode(split_list("directors")).alias("directorId"), "averageRating")
                .groupBy("directorId")
                .agg(F.count(F.lit(1)).alias("ratedCount"),
                     F.avg(F.col("averageRating").cast("double")).alias("meanRating"),
                     F.stddev_samp(F.col("averageRating").cast("double")).alias("stddevRating"),
                     F.min("averageRating").alias("minRating"),
                     F.max("averageRating").alias("maxRating"))
                .where(F.col("ratedCount") >= F.lit(min_titles)))


def profession_counts(names: DataFrame) -> DataFrame:
    """People per listed profession (literal split; repeats count again)."""
    return (names.where(F.col("primaryProfession").isNotNull())
                 .select(F.explode(split_list("primaryProfession")).alias("profession"))
                 .groupBy("profession").agg(F.count(F.lit(1)).alias("peopleCount")))


def people_lifespan_by_profession(names: DataFrame) -> DataFrame:
    """Per profession: deceased people with consistent years and their mean age at death."""
    return (names.where(F.col("birthYear").isNotNull() & F.col("deathYear").isNotNull() &
                        (F.col("deathYear") >= F.col("birthYear")) &
                        F.col("primaryProfession").isNotNull())
                 .select(F.explode(split_list("primaryProfession")).alias("profession"),
                         (F.col("deathYear") - F.col("birthYear")).alias("age"))
                 .groupBy("profession")
                 .agg(F.count(F.lit(1)).alias("peopleCount"),
                      F.avg(F.col("age").cast("double")).alias("meanAgeAtDeath")))


def known_for_resolution(names: DataFrame, titles: DataFrame) -> DataFrame:
    """Each known-for id of each person resolved to its title, ``found`` false when none exists."""
    ids = posexplode_list(names.where(F.col("knownForTitles").isNotNull()),
                          "knownForTitles", "tconst", "nconst")
    known = titles.select("tconst", "primaryTitle", "titleType", "startYear",
                          F.lit(True).alias("_found"))
    return (ids.join(known, "tconst", "left")
               .select("nconst", "position", "tconst",
                       F.coalesce(F.col("_found"), F.lit(False)).alias("found"),
                       "primaryTitle", "titleType", "startYear"))


# ---------------------------------------------------------------------------

def title_credit_pairs_job(spark: SparkSession, root: str) -> DataFrame:
    return title_credit_pairs(load_catalog(spark, root).crew)


def director_genre_profile_job(spark: SparkSession, root: str) -> DataFrame:
    c = load_catalog(spark, root)
    return director_genre_profile(c.crew, c.titles)


def director_career_span_job(spark: SparkSession, root: str) -> DataFrame:
    c = load_catalog(spark, root)
    return director_career_span(c.crew, c.titles)


def people_credit_counts_job(spark: SparkSession, root: str) -> DataFrame:
    c = load_catalog(spark, root)
    return people_credit_counts(c.crew, c.names)


def top_directors_by_decade_job(spark: SparkSession, root: str) -> DataFrame:
    c = load_catalog(spark, root)
    return top_directors_by_decade(c.crew, c.titles)


def co_director_pairs_job(spark: SparkSession, root: str) -> DataFrame:
    return co_director_pairs(load_catalog(spark, root).crew)


def director_writer_pairs_job(spark: SparkSession, root: str) -> DataFrame:
    return director_writer_pairs(load_catalog(spark, root).crew)


def uncredited_people_job(spark: SparkSession, root: str) -> DataFrame:
    c = load_catalog(spark, root)
    return uncredited_people(c.names, c.crew)


def director_rating_spread_job(spark: SparkSession, root: str) -> DataFrame:
    c = load_catalog(spark, root)
    return director_rating_spread(c.crew, c.ratings)


def profession_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return profession_counts(load_catalog(spark, root).names)


def people_lifespan_by_profession_job(spark: SparkSession, root: str) -> DataFrame:
    return people_lifespan_by_profession(load_catalog(spark, root).names)


def known_for_resolution_job(spark: SparkSession, root: str) -> DataFrame:
    c = load_catalog(spark, root)
    return known_for_resolution(c.names, c.titles)


# ---------------------------------------------------------------------------

TITLE_CREDIT_PAIRS_SQL = """
SELECT tconst, 'director' AS role, CAST(generate_subscripts(l, 1) AS INTEGER) AS position,
       unnest(l) AS nconst
FROM (SELECT tconst, string_split(directors, ',') AS l FROM title_crew WHERE directors IS NOT NULL)
UNION ALL
SELECT tconst, 'writer', CAST(generate_subscripts(l, 1) AS INTEGER), unnest(l)
FROM (SELECT tconst, string_split(writers, ',') AS l FROM title_crew WHERE writers IS NOT NULL)
"""

DIRECTOR_GENRE_PROFILE_SQL = """
WITH d AS (SELECT c.tconst, unnest(string_split(c.directors, ',')) AS directorId, t.genres
           FROM title_crew c JOIN title_basics t ON c.tconst = t.tconst
           WHERE c.directors IS NOT NULL AND t.genres IS NOT NULL)
SELECT directorId, genre, count(*) AS titlesCount
FROM (SELECT directorId, unnest(string_split(genres, ',')) AS genre FROM d)
GROUP BY directorId, genre
"""

DIRECTOR_CAREER_SPAN_SQL = """
SELECT directorId, count(*) AS creditsCount, count(startYear) AS datedCount,
       min(startYear) AS firstYear, max(startYear) AS lastYear
FROM (SELECT unnest(string_split(c.directors, ',')) AS directorId, t.startYear
      FROM title_crew c JOIN title_basics t ON c.tconst = t.tconst WHERE c.directors IS NOT NULL)
GROUP BY directorId
"""

PEOPLE_CREDIT_COUNTS_SQL = """
WITH r AS (SELECT row_number() OVER () AS rid,
                  list_filter(coalesce(string_split(directors, ','), []), lambda x: x <> '') AS d,
                  list_filter(coalesce(string_split(writers, ','), []), lambda x: x <> '') AS w
           FROM title_crew),
e AS (SELECT rid, d, w, unnest(list_distinct(list_concat(d, w))) AS nconst FROM r),
c AS (SELECT nconst,
             count(*) FILTER (WHERE list_contains(d, nconst)) AS directedTitles,
             count(*) FILTER (WHERE list_contains(w, nconst)) AS writtenTitles,
             count(*) FILTER (WHERE list_contains(d, nconst) AND list_contains(w, nconst)) AS bothTitles
      FROM e GROUP BY nconst)
SELECT c.nconst, n.primaryName, c.directedTitles, c.writtenTitles, c.bothTitles
FROM c LEFT JOIN name_basics n ON c.nconst = n.nconst
"""

TOP_DIRECTORS_BY_DECADE_SQL = """
WITH p AS (
  SELECT CAST(t.startYear - t.startYear % 10 AS INTEGER) AS decade, directorId, count(*) AS titlesCount
  FROM (SELECT tconst, unnest(string_split(directors, ',')) AS directorId FROM title_crew
        WHERE directors IS NOT NULL) c
  JOIN title_basics t ON c.tconst = t.tconst
  WHERE t.startYear IS NOT NULL AND directorId <> ''
  GROUP BY 1, 2)
SELECT decade, directorId, titlesCount, rank FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY decade ORDER BY titlesCount DESC) AS INTEGER) AS rank FROM p)
WHERE rank <= 10
"""

CO_DIRECTOR_PAIRS_SQL = """
WITH r AS (SELECT row_number() OVER () AS rid,
                  list_distinct(list_filter(string_split(directors, ','), lambda x: x <> '')) AS ds
           FROM title_crew WHERE directors IS NOT NULL),
e AS (SELECT rid, unnest(ds) AS d FROM r)
SELECT a.d AS directorA, b.d AS directorB, count(*) AS sharedTitles
FROM e a JOIN e b ON a.rid = b.rid AND a.d < b.d
GROUP BY a.d, b.d
"""

DIRECTOR_WRITER_PAIRS_SQL = """
WITH r AS (SELECT row_number() OVER () AS rid,
                  list_distinct(list_filter(string_split(directors, ','), lambda x: x <> '')) AS ds,
                  list_distinct(list_filter(string_split(writers, ','), lambda x: x <> '')) AS ws
           FROM title_crew WHERE directors IS NOT NULL AND writers IS NOT NULL),
d AS (SELECT rid, unnest(ds) AS directorId FROM r),
w AS (SELECT rid, unnest(ws) AS writerId FROM r)
SELECT directorId, writerId, count(*) AS sharedTitles
FROM d JOIN w ON d.rid = w.rid AND directorId <> writerId
GROUP BY directorId, writerId
"""

UNCREDITED_PEOPLE_SQL = """
SELECT nconst, primaryName, primaryProfession FROM name_basics n
WHERE NOT EXISTS (
  SELECT 1 FROM (SELECT unnest(string_split(directors, ',')) AS id FROM title_crew
                 UNION ALL SELECT unnest(string_split(writers, ',')) FROM title_crew) c
  WHERE c.id = n.nconst)
"""

DIRECTOR_RATING_SPREAD_SQL = """
SELECT directorId, count(*) AS ratedCount, avg(CAST(averageRating AS DOUBLE)) AS meanRating,
       stddev_samp(CAST(averageRating AS DOUBLE)) AS stddevRating,
       min(averageRating) AS minRating, max(averageRating) AS maxRating
FROM (SELECT unnest(string_split(c.directors, ',')) AS directorId, r.averageRating
      FROM title_crew c JOIN title_ratings r ON c.tconst = r.tconst
      WHERE c.directors IS NOT NULL AND r.averageRating IS NOT NULL AND NOT isnan(r.averageRating))
GROUP BY directorId HAVING count(*) >= 5
"""

PROFESSION_COUNTS_SQL = """
SELECT profession, count(*) AS peopleCount
FROM (SELECT unnest(string_split(primaryProfession, ',')) AS profession FROM name_basics
      WHERE primaryProfession IS NOT NULL)
GROUP BY profession
"""

PEOPLE_LIFESPAN_BY_PROFESSION_SQL = """
SELECT profession, count(*) AS peopleCount, avg(CAST(age AS DOUBLE)) AS meanAgeAtDeath
FROM (SELECT unnest(string_split(primaryProfession, ',')) AS profession, deathYear - birthYear AS age
      FROM name_basics
      WHERE birthYear IS NOT NULL AND deathYear IS NOT NULL AND deathYear >= birthYear
        AND primaryProfession IS NOT NULL)
GROUP BY profession
"""

KNOWN_FOR_RESOLUTION_SQL = """
WITH k AS (SELECT nconst, CAST(generate_subscripts(l, 1) AS INTEGER) AS position, unnest(l) AS tconst
           FROM (SELECT nconst, string_split(knownForTitles, ',') AS l FROM name_basics
                 WHERE knownForTitles IS NOT NULL))
SELECT k.nconst, k.position, k.tconst, t.tconst IS NOT NULL AS found,
       t.primaryTitle, t.titleType, t.startYear
FROM k LEFT JOIN title_basics t ON k.tconst = t.tconst
"""
