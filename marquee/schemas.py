"""Declared schemas of the catalog tables, the rating feed and the title delivery.

Column names keep the catalog's camelCase.  Runtime stays text (it is only read as
a number where a report needs it) and ratings are 32-bit floats.
"""

from pyspark.sql.types import (ArrayType, FloatType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

NAMES = StructType([
    StructField("nconst", StringType()),
    StructField("primaryName", StringType()),
    StructField("birthYear", IntegerType()),
    StructField("deathYear", IntegerType()),
    StructField("primaryProfession", StringType()),
    StructField("knownForTitles", StringType()),
])

TITLES = StructType([
    StructField("tconst", StringType()),
    StructField("titleType", StringType()),
    StructField("primaryTitle", StringType()),
    StructField("originalTitle", StringType()),
    StructField("isAdult", IntegerType()),
    StructField("startYear", IntegerType()),
    StructField("endYear", IntegerType()),
    StructField("runtimeMinutes", StringType()),
    StructField("genres", StringType()),
])

CREW = StructType([
    StructField("tconst", StringType()),
    StructField("directors", StringType()),
    StructField("writers", StringType()),
])

RATINGS = StructType([
    StructField("tconst", StringType()),
    StructField("averageRating", FloatType()),
    StructField("numVotes", IntegerType()),
])

RATING_UPDATES = StructType([
    StructField("tconst", StringType()),
    StructField("averageRating", FloatType()),
    StructField("numVotes", IntegerType()),
    StructField("updatedAt", TimestampType()),
    StructField("loadedAt", TimestampType()),
])

TITLE_LINES = StructType([
    StructField("fileName", StringType()),
    StructField("lineNo", LongType()),
    StructField("line", StringType()),
])

EPISODES = StructType([
    StructField("tconst", StringType()),
    StructField("parentTconst", StringType()),
    StructField("seasonNumber", IntegerType()),
    StructField("episodeNumber", IntegerType()),
])

PRINCIPALS = StructType([
    StructField("tconst", StringType()),
    StructField("ordering", LongType()),
    StructField("nconst", StringType()),
    StructField("category", StringType()),
    StructField("characters", ArrayType(StringType())),
])

# Table name -> declared schema, for every table the library reads.
TABLES = {
    "name_basics": NAMES,
    "title_basics": TITLES,
    "title_crew": CREW,
    "title_ratings": RATINGS,
    "rating_updates": RATING_UPDATES,
    "title_basics_lines": TITLE_LINES,
    "title_episode": EPISODES,
    "title_principals": PRINCIPALS,
}

CATALOG_TABLES = ("name_basics", "title_basics", "title_crew", "title_ratings")

# Columns the catalog declares NOT NULL.  Files cannot enforce it (every column
# read from Parquet or text is nullable), so audits check it on the data.
REQUIRED_COLUMNS = {
    "name_basics": ("nconst", "primaryName"),
    "title_basics": ("tconst",),
    "title_crew": ("tconst",),
    "title_ratings": ("tconst",),
}
