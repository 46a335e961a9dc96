"""Similar titles: near-identical title wording within a type and year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.text import normalize_text
from marquee.operators.similarity import similar_sets
from marquee.sources.catalog import load_catalog


def title_words(titles: DataFrame) -> DataFrame:
    """Non-episode titles with type and year, and the set of their normalised title words."""
    return (titles.where(F.col("primaryTitle").isNotNull() & F.col("titleType").isNotNull() &
                         F.col("startYear").isNotNull() & (F.col("titleType") != "tvEpisode"))
                  .select("tconst", "titleType", "startYear",
                          F.array_distinct(F.split(normalize_text("primaryTitle"), " ", -1))
                          .alias("words")))


def similar_title_pairs(titles: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Pairs of titles of equal type and year whose word sets have Jaccard >= ``threshold``."""
    words = title_words(titles).where(F.col("tconst").isNotNull())
    return similar_sets(words, "tconst", "words", ["titleType", "startYear"], threshold)


def similar_title_pairs_job(spark: SparkSession, root: str) -> DataFrame:
    return similar_title_pairs(load_catalog(spark, root).titles)
