"""Title search: a word index of all titles, and answers ranked from it alone.

The index is a version folder of three tables: ``postings`` (a row per title and word),
``words`` (how many titles hold each word) and ``totals`` (titles and words altogether).
The first two are sorted by word, so a search reads only the parts that hold its words.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.text import normalize_text
from marquee.operators.ranking import first_n_per_group
from marquee.session import cut_lineage, fresh_folder
from marquee.sources import tables
from marquee.sources.catalog import load_catalog

EXAMPLE_SEARCHES = ("lantern keepers", "NIGHT of the", "Episode #3.7", "северный ветер", "beyond the last")
# How soon repeats of a word stop counting, and how much long titles are held back.
SATURATION, LENGTH_SHARE = 1.2, 0.75


def words_of(text: Column | str) -> Column:
    """The words of a text in order: runs of letters, marks and decimal digits, case folded."""
    return F.regexp_extract_all(normalize_text(text), F.lit(r"([\p{L}\p{M}\p{Nd}]+)"), 1)


def write_index(titles: DataFrame, index_root: str) -> str:
    """Index the words of all titles as a new version below ``index_root``; return its path."""
    spark = titles.sparkSession
    version = tables.new_version_path(index_root)
    titled = cut_lineage(titles.where(F.col("primaryTitle").isNotNull())
                               .select("tconst", "primaryTitle", words_of("primaryTitle").alias("words")))
    titled.agg(F.count(F.lit(1)).alias("titles"), F.coalesce(F.sum(F.size("words")), F.lit(0)).alias("words")) \
          .write.parquet(f"{version}/totals")
    # Counting within a row needs no shuffle: a title is a short list of words.
    counts = F.transform(F.array_distinct("words"), lambda word: F.struct(
        word.alias("word"), F.size(F.filter("words", lambda other: other == word)).alias("occurrences")))
    postings = titled.select("tconst", "primaryTitle", F.size("words").alias("length"), F.inline(counts))
    postings.repartitionByRange("word", "tconst").sortWithinPartitions("word").write.parquet(f"{version}/postings")
    spark.read.parquet(f"{version}/postings").groupBy("word").agg(F.count(F.lit(1)).alias("holders")) \
         .repartitionByRange("word").sortWithinPartitions("word").write.parquet(f"{version}/words")
    tables.complete_version(spark, version)
    return version


def search_titles(spark: SparkSession, index: str, searches: Sequence[str], n: int = 10) -> DataFrame:
    """The ``n`` best titles for each search, by the BM25 score of its words.

    ``index`` is a path that :func:`write_index` returned.  Titles hold at least one word of
    the search; equal scores are ordered by title id.
    """
    asked = spark.createDataFrame([(search,) for search in dict.fromkeys(searches)], "search string")
    # As many rows as the searches have words, so they are small however large the index.
    wanted = [(row.search, word) for row in asked.select("search", F.array_distinct(words_of("search")).alias("words"))
              .collect() for word in row.words]
    searched = F.broadcast(spark.createDataFrame(wanted, "search string, word string"))
    has_word = F.col("word").isin(*{word for _, word in wanted})
    holders = F.broadcast(spark.read.parquet(f"{index}/words").where(has_word))
    totals = spark.read.parquet(f"{index}/totals").first()
    found = spark.read.parquet(f"{index}/postings").where(has_word).join(holders, "word").join(searched, "word")
    rarity = F.log(1 + (totals.titles - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    mean_length = max(totals.words, 1) / max(totals.titles, 1)
    held_back = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / mean_length)
    score = rarity * (SATURATION + 1) * F.col("occurrences") / (F.col("occurrences") + held_back)
    scored = (found.groupBy("search", "tconst", "primaryTitle").agg(F.round(F.sum(score), 6).alias("score")))
    return (first_n_per_group(scored, ["search"], [F.col("score").desc(), F.col("tconst").asc()], n)
            .select("search", "position", "tconst", "primaryTitle", "score"))


# ---------------------------------------------------------------------------

def title_search_job(spark: SparkSession, root: str) -> DataFrame:
    """Index the catalog's titles and answer the example searches from the index."""
    index = write_index(load_catalog(spark, root).titles, fresh_folder(spark, "title_index"))
    return search_titles(spark, index, EXAMPLE_SEARCHES)
