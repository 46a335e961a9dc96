"""Genres that people are likely to work in next, learned from the order of everyone's credits."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.lists import distinct_elements
from marquee.session import cut_lineage
from marquee.sources.catalog import load_catalog, read_table

# Stands for work in any genre; the catalog's genres are never empty here.
ANY = ""


def genre_work(principals: DataFrame, titles: DataFrame) -> DataFrame:
    """Titles per person, year and genre.  However long a career is, it has few such rows."""
    genres = titles.select("tconst", F.col("startYear").alias("year"),
                           F.explode(distinct_elements("genres", drop_empty=True)).alias("genre"))
    return (principals.select("nconst", "tconst").distinct().join(genres, "tconst")
                      .groupBy("nconst", "year", "genre").agg(F.count("*").alias("titles")))


def genre_successions(work: DataFrame) -> DataFrame:
    """past, genre and chance: how often people who had worked in ``past`` had ``genre`` in a later year of work.

    ``past`` is also ``ANY``, for everyone with earlier work.  Years without a date teach nothing.
    """
    dated = work.where(F.col("year").isNotNull())
    since = (dated.select("nconst", "year", F.explode(F.array("genre", F.lit(ANY))).alias("past"))
                  .groupBy("nconst", "past").agg(F.min("year").alias("since")))
    years = dated.groupBy("nconst", "year").agg(F.collect_set("genre").alias("genres"))
    counts = cut_lineage(
        years.join(since, "nconst").where("since < year")
             .select("past", F.explode(F.array_append("genres", F.lit(ANY))).alias("genre"))
             .groupBy("past", "genre").agg(F.count("*").alias("years")))
    totals = counts.where(F.col("genre") == ANY).select("past", F.col("years").alias("allYears"))
    # Written, its size is known, so that Spark sends this table to the careers and not the reverse.
    return cut_lineage(counts.where(F.col("genre") != ANY).join(totals, "past")
                             .select("past", "genre", (F.col("years") / F.col("allYears")).alias("chance")))


def _likeliest(names: list[str], genres: list[str], chances: np.ndarray, count: int):
    """Scores whole careers, which are lists of genres with the number of titles."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = np.array([names.index(genre) for genre in genres], dtype=np.int64)
        for batch in batches:
            people, career = np.arange(batch.num_rows), pc.list_flatten(batch.column(1))
            person = np.repeat(people, pc.list_value_length(batch.column(1)).to_numpy())
            past = pc.fill_null(pc.index_in(career.field("past"), pa.array(names, pa.string())), len(names)).to_numpy()
            titles = career.field("weight").to_numpy()
            weights = np.zeros((batch.num_rows, len(names) + 1))
            weights[person, past] = titles
            weights[:, names.index(ANY)] = 1
            size = np.bincount(person, titles, batch.num_rows) + 1
            chance = np.floor(weights @ chances / size[:, None] * 1e6 + 0.5) / 1e6
            best = np.argsort(-chance, axis=1, kind="stable")[:, :count]
            row = np.repeat(people, best.shape[1])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), pa.array(np.tile(np.arange(1, best.shape[1] + 1), len(people)), pa.int32()),
                 pa.array(genres, pa.string()).take(pa.array(best.ravel())), pa.array(chance[row, best.ravel()]),
                 pa.array(weights[row, own[best.ravel()]] == 0)], names=["nconst", "rank", "genre", "chance", "isNew"])

    return score


def person_genre_recommendations(work: DataFrame, successions: DataFrame, count: int = 5) -> DataFrame:
    """The ``count`` likeliest genres of each person's next year of work, with the chance of each.

    The chance is the mean over the person's titles of what followed their genres for others.
    What follows any work counts as one more title, so short careers lean to what is common.
    ``isNew`` marks genres in which the person has not worked.  People without a title that
    has a genre get no rows; equal chances are in order of the genre.
    """
    # There are few genres, so what followed each of them is a small matrix, which tasks apply to whole careers.
    rows = successions.collect()
    genres = sorted({row.genre for row in rows})
    names = sorted({ANY, *genres, *(row.past for row in rows)})
    # The last row is for genres that nothing followed.
    chances = np.zeros((len(names) + 1, len(genres)))
    for row in rows:
        chances[names.index(row.past), genres.index(row.genre)] = row.chance
    careers = (work.groupBy("nconst", F.col("genre").alias("past")).agg(F.sum("titles").alias("weight"))
                   .groupBy("nconst").agg(F.collect_list(F.struct("past", "weight")).alias("career")))
    return careers.mapInArrow(_likeliest(names, genres, chances, count),
                              "nconst string, rank int, genre string, chance double, isNew boolean")


def person_genre_recommendations_job(spark: SparkSession, root: str) -> DataFrame:
    work = cut_lineage(genre_work(read_table(spark, root, "title_principals"), read_table(spark, root, "title_basics")))
    return person_genre_recommendations(work, genre_successions(work))
