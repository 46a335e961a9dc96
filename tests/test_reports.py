"""The catalog reports on a small example catalog and on edge cases."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from marquee.plans import reports as R
from tests.fixtures import crew_df, names_df, p, ratings_df, example_catalog, t, titles_df


@pytest.fixture(scope="module")
def cat(spark):
    return example_catalog(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_director_leaderboard_example(cat):
    got = [(r.directorId, r.titlesCount, r.averageRating, r.isAlive)
           for r in R.director_leaderboard(cat.crew, cat.ratings, cat.names).collect()]
    assert got == [(p(2), 2, 8.95, 0), (p(1), 2, 8.85, 1), (p(3), 1, 9.4, 1), (p(4), 1, 9.4, 0)]


def test_headcount_example(cat):
    lb = R.director_leaderboard(cat.crew, cat.ratings, cat.names)
    assert rows(R.director_headcount(lb)) == [(4, 2)]


def test_headcount_empty(spark, cat):
    lb = R.director_leaderboard(cat.crew.limit(0), cat.ratings, cat.names)
    assert rows(R.director_headcount(lb)) == [(0, 0)]


def test_recent_genre_counts_example(cat):
    assert rows(R.recent_genre_counts(cat.titles)) == [
        ("Comedy", 2), ("Drama", 2), ("Thriller", 2), ("Crime", 1), ("Documentary", 1), ("History", 1)]


def test_top_titles_by_type_example(cat):
    got = sorted((r.titleType, r.rank, r.tconst) for r in R.top_titles_by_type(cat.titles, cat.ratings).collect())
    assert got == [("movie", 1, t(9)), ("movie", 2, t(3)), ("movie", 3, t(2)), ("tvEpisode", 1, t(6)),
                   ("tvEpisode", 2, t(7)), ("tvSeries", 1, t(4)), ("tvSeries", 2, t(5)), ("video", 1, t(10))]


def test_longest_acclaimed_example(cat):
    got = [(r.tconst, r.runtimeMinutes) for r in R.longest_acclaimed_titles(cat.titles, cat.ratings).collect()]
    assert got == [(t(9), "203"), (t(3), "151"), (t(2), "95"), (t(6), "50")]


def test_runtime_leaders_example(cat):
    got = [(r.runtimeMinutes, r.averageRatingOverLength, r.tconst, r.rank)
           for r in R.runtime_leaders(cat.titles, cat.ratings).collect()]
    assert got == [("203", 9.7, t(9), 1), ("151", 9.4, t(3), 1),
                   ("50", 8.7, t(6), 1), ("50", 8.7, t(4), 2), ("50", 8.7, t(5), 3), ("118", 8.6, t(1), 1),
                   ("95", 8.55, t(2), 1), ("95", 8.55, t(8), 2), ("22", 6.5, t(7), 1), ("7", 5.2, t(10), 1)]


def test_rating_distribution_example(cat):
    got = [(round(r.averageRating, 1), r.titlesCount, r.numVotes)
           for r in R.rating_distribution(cat.ratings).collect()]
    assert got[:4] == [(9.7, 1, 33), (9.4, 2, 975), (9.1, 1, 52000), (8.8, 1, 31000)]
    assert len(got) == 9


def test_thresholds_are_strict(spark):
    titles = titles_df(spark, [
        {"tconst": t(1), "titleType": "movie", "startYear": 2020, "runtimeMinutes": "90", "genres": "Drama"},
        {"tconst": t(2), "titleType": "movie", "startYear": 2021, "runtimeMinutes": "95", "genres": "Drama"}])
    ratings = ratings_df(spark, [(t(1), 8.0, 10), (t(2), 9.0, 10)])
    crew = crew_df(spark, [(t(1), p(1), None), (t(2), p(1), None)])
    names = names_df(spark, [{"nconst": p(1), "primaryName": "Made-up Director"}])
    assert R.director_leaderboard(crew, ratings, names).collect()[0].titlesCount == 1
    assert R.longest_acclaimed_titles(titles, ratings).count() == 0
    assert rows(R.recent_genre_counts(titles)) == [("Drama", 1)]


def test_unknown_death_year_is_alive_and_float_mean(spark):
    ratings = ratings_df(spark, [(t(1), 8.2, 5), (t(2), 8.2, 5), (t(3), 8.2, 5), (t(4), 8.3, 5)])
    crew = crew_df(spark, [(t(i), p(1), None) for i in range(1, 5)])
    names = names_df(spark, [{"nconst": p(1), "primaryName": "Made-up Director"}])
    r = R.director_leaderboard(crew, ratings, names).collect()[0]
    assert (r.titlesCount, r.averageRating, r.isAlive) == (4, 8.22, 1)


def test_nan_ratings_pass_thresholds_in_files_of_other_writers(spark, tmp_path):
    # Such files have column statistics that leave NaN out.
    pq.write_table(pa.table({"tconst": [t(1), t(2)], "averageRating": pa.array([float("nan"), 5.0], pa.float32()),
                             "numVotes": pa.array([10, 10], pa.int32())}), tmp_path / "ratings.parquet")
    ratings = spark.read.parquet(str(tmp_path / "ratings.parquet"))
    crew = crew_df(spark, [(t(1), p(1), None), (t(2), p(1), None)])
    names = names_df(spark, [{"nconst": p(1), "primaryName": "Invented Director"}])
    titles = titles_df(spark, [{"tconst": t(1), "runtimeMinutes": "90"}])
    assert [r.titlesCount for r in R.director_leaderboard(crew, ratings, names).collect()] == [1]
    assert [r.tconst for r in R.longest_acclaimed_titles(titles, ratings).collect()] == [t(1)]


def test_repeated_rating_rows_multiply(spark):
    titles = titles_df(spark, [{"tconst": t(1), "titleType": "movie"}])
    ratings = ratings_df(spark, [(t(1), 7.0, 10), (t(1), 7.0, 10), (t(2), 6.0, 3)])
    assert R.rated_titles(titles, ratings).count() == 2
    dist = rows(R.rating_distribution(ratings))
    assert [(round(a, 1), c) for a, c, _ in dist] == [(7.0, 2), (6.0, 1)]


def test_top_k_keeps_ties(spark):
    titles = titles_df(spark, [{"tconst": t(i), "titleType": "movie"} for i in range(1, 6)])
    ratings = ratings_df(spark, [(t(1), 9.0, 100), (t(2), 8.0, 100), (t(3), 7.0, 50),
                                 (t(4), 7.0, 50), (t(5), 6.0, 100)])
    got = sorted(r.rank for r in R.top_titles_by_type(titles, ratings).collect())
    assert got == [1, 2, 3, 3]


def test_top_n_cuts_ties_by_key(spark):
    titles = titles_df(spark, [{"tconst": t(i), "runtimeMinutes": "100" if i <= 25 else "1"}
                               for i in range(1, 31)])
    ratings = ratings_df(spark, [(t(i), 9.5, 10) for i in range(30, 0, -1)])
    got = [r.tconst for r in R.longest_acclaimed_titles(titles, ratings).collect()]
    assert got == [t(i) for i in range(1, 21)]


def test_runtime_text_sorts_as_number(spark):
    values = ["9", "10", "100", "5.", " 7 ", "1.9", "8\n"]
    titles = titles_df(spark, [{"tconst": t(i + 1), "runtimeMinutes": v} for i, v in enumerate(values)])
    ratings = ratings_df(spark, [(t(i + 1), 9.5, 10) for i in range(len(values))])
    got = [r.runtimeMinutes for r in R.longest_acclaimed_titles(titles, ratings).collect()]
    assert got == ["100", "10", "9", "8\n", " 7 ", "5.", "1.9"]


def test_runtime_groups_are_raw_strings(spark):
    titles = titles_df(spark, [{"tconst": t(1), "runtimeMinutes": "7"},
                               {"tconst": t(2), "runtimeMinutes": "007"}])
    ratings = ratings_df(spark, [(t(1), 5.0, 1), (t(2), 6.0, 1)])
    assert R.runtime_leaders(titles, ratings).select("runtimeMinutes").distinct().count() == 2


def test_null_rating_group_sorts_last(spark):
    ratings = ratings_df(spark, [(t(1), None, None), (t(2), None, None), (t(3), 5.0, 7),
                                 (t(4), float("nan"), 3)])
    got = rows(R.rating_distribution(ratings))
    assert str(got[0][0]) == "nan" and got[0][1:] == (1, 3)
    assert got[-1] == (None, 2, None)


def test_unrated_titles_drop_out(spark):
    titles = titles_df(spark, [{"tconst": t(1), "titleType": "movie", "runtimeMinutes": "5"},
                               {"tconst": t(2), "titleType": "movie", "runtimeMinutes": "5"}])
    ratings = ratings_df(spark, [(t(1), 9.5, 10), (t(9), 9.9, 10)])
    assert [r.tconst for r in R.top_titles_by_type(titles, ratings).collect()] == [t(1)]
    assert R.rating_distribution(ratings).count() == 2
