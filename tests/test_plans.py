"""Physical plans: JVM-side evaluation, pushed filters, pruned columns, pre-shuffle limits."""

from __future__ import annotations

import pytest

from marquee.plans import genres, people, reports, titles
from marquee.sources.catalog import load_catalog, read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def cat(spark, small):
    return load_catalog(spark, small)


def test_filters_and_columns_reach_the_scan(cat):
    plan = plan_of(reports.director_leaderboard(cat.crew, cat.ratings, cat.names))
    assert "averageRating#" in plan and "isnan(averageRating" in plan
    assert "ReadSchema: struct<tconst:string,directors:string>" in plan
    assert "ReadSchema: struct<nconst:string,primaryName:string,deathYear:int>" in plan
    plan = plan_of(reports.recent_genre_counts(cat.titles))
    assert "GreaterThan(startYear,2020)" in plan and "ReadSchema: struct<startYear:int,genres:string>" in plan


def test_top_k_is_limited_before_the_shuffle(cat):
    assert "WindowGroupLimit" in plan_of(reports.top_titles_by_type(cat.titles, cat.ratings))
    assert "WindowGroupLimit" in plan_of(reports.runtime_leaders(cat.titles, cat.ratings))
    assert "TakeOrderedAndProject" in plan_of(reports.longest_acclaimed_titles(cat.titles, cat.ratings))


def test_aggregations_are_partial(cat):
    plan = plan_of(reports.director_leaderboard(cat.crew, cat.ratings, cat.names))
    assert "partial_count" in plan and "partial_avg" in plan
