"""Property checks against plain-Python statements of the rules, and plan invariants."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marquee.functions.lists import split_list
from marquee.functions.numeric import lenient_int
from marquee.plans import genres, people, reports
from marquee.sources.catalog import Catalog, load_catalog

RUNTIME_TEXT = st.text(alphabet=list("0123456789+-. ae/n٣\t\n\x7f\xa0"), max_size=12)


def lenient_int_rule(text: str):
    """The runtime rule: strip control characters and spaces; sign, ASCII digits, dot, digits; 32-bit range."""
    body = text.strip("".join(map(chr, [*range(33), 127])))
    match = re.fullmatch(r"([+-]?)([0-9]*)(\.[0-9]*)?", body)
    if not match or not (match.group(2) or match.group(3)):
        return None
    value = int(match.group(1) + (match.group(2) or "0"))
    return value if -2**31 <= value < 2**31 else None


@settings(max_examples=60, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(RUNTIME_TEXT, min_size=1, max_size=40))
def test_lenient_int_matches_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(lenient_int("v")).collect()]
    assert got == [lenient_int_rule(v) for v in values]


LIST_TEXT = st.text(alphabet=list("ab ,"), max_size=10)


@settings(max_examples=60, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), LIST_TEXT), min_size=1, max_size=30))
def test_split_list_is_literal(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(split_list("v")).collect()]
    assert got == [None if v is None else v.split(",") for v in values]


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_results_do_not_depend_on_partitioning(spark, medium):
    cat = load_catalog(spark, medium)
    shuffled = Catalog(*(df.repartition(13) for df in (cat.names, cat.titles, cat.crew, cat.ratings)))
    for build in (lambda c: reports.director_leaderboard(c.crew, c.ratings, c.names),
                  lambda c: reports.runtime_leaders(c.titles, c.ratings),
                  lambda c: reports.top_titles_by_type(c.titles, c.ratings),
                  lambda c: genres.genre_pair_counts(c.titles),
                  lambda c: people.people_credit_counts(c.crew, c.names)):
        assert _same(build(cat), build(shuffled))


def test_rating_distribution_totals(spark, odd):
    ratings = load_catalog(spark, odd).ratings
    dist = reports.rating_distribution(ratings).agg(F.sum("titlesCount"), F.sum("numVotes")).first()
    base = ratings.agg(F.count(F.lit(1)), F.sum("numVotes")).first()
    assert tuple(dist) == tuple(base)
