"""Search, teams, typos, levels and bursts against brute force on tables made up for the tests."""

from __future__ import annotations

import itertools
import math
import random
import re
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta, timezone
from fractions import Fraction

import numpy as np
import pytest

from marquee import schemas
from marquee.operators.itemsets import closed_groups
from marquee.plans import episodes, levels, next_genres, search, teams, typos
from tests.fixtures import crew_df, names_df, p, t, titles_df


def test_search_scores_equal_direct_computation(spark, tmp_path):
    draw = random.Random(0)
    names = [" ".join(draw.choice(["The", "the", "Night", "night,", "Été", "of", "of", "#3.7", "Ночь"])
                      for _ in range(draw.randrange(7))) for _ in range(150)] + ["...", "Night", "Night", None]
    index = search.write_index(titles_df(spark, [{"tconst": t(n), "primaryTitle": name} for n, name in enumerate(names)]),
                               str(tmp_path))
    words = {n: re.findall(r"[^\W_]+", name.casefold()) for n, name in enumerate(names) if name is not None}
    mean = sum(map(len, words.values())) / len(words)
    searches = ["NIGHT of the night!", "été 7", "ete", "?", "ночь"]
    want = []
    for query in searches:
        scores = Counter()
        for word in set(re.findall(r"[^\W_]+", query.casefold())):
            holders = [n for n in words if word in words[n]]
            for n in holders:
                f = words[n].count(word)
                scores[n] += (math.log(1 + (len(words) - len(holders) + 0.5) / (len(holders) + 0.5))
                              * 2.2 * f / (f + 0.3 + 0.9 * len(words[n]) / mean))
        best = sorted((-round(score, 6), t(n), names[n]) for n, score in scores.items())[:10]
        want += [(query, place, tconst, name, -score) for place, (score, tconst, name) in enumerate(best, 1)]
    got = search.search_titles(spark, index, [*searches, searches[0]]).collect()
    assert sorted(tuple(r) for r in got) == sorted(want)
    assert search.search_titles(spark, index, ["?"]).isEmpty()


def test_closed_groups_match_brute_force(spark):
    draw = random.Random(1)
    # One person on most titles, a team that is often together, and a long cast listed twice.
    casts = [set(draw.sample(range(12), draw.randrange(6))) | ({0} if draw.random() < 0.6 else set())
             | ({20, 21, 22, 23} if draw.random() < 0.3 else set()) for _ in range(40)]
    casts += [set(range(30, 60)) | {0}, set(range(30, 60)) | {1}]
    closed = set(map(frozenset, casts))
    while len(more := closed | {frozenset(one & cast) for one in closed for cast in casts}) > len(closed):
        closed = more
    counts = {one: sum(one <= cast for cast in casts) for one in closed}
    want = {(tuple(sorted(p(x) for x in one)), n) for one, n in counts.items() if n >= 2 and len(one) >= 3}
    rows = [(t(n), p(x)) for n, cast in enumerate(casts) for x in [*cast, *list(cast)[:1]]]
    principals = spark.createDataFrame([(tconst, n, person, None, None) for n, (tconst, person) in enumerate(rows)],
                                       schemas.PRINCIPALS)
    got = [(tuple(r.people), r.titlesCount) for r in teams.frequent_crew_groups(principals).collect()]
    assert len(got) == len(set(got)) and set(got) == want
    assert closed_groups(principals.limit(0), "tconst", "nconst", 3).isEmpty()


def test_triangles_match_brute_force(spark):
    draw = random.Random(2)
    crews = [draw.sample(range(1, 30), draw.randrange(4)) + [0] * (n % 2) for n in range(80)]
    links = {pair for crew in crews for pair in itertools.permutations(set(crew), 2)}
    partners = defaultdict(set)
    for a, b in links:
        partners[a].add(b)
    want = {p(a): (len(own), sum(pair in links for pair in itertools.combinations(own, 2))) for a, own in partners.items()}
    crew = crew_df(spark, [(t(n), ",".join(map(p, crew)) or None, None) for n, crew in enumerate(crews)])
    rows = teams.director_triangles(crew).collect()
    assert {r.directorId: (r.partnersCount, r.trianglesCount) for r in rows} == want
    assert all(r.clustering == (None if n == 1 else k / (n * (n - 1) / 2)) for r in rows for n, k in [want[r.directorId]])


def edits(one: str, two: str) -> int:
    row = list(range(len(two) + 1))
    for i, a in enumerate(one, 1):
        last, row[0] = row[0], i
        for j, b in enumerate(two, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (a != b))
    return row[-1]


def test_name_typos_match_all_pairs(spark):
    draw = random.Random(3)
    names = ["".join(draw.choice("abé 日") for _ in range(draw.choice([0, 1, 2, 5, 9]))) for _ in range(120)]
    names += ["Ensemble of many people " * 8 + "x", "ensemble of  many people " * 8 + "yz", "Jo Doe", "jo doe", "JO DEO"]
    people = [(p(n), name, 1900 + n % 2 if n % 11 else None) for n, name in enumerate(names)]
    folded = {key: " ".join(name.casefold().split()) for key, name, _ in people}
    want = {(a, b, x, y, year, distance) for (a, x, year), (b, y, other) in itertools.combinations(people, 2)
            if year == other and year and 1 <= (distance := edits(folded[a], folded[b])) <= 2}
    table = names_df(spark, [{"nconst": key, "primaryName": name, "birthYear": year} for key, name, year in people])
    got = [tuple(r) for r in typos.person_name_typos(table).collect()]
    assert len(got) == len(want) and set(got) == want


def cheapest_split(values):
    """The best split by trying all of them, in exact fractions."""
    best = None
    for count in range(len(values)):
        for inner in itertools.combinations(range(1, len(values)), count):
            edges = [0, *inner, len(values)]
            cost = sum(10 + sum(v * v for v in part) - Fraction(sum(part) ** 2, len(part))
                       for part in (values[a:b] for a, b in zip(edges, edges[1:])))
            best = min(best or (cost, count, inner), (cost, count, inner))
    return [0, *best[2]]


def test_levels_are_the_cheapest_split():
    draw = random.Random(4)
    for _ in range(150):
        values = [draw.choice([60, 62, 65, 70]) for _ in range(draw.randrange(1, 10))]
        assert levels.level_starts(np.array(values, dtype=float)) == cheapest_split(values), values


def test_planted_shifts_are_found_and_noise_is_not(spark):
    start = datetime(2026, 1, 1, 12, tzinfo=timezone.utc)
    series = {1: [7.0] * 40, 2: [7.0] * 20 + [8.5] * 20, 3: [7.0, 7.1] * 20}
    rows = [(t(k), value, 10, start + timedelta(days=n), start + timedelta(days=n))
            for k, values in series.items() for n, value in enumerate(values)]
    found = levels.rating_change_points(spark.createDataFrame(rows + rows[:50], schemas.RATING_UPDATES)).collect()
    assert [tuple(r) for r in found] == [(t(2), date(2026, 1, 21), 7.0, 8.5)]


def test_missing_episodes(spark):
    numbers = [(1, 4), (1, 5), (1, 5), (1, 8), (0, 1), (0, 2), (2026, 0), (2026, 2), (None, 9), (3, None), (4, -1)]
    rows = [(t(n), t(99), season, episode) for n, (season, episode) in enumerate(numbers)]
    got = {tuple(r)[1:] for r in episodes.series_episode_gaps(spark.createDataFrame(rows, schemas.EPISODES)).collect()}
    assert got == {(1, 1, 3, 3), (1, 6, 7, 2), (2026, 1, 1, 1)}


def test_recommended_genres_follow_what_others_did_next(spark):
    titles = titles_df(spark, [{"tconst": t(n), "startYear": year, "genres": genres} for n, (year, genres) in enumerate([
        (2000, "Drama"), (2001, "Comedy"), (2000, "Drama,Drama"), (2000, "Drama"), (2002, "Horror,Comedy"), (None, "War"),
        (2003, None)])])
    credits = [(0, 1), (1, 1), (2, 2), (2, 2), (3, 3), (4, 3), (5, 4), (6, 5)]
    principals = spark.createDataFrame([(t(title), p(person)) for title, person in credits], "tconst string, nconst string")
    work = next_genres.genre_work(principals, titles)
    got = {(r.nconst, r.rank): (r.genre, r.chance, r.isNew) for r in
           next_genres.person_genre_recommendations(work, next_genres.genre_successions(work)).collect()}
    # After a drama came comedy both times and horror once; nothing came after other genres.
    assert got == {(p(1), 1): ("Comedy", 0.666667, False), (p(1), 2): ("Horror", 0.333333, True),
                   (p(2), 1): ("Comedy", 1.0, True), (p(2), 2): ("Horror", 0.5, True),
                   (p(3), 1): ("Comedy", 0.5, False), (p(3), 2): ("Horror", 0.25, False),
                   (p(4), 1): ("Comedy", 0.5, True), (p(4), 2): ("Horror", 0.25, True)}


def shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_recommendations_shuffle_careers_but_no_scores(spark):
    work = spark.createDataFrame([(p(1), 2000, "Drama", 1), (p(1), 2001, "War", 1)],
                                 "nconst string, year int, genre string, titles long")
    assert shuffles(next_genres.person_genre_recommendations(work, next_genres.genre_successions(work))) <= 2
