"""Weekly charts, merged people and linked tables on catalogs made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest

from marquee import schemas
from marquee.plans import charts, cleanup, warehouse
from marquee.sources import tables
from tests.fixtures import crew_df, names_df, p, ratings_df, t, titles_df


def test_weekly_chart_matches_plain_computation(spark):
    draw, monday = random.Random(0), datetime(2026, 1, 5, tzinfo=timezone.utc)
    titles = {t(n): "movie" if n % 5 else "short" for n in range(40)}
    known = {t(n): (draw.randrange(10, 100) / 10, draw.choice([500, 1000, 9000])) for n in range(0, 40, 2)}
    rows = [(t(draw.randrange(40)), draw.randrange(10, 100) / 10, draw.choice([900, 1000, 5000]),
             monday + timedelta(seconds=n * 7919 + (n > 200) * 86400 * 14)) for n in range(400)]
    rows.append((t(1), 9.9, 5000, monday - timedelta(seconds=1)))
    rows.append((t(2), 0.0, 5000, monday + timedelta(days=400)))
    weeks = sorted({(at - timedelta(days=at.weekday())).date() for _, rating, _, at in rows if rating >= 1})
    want, before, charted = [], {}, defaultdict(int)
    for week in weeks:
        end = datetime(week.year, week.month, week.day, tzinfo=timezone.utc) + timedelta(days=7)
        standing = dict(known)
        for tconst, rating, votes, at in sorted(rows, key=lambda row: row[3]):
            if rating >= 1 and at < end:
                standing[tconst] = (rating, votes)
        movies = {k: v for k, v in standing.items() if titles[k] == "movie"}
        mean = sum(rating for rating, _ in movies.values()) / len(movies)
        best = sorted((-(v * r + 1000 * mean) / (v + 1000), -v, k) for k, (r, v) in movies.items() if v >= 1000)[:10]
        for place, (score, votes, k) in enumerate(best, 1):
            charted[k] += 1
            want.append((week, place, k, -votes, round(-score, 4), before.get(k), charted[k]))
        before = {k: place for place, (_, _, k) in enumerate(best, 1)}
    updates = spark.createDataFrame([(*row, row[3]) for row in rows + rows[:9]], schemas.RATING_UPDATES)
    got = charts.weekly_movie_chart(titles_df(spark, [{"tconst": k, "titleType": kind} for k, kind in titles.items()]),
                                    ratings_df(spark, [(k, *v) for k, v in known.items()]), updates, places=10)
    assert [(r.weekStart, r.position, r.tconst, r.numVotes, round(r.weightedRating, 4), r.previousPosition, r.weeksOnChart)
            for r in got.orderBy("weekStart", "position").collect()] == want


def test_merged_people_keep_their_credits(spark, tmp_path):
    names = names_df(spark, [{"nconst": p(n), "primaryName": name, "birthYear": year, "deathYear": death, "primaryProfession": job}
                             for n, name, year, death, job in [(1, "Ann Lee", 1950, None, None), (2, "ann  lee", 1950, None, "actor"),
                                                               (3, "ANN LEE", 1950, 2001, "writer"), (4, "Ann Lee", 1951, None, None),
                                                               (5, "Ann Lee", None, None, None)]])
    crew = crew_df(spark, [(t(1), f"{p(2)},{p(4)},,{p(2)}", p(3)), (t(2), None, p(1)), (t(3), f" {p(2)}", "")])
    principals = spark.createDataFrame([(t(1), 1, p(3), "self", ["A"]), (t(1), 2, p(5), None, None)], schemas.PRINCIPALS)
    got = cleanup.merge_duplicate_people(spark, str(tmp_path), names, crew, principals)
    assert sorted(map(tuple, got.collect())) == [(p(2), p(1), 2, 0), (p(3), p(1), 1, 1)]
    version = tables.latest_version(spark, str(tmp_path))
    merged = {name: spark.read.parquet(f"{version}/{name}") for name in ("name_basics", "title_crew", "title_principals")}
    assert {tuple(r)[:5] for r in merged["name_basics"].collect()} == {
        (p(1), "Ann Lee", 1950, 2001, "actor"), (p(4), "Ann Lee", 1951, None, None), (p(5), "Ann Lee", None, None, None)}
    assert {tuple(r) for r in merged["title_crew"].collect()} == {
        (t(1), f"{p(1)},{p(4)},,{p(1)}", p(1)), (t(2), None, p(1)), (t(3), f" {p(2)}", "")}
    assert sorted(r.nconst for r in merged["title_principals"].collect()) == [p(1), p(5)]
    assert cleanup.merge_duplicate_people(spark, str(tmp_path), *merged.values()).isEmpty()


@pytest.mark.parametrize("table_set", ["odd"])
def test_linked_tables_lose_no_row_when_joined(spark, data_dir, table_set, tmp_path):
    root = f"{data_dir}/{table_set}"
    store = str(tmp_path)
    catalog = warehouse.load_catalog(spark, root)
    counts = warehouse.build_warehouse(spark, store, catalog, warehouse.read_table(spark, root, "title_episode"),
                                       warehouse.read_table(spark, root, "title_principals")).collect()
    assert {r.tableName for r in counts} == set(warehouse.REFERENCES)
    version = tables.latest_version(spark, store)
    keys = {"titles": "tconst", "people": "nconst"}
    for row in counts:
        table = spark.read.parquet(f"{version}/{row.tableName}")
        for column, target in warehouse.REFERENCES[row.tableName].items():
            known = spark.read.parquet(f"{version}/{target}").select(keys[target]).distinct()
            assert table.join(known, table[column] == known[keys[target]]).count() == row.rowCount == table.count()
