"""The catalog refresh and the vote forecast on small made-up tables."""

from __future__ import annotations

import datetime as dt
import math

from marquee import schemas
from marquee.plans import forecast, refresh
from marquee.session import fresh_folder
from marquee.sources import tables
from tests.fixtures import TITLES, example_catalog, ratings_df, t


def line(*fields):
    return "\t".join("\\N" if field is None else str(field) for field in fields)


def test_refresh_says_what_changed_and_repeats_without_changes(spark):
    catalog, store = example_catalog(spark), fresh_folder(spark, "refresh-test")
    renamed = (t(1), "movie", "Renamed", *TITLES[0][3:])
    added = (t(50), "short", "Added", "Added", 0, 2024, None, "9", "Drama")
    # A delivery with a changed, an unchanged, a new and a broken line.
    lines = spark.createDataFrame([("d1", n, text) for n, text in enumerate(
        [line(*renamed), line(*TITLES[1]), line(*added), "broken"])], schemas.TITLE_LINES)
    stamp = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    updates = spark.createDataFrame([(t(2), 9.2, 52001, stamp, stamp), (t(50), 9.9, 3, stamp, stamp),
                                     (t(50), None, 3, stamp, stamp)], schemas.RATING_UPDATES)
    got = {r.output: (r.rowCount, r.addedRows, r.removedRows)
           for r in refresh.refresh_catalog(spark, store, catalog, lines, updates).collect()}
    assert len(got) == 8
    assert got["title_basics"] == (11, 2, 1) and got["title_ratings"] == (11, 2, 1)
    version = tables.latest_version(spark, store)
    assert spark.read.parquet(f"{version}/title_quarantine").count() == 1
    assert spark.read.parquet(f"{version}/rating_updates").where("reason = 'missing_rating'").count() == 1
    again = refresh.refresh_catalog(spark, store, catalog, lines, updates).collect()
    assert all((r.rowCount, r.addedRows, r.removedRows) == (got[r.output][0], 0, 0) for r in again)


def test_a_refresh_that_stopped_is_not_read(spark):
    catalog, store = example_catalog(spark), fresh_folder(spark, "refresh-test")
    catalog.titles.limit(1).write.parquet(f"{tables.new_version_path(store)}/title_basics")
    assert refresh.current_catalog(spark, store, catalog) is catalog


def test_row_changes_pair_equal_rows(spark):
    nan = float("nan")
    before = ratings_df(spark, [("a", 1.0, 1), ("a", 1.0, 1), ("b", nan, None), ("c", 3.0, 3)])
    after = ratings_df(spark, [("a", 1.0, 1), ("b", nan, None), ("c", 3.5, 3), ("d", None, 4)])
    assert tuple(refresh.row_changes(before, after).first()) == (4, 2, 2)
    assert tuple(refresh.row_changes(before.limit(0), after.limit(0)).first()) == (0, 0, 0)


def test_forecast_follows_steady_growth(spark):
    cutoff = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)

    def row(title, level, day):
        at = cutoff + dt.timedelta(days=day)
        return t(title), 7.0, round(level * (1 + 0.002 * day)), at, at

    rows = [row(n, 1000 * n, day) for n in range(1, 6) for day in (-100, -50, -10, 20)]
    # One title without history, one without later rows, and a copy that arrived later.
    rows += [row(8, 500, 5), row(9, 500, -5), (*rows[0][:4], cutoff)]
    got = forecast.vote_count_forecast(spark.createDataFrame(rows, schemas.RATING_UPDATES), cutoff).collect()
    assert {r.tconst for r in got} == {t(n) for n in range(1, 6)}
    assert all(math.isclose(r.predictedVotes, r.actualVotes, rel_tol=0.01) for r in got)
    assert forecast.vote_count_forecast(spark.createDataFrame([], schemas.RATING_UPDATES)).isEmpty()
