"""Rating feed and title delivery: outcomes, laws, upserts and streaming restarts."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from marquee import schemas
from marquee.plans import delivery, feed
from marquee.session import fresh_folder
from marquee.sources import tables
from marquee.sources.catalog import read_table
from tests.fixtures import t

UTC = dt.timezone.utc


def ts(day, hour=0, minute=0):
    return dt.datetime(2026, 1, day, hour, minute, tzinfo=UTC)


def feed_rows():
    # Made-up refresh rows: copies, a late row, bad values and a hot title.
    return [
        (t(1), 7.0, 10, ts(1, 1), ts(1, 1, 5)),
        (t(1), 7.0, 10, ts(1, 1), ts(1, 1, 5)),
        (t(1), 7.5, 12, ts(1, 2), ts(1, 2, 5)),
        (t(1), 7.5, 15, ts(2, 3), ts(4, 3)),
        (t(1), 6.0, 16, ts(3, 1), ts(3, 1, 1)),
        (t(2), None, 5, ts(1, 1), ts(1, 1, 1)),
        (t(2), float("nan"), 5, ts(1, 2), ts(1, 2, 1)),
        (t(2), 10.5, 5, ts(1, 3), ts(1, 3, 1)),
        (t(2), 8.0, None, ts(1, 4), ts(1, 4, 1)),
        (t(2), 8.0, -1, ts(1, 5), ts(1, 5, 1)),
        (t(2), 8.0, 7, ts(1, 6), ts(1, 6, 1)),
        (t(3), float("nan"), 3, ts(1, 1), ts(1, 1, 1)),
        (t(3), float("nan"), 3, ts(1, 1), ts(1, 1, 1)),
    ]


def updates_df(spark, rows=None):
    return spark.createDataFrame(rows or feed_rows(), schemas.RATING_UPDATES)


def test_validate_outcomes(spark):
    got = {r.reason: r.rowCount for r in feed.rating_updates_validate(updates_df(spark)).collect()}
    assert got == {"valid": 5, "duplicate": 2, "missing_rating": 1, "bad_rating": 3,
                   "missing_votes": 1, "bad_votes": 1}
    assert sum(got.values()) == len(feed_rows())


def test_validate_writes_clean_and_quarantine(spark):
    clean, rejected = feed.write_validated(updates_df(spark), fresh_folder(spark, "clean"),
                                           fresh_folder(spark, "quarantine"))
    assert spark.read.parquet(clean).count() == 5
    reasons = {r.reason: r.n for r in spark.read.parquet(rejected).groupBy("reason")
               .agg(F.count(F.lit(1)).alias("n")).collect()}
    assert reasons == {"duplicate": 2, "missing_rating": 1, "bad_rating": 3, "missing_votes": 1,
                       "bad_votes": 1}


def test_latest_ignores_arrival_order(spark):
    got = {r.tconst: (r.averageRating, r.numVotes) for r in
           feed.latest_rating_per_title(updates_df(spark)).collect()}
    assert got == {t(1): (6.0, 16), t(2): (8.0, 7)}


def test_change_events_and_vote_gain(spark):
    events = [(r.tconst, r.previousRating, r.newRating)
              for r in feed.rating_change_events(updates_df(spark)).orderBy("updatedAt").collect()]
    assert events == [(t(1), 7.0, 7.5), (t(1), 7.5, 6.0)]
    gains = [(r.day.day, r.votesGained) for r in
             feed.daily_vote_gain(updates_df(spark)).where(F.col("tconst") == t(1)).orderBy("day").collect()]
    assert gains == [(1, None), (2, 3), (3, 1)]


def test_change_events_across_buckets_match_single_window(spark):
    rows = [(t(1), float(1 + (i * 7) % 9), 10 + i, ts(1 + i // 30, i % 24, i % 60), ts(10, 0))
            for i in range(120)]
    df = updates_df(spark, rows)
    by_hour = {tuple(r) for r in feed.rating_change_events(df, bucket="hour").collect()}
    by_month = {tuple(r) for r in feed.rating_change_events(df, bucket="month").collect()}
    assert by_hour == by_month and by_hour


def test_ratings_upsert_is_idempotent(spark):
    base = spark.createDataFrame([(t(1), 5.0, 3), (t(9), 4.0, 2)], schemas.RATINGS)
    root = fresh_folder(spark, "ratings-table")
    first = {tuple(r) for r in feed.upsert_ratings_table(spark, root, updates_df(spark), base).collect()}
    second = {tuple(r) for r in feed.upsert_ratings_table(spark, root, updates_df(spark)).collect()}
    assert first == second == {(t(1), 6.0, 16), (t(9), 4.0, 2), (t(2), 8.0, 7)}
    assert len(tables.committed_versions(spark, root)) == 2


def _lines_df(spark, files):
    rows = [(name, i + 1, line) for name, lines in files for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, schemas.TITLE_LINES)


def test_delivery_parse_quarantine_law(spark):
    header = delivery.HEADER
    good = "\t".join([t(5), "movie", "Made-up", "Made-up", "0", "2021", "\\N", "90", "Drama"])
    files = [("delta_20260101_000.tsv",
              [header, good, "", good + "\r", "tt12\tmovie\ta\ta\t0\t2021\t\\N\t1\tx",
               "\t".join([t(6), "movie", "a", "a", "0", "20x1", "\\N", "1", "x"]),
               "\t".join([t(7), "movie", "a", "a", "0", "+2022", "\\N", "1", "x"]),
               "too\tfew", header + "\r"]),
             ("delta_20260102_000.tsv",
              ["\t".join([t(5), "short", '"Quoted', "b", "1", "2022", "\\N", "n/a", "\\N"])])]
    lines = _lines_df(spark, files)
    parsed = delivery.title_delivery_parse(lines)
    quarantined = delivery.title_delivery_quarantine(lines)
    reasons = sorted(r.reason for r in quarantined.collect())
    assert reasons == ["bad_integer", "bad_integer", "bad_key", "field_count"]
    assert parsed.count() == 3
    assert parsed.count() + quarantined.count() + 3 == lines.count()
    titles = spark.createDataFrame([(t(5), "movie", "Old", "Old", 0, 1999, None, "80", "Drama"),
                                    (t(8), "movie", "Kept", "Kept", 0, 1990, None, "70", None)],
                                   schemas.TITLES)
    merged = {r.tconst: r for r in delivery.merge_delivery(titles, lines).collect()}
    assert set(merged) == {t(5), t(8)}
    assert merged[t(5)].titleType == "short" and merged[t(5)].primaryTitle == '"Quoted'
    assert merged[t(5)].genres is None
    stats = {r.fileName: tuple(r)[1:] for r in delivery.delivery_file_stats(lines, titles).collect()}
    assert stats["delta_20260101_000.tsv"] == (9, 3, 2, 4, 0, 1)


def test_titles_upsert_is_idempotent(spark, small):
    lines = read_table(spark, small, "title_basics_lines")
    base = read_table(spark, small, "title_basics")
    root = fresh_folder(spark, "titles-table")
    first = delivery.upsert_titles_table(spark, root, fresh_folder(spark, "q"), lines, base)
    second = delivery.upsert_titles_table(spark, root, fresh_folder(spark, "q"), lines)
    assert first.exceptAll(second).count() == 0 and second.exceptAll(first).count() == 0
    assert first.count() == first.select("tconst").distinct().count()


def _write_feed_files(folder, rows, parts, prefix="part"):
    os.makedirs(folder, exist_ok=True)
    size = (len(rows) + parts - 1) // parts
    schema = pa.schema([("tconst", pa.string()), ("averageRating", pa.float32()),
                        ("numVotes", pa.int32()), ("updatedAt", pa.timestamp("us", tz="UTC")),
                        ("loadedAt", pa.timestamp("us", tz="UTC"))])
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        cols = list(zip(*chunk)) if chunk else [[] for _ in range(5)]
        pq.write_table(pa.table([list(c) for c in cols], schema=schema),
                       os.path.join(folder, f"{prefix}-{i:03d}.parquet"))


def test_feed_anomalies(spark):
    # Made-up refreshes of one title: a rating jump, then a drop in votes.
    rows = [(t(1), 7.0, 10, ts(1, 1), ts(1, 2)), (t(1), 9.5, 12, ts(1, 3), ts(1, 4)),
            (t(1), 9.4, 11, ts(2, 1), ts(2, 2)), (t(1), 9.4, 11, ts(2, 1), ts(2, 2)),
            (t(2), float("nan"), 3, ts(1, 1), ts(1, 1))]
    got = [(r.anomaly, r.previousVotes, r.newVotes) for r in
           feed.rating_feed_anomalies(updates_df(spark, rows)).orderBy("updatedAt").collect()]
    assert got == [("rating_jump", 10, 12), ("votes_dropped", 12, 11)]
