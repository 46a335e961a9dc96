"""Inputs that are easily read wrongly.  All rows are made up for the tests."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from marquee import schemas
from marquee.functions.numeric import NUMBER_PATTERN, lenient_int
from marquee.operators.graph import connected_components
from marquee.plans import delivery, feed, integrity
from marquee.sources.catalog import Catalog
from marquee.sources.text import scan_csv, sink_csv
from tests.fixtures import crew_df, names_df, p, ratings_df, t, titles_df


def test_number_forms(spark):
    texts = ["5", "5.", ".5", "5.5", "7\n", "1e2", "+3"]
    df = spark.createDataFrame([(x,) for x in texts], "x string")
    got = [tuple(r) for r in df.select(lenient_int("x"), F.col("x").rlike(NUMBER_PATTERN)).collect()]
    assert got == [(5, True), (5, False), (0, False), (5, True), (7, False), (None, True), (3, True)]


def test_delivered_keys_and_years_end_where_the_field_ends(spark):
    def line(key, year):
        return "\t".join([key, "movie", "Invented", "Invented", "0", year, "\\N", "90", "Drama"])

    lines = [line("tt0000001", "2001"), line("tt0000001 ", "2001"), line("tt0000001", "2001\r")]
    df = spark.createDataFrame([("f", n, x) for n, x in enumerate(lines)], "fileName string, lineNo long, line string")
    assert [r.status for r in delivery.judge_lines(df).orderBy("lineNo").collect()] == ["valid", "rejected", "rejected"]


def test_csv_text_with_line_breaks_comes_back_whole(spark, tmp_path):
    df = spark.createDataFrame([("one\ntwo", 1), ("three", 2)], "title string, n int")
    sink_csv(df, f"{tmp_path}/report")
    assert sorted(map(tuple, scan_csv(spark, f"{tmp_path}/report", df.schema).collect())) == [("one\ntwo", 1), ("three", 2)]


def test_empty_credits_are_broken_even_if_a_person_has_an_empty_id(spark):
    catalog = Catalog(names=names_df(spark, [{"nconst": "", "primaryName": "x"}]), titles=titles_df(spark, [{"tconst": t(1)}]),
                      crew=crew_df(spark, [(t(1), "", None)]), ratings=ratings_df(spark, []))
    found = {r.checkName: r.violations for r in integrity.catalog_integrity_audit(catalog).collect()}
    assert found["director_without_person"] == 1


def test_rating_jump_of_exactly_two_is_flagged(spark):
    rows = [(t(1), 7.4, 10, datetime(2026, 1, 1), datetime(2026, 1, 1)), (t(1), 9.4, 11, datetime(2026, 1, 2), datetime(2026, 1, 2))]
    found = feed.rating_feed_anomalies(spark.createDataFrame(rows, schemas.RATING_UPDATES)).collect()
    assert [r.anomaly for r in found] == ["rating_jump"]


def test_long_chains_are_one_component(spark):
    edges = spark.range(24).select(F.explode(F.array("id", F.col("id") + 1)).alias("n"), "id").select(
        F.format_string("tt%07d", "id").alias("tconst"), F.format_string("nm%07d", "n").alias("nconst"))
    assert {r.componentId for r in connected_components(edges).collect()} == {p(0)}
