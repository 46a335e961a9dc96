"""Text formats, profiling, list splitting and lenient runtime reads."""

from __future__ import annotations

import gzip
import os
import tempfile

from pyspark.sql import functions as F

from marquee import schemas
from marquee.functions.numeric import lenient_int
from marquee.plans import people, profiling, roundtrip
from marquee.plans.reports import RUNTIME_VALUE_SQL
from marquee.session import fresh_folder
from marquee.sources.catalog import read_table
from marquee.sources.text import scan_csv, scan_tsv, sink_csv, write_tsv
from tests.fixtures import crew_df, t, titles_df
from tests.oracle import assert_same_rows, duckdb_values


def test_lenient_int(spark):
    want = {"12": 12, " 7 ": 7, "7\n": 7, "\x00\t7\x7f": 7, "007": 7, "1.9": 1, "5.": 5, ".5": 0, ".": 0, "-.5": 0, "-3": -3,
            "+4": 4, "-2147483648": -2147483648, "2147483648": None, "99999999999": None, "n/a": None, "1e2": None,
            "": None, " ": None, "+": None, "-": None, "45 min": None, "1.2.3": None, "٣": None, "\xa07": None, None: None}
    df = spark.createDataFrame([(v,) for v in want], "v string")
    assert {r.v: r.n for r in df.select("v", lenient_int("v").alias("n")).collect()} == want
    assert_same_rows(df.select("v", lenient_int("v").alias("n")), duckdb_values(want, RUNTIME_VALUE_SQL))


def test_credit_pairs_split_literally(spark):
    crew = crew_df(spark, [(t(1), "a,,b,", None), (t(2), "", None), (t(3), None, "a,a"),
                           (t(4), "a, b", None)])
    got = sorted(tuple(r) for r in people.title_credit_pairs(crew).collect())
    assert got == sorted([(t(1), "director", 1, "a"), (t(1), "director", 2, ""),
                          (t(1), "director", 3, "b"), (t(1), "director", 4, ""),
                          (t(2), "director", 1, ""), (t(3), "writer", 1, "a"),
                          (t(3), "writer", 2, "a"), (t(4), "director", 1, "a"),
                          (t(4), "director", 2, " b")])


def _tsv_file(folder, name, lines):
    path = os.path.join(folder, name)
    with gzip.open(path, "wt", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    return path


def test_scan_tsv_is_permissive(spark):
    folder = tempfile.mkdtemp(prefix="tsv-")
    header = "tconst\taverageRating\tnumVotes"
    path = _tsv_file(folder, "r.tsv.gz", [header, "tt1\t\\N\t5", "tt2\t\t7", "tt3\t8.5\tx1",
                                          "tt4\t7.0", "tt5\t6.0\t9\textra"])
    got = [tuple(r) for r in scan_tsv(spark, path, schemas.RATINGS).orderBy("tconst").collect()]
    assert got == [("tt1", None, 5), ("tt2", None, 7), ("tt3", 8.5, None), ("tt4", 7.0, None),
                   ("tt5", 6.0, 9)]


def test_scan_tsv_keeps_quotes_literal(spark):
    folder = tempfile.mkdtemp(prefix="tsv-")
    header = "tconst\tdirectors\twriters"
    path = _tsv_file(folder, "c.tsv.gz", [header, 'tt1\t"nm1\tnm2', "tt2\tnm3\tnm4"])
    got = [tuple(r) for r in scan_tsv(spark, path, schemas.CREW).orderBy("tconst").collect()]
    assert got == [("tt1", '"nm1', "nm2"), ("tt2", "nm3", "nm4")]


def test_tsv_round_trip_changes_only_empty_strings(spark):
    df = spark.createDataFrame([("a", ' "q', None), ("", "x,y", "  pad "), ("tt1", "back\\slash", "z")],
                               "c1 string, c2 string, c3 string")
    path = fresh_folder(spark, "tsv-test")
    write_tsv(df, path)
    back = sorted((tuple(r) for r in scan_tsv(spark, path, df.schema).collect()),
                  key=lambda r: str(r))
    assert back == sorted([("a", ' "q', None), (None, "x,y", "  pad "), ("tt1", "back\\slash", "z")],
                          key=lambda r: str(r))


def test_tsv_catalog_scan_counts(spark, small):
    from marquee.sources.catalog import load_catalog
    out = {r.tableName: (r.rowCount, r.changedRows)
           for r in roundtrip.tsv_catalog_scan(spark, load_catalog(spark, small),
                                               fresh_folder(spark, "tsv-scan")).collect()}
    assert out["title_basics"][0] == read_table(spark, small, "title_basics").count()
    assert set(out) == {"name_basics", "title_basics", "title_crew", "title_ratings"}


def test_csv_round_trip(spark):
    df = spark.createDataFrame([("a,b", 'say "hi"', None), ("", "  pad  ", "é")],
                               "x string, y string, z string")
    folder = fresh_folder(spark, "csv-test")
    sink_csv(df.limit(1), folder)
    sink_csv(df, folder)
    got = sorted((tuple(r) for r in scan_csv(spark, folder, df.schema).collect()), key=str)
    assert got == sorted([("a,b", 'say "hi"', None), (None, "pad", "é")], key=str)


def test_profile_empty_and_single_row(spark):
    empty = spark.createDataFrame([], "v int, s string")
    row = {r.columnName: r for r in profiling.column_profile(empty, "e").collect()}
    assert row["v"].nonNullCount == 0 and row["v"].meanValue is None and row["v"].minValue is None
    one = spark.createDataFrame([(5, " 7 ")], "v int, s string")
    row = {r.columnName: r for r in profiling.column_profile(one, "o").collect()}
    assert row["v"].meanValue == 5.0 and row["v"].stddevValue is None
    assert row["s"].meanValue == 7.0 and row["s"].minValue == " 7 "


def test_profile_text_order_and_numbers(spark):
    titles = titles_df(spark, [{"tconst": t(i), "runtimeMinutes": v}
                               for i, v in enumerate(["9", "10", "100", "1e2", "n/a"], 1)])
    row = {r.columnName: r for r in profiling.column_profile(titles, "title_basics").collect()}
    rt = row["runtimeMinutes"]
    assert (rt.minValue, rt.maxValue) == ("10", "n/a")
    assert abs(rt.meanValue - (9 + 10 + 100 + 100) / 4) < 1e-9


def test_exact_quartiles_positions(spark):
    titles = titles_df(spark, [{"tconst": t(i), "startYear": 2000 + i} for i in range(1, 11)])
    empty_names = spark.createDataFrame([], schemas.NAMES)
    ratings = spark.createDataFrame([(t(1), float("nan"), 1), (t(2), 1.0, 2)], schemas.RATINGS)
    q = {(r.tableName, r.columnName): r for r in profiling.numeric_quartiles_exact(
        {"name_basics": empty_names, "title_basics": titles, "title_ratings": ratings}).collect()}
    start = q[("title_basics", "startYear")]
    assert (start.valueCount, start.q25, start.q50, start.q75) == (10, 2003.0, 2005.0, 2008.0)
    assert q[("name_basics", "birthYear")].valueCount == 0 and q[("name_basics", "birthYear")].q50 is None
    rating = q[("title_ratings", "averageRating")]
    assert rating.q25 == 1.0 and str(rating.q75) == "nan"


def test_approx_quartiles_within_rank_bound(spark, medium):
    tables = {n: read_table(spark, medium, n) for n in ("name_basics", "title_basics", "title_ratings")}
    approx = {(r.tableName, r.columnName): r for r in profiling.numeric_quartiles_approx(tables).collect()}
    values, _ = profiling._numeric_values(tables)
    for (table, column), r in approx.items():
        vals = sorted(x[0] for x in values.where((F.col("tableName") == table) &
                                                 (F.col("columnName") == column))
                      .select("value").collect())
        n = len(vals)
        assert r.valueCount == n
        for prob, got in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            import math
            target = math.ceil(prob * n)
            positions = [i + 1 for i, v in enumerate(vals) if v == got or (v != v and got != got)]
            assert positions and min(abs(pos - target) for pos in positions) <= 0.01 * n + 1


def test_numeric_summary_agrees_with_profile_and_quartiles(spark, medium):
    from marquee.sources.catalog import load_catalog
    tables = load_catalog(spark, medium).as_dict()
    summary = {(r.tableName, r.columnName): r for r in profiling.numeric_summary(tables).collect()}
    approx = {(r.tableName, r.columnName): r for r in profiling.numeric_quartiles_approx(tables).collect()}
    profile = {(r.tableName, r.columnName): r
               for r in profiling.catalog_profile(load_catalog(spark, medium)).collect()}
    assert set(summary) == set(approx)
    for k, r in summary.items():
        assert (r.valueCount, r.q25, r.q50, r.q75) == (approx[k].valueCount, approx[k].q25,
                                                  approx[k].q50, approx[k].q75)
        assert abs(r.mean - profile[k].meanValue) <= 1e-9 * max(1.0, abs(r.mean))
    assert summary[("title_basics", "startYear")].min == float(profile[("title_basics", "startYear")].minValue)
