"""The catalog batch job: load, profile, compute the six reports, write them as CSV.

Run it from the command line::

    spark-submit -m marquee.plans.batch --root /data/catalog --output /data/reports
    spark-submit -m marquee.plans.batch --names n.tsv.gz --titles t.tsv.gz \\
        --crew c.tsv.gz --ratings r.tsv.gz --format tsv --output /data/reports

Each result is one folder of headed CSV parts, ``<output>/<report>/``.  It is
written to a staging folder first and renamed into place only once Spark's
commit protocol has marked it complete; an earlier result is moved aside into
``<output>/_previous/`` rather than deleted (see :func:`marquee.sources.tables.publish`).
A stopped run therefore never leaves old and new parts mixed, and a rerun
publishes a fresh, complete result.
"""

from __future__ import annotations

import argparse
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans import profiling, reports
from marquee.session import build_session, fresh_folder
from marquee.sources import tables
from marquee.sources.catalog import Catalog, load_catalog, load_catalog_paths
from marquee.sources.text import scan_csv

REPORTS = ("director_leaderboard", "recent_genre_counts", "top_titles_by_type",
           "longest_acclaimed_titles", "runtime_leaders", "rating_distribution")

CSV_OPTIONS = {"header": "true"}


def report_frames(catalog: Catalog, rated: DataFrame) -> dict[str, DataFrame]:
    """The six reports as lazy DataFrames; the three title reports share ``rated``."""
    return {
        "director_leaderboard": reports.director_leaderboard(catalog.crew, catalog.ratings,
                                                             catalog.names),
        "recent_genre_counts": reports.recent_genre_counts(catalog.titles),
        "top_titles_by_type": reports.top_titles_by_type_of(rated),
        "longest_acclaimed_titles": reports.longest_acclaimed_titles_of(rated),
        "runtime_leaders": reports.runtime_leaders_of(rated),
        "rating_distribution": reports.rating_distribution(catalog.ratings),
    }


def run_reports(spark: SparkSession, catalog: Catalog, output_root: str,
                parallel_writes: int = 4) -> DataFrame:
    """Profile the inputs, write the profile and the six reports, and return a manifest.

    The title-rating join feeds three reports, so its narrow projection is
    persisted (memory, spilling to disk) and materialised once, then released
    after the writes; a lost block is recomputed from its lineage.  The seven
    writes are independent Spark jobs and are submitted from ``parallel_writes``
    threads, so small reports do not wait behind large ones.  The manifest reads
    the written folders back, one row per report with its row count.
    """
    out = output_root.rstrip("/")
    rated = (reports.rated_titles(catalog.titles, catalog.ratings)
             .select("tconst", "titleType", "primaryTitle", "runtimeMinutes", "averageRating",
                     "numVotes")
             .persist(StorageLevel.MEMORY_AND_DISK))
    frames = {"catalog_profile": profiling.catalog_profile(catalog),
              **report_frames(catalog, rated)}
    try:
        rated.count()
        with ThreadPoolExecutor(max_workers=max(1, parallel_writes)) as pool:
            futures = {name: pool.submit(tables.publish, spark, frame, f"{out}/{name}", "csv",
                                         CSV_OPTIONS)
                       for name, frame in frames.items()}
            written = {name: (future.result(), frames[name].schema)
                       for name, future in futures.items()}
    finally:
        rated.unpersist()
    manifest = None
    for name in REPORTS:
        path, schema = written[name]
        part = (scan_csv(spark, path, schema)
                .agg(F.count(F.lit(1)).alias("rowCount"))
                .select(F.lit(name).alias("report"), "rowCount"))
        manifest = part if manifest is None else manifest.unionByName(part)
    return manifest


def catalog_report_run(spark: SparkSession, names_path: str, titles_path: str, crew_path: str,
                       ratings_path: str, output_root: str, fmt: str = "parquet",
                       partitions: int | None = None) -> DataFrame:
    """Load the four tables from their locations and run :func:`run_reports`."""
    catalog = load_catalog_paths(spark, names_path, titles_path, crew_path, ratings_path, fmt,
                                 partitions)
    return run_reports(spark, catalog, output_root)


def catalog_report_run_job(spark: SparkSession, root: str) -> DataFrame:
    return run_reports(spark, load_catalog(spark, root), fresh_folder(spark, "catalog_reports"))


CATALOG_REPORT_RUN_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report, count(*) AS rowCount FROM ({sql})" for name, sql in [
        ("director_leaderboard", reports.DIRECTOR_LEADERBOARD_SQL),
        ("recent_genre_counts", reports.RECENT_GENRE_COUNTS_SQL),
        ("top_titles_by_type", reports.TOP_TITLES_BY_TYPE_SQL),
        ("longest_acclaimed_titles", reports.LONGEST_ACCLAIMED_TITLES_SQL),
        ("runtime_leaders", reports.RUNTIME_LEADERS_SQL),
        ("rating_distribution", reports.RATING_DISTRIBUTION_SQL)])


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Profile the catalog and write its six reports.")
    parser.add_argument("--root", help="folder holding <table>.parquet for the four tables")
    parser.add_argument("--names")
    parser.add_argument("--titles")
    parser.add_argument("--crew")
    parser.add_argument("--ratings")
    parser.add_argument("--format", default="parquet", choices=["parquet", "tsv"])
    parser.add_argument("--partitions", type=int, help="repartition TSV input after the scan")
    parser.add_argument("--output", required=True, help="output root for the result folders")
    args = parser.parse_args(argv)
    spark = build_session()
    if args.root:
        catalog = load_catalog(spark, args.root)
    else:
        catalog = load_catalog_paths(spark, args.names, args.titles, args.crew, args.ratings,
                                     args.format, args.partitions)
    run_reports(spark, catalog, args.output).show(truncate=False)


if __name__ == "__main__":
    main()

