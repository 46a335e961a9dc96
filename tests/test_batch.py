"""The catalog batch job: written folders, manifest, reruns and the command line."""

from __future__ import annotations

from marquee.plans import batch
from marquee.session import fresh_folder
from marquee.sources.catalog import load_catalog


def _strip(df):
    """Rows as CSV returns them: strings trimmed, empty strings NULL."""
    from pyspark.sql import functions as F
    from pyspark.sql.types import StringType
    cols = [F.when(F.trim(F.col(f.name)) == "", None).otherwise(F.trim(F.col(f.name))).alias(f.name)
            if isinstance(f.dataType, StringType) else F.col(f.name) for f in df.schema.fields]
    return df.select(cols)


def test_written_folders_equal_reports(spark, small):
    cat = load_catalog(spark, small)
    out = fresh_folder(spark, "batch-test")
    manifest = {r.report: r.rowCount for r in batch.run_reports(spark, cat, out).collect()}
    assert list(manifest) == list(batch.REPORTS)
    rated = batch.reports.rated_titles(cat.titles, cat.ratings)
    for name, frame in batch.report_frames(cat, rated).items():
        back = spark.read.schema(frame.schema).option("header", "true").csv(f"{out}/{name}")
        want = _strip(frame)
        assert back.count() == manifest[name]
        assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0, name
    assert spark.read.option("header", "true").csv(f"{out}/catalog_profile").count() == 21


def test_rerun_replaces_each_result(spark, small):
    import os
    cat = load_catalog(spark, small)
    out = fresh_folder(spark, "batch-rerun")
    first = {r.report: r.rowCount for r in batch.run_reports(spark, cat, out).collect()}
    smaller = type(cat)(names=cat.names, titles=cat.titles, crew=cat.crew,
                        ratings=cat.ratings.where("numVotes > 20"))
    second = {r.report: r.rowCount for r in batch.run_reports(spark, smaller, out).collect()}
    assert second["rating_distribution"] <= first["rating_distribution"]
    for name in batch.REPORTS:
        back = spark.read.option("header", "true").csv(f"{out}/{name}").count()
        assert back == second[name], name
    local = out.replace("file:", "")
    assert len([d for d in os.listdir(f"{local}/_previous")]) == len(batch.REPORTS) + 1


def test_empty_report_gives_zero_rows(spark, small):
    cat = load_catalog(spark, small)
    empty = type(cat)(names=cat.names, titles=cat.titles.limit(0), crew=cat.crew.limit(0),
                      ratings=cat.ratings.limit(0))
    manifest = {r.report: r.rowCount for r in
                batch.run_reports(spark, empty, fresh_folder(spark, "batch-empty")).collect()}
    assert len(manifest) == 6 and set(manifest.values()) == {0}


def test_command_line(spark, small, capsys):
    out = fresh_folder(spark, "batch-cli")
    batch.main(["--root", small, "--output", out])
    printed = capsys.readouterr().out
    assert "director_leaderboard" in printed and "rating_distribution" in printed
    assert spark.read.option("header", "true").csv(f"{out}/runtime_leaders").count() > 0


def test_tsv_inputs_give_the_same_reports(spark, small):
    from marquee.sources.text import write_tsv
    cat = load_catalog(spark, small)
    folder = fresh_folder(spark, "batch-tsv-in")
    for name, df in cat.as_dict().items():
        write_tsv(df, f"{folder}/{name}")
    from_tsv = batch.catalog_report_run(
        spark, f"{folder}/name_basics", f"{folder}/title_basics", f"{folder}/title_crew",
        f"{folder}/title_ratings", fresh_folder(spark, "batch-tsv-out"), fmt="tsv", partitions=4)
    from_parquet = batch.run_reports(spark, cat, fresh_folder(spark, "batch-parquet-out"))
    assert sorted(map(tuple, from_tsv.collect())) == sorted(map(tuple, from_parquet.collect()))
