"""The catalog refresh: merge a title delivery and the rating feed, rewrite the reports, say what changed.

A refresh writes one version folder below its store::

    version-<stamp>/title_basics, title_ratings     the merged tables
    version-<stamp>/title_quarantine, rating_...    rejected lines and feed rows with their reason
    version-<stamp>/<report>                        each report as headed CSV files

The folder is marked complete after its last write, and only complete versions are read.
Tables and reports therefore change together, and a rerun after a stop starts again from
the last complete version.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans.batch import CSV_OPTIONS, report_frames
from marquee.plans.delivery import merge_delivery, title_delivery_quarantine
from marquee.plans.feed import FEED_COLUMNS, classify_updates, latest_rating_per_title, merge_ratings
from marquee.plans.reports import rated_titles
from marquee.schemas import RATINGS, TITLES
from marquee.session import fresh_folder
from marquee.sources import tables
from marquee.sources.catalog import Catalog, load_catalog, read_table


def row_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row with rowCount (rows after), addedRows and removedRows.

    Equal rows pair off one to one, so a changed row counts once as added and once as
    removed.  NULL equals NULL and NaN equals NaN.  Both sides are counted in one grouping.
    """
    sides = (after.withColumn("_after", F.lit(1)).withColumn("_before", F.lit(0))
             .unionByName(before.withColumn("_after", F.lit(0)).withColumn("_before", F.lit(1))))
    counts = sides.groupBy(*after.columns).agg(F.sum("_after").alias("_after"), F.sum("_before").alias("_before"))
    surplus = F.col("_after") - F.col("_before")
    return counts.agg(F.coalesce(F.sum("_after"), F.lit(0)).alias("rowCount"),
                      F.coalesce(F.sum(F.greatest(surplus, F.lit(0))), F.lit(0)).alias("addedRows"),
                      F.coalesce(F.sum(F.greatest(-surplus, F.lit(0))), F.lit(0)).alias("removedRows"))


def current_catalog(spark: SparkSession, store: str, initial: Catalog) -> Catalog:
    """``initial`` with the titles and ratings of the last complete refresh at ``store``, if there is one."""
    version = tables.latest_version(spark, store)
    if version is None:
        return initial
    return Catalog(names=initial.names, crew=initial.crew,
                   titles=spark.read.schema(TITLES).parquet(f"{version}/title_basics"),
                   ratings=spark.read.schema(RATINGS).parquet(f"{version}/title_ratings"))


def refresh_catalog(spark: SparkSession, store: str, initial: Catalog, lines: DataFrame,
                    updates: DataFrame) -> DataFrame:
    """Apply a delivery and the feed to the catalog at ``store``: output, rowCount, addedRows, removedRows.

    ``initial`` gives the tables of the first refresh; names and crew are never changed.
    Applying the same delivery and feed again changes nothing.
    """
    old = current_catalog(spark, store, initial)
    version = tables.new_version_path(store)
    title_delivery_quarantine(lines).write.parquet(f"{version}/title_quarantine")
    merge_delivery(old.titles.select(*TITLES.names), lines).write.parquet(f"{version}/title_basics")
    classify_updates(updates).write.partitionBy("reason").parquet(f"{version}/rating_updates")
    valid = spark.read.parquet(f"{version}/rating_updates").where("reason = 'valid'").select(*FEED_COLUMNS)
    merge_ratings(old.ratings, latest_rating_per_title(valid)).write.parquet(f"{version}/title_ratings")
    new = Catalog(names=old.names, crew=old.crew,
                  titles=spark.read.schema(TITLES).parquet(f"{version}/title_basics"),
                  ratings=spark.read.schema(RATINGS).parquet(f"{version}/title_ratings"))

    pairs = {"title_basics": (old.titles.select(*TITLES.names), new.titles),
             "title_ratings": (old.ratings.select(*RATINGS.names), new.ratings)}
    before = report_frames(old, rated_titles(old.titles, old.ratings))
    # Each report is written and compared, so it is kept between the two.
    after = {name: frame.persist(StorageLevel.MEMORY_AND_DISK)
             for name, frame in report_frames(new, rated_titles(new.titles, new.ratings)).items()}
    for name, frame in after.items():
        frame.write.options(**CSV_OPTIONS).csv(f"{version}/{name}")
        pairs[name] = before[name], frame
    changes = reduce(DataFrame.unionByName, [row_changes(*sides).select(F.lit(name).alias("output"), "*")
                                             for name, sides in pairs.items()])
    changes.write.parquet(f"{version}/changes")
    for frame in after.values():
        frame.unpersist()
    tables.complete_version(spark, version)
    return spark.read.schema(changes.schema).parquet(f"{version}/changes")


def catalog_refresh_run_job(spark: SparkSession, root: str) -> DataFrame:
    """Refresh the catalog at ``root`` into a new store and say what changed in each output."""
    return refresh_catalog(spark, fresh_folder(spark, "catalog_refresh"), load_catalog(spark, root),
                           read_table(spark, root, "title_basics_lines"), read_table(spark, root, "rating_updates"))
