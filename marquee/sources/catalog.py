"""Loading the catalog tables.

Tables are read lazily with their declared schema.  The Parquet reader prunes the
columns a report does not use and pushes its filters into the scan, so loading all
four tables costs nothing until a report touches them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from marquee import schemas


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Catalog:
    """The four catalog tables."""

    names: DataFrame
    titles: DataFrame
    crew: DataFrame
    ratings: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {"name_basics": self.names, "title_basics": self.titles,
                "title_crew": self.crew, "title_ratings": self.ratings}


def load_catalog(spark: SparkSession, root: str) -> Catalog:
    """Load names, titles, crew and ratings from Parquet tables under ``root``."""
    return Catalog(
        names=read_table(spark, root, "name_basics"),
        titles=read_table(spark, root, "title_basics"),
        crew=read_table(spark, root, "title_crew"),
        ratings=read_table(spark, root, "title_ratings"),
    )


def load_catalog_paths(spark: SparkSession, names_path: str, titles_path: str,
                       crew_path: str, ratings_path: str, fmt: str = "parquet",
                       partitions: int | None = None) -> Catalog:
    """Load the four tables from explicit locations, as Parquet or as catalog TSV.

    ``partitions`` repartitions TSV input after the scan (gzip files are not
    splittable); Parquet is split by the reader itself.
    """
    from marquee.sources.text import scan_tsv

    def load(path: str, schema):
        if fmt == "tsv":
            return scan_tsv(spark, path, schema, partitions)
        return spark.read.schema(schema).parquet(path)

    return Catalog(names=load(names_path, schemas.NAMES), titles=load(titles_path, schemas.TITLES),
                   crew=load(crew_path, schemas.CREW), ratings=load(ratings_path, schemas.RATINGS))
