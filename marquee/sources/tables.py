"""Versioned table folders: replace a table without deleting the old one first.

A table lives in a folder of versions, ``<table>/version-<stamp>``.  A writer adds
a new version and Spark's commit protocol marks it complete with ``_SUCCESS`` only
when every task has committed; readers take the newest complete version.  A job
that stops half-way therefore leaves a partial version nobody reads, and a rerun
writes a fresh one: readers never see old and new parts mixed.  Old versions stay
on storage for the operator's retention policy to remove.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

VERSION_PREFIX = "version-"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, jpath, jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def new_version_path(table_root: str) -> str:
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{table_root.rstrip('/')}/{VERSION_PREFIX}{stamp}-{uuid.uuid4().hex[:8]}"


def committed_versions(spark: SparkSession, table_root: str) -> list[str]:
    """Paths of the complete versions of a table, oldest first."""
    jvm, root, fs = _fs(spark, table_root)
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith(VERSION_PREFIX) and fs.exists(
                jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.append(f"{table_root.rstrip('/')}/{name}")
    return sorted(found)


def latest_version(spark: SparkSession, table_root: str) -> str | None:
    versions = committed_versions(spark, table_root)
    return versions[-1] if versions else None


def write_version(df: DataFrame, table_root: str, fmt: str = "parquet",
                  options: dict[str, str] | None = None) -> str:
    """Write ``df`` as a new version of the table and return the version's path."""
    path = new_version_path(table_root)
    df.write.mode("errorifexists").options(**(options or {})).format(fmt).save(path)
    return path


def complete_version(spark: SparkSession, path: str) -> None:
    """Mark a version that was written as several folders as complete."""
    jvm, version, fs = _fs(spark, path)
    fs.create(jvm.org.apache.hadoop.fs.Path(version, "_SUCCESS")).close()


def read_latest(spark: SparkSession, table_root: str, schema=None, fmt: str = "parquet",
                options: dict[str, str] | None = None) -> DataFrame:
    """Read the newest complete version of a table."""
    path = latest_version(spark, table_root)
    if path is None:
        raise FileNotFoundError(f"no complete version under {table_root}")
    reader = spark.read.options(**(options or {})).format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def publish(spark: SparkSession, df: DataFrame, final_path: str, fmt: str = "parquet",
            options: dict[str, str] | None = None) -> str:
    """Write ``df`` so that ``final_path`` ends up holding exactly this result.

    The data is written to a staging folder beside ``final_path``; only after
    Spark has committed it (``_SUCCESS``) is an earlier result at ``final_path``
    moved aside into ``<parent>/_previous/`` and the staged folder renamed into
    place.  Readers of ``final_path`` therefore see the old result, then briefly
    none, then the new one, never a mix; nothing is deleted.  A rerun after a stop
    simply publishes again.
    """
    parent, name = final_path.rstrip("/").rsplit("/", 1)
    stamp = new_version_path("").rsplit("/", 1)[1][len(VERSION_PREFIX):]
    staged = f"{parent}/_staging/{name}-{stamp}"
    df.write.mode("errorifexists").options(**(options or {})).format(fmt).save(staged)
    jvm, final, fs = _fs(spark, final_path)
    if not fs.exists(jvm.org.apache.hadoop.fs.Path(staged, "_SUCCESS")):
        raise RuntimeError(f"write to {staged} did not complete")
    if fs.exists(final):
        archive = jvm.org.apache.hadoop.fs.Path(f"{parent}/_previous/{name}-{stamp}")
        fs.mkdirs(archive.getParent())
        if not fs.rename(final, archive):
            raise RuntimeError(f"could not move {final_path} aside")
    if not fs.rename(jvm.org.apache.hadoop.fs.Path(staged), final):
        raise RuntimeError(f"could not publish {staged} as {final_path}")
    return final_path
