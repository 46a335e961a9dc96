"""Round trips through the catalog's text formats.

``tsv_catalog_scan`` writes each table as gzip catalog TSV and reads it back with
the declared schema; ``report_csv_roundtrip`` does the same for a report and CSV.
Both write below a fresh folder of the session's checkpoint root.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import schemas
from marquee.plans.reports import TOP_TITLES_BY_TYPE_SQL, top_titles_by_type
from marquee.session import fresh_folder
from marquee.sources.catalog import Catalog, load_catalog
from marquee.sources.text import scan_csv, scan_tsv, sink_csv, write_tsv


def tsv_roundtrip_report(spark: SparkSession, name: str, source: DataFrame, folder: str,
                         written: bool = False) -> DataFrame:
    """Write ``source`` as gzip TSV under ``folder``, read it back, and count what changed.

    ``changedRows`` counts read-back rows with no equal source row (as multisets),
    which is exactly the rows that held an empty string (it reads back as NULL).
    With ``written`` the files are already there.
    """
    path = f"{folder}/{name}"
    if not written:
        write_tsv(source, path)
    back = scan_tsv(spark, path, source.schema)
    changed = back.exceptAll(source)
    tagged = (back.select(F.lit(1).alias("r"), F.lit(0).alias("c"))
                  .unionByName(changed.select(F.lit(0).alias("r"), F.lit(1).alias("c"))))
    return tagged.agg(F.lit(name).alias("tableName"),
                      F.coalesce(F.sum("r"), F.lit(0)).cast("bigint").alias("rowCount"),
                      F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("changedRows"))


def tsv_catalog_scan(spark: SparkSession, catalog: Catalog, folder: str) -> DataFrame:
    """One row per catalog table: rows read back from gzip TSV and rows that changed.

    The four tables are written as concurrent Spark jobs.
    """
    tables = catalog.as_dict()
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        for future in [pool.submit(write_tsv, df, f"{folder}/{name}") for name, df in tables.items()]:
            future.result()
    parts = [tsv_roundtrip_report(spark, name, df, folder, written=True)
             for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def csv_roundtrip(spark: SparkSession, report: DataFrame, folder: str) -> DataFrame:
    """Write ``report`` as headed CSV to ``folder`` and read it back with the report's schema."""
    sink_csv(report, folder)
    return scan_csv(spark, folder, report.schema)


# ---------------------------------------------------------------------------

def tsv_catalog_scan_job(spark: SparkSession, root: str) -> DataFrame:
    return tsv_catalog_scan(spark, load_catalog(spark, root), fresh_folder(spark, "catalog_tsv"))


def report_csv_roundtrip_job(spark: SparkSession, root: str) -> DataFrame:
    c = load_catalog(spark, root)
    return csv_roundtrip(spark, top_titles_by_type(c.titles, c.ratings),
                         fresh_folder(spark, "report_csv"))


# ---------------------------------------------------------------------------

def _changed_sql(table: str) -> str:
    cols = [f.name for f in schemas.TABLES[table].fields if f.dataType.simpleString() == "string"]
    cond = " OR ".join(f"{c} = ''" for c in cols)
    return (f"SELECT '{table}' AS tableName, count(*) AS rowCount, "
            f"count(*) FILTER (WHERE {cond}) AS changedRows FROM {table}")


TSV_CATALOG_SCAN_SQL = "\nUNION ALL\n".join(_changed_sql(t) for t in schemas.CATALOG_TABLES)

REPORT_CSV_ROUNDTRIP_SQL = f"""
SELECT nullif(trim(tconst), '') AS tconst, nullif(trim(titleType), '') AS titleType,
       nullif(trim(primaryTitle), '') AS primaryTitle, averageRating, numVotes, rank
FROM ({TOP_TITLES_BY_TYPE_SQL})
"""
