"""Delimited text: the catalog's gzip TSV files and headed CSV results.

Catalog files are tab-separated with one header line and ``\\N`` for NULL.  Fields
bind by position under a fixed schema; quotes are literal text.  A gzip file cannot
be split, so callers with one large file should repartition after the scan; a
folder or glob of files is read in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

NULL_MARK = "\\N"

# Reader options of the catalog TSV format.  ``quote`` is disabled so that a field
# opening a double quote cannot swallow the rest of its line.
TSV_READ_OPTIONS = {"sep": "\t", "header": "true", "nullValue": NULL_MARK, "quote": ""}


def scan_tsv(spark: SparkSession, path: str, schema: StructType, partitions: int | None = None,
             **options: str) -> DataFrame:
    """Typed scan of catalog TSV (gzip or plain): header skipped, ``\\N`` read as NULL.

    Malformed rows are kept: missing or unparsable fields become NULL and extra
    fields are dropped.  ``options`` override the reader defaults.  A gzip file is
    read by one task; ``partitions`` spreads the rows over that many partitions
    right after the scan so the rest of the plan runs in parallel.
    """
    df = spark.read.schema(schema).options(**{**TSV_READ_OPTIONS, **options}).csv(path)
    return df.repartition(partitions) if partitions else df


# Writer options of the catalog TSV format: values verbatim (no quoting, no
# trimming), NULL as ``\\N``, an empty string as an empty field.
TSV_WRITE_OPTIONS = {"sep": "\t", "header": "true", "nullValue": NULL_MARK, "quote": "",
                     "escape": "", "emptyValue": "", "ignoreLeadingWhiteSpace": "false",
                     "ignoreTrailingWhiteSpace": "false"}


def write_tsv(df: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write ``df`` as catalog TSV files, each starting with the header line.

    ``path`` must be a new folder; nothing existing is replaced.
    """
    (df.write.mode("errorifexists")
       .options(**TSV_WRITE_OPTIONS)
       .option("compression", compression)
       .csv(path))


def sink_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as the folder ``path`` of headed, uncompressed CSV parts.

    NULL becomes an empty field; commas and quotes are quoted and escaped.  An
    earlier result at ``path`` is replaced: the new folder is staged, committed,
    and renamed into place, and the earlier one is moved aside (see
    :func:`marquee.sources.tables.publish`), so nothing is deleted.
    """
    from marquee.sources.tables import publish
    publish(df.sparkSession, df, path, "csv", {"header": "true"})


def scan_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a headed CSV result folder back with its schema; text may hold line breaks."""
    return spark.read.schema(schema).options(header="true", multiLine="true").csv(path)
