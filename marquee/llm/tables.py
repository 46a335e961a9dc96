"""Reading the corpus tables and the vocabulary files of tokenizers."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Words are runs of characters other than the ASCII white space characters.
WORD = r"[^\x20\x09-\x0D]+"


# Lets Spark drop rows of a large table that a join would drop, before it shuffles them: a
# Bloom filter of fixed size is made from the keys of the other side.
PRUNED_JOINS = {
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0",
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "1g",
}


def corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def parts(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """Each batch a few rows at a time, so that what is made of long texts does not pile up."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def vocabulary(file_name: str, folder: str | None = None) -> bytes:
    """Content of a tokenizer's vocabulary file, read where the job is started.

    ``folder`` defaults to the environment variable TOKENIZER_DIR.  Jobs send the
    content to the tasks (a vocabulary has a fixed size of about a megabyte), so
    executors need no copy of the file.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name), "rb") as file:
        return file.read()
