"""Exact de-duplication of documents as a stream with keyed state on disk.

The document table is read as a file stream.  For every text digest the streaming
state (RocksDB, never expired) holds the identifier and the locator (file and row) of
the document that stays, and the number of documents seen.  State is aggregated before
the shuffle, so a text that fills a third of the corpus is one row per task.  A new
delivery of files continues from the same checkpoint.

A shared digest is only a hit.  The full texts of all hits are compared afterwards, and
should two different texts ever share a digest, that digest's documents are grouped by
their text instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marquee.llm.tables import PRUNED_JOINS
from marquee.session import fresh_folder, materialize, sql_conf

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB,
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "128",
    # State is closed with its task, else every partition's stays open in memory beside later work.
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
    # State belongs on disk; larger write buffers would hold it in memory once more.
    "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": "4",
    # Reserving space for logs costs megabytes per partition, however little it holds.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

# Streams pass over files that are this much older than the newest one they know.  A later
# delivery may have been copied with its old times, so the limit is beyond any file's age.
MAX_FILE_AGE = "365000d"


def sha256_hex(text: Column) -> Column:
    return F.sha2(text, 256)


def _located(docs: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    """Identifier, text, digest and locator of each document; a null text counts as empty."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select("doc_id", text.alias("text"), digest(text).alias("digest"),
                       F.struct(F.col("doc_id").alias("id"), F.col("_metadata.file_path").alias("file"),
                                F.col("_metadata.row_index").alias("row")).alias("place"))


def update_state(spark: SparkSession, path: str, schema: StructType, checkpoint: str,
                 digest: Callable[[Column], Column] = sha256_hex) -> None:
    """Fold the files at ``path`` that ``checkpoint`` has not seen into the digest state.

    Returns when all files present have been processed.  After a stop the next call
    resumes at the last committed batch.
    """
    # As a pattern, so that the table may be a folder or a single file.
    pattern = f"{path[:-1]}[{path[-1]}]"
    files = spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE).parquet(pattern)
    docs = _located(files, digest)
    state = docs.groupBy("digest").agg(F.max("place").alias("keep"), F.count(F.lit(1)).alias("group_size"))
    with sql_conf(spark, STATE_CONF):
        query = (state.writeStream.format("noop").outputMode("update")
                      .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
        query.awaitTermination()


def read_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The digest state: digest, keep (identifier and locator) and group_size."""
    entries = spark.read.format("statestore").load(checkpoint)
    return entries.select("key.digest", F.col("value.max").alias("keep"),
                          F.col("value.count").alias("group_size"))


def _differing(hits: DataFrame) -> DataFrame:
    """Digests whose documents do not all hold the same bytes."""
    return (hits.groupBy("digest").agg(F.min("text").alias("low"), F.max("text").alias("high"))
                .where("low <> high").select("digest"))


def deduplicate(spark: SparkSession, path: str, checkpoint: str | None = None,
                digest: Callable[[Column], Column] = sha256_hex) -> DataFrame:
    """One row per document of the Parquet table at ``path``, saying which copy stays.

    Columns: doc_id, keep_id (the document of this text that stays: the one with the
    largest doc_id), group_size, kept, digest, and place (identifier, file and row).

    A null text equals an empty one.  Rows repeated with the same doc_id are told apart
    by their place, so exactly one of them stays; a null doc_id loses to any other.  An
    empty table gives no rows, and columns other than doc_id and text are ignored.
    """
    table = spark.read.parquet(path)
    checkpoint = checkpoint or fresh_folder(spark, "digest-state")
    update_state(spark, path, table.schema, checkpoint, digest)
    state, _ = materialize(read_state(spark, checkpoint), "digests")
    docs = _located(table, digest)
    repeated = state.where("group_size > 1").select("digest")
    with sql_conf(spark, PRUNED_JOINS):
        hits, _ = materialize(docs.join(repeated, "digest", "left_semi"), "digest-hits")
    colliding, _ = materialize(_differing(hits), "digest-collisions")
    groups = docs.select("doc_id", "digest", "place").join(state, "digest")
    if not colliding.isEmpty():
        mixed = hits.join(colliding, "digest", "left_semi")
        by_text = mixed.groupBy("digest", "text").agg(F.max("place").alias("keep"),
                                                      F.count(F.lit(1)).alias("group_size"))
        groups = groups.join(colliding, "digest", "left_anti").unionByName(
            mixed.join(by_text, ["digest", "text"]).drop("text"))
    return groups.select("doc_id", F.col("keep.id").alias("keep_id"), "group_size",
                         F.col("place").eqNullSafe(F.col("keep")).alias("kept"), "digest", "place")


def without_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of a stored Parquet table whose text no later row repeats.

    ``docs`` must be the table as it was read, since the stream reads its folder again.
    """
    files = docs.inputFiles()
    folders = {file.rsplit("/", 1)[0] for file in files}
    if not folders:
        return docs
    if len(folders) > 1:
        raise ValueError(f"the table is spread over several folders: {sorted(folders)[:3]}")
    # A table that is a single file may lie beside other tables.
    groups = deduplicate(docs.sparkSession, files[0] if len(files) == 1 else folders.pop())
    dropped = groups.where("NOT kept").select("place.file", "place.row")
    return docs.join(dropped, (docs["_metadata.file_path"] == dropped["file"])
                     & (docs["_metadata.row_index"] == dropped["row"]), "left_anti")


def exact_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Which document stays for every text of the document table."""
    return (deduplicate(spark, f"{root.rstrip('/')}/documents.parquet")
            .select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256")))


# One row per document with the copy that stays, for texts compared as they are.
EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
