"""Token counts kept up to date from changes, without recounting the corpus.

Totals by source, language and tokenizer version are sums, so they follow from signed
changes: an inserted document adds its tokens, a deleted one takes them away, and a
revised one adds the difference.  Each batch of changes is summed and written once under
its own name; the totals are the sum over all committed batches.  A batch that is
delivered again finds its name taken and changes nothing.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.session import discard, fresh_folder

RANKS_FILE = "byte_bpe_50k.tiktoken"
# How the byte-level vocabulary splits a text before merging.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
DIMENSIONS = ("source", "lang", "tokenizer")
_DELTA_SCHEMA = "source string, lang string, tokenizer string, documents bigint, tokens bigint"


def count_tokens(docs: DataFrame, ranks: bytes, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """doc_id, source, lang, tokenizer (version) and n_tokens of every document.

    ``ranks`` is the content of a rank file.  The version is a digest of the ranks and the
    pattern, so totals of different vocabularies never mix.  A null text has no tokens.
    """
    version = hashlib.sha256(ranks + pattern.encode()).hexdigest()[:12]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        encoding = tiktoken.Encoding(version, pat_str=pattern, mergeable_ranks=table, special_tokens={})
        for batch in batches:
            counts = [len(encoding.encode_ordinary(text or "")) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("source"), batch.column("lang"), pa.array(counts, pa.int64())],
                names=["doc_id", "source", "lang", "n_tokens"])

    narrow = docs.select(F.col("doc_id").cast("bigint"), "source", "lang", "text")
    return (narrow.mapInArrow(count, "doc_id bigint, source string, lang string, n_tokens bigint")
                  .withColumn("tokenizer", F.lit(version)))


def signed_deltas(changes: DataFrame) -> DataFrame:
    """Sum changes into document and token deltas by source, language and tokenizer.

    ``changes`` has the dimensions, kind ('insert', 'delete' or 'revise'), n_tokens and
    old_n_tokens (used by 'revise' alone).  A document that moves to another source is a
    delete there and an insert here.  Null counts add nothing; other kinds are an error.
    """
    known = F.col("kind").isin("insert", "delete", "revise")
    kind = F.when(known, F.col("kind")).otherwise(F.raise_error(F.concat(F.lit("unknown change: "),
                                                                         F.coalesce("kind", F.lit("null")))))
    new, old = (F.coalesce(F.col(c).cast("bigint"), F.lit(0)) for c in ("n_tokens", "old_n_tokens"))
    tokens = F.when(kind == "insert", new).when(kind == "delete", -new).otherwise(new - old)
    documents = F.when(kind == "insert", 1).when(kind == "delete", -1).otherwise(0)
    return changes.groupBy(*DIMENSIONS).agg(F.sum(documents).alias("documents"), F.sum(tokens).alias("tokens"))


def commit_batch(store: str, batch_id: str, changes: DataFrame) -> bool:
    """Add a batch of changes to the rollup at ``store``; False if it was committed before.

    The deltas are written aside and renamed to the batch's name, which file systems do in
    one step; object stores do not, so ``store`` must be on a file system.  If two writers race, the second rename fails and its copy is discarded.
    """
    spark = changes.sparkSession
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    final = path(f"{store.rstrip('/')}/batches/batch={batch_id}")
    fs = final.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(final):
        return False
    fs.mkdirs(final.getParent())
    aside = f"{store.rstrip('/')}/staged/{fresh_folder(spark, 'rollup').rsplit('/', 1)[1]}"
    signed_deltas(changes).write.parquet(aside)
    # Renaming onto a folder that has appeared meanwhile would move ours into it.
    if fs.exists(final) or not fs.rename(path(aside), final):
        discard(spark, aside)
        return False
    return True


def rollup_totals(spark: SparkSession, store: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer over all committed batches.

    Groups whose documents were all deleted are left out.
    """
    deltas = spark.read.schema(_DELTA_SCHEMA).parquet(f"{store.rstrip('/')}/batches/*")
    return (deltas.groupBy(*DIMENSIONS)
                  .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
                  .where("documents <> 0 OR tokens <> 0"))
