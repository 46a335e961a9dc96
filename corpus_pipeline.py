"""Preparing a document corpus for training, in five stages.

Documents of low quality go, then exact copies, then near copies; the sources are brought
to their weights, and what remains is encoded for the model.  Each stage works on all that
the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.llm.exact_dedup import without_exact_duplicates
from marquee.llm.mixing import mix_sources, repeat_documents
from marquee.llm.pieces import MODEL_FILE, encode_documents
from marquee.llm.quality import score_documents
from marquee.llm.shingle_join import similarity_components
from marquee.llm.tables import corpus_table, vocabulary
from marquee.session import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop what the quality classifier rejects."""
    scores = score_documents(docs, corpus_table(spark, sf_dir, "labels"))
    return docs.join(scores.where("predicted = 0").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return without_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose five-word shingles overlap by four fifths."""
    dropped = similarity_components(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out or repeat documents so that sources reach their weights."""
    return repeat_documents(docs, mix_sources(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every document, with the bytes that each piece stands for."""
    return encode_documents(docs, vocabulary(MODEL_FILE))


STAGES = [
    ("quality", keep_good_documents),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mix", mix_to_weights),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the document table; each result is written and read again."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs, _ = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
