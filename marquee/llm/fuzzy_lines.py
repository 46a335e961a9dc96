"""Removing lines that repeat, with small changes, anywhere in a corpus.

A line is the set of its character shingles.  Min-hash signatures are cut into bands, so
that similar lines almost surely share a band; what shares one is compared on the full
sets, and distributed union-find joins similar lines to components of which one line
stays.  Signatures take one hash per shingle: shingles are dealt into bins, the least hash
of each bin is kept, and empty bins borrow from the next one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.shingle_join import BASE, SET_NAME, linked_components, mix, parts
from marquee.llm.tables import corpus_table
from marquee.session import materialize

SHINGLE_CHARACTERS = 8
SIMILARITY = Fraction(4, 5)
# Bins of a signature, and how its first bins make up bands.  At similarity 0.8 a pair
# shares a band with probability 0.99, at 0.9 with 0.99999.
BINS = 64
BANDS, BAND_BINS = 12, 5
_EMPTY = np.uint64(2 ** 64 - 1)


def _characters(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles of ``lines`` (which hold no line feed) and their number per line."""
    codes = np.frombuffer("\n".join(lines).encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64)
    hashes, width, power = codes, 1, np.array([BASE])
    while width < SHINGLE_CHARACTERS:
        # Twice as wide: each shingle followed by the one that begins where it ends.
        hashes = hashes[:max(0, len(hashes) - width)] * power + hashes[width:]
        width, power = 2 * width, power * power
    lengths = np.array([len(line) for line in lines])
    ends = np.cumsum(lengths + 1) - 1
    whole = np.ones(len(hashes), dtype=bool)
    broken = (ends[:, None] - np.arange(SHINGLE_CHARACTERS)).ravel()
    whole[broken[(broken >= 0) & (broken < len(whole))]] = False
    return mix(hashes[whole]), np.maximum(lengths - SHINGLE_CHARACTERS + 1, 0)


def line_sets(lines: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each line."""
    hashes, counts = _characters(lines.to_pylist())
    for end, count in zip(np.cumsum(counts).tolist(), counts.tolist()):
        yield np.unique(hashes[end - count:end])


def signatures(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Min-hash signature of each line (a row of bins) from its shingle hashes."""
    bins = np.full(len(counts) * BINS, _EMPTY)
    line = np.repeat(np.arange(len(counts)), counts)
    np.minimum.at(bins, line * BINS + (hashes & np.uint64(BINS - 1)).astype(np.int64), hashes >> np.uint64(6))
    bins = bins.reshape(-1, BINS)
    # Place of the next filled bin at or after each, going round at the end.
    filled = np.where(np.hstack([bins, bins]) != _EMPTY, np.arange(2 * BINS), 3 * BINS)
    source = np.minimum.accumulate(filled[:, ::-1], axis=1)[:, ::-1][:, :BINS]
    borrowed = np.take_along_axis(bins, source % BINS, axis=1)
    return borrowed + (source - np.arange(BINS)).astype(np.uint64) * BASE


def _sketch(lines: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
    """Number of shingles, two hashes of the content, and band keys of each line.

    Blank lines have no shingles.  A line shorter than a shingle counts as one, which only
    equal lines share.
    """
    hashes, counts = _characters(lines)
    names = np.zeros((2, len(lines)), dtype=np.uint64)
    long = np.flatnonzero(counts)
    if len(long):
        heads = np.cumsum(counts[long]) - counts[long]
        for n, salt in enumerate((BASE, ~BASE)):
            names[n, long] = np.add.reduceat(mix(hashes ^ salt), heads)
    sizes = counts.copy()
    for n in np.flatnonzero(counts == 0).tolist():
        if lines[n].strip():
            sizes[n] = 1
            digest = hashlib.blake2b(lines[n].encode("utf-8", "surrogatepass"), digest_size=16).digest()
            names[:, n] = np.frombuffer(digest, dtype="<u8")
    bands = signatures(hashes, counts)[:, :BANDS * BAND_BINS].reshape(-1, BANDS, BAND_BINS)
    keys = mix(mix(bands + np.arange(BAND_BINS, dtype=np.uint64) * BASE).sum(axis=2)
               + np.arange(BANDS, dtype=np.uint64) * BASE).view(np.int64)
    none = keys[:0, 0]
    return sizes, names[0].view(np.int64), names[1].view(np.int64), [k if c else none for k, c in zip(keys, counts)]


def _sketch_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in parts(batches, 64):
        split = [(text or "").split("\n") for text in part.column(1).to_pylist()]
        sizes, one, two, keys = _sketch([line for lines in split for line in lines])
        per_text = np.array([len(lines) for lines in split])
        numbers = np.arange(per_text.sum()) - np.repeat(np.cumsum(per_text) - per_text, per_text)
        yield pa.RecordBatch.from_arrays(
            [part.column(0).take(pa.array(np.repeat(np.arange(len(split)), per_text))), pa.array(numbers),
             pa.array(sizes), pa.array(one), pa.array(two), pa.array(keys, pa.list_(pa.int64()))],
            names=["text_id", "line", *SET_NAME, "keys"])


def fuzzy_line_groups(docs: DataFrame, similarity: Fraction = SIMILARITY) -> DataFrame:
    """Which line stays for every line of the corpus: doc_id, line, keep_doc_id, keep_line, kept.

    ``line`` counts from 0 within the text.  Of similar lines the first one of the least
    doc_id stays.  Blank lines are all kept, lines shorter than a shingle repeat only if
    equal, and a null text is one blank line.  Documents repeated with the same doc_id
    repeat their lines, which are kept or dropped together.  Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    lines, _ = materialize(
        docs.mapInArrow(_sketch_lines, "text_id bigint, line bigint, n_shingles bigint, one bigint, two bigint, "
                                       "keys array<bigint>")
            .withColumns({"doc_id": F.monotonically_increasing_id(), "spare_keys": F.array(F.lit(0), F.lit(0))}),
        "line-sketches")

    def fetch(clusters: DataFrame) -> DataFrame:
        places = lines.select("doc_id", "text_id", "line").join(clusters, "doc_id")
        wanted, _ = materialize(
            places.groupBy("text_id").agg(F.collect_list(F.struct("cluster", "doc_id", "line")).alias("wanted")),
            "wanted-lines")
        # The condition always holds; Spark makes its filter for the join from filtered tables only.
        found = (docs.join(wanted.where("size(wanted) > 0"), docs["doc_id"] == wanted["text_id"])
                     .select(F.split("text", "\n").alias("lines"), F.explode("wanted").alias("one")))
        return found.select("one.cluster", "one.doc_id", F.get("lines", F.col("one.line").cast("int")).alias("text"))

    components = linked_components(lines, similarity, fetch, line_sets)
    place = F.struct(F.col("text_id").alias("doc_id"), "line")
    members, _ = materialize(lines.select("text_id", "line", *SET_NAME).join(components, SET_NAME, "left"),
                             "line-members")
    first = members.where("component_id IS NOT NULL").groupBy("component_id").agg(F.min(place).alias("first"))
    keep = F.coalesce("first", place)
    return members.join(first, "component_id", "left").select(
        F.col("text_id").alias("doc_id"), "line", keep["doc_id"].alias("keep_doc_id"), keep["line"].alias("keep_line"),
        keep.eqNullSafe(place).alias("kept"))


def without_repeated_lines(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """``docs`` with the text of each document reduced to the lines that ``groups`` keeps."""
    dropped = (groups.where("NOT kept").groupBy(F.col("doc_id").alias("dropped_from"))
                     .agg(F.collect_set(F.col("line").cast("int")).alias("dropped_lines")))
    lines = dropped["dropped_lines"]
    kept = F.array_join(F.filter(F.split(docs["text"], "\n"), lambda _, n: ~F.array_contains(lines, n)), "\n")
    text = F.when(lines.isNull(), docs["text"]).otherwise(kept).alias("text")
    return (docs.join(dropped, docs["doc_id"] == dropped["dropped_from"], "left")
                .select(*[text if name == "text" else docs[name] for name in docs.columns]))


def fuzzy_lines_job(spark: SparkSession, root: str) -> DataFrame:
    """Which of similar lines stays, for every line of the document table."""
    return fuzzy_line_groups(corpus_table(spark, root, "documents"))
