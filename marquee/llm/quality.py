"""Quality scores for documents from kernel ridge regression on text statistics.

Every text is summed up in a few statistics.  Random Fourier features turn them into a
finite approximation of a Gaussian kernel, so fitting the kernel model is linear
regression: each task adds up the products of its rows, the sums are added in a tree, and
one small system of equations is solved, however many labelled rows there are.  Isotonic
calibration on labelled rows kept out of the fit turns the model's output into the share
of good documents at that output.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.tables import corpus_table, parts
from marquee.session import materialize

FEATURES = 256
KERNEL_WIDTH = 4.0
RIDGE = 1e-3
# Outputs are calibrated in so many steps.
STEPS = 1000
ACCEPTED_SCORE = 0.3

STATISTICS = ("log_length", "words_per_char", "word_length", "letters", "digits", "upper", "spaces", "stops",
              "pipes", "symbols", "distinct_words", "top_word", "repeated_neighbours", "repeated_lines",
              "line_length", "ended_lines", "one_letter_words", "capitalised", "non_ascii")
_BYTES = np.arange(256)
_BYTE_CLASSES = np.stack([
    np.isin(_BYTES | 32, np.arange(97, 123)) | (_BYTES >= 128), np.isin(_BYTES, np.arange(48, 58)),
    np.isin(_BYTES, np.arange(65, 91)), np.isin(_BYTES, [9, 10, 11, 12, 13, 32]), np.isin(_BYTES, list(b".,;:!?")),
    _BYTES == ord("|"), np.isin(_BYTES, list(b"#$%&*+/<=>@[\\]^_`{}~|!")), _BYTES >= 128]).astype(np.float64)


def text_statistics(text: str) -> list[float]:
    """The values named in STATISTICS; an empty text gives zeros."""
    data = text.encode()
    if not data:
        return [0.0] * len(STATISTICS)
    shares = _BYTE_CLASSES @ np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=256) / len(data)
    letters, digits, upper, spaces, stops, pipes, symbols, high = shares.tolist()
    words = text.split()
    count = max(1, len(words))
    times = Counter(words)
    lines = [line for line in text.split("\n") if line]
    return [float(np.log(len(data))), len(words) / len(data), sum(map(len, words)) / count, letters, digits, upper,
            spaces, stops, pipes, symbols, len(times) / count ** 0.8, max(times.values(), default=0) / count,
            sum(a == b for a, b in zip(words, words[1:])) / count, 1 - len(set(lines)) / max(1, len(lines)),
            float(np.log1p(len(data) / max(1, len(lines)))), sum(line[-1] in ".!?" for line in lines) / max(1, len(lines)),
            sum(n for word, n in times.items() if len(word) == 1) / count,
            sum(n for word, n in times.items() if word[0].isupper()) / count, high]


def document_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and its statistics; a null text counts as empty and other columns are ignored."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches):
            rows = [text_statistics(text or "") for text in part.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(rows, pa.list_(pa.float64()))],
                                             names=["doc_id", "statistics"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        measure, "doc_id bigint, statistics array<double>")


def _added_up(rows: DataFrame, products, size: int) -> np.ndarray:
    """Sum of ``products(values, labels)`` over all rows, added up per task and then in a tree."""
    def partial(part: Iterator) -> Iterator[np.ndarray]:
        total = np.zeros(size)
        while chunk := [row for row, _ in zip(part, range(4096))]:
            total += products(np.array([row[0] for row in chunk]), np.array([row[1] for row in chunk], dtype=float))
        yield total

    return rows.select("statistics", "label").rdd.mapPartitions(partial).treeReduce(np.add)


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier; its arrays have a fixed size and travel with the tasks."""

    mean: np.ndarray
    spread: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    outputs: np.ndarray
    shares: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        """Random Fourier features of rows of statistics, and a constant."""
        scaled = np.clip((statistics - self.mean) / self.spread, -6, 6)
        waves = np.cos(scaled @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([waves, np.ones((len(waves), 1))])

    def output(self, statistics: np.ndarray) -> np.ndarray:
        return np.clip(self.features(statistics) @ self.weights, 0, 1)

    def score(self, statistics: np.ndarray) -> np.ndarray:
        """Calibrated scores from 0 to 1; equal shares keep the order of the outputs."""
        output = self.output(statistics)
        return 0.999 * np.interp(output, self.outputs, self.shares) + 0.001 * output


def isotonic_shares(positives: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Non-decreasing shares of positives that fit the ordered groups best (pooled neighbours)."""
    pools: list[list[float]] = []
    for positive, count in zip(positives, counts):
        pools.append([positive, count, 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    return np.concatenate([np.full(int(groups), positive / count) for positive, count, groups in pools])


def _scored(statistics: DataFrame, function, name: str) -> DataFrame:
    """Add a column computed from the statistics of each row, a batch at a time."""
    columns = [field for field in statistics.schema if field.name != "statistics"]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(batch.schema.get_field_index("statistics"))
            rows = values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)
            yield pa.RecordBatch.from_arrays([batch.column(field.name) for field in columns]
                                             + [pa.array(function(rows))], names=[f.name for f in columns] + [name])

    kinds = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in columns)
    return statistics.mapInArrow(apply, f"{kinds}, {name} double")


def fit_quality(labelled: DataFrame, held: Column, features: int = FEATURES, width: float = KERNEL_WIDTH,
                ridge: float = RIDGE, seed: int = 0) -> QualityModel | None:
    """Fit on rows with statistics and a label (0 or 1); rows where ``held`` is true calibrate.

    None if there are no rows to fit.
    """
    size = len(STATISTICS)
    fitted = labelled.where(~held)
    if fitted.isEmpty():
        return None
    sums = _added_up(fitted, lambda x, y: np.concatenate([[len(x)], x.sum(axis=0), (x ** 2).sum(axis=0)]), 2 * size + 1)
    count, mean = sums[0], sums[1:size + 1] / sums[0]
    spread = np.sqrt(np.maximum(sums[size + 1:] / count - mean ** 2, 0)) + 1e-6
    draw = np.random.default_rng(seed)
    blank = QualityModel(mean, spread, draw.normal(size=(size, features)) / width, draw.uniform(0, 2 * np.pi, features),
                         np.zeros(features + 1), np.array([0.0, 1.0]), np.array([0.0, 1.0]))

    def normal_equations(statistics: np.ndarray, labels: np.ndarray) -> np.ndarray:
        rows = blank.features(statistics)
        return np.vstack([rows.T @ rows, rows.T @ labels]).ravel()

    sums = _added_up(fitted, normal_equations, (features + 2) * (features + 1)).reshape(features + 2, features + 1)
    weights = np.linalg.solve(sums[:-1] + ridge * count / features * np.eye(features + 1), sums[-1])
    model = replace(blank, weights=weights)
    steps = (_scored(labelled.where(held).select("statistics", F.col("label").cast("double")), model.output, "output")
             .groupBy(F.round(F.col("output") * STEPS).alias("step"))
             .agg(F.sum("label").alias("good"), F.count(F.lit(1)).alias("rows")).orderBy("step").collect())
    if not steps:
        return model
    shares = isotonic_shares(np.array([s.good for s in steps]), np.array([float(s.rows) for s in steps]))
    return replace(model, outputs=np.array([s.step for s in steps]) / STEPS, shares=shares)


def score_documents(docs: DataFrame, labels: DataFrame, accepted: float = ACCEPTED_SCORE) -> DataFrame:
    """Score every document by how likely it is a good one: doc_id, held_out, score, predicted.

    ``labels`` has doc_id and quality (1 good, 0 bad, null unknown).  One fifth of all
    documents, chosen by a checksum of doc_id, is held out: their labels are never used.
    Only the text decides a score.  Null texts count as empty, repeated rows score alike,
    and without any label every score is 0.5.  An empty table gives no rows.
    """
    fold = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5
    statistics, _ = materialize(document_statistics(docs), "document-statistics")
    known = labels.where("quality IS NOT NULL").select(F.col("doc_id").cast("bigint"), F.col("quality").alias("label"))
    labelled, _ = materialize(statistics.join(known, "doc_id").where(fold != 0)
                              .select("statistics", "label", (fold == 1).alias("held")), "labelled-statistics")
    model = fit_quality(labelled, F.col("held"))
    score = model.score if model else (lambda rows: np.full(len(rows), 0.5))
    return (_scored(statistics, score, "score")
            .select("doc_id", (fold == 0).alias("held_out"), "score",
                    (F.col("score") >= accepted).cast("int").alias("predicted")))


def document_quality_job(spark: SparkSession, root: str) -> DataFrame:
    """Quality scores of the document table, learnt from the label table."""
    return score_documents(corpus_table(spark, root, "documents"), corpus_table(spark, root, "labels"))
