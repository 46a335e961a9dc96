"""Near-duplicate embeddings by tiled comparison in order of principal components.

Vectors are scaled to length one and rotated so that the first dimensions carry most of
every product.  Tiles of vectors are compared with each other: products are added up over
the leading dimensions first, the rest is bounded by the lengths of what remains of both
vectors, and only those rows and columns of a tile go on that can still reach the
threshold.  The rotation is fitted on all vectors: each task adds up the products of its
own, and the sums are added in a tree.

Linked vectors lie near each other, so their leading coordinates fall in the same or in
neighbouring cells of a grid as wide as the greatest distance of linked vectors; other
tiles are never brought together.  Of equal vectors only one is compared, together with the
number of its copies.  Comparing everything within reach still takes time that grows with the
square of the different vectors in reach.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.components import connected_components, forest
from marquee.llm.tables import corpus_table
from marquee.session import materialize, sql_conf

THRESHOLD = 0.95
# Vectors of a tile, and rows of it that are multiplied at a time.
TILE_VECTORS = 4096
BLOCK_ROWS = 512
# Leading coordinates that make the grid.
GRID_DIMENSIONS = 2
# Single-precision products this close to the threshold are computed again in double.
MARGIN = 1e-4


def _added(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Sum of two square matrices, the smaller one filled up with zeros."""
    width = max(len(one), len(two))
    return sum(np.pad(m, (0, width - len(m))) for m in (one, two))


def principal_axes(vectors: DataFrame, column: str) -> np.ndarray:
    """Rotation (one axis a column, the strongest first) fitted on all vectors."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((0, 0))
        for batch in batches:
            if batch.num_rows:
                rows = _unit_rows([np.array(v, dtype=np.float64) for v in batch.column(0).to_pylist()])
                total = _added(total, rows.T @ rows)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["products"])

    def unpack(row) -> np.ndarray:
        products = np.frombuffer(row[0], dtype=np.float64)
        return products.reshape(math.isqrt(len(products)), -1) if len(products) else np.zeros((0, 0))

    sums = vectors.select(column).mapInArrow(add_up, "products binary").rdd.map(unpack)
    products = sums.treeAggregate(np.zeros((0, 0)), _added, _added)
    return np.linalg.eigh(products)[1][:, ::-1] if len(products) else np.eye(1)


def _unit_rows(vectors: list[np.ndarray]) -> np.ndarray:
    """Vectors as rows of length one in double precision, shorter ones filled up with zeros."""
    width = max(map(len, vectors))
    matrix = np.stack([np.pad(v, (0, width - len(v))) if len(v) < width else v for v in vectors]).astype(np.float64)
    # Scaling by the largest component first keeps very large and very small ones in range.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _rotate(rows: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Coordinates along ``axes``; dimensions beyond them are kept as they are."""
    known = min(rows.shape[1], len(axes))
    return np.hstack([rows[:, :known] @ axes[:known], rows[:, known:]])


def close_pairs(left: np.ndarray, right: np.ndarray, axes: np.ndarray, threshold: float,
                same: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of pairs whose cosine reaches ``threshold``, a block of ``left`` at a time.

    Both matrices hold rows of length one.  With ``same`` they are one tile, and each pair
    is found once.
    """
    one, two = _rotate(left, axes).astype(np.float32), _rotate(right, axes).astype(np.float32)
    width = one.shape[1]
    stops = sorted({max(1, width // 4), max(1, width // 2), width})
    rest = {stop: [np.linalg.norm(m[:, stop:], axis=1) for m in (one, two)] for stop in stops}
    for start in range(0, len(one), BLOCK_ROWS):
        rows = np.arange(start, min(start + BLOCK_ROWS, len(one)))
        columns = np.arange(start if same else 0, len(two))
        products, begin = np.zeros((len(rows), len(columns)), dtype=np.float32), 0
        for stop in stops:
            products += one[rows, begin:stop] @ two[columns, begin:stop].T
            begin = stop
            bound = threshold - MARGIN - np.outer(rest[stop][0][rows], rest[stop][1][columns])
            possible = products >= bound
            keep_rows, keep_columns = possible.any(axis=1), possible.any(axis=0)
            rows, columns = rows[keep_rows], columns[keep_columns]
            products = products[np.ix_(keep_rows, keep_columns)]
            if not len(rows):
                break
        a, b = np.nonzero(products >= threshold - MARGIN)
        near = products[a, b] < threshold + MARGIN
        a, b = rows[a], columns[b]
        near[near] = np.einsum("ij,ij->i", left[a[near]], right[b[near]]) < threshold
        a, b = a[~near], b[~near]
        if same:
            a, b = a[a < b], b[a < b]
        if len(a):
            yield a, b


def _place(axes: np.ndarray, cell: float):
    """Grid cell of each vector."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = [np.array(v, dtype=np.float64) + 0.0 for v in batch.column(1).to_pylist()]
            lead = _rotate(_unit_rows(vectors), axes)[:, :GRID_DIMENSIONS]
            lead = np.pad(lead, ((0, 0), (0, GRID_DIMENSIONS - lead.shape[1])))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([v.tobytes() for v in vectors], pa.binary()),
                 pa.array(list(np.floor(lead / cell).astype(np.int32)), pa.list_(pa.int32()))],
                names=["vec_id", "vector", "cell"])

    return place


def _compare(axes: np.ndarray, threshold: float):
    """For each pair of tiles: the linked vectors, their numbers of links, and a linked root.

    A link counts once for each copy of the vector at its other end.
    """
    def unpack(members) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return (np.array([m["vec_id"] for m in members]), np.array([m["copies"] for m in members]),
                _unit_rows([np.frombuffer(m["vector"], dtype=np.float64) for m in members]))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n in range(batch.num_rows):
                same = batch.column(0)[n].as_py()
                ids, copies, left = unpack(batch.column(1)[n].as_py())
                others, other_copies, right = (ids, copies, left) if same else unpack(batch.column(2)[n].as_py())
                width = max(left.shape[1], right.shape[1])
                left, right = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (left, right))
                counted, roots = [], (np.empty(0, np.int64), np.empty(0, np.int64))
                for a, b in close_pairs(left, right, axes, threshold, same):
                    known = ids[a] != others[b]
                    a, b = a[known], b[known]
                    weights = np.concatenate([other_copies[b], copies[a]])
                    a, b = ids[a], others[b]
                    linked, where = np.unique(np.concatenate([a, b]), return_inverse=True)
                    counted.append((linked, np.bincount(where, weights=weights, minlength=len(linked))))
                    roots = forest(np.concatenate([roots[0], a]), np.concatenate([roots[1], b]))
                if not counted:
                    continue
                nodes, where = np.unique(np.concatenate([c[0] for c in counted]), return_inverse=True)
                links = np.bincount(where, weights=np.concatenate([c[1] for c in counted])).astype(np.int64)
                root = nodes.copy()
                root[np.searchsorted(nodes, roots[0])] = roots[1]
                yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(links), pa.array(root)],
                                                 names=["vec_id", "n_links", "root"])

    return compare


def near_duplicate_vectors(vectors: DataFrame, threshold: float = THRESHOLD, key: str = "vec_id",
                           column: str = "embedding") -> DataFrame:
    """Links and components of vectors by cosine: vec_id, n_links, component_id, kept.

    ``n_links`` counts the other vectors whose cosine with this one is at least
    ``threshold`` (above 0), ``component_id`` is the least key that links lead to, and the
    vector of that key is kept.  Vectors that are null, empty or zero, or hold null or
    non-finite components, link with nothing and are kept.  Vectors of different lengths
    are compared as if the shorter one ended in zeros.  Every row is returned; rows that
    repeat a key do not link with each other.  Other columns are ignored; an empty table
    gives no rows.
    """
    vectors = vectors.select(F.col(key).cast("bigint").alias("vec_id"), F.col(column).alias("vector"))
    sound = ("vec_id IS NOT NULL AND size(vector) > 0 AND forall(vector, x -> x IS NOT NULL AND NOT isnan(x) "
             "AND abs(x) < double('Infinity')) AND exists(vector, x -> x <> 0)")
    usable = F.coalesce(F.expr(sound), F.lit(False))
    axes = principal_axes(vectors.where(usable), "vector")
    # The distance of unit vectors with this cosine, with room for rounding.
    reach = math.sqrt(2 - 2 * threshold) + 1e-6
    placed, _ = materialize(
        vectors.where(usable).mapInArrow(_place(axes, reach), "vec_id bigint, vector binary, cell array<int>")
               .withColumn("digest", F.sha2("vector", 256)), "placed-vectors")
    # One vector stands for all that equal it.
    classes, _ = materialize(
        placed.groupBy("digest").agg(F.min("vec_id").alias("vec_id"), F.count_distinct("vec_id").alias("copies"),
                                     F.min("cell").alias("cell")), "equal-vectors")
    different = (placed.select("digest", "vec_id", "vector").join(classes, ["digest", "vec_id"])
                       .dropDuplicates(["digest", "vec_id"]))
    tiles_of = classes.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / TILE_VECTORS).alias("tiles"))
    tiles, _ = materialize(
        different.join(tiles_of, "cell").withColumn("part", F.pmod(F.xxhash64("vec_id"), "tiles"))
                 .groupBy("cell", "part").agg(F.collect_list(F.struct("vec_id", "copies", "vector")).alias("members")),
        "vector-tiles")
    places = tiles.select("cell", "part")
    around = F.array(*[F.array(*[F.element_at("cell", d + 1) + step for d, step in enumerate(steps)])
                       for steps in product((-1, 0, 1), repeat=GRID_DIMENSIONS)])
    pairs = (places.select(F.col("cell").alias("cell_a"), F.col("part").alias("part_a"),
                           F.explode(around).alias("cell"))
                   .join(places, "cell")
                   .where(F.struct("cell_a", "part_a") <= F.struct(F.col("cell").alias("cell_a"),
                                                                   F.col("part").alias("part_a"))))
    left = tiles.select(F.col("cell").alias("cell_a"), F.col("part").alias("part_a"), F.col("members").alias("left"))
    work = (pairs.join(left, ["cell_a", "part_a"]).join(tiles, ["cell", "part"])
                 .select(F.expr("cell = cell_a AND part = part_a").alias("same"), "left", "members"))
    # One pair of tiles is megabytes, so a batch holds a single one.
    with sql_conf(vectors.sparkSession, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        found, _ = materialize(work.mapInArrow(_compare(axes, threshold), "vec_id bigint, n_links bigint, root bigint"),
                               "vector-links")
    components = connected_components(found.select("vec_id", "root"))
    counts = found.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    linked = (classes.join(counts, "vec_id", "left")
                     .join(components.withColumnRenamed("node", "vec_id"), "vec_id", "left")
                     .select("digest", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                             F.coalesce("component", "vec_id").alias("component_id")))
    alone = vectors.where(~usable).select("vec_id", F.lit(0).cast("bigint").alias("n_links"),
                                          F.col("vec_id").alias("component_id"))
    return (placed.select("vec_id", "digest").join(linked, "digest").drop("digest").unionByName(alone)
                  .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def near_duplicate_embeddings_job(spark: SparkSession, root: str) -> DataFrame:
    """Links, components and the vectors that stay, over the whole embedding table."""
    return near_duplicate_vectors(corpus_table(spark, root, "embeddings"))
