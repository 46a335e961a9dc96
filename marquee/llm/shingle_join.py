"""Joining documents whose sets of word shingles largely overlap.

Two documents link when the Jaccard similarity of their distinct word shingles reaches a
threshold.  The join finds every link and never forms the pairs of a group of copies:

1.  Documents with equal sets are one class, standing for all its copies.
2.  Shingles are hashed into groups, more of them the longer the document.  Linked sets
    differ in fewer shingles than there are groups, so at least one group is the same in
    both.  Classes that share a group are gathered around the least of them.
3.  The counts of a set's shingles per group are a point in an R-tree, and the summed minima
    of two points, or of two boxes, bound the overlap of the sets.  Only points that pass the
    bound stay together, which leaves small clusters of candidates: most documents that
    merely share a passage part here, before any text is moved.
4.  The sets of a cluster are compared in the same way, and pairs that pass the bound are
    verified on the sets themselves.

Both comparisons begin with one member, the pivot.  What links to it needs no comparison
among itself, which settles groups of near copies; what is left is compared tile by tile.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.components import connected_components
from marquee.llm.tables import PRUNED_JOINS, corpus_table, parts
from marquee.session import discard, materialize, sql_conf

SHINGLE_WORDS = 5
SIMILARITY = Fraction(4, 5)
# What tells sets apart: their size and two hashes of their content.
SET_NAME = ["n_shingles", "one", "two"]
# Groups that count vectors have.
COUNT_GROUPS = 64
# Count vectors in a leaf of the R-tree.
LEAF = 32
# Shingles of the documents that one tile holds, which bounds a task's memory.
TILE_SHINGLES = 1_000_000
# Texts that are hashed together when candidates are verified.
TEXTS_AT_ONCE = 16
# Points in one tile, where only counts are compared.
TILE_POINTS = 4096
# Members of a cluster that are all compared with each other; larger clusters are compared key by key.
CLUSTER_MEMBERS = 10_000

_IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly (the finaliser of SplitMix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _word_hashes(data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in ``data`` and how many lie before each document edge.

    ``data`` holds the UTF-8 bytes of several texts, text n between edges n and n + 1.
    """
    inside = np.append(~_IS_SPACE[data], False)
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    first[edges[:-1]] |= inside[edges[:-1]]
    first[-1] = False
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.empty(0, dtype=np.uint64), np.zeros(len(edges), dtype=np.int64)
    letters = np.flatnonzero(inside)
    heads = np.searchsorted(letters, starts)
    lengths = np.diff(np.append(heads, len(letters)))
    place = np.arange(len(letters)) - np.repeat(heads, lengths)
    powers = np.cumprod(np.full(lengths.max(), BASE, dtype=np.uint64))
    values = (_LOWER[data[letters]].astype(np.uint64) + np.uint64(1)) * powers[place]
    return mix(np.add.reduceat(values, heads)), np.searchsorted(starts, edges)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a null text has none.

    Letters A to Z are lower-cased and words are runs of anything but ASCII white space.  A
    text of fewer than ``words`` words is one shingle.
    """
    texts = pa.array([(text or "").encode() for text in texts.to_pylist()], pa.large_binary())
    edges = np.frombuffer(texts.buffers()[1], dtype=np.int64)[:len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[:edges[-1]]
    hashes, counts = _word_hashes(data, edges)
    joined = np.zeros(max(0, len(hashes) - words + 1), dtype=np.uint64)
    for n in range(words):
        joined = mix(joined * BASE + hashes[n:n + len(joined)])
    for start, end in zip(counts[:-1].tolist(), counts[1:].tolist()):
        if end - start >= words:
            shingles = np.sort(joined[start:end - words + 1])
            yield shingles[np.append(True, shingles[1:] != shingles[:-1])]
        elif end > start:
            short = np.array([end - start], dtype=np.uint64)
            for n in range(start, end):
                short = mix(short * BASE + hashes[n:n + 1])
            yield short
        else:
            yield hashes[:0]


class Bounds:
    """What a similarity threshold implies for the sizes of two linked sets."""

    def __init__(self, similarity: Fraction):
        self.share = Fraction(similarity)
        self.classes = [1]

    def linked(self, common, size_a, size_b):
        """Whether sets of these sizes with so many common elements reach the threshold."""
        return common * self.share.denominator >= (size_a + size_b - common) * self.share.numerator

    def differences(self, size_a: int, size_b: int) -> int:
        """The most elements that linked sets of these sizes have outside their overlap."""
        p, q = self.share.numerator, self.share.denominator
        return (size_a + size_b) * (q - p) // (q + p)

    def _class_of(self, size: int) -> int:
        """Size classes grow by half, wide enough that linked sets are in one or in neighbours."""
        while self.classes[-1] <= size:
            self.classes.append(int(self.classes[-1] * max(1.5, 1 / self.share)) + 1)
        return int(np.searchsorted(self.classes, size, side="right"))

    def groupings(self, size: int) -> list[tuple[int, int, int]]:
        """(size class, groups, spare groups) under which a set of this size must be listed.

        A pair is compared in the class of its larger set, which for this set may be its
        own class or that of the largest set it can link to.  Linked sets agree on one group
        more than there are spare ones.
        """
        found = []
        for number in {self._class_of(size), self._class_of(size * self.share.denominator // self.share.numerator)}:
            largest = self.classes[number] - 1
            most = self.differences(largest, largest)
            if most:
                spare = 1 + most // 4
                found.append((number, most + 1 + spare, spare))
        return found


def group_keys(shingles: np.ndarray, bounds: Bounds) -> tuple[np.ndarray, list[int]]:
    """One hash for each group of a set's shingles, equal for sets that agree on the group.

    The lowest bit of a hash tells even size classes from odd ones.  For each of the two
    follows how many keys the set can spare: linked sets share more than that.

    Empty groups say little, so they are left out unless there are more than the spare ones:
    sets that agree on no more empty groups than that also agree on another group.  Sets so
    small that linked ones must be equal have no keys.
    """
    running = np.concatenate([[np.uint64(0)], np.cumsum(mix(shingles + BASE))])
    keys, spare_keys = [], [0, 0]
    for number, groups, spare in bounds.groupings(len(shingles)):
        # Shingles are sorted, so groups by value are slices.
        width = np.uint64(2 ** 64 // groups + 1)
        ends = np.searchsorted(shingles, np.arange(1, groups, dtype=np.uint64) * width)
        heads, ends = np.concatenate([[0], ends]), np.concatenate([ends, [len(shingles)]])
        labels = np.uint64(number << 40) + np.arange(groups, dtype=np.uint64)
        hashes, empty = mix(running[ends] - running[heads] + mix(labels)), heads == ends
        hashes = (hashes & ~np.uint64(1)) | np.uint64(number & 1)
        if empty.sum() <= spare:
            hashes, spare_keys[number & 1] = hashes[~empty], int(spare - empty.sum())
        keys.append(hashes)
    return (np.concatenate(keys) if keys else shingles[:0]), spare_keys


def _sketches(docs: DataFrame, words: int, similarity: Fraction) -> DataFrame:
    """doc_id, n_shingles, two hashes that name the whole set, its group keys, how many it can spare, and its counts."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounds = Bounds(similarity)
        for part in parts(batches):
            sets = list(shingle_sets(part.column(1), words))
            names = [[int(np.sum(mix(s ^ salt)).view(np.int64)) for s in sets] for salt in (BASE, ~BASE)]
            keys, spare_keys = zip(*(group_keys(s, bounds) for s in sets))
            counts = [_count_vector(s).tobytes() for s in sets]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(names[0], pa.int64()),
                 pa.array(names[1], pa.int64()), pa.array([k.view(np.int64) for k in keys], pa.list_(pa.int64())),
                 pa.array(spare_keys, pa.list_(pa.int32())), pa.array(counts, pa.binary())],
                names=["doc_id", "n_shingles", "one", "two", "keys", "spare_keys", "counts"])

    return docs.mapInArrow(sketch, "doc_id bigint, n_shingles bigint, one bigint, two bigint, keys array<bigint>, "
                                   "spare_keys array<int>, counts binary")


def _shared_keys(sketches: DataFrame) -> DataFrame:
    """The first document of each shared key (a), the documents that share it (b), and how many keys they share.

    Linked sets share more keys than either can spare, so each document leaves out as many
    of its commonest ones: the rarest key that two linked sets share is never among them.
    Those left out are mostly the keys of passages that very many documents hold.
    """
    users, commonest = Window.partitionBy("key"), Window.partitionBy("doc_id", "half")
    # Keys make up most of what is shuffled, so they travel with nothing but their document.
    keys = sketches.select("doc_id", F.explode("keys").alias("key"))
    shared = (keys.withColumns({"a": F.min("doc_id").over(users), "users": F.count(F.lit(1)).over(users)})
                  .where("users > 1").groupBy("doc_id", F.expr("int(key & 1)").alias("half"), "users", "a")
                  .agg(F.count(F.lit(1)).alias("shared"))
                  .withColumn("so_far", F.sum("shared").over(commonest.orderBy(F.desc("users"), F.desc("a")))))
    return (shared.join(sketches.select("doc_id", "spare_keys"), "doc_id").where("so_far > get(spare_keys, half)")
                  .groupBy("a", F.col("doc_id").alias("b")).agg(F.sum("shared").alias("shared")))


def _without_chains(clusters: DataFrame, around: DataFrame) -> DataFrame:
    """``clusters`` (doc_id, cluster) with large ones replaced by the members ``around`` each first holder of a key.

    In a large corpus chance agreements chain most sets that are at all alike into one
    cluster, and comparing it whole takes the square of the corpus.  Sets that share a key
    are around the same holder, so they still meet.
    """
    large = clusters.groupBy("cluster").count().where(F.col("count") > CLUSTER_MEMBERS)
    holders = clusters.join(large, "cluster", "left_semi").select(F.col("doc_id").alias("cluster"))
    return (clusters.join(large, "cluster", "left_anti").select("doc_id", "cluster")
                    .unionByName(around.join(holders, "cluster", "left_semi").select("doc_id", "cluster")))


def _count_vector(shingles: np.ndarray) -> np.ndarray:
    return np.bincount((shingles >> np.uint64(58)).astype(np.int64), minlength=COUNT_GROUPS).astype(np.uint32)


def _common(one: np.ndarray, two: np.ndarray) -> int:
    """Elements that two sorted sets share."""
    if len(one) > len(two):
        one, two = two, one
    at = np.searchsorted(two, one)
    return int(np.count_nonzero(two[np.minimum(at, len(two) - 1)] == one))


# Turns texts into sorted distinct hashes.
ToSets = Callable[[pa.Array], Iterator[np.ndarray]]


class Points:
    """Count vectors, read from their bytes or made from the shingle sets of texts.

    With ``to_sets`` the contents are texts, and pairs that pass the bound are verified on
    their sets.
    """

    def __init__(self, contents: pa.Array, to_sets: ToSets | None, bounds: Bounds):
        self.bounds = bounds
        # Hashing takes many times the memory of a text, so it is done for a few at a time.
        self.sets = [s for start in range(0, len(contents), TEXTS_AT_ONCE)
                     for s in to_sets(contents.slice(start, TEXTS_AT_ONCE))] if to_sets else None
        self.counts = np.stack([_count_vector(s) for s in self.sets] if to_sets else
                               [np.frombuffer(data, dtype=np.uint32) for data in contents.to_pylist()])
        self.sizes = self.counts.sum(axis=1).astype(np.int64)

    def linked(self, one: int, others: Points, two: int) -> bool:
        """Whether two points whose counts pass the bound link."""
        return self.sets is None or bool(self.bounds.linked(
            _common(self.sets[one], others.sets[two]), len(self.sets[one]), len(others.sets[two])))


class CountTree:
    """Packed R-tree over count vectors."""

    def __init__(self, points: Points):
        self.bounds = points.bounds
        # Neighbours in size, then in the first counts, share a leaf.
        self.order = np.lexsort((points.counts[:, 1], points.counts[:, 0], points.sizes))
        self.counts, self.sizes = points.counts[self.order], points.sizes[self.order]
        heads = np.arange(0, len(self.order), LEAF)
        self.box = np.maximum.reduceat(self.counts, heads)
        self.least, self.most = self.sizes[heads], np.maximum.reduceat(self.sizes, heads)

    def search(self, counts: np.ndarray, size: int) -> np.ndarray:
        """Points that may link to one with these counts: those whose bounds on the overlap suffice."""
        # Sets of too different sizes cannot link, and leaves are in order of size.
        first = np.searchsorted(self.most, int(size * self.bounds.share))
        last = np.searchsorted(self.least, int(size / self.bounds.share) + 1, side="right")
        most = np.minimum(self.box[first:last], counts).sum(axis=1).astype(np.int64)
        leaves = first + np.flatnonzero(self.bounds.linked(most, self.least[first:last], size))
        points = (leaves[:, None] * LEAF + np.arange(LEAF)).ravel()
        points = points[points < len(self.order)]
        most = np.minimum(self.counts[points], counts).sum(axis=1).astype(np.int64)
        return self.order[points[self.bounds.linked(most, self.sizes[points], size)]]


def linking_pairs(points: Points, sides: np.ndarray) -> list[tuple[int, int]]:
    """Links that join what is connected between two sides, or within one if there is one side.

    Pairs already connected by the links found are not compared again.
    """
    tree = CountTree(points)
    label = np.arange(len(sides))
    two_sided = sides.min() != sides.max()
    links = []
    for n, size in enumerate(points.sizes.tolist()):
        if two_sided and sides[n]:
            continue
        near = tree.search(points.counts[n], size)
        near = near[sides[near] == 1] if two_sided else near[near > n]
        while len(near := near[label[near] != label[n]]):
            other, near = near[0], near[1:]
            if points.linked(n, points, other):
                links.append((n, int(other)))
                label[label == label[other]] = label[n]
    return links


def _links(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([a for a, _ in pairs], pa.int64()),
                                       pa.array([b for _, b in pairs], pa.int64())], names=["a", "b"])


def _compare_tiles(similarity: Fraction, to_sets: ToSets | None):
    """Links within each unit of work; rows arrive sorted by unit."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounds = Bounds(similarity)
        unit, rows = None, []

        def finish() -> list[tuple[int, int]]:
            points = Points(pa.array([data for _, _, data in rows]), to_sets, bounds)
            pairs = linking_pairs(points, np.array([side for _, side, _ in rows]))
            return [(rows[a][0], rows[b][0]) for a, b in pairs]

        for part in parts(batches):
            found = []
            columns = [part.column(n).to_pylist() for n in range(6)]
            for *key, doc_id, side, data in zip(*columns):
                if key != unit:
                    found += finish() if rows else []
                    unit, rows = key, []
                rows.append((doc_id, side, data))
            yield _links(found)
        if rows:
            yield _links(finish())

    return compare


def _compare_with_pivot(similarity: Fraction, to_sets: ToSets | None):
    """Whether each document links to the pivot of its cluster, and its share of a tile."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounds = Bounds(similarity)
        for part in parts(batches):
            members = Points(part.column(3), to_sets, bounds)
            _, first, which = np.unique(part.column(2).to_numpy(), return_index=True, return_inverse=True)
            pivots = Points(part.column(4).take(pa.array(first)), to_sets, bounds)
            most = np.minimum(members.counts, pivots.counts[which]).sum(axis=1).astype(np.int64)
            linked = bounds.linked(most, members.sizes, pivots.sizes[which])
            for n in np.flatnonzero(linked).tolist():
                linked[n] = members.linked(n, pivots, which[n])
            shares = members.sizes / TILE_SHINGLES if to_sets else np.full(len(linked), 1 / TILE_POINTS)
            yield pa.RecordBatch.from_arrays(
                [*(part.column(n) for n in range(3)), pa.array(linked, pa.bool_()), pa.array(shares)],
                names=["cluster", "doc_id", "pivot", "linked", "tile_share"])

    return compare


def _tiles(compared: DataFrame) -> DataFrame:
    """The tile comparisons that each document takes part in: cluster, doc_id, low, high, side.

    Documents that link to their pivot (joined) are connected already, so they are only
    compared with those that do not (open).
    """
    others = compared.where("doc_id <> pivot")
    tiles = "cast(ceil(coalesce(sum(tile_share) FILTER (WHERE {}), 0)) AS int)"
    counts = others.groupBy("cluster").agg(F.expr(tiles.format("NOT linked")).alias("open"),
                                           F.expr(tiles.format("linked")).alias("joined"),
                                           F.count(F.lit(1)).alias("documents"))
    work = others.join(counts.where("open > 0 AND documents > 1"), "cluster")
    spread = F.pmod(F.xxhash64("doc_id"), F.when(F.col("linked"), F.col("joined")).otherwise(F.col("open")))
    mine = (F.when(F.col("linked"), F.col("open")).otherwise(0) + spread).cast("int")
    partners = F.sequence(F.lit(0), F.col("open") - 1 + F.when(F.col("linked"), 0).otherwise(F.col("joined")))
    return (work.select("cluster", "doc_id", mine.alias("mine"), F.explode(partners).alias("partner"))
                .select("cluster", F.least("mine", "partner").alias("low"), F.greatest("mine", "partner").alias("high"),
                        "doc_id", F.expr("int(mine > partner)").alias("side")))


def _components_within(members: DataFrame, pivots: DataFrame, similarity: Fraction,
                       to_sets: ToSets | None = None) -> DataFrame:
    """Connected components (node, component) of the links between members of the same cluster.

    ``members`` has cluster, doc_id and content, which is a text with ``to_sets`` and else a
    count vector; ``pivots`` has cluster and pivot.
    """
    spark = members.sparkSession
    members, members_path = materialize(members, "cluster-members")
    pivot_contents, pivots_path = materialize(
        members.join(pivots.withColumnRenamed("pivot", "doc_id"), ["cluster", "doc_id"])
               .select("cluster", F.col("doc_id").alias("pivot"), F.col("content").alias("pivot_content"))
               .dropDuplicates(["cluster"]), "pivots")
    compared, compared_path = materialize(
        members.join(pivot_contents, "cluster").select("cluster", "doc_id", "pivot", "content", "pivot_content")
               .mapInArrow(_compare_with_pivot(similarity, to_sets),
                           "cluster bigint, doc_id bigint, pivot bigint, linked boolean, tile_share double"),
        "compared")
    units = (_tiles(compared).join(members, ["cluster", "doc_id"])
             .select("cluster", "low", "high", "doc_id", "side", "content"))
    links = (units.repartition("cluster", "low", "high").sortWithinPartitions("cluster", "low", "high", "doc_id")
                  .mapInArrow(_compare_tiles(similarity, to_sets), "a bigint, b bigint"))
    components = connected_components(links.unionByName(
        compared.where("linked").select(F.col("pivot").alias("a"), F.col("doc_id").alias("b"))))
    # The components are a table of their own, so nothing reads these any more.
    for path in (members_path, pivots_path, compared_path):
        discard(spark, path)
    return components


def linked_components(sketches: DataFrame, similarity: Fraction,
                      fetch: Callable[[DataFrame], DataFrame], to_sets: ToSets) -> DataFrame:
    """Classes of equal sets with the least member that links lead to: their names and component_id.

    ``sketches`` has doc_id, the columns of SET_NAME, keys and spare_keys: of keys with
    either lowest bit, linked sets share more than one of them can spare.  If there are counts
    too, candidates are parted by them before texts are read.
    ``fetch`` adds the text to a table of cluster and doc_id, and links are verified on the
    sets that ``to_sets`` makes of it.
    """
    spark = sketches.sparkSession
    classes, _ = materialize(sketches.where("n_shingles > 0").groupBy(*SET_NAME)
                                     .agg(F.min("doc_id").alias("class_id")), "shingle-classes")
    shared, shared_path = materialize(_shared_keys(
        sketches.join(classes.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi")), "shared-groups")
    around = shared.select(F.col("a").alias("cluster"), F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    if "counts" in sketches.columns:
        candidates = _components_within(
            around.join(sketches.select("doc_id", F.col("counts").alias("content")), "doc_id")
                  .select("cluster", "doc_id", "content"),
            shared.select(F.col("a").alias("cluster"), F.col("a").alias("pivot")).distinct(), similarity)
    else:
        candidates = connected_components(shared.select("a", "b"))
    clusters, clusters_path = materialize(
        candidates.select(F.col("node").alias("doc_id"), F.col("component").alias("cluster")), "clusters")
    if "counts" not in sketches.columns:
        chained_path = clusters_path
        clusters, clusters_path = materialize(_without_chains(clusters, around), "clusters")
        discard(spark, chained_path)

    pivots = (shared.groupBy(F.col("b").alias("doc_id")).agg(F.sum("shared").alias("shared"))
                    .join(clusters, "doc_id").groupBy("cluster")
                    .agg(F.max_by("doc_id", F.struct("shared", "doc_id")).alias("pivot")))
    # The condition always holds; Spark makes its filter for the join from filtered tables only.
    with sql_conf(spark, PRUNED_JOINS):
        linked = _components_within(
            fetch(clusters.where("cluster <= doc_id")).select("cluster", "doc_id", F.col("text").alias("content")),
            pivots, similarity, to_sets)
    for path in (shared_path, clusters_path):
        discard(spark, path)
    return classes.join(linked, F.col("class_id") == F.col("node"), "left").select(
        *SET_NAME, F.coalesce("component", "class_id").alias("component_id"))


def similarity_components(docs: DataFrame, words: int = SHINGLE_WORDS,
                          similarity: Fraction = SIMILARITY) -> DataFrame:
    """Groups of documents connected by links: doc_id, n_shingles, component_id.

    ``component_id`` is the least doc_id that links lead to, the document itself included.
    Null and empty texts, and those of white space alone, have no shingles and link with
    nothing.  Repeated rows are copies of each other.  Columns other than doc_id and text
    are ignored, and an empty table gives no rows.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    sketches, _ = materialize(_sketches(docs, words, similarity), "sketches")
    components = linked_components(sketches, similarity, lambda clusters: docs.join(clusters, "doc_id"),
                                   lambda texts: shingle_sets(texts, words))
    return (sketches.drop("keys", "spare_keys", "counts").join(components, SET_NAME, "left")
                    .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def similar_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Documents that share nine tenths of their three-word shingles, in connected groups."""
    return similarity_components(corpus_table(spark, root, "documents"), words=3, similarity=Fraction(9, 10))
