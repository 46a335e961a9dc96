"""Rearranging documents so that a model learns to fill in a missing middle.

A text is cut into units (a word with the white space before it), and two of the places
between units part it into prefix, middle and suffix.  The middle is moved to the end,
each part behind a mark that names it.  Some texts stay plain, so that the model keeps
reading from start to end as well.

A batch is transformed as a whole by Arrow: units are split into lists, flattened with the
number of their document, numbered, dealt to the three parts, and joined again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.shingle_join import parts
from marquee.llm.tables import corpus_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKS = f"{PREFIX}|{SUFFIX}|{MIDDLE}"
# The parts in the order of each form.
PLAIN, SUFFIX_FIRST, PREFIX_FIRST = "plain", "spm", "psm"
# Percentage of texts that are rearranged, and of those the ones that begin with the suffix.
REARRANGED, WITH_SUFFIX_FIRST = 50, 80

_WORD = rb"[^\x20\x09-\x0D]+"
# No UTF-8 text holds this byte.
_END = b"\xff"


def draws(key: Column, seed: int) -> Column:
    """Four random 32-bit numbers that depend on ``key`` and ``seed`` alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return F.array(*[F.conv(F.substring(digest, 8 * n + 1, 8), 16, 10).cast("bigint") for n in range(4)])


def _units(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All units of binary ``texts`` in order, and the number of the text each is from."""
    lists = pc.split_pattern(pc.replace_substring_regex(texts, _WORD, b"\\0" + _END), _END)
    units, parents = pc.list_flatten(lists), pc.list_parent_indices(lists)
    # What follows the last word of a text is empty unless it ends in white space.
    filled = pc.greater(pc.binary_length(units), 0)
    return units.filter(filled), parents.filter(filled).to_numpy()


def rearrange(texts: pa.Array, numbers: np.ndarray, rearranged: int = REARRANGED,
              suffix_first: int = WITH_SUFFIX_FIRST) -> dict[str, pa.Array]:
    """n (units), form, prefix_chars, middle_chars and output of each of ``texts`` (large_binary).

    ``numbers`` has a row of four random numbers for each text: two for the places of the
    cuts, one for whether it is rearranged, and one for the order of the parts.
    """
    units, parents = _units(texts)
    n = np.bincount(parents, minlength=len(texts))
    ordinals = np.arange(len(units)) - np.repeat(np.cumsum(n) - n, n)
    cuts = np.sort(numbers[:, :2] % (n + 1)[:, None], axis=1)
    part = (ordinals >= cuts[parents, 0]).astype(int) + (ordinals >= cuts[parents, 1])

    marks = [pa.scalar(mark.encode(), pa.large_binary()) for mark in (PREFIX, SUFFIX, MIDDLE, "")]

    def joined(number: int) -> pa.Array:
        mine = part == number
        ends = np.cumsum(np.bincount(parents[mine], minlength=len(texts)))
        lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), units.filter(pa.array(mine)))
        return pc.binary_join(lists, marks[3])

    prefix, middle, suffix = map(joined, range(3))
    orders = [pc.binary_join_element_wise(marks[1], suffix, marks[0], prefix, marks[2], middle, marks[3]),
              pc.binary_join_element_wise(marks[0], prefix, marks[1], suffix, marks[2], middle, marks[3])]
    marked = pc.match_substring_regex(texts, MARKS.encode()).to_numpy(zero_copy_only=False)
    plain = (n == 0) | marked | (numbers[:, 2] % 100 >= rearranged)
    form = np.where(plain, 0, np.where(numbers[:, 3] % 100 < suffix_first, 1, 2))
    lengths = [pc.if_else(pa.array(plain), None, pc.utf8_length(text.cast(pa.large_string())).cast(pa.int64()))
               for text in (prefix, middle)]
    return {"n": pa.array(n, pa.int64()),
            "form": pa.array([PLAIN, SUFFIX_FIRST, PREFIX_FIRST]).take(pa.array(form)),
            "prefix_chars": lengths[0], "middle_chars": lengths[1],
            "output": pc.choose(pa.array(form), texts, *orders).cast(pa.string())}


def fill_in_middle(docs: DataFrame, seed: int = 42, rearranged: int = REARRANGED,
                   suffix_first: int = WITH_SUFFIX_FIRST) -> DataFrame:
    """Training text of each document: doc_id, n, form, prefix_chars, middle_chars, output.

    ``n`` is the number of units; the lengths are in code points and null for plain texts.
    Texts that are empty, null (which counts as empty) or hold a mark themselves stay plain,
    white space alone is one unit.  The draw depends on ``seed`` and doc_id, so reruns agree
    and rows that repeat a doc_id are cut by the same numbers.  Other columns are ignored;
    an empty table gives no rows.
    """
    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches):
            numbers = part.column(2).flatten().to_numpy().reshape(-1, 4)
            columns = rearrange(part.column(1).cast(pa.large_binary()), numbers, rearranged, suffix_first)
            yield pa.RecordBatch.from_pydict({"doc_id": part.column(0), **columns})

    return docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"),
                       draws(F.col("doc_id"), seed).alias("numbers")).mapInArrow(
        transform, "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string")


def restored_text(output: Column, form: Column) -> Column:
    """The document that ``output`` was made from."""
    piece = F.split(output, MARKS)
    return (F.when(form == PREFIX_FIRST, F.concat(piece[1], piece[3], piece[2]))
             .when(form == SUFFIX_FIRST, F.concat(piece[2], piece[3], piece[1])).otherwise(output))


def infilling_job(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's training text, and of the document rebuilt from it."""
    made = fill_in_middle(corpus_table(spark, root, "documents"))
    restored = restored_text(F.col("output"), F.col("form"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"))
