"""Byte-level subword encoding of texts of any length, by joining encoded halves.

A text is halved until its parts are short, parts are encoded by the tiktoken library, and
neighbours are joined up the tree.  Where two halves meet, ids can differ from those of the
whole text, so a window around the meeting point is encoded again.  The window grows until
it ends, on both sides, at a place where every text is split whatever surrounds it: a word
followed by white space, or a letter or digit followed by another kind of character.  No
split looks back and none of those looks ahead, so the ids outside the window are those of
the whole text.  Joining is associative, and decoding is the concatenation of decoded parts.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.shingle_join import parts
from marquee.llm.tables import corpus_table, vocabulary
from marquee.llm.token_rollup import SPLIT_PATTERN

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
# Characters (or ids) of a part that is not halved any further.
LEAF = 1024
# Characters on each side of a meeting point that are looked at first.
WINDOW = 16
# Longest window that is split by the library, whose pattern search runs out of stack on
# hundreds of thousands of spaces in a row.
LONG_WINDOW = 8192
# Places where the pattern splits every text.  Only characters are named whose kind does not
# depend on the version of Unicode; other places are windows a little larger.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ɏА-яぁ-ゖァ-ヺ一-龥"
_ALWAYS_SPLIT = re.compile(rf"(?<=\S)(?=[ \t\n\r])|(?<=[{_LETTERS}])(?=[!-@\[-`{{-~、。，！？：；])|(?<=[0-9])(?=[!-/:-~])")


class BytePairEncoder:
    """Encodes texts as the tiktoken library does with these ranks and the split pattern."""

    def __init__(self, ranks: bytes, leaf: int = LEAF, window: int = WINDOW):
        import tiktoken

        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.library, self.unsplit = (
            tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=table, special_tokens={})
            for name, pattern in (("byte pairs", SPLIT_PATTERN), ("unsplit", "(?s).+")))
        self.widths = {rank: len(token) for token, rank in table.items()}
        self.leaf, self.window = leaf, window

    def encode(self, text: str) -> list[int]:
        return self._encode(text, 0, len(text))

    def _encode(self, text: str, start: int, end: int) -> list[int]:
        if end - start <= self.leaf:
            return self.library.encode_ordinary(text[start:end])
        middle = (start + end) // 2
        return self._join(text, start, middle, end, self._encode(text, start, middle), self._encode(text, middle, end))

    def _join(self, text: str, start: int, middle: int, end: int, left: list[int], right: list[int]) -> list[int]:
        """Ids of ``text`` from ``start`` to ``end``, given those of its halves."""
        first, last = self._window(text, start, middle, end)
        if first == last:
            return left + right
        kept = len(left) - self._ids_within(reversed(left), text[first:middle])
        dropped = self._ids_within(iter(right), text[middle:last])
        return left[:kept] + self._encode_window(text[first:last]) + right[dropped:]

    def _encode_window(self, text: str) -> list[int]:
        if len(text) <= LONG_WINDOW:
            return self.library.encode_ordinary(text)
        return [i for piece in regex.findall(SPLIT_PATTERN, text) for i in self.unsplit.encode_ordinary(piece)]

    def _window(self, text: str, start: int, middle: int, end: int) -> tuple[int, int]:
        """The nearest places around ``middle`` where the text is split in any case."""
        reach = self.window
        while True:
            low, high = max(start, middle - reach), min(end, middle + reach)
            places = [low + found.start() for found in _ALWAYS_SPLIT.finditer(text[low:high])]
            first = max((place for place in places if place <= middle), default=start if low == start else None)
            last = min((place for place in places if place >= middle), default=end if high == end else None)
            if first is not None and last is not None:
                return first, last
            reach *= 2

    def _ids_within(self, ids: Iterator[int], text: str) -> int:
        """How many of ``ids`` make up the bytes of ``text``."""
        size, count = len(text.encode()), 0
        while size > 0:
            size -= self.widths[next(ids)]
            count += 1
        return count

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that ``ids`` stand for."""
        if len(ids) <= self.leaf:
            return self.library.decode_bytes(ids)
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


def encode_documents(docs: DataFrame, ranks: bytes) -> DataFrame:
    """doc_id and ids of every document; ``ranks`` is the content of a rank file.

    Null and empty texts have no ids, and special tokens are ordinary text.  Columns other
    than doc_id and text are ignored; an empty table gives no rows.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = BytePairEncoder(ranks)
        for part in parts(batches):
            ids = [encoder.encode(text or "") for text in part.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.list_(pa.int32()))], names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(encode, "doc_id bigint, ids array<int>")


def decode_digests(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """Digests of ``encoded`` (doc_id, ids): doc_id, n_tokens, ids_sha256, decoded_sha256.

    Ids are digested as little-endian unsigned 32-bit integers.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = BytePairEncoder(ranks)
        for part in parts(batches):
            ends = np.cumsum(pc.list_value_length(part.column(1)).to_numpy())
            ids = np.split(part.column(1).flatten().to_numpy().astype("<u4"), ends[:-1])
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(map(len, ids), pa.int64()),
                 pa.array([hashlib.sha256(row.tobytes()).hexdigest() for row in ids]),
                 pa.array([hashlib.sha256(encoder.decode(row.tolist())).hexdigest() for row in ids])],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return encoded.select("doc_id", "ids").mapInArrow(
        digest, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def byte_pair_encoding_job(spark: SparkSession, root: str) -> DataFrame:
    """Encoding of every document with the byte-level vocabulary for many languages."""
    ranks = vocabulary(RANKS_FILE)
    return decode_digests(encode_documents(corpus_table(spark, root, "documents"), ranks), ranks)
