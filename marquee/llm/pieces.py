"""Subword encoding that keeps the place of every piece in the original text.

A SentencePiece model first rewrites the text by its compiled character map, always
taking the longest entry that matches, and then merges pieces of the result.  The rewrite
is repeated here with a record of which original byte each rewritten byte comes from, so
each piece can be traced to the bytes of the document it stands for.  Ids come from the
sentencepiece library and equal its own.

Pieces never reach over the start of a word when no entry of the vocabulary does.  Then
words are encoded once and remembered, which spares most of the work on long corpora.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.tables import corpus_table, vocabulary

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
_SPACE_BYTES = SPACE.encode()
# A word with the spaces before it, or the spaces at the end of the text.
_WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
# Words remembered by one task, which bounds its memory.
REMEMBERED_WORDS = 100_000


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and values of a serialised protocol buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        field, kind = divmod(number(), 8)
        if kind == 0:
            yield field, number()
            continue
        size = {1: 8, 2: None, 5: 4}[kind]
        size = number() if size is None else size
        yield field, message[at:at + size]
        at += size


class Normalizer:
    """A model's rewriting of text, with the original place of every byte it returns."""

    def __init__(self, model: bytes):
        # Field 3 of a model is its normalizer: 2 the compiled map, 3 to 5 its switches.
        spec = dict(_fields(dict(_fields(model)).get(3, b"")))
        self.dummy_prefix = bool(spec.get(3, 1))
        self.trim_spaces = bool(spec.get(4, 1))
        self.escape_spaces = bool(spec.get(5, 1))
        compiled = spec.get(2, b"")
        self.units = self.strings = None
        if compiled:
            # The map holds the size of a double-array trie, the trie and the replacements.
            size = int.from_bytes(compiled[:4], "little")
            self.units = np.frombuffer(compiled[4:4 + size], dtype="<u4").tolist()
            self.strings = compiled[4 + size:]

    def _longest(self, data: bytes, at: int) -> tuple[int, bytes]:
        """Length of the longest map entry at ``at`` and its replacement; length 0 for none."""
        found, place = 0, 0
        target = 0
        unit = self.units[0]
        place ^= (unit >> 10) << ((unit & 512) >> 6)
        for length in range(1, len(data) - at + 1):
            byte = data[at + length - 1]
            place ^= byte
            unit = self.units[place]
            if unit & 0x800000FF != byte:
                break
            place ^= (unit >> 10) << ((unit & 512) >> 6)
            if unit >> 8 & 1:
                found, target = length, self.units[place] & 0x7FFFFFFF
        return found, self.strings[target:self.strings.index(b"\0", target)] if found else b""

    def _rewrite(self, data: bytes) -> tuple[bytes, np.ndarray]:
        """Apply the map; without one, or where nothing matches, characters stay as they are."""
        if self.units is None:
            return data, np.arange(len(data) + 1)
        out, places, at = [], [], 0
        while at < len(data):
            length, text = self._longest(data, at)
            if not length:
                length = 1 + sum(data[at] >= first for first in (0xC0, 0xE0, 0xF0))
                text = data[at:at + length]
            out.append(text)
            places.extend([at] * len(text))
            at += length
        return b"".join(out), np.array([*places, len(data)])

    def normalize(self, data: bytes) -> tuple[bytes, np.ndarray]:
        """The rewritten bytes, and the original offset of each with the end appended."""
        text, places = self._rewrite(data)
        if self.trim_spaces:
            values = np.frombuffer(text, dtype=np.uint8)
            space = values == 32
            keep = ~(space & np.concatenate([[True], space[:-1]])) if len(values) else space
            if keep.any() and space[np.flatnonzero(keep)[-1]]:
                keep[np.flatnonzero(keep)[-1]] = False
            text, places = values[keep].tobytes(), np.append(places[:-1][keep], places[-1])
        if not text:
            return b"", places[-1:]
        if self.dummy_prefix:
            text, places = b" " + text, np.concatenate([places[:1], places])
        if self.escape_spaces:
            widths = np.where(np.frombuffer(text, dtype=np.uint8) == 32, len(_SPACE_BYTES), 1)
            text, places = text.replace(b" ", _SPACE_BYTES), np.append(np.repeat(places[:-1], widths), places[-1])
        return text, places


class PieceEncoder:
    """Encodes texts as the sentencepiece library does and locates every piece."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.normalizer = Normalizer(model)
        ids = range(self.library.get_piece_size())
        pieces = [self.library.id_to_piece(i) for i in ids]
        self.widths = np.array([1 if self.library.is_byte(i) else 0 if self.library.is_control(i)
                                else len(piece.encode()) for i, piece in zip(ids, pieces)])
        self.by_word = (self.normalizer.units is None and self.normalizer.dummy_prefix
                        and self.normalizer.escape_spaces and not self.normalizer.trim_spaces
                        and self.library.piece_to_id("<0x00>") != self.library.unk_id()
                        and not any(SPACE in piece.lstrip(SPACE) for piece in pieces))
        # Bytes of text behind a piece when each of its spaces is a plain space there.
        self.source_widths = self.widths - np.array([(len(_SPACE_BYTES) - 1) * piece.count(SPACE) for piece in pieces])
        self.single_space = self.library.piece_to_id(SPACE)
        self.words: dict[str, bytes] = {}

    def _learn(self, words: set[str]) -> None:
        """Encode and remember ``words``, all in one call of the library."""
        if len(self.words) > REMEMBERED_WORDS:
            self.words.clear()
        new = list(words)
        # The library puts the first space back in front of the word.
        for word, ids in zip(new, self.library.encode([word[1:] for word in new], num_threads=1)):
            self.words[word] = array("I", ids or [self.single_space]).tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The library's ids of each text, without begin and end, as unsigned 32-bit integers."""
        if not self.by_word:
            return [np.array(ids, dtype=np.uint32) for ids in self.library.encode(texts, num_threads=1)]
        split = [_WORDS.findall(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
        found = [list(map(self.words.get, words)) for words in split]
        gaps = [n for n, ids in enumerate(found) if None in ids]
        missing = {word for n in gaps for word, ids in zip(split[n], found[n]) if ids is None}
        if missing:
            self._learn(missing)
            # Forgetting may have dropped words found above, so only the gaps are looked up.
            for n in gaps:
                found[n] = [ids or self.words[word] for word, ids in zip(split[n], found[n])]
        return [np.frombuffer(b"".join(ids), dtype=np.uint32) for ids in found]

    def spans(self, text: str, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First byte and end of the part of ``text`` (in UTF-8) that each piece stands for."""
        if self.by_word and SPACE not in text:
            # The text is kept as it is, behind one space that has no source.
            ends = np.cumsum(self.source_widths[ids]) - 1
            return np.concatenate([[0], ends[:-1]])[:len(ids)], ends
        widths = self.widths[ids]
        if not self.by_word and self.library.unk_id() in ids:
            widths = np.array([1 if self.library.is_byte(int(i)) else len(piece.encode()) for i, piece
                               in zip(ids, self.library.encode(text, out_type=str))])
        _, places = self.normalizer.normalize(text.encode())
        ends = np.cumsum(widths, dtype=np.int64)
        return places[ends - widths], places[ends]

    def framed(self, ids: np.ndarray) -> np.ndarray:
        """``ids`` between the model's begin and end ids."""
        first, last = self.library.bos_id(), self.library.eos_id()
        return np.concatenate([[first] * (first >= 0), ids, [last] * (last >= 0)]).astype(np.uint32)


def _small_batches(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[tuple[pa.Array, list[str]]]:
    """Ids and texts, a few rows at a time so that long texts do not pile up."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            part = batch.slice(start, rows)
            yield part.column(0), [text or "" for text in part.column(1).to_pylist()]


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """doc_id, ids, and the starts and ends of each piece as byte offsets of the text.

    ``model`` is the content of a SentencePiece model file.  Begin and end ids are not
    added.  Null and empty texts have no pieces; other columns are ignored.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(model)
        for doc_ids, texts in _small_batches(batches):
            ids = encoder.encode(texts)
            places = [encoder.spans(text, pieces) for text, pieces in zip(texts, ids)]
            yield pa.RecordBatch.from_arrays(
                [doc_ids, pa.array(ids, pa.list_(pa.int32())),
                 pa.array([start for start, _ in places], pa.list_(pa.int32())),
                 pa.array([end for _, end in places], pa.list_(pa.int32()))],
                names=["doc_id", "ids", "starts", "ends"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        encode, "doc_id bigint, ids array<int>, starts array<int>, ends array<int>")


def encoding_digests(docs: DataFrame, model: bytes) -> DataFrame:
    """Digests of each document's encoding and of the text decoded from it.

    Columns: doc_id, n_tokens and ids_sha256 (with begin and end ids, as little-endian
    unsigned 32-bit integers), decoded_sha256 (of the library's decoding) and
    located_bytes (the bytes of the text that its pieces cover).  Null texts count as empty.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(model)
        for doc_ids, texts in _small_batches(batches):
            pieces = encoder.encode(texts)
            located = []
            for text, ids in zip(texts, pieces):
                starts, ends = encoder.spans(text, ids)
                located.append(int((ends - starts).sum()))
            framed = [encoder.framed(ids) for ids in pieces]
            decoded = encoder.library.decode([ids.tolist() for ids in framed], num_threads=1)
            yield pa.RecordBatch.from_arrays(
                [doc_ids, pa.array([len(ids) for ids in framed], pa.int64()),
                 pa.array([hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest() for ids in framed]),
                 pa.array([hashlib.sha256(text.encode()).hexdigest() for text in decoded]),
                 pa.array(located, pa.int64())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "located_bytes"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        digest, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string, located_bytes bigint")


def piece_encoding_job(spark: SparkSession, root: str) -> DataFrame:
    """Encoding of every document with the 32,000-piece vocabulary."""
    return encoding_digests(corpus_table(spark, root, "documents"), vocabulary(MODEL_FILE))
