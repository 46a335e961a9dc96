"""Byte-level encoding against the library, and rearranged texts against a plain version."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from marquee.llm import byte_pairs, infilling
from marquee.llm.tables import vocabulary

DOCS = "doc_id long, text string, ids string, n string, form string"
# Texts of characters that the split pattern treats in different ways.
ALPHABETS = [" 'srevldmtLL", "ab 12,.'\n\t　", "日本。、 ー語a1'\x1c\x85​", "aA1'=- \r\n\xa0é́й😀"]


def docs(spark, texts):
    return spark.createDataFrame([(n, text, "x", "x", "x") for n, text in enumerate(texts)], DOCS)


def drawn_texts(count, seed=0):
    draw = random.Random(seed)
    return ["".join(draw.choice(letters) for _ in range(draw.randrange(14)))
            for letters in (draw.choice(ALPHABETS) for _ in range(count))]


@pytest.mark.parametrize("leaf, window, long", [(1, 1, 8192), (2, 1, 0), (5, 3, 8192)])
def test_joined_halves_equal_the_library(monkeypatch, leaf, window, long):
    monkeypatch.setattr(byte_pairs, "LONG_WINDOW", long)
    encoder = byte_pairs.BytePairEncoder(vocabulary(byte_pairs.RANKS_FILE), leaf, window)
    for text in drawn_texts(5000):
        ids = encoder.encode(text)
        assert ids == encoder.library.encode_ordinary(text), text
        assert encoder.decode(ids).decode() == text


@pytest.mark.parametrize("text", ["a" * 200_000, "日" * 50_000, " " * 600_000 + "a", "'re" * 50_000, "word " * 50_000],
                         ids=["letters", "no spaces", "spaces", "contractions", "words"])
def test_very_long_texts(text):
    encoder = byte_pairs.BytePairEncoder(vocabulary(byte_pairs.RANKS_FILE))
    ids = encoder.encode(text)
    assert encoder.decode(ids).decode() == text
    if " " * 9 not in text:
        assert ids == encoder.library.encode_ordinary(text)


def test_encoded_documents(spark):
    ranks = vocabulary(byte_pairs.RANKS_FILE)
    encoded = byte_pairs.encode_documents(docs(spark, ["Hi there", None, "", "Hi there", "<|endoftext|>"]), ranks)
    rows = byte_pairs.decode_digests(encoded, ranks).orderBy("doc_id").collect()
    assert [r.n_tokens for r in rows][:4] == [2, 0, 0, 2] and rows[4].n_tokens > 1
    assert [r.decoded_sha256 for r in rows] == [hashlib.sha256(t).hexdigest() for t in (
        b"Hi there", b"", b"", b"Hi there", b"<|endoftext|>")]
    assert byte_pairs.encode_documents(docs(spark, []), ranks).isEmpty()


def plain_rearranged(doc_id, text, rearranged=50):
    """n, form, lengths of prefix and middle, and output, one text at a time."""
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    one, two, three, four = (int(digest[at:at + 8], 16) for at in range(0, 32, 8))
    n = len(units)
    low, high = sorted((one % (n + 1), two % (n + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:low], units[low:high], units[high:]))
    if not text or re.search("<[PSM]>", text) or three % 100 >= rearranged:
        return n, "plain", None, None, text
    form = "spm" if four % 100 < 80 else "psm"
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return n, form, len(prefix), len(middle), output


def test_rearranged_texts_match_and_come_back(spark):
    texts = [*drawn_texts(600, 1), "a <P> b", "c <M", "  ", " x \n\n", "\x00 \x00", None, "", "many words " * 20_000, "y" * 300_000]
    made = infilling.fill_in_middle(docs(spark, texts))
    restored = infilling.restored_text(made["output"], made["form"])
    rows = made.withColumn("restored", restored).orderBy("doc_id").collect()
    assert [r.restored for r in rows] == [text or "" for text in texts]
    assert [(r.n, r.form, r.prefix_chars, r.middle_chars, r.output) for r in rows] == [
        plain_rearranged(n, text or "") for n, text in enumerate(texts)]
    assert {r.form for r in rows} == {"plain", "spm", "psm"}
    assert infilling.fill_in_middle(docs(spark, [])).isEmpty()
    assert {r.form for r in infilling.fill_in_middle(docs(spark, texts[:50]), rearranged=0).collect()} == {"plain"}
