"""Every operator on small tables made up for the tests, against brute force or known answers."""

from __future__ import annotations

import os
import random
from collections import Counter
from fractions import Fraction
from glob import glob

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm import (chat, embedding_dedup, exact_dedup, fuzzy_lines, mixing, pieces, quality, shingle_join,
                         surrogates, token_rollup)
from marquee.llm.components import connected_components, forest
from marquee.llm.tables import vocabulary

DOCS = "doc_id long, text string, source string, lang string, label string, copies int"


def corpus(spark, texts):
    """Documents with columns whose names the operators use themselves."""
    return spark.createDataFrame([(n, text, f"s{n % 3}" if n % 5 else None, "en", "x", 9)
                                  for n, text in enumerate(texts)], DOCS)


def grouped(links, count):
    child, root = forest(*(np.array(side, dtype=np.int64) for side in zip(*links))) if links else ([], [])
    return {**{n: n for n in range(count)}, **dict(zip(map(int, child), map(int, root)))}


def test_token_rollup_follows_signed_changes_once(spark, tmp_path):
    kinds = "source string, lang string, tokenizer string, kind string, n_tokens long, old_n_tokens long"
    first = spark.createDataFrame([("a", "en", "v", "insert", 10, None), ("a", "en", "v", "insert", 5, None),
                                   (None, None, "v", "insert", 7, None)], kinds)
    second = spark.createDataFrame([("a", "en", "v", "revise", 4, 10), (None, None, "v", "delete", 7, None)], kinds)
    store = str(tmp_path)
    assert token_rollup.commit_batch(store, "1", first) and token_rollup.commit_batch(store, "2", second)
    assert not token_rollup.commit_batch(store, "2", second)
    assert [tuple(r) for r in token_rollup.rollup_totals(spark, store).collect()] == [("a", "en", "v", 2, 9)]


def test_tokens_are_counted(spark):
    counted = token_rollup.count_tokens(corpus(spark, ["Hello world", None, ""]), vocabulary(token_rollup.RANKS_FILE))
    assert [r.n_tokens for r in counted.orderBy("doc_id").collect()] == [2, 0, 0]


@pytest.mark.parametrize("digest", [exact_dedup.sha256_hex, lambda text: F.substring(F.sha2(text, 256), 1, 1)])
def test_exact_copies_even_if_digests_collide(spark, tmp_path, digest):
    texts = [f"text {n % 25}" for n in range(60)] + [None, "", None]
    corpus(spark, texts).write.parquet(f"{tmp_path}/docs")
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept)
           for r in exact_dedup.deduplicate(spark, f"{tmp_path}/docs", digest=digest).collect()}
    plain = [text or "" for text in texts]
    last, sizes = {text: n for n, text in enumerate(plain)}, Counter(plain)
    assert got == {n: (last[text], sizes[text], last[text] == n) for n, text in enumerate(plain)}


def test_no_state_stays_open_after_the_stream(spark, tmp_path):
    corpus(spark, ["same", "same", "other"]).write.parquet(f"{tmp_path}/docs")
    utils, conf = spark._jvm.org.apache.spark.util.Utils, spark.sparkContext._jsc.sc().conf()
    open_state = lambda: set(glob(f"{utils.getLocalDir(conf)}/**/*StateStoreId*", recursive=True))
    before, state = open_state(), f"{tmp_path}/state"
    exact_dedup.update_state(spark, f"{tmp_path}/docs", spark.read.parquet(f"{tmp_path}/docs").schema, state)
    assert exact_dedup.read_state(spark, state).count() == 2
    exact_dedup.update_state(spark, f"{tmp_path}/docs", spark.read.parquet(f"{tmp_path}/docs").schema, state)
    assert open_state() <= before


def test_one_of_repeated_rows_stays(spark, tmp_path):
    corpus(spark, ["same"]).unionByName(corpus(spark, ["same"])).write.parquet(f"{tmp_path}/docs")
    assert exact_dedup.without_exact_duplicates(spark.read.parquet(f"{tmp_path}/docs")).count() == 1


def test_a_table_in_a_single_file_beside_others(spark, tmp_path):
    corpus(spark, ["same", "same", "other"]).coalesce(1).write.parquet(f"{tmp_path}/docs")
    spark.range(3).coalesce(1).write.mode("append").parquet(f"{tmp_path}/docs")
    files = glob(f"{tmp_path}/docs/*.parquet")
    docs = next(table for table in map(spark.read.parquet, files) if "text" in table.columns)
    assert sorted(r.doc_id for r in exact_dedup.without_exact_duplicates(docs).collect()) == [1, 2]


def test_a_later_delivery_of_old_files_counts(spark, tmp_path):
    table, state = f"{tmp_path}/docs", f"{tmp_path}/state"
    docs = corpus(spark, ["same", "other", "same", "new"])
    docs.where("doc_id < 2").coalesce(1).write.parquet(table)
    assert exact_dedup.deduplicate(spark, table, state).count() == 2
    known = set(glob(f"{table}/*.parquet"))
    docs.where("doc_id >= 2").coalesce(1).write.mode("append").parquet(table)
    for file in set(glob(f"{table}/*.parquet")) - known:
        os.utime(file, (0, 0))
    rows = exact_dedup.deduplicate(spark, table, state).collect()
    assert {r.doc_id: (r.keep_id, r.group_size) for r in rows} == {0: (2, 2), 1: (1, 1), 2: (2, 2), 3: (3, 1)}


def test_components_of_a_long_chain(spark):
    order = list(range(500))
    random.Random(2).shuffle(order)
    links = [*zip(order, order[1:]), (900, 901), (902, 901), (7, 7)]
    found = connected_components(spark.createDataFrame(links, "a long, b long").repartition(8)).collect()
    assert {r.node: r.component for r in found} == {**dict.fromkeys(range(500), 0), 900: 900, 901: 900, 902: 900}


def test_similar_documents_match_brute_force(spark):
    draw = random.Random(1)
    texts = []
    passage = [f"p{n}" for n in range(60)]
    for n in range(50):
        words = [f"w{draw.randrange(900)}" for _ in range(draw.choice([1, 2, 7, 30, 120]))]
        if n >= 40:
            # Documents that share a passage are candidates, but do not link by it.
            words += passage
        for _ in range(4):
            changed = list(words)
            for _ in range(draw.choice([0, 1, 2])):
                changed[draw.randrange(len(words))] = "new"
            texts.append(" ".join(changed))
    texts += [None, "", " \t", "A b", "a\nB"]
    sets = [set() if not (w := (t or "").lower().split()) else {tuple(w)} if len(w) < 3
            else {tuple(w[i:i + 3]) for i in range(len(w) - 2)} for t in texts]
    links = [(a, b) for a in range(len(sets)) for b in range(a) if sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b])]
    result = shingle_join.similarity_components(corpus(spark, texts), 3, Fraction(9, 10)).collect()
    assert {r.doc_id: r.component_id for r in result} == grouped(links, len(texts))
    assert {r.doc_id: r.n_shingles for r in result} == {n: len(s) for n, s in enumerate(sets)}


def test_similar_lines_keep_the_first(spark):
    line = "a line of made-up text that is long enough to be compared by its characters, with many words"
    docs = corpus(spark, [f"{line}\nother\n", f"short\n{line}!\n\nother", None]).withColumnRenamed("copies", "dropped_lines")
    groups = fuzzy_lines.fuzzy_line_groups(docs)
    left = fuzzy_lines.without_repeated_lines(docs, groups).orderBy("doc_id").collect()
    assert [r.text for r in left] == [f"{line}\nother\n", "short\n", None]


def test_chained_lines_are_compared_key_by_key(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "CLUSTER_MEMBERS", 3)
    clusters = spark.createDataFrame([(n, 0) for n in range(5)] + [(7, 7), (8, 7)], "doc_id bigint, cluster bigint")
    pairs = [(n, n + k) for n in (0, 1, 2, 3, 7) for k in (0, 1)]
    around = spark.createDataFrame(pairs, "cluster bigint, doc_id bigint")
    parted = shingle_join._without_chains(clusters, around)
    assert sorted((row.cluster, row.doc_id) for row in parted.collect()) == pairs


def test_similar_lines_link_in_clusters_of_any_size(spark, monkeypatch):
    words = random.Random(5)
    line = [words.choice("abcdefghij") * 2 + words.choice("klmnop") for _ in range(60)]
    texts = []
    for n in range(30):
        line[words.randrange(60)] = f"new{n}"
        texts.append((n, " ".join(line)))
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    whole = sorted(fuzzy_lines.fuzzy_line_groups(docs).collect())
    monkeypatch.setattr(shingle_join, "CLUSTER_MEMBERS", 2)
    assert sorted(fuzzy_lines.fuzzy_line_groups(docs).collect()) == whole
    assert {row.keep_doc_id for row in whole} == {0}


def test_similar_lines_are_found_by_their_bands():
    # Lines with a few words changed; nearly all that are similar enough must share a band.
    draw = random.Random(5)
    lines = []
    for _ in range(1500):
        words = ["".join(draw.choice("abcdefghij") for _ in range(draw.randrange(3, 9))) for _ in range(draw.randrange(15, 40))]
        changed = [word if draw.random() > 0.02 else "changed" for word in words]
        lines += [" ".join(words), " ".join(changed)]
    sets = [{line[n:n + 8] for n in range(len(line) - 7)} for line in lines]
    keys = fuzzy_lines._sketch(lines)[3]
    similar = [n for n in range(0, len(lines), 2) if len(sets[n] & sets[n + 1]) >= 0.8 * len(sets[n] | sets[n + 1])]
    shared = [bool(set(keys[n]) & set(keys[n + 1])) for n in similar]
    assert len(similar) > 500 and np.mean(shared) > 0.99


def test_chat_events_fold_and_read_back(spark):
    said = r"\### user: </turn> \\ #"
    events = [(1, 0, 0, "message", "user", "Hi"), (1, 1, 1, "message", "assistant", "dr"), (1, 1, 2, "delta", "assistant", "aft"),
              (1, 2, 3, "message", "user", "dropped"), (1, 1, 4, "regenerate", "assistant", said), (1, 1, 5, "delta", "assistant", None),
              (1, 0, 6, "edit", "user", "Hello"), (1, 2, 7, "message", None, None)]
    log = spark.createDataFrame(events, "conv_id long, turn long, seq long, kind string, role string, text string")
    rendered = chat.format_conversations(log)
    text = chat.joined_texts(rendered).first().text
    assert chat.read_turns(text) == [("user", "Hello"), ("assistant", said), ("", "")]
    digest = chat.read_back(rendered).first()
    assert (digest.n_turns, digest.loss_chars, digest.formatted_chars) == (3, len(said), len(text))


def test_surrogates_are_consistent_and_distinct(spark):
    # Addresses and numbers are made up.
    texts = ["Mr John Smith, +1 (237) 555-0959, a@x.com", "Mr Smith: +1-237-555-0959 or A@X.COM", "nothing here", None]
    got = [r.text for r in surrogates.replace_entities(corpus(spark, texts), b"k").orderBy("doc_id").collect()]
    assert got[2:] == texts[2:] and not any(old in "".join(got[:2]) for old in ("Smith", "555", "x.com"))
    phones = ["".join(filter(str.isdigit, text.split(mark)[1][:18])) for text, mark in ((got[0], "+"), (got[1], "+"))]
    assert phones[0][:11] == phones[1][:11]
    values = spark.createDataFrame([("address", f"10.0.{n}.1") for n in range(50)], "kind string, value string")
    assert surrogates.redrawn_entities(values, b"k").count() == 0


def test_names_are_replaced_without_their_title_too(spark):
    # People and their address are made up.
    texts = ["Smith wrote. Mr John Smith called. Smith said that John, JOHN SMITH and Dr. Smith's friend agree.",
             "Frau Prof. Dr. Weber kam. Weber ging, Weber@example.com blieb.", "Mr He left. He came back. Smith stays."]
    got = [r.text for r in surrogates.replace_entities(corpus(spark, texts), b"k").orderBy("doc_id").collect()]
    given, family = got[0].split("Mr ")[1].split(" called")[0].split(" ")
    assert got[0] == texts[0].replace("JOHN SMITH", f"{given} {family}".upper()).replace("John", given).replace("Smith", family)
    assert "weber" not in got[1].lower() and got[1].count(got[1].split("Dr. ")[1].split(" ")[0]) == 2
    assert got[2].endswith(" left. He came back. Smith stays.") and not got[2].startswith("Mr He ")


@pytest.mark.parametrize("kind, value, mentions", [
    # Phone and social security numbers are made up, account and card numbers are the published examples of their format.
    ("phone", "2375550959", ["+12375550959", "+1 (237) 555-0959", "+1 237.555.0959", "(237) 555-0959", "237-555-0959"]),
    ("phone", "612345678", ["+33 6 12 34 56 78", "+33612345678", "+33 (0)6 12 34 56 78", "06 12 34 56 78", "0612345678"]),
    ("phone", "15112345678", ["+4915112345678", "+49 151 12345678", "+49 1511 234 5678", "0151 1234 5678", "015112345678"]),
    ("iban", "DE89370400440532013000", ["DE89370400440532013000", "DE89 3704 0044 0532 0130 00"]),
    ("iban", "ES9121000418450200051332", ["ES9121000418450200051332", "ES91 2100 0418 4502 0005 1332"]),
    ("iban", "GB29NWBK60161331926819", ["GB29NWBK60161331926819", "GB29 NWBK 6016 1331 9268 19"]),
    ("card", "4111111111111111", ["4111111111111111", "4111 1111 1111 1111", "4111-1111-1111-1111"]),
    ("social", "123456789", ["123-45-6789", "123 45 6789"]),
])
def test_numbers_are_one_entity_in_every_format(kind, value, mentions):
    made = surrogates.surrogate(b"k", kind, value)
    for mention in mentions:
        text = f"Call {mention} or 12 OTHERS."
        assert surrogates.find_entities(text) == [(5, 5 + len(mention), kind, value)], mention
        written = surrogates.write_like(mention, kind, made)
        assert "".join(filter(str.isalnum, written)).endswith(made) and len(written) == len(mention)
        assert surrogates.find_entities(text.replace(mention, written))[0][2:] == (kind, made)


def test_numbers_that_only_look_like_personal_data_stay():
    # An order number without a check digit, never issued social security numbers, times, scopes and the own machine.
    text = "Order 1234567890123456 or 1234 5678 9012 3456, 000-12-3456, 666-12-3456, at 12:30:45, std::a1, ::1"
    assert surrogates.find_entities(text) == []


def test_addresses_are_one_entity_however_they_are_shortened():
    found = surrogates.find_entities("from 2001:db8::1, or 2001:0DB8:0:0:0:0:0:1.")
    assert [entity[2:] for entity in found] == [("address6", "2001:db8::1")] * 2
    made = surrogates.surrogate(b"k", *found[0][2:])
    assert surrogates.find_entities(f"from {made}.")[0][2:] == ("address6", made)


@pytest.mark.parametrize("text, names", [
    # People are made up.
    ("John Smith called. Smith and Mary O'Brien agree; JOHN F. SMITH too.", "John Smith O'Brien Mary"),
    ("Mr 王伟 came. 感谢王伟先生,王先生好。", "王 伟"),
    ("Η Κυρία Ελένη Παπαδοπούλου ήρθε.", "Ελένη Παπαδοπούλου"),
    ("Господин Иван Петров пришёл. Петров ушёл.", "Иван Петров"),
    ("Mr 김민수 left.", "김민수"),
])
def test_names_keep_their_script(text, names):
    found = surrogates.find_entities(text)
    assert {value.lower() for *_, value in found} == set(names.lower().split())
    for _, _, kind, value in found:
        made = surrogates.surrogate(b"k", kind, value)
        assert made != value and surrogates._script(made) == surrogates._script(value)


def test_places_named_after_people_stay():
    assert surrogates.find_entities("Elizabeth Bridge and Thomas Street. Maria And Paul. Richard is here.") == []


def test_the_key_comes_from_the_environment_or_is_new(monkeypatch):
    monkeypatch.setenv(surrogates.KEY_VARIABLE, "made up")
    assert surrogates.secret_key() == b"made up"
    monkeypatch.delenv(surrogates.KEY_VARIABLE)
    assert surrogates.secret_key() != surrogates.secret_key()


def test_secrets_without_anything_to_vary_are_replaced(spark):
    # Passwords are made up: masks, a script without capitals, and one digit whose other forms are all taken.
    values = ["********", "......", "密码密码密码", "секрет", *(f"*****{n}" for n in range(10))]
    for value in values[:4]:
        assert surrogates.surrogate(b"k", "secret", value) != value
    texts = [f"password: {value}" for value in values]
    got = [r.text for r in surrogates.replace_entities(corpus(spark, texts), b"k").collect()]
    assert len(set(got)) == len(texts) and not set(got) & set(texts)


def test_access_keys_without_digits_are_found():
    # The key is made up.
    key = "AKIA" + "QWERTZUIOPASDFGH"
    assert surrogates.find_entities(f"the key {key} here") == [(8, 28, "secret", key)]


def test_mix_reaches_targets(spark):
    docs = corpus(spark, [" ".join(["w"] * (n % 9)) for n in range(600)] + [None])
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == 601 and all(0 <= r.copies <= 3 for r in rows)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.copies * r.size for r in own) - own[0].target) <= 8
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(sum(r.size for r in rows))


def test_longer_documents_have_greater_odds(spark):
    rows = mixing.mix_sources(corpus(spark, [" ".join(["w"] * (16 if n % 2 else 2)) for n in range(8000)])).collect()
    odds_ratios = []
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        whole = own[0].target // own[0].source_size
        taken = {size: np.mean([r.copies - whole for r in own if r.size == size]) for size in (2, 16)}
        if 0.05 < taken[2] and taken[16] < 0.95:
            odds_ratios.append(taken[16] / (1 - taken[16]) / (taken[2] / (1 - taken[2])))
    assert odds_ratios and all(5 < ratio < 13 for ratio in odds_ratios)


def test_pieces_equal_the_library_and_cover_the_text(spark):
    encoder = pieces.PieceEncoder(vocabulary(pieces.MODEL_FILE))
    draw = random.Random(0)
    texts = ["".join(draw.choice(" ▁ab\n\té日😀.") for _ in range(draw.randrange(30))) for _ in range(500)]
    for text, ids, want in zip(texts, encoder.encode(texts), encoder.library.encode(texts)):
        starts, ends = encoder.spans(text, ids)
        assert ids.tolist() == want and int((ends - starts).sum()) == len(text.encode())
    assert [len(r.ids) for r in pieces.encode_documents(corpus(spark, ["a b", None]), vocabulary(pieces.MODEL_FILE)).collect()] == [2, 0]


@pytest.mark.parametrize("rule", ["nmt_nfkc", "nfkc_cf"])
def test_character_maps_equal_the_library(rule):
    import sentencepiece
    library = sentencepiece.SentencePieceNormalizer(rule_name=rule)
    own, draw = pieces.Normalizer(library.serialized_model_proto()), random.Random(0)
    for _ in range(300):
        text = "".join(draw.choice("ＡＢ  ㍿ﬁ é①½　x\tΩ") for _ in range(draw.randrange(12)))
        assert own.normalize(text.encode())[0].decode() == library.normalize(text)


def test_quality_tells_junk_from_prose(spark):
    # Invented prose and invented junk.
    draw = random.Random(0)
    texts = [" ".join(draw.choice(["some", "words", "make", "a", "text."]) for _ in range(60)) if n % 2
             else "$$ || ## " * draw.randrange(5, 30) for n in range(300)] + [None]
    labels = spark.createDataFrame([(n, n % 2) for n in range(300)], "doc_id long, quality int")
    rows = quality.score_documents(corpus(spark, texts), labels).collect()
    assert len(rows) == 301 and all(0 <= r.score <= 1 for r in rows)
    assert all(r.predicted == r.doc_id % 2 for r in rows if r.held_out and r.doc_id < 300)
    assert {r.score for r in quality.score_documents(corpus(spark, texts[:3]), labels.limit(0)).collect()} == {0.5}


def test_near_vectors_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "TILE_VECTORS", 40)
    draw = np.random.default_rng(0)
    vectors = (draw.normal(size=(12, 6))[draw.integers(12, size=150)] + draw.normal(size=(150, 6)) * 0.15)
    rows = [(n, v.tolist()) for n, v in enumerate(vectors)] + [(150, None), (151, []), (152, [0.0]), (153, [1.0, None]), (154, [float("nan")])]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = [(int(a), int(b)) for a, b in zip(*np.nonzero(unit @ unit.T >= 0.95)) if a != b]
    got = embedding_dedup.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    count = Counter(a for a, _ in links)
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == {n: (count[n], c) for n, c in grouped(links, 155).items()}


def test_equal_vectors_link_with_each_other(spark, monkeypatch):
    # A third of all rows is one vector; another lies near it, the rest are far from everything.
    near = [0.99, 0.1, 0.0, 0.0]
    rows = [(n, [1.0, 0.0, 0.0, 0.0] if n % 3 == 0 else near if n == 1 else [-float(n), float(n * n), 1.0, n % 7 * 900.0])
            for n in range(600)]
    monkeypatch.setattr(embedding_dedup, "TILE_VECTORS", 64)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {r.vec_id: r for r in embedding_dedup.near_duplicate_vectors(table).collect()}
    unit = np.array([v for _, v in rows]) / np.linalg.norm([v for _, v in rows], axis=1, keepdims=True)
    expected = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    assert [got[n].n_links for n in range(600)] == expected.tolist()
    assert got[0].n_links == 200 and got[1].component_id == got[597].component_id == 0


def test_axes_are_fitted_on_all_vectors(spark):
    vectors = np.random.default_rng(0).normal(size=(6000, 3)) * [3, 2, 1]
    table = spark.createDataFrame([(v,) for v in vectors.tolist()], "embedding array<double>")
    axes = embedding_dedup.principal_axes(table, "embedding")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    products = axes.T @ unit.T @ unit @ axes
    assert np.allclose(products, np.diag(sorted(np.diag(products), reverse=True)), atol=1e-6)


def test_empty_tables_give_no_rows(spark):
    docs = corpus(spark, ["x"]).limit(0)
    assert shingle_join.similarity_components(docs).isEmpty() and mixing.mix_sources(docs).isEmpty()
    assert surrogates.replace_entities(docs, b"k").isEmpty()
    assert embedding_dedup.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).isEmpty()
