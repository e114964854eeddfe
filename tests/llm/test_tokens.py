"""Token ids, packing, scores, addresses and licences on small tables made up for the tests."""

import math
import random
import re
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dimforge.llm import bpe, language_model, licenses, packing, token_files, urls
from dimforge.llm.common import staging
from dimforge.llm.tokens import ByteLevelIds, encode_byte_level, read_tokenizer, tokenizer_path

BYTE_LEVEL = read_tokenizer(tokenizer_path("byte_bpe_50k.json"))
WORD_LEVEL = read_tokenizer(tokenizer_path("word_bpe_49k.json"))


@pytest.fixture(scope="module")
def odd_texts():
    random.seed(1)
    parts = [" ", " ", "\n", "\t", "\r", " ", ".", ",", "'s", "a", "word", "é", "12", "#", "<|endoftext|>",
             "日本", "́", "²"]
    return [None, "", "word " * 3000] + [
        "".join(random.choice(parts) for _ in range(random.randint(0, 12))) for _ in range(400)]


def whole_text_ids(tokenizer_json, values):
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer, [e.ids for e in tokenizer.encode_batch([v or "" for v in values], add_special_tokens=False)]


def test_word_table_round_trip(texts, odd_texts):
    tokenizer, ids = whole_text_ids(WORD_LEVEL, odd_texts)
    for row in bpe.decode(bpe.encode(texts(*odd_texts), WORD_LEVEL), WORD_LEVEL).collect():
        assert np.frombuffer(row.ids, "<u4").tolist() == ids[row.doc_id]
        assert row.text == tokenizer.decode(ids[row.doc_id], skip_special_tokens=False)


def test_word_table_where_a_letter_becomes_a_mark(texts):
    values = ["\u0130.", "D\u0130YARBAKIRL\u0130.,", "\u0915\u0958.", "\u095f,", "word."]
    _, ids = whole_text_ids(WORD_LEVEL, values)
    rows = {r.doc_id: r.ids for r in bpe.encode(texts(*values), WORD_LEVEL).collect()}
    assert [np.frombuffer(rows[i], "<u4").tolist() for i in range(len(values))] == ids


def test_words_are_encoded_once_however_their_clauses_and_lines_end():
    values = ["word word, word.\nword\nword.", "word\t.\n\nword,"]
    _, ids = whole_text_ids(BYTE_LEVEL, values)
    table = ByteLevelIds(BYTE_LEVEL)
    assert [x.tolist() for x in encode_byte_level(table, pa.array(values[:1]))] == ids[:1]
    assert set(table.known) == {"word", " word", "\nword", ".", ","}
    assert [x.tolist() for x in encode_byte_level(table, pa.array(values))] == ids


def test_variable_length_coding():
    ranks = np.array([0, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1, 7], np.uint32)
    beginnings = [ranks[:n] for n in range(len(ranks) + 1)]
    for documents in [*([b] for b in beginnings), beginnings, beginnings[::-1]]:
        lengths, whole = np.array([len(d) for d in documents]), np.concatenate(documents)
        control, data = token_files.pack_ranks(whole, lengths)
        assert len(control) == len(data) == len(documents)
        assert token_files.unpack_ranks(b"".join(control), b"".join(data), lengths).tolist() == whole.tolist()
        for c, d, own in zip(control, data, documents):
            assert token_files.unpack_ranks(c, d, np.array([len(own)])).tolist() == own.tolist()


def test_token_folder_round_trip(spark, texts, odd_texts):
    _, ids = whole_text_ids(BYTE_LEVEL, odd_texts)
    tables = staging(spark, "test-tokens")
    encoded = tables.stage(token_files.encode(texts(*odd_texts).repartition(5), BYTE_LEVEL), "encoded")
    token_files.write(encoded, 50257, f"{tables.root}/files")
    rows = token_files.with_starts(token_files.read(spark, f"{tables.root}/files"),
                                   token_files.file_offsets(spark, f"{tables.root}/files"))
    start = 0
    for row in sorted(rows.collect(), key=lambda r: r.doc_id):
        assert np.frombuffer(row.ids, "<u4").tolist() == ids[row.doc_id] + [2] and row.start == start
        start += row.n_tokens


def test_packing_is_gapless_and_tight(spark, texts, odd_texts):
    _, ids = whole_text_ids(BYTE_LEVEL, odd_texts)
    sequences, pieces = defaultdict(list), defaultdict(list)
    for row in packing.pack_documents(texts(*odd_texts), BYTE_LEVEL).collect():
        sequences[row.sequence_id].append((row.offset, row.length))
        pieces[row.doc_id].append(row)
    for doc_id, own in pieces.items():
        expected, at = ids[doc_id] + [2], 0
        for row in sorted(own, key=lambda r: r.piece):
            part = np.array(expected[at:at + row.length], "<u4").tobytes()
            assert row.start == at and row.ids_crc32 == zlib.crc32(part)
            assert row.piece == 0 or row.length == packing.CAPACITY
            at += row.length
        assert at == len(expected)
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= packing.CAPACITY
    assert len(sequences) == -(-sum(len(i) + 1 for i in ids) // packing.CAPACITY)


def test_exchanges_reach_the_bound_that_best_fit_misses():
    lengths = np.array([4, 4, 3, 3, 3, 3])  # best fit: 4+4, 3+3, 3+3; room 10: 4+3+3 twice
    assert len(set(packing.pack_group(lengths, 10))) == 2


@pytest.mark.parametrize("sizes", [(3,), (3, 5, 700)])
def test_many_short_pieces_pack_quickly(sizes):
    lengths = np.resize(sizes, packing.GROUP_SIZE)
    start = time.process_time()
    number = packing.pack_group(lengths, packing.CAPACITY)
    assert time.process_time() - start < 20
    assert np.bincount(number, weights=lengths).max() <= packing.CAPACITY
    if sizes == (3,):
        assert number.max() + 1 == -(-packing.GROUP_SIZE // (packing.CAPACITY // 3))


def test_several_packing_groups(spark):
    rows = spark.range(4000).select("id", (F.pmod(F.xxhash64("id"), F.lit(600)) + 1).alias("length"))
    packed = packing.pack(rows, group_size=500)
    fill = packed.groupBy("sequence_id").agg(F.sum("length").alias("n"))
    total = rows.agg(F.sum("length")).first()[0]
    assert packed.count() == 4000 and fill.agg(F.max("n")).first()[0] <= 1024
    assert fill.count() <= 1.01 * total / 1024 + 1


def test_scores_against_word_counts(texts):
    values = ["The cat sat", "the cat", None, "", "a dog sat the", "unseen words here", "the cat sat " * 50]
    lower = [re.findall(r"[^\x20\x09-\x0D]+", (v or "").lower()) + [""] for v in values]
    counts = Counter(w for i, words in enumerate(lower) if i != 5 for w in words)
    n, v = sum(counts.values()), len(counts)
    rows = language_model.score(texts(*values), F.col("doc_id") == 5).collect()
    assert len(rows) == len(values)
    for row in rows:
        words = lower[row.doc_id]
        assert math.isclose(row.base_score, sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in words))
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(w in counts for w in words), n)
        assert row.score < 0
    by_id = {r.doc_id: r.score / r.n_tokens for r in rows}
    assert by_id[6] > by_id[5]


def test_tree_probabilities_sum_to_one(spark):
    text = np.frombuffer(b"\n\n\n\n\n" + b"abracadabra " * 200, np.uint8).astype(np.int64)
    grams = sum(text[i:len(text) - 5 + i] << 8 * (5 - i) for i in range(6))
    rows = spark.createDataFrame([(int(g), int(n)) for g, n in Counter(grams.tolist()).items()], "gram long, n long")
    tree = language_model.grow_tree(rows)
    for context in (b"racad", b"zzzzz"):
        start = int.from_bytes(context, "big") << 8
        assert math.isclose(tree.probability(start + np.arange(256)).sum(), 1)
    assert tree.probability(np.array([int.from_bytes(b"racada", "big")]))[0] > 0.9


def test_url_rules_and_models(spark):
    # Addresses made up for the test.
    values = ["http://WWW.Example.com/en/1", "https://m.example.com/en/2", "http://x.com", "http://x.net/es/?q#f",
              None, "no address", "http://a.org?x=/en/", "http://casino-win.org/en/1"]
    values += [f"http://garden{i}.org/en/{i}" for i in range(40)] + [f"http://casino{i}.poker.org/p" for i in range(40)]
    pages = spark.createDataFrame(list(enumerate(values)), "page_id long, url string")
    rows = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge(pages).collect()}
    assert [rows[i] for i in range(8)] == [
        ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        ("m.example.com", "/en/2", "example.com/en/", "block"), ("x.com", "", None, "allow"),
        ("x.net", "/es/", "net/es/", "block"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("a.org", "", None, "allow"), ("casino-win.org", "/en/1", None, "block")]
    assert {rows[i][3] for i in range(8, 48)} == {"allow"} and {rows[i][3] for i in range(48, 88)} == {"block"}


def test_license_paragraphs(texts):
    values = ["Some text.\nReleased under the MIT License.\nMore.", "Licensed under the Apache License, Version 2.0",
              "He renewed his driving license yesterday.", None, "", "all rights reserved",
              "Licensed under CC BY-SA 4.0."]
    rows = {(r.doc_id, r.line): r.family for r in licenses.scan(texts(*values)).collect()}
    assert rows == {(0, 1): "mit", (1, 0): "apache", (5, 0): "proprietary", (6, 0): "creative_commons"}


def test_license_statements_in_other_words_and_long_lines(texts):
    apache = ("Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
              "compliance with the License. You may obtain a copy of the License at the address below. Unless required "
              "by applicable law or agreed to in writing, software is distributed on an \"AS IS\" BASIS.")
    stated = {
        "Distributed under CC BY 4.0.": "creative_commons", "Released under the MIT Licence.": "mit", apache: "apache",
        "All code that comes with this article is, as agreed, released under the MIT License.": "mit",
        "Veröffentlicht unter der MIT-Lizenz.": "mit", "// SPDX-License-Identifier: LGPL-2.1-or-later": "lgpl",
        "Licensed under the Eclipse Public License 2.0.": "eclipse", "word " * 30_000 + "Licensed under GPLv3.": "gpl"}
    silent = ["Licensed under the Orion Public License 2.0.", "The Apache License is popular among companies."]
    found = licenses.scan(texts(*stated, *silent, "Licensed under GPLv3.", "Licensed under GPLv3.",
                                ids=[*range(10), 10, 10])).collect()
    assert sorted((r.doc_id, r.family) for r in found) == [*enumerate(stated.values()), (10, "gpl"), (10, "gpl")]


def test_license_classifier_on_held_out_examples(spark):
    labelled = licenses.examples(spark)
    unseen = labelled.filter(licenses.held_out(labelled)).select(
        F.col("family").alias("truth"), licenses._terms(F.col("paragraph")).alias("terms"))
    right = F.avg((F.col("truth") == F.col("family")).cast("int"))
    assert licenses.train(labelled).predict(unseen).agg(right).first()[0] > 0.95


def test_digests_of_empty_tables(texts):
    nothing = texts("x").limit(0)
    assert bpe.encode(nothing, WORD_LEVEL).count() == 0
    assert packing.pack_documents(nothing, BYTE_LEVEL).count() == 0
    assert language_model.score(nothing, F.lit(False)).count() == 0
    assert licenses.scan(nothing).count() == 0
