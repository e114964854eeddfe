"""Quality rules, duplicates and surrogates on small tables made up for the tests."""

import random
import re
import tracemalloc
from collections import Counter

import pyarrow as pa

import corpus_pipeline
from dimforge.llm import exact_dedup, near_dedup, pii, quality

PASSAGE = " ".join(f"word{i}" for i in range(40))


def repeated_words(words, size=8):
    windows = [tuple(words[i:i + size]) for i in range(len(words) - size + 1)]
    n = Counter(windows)
    return len({i + k for i, w in enumerate(windows) if n[w] > 1 for k in range(size)})


def test_quality_measurements_equal_brute_force(texts):
    values = [None, "", " \t\n", "one", "a b c d e f g h", PASSAGE, f"{PASSAGE} x {PASSAGE}", "na " * 50,
              "x\n\nx\n x\nx", "<b> # | 50% &", "é   x\x0bz", PASSAGE * 300]
    for row in quality.ledger(texts(*values)).collect():
        text = values[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), repeated_words(words)), text[:50]


def test_policies_and_ablations_read_the_ledger(texts):
    rows = quality.ledger(texts("short", "na " * 50, PASSAGE, None)).cache()
    kept = rows.filter(quality.passes(quality.BASE_POLICY)).collect()
    assert [r.doc_id for r in kept] == [2]
    costs = {r.rule: (r.n_failed, r.n_failed_alone) for r in quality.ablations(rows, quality.BASE_POLICY).collect()}
    assert costs == {"few_words": (2, 2), "repeated_passages": (1, 1)}


def test_exact_duplicates_differ_in_white_space_only(texts):
    long = PASSAGE * 20
    values = ["a b", "ab", "a  b", None, "", "\n", "abc", long, long + " ", long + "x", "ab"]
    rows = {r.doc_id: r for r in exact_dedup.duplicate_groups(texts(*values)).collect()}
    assert {i: r.keep_id for i, r in rows.items()} == {
        0: 2, 1: 2, 2: 2, 10: 2, 3: 5, 4: 5, 5: 5, 6: 6, 7: 8, 8: 8, 9: 9}
    assert rows[0].group_size == 4 and [i for i, r in sorted(rows.items()) if r.kept] == [2, 5, 6, 8, 9]
    assert exact_dedup.duplicate_groups(texts("x").limit(0)).count() == 0


def assert_classes_of_all_pairs(texts, values):
    def shingles(text):
        words = [w.lower().strip(".") for w in (text or "").split()]
        seen, out = Counter(), set()
        for i in range(max(min(1, len(words)), len(words) - 4)):
            gram = tuple(words[i:i + 5])
            out.add((gram, seen[gram]))
            seen[gram] += 1
        return out

    sets, root = [shingles(v) for v in values], list(range(len(values)))
    for i, a in enumerate(sets):
        for k, b in enumerate(sets[:i]):
            if len(a & b) >= 0.8 * len(a | b):
                old, new = root[i], root[k]
                root = [new if r == old else r for r in root]
    rows = near_dedup.near_duplicate_classes(texts(*values)).collect()
    found = {r.doc_id: r.class_id for r in rows}
    assert len({(root[i], found[i]) for i in found}) == len(set(root)) == len(set(found.values()))
    assert sum(r.kept for r in rows) == len(set(root))


def test_near_duplicates_equal_all_pairs(texts):
    random.seed(3)
    originals = [[f"w{random.randrange(5000)}" for _ in range(random.randint(3, 200))] for _ in range(40)]
    documents = list(originals)
    for words in originals:
        for changes in (1, 3, 9):
            copy = list(words)
            for _ in range(changes):
                copy[random.randrange(len(copy))] = f"w{random.randrange(5000)}"
            documents.append(copy)
    documents += [words + words[:len(words) // 8] for words in originals if len(words) > 100]
    values = [" ".join(w) for w in documents] + [None, "", "one", "One."]

    assert_classes_of_all_pairs(texts, values)


def test_near_duplicates_among_texts_that_share_a_passage(texts):
    random.seed(5)
    passage, values = [f"p{i}" for i in range(300)], []
    for i in range(60):
        own = [f"a{i}-{k}" for k in range(50)]
        values += [" ".join(passage + own), " ".join(passage + own[:15] + [f"b{i}-{k}" for k in range(35)])]
    random.shuffle(values)
    assert_classes_of_all_pairs(texts, values)


def test_near_duplicates_with_null_and_repeated_ids(texts):
    rows = near_dedup.near_duplicate_classes(
        texts(PASSAGE, PASSAGE, PASSAGE + " more", "other", ids=[None, 5, 5, 5])).collect()
    assert sorted((r.class_size, r.kept) for r in rows) == [(1, True), (3, False), (3, False), (3, True)]
    assert near_dedup.near_duplicate_classes(texts("x").limit(0)).count() == 0


def test_sketching_takes_memory_for_a_part_of_a_batch_only():
    # Words made up for the test.
    texts = [" ".join(f"w{(i * 1009 + j) % 5000}" for j in range(1000)) for i in range(1000)]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(len(texts))), "text": texts})
    tracemalloc.start()
    try:
        rows = sum(part.num_rows for part in near_dedup.sketch_batches(iter([batch])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert rows == len(texts) and peak < 64 << 20


def test_surrogates_keep_form_identity_and_other_text(texts):
    # All personal data here is made up for the test.
    values = ["Mail Jo.Doe7@corp.example.com, JO.DOE7@CORP.EXAMPLE.COM or jo.doe8@corp.example.com.",
              "Call +1 (523) 555-1055 or +1-523-555-1055 from 10.1.2.3.", "Frau Anna Schmidt and Herr Meier",
              "Version 1.2.3 of 2020-01-02", None, "", "4465-7583 8288 9437"]
    rows = pii.replace_entities(texts(*values, values[1]), "key")
    assert rows.columns == ["doc_id", "text", "lang", "row_id"]
    new = {r.doc_id: r.text for r in rows.collect()}
    first, shouted, other = re.findall(r"[\w.]+(?=@)", new[0])
    assert first.lower() == shouted.lower() != other.lower() and shouted.isupper() and "Jo.Doe7" not in new[0]
    phones = re.findall(r"\+1[-() 0-9]+\d", new[1])
    assert len({re.sub(r"\D", "", p) for p in phones}) == 1 and "555-1055" not in new[1] and "10.1.2.3" not in new[1]
    assert re.fullmatch(r"Frau (\w+) \w+ and Herr \w+", new[2])[1] in pii.FIRST_NAMES["female", "latin"]
    assert [new[i] for i in (3, 4, 5)] == values[3:6] and re.fullmatch(r"\d{4}-\d{4} \d{4} \d{4}", new[6])
    assert new[7] == new[1]
    again = {r.doc_id: r.text for r in pii.replace_entities(texts(*values), "other key").collect()}
    assert again[0] != new[0]


def test_surrogates_stay_distinct_in_a_small_space(texts):
    # More invented names than there are short family names to give.
    names = [f"Herr {a}{b}{c}" for a in "ABCDEFGHIJKLMNOPQRSTUVWXYZ" for b in "aeiou" for c in "bcdfghklmn"]
    new = [r.text for r in pii.replace_entities(texts(*names), "key").collect()]
    assert len(set(new)) == len(names) and not set(new) & set(names)


def test_mail_surrogates_outnumber_short_forms(texts):
    # Addresses made up for the test: more of one letter than there are letters, and two without any.
    mails = [f"{a}@{b}.example" for a in "abcdefghij" for b in ("one", "two", "six", "ten")] + ["_@one.example", "_@TWO.example"]
    new = [r.text for r in pii.replace_entities(texts(*mails, "A@ONE.EXAMPLE"), "key").collect()]
    locals_ = [t.split("@")[0].lower() for t in new]
    assert len(set(locals_)) == len(mails) and not set(new) & set(mails)


def test_deduplication_survives_another_split_of_the_files(spark, texts, tmp_path):
    path, setting = str(tmp_path / "docs"), "spark.sql.files.openCostInBytes"
    texts(*"abcdef").repartition(6).write.parquet(path)
    before = spark.conf.get(setting)

    def keep_all(numbered, id_col):
        ids = [(r[0],) for r in numbered.select(id_col).collect()]
        spark.conf.set(setting, "1g")
        return spark.createDataFrame(ids, "doc_id long").selectExpr("doc_id", "true AS kept")

    try:
        spark.conf.set(setting, "1")
        spark.conf.set("spark.sql.files.minPartitionNum", "1")
        assert corpus_pipeline._kept(spark.read.parquet(path), keep_all).count() == 6
    finally:
        spark.conf.set(setting, before)
        spark.conf.unset("spark.sql.files.minPartitionNum")


def test_stored_rows_are_numbered_in_the_order_of_their_places(spark, texts, tmp_path):
    path = str(tmp_path / "docs")
    texts(*[f"text {i}" for i in range(120)]).repartition(2).write.parquet(path)
    docs = spark.read.parquet(path)
    places = docs.selectExpr("*", "concat_ws(':', _metadata.file_path, _metadata.row_index) AS place")
    by_place = [r.doc_id for r in sorted(places.collect(), key=lambda r: r.place)]
    numbered = corpus_pipeline._numbered(docs, "row").collect()
    assert [r.doc_id for r in sorted(numbered, key=lambda r: r.row)] == by_place
    assert len({r.row for r in numbered}) == 120
