"""Operators on documents, against brute force on small rows made up for the tests."""

import os
import random
import re
import zlib
from array import array
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from weir.llm import (
    compression_quality,
    contamination,
    hash_tree,
    language_id,
    near_duplicates,
    packing,
    quality_rules,
    rans,
    token_files,
)
from weir.llm.tokens import WordEncoder, tokenizer_file

WORDS = re.compile("[^\x20\x09-\x0d]+")


def sentence(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefg", k=draw.randint(2, 6))) for _ in range(n))


# Made up: missing, empty and blank texts, ties, repeated rows and ids, one long text.
TEXTS = [
    (1, sentence(1, 60)),
    (2, sentence(1, 60)),
    (3, sentence(1, 59) + " other"),
    (3, sentence(3, 30)),
    (4, None),
    (5, ""),
    (6, " \t\n"),
    (None, sentence(1, 60)),
    (7, "One two"),
    (8, "one TWO"),
    (9, ("same eight words are here again and again\n" * 9) + "#| &%"),
    (9, ("same eight words are here again and again\n" * 9) + "#| &%"),
    (10, sentence(4, 9000)),
    (11, "İΣ <|endoftext|> é́ 中文 it's 12 kg\x1cx"),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", 1) for i, t in TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string, component_id int").repartition(3)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("false")


@pytest.fixture(scope="module")
def encoder():
    return WordEncoder(tokenizer_file())


def test_rules_match_brute_force(docs):
    def expected(text):
        text = text or ""
        words, lines = WORDS.findall(text), [x for x in text.split("\n") if WORDS.search(x)]
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        counts = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(8)}
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)

    rows = quality_rules.ledger(docs).collect()
    got = Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows)
    assert got == Counter((i, *expected(t)) for i, t in TEXTS)


def test_ablation_counts_documents_that_one_rule_decides(docs):
    rows = quality_rules.ledger(docs)
    bits = [r.failed & quality_rules.mask(quality_rules.BASE) for r in rows.collect()]
    for r in quality_rules.ablations(rows, "base").collect():
        bit = quality_rules.mask((r.rule,))
        assert (r.failing, r.only_this_rule) == (sum(b & bit > 0 for b in bits), sum(b == bit for b in bits))


def test_word_encoder_equals_the_tokenizer(encoder):
    for _, text in TEXTS:
        assert array("I", encoder.encode(text or "")).tolist() == encoder.tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("n", [0, 1, 7, 8, 9, 1000])
def test_coder_round_trip_from_every_checkpoint(n):
    ids = np.random.default_rng(n).zipf(1.5, n).clip(max=500).astype(np.uint32)
    table = rans.table_of(ids if n else np.array([3], np.uint32))
    block = rans.encode(ids, table, lanes=8, every=16)
    for k in range(len(block.places)):
        assert rans.decode(block, table.of_slots(), k).tolist() == ids[k * 16 * 8 :].tolist()


def test_token_files_keep_order_and_ids(docs, nothing, encoder):
    blocks = token_files.write_token_files(docs, tokenizer_file(), block_ids=50, file_ids=200)
    got = sorted(map(tuple, token_files.read_token_files(blocks).collect()), key=lambda r: r[1])
    start = 0
    want = sorted(TEXTS, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, (r[1] or "").encode()))
    for row, (doc_id, text) in zip(got, want, strict=True):
        ids = encoder.encode(text or "") + array("I", [token_files.END_ID]).tobytes()
        assert row == (doc_id, start, len(ids) // 4, zlib.crc32(ids))
        start += len(ids) // 4
    assert token_files.read_token_files(token_files.write_token_files(nothing, tokenizer_file())).count() == 0


def test_a_damaged_block_is_noticed():
    ids = array("I", [5, 6, 5]).tobytes()
    data = bytearray(token_files.block_bytes([1], [ids], rans.table_of(np.frombuffer(ids, "<u4"))))
    data[-1] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        token_files.read_block(bytes(data))


@pytest.mark.parametrize("per_task", [4, 1000])
def test_packing_is_gapless_and_tight(docs, nothing, encoder, per_task):
    rows = packing.pack_pieces(packing.token_pieces(docs, tokenizer_file(), 256), 256, items_per_task=per_task).collect()
    bins = defaultdict(list)
    for r in rows:
        bins[r.sequence_id].append((r.offset, r.length))
    for pieces in bins.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 256
    total = sum(len(encoder.encode(t or "")) // 4 + 1 for _, t in TEXTS)
    assert sum(r.length for r in rows) == total
    if per_task > len(rows):
        assert len(bins) <= -(-total // 256) + 1
    assert packing.pack_pieces(packing.token_pieces(nothing, tokenizer_file())).count() == 0


def test_one_more_shard_takes_rows_only_into_itself(spark):
    docs = spark.range(4000).selectExpr("id as doc_id", "'x' as text")
    rows = hash_tree.shard_documents(docs, hash_tree.layout(24)).collect()
    assert {r.grown_shard for r in rows if r.grown_shard != r.shard} == {24}
    sizes = Counter(r.shard for r in rows)
    assert len(sizes) == 24 and max(sizes.values()) < 1.5 * min(sizes.values())
    assert {(r.shard, r.slot) for r in rows} == {(s, i) for s, n in sizes.items() for i in range(n)}


def test_weights_move_documents_only_between_changed_subtrees(spark):
    keys = spark.range(4000)
    tree = hash_tree.layout(24)
    heavier = [hash_tree.Shard(s.region, s.rack, s.number, 2.0 if s.number == 5 else 1.0) for s in tree]
    both = keys.select(hash_tree.shard_of(keys.id, tree).alias("a"), hash_tree.shard_of(keys.id, heavier).alias("b")).collect()
    assert {r.b // 8 for r in both if r.a != r.b} == {0}


@pytest.mark.parametrize("width, percent, part_rows", [(3, 85, 500), (5, 80, 4)])
def test_near_duplicates_match_all_pairs(spark, docs, monkeypatch, width, percent, part_rows):
    monkeypatch.setattr(near_duplicates, "PART_ROWS", part_rows)
    # Made up: copies of one text with a few words changed, some of them linked only through others.
    base = sentence(9, 120).split()
    edits = []
    for i in range(60):
        draw, words = random.Random(i), list(base)
        for at in draw.sample(range(120), draw.randint(0, 6)):
            words[at] = f"new{i}x{at}"
        edits.append((100 + i, " ".join(words)))
    rows = TEXTS + edits
    sets = []
    for _, text in rows:
        w = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if w else set())
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                group = [group[b] if g == group[a] else g for g in group]
    least = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in group}
    want = Counter((i, len(s), least[g]) for (i, _), s, g in zip(rows, sets, group, strict=True))
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_duplicates.near_duplicate_groups(table, width, percent)
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in found.collect()) == want
    kept = near_duplicates.without_copies(table, found)
    assert kept.count() == len({g for g, s in zip(group, sets, strict=True) if s}) + 3
    clashing = table.withColumns({"id": F.lit(1), "row": F.lit("x"), "near_row": F.lit("y")})
    assert near_duplicates.without_copies(clashing, found).where("near_row = 'y' and row = 'x' and id = 1").count() == kept.count()


def test_copies_are_dropped_without_shuffling_texts_that_are_there_once(spark, monkeypatch):
    # Made up: repeated rows, copies under other ids, and missing ids and texts.
    rows = [(i, sentence(i, 40)) for i in range(30)] + [(3, sentence(3, 40)), (90, sentence(4, 40)), (None, sentence(5, 40)), (91, None), (91, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    want = Counter([(i, sentence(i, 40)) for i in range(30)] + [(91, None)])
    kept = near_duplicates.without_copies(table, near_duplicates.near_duplicate_groups(table))
    assert Counter(map(tuple, kept.collect())) == want
    assert "Join LeftAnti" in kept._jdf.queryExecution().optimizedPlan().toString()
    # As with tables too large to be sent to all tasks.
    for name in ("SMALL_TABLE_ROWS", "KEYS_FOR_ALL"):
        monkeypatch.setattr(near_duplicates, name, 0)
        kept = near_duplicates.without_copies(table, near_duplicates.near_duplicate_groups(table))
        assert Counter(map(tuple, kept.collect())) == want


def test_any_tokenizer_gives_its_own_ids():
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
            encoder = WordEncoder(f.read())
        for _, text in TEXTS:
            ids = encoder.tokenizer.encode(text or "", add_special_tokens=False).ids
            assert encoder.encode(text or "") == array("I", ids).tobytes()


@pytest.mark.parametrize("slice_bytes", [1, 300, 1 << 23])
def test_texts_encoded_together_get_their_own_ids(encoder, slice_bytes):
    # Made up: other white space, composed letters and the tokenizer's own marks.
    texts = [t for _, t in TEXTS] + ["a\x1cb c\xa0d", "e\u0301 \u0130", "<|endoftext|> a", "It's Été, 12.", None]
    ids = [encoder.tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert list(encoder.encode_all(pa.array(texts), slice_bytes)) == [array("I", i).tobytes() for i in ids]


def test_a_word_of_many_texts_is_looked_up_once(encoder, monkeypatch):
    looked_up = []
    ids_of = encoder._ids_of
    monkeypatch.setattr(encoder, "_ids_of", lambda words: looked_up.extend(words) or ids_of(words))
    list(encoder.encode_all(pa.array(["one two one", "two one"])))
    assert sorted(looked_up) == ["one", "two"]


def test_questions_are_found_with_other_values(spark):
    # Made-up questions and documents.
    ask = "A train leaves the old station and {} travels {} km in {} hours before {} stops for lunch near the river bank"
    bench = spark.createDataFrame([(1, ask.format("Anna", 120, 3, "Anna")), (2, "too short"), (3, None)], "item_id long, text string")
    texts = {
        1: "Some words first. " + ask.format("Anna", 120, 3, "Anna") + " And more.",
        2: ask.format("Boris", 75, 9, "Boris").upper().lower().replace("boris", "Boris"),
        3: ask.format("Boris", 75, 9, "Clara"),
        4: "A train leaves the old station and nothing else happens here at all today",
        5: None,
        6: "",
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    leaks = contamination.contaminated(docs, bench)
    assert {(r.doc_id, r.item_id, r.reworded) for r in leaks.collect()} == {(1, 1, False), (2, 1, True)}
    assert {r.doc_id for r in contamination.without_leaks(docs, leaks).collect()} == {3, 4, 5, 6}


def test_questions_are_found_with_other_names_at_sentence_starts(spark):
    # Made-up questions and documents.
    ask = "{0} has 3 apples. {0} buys 5 more apples. How many apples does {0} have now?"
    short = "{0} sat. {0} ran. Then {0} slept. Who woke {0} up at noon?"
    bench = spark.createDataFrame([(1, ask.format("Tom")), (2, short.format("Tom"))], "item_id long, text string")
    texts = [ask.format("Anna"), "It says: " + ask.format("Tom"), short.format("Anna"), ask.replace("{0}", "Tom", 1).format("Anna")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    leaks = contamination.contaminated(docs, bench).collect()
    assert {(r.doc_id, r.item_id, r.share, r.reworded) for r in leaks} == {(0, 1, 100, True), (1, 1, 100, False), (2, 2, 100, True)}


def test_only_places_that_can_match_a_question_are_read_in_all_ways(spark, monkeypatch):
    # Made-up question and documents.
    ask = "Near the harbour Anna sells 12 kg of fresh fish each day"
    texts = [(1, "First this. " + ask.replace("Anna", "Boris").replace("12", "7.5")), (2, "Nothing here is like the question at all"), (3, None)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    bench = spark.createDataFrame([(1, ask)], "item_id long, text string")
    items = contamination.templates(bench, contamination.names_in_question, "item_id")
    keyed = docs.select("text", F.col("doc_id").alias("text_key"))
    places = contamination._places_of(keyed, contamination._question_outlines(items)).collect()
    assert [(r.text_key, sorted(r.places)) for r in places] == [(1, list(range(2, 10)))]

    found = contamination.contaminated(docs, bench).collect()
    monkeypatch.setattr(contamination, "BROADCAST_ROWS", 0)
    assert found == contamination.contaminated(docs, bench).collect()
    assert [(r.doc_id, r.item_id, r.reworded) for r in found] == [(1, 1, True)]


def test_copies_of_questions_are_found_in_other_case_and_lines(spark):
    # A made-up question and documents.
    ask = "A train leaves the old station and Anna travels 120 km in 3 hours before Anna stops for lunch near the river bank"
    texts = [ask.lower(), ask.upper(), ask.replace("before Anna", "before\nAnna"), ask.replace(" ", "\r\n"), ask.title()]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    leaks = contamination.contaminated(docs, spark.createDataFrame([(1, ask)], "item_id long, text string")).collect()
    assert {(r.doc_id, r.share, r.reworded) for r in leaks} == {(i, 100, False) for i in range(len(texts))}
    other = spark.createDataFrame([(3, texts[3]), (4, texts[4].replace("A Train", "The Train"))], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in contamination.contaminated(docs, other).collect()}
    assert found == {(i, item) for i in range(len(texts)) for item in (3, 4)}


def test_questions_with_shared_or_missing_ids_are_all_found(spark):
    # Made-up questions, two of them with the same id and two without one.
    asks = [sentence(i, 12) for i in range(4)]
    bench = spark.createDataFrame([(0, asks[0]), (0, asks[1]), (None, asks[2]), (None, asks[3]), (5, asks[3]), (5, asks[3])], "item_id long, text string")
    docs = spark.createDataFrame(list(enumerate(asks)), "doc_id long, text string")
    leaks = contamination.contaminated(docs, bench)
    assert Counter((r.doc_id, r.item_id) for r in leaks.collect()) == Counter([(0, 0), (1, 0), (2, None), (3, None), (3, 5)])
    assert contamination.without_leaks(docs, leaks).count() == 0


def test_reworded_and_short_questions(spark):
    # Made-up questions; some have names only where sentences begin.
    asks = [
        "{a} has {n} apples. {a} buys {m} more apples. How many apples are left now?",
        "{a} sold clips to {n} of her friends in April, and then she sold half as many clips in May. {a} also sold {m} in June. "
        "{a} was happy. How many clips were sold altogether?",
        "{a} and {b} share {n} marbles equally. How many marbles does each child get if {m} marbles are lost?",
        "{b} runs {n} km a day. After {m} days the shoes of {b} are worn out. How far did they last?",
    ]
    names = ["Maria", "Tom", "Aisha", "Pavel", "Chloe", "Kenji"]
    draw = random.Random(2)

    def worded(ask):
        a, b = draw.sample(names, 2)
        return ask.format(a=a, b=b, n=draw.randint(2, 90), m=draw.randint(100, 900))

    bench = [(i, worded(ask)) for i, ask in enumerate(asks)] + [(10, "Who wrote Hamlet?"), (11, "Why?")]
    texts = [worded(asks[i % 4]) for i in range(40)]
    texts += ["She asks: who  wrote\nHAMLET? Why?", "Who wrote? Hamlet", "Tom has 3 pears. How many are left?"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    leaks = contamination.contaminated(docs, spark.createDataFrame(bench, "item_id long, text string"))
    found = {(r.doc_id, r.item_id) for r in leaks.collect()}
    assert len({(i, i % 4) for i in range(40)} & found) >= 36
    assert {(d, i) for d, i in found if d >= 40 or d % 4 != i} == {(40, 10), (41, 10)}


def test_signs_are_no_letters(spark):
    # Made-up texts, two of them without a doc_id.
    rows = [(None, "the cat and the hat", "en"), (None, "der hund und der hut", "de"), (1, "½ ² ٣ —", "en"), (4, "x²the", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit_on_documents(docs, {"the": 1, "der": 2})
    found = {r.doc_id: (r.lang_pred, r.score) for r in language_id.identify_documents(docs, model).collect()}
    assert found[1] == (language_id.UNKNOWN, 0.0) and found[4][0] in ("de", "en")
    assert list(language_id.words_of_letters("x²the ½ don't é_a")) == ["x", "the", "don", "t", "é", "a"]


def test_language_sums_all_segmentations():
    pieces = {"a": 1, "b": 2, "ab": 3, "▁": 4}
    chances = np.array([[0.1], [0.2], [0.3], [0.15], [0.25]])
    log = language_id.log_chances(["▁aab", "▁c"], language_id.PieceTable(pieces), chances)
    assert np.allclose(np.exp(log[:, 0]), [0.25 * 0.2 * (0.2 * 0.3 + 0.15), 0.25 * 0.1])


def test_language_and_quality_on_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    found = language_id.identify_documents(docs, language_id.fit_on_documents(docs, language_id.vocabulary()))
    rows = found.where("held_out").join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert np.mean([r.lang_pred == r.lang for r in rows]) > 0.97
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet")
    scored = compression_quality.score_documents(docs, compression_quality.fit_on_labels(docs, labels))
    rows = scored.where("held_out").join(labels, "doc_id").collect()
    assert np.mean([r.predicted for r in rows if r.quality == 1]) > 0.95
    assert np.mean([r.predicted for r in rows if r.quality == 0]) < 0.3


def test_classifiers_take_odd_texts_and_no_labels(spark, docs):
    model = language_id.fit(["the cat", "der hund"], ["en", "de"], {"t": 1, "d": 2})
    found = {r.doc_id: r.lang_pred for r in language_id.identify_documents(docs, model).collect()}
    assert found[4] == found[5] == found[6] == language_id.UNKNOWN
    none = compression_quality.fit([], [])
    assert {r.score for r in compression_quality.score_documents(docs, none).collect()} == {0.5}
