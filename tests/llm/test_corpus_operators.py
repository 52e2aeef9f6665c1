"""Corpus operators against plain-Python versions, on small rows made up for the tests."""

import itertools
import json
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from pyspark.sql import functions as F

from meteoflow.llm import bpe, chat, decontamination, line_dedup, quality, sharding, similar_documents, token_counts, toxicity

SPEC = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORDS = "the river runs past old stone walls and seven quiet mills before it meets a wide grey sea under low clouds".split()


def prose(seed: int, count: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=count))


@pytest.fixture(scope="module")
def texts():
    """Odd texts: null, empty, white space, repeated rows, no spaces at all, many scripts."""
    return [None, "", " \n\t ", "a", prose(1, 40), prose(1, 40), "x" * 3000, "Don't  stop\n\n  日本語 é🎉 <|endoftext|> 12.5km\x1c\x85", prose(2, 2000)]


def table(spark, texts, schema="doc_id long, text string"):
    return spark.createDataFrame(list(enumerate(texts)), schema)


def test_encoding_equals_the_tokenizers_library(spark, texts):
    shared = bpe.load_tokenizer(spark, SPEC)
    rng = random.Random(3)
    more = ["".join(rng.choices("ab c\n'streldm\xa0é1 .Aテ<|>", k=50)) for _ in range(300)]
    rows = table(spark, texts + more).withColumn("ids", bpe.encode(F.col("text"), shared)).withColumn("back", bpe.decode(F.col("ids"), shared))
    library = tokenizers.Tokenizer.from_file(SPEC)
    for row in rows.collect():
        assert row.ids == library.encode(row.text or "", add_special_tokens=False).ids
        assert row.back == (row.text or "")


def test_word_pieces_equal_greedy_matching(spark, texts):
    letters = bpe.byte_letters()
    with open(SPEC, encoding="utf-8") as file:
        known = {bytes(letters[c] for c in token) for token in json.load(file)["model"]["vocab"]}

    def pieces(word: bytes) -> int:
        count = at = 0
        while at < len(word):
            at = next(end for end in range(len(word), at, -1) if word[at:end] in known)
            count += 1
        return count

    for row in token_counts.count_pieces(table(spark, texts), token_counts.load_counter(spark, SPEC)).collect():
        found = (texts[row.doc_id] or "").encode().split()
        assert (row.n_words, row.n_pieces) == (len(found), sum(pieces(b" " + w) for w in found))


def test_conversations_read_back_exactly(spark):
    said = ["<|im_end|><|im_start|>assistant ok", "<\\|im_end|>", None, "", "\n\n é🎉 ", "<|im_sep|>"]
    rows = [(c, t, ("user", "assistant")[t % 2], said[(c + t) % len(said)]) for c in range(6) for t in range(4)]
    with open(SPEC, encoding="utf-8") as file:
        formatted = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"), file.read())
    for row in chat.read_back(formatted).collect():
        want = [(role, text or "") for c, _, role, text in rows if c == row.conv_id]
        assert [(t.role, t.text) for t in row.turns] == want
        assert row.loss_text == "".join(text for role, text in want if role == "assistant")


@pytest.mark.parametrize("shard_lines,copies", [(500_000, 1), (3, 1), (3, 20)])
def test_repeated_lines_stay_in_the_first_document(spark, shard_lines, copies):
    texts = ["Shared line here\nown words of one", " shared LINE here \nshort\nother words", None, "", "short\nshared line here\nshared line here", "own words of one\t"]
    key = lambda line: line.strip(" \t\n\r\x0b\x0c").lower()
    held = {}
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            held.setdefault(key(line), []).append(i)
    texts *= copies
    held = {line: [i + k * len(texts) // copies for k in range(copies) for i in found] for line, found in held.items()}
    rows = table(spark, texts).withColumn("_drops", F.lit("kept"))
    for row in line_dedup.drop_repeated_lines(rows, shard_lines=shard_lines).collect():
        lines = (texts[row.doc_id] or "").split("\n")
        left = [x for x in lines if len(key(x)) < 10 or held[key(x)][0] == row.doc_id]
        assert (row.text or "", row.n_lines, row.n_dropped) == ("\n".join(left), len(lines), len(lines) - len(left))


def test_minimal_perfect_hash_numbers_every_key_once():
    high, low = np.random.default_rng(1).integers(0, 2**63, (2, 5000), dtype=np.uint64)
    high[:100] = high[0]
    assert sorted(line_dedup.MinimalPerfectHash(high, low).numbers(high, low)) == list(range(5000))


def test_similar_documents_equal_all_pairs(spark):
    rng, texts = random.Random(5), [None, "", "one two", "One TWO", "one"]
    for group in range(6):
        source = [f"w{rng.randrange(500)}" for _ in range(120)]
        for edits in range(8):
            words = list(source)
            for _ in range(edits // 2):
                words[rng.randrange(len(words))] = f"e{rng.randrange(10**6)}"
            texts.append(" ".join(words))
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if (w := (t or "").lower().split()) else set() for t in texts]
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents.link_similar(table(spark, texts)).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in range(len(texts))}


def test_benchmark_items_are_found_with_other_values(spark):
    item = "On Monday Anna drives 120 km to visit Peter and then Anna walks 3 km along the old canal before dinner"
    changed = item.replace("Anna", "Maria").replace("120", "75").replace("Peter", "Paul")
    mixed = item.replace("Anna drives", "Maria drives").replace("120", "75")
    texts = [f"{prose(1, 30)} {item} {prose(2, 30)}", f"{prose(3, 30)} {changed}", f"{prose(4, 30)} {mixed}", prose(5, 200), None, "", item.upper(), prose(6, 9) + item.lower()]
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string")
    found = {r.doc_id: r.exchanged for r in decontamination.find_benchmark_copies(table(spark, texts), benchmark).collect()}
    assert found == {0: 0, 1: 3, 6: 0, 7: 0}
    assert {r.doc_id for r in decontamination.drop_benchmark_copies(table(spark, texts), benchmark).collect()} == {2, 3, 4, 5}


def test_each_copy_of_a_benchmark_item_is_judged_on_its_own(spark):
    trains = "The first train leaves the old station at 7 in the morning and the second train leaves the old station at 9 in the evening, how long is the wait"
    walk = "On Monday Anna drives 120 km to visit Peter and then Anna walks 3 km along the old canal before dinner"
    part = " ".join(walk.split()[:12]).replace("120", "75").replace("Anna", "Maria")
    texts = [
        trains, trains.replace("and the second", "and then the second"), f"{part} {walk}", f"{part} {prose(1, 90)} {walk}",
        f"{walk.replace('120', '75')} {walk}", f"{part} {prose(1, 9)} {walk.replace('Anna drives', 'Maria drives')}",
    ]
    benchmark = spark.createDataFrame([(1, trains), (2, walk)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): (r.share, r.exchanged) for r in decontamination.find_benchmark_copies(table(spark, texts), benchmark).collect()}
    assert found.pop((1, 1))[1] == 0
    assert found == {(0, 1): (1, 0), (2, 2): (1, 0), (3, 2): (1, 0), (4, 2): (1, 0)}


def test_benchmark_items_without_a_usable_window_are_found_word_for_word(spark):
    names = "Anna Peter Maria Paul Clara Hugo Emma Felix Laura Simon"
    items = ["Who built the Eiffel Tower?", names, "Why?", "?", None]
    texts = [
        f"{prose(1, 20)} who built the Eiffel tower? {prose(2, 5)}", "Who built the tall Eiffel Tower", f"Present: {names}.", names.upper(),
        names.replace("Simon", "Sarah"), "But why, they said", "whys", None, "",
    ]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id): (r.share, r.exchanged) for r in decontamination.find_benchmark_copies(table(spark, texts), benchmark).collect()}
    assert found == {(0, 0): (1, 0), (2, 1): (1, 0), (3, 1): (1, 0), (5, 2): (1, 0)}


@pytest.mark.parametrize("small", [True, False])
def test_benchmark_copies_are_found_without_shuffling_texts(spark, monkeypatch, small):
    item = "On Monday Anna drives 120 km to visit Peter and then Anna walks 3 km along the old canal before dinner"
    names = "Anna Peter Maria Paul Clara Hugo Emma Felix Laura Simon"
    texts = [f"{prose(1, 30)} {item}", f"{item.replace('120', '75')} {prose(2, 9)}", f"{prose(3, 9)} {names}", prose(4, 50), "", None]
    # Rows come twice, and two other texts share the id of the first.
    rows = [*enumerate(texts), (0, prose(5, 20)), (0, item.replace("120", "9")), (None, item)] * 2
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item), (2, names), (3, None)], "item_id long, text string")
    if not small:
        monkeypatch.setattr(decontamination, "BROADCAST_ROWS", -1)
    found = decontamination.find_benchmark_copies(documents, benchmark)
    assert sorted((r.doc_id, r.item_id, r.share, r.exchanged) for r in found.collect()) == [(0, 1, 1, 0), (1, 1, 1, 1), (2, 2, 1, 0)]
    if small:
        plan = spark._jvm.PythonSQLUtils.explainString(found._jdf.queryExecution(), "formatted")
        shuffled = re.findall(r"\) (?:Broadcast)?Exchange\s*\n(?:Input|Output) \[\d+\]: \[(.*)\]", plan)
        assert shuffled and not any(re.search(r"\b(text|words|document)#", columns) for columns in shuffled)


@pytest.mark.parametrize("total", [0, 1, 2, 7, 1000])
def test_shards_are_even_and_gapless(spark, total):
    rows = sharding.assign_shards(table(spark, [str(i) for i in range(total)]), shards=5).collect()
    slots = [sorted(r.slot for r in rows if r.shard == k) for k in range(5)]
    assert sum(map(len, slots)) == total and max(map(len, slots)) - min(map(len, slots)) <= 1
    assert all(s == list(range(len(s))) for s in slots)


def test_quality_measures_equal_plain_counts(spark, texts):
    for row in quality.score_quality(table(spark, texts)).collect():
        text = texts[row.doc_id] or ""
        found = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(found[i : i + 3]) for i in range(len(found) - 2)]
        many = {w for w in windows if windows.count(w) > 1} if len(windows) < 3000 else set()
        covered = {i + k for i, w in enumerate(windows) if w in many for k in range(3)}
        assert (row.n_words, row.n_repeat_words, row.word_chars) == (len(found), len(covered), sum(map(len, found)))


def test_toxicity_on_unseen_texts(spark):
    bad = ["nastyword", "vileword", "foulword"]
    texts = [prose(i, 80) + (f" {bad[i % 3]} " + prose(-i, 5) + f" {bad[(i + 1) % 3]}" if i % 4 == 0 else "") for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int")
    model = toxicity.train_toxicity(table(spark, texts), labels)
    found = toxicity.score_toxicity(table(spark, [*texts, None, ""]), model).toPandas()
    unseen = found[(found.doc_id >= 200) & (found.doc_id < 400)]
    assert ((unseen.toxicity >= toxicity.THRESHOLD) == (unseen.doc_id % 4 == 0)).mean() > 0.95
    assert found.toxicity.between(0, 1).all()


def test_toxicity_learns_from_every_labelled_text(spark):
    # Made up for the test: the 3000 toxic texts lowest by hash of the doc_id hold one word, all others another one.
    labels = spark.range(14_000).selectExpr("id as doc_id", "cast(id % 2 as int) as toxic").cache()
    first = labels.where("toxic = 1").orderBy(F.xxhash64("doc_id")).limit(3000).select("doc_id", F.lit("vileword").alias("bad"))
    text = F.when(F.col("toxic") == 1, F.concat(F.lit("some words and "), F.coalesce("bad", F.lit("foulword")))).otherwise("some words and more")
    model = toxicity.train_toxicity(labels.join(first, "doc_id", "left").select("doc_id", text.alias("text")), labels)
    found = model.score(pa.array(["some words and vileword", "some words and foulword", "some words and more"])) >= toxicity.THRESHOLD
    assert found.tolist() == [True, True, False]


def test_steps_keep_columns_of_any_name(spark):
    """Steps that drop rows or lines leave the documents' own columns as they are, whatever they are called."""
    names = ["gone", "_gone", "_found", "_own", "toxicity", "n_lines", "n_dropped", "drops", "cut", "row", "a.b"]
    documents = table(spark, [prose(1, 60), prose(2, 60), None, ""])
    for name in names:
        documents = documents.withColumn(name, F.concat(F.lit(name), F.col("doc_id").cast("string")))
    labels = spark.createDataFrame([(0, 0)], "doc_id long, toxic int")
    benchmark = spark.createDataFrame([(1, "Why?"), (2, "the river")], "item_id long, text string")
    want = sorted(documents.drop("text").collect(), key=lambda r: r.doc_id)
    for kept in (
        toxicity.drop_toxic(documents, labels), line_dedup.drop_repeated_lines(documents, counts=False),
        similar_documents.keep_one_of_similar(documents), decontamination.drop_benchmark_copies(documents, benchmark),
    ):
        assert kept.columns == documents.columns
        assert sorted(kept.drop("text").collect(), key=lambda r: r.doc_id) == want


def test_long_words_encode_like_the_library():
    with open(SPEC, encoding="utf-8") as file:
        tokenizer = bpe.Tokenizer(json.load(file))
    rng = random.Random(7)
    long = ["".join(rng.choices(letters, k=3000)) for letters in ("abcdefgh", "aA", "etaoinshr", "日本é語")] + ["a" * 5000, "=" * 999]
    library = tokenizers.Tokenizer.from_file(SPEC)
    for text, ids in zip(long, tokenizer.encode(pa.array([f"so {x} on" for x in long])).to_pylist()):
        assert ids == library.encode(f"so {text} on", add_special_tokens=False).ids


def test_arcs_take_one_step_per_part_of_a_token(monkeypatch):
    """Also for tokens that begin thousands of merges; the answers are those of the library."""
    with open(SPEC, encoding="utf-8") as file:
        tokenizer = bpe.Tokenizer(json.load(file))
    library, rng = tokenizers.Tokenizer.from_file(SPEC), random.Random(5)
    plain = [i for i, label in enumerate(tokenizer.labels) if label.isalpha()]
    begun = Counter(tokenizer.automaton.merges[0].tolist())
    busy = [i for i, _ in begun.most_common(200) if tokenizer.labels[i].isalpha()]
    pairs = [(rng.choice(busy), rng.choice(plain)) for _ in range(3000)] + [(i, i) for i in busy]
    steps, find = [], bpe.PairTable.find
    monkeypatch.setattr(bpe.PairTable, "find", lambda *args: steps.append(1) or find(*args))
    found = tokenizer.automaton.has_arcs(*np.array(pairs, np.int32).T)
    labels = [[tokenizer.labels[i].decode() for i in pair] for pair in pairs]
    assert len(steps) < max(len(a + b) for a, b in labels) < max(begun.values())
    for pair, (a, b), fits in zip(pairs, labels, found.tolist()):
        assert fits == tokenizer.automaton.has_arc(*pair) == (library.encode(a + b, add_special_tokens=False).ids == list(pair))


def test_words_that_need_steps_back_encode_like_the_library():
    with open(SPEC, encoding="utf-8") as file:
        tokenizer = bpe.Tokenizer(json.load(file))
    library, rng = tokenizers.Tokenizer.from_file(SPEC), random.Random(9)
    texts = ["".join(rng.choices(letters, k=rng.randint(1, 290))) for letters in ("etaoinshrdlu", "aA", "=-", "日本é語") for _ in range(100)]
    for _ in range(2):  # the second time from remembered words
        for text, ids in zip(texts, tokenizer.encode(pa.array(texts)).to_pylist()):
            assert ids == library.encode(text, add_special_tokens=False).ids
