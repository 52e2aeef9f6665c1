"""Periodic runs, repeated passages and lexical search against plain-Python versions, on rows made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from meteoflow.llm import lexical_search, periodic_runs, repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ODD = [None, "", " \n\t ", "one", "no\x1cbreak here", "é 日本語 🎉", "x" * 5000]


def runs(words, least=6, times=4):
    """Every maximal stretch for every period; a stretch counts with its shortest period only."""
    found = {}
    for period in range(1, len(words) // times + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end - start + period >= max(least, times * period):
                found.setdefault((start, end - start + period), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def periodic_texts():
    rng = random.Random(4)
    for _ in range(300):
        words = []
        for _ in range(rng.randrange(6)):
            words += rng.choices("ab" if rng.random() < 0.6 else "abcD", k=rng.randrange(1, 6)) * rng.randrange(1, 9)
            words = words[: len(words) - rng.randrange(2)]
        yield " ".join(words)
    yield "a " * 3000
    yield "a b a b a b a b " * 500 + "\n a b c"


def test_periodic_runs_equal_all_periods(spark):
    texts = [*ODD, *periodic_texts()]
    rows = spark.createDataFrame([(i, t, "own", i) for i, t in enumerate(texts)], "doc_id long, text string, runs string, `row` int")
    result = periodic_runs.collapse_runs(rows)
    assert result.columns == ["doc_id", "text", "row", "runs"]
    for row in result.collect():
        words = WORD.findall(texts[row.doc_id] or "")
        want = runs(words)
        assert [tuple(r) for r in row.runs] == want and row.row == row.doc_id
        gone = {i for start, length, period in want for i in range(start + period, start + length)}
        assert row.text == " ".join(w for i, w in enumerate(words) if i not in gone)


@pytest.mark.parametrize("shard_bytes", [1 << 10, 1 << 20])
def test_repeated_passages_equal_counted_windows(spark, monkeypatch, shard_bytes):
    monkeypatch.setattr(repeated_passages, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(repeated_passages, "GROUP_BYTES", 3 * shard_bytes)
    rng, texts = random.Random(6), list(ODD)
    shared = [[f"w{rng.randrange(300)}" for _ in range(size)] for size in (34, 35, 36, 60, 120)]
    for i in range(80):
        words = []
        for part in rng.choices(shared, k=rng.randrange(3)):
            cut = rng.randrange(20)
            words += part[cut:] if i % 3 else part
            words += [f"o{rng.randrange(10**6)}" for _ in range(rng.randrange(40))]
        texts.append("  ".join(words))
    texts += ["same words " * 40, texts[-1], texts[-1].upper()]
    size = 35
    counts = Counter(tuple(w[i : i + size]) for t in texts for w in [WORD.findall(t or "")] for i in range(len(w) - size + 1))
    rows = spark.createDataFrame([(i // 2, t, i) for i, t in enumerate(texts)], "doc_id long, text string, shard int")
    result = repeated_passages.drop_repeated_passages(rows, size).collect()
    assert len(result) == len(texts)
    for row in result:
        words = WORD.findall(texts[row.shard] or "")
        gone = {i + k for i in range(len(words) - size + 1) if counts[tuple(words[i : i + size])] > 1 for k in range(size)}
        assert (row.n_words, row.n_removed, row.text) == (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))


def ranked(texts, item, top):
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    terms = [Counter(TERM.findall(lower(t))) for t in texts]
    n, total, held = sum(map(bool, terms)), sum(c.total() for c in terms), Counter(t for c in terms for t in c)
    scores = []
    for i, c in enumerate(terms):
        norm = 75 + 25 * c.total() * n // max(total, 1)
        weight = lambda t: math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1)))
        scores.append((-sum(weight(t) * (10**9 * c[t] // (1000 * c[t] + 12 * norm)) for t in TERM.findall(lower(item)) if t in c), i))
    return [(rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:top], 1) if score < 0]


def test_search_equals_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", 40)
    rng = random.Random(8)
    texts = [*ODD, *(" ".join(f"t{int(rng.expovariate(0.05))}" for _ in range(rng.randrange(1, 90))) for _ in range(400))]
    texts += [texts[50]] * 30
    items = [None, "", "?!", "absent", "t1 T1, t2; t50", " ".join(f"t{i}" for i in range(0, 60, 3)), texts[50], "日本語"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    documents = documents.unionByName(documents.limit(3).withColumn("doc_id", F.lit(None).cast("long")))
    found = {}
    for row in lexical_search.best_matches(documents, spark.createDataFrame(list(enumerate(items)), "item_id long, text string"), top=20).collect():
        found.setdefault(row.item_id, []).append((row["rank"], row.doc_id, row.score))
    assert {k: sorted(v) for k, v in found.items()} == {k: want for k, item in enumerate(items) if (want := ranked(texts, item, 20))}


def test_search_leaves_far_balls_unopened():
    rng = np.random.default_rng(2)
    terms = np.concatenate([np.arange(5) + 5 * (i % 8) for i in range(800)])
    vectors = lexical_search.Vectors(terms, rng.integers(900_000, 10**6, len(terms)), np.arange(0, len(terms) + 1, 5))
    tree = lexical_search.BallTree(vectors, 40, leaf=8)
    opened, times = [], lexical_search.Vectors.times
    lexical_search.Vectors.times = lambda self, other: opened.append(1) or times(self, other)
    try:
        query, counts, none = np.arange(3), np.ones(3, np.int64), np.zeros(0, np.int64)
        scores, names = tree.search(query, counts, np.arange(800), (none, none), 10)
    finally:
        lexical_search.Vectors.times = times
    dense = np.zeros(40, np.int64)
    dense[query] = counts
    every = vectors.times(dense)
    assert scores.tolist() == sorted(every.tolist(), reverse=True)[:10] and (every[names] == scores).all()
    assert len(opened) < 30


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert periodic_runs.collapse_runs(empty).count() == repeated_passages.drop_repeated_passages(empty).count() == 0
    items = spark.createDataFrame([(1, "words")], "item_id long, text string")
    assert lexical_search.best_matches(empty, items).count() == lexical_search.best_matches(items.toDF("doc_id", "text"), empty.toDF("item_id", "text")).count() == 0
