"""The corpus pipeline from documents to token ids, on rows made up for the test."""

import os
import random

import corpus_pipeline

WORDS = "the river runs past old stone walls and seven quiet mills before it meets a wide grey sea under low clouds".split()
ITEM = "On Monday Anna drives 120 km to visit Peter and then Anna walks 3 km along the old canal before dinner"


def prose(seed, count=80):
    return " ".join(random.Random(seed).choices(WORDS, k=count))


def write(spark, folder, documents, labels, items):
    columns = "doc_id long, text string, lang string, source string, n_chars long, gone string"
    rows = [(i, text, "en", "web", len(text or ""), "own") for i, text in documents]
    spark.createDataFrame(rows, columns).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_each_stage_drops_what_it_is_for(spark, scratch):
    footer = "\nall rights reserved by the river society"
    # Words that stand for insults, made up for the test.
    documents = [(i, prose(i) + (f" vileword {prose(-i, 5)} foulword" if i % 5 == 3 else "") + footer) for i in range(200)]
    documents += [(300, "changed " + prose(0)), (301, f"{prose(301)} {ITEM} {prose(302)}"), (302, None), (303, ""), (None, prose(303))]
    write(spark, scratch, documents, [(i, 1, int(i % 5 == 3)) for i in range(200)], [(1, ITEM), (2, None)])
    rows = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch).collect()}
    assert {i for i in range(200) if i % 5 != 3} | {302, 303, None} == set(rows)
    assert all(r.exact for r in rows.values()) and rows[302].n_tokens == rows[303].n_tokens == 0
    assert rows[0].n_tokens > rows[1].n_tokens - 40 and rows[1].n_tokens < 120


def test_empty_tables_pass(spark, scratch):
    write(spark, scratch, [], [], [])
    assert corpus_pipeline.run(spark, scratch).count() == 0


def test_odd_tables_pass(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    kept = corpus_pipeline.run(spark, folder)
    assert 0 < kept.count() <= spark.read.parquet(f"{folder}/documents.parquet").count()
    assert kept.where("not exact").isEmpty()
