"""The whole pipeline over a small invented corpus."""

import os
import random

import corpus_pipeline

WORDS = "river stone market garden winter letter morning station window travel music paper doctor summer bridge".split()


def test_keeps_clean_texts_and_drops_copies_and_short_texts(spark, scratch):
    rng = random.Random(2)
    texts = [" ".join(rng.choice(WORDS) + rng.choice("abcdefgh") for _ in range(120)) for _ in range(12)]
    texts[3] += " write to anna.example@mail.example"  # an invented address
    odd = [texts[0], texts[0], "too short", "", None]
    rows = [(i, t, "ab"[i % 2]) for i, t in enumerate(texts + odd)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{scratch}/documents.parquet")

    staged = {}
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, scratch)
        staged[name] = {r.doc_id: r.text for r in docs.collect()}
    assert set(staged["quality_rules"]) == {*range(12), 12, 13}
    assert len(staged["near_duplicates"]) == 12 and set(range(1, 12)) <= set(staged["near_duplicates"])
    assert "anna.example" not in staged["personal_data"][3]
    assert {i: t for i, t in staged["personal_data"].items() if i != 3} == {i: t for i, t in staged["near_duplicates"].items() if i != 3}

    result = corpus_pipeline.run(spark, scratch)
    found = {r.doc_id for r in result.collect()}
    assert found and found <= set(staged["near_duplicates"])
    assert os.path.exists(result.inputFiles()[0].removeprefix("file://"))


def test_empty_table(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string, source string").write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
