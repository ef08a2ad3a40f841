"""Stages of the corpus pipeline on odd tables; all texts are made up for the tests."""

import random

import corpus_pipeline

from .rows import documents, words

SCHEMA = "doc_id long, text string, n_chars long, `a.b` string, rest string, quality int, bucket int"


def test_stages_take_repeated_ids_and_any_column_name(spark, scratch):
    rng = random.Random(9)
    passage = " ".join(words(rng, 80))
    item = " ".join(words(rng, 12))
    texts = {k: " ".join(words(rng, 60)) for k in range(40)}
    texts[5] += " " + passage
    texts[6] += " " + passage
    texts[7] += " " + item
    texts[8] = texts[3]
    rows = [(k, t) for k, t in texts.items()] + [(4, texts[4]), (4, texts[4]), (9, "zzz zzz"), (50, None), (None, "lost")]
    docs = documents(spark, [(k, t, len(t or ""), "x", "y", 1, 2) for k, t in rows], SCHEMA)
    documents(spark, [(k, 0) for k in range(20)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    documents(spark, [("i", item)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")

    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        assert docs.columns == ["doc_id", "text", "n_chars", "a.b", "rest", "quality", "bucket"]
    kept = {r["doc_id"]: r for r in docs.collect()}
    assert docs.count() == len(kept)
    assert set(kept) == {*range(40), 50} - {7, 8}
    assert kept[9]["text"] == min(texts[9], "zzz zzz")
    assert passage in kept[5]["text"] and passage not in kept[6]["text"]
    assert all((r["a.b"], r["rest"], r["quality"], r["bucket"]) == ("x", "y", 1, 2) for r in kept.values())
    assert corpus_pipeline.encode(spark, docs, scratch).count() == len(kept)


def test_stages_take_empty_tables(spark, scratch):
    docs = documents(spark, [], SCHEMA)
    documents(spark, [], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    documents(spark, [], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, scratch).count() == 0
