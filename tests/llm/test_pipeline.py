"""The corpus pipeline on a small made-up corpus, stage by stage."""

from collections import Counter

import numpy as np
import pytest

import corpus_pipeline as pipeline
from carepulse.llm.storage import open_table, stored

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    draw = np.random.default_rng(6)
    words = [f"w{k}" for k in range(900)]
    # every fifth text holds a marked word
    texts = [" ".join([*draw.choice(words, size=40), "snarkfish" if k % 5 == 0 else "plain"]) for k in range(300)]
    rows = [(k, text, "en", "abc"[k % 3], len(text)) for k, text in enumerate(texts)]
    rows += [(1000 + k, texts[k] + " more", "en", "a", 5) for k in range(1, 5)]  # near copies
    rows += [(2000, None, None, None, None), (2001, "", "en", "b", 0), (None, "a text without an id", "en", "b", 20), (7, texts[7], "en", "b", 9)]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    labels = [(k, 0, int(k % 5 == 0)) for k in range(0, 300, 2)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_every_stage_takes_effect(spark, corpus):
    docs, kept = open_table(spark, corpus, "documents"), {}
    for name, stage in pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, corpus), "stage")
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
        kept[name] = docs.collect()
    clean = {k for k in range(300) if k % 5} | {1001, 1002, 1003, 1004, 2000, 2001, None}
    assert {r.doc_id for r in kept["toxicity"]} == clean
    once = Counter(r.doc_id for r in kept["near duplicates"])
    assert set(once) == clean - {1001, 1002, 1003, 1004} and set(once.values()) == {1}
    mixed = Counter(r.doc_id for r in kept["mixing"])
    assert set(mixed) <= set(once) - {2000, 2001} and max(mixed.values()) <= 3
    words = Counter()
    for r in kept["mixing"]:
        words[r.source] += len(r.text.split())
    assert words["a"] < words["b"] < words["c"]


def test_positions_keep_the_order_of_the_mix(spark, corpus):
    docs = open_table(spark, corpus, "documents")
    for _, stage in pipeline.STAGES[:2]:
        docs = stored(stage(spark, docs, corpus), "stage")
    order = [r.doc_id for r in pipeline.mix_to_weights(spark, docs, corpus).collect()]
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")  # files are then read in another order
    try:
        rows = pipeline.run(spark, corpus).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len({r.position for r in rows}) == len(rows)
    assert [r.doc_id for r in sorted(rows, key=lambda r: r.position)] == order
    assert all(r.exact for r in rows)


def test_an_empty_corpus(spark, corpus, tmp_path):
    spark.read.parquet(f"{corpus}/documents.parquet").limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{corpus}/labels.parquet").write.parquet(f"{tmp_path}/labels.parquet")
    assert pipeline.run(spark, str(tmp_path)).count() == 0
